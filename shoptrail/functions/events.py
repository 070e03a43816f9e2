"""Column expressions for events: funnel stages, revenue and session keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import sum_money

# Event types are free text and matched exactly; only these three are funnel stages.
STAGES = ("view", "cart", "purchase")

# Session tokens are not unique across users, so sessions need a composite key.
SESSION_KEYS = ("user_id", "user_session")


def is_event_type(*event_types: str) -> Column:
    """Return whether the event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def has_session() -> Column:
    """Return whether the event has a non-null session token."""
    return F.col("user_session").isNotNull()


def position_in(values: tuple[str, ...], column: str) -> Column:
    """Return the 1-based index of the column's value in ``values``, or 0 if not found."""
    return F.array_position(F.lit(list(values)), F.col(column)).cast("int")


def stage_order() -> Column:
    """Return the funnel stage number: 1 for view, 2 for cart and 3 for purchase."""
    return position_in(STAGES, "event_type")


def stage_counts(prefix: str = "") -> list[Column]:
    """Return count aggregates aliased ``views``, ``carts`` and ``purchases``, with an optional prefix."""
    return [
        F.count_if(is_event_type(stage)).alias(f"{prefix}{stage}s") for stage in STAGES
    ]


def event_time_if_type(event_type: str) -> Column:
    """Return ``event_time`` for events of the given type, otherwise null."""
    return F.when(is_event_type(event_type), F.col("event_time"))


def amount_paid() -> Column:
    """Return the price for purchases (null if unknown) and 0 for all other events."""
    return F.when(is_event_type("purchase"), F.col("price")).otherwise(0)


def revenue() -> Column:
    """Aggregate function: sum purchase prices, treating null prices as 0."""
    return sum_money(F.when(is_event_type("purchase"), F.col("price")))


def session_id() -> Column:
    """Return a 60-bit surrogate key: the MD5 prefix of token and user id, or null if there is no token."""
    digest = F.md5(F.concat("user_session", F.col("user_id").cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

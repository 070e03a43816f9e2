"""Activity counters for the product and user dimensions.

Events are aggregated to one row per key before being joined to a table, so hot products and
crawlers do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import null_to_zero, total
from shoptrail.functions.events import (
    SESSION_KEYS,
    has_session,
    is_event_type,
    stage_counts,
)
from shoptrail.operators import dimensions
from shoptrail.operators.dimensions import PRODUCT_COUNTERS, USER_COUNTERS
from shoptrail.operators.sessions import with_session_id
from shoptrail.schemas import USERS


def product_counters(
    products: DataFrame, events: DataFrame, reset: bool = True
) -> DataFrame:
    """Update each product's view, cart and purchase counts.

    Existing totals are overwritten if ``reset`` is true and incremented otherwise.
    Events for products missing from the table are ignored.
    """
    return _apply_counts(products, product_counts(events), "product_id", reset)


def product_counts(events: DataFrame) -> DataFrame:
    """Count views, carts and purchases for each product that has events."""
    return events.groupBy("product_id").agg(*stage_counts("total_"))


def add_product_counts(products: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``product_counts`` output to the existing totals, treating null totals as 0."""
    return _apply_counts(products, counts, "product_id", reset=False)


def product_counters_from_listings(
    products: DataFrame, listings: DataFrame
) -> DataFrame:
    """Recompute product counters from ``summarize_listings`` output to avoid rescanning the events."""
    counts = listings.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in PRODUCT_COUNTERS)
    )
    return _apply_counts(products, counts, "product_id", reset=True)


def subtract_event_counts(products: DataFrame, events: DataFrame) -> DataFrame:
    """Subtract event counts from the product counters. Nulls stay null, and results are not clamped at 0."""
    counts = events.groupBy("product_id").agg(*stage_counts("gone_total_"))
    decremented = {
        name: F.col(name) - null_to_zero(f"gone_{name}") for name in PRODUCT_COUNTERS
    }
    return (
        products.join(counts, "product_id", "left")
        .withColumns(decremented)
        .select(products.columns)
    )


def user_event_counters(
    users: DataFrame, events: DataFrame, reset: bool = True
) -> DataFrame:
    """Update each user's total event and purchase counts. ``reset`` works as in ``product_counters``."""
    return _apply_counts(
        users, events.groupBy("user_id").agg(*_event_counts()), "user_id", reset
    )


def user_session_counts(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Set ``total_sessions`` from a table with one row per session."""
    return _apply_counts(users, _session_counts(sessions), "user_id", reset=True)


def user_counters(users: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute session, event and purchase counts in one pass over the events."""
    session_count = F.count_distinct("user_session").alias("total_sessions")
    counts = events.groupBy("user_id").agg(session_count, *_event_counts())
    return _apply_counts(users, counts, "user_id", reset=True)


def dim_users_with_counters(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the user dimension and populate its counters in one pass over the events."""
    users = _user_activity(events).withColumn("total_sessions", F.lit(0))
    return user_session_counts(users, sessions).select(USERS.names)


def upsert_products(
    products: DataFrame, events: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Insert new products from a batch of events, then increment the product counters."""
    new_listings = dimensions.summarize_listings(events).join(
        products, "product_id", "left_anti"
    )
    new_products = dimensions.dim_products(
        dimensions.product_attributes(new_listings), brands, categories
    )
    return product_counters(products.unionByName(new_products), events, reset=False)


def upsert_users(
    users: DataFrame, events: DataFrame, known_sessions: DataFrame
) -> DataFrame:
    """Insert new users from a batch of events, update first and last seen, and increment the counters.

    Sessions in ``known_sessions`` were counted by an earlier batch and are not counted again.
    """
    sessions = with_session_id(
        events.filter(has_session()).select(*SESSION_KEYS).distinct()
    )
    new_sessions = sessions.join(
        known_sessions.select("session_id"), "session_id", "left_anti"
    )
    return (
        users.unionByName(_user_activity(events), allowMissingColumns=True)
        .unionByName(_session_counts(new_sessions), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *(total(counter).alias(counter) for counter in USER_COUNTERS),
        )
    )


def product_totals(products: DataFrame) -> DataFrame:
    """Return a single row with the product count and the sum of each counter."""
    sums = (
        total(name).alias(name.replace("total", "product")) for name in PRODUCT_COUNTERS
    )
    return products.agg(F.count("*").alias("product_count"), *sums)


def user_totals(users: DataFrame) -> DataFrame:
    """Return a single row with the user count, the sum of each counter and the number of buyers."""
    sums = (total(name).alias(name.replace("total", "user")) for name in USER_COUNTERS)
    buyer_count = F.count_if(F.col("total_purchases") > 0).alias("users_with_purchases")
    return users.agg(F.count("*").alias("user_count"), *sums, buyer_count)


def _event_counts() -> list[Column]:
    return [
        F.count("*").alias("total_events"),
        F.count_if(is_event_type("purchase")).alias("total_purchases"),
    ]


def _user_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        *_event_counts(),
    )


def _session_counts(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id").agg(F.count("*").alias("total_sessions"))


def _apply_counts(
    dimension: DataFrame, counts: DataFrame, join_key: str, reset: bool
) -> DataFrame:
    aliases = {name: f"counted_{name}" for name in counts.columns if name != join_key}
    updates = {
        name: null_to_zero(alias) if reset else null_to_zero(name) + null_to_zero(alias)
        for name, alias in aliases.items()
    }
    joined = dimension.join(counts.withColumnsRenamed(aliases), join_key, "left")
    return joined.withColumns(updates).select(dimension.columns)

"""The event fact table, in denormalized and normalized form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.catalog import empty_to_null
from shoptrail.functions.events import session_id
from shoptrail.functions.times import interval_since_origin, month_label, month_start
from shoptrail.operators.dimensions import with_lookup_ids
from shoptrail.operators.ordering import aggregate_as_of
from shoptrail.operators.skew import lookup_join
from shoptrail.schemas import EVENTS, KEYED_EVENTS
from shoptrail.sources.scratch import materialize

# Maps each fillable label column to the flag column that marks its filled rows.
FILLED_FLAGS = {"brand": "brand_filled", "category_code": "category_filled"}


def with_month(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add ``event_month``, the warehouse partition column."""
    return df.withColumn("event_month", month_label(time_col))


def collect_months(df: DataFrame, time_col: str = "event_time") -> list[str]:
    """Collect the distinct calendar months in ``df`` as a sorted list."""
    months = (
        df.select(month_start(time_col).alias("month"))
        .distinct()
        .select(month_label("month"))
    )
    return sorted(month for (month,) in months.collect())


def project_events(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Project staging rows onto the fact schema without filtering or deduplicating."""
    return with_month(staging.select(*extra_columns, *EVENTS.names))


def normalized_events(
    events: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Replace each event's brand, category and session strings with IDs.

    ``event_id`` is unique within one evaluation; write the result once to make the IDs stable.
    """
    keyed_events = with_lookup_ids(events.select(EVENTS.names), brands, categories)
    id_columns = {
        "event_id": F.monotonically_increasing_id(),
        "session_id": session_id(),
    }
    return keyed_events.withColumns(id_columns).select(KEYED_EVENTS.names)


def fill_labels(events: DataFrame) -> DataFrame:
    """Fill null or empty brands and category codes from other events for the same product.

    Forward-fill from the latest value at or before the event, falling back to the product's earliest
    value. Ties are broken by the smallest string. Complete rows pass through without a shuffle.
    """
    events = events.select(EVENTS.names)
    is_incomplete = (
        empty_to_null("brand").isNull() | empty_to_null("category_code").isNull()
    )

    def build_candidate(label: str, sort_key: Column) -> Column:
        return F.when(
            F.col(label) != "",
            F.struct(sort_key.alias("order"), F.col(label).alias("text")),
        )

    latest_cols = {
        f"latest_{label}": build_candidate(label, -interval_since_origin("event_time"))
        for label in FILLED_FLAGS
    }
    candidates = events.withColumns(
        {**latest_cols, "gap": F.when(is_incomplete, F.struct("*"))}
    )
    candidates = candidates.select("product_id", "event_time", "gap", *latest_cols)
    incomplete = aggregate_as_of(
        candidates,
        ["product_id"],
        "event_time",
        dict.fromkeys(latest_cols, F.min),
        F.col("gap").isNotNull(),
    )
    earliest_cols = (
        F.min(build_candidate(label, F.col("event_time")))["text"].alias(
            f"earliest_{label}"
        )
        for label in FILLED_FLAGS
    )
    first_seen = events.groupBy("product_id", *FILLED_FLAGS).agg(
        F.min("event_time").alias("event_time")
    )
    filled = lookup_join(
        materialize(
            incomplete.select(
                "gap.*", *(F.col(f"{name}.text").alias(name) for name in latest_cols)
            )
        ),
        materialize(first_seen.groupBy("product_id").agg(*earliest_cols)),
        ["product_id"],
    )
    for label, flag in FILLED_FLAGS.items():
        fill_value = F.coalesce(f"latest_{label}", f"earliest_{label}")
        was_missing = empty_to_null(label).isNull()
        filled = filled.withColumns(
            {
                flag: was_missing & fill_value.isNotNull(),
                label: F.coalesce(empty_to_null(label), fill_value),
            }
        )
    complete = events.filter(~is_incomplete).withColumns(
        dict.fromkeys(FILLED_FLAGS.values(), F.lit(False))
    )
    return complete.union(filled.select(complete.columns))

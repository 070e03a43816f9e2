"""Reconciliation metrics for checking that a load or build is complete and consistent."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import sum_money, null_to_zero, total
from shoptrail.functions.events import STAGES, is_event_type, revenue
from shoptrail.functions.times import day_of, month_label, month_start, rounded_seconds
from shoptrail.operators.counters import product_counts, product_totals, user_totals
from shoptrail.operators.ordering import top_per_group
from shoptrail.operators.quality import first_reject_reason
from shoptrail.operators.reports import with_summary
from shoptrail.operators.sessions import aggregate_monthly_spans
from shoptrail.schemas import MONEY
from shoptrail.sources.scratch import materialize

# Map each output metric name to the event column whose distinct or null values it counts.
_DISTINCT_COUNT_COLUMNS = {
    "brands": "brand",
    "categories": "category_code",
    "users": "user_id",
    "products": "product_id",
}
_NULL_COUNT_COLUMNS = {
    "null_brands": "brand",
    "null_categories": "category_code",
    "null_prices": "price",
    "null_sessions": "user_session",
}


def partition_counts(
    events: DataFrame, months: Sequence[str], name: str = "row_count"
) -> DataFrame:
    """Count the rows in each of the given ``event_month`` partitions, returning 0 for empty ones."""
    requested_months = events.sparkSession.range(1).select(
        F.explode(F.lit(list(months))).alias("event_month")
    )
    counts = events.groupBy("event_month").agg(F.count("*").alias(name))
    return requested_months.join(counts, "event_month", "left").fillna(0)


def row_counts(
    tables: Mapping[str, DataFrame],
    extra_metrics: Mapping[str, Sequence[Column]] | None = None,
) -> DataFrame:
    """Return one row per table with ``table_name``, ``row_count`` and its aggregates from ``extra_metrics``."""
    summaries = (
        table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            *(extra_metrics or {}).get(name, ()),
        )
        for name, table in tables.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)


def wrong_counters(
    products: DataFrame, users: DataFrame, sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Find stored counters that are null or differ from a recount over events with a ``session_id``.

    Each row has ``table_name``, ``row_id``, ``counter_name``, ``stored_value`` and ``recounted_value``.
    """
    purchases = F.count_if(is_event_type("purchase")).alias("total_purchases")
    by_user = events.groupBy("user_id").agg(
        F.count("*").alias("total_events"), purchases
    )
    session_counts = sessions.groupBy("user_id").agg(
        F.count("*").alias("total_sessions")
    )
    by_session = events.groupBy("session_id").agg(
        F.count("*").alias("event_count"), revenue().alias("total_revenue")
    )
    return (
        _find_counter_mismatches("products", products, product_counts(events))
        .union(
            _find_counter_mismatches(
                "users", users, by_user.join(session_counts, "user_id", "full")
            )
        )
        .union(_find_counter_mismatches("sessions", sessions, by_session))
    )


def _find_counter_mismatches(
    table_name: str, stored: DataFrame, recounted: DataFrame
) -> DataFrame:
    join_key, *counters = recounted.columns
    comparisons = (
        F.struct(
            F.lit(name).alias("counter_name"),
            F.col(name).cast("decimal(22,2)").alias("stored_value"),
            null_to_zero(f"recount.{name}")
            .cast("decimal(22,2)")
            .alias("recounted_value"),
        )
        for name in counters
    )
    return (
        stored.join(
            recounted.select(join_key, F.struct(*counters).alias("recount")),
            join_key,
            "left",
        )
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(join_key).alias("row_id"),
            F.inline(F.array(*comparisons)),
        )
        .filter("stored_value IS DISTINCT FROM recounted_value")
    )


def dimension_counts(events: DataFrame) -> DataFrame:
    """Return one row with the counts of distinct non-null brands, category codes, users and products."""
    return events.agg(
        *(
            F.count_distinct(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        )
    )


def event_profile(events: DataFrame) -> DataFrame:
    """Compute row counts, exact distinct counts and null counts per month and across ``all`` months.

    A single scan and shuffle reduces the events to their distinct values per month.
    """
    dimensions = list(_DISTINCT_COUNT_COLUMNS.values())
    count_columns = ["row_count", *_NULL_COUNT_COLUMNS]
    monthly_values = (
        events.withColumn("month", month_start())
        .withColumns(
            {
                name: F.col(column).isNull()
                for name, column in _NULL_COUNT_COLUMNS.items()
            }
        )
        .groupingSets(
            [["month", column] for column in dimensions], "month", *dimensions
        )
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in _NULL_COUNT_COLUMNS),
        )
    )
    default_total_row = events.sparkSession.range(1).select(
        F.lit("all").alias("event_month")
    )
    # Every grouping set covers all events, so take row and null counts from the product set only.
    is_product_grouping = F.col("product_id").isNotNull()
    return (
        monthly_values.withColumn(
            "event_month", F.explode(F.array(month_label("month"), F.lit("all")))
        )
        .groupBy("event_month", *dimensions)
        .agg(
            *(
                F.sum(F.when(is_product_grouping, F.col(name))).alias(name)
                for name in count_columns
            )
        )
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("event_month")
        .agg(
            *(total(name).alias(name) for name in count_columns),
            *(
                F.count(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
        .select(
            "event_month", "row_count", *_DISTINCT_COUNT_COLUMNS, *_NULL_COUNT_COLUMNS
        )
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Measure how much exact duplicates inflate row counts and amounts, per month and event type."""
    copies = F.col("count")
    return (
        events.groupBy(events.columns)
        .count()
        .groupBy(month_start().alias("event_month"), "event_type")
        .agg(
            F.sum(copies).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.sum(copies - 1).alias("surplus_rows"),
            F.max(copies).alias("most_copies"),
            sum_money(F.when(copies > 1, F.col("price") * (copies - 1))).alias(
                "surplus_amount"
            ),
        )
        .withColumn("event_month", month_label("event_month"))
    )


def validation_result_counts(validated_events: DataFrame) -> DataFrame:
    """Count validated events per month and ``verdict``: 'sound' if valid, otherwise the reject reason."""
    status = F.coalesce("reject_reason", F.lit("sound")).alias("verdict")
    counts = validated_events.groupBy(month_start().alias("month"), status).agg(
        F.count("*").alias("row_count")
    )
    return counts.select(
        month_label("month").alias("event_month"), "verdict", "row_count"
    )


def price_outliers(events: DataFrame, factor: int = 10) -> DataFrame:
    """Find prices that are non-positive or at least ``factor`` times above or below the usual price.

    The usual price is the mode of the product's positive prices that month, with ties going to the
    lowest. ``excess_revenue`` is the revenue at the outlier price minus its value at the usual price.
    """
    keys = ["product_id", "month"]
    price_counts = materialize(
        events.filter(F.col("price").isNotNull())
        .groupBy("product_id", month_start().alias("month"), "price")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_event_type("purchase")).alias("purchases"),
        )
    )
    price = F.col("price")
    usual_price = F.col("usual_price")
    modal_prices = top_per_group(
        price_counts.filter(price > 0), keys, [F.desc("event_count"), price], 1
    )
    outlier_rules = {
        "not_positive": price <= 0,
        "too_high": price >= usual_price * factor,
        "too_low": price * factor <= usual_price,
    }
    return (
        price_counts.join(
            modal_prices.select(*keys, price.alias("usual_price")), keys, "left"
        )
        .select(
            "product_id",
            month_label("month").alias("event_month"),
            price,
            usual_price,
            first_reject_reason(outlier_rules).alias("fault"),
            "event_count",
            "purchases",
            ((price - usual_price) * F.col("purchases"))
            .cast(MONEY)
            .alias("excess_revenue"),
        )
        .filter(F.col("fault").isNotNull())
    )


def split_sessions(events: DataFrame) -> DataFrame:
    """Return sessions that cross a month boundary, with their stored and full durations."""
    start = F.col("session_start")
    end = F.col("session_end")
    return (
        aggregate_monthly_spans(events)
        .groupBy("session_id", "user_id")
        .agg(
            F.count("*").alias("months"),
            F.max(rounded_seconds(start, end)).alias("stored_seconds"),
            rounded_seconds(F.min(start), F.max(end)).alias("span_seconds"),
            F.sum("event_count").alias("event_count"),
        )
        .filter(F.col("months") > 1)
    )


def feed_lateness(feed: DataFrame, tolerance: timedelta) -> DataFrame:
    """Count events, redeliveries, and early, late or past-month arrivals per day received.

    ``untimely_events`` counts events timestamped more than ``tolerance`` before or after ``received_at``.
    """
    delay = F.col("received_at") - F.col("event_time")
    return (
        feed.groupBy("event_id", "received_at", "event_time")
        .count()
        .groupBy(day_of("received_at").alias("date"))
        .agg(
            F.count("*").alias("event_count"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count_if(F.col("event_time") > F.col("received_at")).alias(
                "future_events"
            ),
            F.count_if(F.abs(delay) > F.lit(tolerance)).alias("untimely_events"),
            F.count_if(month_start() < month_start("received_at")).alias(
                "past_month_events"
            ),
            F.max(delay).cast("long").alias("longest_delay_seconds"),
        )
    )


def counter_totals(products: DataFrame, users: DataFrame) -> DataFrame:
    """Return both tables' totals in one row. They count the same purchases, so ``purchase_gap`` should be 0."""
    totals = with_summary(product_totals(products), user_totals(users))
    return totals.withColumn(
        "purchase_gap", F.col("product_purchases") - F.col("user_purchases")
    )


def brand_trend_coverage(trends: DataFrame) -> DataFrame:
    """Summarize the brand trends in one row: row count, brand count, date range and funnel event count."""
    return trends.agg(
        F.count("*").alias("trend_rows"),
        F.count_distinct("brand").alias("trend_brands"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        total(F.col("views") + F.col("carts") + F.col("purchases")).alias(
            "trend_events"
        ),
    )


def reconcile_views(
    events: DataFrame, funnel: DataFrame, segments: DataFrame, trends: DataFrame
) -> DataFrame:
    """Return one row with totals from the three views and whether they are ``consistent`` with the events.

    Every funnel event must be in the trends or have no brand, and every session must be in one segment.
    """

    def count_sessions(segment: str) -> Column:
        return total(F.when(F.col("user_type") == segment, F.col("session_count")))

    unbranded = events.filter(is_event_type(*STAGES) & F.col("brand").isNull())
    totals = with_summary(
        brand_trend_coverage(trends),
        funnel.agg(total("event_count").alias("funnel_events")),
        unbranded.agg(F.count("*").alias("unbranded_events")),
        segments.agg(
            count_sessions("all_users").alias("all_sessions"),
            count_sessions("purchasers").alias("purchaser_sessions"),
            count_sessions("non_purchasers").alias("non_purchaser_sessions"),
        ),
    )
    return totals.selectExpr(
        "trend_rows",
        "trend_brands",
        "first_date",
        "last_date",
        "funnel_events",
        "trend_events",
        "unbranded_events",
        "all_sessions",
        "purchaser_sessions",
        "non_purchaser_sessions",
        """funnel_events = trend_events + unbranded_events
           AND all_sessions = purchaser_sessions + non_purchaser_sessions AS consistent""",
    )

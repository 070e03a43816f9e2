"""Sorted, labelled dashboard reports built from the materialized views."""

import operator
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import exact_ratio
from shoptrail.functions.catalog import display_labels
from shoptrail.functions.events import position_in, stage_order
from shoptrail.functions.times import month_label
from shoptrail.operators.ordering import top_per_group, top_rows
from shoptrail.operators.views import (
    SEGMENTS,
    TREND_KEY,
    abandonment_order,
    conversion_order,
)
from shoptrail.schemas import MONEY

MAX_LIST_LENGTH = 100


def funnel_report(funnel: DataFrame) -> DataFrame:
    """Return the funnel stages that have events, ordered from view to purchase."""
    stages = funnel.select(
        F.col("event_type").alias("stage"),
        stage_order().alias("stage_order"),
        "event_count",
        "unique_users",
    )
    return _sort_small_view("stage_order", stages)


def top_converting_products(conversion: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by conversion rate, with display labels. ``limit`` must be 1 to 100."""
    return top_rows(conversion, conversion_order(), _validate_limit(limit)).select(
        "list_position",
        "product_id",
        *display_labels(),
        F.col("current_price").cast("double").alias("price"),
        F.col("total_views").alias("views"),
        F.col("total_carts").alias("carts"),
        F.col("total_purchases").alias("purchases"),
        F.col("conversion_rate").cast("double"),
    )


def top_abandoned_products(abandoned: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top products by abandoned carts, with display labels. ``limit`` must be 1 to 100."""
    return top_rows(abandoned, abandonment_order(), _validate_limit(limit)).select(
        "list_position",
        "product_id",
        *display_labels(),
        F.col("current_price").cast("double").alias("price"),
        F.col("total_carts").alias("cart_adds"),
        F.col("total_purchases").alias("purchases"),
        F.col("abandoned_count").alias("abandonment_count"),
        F.col("abandonment_rate").cast("double"),
    )


def session_report(segments: DataFrame) -> DataFrame:
    """Return session metrics, excluding revenue, for purchasers, non-purchasers and all users, in that order."""
    metrics = segments.select(
        F.col("user_type").alias("user_segment"),
        position_in(SEGMENTS, "user_type").alias("segment_order"),
        F.col("avg_session_duration_seconds").cast("double"),
        F.col("avg_events_per_session").cast("double"),
        F.col("session_count").alias("total_sessions"),
        F.col("user_count").alias("total_users"),
    )
    return _sort_small_view("segment_order", metrics)


def session_detail_report(segments: DataFrame) -> DataFrame:
    """Return session metrics sorted by segment name, including revenue and duration in minutes."""
    avg_duration_seconds = F.col("avg_session_duration_seconds")
    metrics = segments.select(
        "user_type",
        position_in(tuple(sorted(SEGMENTS)), "user_type").alias("list_position"),
        "user_count",
        "session_count",
        avg_duration_seconds,
        exact_ratio(avg_duration_seconds, 60).alias("avg_session_duration_minutes"),
        "avg_events_per_session",
        "avg_revenue_per_session",
        "total_revenue",
    )
    return _sort_small_view("list_position", metrics)


def brand_trend(
    trends: DataFrame,
    brand: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return a brand's daily metrics within an optional, inclusive date range, oldest first.

    Matching is case-insensitive, but case variants remain separate rows. The result is empty if
    nothing matches. Month partitions outside the range are pruned. The daily grain keeps the result
    small enough to sort in a single partition.
    """
    daily_trends = trends.filter(F.lower("brand") == F.lower(F.lit(brand)))
    for bound, compare in ((start_date, operator.ge), (end_date, operator.le)):
        if bound is not None:
            daily_trends = daily_trends.filter(compare(F.col("date"), bound))
            if "event_month" in trends.columns:
                daily_trends = daily_trends.filter(
                    compare(F.col("event_month"), bound.isoformat()[:7])
                )
    revenue = F.col("revenue").cast("double")
    metrics = daily_trends.select(
        *TREND_KEY, "views", "carts", "purchases", revenue, "unique_users"
    )
    return metrics.repartition(1).sortWithinPartitions(*TREND_KEY)


def brand_trend_summary(trend: DataFrame, brand: str) -> DataFrame:
    """Summarize a ``brand_trend`` result in one row: requested brand, row count and date range."""
    agg_exprs = (expr.alias(name) for name, expr in _trend_summary_aggregates().items())
    return trend.agg(F.lit(brand).alias("requested_brand"), *agg_exprs)


def with_trend_summary(trend: DataFrame, brand: str) -> DataFrame:
    """Add the summary columns to every row of a ``brand_trend`` result without a second scan."""
    summary_cols = {
        name: expr.over(Window.partitionBy())
        for name, expr in _trend_summary_aggregates().items()
    }
    return trend.withColumns({"requested_brand": F.lit(brand), **summary_cols})


def _trend_summary_aggregates() -> dict[str, Column]:
    date_str = F.col("date").cast("string")
    return {
        "total_records": F.count("*"),
        "date_range_start": F.min(date_str),
        "date_range_end": F.max(date_str),
    }


def with_summary(df: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Add the columns of each single-row summary to every row of ``df``."""
    for summary in summaries:
        nested_df = df.withColumn("summary", summary.select(F.struct("*")).scalar())
        df = nested_df.select(*df.columns, "summary.*")
    return df


def top_brands(trends: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top brands by purchase count, with their revenue."""
    totals = trends.groupBy("brand").agg(
        F.sum("purchases").alias("total_purchases"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
    )
    return top_rows(totals, [F.desc("total_purchases"), "brand"], limit)


def monthly_top_brands(trends: DataFrame) -> DataFrame:
    """Return the most purchased brand for each month with a branded purchase, breaking ties by name."""
    totals = trends.groupBy(month_label("date").alias("event_month"), "brand").agg(
        F.sum("purchases").alias("sold")
    )
    top_by_month = top_per_group(
        totals.filter("sold > 0"), ["event_month"], [F.desc("sold"), "brand"], 1
    )
    return top_by_month.selectExpr("event_month", "brand AS top_brand")


def brand_purchase_totals(trends: DataFrame) -> DataFrame:
    """Return total purchases per brand across all dates."""
    return trends.groupBy("brand").agg(F.sum("purchases").alias("total_purchases"))


def _sort_small_view(sort_col: str, df: DataFrame) -> DataFrame:
    """Sort a view of at most three rows in one partition, avoiding the two jobs of a distributed sort."""
    return df.coalesce(1).sortWithinPartitions(sort_col)


def _validate_limit(limit: int) -> int:
    if not 1 <= limit <= MAX_LIST_LENGTH:
        raise ValueError(f"limit must be between 1 and {MAX_LIST_LENGTH}, not {limit}")
    return limit

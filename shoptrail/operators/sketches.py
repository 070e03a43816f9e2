"""Approximate aggregations using mergeable sketches, which shuffle kilobytes instead of every id."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import STAGES, is_event_type
from shoptrail.functions.times import day_of, month_label, month_start
from shoptrail.operators.views import with_segments

# Sketches have 2**14 slots, which gives a relative standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
_MERGE_SALT_BUCKETS = 512

PERCENTILES = (25, 50, 75, 90, 99)


def funnel_reach(events: DataFrame) -> DataFrame:
    """Return exact event counts and approximate distinct users and products per stage over the full period."""
    return (
        events.filter(is_event_type(*STAGES))
        .withColumn("lane", _merge_salt())
        .groupBy("event_type", "lane")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
            F.hll_sketch_agg("product_id", _HLL_LG_CONFIG_K).alias("products"),
        )
        .groupBy("event_type")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        )
    )


def brand_day_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of user ids (up to about 8 KB) per brand and day.

    Spark falls back to sort-based aggregation with this many groups, so rows are first
    deduplicated with a hash aggregate.
    """
    return (
        events.filter(F.col("brand").isNotNull())
        .select("brand", day_of().alias("date"), "user_id")
        .distinct()
        .groupBy("brand", "date")
        .agg(F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"))
    )


def brand_reach_by_month(sketches: DataFrame) -> DataFrame:
    """Return each brand's active days and approximate distinct users per month and overall (period ``all``)."""
    periods = F.explode(F.array(month_label("date"), F.lit("all")))
    return _estimate_reach(sketches.withColumn("period", periods), "brand", "period")


def brand_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each brand's active days and approximate distinct users within an inclusive date range."""
    return _estimate_reach(
        sketches.filter(F.col("date").between(start_date, end_date)), "brand"
    )


def brand_overlap(events: DataFrame, num_brands: int = 20) -> DataFrame:
    """Estimate the audience union and intersection for each pair of the top brands by event count.

    Theta sketches support intersection and are exact until an audience exceeds their capacity.
    """
    event_counts = events.filter(F.col("brand").isNotNull()).groupBy("brand").count()
    top_brands = event_counts.orderBy(F.desc("count"), "brand").limit(num_brands)
    audiences = (
        events.join(F.broadcast(top_brands), "brand", "left_semi")
        .withColumn("lane", _merge_salt())
        .groupBy("brand", "lane")
        .agg(F.theta_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"))
        .groupBy("brand")
        .agg(F.theta_union_agg("users", _HLL_LG_CONFIG_K).alias("users"))
        .agg(
            F.sort_array(F.collect_list(F.struct("brand", "users"))).alias("audiences")
        )
    )
    remaining_audiences = F.slice("audiences", F.col("index") + 2, num_brands)
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", _HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return (
        audiences.select("audiences", F.posexplode("audiences").alias("index", "a"))
        .select("a", F.explode(remaining_audiences).alias("b"))
        .select(
            F.col("a.brand").alias("brand_a"),
            F.col("b.brand").alias("brand_b"),
            union_size.alias("approx_either"),
            F.least(intersection_size, union_size).alias("approx_both"),
        )
    )


def session_quantiles(
    sessions: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate session duration and event count percentiles per non-empty segment, within 0.1% rank error."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        with_segments(sessions)
        .groupBy("user_type")
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("session_count"),
            F.percentile_approx("session_duration_seconds", quantiles, 1000).alias(
                "duration_seconds"
            ),
            F.percentile_approx("event_count", quantiles, 1000).alias("event_count"),
        )
        .select(
            "user_type",
            "session_count",
            F.inline(F.arrays_zip("percentile", "duration_seconds", "event_count")),
        )
        .select(
            "user_type",
            "percentile",
            "session_count",
            "duration_seconds",
            "event_count",
        )
    )


def heavy_hitter_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every product with at least ``min_share`` of a month's views.

    False positives are possible, but never below 80% of ``min_share``. A frequent-items sketch with
    ``m`` counters has an error of at most 3.5 / m of total views, regardless of row order. The sketch
    is sized to keep that error under 10% of ``min_share``.
    """
    share_threshold = 0.9 * min_share
    max_items_tracked = int(40 / min_share)
    top_k = int(1 / (0.8 * min_share)) + 1
    sketch = F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})")
    top_products = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(products), {top_k})"
    )
    return (
        events.filter(is_event_type("view"))
        .withColumn("lane", _merge_salt())
        .groupBy(month_start().alias("month"), "lane")
        .agg(F.count("*").alias("views"), sketch.alias("products"))
        .groupBy("month")
        .agg(F.sum("views").alias("month_views"), top_products.alias("leaders"))
        .select(
            "month",
            "month_views",
            F.inline("leaders").alias("product_id", "approx_views"),
        )
        .filter(F.col("approx_views") >= F.col("month_views") * share_threshold)
        .select(
            month_label("month").alias("event_month"),
            "product_id",
            "month_views",
            "approx_views",
        )
    )


def _merge_salt() -> Column:
    """Return a salt that parallelizes merging a group's partial sketches (one per input task)."""
    return F.spark_partition_id() % _MERGE_SALT_BUCKETS


def _estimate_reach(sketches: DataFrame, *group_keys: str) -> DataFrame:
    return sketches.groupBy(*group_keys).agg(
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )

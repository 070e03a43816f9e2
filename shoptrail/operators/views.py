"""Analytical views that are materialized in the warehouse to serve reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import exact_mean, percentage
from shoptrail.functions.events import STAGES, amount_paid, is_event_type, stage_counts
from shoptrail.functions.times import day_of, month_start
from shoptrail.operators.dimensions import PRODUCT_COUNTERS, with_lookups
from shoptrail.schemas import MONEY

SEGMENTS = ("purchasers", "non_purchasers", "all_users")

TREND_KEY = ("date", "brand")
TREND_MEASURES = ("views", "carts", "purchases", "unique_users", "revenue")

_PRODUCT_ATTRIBUTE_COLUMNS = (
    "product_id",
    "brand_id",
    "brand_name",
    "category_id",
    "category_level_1",
    "category_level_2",
    "current_price",
)


def conversion_order() -> list[Column]:
    """Return sort keys for highest conversion rate first, with product id as the final tiebreaker."""
    return [F.desc("conversion_rate"), F.desc("total_purchases"), F.asc("product_id")]


def abandonment_order() -> list[Column]:
    """Return sort keys for most abandoned carts first, by count rather than rate."""
    return [F.desc("abandoned_count"), F.asc("product_id")]


def sales_funnel(events: DataFrame) -> DataFrame:
    """Count events, users and products per funnel stage, regardless of event order.

    Distinct users and products are counted per month and then summed, so a user active in three
    months counts three times. ``sketches.funnel_reach`` estimates the overall distinct counts.
    """
    stage_keys = ["event_type", "month"]
    # Two grouping sets double the rows before the shuffle; two distinct counts would triple them.
    grouped_counts = (
        events.filter(is_event_type(*STAGES))
        .withColumn("month", month_start())
        .groupingSets(
            [[*stage_keys, "user_id"], [*stage_keys, "product_id"]],
            *stage_keys,
            "user_id",
            "product_id",
        )
        .count()
    )
    return grouped_counts.groupBy("event_type").agg(
        F.sum(F.when(F.col("product_id").isNotNull(), F.col("count"))).alias(
            "event_count"
        ),
        F.count("user_id").alias("unique_users"),
        F.count("product_id").alias("unique_products"),
    )


def product_conversion(
    products: DataFrame,
    brands: DataFrame,
    categories: DataFrame,
    min_views: int = 100,
    top: int = 1000,
) -> DataFrame:
    """Return the top products by conversion rate (purchases per 100 views). Rates may exceed 100."""
    views = F.col("total_views")
    rates = {
        "conversion_rate": percentage(F.col("total_purchases"), views),
        "cart_rate": percentage(F.col("total_carts"), views),
    }
    top_products = (
        products.filter(views >= min_views)
        .withColumns(rates)
        .orderBy(conversion_order())
        .limit(top)
    )
    enriched = with_lookups(top_products, brands, categories)
    return enriched.select(*_PRODUCT_ATTRIBUTE_COLUMNS, *PRODUCT_COUNTERS, *rates)


def abandoned_carts(
    products: DataFrame,
    brands: DataFrame,
    categories: DataFrame,
    carts_above: int = 10,
    top: int = 1000,
) -> DataFrame:
    """Return the top products by abandoned cart count (cart adds minus purchases).

    Lifetime totals are subtracted without matching users, so the count may be negative.
    See ``journeys.cart_recovery`` for tracking individual carts.
    """
    carts = F.col("total_carts")
    abandoned_count = carts - F.col("total_purchases")
    measures = {
        "abandoned_count": abandoned_count,
        "abandonment_rate": percentage(abandoned_count, carts),
    }
    top_products = (
        products.filter(carts > carts_above)
        .withColumns(measures)
        .orderBy(abandonment_order())
        .limit(top)
    )
    enriched = with_lookups(top_products, brands, categories)
    return enriched.select(
        *_PRODUCT_ATTRIBUTE_COLUMNS, "total_carts", "total_purchases", *measures
    )


def with_segments(sessions: DataFrame) -> DataFrame:
    """Explode each session into one row per ``user_type`` segment it belongs to.

    Sessions with a null ``has_purchase`` belong only to ``all_users``.
    """
    purchasers, non_purchasers, all_users = SEGMENTS
    purchase_segment = F.when(F.col("has_purchase"), purchasers).when(
        ~F.col("has_purchase"), non_purchasers
    )
    segmented = sessions.withColumn(
        "user_type", F.explode(F.array(purchase_segment, F.lit(all_users)))
    )
    return segmented.filter(F.col("user_type").isNotNull())


def session_segments(sessions: DataFrame) -> DataFrame:
    """Aggregate metrics for sessions with a purchase, sessions without one, and all sessions.

    Always returns three rows. Segments are assigned per session, so a user may count as both a
    purchaser and a non-purchaser.
    """

    def zero_for_non_purchasers(amount: Column) -> Column:
        return F.when(F.col("user_type") == "non_purchasers", 0).otherwise(amount)

    # A null placeholder row per segment keeps empty segments in the output without affecting the aggregates.
    placeholders = sessions.sparkSession.range(1).select(
        F.explode(F.lit(list(SEGMENTS))).alias("user_type")
    )
    return (
        with_segments(sessions)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("user_type")
        .agg(
            F.count_distinct("user_id").alias("user_count"),
            F.count("session_id").alias("session_count"),
            exact_mean("session_duration_seconds").alias(
                "avg_session_duration_seconds"
            ),
            exact_mean("event_count").alias("avg_events_per_session"),
            zero_for_non_purchasers(exact_mean("total_revenue")).alias(
                "avg_revenue_per_session"
            ),
            zero_for_non_purchasers(F.sum("total_revenue").cast(MONEY)).alias(
                "total_revenue"
            ),
        )
    )


def aggregate_brand_daily(events: DataFrame) -> DataFrame:
    """Aggregate stage counts, distinct users and revenue per day and non-null brand.

    Brand names are not normalized. Revenue is null only if every event in the group is a purchase
    without a price.
    """
    return (
        events.filter(F.col("brand").isNotNull())
        .groupBy(day_of().alias("date"), "brand")
        .agg(
            *stage_counts(),
            F.count_distinct("user_id").alias("unique_users"),
            F.sum(amount_paid()).cast(MONEY).alias("revenue"),
        )
    )


def with_brand_id(daily_metrics: DataFrame, brands: DataFrame) -> DataFrame:
    """Add ``brand_id`` to the output of ``aggregate_brand_daily``; it is null for unknown brands."""
    # Taking the minimum id after the join needs no shuffle, since the rows are already partitioned by brand.
    joined = daily_metrics.join(brands, F.col("brand") == F.col("brand_name"), "left")
    deduplicated = joined.groupBy(*TREND_KEY, *TREND_MEASURES).agg(
        F.min("brand_id").alias("brand_id")
    )
    return deduplicated.select(*TREND_KEY, "brand_id", *TREND_MEASURES)


def brand_daily_trends(events: DataFrame, brands: DataFrame) -> DataFrame:
    """Return daily metrics per brand. Days without events are omitted."""
    return with_brand_id(aggregate_brand_daily(events), brands)


def daily_product_stats(events: DataFrame) -> DataFrame:
    """Count views, cart adds and purchases per day and product."""
    return events.groupBy(day_of().alias("date"), "product_id").agg(*stage_counts())


def daily_brand_stats(keyed_events: DataFrame, brands: DataFrame) -> DataFrame:
    """Count views, cart adds and purchases per day and brand name, for events with a known brand id."""
    return (
        keyed_events.groupBy(day_of().alias("date"), "brand_id")
        .agg(*stage_counts())
        .join(brands, "brand_id")
        .groupBy("date", "brand_name")
        .agg(*(F.sum(f"{stage}s").alias(f"{stage}s") for stage in STAGES))
    )

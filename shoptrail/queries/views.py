"""Jobs that materialize, refresh and verify the report views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import counters, sessions, views
from shoptrail.plans import reporting, updates
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.workspace import SEED_SOURCES, open_seeded_warehouse
from shoptrail.sources.shop import Shop
from shoptrail.sources.warehouse import Warehouse

# Maps each view input to a function that derives it from the source tables.
_VIEW_INPUTS = {
    **SEED_SOURCES,
    "products": lambda shop: counters.product_counters(shop.products(), shop.events()),
    "sessions": lambda shop: sessions.build_sessions(shop.events()),
}


def _open_with_view_inputs(
    spark: SparkSession, data_dir: str, path: str | None, *view_names: str
) -> Warehouse:
    """Open a warehouse, seeding any missing inputs of the given views from the source tables."""
    input_tables = {
        table for name in view_names for table in reporting.VIEWS[name].inputs
    }
    return open_seeded_warehouse(
        spark, data_dir, path, *input_tables, sources=_VIEW_INPUTS
    )


def _store(
    spark: SparkSession, data_dir: str, path: str | None, name: str
) -> DataFrame:
    return reporting.store_view(
        _open_with_view_inputs(spark, data_dir, path, name), name
    )


def sales_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize event, monthly user and monthly product counts for the view, cart and purchase stages."""
    return _store(spark, data_dir, warehouse_dir, "sales_funnel")


SALES_FUNNEL_SQL = sql.funnel()


def product_conversion(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the top 1000 products by conversion rate among those with at least 100 views."""
    return _store(spark, data_dir, warehouse_dir, "product_conversion")


def _conversion_sql(events: str) -> str:
    return f"""
    SELECT product_id, brand_id, brand_name, category_id, category_level_1, category_level_2,
        current_price, total_views, total_carts, total_purchases,
        {sql.ratio("100 * total_purchases", "total_views")} AS conversion_rate,
        {sql.ratio("100 * total_carts", "total_views")} AS cart_rate
    FROM ({sql.products_with_counters(events)})
    LEFT JOIN stored_brands USING (brand_id) LEFT JOIN stored_categories USING (category_id)
    WHERE total_views >= 100
    ORDER BY conversion_rate DESC, total_purchases DESC, product_id LIMIT 1000"""


PRODUCT_CONVERSION_SQL = _conversion_sql("shop_events")


def abandoned_carts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the top 1000 products by abandoned cart count."""
    return _store(spark, data_dir, warehouse_dir, "abandoned_carts")


def _abandonment_sql(events: str) -> str:
    return f"""
    SELECT product_id, brand_id, brand_name, category_id, category_level_1, category_level_2,
        current_price, total_carts, total_purchases,
        total_carts - total_purchases AS abandoned_count,
        {sql.ratio("100 * abandoned_count", "total_carts")} AS abandonment_rate
    FROM ({sql.products_with_counters(events)})
    LEFT JOIN stored_brands USING (brand_id) LEFT JOIN stored_categories USING (category_id)
    WHERE total_carts > 10 ORDER BY abandoned_count DESC, product_id LIMIT 1000"""


ABANDONED_CARTS_SQL = _abandonment_sql("shop_events")


def session_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize user, duration, event and revenue metrics for sessions with and without a purchase."""
    return _store(spark, data_dir, warehouse_dir, "session_segments")


SESSION_SEGMENTS_SQL = sql.segments(sql.sessions())


def brand_daily_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize views, carts, purchases, users and revenue per brand and day."""
    return _store(spark, data_dir, warehouse_dir, "brand_daily_trends")


BRAND_DAILY_TRENDS_SQL = sql.trends()


def daily_product_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize view, cart and purchase counts per product and day."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, "events")
    return warehouse.store_view(
        "daily_product_stats", views.daily_product_stats(warehouse.read("events"))
    )


DAILY_PRODUCT_STATS_SQL = f"""
SELECT event_time::DATE AS date, product_id, {sql.stage_counts()} FROM shop_events GROUP BY 1, 2
"""


def daily_brand_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize view, cart and purchase counts per brand name and day from the keyed fact table."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, "keyed_events", "brands"
    )
    stats_df = views.daily_brand_stats(
        warehouse.read("keyed_events"), warehouse.read("brands")
    )
    return warehouse.store_view("daily_brand_stats", stats_df)


DAILY_BRAND_STATS_SQL = f"""
SELECT event_time::DATE AS date, brand_name, {sql.stage_counts()}
FROM keyed_events JOIN stored_brands USING (brand_id) GROUP BY 1, 2
"""


def build_report_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive sessions and product counters, materialize the five views, and report their row counts."""
    tables = ("events", "products", "brands", "categories")
    return reporting.build_views(
        open_seeded_warehouse(spark, data_dir, warehouse_dir, *tables)
    )


def _view_sizes_sql(events: str) -> str:
    control_total_specs = {
        "sales_funnel": (sql.funnel(events), "event_count"),
        "product_conversion": (_conversion_sql(events), "total_purchases"),
        "abandoned_carts": (_abandonment_sql(events), "abandoned_count"),
        "session_segments": (sql.segments(sql.sessions(events)), "session_count"),
        "brand_daily_trends": (sql.trends(events), "purchases"),
    }
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS view_name, count(*) AS row_count,
            coalesce(sum({column}), 0)::BIGINT AS control_total FROM ({view_sql})"""
        for name, (view_sql, column) in control_total_specs.items()
    )


BUILD_REPORT_VIEWS_SQL = _view_sizes_sql("shop_events")


def refresh_report_views(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    names: Sequence[str] = tuple(reporting.VIEWS),
) -> DataFrame:
    """Append the feed to the events table and refresh the named views, continuing if one fails.

    The result is also written to ``refresh_report``, with the ``error`` of any view that failed.
    """
    warehouse = _open_with_view_inputs(spark, data_dir, warehouse_dir, *reporting.VIEWS)
    reporting.store_missing_views(warehouse)
    updates.append_delivery(Shop(spark, data_dir).feed(), warehouse)
    return warehouse.replace(
        "refresh_report", reporting.refresh_views(warehouse, names)
    ).drop("error")


REFRESH_REPORT_VIEWS_SQL = f"""
SELECT view_name, built.row_count AS rows_before, fresh.row_count AS rows_after,
    fresh.control_total AS total_after, true AS refreshed
FROM ({BUILD_REPORT_VIEWS_SQL}) AS built
JOIN ({_view_sizes_sql(sql.ALL_EVENTS)}) AS fresh USING (view_name)
"""


def verify_report_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile the funnel, segment and trend views with the events, materializing any missing view."""
    warehouse = _open_with_view_inputs(
        spark, data_dir, warehouse_dir, *reporting.VERIFIED_VIEWS
    )
    reporting.store_missing_views(warehouse, reporting.VERIFIED_VIEWS)
    return reporting.verify_views(warehouse)


VERIFY_REPORT_VIEWS_SQL = f"""
SELECT count(DISTINCT (event_time::DATE, brand)) FILTER (brand IS NOT NULL) AS trend_rows,
    count(DISTINCT brand) AS trend_brands,
    min(event_time::DATE) FILTER (brand IS NOT NULL) AS first_date,
    max(event_time::DATE) FILTER (brand IS NOT NULL) AS last_date,
    count(*) FILTER ({sql.IS_STAGE}) AS funnel_events,
    count(brand) FILTER ({sql.IS_STAGE}) AS trend_events,
    funnel_events - trend_events AS unbranded_events,
    count(DISTINCT (user_session, user_id)) FILTER (user_session IS NOT NULL) AS all_sessions,
    count(DISTINCT (user_session, user_id))
        FILTER (user_session IS NOT NULL AND event_type = 'purchase') AS purchaser_sessions,
    all_sessions - purchaser_sessions AS non_purchaser_sessions, true AS consistent
FROM shop_events
"""

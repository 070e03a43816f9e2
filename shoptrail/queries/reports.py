"""Dashboard queries. Each reads a materialized view, building it first only if it is missing."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import reports
from shoptrail.operators.views import aggregate_brand_daily, session_segments
from shoptrail.queries import shared_sql as sql
from shoptrail.queries import views
from shoptrail.queries.dimensions import PRODUCT_LABELS_SQL
from shoptrail.queries.workspace import open_warehouse, open_seeded_warehouse
from shoptrail.sources.shop import Shop


def _read_stored_view(
    view_job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
) -> DataFrame:
    """Read the materialized view named after ``view_job``, running the job first if the view is missing."""
    warehouse = open_warehouse(spark, warehouse_dir)
    table = warehouse.table(view_job.__name__)
    if not table.exists():
        view_job(spark, data_dir, warehouse.folder.path)
    return table.read()


def _get_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Return daily brand trends, materializing them only if a persistent warehouse allows reuse."""
    if warehouse_dir is None:
        return aggregate_brand_daily(Shop(spark, data_dir).events())
    return _read_stored_view(views.brand_daily_trends, spark, data_dir, warehouse_dir)


def funnel_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the sales funnel in stage order."""
    return reports.funnel_report(
        _read_stored_view(views.sales_funnel, spark, data_dir, warehouse_dir)
    )


FUNNEL_REPORT_SQL = f"""
SELECT event_type AS stage, {sql.STAGE_ORDER} AS stage_order, event_count, unique_users
FROM ({views.SALES_FUNNEL_SQL})
"""


def top_converting_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the top products by conversion rate, with display labels. ``limit`` must be 1 to 100."""
    product_conversion = _read_stored_view(
        views.product_conversion, spark, data_dir, warehouse_dir
    )
    return reports.top_converting_products(product_conversion, limit)


TOP_CONVERTING_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY conversion_rate DESC, total_purchases DESC, product_id)::INT
        AS list_position,
    product_id, product_name, category, brand, current_price::DOUBLE AS price, total_views AS views,
    total_carts AS carts, total_purchases AS purchases, conversion_rate::DOUBLE AS conversion_rate
FROM ({views.PRODUCT_CONVERSION_SQL}) JOIN ({PRODUCT_LABELS_SQL}) USING (product_id)
QUALIFY list_position <= 20
"""


def top_abandoned_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """Return the top products by abandoned cart count, with display labels. ``limit`` must be 1 to 100."""
    abandoned_carts = _read_stored_view(
        views.abandoned_carts, spark, data_dir, warehouse_dir
    )
    return reports.top_abandoned_products(abandoned_carts, limit)


TOP_ABANDONED_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY abandoned_count DESC, product_id)::INT AS list_position,
    product_id, product_name, category, brand, current_price::DOUBLE AS price,
    total_carts AS cart_adds, total_purchases AS purchases, abandoned_count AS abandonment_count,
    abandonment_rate::DOUBLE AS abandonment_rate
FROM ({views.ABANDONED_CARTS_SQL}) JOIN ({PRODUCT_LABELS_SQL}) USING (product_id)
QUALIFY list_position <= 20
"""


def session_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the comparison of purchasing and non-purchasing sessions in display order."""
    return reports.session_report(
        _read_stored_view(views.session_segments, spark, data_dir, warehouse_dir)
    )


SESSION_REPORT_SQL = f"""
SELECT user_type AS user_segment,
    list_position(['purchasers', 'non_purchasers', 'all_users'], user_type) AS segment_order,
    avg_session_duration_seconds::DOUBLE AS avg_session_duration_seconds,
    avg_events_per_session::DOUBLE AS avg_events_per_session,
    session_count AS total_sessions, user_count AS total_users
FROM ({views.SESSION_SEGMENTS_SQL})
"""


def brand_trend(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    brand: str = "QuelVorn",
    start: date | None = date(2019, 11, 1),
    end: date | None = date(2020, 2, 29),
) -> DataFrame:
    """Return one brand's daily metrics for a date range, with the record count and the dates covered."""
    trends = _read_stored_view(views.brand_daily_trends, spark, data_dir, warehouse_dir)
    return reports.with_trend_summary(
        reports.brand_trend(trends, brand, start, end), brand
    )


BRAND_TREND_SQL = f"""
SELECT date, brand, views, carts, purchases, revenue::DOUBLE AS revenue, unique_users,
    'QuelVorn' AS requested_brand, count(*) OVER () AS total_records,
    (min(date) OVER ())::VARCHAR AS date_range_start, (max(date) OVER ())::VARCHAR AS date_range_end
FROM ({views.BRAND_DAILY_TRENDS_SQL})
WHERE lower(brand) = 'quelvorn' AND date BETWEEN '2019-11-01' AND '2020-02-29'
"""


def top_brands(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top brands by purchase count, with their revenue."""
    return reports.top_brands(_get_trends(spark, data_dir, warehouse_dir), limit)


TOP_BRANDS_SQL = """
SELECT row_number() OVER (ORDER BY total_purchases DESC, brand)::INT AS list_position, *
FROM (SELECT brand, count(*) FILTER (event_type = 'purchase') AS total_purchases,
          sum(if(event_type = 'purchase', price, 0))::DECIMAL(20, 2) AS total_revenue
      FROM shop_events WHERE brand IS NOT NULL GROUP BY brand)
QUALIFY list_position <= 10
"""


def brand_purchase_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return total purchases per brand over the whole period."""
    return reports.brand_purchase_totals(_get_trends(spark, data_dir, warehouse_dir))


BRAND_PURCHASE_TOTALS_SQL = """
SELECT brand, count(*) FILTER (event_type = 'purchase') AS total_purchases
FROM shop_events WHERE brand IS NOT NULL GROUP BY brand
"""


def session_detail_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return per-segment metrics for the stored sessions, including revenue and duration in minutes."""
    sessions = open_seeded_warehouse(spark, data_dir, warehouse_dir, "sessions").read(
        "sessions"
    )
    return reports.session_detail_report(session_segments(sessions))


SESSION_DETAIL_REPORT_SQL = f"""
SELECT user_type, row_number() OVER (ORDER BY user_type)::INT AS list_position, user_count,
    session_count, avg_session_duration_seconds,
    {sql.ratio("avg_session_duration_seconds", "60")} AS avg_session_duration_minutes,
    avg_events_per_session, avg_revenue_per_session, total_revenue
FROM ({sql.segments("SELECT DISTINCT * FROM stored_sessions")})
"""

"""Jobs that replay recorded input through a streaming query and return its output table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import MonthRange
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.workspace import (
    EXPORT_PERIOD,
    open_warehouse,
    open_seeded_warehouse,
)
from shoptrail.schemas import FEED
from shoptrail.sources.shop import Shop
from shoptrail.sources.warehouse import MONTH, Warehouse
from shoptrail.streaming import ingest, totals, windows
from shoptrail.streaming.replay import (
    receipt_order,
    recorded_order,
    replay_exports,
    replay_feed,
)


def _replay(
    build_writer: Callable[[DataFrame, Warehouse], DataStreamWriter],
    replay_order: Column,
    data_dir: str,
    warehouse: Warehouse,
) -> None:
    recorded_feed = Shop(warehouse.spark, data_dir).feed()
    landing_dir = warehouse.folder / "inbox" / build_writer.__name__
    replay_feed(
        recorded_feed,
        replay_order,
        landing_dir.path,
        lambda feed: build_writer(feed, warehouse),
    )


def stream_csv_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: MonthRange = EXPORT_PERIOD,
) -> DataFrame:
    """Stream CSV files from a landing directory into the fact table, quarantining invalid lines."""
    csv_lines = Shop(spark, data_dir).csv_lines()
    warehouse = open_warehouse(spark, warehouse_dir)
    landing_dir = warehouse.folder / "inbox" / "csv_files"
    replay_exports(
        csv_lines,
        landing_dir.path,
        lambda lines: ingest.csv_files(lines, warehouse, period),
    )
    return ingest.file_progress(warehouse)


STREAM_CSV_FILES_SQL = f"""
SELECT file_name, count(*) - count(reject_reason) AS loaded_rows,
    count(reject_reason) AS rejected_rows,
    count(DISTINCT event_time[:7]) FILTER (reject_reason IS NULL) AS months
FROM ({sql.LINES_BY_POSITION}) GROUP BY file_name
"""


def stream_event_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each live feed event exactly once to the month-partitioned fact table."""
    warehouse = open_warehouse(spark, warehouse_dir)
    _replay(ingest.event_fact, recorded_order(), data_dir, warehouse)
    return warehouse.read("events").select(*FEED.names, MONTH)


STREAM_EVENT_FACT_SQL = f"SELECT *, {sql.MONTH} AS event_month FROM {sql.FEED_EVENTS}"


def stream_sales_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the sales funnel from the live feed."""
    warehouse = open_warehouse(spark, warehouse_dir)
    _replay(totals.sales_funnel, recorded_order(), data_dir, warehouse)
    return warehouse.read("live_sales_funnel")


STREAM_SALES_FUNNEL_SQL = sql.funnel(sql.FEED_EVENTS)


def stream_brand_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily brand trends from the live feed, correcting past days for late events."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, "brands")
    _replay(totals.brand_trends, recorded_order(), data_dir, warehouse)
    return warehouse.read("live_brand_trends").drop(MONTH)


STREAM_BRAND_TRENDS_SQL = sql.trends(sql.FEED_EVENTS)


def stream_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update a sessions table from the live feed."""
    warehouse = open_warehouse(spark, warehouse_dir)
    _replay(totals.session_table, recorded_order(), data_dir, warehouse)
    return totals.live_sessions(warehouse)


STREAM_SESSIONS_SQL = sql.sessions(sql.FEED_EVENTS)


def stream_product_counters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Increment the stored products' view, cart and purchase counters from the live feed."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, "products")
    _replay(totals.product_counters, recorded_order(), data_dir, warehouse)
    return totals.live_products(warehouse)


STREAM_PRODUCT_COUNTERS_SQL = f"""
SELECT DISTINCT product_id, live.category_id, live.brand_id, live.current_price,
    coalesce(kept.total_views, 0) + live.total_views AS total_views,
    coalesce(kept.total_carts, 0) + live.total_carts AS total_carts,
    coalesce(kept.total_purchases, 0) + live.total_purchases AS total_purchases
FROM stored_products AS kept JOIN ({sql.products_with_counters(sql.FEED_EVENTS)}) AS live USING (product_id)
"""

_ON_TIME_EVENTS = """(
    SELECT DISTINCT * FROM event_feed
    WHERE event_time BETWEEN received_at - INTERVAL 2 HOUR AND received_at + INTERVAL 2 HOUR)"""


def stream_cart_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each cart event with no matching purchase in the following hour."""
    warehouse = open_warehouse(spark, warehouse_dir)
    _replay(windows.cart_alerts, receipt_order(), data_dir, warehouse)
    return windows.all_cart_alerts(warehouse)


STREAM_CART_ALERTS_SQL = f"""
SELECT event_id, user_id, product_id, event_time AS cart_time, price FROM {_ON_TIME_EVENTS} AS cart
WHERE event_type = 'cart' AND NOT EXISTS (
    FROM {_ON_TIME_EVENTS}
    WHERE event_type = 'purchase' AND user_id = cart.user_id AND product_id = cart.product_id
        AND event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 60 MINUTE)
"""


def stream_trending_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every 15 minutes."""
    warehouse = open_warehouse(spark, warehouse_dir)
    _replay(windows.trending_products, receipt_order(), data_dir, warehouse)
    return warehouse.read("trending_products").drop(MONTH)


STREAM_TRENDING_PRODUCTS_SQL = f"""
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT
        AS list_position,
    product_id, count(*) AS views
FROM (SELECT product_id, time_bucket(INTERVAL 15 MINUTE, event_time)
          - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {_ON_TIME_EVENTS} WHERE event_type = 'view')
GROUP BY window_start, product_id QUALIFY list_position <= 5
"""


def stream_visits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's events into visits, emitting each visit after 30 minutes of inactivity."""
    warehouse = open_warehouse(spark, warehouse_dir)
    _replay(windows.visits, receipt_order(), data_dir, warehouse)
    return windows.all_visits(warehouse)


STREAM_VISITS_SQL = (
    f"SELECT * EXCLUDE (visit_no, tokens) FROM ({sql.visits(_ON_TIME_EVENTS)})"
)

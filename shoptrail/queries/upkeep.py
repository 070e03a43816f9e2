"""Ingestion, repair and maintenance jobs for a persistent warehouse."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import MonthRange, timestamp_literal
from shoptrail.operators.facts import FILLED_FLAGS, fill_labels, with_month
from shoptrail.plans import ingest, upkeep
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.workspace import (
    EXPORT_PERIOD,
    resolve_exports,
    input_name,
    open_warehouse,
    open_seeded_warehouse,
    open_with_fact_table,
)
from shoptrail.schemas import BRANDS
from shoptrail.sources.shop import Shop
from shoptrail.sources.warehouse import MONTH

log = logging.getLogger(__name__)


def ingest_new_exports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: MonthRange = EXPORT_PERIOD,
) -> DataFrame:
    """Append CSV files that have not been ingested yet and return each month's row count and top brand."""
    shop = Shop(spark, data_dir)
    brands = (
        shop.brands()
        if shop.has("stored_brands")
        else spark.createDataFrame([], BRANDS)
    )
    warehouse = open_warehouse(spark, warehouse_dir, brands=brands)
    return ingest.ingest_exports(resolve_exports(spark, data_dir), warehouse, period)


def compact_events(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Compact the fact table's small files. ``warehouse_dir`` defaults to ``data_dir``."""
    return upkeep.compact_events(
        open_warehouse(spark, warehouse_dir or data_dir), months
    )


def erase_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    last_seen_before: date = date(2019, 9, 1),
    requests: str | None = None,
) -> DataFrame:
    """Delete users last seen before a date, or those listed in a Parquet table, with their sessions and events."""
    warehouse = open_with_fact_table(
        spark, data_dir, warehouse_dir, "users", "sessions", "products"
    )
    inactive_users = warehouse.read("users").filter(
        F.col("last_seen") < timestamp_literal(last_seen_before)
    )
    erasure_report = upkeep.erase_users(
        spark.read.parquet(requests) if requests else inactive_users, warehouse
    )
    return erasure_report.withColumn("table_name", input_name("table_name"))


ERASE_USERS_SQL = f"""
WITH users AS (SELECT DISTINCT *, last_seen < '2019-09-01' AS erased FROM stored_users),
sessions AS (SELECT DISTINCT *, user_id IN (SELECT user_id FROM users WHERE erased) AS erased FROM stored_sessions),
events AS (
    SELECT *, user_id IN (SELECT user_id FROM users WHERE erased)
        OR user_id IS NULL AND session_id IN (SELECT session_id FROM sessions WHERE erased) AS erased
    FROM keyed_events),
products AS (
    SELECT DISTINCT *, list_sum([total_views, total_carts, total_purchases]) AS amount,
        list_sum([total_views - coalesce(views, 0), total_carts - coalesce(carts, 0),
                  total_purchases - coalesce(purchases, 0)]) AS remainder
    FROM stored_products
    LEFT JOIN (SELECT product_id, {sql.stage_counts()} FROM events WHERE erased GROUP BY 1) USING (product_id)),
entries AS (
    SELECT 'stored_users' AS name, erased, total_events::DECIMAL(22, 2) AS amount, amount AS remainder FROM users
    UNION ALL SELECT 'stored_sessions', erased, event_count, event_count FROM sessions
    UNION ALL SELECT 'keyed_events', erased, price, price FROM events
    UNION ALL SELECT 'stored_products', false, amount::BIGINT, remainder::BIGINT FROM products)
SELECT table_name, count(name) AS rows_before, count(name) FILTER (erased IS NOT TRUE) AS rows_after,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_before,
    coalesce(sum(remainder) FILTER (erased IS NOT TRUE), 0)::DECIMAL(22, 2) AS total_after
FROM (SELECT unnest(['stored_users', 'stored_sessions', 'keyed_events', 'stored_products']) AS table_name)
LEFT JOIN entries ON name = table_name GROUP BY table_name
"""


def fill_event_labels(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write ``filled_events``, imputing missing brands and category codes from the product's other events."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, "events")
    filled_events = warehouse.replace(
        "filled_events", with_month(fill_labels(warehouse.read("events")))
    )
    count_exprs = (
        expr
        for label_col, flag_col in FILLED_FLAGS.items()
        for expr in (
            F.count_if(flag_col).alias(flag_col),
            F.count_if(F.isnull(label_col)).alias(f"{label_col}_missing"),
        )
    )
    log.info(
        "filled labels: %s",
        warehouse.replace("fill_report", filled_events.agg(*count_exprs))
        .first()
        .asDict(),
    )
    return filled_events.drop(MONTH)


def _filled_sql(label_col: str) -> str:
    return f"""coalesce(nullif({label_col}, ''),
        (min({{'age': -epoch_us(event_time), 'text': {label_col}}}) FILTER ({label_col} <> '')
            OVER (PARTITION BY product_id ORDER BY event_time)).text,
        (min({{'time': event_time, 'text': {label_col}}}) FILTER ({label_col} <> '') OVER (PARTITION BY product_id)).text)"""


FILL_EVENT_LABELS_SQL = f"""
SELECT event_time, event_type, product_id, new_code AS category_code, new_brand AS brand, price, user_id, user_session,
    new_brand IS DISTINCT FROM nullif(brand, '') AS brand_filled,
    new_code IS DISTINCT FROM nullif(category_code, '') AS category_filled
FROM (SELECT *, {_filled_sql("brand")} AS new_brand, {_filled_sql("category_code")} AS new_code FROM shop_events)
"""

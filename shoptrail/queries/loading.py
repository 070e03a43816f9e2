"""Jobs that load CSV exports and staged events into the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import MonthRange
from shoptrail.operators import facts
from shoptrail.plans import build, dimensions, loading
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.workspace import (
    EXPORT_PERIOD,
    open_with_previous_lookups,
    resolve_exports,
    open_warehouse,
    open_seeded_warehouse,
)
from shoptrail.sources.exports import CsvExports, archived_data_lines
from shoptrail.sources.shop import Shop
from shoptrail.sources.warehouse import MONTH


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: MonthRange = EXPORT_PERIOD,
) -> DataFrame:
    """Build all tables and views from the valid CSV exports, and report their row counts and event totals."""
    warehouse = open_with_previous_lookups(spark, data_dir, warehouse_dir)
    return build.build_warehouse(resolve_exports(spark, data_dir), warehouse, period)


BUILD_WAREHOUSE_SQL = f"""
WITH lines AS ({sql.LINES_BY_POSITION}),
loaded AS (
    SELECT {sql.TYPED_COLUMNS} FROM lines
    WHERE file_name NOT IN (SELECT file_name FROM lines WHERE reject_reason IS NOT NULL)),
products AS (SELECT {sql.stage_counts()} FROM loaded GROUP BY product_id)
SELECT 'events' AS table_name, count(*) AS row_count, count(*) AS event_total FROM loaded
UNION ALL SELECT 'brands', count(DISTINCT brand), NULL FROM loaded
UNION ALL SELECT 'categories', count(DISTINCT category_code) + 1, NULL FROM loaded
UNION ALL SELECT 'users', count(DISTINCT user_id), count(*) FROM loaded
UNION ALL SELECT 'products', count(DISTINCT product_id), count(*) FILTER ({sql.IS_STAGE}) FROM loaded
UNION ALL SELECT 'sessions', count(DISTINCT (user_session, user_id)), count(*)
    FROM loaded WHERE user_session IS NOT NULL
UNION ALL SELECT 'sales_funnel', count(DISTINCT event_type), count(*) FROM loaded WHERE {sql.IS_STAGE}
UNION ALL SELECT 'product_conversion', least(count(*), 1000), NULL FROM products WHERE views >= 100
UNION ALL SELECT 'abandoned_carts', least(count(*), 1000), NULL FROM products WHERE carts > 10
UNION ALL SELECT 'session_segments', 3, NULL
UNION ALL SELECT 'brand_daily_trends', count(DISTINCT (event_time::DATE, brand)),
    count(*) FILTER ({sql.IS_STAGE}) FROM loaded WHERE brand IS NOT NULL
"""


def load_csv_strict(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Stage the exports by column position, rejecting any file with a malformed line, and report row counts per file."""
    return loading.load_strict(
        resolve_exports(spark, data_dir, names), open_warehouse(spark, warehouse_dir)
    )


LOAD_CSV_STRICT_SQL = f"""
SELECT file_name, count(line_no) AS data_lines, count(format_fault) AS bad_lines,
    bad_lines = 0 AS accepted, if(accepted, data_lines, 0) AS loaded_rows
FROM (SELECT DISTINCT file_name FROM csv_lines)
LEFT JOIN ({sql.LINES_BY_POSITION}) USING (file_name)
GROUP BY file_name
"""


def load_csv_lenient(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage every parseable line using its file's header, converting missing-value tokens to null."""
    return loading.load_lenient(
        resolve_exports(spark, data_dir), open_warehouse(spark, warehouse_dir)
    )


LOAD_CSV_LENIENT_SQL = sql.ROWS_BY_HEADER


def validate_csv_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: MonthRange = EXPORT_PERIOD,
) -> DataFrame:
    """Quarantine and return the CSV lines that fail fact table validation, with the reject reason."""
    shop = Shop(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    if not shop.has("csv_lines"):
        # Input splits have no line numbers, so lines are identified by their text instead.
        return loading.quarantine_lines(
            CsvExports(spark, data_dir).data_lines(), warehouse, period
        )
    lines = archived_data_lines(shop.csv_lines())
    return loading.quarantine_lines(lines, warehouse, period).drop("line_text")


VALIDATE_CSV_LINES_SQL = f"""
SELECT file_name, line_no, reject_reason FROM ({sql.LINES_BY_POSITION})
WHERE reject_reason IS NOT NULL
"""


def load_event_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    period: MonthRange = EXPORT_PERIOD,
) -> DataFrame:
    """Load the staged events into the month-partitioned fact table, and report row counts per month."""
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, "staging")
    return loading.load_event_fact(warehouse.read("staging"), warehouse, period)


LOAD_EVENT_FACT_SQL = f"""
WITH staged AS (
    SELECT if({sql.MONTH} BETWEEN '2019-10' AND '2020-04', {sql.MONTH}, 'outside') AS label
    FROM shop_events)
SELECT event_month, count(label) AS staged_rows,
    if(EXISTS (FROM staged WHERE label = 'outside'), 0, count(label)) AS loaded_rows
FROM (SELECT unnest({[*EXPORT_PERIOD.months, "outside"]}) AS event_month)
LEFT JOIN staged ON label = event_month
GROUP BY event_month
"""


def load_dimensions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the four dimensions from the parseable CSV lines, and report their key ranges."""
    warehouse = open_with_previous_lookups(spark, data_dir, warehouse_dir)
    staging = loading.load_lenient(resolve_exports(spark, data_dir), warehouse)
    return dimensions.replace_dimensions(staging, warehouse)


LOAD_DIMENSIONS_SQL = f"""
WITH staged AS ({sql.ROWS_BY_HEADER})
SELECT 'users' AS table_name, count(DISTINCT user_id) AS row_count,
    min(user_id) AS lowest_id, max(user_id) AS highest_id FROM staged
UNION ALL SELECT 'products', count(DISTINCT product_id), min(product_id), max(product_id) FROM staged
UNION ALL SELECT 'brands', count(DISTINCT brand), if(count(brand) > 0, 1, NULL),
    nullif(count(DISTINCT brand), 0) FROM staged
UNION ALL SELECT 'categories', count(DISTINCT category_code) + 1, 1,
    count(DISTINCT category_code) + 1 FROM staged
"""


def scan_months(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Sequence[str] = ("2019-11", "2020-02"),
) -> DataFrame:
    """Write the events partitioned by month, then read the given months using partition pruning."""
    warehouse = open_warehouse(spark, warehouse_dir)
    loading.write_events(Shop(spark, data_dir).events(), warehouse)
    return loading.scan_months(warehouse, months)


SCAN_MONTHS_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, {sql.MONTH} AS event_month FROM shop_events
WHERE {sql.MONTH} IN ('2019-11', '2020-02')
"""


def reload_month(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    month: str = "2019-11",
) -> DataFrame:
    """Overwrite one month's fact table partition from the CSV exports, and report monthly row counts before and after."""
    warehouse = open_warehouse(spark, warehouse_dir)
    if not warehouse.table("events").exists():
        loading.write_events(Shop(spark, data_dir).events(), warehouse)
    return loading.reload_month(resolve_exports(spark, data_dir), warehouse, month)


RELOAD_MONTH_SQL = f"""
WITH reloaded AS (
    SELECT event_time, event_type, price FROM shop_events WHERE {sql.MONTH} <> '2019-11'
    UNION ALL
    SELECT event_time, event_type, price FROM ({sql.ROWS_BY_HEADER}) WHERE {sql.MONTH} = '2019-11')
SELECT event_month, coalesce(old_rows, 0) AS rows_before, coalesce(new_rows, 0) AS rows_after,
    coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue_after
FROM (SELECT {sql.MONTH} AS event_month, count(*) AS old_rows FROM shop_events GROUP BY 1)
FULL JOIN (SELECT {sql.MONTH} AS event_month, count(*) AS new_rows, {sql.REVENUE} AS revenue
           FROM reloaded GROUP BY 1) USING (event_month)
"""


def normalized_events(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the events as a normalized fact table, replacing category, brand and session strings with ids."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, "events", "brands", "categories"
    )
    keyed_events = facts.normalized_events(
        *map(warehouse.read, ("events", "brands", "categories"))
    )
    return warehouse.replace("keyed_events", facts.with_month(keyed_events)).drop(MONTH)

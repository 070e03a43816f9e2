"""Data quality jobs for the events and the warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import MonthRange
from shoptrail.operators import audits, quality
from shoptrail.plans import upkeep
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.workspace import (
    EXPORT_PERIOD,
    SEED_SOURCES,
    input_name,
    open_seeded_warehouse,
    open_with_fact_table,
)
from shoptrail.sources.shop import Shop
from shoptrail.streaming.feed import MAX_CLOCK_SKEW

# Skip deduplication so that key checks can detect duplicate rows.
_AS_STORED = {
    **SEED_SOURCES,
    **{
        name: partial(SEED_SOURCES[name], repeats=True)
        for name in ("products", "users", "sessions")
    },
}


def audit_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit unique keys, foreign keys and totals, store the result, and return counters that differ from a recount."""
    mismatches = upkeep.audit(
        open_with_fact_table(
            spark, data_dir, warehouse_dir, *quality.UNIQUE_KEYS, sources=_AS_STORED
        )
    )
    return mismatches.withColumn("table_name", input_name("table_name"))


AUDIT_WAREHOUSE_SQL = " UNION ALL ".join(
    f"""SELECT DISTINCT '{table}' AS table_name, {key} AS row_id, '{counter}' AS counter_name,
        {counter}::DECIMAL(22, 2) AS stored_value,
        (SELECT {recount} WHERE {key} = kept.{key})::DECIMAL(22, 2) AS recounted_value
    FROM {table} AS kept WHERE {counter} IS DISTINCT FROM (SELECT {recount} WHERE {key} = kept.{key})"""
    for table, key, counter, recount in [
        (
            "stored_products",
            "product_id",
            "total_views",
            "count(*) FILTER (event_type = 'view') FROM keyed_events",
        ),
        (
            "stored_products",
            "product_id",
            "total_carts",
            "count(*) FILTER (event_type = 'cart') FROM keyed_events",
        ),
        *(
            (
                table,
                key,
                "total_purchases",
                "count(*) FILTER (event_type = 'purchase') FROM keyed_events",
            )
            for table, key in (
                ("stored_products", "product_id"),
                ("stored_users", "user_id"),
            )
        ),
        ("stored_users", "user_id", "total_events", "count(*) FROM keyed_events"),
        (
            "stored_users",
            "user_id",
            "total_sessions",
            "count(DISTINCT session_id) FROM stored_sessions",
        ),
        ("stored_sessions", "session_id", "event_count", "count(*) FROM keyed_events"),
        (
            "stored_sessions",
            "session_id",
            "total_revenue",
            f"{sql.REVENUE} FROM keyed_events",
        ),
    ]
)


def key_violations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find duplicate or null keys in the stored tables, which do not enforce key constraints."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, *quality.UNIQUE_KEYS, sources=_AS_STORED
    )
    violations = quality.check_keys(
        {name: warehouse.read(name) for name in quality.UNIQUE_KEYS}
    )
    return violations.withColumn("table_name", input_name("table_name"))


KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, {key}::VARCHAR AS key_value,
        count(*) AS row_count FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in [
        ("stored_brands", "brand_id"),
        ("stored_brands", "brand_name"),
        ("stored_categories", "category_id"),
        ("stored_products", "product_id"),
        ("stored_users", "user_id"),
        ("stored_sessions", "session_id"),
    ]
)


def orphan_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find foreign keys in sessions, products and the fact table that have no parent row."""
    warehouse = open_with_fact_table(
        spark, data_dir, warehouse_dir, *quality.UNIQUE_KEYS, sources=_AS_STORED
    )
    orphans = quality.check_foreign_keys(upkeep.read_keyed_tables(warehouse))
    return orphans.withColumn("child_table", input_name("child_table"))


ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS key_column, {key} AS missing_id,
        count(*) AS row_count FROM {child} ANTI JOIN {parent} USING ({key})
        WHERE {key} IS NOT NULL GROUP BY {key}"""
    for child, key, parent in [
        ("stored_sessions", "user_id", "stored_users"),
        ("stored_products", "category_id", "stored_categories"),
        ("stored_products", "brand_id", "stored_brands"),
        ("keyed_events", "product_id", "stored_products"),
        ("keyed_events", "category_id", "stored_categories"),
        ("keyed_events", "brand_id", "stored_brands"),
        ("keyed_events", "user_id", "stored_users"),
        ("keyed_events", "session_id", "stored_sessions"),
    ]
)


def counter_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum the stored product and user counters, to reconcile the two tables after an update."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, "products", "users"
    )
    return audits.counter_totals(warehouse.read("products"), warehouse.read("users"))


COUNTER_TOTALS_SQL = """
SELECT *, product_purchases - user_purchases AS purchase_gap
FROM (SELECT count(*) AS product_count, coalesce(sum(total_views), 0)::BIGINT AS product_views,
          coalesce(sum(total_carts), 0)::BIGINT AS product_carts,
          coalesce(sum(total_purchases), 0)::BIGINT AS product_purchases
      FROM (SELECT DISTINCT * FROM stored_products))
POSITIONAL JOIN (
    SELECT count(*) AS user_count, coalesce(sum(total_sessions), 0)::BIGINT AS user_sessions,
        coalesce(sum(total_events), 0)::BIGINT AS user_events,
        coalesce(sum(total_purchases), 0)::BIGINT AS user_purchases,
        count(*) FILTER (total_purchases > 0) AS users_with_purchases
    FROM (SELECT DISTINCT * FROM stored_users))
"""


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct brands, categories, users and products, and null values, per month."""
    return audits.event_profile(Shop(spark, data_dir).events())


EVENT_PROFILE_SQL = f"""
SELECT coalesce(month, 'all') AS event_month, count(*) AS row_count,
    count(DISTINCT brand) AS brands, count(DISTINCT category_code) AS categories,
    count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
    count(*) - count(brand) AS null_brands, count(*) - count(category_code) AS null_categories,
    count(*) - count(price) AS null_prices, count(*) - count(user_session) AS null_sessions
FROM (SELECT *, {sql.MONTH} AS month FROM shop_events) GROUP BY ROLLUP (month)
"""


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate counts and amounts, since the load does not deduplicate."""
    return audits.duplicate_events(Shop(spark, data_dir).events())


DUPLICATE_EVENTS_SQL = f"""
SELECT {sql.MONTH} AS event_month, event_type, sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows, row_count - distinct_rows AS surplus_rows, max(copies) AS most_copies,
    coalesce(sum(price * (copies - 1)), 0)::DECIMAL(20, 2) AS surplus_amount
FROM (SELECT *, count(*) AS copies FROM shop_events GROUP BY ALL) GROUP BY 1, 2
"""


def dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events' distinct brands, category codes, users and products, to size a load."""
    return audits.dimension_counts(Shop(spark, data_dir).events())


DIMENSION_COUNTS_SQL = f"""
SELECT brands, categories, users, products FROM ({EVENT_PROFILE_SQL}) WHERE event_month = 'all'
"""


def validate_events(
    spark: SparkSession, data_dir: str, period: MonthRange = EXPORT_PERIOD
) -> DataFrame:
    """Validate typed staging rows against the fact table's constraints, and count the results per month."""
    return audits.validation_result_counts(
        quality.validate_events(Shop(spark, data_dir).events(), period)
    )


VALIDATE_EVENTS_SQL = f"""
SELECT {sql.MONTH} AS event_month, CASE {sql.VALUE_REJECT_CASES}
        WHEN {sql.MONTH} NOT BETWEEN '2019-10' AND '2020-04' THEN 'out_of_range' ELSE 'sound'
    END AS verdict, count(*) AS row_count
FROM shop_events GROUP BY 1, 2
"""


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """List prices that are non-positive or at least `factor` times off the monthly mode, with their revenue impact."""
    return audits.price_outliers(Shop(spark, data_dir).events(), factor)


PRICE_OUTLIERS_SQL = f"""
WITH prices AS (
    SELECT product_id, {sql.MONTH} AS event_month, price, count(*) AS event_count,
        count(*) FILTER (event_type = 'purchase') AS purchases
    FROM shop_events WHERE price IS NOT NULL GROUP BY 1, 2, 3)
SELECT product_id, event_month, price, usual_price,
    CASE WHEN price <= 0 THEN 'not_positive' WHEN price >= 10 * usual_price THEN 'too_high'
        WHEN 10 * price <= usual_price THEN 'too_low' END AS fault,
    event_count, purchases, ((price - usual_price) * purchases)::DECIMAL(20, 2) AS excess_revenue
FROM prices
LEFT JOIN (SELECT product_id, event_month, first(price ORDER BY event_count DESC, price) AS usual_price
           FROM prices WHERE price > 0 GROUP BY 1, 2) USING (product_id, event_month)
WHERE fault IS NOT NULL
"""


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions that cross a month boundary; their stored duration covers only the longest segment."""
    return audits.split_sessions(Shop(spark, data_dir).events())


SPLIT_SESSIONS_SQL = f"""
SELECT session_id, user_id, months, session_duration_seconds AS stored_seconds, span_seconds, event_count
FROM ({sql.sessions()})
JOIN (SELECT {sql.SESSION_ID} AS session_id, user_id, count(DISTINCT {sql.MONTH}) AS months,
          (epoch_us(max(event_time)) - epoch_us(min(event_time)) + 500000) // 1000000 AS span_seconds
      FROM shop_events GROUP BY user_session, user_id) USING (session_id, user_id)
WHERE months > 1
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed lateness and redeliveries, to show what the windowed streams drop."""
    return audits.feed_lateness(Shop(spark, data_dir).feed(), MAX_CLOCK_SKEW)


FEED_LATENESS_SQL = f"""
SELECT received_at::DATE AS date, count(DISTINCT event_id) AS event_count,
    count(*) - event_count AS redeliveries, count(DISTINCT event_id) FILTER (delay < 0) AS future_events,
    count(DISTINCT event_id) FILTER (abs(delay) > 7200000000) AS untimely_events,
    count(DISTINCT event_id) FILTER ({sql.MONTH} < strftime(received_at, '%Y-%m')) AS past_month_events,
    max(delay) // 1000000 AS longest_delay_seconds
FROM (SELECT *, epoch_us(received_at) - epoch_us(event_time) AS delay FROM event_feed) GROUP BY 1
"""

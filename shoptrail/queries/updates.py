"""Jobs that rebuild or incrementally update sessions and counters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sessions
from shoptrail.plans import build, loading, reporting, updates
from shoptrail.plans.deliveries import Delivery
from shoptrail.queries import shared_sql as sql
from shoptrail.queries.dimensions import EXTEND_LOOKUP_KEYS_SQL, PRODUCT_ATTRIBUTES_SQL
from shoptrail.queries.workspace import open_seeded_warehouse
from shoptrail.sources.shop import Shop


def _build_delivery(spark: SparkSession, data_dir: str, batch: str | None) -> Delivery:
    events = Shop(spark, data_dir).events()
    return Delivery.named(events, batch) if batch else Delivery.of_files(events)


def monthly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial aggregates per session and month that are merged into the sessions table."""
    return sessions.monthly_sessions(Shop(spark, data_dir).events())


MONTHLY_SESSIONS_SQL = sql.partial_sessions()


def build_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the sessions table from the events, merging each session's monthly partial aggregates."""
    return updates.rebuild_sessions(
        open_seeded_warehouse(spark, data_dir, warehouse_dir, "events")
    )


BUILD_SESSIONS_SQL = sql.sessions()


def merge_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert sessions from newly loaded months into the sessions table, processing each month once."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, "events", "sessions"
    )
    return updates.merge_sessions(warehouse, months)


MERGE_SESSIONS_SQL = f"""
SELECT session_id, coalesce(min(user_id) FILTER (event_month IS NULL), min(user_id)) AS user_id,
    {sql.SESSION_MERGE_AGGREGATES}
FROM (SELECT DISTINCT * FROM stored_sessions UNION ALL BY NAME {sql.partial_sessions()})
GROUP BY session_id
"""


def update_product_counters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute the stored products' view, cart and purchase totals from scratch."""
    return updates.recount_products(
        open_seeded_warehouse(spark, data_dir, warehouse_dir, "events", "products")
    )


UPDATE_PRODUCT_COUNTERS_SQL = sql.products_with_counters()


def update_user_counters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute the stored users' session, event and purchase totals from scratch."""
    return updates.recount_users(
        open_seeded_warehouse(spark, data_dir, warehouse_dir, "events", "users")
    )


UPDATE_USER_COUNTERS_SQL = """
SELECT user_id, first_seen, last_seen, count(DISTINCT user_session) AS total_sessions,
    count(event_type) AS total_events, count(*) FILTER (event_type = 'purchase') AS total_purchases
FROM (SELECT DISTINCT user_id, first_seen, last_seen FROM stored_users)
LEFT JOIN shop_events USING (user_id)
GROUP BY 1, 2, 3
"""


def user_session_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recompute the stored users' session totals from the sessions table, without scanning events."""
    return updates.recount_user_sessions(
        open_seeded_warehouse(spark, data_dir, warehouse_dir, "users", "sessions")
    )


USER_SESSION_COUNTS_SQL = """
SELECT DISTINCT * REPLACE (
    (SELECT count(DISTINCT session_id) FROM stored_sessions WHERE user_id = u.user_id) AS total_sessions)
FROM stored_users AS u
"""


def user_event_counters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Increment the stored users' event and purchase totals with new events from the feed."""
    return updates.add_user_events(
        Shop(spark, data_dir).feed(),
        open_seeded_warehouse(spark, data_dir, warehouse_dir, "users"),
    )


USER_EVENT_COUNTERS_SQL = f"""
SELECT DISTINCT user_id, first_seen, last_seen, total_sessions,
    coalesce(total_events, 0) + coalesce(events, 0) AS total_events,
    coalesce(total_purchases, 0) + coalesce(purchases, 0) AS total_purchases
FROM stored_users
LEFT JOIN (SELECT user_id, count(*) AS events, {sql.stage_counts()} FROM {sql.FEED_EVENTS} GROUP BY 1)
    USING (user_id)
"""


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Upsert users from the events idempotently, tracking input by file content or by batch name if given."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, "users", "sessions"
    )
    return updates.upsert_users(_build_delivery(spark, data_dir, batch), warehouse)


UPSERT_USERS_SQL = f"""
SELECT user_id, least(first_seen, first_time) AS first_seen,
    greatest(last_seen, last_time) AS last_seen,
    coalesce(total_sessions, 0) + coalesce(sessions, 0) AS total_sessions,
    coalesce(total_events, 0) + coalesce(events, 0) AS total_events,
    coalesce(total_purchases, 0) + coalesce(purchases, 0) AS total_purchases
FROM (SELECT DISTINCT * FROM stored_users)
FULL JOIN (
    SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time,
        count(DISTINCT user_session) FILTER (known_id IS NULL) AS sessions,
        count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases
    FROM shop_events
    LEFT JOIN (SELECT DISTINCT session_id AS known_id FROM stored_sessions)
        ON known_id = {sql.SESSION_ID}
    GROUP BY user_id) USING (user_id)
"""


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Upsert products from the events idempotently, incrementing counters and inserting new products."""
    warehouse = open_seeded_warehouse(
        spark, data_dir, warehouse_dir, "products", "brands", "categories"
    )
    return updates.upsert_products(_build_delivery(spark, data_dir, batch), warehouse)


UPSERT_PRODUCTS_SQL = f"""
WITH products AS (
    SELECT DISTINCT * FROM stored_products
    UNION ALL
    SELECT product_id, coalesce(
            (SELECT min(category_id) FROM stored_categories WHERE category_code = added.category_code),
            (SELECT min(category_id) FROM stored_categories WHERE category_code IS NULL)),
        (SELECT min(brand_id) FROM stored_brands WHERE brand_name = brand), price, 0, 0, 0
    FROM ({PRODUCT_ATTRIBUTES_SQL}) AS added ANTI JOIN stored_products USING (product_id))
SELECT product_id, category_id, brand_id, current_price,
    coalesce(total_views, 0) + coalesce(views, 0) AS total_views,
    coalesce(total_carts, 0) + coalesce(carts, 0) AS total_carts,
    coalesce(total_purchases, 0) + coalesce(purchases, 0) AS total_purchases
FROM products
LEFT JOIN (SELECT product_id, {sql.stage_counts()} FROM shop_events GROUP BY 1) USING (product_id)
"""


def extend_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Run the monthly incremental load: update all tables, materialize the views and return per-table totals."""
    tables = ("brands", "categories", "products", "users", "sessions")
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, *tables)
    return build.extend_warehouse(_build_delivery(spark, data_dir, batch), warehouse)


EXTEND_WAREHOUSE_SQL = f"""
WITH lookups AS ({EXTEND_LOOKUP_KEYS_SQL}), catalog AS ({UPSERT_PRODUCTS_SQL})
SELECT table_name, row_count, event_total::BIGINT AS event_total FROM (
    SELECT 'events' AS table_name, count(*) AS row_count, count(*) AS event_total FROM shop_events
    UNION ALL SELECT 'brands', count(*), NULL FROM lookups WHERE lookup_name = 'brand'
    UNION ALL SELECT 'categories', count(*), NULL FROM lookups WHERE lookup_name = 'category'
    UNION ALL SELECT 'users', count(*), coalesce(sum(total_events), 0) FROM ({UPSERT_USERS_SQL})
    UNION ALL SELECT 'sessions', count(*), coalesce(sum(event_count), 0) FROM ({MERGE_SESSIONS_SQL})
    UNION ALL SELECT 'products', count(*), coalesce(sum(total_views + total_carts + total_purchases), 0)
        FROM catalog
    UNION ALL SELECT 'sales_funnel', count(*), coalesce(sum(event_count), 0) FROM ({sql.funnel()})
    UNION ALL SELECT 'product_conversion', least(count(*), 1000), NULL FROM catalog WHERE total_views >= 100
    UNION ALL SELECT 'abandoned_carts', least(count(*), 1000), NULL FROM catalog WHERE total_carts > 10
    UNION ALL SELECT 'session_segments', 3, NULL
    UNION ALL SELECT 'brand_daily_trends', count(*), coalesce(sum(views + carts + purchases), 0)
        FROM ({sql.trends()}))
"""


def refresh_touched_brand_days(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the feed to the fact table and refresh trends for only the affected (date, brand) pairs."""
    shop = Shop(spark, data_dir)
    warehouse = open_seeded_warehouse(spark, data_dir, warehouse_dir, "brands")
    if not warehouse.table("events").exists():
        loading.write_events(shop.events(), warehouse)
    if not warehouse.table("brand_daily_trends").exists():
        reporting.store_view(warehouse, "brand_daily_trends")
    return updates.refresh_touched_brand_days(shop.feed(), warehouse)


REFRESH_TOUCHED_BRAND_DAYS_SQL = f"""
SELECT *, NOT EXISTS (
    FROM shop_events WHERE event_time::DATE = trend.date AND brand = trend.brand) AS is_new
FROM ({sql.trends(sql.ALL_EVENTS)}) AS trend
WHERE EXISTS (FROM event_feed WHERE event_time::DATE = trend.date AND brand = trend.brand)
"""

"""User behaviour jobs: journeys, visits, traffic and retention."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import audience, journeys, traffic
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.shop import Shop


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered view, cart and purchase funnel, matching events by session and product."""
    return journeys.ordered_funnel(Shop(spark, data_dir).events())


_JOURNEY_JOIN_CONDITION = "e.user_id = j.user_id AND e.user_session = j.user_session AND e.product_id = j.product_id"

ORDERED_FUNNEL_SQL = f"""
WITH viewed AS (
    SELECT user_id, user_session, product_id, min(event_time) AS view_time FROM shop_events
    WHERE event_type = 'view' AND user_session IS NOT NULL GROUP BY ALL),
carted AS (
    SELECT *, (SELECT min(event_time) FROM shop_events AS e
        WHERE {_JOURNEY_JOIN_CONDITION} AND event_type = 'cart' AND event_time >= view_time) AS cart_time
    FROM viewed AS j),
bought AS (
    SELECT *, (SELECT min(event_time) FROM shop_events AS e
        WHERE {_JOURNEY_JOIN_CONDITION} AND event_type = 'purchase' AND event_time >= cart_time) AS buy_time
    FROM carted AS j)
SELECT strftime(view_time, '%Y-%m') AS event_month, count(*) AS viewed, count(cart_time) AS carted,
    count(buy_time) AS purchased, {sql.ratio("100 * purchased", "viewed")} AS conversion_rate
FROM bought GROUP BY 1
"""


def cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List carts abandoned in their session, and whether the user bought the product within a week."""
    return journeys.cart_recovery(Shop(spark, data_dir).events())


CART_RECOVERY_SQL = f"""
SELECT *,
    (SELECT max(price) FROM shop_events AS e
     WHERE {_JOURNEY_JOIN_CONDITION} AND event_type = 'cart' AND event_time = cart_time) AS cart_price,
    (SELECT min(event_time) FROM shop_events AS e
     WHERE e.user_id = j.user_id AND e.product_id = j.product_id AND event_type = 'purchase'
        AND event_time BETWEEN cart_time AND cart_time + INTERVAL 168 HOUR) AS recovered_at
FROM (SELECT user_id, user_session, product_id, max(event_time) AS cart_time FROM shop_events
      WHERE event_type = 'cart' AND user_session IS NOT NULL GROUP BY ALL) AS j
WHERE NOT EXISTS (
    FROM shop_events AS e
    WHERE {_JOURNEY_JOIN_CONDITION} AND event_type = 'purchase' AND event_time >= cart_time)
"""


def purchase_last_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the buyer's prior views of the product and the last viewed price."""
    return journeys.purchase_last_view(Shop(spark, data_dir).events())


PURCHASE_LAST_VIEW_SQL = """
SELECT p.user_id, p.product_id, p.event_time AS purchase_time, p.price,
    count(v.event_time) AS prior_views, min(v.event_time) AS first_view_time,
    max(v.event_time) AS last_view_time,
    first(v.price ORDER BY v.event_time DESC, v.price NULLS LAST) AS last_view_price
FROM (SELECT *, row_number() OVER () AS row_id FROM shop_events WHERE event_type = 'purchase') AS p
LEFT JOIN (FROM shop_events WHERE event_type = 'view') AS v
    ON v.user_id = p.user_id AND v.product_id = p.product_id AND v.event_time <= p.event_time
GROUP BY row_id, 1, 2, 3, 4
"""


def landing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, bounces and revenue by landing product, the first one viewed in a session."""
    return journeys.landing_products(Shop(spark, data_dir).events())


LANDING_PRODUCTS_SQL = f"""
SELECT landing AS product_id, count(*) AS sessions, count(*) FILTER (kinds = 1) AS bounces,
    count(*) FILTER (purchases > 0) AS purchasing_sessions, sum(paid)::DECIMAL(20, 2) AS revenue,
    {sql.ratio("100 * bounces", "sessions")} AS bounce_rate
FROM (SELECT first(product_id ORDER BY event_time, product_id) FILTER (event_type = 'view') AS landing,
          count(DISTINCT (event_type, product_id)) AS kinds, {sql.stage_counts()}, {sql.REVENUE} AS paid
      FROM shop_events WHERE user_session IS NOT NULL GROUP BY user_id, user_session)
WHERE landing IS NOT NULL GROUP BY 1
"""


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by their path through the view, cart and purchase stages."""
    return journeys.session_paths(Shop(spark, data_dir).events())


SESSION_PATHS_SQL = f"""
WITH steps AS (
    SELECT *, {sql.STAGE_ORDER} AS stage FROM shop_events
    WHERE user_session IS NOT NULL AND {sql.IS_STAGE}
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY user_id, user_session ORDER BY event_time, stage))
SELECT stage_path, step_count, count(*) AS sessions, count(DISTINCT user_id) AS users
FROM (SELECT user_id, string_agg(event_type, '>' ORDER BY event_time, stage) AS stage_path,
          count(*) AS step_count FROM steps GROUP BY user_id, user_session)
GROUP BY 1, 2
"""


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events by inactivity gap, since session tokens can be missing or stale."""
    return traffic.inactivity_visits(Shop(spark, data_dir).events())


INACTIVITY_VISITS_SQL = sql.visits("shop_events")


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return traffic.concurrent_sessions(Shop(spark, data_dir).events())


CONCURRENT_SESSIONS_SQL = """
WITH spans AS (
    SELECT min(event_time) AS opened, max(event_time) AS closed FROM shop_events
    WHERE user_session IS NOT NULL GROUP BY user_id, user_session),
starts AS (
    SELECT instant, started, count(*) AS open
    FROM (SELECT opened AS instant, count(*) AS started FROM spans GROUP BY 1)
    JOIN spans ON instant BETWEEN opened AND closed GROUP BY 1, 2)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS started_sessions,
    max(open) AS peak_open, first(instant ORDER BY open DESC, instant) AS peak_time
FROM starts GROUP BY 1
"""


def crawler_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag user-days with bot-like event bursts that distort views and conversion rates."""
    return traffic.crawler_days(Shop(spark, data_dir).events())


CRAWLER_DAYS_SQL = """
SELECT user_id, event_time::DATE AS date, max(in_span) AS peak_events, count(*) AS event_count,
    count(DISTINCT product_id) AS products, count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, event_time::DATE ORDER BY epoch_us(event_time)
          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span FROM shop_events)
GROUP BY 1, 2 HAVING peak_events >= 20
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active users, buyers and retention rate by week for each weekly cohort."""
    return audience.cohort_retention(Shop(spark, data_dir).events())


COHORT_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, date_trunc('week', min(event_time))::DATE AS cohort_week
          FROM shop_events GROUP BY 1))
SELECT cohort_week, ((event_time::DATE - cohort_week) // 7)::INT AS weeks_since, cohort_users,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    {sql.ratio("100 * active_users", "cohort_users")} AS retention_rate
FROM shop_events JOIN cohorts USING (user_id) GROUP BY 1, 2, 3
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over rolling 1-, 7- and 30-day windows."""
    return audience.rolling_active_users(Shop(spark, data_dir).events())


ROLLING_ACTIVE_USERS_SQL = """
WITH days AS (
    SELECT user_id, event_time::DATE AS day, bool_or(event_type = 'purchase') AS bought
    FROM shop_events GROUP BY 1, 2)
SELECT date, count(DISTINCT user_id) FILTER (day = date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d, count(DISTINCT user_id) FILTER (bought) AS buyers_30d
FROM (SELECT DISTINCT day AS date FROM days) JOIN days ON day BETWEEN date - 29 AND date
GROUP BY date
"""


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return audience.buyer_rfm_scores(Shop(spark, data_dir).events())


BUYER_RFM_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (SELECT user_id,
          ((SELECT max(event_time)::DATE FROM shop_events) - max(event_time)::DATE)::INT AS recency_days,
          count(*) AS purchases, {sql.REVENUE} AS revenue
      FROM shop_events WHERE event_type = 'purchase' GROUP BY user_id)
"""

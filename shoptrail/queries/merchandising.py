"""Merchandising jobs: categories, brands, prices and product affinity."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import affinity, merchandising
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.shop import Shop


def category_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts, exact distinct users and revenue at every level of the category hierarchy."""
    return merchandising.category_funnel_rollup(Shop(spark, data_dir).events())


CATEGORY_FUNNEL_ROLLUP_SQL = f"""
SELECT depth, coalesce(array_to_string(pieces[:depth], '.'), '') AS category_path,
    {sql.stage_counts()}, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers, {sql.REVENUE} AS revenue
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth,
          string_split(coalesce(nullif(category_code, ''), 'Uncategorized'), '.') AS pieces
      FROM shop_events)
WHERE depth <= len(pieces) GROUP BY 1, 2
"""


def brand_trend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the gaps in each brand's daily views, compute a moving average and flag spikes."""
    return merchandising.brand_trend_spikes(Shop(spark, data_dir).events())


BRAND_TREND_SPIKES_SQL = """
WITH daily AS (
    SELECT life.brand, date, count(*) FILTER (event_type = 'view') AS views
    FROM (SELECT brand, unnest(generate_series(
              min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE AS date
          FROM shop_events WHERE brand IS NOT NULL GROUP BY brand) AS life
    LEFT JOIN shop_events AS e ON e.brand = life.brand AND event_time::DATE = date
    GROUP BY 1, 2)
SELECT *, coalesce(views >= 10 AND views * 28 > 3 * round(baseline_views * 28), false) AS is_spike
FROM (SELECT *, avg(views) OVER (PARTITION BY brand ORDER BY date ROWS 6 PRECEDING) AS avg_views_7d,
          if(count(*) OVER earlier = 28, avg(views) OVER earlier, NULL) AS baseline_views
      FROM daily
      WINDOW earlier AS (PARTITION BY brand ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
"""


def category_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five brands by revenue per department and month, with their revenue share."""
    return merchandising.category_brand_share(Shop(spark, data_dir).events())


CATEGORY_BRAND_SHARE_SQL = f"""
WITH ranked AS (
    SELECT *, sum(revenue) OVER (PARTITION BY month, department) AS market,
        row_number() OVER (PARTITION BY month, department ORDER BY revenue DESC, brand)::INT AS place
    FROM (SELECT date_trunc('month', event_time) AS month,
              coalesce(nullif(split_part(category_code, '.', 1), ''), 'Uncategorized') AS department,
              brand, {sql.REVENUE} AS revenue
          FROM shop_events WHERE event_type = 'purchase' AND brand IS NOT NULL GROUP BY 1, 2, 3))
SELECT strftime(month, '%Y-%m') AS event_month, department, place AS brand_rank, brand, revenue,
    coalesce({sql.ratio("100 * revenue", "market")}, 0) AS revenue_share,
    (SELECT place FROM ranked WHERE month = leader.month - INTERVAL 1 MONTH
        AND department = leader.department AND brand = leader.brand) AS previous_rank
FROM ranked AS leader WHERE place <= 5
"""


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure brand retention and switching between each buyer's consecutive purchases in a category."""
    return merchandising.brand_switching(Shop(spark, data_dir).events())


BRAND_SWITCHING_SQL = f"""
SELECT * EXCLUDE (leaving), {sql.ratio("100 * purchases", "leaving")} AS share
FROM (SELECT category_code, brand AS from_brand, to_brand, count(*) AS purchases,
          count(DISTINCT user_id) AS buyers, sum(count(*)) OVER (PARTITION BY category_code, brand) AS leaving
      FROM (SELECT *, lead(brand) OVER (
                PARTITION BY user_id, category_code ORDER BY event_time, brand) AS to_brand
            FROM (SELECT DISTINCT user_id, category_code, event_time, brand FROM shop_events
                  WHERE event_type = 'purchase' AND brand <> '' AND category_code <> ''))
      WHERE to_brand IS NOT NULL GROUP BY 1, 2, 3)
"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue: the first 80%, the next 15% and the rest."""
    return merchandising.product_revenue_classes(Shop(spark, data_dir).events())


PRODUCT_REVENUE_CLASSES_SQL = f"""
SELECT product_id, purchases, revenue, {sql.ratio("100 * reached", "whole")} AS cumulative_share,
    CASE WHEN reached - revenue < 0.80 * whole THEN 'A' WHEN reached - revenue < 0.95 * whole THEN 'B'
        ELSE 'C' END AS revenue_class
FROM (SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS reached,
          sum(revenue) OVER () AS whole
      FROM (SELECT product_id, count(*) AS purchases, {sql.REVENUE} AS revenue FROM shop_events
            WHERE event_type = 'purchase' GROUP BY 1 HAVING revenue > 0))
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's SCD Type 2 price history from the events; the product table stores only one price."""
    return merchandising.product_price_history(Shop(spark, data_dir).events())


PRODUCT_PRICE_HISTORY_SQL = """
SELECT product_id, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY min(event_time)) AS valid_to,
    price, count(*) AS observations
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY event_time)
          - row_number() OVER (PARTITION BY product_id, price ORDER BY event_time) AS run
      FROM (SELECT product_id, event_time, max(price) AS price FROM shop_events
            WHERE price IS NOT NULL GROUP BY 1, 2))
GROUP BY product_id, price, run
"""


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of daily cart rate on log price for each product."""
    return merchandising.price_sensitivity(Shop(spark, data_dir).events())


PRICE_SENSITIVITY_SQL = f"""
SELECT product_id, count(*) AS observed_days, regr_slope(carts / views, x) AS slope,
    regr_intercept(carts / views, x) AS intercept
FROM (SELECT product_id, ln(min(price) FILTER (event_type = 'view' AND price > 0)) AS x,
          {sql.stage_counts()}
      FROM shop_events GROUP BY product_id, event_time::DATE)
WHERE x IS NOT NULL GROUP BY product_id HAVING count(*) >= 10 AND count(DISTINCT x) > 1
"""


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought in the same session, with their lift."""
    return affinity.bought_together(Shop(spark, data_dir).events())


BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT user_id, user_session, product_id FROM shop_events
          WHERE event_type = 'purchase' AND user_session IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.baskets AS baskets_a, b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT (user_id, user_session)) FROM items)
        / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b USING (user_id, user_session)
WHERE a.product_id < b.product_id GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""


def also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten products co-viewed within five minutes of each product, ranked by distinct users."""
    return affinity.also_viewed(Shop(spark, data_dir).events())


ALSO_VIEWED_SQL = """
WITH views AS (
    SELECT DISTINCT user_id, user_session, product_id, event_time FROM shop_events
    WHERE event_type = 'view')
SELECT product_id, row_number() OVER (
        PARTITION BY product_id ORDER BY shared_users DESC, other_product_id)::INT AS list_position,
    other_product_id, shared_users
FROM (SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT user_id) AS shared_users
      FROM views AS a JOIN views AS b USING (user_id, user_session)
      WHERE a.product_id <> b.product_id
          AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 300000000
      GROUP BY 1, 2)
WHERE shared_users >= 2 QUALIFY list_position <= 10
"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four categories purchased by the same buyer."""
    return affinity.frequent_category_sets(Shop(spark, data_dir).events())


FREQUENT_CATEGORY_SETS_SQL = """
WITH RECURSIVE items AS (
    SELECT DISTINCT user_id, category_code FROM shop_events
    WHERE event_type = 'purchase' AND category_code <> ''),
subsets AS (
    SELECT user_id, [category_code] AS codes FROM items
    UNION ALL
    SELECT user_id, list_append(codes, category_code) FROM subsets JOIN items USING (user_id)
    WHERE len(codes) < 4 AND category_code > codes[-1])
SELECT codes AS category_codes, len(codes)::INT AS set_size, count(*) AS buyers,
    count(*) / (SELECT count(DISTINCT user_id) FROM items) AS support
FROM subsets WHERE len(codes) > 1 GROUP BY codes
HAVING count(*) >= 3 AND count(*) * 500 >= (SELECT count(DISTINCT user_id) FROM items)
"""

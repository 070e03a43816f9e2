"""Graph analytics jobs for products and users."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import networks
from shoptrail.sources.shop import Shop


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the product-to-product navigation graph."""
    return networks.product_navigation_rank(Shop(spark, data_dir).events())


def product_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that browsing from each product page leads to a purchase of any product."""
    return networks.product_purchase_probability(Shop(spark, data_dir).events())


def product_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities in the product navigation graph, to compare with the category hierarchy."""
    return networks.product_communities(Shop(spark, data_dir).events(), resolution)


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users who share session tokens, indicating households or shared devices."""
    return networks.linked_users(Shop(spark, data_dir).events())


LINKED_USERS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, user_session FROM shop_events
    WHERE user_session NOT IN ('', '00000000-0000-0000-0000-000000000000')),
links AS (
    SELECT DISTINCT a.user_id AS near, b.user_id AS far FROM uses AS a JOIN uses AS b USING (user_session)),
reached AS (
    SELECT DISTINCT user_id, user_id AS member FROM shop_events
    UNION
    SELECT user_id, far FROM reached JOIN links ON near = member)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
"""

"""Approximate aggregation jobs that trade a small, known error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches
from shoptrail.operators.sessions import build_sessions
from shoptrail.queries.workspace import open_warehouse
from shoptrail.sources.shop import Shop


def approx_funnel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users and products per stage, which the stored funnel overcounts."""
    return sketches.funnel_reach(Shop(spark, data_dir).events())


def approx_brand_reach(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store a user sketch per brand and day, and merge the sketches to estimate monthly and total reach."""
    daily_sketches = sketches.brand_day_sketches(Shop(spark, data_dir).events())
    stored_sketches = open_warehouse(spark, warehouse_dir).replace(
        "brand_day_sketches", daily_sketches
    )
    return sketches.brand_reach_by_month(stored_sketches)


def approx_brand_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise user overlap of the 20 most active brands."""
    return sketches.brand_overlap(Shop(spark, data_dir).events())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session duration and size, since outliers skew the means."""
    return sketches.session_quantiles(build_sessions(Shop(spark, data_dir).events()))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 1% of a month's views."""
    return sketches.heavy_hitter_products(Shop(spark, data_dir).events())

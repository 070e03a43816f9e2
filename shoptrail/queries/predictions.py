"""ML jobs trained on the events. Each persists its output and appends any metrics to ``model_quality``."""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.models import (
    cart_purchase,
    classifier,
    clusters,
    departments,
    forecast,
    recommendations,
    user_return,
    vectors,
)
from shoptrail.operators.networks import most_frequent_categories
from shoptrail.queries.workspace import open_warehouse
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize
from shoptrail.sources.shop import Shop
from shoptrail.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The last month of the exports is held out for model evaluation.
HELD_OUT_FROM = date(2020, 4, 1)


def _append_model_metrics(
    warehouse: Warehouse, model_name: str, metrics: Mapping[str, float | None]
) -> None:
    log.info("quality of %s: %s", model_name, dict(metrics))
    metrics_df = warehouse.spark.range(1, numPartitions=1).select(
        F.lit(model_name).alias("model"),
        F.current_timestamp().alias("measured_at"),
        *(F.lit(value).cast("double").alias(name) for name, value in metrics.items()),
    )
    warehouse.table("model_quality").append(
        metrics_df.unpivot(["model", "measured_at"], None, "measure", "value")
    )


def cart_purchase_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HELD_OUT_FROM,
) -> DataFrame:
    """Predict at add-to-cart time whether the product will be purchased in the same session."""
    events = Shop(spark, data_dir).events()
    warehouse = open_warehouse(spark, warehouse_dir)
    scores = cart_purchase.score_carts(
        events, cutoff, warehouse.model_path("cart_purchase")
    )
    stored_scores = warehouse.replace("cart_scores", scores)
    _append_model_metrics(
        warehouse, "cart_purchase", asdict(classifier.quality(stored_scores, "bought"))
    )
    return stored_scores


def user_return_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HELD_OUT_FROM,
) -> DataFrame:
    """Predict which existing users will return next month, to identify churn risk."""
    events = Shop(spark, data_dir).events()
    warehouse = open_warehouse(spark, warehouse_dir)
    scores = user_return.score_users(
        events, cutoff, warehouse.model_path("user_return")
    )
    stored_scores = warehouse.replace("return_scores", scores)
    _append_model_metrics(
        warehouse, "user_return", asdict(classifier.quality(stored_scores, "returned"))
    )
    return stored_scores


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date = HELD_OUT_FROM,
) -> DataFrame:
    """Recommend ten unseen products per user and evaluate against a popularity baseline."""
    events = Shop(spark, data_dir).events()
    warehouse = open_warehouse(spark, warehouse_dir)
    interactions = recommendations.build_interactions(events, cutoff)
    categories = most_frequent_categories(
        recommendations.filter_training_events(events, cutoff)
    )
    stored_recommendations, baseline_hits = run_concurrently(
        spark,
        lambda: warehouse.replace(
            "recommendations",
            recommendations.recommend_products(interactions, categories),
        ),
        lambda: recommendations.hits(
            recommendations.popular_products(interactions), events, cutoff
        ),
    )
    hits = recommendations.hits(stored_recommendations, events, cutoff)
    _append_model_metrics(
        warehouse, "recommendations", {"hits": hits, "baseline_hits": baseline_hits}
    )
    return stored_recommendations


def shopper_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster users into five behavioural segments and persist the centroids for assigning new users."""
    shoppers = materialize(clusters.shopper_counts(Shop(spark, data_dir).events()))
    centroids = clusters.fit_clusters(shoppers).to_rows(spark)
    stored_centroids = open_warehouse(spark, warehouse_dir).replace(
        "shopper_cluster_centres", centroids
    )
    return clusters.ClusterModel.from_rows(stored_centroids).assign(shoppers)


def brand_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = date(2020, 4, 17),
) -> DataFrame:
    """Forecast daily views per brand over a two-week horizon and evaluate against actuals."""
    events = Shop(spark, data_dir).events()
    warehouse = open_warehouse(spark, warehouse_dir)
    stored_forecasts = warehouse.replace(
        "brand_forecasts", forecast.forecast_brand_views(events, start)
    )
    errors = forecast.squared_errors(stored_forecasts)
    _append_model_metrics(
        warehouse,
        "brand_forecast",
        {f"{name}_squared_error": errors[name] for name in errors},
    )
    return stored_forecasts.drop("baseline_views")


def infer_product_department(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    trained_before: date = date(2019, 12, 1),
) -> DataFrame:
    """Predict the department of new and uncategorized products from brand, price and browsing features."""
    events = Shop(spark, data_dir).events()
    warehouse = open_warehouse(spark, warehouse_dir)
    predictions = departments.infer_departments(
        events, trained_before, warehouse.model_path("departments")
    )
    stored_predictions = warehouse.replace("inferred_departments", predictions)
    _append_model_metrics(
        warehouse, "departments", departments.accuracy(stored_predictions)
    )
    return stored_predictions


def product_vectors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train product embeddings on view sequences, for similarity search and downstream models."""
    embeddings = vectors.product_vectors(Shop(spark, data_dir).events())
    return open_warehouse(spark, warehouse_dir).replace("product_vectors", embeddings)

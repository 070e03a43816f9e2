"""Predict whether a product added to a cart will be purchased in the same session.

Features are the price, whether the product was viewed first, and the cart conversion history of the
user, product and brand in earlier months. All are available at add-to-cart time.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import null_to_zero
from shoptrail.functions.events import (
    STAGES,
    has_session,
    is_event_type,
    event_time_if_type,
)
from shoptrail.functions.times import timestamp_literal, month_start
from shoptrail.models.classifier import Classifier
from shoptrail.operators.journeys import JOURNEY_KEYS
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

_TARGET_ENCODING_KEYS = ("user_id", "product_id", "brand")

# Pseudocount added to each outcome, which shrinks the log odds toward zero for keys with few carts.
_PRIOR_CARTS = 4


def cart_classifier(model_path: str) -> Classifier:
    """Return the cart conversion classifier that saves to and loads from ``model_path``."""
    return Classifier(
        model_path,
        {
            "log_price": F.log1p(F.greatest("price", F.lit(0))),
            "has_price": F.col("price") > 0,
            "viewed_first": F.col("first_view") <= F.col("cart_time"),
            **{f"{key}_odds": F.col(f"{key}_odds") for key in _TARGET_ENCODING_KEYS},
        },
    )


def score_carts(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on events before ``cutoff``, save the model, and score carts on or after ``cutoff``."""
    is_training = F.col("cart_time") < timestamp_literal(cutoff)
    period = F.when(is_training, month_start("cart_time")).otherwise(F.lit(cutoff))
    carts = cart_features = materialize(
        _aggregate_carts(events, cutoff).withColumn("period", period)
    )
    for key in _TARGET_ENCODING_KEYS:
        encoding = materialize(_target_encode(carts, key, is_training))
        cart_features = lookup_join(cart_features, encoding, [key, "period"], "left")
    model = cart_classifier(model_path)
    model.train(cart_features.filter(is_training), F.col("bought_by_cutoff"))
    return model.score(cart_features.filter(~is_training)).select(
        *JOURNEY_KEYS, "cart_time", "bought", "score"
    )


def _aggregate_carts(events: DataFrame, cutoff: date) -> DataFrame:
    first_cart = F.min(
        F.when(is_event_type("cart"), F.struct("event_time", "price", "brand"))
    )

    def is_converted(purchase_time: Column) -> Column:
        return F.coalesce(
            F.max(purchase_time) >= first_cart["event_time"], F.lit(False)
        )

    pre_cutoff_purchase = F.when(
        F.col("event_time") < timestamp_literal(cutoff), event_time_if_type("purchase")
    )
    return (
        events.filter(has_session() & is_event_type(*STAGES))
        .groupBy(JOURNEY_KEYS)
        .agg(
            first_cart["event_time"].alias("cart_time"),
            first_cart["price"].alias("price"),
            first_cart["brand"].alias("brand"),
            F.min(event_time_if_type("view")).alias("first_view"),
            is_converted(event_time_if_type("purchase")).alias("bought"),
            is_converted(pre_cutoff_purchase).alias("bought_by_cutoff"),
        )
        .filter(F.col("cart_time").isNotNull())
    )


def _target_encode(carts: DataFrame, key: str, is_training: Column) -> DataFrame:
    """Compute the smoothed log odds of conversion per key and period, using only earlier periods."""
    prior_periods = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    converted, abandoned = (
        null_to_zero(F.sum(name).over(prior_periods)) + _PRIOR_CARTS
        for name in ("won", "lost")
    )
    return (
        carts.groupBy(key, "period")
        .agg(
            F.count_if(is_training & F.col("bought_by_cutoff")).alias("won"),
            F.count_if(is_training & ~F.col("bought_by_cutoff")).alias("lost"),
        )
        .select(key, "period", F.log(converted / abandoned).alias(f"{key}_odds"))
    )

"""Predict the department of new or uncategorized products.

Features are each department's vote share in four groups of training products: those of the same brand,
those in the same price band, those viewed immediately before or after, and all of them. A classifier
scores each (product, department) pair. A product's own label is excluded (leave-one-out), so the
training features are comparable to those seen at inference.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.catalog import department, empty_to_null
from shoptrail.functions.times import timestamp_literal
from shoptrail.models.classifier import Classifier
from shoptrail.operators.dimensions import summarize_listings
from shoptrail.operators.networks import count_view_transitions
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

_VOTE_SOURCES = ("brand", "price_band", "everyone", "browsing")


def infer_departments(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on categorized products seen before ``cutoff`` and predict the department of all others.

    Only the training products' categories are used. ``known_department`` is included for evaluation.
    """
    products = materialize(_build_product_features(events, cutoff))
    votes = _peer_votes(products).unionByName(
        _browsing_votes(count_view_transitions(events), products)
    )
    pairs = materialize(
        votes.groupBy("product_id", "candidate")
        .agg(
            *(
                F.sum(F.when(F.col("kind") == source, F.col("share"))).alias(source)
                for source in _VOTE_SOURCES
            )
        )
        .join(products.select("product_id", "label"), "product_id")
    )
    model = Classifier(model_path, {source: F.sqrt(source) for source in _VOTE_SOURCES})
    is_training = F.col("label").isNotNull()
    model.train(pairs.filter(is_training), F.col("candidate") == F.col("label"))
    predictions = (
        model.score(pairs.filter(~is_training))
        .groupBy("product_id")
        .agg(
            F.min(F.struct(-F.col("score"), "candidate"))["candidate"].alias(
                "predicted_department"
            ),
            F.try_divide(F.max("score"), F.sum("score")).alias("confidence"),
        )
    )
    inference_products = products.filter(~is_training).select(
        "product_id", "known_department"
    )
    return inference_products.join(predictions, "product_id", "left").fillna(
        {"confidence": 0.0}
    )


def accuracy(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count and accuracy of predictions that have a known department."""
    is_correct = F.col("predicted_department").eqNullSafe(F.col("known_department"))
    labelled = predictions.filter(F.col("known_department").isNotNull())
    metrics = labelled.agg(
        F.count("*").alias("rows"), F.avg(is_correct.cast("int")).alias("accuracy")
    )
    return metrics.first().asDict()


def _build_product_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Return each product's first non-null department and brand, price band, and training ``label`` if any."""
    first_values = {
        name: F.min(
            F.when(value.isNotNull(), F.struct("event_time", value.alias("value")))
        )["value"]
        for name, value in {
            "known_department": department(),
            "brand": empty_to_null("brand"),
        }.items()
    }
    mean_price = F.try_divide(F.sum("price_sum"), F.sum("price_count"))
    seen_before_cutoff = F.min("event_time") < timestamp_literal(cutoff)
    return (
        summarize_listings(events)
        .groupBy("product_id")
        .agg(
            *(value.alias(name) for name, value in first_values.items()),
            F.floor(F.log2(mean_price)).cast("string").alias("price_band"),
            F.when(seen_before_cutoff, first_values["known_department"]).alias("label"),
        )
    )


def _peer_votes(products: DataFrame) -> DataFrame:
    """Compute each department's leave-one-out ``share`` of training products in each of a product's groups."""
    group_keys = ["kind", "value"]
    memberships = products.withColumn("everyone", F.lit("")).unpivot(
        ["product_id", "label"], ["brand", "price_band", "everyone"], *group_keys
    )
    labelled = memberships.filter(F.col("label").isNotNull())
    vote_counts = labelled.groupBy(*group_keys, F.col("label").alias("candidate")).agg(
        F.count("*").alias("votes")
    )
    vote_totals = labelled.groupBy(group_keys).agg(F.count("*").alias("turnout"))
    own_vote = F.col("candidate").eqNullSafe(F.col("label")).cast("int")
    share = (F.col("votes") - own_vote) / (
        F.col("turnout") + F.col("label").isNull().cast("int")
    )
    # The "everyone" key is skewed: replicate its few counts instead of shuffling all products to one partition.
    return lookup_join(
        memberships, materialize(vote_counts.join(vote_totals, group_keys)), group_keys
    ).select("product_id", "candidate", "kind", share.alias("share"))


def _browsing_votes(transitions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each department's ``share`` of the training products viewed just before or after a product."""
    labels = products.filter(F.col("label").isNotNull()).selectExpr(
        "product_id AS other", "label"
    )
    neighbours = materialize(transitions).selectExpr(
        "stack(2, source, target, target, source) AS (product_id, other)"
    )
    vote_counts = materialize(
        lookup_join(neighbours, labels, ["other"])
        .groupBy("product_id", F.col("label").alias("candidate"))
        .agg(F.count("*").alias("votes"))
    )
    vote_totals = vote_counts.groupBy("product_id").agg(F.sum("votes").alias("turnout"))
    return vote_counts.join(vote_totals, "product_id").selectExpr(
        "product_id",
        "candidate",
        "'browsing' AS kind",
        "votes / (turnout + 1) AS share",
    )

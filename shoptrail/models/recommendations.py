"""Product recommendations based on popularity within the product groups a user interacts with.

A product group (the ``shelf`` column) is a category, a department or the whole shop. A user's next
interaction is modelled as choosing a group in proportion to their past interactions with it, then a
product in that group in proportion to its popularity. A product's score is the maximum over its groups.

The ranking within a group is the same for all users. If a user has seen n of a group's products, their
top k unseen ones are among its first k + n, so scoring only those candidates gives the exact top k.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import null_to_zero
from shoptrail.functions.catalog import department
from shoptrail.functions.events import STAGES, is_event_type
from shoptrail.functions.times import day_of, timestamp_literal
from shoptrail.operators.ordering import number_rows, top_per_group
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize

_INTERACTION_KEYS = ["user_id", "product_id"]
_HALF_LIFE_DAYS = 45

# Shop-wide prior, as a pseudo-count of interactions per user. It dominates for users with little history.
_GLOBAL_INTEREST_WEIGHT = 30.0

_POSITIONS_PER_ROW = 1000


def filter_training_events(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the view, cart and purchase events before ``cutoff``."""
    return events.filter(
        is_event_type(*STAGES) & (F.col("event_time") < timestamp_literal(cutoff))
    )


def build_interactions(events: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per user-product pair seen before ``cutoff``, with a time-decayed ``weight``."""
    age_days = F.datediff(F.lit(cutoff), day_of(F.max("event_time")))
    # Integer weights sum to the same total in any order, which keeps ties reproducible.
    weight = F.floor(F.pow(0.5, age_days / _HALF_LIFE_DAYS) * 1000) + 1
    return materialize(
        filter_training_events(events, cutoff)
        .groupBy(_INTERACTION_KEYS)
        .agg(weight.alias("weight"))
    )


def recommend_products(
    interactions: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each user's top-scoring products among those only other users have interacted with.

    ``categories`` maps every product to its ``category_code``, which may be null.
    """
    product_groups = F.array(
        F.lit("shop"),
        F.concat(F.lit("department "), department()),
        F.concat(F.lit("category "), "category_code"),
    )
    rankings = _rank_within_category(
        interactions.groupBy("product_id")
        .agg(F.sum("weight").alias("popularity"))
        .join(categories, "product_id", "left")
        .select(
            "product_id",
            "popularity",
            F.explode(F.array_compact(product_groups)).alias("shelf"),
        )
    )
    interest = F.when(F.col("shelf") == "shop", 0).otherwise(F.col("met")) / F.col(
        "shelf_popularity"
    )
    global_interest = (
        _GLOBAL_INTEREST_WEIGHT / interactions.agg(F.sum("weight")).scalar()
    )
    return _top_unseen_products(
        interactions, rankings, interest + global_interest, limit
    )


def popular_products(interactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the popularity baseline: each user's unseen products with the most distinct users."""
    counts = interactions.groupBy("product_id").agg(F.count("*").alias("popularity"))
    return _top_unseen_products(
        interactions,
        _rank_within_category(counts.withColumn("shelf", F.lit("shop"))),
        F.lit(1.0),
        limit,
    )


def hits(recommendations: DataFrame, events: DataFrame, cutoff: date) -> int:
    """Count the recommendations that the user interacted with on or after ``cutoff``."""
    holdout = events.filter(
        is_event_type(*STAGES) & (F.col("event_time") >= timestamp_literal(cutoff))
    )
    return recommendations.join(
        holdout.select(_INTERACTION_KEYS).distinct(), _INTERACTION_KEYS, "left_semi"
    ).count()


def _rank_within_category(products: DataFrame) -> DataFrame:
    """Add a global row number, ``position``, ordered by product group and then descending popularity."""
    return materialize(
        number_rows(products, ["shelf", F.desc("popularity"), "product_id"], "position")
    )


def _score() -> Column:
    return F.col("interest") * F.col("popularity")


def _candidate_ranges(
    interactions: DataFrame, rankings: DataFrame, interest: Column, limit: int
) -> DataFrame:
    """Return the ``first`` and ``last`` candidate position for each user and group they interacted with.

    Unless truncated by the end of its group, a range has ``limit`` unseen products scoring at least ``floor``.
    """
    product_groups = materialize(
        rankings.groupBy("product_id").agg(F.collect_list("shelf").alias("shelves"))
    )
    group_stats = rankings.groupBy("shelf").agg(
        F.min("position").alias("first"),
        F.max("position").alias("end"),
        F.sum("popularity").alias("shelf_popularity"),
    )
    seen_counts = materialize(
        lookup_join(interactions, product_groups, ["product_id"])
        .withColumn("shelf", F.explode("shelves"))
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("met"))
    )
    ranges = lookup_join(seen_counts, materialize(group_stats), ["shelf"]).withColumns(
        {"interest": interest, "position": F.col("first") + F.col("met") + limit - 1}
    )
    return (
        lookup_join(
            materialize(ranges),
            rankings.select("position", "popularity"),
            ["position"],
            "left",
        )
        .withColumn("floor", F.when(F.col("position") <= F.col("end"), _score()))
        .select(
            "user_id",
            "interest",
            "first",
            F.least("position", "end").alias("last"),
            "floor",
        )
    )


def _top_unseen_products(
    interactions: DataFrame, rankings: DataFrame, interest: Column, limit: int
) -> DataFrame:
    ranges = materialize(_candidate_ranges(interactions, rankings, interest, limit))
    score_thresholds = ranges.groupBy("user_id").agg(
        null_to_zero(F.max("floor")).alias("needed")
    )
    # A crawler has seen most of the catalogue, so its large position range is exploded in two steps.
    chunk_starts = F.sequence("first", "last", F.lit(_POSITIONS_PER_ROW))
    positions = F.sequence(
        "start", F.least(F.col("start") + _POSITIONS_PER_ROW - 1, "last")
    )
    candidates = (
        ranges.join(score_thresholds, "user_id")
        .withColumn("start", F.explode(chunk_starts))
        .repartition("user_id", "start")
        .withColumn("position", F.explode(positions))
    )
    scores = (
        lookup_join(candidates, rankings.drop("shelf"), ["position"])
        .filter(_score() >= F.col("needed"))
        .groupBy(_INTERACTION_KEYS)
        .agg(F.max(_score()).alias("score"))
        .join(interactions, _INTERACTION_KEYS, "left_anti")
    )
    top_products = top_per_group(
        scores, ["user_id"], [F.desc("score"), "product_id"], limit
    )
    return top_products.select("user_id", "list_position", "product_id", "score")

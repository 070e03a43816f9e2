"""Market basket analysis: co-purchased products, co-viewed products and frequent category sets."""

import math
from datetime import timedelta
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import SESSION_KEYS, has_session, is_event_type
from shoptrail.operators.cooccurrence import symmetrize_pairs, find_cooccurring_pairs
from shoptrail.operators.ordering import top_per_group
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.scratch import materialize


def bought_together(events: DataFrame) -> DataFrame:
    """Return product pairs bought together in at least two sessions, with their lift."""
    purchases = events.filter(has_session() & is_event_type("purchase"))
    baskets = materialize(purchases.select(*SESSION_KEYS, "product_id").distinct())
    basket_count = baskets.agg(F.count_distinct(*SESSION_KEYS)).scalar()
    baskets_per_product = baskets.groupBy("product_id").count()
    lift = (
        F.col("pair_baskets") / F.col("baskets_a") * basket_count / F.col("baskets_b")
    )
    return (
        find_cooccurring_pairs(baskets, SESSION_KEYS)
        .withColumnRenamed("witnesses", "pair_baskets")
        .join(baskets_per_product.toDF("product_a", "baskets_a"), "product_a")
        .join(baskets_per_product.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "pair_baskets",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )


def also_viewed(
    events: DataFrame, max_gap: timedelta = timedelta(minutes=5), limit: int = 10
) -> DataFrame:
    """Return each product's top co-viewed products within ``max_gap``, ranked by shared users (minimum two)."""
    pairs = find_cooccurring_pairs(
        events.filter(has_session() & is_event_type("view")),
        ["user_id"],
        max_gap,
        partners=limit,
    )
    coviews = symmetrize_pairs(pairs).toDF(
        "product_id", "other_product_id", "shared_users"
    )
    top_coviews = top_per_group(
        coviews, ["product_id"], [F.desc("shared_users"), "other_product_id"], limit
    )
    return top_coviews.select(
        "product_id", "list_position", "other_product_id", "shared_users"
    )


def frequent_category_sets(
    events: DataFrame,
    min_support: float = 0.002,
    min_buyers: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` categories, with one basket per buyer.

    Itemsets grow one category at a time, and only from frequent itemsets, as in Apriori (Agrawal and
    Srikant, 1994); MLlib's FP-growth can't limit the itemset size. A basket keeps only its frequent
    categories, whose number is bounded by the mean basket size divided by ``min_support``.
    """
    user_categories = materialize(
        events.filter(is_event_type("purchase") & (F.col("category_code") != ""))
        .select("user_id", "category_code")
        .distinct()
    )
    basket_count = user_categories.select("user_id").distinct().count()
    min_count = max(min_buyers, math.ceil(basket_count * Fraction(str(min_support))))
    frequent_codes = materialize(
        user_categories.groupBy("category_code")
        .count()
        .filter(F.col("count") >= min_count)
    )

    # Each row is an itemset from a group of identical baskets, with the basket's categories that sort after it.
    candidates = materialize(
        lookup_join(user_categories, frequent_codes, ["category_code"], "left_semi")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("category_code")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("buyers"))
    )
    item_columns, itemsets_by_size = [], []
    for size in range(1, max_size + 1):
        suffix = (
            F.slice("rest", F.col("index") + 2, F.size("rest"))
            if item_columns
            else F.col("rest")
        )
        candidates = candidates.withColumn("rest", suffix).select(
            *item_columns,
            "buyers",
            "rest",
            F.posexplode("rest").alias("index", f"code_{size}"),
        )
        item_columns = [*item_columns, f"code_{size}"]
        if size > 1:
            counts = candidates.groupBy(item_columns).agg(
                F.sum("buyers").alias("buyers")
            )
            frequent = materialize(counts.filter(F.col("buyers") >= min_count))
            itemsets_by_size.append(
                frequent.select(
                    F.array(*item_columns).alias("category_codes"), "buyers"
                )
            )
            candidates = lookup_join(candidates, frequent, item_columns, "left_semi")
    return reduce(DataFrame.union, itemsets_by_size).select(
        "category_codes",
        F.size("category_codes").alias("set_size"),
        "buyers",
        (F.col("buyers") / basket_count).alias("support"),
    )

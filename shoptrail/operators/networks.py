"""Graph analyses of products linked by navigation and users linked by shared session tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import null_to_zero, total
from shoptrail.functions.catalog import department, empty_to_null
from shoptrail.functions.events import (
    SESSION_KEYS,
    STAGES,
    has_session,
    is_event_type,
    stage_order,
)
from shoptrail.operators import graphs
from shoptrail.operators.ordering import top_per_group, with_next_row
from shoptrail.operators.skew import lookup_join, skewed_join
from shoptrail.sources.scratch import materialize

# Sentinel tokens that mean "no session" and must not link users.
PLACEHOLDER_TOKENS = ("", "00000000-0000-0000-0000-000000000000")


def count_view_transitions(events: DataFrame) -> DataFrame:
    """Count direct view transitions (``moves``) from a ``source`` product to a different ``target``.

    Views within a session are ordered by time, then product id.
    """
    views = events.filter(has_session() & is_event_type("view"))
    return (
        with_next_row(views, SESSION_KEYS, ["event_time", "product_id"])
        .select(
            F.col("product_id").alias("source"),
            F.col("next.product_id").alias("target"),
        )
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"))
    )


def product_navigation_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each product's inbound and outbound view transition counts and PageRank ``score``."""
    transitions = materialize(count_view_transitions(events))
    endpoints = transitions.selectExpr(
        "stack(2, target, moves, 0L, source, 0L, moves) AS (node, came, left)"
    )
    products = materialize(
        endpoints.unionByName(
            events.selectExpr("product_id AS node"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(total("came").alias("moves_in"), total("left").alias("moves_out"))
    )
    edges = transitions.join(
        products.withColumnRenamed("node", "source"), "source"
    ).withColumn("share", F.col("moves") / F.col("moves_out"))
    scores = graphs.page_rank(products, edges, damping)
    return products.join(scores, "node").withColumnRenamed("node", "product_id")


def product_purchase_probability(events: DataFrame) -> DataFrame:
    """Estimate the probability that browsing from each viewed or carted product ends in a purchase.

    Sessions are modeled as an absorbing Markov chain. Each view or cart is one transition: to
    success if the session's next event is a purchase, to exit if there is no next event, and to
    the next event's product otherwise.
    """
    order_by = ["event_time", "stage", "product_id"]
    purchase_stage = len(STAGES)
    funnel_events = events.filter(has_session() & is_event_type(*STAGES)).withColumn(
        "stage", stage_order()
    )
    # Among duplicate rows, only the last transitions to the next event; the rest are self-loops.
    transitions = materialize(
        with_next_row(funnel_events, SESSION_KEYS, order_by)
        .filter(F.col("stage") < purchase_stage)
        .groupBy(
            F.col("product_id").alias("source"),
            F.when(
                F.col("next.stage") < purchase_stage, F.col("next.product_id")
            ).alias("target"),
        )
        .agg(
            F.sum("copies").alias("moves"),
            F.count("*").alias("onward"),
            F.count_if(F.col("next.stage") == purchase_stage).alias("successes"),
        )
    )
    product_totals = transitions.groupBy("source").agg(
        F.sum("moves").alias("moves"),
        F.sum("onward").alias("all_onward"),
        F.sum("successes").alias("direct_successes"),
    )
    probabilities = graphs.absorption_probability(
        product_totals.selectExpr(
            "source AS node", "direct_successes / all_onward AS won"
        ),
        transitions.filter(F.col("target").isNotNull())
        .join(product_totals, "source")
        .selectExpr("source", "target", "onward / all_onward AS share"),
    )
    return product_totals.join(
        probabilities.withColumnRenamed("node", "source"), "source"
    ).selectExpr(
        "source AS product_id", "moves", "direct_successes", "chance AS purchase_chance"
    )


def product_communities(events: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each product's community in the view transition graph, along with its category.

    A community is identified by its lowest product id; a product with no transitions is a singleton.
    ``community_department`` is the community's most frequent department, and ``department_share``
    is that department's share of the community's categorized products.
    """
    edges = count_view_transitions(events).withColumnRenamed("moves", "weight")
    assignments = graphs.modularity_communities(edges, resolution).withColumnRenamed(
        "node", "product_id"
    )
    members = materialize(
        most_frequent_categories(events)
        .join(assignments.hint("shuffle_hash"), "product_id", "left")
        .withColumns(
            {
                "community": F.coalesce("community", "product_id"),
                "department": department(),
            }
        )
    )
    has_department = F.col("department").isNotNull()
    top_department = F.min(
        F.when(has_department, F.struct(-F.col("products"), "department", "products"))
    )
    communities = materialize(
        members.groupBy("community", "department")
        .agg(F.count("*").alias("products"), F.min("product_id").alias("lowest"))
        .groupBy("community")
        .agg(
            F.min("lowest").alias("community_id"),
            F.sum("products").alias("community_size"),
            top_department["department"].alias("community_department"),
            (
                top_department["products"]
                / F.sum(F.when(has_department, F.col("products")))
            ).alias("department_share"),
        )
    )
    # Both sides grow with the catalog, so neither is broadcast.
    return skewed_join(members, communities.hint("shuffle_hash"), ["community"]).select(
        "product_id",
        "community_id",
        "community_size",
        "category_code",
        "community_department",
        "department_share",
    )


def most_frequent_categories(events: DataFrame) -> DataFrame:
    """Return each product's most frequent non-empty ``category_code``, or null if it has none."""
    counts = events.groupBy(
        "product_id", empty_to_null("category_code").alias("category_code")
    ).count()
    order_by = [F.col("category_code").isNull(), F.desc("count"), "category_code"]
    return top_per_group(counts, ["product_id"], order_by, 1).select(
        "product_id", "category_code"
    )


def linked_users(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared session tokens.

    Each user is returned with their component's lowest user id and size. A token's users are
    linked to its lowest user id rather than pairwise, which keeps the edge count linear.
    """
    user_tokens = events.filter(
        ~F.col("user_session").isin(*PLACEHOLDER_TOKENS)
    ).select(*SESSION_KEYS)
    shared_tokens = materialize(
        user_tokens.groupBy("user_session")
        .agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest"))
        .filter("lowest < highest")
    )
    edges = lookup_join(user_tokens, shared_tokens, ["user_session"]).select(
        "user_id", "lowest"
    )
    components = graphs.connected_components(edges).toDF("user_id", "group_id")
    user_groups = (
        events.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    users_with_counts = lookup_join(
        user_groups,
        materialize(components.groupBy("group_id").count()),
        ["group_id"],
        "left",
    )
    return users_with_counts.select(
        "user_id", "group_id", (null_to_zero("count") + 1).alias("group_size")
    )

"""Graph algorithms implemented as iterative joins and aggregations.

A node's neighbours are never collected into one row, and the edges of hubs (high-degree nodes) are
spread across many tasks. Each iteration is checkpointed to the shared scratch directory, replacing
the previous checkpoint, so it survives executor loss.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import null_to_zero, total
from shoptrail.operators.skew import get_hot_key_threshold, lookup_join, skewed_join
from shoptrail.sources.scratch import IterationCheckpointer, materialize, spooled

# Number of random walk steps run as one Spark plan between convergence checks.
_STEPS_PER_PASS = 6
_MAX_PASSES = 500

# Iterations before unconverged nodes are treated as slow, and the minimum edge budget for shortcutting them.
_PATIENCE = 5
_SHORTCUT_ALLOWANCE = 5_000_000

# Caps the number of hubs: a hub's degree must exceed both the hot key threshold and 1 / _MOST_HUBS of all edges.
_MOST_HUBS = 100_000

# Salt buckets per community, to avoid skew when a few communities contain all the nodes.
_COMMUNITY_LANES = 1024

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm fails to converge within tolerance and has no reliable result."""


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's minimum node ID.

    The minimum node itself is omitted from the result.

    ``edges`` has two ID columns. Alternating large-star and small-star steps (Kiveris et al.,
    2014) flatten even a long chain in a logarithmic number of iterations, without adding edges.
    """
    id_cols = edges.columns
    links = edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("other")
    )
    checkpointer = IterationCheckpointer()
    large_star_checkpointer = IterationCheckpointer()
    small_star_checkpointer = IterationCheckpointer()
    links = checkpointer.store(links.filter("node <> other").distinct())
    while not _is_star_forest(links):
        large_star = _with_lowest_neighbour(
            _symmetrize_edges(links), large_star_checkpointer
        ).filter("other > node")
        with_min_neighbour = _with_lowest_neighbour(
            large_star.selectExpr("other AS node", "lowest AS other"),
            small_star_checkpointer,
        )
        small_star = with_min_neighbour.selectExpr(
            "if(other = lowest, node, other) AS node", "lowest AS other"
        )
        links = checkpointer.store(small_star.distinct())
    large_star_checkpointer.discard()
    small_star_checkpointer.discard()
    return links.withColumnRenamed("other", "component")


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _with_lowest_neighbour(
    links: DataFrame, checkpointer: IterationCheckpointer
) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(
        F.least("node", F.min("other")).alias("lowest")
    )
    return lookup_join(links, checkpointer.store(min_neighbours), ["node"])


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a lower-ID neighbour has exactly one neighbour."""
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("n"))
    )
    return nodes.filter("lowest < node AND n > 1").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative ``tolerance``.

    ``edges`` has ``source``, ``target`` and the transition probability ``share``. The walk teleports to
    a random node with probability 1 - ``damping``, and always from a dangling node. Both cases use a
    uniform distribution, so the scores are the normalized solution of x = 1 + damping * inflow(x).
    """
    transitions = edges.select("source", "target", F.col("share") * damping).toDF(
        "giver", "taker", "share"
    )
    flows = _Flows.along(materialize(transitions))
    checkpointer = IterationCheckpointer()
    ones = nodes.select("node", F.lit(1.0).alias("score"))
    # The constant term of one iteration. If an iteration changes no score by more than a fraction
    # of this term, every score is within that fraction of its limit.
    base_scores = materialize(flows.walk(ones, ones, _STEPS_PER_PASS - 1)).toDF(
        "node", "fresh"
    )
    previous = base_scores.withColumn(
        "before", F.col("fresh") / (1 - damping**_STEPS_PER_PASS)
    )
    for _ in range(_MAX_PASSES):
        propagated = flows.walk(
            previous.selectExpr("node", "before AS score"), ones, _STEPS_PER_PASS
        )
        state = checkpointer.store(propagated.join(previous, "node"))
        stats = state.selectExpr(
            "sum(score) AS scores",
            "sum(fresh) / sum(fresh + before - score) AS scale",
            "max(abs(score - before) / fresh) AS error",
        ).first()
        if stats.error is None or stats.error <= 0.49 * tolerance:
            return state.select("node", (F.col("score") / stats.scores).alias("score"))
        # Rescaling to the total that an iteration would preserve removes the slowest-decaying error component.
        rescaled = F.col("fresh") + (F.col("score") - F.col("fresh")) * stats.scale
        previous = state.select("node", "fresh", rescaled.alias("before"))
    raise ConvergenceError(f"scores still move after {_MAX_PASSES} passes")


def absorption_probability(
    success_probs: DataFrame, edges: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s probability (``chance``) of absorption in success, within a relative ``tolerance``.

    ``success_probs`` gives each node's probability ``won`` of moving directly to success, and ``edges``
    the transition probability ``share`` from ``source`` to ``target``; the remainder ends in failure.

    Each node has a success rate among the walks absorbed in one iteration. Unabsorbed (``open``) walks
    will succeed at an average of those rates, so the minimum and maximum rates bound the error.
    """
    checkpointer = IterationCheckpointer()
    graph_checkpointers = (IterationCheckpointer(), IterationCheckpointer())
    success_probs, flows = _remove_self_loops(
        success_probs,
        edges.selectExpr("target AS giver", "source AS taker", "share"),
        graph_checkpointers,
    )
    edge_budget = max(_SHORTCUT_ALLOWANCE, flows.size)
    state = success_probs.selectExpr("node", "0D AS won", "1D AS open")
    previous_reached = None
    for iteration in range(1, _MAX_PASSES):
        previous = state.selectExpr("node", "won AS had_won", "open AS was_open")
        propagated = flows.walk(
            state, success_probs.withColumn("open", F.lit(0.0)), _STEPS_PER_PASS
        )
        rate_expr = "if(open < was_open, least(1, greatest(0, (won - had_won) / (was_open - open))), NULL)"
        state = checkpointer.store(
            propagated.join(previous, "node").selectExpr(
                "node", "won", "open", f"{rate_expr} AS rate"
            )
        )
        stats = state.selectExpr(
            "coalesce(min(rate), 0) AS low",
            "coalesce(max(rate), 1) AS high",
            "count_if(won > 0) AS reached",
            "count_if(won = 0 AND open > 0) AS winless",
            "coalesce(min(if(won > 0, try_divide(won, open), NULL)), double('inf')) AS decided",
        ).first()
        # Once an iteration finds no new nodes that can reach success, the remaining nodes have probability 0.
        min_success_ratio = (
            stats.decided
            if stats.winless == 0 or stats.reached == previous_reached
            else 0.0
        )
        if (stats.high - stats.low) / 2 <= 0.9 * tolerance * (
            min_success_ratio + stats.low
        ):
            estimate = F.col("won") + F.col("open") * (stats.low + stats.high) / 2
            probability = F.when(
                (F.col("won") > 0) | F.lit(stats.low > 0), F.least(estimate, F.lit(1.0))
            )
            return state.select("node", null_to_zero(probability).alias("chance"))
        previous_reached = stats.reached
        if iteration >= _PATIENCE:
            slow_nodes = state.filter(F.col("open") > F.col("won") * tolerance).select(
                "node"
            )
            success_probs, flows = _remove_self_loops(
                *_shortcut_slow_nodes(
                    success_probs, flows.edges, slow_nodes, edge_budget, iteration
                ),
                graph_checkpointers,
            )
    raise ConvergenceError(f"walks are still open after {_MAX_PASSES} passes")


@dataclass(frozen=True)
class _Hubs:
    """Salts each hub's edges into buckets (``lanes``) for joins, replicating only hub values per bucket."""

    lanes: DataFrame | None

    @classmethod
    def find(cls, edges: DataFrame, node_col: str, size: int) -> "_Hubs":
        bucket_size = max(get_hot_key_threshold(edges), size // _MOST_HUBS)
        if size <= bucket_size:
            return cls(None)
        bucket_counts = edges.groupBy(F.col(node_col).alias("node")).agg(
            F.ceil(F.count("*") / bucket_size).alias("lanes")
        )
        bucket_counts = materialize(bucket_counts.filter("lanes > 1"))
        return cls(None if bucket_counts.isEmpty() else bucket_counts)

    def join(
        self, edges: DataFrame, values: DataFrame, node_col: str, neighbour_col: str
    ) -> DataFrame:
        """Join per-node ``values`` onto ``edges`` by ``node_col``. Only the list of hubs is broadcast."""
        values, join_keys = values.withColumnRenamed("node", node_col), [node_col]
        if self.lanes is not None:
            bucket_counts = F.broadcast(self.lanes.withColumnRenamed("node", node_col))
            edges, values = (
                df.join(bucket_counts, node_col, "left") for df in (edges, values)
            )
            edges = edges.withColumn(
                "lane", F.expr(f"pmod(xxhash64({neighbour_col}), nvl(lanes, 1))")
            ).drop("lanes")
            values = values.withColumn(
                "lane", F.expr("explode(sequence(0L, nvl(lanes, 1) - 1))")
            ).drop("lanes")
            join_keys.append("lane")
        # Building the hash table on the nodes lets every step stream the same shuffled edges without a sort.
        return edges.join(values.hint("shuffle_hash"), join_keys)


@dataclass(frozen=True)
class _Flows:
    """Materialized ``edges`` that propagate values from source (``giver``) to target (``taker``), weighted by ``share``."""

    edges: DataFrame
    size: int
    hubs: _Hubs

    @classmethod
    def along(cls, edges: DataFrame) -> "_Flows":
        size = edges.count()
        return cls(edges, size, _Hubs.find(edges, "giver", size))

    def walk(self, values: DataFrame, constants: DataFrame, steps: int) -> DataFrame:
        """At each step, set each node's values to its constants plus the weighted sum of incoming values."""
        value_cols = [name for name in constants.columns if name != "node"]
        for _ in range(steps):
            contributions = self.inflow(values).selectExpr(
                "taker AS node", *(f"share * {name} AS {name}" for name in value_cols)
            )
            values = (
                contributions.unionByName(constants)
                .groupBy("node")
                .sum(*value_cols)
                .toDF("node", *value_cols)
            )
        return values

    def inflow(self, values: DataFrame) -> DataFrame:
        """Join each edge to the values of its source node (``giver``)."""
        return self.hubs.join(self.edges, values, "giver", "taker")


def _remove_self_loops(
    success_probs: DataFrame,
    edges: DataFrame,
    checkpointers: tuple[IterationCheckpointer, IterationCheckpointer],
) -> tuple[DataFrame, _Flows]:
    """Remove self-loops, which only delay absorption, and renormalize the remaining probabilities."""
    with spooled(edges) as spooled_edges:
        self_loops = spooled_edges.filter("giver = taker").selectExpr(
            "taker", "share AS stays"
        )
        exit_prob = 1 - null_to_zero("stays")
        non_loop_edges = lookup_join(
            spooled_edges.filter("giver <> taker"), self_loops, ["taker"], "left"
        )
        node_probs = success_probs.join(
            self_loops.withColumnRenamed("taker", "node"), "node", "left"
        )
        return (
            checkpointers[0].store(
                node_probs.select("node", (F.col("won") / exit_prob).alias("won"))
            ),
            _Flows.along(
                checkpointers[1].store(
                    non_loop_edges.select(
                        "giver", "taker", (F.col("share") / exit_prob).alias("share")
                    )
                )
            ),
        )


def _shortcut_slow_nodes(
    success_probs: DataFrame,
    edges: DataFrame,
    slow_nodes: DataFrame,
    edge_budget: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Replace edges between slowly converging nodes with two-hop shortcuts, preserving absorption probabilities.

    This doubles the convergence speed on long chains and in tight cycles. If it would create more than
    ``edge_budget`` edges, a sample that roughly fits the budget is replaced. ``seed`` varies it per iteration.
    """
    flagged_edges = edges
    for node_col in ("giver", "taker"):
        flagged_edges = lookup_join(
            flagged_edges,
            slow_nodes.selectExpr(f"node AS {node_col}", f"true AS slow_{node_col}"),
            [node_col],
            "left",
        )
    is_slow = F.coalesce(F.col("slow_giver") & F.col("slow_taker"), F.lit(False))
    second_hop = edges.withColumnRenamed("taker", "node")
    in_degrees = (
        flagged_edges.filter(is_slow)
        .groupBy(F.col("giver").alias("node"))
        .agg(F.count("*").alias("arrivals"))
    )
    (path_count,) = (
        in_degrees.join(second_hop.groupBy("node").count(), "node")
        .agg(total(F.expr("1D * arrivals * count")))
        .first()
    )
    sample_value = F.pmod(F.xxhash64("giver", "taker", F.lit(seed)), F.lit(1 << 40)) / (
        1 << 40
    )
    is_sampled = is_slow & (sample_value * path_count <= edge_budget)
    first_hop = flagged_edges.filter(is_sampled).selectExpr(
        "giver AS node", "taker", "share AS first_share"
    )
    shortcuts = first_hop.join(second_hop, "node").selectExpr(
        "giver", "taker", "first_share * share AS share"
    )
    all_edges = (
        flagged_edges.filter(~is_sampled).select(shortcuts.columns).union(shortcuts)
    )
    shortcut_success_probs = lookup_join(first_hop, success_probs, ["node"]).selectExpr(
        "taker AS node", "first_share * won AS won"
    )
    return (
        success_probs.union(shortcut_success_probs)
        .groupBy("node")
        .agg(F.sum("won").alias("won")),
        all_edges.groupBy("giver", "taker").agg(F.sum("share").alias("share")),
    )


def modularity_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 1e-3
) -> DataFrame:
    """Assign each ``node`` to a ``community``, treating the weighted edges as undirected.

    As in the Louvain method (Blondel et al., 2008), nodes move to the neighbouring community with
    the largest modularity gain, and the communities then become the nodes of the next level. A final
    refinement reassigns individual nodes. Sweeps and levels continue while they improve modularity
    by more than ``tolerance``. A higher ``resolution`` gives smaller communities.

    Assignments always use a shuffle join: a broadcast would collect them all again in every sweep.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "weight"
    )
    with _shuffle_cleanup_enabled(edges.sparkSession):
        return _detect_communities(
            materialize(_merge_parallel_edges(symmetric_edges)), resolution, tolerance
        )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query; otherwise files accumulate until garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _detect_communities(
    links: DataFrame, resolution: float, tolerance: float
) -> DataFrame:
    original_graph = graph = _Graph.of(links)
    (volume,) = links.agg(total("weight")).first()
    search = _CommunitySearch(max(volume, 1), resolution, tolerance)
    graph_checkpointer = IterationCheckpointer()
    member_checkpointer = IterationCheckpointer()
    members = None
    while True:
        level_checkpointer = IterationCheckpointer()
        singletons = graph.links.groupBy("node").agg(
            F.sum("weight").alias("degree"), F.col("node").alias("community")
        )
        assignments, gain = search.settle(
            level_checkpointer.store(singletons), graph, level_checkpointer
        )
        members = member_checkpointer.store(
            assignments if members is None else _reassign_members(members, assignments)
        )
        if gain > tolerance:
            graph = _Graph.of(
                graph_checkpointer.store(
                    _merge_parallel_edges(graph.between_communities(assignments))
                )
            )
        level_checkpointer.discard()
        if gain <= tolerance:
            graph_checkpointer.discard()
            return search.settle(members, original_graph, member_checkpointer)[
                0
            ].select("node", "community")


def _merge_parallel_edges(links: DataFrame) -> DataFrame:
    return links.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _reassign_members(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Propagate the coarsened graph's community assignments to the original nodes."""
    labels = assignments.selectExpr("node AS community", "community AS label").hint(
        "shuffle_hash"
    )
    return (
        skewed_join(members, labels, ["community"])
        .drop("community")
        .withColumnRenamed("label", "community")
    )


def _with_volumes(assignments: DataFrame, is_active: Column) -> DataFrame:
    """Return each node's community, the community's ``volume``, and whether it is an active singleton (``may_leave``)."""
    salted = assignments.withColumn(
        "lane", F.pmod(F.xxhash64("node"), F.lit(_COMMUNITY_LANES))
    )
    join_keys = ["community", "lane"]
    community_window = Window.partitionBy("community")
    is_active_singleton = (F.sum("nodes").over(community_window) == 1) & F.col("moves")
    volumes = (
        salted.groupBy(join_keys)
        .agg(
            F.sum("degree").alias("degrees"),
            F.count("*").alias("nodes"),
            F.bool_or(is_active).alias("moves"),
        )
        .select(
            *join_keys,
            F.sum("degrees").over(community_window).alias("volume"),
            is_active_singleton.alias("may_leave"),
        )
    )
    return salted.join(volumes.hint("shuffle_hash"), join_keys).select(
        "node", "community", "volume", "may_leave"
    )


@dataclass(frozen=True)
class _Graph:
    """Materialized edges (``links``) from ``node`` to ``other``. They are symmetric, so both columns have the same hubs."""

    links: DataFrame
    hubs: _Hubs

    @classmethod
    def of(cls, links: DataFrame) -> "_Graph":
        return cls(links, _Hubs.find(links, "node", links.count()))

    def between_communities(self, assignments: DataFrame) -> DataFrame:
        """Replace both endpoints of each edge with their communities."""
        links = self.links
        labels = assignments.select("node", "community")
        for node_col, neighbour_col in (("node", "other"), ("other", "node")):
            links = self.hubs.join(
                links,
                labels.withColumnRenamed("community", f"{node_col}_label"),
                node_col,
                neighbour_col,
            )
        return links.selectExpr("node_label AS node", "other_label AS other", "weight")


@dataclass(frozen=True)
class _CommunitySearch:
    """The Louvain local moving phase. ``volume`` is the total weight of the graph's symmetrized edges."""

    volume: int
    resolution: float
    tolerance: float

    def settle(
        self, assignments: DataFrame, graph: _Graph, checkpointer: IterationCheckpointer
    ) -> tuple[DataFrame, float]:
        """Run sweeps until the modularity gain is at most the tolerance; return the assignments and total gain."""
        modularities = [self._modularity(assignments, graph)]
        while (
            len(modularities) < 2
            or modularities[-1] - modularities[-2] > self.tolerance
        ):
            for batch in (0, 1):
                assignments = checkpointer.store(
                    self._moved(assignments, graph, len(modularities) - 1, batch)
                )
            modularities.append(self._modularity(assignments, graph))
        return assignments, modularities[-1] - modularities[0]

    def _modularity(self, assignments: DataFrame, graph: _Graph) -> float:
        # Edges are symmetric, so counting one direction twice halves the shuffled data.
        canonical_edges = graph.links.filter("node <= other").withColumn(
            "weight", F.expr("if(node = other, 1, 2) * weight")
        )
        internal_edges = (
            _Graph(canonical_edges, graph.hubs)
            .between_communities(assignments)
            .filter("node = other")
        )
        expected_fraction = self.resolution * (F.sum("degree") / self.volume) ** 2
        terms = (
            assignments.groupBy("community")
            .agg((-expected_fraction).alias("term"))
            .select("term")
        )
        return (
            terms.union(internal_edges.select(F.col("weight") / self.volume))
            .agg(total("term"))
            .first()[0]
        )

    def _moved(
        self, assignments: DataFrame, graph: _Graph, sweep: int, batch: int
    ) -> DataFrame:
        """Move half of the nodes to their best community; moving all at once would make many just swap communities."""

        def is_active(node_col: str) -> Column:
            return F.pmod(F.hash(node_col, F.lit(sweep)), F.lit(2)) == batch

        active_edges = graph.links.filter("node <> other").filter(is_active("node"))
        self_loops = assignments.selectExpr("node", "node AS other", "0 AS weight")
        community_edges = graph.hubs.join(
            active_edges.unionByName(self_loops),
            _with_volumes(assignments, is_active("node")),
            "other",
            "node",
        )
        community_edges = community_edges.selectExpr(
            "node", "community AS other", "volume", "may_leave", "weight"
        )
        # Aggregate the weights after the join to reuse its partitioning and avoid a shuffle.
        community_edges = graph.hubs.join(community_edges, assignments, "node", "other")
        candidates = community_edges.groupBy(
            community_edges.drop("weight").columns
        ).agg(F.sum("weight").alias("weight"))
        is_current_community = F.col("other") == F.col("community")
        volume_without_node = F.col("volume") - F.when(
            is_current_community, F.col("degree")
        ).otherwise(0)
        gain = (
            F.col("weight")
            - self.resolution / self.volume * F.col("degree") * volume_without_node
        )
        best_community = F.max(F.struct(gain, is_current_community, "other"))[
            "other"
        ].alias("community")
        # When two singletons are both active, only the higher ID may join the lower.
        valid_candidates = candidates.filter("NOT may_leave OR other <= community")
        return valid_candidates.groupBy("node", "degree").agg(best_community)

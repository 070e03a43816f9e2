"""Tests for the iterative graph jobs, checked against direct solutions of their equations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest

from shoptrail.functions.events import STAGES
from shoptrail.operators import graphs, networks
from shoptrail.operators.skew import HOT_KEY_SETTING
from shoptrail.session import create_child_session
from shoptrail.sources.scratch import IterationCheckpointer
from shoptrail.sources.shop import Shop
from tests.comparison import assert_same_rows
from tests.shops import make_event, make_dataframe, make_session_token


@pytest.fixture(params=["sample_dir", "odd_dir"])
def events(request, spark):
    return Shop(spark, request.getfixturevalue(request.param)).events()


def get_session_steps(rows, stages) -> list[list[tuple]]:
    """Return the sorted (time, stage, product) steps of each session."""
    sessions = defaultdict(list)
    for row in rows:
        if row.user_session is not None and row.event_type in stages:
            step = (row.event_time, stages.index(row.event_type), row.product_id)
            sessions[row.user_id, row.user_session].append(step)
    return [sorted(steps) for steps in sessions.values()]


def count_transitions(rows) -> tuple[list[int], np.ndarray]:
    products = sorted({row.product_id for row in rows})
    counts = np.zeros((len(products), len(products)))
    for steps in get_session_steps(rows, ["view"]):
        for (*_, source), (*_, target) in pairwise(steps):
            counts[products.index(source), products.index(target)] += source != target
    return products, counts


def assert_exact_purchase_probabilities(events):
    transitions = defaultdict(Counter)
    for steps in get_session_steps(events.collect(), STAGES):
        for (_, stage, product), next_step in zip(
            steps, [*steps[1:], (None, 0, "exit")]
        ):
            if stage < 2:
                transitions[product][
                    "success" if next_step[1] == 2 else next_step[2]
                ] += 1
    targets = [*transitions, "success"]
    probs = np.array(
        [
            [outgoing[target] / outgoing.total() for target in targets]
            for outgoing in transitions.values()
        ]
    )
    expected = dict(
        zip(
            transitions,
            np.linalg.solve(np.eye(len(transitions)) - probs[:, :-1], probs[:, -1]),
        )
    )
    actual = networks.product_purchase_probability(events).collect()
    expected_counts = [
        (product, outgoing.total(), outgoing["success"])
        for product, outgoing in transitions.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected_counts)
    assert {row.product_id: row.purchase_chance for row in actual} == pytest.approx(
        expected, rel=1e-3, abs=1e-15
    )


def walk(session: int, products, final_event_type: str | None = None) -> list[dict]:
    steps = [("view", product) for product in products] + (
        [(final_event_type, 0)] if final_event_type else []
    )
    return [
        make_event(
            event_type, product, offset, user_session=make_session_token(session)
        )
        for offset, (event_type, product) in enumerate(steps)
    ]


def test_navigation_scores_match_exact_pagerank(events):
    products, counts = count_transitions(events.collect())
    size = len(products)
    out_degree = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, counts / np.maximum(out_degree, 1), 1 / size
    )
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )
    actual = sorted(networks.product_navigation_rank(events).collect())
    assert [row[:3] for row in actual] == list(
        zip(products, counts.sum(axis=0), counts.sum(axis=1))
    )
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-3)


def test_purchase_probabilities_match_markov_chain_solution(events):
    assert_exact_purchase_probabilities(events)


def test_purchase_probabilities_on_long_chains_short_cycles_and_dead_ends(spark):
    chain = walk(1, range(100, 400), "purchase")
    cycle = walk(2, [1, 2, 3] * 500, "purchase") + walk(3, [1, 3, 2] * 500)
    dead_end = walk(4, [7, 8] * 50)
    unlikely_purchase = walk(5, range(20, 40), "purchase") + [
        row for n in range(20, 40) for row in walk(n, [n])
    ]
    assert_exact_purchase_probabilities(
        make_dataframe(spark, chain + cycle + dead_end + unlikely_purchase)
    )


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = Random(4).sample(range(10, 2000), 1500)
    edges = spark.createDataFrame(
        [*pairwise(chain), (1, 2), (2, 1), (3, 3)], "a long, b long"
    )
    expected = [(node, min(chain)) for node in chain if node != min(chain)] + [(2, 1)]
    assert_same_rows(graphs.connected_components(edges), expected)


def test_cliques_joined_by_single_edges_are_separate_communities(spark):
    cliques = [range(start, start + 6) for start in (10, 20, 30)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        (15, 20),
        (25, 30),
        (99,),
    ]
    rows = [row for session, pair in enumerate(pairs) for row in walk(session, pair)]
    actual = networks.product_communities(make_dataframe(spark, rows))
    expected = [(product, clique[0], 6) for clique in cliques for product in clique] + [
        (99, 99, 1)
    ]
    assert_same_rows(
        actual.select("product_id", "community_id", "community_size"), expected
    )


def test_communities_have_higher_modularity_than_departments(spark, sample_dir):
    events = Shop(spark, sample_dir).events()
    _, counts = count_transitions(events.collect())
    adjacency = (counts + counts.T) / (2 * counts.sum())
    actual = sorted(networks.product_communities(events).collect())

    def compute_modularity(labels) -> float:
        same_label = np.equal.outer(labels, labels)
        return (adjacency - np.outer(adjacency.sum(axis=0), adjacency.sum(axis=0)))[
            same_label
        ].sum()

    departments = [(row.category_code or "").split(".")[0] for row in actual]
    assert (
        compute_modularity([row.community_id for row in actual])
        > compute_modularity(departments) + 0.1
    )
    assert np.mean([row.department_share or 0 for row in actual]) > 0.75


def test_communities_merge_until_modularity_stops_improving(spark):
    # At this low resolution the whole ring is one community, which takes many aggregation levels to reach.
    ring = spark.range(120).selectExpr(
        "id AS source", "(id + 1) % 120 AS target", "1L AS weight"
    )
    assert (
        graphs.modularity_communities(ring, resolution=0.001)
        .select("community")
        .distinct()
        .count()
        == 1
    )


def test_community_detection_handles_catalog_too_large_to_broadcast(spark):
    # A broadcast table takes at least 1 MB; one with a row for each of these products exceeds the limit.
    session = create_child_session(spark, {"spark.sql.maxBroadcastTableSize": "1200k"})
    original_conf = session.conf.getAll
    paired_views = session.range(30_000).selectExpr(
        "timestamp_seconds(id) AS event_time",
        "'view' AS event_type",
        "id AS product_id",
        "'garden.seeds' AS category_code",
        "id div 2 AS user_id",
        "string(id div 2) AS user_session",
    )
    actual = networks.product_communities(paired_views).select(
        "product_id", "community_id", "community_size"
    )
    assert_same_rows(
        actual, [(product, product - product % 2, 2) for product in range(30_000)]
    )
    assert session.conf.getAll == original_conf


def test_hot_key_splitting_does_not_change_communities(spark):
    star_edges = [(hub, hub + leaf) for hub in (100, 200) for leaf in range(1, 30)]
    rows = [
        row
        for session, pair in enumerate([*star_edges, (100, 200), (1, 2)])
        for row in walk(session, pair)
    ]
    actual = networks.product_communities(
        make_dataframe(create_child_session(spark, {HOT_KEY_SETTING: "5"}), rows)
    )
    expected = [(hub + leaf, hub, 30) for hub in (100, 200) for leaf in range(30)] + [
        (1, 1, 2),
        (2, 1, 2),
    ]
    assert_same_rows(
        actual.select("product_id", "community_id", "community_size"), expected
    )


def test_slow_mixing_graph_converges_with_limited_shortcut_budget(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_SHORTCUT_ALLOWANCE", 0)
    monkeypatch.setattr(graphs, "_MAX_PASSES", 25)
    purchase_cycle = [1, 2, 3, 1, 3, 2]
    exit_cycle = [7, 8, 9, 7, 9, 8]
    assert_exact_purchase_probabilities(
        make_dataframe(
            spark,
            walk(1, purchase_cycle * 300, "purchase")
            + walk(2, purchase_cycle * 100 + exit_cycle * 300),
        )
    )


def test_hub_edges_are_spread_across_partitions_in_each_iteration(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = create_child_session(spark, {**settings, HOT_KEY_SETTING: "50"})
    flows = graphs._Flows.along(
        session.range(4000).selectExpr(
            "id % 2 * id AS giver", "id AS taker", "0.5D AS share"
        )
    )
    scores = ones = session.range(4000).selectExpr("id AS node", "1D AS score")
    for _ in range(3):
        partition_counts = Counter(
            flows.inflow(scores)
            .selectExpr("giver = 0", "spark_partition_id()")
            .collect()
        )
        assert (
            partition_counts.total() == 4000 and max(partition_counts.values()) < 1000
        )
        scores = flows.walk(scores, ones, 1)


def test_checkpoint_deletes_previous_iteration_files(spark):
    checkpointer = IterationCheckpointer()
    first = checkpointer.store(spark.range(3))
    files = [Path(uri.removeprefix("file:")) for uri in first.inputFiles()]
    assert all(file.exists() for file in files)
    assert_same_rows(checkpointer.store(first.filter("id > 1")), [(2,)])
    assert not any(file.exists() for file in files)

"""Tests that the hot-key code paths return the same results as plain windows and all-pairs joins."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail.cli import discover_jobs
from shoptrail.functions.events import SESSION_KEYS
from shoptrail.operators.cooccurrence import find_cooccurring_pairs
from shoptrail.operators.ordering import number_rows, with_next_row
from shoptrail.operators.skew import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    fits_broadcast,
    lookup_join,
    transform_with_hot_keys,
)
from shoptrail.session import create_child_session
from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.shops import (
    make_event,
    make_dataframe,
    make_session_token,
    write_shop_tables,
)

HOT_KEY_SPLITTING_JOBS = [
    "cart_recovery",
    "purchase_last_view",
    "session_paths",
    "inactivity_visits",
    "product_price_history",
]


def test_only_hot_keys_use_split_path(spark):
    def tag_with_path(path: str):
        return lambda subset: subset.withColumn("path", F.lit(path))

    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    path_counts = (
        transform_with_hot_keys(
            df, ["key"], tag_with_path("whole"), tag_with_path("split")
        )
        .groupBy("path")
        .count()
    )
    assert dict(path_counts.collect()) == {"split": 200_000, "whole": 400_000}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark, how):
    settings = {
        HOT_KEY_SETTING: "100",
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = create_child_session(
        spark, {**settings, "spark.sql.adaptive.enabled": "false"}
    )
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    df = session.range(3000, numPartitions=8).selectExpr(key_expr, "id")
    lookup_df = session.range(1500).selectExpr("int(id) AS key", "-id AS value")
    joined = lookup_join(df, lookup_df, ["key"], how)
    assert_same_rows(joined, df.join(lookup_df, "key", how))
    partition_counts = Counter(
        partition_id
        for (partition_id,) in joined.select(F.spark_partition_id()).collect()
    )
    assert max(partition_counts.values()) < 400


@pytest.mark.parametrize("hot_above", ["1", "1000000"])
@pytest.mark.parametrize("name", HOT_KEY_SPLITTING_JOBS)
def test_job_matches_reference_with_and_without_hot_key_splitting(
    spark, odd_dir, name, hot_above
):
    job = discover_jobs()[name]
    result = job(create_child_session(spark, {HOT_KEY_SETTING: hot_above}), odd_dir)
    assert_matches_sql(result, get_reference_sql(job), odd_dir)


@pytest.mark.parametrize("hot_above", ["1", "1000000"])
def test_next_row_is_found_across_empty_hour_buckets(spark, hot_above):
    rng = Random(2)
    rows = [
        make_event("view", rng.randrange(3), rng.randrange(60) ** 2 * 20, n % 2)
        for n in range(200)
    ]
    step_counts = Counter(
        (row["user_id"], row["event_time"], row["product_id"]) for row in rows
    )
    sorted_steps = sorted(step_counts)
    expected = [
        (
            *step,
            step_counts[step],
            *(next_step[1:] if next_step[0] == step[0] else (None, None)),
        )
        for step, next_step in zip(sorted_steps, [*sorted_steps[1:], (None,)])
    ]
    events = make_dataframe(
        create_child_session(spark, {HOT_KEY_SETTING: hot_above}), rows
    )
    actual = with_next_row(events, ["user_id"], ["event_time", "product_id"])
    assert_same_rows(
        actual.select("user_id", "event_time", "product_id", "copies", "next.*"),
        expected,
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = create_child_session(spark, {"spark.sql.adaptive.enabled": "false"})
    numbered = number_rows(session.range(1000), [F.desc("id")], "number")
    assert_same_rows(numbered, [(value, 1000 - value) for value in range(1000)])


@pytest.mark.parametrize("crowded_above", [0, 6, 1000])
@pytest.mark.parametrize(
    "witness, reach", [(SESSION_KEYS, None), (("user_id",), timedelta(seconds=10))]
)
def test_cooccurring_pairs_match_brute_force(spark, witness, reach, crowded_above):
    rng = Random(3)
    rows = [
        make_event(
            "view",
            rng.randrange(40),
            rng.randrange(-span, span),
            user,
            user_session=make_session_token(session),
        )
        for user in range(12)
        for session, (size, span) in enumerate(
            rng.sample([(3, 10), (5, 15), (25, 300), (40, 15)], 2)
        )
        for _ in range(size)
    ]
    cooccurrences = {
        (
            tuple(a[name] for name in witness),
            *sorted([a["product_id"], b["product_id"]]),
        )
        for a, b in combinations(rows, 2)
        if all(a[name] == b[name] for name in SESSION_KEYS)
        and a["product_id"] != b["product_id"]
        if reach is None or abs(a["event_time"] - b["event_time"]) <= reach
    }
    expected = [
        (*pair, n)
        for pair, n in Counter(entry[1:] for entry in cooccurrences).items()
        if n > 1
    ]
    assert_same_rows(
        find_cooccurring_pairs(
            make_dataframe(spark, rows), witness, reach, crowded_above
        ),
        expected,
    )


def test_basket_with_five_billion_pairs_is_counted_without_materializing_them(spark):
    large_basket = spark.range(100_000).selectExpr(
        "0L AS user_id", "'giant' AS user_session", "id AS product_id"
    )
    small_basket = spark.range(-1, 2).selectExpr("1L", "'small'", "id")
    assert_same_rows(
        find_cooccurring_pairs(large_basket.union(small_basket), SESSION_KEYS),
        [(0, 1, 2)],
    )


def test_table_with_few_rows_but_long_strings_is_not_broadcast(spark):
    assert fits_broadcast(spark.range(100_000).selectExpr("string(id) AS code"))
    assert not fits_broadcast(
        spark.range(100_000).selectExpr("lpad(id, 500, '0') AS code")
    )


def test_also_viewed_matches_brute_force_for_products_with_identical_viewers(
    spark, tmp_path
):
    rng = Random(5)
    burst_views = [
        make_event("view", product, product / 2, user)
        for user in (1, 2, 3)
        for product in range(user, 110, user)
    ]
    periodic_views = [
        make_event("view", product, product % 3 * 250, 4) for product in range(240)
    ]
    random_views = [
        make_event("view", rng.randrange(80, 110), 0, user)
        for user in range(5, 40)
        for _ in range(3)
    ]
    shop_dir = write_shop_tables(
        tmp_path, shop_events=burst_views + periodic_views + random_views
    )
    job = discover_jobs()["also_viewed"]
    assert_matches_sql(job(spark, shop_dir), get_reference_sql(job), shop_dir)


def test_pair_count_is_linear_for_two_crawlers_viewing_same_products(spark):
    views = make_dataframe(
        spark,
        [
            make_event("view", product, product / 100, user)
            for user in (1, 2)
            for product in range(8000)
        ],
    )
    assert (
        find_cooccurring_pairs(
            views, ["user_id"], timedelta(minutes=5), partners=10
        ).count()
        == 11 * 8000 - 66
    )

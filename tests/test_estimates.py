"""Tests that sketch estimates stay within their stated error bounds of the exact counts."""

from datetime import date

import numpy as np
import pytest

from shoptrail.operators import sketches
from shoptrail.queries import estimates, shared_sql
from tests.comparison import connect_duckdb


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return sorted(connection.sql(query).fetchall())


def test_funnel_reach(spark, data_dir):
    query = f"""
        SELECT event_type, count(*), count(DISTINCT user_id), count(DISTINCT product_id)
        FROM shop_events WHERE {shared_sql.IS_STAGE} GROUP BY 1"""
    actual = sorted(estimates.approx_funnel_reach(spark, data_dir).collect())
    for row, expected in zip(actual, run_reference_query(data_dir, query), strict=True):
        assert row[:2] == expected[:2] and row[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )


def test_brand_reach(spark, data_dir):
    query = f"""
        SELECT brand, period, count(DISTINCT event_time::DATE), count(DISTINCT user_id)
        FROM (SELECT *, unnest([{shared_sql.MONTH}, 'all']) AS period FROM shop_events)
        WHERE brand IS NOT NULL GROUP BY 1, 2"""
    actual = sorted(estimates.approx_brand_reach(spark, data_dir).collect())
    for row, expected in zip(actual, run_reference_query(data_dir, query), strict=True):
        assert row[:3] == expected[:3] and row[3] == pytest.approx(
            expected[3], rel=0.05, abs=2
        )


def test_brand_overlap(spark, data_dir):
    query = """
        SELECT brand, list(DISTINCT user_id) FROM shop_events WHERE brand IS NOT NULL
        GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 20"""
    users_by_brand = {
        brand: set(users) for brand, users in run_reference_query(data_dir, query)
    }
    expected = [
        (
            a,
            b,
            len(users_by_brand[a] | users_by_brand[b]),
            len(users_by_brand[a] & users_by_brand[b]),
        )
        for a in users_by_brand
        for b in users_by_brand
        if a < b
    ]
    assert sorted(estimates.approx_brand_overlap(spark, data_dir).collect()) == expected


def test_session_quantiles(spark, data_dir):
    query = f"SELECT has_purchase, session_duration_seconds, event_count FROM ({shared_sql.sessions()})"
    sessions = np.array(run_reference_query(data_dir, query))
    purchase_flags = {"purchasers": [1], "non_purchasers": [0], "all_users": [0, 1]}
    actual = estimates.approx_session_quantiles(spark, data_dir).collect()
    assert len(actual) == 15
    for row in actual:
        segment = sessions[np.isin(sessions[:, 0], purchase_flags[row.user_type]), 1:]
        rank = row.percentile / 100 * len(segment)
        tolerance = 0.005 * len(segment) + 1
        assert row.session_count == len(segment)
        assert ((segment < row[3:]).sum(axis=0) <= rank + tolerance).all()
        assert ((segment <= row[3:]).sum(axis=0) >= rank - tolerance).all()


def test_heavy_hitter_products(spark, data_dir):
    query = f"""
        SELECT {shared_sql.MONTH} AS month, product_id, sum(count(*)) OVER (PARTITION BY month), count(*)
        FROM shop_events WHERE event_type = 'view' GROUP BY 1, 2"""
    exact_counts = run_reference_query(data_dir, query)
    actual = set(map(tuple, estimates.approx_heavy_products(spark, data_dir).collect()))
    assert {row for row in exact_counts if row[3] >= 0.01 * row[2]} <= actual
    assert actual <= {row for row in exact_counts if row[3] >= 0.008 * row[2]}


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 400,000 view events with far more distinct users and products than any sketch tracks exactly."""
    return spark.range(400_000).selectExpr(
        "timestamp_ntz'2020-01-01' + make_dt_interval(int(id % 20)) AS event_time",
        "'view' AS event_type",
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 128 = 1 THEN -2 ELSE id END AS product_id",
        "if(id < 200000, 'a', 'b') AS brand",
        "id % 300000 AS user_id",
    )


def test_high_cardinality_estimates_are_within_tolerance(crowd):
    assert sketches.funnel_reach(crowd).first().approx_users == pytest.approx(
        300_000, rel=0.03
    )
    assert sketches.brand_overlap(crowd).first()[2:] == pytest.approx(
        (300_000, 100_000), abs=9000
    )
    daily_sketches_df = sketches.brand_day_sketches(crowd)
    reach_df = sketches.brand_reach_between(
        daily_sketches_df, date(2020, 1, 3), date(2020, 1, 12)
    )
    assert [row[1:] for row in reach_df.collect()] == [
        (10, pytest.approx(100_000, rel=0.03))
    ] * 2


def test_detects_heavy_hitter_at_exactly_one_percent_in_long_tail_data(crowd):
    actual = sketches.heavy_hitter_products(crowd).collect()
    assert [tuple(row) for row in actual] == [
        ("2020-01", -1, 400_000, pytest.approx(4000, abs=800))
    ]

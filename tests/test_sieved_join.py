"""Tests for semi and anti joins prefiltered by a Bloom filter, checked against plain joins."""

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import skew
from shoptrail.session import create_child_session
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize(
    "broadcast_rows",
    [0, 50, 1000],
    ids=["a full filter", "a roomy filter", "no filter"],
)
def test_prefiltered_join_matches_plain_join(spark, how, broadcast_rows):
    session = create_child_session(
        spark,
        {skew.BROADCAST_SETTING: str(broadcast_rows), skew.HOT_KEY_SETTING: "100"},
    )
    key_expr = (
        "int(CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id - 100 END) AS key"
    )
    df = session.range(1500).selectExpr(
        key_expr, "id AS sieve_word", "id AS sieve_bits", "id AS hot_hash"
    )
    lookup_df = session.range(-98, 1400, 7).selectExpr("nullif(id, 0) AS key")
    assert_same_rows(
        skew.prefiltered_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how),
    )


def test_bloom_filter_drops_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    session = create_child_session(spark, {skew.BROADCAST_SETTING: "300"})
    monkeypatch.setattr(skew, "skewed_join", lambda df, *_: df)
    shuffled = skew.prefiltered_join(
        session.range(20_000), session.range(2000), ["id"], "left_semi"
    )
    assert shuffled.filter(F.col("id") < 2000).count() == 2000
    assert shuffled.filter(F.col("id") >= 2000).count() < 0.04 * 18_000

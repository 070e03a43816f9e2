"""Tests for leaderboard thresholds, limits and tie-breaking."""

import pytest

from shoptrail import schemas
from shoptrail.operators import reports, views
from tests.shops import make_dataframe


def catalog(spark, counts):
    products = [
        (product_id, None, None, None, *totals) for product_id, totals in counts.items()
    ]
    lookups = make_dataframe(spark, [], schemas.BRANDS), make_dataframe(
        spark, [], schemas.CATEGORIES
    )
    return make_dataframe(spark, products, schemas.PRODUCTS), *lookups


def collect_product_ids(df) -> list[int]:
    return sorted(row.product_id for row in df.collect())


def test_conversion_requires_100_views_and_abandonment_more_than_10_carts(spark):
    tables = catalog(spark, {1: (99, 11, 0), 2: (100, 10, 0)})
    assert collect_product_ids(views.product_conversion(*tables)) == [2]
    assert collect_product_ids(views.abandoned_carts(*tables)) == [1]


@pytest.mark.parametrize("view", [views.product_conversion, views.abandoned_carts])
def test_ties_at_row_limit_are_broken_by_product_id(spark, view):
    tables = catalog(
        spark, {product_id: (100, 11, 1) for product_id in range(1001, 0, -1)}
    )
    assert collect_product_ids(view(*tables)) == list(range(1, 1001))


def test_equal_rounded_rates_are_ranked_by_purchases(spark):
    tables = catalog(spark, {1: (300, 0, 100), 2: (10_000, 0, 3333), 3: (100, 0, 34)})
    ranked_df = reports.top_converting_products(
        views.product_conversion(*tables), limit=2
    )
    assert [row.product_id for row in ranked_df.collect()] == [3, 2]


@pytest.mark.parametrize(
    "report", [reports.top_converting_products, reports.top_abandoned_products]
)
@pytest.mark.parametrize("limit", [0, 101])
def test_rejects_limit_outside_1_to_100(spark, report, limit):
    with pytest.raises(ValueError, match="between 1 and 100"):
        report(spark.range(0), limit)

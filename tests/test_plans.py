"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from shoptrail.cli import discover_jobs
from shoptrail.operators import counters, sessions, views
from shoptrail.plans.loading import write_events
from shoptrail.session import create_child_session
from shoptrail.sources.shop import Shop


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def shop(spark, sample_dir) -> Shop:
    return Shop(
        create_child_session(spark, {"spark.sql.maxMetadataStringLength": "1000"}),
        sample_dir,
    )


def test_funnel_scans_once_with_column_pruning_and_predicate_pushdown(shop):
    plan = get_executed_plan(views.sales_funnel(shop.events()))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "event_time",
        "event_type",
        "product_id",
        "user_id",
    ]
    assert "PushedFilters: [In(event_type" in plan


def test_month_filter_prunes_partitions(shop, warehouse):
    write_events(shop.events(), warehouse)
    plan = get_executed_plan(warehouse.read("events").where("event_month = '2020-02'"))
    assert re.search(r"PartitionFilters: \[.*event_month#\d+ = 2020-02", plan)


def test_brand_trend_scans_once_with_partition_pruning(shop):
    (filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\]",
        get_executed_plan(discover_jobs()["brand_trend"](shop.spark, shop.folder)),
    )
    assert ">= 2019-11" in filters and "<= 2020-02" in filters


def test_small_upsert_shuffles_only_affected_sessions(shop, warehouse):
    stored = warehouse.replace("sessions", shop.sessions())
    merged = sessions.upsert_sessions(
        stored, warehouse.replace("pieces", stored.limit(3))
    )
    plan_nodes = re.findall(
        r"Exchange hash|BroadcastHashJoin .* Left(?:Semi|Anti)",
        get_executed_plan(merged),
    )
    assert [node.split()[-1] for node in plan_nodes] == ["hash", "LeftSemi", "LeftAnti"]
    assert merged.count() == stored.count()


def test_lookup_is_broadcast_only_below_threshold(spark, shop):
    low_threshold_shop = Shop(
        create_child_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}),
        shop.folder,
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        views.brand_daily_trends(shop.events(), shop.brands())
    )
    assert "Broadcast" not in get_executed_plan(
        views.brand_daily_trends(
            low_threshold_shop.events(), low_threshold_shop.brands()
        )
    )


def test_leaderboard_uses_top_k_instead_of_global_sort(shop):
    products = counters.product_counters(shop.products(), shop.events())
    plan = get_executed_plan(
        views.product_conversion(products, shop.brands(), shop.categories())
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_sessions_use_partial_hash_aggregation_before_both_shuffles(shop):
    plan_nodes = re.findall(
        r"Exchange|\w+Aggregate|Sort |Window",
        get_executed_plan(sessions.build_sessions(shop.events())),
    )
    assert plan_nodes == ["HashAggregate", "Exchange", "HashAggregate"] * 2


@pytest.mark.parametrize(
    "name",
    [
        "approx_brand_overlap",
        "bought_together",
        "category_brand_share",
        "counter_totals",
        "crawler_days",
        "ordered_funnel",
        "product_dimension_drift",
        "purchase_last_view",
    ],
)
def test_job_avoids_nested_loop_joins_and_python_udfs(shop, name):
    plan = get_executed_plan(discover_jobs()[name](shop.spark, shop.folder))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )

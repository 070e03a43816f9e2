"""Tests that interrupted, repeated and incremental runs produce the same tables as a single clean run."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count

import pytest

from shoptrail import schemas
from shoptrail.cli import discover_jobs
from shoptrail.functions.times import MonthRange
from shoptrail.operators import views
from shoptrail.plans import build, loading, reporting, updates
from shoptrail.queries.workspace import open_seeded_warehouse
from shoptrail.sources.folders import Folder
from shoptrail.sources.shop import Shop
from tests.comparison import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.shops import make_event, make_dataframe

JOBS = discover_jobs()

# (job name, n): a failure is injected right after the job publishes its nth table version.
FAILURE_POINTS = [
    ("build_warehouse", 5),
    ("extend_warehouse", 2),
    ("extend_warehouse", 6),
    ("load_csv_strict", 3),
    ("load_csv_lenient", 1),
    ("load_dimensions", 4),
    ("load_event_fact", 1),
    ("rebuild_lookups", 3),
    ("erase_users", 3),
    ("user_event_counters", 1),
    ("build_sessions", 1),
    ("merge_sessions", 1),
    ("update_product_counters", 1),
    ("update_user_counters", 1),
    ("upsert_users", 1),
    ("upsert_products", 1),
    ("build_report_views", 4),
    ("refresh_report_views", 7),
    ("refresh_touched_brand_days", 3),
    ("refresh_touched_brand_days", 5),
    ("stream_csv_files", 3),
    ("stream_event_fact", 2),
    ("stream_sales_funnel", 2),
    ("stream_brand_trends", 2),
    ("stream_sessions", 2),
    ("stream_product_counters", 3),
    ("stream_cart_alerts", 3),
    ("stream_cart_alerts", 4),
    ("stream_trending_products", 2),
    ("stream_visits", 2),
]


@pytest.fixture(scope="module")
def restarts(spark, odd_dir, tmp_path_factory):
    """Run the ``FAILURE_POINTS`` cases concurrently, failing each job right after a publish and restarting it."""
    countdowns = {}
    original_create_text = Folder.create_text

    def publish_then_fail(folder: Folder, name: str, text: str):
        original_create_text(folder, name, text)
        countdown = countdowns.get(folder.path.rsplit("/", 2)[0])
        if countdown and next(countdown) == 1:
            raise RuntimeError("stopped for the test")

    def fail_and_restart(name: str, fail_after: int, path: str):
        countdowns[path] = count(fail_after, -1)
        with pytest.raises(Exception, match="stopped for the test"):
            JOBS[name](spark, odd_dir, path)
        assert_matches_sql(
            JOBS[name](spark, odd_dir, path), get_reference_sql(JOBS[name]), odd_dir
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(Folder, "create_text", publish_then_fail)
        return {
            case: pool.submit(
                fail_and_restart, *case, str(tmp_path_factory.mktemp(case[0]))
            )
            for case in FAILURE_POINTS
        }


@pytest.mark.parametrize("name, stop", FAILURE_POINTS)
def test_interrupted_job_recovers_on_restart(restarts, name, stop):
    restarts[name, stop].result()


def test_monthly_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    merge = JOBS["merge_sessions"]
    merge(spark, odd_dir, str(tmp_path), ["2020-04", "2019-11"])
    merge(spark, odd_dir, str(tmp_path), ["2019-11", "2019-10"])
    assert_matches_sql(
        merge(spark, odd_dir, str(tmp_path)), get_reference_sql(merge), odd_dir
    )


def test_extend_lookup_keys_is_idempotent(spark, odd_dir, warehouse):
    first, second = (
        JOBS["extend_lookup_keys"](spark, odd_dir, warehouse.folder.path)
        for _ in range(2)
    )
    assert_same_rows(second.drop("is_new"), first.drop("is_new"))
    assert second.filter("is_new").isEmpty()
    assert warehouse.read("categories").filter("category_code = 'a..c'").first()[
        2:
    ] == ("a", "", "c")


def test_reload_month_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        JOBS["reload_month"](spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second.drop("rows_before"), first.drop("rows_before"))


def test_out_of_range_event_time_aborts_entire_load(spark, warehouse):
    staging = make_dataframe(spark, [make_event(), make_event(at=datetime(2020, 2, 1))])
    report = loading.load_event_fact(
        staging, warehouse, MonthRange("2020-01", "2020-01")
    )
    assert_same_rows(report, [("2020-01", 1, 0), ("outside", 1, 0)])
    assert not warehouse.table("events").exists()


def test_incremental_refresh_with_overlapping_batches_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    shop = Shop(spark, odd_dir)
    warehouse = open_seeded_warehouse(spark, odd_dir, str(tmp_path), "events", "brands")
    reporting.store_view(warehouse, "brand_daily_trends")
    for batch_filter in ("event_id % 3 < 2", "event_id % 3 > 0", "event_id % 3 < 2"):
        updates.refresh_touched_brand_days(shop.feed().filter(batch_filter), warehouse)
    all_events = shop.events().unionByName(
        shop.feed().distinct(), allowMissingColumns=True
    )
    rebuilt = views.brand_daily_trends(all_events, shop.brands())
    assert_same_rows(warehouse.read("brand_daily_trends").drop("event_month"), rebuilt)


def test_failed_view_keeps_its_rows_while_others_refresh(spark, odd_dir, tmp_path):
    names = ["sales_funnel", "abandoned_carts", "brand_daily_trends"]
    for name in names:
        JOBS[name](spark, odd_dir, str(tmp_path))
    events_only_warehouse = open_seeded_warehouse(
        spark, odd_dir, str(tmp_path), "events"
    )
    before = {
        row.view_name: row
        for row in reporting.view_sizes(events_only_warehouse, names).collect()
    }
    updates.append_delivery(Shop(spark, odd_dir).feed(), events_only_warehouse)
    after = {
        row.view_name: row
        for row in reporting.refresh_views(events_only_warehouse, names).collect()
    }
    assert [after[name].refreshed for name in names] == [True, False, False]
    assert [
        after[name].total_after == before[name].control_total for name in names
    ] == [False, True, True]
    assert "products is out of date" in after["abandoned_carts"].error


def test_refresh_rejects_unknown_view(warehouse):
    with pytest.raises(ValueError, match="sales_tunnel"):
        reporting.refresh_views(warehouse, ["sales_tunnel"])


def test_report_is_served_without_source_events(spark, odd_dir, tmp_path):
    JOBS["sales_funnel"](spark, odd_dir, str(tmp_path))
    report = JOBS["funnel_report"](spark, str(tmp_path / "no-data"), str(tmp_path))
    assert_matches_sql(report, get_reference_sql(JOBS["funnel_report"]), odd_dir)


def test_integrity_check_rejects_key_violations(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    table_names = ("brands", "categories", "products", "users", "sessions")
    with pytest.raises(build.IntegrityError):
        build.check_integrity({name: getattr(shop, name)() for name in table_names})


def test_normalized_events_have_stable_unique_ids_and_lowest_matching_keys(
    spark, odd_dir
):
    normalized = JOBS["normalized_events"](spark, odd_dir)
    assert normalized.columns == schemas.KEYED_EVENTS.names
    assert (
        normalized.select("event_id").dropna().distinct().count() == normalized.count()
    )
    assert_same_rows(normalized, normalized.repartition(3))
    expected = """
        SELECT event_time, event_type, product_id,
            (CASE category_code WHEN 'a.b.c' THEN 1 WHEN '.b' THEN 3 ELSE 4 END)::BIGINT AS category_id,
            (CASE brand WHEN 'quelvorn' THEN 1 WHEN 'QUELVORN' THEN 3 WHEN '' THEN 5 END)::BIGINT AS brand_id,
            price, user_id, ('0x' || md5(user_session || user_id)[:15])::BIGINT AS session_id
        FROM shop_events"""
    assert_matches_sql(normalized.drop("event_id"), expected, odd_dir)

"""Tests for streaming queries, fed one batch at a time and restarted from their checkpoint for each batch."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from shoptrail import schemas
from shoptrail.sources.warehouse import Snapshot
from shoptrail.streaming import ingest, sinks, totals, windows
from shoptrail.streaming.feed import read_feed
from shoptrail.streaming.replay import run_available_now
from shoptrail.streaming.sinks import KeyedTable, MicroBatch
from tests.comparison import assert_same_rows
from tests.shops import BASE_TIME, make_event, make_dataframe

MINUTE, HOUR, DAY = 60, 3600, 86_400


def after(seconds: float):
    return BASE_TIME + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def append_and_run(stream, *rows):
        input_dir = str(tmp_path / "inbox")
        make_dataframe(spark, rows, schemas.FEED).write.mode("append").parquet(
            input_dir
        )
        return run_available_now(stream(read_feed(spark, input_dir), warehouse))

    return append_and_run


def test_deduplicates_events_months_later_but_keeps_late_events(deliver, warehouse):
    first = make_event(event_id=1)
    deliver(ingest.event_fact, first, first, make_event(at=90 * DAY, event_id=2))
    deliver(ingest.event_fact, first, {**first, "event_id": 3})
    stored = warehouse.read("events").select("event_id", "event_month")
    assert_same_rows(stored, [(1, "2020-01"), (2, "2020-04"), (3, "2020-01")])


def test_funnel_is_queryable_after_each_batch_and_counts_users_once_per_month(
    deliver, spark
):
    deliver(totals.sales_funnel, make_event(event_id=1))
    assert spark.table("live_sales_funnel").collect() == [("view", 1, 1, 1)]
    next_month_event = make_event(at=30 * DAY, event_id=3)
    deliver(
        totals.sales_funnel,
        make_event(event_id=1),
        make_event(product=2, event_id=2),
        next_month_event,
    )
    assert spark.table("live_sales_funnel").collect() == [("view", 3, 2, 3)]


def test_late_event_updates_past_daily_brand_totals(deliver, spark, warehouse):
    warehouse.replace("brands", make_dataframe(spark, [(7, "acme")], schemas.BRANDS))
    null_price_purchase = make_event("purchase", brand="acme", event_id=1)
    deliver(
        totals.brand_trends,
        null_price_purchase,
        make_event(at=DAY, brand="acme", event_id=2),
    )
    deliver(
        totals.brand_trends,
        null_price_purchase,
        make_event("purchase", brand="acme", price=Decimal(5), event_id=3),
    )
    assert_same_rows(
        warehouse.read("live_brand_trends").drop("event_month"),
        [
            (BASE_TIME.date(), "acme", 7, 0, 0, 2, 1, 5),
            (after(DAY).date(), "acme", 7, 1, 0, 0, 1, 0),
        ],
    )


def test_session_extends_across_batches_but_not_across_months(deliver, warehouse):
    deliver(
        totals.session_table,
        make_event(event_id=1),
        make_event(at=40 * DAY, event_id=2),
    )
    deliver(
        totals.session_table,
        make_event(event_id=1),
        make_event("purchase", at=-99.5, event_id=3),
    )
    sessions = totals.live_sessions(warehouse).drop("session_id")
    assert_same_rows(sessions, [(1, after(-99.5), 100, 3, True, 0)])


def test_late_event_merges_two_open_visits(deliver, warehouse):
    deliver(windows.visits, make_event(event_id=1), make_event(at=HOUR, event_id=2))
    deliver(
        windows.visits,
        make_event(at=4.5 * HOUR, user=2, received_at=after(2.5 * HOUR), event_id=3),
    )
    deliver(
        windows.visits,
        make_event(at=30 * MINUTE, received_at=after(2.5 * HOUR), event_id=4),
    )
    assert warehouse.read("visits").isEmpty()
    deliver(windows.visits, make_event(at=6 * HOUR, user=2, event_id=5))
    deliver(windows.visits, make_event(event_id=1))
    assert_same_rows(warehouse.read("visits"), [(1, BASE_TIME, after(HOUR), 3, 0)])
    assert windows.all_visits(warehouse).count() == 3


def test_cart_alert_waits_for_late_arriving_purchase(deliver, warehouse):
    carts = [make_event("cart", product, event_id=product) for product in (1, 2)]
    deliver(windows.cart_alerts, *carts, make_event("cart", 3, 3 * HOUR, event_id=3))
    assert warehouse.read("cart_alerts").isEmpty()
    purchase_at_deadline = make_event(
        "purchase", 1, HOUR, received_at=after(3 * HOUR), event_id=4
    )
    deliver(
        windows.cart_alerts,
        purchase_at_deadline,
        make_event("purchase", 9, 4 * HOUR, event_id=5),
    )
    deliver(windows.cart_alerts, *carts)
    assert [row.event_id for row in warehouse.read("cart_alerts").collect()] == [2]
    assert sorted(
        row.event_id for row in windows.all_cart_alerts(warehouse).collect()
    ) == [2, 3]


def test_product_reenters_leaderboard_with_full_view_count(deliver, warehouse):
    def stream_top_product(feed, target):
        return windows.trending_products(feed, target, limit=1)

    deliver(
        stream_top_product,
        *(
            make_event(product=product, event_id=n)
            for n, product in enumerate([2, 2, 1])
        ),
    )
    deliver(stream_top_product, make_event(product=1, at=1, event_id=3))
    leaderboard = warehouse.read("trending_products").drop("event_month")
    assert_same_rows(
        leaderboard,
        [(after(-15 * MINUTE * window_offset), 1, 1, 2) for window_offset in range(4)],
    )


def test_windows_before_unix_epoch_are_kept(deliver, warehouse):
    pre_epoch = datetime(1960, 5, 1, 12)
    for stream in (windows.visits, windows.cart_alerts, windows.trending_products):
        assert (
            deliver(
                stream,
                make_event(at=pre_epoch, event_id=1),
                make_event("cart", at=pre_epoch, event_id=2),
            )
            == 0
        )
    assert_same_rows(windows.all_visits(warehouse), [(1, pre_epoch, pre_epoch, 2, 0)])
    assert_same_rows(windows.all_cart_alerts(warehouse), [(2, 1, 1, pre_epoch, None)])
    assert max(warehouse.read("trending_products").collect()) == (
        pre_epoch,
        1,
        1,
        1,
        "1960-05",
    )


def test_rows_dropped_by_watermark_are_counted(deliver):
    deliver(windows.visits, make_event(at=DAY, event_id=1))
    deliver(windows.visits, make_event(at=DAY, event_id=2))
    assert deliver(windows.visits, make_event(event_id=3)) == 1


def test_running_totals_update_without_reading_tables(
    deliver, spark, warehouse, monkeypatch
):
    warehouse.replace(
        "products",
        make_dataframe(spark, [(1, None, None, None, 10), (2,)], schemas.PRODUCTS),
    )
    streams = (totals.session_table, totals.product_counters)
    for stream in streams:
        deliver(stream, make_event(event_id=1))
    with monkeypatch.context() as patch:
        patch.delattr(Snapshot, "read")
        for stream in streams:
            deliver(stream, make_event("cart", at=5, event_id=2))
    assert_same_rows(
        totals.live_products(warehouse),
        [(1, None, None, None, 11, 1, 0), (2, None, None, None, 0, 0, 0)],
    )
    assert_same_rows(
        totals.live_sessions(warehouse).drop("session_id"),
        [(1, BASE_TIME, 5, 2, False, 0)],
    )


def test_streamed_fact_table_stays_within_folder_limit(deliver, warehouse, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_FOLDERS", 2)
    for event_id in range(5):
        deliver(
            ingest.event_fact, make_event(event_id=event_id), make_event(event_id=0)
        )
        assert len(warehouse.table("events").current().folders) <= 2
    assert_same_rows(
        warehouse.read("events").select("event_id"),
        [(event_id,) for event_id in range(5)],
    )


def test_keyed_table_compacts_small_folders_and_keeps_latest_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_FOLDERS", 2)
    keyed_table = KeyedTable(warehouse.table("counts"), ["id"])
    keyed_table.upsert(spark.range(50_000).selectExpr("id", "-1 AS value"))
    (large_folder,) = keyed_table.table.current().folders
    for batch_id in range(5):
        keyed_table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS value"
            ),
            {"feed": batch_id},
        )
    assert_same_rows(
        keyed_table.read().filter("id < 7"),
        [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, -1)],
    )
    assert (
        len(keyed_table.table.current().folders) == 2
        and large_folder in keyed_table.table.current().folders
    )


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, warehouse):
    table = warehouse.table("events")
    table.append(spark.range(1), {"feed": 5})
    assert [
        MicroBatch("feed", batch_id, spark.range(1)).is_new_to(table)
        for batch_id in (5, 6)
    ] == [False, True]
    with pytest.raises(RuntimeError, match="ahead of the checkpoint"):
        MicroBatch("feed", 0, spark.range(1)).is_new_to(table)

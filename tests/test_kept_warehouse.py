"""Tests for incremental loads, dimension rebuilds and maintenance in a persistent warehouse. All rows are synthetic."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shoptrail import schemas
from shoptrail.cli import discover_jobs
from shoptrail.operators.facts import project_events
from shoptrail.plans import upkeep
from shoptrail.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.shops import (
    CSV_HEADER,
    BASE_TIME,
    make_arrow_table,
    make_event,
    make_dataframe,
    make_session_token,
    write_shop_tables,
)

JOBS = discover_jobs()

OCTOBER_EVENTS = [
    make_event(at=datetime(2019, 10, 31, 23, 0), brand="acme", price=Decimal(4)),
    make_event("cart", at=datetime(2019, 10, 31, 23, 10), brand="acme"),
    make_event(at=datetime(2019, 10, 5), user=2, user_session=make_session_token(2)),
]
# The first row is a late-arriving October event that extends an existing session.
NOVEMBER_EVENTS = [
    make_event(
        "purchase", at=datetime(2019, 10, 31, 23, 50), brand="acme", price=Decimal(4)
    ),
    make_event(at=datetime(2019, 11, 1, 0, 5), brand="acme"),
    make_event(product=2, at=datetime(2019, 11, 2), user=3, brand="bolt"),
]


@pytest.fixture
def run(spark, warehouse):
    return lambda job, data_dir, **options: JOBS[job](
        spark, str(data_dir), warehouse.folder.path, **options
    )


def export(*records: tuple[str, str, str]) -> str:
    lines = (
        f"{day} 12:00:00 UTC,{event_type},1,,a.b,{brand},2.50,1,{make_session_token(1)}"
        for day, event_type, brand in records
    )
    return "\n".join([CSV_HEADER, *lines])


def test_incremental_load_with_late_events_matches_full_load(
    run, spark, warehouse, tmp_path
):
    for name, rows in (("october", OCTOBER_EVENTS), ("november", NOVEMBER_EVENTS)):
        run("extend_warehouse", write_shop_tables(tmp_path / name, shop_events=rows))
    full_warehouse = Warehouse(spark, str(tmp_path / "whole"))
    JOBS["extend_warehouse"](
        spark,
        write_shop_tables(
            tmp_path / "both", shop_events=OCTOBER_EVENTS + NOVEMBER_EVENTS
        ),
        full_warehouse.folder.path,
    )
    for name in full_warehouse.table_names():
        assert_same_rows(
            warehouse.read(name).drop("load_no"),
            full_warehouse.read(name).drop("load_no"),
        )
    assert warehouse.read("sessions").filter("user_id = 1").first()[3:] == (
        3000,
        4,
        True,
        4,
    )


def test_events_loaded_by_month_are_not_appended_again(run, warehouse, tmp_path):
    data_dir = write_shop_tables(tmp_path / "shop", shop_events=OCTOBER_EVENTS)
    run("load_event_fact", data_dir)
    run("extend_warehouse", data_dir)
    assert warehouse.read("events").count() == 3


@pytest.mark.parametrize(
    "job, counter, totals",
    [
        ("upsert_users", "total_events", [3, 3, 6]),
        ("upsert_products", "total_views", [2, 2, 4]),
    ],
)
def test_batch_is_identified_by_content_not_path(run, tmp_path, job, counter, totals):
    def run_and_sum_counter(input_dir) -> int:
        return sum(row[counter] for row in run(job, input_dir).collect())

    data_dir = write_shop_tables(tmp_path / "shop", shop_events=OCTOBER_EVENTS)
    extended_dir = shutil.copytree(
        data_dir,
        tmp_path / "grown",
        ignore=shutil.ignore_patterns("shop_events.parquet"),
    )
    (extended_dir / "shop_events.parquet").mkdir()
    for name, rows in (("a", OCTOBER_EVENTS[::-1]), ("b", NOVEMBER_EVENTS)):
        pq.write_table(
            make_arrow_table(rows, schemas.STAGING),
            extended_dir / "shop_events.parquet" / f"{name}.parquet",
        )
    assert [
        run_and_sum_counter(data_dir),
        run_and_sum_counter(data_dir + "/"),
        run_and_sum_counter(extended_dir),
    ] == totals


@pytest.mark.parametrize(
    "job, table, column",
    [
        ("refresh_report_views", "sales_funnel", "event_count"),
        ("refresh_touched_brand_days", "brand_daily_trends", "views"),
        ("user_event_counters", "users", "total_events"),
    ],
)
def test_growing_feed_is_processed_exactly_once(
    run, warehouse, tmp_path, job, table, column
):
    for num_events, path_suffix in ((2, ""), (3, ""), (3, "/")):
        feed = [
            make_event(brand="acme", event_id=event_id)
            for event_id in range(num_events)
        ]
        run(
            job,
            write_shop_tables(tmp_path / "shop", event_feed=feed, stored_users=[(1,)])
            + path_suffix,
        )
        assert warehouse.read(table).first()[column] == num_events


@pytest.mark.parametrize("products_are_published", [False, True])
def test_dimension_rebuild_does_not_silently_change_labels(
    run, warehouse, tmp_path, products_are_published
):
    data_dir = write_shop_tables(
        tmp_path / "shop",
        shop_events=[
            make_event(brand="acme", category_code="x.y"),
            make_event(product=2, brand="bolt", category_code="z"),
        ],
        stored_brands=[(1, "bolt"), (2, "acme"), (3, "gone")],
        stored_categories=[(1, "z", "z"), (2, "x.y", "x", "y")],
        stored_products=[(1, 2, 2), (2, 1, 1), (3, 1, 3)],
    )
    run("brand_daily_trends", data_dir)
    if products_are_published:
        run("update_product_counters", data_dir)
    for job in ("dim_brands", "dim_categories", "dim_brands"):
        run(job, data_dir)
    labels_df = run("product_labels", data_dir).drop("product_name")
    assert_same_rows(
        labels_df, [(1, "x/y", "acme"), (2, "z", "bolt"), (3, "z", "Unknown")]
    )
    assert_same_rows(
        warehouse.read("brand_daily_trends").select("brand", "brand_id"),
        [("acme", 1), ("bolt", 2)],
    )
    if products_are_published:
        assert_same_rows(warehouse.read("lost_labels"), [("products", 3, "gone", None)])


def test_end_to_end_from_csv_files_to_reports_and_audits(run, warehouse, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "oct.csv").write_text(
        export(("2019-10-01", "view", "acme"), ("2019-10-02", "purchase", "acme"))
    )
    run("build_warehouse", exports_dir)
    (exports_dir / "nov.csv").write_text(
        export(("2019-10-03", "purchase", "acme"), ("2019-11-01", "purchase", "bolt"))
    )
    (exports_dir / "bad.csv").write_text(export(("someday", "view", "acme")))
    assert_same_rows(
        run("validate_csv_lines", exports_dir).drop("line_text"),
        [("bad.csv", "bad_time")],
    )
    for job in ("load_csv_strict", "load_event_fact", "build_report_views"):
        run(job, exports_dir)
    assert_same_rows(
        run("top_brands", exports_dir), [(1, "acme", 2, 5), (2, "bolt", 1, 2.5)]
    )
    assert run("counter_totals", exports_dir).first().purchase_gap == 2
    stale_counters = [
        ("stored_users", 1, "total_events", 2, 4),
        ("stored_users", 1, "total_purchases", 1, 3),
    ]
    assert_same_rows(run("audit_warehouse", exports_dir), stale_counters)
    assert_same_rows(warehouse.read("audit_verdict"), [(0, 0, 2, False)])
    run("update_user_counters", exports_dir)
    assert (
        run("audit_warehouse", exports_dir).isEmpty()
        and warehouse.read("audit_verdict").first().passed
    )


def test_exports_are_ingested_incrementally(run, warehouse, tmp_path):
    def ingest_and_summarize(path) -> list[tuple]:
        return sorted(
            map(
                tuple, run("ingest_new_exports", path).filter("row_count > 0").collect()
            )
        )

    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "oct.csv").write_text(export(("2019-10-01", "purchase", "bolt")))
    assert ingest_and_summarize(exports_dir) == [("2019-10", 1, "bolt")]
    (exports_dir / "nov.csv").write_text(
        export(("2019-10-03", "purchase", "acme"), ("2019-11-01", "view", "bolt"))
    )
    expected = [("2019-10", 2, "acme"), ("2019-11", 1, None)]
    assert (
        ingest_and_summarize(exports_dir)
        == ingest_and_summarize(f"{exports_dir}/")
        == expected
        and warehouse.read("staging").isEmpty()
    )
    (exports_dir / "odd.csv").write_text(
        export(("2019-11-02", "view", "bolt"), ("2021-01-01", "view", "bolt"))
    )
    assert (
        ingest_and_summarize(exports_dir) == expected
        and warehouse.read("staging").count() == 2
    )


def test_user_erasure_purges_all_versions_and_decrements_counters_once(
    run, spark, warehouse, tmp_path
):
    keyed_events = [
        make_event(event_id=1),
        make_event(user=None, session_id=10, event_id=2),
        make_event(user=2, session_id=10, event_id=3),
    ]
    tables = {
        "stored_users": [(1, BASE_TIME, BASE_TIME), (2, BASE_TIME, BASE_TIME)],
        "stored_sessions": [(10, 1, BASE_TIME), (20, 2, BASE_TIME)],
    }
    data_dir = write_shop_tables(
        tmp_path / "shop",
        keyed_events=keyed_events,
        stored_products=[(1, None, None, None, 1)],
        **tables,
    )
    requests_path = (
        write_shop_tables(tmp_path / "requests", stored_users=[(1,)])
        + "/stored_users.parquet"
    )
    for _ in range(2):
        run("erase_users", data_dir, requests=requests_path)
        assert_same_rows(
            warehouse.read("products"), [(1, None, None, None, -1, None, None)]
        )
    for name in ("users", "sessions", "keyed_events"):
        all_versions_df = spark.read.parquet(
            warehouse.table(name).folder.path, recursiveFileLookup=True
        )
        assert {row.user_id for row in all_versions_df.collect()} == {2}
    assert {
        warehouse.table(name).current().version for name in warehouse.table_names()
    } == {1}
    assert (
        run("erase_users", data_dir, last_seen_before=date(2021, 1, 1))
        .filter("rows_after > 0")
        .count()
        == 1
    )
    assert warehouse.read("pending_removals").count() == 3


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    run, spark, warehouse, tmp_path
):
    fact_table = warehouse.table("events")
    rows = [*OCTOBER_EVENTS, OCTOBER_EVENTS[0], NOVEMBER_EVENTS[-1]]
    for row in rows:
        fact_table.append(project_events(make_dataframe(spark, [row])))
    november_files = fact_table.read(["2019-11"]).inputFiles()
    assert_same_rows(
        upkeep.compact_events(warehouse), [("2019-10", 4, 4, 1), ("2019-11", 1, 1, 1)]
    )
    assert_same_rows(fact_table.read(), project_events(make_dataframe(spark, rows)))
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 2
        and fact_table.read(["2019-11"]).inputFiles() == november_files
    )
    version = fact_table.current().version
    assert_same_rows(
        run("compact_events", "", months=["2019-10"]), [("2019-10", 4, 1, 1)]
    )
    assert fact_table.current().version == version

"""Tests for table publishing, snapshot isolation and commit metadata."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptrail.operators.facts import project_events
from shoptrail.sources.folders import Folder
from shoptrail.sources.scratch import materialize, get_checkpoint_dir, spooled
from shoptrail.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.shops import make_event, make_dataframe


def make_monthly_events(spark, *months: int, product: int = 1):
    return project_events(
        make_dataframe(
            spark,
            [
                make_event(product=product, at=datetime(2020, month, 1))
                for month in months
            ],
        )
    )


def read_month_product_pairs(table) -> list[tuple]:
    return sorted(
        map(tuple, table.read().select("event_month", "product_id").collect())
    )


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    snapshot_df = warehouse.store_view("numbers", spark.range(3))
    warehouse.store_view("numbers", snapshot_df.filter("id > 0"))
    assert (snapshot_df.count(), spark.sql("SELECT * FROM numbers").count()) == (3, 2)
    assert (
        Warehouse(spark.newSession(), warehouse.folder.path).read("numbers").count()
        == 2
    )


def test_uncommitted_and_failed_writes_are_not_visible(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    table.draft(spark.range(5))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('broken row'), id) AS id")
        )
    assert table.read().count() == 3
    assert len(table.superseded_paths()) == 2


def test_reading_unpublished_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("nothing")


def test_rejects_conflicting_write_to_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_replacing_month_preserves_files_in_other_partitions(spark, warehouse):
    table = warehouse.table("events")
    table.replace(make_monthly_events(spark, 1, 2, 3))
    january_files = table.read(["2020-01"]).inputFiles()
    table.replace_months(make_monthly_events(spark, 2, product=2))
    table.replace_months(make_monthly_events(spark), ["2020-03"])
    assert read_month_product_pairs(table) == [("2020-01", 1), ("2020-02", 2)]
    assert table.read(["2020-01", "2020-09"]).inputFiles() == january_files
    assert all("event_month=2020-01" in path for path in january_files)


def test_appended_batch_ids_are_tracked_until_table_is_replaced(spark, warehouse):
    table = warehouse.table("events")
    table.append(make_monthly_events(spark, 1), {"feed": 4})
    table.append(
        make_monthly_events(spark, 1).selectExpr("*", "7 AS event_id"), {"late": 0}
    )
    table.compact()
    assert [table.includes("feed", batch_id) for batch_id in (3, 4, 5)] == [
        True,
        True,
        False,
    ]
    assert len(table.current().folders) == 1
    assert_same_rows(table.read().select("event_id"), [(None,), (7,)])
    table.replace(make_monthly_events(spark, 1))
    assert not table.includes("late")


def test_first_append_preserves_initial_rows(spark, tmp_path):
    table = Warehouse(
        spark, str(tmp_path), {"events": make_monthly_events(spark, 1)}
    ).table("events")
    table.append(make_monthly_events(spark, 2))
    assert read_month_product_pairs(table) == [("2020-01", 1), ("2020-02", 1)]


def test_multi_table_publish_is_atomic(spark, warehouse, monkeypatch):
    def publish_tables(row_count: int):
        warehouse.publish(
            {
                name: warehouse.table(name).draft(spark.range(row_count))
                for name in ("one", "other")
            }
        )

    publish_tables(1)
    create_text = Folder.create_text
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Folder,
            "create_text",
            lambda folder, name, text: create_text(folder, name, text or 1 / 0),
        )
        publish_tables(2)
    assert [warehouse.read(name).count() for name in warehouse.table_names()] == [1, 1]
    warehouse.table("one").append(spark.range(2))
    assert [warehouse.read(name).count() for name in warehouse.table_names()] == [3, 1]


def test_cleanup_removes_only_superseded_folders_written_by_current_run(
    spark, warehouse
):
    (previous_run_file,) = (
        Warehouse(spark, warehouse.folder.path)
        .replace("events", make_monthly_events(spark, 1))
        .inputFiles()
    )
    table = warehouse.table("events")
    files = sorted(table.replace(make_monthly_events(spark, 1, 2)).inputFiles())
    table.replace_months(make_monthly_events(spark, 1, product=2))
    (remaining_path,) = table.clear_own_superseded()
    assert remaining_path in previous_run_file and read_month_product_pairs(table) == [
        ("2020-01", 2),
        ("2020-02", 1),
    ]
    assert [
        Path(file.removeprefix("file://")).exists()
        for file in (previous_run_file, *files)
    ] == [True, False, True]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with spooled(spark.range(3)) as spooled_df:
        spool_dir = Path(spooled_df.inputFiles()[0].removeprefix("file://")).parent
        assert spool_dir.is_relative_to(checkpoint_dir) and spool_dir.exists()
    assert not spool_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

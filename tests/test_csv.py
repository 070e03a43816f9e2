"""Tests for reading and validating CSV exports. All lines, including malformed ones, are synthetic."""

import gzip
from datetime import datetime
from decimal import Decimal

import pytest

from shoptrail import schemas
from shoptrail.cli import discover_jobs
from shoptrail.functions.times import MonthRange
from shoptrail.operators.parsing import parse_by_position
from shoptrail.operators.quality import validate_events
from shoptrail.plans.loading import load_lenient, load_strict
from shoptrail.session import create_child_session
from shoptrail.sources.exports import CsvExports, archived_data_lines, restore_exports
from shoptrail.sources.shop import Shop
from shoptrail.sources.warehouse import Table, Warehouse
from tests.comparison import assert_same_rows
from tests.shops import (
    CSV_HEADER,
    BASE_TIME,
    make_event,
    make_dataframe,
    make_session_token,
    write_shop_tables,
)

VALID_FIELDS = [
    "2020-01-15 12:00:00 UTC",
    "view",
    "1",
    "2",
    "a.b",
    "acme",
    "9.99",
    "3",
    make_session_token(1),
]
JANUARY = MonthRange("2020-01", "2020-01")


def line(**overrides: str) -> str:
    return ",".join(
        {**dict(zip(schemas.STAGING.names, VALID_FIELDS)), **overrides}.values()
    )


REJECT_REASON_BY_LINE = {
    line(): None,
    line(category_id="", category_code='""', brand="", price="", user_session=""): None,
    line(
        brand="é" * 255, event_type="x" * 20, product_id='"-9223372036854775808"'
    ): None,
    line() + ",": "field_count",
    line(user_session='"' + make_session_token(1)): "field_count",
    line(brand='"a"b', user_id=""): "field_count",
    line(event_type='""', event_time="soon"): "missing_value",
    line(event_time="2020-02-30 00:00:00", price="free"): "bad_time",
    line(event_time="2020-01-15 24:00:00"): "bad_time",
    line(event_time="2020-01-15 23:59:60"): "bad_time",
    line(event_time="2020-01-15T12:00:00"): "bad_time",
    line(event_time="2020-01-15"): "bad_time",
    line(user_id="9223372036854775808"): "bad_number",
    line(product_id=" 1"): "bad_number",
    line(category_id="1.0"): "bad_number",
    line(price="1e3"): "bad_number",
    line(price="99999999.995", brand="x" * 256): "bad_number",
    line(category_code="x" * 501, user_session="?"): "too_long",
    line(brand='"' + '""' * 20_000 + '"'): "too_long",
    line(user_session=make_session_token(1).replace("-", "")): "bad_session",
    line(event_time="2020-02-01 00:00:00"): "out_of_range",
}


def parse_csv_lines(spark, lines):
    return parse_by_position(
        make_dataframe(spark, [("f", 2, text) for text in lines], schemas.CSV_LINES),
        JANUARY,
    )


def test_reject_reason_is_first_failed_rule(spark):
    assert (
        dict(
            parse_csv_lines(spark, REJECT_REASON_BY_LINE)
            .select("line_text", "reject_reason")
            .collect()
        )
        == REJECT_REASON_BY_LINE
    )


def test_values_are_unquoted_rounded_and_not_trimmed(spark):
    text = line(
        category_code=" NA ",
        brand='"say ""hi"", ok"',
        price="-1.005",
        user_session=make_session_token(1).upper(),
    )
    row = parse_csv_lines(spark, [text]).select(schemas.STAGING.names).first()
    assert row == (
        BASE_TIME,
        "view",
        1,
        2,
        " NA ",
        'say "hi", ok',
        Decimal("-1.01"),
        3,
        make_session_token(1),
    )


def test_typed_events_use_same_validation_rules(spark):
    rows = [
        make_event(user_session=make_session_token(1).upper()),
        make_event(user_session=None),
        make_event(user=None),
        make_event("x" * 21),
        make_event(user_session="?"),
        make_event(at=datetime(2020, 2, 1)),
    ]
    validated_rows = validate_events(make_dataframe(spark, rows), JANUARY).collect()
    reasons = [row.reject_reason for row in validated_rows]
    assert reasons == [
        None,
        None,
        "missing_value",
        "too_long",
        "bad_session",
        "out_of_range",
    ]
    assert validated_rows[0].user_session == make_session_token(1)


@pytest.fixture
def folder(tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    return exports_dir


def test_null_token_is_text_in_strict_load_and_null_in_lenient_load(
    spark, folder, warehouse
):
    (folder / "a.csv").write_text(
        f"{CSV_HEADER}\n{line(event_type='NA', brand='NA')}\n"
    )
    exports = CsvExports(spark, str(folder))
    load_strict(exports, warehouse)
    assert warehouse.read("staging").select("event_type", "brand").collect() == [
        ("NA", "NA")
    ]
    assert load_lenient(exports, warehouse).select("event_type", "brand").collect() == [
        ("NA", None)
    ]


@pytest.mark.parametrize("load", [load_strict, load_lenient])
@pytest.mark.parametrize(
    "price, files, writes", [("1", ["a.csv", "b.csv"], 1), ("free", ["a.csv"], 2)]
)
def test_staging_is_rewritten_only_when_batch_has_invalid_rows(
    spark, folder, warehouse, monkeypatch, load, price, files, writes
):
    (folder / "a.csv").write_text(f"{CSV_HEADER}\n{line()}\n")
    (folder / "b.csv").write_text(f"{CSV_HEADER}\n{line(price=price)}\n")
    written_tables, original_draft = [], Table.draft
    monkeypatch.setattr(
        Table,
        "draft",
        lambda table, *args: written_tables.append(table.folder.name)
        or original_draft(table, *args),
    )
    monkeypatch.delattr("shoptrail.plans.loading.spooled")
    load(CsvExports(spark, str(folder)), warehouse)
    staging = warehouse.table("staging")
    assert staging.read().columns == ["file_name", *schemas.STAGING.names]
    assert sorted(row.file_name for row in staging.read().collect()) == files
    assert written_tables.count("staging") == writes and not staging.superseded_paths()


def test_loads_only_named_files(spark, folder, warehouse):
    for name in ("a [1].csv", "a 1.csv", "b.csv"):
        (folder / name).write_text(f"{CSV_HEADER}\n{line()}\n")
    report_df = load_strict(
        CsvExports(spark, str(folder), ["a [1].csv", "b.csv", "b.csv"]), warehouse
    )
    assert_same_rows(
        report_df, [("a [1].csv", 1, 0, True, 1), ("b.csv", 1, 0, True, 1)]
    )
    with pytest.raises(FileNotFoundError, match="c.csv"):
        load_strict(CsvExports(spark, str(folder), ["c.csv"]), warehouse)


def test_reads_gzip_with_bom_and_crlf_line_endings(spark, folder, warehouse):
    (folder / "a.csv.gz").write_bytes(
        gzip.compress(f"﻿{CSV_HEADER}\r\n{line()}\r\n\r\n".encode())
    )
    staged_df = load_lenient(CsvExports(spark, str(folder)), warehouse)
    assert staged_df.select("file_name", "user_session").collect() == [
        ("a.csv.gz", make_session_token(1))
    ]


def test_file_split_across_partitions_uses_single_header(spark, folder, tmp_path):
    def reverse_fields(text: str) -> str:
        return ",".join(text.split(",")[::-1])

    records = [reverse_fields(line(user_id=str(user_id))) for user_id in range(300)]
    records[150:150] = [CSV_HEADER] * 60
    (folder / "a.csv").write_text("\n".join([reverse_fields(CSV_HEADER), *records]))
    session = create_child_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    exports = CsvExports(session, str(folder))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    assert exports.data_lines().rdd.getNumPartitions() > 10
    assert sorted(
        row.user_id for row in load_lenient(exports, warehouse).collect()
    ) == list(range(300))
    assert warehouse.read("quarantine").count() == 60


def test_restoring_to_part_files_preserves_archived_lines(spark, odd_dir, folder):
    archive_df = Shop(spark, odd_dir).csv_lines()
    exports = restore_exports(archive_df, str(folder), lines_per_part=50)
    expected_df = archived_data_lines(archive_df).drop("line_no")
    assert_same_rows(exports.data_lines().drop("file_path"), expected_df)
    assert_same_rows(exports.file_names(), archive_df.select("file_name").distinct())


def test_csv_jobs_handle_line_endings_and_blank_lines_consistently(spark, tmp_path):
    lines_by_file = {
        "sound.csv": [
            CSV_HEADER + "\r",
            "\t",
            " \t\r",
            line(brand='"car\rriage"'),
            line(brand="windows") + "\r",
        ],
        "faulty.csv": [CSV_HEADER, line() + "\r" + line(), line() + "\r\r"],
    }
    rows = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    data_dir = write_shop_tables(tmp_path, csv_lines=rows)
    jobs = discover_jobs()
    expected_rejects = [
        ("faulty.csv", 2, "field_count"),
        ("faulty.csv", 3, "bad_session"),
    ]
    assert_same_rows(jobs["validate_csv_lines"](spark, data_dir), expected_rejects)
    expected_report = [("sound.csv", 2, 0, True, 2), ("faulty.csv", 2, 2, False, 0)]
    assert_same_rows(jobs["load_csv_strict"](spark, data_dir), expected_report)
    assert_same_rows(
        jobs["load_csv_lenient"](spark, data_dir).select("brand"),
        [("car\rriage",), ("windows",)],
    )
    assert_same_rows(
        jobs["stream_csv_files"](spark, data_dir),
        [("sound.csv", 2, 0, 1), ("faulty.csv", 0, 2, 0)],
    )
    assert (
        jobs["build_warehouse"](spark, data_dir)
        .filter("table_name = 'events'")
        .first()
        .row_count
        == 2
    )

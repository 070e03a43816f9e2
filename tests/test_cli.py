"""Tests for the command-line interface."""

from datetime import date

import pytest

from shoptrail import cli
from shoptrail.functions.times import MonthRange


def test_options_are_derived_from_job_parameters():
    parse = cli.build_parser().parse_args
    assert parse(["scan_months", "data", "--months", "2020-01,2020-03"]).months == [
        "2020-01",
        "2020-03",
    ]
    assert parse(["brand_trend", "data", "--start", "2020-01-05"]).start == date(
        2020, 1, 5
    )
    assert parse(
        ["load_event_fact", "data", "--period", "2020-01:2020-03"]
    ).period == MonthRange("2020-01", "2020-03")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_job_runs_and_writes_output(spark, sample_dir, tmp_path):
    cli.main(
        ["top_brands", sample_dir, "--limit", "3", "--output", str(tmp_path / "result")]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3

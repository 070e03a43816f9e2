"""Run jobs on sample, edge-case and empty datasets, comparing results with reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoptrail.cli import discover_jobs
from shoptrail.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from shoptrail.session import create_child_session
from tests.comparison import assert_matches_sql, get_reference_sql

JOBS = discover_jobs()

# Force large-data plans on the edge-case dataset: split hot keys, no broadcast joins, no partition coalescing.
LARGE_DATA_CONF = {
    HOT_KEY_SETTING: "8",
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# These jobs need a persistent warehouse or a growing input directory and are tested separately.
RECURRING_JOBS = ("ingest_new_exports", "compact_events")

CASES = [
    (name, folder)
    for name, job in JOBS.items()
    for folder in ("sample_dir", "odd_dir", "empty_dir")
    if get_reference_sql(job) or (folder == "empty_dir" and name not in RECURRING_JOBS)
]


def check(spark, name: str, data_dir: str, needs_rows: bool):
    job = JOBS[name]
    result_df = job(spark, data_dir)
    if get_reference_sql(job):
        assert (
            assert_matches_sql(result_df, get_reference_sql(job), data_dir)
            or not needs_rows
        ), "both sides are empty"
    else:
        assert result_df.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since one job can't saturate the cores on such small data."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    spark_sessions = {"odd_dir": create_child_session(spark, LARGE_DATA_CONF)}
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_check(name: str, folder: str):
        data_dir = request.getfixturevalue(folder)
        return pool.submit(
            check,
            spark_sessions.get(folder, spark),
            name,
            data_dir,
            needs_rows=folder == "sample_dir",
        )

    yield {
        (case["name"], case["folder"]): submit_check(**case) for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, folder", CASES)
def test_job(checks, name, folder):
    checks[name, folder].result()

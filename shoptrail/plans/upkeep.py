"""Maintenance of a persistent warehouse: audits, user erasure and fact table compaction.

These jobs never delete files written by an earlier run. When superseded, those files are listed in
the ``pending_removals`` table for the retention job that owns the storage.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import total
from shoptrail.operators import audits, counters, quality, reports, views
from shoptrail.operators.dimensions import PRODUCT_COUNTERS
from shoptrail.operators.sessions import with_session_id
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.deliveries import compute_content_hash
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import materialize, spooled
from shoptrail.sources.warehouse import MONTH, Snapshot, Warehouse

log = logging.getLogger(__name__)

ROWS_PER_FILE = 4_000_000

# Columns summed as control totals to measure how much an erasure removed from each table.
_CONTROL_COLUMNS = {
    "users": ["total_events"],
    "sessions": ["event_count"],
    "events": ["price"],
    "keyed_events": ["price"],
    "products": PRODUCT_COUNTERS,
}


def get_fact_table_name(warehouse: Warehouse) -> str:
    """Return the name of the counters' source fact table: ``events`` if it exists, else ``keyed_events``."""
    return "events" if warehouse.table("events").exists() else "keyed_events"


def read_keyed_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the five tables with unique keys, plus the fact table with its ``session_id``."""
    tables = {
        name: warehouse.read(name)
        for name in (*quality.UNIQUE_KEYS, get_fact_table_name(warehouse))
    }
    return {
        name: with_session_id(df) if name == "events" else df
        for name, df in tables.items()
    }


def audit(warehouse: Warehouse) -> DataFrame:
    """Write the results of all data quality checks to ``audit_`` tables, and return the counter mismatches.

    ``audit_verdict`` has the violation count for each check, and ``passed`` is true if there are none.
    """
    tables = read_keyed_tables(warehouse)
    products, users, sessions = (
        tables[name].distinct() for name in ("products", "users", "sessions")
    )
    violations = {
        "key_violations": quality.check_keys(tables),
        "orphan_rows": quality.check_foreign_keys(tables),
        "wrong_counters": audits.wrong_counters(
            products, users, sessions, tables[get_fact_table_name(warehouse)]
        ),
    }
    results = {
        **violations,
        "counter_totals": audits.counter_totals(products, users),
        "session_details": reports.session_detail_report(
            views.session_segments(sessions)
        ),
    }
    writes = (
        partial(warehouse.replace, f"audit_{name}", df) for name, df in results.items()
    )
    audit_tables = dict(zip(results, run_concurrently(warehouse.spark, *writes)))
    counts = {name: audit_tables[name].count() for name in violations}
    summary = {**counts, "passed": not any(counts.values())}
    log.info("audited %s: %s", warehouse.folder.path, summary)
    warehouse.replace(
        "audit_verdict",
        warehouse.spark.createDataFrame(pa.Table.from_pylist([summary])),
    )
    return audit_tables["wrong_counters"]


def erase_users(users: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Delete the users from every table with a ``user_id``, and subtract their events from product counters.

    Keyed events with a null ``user_id`` are deleted with their session. All tables are committed atomically, so
    a rerun never subtracts twice. Returns the main tables' row counts and control totals before and after.
    """
    tables = {name: warehouse.read(name) for name in warehouse.table_names()}
    fact_name = get_fact_table_name(warehouse)
    reported_tables = ("users", "sessions", fact_name, "products")
    before = materialize(
        _control_totals({name: tables[name] for name in reported_tables}, "before")
    )
    with (
        spooled(
            users.select("user_id").distinct().withColumn("erased", F.lit(True))
        ) as erased_users,
        spooled(
            lookup_join(tables["sessions"], erased_users, ["user_id"])
            .select("session_id")
            .distinct()
        ) as session_ids,
    ):
        flagged = {
            name: lookup_join(df, erased_users, ["user_id"], "left")
            for name, df in tables.items()
            if "user_id" in df.columns
        }
        if "keyed_events" in flagged:
            erased_sessions = session_ids.withColumn("session_erased", F.lit(True))
            keyed_events = lookup_join(
                flagged["keyed_events"], erased_sessions, ["session_id"], "left"
            )
            flagged["keyed_events"] = keyed_events.withColumn(
                "erased", F.expr("if(user_id IS NULL, session_erased, erased)")
            )
        tables_to_rewrite = [
            name
            for name, df in flagged.items()
            if not (
                warehouse.table(name).current().version
                and df.filter("erased").isEmpty()
            )
        ]
        retained = {
            name: flagged[name].filter("erased IS NULL").select(tables[name].columns)
            for name in tables_to_rewrite
        }
        if fact_name in tables_to_rewrite:
            retained["products"] = counters.subtract_event_counts(
                tables["products"], flagged[fact_name].filter("erased")
            )

        def write_draft(name: str) -> Snapshot:
            return warehouse.table(name).draft(
                retained[name], warehouse.table(name).current().batches
            )

        warehouse.publish(
            dict(
                zip(
                    retained,
                    run_concurrently(
                        warehouse.spark,
                        *(partial(write_draft, name) for name in retained),
                    ),
                )
            )
        )
    _purge_superseded_folders(warehouse, flagged)
    after = _control_totals(
        {name: warehouse.read(name) for name in reported_tables}, "after"
    )
    metric_columns = ("rows_before", "rows_after", "total_before", "total_after")
    return before.join(after, "table_name").select("table_name", *metric_columns)


def compact_events(
    warehouse: Warehouse,
    months: Sequence[str] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the ``events`` partitions that exceed their target file count, and report on all selected months.

    A partition is replaced only if the compacted data matches the original row count and checksum.
    """
    fact = warehouse.table("events")
    report = []
    for month, row_count in sorted(fact.read(months).groupBy(MONTH).count().collect()):
        snapshot = fact.current()
        target_files = -(-row_count // rows_per_file)
        files_before = _file_count(snapshot, month)
        if files_before > target_files:
            draft = fact.draft(
                snapshot.read([month]).repartitionByRange(
                    target_files, "event_time", "user_id"
                )
            )
            if compute_content_hash(draft.read()) != compute_content_hash(
                snapshot.read([month])
            ):
                raise RuntimeError(
                    f"the compacted rows of {month} differ from the stored ones, which stay"
                )
            fact.exchange(snapshot, snapshot.folders_of([month]), draft)
        report.append(
            (month, row_count, files_before, _file_count(fact.current(), month))
        )
    _purge_superseded_folders(warehouse, ["events"])
    schema = f"{MONTH} string, row_count long, files_before long, files_after long"
    return warehouse.spark.createDataFrame(report, schema)


def _control_totals(tables: Mapping[str, DataFrame], suffix: str) -> DataFrame:
    totals = {
        name: [sum(map(total, columns)).cast("decimal(22,2)").alias(f"total_{suffix}")]
        for name, columns in _CONTROL_COLUMNS.items()
    }
    return audits.row_counts(tables, totals).withColumnRenamed(
        "row_count", f"rows_{suffix}"
    )


def _file_count(snapshot: Snapshot, month: str) -> int:
    return sum(
        len((snapshot.table / folder).names("*.parquet"))
        for folder in snapshot.folders_of([month])
    )


def _purge_superseded_folders(warehouse: Warehouse, table_names: Iterable[str]) -> None:
    pending_paths = [
        path
        for name in table_names
        for path in warehouse.table(name).clear_own_superseded()
    ]
    if pending_paths:
        log.warning(
            "%d superseded folders of earlier runs still hold old rows; see pending_removals",
            len(pending_paths),
        )
        table = warehouse.table("pending_removals")
        paths_df = warehouse.spark.createDataFrame(pa.table({"path": pending_paths}))
        table.replace(
            paths_df.union(table.read()).distinct() if table.exists() else paths_df
        )

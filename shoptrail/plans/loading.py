"""Loading CSV exports into a typed staging table and then into the fact table."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import revenue
from shoptrail.functions.times import MonthRange, month_label
from shoptrail.operators import audits, parsing
from shoptrail.operators.facts import collect_months, project_events
from shoptrail.operators.skew import lookup_join
from shoptrail.plans.deliveries import (
    LOAD_COLUMN,
    Delivery,
    append_load,
    compute_content_hash,
)
from shoptrail.schemas import EVENTS
from shoptrail.session import run_concurrently
from shoptrail.sources.exports import CsvExports
from shoptrail.sources.scratch import checkpoint, spooled
from shoptrail.sources.warehouse import Warehouse

OUT_OF_PERIOD = "outside"


@contextmanager
def accepted_files(
    exports: CsvExports, warehouse: Warehouse, period: MonthRange | None = None
) -> Iterator[DataFrame]:
    """Parse exports by column position and yield the rows of files with no invalid lines.

    Overwrites ``quarantine`` with the invalid lines and ``file_report`` with each file's validation result.
    """
    # Spool the parsed lines, since reading them back is cheaper than parsing them again.
    with spooled(
        parsing.drop_valid_line_text(
            parsing.parse_by_position(exports.data_lines(), period)
        )
    ) as parsed:
        yield _validate_files(parsed, exports, warehouse)


def load_strict(exports: CsvExports, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``staging`` with the exports that have no invalid lines, and return a per-file report.

    Staged rows keep their ``file_name``, which is used to compute ``loaded_rows``.
    """
    parsed = parsing.parse_by_position(exports.data_lines())
    staging = _replace_staging(
        parsed, warehouse, lambda lines: _validate_files(lines, exports, warehouse)
    )
    loaded_counts = staging.groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
    return (
        warehouse.read("file_report").join(loaded_counts, "file_name", "left").fillna(0)
    )


def load_lenient(exports: CsvExports, warehouse: Warehouse) -> DataFrame:
    """Parse exports by header, overwriting ``staging`` with the valid lines and ``quarantine`` with the rest."""

    def validate_lines(parsed: DataFrame) -> DataFrame:
        warehouse.replace("quarantine", parsing.select_rejected_lines(parsed))
        return parsing.select_valid_rows(parsed)

    return _replace_staging(
        parsing.parse_by_header(exports.data_lines(), exports.headers()),
        warehouse,
        validate_lines,
    )


def quarantine_lines(
    lines: DataFrame, warehouse: Warehouse, period: MonthRange | None
) -> DataFrame:
    """Overwrite ``quarantine`` with the data lines that fail validation for the fact table."""
    rejected = parsing.select_rejected_lines(parsing.parse_by_position(lines, period))
    return warehouse.replace("quarantine", rejected)


def write_events(staging: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite only the month partitions of ``events`` that have rows in staging.

    Exports are roughly time-ordered, so each task writes to few partitions and no shuffle is needed.
    """
    warehouse.table("events").replace_months(project_events(staging))


def append_events(delivery: Delivery, warehouse: Warehouse) -> None:
    """Append the staged batches that are not yet in ``events``, partitioned by month.

    If the rows exactly match their existing partitions, ``write_events`` already loaded them,
    so only the batch metadata is recorded.
    """
    fact = warehouse.table("events")
    staging = delivery.new_to(fact)
    if staging is None:
        return
    incoming = project_events(staging)
    if fact.exists() and not fact.current().batches:
        existing = fact.read(collect_months(incoming))
        existing = (
            existing.filter(F.col(LOAD_COLUMN).isNull())
            if LOAD_COLUMN in existing.columns
            else existing
        )
        if compute_content_hash(existing.select(EVENTS.names)) == compute_content_hash(
            incoming.select(EVENTS.names)
        ):
            incoming = incoming.limit(0)
    append_load(fact, incoming, delivery.record)


def export_batch_name(file_name: str) -> str:
    """Return the batch name that ``events`` records for an export, regardless of its directory."""
    return f"export {file_name}"


def export_delivery(df: DataFrame) -> Delivery:
    """Build a ``Delivery`` with one batch per distinct ``file_name``."""
    batch_names = {
        name: export_batch_name(name)
        for (name,) in df.select("file_name").distinct().collect()
    }
    return Delivery(df.withColumnRenamed("file_name", "part"), batch_names)


def scan_months(warehouse: Warehouse, months: Collection[str]) -> DataFrame:
    """Read the events for the given months, pruning all other partitions."""
    return warehouse.read("events", months)


def load_event_fact(
    staging: DataFrame, warehouse: Warehouse, period: MonthRange
) -> DataFrame:
    """Load all staged rows or none, and return staged and loaded row counts per month.

    Nothing is written if staging is empty or has a timestamp outside ``period``. Rows overwrite their
    month partitions unless they have a ``file_name``. An export may contain rows from other months, so each
    export is appended exactly once instead, and ``loaded_rows`` then includes the month's existing rows.
    """
    labels = [*period.months, OUT_OF_PERIOD]
    label = (
        F.when(period.contains(), month_label())
        .otherwise(OUT_OF_PERIOD)
        .alias("event_month")
    )
    staged_counts = checkpoint(
        audits.partition_counts(staging.select(label), labels, "staged_rows")
    )
    counts_by_month = dict(staged_counts.collect())
    if counts_by_month[OUT_OF_PERIOD] or not any(counts_by_month.values()):
        return staged_counts.withColumn("loaded_rows", F.lit(0).cast("long"))
    if "file_name" in staging.columns:
        append_events(export_delivery(staging), warehouse)
    else:
        write_events(staging, warehouse)
    loaded = scan_months(
        warehouse, [month for month, count in counts_by_month.items() if count]
    )
    return staged_counts.join(
        audits.partition_counts(loaded, labels, "loaded_rows"), "event_month"
    )


def reload_month(exports: CsvExports, warehouse: Warehouse, month: str) -> DataFrame:
    """Overwrite one month partition of ``events`` with the exports' rows for it, even if there are none.

    Returns each month's row counts before and after the reload, and its revenue after.
    """
    incoming = load_lenient(exports, warehouse).filter(
        MonthRange(month, month).contains()
    )
    fact = warehouse.table("events")
    before = fact.read().groupBy("event_month").agg(F.count("*").alias("rows_before"))
    fact.replace_months(project_events(incoming), [month])
    after = (
        fact.read()
        .groupBy("event_month")
        .agg(F.count("*").alias("rows_after"), revenue().alias("revenue_after"))
    )
    return before.join(after, "event_month", "full").fillna(0)


def _replace_staging(
    parsed: DataFrame, warehouse: Warehouse, validate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Overwrite ``staging`` with the rows returned by ``validate``, which must overwrite ``quarantine``.

    The parsed lines are written as a draft in the table's directory. If all are valid, the draft is
    published in place, so a clean delivery is written only once.
    """
    staging = warehouse.table("staging")
    draft = staging.draft(parsing.drop_valid_line_text(parsed))
    valid_rows = validate(draft.read())
    if warehouse.read("quarantine").isEmpty():
        staging.publish(replace(draft, schema=valid_rows.schema.toNullable()))
    else:
        staging.replace(valid_rows)
        staging.discard(draft)
    return staging.read()


def _validate_files(
    parsed: DataFrame, exports: CsvExports, warehouse: Warehouse
) -> DataFrame:
    """Overwrite ``file_report`` and ``quarantine``, and return the rows of files with no invalid lines."""
    validation_results = (
        parsed.withColumn("is_line", F.lit(True))
        .unionByName(exports.file_names(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("is_line").alias("data_lines"),
            F.count("reject_reason").alias("bad_lines"),
        )
        .withColumn("accepted", F.col("bad_lines") == 0)
    )
    report, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace("file_report", validation_results),
        lambda: warehouse.replace("quarantine", parsing.select_rejected_lines(parsed)),
    )
    rejected_files = report.filter(~F.col("accepted")).select("file_name")
    return lookup_join(
        parsing.select_valid_rows(parsed), rejected_files, ["file_name"], "left_anti"
    )

"""Incremental ingestion of new CSV files from a directory."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from shoptrail.functions.times import MonthRange
from shoptrail.operators import audits, reports
from shoptrail.operators.facts import project_events
from shoptrail.plans import loading, reporting
from shoptrail.sources.exports import CsvExports
from shoptrail.sources.warehouse import MONTH, Warehouse

log = logging.getLogger(__name__)


def ingest_exports(
    exports: CsvExports, warehouse: Warehouse, period: MonthRange
) -> DataFrame:
    """Stage new, valid exports, append them to ``events``, and update the brand trends.

    Exports are identified by file name, and ``file_report`` lists the rejected ones. If any staged timestamp is
    outside ``period``, nothing is appended and ``staging`` is kept for inspection; otherwise it is truncated.
    Returns each month's ``row_count`` and its ``top_brand`` according to the materialized trends.
    """
    fact = warehouse.table("events")
    loaded_batches = fact.current().batches
    new_files = [
        name
        for name in exports.listed()
        if loading.export_batch_name(name) not in loaded_batches
    ]
    if (
        rejected_count := loading.load_strict(
            replace(exports, names=new_files), warehouse
        )
        .filter("NOT accepted")
        .count()
    ):
        log.warning(
            "%d exports have faulty lines; see file_report and quarantine",
            rejected_count,
        )
    staging = warehouse.read("staging")
    if not fact.exists():
        fact.replace(project_events(staging.limit(0)))
    if staging.filter(~period.contains()).isEmpty():
        loading.append_events(loading.export_delivery(staging), warehouse)
        warehouse.replace("staging", staging.limit(0))
        warehouse.table("staging").clear_own_superseded()
    else:
        log.warning("nothing was loaded, since staging holds times outside %s", period)
    top_brands = reports.monthly_top_brands(reporting.update_trends(warehouse))
    return audits.partition_counts(fact.read(), period.months).join(
        top_brands, MONTH, "left"
    )

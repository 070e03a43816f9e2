"""End-to-end warehouse jobs: a full rebuild from CSV exports, or an incremental load of further months."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import total
from shoptrail.functions.times import MonthRange
from shoptrail.operators import audits, counters, quality, sessions
from shoptrail.operators.facts import project_events
from shoptrail.plans import dimensions, loading, reporting, updates
from shoptrail.plans.deliveries import Delivery
from shoptrail.session import run_concurrently
from shoptrail.sources.exports import CsvExports
from shoptrail.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

# SQL expression, per table, for the number of events that one row represents.
_EVENTS_PER_ROW = {
    "events": "1",
    "users": "total_events",
    "sessions": "event_count",
    "products": "total_views + total_carts + total_purchases",
    "sales_funnel": "event_count",
    "brand_daily_trends": "views + carts + purchases",
}


class IntegrityError(RuntimeError):
    """Raised when newly built tables contain a duplicate key, null key or orphaned foreign key."""


def build_warehouse(
    exports: CsvExports, warehouse: Warehouse, period: MonthRange | None = None
) -> DataFrame:
    """Rebuild every table from the exports with no invalid lines; ``file_report`` lists the rejected files.

    All tables are written and validated before any is published, so a run that fails early leaves
    the existing warehouse intact. Returns each table's row count and the number of events it represents.
    """
    with loading.accepted_files(exports, warehouse, period) as accepted_rows:
        delivery = loading.export_delivery(
            warehouse.read("file_report").filter("accepted AND data_lines > 0")
        )
        events_draft = warehouse.table("events").draft(
            project_events(accepted_rows), delivery.record
        )
    catalog_drafts, session_and_user_drafts = run_concurrently(
        warehouse.spark,
        lambda: dimensions.draft_catalog(events_draft.read(), warehouse, counted=True),
        lambda: _draft_sessions_and_users(events_draft, warehouse),
    )
    check_integrity(
        {
            name: draft.read()
            for name, draft in (catalog_drafts | session_and_user_drafts).items()
        }
    )
    tables = dimensions.publish(
        {"events": events_draft, **catalog_drafts, **session_and_user_drafts}, warehouse
    ) | reporting.store_views(warehouse)
    log.info("published %s for the months %s", list(tables), events_draft.months)
    return _summarize_tables(tables)


def extend_warehouse(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Incrementally load a delivery of staged events into every table, then refresh the views.

    Handles late-arriving events and preserves existing ids. Each step is idempotent, so an interrupted
    job can be resumed by rerunning it. Users must be updated before sessions, because the user upsert
    counts the sessions that aren't stored yet.
    """
    run_concurrently(
        warehouse.spark,
        lambda: loading.append_events(delivery, warehouse),
        lambda: dimensions.extend_lookups(delivery.rows, warehouse),
        lambda: updates.upsert_users(delivery, warehouse),
    )
    run_concurrently(
        warehouse.spark,
        lambda: updates.upsert_products(delivery, warehouse),
        lambda: updates.merge_sessions(warehouse),
    )
    tables = {name: warehouse.read(name) for name in ("events", *quality.UNIQUE_KEYS)}
    return _summarize_tables(tables | reporting.store_views(warehouse))


def check_integrity(tables: Mapping[str, DataFrame]) -> None:
    """Validate unique and foreign keys, raising ``IntegrityError`` with sample violations on failure."""
    violations = quality.check_keys(tables).union(
        quality.check_foreign_keys(tables).withColumn(
            "missing_id", F.col("missing_id").cast("string")
        )
    )
    examples = violations.orderBy(F.desc("row_count")).take(5)
    if examples:
        raise IntegrityError(
            f"broken keys, such as {[tuple(violation) for violation in examples]}"
        )


def _summarize_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    event_totals = {
        name: [total(F.expr(count_expr)).alias("event_total")]
        for name, count_expr in _EVENTS_PER_ROW.items()
    }
    return audits.row_counts(tables, event_totals)


def _draft_sessions_and_users(
    events_draft: Snapshot, warehouse: Warehouse
) -> dict[str, Snapshot]:
    events = events_draft.read()
    merged_months = dict.fromkeys(events_draft.months, 0)
    sessions_draft = warehouse.table("sessions").draft(
        sessions.build_sessions(events), merged_months
    )
    users_draft = warehouse.table("users").draft(
        counters.dim_users_with_counters(events, sessions_draft.read())
    )
    return {"sessions": sessions_draft, "users": users_draft}

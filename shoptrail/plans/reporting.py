"""Building, refreshing and validating the materialized reporting views."""

import logging
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import total
from shoptrail.operators import audits, views
from shoptrail.operators.facts import with_month
from shoptrail.plans import updates
from shoptrail.session import run_concurrently
from shoptrail.sources.warehouse import MONTH, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class View:
    """A materialized view definition: its transformation, input tables and control total column."""

    compute: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control_column: str


def _monthly_trends(events: DataFrame, brands: DataFrame) -> DataFrame:
    """Compute brand trends laid out for lookups: partitioned by month, sorted by brand and date in each file.

    The final aggregation leaves few partitions, so no repartition is needed before the write.
    """
    return with_month(
        views.brand_daily_trends(events, brands), "date"
    ).sortWithinPartitions(MONTH, "brand", "date")


_CATALOG = ("products", "brands", "categories")

VIEWS = {
    "sales_funnel": View(views.sales_funnel, ("events",), "event_count"),
    "product_conversion": View(views.product_conversion, _CATALOG, "total_purchases"),
    "abandoned_carts": View(views.abandoned_carts, _CATALOG, "abandoned_count"),
    "session_segments": View(views.session_segments, ("sessions",), "session_count"),
    "brand_daily_trends": View(_monthly_trends, ("events", "brands"), "purchases"),
}

VERIFIED_VIEWS = ("sales_funnel", "session_segments", "brand_daily_trends")

# View inputs that are themselves derived from events, mapped to the job that rebuilds each.
_DERIVED_TABLES = {
    "sessions": updates.rebuild_sessions,
    "products": updates.recount_products,
}


def store_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Materialize one view from its current input tables, overwriting its stored rows."""
    view = VIEWS[name]
    return warehouse.store_view(
        name, view.compute(*map(warehouse.read, view.inputs))
    ).drop(MONTH)


def store_views(
    warehouse: Warehouse, names: Sequence[str] = tuple(VIEWS)
) -> dict[str, DataFrame]:
    """Run ``store_view`` for several views concurrently."""
    view_dfs = run_concurrently(
        warehouse.spark, *(partial(store_view, warehouse, name) for name in names)
    )
    return dict(zip(names, view_dfs))


def update_trends(warehouse: Warehouse) -> DataFrame:
    """Recompute only the month partitions of the brand trends whose events changed, and return the trends.

    To detect changes, the view records a checksum of each month's source directory names.
    """
    name = "brand_daily_trends"
    fact_snapshot = warehouse.table("events").current()
    trends = warehouse.table(name)
    trends_snapshot = warehouse.table(name).current()
    months = sorted({*fact_snapshot.months, *trends_snapshot.months})
    checksums = {
        month: zlib.crc32(" ".join(fact_snapshot.folders_of([month])).encode())
        for month in months
    }
    changed = [
        month
        for month in months
        if trends_snapshot.batches.get(month) != checksums[month]
    ]
    if changed or not trends_snapshot.version:
        trends.replace_months(
            _monthly_trends(fact_snapshot.read(changed), warehouse.read("brands")),
            changed,
            checksums,
        )
    return warehouse.register(name)


def store_missing_views(
    warehouse: Warehouse, names: Sequence[str] = tuple(VIEWS)
) -> None:
    """Materialize any of the given views that do not exist yet."""
    store_views(
        warehouse, [name for name in names if not warehouse.table(name).exists()]
    )


def build_views(warehouse: Warehouse) -> DataFrame:
    """Rebuild sessions and product counters from events, materialize all views, and return their sizes."""
    run_concurrently(
        warehouse.spark, *(partial(job, warehouse) for job in _DERIVED_TABLES.values())
    )
    store_views(warehouse)
    return view_sizes(warehouse)


def refresh_views(
    warehouse: Warehouse, names: Sequence[str] = tuple(VIEWS)
) -> DataFrame:
    """Refresh the given views without blocking readers, continuing on failure.

    If a view or one of its input tables fails to refresh, the view keeps its old rows and is
    reported with its ``error`` and with ``refreshed`` set to false.
    """
    unknown = sorted(set(names) - set(VIEWS))
    if unknown or not names:
        raise ValueError(f"expected some of the views {list(VIEWS)}, not {unknown}")
    names = list(dict.fromkeys(names))
    before = view_sizes(warehouse, names).select(
        "view_name", F.col("row_count").alias("rows_before")
    )
    dependencies = [
        (name, table)
        for name in names
        for table in VIEWS[name].inputs
        if table in _DERIVED_TABLES
    ]
    input_errors = _run_jobs_collecting_errors(
        warehouse, {table: _DERIVED_TABLES[table] for _, table in dependencies}
    )
    errors = {
        name: f"{table} is out of date: {input_errors[table]}"
        for name, table in dependencies
        if table in input_errors
    }
    ready_views = [name for name in names if name not in errors]
    errors |= _run_jobs_collecting_errors(
        warehouse, {name: partial(store_view, name=name) for name in ready_views}
    )
    error_map = F.create_map(
        *(F.lit(item) for name in names for item in (name, errors.get(name)))
    )
    error = error_map[F.col("view_name")].cast("string")
    return before.join(view_sizes(warehouse, names), "view_name").select(
        "view_name",
        "rows_before",
        F.col("row_count").alias("rows_after"),
        F.col("control_total").alias("total_after"),
        error.isNull().alias("refreshed"),
        error.alias("error"),
    )


def view_sizes(warehouse: Warehouse, names: Sequence[str] = tuple(VIEWS)) -> DataFrame:
    """Return each stored view's ``row_count`` and ``control_total``, or 0 if it was never materialized."""

    def read_control_column(name: str) -> DataFrame:
        if not warehouse.table(name).exists():
            return warehouse.spark.range(0).toDF("control")
        return warehouse.read(name).select(
            F.col(VIEWS[name].control_column).alias("control")
        )

    sizes = audits.row_counts(
        {name: read_control_column(name) for name in names},
        dict.fromkeys(names, [total("control").alias("control_total")]),
    )
    return sizes.withColumnRenamed("table_name", "view_name")


def verify_views(warehouse: Warehouse) -> DataFrame:
    """Reconcile the materialized funnel, segments and trends against events without modifying them."""
    for view in view_sizes(warehouse, VERIFIED_VIEWS).collect():
        log.info("%s has %d rows", view.view_name, view.row_count)
    return audits.reconcile_views(
        warehouse.read("events"), *map(warehouse.read, VERIFIED_VIEWS)
    )


def _run_jobs_collecting_errors(
    warehouse: Warehouse, jobs: Mapping[str, Callable[[Warehouse], DataFrame]]
) -> dict[str, str]:
    """Run jobs concurrently and return the error messages of failed jobs, keyed by job name."""

    def try_run_job(name: str) -> str | None:
        try:
            jobs[name](warehouse)
        except Exception as error:
            log.exception("%s keeps its old rows", name)
            return f"{type(error).__name__}: {error}".splitlines()[0]
        return None

    errors = run_concurrently(
        warehouse.spark, *(partial(try_run_job, name) for name in jobs)
    )
    return {name: error for name, error in zip(jobs, errors) if error}

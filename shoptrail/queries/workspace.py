"""Shared job setup: the export period, CSV export resolution and warehouse initialization."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import MonthRange
from shoptrail.operators.dimensions import LOOKUPS, renumbered
from shoptrail.operators.facts import project_events, with_month
from shoptrail.operators.quality import UNIQUE_KEYS
from shoptrail.plans.dimensions import DEPENDENT_TABLES, RENUMBERED
from shoptrail.sources.exports import CsvExports, restore_exports
from shoptrail.sources.scratch import new_scratch_path
from shoptrail.sources.shop import Shop
from shoptrail.sources.warehouse import Warehouse

# The months that the shop's exports are expected to cover.
EXPORT_PERIOD = MonthRange("2019-10", "2020-04")

Sources = Mapping[str, Callable[[Shop], DataFrame]]

# Maps each warehouse table to a function that builds its seed data, used until the table is published.
SEED_SOURCES: Sources = {
    "staging": Shop.events,
    "events": lambda shop: project_events(shop.events()),
    "keyed_events": lambda shop: with_month(shop.keyed_events()),
    "brands": Shop.brands,
    "categories": Shop.categories,
    "products": Shop.products,
    "users": Shop.users,
    "sessions": Shop.sessions,
}


def open_warehouse(
    spark: SparkSession, path: str | None, **seed_dfs: DataFrame
) -> Warehouse:
    """Open the warehouse at ``path``, or a new one in the shared scratch directory if no path is given."""
    return Warehouse(spark, path or new_scratch_path(spark, "warehouse"), seed_dfs)


def open_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    path: str | None,
    *tables: str,
    sources: Sources = SEED_SOURCES,
) -> Warehouse:
    """Open a warehouse, seeding any unpublished ``tables`` from the source tables.

    If the warehouse has renumbered a lookup table, source IDs are remapped to the new keys.
    """
    shop = Shop(spark, data_dir)
    warehouse = open_warehouse(spark, path)

    def build_seed_df(name: str) -> DataFrame:
        df = sources[name](shop)
        for lookup in LOOKUPS if path and name in DEPENDENT_TABLES else ():
            if warehouse.table(lookup).includes(RENUMBERED):
                df = renumbered(
                    df, lookup, SEED_SOURCES[lookup](shop), warehouse.read(lookup)
                ).select(df.columns)
        return df

    missing_tables = [
        name for name in tables if not (path and warehouse.table(name).exists())
    ]
    return open_warehouse(
        spark,
        warehouse.folder.path,
        **{name: build_seed_df(name) for name in missing_tables},
    )


def open_with_fact_table(
    spark: SparkSession,
    data_dir: str,
    path: str | None,
    *tables: str,
    sources: Sources = SEED_SOURCES,
) -> Warehouse:
    """Like ``open_seeded_warehouse``, but also seed ``keyed_events`` if there is no ``events`` fact table."""
    fact_tables = (
        [] if open_warehouse(spark, path).table("events").exists() else ["keyed_events"]
    )
    return open_seeded_warehouse(
        spark, data_dir, path, *tables, *fact_tables, sources=sources
    )


def open_with_previous_lookups(
    spark: SparkSession, data_dir: str, path: str | None
) -> Warehouse:
    """Open a warehouse, seeding the previous lookup tables if a published table references them."""
    warehouse = open_warehouse(spark, path)
    shop = Shop(spark, data_dir)
    if not path or not any(warehouse.table(name).exists() for name in DEPENDENT_TABLES):
        return warehouse
    return open_seeded_warehouse(
        spark, data_dir, path, *(name for name in LOOKUPS if shop.has(f"stored_{name}"))
    )


def resolve_exports(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> CsvExports:
    """Return the CSV exports in ``data_dir``, restoring them from the ``csv_lines`` archive if present."""
    shop, location = Shop(spark, data_dir), data_dir
    if shop.has("csv_lines"):
        location = new_scratch_path(spark, "exports")
        restore_exports(shop.csv_lines(), location)
    return CsvExports(spark, location, names)


def input_name(column: str) -> Column:
    """Map the warehouse table name in ``column`` to its source table name in the data directory."""
    table_name = F.col(column)
    return F.when(
        table_name.isin(*UNIQUE_KEYS), F.concat(F.lit("stored_"), table_name)
    ).otherwise(table_name)

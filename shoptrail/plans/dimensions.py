"""Full rebuilds and incremental updates of the dimension tables."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators import audits, counters, dimensions, views
from shoptrail.operators.dimensions import LOOKUPS
from shoptrail.operators.facts import with_month
from shoptrail.operators.quality import UNIQUE_KEYS
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import spooled
from shoptrail.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

# Batch marker for a lookup table whose surrogate keys no longer match the originally imported tables.
RENUMBERED = "renumbered"

# Tables with foreign keys to the lookup tables, mapped to their row identifier column.
_TABLES_WITH_LOOKUP_IDS = {
    "products": "product_id",
    "keyed_events": "event_id",
    "live_products": "product_id",
    "product_conversion": "product_id",
    "abandoned_carts": "product_id",
}

# Tables whose brand_id is derived from their brand name column.
_TABLES_WITH_BRAND_NAMES = ("brand_daily_trends", "live_brand_trends")

DEPENDENT_TABLES = (*_TABLES_WITH_LOOKUP_IDS, *_TABLES_WITH_BRAND_NAMES)

_UNMAPPED_COLUMNS = [unmapped_column for _, _, unmapped_column in LOOKUPS.values()]


def draft_catalog(
    events: DataFrame, warehouse: Warehouse, counted: bool = False
) -> dict[str, Snapshot]:
    """Write unpublished snapshots of ``brands``, ``categories`` and ``products``.

    A rebuild assigns new surrogate keys, so the three tables must be replaced together.
    Product counters are 0 unless ``counted`` is true.
    """
    with spooled(dimensions.summarize_listings(events)) as listings:
        brands, categories = run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("brands").draft(dimensions.dim_brands(listings)),
            lambda: warehouse.table("categories").draft(
                dimensions.dim_categories(listings)
            ),
        )
        attributes = dimensions.product_attributes(listings)
        products_df = dimensions.dim_products(
            attributes, brands.read(), categories.read()
        )
        if counted:
            products_df = counters.product_counters_from_listings(products_df, listings)
        products = warehouse.table("products").draft(products_df)
    return {"brands": brands, "categories": categories, "products": products}


def publish(
    drafts: Mapping[str, Snapshot], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Publish draft snapshots atomically and return their DataFrames by table name.

    If the drafts include lookup tables, foreign keys in dependent tables are remapped in the same commit.
    Rows whose brand or category code no longer exists are recorded in ``lost_labels`` with their old label.
    """
    lookups = {
        name: replace(drafts[name], batches={RENUMBERED: 0})
        for name in LOOKUPS
        if name in drafts
    }
    remapped = _remap_dependent_tables(
        lookups, [name for name in DEPENDENT_TABLES if name not in drafts], warehouse
    )
    warehouse.publish({**drafts, **lookups, **remapped})
    return {name: draft.read() for name, draft in drafts.items()}


def _remap_dependent_tables(
    lookups: Mapping[str, Snapshot], table_names: list[str], warehouse: Warehouse
) -> dict[str, Snapshot]:
    drafts, unmapped_dfs = {}, []
    for name in table_names:
        table = warehouse.table(name)
        if not table.exists() or (
            name in _TABLES_WITH_BRAND_NAMES and "brands" not in lookups
        ):
            continue
        df = table.read()
        if name in _TABLES_WITH_BRAND_NAMES:
            df = with_month(
                views.with_brand_id(df.drop("brand_id"), lookups["brands"].read()),
                "date",
            )
        else:
            for lookup, draft in lookups.items():
                df = dimensions.renumbered(
                    df, lookup, warehouse.read(lookup), draft.read()
                )
            label_exprs = (
                column if column in df.columns else f"string(NULL) AS {column}"
                for column in _UNMAPPED_COLUMNS
            )
            unmapped_dfs.append(
                df.selectExpr(
                    f"'{name}' AS table_name",
                    f"{_TABLES_WITH_LOOKUP_IDS[name]} AS row_id",
                    *label_exprs,
                )
            )
        drafts[name] = table.draft(df.drop(*_UNMAPPED_COLUMNS), table.current().batches)
    if unmapped_dfs:
        table = warehouse.table("lost_labels")
        unmapped = table.draft(
            reduce(DataFrame.union, unmapped_dfs).dropna(
                "all", subset=_UNMAPPED_COLUMNS
            )
        )
        if count := unmapped.read().count():
            log.warning(
                "%d rows lose a brand or category that the new lookups lack; see lost_labels",
                count,
            )
        drafts["lost_labels"] = replace(
            unmapped, folders=[*table.current().folders, *unmapped.folders]
        )
    return drafts


def replace_lookups(warehouse: Warehouse, **lookups: DataFrame) -> dict[str, DataFrame]:
    """Overwrite ``brands``, ``categories`` or both via ``publish``."""
    return publish(
        {name: warehouse.table(name).draft(df) for name, df in lookups.items()},
        warehouse,
    )


def replace_catalog(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild ``brands``, ``categories`` and ``products``, and return the products."""
    return publish(draft_catalog(events, warehouse), warehouse)["products"]


def replace_dimensions(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild all four dimensions with counters at 0, and return their row counts and key ranges."""
    catalog, users = run_concurrently(
        warehouse.spark,
        lambda: draft_catalog(events, warehouse),
        lambda: warehouse.table("users").draft(dimensions.dim_users(events)),
    )
    tables = publish({**catalog, "users": users}, warehouse)
    key_ranges = {
        name: [
            F.min(UNIQUE_KEYS[name][0]).alias("lowest_id"),
            F.max(UNIQUE_KEYS[name][0]).alias("highest_id"),
        ]
        for name in tables
    }
    return audits.row_counts(tables, key_ranges)


def extend_lookups(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert unseen brands and category codes with new ids, and return all entries of both lookup tables."""

    def extend_lookup(
        lookup_name: str, table_name: str, find_new_entries: Callable[..., DataFrame]
    ) -> DataFrame:
        existing = warehouse.read(table_name)
        key_column, label_column = existing.columns[:2]
        extended = warehouse.table(table_name).update(
            existing.unionByName(find_new_entries(events, existing))
        )
        is_existing = F.col(key_column) <= existing.agg(F.max(key_column)).scalar()
        return extended.select(
            F.lit(lookup_name).alias("lookup_name"),
            F.col(key_column).alias("entry_id"),
            F.col(label_column).alias("entry_text"),
            F.coalesce(~is_existing, F.lit(True)).alias("is_new"),
        )

    brands, categories = run_concurrently(
        warehouse.spark,
        lambda: extend_lookup("brand", "brands", dimensions.new_brands),
        lambda: extend_lookup("category", "categories", dimensions.new_categories),
    )
    return brands.unionByName(categories)

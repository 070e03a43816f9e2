"""Data quality checks for constraints that a database would enforce but Parquet does not."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import MonthRange

REQUIRED_COLUMNS = ("event_time", "event_type", "product_id", "user_id")

# Maximum string lengths, in characters, allowed in the fact table.
MAX_TEXT_LENGTHS = {"event_type": 20, "category_code": 500, "brand": 255}

# Columns that must each be unique and non-null, by table.
UNIQUE_KEYS = {
    "brands": ("brand_id", "brand_name"),
    "categories": ("category_id",),
    "products": ("product_id",),
    "users": ("user_id",),
    "sessions": ("session_id",),
}

# Foreign key columns by table. Each references the table whose first unique key has the same name.
FOREIGN_KEYS = {
    "sessions": ("user_id",),
    "products": ("category_id", "brand_id"),
    "events": ("product_id", "user_id", "session_id"),
    "keyed_events": ("product_id", "category_id", "brand_id", "user_id", "session_id"),
}

_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def first_reject_reason(reject_conditions: Mapping[str, Column]) -> Column:
    """Return the reason for the first matching condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in reject_conditions.items())
    )


def value_reject_conditions(period: MonthRange | None) -> dict[str, Column]:
    """Return conditions that flag invalid values in typed events, keyed by reject reason."""
    conditions = {
        "too_long": any_of(
            F.length(name) > max_length for name, max_length in MAX_TEXT_LENGTHS.items()
        ),
        "bad_session": ~F.col("user_session").rlike(_UUID_PATTERN),
    }
    return (
        conditions
        if period is None
        else {**conditions, "out_of_range": ~period.contains()}
    )


def validate_events(staging: DataFrame, period: MonthRange | None = None) -> DataFrame:
    """Add ``reject_reason`` (null if valid) to typed events and lowercase ``user_session``."""
    has_missing_value = any_of(F.col(name).isNull() for name in REQUIRED_COLUMNS)
    reject_reason = first_reject_reason(
        {"missing_value": has_missing_value, **value_reject_conditions(period)}
    )
    return staging.withColumns(
        {"reject_reason": reject_reason, "user_session": F.lower("user_session")}
    )


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return ``key_value`` (as a string) and ``row_count`` for each null or duplicate key."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(F.col(key).cast("string").alias("key_value"), "row_count")
    )


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return ``missing_id`` and ``row_count`` for each non-null ``child`` id not found in ``parent``.

    Aggregating first leaves one row per id, which avoids skew in the join.
    """
    return (
        child.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .join(parent, key, "left_anti")
        .withColumnRenamed(key, "missing_id")
    )


def check_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return all ``UNIQUE_KEYS`` violations, with ``table_name`` and ``key_column``."""
    return reduce(
        DataFrame.unionByName,
        (
            key_violations(tables[name], key).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*"
            )
            for name, keys in UNIQUE_KEYS.items()
            for key in keys
        ),
    )


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``FOREIGN_KEYS`` violations in ``tables``, with ``child_table`` and ``key_column``."""
    parents_by_key = {keys[0]: tables[name] for name, keys in UNIQUE_KEYS.items()}
    return reduce(
        DataFrame.unionByName,
        (
            orphan_rows(child, parents_by_key[key], key).select(
                F.lit(name).alias("child_table"), F.lit(key).alias("key_column"), "*"
            )
            for name, child in tables.items()
            for key in FOREIGN_KEYS.get(name, ())
        ),
    )

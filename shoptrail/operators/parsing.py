"""Parse CSV lines into typed events.

Both parsers keep every line. They add the nine staging columns and ``reject_reason``, which is
null for a valid line and otherwise names the first failed check: ``field_count``,
``missing_value``, ``bad_time``, ``bad_number``, ``too_long``, ``bad_session``, ``out_of_range``.
Empty fields become null, quoted or not, and whitespace is not trimmed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.catalog import empty_to_null
from shoptrail.functions.fields import split_record, parse_typed_value
from shoptrail.functions.times import MonthRange
from shoptrail.operators.quality import (
    REQUIRED_COLUMNS,
    any_of,
    first_reject_reason,
    value_reject_conditions,
)
from shoptrail.operators.skew import lookup_join
from shoptrail.schemas import LONG, PRICE, STAGING
from shoptrail.sources.scratch import materialize

# Missing-value markers used by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_NUMERIC_COLUMNS = [field.name for field in STAGING if field.dataType in (LONG, PRICE)]


def parse_by_position(lines: DataFrame, period: MonthRange | None = None) -> DataFrame:
    """Parse ``line_text`` in staging column order. Tokens such as 'NA' are not treated as null."""
    raw_values = {
        name: empty_to_null(F.get("fields", index))
        for index, name in enumerate(STAGING.names)
    }
    return _parse(lines, raw_values, F.lit(len(STAGING)), period)


def parse_by_header(
    lines: DataFrame, headers: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Parse ``line_text`` using the ``header`` of its ``file_path``, allowing any column order.

    Columns missing from the header become null, as do ``null_tokens`` in optional columns.
    """
    file_layouts = headers.withColumn("names", split_record(F.col("header"))).select(
        "file_path",
        F.array_size("names").alias("width"),
        F.struct(
            *(
                F.nullif(F.array_position("names", name).cast("int"), F.lit(0)).alias(
                    name
                )
                for name in STAGING.names
            )
        ).alias("place"),
    )

    def get_raw_value(name: str) -> Column:
        raw_value = F.get("fields", F.col(f"place.{name}") - 1)
        null_values = [""] if name in REQUIRED_COLUMNS else ["", *null_tokens]
        return F.when(~raw_value.isin(null_values), raw_value)

    raw_values = {name: get_raw_value(name) for name in STAGING.names}
    lines_with_layout = lookup_join(
        lines, materialize(file_layouts), ["file_path"], "left"
    )
    return _parse(lines_with_layout, raw_values, F.col("width"), period=None).drop(
        "width", "place"
    )


def _parse(
    lines: DataFrame,
    raw_values: Mapping[str, Column],
    expected_field_count: Column,
    period: MonthRange | None,
) -> DataFrame:
    def is_unparseable(name: str) -> Column:
        return F.col(f"{name}_text").isNotNull() & F.col(name).isNull()

    reject_conditions = {
        "field_count": ~F.coalesce(
            F.array_size("fields") == expected_field_count, F.lit(False)
        ),
        "missing_value": any_of(
            F.col(f"{name}_text").isNull() for name in REQUIRED_COLUMNS
        ),
        "bad_time": is_unparseable("event_time"),
        "bad_number": any_of(is_unparseable(name) for name in _NUMERIC_COLUMNS),
        **value_reject_conditions(period),
    }
    # Wrap the reason in explode() so it is evaluated once per line. With a plain column, a later
    # filter on it would be pushed down and would repeat the parsing for every rule.
    reject_reason = F.explode(F.array(first_reject_reason(reject_conditions)))
    return (
        lines.withColumn("fields", split_record(F.col("line_text")))
        .withColumns(
            {f"{name}_text": raw_value for name, raw_value in raw_values.items()}
        )
        .withColumns(
            {
                field.name: parse_typed_value(
                    F.col(f"{field.name}_text"), field.dataType
                )
                for field in STAGING
            }
        )
        .withColumn("reject_reason", reject_reason)
        .withColumn("user_session", F.lower("user_session"))
        .select(*lines.columns, *STAGING.names, "reject_reason")
    )


def drop_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Null out ``line_text`` on valid lines and drop ``file_path`` to reduce storage."""
    rejected_text = F.when(F.col("reject_reason").isNotNull(), F.col("line_text"))
    return parsed.withColumn("line_text", rejected_text).drop("file_path")


def select_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return ``file_name`` and the staging columns for valid lines."""
    return parsed.filter(F.col("reject_reason").isNull()).select(
        "file_name", *STAGING.names
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected lines with their source, raw text and reject reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).drop(
        "file_path", *STAGING.names
    )

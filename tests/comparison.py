"""Helpers for comparing Spark and DuckDB results by column names, column types and rows."""

import math
import sys
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def get_reference_sql(job: Callable) -> str | None:
    """Return the ``<JOB_NAME>_SQL`` reference query from the job's module, if defined."""
    return getattr(sys.modules[job.__module__], f"{job.__name__.upper()}_SQL", None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return connection


def sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with a null-safe key, comparing floats last to limit the effect of rounding errors."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that both inputs contain the same rows, ignoring order."""
    actual_rows, expected_rows = (
        sorted_rows(data.collect() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that a result matches a DuckDB query's schema and rows, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} != {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert_same_rows(result_df, expected_rows)
    return len(expected_rows)


def _same(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return found == wanted

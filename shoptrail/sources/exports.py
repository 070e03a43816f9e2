"""Read and restore the shop's CSV exports on local disk or object storage.

An export is either a single file or a ``file_name=<name>`` directory of part files, each with a header.
Lines are split on LF only and read unparsed, so malformed records can be quarantined with their
raw text; ``operators.parsing`` parses them into typed columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.fields import is_blank, strip_line_ending
from shoptrail.sources.folders import Folder, escape_glob

_EXPORT_FOLDER = "file_name="
_LINES_PER_PART_RANGE = (5_000, 1_000_000)
_LINE_SCHEMA = "line_text string, whole_line string"

# The CSV reader skips headers and blank lines while splitting large files across tasks.
# With quoting disabled and a control character as the delimiter, it returns each line unparsed;
# a line that contains that character ends up in the corrupt-record column.
_LINE_OPTIONS = {
    "header": "true",
    "sep": "\u0001",
    "quote": "",
    "lineSep": "\n",
    "columnNameOfCorruptRecord": "whole_line",
    "recursiveFileLookup": "true",
}


@dataclass(frozen=True)
class CsvExports:
    """Reader for the CSV exports in one location, optionally restricted to ``names``."""

    spark: SparkSession
    location: str
    names: Sequence[str] | None = None

    def listed(self) -> list[str]:
        """Return the export names."""
        return list(self._entries())

    def file_names(self) -> DataFrame:
        """Return one row per export, including exports with no data lines."""
        names = pa.array(self.listed(), pa.string())
        return self.spark.createDataFrame(pa.table({"file_name": names}))

    def data_lines(self) -> DataFrame:
        """Return ``file_name``, ``file_path`` and ``line_text`` for each non-blank, non-header line."""
        reader = self.spark.read.schema(_LINE_SCHEMA).options(**_LINE_OPTIONS)
        return _with_source_file(reader.csv(self._paths()))

    def stream_lines(self, **source_options: str) -> DataFrame:
        """Return a streaming version of ``data_lines`` that ingests files as they arrive in the location."""
        reader = self.spark.readStream.schema(_LINE_SCHEMA)
        return _with_source_file(
            reader.options(**_LINE_OPTIONS, **source_options).csv(self.location)
        )

    def headers(self) -> DataFrame:
        """Return ``file_path`` and ``header`` per file; the header is null unless it contains ``event_time``.

        This condition lets each task pre-aggregate its lines to a few candidates before the shuffle.
        """
        lines_df = self.spark.read.text(
            self._paths(), lineSep="\n", recursiveFileLookup=True
        )
        candidates_df = lines_df.filter(
            F.col("_metadata.file_block_start") == 0
        ).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.when(
                F.col("value").contains("event_time"), strip_line_ending(F.col("value"))
            ).alias("header"),
            F.monotonically_increasing_id().alias("position"),
        )
        return (
            candidates_df.groupBy("file_path", "header")
            .agg(F.min("position").alias("position"))
            .groupBy("file_path")
            .agg(F.min_by("header", "position").alias("header"))
        )

    def _entries(self) -> dict[str, str]:
        """Map each export name to its file or directory name."""
        entries = {
            _export_name(entry): entry
            for entry in Folder(self.spark, self.location).names("[!_.]*")
        }
        if self.names is None:
            return entries
        missing = sorted(set(self.names) - set(entries))
        if missing:
            raise FileNotFoundError(f"{self.location} lacks the exports {missing}")
        return {name: entries[name] for name in self.names}

    def _paths(self) -> list[str]:
        if self.names is None:
            return [self.location]
        return [
            f"{self.location}/{escape_glob(entry)}"
            for entry in self._entries().values()
        ]


def _export_name(entry: str) -> str:
    if entry.startswith(_EXPORT_FOLDER):
        return unquote(entry.removeprefix(_EXPORT_FOLDER))
    return entry


def _with_source_file(lines_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    partition_value = F.substring_index(
        F.substring_index(path, f"/{_EXPORT_FOLDER}", -1), "/", 1
    )
    # Partition values are percent-encoded twice: once in the directory name and again in the path.
    export_name = F.when(
        path.contains(f"/{_EXPORT_FOLDER}"), _url_decode(partition_value)
    )
    return lines_df.select(
        _url_decode(export_name.otherwise(F.col("_metadata.file_name"))).alias(
            "file_name"
        ),
        path.alias("file_path"),
        strip_line_ending(F.coalesce("whole_line", "line_text")).alias("line_text"),
    )


def _url_decode(text: Column) -> Column:
    plus_escaped = F.replace(text, F.lit("+"), F.lit("%2B"))
    return F.when(text.contains("%"), F.url_decode(plus_escaped)).otherwise(text)


def archived_data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter and normalize archived lines to match ``CsvExports.data_lines``, keeping ``line_no``."""
    text = F.col("line_text")
    return lines_df.filter((F.col("line_no") > 1) & ~is_blank(text)).withColumn(
        "line_text", strip_line_ending(text)
    )


def restore_exports(
    lines_df: DataFrame, location: str, lines_per_part: int | None = None
) -> CsvExports:
    """Restore archived lines as CSV exports, appending to those already in ``location``.

    Each export is split into part files with their own headers, so large exports are written in parallel.
    ``lines_per_part`` defaults to the line count per core, clamped to ``_LINES_PER_PART_RANGE``.
    """
    if lines_per_part is None:
        min_lines, max_lines = _LINES_PER_PART_RANGE
        lines_per_core = (
            lines_df.count() // lines_df.sparkSession.sparkContext.defaultParallelism
        )
        lines_per_part = min(max(lines_per_core, min_lines), max_lines)
    is_header = F.col("line_no") == 1
    with_part_df = lines_df.withColumn(
        "part", F.floor((F.col("line_no") - 1) / lines_per_part)
    )
    headers_df = lines_df.filter(is_header & ~is_blank(F.col("line_text"))).select(
        "file_name", "line_text"
    )
    # Every part needs a header line, so use a placeholder if the archive has none.
    part_headers_df = (
        with_part_df.select("file_name", "part")
        .distinct()
        .join(headers_df, "file_name", "left")
        .fillna({"line_text": ","})
    )
    (
        with_part_df.filter(~is_header)
        .unionByName(part_headers_df, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .mode("append")
        .text(location)
    )
    return CsvExports(lines_df.sparkSession, location)

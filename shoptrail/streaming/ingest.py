"""Streaming ingestion into the fact table. Each job returns a writer, and the caller sets the trigger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import MonthRange
from shoptrail.operators import parsing
from shoptrail.operators.facts import project_events
from shoptrail.plans.deliveries import append_load, append_new_events
from shoptrail.sources.warehouse import MONTH, Warehouse
from shoptrail.streaming.sinks import MicroBatch, compact_if_needed, build_batch_writer


def event_fact(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each feed event to ``events`` exactly once, partitioned by event month.

    Events are deduplicated against the table itself, so the stream is stateless.
    """
    fact_table = warehouse.table("events")

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(fact_table):
            append_new_events(fact_table, batch.rows, batch.record)
            compact_if_needed(fact_table)

    return build_batch_writer(
        project_events(feed, "event_id", "received_at"),
        warehouse,
        "event_fact",
        write_batch,
    )


def csv_files(
    lines: DataFrame, warehouse: Warehouse, period: MonthRange | None
) -> DataStreamWriter:
    """Append valid CSV lines to ``events`` and invalid ones to ``stream_quarantine``, with their file name."""

    def write_batch(batch: MicroBatch) -> None:
        outputs = {
            "events": project_events(
                parsing.select_valid_rows(batch.rows), "file_name"
            ),
            "stream_quarantine": parsing.select_rejected_lines(batch.rows),
        }
        for table_name, df in outputs.items():
            if batch.is_new_to(warehouse.table(table_name)):
                append_load(warehouse.table(table_name), df, batch.record)
                compact_if_needed(warehouse.table(table_name))

    parsed_df = parsing.drop_valid_line_text(parsing.parse_by_position(lines, period))
    return build_batch_writer(parsed_df, warehouse, "csv_files", write_batch)


def file_progress(warehouse: Warehouse) -> DataFrame:
    """Count the loaded rows, quarantined rows and distinct months loaded for each streamed file."""
    if not warehouse.table("stream_quarantine").includes("csv_files"):
        schema = "file_name string, loaded_rows long, rejected_rows long, months long"
        return warehouse.spark.createDataFrame([], schema)
    loaded_df = warehouse.read("events").select("file_name", MONTH)
    rejected_df = warehouse.read("stream_quarantine").select(
        "file_name", "reject_reason"
    )
    return (
        loaded_df.filter(F.col("file_name").isNotNull())
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count(MONTH).alias("loaded_rows"),
            F.count("reject_reason").alias("rejected_rows"),
            F.count_distinct(MONTH).alias("months"),
        )
    )

"""Sinks that write micro-batches to the warehouse exactly once.

On restart, Spark replays the last batch with the same batch ID. Each table commits that ID
atomically with the rows, so it can distinguish a replay from a new batch. The stream's checkpoint
is stored in the warehouse to keep the two in sync.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.operators.ordering import top_per_group
from shoptrail.sources.scratch import spooled
from shoptrail.sources.warehouse import Batches, Table, Warehouse

# Maximum number of folders that streaming appends may leave in a month partition before small ones are compacted.
MAX_FOLDERS = 30


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a named stream."""

    stream: str
    number: int
    rows: DataFrame

    @property
    def record(self) -> Batches:
        """The commit metadata that marks this batch as written to a table."""
        return {self.stream: self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return whether this batch is not yet committed to the table. Only the last committed batch may be replayed."""
        last_batch_id = table.current().batches.get(self.stream, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.folder.path} is ahead of the checkpoint of stream {self.stream}"
            )
        return last_batch_id < self.number


def checkpoint_path(warehouse: Warehouse, stream_name: str) -> str:
    """Return the checkpoint location for a stream's offsets and state."""
    return (warehouse.folder / "_streams" / stream_name).path


def build_batch_writer(
    rows: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[MicroBatch], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``write_batch``.

    The batch is materialized first, so the stateful plan runs once however often the rows are read,
    and joins with warehouse tables are planned adaptively using the batch's actual size.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spooled(batch_df, warehouse.spark) as materialized_df:
            write_batch(MicroBatch(stream_name, batch_id, materialized_df))

    return (
        _build_checkpointed_writer(rows, warehouse, stream_name)
        .outputMode(mode)
        .foreachBatch(process_batch)
    )


def build_append_writer(
    rows: DataFrame, warehouse: Warehouse, stream_name: str, table_name: str
) -> DataStreamWriter:
    """Build a writer that appends each micro-batch to a table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(stream_name, batch_id, batch_df)
        target = warehouse.table(table_name)
        if batch.is_new_to(target):
            target.append(batch_df, batch.record)
            compact_if_needed(target)
        else:
            # A replayed batch must still be executed to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return _build_checkpointed_writer(rows, warehouse, stream_name).foreachBatch(
        process_batch
    )


def compact_if_needed(
    table: Table, transform: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Compact a table as needed to limit the number of folders created by per-batch appends."""
    table.compact(MAX_FOLDERS, transform)


def _build_checkpointed_writer(
    rows: DataFrame, warehouse: Warehouse, stream_name: str
) -> DataStreamWriter:
    return rows.writeStream.option(
        "checkpointLocation", checkpoint_path(warehouse, stream_name)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table for data that is too large to rewrite in every batch.

    Changed rows are appended, reads return the latest row per key, and compaction drops superseded rows.
    """

    table: Table
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self.table.read()).drop("revision")

    def upsert(self, rows: DataFrame, batches: Batches | None = None) -> None:
        """Upsert rows by appending them as a new revision, without reading the table."""
        self.table.append(
            rows.withColumn("revision", F.lit(self.table.current().version + 1)),
            batches,
        )
        compact_if_needed(self.table, self._newest)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_per_group(rows, self.key, [F.desc("revision")], 1, "age").drop("age")


def build_upsert_writer(
    totals_df: DataFrame, warehouse: Warehouse, target: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts each batch's updated running totals. The stream is named after the table."""

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(target.table):
            target.upsert(batch.rows, batch.record)

    return build_batch_writer(
        totals_df, warehouse, target.table.folder.name, write_batch, mode="update"
    )

"""Track which rows of a delivery a table has already ingested.

Rows with an ``event_id`` are deduplicated individually. Other rows are deduplicated per file, by
content hash or by a batch name that the caller guarantees is unique, and never by source path.
"""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.facts import collect_months
from shoptrail.operators.skew import fits_broadcast, lookup_join
from shoptrail.sources.scratch import spooled
from shoptrail.sources.warehouse import MONTH, Batches, Table

# Appended rows carry a load number greater than every previous version of their table, which lets
# downstream tables read new rows incrementally.
LOAD_COLUMN = "load_no"


@dataclass(frozen=True)
class Delivery:
    """Incoming rows with a ``part`` column, and a mapping from each ``part`` value to its batch name."""

    rows: DataFrame
    names: Mapping[str, str]

    @classmethod
    def named(cls, df: DataFrame, name: str) -> "Delivery":
        """Create a delivery with all rows in a single named batch."""
        return cls(df.withColumn("part", F.lit(name)), {name: name})

    @classmethod
    def of_files(cls, scan: DataFrame) -> "Delivery":
        """Create a delivery with one batch per scanned file, named by its content hash.

        Files with identical content get distinct copy numbers, so all of them are ingested.
        """
        df = scan.withColumn("part", F.col("_metadata.file_path"))
        digest_counts = Counter()
        batch_names = {}
        for file_path, digest in sorted(
            df.groupBy("part").agg(_digest(scan.columns)).collect()
        ):
            digest_counts[digest] += 1
            batch_names[file_path] = f"{digest}, copy {digest_counts[digest]}"
        return cls(df, batch_names)

    @property
    def record(self) -> Batches:
        """The batch metadata that a table stores to mark this delivery as ingested."""
        return dict.fromkeys(self.names.values(), 0)

    def new_to(self, table: Table) -> DataFrame | None:
        """Return rows from batches the table hasn't ingested, or None if it is published and up to date."""
        snapshot = table.current()
        pending_parts = [
            part for part, name in self.names.items() if name not in snapshot.batches
        ]
        if snapshot.version and not pending_parts:
            return None
        if len(pending_parts) == len(self.names):
            return self.rows.drop("part")
        pending_parts_df = self.rows.sparkSession.createDataFrame(
            pa.table({"part": pending_parts})
        )
        return lookup_join(self.rows, pending_parts_df, ["part"], "left_semi").drop(
            "part"
        )


def compute_content_hash(df: DataFrame) -> str:
    """Return a hash of all rows, including duplicates, that is independent of row order and file layout."""
    return df.agg(_digest(df.columns)).first()[0]


def read_appended_since(table: Table, versions: Mapping[str, int]) -> DataFrame | None:
    """Read rows appended after the table version given for each month; return None if there can't be any."""
    if not versions or LOAD_COLUMN not in table.current().schema.names:
        return None
    version_by_month = F.create_map(
        *(F.lit(item) for entry in versions.items() for item in entry)
    )
    # The first predicate is pushed down to the scan, which then skips all older files.
    return table.read(versions).filter(
        (F.col(LOAD_COLUMN) > min(versions.values()))
        & (F.col(LOAD_COLUMN) > version_by_month[F.col(MONTH)])
    )


def append_load(table: Table, df: DataFrame, batches: Batches | None = None) -> None:
    """Append rows with ``LOAD_COLUMN`` set to the table's next load number."""
    table.append(
        df.withColumn(LOAD_COLUMN, F.lit(table.current().version + 1).cast("long")),
        batches,
    )


def append_new_events(
    table: Table, events: DataFrame, batches: Batches | None = None
) -> None:
    """Deduplicate events and append those whose ``event_id`` isn't in the month-partitioned table.

    Redelivered events keep their original timestamp, so only the delivery's month partitions are
    scanned, and Parquet statistics prune files outside its id range. For a small delivery, the incoming
    ids are broadcast to avoid shuffling the existing ones.
    """
    with spooled(events.distinct()) as new_events:
        if "event_id" in table.current().schema.names:
            min_id, max_id = new_events.agg(
                F.min("event_id"), F.max("event_id")
            ).first()
            existing = table.read(collect_months(new_events)).filter(
                F.col("event_id").between(min_id, max_id)
            )
            if fits_broadcast(new_events.select("event_id")):
                existing = existing.join(
                    F.broadcast(new_events.select("event_id")), "event_id", "left_semi"
                )
            new_events = new_events.join(existing, "event_id", "left_anti")
        append_load(table, new_events, batches)


def _digest(columns: list[str]) -> Column:
    """Return an aggregate checksum made of the row count and the exact sum of row hashes.

    Null indicators are hashed too, because ``xxhash64`` skips null values.
    """
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")
    return F.concat_ws(" ", F.count("*"), F.lit("rows with checksum"), F.sum(row_hash))

"""Backfill by replaying recorded input through a stream in several deliveries.

The stream starts for each delivery and stops once it has caught up, as a scheduled job would.
Every delivery after the first therefore resumes from the checkpoint.
"""

import logging
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.times import interval_since_origin
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.exports import CsvExports, restore_exports
from shoptrail.streaming.feed import OUT_OF_ORDER_SETTING, read_feed

log = logging.getLogger(__name__)

DEFAULT_DELIVERY_COUNT = 3

Stream = Callable[[DataFrame], DataStreamWriter]


def run_available_now(writer: DataStreamWriter) -> int:
    """Run a stream until it has processed all currently available input.

    Returns the number of rows dropped by the watermark, and logs a warning if there are any.
    """
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    num_dropped = sum(
        op.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for op in progress.stateOperators
    )
    if num_dropped:
        log.warning(
            "%d rows came behind the watermark: redeliveries, or beyond %s",
            num_dropped,
            OUT_OF_ORDER_SETTING,
        )
    return num_dropped


def recorded_order() -> Column:
    """Return each row's index within its source file, where redeliveries follow the original event."""
    return F.col("_metadata.row_index")


def receipt_order() -> Column:
    """Return the time of first receipt in seconds, which is the order that windowed streams rely on."""
    return interval_since_origin("received_at").cast("long")


def replay_feed(
    recorded_df: DataFrame,
    sort_key: Column,
    landing_dir: str,
    build_writer: Stream,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay a recorded feed through ``landing_dir`` in roughly equal chunks, ordered by a numeric ``sort_key``."""
    keyed_df = recorded_df.withColumn("place", sort_key)
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = [
        float("-inf"),
        *keyed_df.approxQuantile("place", probabilities, 0.01),
        float("inf"),
    ]
    writer = None
    for start, end in pairwise(boundaries):
        chunk_df = keyed_df.filter((F.col("place") >= start) & (F.col("place") < end))
        chunk_df.drop("place").write.mode("append").parquet(landing_dir)
        writer = writer or build_writer(
            read_feed(recorded_df.sparkSession, landing_dir)
        )
        run_available_now(writer)


def replay_exports(
    lines: DataFrame,
    landing_dir: str,
    build_writer: Stream,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Replay the archived CSV exports missing from ``landing_dir``, one hash bucket of files at a time."""
    exports = CsvExports(lines.sparkSession, landing_dir)
    missing_df = lookup_join(lines, exports.file_names(), ["file_name"], "left_anti")
    writer = None
    for bucket in range(num_deliveries):
        restore_exports(
            missing_df.filter(
                F.pmod(F.hash("file_name"), F.lit(num_deliveries)) == bucket
            ),
            landing_dir,
        )
        writer = writer or build_writer(exports.stream_lines())
        run_available_now(writer)

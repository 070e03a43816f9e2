"""Read the live event feed: Parquet files written by a collector, which may contain duplicate events."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.schemas import FEED
from shoptrail.session import create_child_session

# Windowed jobs ignore events whose ``event_time`` and ``received_at`` differ by more than this.
MAX_CLOCK_SKEW = timedelta(hours=2)

# Session config key and default for how many minutes first deliveries may be out of
# ``received_at`` order in windowed jobs.
OUT_OF_ORDER_SETTING = "spark.shoptrail.disorderMinutes"
DEFAULT_OUT_OF_ORDER_MINUTES = 10

# Spark's watermark starts at the Unix epoch and drops earlier rows, so event times are shifted forward by this offset.
EVENT_TIME_OFFSET = timedelta(days=2000 * 365)

# Session config key for the number of state partitions, which is fixed when a stream first starts.
STATE_PARTITIONS_SETTING = "spark.shoptrail.statePartitions"

# Defaults that the session config can override.
_STREAM_DEFAULTS = {
    # Store state on disk rather than on the heap, and upload only each batch's changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Close windows in the next batch of events instead of running an empty batch after each one.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Merge session windows locally before a hot key, such as a crawler, is shuffled to a single task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def create_stream_session(spark: SparkSession) -> SparkSession:
    """Create a child session configured for stateful streaming.

    Each state partition writes files in every batch, and partitions are not coalesced at run time.
    The default is therefore one per core; override it with ``STATE_PARTITIONS_SETTING``.
    """
    num_partitions = spark.conf.get(
        STATE_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
    )
    settings = {
        key: spark.conf.get(key, default) for key, default in _STREAM_DEFAULTS.items()
    }
    # Watermarks require time-zone-aware timestamps, and only UTC converts every TIMESTAMP_NTZ losslessly.
    settings |= {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": num_partitions,
    }
    return create_child_session(spark, settings)


def read_feed(spark: SparkSession, input_dir: str, **source_options: str) -> DataFrame:
    """Read the feed as a stream. Pass ``maxBytesPerTrigger`` to limit batch size when there is a backlog."""
    return (
        create_stream_session(spark)
        .readStream.schema(FEED)
        .options(**source_options)
        .parquet(input_dir)
    )


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate on ``event_id`` regardless of lateness, at the cost of keeping every ID in state."""
    return _deduplicate_arrow_batches(feed).dropDuplicates(["event_id"])


def get_max_out_of_order_delay(spark: SparkSession) -> timedelta:
    """Return the session's ``OUT_OF_ORDER_SETTING`` as a timedelta."""
    return timedelta(
        minutes=float(
            spark.conf.get(OUT_OF_ORDER_SETTING, str(DEFAULT_OUT_OF_ORDER_MINUTES))
        )
    )


def watermark_on_time_events(feed: DataFrame) -> DataFrame:
    """Keep events within ``MAX_CLOCK_SKEW`` of ``received_at``, then watermark and deduplicate them.

    The watermark column ``time`` is ``event_time`` plus ``EVENT_TIME_OFFSET``. Consecutive events
    can be skewed in opposite directions, so the delay allows for twice the maximum skew. As long
    as the feed stays within ``get_max_out_of_order_delay``, the watermark drops only redeliveries.
    ``replay.run_available_now`` counts those rows, and state stays bounded.
    """
    delay = 2 * MAX_CLOCK_SKEW + get_max_out_of_order_delay(feed.sparkSession)
    return (
        _deduplicate_arrow_batches(
            feed.filter(
                F.abs(F.col("received_at") - F.col("event_time"))
                <= F.lit(MAX_CLOCK_SKEW)
            )
        )
        .withColumn(
            "time",
            (F.col("event_time") + F.lit(EVENT_TIME_OFFSET)).cast("timestamp_ltz"),
        )
        .withWatermark("time", f"{delay.total_seconds():.0f} seconds")
        .dropDuplicates(["event_id", "time"])
    )


def distinct_values_per_group(
    df: DataFrame, group_cols: Sequence[str], column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per group and distinct value of each column set, with the other sets' columns null.

    Streaming queries don't support distinct counts, but can count these rows instead.
    """
    exploded_df = df.withColumn(
        "kind", F.explode(F.lit(list(range(len(column_sets)))))
    ).select(
        *group_cols,
        *(
            F.when(F.col("kind") == set_index, F.col(name)).alias(name)
            for set_index, columns in enumerate(column_sets)
            for name in columns
        ),
    )
    return _deduplicate_arrow_batches(exploded_df).distinct()


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming deduplication has no map-side step, so all copies of a hot row would otherwise go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())

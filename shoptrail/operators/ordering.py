"""Order-dependent operations that avoid sending a hot key or a whole table to a single task.

A window partitioned by user or session sends all rows for a key to one task, and a single crawler
can account for a third of the events. Hot keys are instead sorted within hourly buckets, which are
then merged by a second window that processes at most two rows per hour.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, time_bucket
from shoptrail.operators.skew import lookup_join, transform_with_hot_keys
from shoptrail.sources.scratch import checkpoint, materialize

# Maps each aggregate to the function that merges its partial results from two time ranges.
_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(F.col(left) + F.col(right), left, right),
    F.min: F.least,
    F.max: F.greatest,
}


def with_next_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``order_by`` plus ``next``, a struct of the next row's ``order_by`` values.

    ``order_by`` must start with a timestamp column. ``next`` is null for the last row of each key.
    Rows are deduplicated, with the number of occurrences in ``copies``.
    """
    sort_key = F.struct(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    output_cols = [*keys, *order_by, "copies", "next"]

    def transform_regular_keys(regular_rows: DataFrame) -> DataFrame:
        occurrence_count = (
            F.row_number().over(key_window) - F.rank().over(key_window) + 1
        ).cast("long")
        with_next = regular_rows.withColumns(
            {"copies": occurrence_count, "next": F.lead(sort_key).over(key_window)}
        )
        return with_next.filter(~sort_key.eqNullSafe(F.col("next"))).select(output_cols)

    def transform_hot_keys(hot_rows: DataFrame) -> DataFrame:
        bucket_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
        with_next = (
            hot_rows.groupBy(*keys, *order_by)
            .agg(F.count("*").alias("copies"))
            .withColumn("slice", time_bucket(order_by[0], HOUR))
            .withColumns(
                {
                    "next": F.lead(sort_key).over(bucket_window),
                    "place": F.row_number().over(bucket_window),
                }
            )
            .withColumn("closes", F.col("next").isNull())
        )
        bucket_end_rows = (
            with_next.filter((F.col("place") == 1) | F.col("closes"))
            .withColumn("next", F.lead(sort_key).over(key_window))
            .filter("closes")
        )
        return (
            with_next.filter(~F.col("closes"))
            .unionByName(bucket_end_rows)
            .select(output_cols)
        )

    return transform_with_hot_keys(
        df.select(*keys, *order_by), keys, transform_regular_keys, transform_hot_keys
    )


def aggregate_as_of(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Mapping[str, Callable[[str], Column]],
    wanted: Column,
    look_ahead: bool = False,
) -> DataFrame:
    """Return rows matching ``wanted``, with each measure aggregated per key as of the row's time.

    ``measures`` maps columns to ``F.sum``, ``F.min`` or ``F.max``. Aggregates cover rows at or
    before that time, or at or after it with ``look_ahead``. The cost is linear, whereas a range
    join would pair every matching row with every earlier row.
    """
    sort_direction = F.desc if look_ahead else F.asc

    def build_running_aggs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_func(name).over(window) for name, agg_func in measures.items()
        }

    def transform_regular_keys(regular_rows: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys).orderBy(sort_direction(time_col))
        return regular_rows.withColumns(build_running_aggs(key_window)).filter(wanted)

    def transform_hot_keys(hot_rows: DataFrame) -> DataFrame:
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
        bucketed_rows = hot_rows.withColumn("slice", time_bucket(time_col, HOUR))
        cross_bucket_window = Window.partitionBy(*keys).orderBy(sort_direction("slice"))
        preceding_bucket_aggs = (
            bucketed_rows.groupBy(*keys, "slice")
            .agg(*agg_exprs)
            .withColumns(
                build_running_aggs(
                    cross_bucket_window.rowsBetween(Window.unboundedPreceding, -1)
                )
            )
            .select(*keys, "slice", F.struct(*measures).alias("carried"))
        )
        as_of_aggs = (
            bucketed_rows.groupBy(*keys, "slice", time_col)
            .agg(*agg_exprs, F.bool_or(wanted).alias("is_wanted"))
            .withColumns(
                build_running_aggs(
                    Window.partitionBy(*keys, "slice").orderBy(sort_direction(time_col))
                )
            )
            .filter("is_wanted")
            .join(preceding_bucket_aggs, [*keys, "slice"])
            .withColumns(
                {
                    name: _COMBINERS[agg_func](name, f"carried.{name}")
                    for name, agg_func in measures.items()
                }
            )
            .select(*keys, time_col, *measures)
        )
        return lookup_join(
            hot_rows.filter(wanted).drop(*measures),
            materialize(as_of_aggs),
            [*keys, time_col],
        )

    return transform_with_hot_keys(df, keys, transform_regular_keys, transform_hot_keys)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, name: str
) -> DataFrame:
    """Add a global running total of ``value``, ordered by ``order_by`` and including the current row.

    The table is range-partitioned and summed in parallel; one total per partition is collected.
    The checkpoint fixes the partition boundaries, which are sampled and would change on recomputation.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    partition_totals = dict(partitioned.groupBy("range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (
            partition_totals.get(index, 0)
            for index in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<long>"), "range"
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        name, offset + F.sum(value).over(running_window)
    ).drop("range")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1, ordered by ``order_by``."""
    return with_running_total(df, order_by, F.lit(1), name)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, sorted and numbered in ``list_position``."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("list_position")
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(position, "*")
        .orderBy("list_position")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "list_position",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark applies the group limit in each task before the shuffle, so very large groups are safe.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, position).filter(F.col(name) <= limit)

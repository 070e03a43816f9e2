"""Traffic analysis: visit sessionization, session concurrency and crawler detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import sum_money, null_to_zero
from shoptrail.functions.events import SESSION_KEYS, has_session, is_event_type, revenue
from shoptrail.functions.times import (
    HOUR,
    MICROSECOND,
    day_of,
    microseconds_since_origin,
    time_bucket_start,
    time_bucket,
)
from shoptrail.operators.skew import lookup_join, transform_with_hot_keys
from shoptrail.sources.scratch import materialize

VISIT_GAP = timedelta(minutes=30)


def inactivity_visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Sessionize each user's events into numbered visits, splitting when inactivity exceeds ``gap``.

    Events in the same time bucket of width ``gap`` always belong to the same visit, so only their
    spans need sorting: one per session token and bucket, or just one per bucket for hot user ids.
    """
    bucket_keys = ["user_id", "slice"]

    def aggregate_spans(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "user_id", time_bucket("event_time", gap).alias("slice"), "user_session"
        ).agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("events"),
            revenue().alias("revenue"),
        )

    def assign_visits(spans: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("first")
        last_seen = F.max("last").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = F.when(F.col("first") - last_seen <= F.lit(gap), 0).otherwise(1)
        return spans.withColumn("opens", is_new_visit).withColumn(
            "visit_no", F.sum("opens").over(user_window)
        )

    def aggregate_visits(spans: DataFrame) -> DataFrame:
        return spans.groupBy("user_id", "visit_no").agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("events").alias("event_count"),
            F.count_distinct("user_session").alias("tokens"),
            sum_money("revenue").alias("revenue"),
        )

    def sessionize_hot_users(hot_user_events: DataFrame) -> DataFrame:
        spans = aggregate_spans(hot_user_events)
        buckets = spans.groupBy(bucket_keys).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        visit_numbers = materialize(
            assign_visits(buckets).select(*bucket_keys, "visit_no")
        )
        return aggregate_visits(lookup_join(spans, visit_numbers, bucket_keys))

    return transform_with_hot_keys(
        events,
        ["user_id"],
        lambda df: aggregate_visits(assign_visits(aggregate_spans(df))),
        sessionize_hot_users,
    )


def concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return peak concurrency, measured at session start times, for each hour in which a session starts.

    The time of an hour's peak doesn't depend on how many sessions were already open, so a sweep line
    runs over each hour in parallel and the carried-over count is added afterwards.
    """
    spans = (
        events.filter(has_session())
        .groupBy(*SESSION_KEYS)
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    deltas = (
        spans.select(F.posexplode(F.array("first", "last")).alias("is_end", "time"))
        .groupBy("time")
        .agg(F.sum(1 - F.col("is_end")).alias("starts"), F.sum("is_end").alias("ends"))
        .withColumns(
            {
                "hour": time_bucket("time", HOUR),
                "change": F.col("starts") - F.col("ends"),
            }
        )
    )
    # End times are inclusive, so add back the sessions that end at this timestamp.
    running_open_count = F.sum("change").over(
        Window.partitionBy("hour").orderBy("time")
    ) + F.col("ends")
    peak = F.min(F.when(F.col("starts") > 0, F.struct(-F.col("open"), "time", "open")))
    hourly_stats = (
        deltas.withColumn("open", running_open_count)
        .groupBy("hour")
        .agg(
            F.sum("starts").alias("starts"),
            F.sum("change").alias("change"),
            peak.alias("peak"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    open_at_hour_start = F.sum("change").over(Window.orderBy("hour")) - F.col("change")
    return hourly_stats.select(
        time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
        F.col("starts").alias("started_sessions"),
        (open_at_hour_start + F.col("peak.open")).alias("peak_open"),
        F.col("peak.time").alias("peak_time"),
    ).filter(F.col("started_sessions") > 0)


def crawler_days(
    events: DataFrame,
    min_events: int = 20,
    window_duration: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Return the user-days with at least ``min_events`` events in one sliding window.

    ``window_duration`` must not exceed one hour.
    """
    if window_duration > HOUR:
        raise ValueError(f"a burst lasts an hour at most, not {window_duration}")
    user_day_keys = ["user_id", "date"]
    dated_events = events.withColumn("date", day_of())
    # A window overlaps at most two buckets of the same width, so one holds at least half of any burst.
    candidate_days = materialize(
        dated_events.groupBy(*user_day_keys, time_bucket("event_time", window_duration))
        .count()
        .filter(F.col("count") * 2 >= min_events)
        .select(user_day_keys)
        .distinct()
    )
    candidate_events = lookup_join(
        dated_events, candidate_days, user_day_keys, "left_semi"
    )

    # Also assign a timestamp to the previous hour if a window starting in that hour can include it.
    hour_buckets = F.array_distinct(
        F.array(time_bucket("event_time", HOUR), time_bucket("span_start", HOUR))
    )
    timestamp_counts = (
        candidate_events.groupBy(*user_day_keys, "event_time")
        .count()
        .withColumn("span_start", F.col("event_time") - F.lit(window_duration))
        .withColumn("clock", microseconds_since_origin("event_time"))
        .withColumn("hour", F.explode(hour_buckets))
    )
    hour_window = Window.partitionBy(*user_day_keys, "hour").orderBy("clock")
    # Subtracting two running totals takes linear time, whereas a sliding frame is recomputed for every row.
    count_before_end, count_before_start = (
        F.sum("count").over(
            hour_window.rangeBetween(Window.unboundedPreceding, offset - 1)
        )
        for offset in (window_duration // MICROSECOND, 0)
    )
    peaks = (
        timestamp_counts.withColumn(
            "in_span", count_before_end - null_to_zero(count_before_start)
        )
        .groupBy(user_day_keys)
        .agg(F.max("in_span").alias("peak_events"))
        .filter(F.col("peak_events") >= min_events)
    )
    totals = candidate_events.groupBy(user_day_keys).agg(
        F.count("*").alias("event_count"),
        F.count_distinct("product_id").alias("products"),
        F.count_if(is_event_type("purchase")).alias("purchases"),
    )
    return peaks.join(totals, user_day_keys)

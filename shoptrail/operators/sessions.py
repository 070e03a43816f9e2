"""Build sessions from monthly partial aggregates.

A session is identified by the source's session token and user, with no inactivity timeout. Partial
sessions can be merged in any order, so a month can be added without reading the others. The
trade-off is that a session crossing a month boundary takes the duration of its longest partial session.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    SESSION_KEYS,
    has_session,
    is_event_type,
    revenue,
    session_id,
)
from shoptrail.functions.times import month_label, month_start, rounded_seconds
from shoptrail.operators.skew import fits_broadcast
from shoptrail.schemas import MONEY, SESSIONS


def with_session_id(df: DataFrame) -> DataFrame:
    """Add a ``session_id`` derived from the session token and user; it is null if the token is missing."""
    return df.withColumn("session_id", session_id())


def aggregate_monthly_spans(events: DataFrame) -> DataFrame:
    """Aggregate start and end time, event count, purchase flag and revenue per session and ``month``."""
    spans = (
        events.filter(has_session())
        .groupBy(month_start().alias("month"), *SESSION_KEYS)
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("event_count"),
            F.bool_or(is_event_type("purchase")).alias("has_purchase"),
            revenue().alias("total_revenue"),
        )
    )
    return with_session_id(spans).drop("user_session")


def to_partial_sessions(spans: DataFrame) -> DataFrame:
    """Convert monthly spans to the sessions schema, with a leading ``event_month`` column."""
    return _with_duration(spans).select(
        month_label("month").alias("event_month"), *SESSIONS.names
    )


def monthly_sessions(events: DataFrame) -> DataFrame:
    """Return one partial aggregate per session and calendar month, skipping events without a token."""
    return to_partial_sessions(aggregate_monthly_spans(events))


def aggregate_full_sessions(spans: DataFrame) -> DataFrame:
    """Merge spans into one row per session, keeping users separate even if their 60-bit session ids collide."""
    return (
        to_partial_sessions(spans)
        .groupBy("session_id", "user_id")
        .agg(*_merged_measures())
    )


def build_sessions(events: DataFrame) -> DataFrame:
    """Build one row per session from events, using ``aggregate_full_sessions``."""
    return aggregate_full_sessions(aggregate_monthly_spans(events))


def merge_sessions(existing: DataFrame, *partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions into existing sessions by ``session_id``, ignoring existing null values."""
    renamed = existing.withColumnRenamed("user_id", "stored_user_id")
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        partial_sessions,
        renamed,
    )
    user_id = F.coalesce(F.min("stored_user_id"), F.min("user_id")).alias("user_id")
    return combined.groupBy("session_id").agg(user_id, *_merged_measures())


def upsert_sessions(existing: DataFrame, partial_sessions: DataFrame) -> DataFrame:
    """Upsert materialized partial sessions using ``merge_sessions``.

    If the incoming ids fit in a broadcast, unaffected sessions pass through without a shuffle.
    """
    incoming_ids = partial_sessions.select("session_id")
    if not fits_broadcast(incoming_ids):
        return merge_sessions(existing, partial_sessions)
    merged = merge_sessions(
        existing.join(F.broadcast(incoming_ids), "session_id", "left_semi"),
        partial_sessions,
    )
    return merged.unionByName(
        existing.join(F.broadcast(incoming_ids), "session_id", "left_anti")
    )


def _with_duration(spans: DataFrame) -> DataFrame:
    duration = rounded_seconds(F.col("session_start"), F.col("session_end"))
    return spans.withColumn("session_duration_seconds", duration)


def _merged_measures() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_duration_seconds").alias("session_duration_seconds"),
        *_summed_measures(),
    ]


def _summed_measures() -> list[Column]:
    return [
        F.sum("event_count").alias("event_count"),
        F.bool_or("has_purchase").alias("has_purchase"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"),
    ]

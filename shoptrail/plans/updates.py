"""Keeping sessions, counters and brand trends in sync with events.

Full recomputes start from scratch, so they are idempotent. Incremental jobs record their processed
batches in the same commit as the new rows, so replayed input is skipped.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import SESSION_KEYS
from shoptrail.functions.times import day_of
from shoptrail.operators import counters, sessions, views
from shoptrail.operators.facts import collect_months, project_events, with_month
from shoptrail.operators.skew import lookup_join
from shoptrail.operators.views import TREND_KEY
from shoptrail.plans.deliveries import (
    LOAD_COLUMN,
    Delivery,
    append_new_events,
    read_appended_since,
    compute_content_hash,
)
from shoptrail.sources.scratch import materialize, spooled
from shoptrail.sources.warehouse import MONTH, Table, Warehouse

log = logging.getLogger(__name__)


def rebuild_sessions(warehouse: Warehouse) -> DataFrame:
    """Rebuild ``sessions`` from all events and mark every month as merged."""
    fact = warehouse.table("events")
    merged_versions = dict.fromkeys(fact.months(), fact.current().version)
    return warehouse.table("sessions").replace(
        sessions.build_sessions(fact.read()), merged_versions
    )


def merge_sessions(
    warehouse: Warehouse, months: Sequence[str] | None = None
) -> DataFrame:
    """Merge unprocessed events into ``sessions``: new months, and late-arriving rows for merged months.

    The table records the last merged version of ``events`` for each month.
    """
    fact = warehouse.table("events")
    table = warehouse.table("sessions")
    version = fact.current().version
    merged_versions = table.current().batches
    pending_months = [
        month
        for month in fact.months()
        if merged_versions.get(month, -1) < version and (not months or month in months)
    ]
    if merged_versions and not pending_months:
        return table.read()
    partial_sessions = sessions.monthly_sessions(
        fact.read([month for month in pending_months if month not in merged_versions])
    )
    late_events = read_appended_since(
        fact,
        {
            month: merged_versions[month]
            for month in pending_months
            if month in merged_versions
        },
    )
    if late_events is not None:
        partial_sessions = partial_sessions.union(
            sessions.monthly_sessions(late_events)
        )
        partial_sessions = partial_sessions.unionByName(
            _recompute_partial_durations(late_events, fact), allowMissingColumns=True
        )
    with spooled(partial_sessions) as spooled_sessions:
        return table.update(
            sessions.upsert_sessions(table.read(), spooled_sessions),
            dict.fromkeys(pending_months, version),
        )


def _recompute_partial_durations(late_events: DataFrame, fact: Table) -> DataFrame:
    """Recompute the per-month durations of sessions with late-arriving events. All other metrics are additive."""
    affected_keys = materialize(late_events.select(*SESSION_KEYS, MONTH).distinct())
    affected_events = lookup_join(
        fact.read(collect_months(late_events)),
        affected_keys,
        [*SESSION_KEYS, MONTH],
        "left_semi",
    )
    return sessions.monthly_sessions(affected_events).select(
        "session_id", "session_duration_seconds"
    )


def recount_products(warehouse: Warehouse) -> DataFrame:
    """Recompute the ``products`` counters from all events and log their totals."""
    table = warehouse.table("products")
    products = table.update(
        counters.product_counters(table.read(), warehouse.read("events"))
    )
    log.info(
        "recounted products: %s", counters.product_totals(products).first().asDict()
    )
    return products


def recount_users(warehouse: Warehouse) -> DataFrame:
    """Recompute the ``users`` counters from all events and log their totals."""
    table = warehouse.table("users")
    users = table.update(counters.user_counters(table.read(), warehouse.read("events")))
    log.info("recounted users: %s", counters.user_totals(users).first().asDict())
    return users


def recount_user_sessions(warehouse: Warehouse) -> DataFrame:
    """Recompute the session totals in ``users`` from ``sessions``, leaving other counters unchanged."""
    table = warehouse.table("users")
    return table.update(
        counters.user_session_counts(table.read(), warehouse.read("sessions"))
    )


def add_user_events(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the feed's events to the totals of existing users, deduplicating by ``event_id`` across runs.

    Events are recorded in ``counted_events``, and ``users`` stores that table's version as a high-water mark.
    """
    counted_events = warehouse.table("counted_events")
    users = warehouse.table("users")
    append_new_events(
        counted_events,
        with_month(feed.select("event_id", "event_time", "event_type", "user_id")),
    )
    new_events = counted_events.read().filter(
        F.col(LOAD_COLUMN) > users.current().batches.get("counted_events", 0)
    )
    updated_users = counters.user_event_counters(users.read(), new_events, reset=False)
    return users.update(
        updated_users, {"counted_events": counted_events.current().version}
    )


def upsert_products(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Upsert ``products`` from a delivery's events."""
    lookups = warehouse.read("brands"), warehouse.read("categories")
    return _apply_once(
        warehouse.table("products"),
        delivery,
        lambda products, events: counters.upsert_products(products, events, *lookups),
    )


def upsert_users(delivery: Delivery, warehouse: Warehouse) -> DataFrame:
    """Upsert ``users`` from a delivery's events. Must run before they are merged into ``sessions``."""
    existing_sessions = warehouse.read("sessions")
    return _apply_once(
        warehouse.table("users"),
        delivery,
        lambda users, events: counters.upsert_users(users, events, existing_sessions),
    )


def append_delivery(feed: DataFrame, warehouse: Warehouse) -> None:
    """Append a feed delivery to ``events``, keeping ``event_id`` and skipping ids that are already loaded."""
    append_new_events(warehouse.table("events"), project_events(feed, "event_id"))


def refresh_touched_brand_days(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append a delivery, then recompute the trends for only the affected (date, brand) keys.

    Distinct user counts are not additive, so these rows are recomputed from their month partitions of
    the fact table. Returns the recomputed rows, with ``is_new`` marking inserts.
    """
    append_delivery(feed, warehouse)
    batch_id = compute_content_hash(feed)
    trends = warehouse.table("brand_daily_trends")
    changes = warehouse.table("brand_trend_changes")
    join_keys = list(TREND_KEY)
    months = collect_months(feed)
    if not changes.includes(batch_id):
        with spooled(
            feed.select(day_of().alias("date"), "brand").distinct()
        ) as affected_keys:
            events = warehouse.read("events", months).withColumn("date", day_of())
            affected_events = lookup_join(events, affected_keys, join_keys, "left_semi")
            recomputed = views.brand_daily_trends(
                affected_events, warehouse.read("brands")
            )
            existing_keys = trends.read(months).select(
                *join_keys, F.lit(False).alias("is_new")
            )
            changes.replace(
                recomputed.join(existing_keys, join_keys, "left").fillna(
                    {"is_new": True}
                ),
                {batch_id: 0},
            )
    if not trends.includes(batch_id):
        trends.merge(
            with_month(changes.read().drop("is_new"), "date"),
            join_keys,
            months,
            {batch_id: 0},
        )
        warehouse.register("brand_daily_trends")
    return changes.read()


def _apply_once(
    table: Table,
    delivery: Delivery,
    merge_events: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    events = delivery.new_to(table)
    return (
        table.read()
        if events is None
        else table.update(merge_events(table.read(), events), delivery.record)
    )

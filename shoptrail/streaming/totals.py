"""Exact streaming aggregations. Each event is counted once regardless of lateness, so state never expires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.events import (
    STAGES,
    amount_paid,
    has_session,
    is_event_type,
    stage_counts,
)
from shoptrail.functions.times import day_of, month_start
from shoptrail.operators import counters, sessions, views
from shoptrail.operators.facts import collect_months, with_month
from shoptrail.operators.views import TREND_KEY
from shoptrail.schemas import MONEY
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.feed import deduplicate_events, distinct_values_per_group
from shoptrail.streaming.sinks import (
    KeyedTable,
    MicroBatch,
    build_batch_writer,
    build_upsert_writer,
)


def sales_funnel(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain the ``live_sales_funnel`` view over all events in the feed."""
    view_name = "live_sales_funnel"
    funnel_events = feed.filter(is_event_type(*STAGES)).withColumn(
        "month", month_start()
    )
    funnel_df = (
        distinct_values_per_group(
            funnel_events,
            ["event_type", "month"],
            [["event_id"], ["user_id"], ["product_id"]],
        )
        .groupBy("event_type")
        .agg(
            F.count("event_id").alias("event_count"),
            F.count("user_id").alias("unique_users"),
            F.count("product_id").alias("unique_products"),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        warehouse.store_view(view_name, batch.rows)

    return build_batch_writer(
        funnel_df, warehouse, view_name, write_batch, mode="complete"
    )


def brand_trends(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each batch's updated daily brand totals into the ``live_brand_trends`` view."""
    view_name = "live_brand_trends"
    branded_events = feed.filter(F.col("brand").isNotNull()).withColumns(
        {"date": day_of(), "paid": amount_paid()}
    )
    daily_totals = (
        distinct_values_per_group(
            branded_events, TREND_KEY, [["event_id", "event_type", "paid"], ["user_id"]]
        )
        .groupBy(*TREND_KEY)
        .agg(
            *stage_counts(),
            F.count("user_id").alias("unique_users"),
            F.sum("paid").cast(MONEY).alias("revenue"),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        table = warehouse.table(view_name)
        if batch.is_new_to(table):
            updates_df = with_month(
                views.with_brand_id(batch.rows, warehouse.read("brands")), "date"
            )
            table.merge(
                updates_df, TREND_KEY, collect_months(batch.rows, "date"), batch.record
            )
        warehouse.register(view_name)

    return build_batch_writer(
        daily_totals, warehouse, view_name, write_batch, mode="update"
    )


def session_table(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each batch's updated sessions into ``live_sessions``, which has one row per session and month.

    Running aggregates are kept in the state store, so a batch never reads the table.
    """
    events = deduplicate_events(
        feed.filter(has_session()).drop("brand", "category_code")
    )
    return build_upsert_writer(
        sessions.aggregate_monthly_spans(events),
        warehouse,
        _session_spans_table(warehouse),
    )


def live_sessions(warehouse: Warehouse) -> DataFrame:
    """Return one row per session in the feed, as of the latest batch."""
    return sessions.aggregate_full_sessions(_session_spans_table(warehouse).read())


def product_counters(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Keep ``live_products``, a copy of ``products``, current by upserting feed totals into a companion table.

    Running totals are kept in the state store, so a batch never reads either table.
    """
    if not warehouse.table("live_products").exists():
        warehouse.replace("live_products", warehouse.read("products"))
    events = deduplicate_events(
        feed.filter(is_event_type(*STAGES)).select(
            "event_id", "event_type", "product_id"
        )
    )
    return build_upsert_writer(
        counters.product_counts(events), warehouse, _product_counts_table(warehouse)
    )


def live_products(warehouse: Warehouse) -> DataFrame:
    """Return products with the feed's totals added to their counters, as of the latest batch."""
    return counters.add_product_counts(
        warehouse.read("live_products"), _product_counts_table(warehouse).read()
    )


def _session_spans_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.table("live_sessions"), ["session_id", "user_id", "month"]
    )


def _product_counts_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.table("live_product_counts"), ["product_id"])

"""Streams over event-time windows. They use ``watermark_on_time_events`` to keep state bounded."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.arithmetic import null_to_zero
from shoptrail.functions.events import amount_paid, is_event_type
from shoptrail.operators.facts import collect_months, with_month
from shoptrail.operators.journeys import find_unconverted_carts
from shoptrail.operators.ordering import top_per_group
from shoptrail.operators.traffic import VISIT_GAP
from shoptrail.schemas import MONEY, TIME
from shoptrail.sources.warehouse import Warehouse
from shoptrail.streaming.feed import (
    EVENT_TIME_OFFSET,
    MAX_CLOCK_SKEW,
    get_max_out_of_order_delay,
    create_stream_session,
    watermark_on_time_events,
)
from shoptrail.streaming.sinks import (
    MicroBatch,
    build_append_writer,
    checkpoint_path,
    build_batch_writer,
)

CART_TIMEOUT = timedelta(hours=1)


def trending_products(
    feed: DataFrame, warehouse: Warehouse, limit: int = 5
) -> DataStreamWriter:
    """Maintain the ``trending_products`` view: the most viewed products per one-hour window, sliding every 15 minutes.

    Counts only increase, so a window's new top N must come from its previous top N and the updated counts.
    """
    view_name = "trending_products"
    key_cols = ["window_start"]
    view_counts = (
        watermark_on_time_events(feed.filter(is_event_type("view")))
        .groupBy(F.window("time", "60 minutes", "15 minutes"), "product_id")
        .agg(F.count("*").alias("views"))
        .select(
            (F.col("window.start").cast(TIME) - F.lit(EVENT_TIME_OFFSET)).alias(
                "window_start"
            ),
            "product_id",
            "views",
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        table = warehouse.table(view_name)
        if batch.is_new_to(table):
            months = collect_months(batch.rows, "window_start")
            candidates = batch.rows
            if table.exists():
                candidates = candidates.union(
                    table.read(months).select(candidates.columns)
                )
            latest_counts = candidates.groupBy(*key_cols, "product_id").agg(
                F.max("views").alias("views")
            )
            top_products = top_per_group(
                latest_counts, key_cols, [F.desc("views"), "product_id"], limit
            )
            rankings = top_products.select(
                *key_cols, "list_position", "product_id", "views"
            )
            table.replace_months(
                with_month(rankings, "window_start"), months, batch.record
            )
        warehouse.register(view_name)

    return build_batch_writer(
        view_counts, warehouse, view_name, write_batch, mode="update"
    )


def visits(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each user's visit to ``visits`` once its session window closes."""
    window = F.session_window("time", f"{VISIT_GAP.total_seconds():.0f} seconds")
    closed_visits = (
        watermark_on_time_events(feed)
        .groupBy("user_id", window)
        .agg(
            F.min("event_time").alias("min"),
            F.max("event_time").alias("max"),
            F.count("*").alias("count"),
            F.sum(amount_paid()).alias("sum"),
        )
    )
    return build_append_writer(_as_visits(closed_visits), warehouse, "visits", "visits")


def all_visits(warehouse: Warehouse) -> DataFrame:
    """Return closed visits plus the open visits in the state store, as of the last committed batch."""
    snapshot = warehouse.table("visits").current()
    state_df = create_stream_session(warehouse.spark).read.load(
        checkpoint_path(warehouse, "visits"),
        "statestore",
        batchId=snapshot.batches["visits"],
    )
    return snapshot.read().union(_as_visits(state_df.select("value.*")))


def _as_visits(aggregates: DataFrame) -> DataFrame:
    """Map columns named after their aggregate functions, as in Spark's state store, to the visits schema."""
    return aggregates.select(
        "user_id",
        F.col("min").alias("visit_start"),
        F.col("max").alias("visit_end"),
        F.col("count").alias("event_count"),
        null_to_zero("sum").cast(MONEY).alias("revenue"),
    )


def cart_alerts(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append an abandoned cart to ``cart_alerts`` once no purchase from the following hour can still arrive.

    Until then it is buffered in ``waiting_carts``, along with recent purchases that might match it. A
    stream-stream join would pair every cart with every purchase for a hot (user, product) key.
    """
    alerts_table = warehouse.table("cart_alerts")
    pending_table = warehouse.table("waiting_carts")

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(pending_table):
            return
        recent_events = (
            batch.rows.unionByName(pending_table.read())
            if pending_table.exists()
            else batch.rows
        )
        max_received_at = recent_events.agg(F.max("received_at")).scalar()
        is_expired = max_received_at - F.col("event_time") > F.lit(
            CART_TIMEOUT
            + MAX_CLOCK_SKEW
            + get_max_out_of_order_delay(feed.sparkSession)
        )
        if batch.is_new_to(alerts_table):
            alerts_table.append(
                _build_cart_alerts(recent_events.filter(is_expired), recent_events),
                batch.record,
            )
        pending_table.update(recent_events.filter(~is_expired), batch.record)

    events = watermark_on_time_events(
        feed.filter(is_event_type("cart", "purchase"))
    ).select(
        "event_id",
        "received_at",
        "event_time",
        "event_type",
        "user_id",
        "product_id",
        "price",
    )
    return build_batch_writer(events, warehouse, "cart_alerts", write_batch)


def all_cart_alerts(warehouse: Warehouse) -> DataFrame:
    """Return emitted alerts plus those that pending carts would trigger if the feed ended now."""
    pending_events = warehouse.read("waiting_carts")
    return warehouse.read("cart_alerts").unionByName(
        _build_cart_alerts(pending_events, pending_events)
    )


def _build_cart_alerts(
    expired_events: DataFrame, recent_events: DataFrame
) -> DataFrame:
    abandoned_carts = find_unconverted_carts(
        expired_events.filter(is_event_type("cart")),
        recent_events.filter(is_event_type("purchase")),
        CART_TIMEOUT,
    )
    return abandoned_carts.select(
        "event_id",
        "user_id",
        "product_id",
        F.col("event_time").alias("cart_time"),
        "price",
    )

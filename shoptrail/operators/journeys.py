"""User- and session-level view/cart/purchase analyses that the stored aggregates can't support."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import sum_money, percentage
from shoptrail.functions.events import (
    SESSION_KEYS,
    STAGES,
    has_session,
    is_event_type,
    revenue,
    stage_order,
    event_time_if_type,
)
from shoptrail.functions.times import HOUR, month_label, month_start, time_bucket
from shoptrail.operators.ordering import aggregate_as_of
from shoptrail.operators.skew import lookup_join, transform_with_hot_keys
from shoptrail.sources.scratch import materialize

# A journey is one product within one session.
JOURNEY_KEYS = [*SESSION_KEYS, "product_id"]

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count journeys that reach view, cart and purchase in that order, by month of first view.

    A journey converts if and only if it has a cart event between its first view and last purchase,
    inclusive. The first and last cart nearly always determine this, which avoids sorting sessions.
    Intermediate carts are checked only when those two fall on opposite sides of the interval.
    """

    def in_conversion_window(cart_time_col: str) -> Column:
        return F.col(cart_time_col).between(F.col("first_view"), F.col("last_purchase"))

    funnel_events = events.filter(has_session() & is_event_type(*STAGES))
    is_ambiguous = F.expr(
        "first_cart < first_view AND first_view <= last_purchase AND last_purchase < last_cart"
    )
    ambiguous_journey = F.when(
        is_ambiguous, F.struct(*JOURNEY_KEYS, "first_view", "last_purchase")
    ).alias("open_case")
    funnel_counts = materialize(
        funnel_events.groupBy(JOURNEY_KEYS)
        .agg(
            F.min(event_time_if_type("view")).alias("first_view"),
            F.min(event_time_if_type("cart")).alias("first_cart"),
            F.max(event_time_if_type("cart")).alias("last_cart"),
            F.max(event_time_if_type("purchase")).alias("last_purchase"),
        )
        .filter(F.col("first_view").isNotNull())
        .groupBy(month_start("first_view").alias("month"), ambiguous_journey)
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(F.col("last_cart") >= F.col("first_view")).alias("carted"),
            F.count_if(
                in_conversion_window("first_cart") | in_conversion_window("last_cart")
            ).alias("purchased"),
        )
    )
    ambiguous_journeys = funnel_counts.filter(F.col("open_case").isNotNull()).select(
        "month", "open_case.*"
    )
    additional_conversions = (
        lookup_join(
            funnel_events.filter(is_event_type("cart")),
            ambiguous_journeys,
            JOURNEY_KEYS,
        )
        .filter(in_conversion_window("event_time"))
        .select(*JOURNEY_KEYS, "month", F.lit(1).alias("purchased"))
        .distinct()
    )
    return (
        funnel_counts.unionByName(additional_conversions, allowMissingColumns=True)
        .groupBy(month_label("month").alias("event_month"))
        .agg(*(F.sum(name).alias(name) for name in ("viewed", "carted", "purchased")))
        .withColumn("conversion_rate", percentage(F.col("purchased"), F.col("viewed")))
    )


def cart_recovery(
    events: DataFrame, recovery_window: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Return carts abandoned in their session, with the user's next purchase of the product.

    ``recovered_at`` is null unless that purchase is within ``recovery_window`` of the last cart.
    """
    last_cart = F.max(F.when(is_event_type("cart"), F.struct("event_time", "price")))
    abandoned_carts = materialize(
        events.filter(has_session() & is_event_type("cart", "purchase"))
        .groupBy(JOURNEY_KEYS)
        .agg(
            last_cart["event_time"].alias("cart_time"),
            last_cart["price"].alias("cart_price"),
            F.max(event_time_if_type("purchase")).alias("last_purchase"),
        )
        .filter(
            "cart_time IS NOT NULL AND (last_purchase IS NULL OR last_purchase < cart_time)"
        )
        .drop("last_purchase")
    )
    purchases = events.filter(is_event_type("purchase")).selectExpr(
        *_USER_PRODUCT_KEYS, "event_time AS cart_time", "event_time AS next_purchase"
    )
    carts_with_next_purchase = aggregate_as_of(
        abandoned_carts.unionByName(purchases, allowMissingColumns=True),
        _USER_PRODUCT_KEYS,
        "cart_time",
        {"next_purchase": F.min},
        wanted=has_session(),
        look_ahead=True,
    )
    is_recovered = F.col("next_purchase") - F.col("cart_time") <= F.lit(recovery_window)
    recovered_at = F.when(is_recovered, F.col("next_purchase")).alias("recovered_at")
    return carts_with_next_purchase.select(*abandoned_carts.columns, recovered_at)


def find_unconverted_carts(
    carts: DataFrame, purchases: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return carts whose user doesn't buy the product within ``timeout``, both bounds inclusive.

    Time is split into buckets of length ``timeout``. Only the last purchase in the cart's bucket
    and the first in the next bucket matter, so each cart joins to at most one row.
    """
    bucket = time_bucket("event_time", timeout)
    purchase_bounds = (
        purchases.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(*_USER_PRODUCT_KEYS, (bucket - F.col("ahead")).alias("slice"))
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("event_time"))).alias("last_here"),
            F.min(F.when(F.col("ahead") == 1, F.col("event_time"))).alias("first_next"),
        )
    )
    cart_time = F.col("event_time")
    is_converted = (F.col("last_here") >= cart_time) | (
        F.col("first_next") - cart_time <= F.lit(timeout)
    )
    return (
        carts.withColumn("slice", bucket)
        .join(purchase_bounds, [*_USER_PRODUCT_KEYS, "slice"], "left")
        .filter(~F.coalesce(is_converted, F.lit(False)))
        .select(carts.columns)
    )


def purchase_last_view(events: DataFrame) -> DataFrame:
    """Return each purchase with the buyer's product views and last viewed price as of that time."""
    # Negate the price so that max() picks the latest view, breaking ties by lowest non-null price.
    view_struct = F.struct("event_time", (-F.col("price")).alias("negated_price"))
    timeline = events.filter(is_event_type("view", "purchase")).select(
        *_USER_PRODUCT_KEYS,
        "event_time",
        "price",
        is_event_type("purchase").alias("is_purchase"),
        is_event_type("view").cast("long").alias("prior_views"),
        event_time_if_type("view").alias("first_view_time"),
        F.when(is_event_type("view"), view_struct).alias("last_view"),
    )
    measures = {"prior_views": F.sum, "first_view_time": F.min, "last_view": F.max}
    return aggregate_as_of(
        timeline, _USER_PRODUCT_KEYS, "event_time", measures, F.col("is_purchase")
    ).select(
        *_USER_PRODUCT_KEYS,
        F.col("event_time").alias("purchase_time"),
        "price",
        "prior_views",
        "first_view_time",
        F.col("last_view.event_time").alias("last_view_time"),
        (-F.col("last_view.negated_price")).alias("last_view_price"),
    )


def landing_products(events: DataFrame) -> DataFrame:
    """Aggregate sessions, bounces, purchasing sessions and revenue by landing product.

    The landing product is the session's earliest view, with ties broken by lowest product id. A
    session bounces if all its events are views of that product. All session revenue is attributed
    to the landing product, regardless of what was purchased.
    """
    first_view = F.min(
        F.when(is_event_type("view"), F.struct("event_time", "product_id"))
    )
    is_bounce = F.bool_and(is_event_type("view")) & (
        F.min("product_id") == F.max("product_id")
    )
    return (
        events.filter(has_session())
        .groupBy(*SESSION_KEYS)
        .agg(
            first_view["product_id"].alias("landing"),
            is_bounce.alias("bounced"),
            F.bool_or(is_event_type("purchase")).alias("bought"),
            revenue().alias("revenue"),
        )
        .filter(F.col("landing").isNotNull())
        .groupBy(F.col("landing").alias("product_id"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("bounced").alias("bounces"),
            F.count_if("bought").alias("purchasing_sessions"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("bounce_rate", percentage(F.col("bounces"), F.col("sessions")))
    )


def session_paths(events: DataFrame) -> DataFrame:
    """Count sessions and users per funnel path, such as 'view>cart>view'.

    Paths are encoded as one digit per step. Hot sessions are pre-aggregated by hour, so a single
    task only has to merge the already collapsed segments.
    """
    funnel_events = events.filter(has_session() & is_event_type(*STAGES)).select(
        *SESSION_KEYS, "event_time", stage_order().alias("route")
    )
    encoded_paths = transform_with_hot_keys(
        funnel_events,
        SESSION_KEYS,
        whole=lambda df: df.groupBy(*SESSION_KEYS).agg(_concat_routes("event_time")),
        split=lambda df: (
            df.distinct()
            .groupBy(*SESSION_KEYS, time_bucket("event_time", HOUR).alias("slice"))
            .agg(_concat_routes("event_time"))
            .groupBy(*SESSION_KEYS)
            .agg(_concat_routes("slice"))
        ),
    )
    path = F.col("route")
    for digit, stage in enumerate(STAGES, start=1):
        path = F.replace(path, F.lit(str(digit)), F.lit(f">{stage}"))
    return (
        encoded_paths.groupBy("route")
        .agg(F.count("*").alias("sessions"), F.count_distinct("user_id").alias("users"))
        .select(
            F.substr(path, F.lit(2)).alias("stage_path"),
            F.length("route").cast("long").alias("step_count"),
            "sessions",
            "users",
        )
    )


def _concat_routes(order_col: str) -> Column:
    """Concatenate a group's routes in order, collapsing consecutive duplicate stages."""
    segments = F.sort_array(F.collect_list(F.struct(order_col, "route")))["route"].cast(
        "array<string>"
    )
    repeat_pattern = "(?<=1)1+|(?<=2)2+|(?<=3)3+"
    return F.regexp_replace(F.array_join(segments, ""), repeat_pattern, "").alias(
        "route"
    )

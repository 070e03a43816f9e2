"""Category, brand and price performance metrics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import sum_money, percentage, integer_divide
from shoptrail.functions.catalog import (
    CATEGORY_DEPTH,
    UNCATEGORIZED,
    department,
    empty_to_null,
)
from shoptrail.functions.events import is_event_type, revenue, stage_counts
from shoptrail.functions.times import (
    HOUR,
    day_of,
    month_label,
    month_start,
    time_bucket,
)
from shoptrail.operators.ordering import (
    top_per_group,
    with_next_row,
    with_running_total,
)
from shoptrail.operators.skew import transform_with_hot_keys
from shoptrail.sources.scratch import materialize

SMOOTHING_DAYS = 7
BASELINE_DAYS = 28

_PERIOD_COLUMNS = ["product_id", "valid_from", "valid_to", "price", "observations"]


def category_funnel_rollup(events: DataFrame) -> DataFrame:
    """Roll up stage counts, exact user and buyer counts, and revenue to the root and three category levels."""
    category_levels = F.split(
        F.coalesce(empty_to_null("category_code"), F.lit(UNCATEGORIZED)), r"\."
    )
    depths = F.sequence(F.lit(0), F.least(F.size("pieces"), F.lit(CATEGORY_DEPTH)))
    path = F.array_join(F.slice("pieces", 1, F.col("depth")), ".").alias(
        "category_path"
    )
    sum_exprs = [
        *(F.sum(name).alias(name) for name in ("views", "carts", "purchases")),
        sum_money("revenue").alias("revenue"),
    ]
    buyers = F.count_if(F.col("purchases") > 0).alias("buyers")
    return (
        events.groupBy("category_code", "user_id")
        .agg(*stage_counts(), revenue().alias("revenue"))
        .withColumn("pieces", category_levels)
        .withColumn("depth", F.explode(depths))
        .groupBy("depth", path, "user_id")
        .agg(*sum_exprs)
        .groupBy("depth", "category_path")
        .agg(*sum_exprs, F.count("*").alias("users"), buyers)
        .select(
            "depth",
            "category_path",
            "views",
            "carts",
            "purchases",
            "users",
            "buyers",
            "revenue",
        )
    )


def daily_brand_views(events: DataFrame) -> DataFrame:
    """Count ``views`` for each brand and date on which the brand has an event of any type."""
    return (
        events.filter(F.col("brand").isNotNull())
        .groupBy("brand", day_of().alias("date"))
        .agg(F.count_if(is_event_type("view")).alias("views"))
    )


def brand_trend_spikes(
    events: DataFrame, min_views: int = 10, spike_factor: int = 3
) -> DataFrame:
    """Return each brand's daily views with a moving average and a spike flag.

    Missing dates between a brand's first and last event are zero-filled. A spike has at least
    ``min_views`` and more than ``spike_factor`` times the mean of the preceding 28 days.
    """
    brand_window = Window.partitionBy("brand").orderBy("date")
    gap_end_date = F.coalesce(F.date_sub(F.lead("date").over(brand_window), 1), "date")
    gap_filled_views = (
        daily_brand_views(events)
        .withColumn("until", gap_end_date)
        .select(
            "brand",
            F.posexplode(F.sequence("date", "until")).alias("gap", "date"),
            "views",
        )
        .withColumn("views", F.when(F.col("gap") == 0, F.col("views")).otherwise(0))
    )
    views = F.col("views")
    baseline_sum = F.when(
        F.row_number().over(brand_window) > BASELINE_DAYS,
        F.sum(views).over(brand_window.rowsBetween(-BASELINE_DAYS, -1)),
    )
    is_spike = (views >= min_views) & (
        views * BASELINE_DAYS > baseline_sum * spike_factor
    )
    return gap_filled_views.select(
        "brand",
        "date",
        views,
        F.avg(views)
        .over(brand_window.rowsBetween(1 - SMOOTHING_DAYS, 0))
        .alias("avg_views_7d"),
        (baseline_sum / BASELINE_DAYS).alias("baseline_views"),
        F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
    )


def category_brand_share(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top brands by revenue per department and month, with share and previous rank.

    To avoid ranking every brand, a top brand's previous rank is computed by counting the brands
    that sort at or ahead of it in the previous month.
    """
    market_keys = ["month", "department"]
    sales = materialize(
        events.filter(is_event_type("purchase") & F.col("brand").isNotNull())
        .groupBy(
            month_start().alias("month"),
            F.coalesce(department(), F.lit(UNCATEGORIZED)).alias("department"),
            "brand",
        )
        .agg(sum_money("price").alias("revenue"))
    )
    top_brands = top_per_group(
        sales, market_keys, [F.desc("revenue"), "brand"], top_n, "brand_rank"
    )
    previous_month_sales = sales.select(
        F.add_months("month", 1).alias("month"),
        "department",
        "brand",
        F.struct(-F.col("revenue"), "brand").alias("standing"),
    )
    previous_ranks = (
        previous_month_sales.join(top_brands, [*market_keys, "brand"], "left_semi")
        .join(
            previous_month_sales.select(*market_keys, F.col("standing").alias("rival")),
            market_keys,
        )
        .groupBy(*market_keys, "brand")
        .agg(
            F.count_if(F.col("rival") <= F.col("standing"))
            .cast("int")
            .alias("previous_rank")
        )
    )
    market_totals = sales.groupBy(market_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    return (
        top_brands.join(market_totals, market_keys)
        .join(previous_ranks, [*market_keys, "brand"], "left")
        .select(
            month_label("month").alias("event_month"),
            "department",
            "brand_rank",
            "brand",
            "revenue",
            percentage(F.col("revenue"), F.col("market_revenue")).alias(
                "revenue_share"
            ),
            "previous_rank",
        )
    )


def brand_switching(events: DataFrame) -> DataFrame:
    """Count brand-to-brand transitions between a buyer's consecutive purchases in each category.

    Only purchases with a category code and a brand are included, ordered by time and then brand,
    with duplicates counted once. Same-brand transitions are included, and their ``share`` is the
    brand's repeat purchase rate.
    """
    purchases = events.filter(
        is_event_type("purchase")
        & (F.col("brand") != "")
        & (F.col("category_code") != "")
    )
    source_keys = ["category_code", "from_brand"]
    transitions = materialize(
        with_next_row(purchases, ["user_id", "category_code"], ["event_time", "brand"])
        .filter(F.col("next").isNotNull())
        .groupBy(
            "category_code",
            F.col("brand").alias("from_brand"),
            F.col("next.brand").alias("to_brand"),
        )
        .agg(
            F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers")
        )
    )
    source_totals = transitions.groupBy(source_keys).agg(
        F.sum("purchases").alias("all_purchases")
    )
    share = percentage(F.col("purchases"), F.col("all_purchases")).alias("share")
    return transitions.join(source_totals, source_keys).select(
        *transitions.columns, share
    )


def product_revenue_classes(events: DataFrame) -> DataFrame:
    """Assign ABC classes to products with positive revenue.

    In descending revenue order, products are class A until the cumulative share reaches 80%, B
    until it reaches 95%, and C after that.
    """
    sales = materialize(
        events.filter(is_event_type("purchase"))
        .groupBy("product_id")
        .agg(F.count("*").alias("purchases"), revenue().alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    revenue_cents = (F.col("revenue") * 100).cast("long")
    total_cents = sales.agg(F.sum(revenue_cents)).scalar()
    cumulative_sales = with_running_total(
        sales, [F.desc("revenue"), "product_id"], revenue_cents, "reached"
    )
    preceding_share = integer_divide(
        (F.col("reached") - revenue_cents) * 100, total_cents
    )
    revenue_class = (
        F.when(preceding_share < 80, "A").when(preceding_share < 95, "B").otherwise("C")
    )
    return cumulative_sales.select(
        *sales.columns,
        percentage(F.col("reached"), total_cents).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def product_price_history(events: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history, using the highest price at each timestamp."""
    prices = events.filter(F.col("price").isNotNull()).select(
        "product_id", F.col("event_time").alias("valid_from"), "price"
    )
    return transform_with_hot_keys(
        prices,
        ["product_id"],
        whole=lambda df: _price_runs(df, "product_id").select(_PERIOD_COLUMNS),
        split=_periods_by_hour,
    )


def price_sensitivity(events: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit a per-product linear regression of daily cart rate on the log of the lowest viewed price."""
    daily_metrics = (
        events.filter(is_event_type("view", "cart"))
        .groupBy("product_id", day_of())
        .agg(
            F.log(
                F.min(
                    F.when(is_event_type("view") & (F.col("price") > 0), F.col("price"))
                )
            ).alias("x"),
            F.try_divide(
                F.count_if(is_event_type("cart")), F.count_if(is_event_type("view"))
            ).alias("y"),
        )
        .filter(F.col("x").isNotNull())
    )
    return (
        daily_metrics.groupBy("product_id")
        .agg(
            F.count("*").alias("observed_days"),
            _snap_to_zero(F.regr_slope("y", "x")).alias("slope"),
            _snap_to_zero(F.regr_intercept("y", "x")).alias("intercept"),
            (F.min("x") < F.max("x")).alias("price_varies"),
        )
        .filter(F.col("price_varies") & (F.col("observed_days") >= min_days))
        .drop("price_varies")
    )


def _price_runs(prices: DataFrame, *partition_cols: str) -> DataFrame:
    """Return each partition's constant-price runs, with the ``position`` of their first timestamp."""
    # All three windows share the same ordering, so the rows are sorted only once.
    window = Window.partitionBy(*partition_cols).orderBy("valid_from", F.desc("price"))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_position = F.coalesce(F.lead("position").over(window), F.col("instants") + 1)
    return (
        prices.withColumn("is_highest", _differs_from_previous("valid_from", window))
        .filter("is_highest")
        .withColumns(
            {
                "position": F.row_number().over(window),
                "instants": F.count("*").over(unbounded_window),
                "changes": _differs_from_previous("price", window),
            }
        )
        .filter("changes")
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(window),
                "observations": next_position - F.col("position"),
            }
        )
    )


def _periods_by_hour(prices: DataFrame) -> DataFrame:
    """Compute price periods for hot products in hourly buckets, then merge across buckets.

    Only the first and last run of an hour can extend into another bucket.
    """
    deduplicated_prices = prices.groupBy("product_id", "valid_from").agg(
        F.max("price").alias("price")
    )
    runs = _price_runs(
        deduplicated_prices.withColumn("hour", time_bucket("valid_from", HOUR)),
        "product_id",
        "hour",
    )
    is_boundary_run = (F.col("position") == 1) | F.col("valid_to").isNull()
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    merged_runs = (
        runs.filter(is_boundary_run)
        .withColumns(
            {
                "changes": (F.col("position") > 1)
                | _differs_from_previous("price", product_window),
                "valid_to": F.coalesce(
                    "valid_to", F.lead("valid_from").over(product_window)
                ),
            }
        )
        .withColumn("period", F.count_if("changes").over(product_window))
        .groupBy("product_id", "period", "price")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
    )
    return (
        runs.filter(~is_boundary_run)
        .select(_PERIOD_COLUMNS)
        .union(merged_runs.select(_PERIOD_COLUMNS))
    )


def _differs_from_previous(column: str, window: WindowSpec) -> Column:
    return ~F.col(column).eqNullSafe(F.lag(column).over(window))


def _snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0, as they only reflect floating-point summation order."""
    return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)

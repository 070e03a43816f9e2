"""Audience metrics: cohort retention, rolling active users and RFM scores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import percentage, total, integer_divide
from shoptrail.functions.events import is_event_type, revenue
from shoptrail.functions.times import day_of
from shoptrail.operators.ordering import with_running_total
from shoptrail.sources.scratch import materialize

# Rolling window lengths, in days, for active user counts. Buyers are counted over the longest.
ROLLING_SPANS = (1, 7, 30)

RFM_LEVELS = 5


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention rate for each weekly cohort of new users."""
    week_start = F.trunc(day_of(), "week").alias("week")
    active_weeks = events.groupBy("user_id", week_start).agg(
        F.bool_or(is_event_type("purchase")).alias("bought")
    )
    cohort_weeks = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(F.count("*").alias("active_users"), F.count_if("bought").alias("buyers"))
    )
    # The whole cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_weeks.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_users"),
        "active_users",
        "buyers",
    ).withColumn(
        "retention_rate", percentage(F.col("active_users"), F.col("cohort_users"))
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact trailing 1-, 7- and 30-day active users and 30-day buyers for each date with events.

    Each user is counted once per date, through their latest active day. An active day applies until
    the user's next one. Rows with the same day and gaps are pre-aggregated before exploding into dates.
    """
    max_span = max(ROLLING_SPANS)
    later_days = (
        Window.partitionBy("user_id")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day, age_days = F.col("day"), F.col("age")

    def days_until(next_day: Column) -> Column:
        return F.least(
            F.datediff(F.min(next_day).over(later_days), day), F.lit(max_span)
        )

    def count_users_within(gap_column: str, span: int) -> Column:
        return total(
            F.when(age_days < F.least(gap_column, F.lit(span)), F.col("count"))
        )

    gaps = {
        "activity_gap": days_until(day),
        "purchase_gap": F.when(
            F.col("bought"), days_until(F.when(F.col("bought"), day))
        ).otherwise(0),
    }
    return (
        events.groupBy("user_id", day_of().alias("day"))
        .agg(F.bool_or(is_event_type("purchase")).alias("bought"))
        .withColumns(gaps)
        .groupBy(day, *gaps)
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.greatest(*gaps) - 1)))
        .groupBy(F.date_add(day, age_days).alias("date"))
        .agg(
            *(
                count_users_within("activity_gap", span).alias(f"users_{span}d")
                for span in ROLLING_SPANS
            ),
            count_users_within("purchase_gap", max_span).alias(f"buyers_{max_span}d"),
        )
        .filter(F.col("users_1d") > 0)
    )


def buyer_rfm_scores(events: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, by the share ranked below them.

    Exact ranks are computed per distinct value. Only the lower threshold of each score is collected
    to the driver, so buyers are scored without a sort or join.
    """
    latest_day = events.agg(day_of(F.max("event_time"))).scalar()
    buyers = materialize(
        events.filter(is_event_type("purchase"))
        .groupBy("user_id")
        .agg(
            day_of(F.max("event_time")).alias("recency_days"),
            F.count("*").alias("purchases"),
            revenue().alias("revenue"),
        )
        .withColumn("recency_days", F.datediff(latest_day, "recency_days"))
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("purchases"),
        "monetary_score": F.col("revenue"),
    }
    metric_values = buyers.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )
    ranked = with_running_total(
        metric_values.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        F.col("count"),
        "reached",
    )
    buyer_count = buyers.count()
    buyers_below = (
        F.col("reached") - F.col("count") - F.col("measure").cast("long") * buyer_count
    )
    thresholds = (
        ranked.groupBy(
            "measure",
            integer_divide(buyers_below * RFM_LEVELS, max(buyer_count, 1)).alias(
                "level"
            ),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def score_metric(metric_index: int, metric: Column) -> Column:
        levels_reached = [
            F.when(metric >= row.merit, row.level)
            for row in thresholds
            if row.measure == metric_index
        ]
        return F.array_max(F.array(F.lit(0), *levels_reached)) + 1

    return buyers.withColumns(
        {
            name: score_metric(metric_index, metric)
            for metric_index, (name, metric) in enumerate(metrics.items())
        }
    )

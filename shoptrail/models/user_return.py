"""Predict whether an existing user will return within the next month.

The model is trained on labelled snapshots from every earlier month. Its features describe each
user's recency, frequency and tenure.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.events import is_event_type
from shoptrail.functions.times import day_of
from shoptrail.models.classifier import Classifier
from shoptrail.sources.scratch import materialize

_RECENT_DAYS = (14, 30, 60)


def return_classifier(model_path: str) -> Classifier:
    """Create the user-return classifier that is saved to or loaded from ``model_path``."""
    idle_days, tenure_days = (
        F.datediff("as_of", day_of(name)) for name in ("last_seen", "first_seen")
    )
    return Classifier(
        model_path,
        {
            "idle": F.log(idle_days),
            "tenure": F.log(tenure_days),
            "idle_share": idle_days / tenure_days,
            "missed_days": F.log1p(
                idle_days * F.col("days") / (tenure_days - idle_days + 30)
            ),
            "days": F.log("days"),
            "events": F.log("events"),
            "purchases": F.log1p("purchases"),
            **{f"days_{span}": F.log1p(f"days_{span}") for span in _RECENT_DAYS},
        },
    )


def score_users(events: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on the events before ``cutoff``, save the model, and score every user seen by then.

    The ``returned`` label is true if the user has an event in the month starting at ``cutoff``.
    """
    histories = materialize(_build_user_histories(events, cutoff))
    model = return_classifier(model_path)
    model.train(histories.filter(F.col("as_of") < cutoff), F.col("returned"))
    scored = model.score(histories.filter(F.col("as_of") == cutoff))
    return scored.select("user_id", "last_seen", "returned", "score")


def _build_user_histories(events: DataFrame, cutoff: date) -> DataFrame:
    """Compute each user's prior activity and ``returned`` label at the cutoff and each earlier ``as_of`` date."""
    daily_activity = materialize(
        events.groupBy("user_id", day_of().alias("date")).agg(
            F.max("event_time").alias("time"),
            F.count("*").alias("events"),
            F.count_if(is_event_type("purchase")).alias("purchases"),
        )
    )
    # Take a snapshot at the start of each month that has events, counting months back from the cutoff.
    months_back = daily_activity.filter(F.col("date") < cutoff).select(
        F.ceil(F.months_between(F.lit(cutoff), "date"))
    )
    month_offsets = sorted(
        {0, *(offset for (offset,) in months_back.distinct().collect())}
    )
    snapshot_dates = F.array(
        *(F.add_months(F.lit(cutoff), -offset) for offset in month_offsets)
    )
    age_days = F.datediff("as_of", "date")
    is_past = age_days > 0
    return (
        daily_activity.withColumn("as_of", F.explode(snapshot_dates))
        .groupBy("user_id", "as_of")
        .agg(
            F.min(F.when(is_past, F.col("time"))).alias("first_seen"),
            F.max(F.when(is_past, F.col("time"))).alias("last_seen"),
            F.count_if(is_past).alias("days"),
            *(
                F.count_if(age_days.between(1, span)).alias(f"days_{span}")
                for span in _RECENT_DAYS
            ),
            *(
                F.sum(F.when(is_past, F.col(name))).alias(name)
                for name in ("events", "purchases")
            ),
            F.bool_or(~is_past & (F.col("date") < F.add_months("as_of", 1))).alias(
                "returned"
            ),
        )
        .filter(F.col("days") > 0)
    )

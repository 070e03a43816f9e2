"""Top-down forecast of daily brand views, as each brand's share of a shop-wide forecast.

Most brands have too few views to estimate their own trend or weekly seasonality, so all use the shop's.
Both are fitted with medians, which are robust to outliers such as sale days. A brand's share is an
exponentially weighted average that decays faster for brands with more views.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import null_to_zero, total
from shoptrail.operators.merchandising import daily_brand_views
from shoptrail.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_LEVEL_WEEKS = 4
_SHORT_HALF_LIFE, _LONG_HALF_LIFE = 5, 28

# Recent view count at which a brand's short and long half-life estimates get equal weight.
_PRIOR_VIEWS = 5000


def forecast_brand_views(
    events: DataFrame, start_date: date, days: int = 14
) -> DataFrame:
    """Forecast ``days`` days of views from ``start_date`` for every brand viewed before that date.

    Returns one row per brand and date with ``actual_views``, ``forecast_views`` and ``baseline_views``,
    a seasonal naive baseline that repeats the last week before ``start_date``.
    """
    daily_views = materialize(
        daily_brand_views(events)
        .filter(F.col("views") > 0)
        .withColumn("age", F.datediff(F.lit(start_date), "date"))
    )
    age, views = F.col("age"), F.col("views")
    shop_views = dict(
        daily_views.filter(age > 0).groupBy(age).agg(F.sum(views)).collect()
    )
    last_week = F.array(
        *(total(F.when(age == lag, views)) for lag in range(_DAYS_PER_WEEK, 0, -1))
    )
    shop_forecast = F.lit(_extrapolate(shop_views, days))
    forecasts = (
        daily_views.filter(age > 0)
        .groupBy("brand")
        .agg(
            _recent_view_share(shop_views).alias("share"), last_week.alias("last_week")
        )
        .select("*", F.posexplode(shop_forecast).alias("ahead", "shop_views"))
        .select(
            "brand",
            F.date_add(F.lit(start_date), "ahead").alias("date"),
            (F.col("share") * F.col("shop_views")).alias("forecast_views"),
            F.get("last_week", F.col("ahead") % _DAYS_PER_WEEK).alias("baseline_views"),
        )
    )
    return forecasts.join(daily_views, ["brand", "date"], "left").select(
        "brand",
        "date",
        null_to_zero(views).alias("actual_views"),
        "forecast_views",
        "baseline_views",
    )


def squared_errors(forecasts: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors for the forecast and for the seasonal naive baseline."""
    errors = (
        total((F.col(f"{name}_views") - F.col("actual_views")) ** 2).alias(name)
        for name in ("forecast", "baseline")
    )
    return forecasts.agg(*errors).first().asDict()


def _recent_view_share(shop_views: dict[int, int]) -> Column:
    """Build an aggregate for a brand's recent share of ``shop_views``, which is keyed by age in days."""

    def sum_decayed_views(half_life: int) -> tuple[Column, float]:
        weighted_views = F.col("views") * F.pow(0.5, F.col("age") / half_life)
        # Decimal addition is order-independent, which keeps forecasts reproducible.
        brand_total = total(weighted_views.cast("decimal(38,24)"))
        shop_total = sum(
            views * 0.5 ** (age / half_life)
            for age, views in sorted(shop_views.items())
        )
        return brand_total.cast("double"), shop_total or 1.0

    (brand_short, shop_short), (brand_long, shop_long) = sum_decayed_views(
        _SHORT_HALF_LIFE
    ), sum_decayed_views(_LONG_HALF_LIFE)
    short_weight = brand_short / (brand_short + _PRIOR_VIEWS)
    return (
        short_weight * brand_short / shop_short
        + (1 - short_weight) * brand_long / shop_long
    )


def _extrapolate(views_by_age: dict[int, int], days: int) -> list[float]:
    """Extrapolate a daily series as a linear trend (Theil, 1950; Sen, 1968) times weekly seasonality.

    Uses every complete week of history, except weeks with no views.
    """
    history_days = max(views_by_age, default=1)
    weeks = np.array(
        sorted(
            {
                -age // _DAYS_PER_WEEK
                for age in views_by_age
                if -age // _DAYS_PER_WEEK * _DAYS_PER_WEEK >= -history_days
            }
        )
    )
    if not weeks.size:
        return [sum(views_by_age.values()) / history_days] * days
    views_by_week = np.array(
        [
            [
                views_by_age.get(-week * _DAYS_PER_WEEK - day, 0)
                for day in range(_DAYS_PER_WEEK)
            ]
            for week in weeks
        ],
        float,
    )
    # Compare the same weekday across weeks so seasonality doesn't bias the slope.
    later, earlier = np.nonzero(weeks[:, None] - weeks >= _LEVEL_WEEKS)
    pairwise_slopes = (views_by_week[later] - views_by_week[earlier]) / (
        _DAYS_PER_WEEK * (weeks[later] - weeks[earlier])
    )[:, None]
    slope = np.median(pairwise_slopes, axis=0).mean() if pairwise_slopes.size else 0.0
    weekly_means = views_by_week.mean(axis=1, keepdims=True)
    seasonality = np.median(
        views_by_week
        / np.maximum(
            weekly_means + slope * (np.arange(_DAYS_PER_WEEK) - 3), weekly_means / 2
        ),
        axis=0,
    )
    recent_days = [
        day for day in range(-_LEVEL_WEEKS * _DAYS_PER_WEEK, 0) if day >= -history_days
    ]
    future_days = np.arange(days)
    levels = [
        views_by_age.get(-day, 0) / seasonality[day % _DAYS_PER_WEEK] - slope * day
        for day in recent_days
        if seasonality[day % _DAYS_PER_WEEK]
    ]
    return np.maximum(
        (np.median(levels or [0.0]) + slope * future_days)
        * seasonality[future_days % _DAYS_PER_WEEK],
        0.0,
    ).tolist()

"""Tests for exact rounding and date/time arithmetic."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.arithmetic import exact_mean, exact_ratio, percentage
from shoptrail.functions.times import (
    HOUR,
    MonthRange,
    rounded_seconds,
    time_bucket_start,
    time_bucket,
)
from tests.shops import make_event, make_dataframe


def test_ratios_round_half_away_from_zero(spark):
    rng = Random(0)
    pairs = [
        (rng.randint(-5000, 5000), rng.choice([-800, -3, 7, 160, 20_000]))
        for _ in range(500)
    ]
    pairs += [(10**16 + 1, 200), (1, 10**16)]
    df = spark.createDataFrame(
        [
            (Decimal(numerator) / 100, Decimal(denominator) / 100)
            for numerator, denominator in pairs
        ],
        "top decimal(20,2), bottom decimal(20,2)",
    )
    for numerator, denominator, actual in df.withColumn(
        "ratio", exact_ratio(df.top, df.bottom)
    ).collect():
        exact = Fraction(numerator) / Fraction(denominator)
        hundredths = int(abs(exact) * 100 + Fraction(1, 2))
        assert actual * 100 == (hundredths if exact > 0 else -hundredths)


@pytest.mark.parametrize(
    "part, whole, expected", [(23, 160, "14.38"), (-1, 800, "-0.13"), (5, 0, "0")]
)
def test_percentage(spark, part, whole, expected):
    assert spark.range(1).select(percentage(F.lit(part), F.lit(whole))).first()[
        0
    ] == Decimal(expected)


def test_mean_avoids_double_rounding(spark):
    amounts_df = spark.range(20_001).selectExpr(
        "CAST(if(id = 0, 100, 0) AS decimal(10,2)) AS amount"
    )
    assert amounts_df.agg(exact_mean("amount")).first()[0] == 0


def test_month_range_includes_start_and_excludes_following_month(spark):
    period = MonthRange("2019-12", "2020-02")
    timestamps = [
        datetime(2019, 11, 30, 23, 59, 59),
        datetime(2019, 12, 1),
        datetime(2020, 2, 29, 23, 59),
    ]
    df = make_dataframe(
        spark, [make_event(at=ts) for ts in [*timestamps, datetime(2020, 3, 1)]]
    )
    assert period.months == ["2019-12", "2020-01", "2020-02"]
    assert [in_range for (in_range,) in df.select(period.contains()).collect()] == [
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "first, last", [("2020-02", "2020-01"), ("2020-13", "2021-01"), ("May", "June")]
)
def test_invalid_month_range_raises(first, last):
    with pytest.raises(ValueError):
        MonthRange(first, last)


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(spark):
    df = make_dataframe(
        spark, [make_event(at=datetime(2019, 10, 6, 0, 30, 0, 500_000))]
    )
    hour_start = time_bucket_start(time_bucket("event_time", HOUR), HOUR)
    actual = df.select(hour_start, rounded_seconds(hour_start, df.event_time)).first()
    assert tuple(actual) == (datetime(2019, 10, 6), 1801)

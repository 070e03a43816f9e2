"""Ratios and means with exact rounding to two decimal places.

Double rounding (once in the division and again afterwards) can leave a quotient off by
0.01. These helpers avoid it by using a single integer division.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schemas import MONEY, RATE


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_ratio(numerator: Column, denominator: Column | int) -> Column:
    """Divide and round half away from zero to two decimal places; return null if the denominator is 0.

    Operands may be signed integers or decimals with a scale of at most 2.
    """
    thousandths = integer_divide(
        numerator.cast("decimal(30,2)") * 1000, F.nullif(F.lit(denominator), F.lit(0))
    )
    return (thousandths * Decimal("0.001")).cast(RATE)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a percentage, rounded like ``exact_ratio``, or 0 if the denominator is 0."""
    return F.coalesce(exact_ratio(numerator * 100, denominator), F.lit(0).cast(RATE))


def exact_mean(column: str) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded like ``exact_ratio``."""
    return exact_ratio(F.sum(column), F.count(column))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(value))


def sum_money(amount: Column | str) -> Column:
    """Aggregate function: return ``total`` cast to ``MONEY``, the type of all revenue columns."""
    return total(amount).cast(MONEY)

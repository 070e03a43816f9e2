"""Date and time arithmetic on timezone-naive timestamps.

Several Spark functions convert naive timestamps through the session time zone, which shifts
values that fall in a daylight-saving gap. These helpers avoid those functions.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schemas import TIME

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of calendar months, with ``first`` and ``last`` in 'yyyy-MM' format."""

    first: str
    last: str

    def __post_init__(self) -> None:
        if _month_number(self.first) > _month_number(self.last):
            raise ValueError(f"month range runs backwards: {self.first} to {self.last}")

    @property
    def months(self) -> list[str]:
        """All months in the range, in chronological order."""
        indices = range(_month_number(self.first), _month_number(self.last) + 1)
        return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in indices]

    def contains(self, time_col: Column | str = "event_time") -> Column:
        """Return whether a timestamp falls within the range."""
        first, last = (
            F.to_date(F.lit(f"{month}-01")) for month in (self.first, self.last)
        )
        return month_start(time_col).between(first, last)


def _month_number(month: str) -> int:
    first_day = date.fromisoformat(f"{month}-01")
    return first_day.year * 12 + first_day.month - 1


def timestamp_literal(value: date | datetime) -> Column:
    """Create a timezone-naive timestamp literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast(TIME)


def day_of(time_col: Column | str = "event_time") -> Column:
    """Extract the date from a timestamp."""
    return F.to_date(time_col)


def month_start(time_col: Column | str = "event_time") -> Column:
    """Truncate a timestamp to the first day of its month, a cheaper grouping key than ``month_label``."""
    return F.trunc(day_of(time_col), "month")


def month_label(time_col: Column | str = "event_time") -> Column:
    """Format a timestamp or date as 'yyyy-MM'."""
    return F.date_format(day_of(time_col), "yyyy-MM")


def interval_since_origin(time_col: str) -> Column:
    """Return the interval from 0001-01-01 to a timestamp. Negate it to sort in descending order."""
    return F.col(time_col) - timestamp_literal(date.min)


def microseconds_since_origin(time_col: str) -> Column:
    """Return ``interval_since_origin`` in microseconds, since window range frames need an integer."""
    return F.call_function("div", interval_since_origin(time_col), F.lit(MICROSECOND))


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return the index of the time bucket of duration ``width`` that contains a timestamp."""
    return F.call_function("div", interval_since_origin(time_col), F.lit(width))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return timestamp_literal(date.min) + F.lit(width) * bucket_index


def rounded_seconds(start: Column, end: Column) -> Column:
    """Return the duration from ``start`` to a later ``end``, rounded half up to whole seconds."""
    return (end - start + F.lit(timedelta(milliseconds=500))).cast("long")

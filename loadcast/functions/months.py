"""Represent calendar months as consecutive integers to simplify month arithmetic.

A *month index* is ``12 * year + month - 1``. Day and time are ignored, so 31 January and
1 February are one month apart. A *period* is the same month in human-readable ``yyyymm`` format.
"""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    explode,
    floor,
    last_day,
    lit,
    make_date,
    pmod,
    sequence,
    to_date,
    trunc,
    unix_date,
    when,
)

from loadcast.functions.values import as_column

MONTHS_OF_YEAR = range(1, 13)


def to_month_index(dt: date) -> int:
    """Convert a Python date to a month index."""
    return 12 * dt.year + dt.month - 1


def to_period(month: int) -> int:
    """Convert a month index to a ``yyyymm`` period."""
    return 100 * (month // 12) + month % 12 + 1


class MonthRange(NamedTuple):
    """An inclusive range of month indexes from ``first`` to ``last``."""

    first: int
    last: int

    @classmethod
    def parse(cls, text: str) -> MonthRange:
        """Parse a range string such as ``2012-07:2020-12``."""
        first, last = (
            to_month_index(datetime.strptime(part, "%Y-%m")) for part in text.split(":")
        )
        return cls(first, last)

    def since(self, month: int) -> MonthRange:
        """Return the range clipped to start no earlier than ``month``."""
        return MonthRange(max(self.first, month), self.last)

    def through(self, month: int) -> MonthRange:
        """Return the range clipped to end no later than ``month``."""
        return MonthRange(self.first, min(self.last, month))


def month_index(timestamp: Column | str) -> Column:
    """Convert a date or timestamp column to a month index."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def next_month_start(timestamp: Column | str) -> Column:
    """Return the index of the first month that starts at or after ``timestamp``."""
    is_after_month_start = as_column(timestamp) > trunc(timestamp, "month").cast(
        "timestamp_ntz"
    )
    return month_index(timestamp) + is_after_month_start.cast("int")


def calendar_year(month: Column | str) -> Column:
    """Extract the calendar year from a month index."""
    return floor(as_column(month) / 12).cast("int")


def month_of_year(month: Column | str) -> Column:
    """Extract the month number (1-12) from a month index."""
    return pmod(as_column(month), lit(12)) + 1


def year_and_month(month: Column | str = "month") -> list[Column]:
    """Split a month index into ``yr`` and ``mo`` columns."""
    return [calendar_year(month).alias("yr"), month_of_year(month).alias("mo")]


def period(year: Column | str = "yr", month: Column | str = "mo") -> Column:
    """Combine a year and month number into a ``yyyymm`` period."""
    return as_column(year) * 100 + as_column(month)


def first_day(month: Column | str) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(calendar_year(month), month_of_year(month), lit(1))


def days_in_month(year: Column | str = "yr", month: Column | str = "mo") -> Column:
    """Return the number of days in a month."""
    return dayofmonth(last_day(make_date(year, month, lit(1))))


def explode_months(first: Column | str, last: Column | str, step: int = 1) -> Column:
    """Generate a row every ``step`` months from ``first`` through ``last``. Empty or null ranges yield no rows."""
    first, last = as_column(first), as_column(last)
    return explode(when(first <= last, sequence(first, last, lit(step))))


def day_bucket(timestamp: Column | str, bucket_days: int) -> Column:
    """Return the index of the date bucket containing ``timestamp``, using buckets ``bucket_days`` days wide."""
    return floor(unix_date(to_date(timestamp)) / bucket_days)

"""Report periods: the buckets a series covers for a given day.

* ``week``  – the 7 days ``as_of - 6 .. as_of``
* ``month`` – the 30 days ``as_of - 29 .. as_of``
* ``year``  – the 12 calendar months ending with the month of ``as_of``.

Bounds are Python dates, so they reach Spark as literals: Catalyst folds them and
the range predicates on dates or timestamps are pushed to the Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAILY_PERIODS = {"week": 7, "month": 30}


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift that keeps the day, or the month's last day if shorter."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_end(day: dt.date) -> dt.date:
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def day_range(as_of, period: str) -> tuple[dt.date, dt.date, int]:
    """First day, last day and length of a daily period."""
    if period not in DAILY_PERIODS:
        raise ValueError(f"period must be one of {sorted(DAILY_PERIODS)}, got {period!r}")
    end = as_date(as_of)
    days = DAILY_PERIODS[period]
    return end - dt.timedelta(days=days - 1), end, days


def month_range(as_of, partial_first: bool = False) -> tuple[dt.date, dt.date]:
    """First and last day of the 12 calendar months ending with ``as_of``'s month.

    With ``partial_first`` the first bucket starts at ``as_of`` minus 11 months
    instead of that month's first day.
    """
    end = as_date(as_of)
    start = add_months(end, -11)
    return (start if partial_first else month_start(start)), month_end(end)


def day_start(day: dt.date) -> Column:
    """A day's first moment as ``timestamp_ntz``, whatever time zone the process is in."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def day_end(day: dt.date) -> Column:
    """Exclusive upper bound of a day."""
    return day_start(day + dt.timedelta(days=1))


def ts_in_days(col: Column, first: dt.date, last: dt.date) -> Column:
    """``col`` (a timestamp) falls on a day in ``first .. last``; written as a range."""
    return (col >= day_start(first)) & (col < day_end(last))


def date_in_days(col: Column, first: dt.date, last: dt.date) -> Column:
    return (col >= F.lit(first)) & (col <= F.lit(last))


def day_index(day_col: Column, first: dt.date) -> Column:
    """0-based position of a day in a period starting at ``first``."""
    return F.datediff(day_col, F.lit(first))


def month_index(day_col: Column, first: dt.date) -> Column:
    """0-based position of a day's calendar month among months starting at ``first``."""
    return ((F.year(day_col) - first.year) * 12 + F.month(day_col) - first.month).cast("int")


def day_axis(first: dt.date, days: int) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range(days)]


def month_axis(first: dt.date) -> list[dt.date]:
    start = month_start(first)
    return [add_months(start, i) for i in range(12)]

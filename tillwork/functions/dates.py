"""Date and timestamp expressions that are independent of the session time zone."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.clock import as_utc

_SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return F.lit(as_utc(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date | Column, offset_days: int = 0) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``, plus ``offset_days`` days."""
    return F.timestamp_seconds(
        (F.unix_date(F.lit(day)).cast("bigint") + offset_days) * _SECONDS_PER_DAY
    )


def days_since(date_col: Column | str, today: date | Column) -> Column:
    """Return the number of days from ``date_col`` to ``today``. The result is negative for future dates."""
    return F.datediff(F.lit(today), date_col)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, which is cheaper to group by than a formatted string."""
    return F.trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index, for computing differences in months."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_end(day: date) -> date:
    """Return the last day of a date's month."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def in_months(date_col: str, months: Sequence[str | None]) -> Column:
    """Build a filter on the given ``yyyy-MM`` months that supports predicate pushdown. None matches null dates."""
    month_starts = [month and date.fromisoformat(f"{month}-01") for month in months]
    predicates = (
        (
            F.col(date_col).between(start, month_end(start))
            if start
            else F.col(date_col).isNull()
        )
        for start in month_starts
    )
    return reduce(or_, predicates, F.lit(False))

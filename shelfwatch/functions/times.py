"""Date and time helpers for ``timestamp_ntz`` columns. All results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_DAY = 86_400


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    if timestamp.tzinfo:
        raise ValueError(f"Times carry no zone here, but got {timestamp.isoformat()}.")
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def format_timestamp(time_col: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``. Uses a cast because ``date_format`` shifts timestamps in a DST gap."""
    return F.substring_index(F.col(time_col).cast("string"), ".", 1)


def month_start(time_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time_col), "month")


def week_start(time_col: Column | str) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(F.to_date(time_col), "week")


def epoch_hours(time_col: str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.expr(f"unix_date(to_date({time_col})) * 24 + hour({time_col})")


def year_month(time_col: Column | str) -> Column:
    """Format the year and month as ``yyyy_MM``."""
    return F.date_format(F.to_date(time_col), "yyyy_MM")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def descending_time_key(time_col: str) -> Column:
    """Return a latest-first sort key for contexts that only sort ascending, such as struct ordering."""
    return time_literal(EPOCH) - F.col(time_col)

"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) values.

``date_format``, ``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the
session time zone, which shifts timestamps that fall in a daylight saving gap. These helpers are
independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hour, lit, make_dt_interval, minute, substring, year

from gridtally.functions import ColumnOrName, as_column

_MONTH_PATTERN = r"\A(?!0000)\d{4}-(?:0[1-9]|1[0-2])\z"


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would use the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_key(timestamp: ColumnOrName) -> Column:
    """Return the ``yyyy-MM`` month of a date or timestamp."""
    return substring(date_of(timestamp).cast("string"), 1, 7)


def is_month(text: ColumnOrName) -> Column:
    """Check whether the entire string is a valid ``yyyy-MM`` month."""
    return as_column(text).rlike(_MONTH_PATTERN)


def month_start(month: ColumnOrName) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return as_column(month).try_cast("date")


def month_index(date: ColumnOrName) -> Column:
    """Convert a date to a sequential month index: months since January of year 0."""
    return year(date) * 12 + F.month(date) - 1


def start_of_day(date: ColumnOrName) -> Column:
    return as_column(date).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("bigint")


def add_minutes(timestamp: ColumnOrName, minutes: Column | int) -> Column:
    return as_column(timestamp) + make_dt_interval(mins=lit(minutes).cast("int"))


def floor_to_minutes(timestamp: ColumnOrName, step: int) -> Column:
    """Round a timestamp down to the start of its ``step``-minute bucket, aligned to midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return add_minutes(
        start_of_day(date_of(timestamp)), minute_of_day - minute_of_day % step
    )


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp with no fractional seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return as_column(timestamp).cast("string")

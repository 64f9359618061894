"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``timestamp_diff``, ``unix_timestamp`` and ``date_trunc`` convert through the session time zone, which
shifts timestamps around DST transitions. These functions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.common import ColumnOrName, as_column

# Night runs from 23:00:00 (inclusive) to 07:00:00 (exclusive).
NIGHT_START_HOUR = 23
NIGHT_END_HOUR = 7

# Using 0001-01-01 as the epoch keeps offsets non-negative, so truncation always rounds down.
CALENDAR_START_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def wall_clock_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since 0001-01-01 00:00:00."""
    return (as_column(timestamp) - F.expr(CALENDAR_START_SQL)).cast("long")


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed seconds from ``start`` to ``end``, truncating each to whole seconds first."""
    return wall_clock_seconds(end) - wall_clock_seconds(start)


def duration_min(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``duration_seconds`` in fractional minutes."""
    return duration_seconds(start, end) / 60


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL {seconds:d} SECONDS")


def day_start(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal suitable for Parquet predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the wall-clock date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(calendar_date(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.date_format(month_start(timestamp), "yyyy-MM")


def in_hour_range(timestamp: ColumnOrName, start_hour: int, end_hour: int) -> Column:
    """Return true if the hour is in ``[start_hour, end_hour)``, wrapping past midnight if the start is later."""
    if not (0 <= start_hour <= 23 and 0 <= end_hour <= 24):
        raise ValueError(f"not a range of hours of the day: {start_hour} to {end_hour}")
    hour = F.hour(timestamp)
    return (
        (hour >= start_hour) | (hour < end_hour)
        if start_hour > end_hour
        else (hour >= start_hour) & (hour < end_hour)
    )


def is_night(timestamp: ColumnOrName) -> Column:
    """Return true if the timestamp falls within the night hours."""
    return in_hour_range(timestamp, NIGHT_START_HOUR, NIGHT_END_HOUR)

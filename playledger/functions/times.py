"""Date and time arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, expr, floor, timestamp_add, trunc

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_range(start: date, days: int) -> list[date]:
    """List `days` consecutive dates from `start`."""
    return [date.fromordinal(start.toordinal() + offset) for offset in range(days)]


def shift_dates(dates: Iterable[date], *day_offsets: int) -> set[date]:
    """Shift each date by each offset, dropping results outside the supported date range."""
    ordinals = {day.toordinal() + offset for day in dates for offset in day_offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def event_date_filter(dates: Iterable[date]) -> Column:
    """Build an `event_date` filter that allows partition pruning and Parquet predicate pushdown."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"event_date IN ({literals})" if literals else "false")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def month_label(column: str) -> Column:
    """Format a date or timestamp column as year and month, e.g. 2025-03."""
    return date_format(col(column).cast("date"), "yyyy-MM")


def interval(duration: timedelta) -> Column:
    """Convert `duration` to an interval literal that can be added to a timestamp."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact time from `start` to `end`, as decimal seconds."""
    return (end - start).cast("decimal(18,6)")


def from_epoch(unit: str, count: Column) -> Column:
    """Return the timestamp `count` units (e.g. MINUTE) after the Unix epoch."""
    return timestamp_add(unit, count, expr(_EPOCH))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the `width`-sized bucket containing `timestamp`, from the Unix epoch."""
    epoch_seconds = floor(seconds_between(expr(_EPOCH), timestamp)).cast("long")
    return floor(epoch_seconds / int(width.total_seconds()))

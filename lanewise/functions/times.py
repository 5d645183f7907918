"""Arithmetic on TIMESTAMP_NTZ columns. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1)


def moment(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal, which allows predicate pushdown on columns of that type."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return F.floor(_exact_seconds(start, end)).cast("long")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour periods from `start` to `end`."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return _exact_seconds(start, end).cast("double") / SECONDS_PER_DAY


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the timestamp's epoch-aligned bucket index. `width` is truncated to whole seconds."""
    return F.floor(
        seconds_between(moment(_EPOCH), timestamp) / int(width.total_seconds())
    )


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def truncate_to_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(F.to_date(timestamp), "week")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def truncate_to_quarter(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    return F.trunc(F.to_date(timestamp), "quarter")

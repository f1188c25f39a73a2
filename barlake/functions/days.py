"""Expressions for trading dates and exchange-local timestamps.

Timestamps are timezone-naive and are never converted here, so results do not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    hour,
    make_dt_interval,
    minute,
    sequence,
    weekday,
    when,
)


def iso_day(timestamp: Column) -> Column:
    """Format a date or timestamp as YYYY-MM-DD."""
    return timestamp.cast("date").cast("string")


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def date_range(start: Column, end: Column) -> Column:
    """Return an array of dates from `start` to `end` inclusive, or null if `end` is earlier."""
    return when(start <= end, sequence(start, end))


def interval_start(timestamp: Column, minutes: int) -> Column:
    """Floor a timestamp to the start of its `minutes`-long interval, aligned to midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def microseconds(interval: Column) -> Column:
    """Convert a day-time interval to whole microseconds."""
    return (interval.cast("decimal(24, 6)") * 1_000_000).cast("bigint")

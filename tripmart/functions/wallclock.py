"""Arithmetic on wall-clock times (``timestamp_ntz``), in which every day has 24 hours.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight saving gap. These functions are time zone independent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_dt_interval,
    month,
    trunc,
    unix_timestamp,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_WEEK = 168

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a Python date or naive datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down.

    ``unix_timestamp`` is a simple division for this type, but it truncates toward the epoch.
    Pre-epoch timestamps fall back to a much slower interval calculation from year 1.
    """
    seconds_since_year_one = (time - timestamp_ntz_literal(date.min)).cast("bigint")
    fallback = seconds_since_year_one - int((_EPOCH - date.min).total_seconds())
    return when(time >= timestamp_ntz_literal(_EPOCH), unix_timestamp(time)).otherwise(
        fallback
    )


def to_epoch_hours(time: Column) -> Column:
    """Return the hours since the Unix epoch, rounded down. Consecutive hours differ by one."""
    return floor(to_epoch_seconds(time) / SECONDS_PER_HOUR)


def from_epoch_hours(epoch_hours: Column) -> Column:
    """Convert a ``to_epoch_hours`` value to the timestamp at the start of that hour."""
    return timestamp_ntz_literal(_EPOCH) + make_dt_interval(
        hours=epoch_hours.cast("int")
    )


def hour_key(time: Column) -> Column:
    """Return the ``yyyyMMddHH`` integer key, or null from 2148 onward due to 32-bit overflow."""
    day = time.cast("date")
    day_key = year(day).cast("bigint") * 10_000 + month(day) * 100 + F.day(day)
    return (day_key * 100 + hour(time)).try_cast("int")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating each to the second."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end`` with sub-second precision."""
    return (end - start).cast("decimal(18,6)").cast("double") / 60


def is_weekend(time: Column) -> Column:
    return weekday(time.cast("date")) >= 5


def is_midnight(time: Column) -> Column:
    return time == time.cast("date").cast("timestamp_ntz")


def week_start(time: Column) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return trunc(time.cast("date"), "week")

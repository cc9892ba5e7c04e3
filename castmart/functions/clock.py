"""Arithmetic on `timestamp_ntz` columns.

Spark's `date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone and
shift wall-clock times that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)


def time_literal(value: datetime | None) -> Column:
    """Convert a Python datetime to a `timestamp_ntz` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time, truncated to milliseconds, as a literal that multiple writes can share."""
    now = datetime.now(timezone.utc)
    return time_literal(
        now.replace(tzinfo=None, microsecond=now.microsecond // 1000 * 1000)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return time_literal(_EPOCH) + F.lit(MICROSECOND) * F.unix_micros(timestamp)


def date_of(time: str) -> Column:
    """Return the date part of the named timestamp column."""
    return F.col(time).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since the Unix epoch."""
    return count_whole_intervals(time_literal(_EPOCH), time, MICROSECOND)


def count_whole_intervals(start: Column, end: Column, interval: timedelta) -> Column:
    """Count the complete intervals between `start` and a later `end`."""
    return F.call_function("div", end - start, F.lit(interval))


def floor_time(time: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval`, measured from midnight of the same day."""
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + F.lit(interval) * count_whole_intervals(midnight, time, interval)


def ceil_time(time: Column, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of `interval`, which must divide a day evenly."""
    return floor_time(time - F.lit(MICROSECOND), interval) + F.lit(interval)


def millisecond_text(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSS`, keeping the trailing zeros that a plain cast drops."""
    text = time.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")
    )

"""Time arithmetic on epoch seconds, so that results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return unix_seconds(end) - unix_seconds(start)


def period_of(timestamp: Column | str, duration_s: int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `timestamp`, in epoch seconds."""
    epoch_s = unix_seconds(timestamp)
    return epoch_s - pmod(epoch_s, lit(duration_s))


def period_start(timestamp: Column | str, duration_s: int) -> Column:
    """Return the window start from `period_of` as a timestamp."""
    return timestamp_seconds(period_of(timestamp, duration_s))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_S).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds` to a timestamp, preserving sub-second precision."""
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)

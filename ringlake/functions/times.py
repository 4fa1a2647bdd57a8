"""Event time and UTC calendar buckets.

Buckets are computed from epoch microseconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with optional fraction and a Z or +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """The instant an ISO-8601 text names; null for null, empty or invalid text
    (a 30 February, 'soon', a missing offset)."""
    t = _c(text)
    return F.when(F.regexp_like(t, F.lit(ISO_INSTANT)), F.try_to_timestamp(t))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / (86400 * MICROS_PER_SECOND)).cast("int"))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """The instant rounded down to a whole multiple of `seconds` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / step) * step)


def epoch_millis_floor_to(ms: Column | str, seconds: int) -> Column:
    """An epoch-milliseconds value rounded down to whole `seconds`, as an instant."""
    step = seconds * 1000
    return F.timestamp_millis(F.floor(_c(ms) / step) * step)


def bucket(ts: Column | str, seconds: int) -> Column:
    """Number of the `seconds`-wide slice of time an instant falls in."""
    return F.floor(F.unix_micros(_c(ts)) / (seconds * MICROS_PER_SECOND))


def millis_between(later: Column | str, earlier: Column | str) -> Column:
    return F.floor((F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / 1000)

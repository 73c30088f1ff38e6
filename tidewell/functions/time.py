"""Event-time helpers. Days and minutes are computed from epoch arithmetic, so results are in
UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds Spark timestamps can hold (years 0001 to 9999).
_MIN_S, _MAX_S = -62135596800, 253402300799
_DAY_S = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(seconds: Column | str) -> Column:
    """Epoch seconds -> timestamp; null outside the representable range instead of an error."""
    s = _col(seconds)
    return F.when(s.between(_MIN_S, _MAX_S), F.timestamp_seconds(s))


def event_day(seconds: Column | str) -> Column:
    """UTC date of an epoch-second time."""
    s = _col(seconds)
    return F.when(s.between(_MIN_S, _MAX_S), F.date_from_unix_date(F.floor(s / F.lit(_DAY_S)).cast("int")))


def utc_day(ts: Column | str) -> Column:
    """UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_S * 1_000_000)).cast("int"))


def truncate_to(ts: Column | str, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (minute, hour, ...)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)).cast("bigint") * F.lit(step))


def floor_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, floored."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")

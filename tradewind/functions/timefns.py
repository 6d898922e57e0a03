"""Time helpers: literal timestamps, window bounds and lookback cutoffs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_UNITS_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """A datetime in UTC; naive values and ISO strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def timestamp_literal(value: dt.datetime | str) -> Column:
    """An exact UTC timestamp literal, independent of the session and process time zones."""
    delta = as_utc(value) - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_label(value: dt.datetime | str) -> str:
    """A timestamp rendered as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return as_utc(value).strftime("%Y-%m-%d %H:%M:%S")


def width_ms(width: str) -> int:
    """Milliseconds in a duration such as ``"5 seconds"`` or ``"1 hour"``."""
    amount, unit = width.split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNITS_MS:
        raise ValueError(f"unsupported width unit in {width!r}")
    return int(amount) * _UNITS_MS[unit]


def window_end_ms(epoch_ms: Column, width: str) -> Column:
    """End (exclusive) in epoch ms of the epoch-aligned window holding the time."""
    w = width_ms(width)
    return epoch_ms - F.pmod(epoch_ms, F.lit(w)) + F.lit(w)


def lookback_cutoff(as_of: Column, hours: int | None) -> Column | None:
    """``as_of`` minus a whole number of hours (1 to 48); None means no cutoff."""
    if hours is None:
        return None
    if not 1 <= int(hours) <= 48:
        raise ValueError("hours must be a whole number from 1 to 48")
    return as_of - F.make_dt_interval(F.lit(0), F.lit(int(hours)))


def utc_text(ts: Column) -> Column:
    """A timestamp column rendered as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


def refresh_interval(trigger: str, low_s: int = 1, high_s: int = 30) -> str:
    """Check a refresh interval such as ``"5 seconds"`` lies within ``low_s`` to ``high_s`` seconds."""
    seconds = width_ms(trigger) / 1000
    if not low_s <= seconds <= high_s:
        raise ValueError(f"refresh interval must be {low_s} to {high_s} seconds, got {trigger!r}")
    return trigger

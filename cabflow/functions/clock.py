"""Instants, truncation and elapsed-time arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
AUDIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """An instant given as text or as a datetime, as a UTC datetime; without an offset it is UTC already."""
    given = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value.strip())
    return given.astimezone(dt.timezone.utc) if given.tzinfo else given.replace(tzinfo=dt.timezone.utc)


def instant(value: str | dt.datetime | None) -> Column:
    """A timestamp literal, or the query's current time when ``value`` is None."""
    if value is None:
        return F.current_timestamp()
    return F.lit(parse_instant(value)).cast("timestamp")


def whole_seconds(ts: Column) -> Column:
    """Seconds since the epoch, the fraction dropped (floor)."""
    return F.unix_seconds(ts)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """``end`` minus ``start`` after truncating each to whole seconds."""
    return whole_seconds(end) - whole_seconds(start)


def minutes(n: Column | int) -> Column:
    """A day-time interval of ``n`` minutes."""
    return F.make_dt_interval(mins=n if isinstance(n, Column) else F.lit(n))

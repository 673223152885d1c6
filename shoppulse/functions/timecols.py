"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ntz_epoch() -> Column:
    # Built from text: casting text to TIMESTAMP_NTZ ignores the session
    # zone, whereas a Python datetime literal would be shifted by it.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_instant(ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP (an instant)."""
    return F.timestamp_millis(ms)


def epoch_ms_to_local(ms: Column, tz: str = "UTC") -> Column:
    """Epoch milliseconds as wall-clock TIMESTAMP_NTZ in zone ``tz``."""
    utc_wall = F.timestamp_add("MILLISECOND", ms, _ntz_epoch())
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def instant_to_local(ts: Column, tz: str = "UTC") -> Column:
    """A TIMESTAMP instant as wall-clock TIMESTAMP_NTZ in zone ``tz``."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _ntz_epoch())
    if tz.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_date(wall: Column) -> Column:
    return F.to_date(wall)


def local_hour(wall: Column) -> Column:
    """Two-digit hour ``00``..``23`` of a TIMESTAMP_NTZ."""
    return F.date_format(wall, "HH")


def instant_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, sub-millisecond part truncated."""
    return F.unix_millis(ts)


def hours_of_day() -> list[str]:
    """The 24 two-digit hour labels."""
    return [f"{h:02d}" for h in range(24)]


def as_date(value) -> dt.date:
    """A date parameter given as ``yyyy-MM-dd`` text or as a date."""
    return dt.date.fromisoformat(value) if isinstance(value, str) else value

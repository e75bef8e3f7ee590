"""Load-time literals.

A run captures one load time and stamps it on every row it writes.  It is
given as an aware ``datetime``; naive values are read as UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LOAD_TIME = datetime(2024, 7, 15, 6, 0, 0, tzinfo=timezone.utc)


def as_utc(ts: datetime | None) -> datetime:
    if ts is None:
        return datetime.now(timezone.utc)
    if ts.tzinfo is None:
        return ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def instant_literal(ts: datetime | None) -> Column:
    """``TIMESTAMP`` literal of the instant, independent of the session zone."""
    utc = as_utc(ts)
    micros = int(utc.timestamp()) * 1_000_000 + utc.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_wall_clock_literal(ts: datetime | None) -> Column:
    """``TIMESTAMP_NTZ`` literal holding the instant's UTC wall clock."""
    utc = as_utc(ts).replace(tzinfo=None)
    return F.lit(utc.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_text(ts: datetime | None) -> str:
    """The instant as UTC text with a ``+00`` offset, fractional zeros trimmed."""
    utc = as_utc(ts).replace(tzinfo=None)
    text = utc.strftime("%Y-%m-%d %H:%M:%S")
    if utc.microsecond:
        text += ("." + f"{utc.microsecond:06d}").rstrip("0")
    return text + "+00"

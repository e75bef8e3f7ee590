"""Dates, clock times and instants.

Flight files give each time of day as an ``HHMM`` integer next to a US date
text; weather files give a day-first wall-clock text.  These helpers turn them
into Spark dates, wall-clock timestamps (``TIMESTAMP_NTZ``) and instants
(``TIMESTAMP``) without going through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = "1970-01-01 00:00:00"
_DIGITS = r"^[0-9]+\z"
_WEATHER_TIME = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?\z"


def us_date(text: Column) -> Column:
    """Date part of a US date-time text such as ``1/5/2024 12:00:00 AM``.

    The time part is ignored.  Text that is not a valid ``M/d/yyyy`` date
    gives NULL.
    """
    return F.try_to_date(F.substring_index(text, " ", 1), "M/d/yyyy")


def us_date_invalid(text: Column) -> Column:
    """True where the text is present but is not a valid US date."""
    return text.isNotNull() & us_date(text).isNull()


def day_first_timestamp(text: Column) -> Column:
    """Wall-clock timestamp from ``d.M.yyyy H:mm`` text, seconds optional.

    No time zone is applied.  Unparsable text gives NULL; callers that must
    fail on it check :func:`day_first_timestamp_invalid`.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _WEATHER_TIME, i).try_cast("int")

    seconds = F.when(F.regexp_extract(text, _WEATHER_TIME, 6) == "", F.lit(0)).otherwise(part(6))
    return F.when(
        text.rlike(_WEATHER_TIME),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), seconds),
    )


def day_first_timestamp_invalid(text: Column) -> Column:
    """True where the text is present but is not a valid day-first time."""
    return text.isNull() | day_first_timestamp(text).isNull()


def clock_int(text: Column) -> Column:
    """Digit text to integer (``'0905'`` -> 905); anything else gives NULL."""
    return F.when(text.rlike(_DIGITS), text.try_cast("int"))


def clock_text_invalid(text: Column) -> Column:
    """True where a clock text is present but is not a digit-only integer."""
    return text.isNotNull() & clock_int(text).isNull()


def _minute(h: Column, zero_small_minutes: bool) -> Column:
    m = h % 100
    if zero_small_minutes:
        # The original load replaced a one-digit minute instead of padding it,
        # so minutes 1 to 9 read as 0.
        return F.when(m.between(1, 9), F.lit(0)).otherwise(m)
    return m


def clock_invalid(h: Column, zero_small_minutes: bool = False) -> Column:
    """True where an ``HHMM`` value cannot form a time of day.

    Valid values run from 0 to 2400 (the midnight that ends the day) with a
    minute below 60.  With ``zero_small_minutes`` the minute is first read as
    the original load reads it, so 2401-2409 become a valid 24:00.
    """
    hours = F.floor(h / 100)
    minute = _minute(h, zero_small_minutes)
    total = hours * 100 + minute
    return h.isNotNull() & ((h < 0) | (total > 2400) | (minute >= 60))


def clock_on_date(date: Column, h: Column, zero_small_minutes: bool = False) -> Column:
    """Wall-clock timestamp of ``HHMM`` value ``h`` on ``date``.

    ``date`` 00:00 plus ``h div 100`` hours and ``h mod 100`` minutes, so 2400
    is the next midnight.  Every time is attached to the given date, even a
    landing after midnight.  NULL in either input gives NULL.
    """
    hours = F.floor(h / 100).cast("int")
    return date.cast(T.TimestampNTZType()) + F.make_dt_interval(
        F.lit(0), hours, _minute(h, zero_small_minutes).cast("int"), F.lit(0)
    )


def valid_clock(text: Column) -> Column:
    """``HHMM`` value of a clock text; NULL where it is no time of day."""
    h = clock_int(text)
    return F.when(~clock_invalid(h), h)


def _day_seconds(h: Column) -> Column:
    return F.floor(h / 100) * 3600 + h % 100 * 60


def wall_seconds(date: Column, h: Column) -> Column:
    """Wall-clock time of an ``HHMM`` value on a date, in seconds from 1970."""
    return F.unix_date(date).cast("bigint") * 86400 + _day_seconds(h)


def next_clock_seconds(after: Column, h: Column) -> Column:
    """First wall-clock time at or after ``after`` when the clock shows ``h``.

    Times are seconds from 1970; 2400 shows as 0000.
    """
    return after + F.pmod(_day_seconds(h) - after, F.lit(86400))


def wall_time(seconds: Column) -> Column:
    """Wall-clock timestamp of seconds from 1970."""
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH).cast("timestamp_ntz"))


def wall_clock_instant(wall: Column, tz: str) -> Column:
    """Read a wall-clock timestamp as an instant in zone ``tz``.

    A wall-clock value inside a spring-forward gap moves forward by the gap.
    The session time zone plays no part.
    """
    return F.make_timestamp(
        F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall),
        F.second(wall).cast("decimal(8,6)"), timezone=F.lit(tz),
    )


def utc_wall(instant: Column) -> Column:
    """UTC wall clock of an instant as ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def utc_hour(instant: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(instant) / 3600), F.lit(24)).cast("int")

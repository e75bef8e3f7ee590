"""Table-level wrappers of the column functions: parse, convert and key columns."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.clock import (
    clock_int, clock_invalid, clock_on_date, day_first_timestamp, us_date, us_date_invalid, wall_clock_instant,
)
from skyledger.functions.codes import decode
from skyledger.functions.rowtext import field_text, row_md5
from skyledger.functions.guards import fail_if


def normalize_dates(df: DataFrame, col: str, out: str) -> DataFrame:
    """US date-time text (``1/5/2024 12:00:00 AM``) to a date; other text
    fails the job."""
    c = F.col(col)
    return df.withColumn(out, fail_if(us_date_invalid(c), f"{col} is not a US date", us_date(c)))


def normalize_timestamps(df: DataFrame, col: str, out: str) -> DataFrame:
    """Day-first text (``05.01.2024 09:53``, seconds optional) to a wall-clock
    timestamp; unparsable text fails the job."""
    c = F.col(col)
    return df.withColumn(out, fail_if(c.isNotNull() & day_first_timestamp(c).isNull(),
                                      f"{col} is not a day-first time", day_first_timestamp(c)))


def text_to_int(df: DataFrame, columns: list[str]) -> DataFrame:
    """Digit text to integers (``'0905'`` -> 905); other text fails the job."""
    return df.withColumns({c: fail_if(F.col(c).isNotNull() & clock_int(F.col(c)).isNull(),
                                      f"{c} is not digit text", clock_int(F.col(c))) for c in columns})


def hhmm_to_timestamp(df: DataFrame, date_col: str, columns: Mapping[str, str],
                      zero_small_minutes: bool = False) -> DataFrame:
    """``{out: hhmm_col}``: each HHMM value as a wall-clock time on the date.

    2400 is the next midnight; values past 2400 or with a minute of 60 or
    more fail the job.  ``zero_small_minutes`` reads minutes 1-9 as 0.
    """
    return df.withColumns({
        out: fail_if(clock_invalid(F.col(src), zero_small_minutes), f"{src} is not a time of day",
                     clock_on_date(F.col(date_col), F.col(src), zero_small_minutes))
        for out, src in columns.items()})


def localize_timestamps(df: DataFrame, columns: list[str], tz: str = "UTC") -> DataFrame:
    """Read wall-clock columns as instants in ``tz``."""
    return df.withColumns({c: wall_clock_instant(F.col(c), tz) for c in columns})


def decode_codes(df: DataFrame, col: str, mapping: Mapping[str, str], default: str, out: str) -> DataFrame:
    """Case-sensitive code lookup; other values and NULL give ``default``."""
    return df.withColumn(out, decode(F.col(col), dict(mapping), default))


def row_hash(df: DataFrame, columns: list[str], out: str = "hash_key") -> DataFrame:
    """MD5 of the composite-row text of the columns, in order."""
    fields = [field_text(F.col(c), df.schema[c].dataType) for c in columns]
    return df.withColumn(out, row_md5(fields))


def conform_types(df: DataFrame, target: T.StructType, lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Convert columns to a target layout as an insert into typed columns would.

    Doubles become integers rounding half to even, decimals become integers
    rounding half away from zero, decimals widen or narrow by rounding, and
    text longer than its limit (trailing spaces aside) fails the job.
    Columns the target lacks are dropped; missing ones are NULL.
    """
    lengths = lengths or {}
    cols = []
    for field in target.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        src_type = df.schema[field.name].dataType
        if isinstance(field.dataType, (T.IntegerType, T.LongType)) and isinstance(src_type, (T.DoubleType, T.FloatType)):
            value = F.bround(src, 0).cast(field.dataType)
        elif isinstance(field.dataType, (T.IntegerType, T.LongType)) and isinstance(src_type, T.DecimalType):
            value = F.round(src, 0).cast(field.dataType)
        elif isinstance(field.dataType, (T.IntegerType, T.LongType)) and isinstance(src_type, T.StringType):
            value = fail_if(src.isNotNull() & clock_int(src).isNull(), f"{field.name} is not an integer",
                            clock_int(src).cast(field.dataType))
        else:
            value = src.cast(field.dataType)
        if field.name in lengths:
            n = lengths[field.name]
            value = fail_if(F.length(F.rtrim(src)) > n, f"{field.name} longer than {n} characters", value)
        cols.append(value.alias(field.name))
    return df.select(*cols)

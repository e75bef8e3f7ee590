"""Station weather file lines to typed raw readings.

Each file line is split on ';' honouring double quotes, and its fourteen
fields are bound by position to their declared types.  The station is known
only from the file name.  The load is all or nothing: one malformed line in
any file fails it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import fits_type, split_quoted, typed, unquote, well_formed
from skyledger.schemas import WEATHER_FIELDS

SEPARATOR = ";"
EXPECTED_FIELDS = len(WEATHER_FIELDS)


def station_of(file_col: Column) -> Column:
    """Station code: the file name without its ``.csv`` suffix."""
    return F.regexp_replace(file_col, r"\.csv$", "")


def parsed_weather_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their split fields and the parse outcome.

    Columns: line_id, station_file, line_no, airport_rk, field_count,
    balanced, the fourteen unquoted text fields (``f_<name>``) and
    ``bad_column`` (first field whose type rejects it).
    """
    data = lines.where(F.col("line_no") != 1)
    raw = split_quoted(F.col("line"), SEPARATOR)
    with_fields = data.select(
        "line_id", "station_file", "line_no", station_of(F.col("station_file")).alias("airport_rk"),
        well_formed(F.col("line"), SEPARATOR).alias("balanced"),
        raw.alias("_raw"),
    ).withColumn("field_count", F.size("_raw"))
    texts = [unquote(F.try_element_at(F.col("_raw"), F.lit(i + 1))).alias(f"f_{n}")
             for i, (n, _) in enumerate(WEATHER_FIELDS)]
    out = with_fields.select("line_id", "station_file", "line_no", "airport_rk", "balanced",
                             "field_count", *texts)
    bad_column = None
    for name, dtype in WEATHER_FIELDS:
        cond = ~fits_type(F.col(f"f_{name}"), dtype)
        bad_column = (F.when(cond, F.lit(name)) if bad_column is None
                      else bad_column.when(cond, F.lit(name)))
    shape_ok = F.col("balanced") & (F.col("field_count") == EXPECTED_FIELDS)
    return out.withColumn("bad_column", F.when(shape_ok, bad_column.otherwise(F.lit(None))))


def _is_bad() -> Column:
    return (~F.col("balanced")) | (F.col("field_count") != EXPECTED_FIELDS) | F.col("bad_column").isNotNull()


def weather_line_errors(lines: DataFrame) -> DataFrame:
    """One row per data line that cannot be parsed: field count found and the
    first rejected column (NULL when the shape itself is wrong)."""
    return (parsed_weather_lines(lines).where(_is_bad())
            .select("line_id", "station_file", "line_no", "field_count",
                    F.col("bad_column").alias("column_name")))


def weather_load_report(lines: DataFrame) -> DataFrame:
    """Per station file: data lines, malformed lines and ok/rejected status."""
    parsed = parsed_weather_lines(lines)
    per_file = parsed.groupBy("station_file").agg(
        F.count(F.lit(1)).alias("data_lines"), F.count_if(_is_bad()).alias("bad_lines"))
    files = lines.select("station_file").distinct()
    out = files.join(per_file, "station_file", "left")
    data_lines = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    bad = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint")
    return out.select("station_file", data_lines.alias("data_lines"), bad.alias("bad_lines"),
                      F.when(bad == 0, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"))


def typed_weather_lines(lines: DataFrame) -> DataFrame:
    """Raw readings, one per data line, repeats kept.

    A malformed line fails the job when the rows are computed, so nothing is
    written unless every line of every file parses.
    """
    parsed = parsed_weather_lines(lines)
    fail = F.raise_error(F.concat(F.lit("malformed weather line "), F.col("station_file"),
                                  F.lit(":"), F.col("line_no").cast("string")))
    # The header test repeats inside the condition: an optimizer may evaluate
    # these columns before the header line is filtered out.
    fails = _is_bad() & (F.col("line_no") != 1)
    cols = [F.col("airport_rk"), F.col("line_no")]
    for name, dtype in WEATHER_FIELDS:
        value = typed(F.col(f"f_{name}"), dtype)
        cols.append(F.when(fails, fail.cast(dtype)).otherwise(value).alias(name))
    return parsed.select(*cols)

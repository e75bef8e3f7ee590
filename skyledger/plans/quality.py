"""Data-quality reports on the landing and raw layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import clock_int, us_date
from skyledger.operators.joins import broadcast_file_list
from skyledger.plans.staging import PERIOD_END, PERIOD_START
from skyledger.schemas import FLIGHT_CLOCK_FIELDS, FLIGHT_FIELD_NAMES
from skyledger.sources.flight_files import accepted_files


def loaded_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Landing lines of the files that load, with their landing ids."""
    return rows.join(broadcast_file_list(accepted_files(rows, files), bounded_by=files), "source_file",
                     "left_semi")


def _in_period(date_col):
    return date_col.between(F.lit(PERIOD_START), F.lit(PERIOD_END))


def cross_file_repeats(raw_flights: DataFrame) -> DataFrame:
    """Line contents (all thirty fields, NULLs equal) found in two or more files."""
    grouped = raw_flights.groupBy(*FLIGHT_FIELD_NAMES).agg(
        F.array_sort(F.collect_set("source_file")).alias("files"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.size("files") >= 2).select(
        "carrier_flight_num", "flight_dt", "origin_code", "scheduled_dep_tm", "files", "copies")


def repeated_lines(raw_flights: DataFrame) -> DataFrame:
    """Per loaded file: lines, distinct thirty-field tuples and repeats."""
    per_tuple = raw_flights.groupBy("source_file", *FLIGHT_FIELD_NAMES).agg(F.count(F.lit(1)).alias("n"))
    return per_tuple.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    ).withColumn("repeats", F.col("lines") - F.col("distinct_lines"))


def outside_period(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded lines that staging drops: flight date missing or outside the period."""
    d = us_date(F.col("flight_dt"))
    return (loaded_lines(rows, files).select("row_id", "source_file", d.alias("flight_date"))
            .where(F.col("flight_date").isNull() | ~_in_period(F.col("flight_date"))))


def late_lines(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of listed files dated before the first day of the file's period."""
    listed = broadcast_file_list(files.select("source_file", "period"))
    d = us_date(F.col("flight_dt"))
    period_start = F.to_date(F.concat(F.col("period"), F.lit("-01")))
    return (rows.join(listed, "source_file")
            .select("row_id", "source_file", "period", d.alias("flight_date"))
            .where(F.col("flight_date") < period_start))


def clock_errors(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Clock values of loaded in-period lines that cannot form a time of day."""
    lines = loaded_lines(rows, files).where(_in_period(us_date(F.col("flight_dt"))))
    problems = []
    for c in FLIGHT_CLOCK_FIELDS:
        v = F.col(c)
        h = clock_int(v)
        bad = v.isNotNull() & (h.isNull() | (h > 2400) | (h % 100 >= 60))
        problems.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), v.alias("value"))))
    return (lines.select("row_id", F.explode(F.filter(F.array(*problems), lambda p: p.isNotNull())).alias("p"))
            .select("row_id", "p.column_name", "p.value"))


def ambiguous_cancellations(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded in-period lines whose cancelled flag is NULL or neither 0 nor 1."""
    lines = loaded_lines(rows, files).where(_in_period(us_date(F.col("flight_dt"))))
    flag = F.col("cancelled_flg").try_cast("double")
    return (lines.select("row_id", flag.alias("cancelled_flg"),
                         F.col("actual_dep_tm").isNotNull().alias("departed"))
            .where(F.col("cancelled_flg").isNull() | ~F.col("cancelled_flg").isin(0.0, 1.0)))


def weather_repeats(lines: DataFrame, stg_weather: DataFrame) -> DataFrame:
    """Per station: data lines and the distinct readings left after staging."""
    station = F.regexp_replace(F.col("station_file"), r"\.csv$", "")
    data = (lines.where(F.col("line_no") != 1).groupBy(station.alias("airport_rk"))
            .agg(F.count(F.lit(1)).alias("data_lines")))
    stations = lines.select(station.alias("airport_rk")).distinct()
    readings = stg_weather.groupBy("airport_rk").agg(F.count(F.lit(1)).alias("readings"))
    out = stations.join(data, "airport_rk", "left").join(readings, "airport_rk", "left")
    dl = F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    rd = F.coalesce(F.col("readings"), F.lit(0)).cast("bigint")
    return out.select("airport_rk", dl.alias("data_lines"), rd.alias("readings"),
                      (dl - rd).alias("repeated_lines"))

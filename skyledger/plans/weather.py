"""Staged weather to the type-2 weather history, and jobs on top of it.

Every staged reading opens a version, valid until 1 ms before the station's
next reading.  Versions are keyed by the MD5 of the composite-row text of
their sixteen fields, computed before the measures are rounded and while
every version still reads as current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.clock import clock_int
from skyledger.functions.loadtime import utc_text, utc_wall_clock_literal
from skyledger.functions.rowtext import field_text, row_md5
from skyledger.operators.history import as_of, current_flag, next_in_order, ntz, validity_intervals
from skyledger.operators.transforms import round_half_up_int
from skyledger.functions.guards import fail_if
from skyledger.schemas import HISTORY_TEXT_LIMITS, WEATHER_MEASURES

STATION = "airport_rk"


def weather_versions(stg_weather: DataFrame, processed_at=None) -> DataFrame:
    """Versions before rounding: staged columns plus validity, hash and stamp.

    Readings at one time are ordered by their measures (ascending, NULLs
    first), so which of them gets the empty interval is repeatable.
    """
    v = validity_intervals(stg_weather, [STATION], "local_time", WEATHER_MEASURES)
    fields = [field_text(F.col(STATION), T.StringType())]
    fields += [field_text(F.col(m), stg_weather.schema[m].dataType) for m in WEATHER_MEASURES]
    fields += [field_text(F.col("effective_from_dttm"), T.TimestampNTZType()),
               field_text(F.col("effective_to_dttm"), T.TimestampNTZType()),
               F.lit("t"), F.lit("f"), F.lit(utc_text(processed_at))]
    return v.withColumns({
        "hash_key": row_md5(fields),
        "processed_dttm": utc_wall_clock_literal(processed_at),
    })


def history_rows(versions: DataFrame, strict: bool = True, extra: list[str] = ()) -> DataFrame:
    """Round and type the versions into the seventeen history columns.

    With ``strict`` an over-long text or a non-digit gust value fails the job;
    without it the values pass through (gust as NULL) for inspection.
    """
    def text(c: str) -> Column:
        col = F.col(c)
        if strict:
            col = fail_if(F.length(F.rtrim(col)) > HISTORY_TEXT_LIMITS[c],
                          f"{c} longer than {HISTORY_TEXT_LIMITS[c]} characters", col)
        return col.alias(c)

    gust = clock_int(F.col("wind_speed_10_m"))
    if strict:
        gust = fail_if(F.col("wind_speed_10_m").isNotNull() & gust.isNull(),
                       "wind_speed_10_m is not an integer", gust)
    return versions.select(
        "hash_key", STATION,
        round_half_up_int(F.col("air_temperature")).alias("air_temperature"),
        F.col("pressure_ground").cast("decimal(7,2)").alias("pressure_ground"),
        F.col("pressure_sea").cast("decimal(7,2)").alias("pressure_sea"),
        F.col("humidity").cast("int").alias("humidity"),
        "mean_wind", F.col("wind_speed").cast("int").alias("wind_speed"),
        gust.alias("wind_speed_10_m"),
        text("description_rain"), text("descr_vision"),
        round_half_up_int(F.col("horiz_vision")).alias("horiz_vision"),
        "effective_from_dttm", "effective_to_dttm",
        current_flag(F.col("effective_to_dttm")).alias("is_current_flg"),
        F.lit(False).alias("is_deleted_flg"),
        "processed_dttm", *extra,
    )


def build_weather_history(stg_weather: DataFrame, processed_at=None, strict: bool = True) -> DataFrame:
    return history_rows(weather_versions(stg_weather, processed_at), strict)


def history_checks(history: DataFrame) -> DataFrame:
    """Violation count of each history integrity check, one row per check."""
    keyed = Window.partitionBy("hash_key")
    over_long = F.lit(False)
    for c, n in HISTORY_TEXT_LIMITS.items():
        over_long = over_long | F.coalesce(F.length(F.rtrim(F.col(c))) > n, F.lit(False))
    # No filter touches the history here: a filter on a validated column could
    # be pushed below the upstream row selection and raise on rows it excludes.
    chained = next_in_order(history, [STATION], "effective_from_dttm", [F.col("effective_to_dttm")],
                            "effective_from_dttm", "next_from")
    rows = chained.select(
        "hash_key", STATION, "effective_from_dttm", "effective_to_dttm", "is_current_flg", over_long.alias("over_long"),
        F.when(F.col("hash_key").isNotNull(), F.count(F.lit(1)).over(keyed)).alias("copies"),
        "next_from",
    )
    chain_broken = F.when(F.col("next_from").isNotNull(),
                          F.col("effective_to_dttm") != F.col("next_from") - F.expr("INTERVAL '0.001' SECOND")
                          ).otherwise(F.lit(False))
    totals = rows.agg(
        F.count_if(F.col("hash_key").isNull()).alias("hash_key_not_null"),
        F.count_if(F.col("effective_from_dttm").isNull()).alias("effective_from_not_null"),
        F.count_if(F.col("copies") > 1).alias("hash_key_unique"),
        F.count_if(F.col("over_long")).alias("text_length"),
        F.count_if(F.coalesce(chain_broken, F.lit(True))).alias("interval_chain"),
    )
    names = ["hash_key_not_null", "effective_from_not_null", "hash_key_unique", "text_length",
             "interval_chain"]
    stack = ", ".join(f"'{n}', cast({n} as bigint)" for n in names)
    per_row = totals.selectExpr(f"stack({len(names)}, {stack}) as (check_name, violations)")
    current = (history.groupBy(STATION).agg(F.count_if(F.col("is_current_flg")).alias("n"))
               .agg(F.count_if(F.col("n") != 1).cast("bigint").alias("violations"))
               .select(F.lit("one_current_per_station").alias("check_name"), "violations"))
    return per_row.unionByName(current)


def row_hash_keys(stg_weather: DataFrame, processed_at=None) -> DataFrame:
    return weather_versions(stg_weather, processed_at).select(
        STATION, "effective_from_dttm", "effective_to_dttm", "hash_key")


def current_readings(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current_flg")).select(
        STATION, "effective_from_dttm", "air_temperature", "humidity", "wind_speed",
        "description_rain", "descr_vision", "horiz_vision")


def change_history(stg_weather: DataFrame, processed_at=None) -> DataFrame:
    """Merge consecutive versions whose ten rounded measures are all equal.

    Runs are found in exact history order (time, then unrounded measures),
    first within each (station, month) with a running count of changes, then
    stitched across months on a small table of one row per station and month:
    a month's first run joins the previous month's last run when their
    measures match, through any number of single-run months.  Each run keeps
    its first start, its last end and its last current flag.
    """
    order = ["local_time", *[F.col(c).asc_nulls_first() for c in WEATHER_MEASURES]]
    v = weather_versions(stg_weather, processed_at).withColumn(
        "__b", F.year("local_time") * 12 + F.month("local_time"))
    v = v.withColumn("__li", F.row_number().over(Window.partitionBy(STATION, "__b").orderBy(*order)))
    rows = history_rows(v, strict=False, extra=["__b", "__li"])

    in_month = Window.partitionBy(STATION, "__b").orderBy("__li")
    same = F.lit(True)
    for m in WEATHER_MEASURES:
        same = same & F.col(m).eqNullSafe(F.lag(m).over(in_month))
    flagged = rows.withColumn("__new", F.when(F.lag("__li").over(in_month).isNull() | ~same, 1).otherwise(0))
    flagged = flagged.withColumn("__run", F.sum("__new").over(
        in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = flagged.groupBy(STATION, "__b", "__run").agg(
        *[F.first(m).alias(m) for m in WEATHER_MEASURES],
        F.min_by("effective_from_dttm", "__li").alias("__from"),
        F.max_by("effective_to_dttm", "__li").alias("__to"),
        F.max_by("is_current_flg", "__li").alias("__current"),
        F.count(F.lit(1)).alias("__n"))

    measures = F.struct(*[F.col(m) for m in WEATHER_MEASURES])
    months = runs.groupBy(STATION, "__b").agg(
        F.max("__run").alias("__runs"),
        F.min_by(measures, "__run").alias("__first_m"),
        F.max_by(measures, "__run").alias("__last_m"))
    by_month = Window.partitionBy(STATION).orderBy("__b")
    prev_last, prev_b, prev_runs = (F.lag("__last_m").over(by_month), F.lag("__b").over(by_month),
                                    F.lag("__runs").over(by_month))
    continues = prev_b.isNotNull()
    for m in WEATHER_MEASURES:
        continues = continues & F.col(f"__first_m.{m}").eqNullSafe(prev_last[m])
    candidate = (F.when(~continues, F.struct(F.col("__b").alias("b"), F.lit(1).cast("long").alias("r")))
                 .when(prev_runs > 1, F.struct(prev_b.alias("b"), prev_runs.cast("long").alias("r"))))
    anchors = months.withColumn("__cand", candidate).withColumn("__anchor", F.last("__cand", ignorenulls=True).over(
        by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))).select(STATION, "__b", "__anchor")

    pos = F.struct(F.col("__b").alias("b"), F.col("__run").cast("long").alias("r"))
    grouped = runs.join(anchors, [STATION, "__b"]).withColumn(
        "__group", F.when(F.col("__run") == 1, F.col("__anchor")).otherwise(pos)).withColumn("__pos", pos)
    return grouped.groupBy(STATION, "__group").agg(
        *[F.first(m).alias(m) for m in WEATHER_MEASURES],
        F.min_by("__from", "__pos").alias("effective_from_dttm"),
        F.max_by("__to", "__pos").alias("effective_to_dttm"),
        F.max_by("__current", "__pos").alias("is_current_flg"),
        F.sum("__n").cast("bigint").alias("versions"),
    ).select(STATION, *WEATHER_MEASURES, "effective_from_dttm", "effective_to_dttm", "is_current_flg", "versions")


def in_force_hourly(history: DataFrame, start: str = "2024-01-01 00:00:00",
                    end: str = "2024-06-30 23:00:00") -> DataFrame:
    """Per station and whole hour of the period, the version in force then."""
    hours = F.explode(F.sequence(ntz(start), ntz(end), F.expr("INTERVAL 1 HOUR")))
    grid = history.select(STATION).distinct().select(STATION, hours.alias("hour_ts"))
    found = as_of(grid, history, STATION, "hour_ts", "effective_from_dttm", "effective_to_dttm",
                  ["effective_from_dttm", "air_temperature", "humidity", "wind_speed"])
    return found.select(STATION, "hour_ts", "effective_from_dttm", "air_temperature", "humidity",
                        "wind_speed")


def time_conflicts(stg_weather: DataFrame) -> DataFrame:
    """Station times carrying two or more different staged readings."""
    return (stg_weather.groupBy(STATION, "local_time").agg(F.count(F.lit(1)).alias("readings"))
            .where(F.col("readings") > 1))


def daily_station_weather(stg_weather: DataFrame) -> DataFrame:
    """Per station and wall-clock day: readings and temperature range."""
    return stg_weather.groupBy(STATION, F.to_date("local_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("air_temperature").alias("min_temperature"),
        F.max("air_temperature").alias("max_temperature"),
    )


VERSION_STATE_COLUMNS = [STATION, "local_time", *WEATHER_MEASURES, "effective_from_dttm",
                         "effective_to_dttm", "hash_key", "processed_dttm"]


def version_state(stg_weather: DataFrame, processed_at=None) -> DataFrame:
    """History versions that still carry their staged (unrounded) readings.

    Keeping both in one table lets an incremental merge commit the staged
    readings and the history together.  :func:`history_rows` gives the
    published history from it.
    """
    return weather_versions(stg_weather, processed_at).select(*VERSION_STATE_COLUMNS)


def merge_versions(state: DataFrame, stg_new: DataFrame, processed_at=None) -> DataFrame:
    """Merge newly arrived staged readings into a version state.

    Readings already present are ignored.  For each station only the versions
    from the one preceding its earliest new reading onwards are recomputed;
    of those, versions whose interval is unchanged keep their key and load
    time, while closed, split and new versions are stamped with
    ``processed_at``.  Apart from keys and load times the result equals a
    full rebuild over all readings.
    """
    cols = [STATION, "local_time", *WEATHER_MEASURES]
    old = state.select(*cols)
    added = stg_new.select(*cols).distinct().subtract(old)
    first_new = added.groupBy(STATION).agg(F.min("local_time").alias("__t0"))
    before = (old.join(first_new, STATION).where(F.col("local_time") < F.col("__t0"))
              .groupBy(STATION).agg(F.max("local_time").alias("__prev")))
    bounds = first_new.join(before, STATION, "left").select(
        STATION, F.coalesce("__prev", "__t0").alias("__lower"))

    marked = state.join(bounds, STATION, "left")
    in_window = F.col("__lower").isNotNull() & (F.col("local_time") >= F.col("__lower"))
    untouched = marked.where(~in_window).select(*VERSION_STATE_COLUMNS)
    window_old = marked.where(in_window).select(*VERSION_STATE_COLUMNS)

    recomputed = version_state(window_old.select(*cols).unionByName(added), processed_at)
    match = cols + ["effective_to_dttm"]
    prior = window_old.select(*[F.col(c).alias(f"__o_{c}") for c in match],
                              F.col("hash_key").alias("__o_hash"),
                              F.col("processed_dttm").alias("__o_processed"))
    cond = [F.col(c).eqNullSafe(F.col(f"__o_{c}")) for c in match]
    merged = recomputed.join(prior, cond, "left").withColumns({
        "hash_key": F.coalesce("__o_hash", "hash_key"),
        "processed_dttm": F.coalesce("__o_processed", "processed_dttm"),
    }).select(*VERSION_STATE_COLUMNS)
    return untouched.unionByName(merged)


def reading_gaps(stg_weather: DataFrame, min_gap_minutes: int = 180) -> DataFrame:
    """Stretches with no new reading at a station for more than the threshold.

    Uses the same month-split validity window as the history, so it scales
    with the number of readings per station.  Readings at one time count
    once.  Returns the last reading before each gap, the next one after it and
    the gap in minutes.
    """
    times = stg_weather.select(STATION, "local_time").distinct()
    v = validity_intervals(times, [STATION], "local_time", [])
    nxt = F.col("effective_to_dttm") + F.expr("INTERVAL '0.001' SECOND")
    gap = nxt - F.col("local_time")
    minutes = sum((F.extract(F.lit(part), gap).cast("bigint") * size for part, size in (("HOUR", 60), ("MINUTE", 1))),
                  F.extract(F.lit("DAY"), gap).cast("bigint") * 1440)
    return (v.where(~current_flag(F.col("effective_to_dttm")))
            .select(STATION, F.col("local_time").alias("last_reading"), nxt.alias("next_reading"),
                    minutes.alias("gap_minutes"))
            .where(F.col("gap_minutes") > min_gap_minutes))

"""Marts and reports over the facts, staging and raw layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import us_date, utc_hour, utc_wall, wall_clock_instant
from skyledger.operators.history import as_of
from skyledger.plans.facts import DEFAULT_ORIGINS, wall_clock
from skyledger.plans.staging import PERIOD_END, PERIOD_START


def _mean(col: str):
    return F.avg(F.col(col).cast("double"))


def daily_origin_delays(completed: DataFrame) -> DataFrame:
    return completed.groupBy("origin_airport_dk", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("dep_delay_min") >= 15).alias("delayed_15"),
        _mean("dep_delay_min").alias("avg_dep_delay"),
        F.max("dep_delay_min").alias("max_dep_delay"),
    )


def cancellation_summary(cancelled: DataFrame) -> DataFrame:
    month = F.make_date(F.year("scheduled_dep_tm"), F.month("scheduled_dep_tm"), F.lit(1))
    return cancelled.groupBy("origin_airport_dk", month.alias("month"), "cancellation_reason").agg(
        F.count(F.lit(1)).alias("cancelled"))


def carrier_punctuality(completed: DataFrame) -> DataFrame:
    agg = completed.groupBy("carrier_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count("arr_delay_min").alias("with_arrival"),
        F.count_if(F.col("arr_delay_min") < 15).alias("on_time"),
    )
    return agg.withColumn("on_time_share", F.when(
        F.col("with_arrival") > 0, F.col("on_time") / F.col("with_arrival")))


def worst_routes(completed: DataFrame, top: int = 20, min_flights: int = 30) -> DataFrame:
    """The ``top`` routes by mean arrival delay among routes with at least
    ``min_flights`` arrivals; a top-k report, so the limit is the feature."""
    routes = (completed.where(F.col("arr_delay_min").isNotNull())
              .groupBy("origin_airport_dk", "dest_airport_dk")
              .agg(F.count(F.lit(1)).alias("flights"), _mean("arr_delay_min").alias("avg_arr_delay"))
              .where(F.col("flights") >= min_flights))
    ranked = routes.orderBy(F.col("avg_arr_delay").desc(), "origin_airport_dk", "dest_airport_dk").limit(top)
    w = Window.orderBy(F.col("avg_arr_delay").desc(), "origin_airport_dk", "dest_airport_dk")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank_no"), "origin_airport_dk",
                         "dest_airport_dk", "flights", "avg_arr_delay")


def departures_by_hour(completed: DataFrame) -> DataFrame:
    """Departures per origin and UTC hour.  The aggregate is partial before the
    shuffle, so a hub holding a large share of flights sends only one partial
    row per hour and task."""
    hour = utc_hour(F.col("scheduled_dep_tm"))
    return completed.groupBy("origin_airport_dk", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("departures"), _mean("dep_delay_min").alias("avg_dep_delay"))


def delay_quantiles(stg_flights: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile departure delay per origin.

    Delays are whole minutes from a small range, so the job first counts rows
    per (origin, delay) with a map-side partial aggregate; a hub with a large
    share of the flights costs one small histogram, not one huge task.  Each
    quantile is then the delay holding the rank closest to ``q * n``, found
    with a running count over that histogram, so the result is exact.
    """
    hist = (stg_flights.where(F.col("dep_delay_min").isNotNull())
            .groupBy("origin_airport_dk", "dep_delay_min").agg(F.count(F.lit(1)).alias("__c")))
    by_value = Window.partitionBy("origin_airport_dk").orderBy("dep_delay_min")
    ranked = hist.withColumns({
        "__hi": F.sum("__c").over(by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "__n": F.sum("__c").over(Window.partitionBy("origin_airport_dk")),
    }).withColumn("__lo", F.col("__hi") - F.col("__c") + 1)

    def pick(q: float):
        k = F.least(F.greatest(F.round(F.col("__n") * F.lit(q)), F.lit(1)), F.col("__n"))
        return F.first(F.when((F.col("__lo") <= k) & (k <= F.col("__hi")), F.col("dep_delay_min")),
                       ignorenulls=True)

    names = ["p50", "p90", "p99"]
    return ranked.groupBy("origin_airport_dk").agg(
        F.max("__n").cast("bigint").alias("n"),
        *[pick(q).cast("int").alias(name) for q, name in zip(quantiles, names)])


def active_aircraft(raw_flights: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct tail numbers per carrier and month.

    Uses mergeable HyperLogLog sketches (relative error about 1% at the
    default size), built map-side and merged after the shuffle.
    """
    d = us_date(F.col("flight_dt"))
    rows = raw_flights.where(d.between(F.lit(PERIOD_START), F.lit(PERIOD_END))
                             & (F.col("cancelled_flg") == 0) & F.col("tail_num").isNotNull())
    month = F.trunc(d, "month")
    return rows.groupBy("carrier_code", month.alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "tail_num"), lg_config_k)).cast("double")
        .alias("aircraft_estimate"))


def raw_profile(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per column: rows, exact NULLs and estimated distinct non-NULL values.

    One pass computes every column's NULL count and a mergeable HyperLogLog
    sketch (relative error about 1% at the default size); sketches skip empty
    text, so a character stands before every value.  The wide result is
    then unpivoted into one row per column.
    """
    cols = rows.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_config_k)).alias(f"d{i}"))
    wide = rows.agg(*aggs)
    stack = ", ".join(f"'{c}', n{i}, d{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, nulls, distinct_estimate)",
                           "__rows as rows").select(
        "column_name", F.col("rows").cast("bigint"), F.col("nulls").cast("bigint"),
        F.col("distinct_estimate").cast("double"))


def fact_reconciliation(stg_flights: DataFrame, completed: DataFrame, cancelled: DataFrame,
                        dimension: DataFrame, origins=DEFAULT_ORIGINS) -> DataFrame:
    spark = stg_flights.sparkSession
    wanted = spark.createDataFrame([(o,) for o in origins], "origin_airport_dk string")

    def counted(df: DataFrame, key: str, name: str) -> DataFrame:
        return (df.where(F.col(key).isin(list(origins))).groupBy(F.col(key).alias("origin_airport_dk"))
                .agg(F.count(F.lit(1)).alias(name)))

    out = wanted
    for df, key, name in [(stg_flights, "origin_airport_dk", "staged"),
                          (completed, "origin_airport_dk", "completed"),
                          (cancelled, "origin_airport_dk", "cancelled"),
                          (dimension, "iata_code", "dimension_rows")]:
        out = out.join(F.broadcast(counted(df, key, name)), "origin_airport_dk", "left")
    return out.select("origin_airport_dk", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                            for c in ["staged", "completed", "cancelled", "dimension_rows"]])


def overnight_anomalies(completed: DataFrame) -> DataFrame:
    checks = [("takeoff_before_departure", F.col("wheels_off_tm") < F.col("actual_dep_tm")),
              ("landing_before_takeoff", F.col("wheels_on_tm") < F.col("wheels_off_tm"))]
    flagged = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks])
    return completed.select(
        "carrier_flight_num", "scheduled_dep_tm", "origin_airport_dk",
        F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("anomaly"),
        "actual_dep_tm", "wheels_off_tm", "wheels_on_tm")


def key_violations(stg_flights: DataFrame) -> DataFrame:
    dep = wall_clock_instant(wall_clock("scheduled_dep_tm"), "UTC")
    rows = stg_flights.select("carrier_flight_num", dep.alias("scheduled_dep_tm"), "origin_airport_dk",
                              "carrier_code").dropna(subset=["carrier_flight_num", "scheduled_dep_tm",
                                                             "origin_airport_dk"])
    return (rows.groupBy("carrier_flight_num", "scheduled_dep_tm", "origin_airport_dk")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("carrier_code")).alias("carriers"))
            .where(F.col("rows") > 1))


def origin_lookup(stg_flights: DataFrame, dimension: DataFrame) -> DataFrame:
    dim = dimension.select(
        F.col("iata_code").alias("__code"), F.col("id").alias("airport_id"),
        F.col("name").alias("airport_name"), "icao_code")
    joined = stg_flights.join(dim, stg_flights["origin_airport_dk"] == dim["__code"], "left")
    return joined.select("carrier_flight_num", "flight_date", "scheduled_dep_tm", "origin_airport_dk",
                         "carrier_code", "airport_id", "airport_name", "icao_code")


def unknown_origins(stg_flights: DataFrame, dimension: DataFrame) -> DataFrame:
    codes = (dimension.where(F.col("iata_code").isNotNull())
             .select(F.col("iata_code").alias("origin_airport_dk")).distinct())
    return (stg_flights.join(codes, "origin_airport_dk", "left_anti")
            .groupBy("origin_airport_dk").agg(F.count(F.lit(1)).alias("flights")))


def code_duplicates(dimension: DataFrame) -> DataFrame:
    return (dimension.where(F.col("iata_code").isNotNull()).groupBy("iata_code")
            .agg(F.count(F.lit(1)).alias("airports"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("airports") >= 2))


def station_links(stations: DataFrame, dimension: DataFrame) -> DataFrame:
    dim = dimension.select(F.col("icao_code").alias("__icao"), F.col("id").alias("airport_id"),
                           "iata_code", "name")
    return stations.join(dim, stations["airport_rk"] == dim["__icao"], "left").select(
        "airport_rk", "airport_id", "iata_code", "name")


def departure_weather(completed: DataFrame, history: DataFrame, dimension: DataFrame,
                      extra: Sequence[str] = ()) -> DataFrame:
    """Each completed flight with its origin station's reading in force at the
    scheduled departure (UTC instants equal wall clock), and ``extra`` columns
    of the flight.

    The as-of lookup runs on distinct (station, departure time) pairs, which
    are bounded by stations x minutes of the period however many flights
    there are; the result is joined back by equality.
    """
    stations = (dimension.where(F.col("iata_code").isNotNull()).groupBy("iata_code")
                .agg(F.min("icao_code").alias("airport_rk")))
    flights = (completed.join(stations, completed["origin_airport_dk"] == stations["iata_code"], "left")
               .withColumn("__t", utc_wall(F.col("scheduled_dep_tm"))))
    payload = ["effective_from_dttm", "air_temperature", "wind_speed", "horiz_vision", "description_rain"]
    found = as_of(flights.where(F.col("airport_rk").isNotNull()), history, "airport_rk", "__t",
                  "effective_from_dttm", "effective_to_dttm", payload)
    out = flights.join(found, ["airport_rk", "__t"], "left")
    return out.select("carrier_flight_num", "scheduled_dep_tm", "origin_airport_dk", "airport_rk",
                      "effective_from_dttm", "air_temperature", "wind_speed", "horiz_vision",
                      "description_rain", "dep_delay_min", *extra)


def weather_delay_exposure(dep_weather: DataFrame) -> DataFrame:
    return dep_weather.groupBy("origin_airport_dk", "description_rain").agg(
        F.count(F.lit(1)).alias("flights"), _mean("dep_delay_min").alias("avg_dep_delay"),
        F.count_if(F.col("dep_delay_min") >= 15).alias("delayed_15"))


def route_delay_by_weather(dep_weather: DataFrame) -> DataFrame:
    """Arrival delay per route and present-weather text at departure.

    A NULL destination and a NULL text are groups of their own.
    """
    return dep_weather.groupBy("origin_airport_dk", "dest_airport_dk", "description_rain").agg(
        F.count(F.lit(1)).alias("flights"), _mean("arr_delay_min").alias("avg_arr_delay"),
        F.count_if(F.col("arr_delay_min") >= 15).alias("arrived_late_15"))


def cancellations_by_weather(completed: DataFrame, cancelled: DataFrame, history: DataFrame, dimension: DataFrame) -> DataFrame:
    """How often flights were cancelled, per origin and present-weather text.

    The weather is the origin station's reading in force at the scheduled
    departure; flights without one form a group of their own.
    """
    columns = ["carrier_flight_num", "origin_airport_dk", "scheduled_dep_tm", "dep_delay_min", "cancelled", "cancellation_reason"]
    done = completed.withColumns({"cancelled": F.lit(False), "cancellation_reason": F.lit(None).cast("string")})
    dropped = cancelled.withColumns({"cancelled": F.lit(True), "dep_delay_min": F.lit(None).cast("int"),
                                     "scheduled_dep_tm": wall_clock_instant(F.col("scheduled_dep_tm"), "UTC")})
    flights = departure_weather(done.select(columns).unionByName(dropped.select(columns)), history, dimension, columns[-2:])
    sums = flights.groupBy("origin_airport_dk", "description_rain").agg(
        F.count("*").alias("flights"), F.count_if("cancelled").alias("cancelled"),
        F.count_if(F.col("cancelled") & (F.col("cancellation_reason") == "Weather")).alias("weather_cancelled"))
    return sums.withColumn("cancelled_share", F.col("cancelled") / F.col("flights"))


DELAY_CAUSES = {"Carrier": "carrier_delay_min", "Weather": "weather_delay_min",
                "National Air System": "nas_delay_min", "Security": "security_delay_min",
                "Late Aircraft": "late_aircraft_min"}


def delay_causes(completed: DataFrame) -> DataFrame:
    """Delay minutes of each cause per origin and month, and their share.

    Every origin and month with a flight has a row for each cause; the share
    is NULL where no cause brought a minute.
    """
    totals = completed.groupBy("origin_airport_dk", F.trunc("flight_date", "month").alias("month")).agg(
        F.array(*[F.struct(F.lit(cause).alias("cause"), F.count_if(F.col(c) > 0).alias("delayed_flights"),
                           F.sum(F.col(c).cast("bigint")).alias("minutes"))
                  for cause, c in DELAY_CAUSES.items()]).alias("causes"),
        F.sum(sum((F.col(c).cast("bigint") for c in DELAY_CAUSES.values()), F.lit(0))).alias("total"))
    return totals.select("origin_airport_dk", "month", "total", F.inline("causes")).select(
        "origin_airport_dk", "month", "cause", "delayed_flights", "minutes",
        F.try_divide(F.col("minutes").cast("double"), F.col("total").cast("double")).alias("share"))


def carrier_monthly_cancellations(stg_flights: DataFrame) -> DataFrame:
    """Per carrier and month of the flight date, over every origin: staged
    flights, cancelled ones and the cancelled share."""
    agg = stg_flights.groupBy("carrier_code", F.trunc("flight_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.col("cancelled_flag")).alias("cancelled"))
    return agg.withColumn("cancelled_share", F.col("cancelled") / F.col("flights"))

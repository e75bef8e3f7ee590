"""Named warehouse jobs over a folder of landing tables.

Each function takes ``(spark, folder)``: the folder holds the landing tables
``flight_rows``, ``flight_files``, ``weather_lines`` and
``airport_directory`` as Parquet.  Jobs that publish a table write it to the
warehouse under the session's shared folder (``spark.checkpoint.dir``) and
return the published rows; reports and marts return their DataFrame.
Load time, period, origins and time zone use the defaults below.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.loadtime import DEFAULT_LOAD_TIME
from skyledger.operators.checks import require_unique
from skyledger.plans import airport_days, facts, forecast, geography, incremental, marts, network, quality, refresh, staging, weather
from skyledger.plans.refresh import Landing, Options
from skyledger.schemas import FLIGHT_FACT_KEY, TABLE_TEXT_LIMITS
from skyledger.sources import flight_files, weather_files
from skyledger.sources.airports import raw_airports
from skyledger.sources.tables import Warehouse, shared_dir

# Delivery cutoff that splits the monthly files into a first load and a
# later one, for the incremental jobs.
ARRIVAL_CUTOFF = datetime(2024, 5, 31, tzinfo=timezone.utc)
SECOND_LOAD_TIME = datetime(2024, 7, 16, 6, 0, 0, tzinfo=timezone.utc)
# Share of each weather file loaded before the rest is merged in.
MERGE_CUTOFF_SHARE = 0.75
# A month that is rebuilt after files delivered past the cutoff brought more of it.
BACKFILL_CUTOFF = datetime(2024, 5, 1, tzinfo=timezone.utc)
BACKFILL_MONTH = "2024-03"
# Flights before this date teach the delay model, the others are predicted.
LEARN_BEFORE = date(2024, 5, 1)


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of a landing folder; every folder has its own."""
    name = hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, f"{shared_dir(spark)}/skyledger-warehouse/{name}")


def _land(spark: SparkSession, folder: str) -> Landing:
    return Landing.from_folder(spark, folder)


# ---------------------------------------------------------------- chains

def _raw_flights(land: Landing, processed_at=DEFAULT_LOAD_TIME) -> DataFrame:
    return flight_files.ingest_flight_lines(land.flight_rows, land.flight_files, processed_at)


def _stg_flights(land: Landing) -> DataFrame:
    return staging.stage_flights(_raw_flights(land), processed_at=DEFAULT_LOAD_TIME)


def _dimension(land: Landing) -> DataFrame:
    return staging.publish_airport_dimension(staging.stage_airports(raw_airports(land.airport_directory)))


def _stg_weather(land: Landing) -> DataFrame:
    return staging.stage_weather(weather_files.typed_weather_lines(land.weather_lines))


def _history(land: Landing) -> DataFrame:
    return weather.build_weather_history(_stg_weather(land), DEFAULT_LOAD_TIME)


def _completed(land: Landing, origins=facts.DEFAULT_ORIGINS, tz="UTC", zero_small_minutes=False) -> DataFrame:
    return facts.completed_flights(_stg_flights(land), _dimension(land), origins, tz, DEFAULT_LOAD_TIME,
                                   zero_small_minutes)


def _cancelled(land: Landing, origins=facts.DEFAULT_ORIGINS, zero_small_minutes=False) -> DataFrame:
    return facts.cancelled_flights(_stg_flights(land), _dimension(land), origins, DEFAULT_LOAD_TIME,
                                   zero_small_minutes)


def _unique(df: DataFrame) -> None:
    require_unique(df, FLIGHT_FACT_KEY, "flight_fact_unique_key")


def _publish(spark, folder, df: DataFrame, layer: str, table: str, checks=()) -> DataFrame:
    return warehouse(spark, folder).refresh(df, layer, table, checks, lengths=TABLE_TEXT_LIMITS.get(table, {}))


def _written(spark, folder, df: DataFrame, table: str) -> DataFrame:
    """``df`` written once, for jobs that read it several times."""
    return warehouse(spark, folder).refresh(df, "work", table)


# ---------------------------------------------------------------- ingest

def ingest_airport_directory(spark, folder):
    return _publish(spark, folder, raw_airports(_land(spark, folder).airport_directory), "raw", "raw_airports")


def ingest_weather_files(spark, folder):
    return _publish(spark, folder, weather_files.typed_weather_lines(_land(spark, folder).weather_lines),
                    "raw", "raw_weather")


def ingest_flight_files(spark, folder):
    land = _land(spark, folder)
    wh = warehouse(spark, folder)
    report = refresh.write_flight_load_report(wh, land)
    raw = flight_files.ingest_flight_lines(land.flight_rows, land.flight_files, DEFAULT_LOAD_TIME,
                                           report=report)
    return wh.refresh(raw, "raw", "raw_flights")


def flight_load_report(spark, folder):
    land = _land(spark, folder)
    return flight_files.file_load_report(land.flight_rows, land.flight_files)


def weather_load_report(spark, folder):
    return weather_files.weather_load_report(_land(spark, folder).weather_lines)


def flight_line_errors(spark, folder):
    return flight_files.flight_line_errors(_land(spark, folder).flight_rows)


def weather_line_errors(spark, folder):
    return weather_files.weather_line_errors(_land(spark, folder).weather_lines)


def resume_flight_ingest(spark, folder):
    """First load the files delivered by the cutoff, then resume with the rest."""
    land = _land(spark, folder)
    wh = warehouse(spark, folder)
    table = f"raw_flights_resume_{datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    incremental.resume_flight_ingest(wh, land.flight_rows, land.flight_files, DEFAULT_LOAD_TIME,
                                     ARRIVAL_CUTOFF, table=table)
    incremental.resume_flight_ingest(wh, land.flight_rows, land.flight_files, SECOND_LOAD_TIME,
                                     None, table=table)
    return incremental.resume_flight_ingest(wh, land.flight_rows, land.flight_files, SECOND_LOAD_TIME,
                                            None, table=table)


# ---------------------------------------------------------------- staging

def stage_airports(spark, folder):
    return _publish(spark, folder, staging.stage_airports(raw_airports(_land(spark, folder).airport_directory)),
                    "stg", "stg_airports")


def publish_airport_dimension(spark, folder):
    return _publish(spark, folder, _dimension(_land(spark, folder)), "dds_dict", "dict_airports")


def stage_weather(spark, folder):
    return _publish(spark, folder, _stg_weather(_land(spark, folder)), "stg", "stg_weather")


def stage_flights(spark, folder):
    return _publish(spark, folder, _stg_flights(_land(spark, folder)), "stg", "stg_flights")


# ---------------------------------------------------------------- facts

def build_completed_flights(spark, folder):
    return _publish(spark, folder, _completed(_land(spark, folder)), "dds", "completed_flights", [_unique])


def build_cancelled_flights(spark, folder):
    return _publish(spark, folder, _cancelled(_land(spark, folder)), "dds", "cancelled_flights", [_unique])


def completed_flights_mountain_time(spark, folder):
    return _publish(spark, folder, _completed(_land(spark, folder), tz="America/Denver"),
                    "dds", "completed_flights_mountain", [_unique])


def completed_flights_zero_small_minutes(spark, folder):
    return _publish(spark, folder, _completed(_land(spark, folder), zero_small_minutes=True),
                    "dds", "completed_flights_zero_small_minutes", [_unique])


def cancelled_flights_zero_small_minutes(spark, folder):
    return _publish(spark, folder, _cancelled(_land(spark, folder), zero_small_minutes=True),
                    "dds", "cancelled_flights_zero_small_minutes", [_unique])


def _all_origins(spark, folder, rows: DataFrame, table: str) -> DataFrame:
    """Write the candidates once with their key-copy counts, then publish the
    unique-key rows and quarantine the rest by filtering the written table."""
    wh = warehouse(spark, folder)
    staged = wh.refresh(facts.count_key_copies(rows), "work", f"{table}_candidates")
    wh.refresh(staged.where(F.col("key_copies") > 1), "quarantine", f"{table}_repeated_keys")
    return wh.refresh(staged.where(F.col("key_copies") == 1).drop("key_copies"), "dds", table, [_unique])


def completed_flights_all_origins(spark, folder):
    return _all_origins(spark, folder, _completed(_land(spark, folder), origins=None), "completed_flights_all_origins")


def cancelled_flights_all_origins(spark, folder):
    return _all_origins(spark, folder, _cancelled(_land(spark, folder), origins=None), "cancelled_flights_all_origins")


def _completed_all_origins_rows(land: Landing) -> DataFrame:
    kept, _ = facts.split_repeated_keys(_completed(land, origins=None))
    return kept


def upsert_flight_facts(spark, folder):
    """Build facts from files delivered by the cutoff, then upsert the rest."""
    land = _land(spark, folder)
    wh = warehouse(spark, folder)
    dim = _dimension(land)
    early = incremental.files_arrived_by(land.flight_files, ARRIVAL_CUTOFF)
    late = land.flight_files.join(early.select("source_file"), "source_file", "left_anti")

    def facts_of(files: DataFrame, processed_at) -> DataFrame:
        raw = flight_files.ingest_flight_lines(land.flight_rows, land.flight_files, processed_at,
                                               only_files=files)
        return facts.completed_flights(staging.stage_flights(raw, processed_at=processed_at), dim,
                                       processed_at=processed_at)

    table = "completed_flights_upserted"
    incremental.publish_by_month(wh, facts_of(early, DEFAULT_LOAD_TIME), "dds", table)
    return incremental.checked_upsert(wh, facts_of(late, SECOND_LOAD_TIME), "dds", table)


def backfill_flight_month(spark, folder):
    """Facts of the files delivered by the cutoff, then one month rebuilt from all files."""
    land = _land(spark, folder)
    wh = warehouse(spark, folder)
    dim = _dimension(land)

    def facts_of(files: DataFrame | None, processed_at) -> DataFrame:
        raw = flight_files.ingest_flight_lines(land.flight_rows, land.flight_files, processed_at, only_files=files)
        return facts.completed_flights(staging.stage_flights(raw, processed_at=processed_at), dim, processed_at=processed_at)

    table = ("dds", "completed_flights_backfilled")
    incremental.publish_by_month(wh, facts_of(incremental.files_arrived_by(land.flight_files, BACKFILL_CUTOFF), DEFAULT_LOAD_TIME), *table)
    return incremental.backfill_month(wh, facts_of(None, SECOND_LOAD_TIME), *table, BACKFILL_MONTH)


def refresh_layer_table(spark, folder):
    wh = warehouse(spark, folder)
    wh.ensure_layer("dds")
    return wh.refresh(_completed(_land(spark, folder)), "dds", "completed_flights", [_unique])


# ---------------------------------------------------------------- flight reports

def flights_origin_lookup(spark, folder):
    land = _land(spark, folder)
    return marts.origin_lookup(_stg_flights(land), _dimension(land))


def flight_key_violations(spark, folder):
    return marts.key_violations(_stg_flights(_land(spark, folder)))


def flights_unknown_origins(spark, folder):
    land = _land(spark, folder)
    return marts.unknown_origins(_stg_flights(land), _dimension(land))


def fact_reconciliation(spark, folder):
    dim = _dimension(_land(spark, folder))
    staged = _written(spark, folder, _stg_flights(_land(spark, folder)), "staged_for_reconciliation")
    return marts.fact_reconciliation(staged, facts.completed_flights(staged, dim, processed_at=DEFAULT_LOAD_TIME),
                                     facts.cancelled_flights(staged, dim, processed_at=DEFAULT_LOAD_TIME), dim)


def daily_origin_delays(spark, folder):
    return marts.daily_origin_delays(_completed(_land(spark, folder)))


def cancellation_summary(spark, folder):
    return marts.cancellation_summary(_cancelled(_land(spark, folder)))


def carrier_punctuality(spark, folder):
    return marts.carrier_punctuality(_completed(_land(spark, folder)))


def worst_routes_top20(spark, folder):
    return marts.worst_routes(_completed_all_origins_rows(_land(spark, folder)))


def hub_departures_by_hour(spark, folder):
    return marts.departures_by_hour(_completed_all_origins_rows(_land(spark, folder)))


def delay_quantiles(spark, folder):
    return marts.delay_quantiles(_stg_flights(_land(spark, folder)))


def active_aircraft_estimate(spark, folder):
    return marts.active_aircraft(_raw_flights(_land(spark, folder)))


def raw_flight_profile(spark, folder):
    return marts.raw_profile(_land(spark, folder).flight_rows)


def overnight_time_anomalies(spark, folder):
    return marts.overnight_anomalies(_completed(_land(spark, folder)))


def departure_weather(spark, folder, extra=()):
    land = _land(spark, folder)
    return marts.departure_weather(_written(spark, folder, _completed(land), "departures"),
                                   _written(spark, folder, _history(land), "departure_readings"),
                                   _dimension(land), extra)


def weather_delay_exposure(spark, folder):
    return marts.weather_delay_exposure(departure_weather(spark, folder))


def route_delay_by_weather(spark, folder):
    return marts.route_delay_by_weather(departure_weather(spark, folder, ["dest_airport_dk", "arr_delay_min"]))


def delay_cause_report(spark, folder):
    return marts.delay_causes(_completed_all_origins_rows(_land(spark, folder)))


def knock_on_delays(spark, folder):
    return network.knock_on_chains(_raw_flights(_land(spark, folder)))


def shortest_air_routes(spark, folder):
    return network.shortest_routes(_stg_flights(_land(spark, folder)))


def add_missing_airports(spark, folder):
    """Staged airports, then a placeholder for every code that only flights have."""
    land = _land(spark, folder)
    wh = warehouse(spark, folder)
    wh.refresh(staging.stage_airports(raw_airports(land.airport_directory)), "stg", "stg_airports_complete")
    return incremental.add_missing_airports(wh, _stg_flights(land), "stg", "stg_airports_complete")


def cross_file_repeats(spark, folder):
    return quality.cross_file_repeats(_raw_flights(_land(spark, folder)))


def flight_repeated_lines(spark, folder):
    return quality.repeated_lines(_raw_flights(_land(spark, folder)))


def flights_outside_period(spark, folder):
    land = _land(spark, folder)
    return quality.outside_period(land.flight_rows, land.flight_files)


def flight_late_lines(spark, folder):
    land = _land(spark, folder)
    return quality.late_lines(land.flight_rows, land.flight_files)


def flight_clock_errors(spark, folder):
    land = _land(spark, folder)
    return quality.clock_errors(land.flight_rows, land.flight_files)


def ambiguous_cancellation_flags(spark, folder):
    land = _land(spark, folder)
    return quality.ambiguous_cancellations(land.flight_rows, land.flight_files)


# ---------------------------------------------------------------- airports

def airport_code_duplicates(spark, folder):
    return marts.code_duplicates(_dimension(_land(spark, folder)))


def station_airport_links(spark, folder):
    land = _land(spark, folder)
    stations = land.weather_lines.select(
        weather_files.station_of(F.col("station_file")).alias("airport_rk")).distinct()
    return marts.station_links(stations, _dimension(land))


# ---------------------------------------------------------------- weather

def build_weather_history(spark, folder):
    checks = [refresh._history_keys]
    return _publish(spark, folder, _history(_land(spark, folder)), "dds", "weather_history", checks)


def weather_row_hash_keys(spark, folder):
    return weather.row_hash_keys(_stg_weather(_land(spark, folder)), DEFAULT_LOAD_TIME)


def weather_current_readings(spark, folder):
    return weather.current_readings(_history(_land(spark, folder)))


def weather_history_checks(spark, folder):
    return weather.history_checks(weather.build_weather_history(
        _stg_weather(_land(spark, folder)), DEFAULT_LOAD_TIME, strict=False))


def weather_change_history(spark, folder):
    return weather.change_history(_stg_weather(_land(spark, folder)), DEFAULT_LOAD_TIME)


def weather_in_force_hourly(spark, folder):
    return weather.in_force_hourly(_written(spark, folder, _history(_land(spark, folder)), "hourly_readings"))


def weather_time_conflicts(spark, folder):
    return weather.time_conflicts(_stg_weather(_land(spark, folder)))


def weather_repeated_readings(spark, folder):
    land = _land(spark, folder)
    return quality.weather_repeats(land.weather_lines, _stg_weather(land))


def daily_station_weather(spark, folder):
    return weather.daily_station_weather(_stg_weather(_land(spark, folder)))


def merge_weather_history(spark, folder):
    """Build the history from the first lines of each file, then merge the rest."""
    land = _land(spark, folder)
    wh = warehouse(spark, folder)
    lines = land.weather_lines
    last = lines.groupBy("station_file").agg(F.max("line_no").alias("__last"))
    cut = lines.join(last, "station_file").withColumn(
        "__early", F.col("line_no") <= F.floor(F.col("__last") * MERGE_CUTOFF_SHARE))
    early = cut.where("__early").drop("__last", "__early")
    late = cut.where("not __early").drop("__last", "__early")
    table = ("work", f"weather_versions_merge_{datetime.now().strftime('%Y%m%d%H%M%S%f')}")
    for part, processed_at in ((early, DEFAULT_LOAD_TIME), (late, SECOND_LOAD_TIME)):
        merged = incremental.merge_readings(wh, staging.stage_weather(weather_files.typed_weather_lines(part)), *table, processed_at)
    return weather.history_rows(merged)


# ---------------------------------------------------------------- refresh runs

def refresh_warehouse(spark, folder):
    return refresh.refresh_warehouse(warehouse(spark, folder), _land(spark, folder), Options(DEFAULT_LOAD_TIME))


def refresh_weather_branch(spark, folder):
    return refresh.refresh_weather_branch(warehouse(spark, folder), _land(spark, folder), Options(DEFAULT_LOAD_TIME))


def refresh_flight_branch(spark, folder):
    return refresh.refresh_flight_branch(warehouse(spark, folder), _land(spark, folder), Options(DEFAULT_LOAD_TIME))


def restart_warehouse_refresh(spark, folder):
    """A run that stopped after the raw and staging layers, then restarted."""
    wh = warehouse(spark, folder)
    land = _land(spark, folder)
    run_id = f"refresh-{datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    opts = Options(DEFAULT_LOAD_TIME)
    first_part = refresh.ALL_TABLES[:6]
    refresh.run_refresh(wh, land, first_part, opts, run_id)
    refresh.refresh_warehouse(wh, land, opts, run_id)
    return refresh.refresh_warehouse(wh, land, opts, run_id)


def weather_reading_gaps(spark, folder):
    return weather.reading_gaps(_stg_weather(_land(spark, folder)))


def carrier_monthly_cancellations(spark, folder):
    return marts.carrier_monthly_cancellations(_stg_flights(_land(spark, folder)))


def expire_table_versions(spark, folder, keep=2):
    """Refresh all tables three times in a warehouse of their own, then free what only old versions used."""
    wh = Warehouse(spark, f"{warehouse(spark, folder).root}/expiry-{uuid.uuid4().hex}")
    land = _land(spark, folder)
    for _ in range(3):
        report = refresh.refresh_warehouse(wh, land, Options(DEFAULT_LOAD_TIME))
    return refresh.expire_versions(wh, report, keep)


# ---------------------------------------------------------------- network, places and forecasts

def nearest_weather_stations(spark, folder):
    land = _land(spark, folder)
    stations = land.weather_lines.select(weather_files.station_of(F.col("station_file")).alias("airport_rk"))
    return geography.nearest_stations(land.airport_directory, stations)


def predict_arrival_delays(spark, folder):
    """Learn from the flights before a date and predict the arrival delay of all others."""
    flights = completed_flights_all_origins(spark, folder)
    model = f"{warehouse(spark, folder).root}/models/arrival-delay-{uuid.uuid4().hex}"
    past = F.coalesce(F.col("flight_date") < F.lit(LEARN_BEFORE), F.lit(False))
    forecast.learn_arrival_delays(flights.where(past), model)
    return forecast.predict_arrival_delays(flights.where(~past), model)


def earliest_arrivals(spark, folder):
    return network.earliest_arrivals(_raw_flights(_land(spark, folder)))


def delay_spreading_airports(spark, folder):
    return network.delay_spreaders(_stg_flights(_land(spark, folder)))


def peak_aircraft_on_ground(spark, folder):
    return airport_days.most_at_once(airport_days.ground_stays(airport_days.flown_legs(_raw_flights(_land(spark, folder)))))


def airports_late_together(spark, folder):
    return airport_days.airports_late_together(_stg_flights(_land(spark, folder)))


def cancellations_by_weather(spark, folder):
    land = _land(spark, folder)
    staged, dim = _written(spark, folder, _stg_flights(land), "flights_for_cancellations"), _dimension(land)
    return marts.cancellations_by_weather(
        facts.completed_flights(staged, dim, processed_at=DEFAULT_LOAD_TIME), facts.cancelled_flights(staged, dim, processed_at=DEFAULT_LOAD_TIME),
        _written(spark, folder, _history(land), "cancellation_readings"), dim)


def refresh_marts(spark, folder):
    """Build eight reports from one state of the data and publish them together in layer ``dm``."""
    land = _land(spark, folder)
    wh, dim = warehouse(spark, folder), _dimension(land)
    staged = _written(spark, folder, _stg_flights(land), "mart_flights")
    readings = _written(spark, folder, _stg_weather(land), "mart_weather")
    history = _written(spark, folder, weather.build_weather_history(readings, DEFAULT_LOAD_TIME), "mart_readings")
    completed = _written(spark, folder, facts.completed_flights(staged, dim, processed_at=DEFAULT_LOAD_TIME), "mart_completed")
    cancelled = facts.cancelled_flights(staged, dim, processed_at=DEFAULT_LOAD_TIME)
    everywhere, _ = facts.split_repeated_keys(facts.completed_flights(staged, dim, None, processed_at=DEFAULT_LOAD_TIME))
    departures = _written(spark, folder, marts.departure_weather(completed, history, dim, ["dest_airport_dk", "arr_delay_min"]), "mart_departures")
    written = wh.refresh_together({
        "daily_origin_delays": marts.daily_origin_delays(completed),
        "cancellation_summary": marts.cancellation_summary(cancelled),
        "carrier_punctuality": marts.carrier_punctuality(completed),
        "delay_cause_report": marts.delay_causes(everywhere),
        "weather_delay_exposure": marts.weather_delay_exposure(departures),
        "route_delay_by_weather": marts.route_delay_by_weather(departures),
        "cancellations_by_weather": marts.cancellations_by_weather(completed, cancelled, history, dim),
        "daily_station_weather": weather.daily_station_weather(readings),
    }, "dm")
    return spark.createDataFrame([(name, rows.count()) for name, rows in written.items()], "table_name string, row_count bigint")


def recover_rejected_flights(spark, folder):
    """Stage the flights of the loaded files, then add the good lines of the rejected ones."""
    land = _land(spark, folder)
    wh = warehouse(spark, folder)
    table = ("stg", "stg_flights_recovered")
    wh.refresh(_stg_flights(land), *table, lengths=TABLE_TEXT_LIMITS["stg_flights"])
    return incremental.recover_rejected_lines(wh, land.flight_rows, land.flight_files, SECOND_LOAD_TIME, *table)

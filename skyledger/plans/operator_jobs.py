"""Each building-block operator applied on its own to the landing tables.

These jobs run one operator over whole tables at the place the warehouse
uses it (e.g. the origin filter over staged flights), so each operator can be
checked and timed in isolation.  Each takes ``(spark, folder)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.codes import CANCELLATION_REASONS, UNKNOWN_REASON
from skyledger.functions.loadtime import DEFAULT_LOAD_TIME, instant_literal
from skyledger.operators import checks, columns, history, joins, transforms
from skyledger.plans import catalog, facts
from skyledger.plans.catalog import _dimension, _land, _raw_flights, _stg_flights, _stg_weather, warehouse
from skyledger.plans.staging import PERIOD_END, PERIOD_START
from skyledger.schemas import (
    DELAY_CAUSE_COLUMNS, FLIGHT_FACT_KEY, FLIGHT_TEXT_LIMITS, STAGED_AIRPORT_COLUMNS, WEATHER_MEASURES,
)
from skyledger.sources.airports import raw_airports
from skyledger.sources.weather_files import typed_weather_lines

AIRPORT_RENAMES = {c: c for c in STAGED_AIRPORT_COLUMNS}


def _staged_values(spark, folder) -> DataFrame:
    from skyledger.plans.staging import staged_flight_values
    return staged_flight_values(_raw_flights(_land(spark, folder))).distinct()


# ---------------------------------------------------------------- sinks

def refresh_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the airport dimension after its checks, and read it back."""
    from skyledger.sources.tables import refresh_table as replace
    return replace(warehouse(spark, folder), _dimension(_land(spark, folder)), "dds_dict", "dict_airports")


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Append staged airports to a fresh table by column list; return the table."""
    from skyledger.sources.tables import insert_select as insert
    wh = warehouse(spark, folder)
    table = f"stg_airports_inserted_{datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    staged = raw_airports(_land(spark, folder).airport_directory).select(*STAGED_AIRPORT_COLUMNS).distinct()
    insert(wh, staged, "stg", table, columns=STAGED_AIRPORT_COLUMNS)
    return wh.read("stg", table)


# ---------------------------------------------------------------- projections and filters

def project_rename(spark, folder):
    """Raw flights to the staged names: 30 fields to the 17 the facts use."""
    raw = _raw_flights(_land(spark, folder))
    return transforms.project_rename(raw, {
        "carrier_flight_num": "carrier_flight_num", "flight_dt": "flight_dt",
        "scheduled_dep_tm": "scheduled_dep_tm", "actual_dep_tm": "actual_dep_tm",
        "origin_airport_dk": "origin_code", "dest_airport_dk": "dest_code", "carrier_code": "carrier_code",
        "distance_miles": "distance", "dep_delay_min": "dep_delay_min", "arr_delay_min": "arr_delay_min",
        **{c: c for c in DELAY_CAUSE_COLUMNS}, "wheels_off_tm": "wheels_off_tm", "wheels_on_tm": "wheels_on_tm",
        "cancelled_flg": "cancelled_flg", "cancellation_code": "cancellation_code"})


def conform_types(spark, folder):
    """Distinct staged values converted to the staged-flights column types."""
    values = _staged_values(spark, folder)
    target = _stg_flights(_land(spark, folder)).drop("flight_id", "processed_dttm").schema
    return columns.conform_types(values, target, FLIGHT_TEXT_LIMITS)


def apply_defaults(spark, folder):
    """Staged rows without id and load time get their declared defaults."""
    rows = _stg_flights(_land(spark, folder)).drop("flight_id", "processed_dttm")
    return transforms.apply_defaults(rows, {"flight_id": F.expr("uuid()"),
                                            "processed_dttm": instant_literal(DEFAULT_LOAD_TIME)})


def filter_date_range(spark, folder):
    raw = columns.normalize_dates(_raw_flights(_land(spark, folder)), "flight_dt", "flight_date")
    return transforms.filter_date_range(raw, "flight_date", PERIOD_START, PERIOD_END)


def filter_in_list(spark, folder):
    return transforms.filter_in_list(_stg_flights(_land(spark, folder)), "origin_airport_dk",
                                     facts.DEFAULT_ORIGINS)


def split_by_flag(spark, folder):
    """Staged flights routed by their cancelled flag, tagged with the side."""
    yes, no = transforms.split_by_flag(_stg_flights(_land(spark, folder)), "cancelled_flag")
    return yes.withColumn("side", F.lit("true")).unionByName(no.withColumn("side", F.lit("false")))


def numeric_to_flag(spark, folder):
    raw = _raw_flights(_land(spark, folder)).select("source_file", "line_no", "cancelled_flg")
    return transforms.numeric_to_flag(raw, "cancelled_flg", "cancelled_flag")


def fill_nulls(spark, folder):
    return transforms.fill_nulls(_stg_flights(_land(spark, folder)), {c: 0 for c in DELAY_CAUSE_COLUMNS})


def decode_codes(spark, folder):
    cancelled = _stg_flights(_land(spark, folder)).where(F.col("cancelled_flag"))
    return columns.decode_codes(cancelled, "cancellation_code", CANCELLATION_REASONS, UNKNOWN_REASON,
                                "cancellation_reason")


def tag_constants(spark, folder):
    return transforms.tag_constants(_stg_weather(_land(spark, folder)),
                                    {"is_current_flg": True, "is_deleted_flg": False})


def stamp_load_time(spark, folder):
    return transforms.stamp_load_time(_stg_weather(_land(spark, folder)), DEFAULT_LOAD_TIME)


# ---------------------------------------------------------------- joins, aggregates, checks

def left_lookup(spark, folder):
    land = _land(spark, folder)
    return joins.left_lookup(_stg_flights(land), _dimension(land), "origin_airport_dk", "iata_code",
                             {"airport_id": "id", "airport_name": "name", "icao_code": "icao_code"})


def distinct_rows(spark, folder):
    return transforms.distinct_rows(raw_airports(_land(spark, folder).airport_directory),
                                    STAGED_AIRPORT_COLUMNS)


def check_unique(spark, folder):
    """Repeated fact keys among all completed departures (before any check)."""
    return checks.check_unique(catalog._completed(_land(spark, folder), origins=None), FLIGHT_FACT_KEY)


def check_not_null(spark, folder):
    return checks.check_not_null(catalog._history(_land(spark, folder)), ["hash_key", "effective_from_dttm"])


STATION_GROUPS = 4


def union_all(spark, folder):
    """Staged weather split into station groups and stacked back into one table."""
    stg = catalog._written(spark, folder, _stg_weather(_land(spark, folder)), "staged_for_union")
    group = F.pmod(F.hash("airport_rk"), F.lit(STATION_GROUPS))
    return transforms.union_all(*[stg.where(group == g) for g in range(STATION_GROUPS)])


# ---------------------------------------------------------------- windows

def validity_intervals(spark, folder):
    return history.validity_intervals(_stg_weather(_land(spark, folder)), ["airport_rk"], "local_time",
                                      WEATHER_MEASURES)


def flag_current(spark, folder):
    intervals = validity_intervals(spark, folder)
    return history.flag_current(intervals, "effective_to_dttm")


# ---------------------------------------------------------------- scalar functions

def normalize_dates(spark, folder):
    raw = _raw_flights(_land(spark, folder)).select("source_file", "line_no", "flight_dt")
    return columns.normalize_dates(raw, "flight_dt", "flight_date")


def normalize_timestamps(spark, folder):
    raw = typed_weather_lines(_land(spark, folder).weather_lines).select("airport_rk", "line_no", "local_time")
    return columns.normalize_timestamps(raw, "local_time", "local_ts")


def text_to_int(spark, folder):
    raw = filter_date_range(spark, folder).select(
        "source_file", "line_no", "scheduled_dep_tm", "actual_dep_tm", "wheels_off_tm", "wheels_on_tm")
    return columns.text_to_int(raw, ["scheduled_dep_tm", "actual_dep_tm", "wheels_off_tm", "wheels_on_tm"])


def hhmm_to_timestamp(spark, folder):
    stg = _stg_flights(_land(spark, folder)).where(~F.col("cancelled_flag"))
    cols = {f"{c}_wall": c for c in ["scheduled_dep_tm", "actual_dep_tm", "wheels_off_tm", "wheels_on_tm"]}
    return columns.hhmm_to_timestamp(stg.select("flight_id", "flight_date", *cols.values()), "flight_date", cols)


def localize_timestamps(spark, folder):
    walls = hhmm_to_timestamp(spark, folder)
    cols = [c for c in walls.columns if c.endswith("_wall")]
    return columns.localize_timestamps(walls, cols, "America/Denver")


def row_hash(spark, folder):
    v = history.validity_intervals(_stg_weather(_land(spark, folder)), ["airport_rk"], "local_time",
                                   WEATHER_MEASURES)
    return columns.row_hash(v, ["airport_rk", *WEATHER_MEASURES, "effective_from_dttm", "effective_to_dttm"])


def surrogate_key(spark, folder):
    return transforms.surrogate_key(_stg_weather(_land(spark, folder)), "reading_id")

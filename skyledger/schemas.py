"""Declared layouts of every warehouse table.

Raw tables bind source fields by position, so the field order below is the
file order.  Staged and published tables carry length limits for text
columns (checked before writing) and their unique keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- flights

# The thirty fields of a monthly on-time flight file, in file order, with the
# type each one is loaded as.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("flight_dt", T.StringType()),
    ("carrier_code", T.StringType()),
    ("tail_num", T.StringType()),
    ("carrier_flight_num", T.StringType()),
    ("origin_code", T.StringType()),
    ("origin_city_name", T.StringType()),
    ("dest_code", T.StringType()),
    ("dest_city_name", T.StringType()),
    ("scheduled_dep_tm", T.StringType()),
    ("actual_dep_tm", T.StringType()),
    ("dep_delay_min", T.DoubleType()),
    ("dep_delay_group_num", T.DoubleType()),
    ("wheels_off_tm", T.StringType()),
    ("wheels_on_tm", T.StringType()),
    ("scheduled_arr_tm", T.StringType()),
    ("actual_arr_tm", T.StringType()),
    ("arr_delay_min", T.DoubleType()),
    ("arr_delay_group_num", T.DoubleType()),
    ("cancelled_flg", T.DoubleType()),
    ("cancellation_code", T.StringType()),
    ("flights_cnt", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("distance_group_num", T.DoubleType()),
    ("carrier_delay_min", T.DoubleType()),
    ("weather_delay_min", T.DoubleType()),
    ("nas_delay_min", T.DoubleType()),
    ("security_delay_min", T.DoubleType()),
    ("late_aircraft_delay_min", T.DoubleType()),
]
FLIGHT_FIELD_NAMES = [n for n, _ in FLIGHT_FIELDS]
FLIGHT_INT_FIELDS = [n for n, t in FLIGHT_FIELDS if isinstance(t, T.IntegerType)]
FLIGHT_DOUBLE_FIELDS = [n for n, t in FLIGHT_FIELDS if isinstance(t, T.DoubleType)]
FLIGHT_CLOCK_FIELDS = ["scheduled_dep_tm", "actual_dep_tm", "wheels_off_tm", "wheels_on_tm"]

RAW_FLIGHTS = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, t) for n, t in FLIGHT_FIELDS]
    + [T.StructField("processed_dttm", T.TimestampType())]
)

# Staged flight columns (target name -> raw source column), in table order.
STAGED_FLIGHT_SOURCES: list[tuple[str, str]] = [
    ("carrier_flight_num", "carrier_flight_num"),
    ("flight_date", "flight_date"),
    ("scheduled_dep_tm", "scheduled_dep_tm"),
    ("actual_dep_tm", "actual_dep_tm"),
    ("origin_airport_dk", "origin_code"),
    ("dest_airport_dk", "dest_code"),
    ("carrier_code", "carrier_code"),
    ("distance_miles", "distance"),
    ("dep_delay_min", "dep_delay_min"),
    ("arr_delay_min", "arr_delay_min"),
    ("carrier_delay_min", "carrier_delay_min"),
    ("weather_delay_min", "weather_delay_min"),
    ("nas_delay_min", "nas_delay_min"),
    ("security_delay_min", "security_delay_min"),
    ("late_aircraft_delay_min", "late_aircraft_delay_min"),
    ("wheels_off_tm", "wheels_off_tm"),
    ("wheels_on_tm", "wheels_on_tm"),
    ("cancelled_flag", "cancelled_flag"),
    ("cancellation_code", "cancellation_code"),
]
STAGED_FLIGHT_VALUE_COLUMNS = [t for t, _ in STAGED_FLIGHT_SOURCES]
STAGED_FLIGHT_ROUNDED = [
    "distance_miles", "dep_delay_min", "arr_delay_min", "carrier_delay_min",
    "weather_delay_min", "nas_delay_min", "security_delay_min", "late_aircraft_delay_min",
]
STAGED_FLIGHT_CLOCKS = ["scheduled_dep_tm", "actual_dep_tm", "wheels_off_tm", "wheels_on_tm"]

# Maximum text lengths of the staged and fact tables.
FLIGHT_TEXT_LIMITS = {
    "carrier_flight_num": 10,
    "origin_airport_dk": 10,
    "dest_airport_dk": 10,
    "carrier_code": 5,
}
CANCELLATION_CODE_LIMIT = {"cancellation_code": 1}

# Text limits that published tables keep, so that later inserts respect them too.
TABLE_TEXT_LIMITS = {
    "stg_flights": FLIGHT_TEXT_LIMITS,
    "completed_flights": FLIGHT_TEXT_LIMITS,
    "cancelled_flights": {**FLIGHT_TEXT_LIMITS, **CANCELLATION_CODE_LIMIT},
    "weather_history": {"description_rain": 100, "descr_vision": 100},
}

FLIGHT_FACT_KEY = ["carrier_flight_num", "scheduled_dep_tm", "origin_airport_dk"]

COMPLETED_FLIGHT_COLUMNS = [
    "flight_id", "carrier_flight_num", "flight_date", "scheduled_dep_tm", "actual_dep_tm",
    "origin_airport_dk", "dest_airport_dk", "carrier_code", "distance_miles", "dep_delay_min",
    "arr_delay_min", "carrier_delay_min", "weather_delay_min", "nas_delay_min",
    "security_delay_min", "late_aircraft_min", "wheels_off_tm", "wheels_on_tm", "processed_dttm",
]
CANCELLED_FLIGHT_COLUMNS = [
    "cancellation_id", "carrier_flight_num", "scheduled_dep_tm", "origin_airport_dk",
    "dest_airport_dk", "carrier_code", "cancellation_code", "cancellation_reason", "processed_dttm",
]
DELAY_CAUSE_COLUMNS = [
    "carrier_delay_min", "weather_delay_min", "nas_delay_min", "security_delay_min",
    "late_aircraft_delay_min",
]

# ---------------------------------------------------------------- weather

# The fourteen fields of a station weather file, in file order.
WEATHER_FIELDS: list[tuple[str, T.DataType]] = [
    ("local_time", T.StringType()),
    ("t", T.DecimalType(4, 1)),
    ("p0", T.DecimalType(5, 1)),
    ("p", T.DecimalType(5, 1)),
    ("u", T.IntegerType()),
    ("dd", T.StringType()),
    ("ff", T.IntegerType()),
    ("ff10", T.StringType()),
    ("ww", T.StringType()),
    ("w_w_", T.StringType()),
    ("c", T.StringType()),
    ("vv", T.DecimalType(4, 1)),
    ("td", T.DecimalType(4, 1)),
    ("col14", T.StringType()),
]
WEATHER_FIELD_NAMES = [n for n, _ in WEATHER_FIELDS]

RAW_WEATHER = T.StructType(
    [T.StructField("airport_rk", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(n, t) for n, t in WEATHER_FIELDS]
)

# Staged weather measure (target name -> raw field), in table order.
STAGED_WEATHER_SOURCES: list[tuple[str, str]] = [
    ("air_temperature", "t"),
    ("pressure_ground", "p0"),
    ("pressure_sea", "p"),
    ("humidity", "u"),
    ("mean_wind", "dd"),
    ("wind_speed", "ff"),
    ("wind_speed_10_m", "ff10"),
    ("description_rain", "ww"),
    ("descr_vision", "c"),
    ("horiz_vision", "vv"),
]
WEATHER_MEASURES = [t for t, _ in STAGED_WEATHER_SOURCES]

HISTORY_COLUMNS = [
    "hash_key", "airport_rk", "air_temperature", "pressure_ground", "pressure_sea", "humidity",
    "mean_wind", "wind_speed", "wind_speed_10_m", "description_rain", "descr_vision",
    "horiz_vision", "effective_from_dttm", "effective_to_dttm", "is_current_flg",
    "is_deleted_flg", "processed_dttm",
]
HISTORY_TEXT_LIMITS = TABLE_TEXT_LIMITS["weather_history"]

# ---------------------------------------------------------------- airports

AIRPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("ident", T.StringType()),
    ("type", T.StringType()),
    ("name", T.StringType()),
    ("latitude_deg", T.DecimalType(10, 6)),
    ("longitude_deg", T.DecimalType(10, 6)),
    ("elevation_ft", T.IntegerType()),
    ("continent", T.StringType()),
    ("iso_country", T.StringType()),
    ("iso_region", T.StringType()),
    ("municipality", T.StringType()),
    ("scheduled_service", T.StringType()),
    ("icao_code", T.StringType()),
    ("iata_code", T.StringType()),
    ("gps_code", T.StringType()),
    ("local_code", T.StringType()),
    ("home_link", T.StringType()),
    ("wikipedia_link", T.StringType()),
    ("keywords", T.StringType()),
]
RAW_AIRPORTS = T.StructType([T.StructField(n, t) for n, t in AIRPORT_FIELDS])
STAGED_AIRPORT_COLUMNS = ["id", "ident", "type", "name", "icao_code", "iata_code"]


def struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])

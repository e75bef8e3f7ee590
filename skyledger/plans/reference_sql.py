"""Reference SQL (DuckDB dialect) stating what the named jobs return.

The statements run over the landing tables registered as views under their
own names (``flight_rows``, ``flight_files``, ``weather_lines``,
``airport_directory``) and are written from the jobs' rules, independently of
the Spark code, so the tests can compare the two.  Load time is the default
of :mod:`skyledger.functions.loadtime`.  Jobs whose rows carry random ids are
stated with their ids; tests compare every other column.
"""

from __future__ import annotations

LOAD_TIME = "TIMESTAMPTZ '2024-07-15 06:00:00+00'"
LOAD_TIME_WALL = "TIMESTAMP '2024-07-15 06:00:00'"
LOAD_TIME_TEXT = "2024-07-15 06:00:00+00"

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_NUMERIC_FIELDS = [
    "dep_delay_min", "dep_delay_group_num", "arr_delay_min", "arr_delay_group_num", "cancelled_flg",
    "flights_cnt", "distance", "distance_group_num", "carrier_delay_min", "weather_delay_min",
    "nas_delay_min", "security_delay_min", "late_aircraft_delay_min",
]
_ALL_FIELDS = [
    "year", "month", "flight_dt", "carrier_code", "tail_num", "carrier_flight_num", "origin_code",
    "origin_city_name", "dest_code", "dest_city_name", "scheduled_dep_tm", "actual_dep_tm",
    "dep_delay_min", "dep_delay_group_num", "wheels_off_tm", "wheels_on_tm", "scheduled_arr_tm",
    "actual_arr_tm", "arr_delay_min", "arr_delay_group_num", "cancelled_flg", "cancellation_code",
    "flights_cnt", "distance", "distance_group_num", "carrier_delay_min", "weather_delay_min",
    "nas_delay_min", "security_delay_min", "late_aircraft_delay_min",
]


def _bad_line_conditions() -> list[tuple[str, str, str]]:
    out = [("field_count", "field_count <> 30", "CAST(field_count AS VARCHAR)")]
    for c in ("year", "month"):
        out.append((c, f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, '[+-]?[0-9]+') "
                       f"OR TRY_CAST({c} AS INTEGER) IS NULL))", c))
    for c in _NUMERIC_FIELDS:
        out.append((c, f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{_DECIMAL}'))", c))
    return out


BAD_FLIGHT_LINE = " OR ".join(cond for _, cond, _ in _bad_line_conditions())

# Per file named in the manifest or the landing lines: lines, bad lines, status.
FLIGHT_LOAD_REPORT_SQL = f"""
WITH per_file AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE {BAD_FLIGHT_LINE}) AS bad_lines
  FROM flight_rows GROUP BY source_file)
SELECT coalesce(f.source_file, p.source_file) AS source_file, f.period,
       coalesce(p.lines, 0)::BIGINT AS lines, coalesce(p.bad_lines, 0)::BIGINT AS bad_lines,
       CASE WHEN f.source_file IS NOT NULL AND coalesce(p.lines, 0) = 0 THEN 'missing'
            WHEN f.source_file IS NULL THEN 'unlisted'
            WHEN p.bad_lines > 0 THEN 'rejected' ELSE 'loaded' END AS status
FROM flight_files f FULL OUTER JOIN per_file p ON f.source_file = p.source_file
"""

_ACCEPTED = f"SELECT source_file FROM ({FLIGHT_LOAD_REPORT_SQL}) WHERE status = 'loaded'"


def _typed_fields() -> str:
    cols = []
    for c in _ALL_FIELDS:
        if c in ("year", "month"):
            cols.append(f"CAST({c} AS INTEGER) AS {c}")
        elif c in _NUMERIC_FIELDS:
            cols.append(f"CAST({c} AS DOUBLE) AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


# The typed raw flight table: every line of the accepted files.
RAW_FLIGHTS_SQL = f"""
SELECT source_file, line_no, {_typed_fields()}, {LOAD_TIME} AS processed_dttm
FROM flight_rows WHERE source_file IN ({_ACCEPTED})
"""

FLIGHT_LINE_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT row_id, source_file, line_no, '{name}' AS column_name, {value} AS value "
    f"FROM flight_rows WHERE {cond}"
    for name, cond, value in _bad_line_conditions()
)

_FLIGHT_DATE = "CAST(try_strptime(split_part(flight_dt, ' ', 1), '%m/%d/%Y') AS DATE)"

# The nineteen staged values of in-period lines, distinct before rounding.
_STAGED_VALUES = f"""
SELECT DISTINCT carrier_flight_num, flight_date,
  CAST(scheduled_dep_tm AS INTEGER) AS scheduled_dep_tm, CAST(actual_dep_tm AS INTEGER) AS actual_dep_tm,
  origin_code AS origin_airport_dk, dest_code AS dest_airport_dk, carrier_code,
  distance AS distance_miles, dep_delay_min, arr_delay_min, carrier_delay_min, weather_delay_min,
  nas_delay_min, security_delay_min, late_aircraft_delay_min,
  CAST(wheels_off_tm AS INTEGER) AS wheels_off_tm, CAST(wheels_on_tm AS INTEGER) AS wheels_on_tm,
  CASE WHEN cancelled_flg = 0 THEN false ELSE true END AS cancelled_flag, cancellation_code
FROM (SELECT *, {_FLIGHT_DATE} AS flight_date FROM ({RAW_FLIGHTS_SQL}))
WHERE flight_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""

_ROUNDED = ["distance_miles", "dep_delay_min", "arr_delay_min", "carrier_delay_min",
            "weather_delay_min", "nas_delay_min", "security_delay_min", "late_aircraft_delay_min"]

STAGED_FLIGHTS_SQL = f"""
SELECT CAST(gen_random_uuid() AS VARCHAR) AS flight_id, carrier_flight_num, flight_date,
  scheduled_dep_tm, actual_dep_tm, origin_airport_dk, dest_airport_dk, carrier_code,
  {", ".join(f"CAST(round_even({c}, 0) AS INTEGER) AS {c}" for c in _ROUNDED)},
  wheels_off_tm, wheels_on_tm, cancelled_flag, cancellation_code, {LOAD_TIME} AS processed_dttm
FROM ({_STAGED_VALUES})
"""

AIRPORT_DIMENSION_SQL = """
SELECT DISTINCT id, ident, type, name, icao_code, iata_code FROM airport_directory
"""

_ORIGINS = "('JAC', 'LAR', 'GCC', 'RIW')"


def _wall(col: str, zero_small_minutes: bool = False) -> str:
    minute = f"({col} % 100)"
    if zero_small_minutes:
        minute = f"(CASE WHEN {col} % 100 BETWEEN 1 AND 9 THEN 0 ELSE {col} % 100 END)"
    return f"(CAST(flight_date AS TIMESTAMP) + to_hours({col} // 100) + to_minutes({minute}))"


def _in_scope(cancelled: bool, origins: str | None) -> str:
    where = f"s.cancelled_flag = {'true' if cancelled else 'false'}"
    if origins:
        where += f" AND s.origin_airport_dk IN {origins}"
    return f"""SELECT s.* FROM ({STAGED_FLIGHTS_SQL}) s
      LEFT JOIN ({AIRPORT_DIMENSION_SQL}) d ON d.iata_code = s.origin_airport_dk WHERE {where}"""


def completed_flights_sql(origins: str | None = _ORIGINS, tz: str = "UTC",
                          zero_small_minutes: bool = False) -> str:
    def inst(c: str) -> str:
        return f"({_wall(c, zero_small_minutes)} AT TIME ZONE '{tz}') AS {c}"

    return f"""
SELECT CAST(gen_random_uuid() AS VARCHAR) AS flight_id, carrier_flight_num, flight_date,
  {inst('scheduled_dep_tm')}, {inst('actual_dep_tm')}, origin_airport_dk, dest_airport_dk, carrier_code,
  distance_miles, dep_delay_min, arr_delay_min, coalesce(carrier_delay_min, 0) AS carrier_delay_min,
  coalesce(weather_delay_min, 0) AS weather_delay_min, coalesce(nas_delay_min, 0) AS nas_delay_min,
  coalesce(security_delay_min, 0) AS security_delay_min,
  coalesce(late_aircraft_delay_min, 0) AS late_aircraft_min,
  {inst('wheels_off_tm')}, {inst('wheels_on_tm')}, {LOAD_TIME} AS processed_dttm
FROM ({_in_scope(False, origins)})
"""


def cancelled_flights_sql(origins: str | None = _ORIGINS, zero_small_minutes: bool = False) -> str:
    return f"""
SELECT CAST(gen_random_uuid() AS VARCHAR) AS cancellation_id, carrier_flight_num,
  {_wall('scheduled_dep_tm', zero_small_minutes)} AS scheduled_dep_tm,
  origin_airport_dk, dest_airport_dk, carrier_code, cancellation_code,
  CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
       WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' ELSE 'Unknown' END
    AS cancellation_reason,
  {LOAD_TIME} AS processed_dttm
FROM ({_in_scope(True, origins)})
"""


def _without_repeated_keys(sql: str) -> str:
    return f"""
SELECT * EXCLUDE (copies) FROM (
  SELECT *, CASE WHEN carrier_flight_num IS NULL OR scheduled_dep_tm IS NULL OR origin_airport_dk IS NULL
    THEN 1 ELSE count(*) OVER (PARTITION BY carrier_flight_num, scheduled_dep_tm, origin_airport_dk) END AS copies
  FROM ({sql})) WHERE copies = 1
"""


COMPLETED_FLIGHTS_SQL = completed_flights_sql()
CANCELLED_FLIGHTS_SQL = cancelled_flights_sql()
COMPLETED_FLIGHTS_ALL_ORIGINS_SQL = _without_repeated_keys(completed_flights_sql(None))
CANCELLED_FLIGHTS_ALL_ORIGINS_SQL = _without_repeated_keys(cancelled_flights_sql(None))

# ---------------------------------------------------------------- weather

_WEATHER_FIELDS = ["local_time", "t", "p0", "p", "u", "dd", "ff", "ff10", "ww", "w_w_", "c", "vv", "td", "col14"]
_WEATHER_TYPES = {"t": "DECIMAL(4,1)", "p0": "DECIMAL(5,1)", "p": "DECIMAL(5,1)", "u": "INTEGER",
                  "ff": "INTEGER", "vv": "DECIMAL(4,1)", "td": "DECIMAL(4,1)"}
_FIELD = '"(?:[^"]|"")*"|[^;"]*'


def _unquoted(i: int) -> str:
    f = f"raw[{i + 1}]"
    return (f"CASE WHEN starts_with({f}, '\"') THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') "
            f"WHEN {f} = '' THEN NULL ELSE {f} END")


def _type_ok(name: str) -> str:
    t = _WEATHER_TYPES.get(name)
    if t is None:
        return "true"
    pattern = r"\s*[+-]?[0-9]+\s*" if t == "INTEGER" else r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"(f_{name} IS NULL OR (regexp_full_match(f_{name}, '{pattern}') AND TRY_CAST(trim(f_{name}) AS {t}) IS NOT NULL))"


_first_bad = "CASE " + " ".join(f"WHEN NOT {_type_ok(n)} THEN '{n}'" for n in _WEATHER_FIELDS if n in _WEATHER_TYPES) + " END"

PARSED_WEATHER_SQL = f"""
WITH split AS (
  SELECT line_id, station_file, line_no, regexp_replace(station_file, '\\.csv$', '') AS airport_rk,
         regexp_full_match(line, '(?:{_FIELD})(?:;(?:{_FIELD}))*') AS balanced,
         regexp_extract_all(';' || line, ';({_FIELD})', 1) AS raw
  FROM weather_lines WHERE line_no <> 1),
fields AS (
  SELECT line_id, station_file, line_no, airport_rk, balanced, len(raw) AS field_count,
         {", ".join(f"{_unquoted(i)} AS f_{n}" for i, n in enumerate(_WEATHER_FIELDS))}
  FROM split)
SELECT *, CASE WHEN balanced AND field_count = 14 THEN {_first_bad} END AS bad_column,
       (NOT balanced OR field_count <> 14 OR {_first_bad} IS NOT NULL) AS bad
FROM fields
"""

RAW_WEATHER_SQL = f"""
SELECT airport_rk, line_no,
  {", ".join(f"TRY_CAST(trim(f_{n}) AS {_WEATHER_TYPES[n]}) AS {n}" if n in _WEATHER_TYPES else f"f_{n} AS {n}" for n in _WEATHER_FIELDS)}
FROM ({PARSED_WEATHER_SQL})
"""

WEATHER_LOAD_REPORT_SQL = f"""
SELECT s.station_file, coalesce(p.data_lines, 0)::BIGINT AS data_lines, coalesce(p.bad_lines, 0)::BIGINT AS bad_lines,
  CASE WHEN coalesce(p.bad_lines, 0) = 0 THEN 'ok' ELSE 'rejected' END AS status
FROM (SELECT DISTINCT station_file FROM weather_lines) s
LEFT JOIN (SELECT station_file, count(*) AS data_lines, count(*) FILTER (WHERE bad) AS bad_lines
           FROM ({PARSED_WEATHER_SQL}) GROUP BY station_file) p USING (station_file)
"""

WEATHER_LINE_ERRORS_SQL = f"""
SELECT line_id, station_file, line_no, CAST(field_count AS INTEGER) AS field_count, bad_column AS column_name
FROM ({PARSED_WEATHER_SQL}) WHERE bad
"""

_MEASURES = ["air_temperature", "pressure_ground", "pressure_sea", "humidity", "mean_wind", "wind_speed",
             "wind_speed_10_m", "description_rain", "descr_vision", "horiz_vision"]

STAGED_WEATHER_SQL = f"""
SELECT DISTINCT airport_rk,
  try_strptime(local_time, ['%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S']) AS local_time,
  t AS air_temperature, p0 AS pressure_ground, p AS pressure_sea, u AS humidity, dd AS mean_wind,
  ff AS wind_speed, ff10 AS wind_speed_10_m, ww AS description_rain, c AS descr_vision, vv AS horiz_vision
FROM ({RAW_WEATHER_SQL})
"""


def _quoted(expr: str) -> str:
    esc = f"replace(replace({expr}, '\\', '\\\\'), '\"', '\"\"')"
    return (f"CASE WHEN {expr} IS NULL THEN '' WHEN {expr} = '' OR regexp_matches({expr}, '[\\s,()\"\\\\]') "
            f"THEN '\"' || {esc} || '\"' ELSE {expr} END")


_HASH_FIELDS = (["airport_rk"] + [f"CAST({m} AS VARCHAR)" for m in _MEASURES]
                + ["CAST(effective_from_dttm AS VARCHAR)", "CAST(effective_to_dttm AS VARCHAR)",
                   "'t'", "'f'", f"'{LOAD_TIME_TEXT}'"])
_ROW_TEXT = "'(' || " + " || ',' || ".join(_quoted(f) for f in _HASH_FIELDS) + " || ')'"

WEATHER_VERSIONS_SQL = f"""
SELECT *, md5({_ROW_TEXT}) AS hash_key FROM (
  SELECT *, local_time AS effective_from_dttm,
    coalesce(lead(local_time) OVER (PARTITION BY airport_rk ORDER BY local_time,
      {", ".join(f"{m} ASC NULLS FIRST" for m in _MEASURES)}), TIMESTAMP '5999-01-01')
      - INTERVAL 1 MILLISECOND AS effective_to_dttm
  FROM ({STAGED_WEATHER_SQL}))
"""

WEATHER_HISTORY_SQL = f"""
SELECT hash_key, airport_rk, CAST(round(air_temperature) AS INTEGER) AS air_temperature,
  CAST(pressure_ground AS DECIMAL(7,2)) AS pressure_ground, CAST(pressure_sea AS DECIMAL(7,2)) AS pressure_sea,
  humidity, mean_wind, wind_speed, CAST(wind_speed_10_m AS INTEGER) AS wind_speed_10_m,
  description_rain, descr_vision, CAST(round(horiz_vision) AS INTEGER) AS horiz_vision,
  effective_from_dttm, effective_to_dttm, effective_to_dttm > TIMESTAMP '5998-01-01' AS is_current_flg,
  false AS is_deleted_flg, {LOAD_TIME_WALL} AS processed_dttm
FROM ({WEATHER_VERSIONS_SQL})
"""

WEATHER_ROW_HASH_KEYS_SQL = f"""
SELECT airport_rk, effective_from_dttm, effective_to_dttm, hash_key FROM ({WEATHER_VERSIONS_SQL})
"""

WEATHER_CURRENT_READINGS_SQL = f"""
SELECT airport_rk, effective_from_dttm, air_temperature, humidity, wind_speed, description_rain,
  descr_vision, horiz_vision FROM ({WEATHER_HISTORY_SQL}) WHERE is_current_flg
"""

WEATHER_TIME_CONFLICTS_SQL = f"""
SELECT airport_rk, local_time, count(*) AS readings FROM ({STAGED_WEATHER_SQL})
GROUP BY airport_rk, local_time HAVING count(*) > 1
"""

DAILY_STATION_WEATHER_SQL = f"""
SELECT airport_rk, CAST(local_time AS DATE) AS day, count(*) AS readings,
  min(air_temperature) AS min_temperature, max(air_temperature) AS max_temperature
FROM ({STAGED_WEATHER_SQL}) GROUP BY ALL
"""

WEATHER_REPEATED_READINGS_SQL = f"""
WITH lines AS (SELECT regexp_replace(station_file, '\\.csv$', '') AS airport_rk, count(*) FILTER (WHERE line_no <> 1) AS data_lines
               FROM weather_lines GROUP BY 1),
     readings AS (SELECT airport_rk, count(*) AS readings FROM ({STAGED_WEATHER_SQL}) GROUP BY 1)
SELECT l.airport_rk, l.data_lines::BIGINT AS data_lines, coalesce(r.readings, 0)::BIGINT AS readings,
  (l.data_lines - coalesce(r.readings, 0))::BIGINT AS repeated_lines
FROM lines l LEFT JOIN readings r USING (airport_rk)
"""

WEATHER_IN_FORCE_HOURLY_SQL = f"""
WITH h AS (SELECT * FROM ({WEATHER_HISTORY_SQL})),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-06-30 23:00:00', INTERVAL 1 HOUR)) AS hour_ts)
SELECT h.airport_rk, hours.hour_ts, h.effective_from_dttm, h.air_temperature, h.humidity, h.wind_speed
FROM hours JOIN h ON h.effective_from_dttm <= hours.hour_ts AND hours.hour_ts <= h.effective_to_dttm
"""

WEATHER_CHANGE_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY airport_rk ORDER BY local_time,
      {", ".join(f"{m} ASC NULLS FIRST" for m in _MEASURES)}) AS rn
  FROM ({WEATHER_VERSIONS_SQL})),
r AS (
  SELECT airport_rk, rn, CAST(round(air_temperature) AS INTEGER) AS air_temperature,
    CAST(pressure_ground AS DECIMAL(7,2)) AS pressure_ground, CAST(pressure_sea AS DECIMAL(7,2)) AS pressure_sea,
    humidity, mean_wind, wind_speed, CAST(wind_speed_10_m AS INTEGER) AS wind_speed_10_m,
    description_rain, descr_vision, CAST(round(horiz_vision) AS INTEGER) AS horiz_vision,
    effective_from_dttm, effective_to_dttm, effective_to_dttm > TIMESTAMP '5998-01-01' AS is_current_flg
  FROM v),
f AS (
  SELECT *, CASE WHEN lag(rn) OVER w IS NULL OR NOT ({" AND ".join(f"{m} IS NOT DISTINCT FROM lag({m}) OVER w" for m in _MEASURES)})
    THEN 1 ELSE 0 END AS is_new
  FROM r WINDOW w AS (PARTITION BY airport_rk ORDER BY rn)),
g AS (SELECT *, sum(is_new) OVER (PARTITION BY airport_rk ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT airport_rk, {", ".join(f"any_value({m}) AS {m}" for m in _MEASURES)},
  arg_min(effective_from_dttm, rn) AS effective_from_dttm, arg_max(effective_to_dttm, rn) AS effective_to_dttm,
  arg_max(is_current_flg, rn) AS is_current_flg, count(*) AS versions
FROM g GROUP BY airport_rk, run
"""

# ---------------------------------------------------------------- flight reports

_COMPLETED = f"({COMPLETED_FLIGHTS_SQL})"
_CANCELLED = f"({CANCELLED_FLIGHTS_SQL})"
_STAGED = f"({STAGED_FLIGHTS_SQL})"
_DIM = f"({AIRPORT_DIMENSION_SQL})"

DAILY_ORIGIN_DELAYS_SQL = f"""
SELECT origin_airport_dk, flight_date, count(*) AS flights, count(*) FILTER (WHERE dep_delay_min >= 15) AS delayed_15,
  avg(dep_delay_min) AS avg_dep_delay, max(dep_delay_min) AS max_dep_delay
FROM {_COMPLETED} GROUP BY ALL
"""

CANCELLATION_SUMMARY_SQL = f"""
SELECT origin_airport_dk, CAST(date_trunc('month', scheduled_dep_tm) AS DATE) AS month, cancellation_reason,
  count(*) AS cancelled FROM {_CANCELLED} GROUP BY ALL
"""

CARRIER_PUNCTUALITY_SQL = f"""
SELECT carrier_code, count(*) AS flights, count(arr_delay_min) AS with_arrival,
  count(*) FILTER (WHERE arr_delay_min < 15) AS on_time,
  CASE WHEN count(arr_delay_min) > 0 THEN (count(*) FILTER (WHERE arr_delay_min < 15)) / count(arr_delay_min) END
    AS on_time_share
FROM {_COMPLETED} GROUP BY ALL
"""

WORST_ROUTES_TOP20_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_arr_delay DESC, origin_airport_dk, dest_airport_dk) AS INTEGER) AS rank_no,
  origin_airport_dk, dest_airport_dk, flights, avg_arr_delay
FROM (SELECT origin_airport_dk, dest_airport_dk, count(*) AS flights, avg(arr_delay_min) AS avg_arr_delay
      FROM ({COMPLETED_FLIGHTS_ALL_ORIGINS_SQL}) WHERE arr_delay_min IS NOT NULL GROUP BY ALL HAVING count(*) >= 30)
ORDER BY rank_no LIMIT 20
"""

HUB_DEPARTURES_BY_HOUR_SQL = f"""
SELECT origin_airport_dk, CAST(hour(timezone('UTC', scheduled_dep_tm)) AS INTEGER) AS hour, count(*) AS departures,
  avg(dep_delay_min) AS avg_dep_delay
FROM ({COMPLETED_FLIGHTS_ALL_ORIGINS_SQL}) GROUP BY ALL
"""

FLIGHTS_ORIGIN_LOOKUP_SQL = f"""
SELECT s.carrier_flight_num, s.flight_date, s.scheduled_dep_tm, s.origin_airport_dk, s.carrier_code,
  d.id AS airport_id, d.name AS airport_name, d.icao_code
FROM {_STAGED} s LEFT JOIN {_DIM} d ON d.iata_code = s.origin_airport_dk
"""

FLIGHT_KEY_VIOLATIONS_SQL = f"""
SELECT carrier_flight_num, (CAST(flight_date AS TIMESTAMP) + to_hours(scheduled_dep_tm // 100)
    + to_minutes(scheduled_dep_tm % 100)) AT TIME ZONE 'UTC' AS scheduled_dep_tm,
  origin_airport_dk, count(*) AS rows,
  list_sort(list(DISTINCT carrier_code) FILTER (WHERE carrier_code IS NOT NULL)) AS carriers
FROM {_STAGED}
WHERE carrier_flight_num IS NOT NULL AND scheduled_dep_tm IS NOT NULL AND origin_airport_dk IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

FLIGHTS_UNKNOWN_ORIGINS_SQL = f"""
SELECT origin_airport_dk, count(*) AS flights FROM {_STAGED} s
WHERE NOT EXISTS (SELECT 1 FROM {_DIM} d WHERE d.iata_code = s.origin_airport_dk)
GROUP BY ALL
"""

FACT_RECONCILIATION_SQL = f"""
SELECT o.code AS origin_airport_dk,
  (SELECT count(*) FROM {_STAGED} s WHERE s.origin_airport_dk = o.code) AS staged,
  (SELECT count(*) FROM {_COMPLETED} c WHERE c.origin_airport_dk = o.code) AS completed,
  (SELECT count(*) FROM {_CANCELLED} c WHERE c.origin_airport_dk = o.code) AS cancelled,
  (SELECT count(*) FROM {_DIM} d WHERE d.iata_code = o.code) AS dimension_rows
FROM (SELECT unnest(['JAC', 'LAR', 'GCC', 'RIW']) AS code) o
"""

OVERNIGHT_TIME_ANOMALIES_SQL = f"""
SELECT carrier_flight_num, scheduled_dep_tm, origin_airport_dk, 'takeoff_before_departure' AS anomaly,
  actual_dep_tm, wheels_off_tm, wheels_on_tm FROM {_COMPLETED} WHERE wheels_off_tm < actual_dep_tm
UNION ALL
SELECT carrier_flight_num, scheduled_dep_tm, origin_airport_dk, 'landing_before_takeoff',
  actual_dep_tm, wheels_off_tm, wheels_on_tm FROM {_COMPLETED} WHERE wheels_on_tm < wheels_off_tm
"""

CROSS_FILE_REPEATS_SQL = f"""
SELECT carrier_flight_num, flight_dt, origin_code, scheduled_dep_tm,
  list_sort(list(DISTINCT source_file)) AS files, count(*) AS copies
FROM ({RAW_FLIGHTS_SQL}) GROUP BY {", ".join(_ALL_FIELDS)} HAVING count(DISTINCT source_file) >= 2
"""

FLIGHT_REPEATED_LINES_SQL = f"""
SELECT source_file, sum(n)::BIGINT AS lines, count(*) AS distinct_lines, (sum(n) - count(*))::BIGINT AS repeats
FROM (SELECT source_file, count(*) AS n FROM ({RAW_FLIGHTS_SQL}) GROUP BY source_file, {", ".join(_ALL_FIELDS)})
GROUP BY source_file
"""

_LOADED_LINES = f"(SELECT *, {_FLIGHT_DATE} AS flight_date FROM flight_rows WHERE source_file IN ({_ACCEPTED}))"

FLIGHTS_OUTSIDE_PERIOD_SQL = f"""
SELECT row_id, source_file, flight_date FROM {_LOADED_LINES}
WHERE flight_date IS NULL OR flight_date NOT BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""

FLIGHT_LATE_LINES_SQL = f"""
SELECT r.row_id, r.source_file, f.period, {_FLIGHT_DATE} AS flight_date
FROM flight_rows r JOIN flight_files f USING (source_file)
WHERE {_FLIGHT_DATE} < CAST(f.period || '-01' AS DATE)
"""

FLIGHT_CLOCK_ERRORS_SQL = " UNION ALL ".join(
    f"""SELECT row_id, '{c}' AS column_name, {c} AS value FROM {_LOADED_LINES}
    WHERE flight_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND {c} IS NOT NULL
      AND (NOT regexp_full_match({c}, '[0-9]+') OR TRY_CAST({c} AS INTEGER) > 2400 OR TRY_CAST({c} AS INTEGER) % 100 >= 60)"""
    for c in ["scheduled_dep_tm", "actual_dep_tm", "wheels_off_tm", "wheels_on_tm"]
)

AMBIGUOUS_CANCELLATION_FLAGS_SQL = f"""
SELECT row_id, CAST(cancelled_flg AS DOUBLE) AS cancelled_flg, actual_dep_tm IS NOT NULL AS departed
FROM {_LOADED_LINES}
WHERE flight_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND (cancelled_flg IS NULL OR CAST(cancelled_flg AS DOUBLE) NOT IN (0, 1))
"""

AIRPORT_CODE_DUPLICATES_SQL = f"""
SELECT iata_code, count(*) AS airports, list_sort(list(id)) AS ids FROM {_DIM}
WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) >= 2
"""

STATION_AIRPORT_LINKS_SQL = f"""
SELECT s.airport_rk, d.id AS airport_id, d.iata_code, d.name
FROM (SELECT DISTINCT regexp_replace(station_file, '\\.csv$', '') AS airport_rk FROM weather_lines) s
LEFT JOIN {_DIM} d ON d.icao_code = s.airport_rk
"""

_DEPARTURES_WITH_WEATHER = f"""
WITH st AS (SELECT iata_code, min(icao_code) AS airport_rk FROM {_DIM} WHERE iata_code IS NOT NULL GROUP BY 1),
h AS (SELECT * FROM ({WEATHER_HISTORY_SQL})),
c AS (SELECT c.*, st.airport_rk, timezone('UTC', c.scheduled_dep_tm) AS t
      FROM {_COMPLETED} c LEFT JOIN st ON st.iata_code = c.origin_airport_dk)
SELECT c.carrier_flight_num, c.scheduled_dep_tm, c.origin_airport_dk, c.airport_rk, h.effective_from_dttm,
  h.air_temperature, h.wind_speed, h.horiz_vision, h.description_rain, c.dep_delay_min,
  c.dest_airport_dk, c.arr_delay_min
FROM c LEFT JOIN h ON h.airport_rk = c.airport_rk AND h.effective_from_dttm <= c.t AND c.t <= h.effective_to_dttm
"""
DEPARTURE_WEATHER_SQL = f"SELECT * EXCLUDE (dest_airport_dk, arr_delay_min) FROM ({_DEPARTURES_WITH_WEATHER})"

ROUTE_DELAY_BY_WEATHER_SQL = f"""
SELECT origin_airport_dk, dest_airport_dk, description_rain, count(*) AS flights, avg(arr_delay_min) AS avg_arr_delay,
  count(*) FILTER (WHERE arr_delay_min >= 15) AS arrived_late_15
FROM ({_DEPARTURES_WITH_WEATHER}) GROUP BY ALL
"""

DELAY_CAUSE_REPORT_SQL = f"""
WITH causes AS (
  UNPIVOT (SELECT origin_airport_dk, CAST(date_trunc('month', flight_date) AS DATE) AS month,
      carrier_delay_min AS "Carrier", weather_delay_min AS "Weather", nas_delay_min AS "National Air System",
      security_delay_min AS "Security", late_aircraft_min AS "Late Aircraft"
    FROM ({COMPLETED_FLIGHTS_ALL_ORIGINS_SQL}))
  ON COLUMNS(* EXCLUDE (origin_airport_dk, month)) INTO NAME cause VALUE lost),
sums AS (SELECT origin_airport_dk, month, cause, count(*) FILTER (WHERE lost > 0) AS delayed_flights,
    CAST(sum(lost) AS BIGINT) AS minutes FROM causes GROUP BY ALL)
SELECT *, minutes / nullif(sum(minutes) OVER (PARTITION BY origin_airport_dk, month), 0) AS share FROM sums
"""

WEATHER_DELAY_EXPOSURE_SQL = f"""
SELECT origin_airport_dk, description_rain, count(*) AS flights, avg(dep_delay_min) AS avg_dep_delay,
  count(*) FILTER (WHERE dep_delay_min >= 15) AS delayed_15
FROM ({DEPARTURE_WEATHER_SQL}) GROUP BY ALL
"""

DELAY_QUANTILE_COUNTS_SQL = f"""
SELECT origin_airport_dk, count(*) AS n FROM {_STAGED} WHERE dep_delay_min IS NOT NULL GROUP BY 1
"""

# ---------------------------------------------------------------- single operators

_RAW = f"({RAW_FLIGHTS_SQL})"
_DATED = f"(SELECT *, {_FLIGHT_DATE} AS flight_date FROM {_RAW})"

_DAY = "PARTITION BY tail_num, flight_date ORDER BY n"

KNOCK_ON_DELAYS_SQL = f"""
WITH legs AS (
  SELECT DISTINCT tail_num, flight_date, CAST(scheduled_dep_tm AS INTEGER) AS dep, carrier_code, carrier_flight_num,
    origin_code, dest_code, dep_delay_min, arr_delay_min
  FROM {_DATED} WHERE flight_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND cancelled_flg = 0
    AND tail_num IS NOT NULL AND scheduled_dep_tm IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY tail_num, flight_date ORDER BY dep NULLS FIRST,
    carrier_code NULLS FIRST, carrier_flight_num NULLS FIRST, origin_code NULLS FIRST, dest_code NULLS FIRST,
    dep_delay_min NULLS FIRST, arr_delay_min NULLS FIRST) AS n FROM legs),
marked AS (SELECT *, coalesce(lag(dest_code) OVER ({_DAY}) = origin_code AND lag(arr_delay_min) OVER ({_DAY}) >= 15
    AND dep_delay_min >= 15, false) AS late FROM numbered),
runs AS (SELECT *, sum(CASE WHEN late THEN 0 ELSE 1 END) OVER ({_DAY}) AS run FROM marked),
firsts AS (SELECT * FROM runs WHERE NOT late),
rest AS (SELECT tail_num, flight_date, run, count(*) AS legs, sum(dep_delay_min) AS minutes, max(n) AS last_n
    FROM runs WHERE late GROUP BY ALL)
SELECT f.tail_num, f.flight_date, f.dep AS first_dep_tm, f.carrier_flight_num AS first_flight_num,
  f.origin_code AS first_origin, f.arr_delay_min AS first_arr_delay, l.dest_code AS last_dest,
  r.legs + 1 AS legs, r.minutes AS knock_on_min
FROM firsts f JOIN rest r USING (tail_num, flight_date, run)
JOIN runs l ON l.tail_num = r.tail_num AND l.flight_date = r.flight_date AND l.n = r.last_n
"""

ADD_MISSING_AIRPORTS_SQL = f"""
SELECT * FROM {_DIM} UNION ALL
SELECT NULL, NULL, NULL, NULL, 'Unknown', code
FROM (SELECT origin_airport_dk AS code FROM {_STAGED} UNION SELECT dest_airport_dk FROM {_STAGED})
WHERE code IS NOT NULL AND code NOT IN (SELECT iata_code FROM {_DIM} WHERE iata_code IS NOT NULL)
"""

FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM {_DATED} WHERE flight_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""

NORMALIZE_DATES_SQL = f"SELECT source_file, line_no, flight_dt, flight_date FROM {_DATED}"

NUMERIC_TO_FLAG_SQL = f"""
SELECT source_file, line_no, cancelled_flg, CASE WHEN cancelled_flg = 0 THEN false ELSE true END AS cancelled_flag
FROM {_RAW}
"""

FILTER_IN_LIST_SQL = f"SELECT * FROM {_STAGED} WHERE origin_airport_dk IN {_ORIGINS}"

FILL_NULLS_SQL = f"""
SELECT * REPLACE (coalesce(carrier_delay_min, 0) AS carrier_delay_min, coalesce(weather_delay_min, 0) AS weather_delay_min,
  coalesce(nas_delay_min, 0) AS nas_delay_min, coalesce(security_delay_min, 0) AS security_delay_min,
  coalesce(late_aircraft_delay_min, 0) AS late_aircraft_delay_min)
FROM {_STAGED}
"""

DECODE_CODES_SQL = f"""
SELECT *, CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather'
  WHEN 'C' THEN 'National Air System' WHEN 'D' THEN 'Security' ELSE 'Unknown' END AS cancellation_reason
FROM {_STAGED} WHERE cancelled_flag
"""

LEFT_LOOKUP_SQL = f"""
SELECT s.*, d.id AS airport_id, d.name AS airport_name, d.icao_code
FROM {_STAGED} s LEFT JOIN {_DIM} d ON d.iata_code = s.origin_airport_dk
"""

CHECK_UNIQUE_SQL = f"""
SELECT carrier_flight_num, scheduled_dep_tm, origin_airport_dk, count(*) AS count
FROM ({completed_flights_sql(None)})
WHERE carrier_flight_num IS NOT NULL AND scheduled_dep_tm IS NOT NULL AND origin_airport_dk IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = f"""
SELECT 'hash_key' AS column_name, count(*) FILTER (WHERE hash_key IS NULL) AS nulls FROM ({WEATHER_HISTORY_SQL})
UNION ALL
SELECT 'effective_from_dttm', count(*) FILTER (WHERE effective_from_dttm IS NULL) FROM ({WEATHER_HISTORY_SQL})
"""

_STG_W = f"({STAGED_WEATHER_SQL})"

VALIDITY_INTERVALS_SQL = f"""
SELECT *, local_time AS effective_from_dttm,
  coalesce(lead(local_time) OVER (PARTITION BY airport_rk ORDER BY local_time,
    {", ".join(f"{m} ASC NULLS FIRST" for m in _MEASURES)}), TIMESTAMP '5999-01-01') - INTERVAL 1 MILLISECOND
    AS effective_to_dttm
FROM {_STG_W}
"""

FLAG_CURRENT_SQL = f"""
SELECT *, coalesce(effective_to_dttm > TIMESTAMP '5998-01-01', false) AS is_current_flg FROM ({VALIDITY_INTERVALS_SQL})
"""

_ROW_TEXT_NO_FLAGS = "'(' || " + " || ',' || ".join(_quoted(f) for f in _HASH_FIELDS[:13]) + " || ')'"

ROW_HASH_SQL = f"SELECT *, md5({_ROW_TEXT_NO_FLAGS}) AS hash_key FROM ({VALIDITY_INTERVALS_SQL})"

UNION_ALL_SQL = f"SELECT * FROM {_STG_W}"

TAG_CONSTANTS_SQL = f"SELECT *, true AS is_current_flg, false AS is_deleted_flg FROM {_STG_W}"

STAMP_LOAD_TIME_SQL = f"SELECT *, {LOAD_TIME} AS processed_dttm FROM {_STG_W}"

NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT airport_rk, line_no, local_time, try_strptime(local_time, ['%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S']) AS local_ts
FROM ({RAW_WEATHER_SQL})
"""

TEXT_TO_INT_SQL = f"""
SELECT source_file, line_no, CAST(scheduled_dep_tm AS INTEGER) AS scheduled_dep_tm,
  CAST(actual_dep_tm AS INTEGER) AS actual_dep_tm, CAST(wheels_off_tm AS INTEGER) AS wheels_off_tm,
  CAST(wheels_on_tm AS INTEGER) AS wheels_on_tm
FROM ({FILTER_DATE_RANGE_SQL})
"""

DISTINCT_ROWS_SQL = AIRPORT_DIMENSION_SQL

WEATHER_READING_GAPS_SQL = f"""
SELECT airport_rk, local_time AS last_reading, next_reading,
  CAST(date_diff('minute', local_time, next_reading) AS BIGINT) AS gap_minutes
FROM (SELECT airport_rk, local_time, lead(local_time) OVER (PARTITION BY airport_rk ORDER BY local_time) AS next_reading
      FROM (SELECT DISTINCT airport_rk, local_time FROM {_STG_W}))
WHERE next_reading IS NOT NULL AND date_diff('minute', local_time, next_reading) > 180
"""

CARRIER_MONTHLY_CANCELLATIONS_SQL = f"""
SELECT carrier_code, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS flights,
  count(*) FILTER (WHERE cancelled_flag) AS cancelled,
  (count(*) FILTER (WHERE cancelled_flag)) / count(*) AS cancelled_share
FROM {_STAGED} GROUP BY ALL
"""

# Facts of the files delivered by 1 May, with March rebuilt from all files.
_DELIVERED = "(SELECT * FROM flight_files WHERE arrived_at <= TIMESTAMP '2024-05-01 00:00:00')"
BACKFILL_FLIGHT_MONTH_SQL = f"""
SELECT * FROM ({COMPLETED_FLIGHTS_SQL}) WHERE strftime(flight_date, '%Y-%m') = '2024-03'
UNION ALL
SELECT * FROM ({COMPLETED_FLIGHTS_SQL.replace("FROM flight_files f", f"FROM {_DELIVERED} f")}) WHERE strftime(flight_date, '%Y-%m') <> '2024-03'
"""

# Staged flights as if only bad lines were left out, not whole files.
RECOVER_REJECTED_FLIGHTS_SQL = STAGED_FLIGHTS_SQL.replace(
    f"source_file IN ({_ACCEPTED})", f"source_file IN (SELECT source_file FROM flight_files) AND NOT coalesce({BAD_FLIGHT_LINE}, false)")

NEAREST_WEATHER_STATIONS_SQL = """
WITH a AS (SELECT id, any_value(iata_code) AS iata_code, any_value(icao_code) AS icao_code,
    radians(any_value(latitude_deg)::DOUBLE) AS lat, radians(any_value(longitude_deg)::DOUBLE) AS lon FROM airport_directory GROUP BY id),
s AS (SELECT airport_rk, arg_min(a.lat, a.id) AS lat, arg_min(a.lon, a.id) AS lon
  FROM (SELECT DISTINCT regexp_replace(station_file, '\\.csv$', '') AS airport_rk FROM weather_lines)
  JOIN a ON a.icao_code = airport_rk WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL GROUP BY 1),
d AS (SELECT a.id, s.airport_rk, 2 * 6371 * asin(least(1, sqrt(pow(sin((s.lat - a.lat) / 2), 2)
    + cos(a.lat) * cos(s.lat) * pow(sin((s.lon - a.lon) / 2), 2)))) AS km FROM a, s WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL)
SELECT a.id AS airport_id, a.iata_code, n.airport_rk, n.km AS distance_km
FROM a LEFT JOIN (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY id ORDER BY km, airport_rk) = 1) n ON n.id = a.id
"""


def _next_clock(after: str, clock: str) -> str:
    """First time at or after ``after`` when the clock shows ``clock``."""
    shown = f"(CAST({clock} AS INTEGER) // 100 * 3600 + CAST({clock} AS INTEGER) % 100 * 60)"
    now = f"CAST(epoch({after} - date_trunc('day', {after})) AS BIGINT)"
    return f"({after} + to_seconds((({shown} - {now}) % 86400 + 86400) % 86400))"


PEAK_AIRCRAFT_ON_GROUND_SQL = f"""
WITH f AS (SELECT *, CAST(flight_date AS TIMESTAMP) + to_minutes(CAST(scheduled_dep_tm AS INTEGER) // 100 * 60 + CAST(scheduled_dep_tm AS INTEGER) % 100)
    + to_seconds(CAST(ceil(dep_delay_min * 60) AS BIGINT)) AS gone FROM {_DATED}
  WHERE flight_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND cancelled_flg = 0),
o AS (SELECT *, {_next_clock("gone", "wheels_off_tm")} AS off_at FROM f),
legs AS (SELECT DISTINCT tail_num, off_at, {_next_clock("(off_at - INTERVAL 4 HOUR)", "wheels_on_tm")} AS on_at, origin_code, dest_code FROM o
  WHERE tail_num IS NOT NULL AND off_at IS NOT NULL AND wheels_on_tm IS NOT NULL AND origin_code IS NOT NULL AND dest_code IS NOT NULL),
stays AS (SELECT dest_code AS airport_code, on_at AS since, until FROM (
    SELECT *, lead(off_at) OVER w AS until, lead(origin_code) OVER w AS left_from FROM legs
    WINDOW w AS (PARTITION BY tail_num ORDER BY off_at, on_at, origin_code, dest_code)) WHERE left_from = dest_code AND until > on_at),
present AS (SELECT a.airport_code, a.since, count(*) AS aircraft FROM (SELECT DISTINCT airport_code, since FROM stays) a
  JOIN stays s ON s.airport_code = a.airport_code AND s.since <= a.since AND a.since < s.until GROUP BY ALL)
SELECT airport_code, (SELECT count(*) FROM stays s WHERE s.airport_code = p.airport_code) AS stays,
  max(aircraft) AS peak_aircraft, arg_min(since, (-aircraft, since)) AS peak_from
FROM present p GROUP BY airport_code
"""

CANCELLATIONS_BY_WEATHER_SQL = f"""
WITH st AS (SELECT iata_code, min(icao_code) AS airport_rk FROM {_DIM} WHERE iata_code IS NOT NULL GROUP BY 1),
h AS (SELECT * FROM ({WEATHER_HISTORY_SQL})),
f AS (SELECT origin_airport_dk, timezone('UTC', scheduled_dep_tm) AS t, NULL AS reason, false AS cancelled FROM {_COMPLETED}
  UNION ALL SELECT origin_airport_dk, scheduled_dep_tm, cancellation_reason, true FROM {_CANCELLED})
SELECT f.origin_airport_dk, h.description_rain, count(*) AS flights, count(*) FILTER (WHERE cancelled) AS cancelled,
  count(*) FILTER (WHERE cancelled AND reason = 'Weather') AS weather_cancelled, count(*) FILTER (WHERE cancelled) / count(*) AS cancelled_share
FROM f LEFT JOIN st ON st.iata_code = f.origin_airport_dk
LEFT JOIN h ON h.airport_rk = st.airport_rk AND h.effective_from_dttm <= f.t AND f.t <= h.effective_to_dttm
GROUP BY ALL
"""

REFRESH_MARTS_SQL = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in {
    "daily_origin_delays": DAILY_ORIGIN_DELAYS_SQL, "cancellation_summary": CANCELLATION_SUMMARY_SQL,
    "carrier_punctuality": CARRIER_PUNCTUALITY_SQL, "delay_cause_report": DELAY_CAUSE_REPORT_SQL,
    "weather_delay_exposure": WEATHER_DELAY_EXPOSURE_SQL, "route_delay_by_weather": ROUTE_DELAY_BY_WEATHER_SQL,
    "cancellations_by_weather": CANCELLATIONS_BY_WEATHER_SQL, "daily_station_weather": DAILY_STATION_WEATHER_SQL}.items())

SPLIT_BY_FLAG_SQL = f"""
SELECT *, CASE WHEN cancelled_flag THEN 'true' ELSE 'false' END AS side FROM {_STAGED} WHERE cancelled_flag IS NOT NULL
"""

PROJECT_RENAME_SQL = f"""
SELECT carrier_flight_num, flight_dt, scheduled_dep_tm, actual_dep_tm, origin_code AS origin_airport_dk,
  dest_code AS dest_airport_dk, carrier_code, distance AS distance_miles, dep_delay_min, arr_delay_min,
  carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min, late_aircraft_delay_min,
  wheels_off_tm, wheels_on_tm, cancelled_flg, cancellation_code
FROM {_RAW}
"""

CONFORM_TYPES_SQL = f"SELECT * EXCLUDE (flight_id, processed_dttm) FROM {_STAGED}"

_CLOCKS = ["scheduled_dep_tm", "actual_dep_tm", "wheels_off_tm", "wheels_on_tm"]

HHMM_TO_TIMESTAMP_SQL = f"""
SELECT flight_id, flight_date, {", ".join(_CLOCKS)}, {", ".join(f"{_wall(c)} AS {c}_wall" for c in _CLOCKS)}
FROM {_STAGED} WHERE NOT cancelled_flag
"""

LOCALIZE_TIMESTAMPS_SQL = f"""
SELECT flight_id, flight_date, {", ".join(_CLOCKS)},
  {", ".join(f"{_wall(c)} AT TIME ZONE 'America/Denver' AS {c}_wall" for c in _CLOCKS)}
FROM {_STAGED} WHERE NOT cancelled_flag
"""

SURROGATE_KEY_SQL = f"SELECT CAST(gen_random_uuid() AS VARCHAR) AS reading_id, * FROM {_STG_W}"

WEATHER_HISTORY_CHECKS_SQL = f"""
WITH h AS (SELECT * FROM ({WEATHER_HISTORY_SQL})),
chain AS (SELECT *, lead(effective_from_dttm) OVER (PARTITION BY airport_rk ORDER BY effective_from_dttm, effective_to_dttm) AS next_from,
                 count(*) OVER (PARTITION BY hash_key) AS copies FROM h)
SELECT 'hash_key_not_null' AS check_name, count(*) FILTER (WHERE hash_key IS NULL) AS violations FROM h
UNION ALL SELECT 'effective_from_not_null', count(*) FILTER (WHERE effective_from_dttm IS NULL) FROM h
UNION ALL SELECT 'hash_key_unique', count(*) FILTER (WHERE hash_key IS NOT NULL AND copies > 1) FROM chain
UNION ALL SELECT 'text_length', count(*) FILTER (WHERE length(rtrim(description_rain, ' ')) > 100
                                              OR length(rtrim(descr_vision, ' ')) > 100) FROM h
UNION ALL SELECT 'one_current_per_station', count(*) FILTER (WHERE n <> 1)
          FROM (SELECT airport_rk, count(*) FILTER (WHERE is_current_flg) AS n FROM h GROUP BY 1)
UNION ALL SELECT 'interval_chain', count(*) FILTER (WHERE next_from IS NOT NULL
                                                 AND effective_to_dttm <> next_from - INTERVAL 1 MILLISECOND) FROM chain
"""

# Queries whose rows carry random ids; compared without those columns.
RANDOM_ID_COLUMNS = {
    "stage_flights": ["flight_id"],
    "build_completed_flights": ["flight_id"],
    "build_cancelled_flights": ["cancellation_id"],
    "completed_flights_mountain_time": ["flight_id"],
    "completed_flights_reference_minutes": ["flight_id"],
    "cancelled_flights_reference_minutes": ["cancellation_id"],
    "completed_flights_all_origins": ["flight_id"],
    "cancelled_flights_all_origins": ["cancellation_id"],
    "refresh_layer_table": ["flight_id"],
    "filter_in_list": ["flight_id"],
    "fill_nulls": ["flight_id"],
    "decode_codes": ["flight_id"],
    "left_lookup": ["flight_id"],
    "stg_flights": ["flight_id"],
    "completed_flights": ["flight_id"],
    "cancelled_flights": ["cancellation_id"],
    "split_by_flag": ["flight_id"],
    "apply_defaults": ["flight_id"],
    "hhmm_to_timestamp": ["flight_id"],
    "localize_timestamps": ["flight_id"],
    "surrogate_key": ["reading_id"],
    "backfill_flight_month": ["flight_id", "processed_dttm"],
    "recover_rejected_flights": ["flight_id", "processed_dttm"],
}

# SQL by job name, including the jobs with random ids.
REFERENCE_SQL = {
    "delay_cause_report": DELAY_CAUSE_REPORT_SQL,
    "route_delay_by_weather": ROUTE_DELAY_BY_WEATHER_SQL,
    "knock_on_delays": KNOCK_ON_DELAYS_SQL,
    "add_missing_airports": ADD_MISSING_AIRPORTS_SQL,
    "flight_load_report": FLIGHT_LOAD_REPORT_SQL,
    "ingest_flight_files": RAW_FLIGHTS_SQL,
    "resume_flight_ingest": None,
    "flight_line_errors": FLIGHT_LINE_ERRORS_SQL,
    "stage_flights": STAGED_FLIGHTS_SQL,
    "stage_airports": AIRPORT_DIMENSION_SQL,
    "publish_airport_dimension": AIRPORT_DIMENSION_SQL,
    "ingest_airport_directory": "SELECT * FROM airport_directory",
    "build_completed_flights": COMPLETED_FLIGHTS_SQL,
    "build_cancelled_flights": CANCELLED_FLIGHTS_SQL,
    "refresh_layer_table": COMPLETED_FLIGHTS_SQL,
    "completed_flights_mountain_time": completed_flights_sql(tz="America/Denver"),
    "completed_flights_reference_minutes": completed_flights_sql(zero_small_minutes=True),
    "cancelled_flights_reference_minutes": cancelled_flights_sql(zero_small_minutes=True),
    "completed_flights_all_origins": COMPLETED_FLIGHTS_ALL_ORIGINS_SQL,
    "cancelled_flights_all_origins": CANCELLED_FLIGHTS_ALL_ORIGINS_SQL,
    "ingest_weather_files": RAW_WEATHER_SQL,
    "weather_load_report": WEATHER_LOAD_REPORT_SQL,
    "weather_line_errors": WEATHER_LINE_ERRORS_SQL,
    "stage_weather": STAGED_WEATHER_SQL,
    "build_weather_history": WEATHER_HISTORY_SQL,
    "weather_row_hash_keys": WEATHER_ROW_HASH_KEYS_SQL,
    "weather_current_readings": WEATHER_CURRENT_READINGS_SQL,
    "weather_time_conflicts": WEATHER_TIME_CONFLICTS_SQL,
    "daily_station_weather": DAILY_STATION_WEATHER_SQL,
    "weather_repeated_readings": WEATHER_REPEATED_READINGS_SQL,
    "weather_in_force_hourly": WEATHER_IN_FORCE_HOURLY_SQL,
    "weather_change_history": WEATHER_CHANGE_HISTORY_SQL,
    "daily_origin_delays": DAILY_ORIGIN_DELAYS_SQL,
    "cancellation_summary": CANCELLATION_SUMMARY_SQL,
    "carrier_punctuality": CARRIER_PUNCTUALITY_SQL,
    "worst_routes_top20": WORST_ROUTES_TOP20_SQL,
    "hub_departures_by_hour": HUB_DEPARTURES_BY_HOUR_SQL,
    "flights_origin_lookup": FLIGHTS_ORIGIN_LOOKUP_SQL,
    "flight_key_violations": FLIGHT_KEY_VIOLATIONS_SQL,
    "flights_unknown_origins": FLIGHTS_UNKNOWN_ORIGINS_SQL,
    "fact_reconciliation": FACT_RECONCILIATION_SQL,
    "overnight_time_anomalies": OVERNIGHT_TIME_ANOMALIES_SQL,
    "cross_file_repeats": CROSS_FILE_REPEATS_SQL,
    "flight_repeated_lines": FLIGHT_REPEATED_LINES_SQL,
    "flights_outside_period": FLIGHTS_OUTSIDE_PERIOD_SQL,
    "flight_late_lines": FLIGHT_LATE_LINES_SQL,
    "flight_clock_errors": FLIGHT_CLOCK_ERRORS_SQL,
    "ambiguous_cancellation_flags": AMBIGUOUS_CANCELLATION_FLAGS_SQL,
    "airport_code_duplicates": AIRPORT_CODE_DUPLICATES_SQL,
    "station_airport_links": STATION_AIRPORT_LINKS_SQL,
    "departure_weather": DEPARTURE_WEATHER_SQL,
    "weather_delay_exposure": WEATHER_DELAY_EXPOSURE_SQL,
    "filter_date_range": FILTER_DATE_RANGE_SQL,
    "normalize_dates": NORMALIZE_DATES_SQL,
    "numeric_to_flag": NUMERIC_TO_FLAG_SQL,
    "filter_in_list": FILTER_IN_LIST_SQL,
    "fill_nulls": FILL_NULLS_SQL,
    "decode_codes": DECODE_CODES_SQL,
    "left_lookup": LEFT_LOOKUP_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "validity_intervals": VALIDITY_INTERVALS_SQL,
    "flag_current": FLAG_CURRENT_SQL,
    "row_hash": ROW_HASH_SQL,
    "union_all": UNION_ALL_SQL,
    "tag_constants": TAG_CONSTANTS_SQL,
    "stamp_load_time": STAMP_LOAD_TIME_SQL,
    "normalize_timestamps": NORMALIZE_TIMESTAMPS_SQL,
    "text_to_int": TEXT_TO_INT_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "stg_airports": AIRPORT_DIMENSION_SQL,
    "dict_airports": AIRPORT_DIMENSION_SQL,
    "stg_weather": STAGED_WEATHER_SQL,
    "weather_history": WEATHER_HISTORY_SQL,
    "stg_flights": STAGED_FLIGHTS_SQL,
    "completed_flights": COMPLETED_FLIGHTS_SQL,
    "cancelled_flights": CANCELLED_FLIGHTS_SQL,
    "weather_reading_gaps": WEATHER_READING_GAPS_SQL,
    "carrier_monthly_cancellations": CARRIER_MONTHLY_CANCELLATIONS_SQL,
    "split_by_flag": SPLIT_BY_FLAG_SQL,
    "project_rename": PROJECT_RENAME_SQL,
    "conform_types": CONFORM_TYPES_SQL,
    "apply_defaults": STAGED_FLIGHTS_SQL,
    "hhmm_to_timestamp": HHMM_TO_TIMESTAMP_SQL,
    "localize_timestamps": LOCALIZE_TIMESTAMPS_SQL,
    "surrogate_key": SURROGATE_KEY_SQL,
    "refresh_table": AIRPORT_DIMENSION_SQL,
    "insert_select": AIRPORT_DIMENSION_SQL,
    "weather_history_checks": WEATHER_HISTORY_CHECKS_SQL,
    "backfill_flight_month": BACKFILL_FLIGHT_MONTH_SQL,
    "nearest_weather_stations": NEAREST_WEATHER_STATIONS_SQL,
    "peak_aircraft_on_ground": PEAK_AIRCRAFT_ON_GROUND_SQL,
    "cancellations_by_weather": CANCELLATIONS_BY_WEATHER_SQL,
    "recover_rejected_flights": RECOVER_REJECTED_FLIGHTS_SQL,
    "refresh_marts": REFRESH_MARTS_SQL,
}
REFERENCE_SQL = {k: v for k, v in REFERENCE_SQL.items() if v is not None}


def exact_sql() -> dict[str, str]:
    """Statements whose every column is determined: no random ids."""
    return {k: v for k, v in REFERENCE_SQL.items() if k not in RANDOM_ID_COLUMNS}

"""Raw layer to staging: airports, weather readings and flights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import clock_int, clock_text_invalid, day_first_timestamp, us_date, us_date_invalid
from skyledger.functions.codes import numeric_to_flag
from skyledger.functions.guards import checked_id, fail_if
from skyledger.functions.loadtime import instant_literal
from skyledger.operators.transforms import round_half_even_int
from skyledger.schemas import (
    FLIGHT_TEXT_LIMITS, STAGED_AIRPORT_COLUMNS, STAGED_FLIGHT_ROUNDED, STAGED_WEATHER_SOURCES,
)

PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2024, 6, 30)


# ---------------------------------------------------------------- airports

def stage_airports(raw_airports: DataFrame) -> DataFrame:
    """Six identifying columns, exact repeats removed (NULLs equal, text exact)."""
    return raw_airports.select(*STAGED_AIRPORT_COLUMNS).distinct()


def publish_airport_dimension(stg_airports: DataFrame) -> DataFrame:
    """The staged airports, unchanged; no key is enforced on IATA codes."""
    return stg_airports.select(*STAGED_AIRPORT_COLUMNS)


# ---------------------------------------------------------------- weather

def stage_weather(raw_weather: DataFrame) -> DataFrame:
    """Parsed wall-clock time and ten renamed measures, exact repeats removed.

    Two different readings at one time both stay.  An unparsable time fails
    the job; a missing one stays NULL, which the history's checks count and
    its publication rejects.
    """
    t = F.col("local_time")
    # Raw readings come from data lines (line 2 on); the line test keeps a
    # header line that an optimizer reaches early from failing the job.
    data_line = F.coalesce(F.col("line_no") != 1, F.lit(True))
    local_time = fail_if(data_line & t.isNotNull() & day_first_timestamp(t).isNull(),
                         "unparsable weather time", day_first_timestamp(t))
    return raw_weather.select(
        "airport_rk", local_time.alias("local_time"),
        *[F.col(src).alias(tgt) for tgt, src in STAGED_WEATHER_SOURCES],
    ).distinct()


# ---------------------------------------------------------------- flights

def flights_in_period(raw_flights: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    """Lines dated in the period, with their ``flight_date``.

    An unreadable date fails the job.  The filter lets such a line through to
    the check behind it, as an optimizer may run filters on lines of rejected
    files too.
    """
    text = F.col("flight_dt")
    kept = raw_flights.where(us_date(text).between(start, end) | us_date_invalid(text))
    return kept.withColumn("flight_date", fail_if(us_date_invalid(text), "flight_dt is not a US date", us_date(text)))


def staged_flight_values(raw_flights: DataFrame, start: date = PERIOD_START,
                         end: date = PERIOD_END) -> DataFrame:
    """The nineteen staged source values of in-period lines, before rounding.

    Clock texts become integers (non-digit text fails the job, as does an
    unreadable flight date); the cancelled flag is false only for 0.
    """
    dated = flights_in_period(raw_flights, start, end)

    def clock(c: str) -> Column:
        return fail_if(clock_text_invalid(F.col(c)), f"{c} is not a clock value",
                       clock_int(F.col(c))).alias(c)

    return dated.select(
        "carrier_flight_num", "flight_date",
        clock("scheduled_dep_tm"), clock("actual_dep_tm"),
        F.col("origin_code").alias("origin_airport_dk"),
        F.col("dest_code").alias("dest_airport_dk"),
        "carrier_code",
        F.col("distance").alias("distance_miles"),
        "dep_delay_min", "arr_delay_min", "carrier_delay_min", "weather_delay_min",
        "nas_delay_min", "security_delay_min", "late_aircraft_delay_min",
        clock("wheels_off_tm"), clock("wheels_on_tm"),
        numeric_to_flag(F.col("cancelled_flg")).alias("cancelled_flag"),
        "cancellation_code",
    )


def stage_flights(raw_flights: DataFrame, start: date = PERIOD_START, end: date = PERIOD_END,
                  processed_at=None) -> DataFrame:
    """Typed, de-duplicated in-period flights with a cancelled flag and new ids.

    De-duplication runs on the values before rounding, so flights that differ
    only in a fraction stay two rows.  Doubles then round half to even.
    """
    return stage_flights_from_values(staged_flight_values(raw_flights, start, end).distinct(),
                                     processed_at)


def stage_flights_from_values(distinct: DataFrame, processed_at=None) -> DataFrame:
    """Round, check lengths and add ids to distinct staged values."""
    cols = [round_half_even_int(F.col(c)).alias(c) if c in STAGED_FLIGHT_ROUNDED else F.col(c)
            for c in distinct.columns]
    return distinct.select(checked_id(FLIGHT_TEXT_LIMITS).alias("flight_id"), *cols,
                           instant_literal(processed_at).alias("processed_dttm"))

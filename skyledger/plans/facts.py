"""Staged flights to the completed- and cancelled-flight facts.

Both facts take the departures of the chosen origins, look each one up in the
airport dimension (a left join that keeps unmatched flights and repeats a
flight once per dimension row carrying its code), and turn ``HHMM`` clock
values into timestamps on the flight date.  The unique key
(carrier_flight_num, scheduled_dep_tm, origin_airport_dk) is checked on the
written rows before the table is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import clock_invalid, clock_on_date, wall_clock_instant
from skyledger.functions.codes import cancellation_reason
from skyledger.functions.loadtime import instant_literal
from skyledger.operators.joins import left_lookup
from skyledger.operators.transforms import filter_in_list, split_by_flag
from skyledger.functions.guards import checked_id, fail_if
from skyledger.schemas import CANCELLATION_CODE_LIMIT, DELAY_CAUSE_COLUMNS, FLIGHT_FACT_KEY, FLIGHT_TEXT_LIMITS

# The four origin airports the facts cover by default.
DEFAULT_ORIGINS = ("JAC", "LAR", "GCC", "RIW")


def wall_clock(col: str, zero_small_minutes: bool = False) -> Column:
    """Flight-date wall clock of an ``HHMM`` column; invalid values fail."""
    h = F.col(col)
    return fail_if(clock_invalid(h, zero_small_minutes), f"{col} is not a time of day",
                   clock_on_date(F.col("flight_date"), h, zero_small_minutes))


def _in_scope(stg_flights: DataFrame, dimension: DataFrame, origins, cancelled: bool) -> DataFrame:
    cancelled_rows, done = split_by_flag(stg_flights, "cancelled_flag")
    rows = cancelled_rows if cancelled else done
    rows = filter_in_list(rows, "origin_airport_dk", origins)
    return left_lookup(rows, dimension, "origin_airport_dk", "iata_code")


def completed_flights(stg_flights: DataFrame, dimension: DataFrame, origins=DEFAULT_ORIGINS,
                      tz: str = "UTC", processed_at=None,
                      zero_small_minutes: bool = False) -> DataFrame:
    """Non-cancelled departures with four instants and zero-filled delay causes.

    ``origins=None`` covers every origin.  Wall-clock times are read as
    instants in ``tz``.  With ``zero_small_minutes`` one-digit minutes read as
    zero, as the original load computed them.
    """
    rows = _in_scope(stg_flights, dimension, origins, cancelled=False)

    def instant(c: str) -> Column:
        return wall_clock_instant(wall_clock(c, zero_small_minutes), tz).alias(c)

    causes = [F.coalesce(F.col(c), F.lit(0)).alias(
        "late_aircraft_min" if c == "late_aircraft_delay_min" else c) for c in DELAY_CAUSE_COLUMNS]
    return rows.select(
        checked_id(FLIGHT_TEXT_LIMITS).alias("flight_id"),
        "carrier_flight_num", "flight_date", instant("scheduled_dep_tm"), instant("actual_dep_tm"),
        "origin_airport_dk", "dest_airport_dk", "carrier_code", "distance_miles",
        "dep_delay_min", "arr_delay_min", *causes,
        instant("wheels_off_tm"), instant("wheels_on_tm"),
        instant_literal(processed_at).alias("processed_dttm"),
    )


def cancelled_flights(stg_flights: DataFrame, dimension: DataFrame, origins=DEFAULT_ORIGINS,
                      processed_at=None, zero_small_minutes: bool = False) -> DataFrame:
    """Cancelled departures with their wall-clock scheduled time and reason."""
    rows = _in_scope(stg_flights, dimension, origins, cancelled=True)
    return rows.select(
        checked_id({**FLIGHT_TEXT_LIMITS, **CANCELLATION_CODE_LIMIT}).alias("cancellation_id"),
        "carrier_flight_num",
        wall_clock("scheduled_dep_tm", zero_small_minutes).alias("scheduled_dep_tm"),
        "origin_airport_dk", "dest_airport_dk", "carrier_code", "cancellation_code",
        cancellation_reason(F.col("cancellation_code")).alias("cancellation_reason"),
        instant_literal(processed_at).alias("processed_dttm"),
    )


def count_key_copies(df: DataFrame, keys: list[str] = FLIGHT_FACT_KEY, out: str = "key_copies") -> DataFrame:
    """Add how many rows share each row's complete key (1 where a key part is NULL).

    One shuffle on the full key, which spreads even a hot origin because the
    flight number and time are part of it.
    """
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    return df.withColumn(out, F.when(complete, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
                         .otherwise(F.lit(1)))


def split_repeated_keys(df: DataFrame, keys: list[str] = FLIGHT_FACT_KEY) -> tuple[DataFrame, DataFrame]:
    """(rows whose complete key is unique, rows whose complete key repeats)."""
    counted = count_key_copies(df, keys, "__copies")
    kept = counted.where(F.col("__copies") == 1).drop("__copies")
    repeated = counted.where(F.col("__copies") > 1).drop("__copies")
    return kept, repeated

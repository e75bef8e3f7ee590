"""Weather in force at each departure, while flight files and weather lines arrive.

Both streams run as one query, so each micro-batch may bring flight files,
weather lines or both, and a restart resumes both.  A batch first brings the facts
and the weather history up to date, then attaches the weather anew to the
months that its rows can change: those of its flights, and all from its
earliest reading on.  Either stream may run ahead: flights without a reading
yet have NULL weather until one comes.  Nothing is kept beside the published
tables, and writing a month again gives the same rows, so a replayed batch
neither loses nor repeats a flight.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans import incremental, marts, staging
from skyledger.sources.tables import Warehouse
from skyledger.sources.weather_files import typed_weather_lines
from skyledger.streaming import flights, weather

RESULT = ("dds", "departure_weather")
#: Readings further behind the newest one are left out.
ALLOWED_LATENESS = timedelta(days=200)


def _months(rows: DataFrame) -> set[str]:
    return {r[0] for r in rows.select(incremental.flight_month()).distinct().collect() if r[0]}


def _merge_weather(wh: Warehouse, lines: DataFrame, lateness: timedelta) -> datetime | None:
    """Merge new readings into the history; returns the time of the earliest one."""
    readings = wh.refresh(staging.stage_weather(typed_weather_lines(lines)), "work", "departure_readings_new")
    if wh.exists(*weather.STATE):
        newest = wh.read(*weather.STATE).agg(F.max("local_time")).first()[0]
        if newest:
            readings = readings.where(F.col("local_time") >= F.lit(newest - lateness).cast("timestamp_ntz"))
    incremental.merge_readings(wh, readings, *weather.STATE)
    return readings.agg(F.min("local_time")).first()[0]


def departures_batch(wh: Warehouse, flight_lines: DataFrame, weather_lines: DataFrame, manifest: flights.Manifest, dimension: DataFrame,
                     lateness: timedelta = ALLOWED_LATENESS, batch_id: int | None = None) -> None:
    """Take in one micro-batch of both streams and publish the months it changes."""
    files = set() if flight_lines.isEmpty() else flights.facts_batch(wh, flight_lines, manifest, dimension, batch_id=batch_id)
    # The first batch creates the history even without a reading.
    earliest = None if wh.exists(*weather.STATE) and weather_lines.isEmpty() else _merge_weather(wh, weather_lines, lateness)
    if not wh.exists(*flights.COMPLETED):
        return
    completed = wh.read(*flights.COMPLETED)
    done = _months(wh.read(*RESULT)) if wh.exists(*RESULT) else set()
    # Months not published yet came with this batch, or with one that stopped before this step.
    present = _months(completed)
    months = {m for m in present if m not in done or earliest and m >= f"{earliest:%Y-%m}"}
    if files and wh.exists(*flights.RAW):
        months |= _months(staging.flights_in_period(flights.lines_of(wh, files))) & present
    rows = marts.departure_weather(completed.where(incremental.flight_month().isin(sorted(months))), weather.current_history(wh), dimension, ["flight_date"])
    if wh.exists(*RESULT):
        wh.replace_parts(rows, *RESULT, incremental.flight_month(), months)
    else:
        wh.refresh(rows, *RESULT, part=incremental.flight_month())


def start_departure_weather(wh: Warehouse, flight_lines: DataFrame, weather_lines: DataFrame, manifest: flights.Manifest, dimension: DataFrame,
                            checkpoint: str, lateness: timedelta = ALLOWED_LATENESS, available_now: bool = True) -> StreamingQuery:
    """Keep the weather at departure up to date from two streams of lines."""
    kinds = {"flight": flight_lines, "weather": weather_lines}

    def tagged(kind: str) -> DataFrame:
        return kinds[kind].select(*[(F.struct("*") if k == kind else F.lit(None).cast(rows.schema)).alias(k) for k, rows in kinds.items()])

    def take(batch: DataFrame, batch_id: int) -> None:
        lines = {kind: batch.where(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in kinds}
        # Few beside the flight lines, which reading them passes over each time.
        readings = lines["weather"].persist()
        try:
            departures_batch(wh, lines["flight"], readings, manifest, dimension, lateness, batch_id)
        finally:
            readings.unpersist()

    writer = tagged("flight").unionByName(tagged("weather")).writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

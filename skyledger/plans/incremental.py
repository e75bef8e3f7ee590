"""Incremental loads: resumable file ingest and fact upserts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.checks import require_unique
from skyledger.operators.joins import broadcast_file_list
from skyledger.plans import weather
from skyledger.plans.refresh import _history_keys
from skyledger.plans.staging import stage_flights_from_values, staged_flight_values
from skyledger.schemas import FLIGHT_FACT_KEY, FLIGHT_TEXT_LIMITS
from skyledger.sources.flight_files import file_load_report, ingest_flight_lines, line_is_bad, typed_flight_lines
from skyledger.sources.tables import Warehouse, insert_select


def files_arrived_by(files: DataFrame, cutoff) -> DataFrame:
    """Manifest rows of the files delivered at or before ``cutoff`` (None: all)."""
    if cutoff is None:
        return files
    return files.where(F.col("arrived_at") <= F.lit(cutoff).cast("timestamp"))


def resume_flight_ingest(wh: Warehouse, rows: DataFrame, files: DataFrame, processed_at,
                         arrived_by=None, layer: str = "raw", table: str = "raw_flights") -> DataFrame:
    """Load the accepted files that are not in the raw table yet.

    The raw table's commit record lists the files it holds; each call
    appends the rows of its newly accepted files and extends that list in
    the same commit, so a stopped run is resumed by calling again and a
    repeated call loads nothing twice.  Only file names (bounded by the
    manifest) pass through the driver.  Returns the raw table afterwards.
    """
    done = set(wh.meta(layer, table).get("source_files", [])) if wh.exists(layer, table) else set()
    candidates = files_arrived_by(files, arrived_by).select("source_file")
    if done:
        seen = files.sparkSession.createDataFrame([(f,) for f in sorted(done)], "source_file string")
        candidates = candidates.join(F.broadcast(seen), "source_file", "left_anti")
    report = file_load_report(rows.join(candidates, "source_file", "left_semi"), files.join(
        candidates, "source_file", "left_semi"))
    accepted = [r.source_file for r in report.where(F.col("status") == "loaded").select("source_file").collect()]
    if accepted or not wh.exists(layer, table):
        chosen = files.sparkSession.createDataFrame([(f, "loaded") for f in accepted], "source_file string, status string")
        new_rows = ingest_flight_lines(rows, files, processed_at, report=chosen)
        wh.append(new_rows, layer, table, meta_items={"source_files": accepted})
    return wh.read(layer, table)


def upsert_facts(existing: DataFrame, incoming: DataFrame, id_col: str = "flight_id",
                 key: list[str] = FLIGHT_FACT_KEY) -> DataFrame:
    """Merge ``incoming`` fact rows into ``existing`` by unique key.

    New keys are inserted; existing keys take the incoming row's values and
    keep their id.  Rows with a NULL in their key are the same only when all
    their values are.  Applying the same incoming rows again changes nothing but
    load times.
    """
    values = [c for c in existing.columns if c not in (id_col, "processed_dttm")]
    other = [F.col(c).alias(f"__k_{c}") for c in values]
    prior = existing.select(*other, F.col(id_col).alias("__old_id"))
    whole_key = reduce(and_, [F.col(k).isNotNull() for k in key])
    same_values = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in values])
    cond = [*[F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key], whole_key | same_values]
    updated = (incoming.join(prior, cond, "left")
               .withColumn(id_col, F.coalesce(F.col("__old_id"), F.col(id_col)))
               .select(*existing.columns))
    untouched = existing.join(incoming.select(*other), cond, "left_anti")
    return untouched.unionByName(updated)


def recover_rejected_lines(wh: Warehouse, rows: DataFrame, files: DataFrame, processed_at, layer: str, table: str,
                           quarantine: tuple[str, str] = ("quarantine", "rejected_flight_lines")) -> DataFrame:
    """Append the good lines of rejected files to a staged flights table.

    The table holds the staged flights of all loaded files.  Bad lines go to the
    quarantine table with their ``row_id``.  Flights are compared by their source
    values, before rounding, with those of the loaded files and of files
    recovered before, which the table's commit record lists; so a repeated
    call adds nothing.  An over-long text fails the job and leaves the table as it
    was.  Returns the table afterwards.
    """
    report = wh.refresh(file_load_report(rows, files), "work", f"{table}_load_report")
    rejected = report.where("status = 'rejected'").select("source_file")
    known = set(wh.meta(layer, table).get("recovered_files", []))
    fresh = [r.source_file for r in rejected.collect() if r.source_file not in known]
    if not fresh:
        return wh.read(layer, table)
    lines = rows.join(broadcast_file_list(rejected, bounded_by=files), "source_file", "left_semi")
    wh.refresh(lines.where(line_is_bad()), *quarantine)
    good = typed_flight_lines(lines.where(~line_is_bad()))
    loaded = ingest_flight_lines(rows, files, processed_at, report=report).drop("processed_dttm")
    if known:
        loaded = loaded.unionByName(good.where(F.col("source_file").isin(sorted(known))))
    new = staged_flight_values(good.where(F.col("source_file").isin(fresh))).subtract(staged_flight_values(loaded))
    wh.append(stage_flights_from_values(new, processed_at), layer, table, meta_items={"recovered_files": fresh})
    return wh.read(layer, table)


def flight_month() -> Column:
    """Part of a fact table that a flight belongs to, such as ``2024-03``."""
    return F.substring(F.col("flight_date").cast("string"), 1, 7)


def _unique_key(rows: DataFrame) -> None:
    require_unique(rows, FLIGHT_FACT_KEY, "flight_fact_unique_key")


def publish_by_month(wh: Warehouse, facts: DataFrame, layer: str, table: str) -> DataFrame:
    """Publish flight facts with files of their own for each month."""
    return wh.refresh(facts, layer, table, [_unique_key], part=flight_month(), lengths=FLIGHT_TEXT_LIMITS)


def checked_upsert(wh: Warehouse, incoming: DataFrame, layer: str, table: str) -> DataFrame:
    """Upsert into a fact table published by month, validating the key before swapping.

    Only the months around the incoming flights are read and written again: a
    departure at midnight shares its time with the next or the last date.
    """
    incoming = wh.refresh(incoming, "work", f"{table}_incoming")
    days = F.array("flight_date", F.date_sub("flight_date", 1), F.date_add("flight_date", 1))
    months = [r[0] for r in incoming.select(F.explode(days).alias("flight_date")).select(flight_month()).distinct().collect()]
    merged = upsert_facts(wh.read(layer, table, parts=months), incoming)
    return wh.replace_parts(merged, layer, table, flight_month(), months, [_unique_key])


def backfill_month(wh: Warehouse, facts: DataFrame, layer: str, table: str, month: str) -> DataFrame:
    """Replace one month of a fact table published by month; returns the table.

    Other months keep their files, ids and load times, even where ``facts``
    holds more of their flights.  If the unique key repeats in the resulting
    table the job fails and the table stays as it was.
    """
    return wh.replace_parts(facts.where(flight_month() == month), layer, table, flight_month(), [month], [_unique_key])


def merge_readings(wh: Warehouse, stg_new: DataFrame, layer: str, table: str, processed_at=None) -> DataFrame:
    """Merge staged readings into a table of history versions, created if absent.

    Each station has files of its own, and only the stations with new readings
    are read and written again.  Only their names pass through the driver.
    """
    station = F.col(weather.STATION)
    if not wh.exists(layer, table):
        return wh.refresh(weather.version_state(stg_new, processed_at), layer, table, [_history_keys], part=station)
    stations = [r[0] for r in stg_new.select(station).distinct().collect()]
    merged = weather.merge_versions(wh.read(layer, table, parts=stations), stg_new, processed_at)
    return wh.replace_parts(merged, layer, table, station, stations, [_history_keys])


def add_missing_airports(wh: Warehouse, stg_flights: DataFrame, layer: str, table: str) -> DataFrame:
    """Append a placeholder for every code of a flight that no airport has.

    A placeholder holds the code alone; its ICAO code is ``Unknown``.  Codes
    compare exactly.  A repeated call adds nothing.  Returns the table afterwards.
    """
    known = wh.read(layer, table).select("iata_code")
    used = stg_flights.select(F.explode(F.array("origin_airport_dk", "dest_airport_dk")).alias("iata_code"))
    missing = used.dropna().distinct().join(known, "iata_code", "left_anti")
    insert_select(wh, missing, layer, table, ["iata_code"], {"icao_code": F.lit("Unknown")})
    return wh.read(layer, table)

"""Continuous flight ingest and fact maintenance.

The source is a streaming DataFrame of landing flight lines in which every
delivered file appears whole (one landing file per delivered file, read with
``maxFilesPerTrigger`` so files are taken in delivery order).  Each
micro-batch is handled by ``foreachBatch``:

* files are accepted or rejected whole by the same rules as the batch load;
* rows of files already in the raw table are skipped, so a replayed batch
  after a restart commits nothing twice;
* rejected files are appended to a report table, with their batch;
* lines of files that the manifest does not name are kept aside, and load in
  the first batch after it does.

The fact stream also stages each file against everything staged before
(de-duplication by a digest of the nineteen staged values) and appends the
new completed and cancelled facts.  Every table it writes lists its finished
files in the same commit as their rows, so a batch that stopped part-way is
completed by its replay.

The manifest may be a function that returns it; it is then called in every
batch and so sees files that were listed after the stream began.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.checks import require_unique
from skyledger.plans import facts, staging
from skyledger.schemas import FLIGHT_FACT_KEY, STAGED_FLIGHT_VALUE_COLUMNS
from skyledger.sources.flight_files import file_load_report, ingest_flight_lines
from skyledger.sources.tables import Warehouse

RAW = ("raw", "raw_flights")
REJECTED = ("reports", "rejected_flight_files")
UNLISTED = ("raw", "unlisted_flight_rows")
STAGED_KEYS = ("stg", "stg_flight_value_keys")
STAGED = ("stg", "stg_flights")
COMPLETED = ("dds", "completed_flights")
CANCELLED = ("dds", "cancelled_flights")

Manifest = DataFrame | Callable[[], DataFrame]


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _listed(manifest: Manifest) -> DataFrame:
    return manifest() if callable(manifest) else manifest


def _finished(wh: Warehouse, table: tuple[str, str]) -> set[str]:
    """Files whose rows the table holds."""
    return set(wh.meta(*table).get("source_files", []))


def lines_due(wh: Warehouse, batch: DataFrame, manifest: DataFrame, table: tuple[str, str] = RAW) -> DataFrame:
    """The batch's lines, and those kept aside of files that are listed by now.

    Leaves out kept lines of files that ``table`` holds or that were rejected.
    """
    waiting = _finished(wh, UNLISTED) - _finished(wh, table) - _finished(wh, REJECTED)
    if not waiting:
        return batch
    names = batch.sparkSession.createDataFrame([(n,) for n in sorted(waiting)], "source_file string")
    listed = names.join(manifest, "source_file", "left_semi").join(batch, "source_file", "left_anti")
    return batch.unionByName(wh.read(*UNLISTED).join(listed, "source_file", "left_semi"))


def ingest_batch(wh: Warehouse, batch: DataFrame, manifest: Manifest, processed_at=None, batch_id: int | None = None) -> DataFrame:
    """Load one micro-batch of landing lines; returns the raw rows it added."""
    manifest = _listed(manifest)
    return _ingest_lines(wh, lines_due(wh, batch, manifest), manifest, processed_at or _now(), batch_id)[1]


def _ingest_lines(wh: Warehouse, lines: DataFrame, manifest: DataFrame, processed_at, batch_id: int | None) -> tuple[set[str], DataFrame]:
    """Accept or reject each file of ``lines``; returns their names and the raw rows added.

    The lines are read twice, to judge them and to load them.  They are not
    cached: that costs more than reading the landing files again.

    Every table records the files it holds in its commit records, in the same
    commit as the rows, so a replayed batch finds its files there and adds
    nothing.  Only file names (at most ``maxFilesPerTrigger`` per batch, and
    those listed late) pass through the driver.
    """
    spark = lines.sparkSession
    report = file_load_report(lines, manifest).where("lines > 0 and source_file is not null").collect()
    names = {r.source_file for r in report}
    done = _finished(wh, RAW) | _finished(wh, REJECTED)
    report = [r for r in report if r.source_file not in done]
    by_status = {status: [r.source_file for r in report if r.status == status] for status in ("loaded", "rejected", "unlisted")}
    aside = sorted(set(by_status["unlisted"]) - _finished(wh, UNLISTED))
    if aside:
        chosen = spark.createDataFrame([(n,) for n in aside], "source_file string")
        wh.append(lines.join(chosen, "source_file", "left_semi"), *UNLISTED, meta_items={"source_files": aside})
    told = set(wh.meta(*REJECTED).get("unlisted_files", []))
    turned_down = [r for r in report if r.status == "rejected" or r.status == "unlisted" and r.source_file not in told]
    if turned_down:
        rows = spark.createDataFrame(
            [(*r, batch_id) for r in turned_down],
            "source_file string, period string, lines bigint, bad_lines bigint, status string, batch_id bigint",
        ).withColumn("seen_at", F.lit(processed_at).cast("timestamp"))
        wh.append(rows, *REJECTED, meta_items={"source_files": by_status["rejected"], "unlisted_files": by_status["unlisted"]})
    accepted = by_status["loaded"]
    rows = _accepted_lines(lines, manifest, accepted, processed_at)
    if accepted:
        return names, wh.append(rows, *RAW, meta_items={"source_files": accepted})
    return names, rows.limit(0)


def _accepted_lines(lines: DataFrame, manifest: DataFrame, files: list[str], processed_at) -> DataFrame:
    """Typed lines of files that are known to be good, so their lines are not judged again."""
    report = lines.sparkSession.createDataFrame([(n, "loaded") for n in files], "source_file string, status string")
    return ingest_flight_lines(lines, manifest, processed_at, report=report)


def rejected_files(wh: Warehouse) -> DataFrame:
    """Files whose lines arrived but are not loaded, why, and in which batch that was decided.

    A file that was listed after its lines came counts by its last decision.
    """
    spark = wh.spark
    if not wh.exists(*REJECTED):
        return spark.createDataFrame([], "source_file string, status string, lines bigint, bad_lines bigint, batch_id bigint")
    loaded = spark.createDataFrame([(n,) for n in sorted(_finished(wh, RAW))], "source_file string")
    last = wh.read(*REJECTED).join(loaded, "source_file", "left_anti").groupBy("source_file").agg(
        F.max_by(F.struct("status", "lines", "bad_lines", "batch_id"), F.struct("batch_id", "seen_at", F.col("status") == "rejected")).alias("last"))
    return last.select("source_file", "last.*")


def start_flight_ingest(wh: Warehouse, lines: DataFrame, manifest: Manifest, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Run the raw flight load on a stream of landing lines."""
    writer = (lines.writeStream.foreachBatch(lambda df, batch_id: ingest_batch(wh, df, manifest, batch_id=batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _value_key():
    values = F.struct(*[F.col(c) for c in STAGED_FLIGHT_VALUE_COLUMNS])
    return F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256)


def _keys_near(wh: Warehouse, span) -> DataFrame:
    """Keys of staged values that may equal values dated in ``span``.

    Equal values have equal dates, so the range filter spares older files.  Keys
    written before dates were kept with them have none, and always count.
    """
    keys = wh.read(*STAGED_KEYS)
    if "flight_date" in keys.columns:
        keys = keys.where(F.col("flight_date").between(F.lit(span["lo"]), F.lit(span["hi"])) | F.col("flight_date").isNull())
    return keys.select("__value_key")


def facts_batch(wh: Warehouse, batch: DataFrame, manifest: Manifest, dimension: DataFrame,
                origins=facts.DEFAULT_ORIGINS, tz: str = "UTC", processed_at=None, batch_id: int | None = None) -> set[str]:
    """Stage one micro-batch against all earlier ones and append its facts.

    The value keys are written last: files they list are finished.  A replay
    computes the others again and writes only to tables that lack them.
    Returns the names of the files whose lines it took in.
    """
    manifest, processed_at = _listed(manifest), processed_at or _now()
    loaded = _finished(wh, RAW)
    names, raw = _ingest_lines(wh, lines_due(wh, batch, manifest, STAGED_KEYS), manifest, processed_at, batch_id)
    files = sorted((names & _finished(wh, RAW)) - _finished(wh, STAGED_KEYS))
    if files:
        # Files that a stopped run loaded before are read from the raw table.
        raw = lines_of(wh, files) if loaded.intersection(files) else raw
        _add_facts(wh, raw, files, dimension, origins, tz, processed_at)
    return names


def lines_of(wh: Warehouse, files: Iterable[str]) -> DataFrame:
    """Raw lines of some loaded files."""
    return wh.read(*RAW).where(F.col("source_file").isin(sorted(files)))


def _add_facts(wh: Warehouse, raw: DataFrame, files: list[str], dimension: DataFrame, origins, tz: str, processed_at) -> None:
    """Stage the raw lines of ``files`` and append their facts."""
    done = {"source_files": files}
    span = staging.flights_in_period(raw).agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi")).first()
    values = staging.staged_flight_values(raw).distinct().withColumn("__value_key", _value_key())
    if wh.exists(*STAGED_KEYS):
        values = values.join(_keys_near(wh, span), "__value_key", "left_anti")
    values = wh.refresh(values, "work", "stream_staged_values")
    staged = staging.stage_flights_from_values(values.drop("__value_key"), processed_at)
    if not _finished(wh, STAGED).issuperset(files):
        staged = wh.append(staged, *STAGED, meta_items=done)
    completed = facts.completed_flights(staged, dimension, origins, tz, processed_at)
    cancelled = facts.cancelled_flights(staged, dimension, origins, processed_at)
    # A key includes the scheduled departure, which lies on the flight date or
    # the next midnight, so only existing facts within a day of the batch's
    # dates can clash; the range filter reaches the Parquet scan.
    lo = F.lit(span["lo"]).cast("timestamp_ntz")
    hi = F.date_add(F.lit(span["hi"]), 2).cast("timestamp_ntz")
    near = {COMPLETED: F.col("flight_date").between(F.date_sub(F.lit(span["lo"]), 1),
                                                    F.date_add(F.lit(span["hi"]), 1)),
            CANCELLED: (F.col("scheduled_dep_tm") >= lo) & (F.col("scheduled_dep_tm") < hi)}
    for rows, table in ((completed, COMPLETED), (cancelled, CANCELLED)):
        if _finished(wh, table).issuperset(files):
            continue
        known = [wh.read(*table).where(near[table]).select(*FLIGHT_FACT_KEY)] if wh.exists(*table) else []

        def unique(written: DataFrame, known: list[DataFrame] = known) -> None:
            keys = reduce(DataFrame.unionByName, known, written.select(*FLIGHT_FACT_KEY))
            require_unique(keys, FLIGHT_FACT_KEY, "flight_fact_unique_key")

        wh.append(rows, *table, checks=[unique], meta_items=done)
    wh.append(values.select("__value_key", "flight_date"), *STAGED_KEYS, meta_items=done)


def start_flight_facts(wh: Warehouse, lines: DataFrame, manifest: Manifest, dimension: DataFrame,
                       checkpoint: str, origins=facts.DEFAULT_ORIGINS, tz: str = "UTC",
                       available_now: bool = True) -> StreamingQuery:
    """Maintain raw, staged, completed and cancelled tables from a stream."""
    writer = (lines.writeStream
              .foreachBatch(lambda df, batch_id: facts_batch(wh, df, manifest, dimension, origins, tz, batch_id=batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

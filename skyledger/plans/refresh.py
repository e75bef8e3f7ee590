"""Warehouse refresh runs: every table rebuilt from the landing data.

Each step writes its table through :class:`~skyledger.sources.tables.Warehouse`,
which validates the written rows before publishing them, and the next step
reads the published table, so lineage is cut at every layer and a lost
executor only repeats the current step.  A run with a ``run_id`` records each
finished table; running it again skips them, which makes a stopped refresh
restartable.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.checks import require_not_null, require_unique
from skyledger.plans import facts, staging, weather
from skyledger.schemas import FLIGHT_FACT_KEY, TABLE_TEXT_LIMITS
from skyledger.sources.airports import raw_airports
from skyledger.sources.flight_files import file_load_report, ingest_flight_lines
from skyledger.sources.tables import Warehouse
from skyledger.sources.weather_files import typed_weather_lines

LANDING_TABLES = ("flight_rows", "flight_files", "weather_lines", "airport_directory")


@dataclass
class Landing:
    """The landing tables a refresh reads."""
    flight_rows: DataFrame
    flight_files: DataFrame
    weather_lines: DataFrame
    airport_directory: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Landing":
        folder = folder.rstrip("/")
        return cls(*[spark.read.parquet(f"{folder}/{n}.parquet") for n in LANDING_TABLES])


@dataclass
class Options:
    processed_at: object = None
    start: object = staging.PERIOD_START
    end: object = staging.PERIOD_END
    origins: tuple | None = facts.DEFAULT_ORIGINS
    tz: str = "UTC"
    zero_small_minutes: bool = False


@dataclass
class Step:
    table: str
    layer: str
    build: Callable[[Warehouse, Landing, Options], DataFrame]
    checks: tuple = ()


def _unique_facts(df: DataFrame) -> None:
    require_unique(df, FLIGHT_FACT_KEY, "flight_fact_unique_key")


def _history_keys(df: DataFrame) -> None:
    require_not_null(df, ["hash_key", "effective_from_dttm"], "weather_history_not_null")
    require_unique(df, ["hash_key"], "weather_history_unique_hash")


def _dimension(wh: Warehouse, land: Landing, opt: Options) -> DataFrame:
    if wh.exists("dds_dict", "dict_airports"):
        return wh.read("dds_dict", "dict_airports")
    return staging.publish_airport_dimension(staging.stage_airports(raw_airports(land.airport_directory)))


STEPS: list[Step] = [
    Step("raw_airports", "raw", lambda wh, land, opt: raw_airports(land.airport_directory)),
    Step("raw_weather", "raw", lambda wh, land, opt: typed_weather_lines(land.weather_lines)),
    Step("raw_flights", "raw", lambda wh, land, opt: ingest_flight_lines(
        land.flight_rows, land.flight_files, opt.processed_at,
        report=wh.read("reports", "flight_load_report"))),
    Step("stg_airports", "stg", lambda wh, land, opt: staging.stage_airports(wh.read("raw", "raw_airports"))),
    Step("stg_weather", "stg", lambda wh, land, opt: staging.stage_weather(wh.read("raw", "raw_weather"))),
    Step("stg_flights", "stg", lambda wh, land, opt: staging.stage_flights(
        wh.read("raw", "raw_flights"), opt.start, opt.end, opt.processed_at)),
    Step("dict_airports", "dds_dict", lambda wh, land, opt: staging.publish_airport_dimension(
        wh.read("stg", "stg_airports"))),
    Step("weather_history", "dds", lambda wh, land, opt: weather.build_weather_history(
        wh.read("stg", "stg_weather"), opt.processed_at), (_history_keys,)),
    Step("completed_flights", "dds", lambda wh, land, opt: facts.completed_flights(
        wh.read("stg", "stg_flights"), _dimension(wh, land, opt), opt.origins, opt.tz,
        opt.processed_at, opt.zero_small_minutes), (_unique_facts,)),
    Step("cancelled_flights", "dds", lambda wh, land, opt: facts.cancelled_flights(
        wh.read("stg", "stg_flights"), _dimension(wh, land, opt), opt.origins,
        opt.processed_at, opt.zero_small_minutes), (_unique_facts,)),
]
STEP_BY_TABLE = {s.table: s for s in STEPS}
WEATHER_BRANCH = ["raw_airports", "raw_weather", "stg_airports", "stg_weather", "dict_airports",
                  "weather_history"]
FLIGHT_BRANCH = ["raw_flights", "stg_flights", "completed_flights", "cancelled_flights"]
ALL_TABLES = [s.table for s in STEPS]


def write_flight_load_report(wh: Warehouse, land: Landing) -> DataFrame:
    return wh.refresh(file_load_report(land.flight_rows, land.flight_files), "reports", "flight_load_report")


def run_refresh(wh: Warehouse, land: Landing, tables: list[str], options: Options | None = None,
                run_id: str | None = None) -> DataFrame:
    """Rebuild ``tables`` in dependency order and report rows per table.

    With ``run_id`` finished tables are recorded under that id and skipped
    when the same run is started again; their rows are still reported.
    A failing check raises; tables already replaced stay valid and the
    failing table keeps its previous contents.
    """
    options = options or Options()
    for layer in ("raw", "stg", "dds", "dds_dict", "reports"):
        wh.ensure_layer(layer)
    done = wh.done_items(run_id) if run_id else set()
    counts = []
    wanted = set(tables)
    for step in STEPS:
        if step.table not in wanted:
            continue
        if step.table == "raw_flights" and step.table not in done:
            write_flight_load_report(wh, land)
        if step.table in done:
            written = wh.read(step.layer, step.table)
        else:
            written = wh.refresh(step.build(wh, land, options), step.layer, step.table, step.checks,
                                 lengths=TABLE_TEXT_LIMITS.get(step.table, {}))
            if run_id:
                wh.mark_done(run_id, step.table)
        counts.append((step.table, written.count()))
    spark = land.flight_rows.sparkSession
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def expire_versions(wh: Warehouse, report: DataFrame, keep: int = 2) -> DataFrame:
    """Free what only old versions of the refreshed tables use, keeping the newest ``keep``.

    ``report`` is the last refresh's.  Only versions that ``wh`` itself wrote are
    removed (see :meth:`Warehouse.expire`).  Returns the versions left and the
    current rows of each table.
    """
    left = [(r.table_name, len(wh.expire(STEP_BY_TABLE[r.table_name].layer, r.table_name, keep)), r.row_count) for r in report.collect()]
    return report.sparkSession.createDataFrame(left, "table_name string, versions bigint, row_count bigint")


def refresh_warehouse(wh: Warehouse, land: Landing, options: Options | None = None,
                      run_id: str | None = None) -> DataFrame:
    return run_refresh(wh, land, ALL_TABLES, options, run_id)


def refresh_weather_branch(wh: Warehouse, land: Landing, options: Options | None = None) -> DataFrame:
    return run_refresh(wh, land, WEATHER_BRANCH, options)


def refresh_flight_branch(wh: Warehouse, land: Landing, options: Options | None = None) -> DataFrame:
    """Flight tables; the airport dimension is built first when absent."""
    tables = list(FLIGHT_BRANCH)
    if not wh.exists("dds_dict", "dict_airports"):
        tables = ["raw_airports", "stg_airports", "dict_airports"] + tables
        out = run_refresh(wh, land, tables, options)
        return out.where(F.col("table_name").isin(FLIGHT_BRANCH))
    return run_refresh(wh, land, tables, options)

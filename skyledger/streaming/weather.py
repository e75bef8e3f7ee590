"""Continuous weather history from a stream of weather file lines.

Each micro-batch of lines is parsed and staged, then merged into the version
state (history versions that keep their staged readings) with
:func:`skyledger.plans.weather.merge_versions`: late lines re-open and split
the interval they fall into, so the chain of versions stays exact.  The state
is one table, of which a batch replaces its stations' parts after the checks
pass, so it either lands whole or not at all; readings already present are ignored, which
makes a replayed batch after a restart a no-op.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans import incremental, staging, weather
from skyledger.sources.tables import Warehouse
from skyledger.sources.weather_files import typed_weather_lines

STATE = ("dds", "weather_versions")


def history_batch(wh: Warehouse, lines: DataFrame, processed_at=None) -> None:
    processed_at = processed_at or datetime.now(timezone.utc)
    new = staging.stage_weather(typed_weather_lines(lines))
    incremental.merge_readings(wh, new, *STATE, processed_at)


def current_history(wh: Warehouse) -> DataFrame:
    """The published history columns of the maintained state."""
    return weather.history_rows(wh.read(*STATE))


def start_weather_history(wh: Warehouse, lines: DataFrame, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    writer = (lines.writeStream.foreachBatch(lambda df, _: history_batch(wh, df))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

"""The airport directory as the raw airports table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import AIRPORT_FIELDS


def raw_airports(directory: DataFrame) -> DataFrame:
    """All nineteen declared columns, every row kept, values unchanged."""
    return directory.select(*[F.col(n).cast(t).alias(n) for n, t in AIRPORT_FIELDS])

"""Flags and code lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cancellation codes of the on-time data and the reason stored for each;
# any other value, lowercase or NULL included, is stored as 'Unknown'.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}
UNKNOWN_REASON = "Unknown"


def decode(col: Column, mapping: dict[str, str], default: str) -> Column:
    """Case-sensitive lookup of ``col`` in ``mapping``; other values and NULL
    give ``default``."""
    expr = None
    for code, label in mapping.items():
        expr = (F.when(col == code, F.lit(label)) if expr is None
                else expr.when(col == code, F.lit(label)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def cancellation_reason(code: Column) -> Column:
    return decode(code, CANCELLATION_REASONS, UNKNOWN_REASON)


def numeric_to_flag(col: Column) -> Column:
    """0 is false; any other value, NULL included, is true."""
    return F.when(col == 0, F.lit(False)).otherwise(F.lit(True))

"""Table checks that stand in for primary-key, unique and not-null constraints.

Each ``*_violations`` function returns a DataFrame of violations; the
``require_*`` helpers run it as its own aggregate and raise
:class:`CheckFailed` when anything is found.  Run them on a written (staged)
table so the pipeline is not computed twice.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(Exception):
    """A table check found violations; nothing was published."""

    def __init__(self, check: str, detail: str):
        super().__init__(f"{check}: {detail}")
        self.check = check
        self.detail = detail


def unique_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row.  Rows with a NULL key part never
    conflict, as in a SQL unique constraint."""
    return (df.select(*keys).dropna(subset=keys)
            .groupBy(*keys).count().where(F.col("count") > 1))


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with the NULL count of each column."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def length_violations(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row with, per column, how many values exceed its length limit.

    Trailing spaces beyond the limit are allowed, as a padded character
    column would truncate them.
    """
    return df.agg(*[F.count_if(F.length(F.rtrim(F.col(c))) > n).alias(c)
                    for c, n in limits.items()])


def require_unique(df: DataFrame, keys: list[str], name: str = "unique") -> None:
    bad = unique_violations(df, keys).limit(5).collect()
    if bad:
        raise CheckFailed(name, f"key {keys} repeats, e.g. {[tuple(r) for r in bad]}")


def require_not_null(df: DataFrame, columns: list[str], name: str = "not_null") -> None:
    row = null_counts(df, columns).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise CheckFailed(name, f"NULL values in {bad}")


def require_max_length(df: DataFrame, limits: Mapping[str, int], name: str = "length") -> None:
    row = length_violations(df, limits).first()
    bad = {c: row[c] for c in limits if row[c]}
    if bad:
        raise CheckFailed(name, f"values longer than allowed in {bad}")


def require_none(df: DataFrame, name: str, what: str) -> None:
    """Raise when ``df`` has any row."""
    sample = df.limit(3).collect()
    if sample:
        raise CheckFailed(name, f"{what}, e.g. {[tuple(r) for r in sample]}")


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Violations of a unique key: repeated key values with their row count."""
    return unique_violations(df, keys)


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Violations of NOT NULL: one row per column with its NULL count."""
    counts = null_counts(df, columns)
    stack = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, nulls)")

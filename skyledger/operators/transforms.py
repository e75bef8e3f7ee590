"""Projections, filters, flags and set operations over whole tables."""

from __future__ import annotations

from datetime import date
from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.codes import numeric_to_flag as _numeric_to_flag
from skyledger.functions.loadtime import instant_literal


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Keep and rename columns: ``{target: source}``, in target order."""
    return df.select([(F.col(src) if isinstance(src, str) else src).alias(tgt)
                      for tgt, src in mapping.items()])


def filter_date_range(df: DataFrame, col: str, start: date, end: date) -> DataFrame:
    """Rows whose date lies in ``[start, end]``; NULL dates are dropped."""
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def filter_in_list(df: DataFrame, col: str, values: Iterable[str] | None) -> DataFrame:
    """Rows whose value is one of ``values`` (exact match); None keeps all."""
    if values is None:
        return df
    return df.where(F.col(col).isin(list(values)))


def split_by_flag(df: DataFrame, flag: str) -> tuple[DataFrame, DataFrame]:
    """(rows where the flag IS TRUE, rows where it IS FALSE); NULL goes to neither."""
    return (df.where(F.col(flag).eqNullSafe(True)), df.where(F.col(flag).eqNullSafe(False)))


def numeric_to_flag(df: DataFrame, col: str, out: str) -> DataFrame:
    """0 becomes false; anything else, NULL included, becomes true."""
    return df.withColumn(out, _numeric_to_flag(F.col(col)))


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a constant in the named columns only."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def tag_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add constant columns."""
    return df.withColumns({c: F.lit(v) for c, v in values.items()})


def stamp_load_time(df: DataFrame, processed_at, out: str = "processed_dttm") -> DataFrame:
    """Add the run's load time, one value for every row."""
    return df.withColumn(out, instant_literal(processed_at))


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add declared defaults for columns the input does not supply.

    Columns already present keep their values, explicit NULLs included.
    """
    missing = {c: v for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows distinct on the projected columns; NULLs compare equal.

    Planned as a partial (map-side) and final hash aggregate.
    """
    return (df.select(*columns) if columns else df).distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def surrogate_key(df: DataFrame, out: str) -> DataFrame:
    """Give each row a random UUID as the first column."""
    return df.select(F.expr("uuid()").alias(out), *[c for c in df.columns if c != out])


def round_half_even_int(col: Column) -> Column:
    """Double to integer rounding half to even, as an integer column takes it."""
    return F.bround(col, 0).cast("int")


def round_half_up_int(col: Column) -> Column:
    """Decimal to integer rounding half away from zero."""
    return F.round(col, 0).cast("int")

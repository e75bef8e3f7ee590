"""Lookups of facts against dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# File names are short, so a list of this many is proven small (about 100 MB).
FILE_LIST_LIMIT = 2_000_000


def broadcast_file_list(df: DataFrame, max_rows: int = FILE_LIST_LIMIT,
                        bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark a list of file names for broadcast if it has at most ``max_rows`` rows.

    Such a list is computed from the lines themselves, whose size Spark would
    take for the size of the list.  A longer one is joined by a shuffle.

    ``bounded_by`` is a cheaper table known to have at least as many rows
    (e.g. the file manifest for the set of accepted files); when given, it is
    counted instead of ``df``.  The count stops after ``max_rows + 1`` rows,
    so the probe is cheap even when the table turns out to be large.
    """
    probe = bounded_by if bounded_by is not None else df
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                columns: dict[str, str] | None = None) -> DataFrame:
    """Left outer equi-join of ``fact`` to ``dim`` on exact key equality.

    Unmatched fact rows stay with NULL dimension columns; a key held by k
    dimension rows gives k copies.  ``columns`` maps output names to dimension
    columns to carry over (none by default, so the join only multiplies).
    Spark broadcasts the dimension or shuffles both sides by its own estimate.
    """
    columns = columns or {}
    key = "__lookup_key"
    right = dim.select(F.col(dim_key).alias(key),
                       *[F.col(src).alias(out) for out, src in columns.items()])
    joined = fact.join(right, fact[fact_key] == right[key], "left")
    return joined.drop(key)

"""Row-level rules that fail the job when broken.

A broken rule raises inside the plan, so the write that computes the rows
fails and nothing is published.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fail_if(cond: Column, message: str, value: Column) -> Column:
    """``value``, or a task error where ``cond`` holds for the row."""
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(value)


def over_limit(limits: dict[str, int]) -> tuple[Column, Column]:
    """(any column longer than its limit, message naming the first such column)."""
    cond = F.lit(False)
    message = None
    for col, limit in limits.items():
        too_long = F.coalesce(F.length(F.rtrim(F.col(col))) > limit, F.lit(False))
        cond = cond | too_long
        text = F.lit(f"{col} longer than {limit} characters")
        message = F.when(too_long, text) if message is None else message.when(too_long, text)
    return cond, (message.otherwise(F.lit("")) if message is not None else F.lit(""))


def checked_id(limits: dict[str, int]) -> Column:
    """A new random id, or a task error where a text column exceeds its limit.

    The check rides on the id column, which no filter refers to, so an
    optimizer never evaluates it on rows that a filter would have removed.
    """
    cond, message = over_limit(limits)
    return F.when(cond, F.raise_error(message)).otherwise(F.expr("uuid()"))

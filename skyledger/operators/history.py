"""Type-2 history: validity intervals, current flags and as-of lookups.

A version is valid from its own time until 1 ms before the next version of
the same key; the last one stays open until ``5998-12-31 23:59:59.999``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "5999-01-01 00:00:00"
CURRENT_AFTER = "5998-01-01 00:00:00"


def one_ms() -> Column:
    return F.expr("INTERVAL '0.001' SECOND")


def ntz(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _month_bucket(t: Column) -> Column:
    return F.year(t) * 12 + F.month(t)


def next_in_order(df: DataFrame, keys: list[str], time_col: str, order: list[Column],
                  value_col: str, out: str) -> DataFrame:
    """Add the next row's ``value_col`` within each key, in (time, *order) order.

    The next value is found within (key, calendar month of ``time_col``)
    windows, and the first value of the key's next non-empty month closes each
    month's last row (``value_col`` must equal ``time_col`` or sort with it).
    A key holding a large share of the rows therefore spreads over as many
    tasks as it has months, and the stitching table has one row per key and
    month.
    """
    t = F.col(time_col)
    bucket = "__bucket"
    with_bucket = df.withColumn(bucket, _month_bucket(t))
    in_month = Window.partitionBy(*keys, bucket).orderBy(t, *order)
    firsts = (with_bucket.groupBy(*keys, bucket).agg(F.min(value_col).alias("__first"))
              .withColumn("__next_first", F.lead("__first").over(Window.partitionBy(*keys).orderBy(bucket)))
              .drop("__first"))
    return (with_bucket.join(firsts, [*keys, bucket], "left")
            .withColumn(out, F.coalesce(F.lead(value_col).over(in_month), F.col("__next_first")))
            .drop(bucket, "__next_first"))


def validity_intervals(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[str],
                       out_from: str = "effective_from_dttm",
                       out_to: str = "effective_to_dttm",
                       open_end: str = OPEN_END) -> DataFrame:
    """Add ``[out_from, out_to]`` validity to each row of a keyed time series.

    Rows are ordered by time, then by ``tiebreak`` (ascending, NULLs first),
    so equal times get a repeatable order.  A row is valid until 1 ms before
    the next row's time; the last row of a key stays open.  See
    :func:`next_in_order` for how a hot key is spread.
    """
    order = [F.col(c).asc_nulls_first() for c in tiebreak]
    with_next = next_in_order(df, keys, time_col, order, time_col, "__next")
    end = F.coalesce(F.col("__next"), ntz(open_end)) - one_ms()
    return (with_next.withColumn(out_from, F.col(time_col)).withColumn(out_to, end).drop("__next"))


def current_flag(end: Column, threshold: str = CURRENT_AFTER) -> Column:
    """True when a version's end lies after the threshold (an open version)."""
    return F.coalesce(end > ntz(threshold), F.lit(False))


def flag_current(df: DataFrame, end_col: str = "effective_to_dttm", threshold: str = CURRENT_AFTER,
                 out: str = "is_current_flg") -> DataFrame:
    """Mark versions whose end lies after ``threshold`` as current."""
    return df.withColumn(out, current_flag(F.col(end_col), threshold))


def as_of(queries: DataFrame, versions: DataFrame, key: str, time_col: str,
          from_col: str, to_col: str, payload: list[str]) -> DataFrame:
    """For each distinct (key, time) of ``queries``, the version in force.

    A version is in force at ``t`` when ``from <= t <= to``.  The lookup runs
    on the distinct query times, so its size is bounded by keys x distinct
    times however many query rows there are; join the result back on
    (key, time).  Versions and times meet in (key, calendar month) windows;
    a time earlier than every version starting in its month takes the last
    version of the key's latest earlier month, found in a small table of one
    row per key and month.  Returns (key, time, *payload) for covered times.
    """
    bucket = "__b"
    times = (queries.select(F.col(key), F.col(time_col).alias("__t")).distinct()
             .withColumn(bucket, _month_bucket(F.col("__t"))))
    v = versions.select(F.col(key), F.col(from_col).alias("__t"),
                        F.struct(F.col(from_col).alias("__from"), F.col(to_col).alias("__to"),
                                 *[F.col(p) for p in payload]).alias("__v"),
                        F.lit(0).alias("__kind"), F.col(to_col).alias("__order")
                        ).withColumn(bucket, _month_bucket(F.col("__t")))
    q = times.select(key, "__t", F.lit(None).cast(v.schema["__v"].dataType).alias("__v"),
                     F.lit(1).alias("__kind"), F.lit(None).cast(v.schema["__order"].dataType).alias("__order"),
                     bucket)
    w = (Window.partitionBy(key, bucket).orderBy("__t", "__kind", "__order")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    stacked = v.unionByName(q).withColumn("__in", F.last("__v", ignorenulls=True).over(w))
    found = stacked.where(F.col("__kind") == 1).select(key, "__t", bucket, "__in")

    last_of_month = v.groupBy(key, bucket).agg(
        F.max_by("__v", F.struct("__t", "__order")).alias("__last"))
    months = times.select(key, bucket).distinct().join(last_of_month, [key, bucket], "full")
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = months.withColumn("__carry", F.last("__last", ignorenulls=True).over(before)).select(
        key, bucket, "__carry")
    chosen = found.join(carry, [key, bucket], "left").withColumn("__hit", F.coalesce("__in", "__carry"))
    hit = chosen.where(F.col("__hit").isNotNull() & (F.col("__hit.__from") <= F.col("__t"))
                       & (F.col("__t") <= F.col("__hit.__to")))
    return hit.select(key, F.col("__t").alias(time_col), *[F.col(f"__hit.{p}").alias(p) for p in payload])

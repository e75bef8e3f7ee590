"""Order-insensitive comparison of Spark results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.clock import utc_wall

LANDING = ("flight_rows", "flight_files", "weather_lines", "airport_directory")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _ts_text(v: dt.datetime) -> str:
    if v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    text = v.strftime("%Y-%m-%d %H:%M:%S")
    if v.microsecond:
        text += ("." + f"{v.microsecond:06d}").rstrip("0")
    return text


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return _ts_text(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df: DataFrame, drop: list[str] = ()) -> Counter:
    cols = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        if isinstance(f.dataType, T.TimestampType):
            cols.append(utc_wall(F.col(f.name)).cast("string").alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return Counter(tuple(norm(v) for v in r) for r in rows)


def sql_rows(con, sql: str, columns: list[str], drop: list[str] = ()) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    keep = [c for c in columns if c not in drop]
    idx = [names.index(c) for c in keep]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df: DataFrame, con, sql: str, drop: list[str] = ()) -> int:
    expected = sql_rows(con, sql, df.columns, drop)
    actual = spark_rows(df, drop)
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
    return sum(actual.values())

"""Column functions on hand-written values, including awkward ones (all made up)."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    clock_invalid, clock_on_date, day_first_timestamp, us_date, utc_hour, utc_wall, wall_clock_instant,
)
from skyledger.functions.codes import cancellation_reason, numeric_to_flag
from skyledger.functions.rowtext import row_text
from skyledger.functions.text import split_quoted, unquote, well_formed
from skyledger.operators.transforms import round_half_even_int, round_half_up_int


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("h,ref,expected", [
    (905, False, dt.datetime(2024, 1, 31, 9, 5)),
    (5, False, dt.datetime(2024, 1, 31, 0, 5)),
    (905, True, dt.datetime(2024, 1, 31, 9, 0)),
    (5, True, dt.datetime(2024, 1, 31, 0, 0)),
    (2400, False, dt.datetime(2024, 2, 1, 0, 0)),
    (2405, True, dt.datetime(2024, 2, 1, 0, 0)),
    (None, False, None),
])
def test_clock_on_date(spark, h, ref, expected):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), h)], "d date, h int")
    got = df.select(clock_on_date(F.col("d"), F.col("h"), ref).alias("r")).first()["r"]
    assert got == expected


@pytest.mark.parametrize("h,ref,bad", [
    (975, False, True), (2401, False, True), (2400, False, False), (0, False, False),
    (2405, True, False), (2410, True, True), (1260, False, True), (None, False, False),
])
def test_clock_invalid(spark, h, ref, bad):
    df = spark.createDataFrame([(h,)], "h int")
    assert df.select(clock_invalid(F.col("h"), ref).alias("r")).first()["r"] is bad


def test_us_date_and_day_first_time(spark):
    assert one(spark, us_date(F.col("x")), value="1/5/2024 12:00:00 AM") == dt.date(2024, 1, 5)
    assert one(spark, us_date(F.col("x")), value="12/31/2023 12:00:00 AM") == dt.date(2023, 12, 31)
    assert one(spark, us_date(F.col("x")), value="13/45/2024 12:00:00 AM") is None
    assert one(spark, day_first_timestamp(F.col("x")), value="05.01.2024 09:53") == dt.datetime(2024, 1, 5, 9, 53)
    assert one(spark, day_first_timestamp(F.col("x")), value="5.1.2024 9:53:07") == dt.datetime(2024, 1, 5, 9, 53, 7)
    assert one(spark, day_first_timestamp(F.col("x")), value="31.02.2024 09:53") is None
    assert one(spark, day_first_timestamp(F.col("x")), value="2024-01-05 09:53") is None


@pytest.mark.parametrize("session_zone", ["UTC", "America/Denver", "Asia/Tokyo"])
def test_wall_clock_instant_ignores_session_zone(spark, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([("2024-01-10 02:30:00", "2024-03-10 02:30:00")], "a string, b string")
        row = df.select(
            utc_wall(wall_clock_instant(F.col("a").cast("timestamp_ntz"), "America/Denver")).alias("a"),
            utc_wall(wall_clock_instant(F.col("b").cast("timestamp_ntz"), "America/Denver")).alias("b"),
            utc_hour(wall_clock_instant(F.col("a").cast("timestamp_ntz"), "America/Denver")).alias("h"),
        ).first()
        assert row["a"] == dt.datetime(2024, 1, 10, 9, 30)
        # 02:30 does not exist on the spring-forward day; it moves forward one hour.
        assert row["b"] == dt.datetime(2024, 3, 10, 9, 30)
        assert row["h"] == 9
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flags_codes_and_rounding(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (None,)], "c double")
    assert [r[0] for r in df.select(numeric_to_flag(F.col("c"))).collect()] == [False, True, True]
    codes = spark.createDataFrame([(c,) for c in ["A", "B", "C", "D", "a", None]], "c string")
    assert [r[0] for r in codes.select(cancellation_reason(F.col("c"))).collect()] == [
        "Carrier", "Weather", "National Air System", "Security", "Unknown", "Unknown"]
    d = spark.createDataFrame([(2.5,), (3.5,), (-2.5,)], "x double")
    assert [r[0] for r in d.select(round_half_even_int(F.col("x"))).collect()] == [2, 4, -2]
    dec = spark.createDataFrame([(Decimal("2.5"),), (Decimal("-2.5"),)], "x decimal(4,1)")
    assert [r[0] for r in dec.select(round_half_up_int(F.col("x"))).collect()] == [3, -3]


def test_quoted_split(spark):
    lines = spark.createDataFrame([('1;;""',), ('2;"a""b;c";x',), ('"open;1',), (';a;',)], "line string")
    out = lines.select(F.transform(split_quoted(F.col("line")), unquote).alias("f"),
                       well_formed(F.col("line")).alias("ok")).collect()
    assert out[0]["f"] == ["1", None, ""] and out[0]["ok"]
    assert out[1]["f"] == ["2", 'a"b;c', "x"] and out[1]["ok"]
    assert not out[2]["ok"]
    assert out[3]["f"] == [None, "a", None]


def test_row_text_and_hash(spark):
    # Five fields: station, NULL, empty text, text with a space, and a boolean.
    df = spark.createDataFrame([("KJAC", None, "", "light snow")], "a string, b string, c string, d string")
    text = df.select(row_text([F.col("a"), F.col("b"), F.col("c"), F.col("d"), F.lit("t")]).alias("t")).first()["t"]
    assert text == '(KJAC,,"","light snow",t)'
    tricky = spark.createDataFrame([('a"b\\c', "(x)", "1,2")], "a string, b string, c string")
    text = tricky.select(row_text([F.col("a"), F.col("b"), F.col("c")]).alias("t")).first()["t"]
    assert text == '("a""b\\\\c","(x)","1,2")'
    md5 = df.select(F.md5(F.lit('(KJAC,,"","light snow",t)')).alias("m")).first()["m"]
    assert md5 == hashlib.md5('(KJAC,,"","light snow",t)'.encode()).hexdigest()

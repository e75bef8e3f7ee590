"""Corner cases with values written by hand (made-up rows)."""

from datetime import datetime

from pyspark.sql import functions as F

from skyledger.functions.text import PLAIN_DECIMAL, split_quoted, unquote, well_formed
from skyledger.plans.incremental import upsert_facts
from skyledger.plans.weather import reading_gaps


def test_long_quoted_field_is_kept_exactly(spark):
    long = 'a""b;' * 10_000
    line = spark.createDataFrame([(f'1;"{long}";""',)], "line string")
    fields = F.transform(split_quoted(F.col("line")), unquote)
    row = line.select(well_formed(F.col("line")).alias("ok"), fields.alias("f")).first()
    assert row.ok and row.f == ["1", long.replace('""', '"'), ""]


def test_line_break_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("5.00",), ("5.00\n",), ("5.00\r",)], "t string")
    assert [r[0] for r in rows.select(F.col("t").rlike(PLAIN_DECIMAL)).collect()] == [True, False, False]


def test_facts_without_a_departure_time_stay_apart(spark):
    schema = "flight_id long, number string, dep timestamp_ntz, dest string"
    key = ["number", "dep"]
    old = spark.createDataFrame([(1, "7", None, "JAC"), (2, "8", datetime(2024, 1, 1), "JAC")], schema)
    new = spark.createDataFrame([(3, "7", None, "DEN"), (4, "8", datetime(2024, 1, 1), "SLC")], schema)
    want = [(1, "JAC"), (2, "SLC"), (3, "DEN")]
    once = upsert_facts(old, new, key=key)
    assert sorted((r.flight_id, r.dest) for r in once.collect()) == want
    assert sorted((r.flight_id, r.dest) for r in upsert_facts(once, new, key=key).collect()) == want


def test_gap_does_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame([("KJAC", datetime(2024, 3, 10, 0)), ("KJAC", datetime(2024, 3, 10, 8))],
                                 "airport_rk string, local_time timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")
        assert [r.gap_minutes for r in reading_gaps(rows).collect()] == [480]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

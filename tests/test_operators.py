"""Table operators on small hand-built tables (made-up rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.operators.checks import CheckFailed, require_unique, unique_violations
from skyledger.operators.history import as_of, validity_intervals
from skyledger.operators.joins import left_lookup
from skyledger.operators.transforms import filter_date_range, split_by_flag


def ts(*a):
    return dt.datetime(*a)


def test_validity_intervals_across_months_and_ties(spark):
    rows = [("S", ts(2024, 1, 31, 23, 0), 1), ("S", ts(2024, 2, 1, 1, 0), 2),
            ("S", ts(2024, 3, 5, 9, 0), 4), ("S", ts(2024, 3, 5, 9, 0), 3), ("T", ts(2024, 1, 1, 0, 0), 9)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    out = {(r.k, r.v): (r.effective_from_dttm, r.effective_to_dttm)
           for r in validity_intervals(df, ["k"], "t", ["v"]).collect()}
    assert out[("S", 1)][1] == ts(2024, 2, 1, 0, 59, 59, 999000)
    assert out[("S", 2)][1] == ts(2024, 3, 5, 8, 59, 59, 999000)
    # Equal times are ordered by the tie-break: v=3 first, so it ends before it starts.
    assert out[("S", 3)][1] == ts(2024, 3, 5, 8, 59, 59, 999000)
    assert out[("S", 4)][1] == ts(5998, 12, 31, 23, 59, 59, 999000)
    assert out[("T", 9)][1] == ts(5998, 12, 31, 23, 59, 59, 999000)


def test_as_of_lookup(spark):
    versions = spark.createDataFrame([
        ("S", ts(2024, 1, 1, 9), ts(2024, 1, 1, 9, 59, 59, 999000), 1),
        ("S", ts(2024, 1, 1, 10), ts(5998, 12, 31, 23, 59, 59, 999000), 2)],
        "k string, f timestamp_ntz, e timestamp_ntz, v int")
    queries = spark.createDataFrame([("S", ts(2024, 1, 1, 8)), ("S", ts(2024, 1, 1, 9)),
                                     ("S", ts(2024, 1, 1, 9, 30)), ("S", ts(2024, 1, 1, 10)),
                                     ("S", ts(2024, 1, 1, 9, 30))], "k string, t timestamp_ntz")
    got = {(r.t, r.v) for r in as_of(queries, versions, "k", "t", "f", "e", ["v"]).collect()}
    assert got == {(ts(2024, 1, 1, 9), 1), (ts(2024, 1, 1, 9, 30), 1), (ts(2024, 1, 1, 10), 2)}


def test_unique_ignores_null_key_parts(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "a"), (None, "b"), (None, "b")], "x string, y string")
    assert unique_violations(df, ["x", "y"]).count() == 1
    with pytest.raises(CheckFailed):
        require_unique(df, ["x", "y"])
    require_unique(df.where(F.col("x").isNull()), ["x", "y"])


def test_left_lookup_multiplies_and_keeps_unmatched(spark):
    fact = spark.createDataFrame([("JAC",), ("RIW",)], "origin string")
    dim = spark.createDataFrame([(1, "JAC"), (2, "JAC"), (3, None)], "id bigint, iata_code string")
    out = left_lookup(fact, dim, "origin", "iata_code", {"airport_id": "id"})
    assert sorted((r.origin, r.airport_id) for r in out.collect()) == [("JAC", 1), ("JAC", 2), ("RIW", None)]


def test_split_by_flag_and_date_range(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "f boolean")
    yes, no = split_by_flag(df, "f")
    assert yes.count() == 1 and no.count() == 1
    dates = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),), (dt.date(2024, 6, 30),),
                                   (dt.date(2024, 7, 1),), (None,)], "d date")
    kept = filter_date_range(dates, "d", dt.date(2024, 1, 1), dt.date(2024, 6, 30))
    assert sorted(r.d for r in kept.collect()) == [dt.date(2024, 1, 1), dt.date(2024, 6, 30)]


def test_as_of_carries_versions_across_months(spark):
    versions = spark.createDataFrame([
        ("S", ts(2024, 1, 20, 9), ts(2024, 3, 10, 5, 59, 59, 999000), 1),
        ("S", ts(2024, 3, 10, 6), ts(5998, 12, 31, 23, 59, 59, 999000), 2),
        ("T", ts(2024, 2, 1, 0), ts(5998, 12, 31, 23, 59, 59, 999000), 3)],
        "k string, f timestamp_ntz, e timestamp_ntz, v int")
    queries = spark.createDataFrame([("S", ts(2024, 1, 1)), ("S", ts(2024, 2, 15)), ("S", ts(2024, 3, 1)),
                                     ("S", ts(2024, 3, 10, 6)), ("S", ts(2024, 6, 30)), ("T", ts(2024, 1, 31)),
                                     ("T", ts(2024, 5, 5))], "k string, t timestamp_ntz")
    got = {(r.k, r.t, r.v) for r in as_of(queries, versions, "k", "t", "f", "e", ["v"]).collect()}
    assert got == {("S", ts(2024, 2, 15), 1), ("S", ts(2024, 3, 1), 1), ("S", ts(2024, 3, 10, 6), 2),
                   ("S", ts(2024, 6, 30), 2), ("T", ts(2024, 5, 5), 3)}

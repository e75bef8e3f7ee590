"""CSV sources on small files the tests write (made-up rows)."""

from decimal import Decimal

import pytest
from pyspark.sql import types as T

from skyledger.sources import csv_files
from skyledger.sources.csv_files import load_csv, load_csv_isolated, load_keyed_csv, load_monthly_csv

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
                       T.StructField("note", T.StringType())])


def write(path, text):
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_nulls_empty_strings_and_quotes(spark, tmp_path):
    f = write(tmp_path / "a.csv", 'id,name,note\n1,,""\n2,"a""b,c",x\n3,"two\nlines",y\n')
    rows = sorted(load_csv(spark, f, SCHEMA, multiline=True).collect())
    assert [tuple(r) for r in rows] == [(1, None, ""), (2, 'a"b,c', "x"), (3, "two\nlines", "y")]


@pytest.mark.parametrize("body", ["1,a\n", "1,a,b,c\n", "x1,a,b\n"])
def test_bad_rows_fail_the_load(spark, tmp_path, body):
    f = write(tmp_path / "bad.csv", "id,name,note\n2,ok,ok\n" + body)
    with pytest.raises(Exception, match="malformed row"):
        load_csv(spark, f, SCHEMA).select("id").collect()


def test_decimal_comma_is_rejected_in_a_semicolon_file(spark, tmp_path):
    schema = T.StructType([T.StructField("t", T.DecimalType(4, 1)), T.StructField("c", T.StringType())])
    good = write(tmp_path / "KJAC.csv", 't;c\n-3.9;"snow; light"\n')
    bad = write(tmp_path / "KLAR.csv", "t;c\n1,5;x\n")
    rows = load_keyed_csv(spark, {"KJAC": good}, schema, "airport_rk").collect()
    assert [tuple(r) for r in rows] == [("KJAC", Decimal("-3.9"), "snow; light")]
    with pytest.raises(Exception, match="malformed row"):
        load_keyed_csv(spark, {"KJAC": good, "KLAR": bad}, schema, "airport_rk").collect()


def test_monthly_files_load_whole_or_not_at_all(spark, tmp_path):
    names = [(f"ontime-2024-{m:02d}.csv", f"2024-{m:02d}") for m in range(1, 8)]
    manifest = spark.createDataFrame([*names, ("ontime-2024-01-late.csv", "2024-01")], "source_file string, period string")
    write(tmp_path / "ontime-2024-01-late.csv", "id,name,note\n11,n,x\n")
    for m in (1, 2, 3, 4):
        write(tmp_path / f"ontime-2024-{m:02d}.csv", f"id,name,note\n{m},n{m},x\n{m}0,m{m},y\n")
    write(tmp_path / "ontime-2024-05.csv", "id,name,note\n5,a,b\n5,short\n")
    rows, report = load_monthly_csv(spark, str(tmp_path), manifest, [p for _, p in names[:6]], SCHEMA)
    status = {r.path.rsplit("/", 1)[-1]: r.status for r in report.collect()}
    assert status == {"ontime-2024-01-late.csv": "loaded", "ontime-2024-01.csv": "loaded", "ontime-2024-02.csv": "loaded",
                      "ontime-2024-03.csv": "loaded", "ontime-2024-04.csv": "loaded",
                      "ontime-2024-05.csv": "rejected", "ontime-2024-06.csv": "missing"}
    assert rows.count() == 9
    assert {r.source_file for r in rows.collect()} == {"ontime-2024-01-late.csv"} | {f"ontime-2024-0{m}.csv" for m in (1, 2, 3, 4)}


def test_isolated_load_with_nothing_present(spark, tmp_path):
    rows, report = load_csv_isolated(spark, [str(tmp_path / "none.csv")], SCHEMA)
    assert rows.count() == 0
    assert [r.status for r in report.collect()] == ["missing"]


@pytest.mark.parametrize("name", ["two words.csv", "a+b.csv", "50%25 off.csv"])
def test_special_characters_in_a_path_lose_no_row(spark, tmp_path, name):
    f = write(tmp_path / name, "id,name,note\n1,a,b\n2,c,d\n")
    assert load_keyed_csv(spark, {"k": f}, SCHEMA, "key", sep=",").count() == 2
    rows, report = load_csv_isolated(spark, [f], SCHEMA)
    assert [(r.id, r.source_file) for r in rows.orderBy("id").collect()] == [(1, name), (2, name)]
    assert [(r.status, r.lines) for r in report.collect()] == [("loaded", 2)]


def test_files_are_not_read_to_count_the_good_ones(spark, tmp_path, monkeypatch):
    counted, whole = [], csv_files.broadcast_file_list

    def counting(files, **options):
        counted.append(options.get("bounded_by", files))
        return whole(files, **options)

    monkeypatch.setattr(csv_files, "broadcast_file_list", counting)
    (tmp_path / "good.csv").write_text("n\n1\n2\n")
    (tmp_path / "bad.csv").write_text("n\nx\n")
    rows, _ = csv_files.load_csv_isolated(spark, [f"{tmp_path}/good.csv", f"{tmp_path}/bad.csv"], T.StructType([T.StructField("n", T.IntegerType())]))
    assert sorted(r.n for r in rows.collect()) == [1, 2]
    assert len(counted) == 1 and not counted[0].inputFiles()

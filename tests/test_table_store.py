"""Tables in parts, their length limits and the removal of old versions."""

import os

import pytest
from pyspark.sql import functions as F

from skyledger.sources.tables import Warehouse, insert_select


def people(spark, rows):
    return spark.createDataFrame(rows, "id int, name string, town string")


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_over_long_text_fails_an_insert_and_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.refresh(people(spark, [(1, "Ann", "A")]), "stg", "people", lengths={"name": 5})
    insert_select(wh, people(spark, [(2, "Bob  ", "a longer town"), (3, "Cy" + " " * 9, None), (4, None, "B")]), "stg", "people")
    before = files(tmp_path)
    for write in (insert_select, lambda *a: wh.append(a[1], *a[2:]), lambda *a: wh.refresh(a[1], *a[2:])):
        with pytest.raises(Exception, match="name longer than 5 characters"):
            write(wh, people(spark, [(5, "Dorothy", "A")]), "stg", "people")
    assert files(tmp_path) == before and sorted(r.id for r in wh.read("stg", "people").collect()) == [1, 2, 3, 4]


def test_replacing_parts_keeps_the_files_of_the_others(spark, tmp_path):
    wh, town = Warehouse(spark, str(tmp_path)), F.col("town")
    odd = "Ö/b=c %2F"
    wh.refresh(people(spark, [(1, "a", "A"), (2, "b", "A"), (3, "c", odd), (4, "d", "D")]), "stg", "people", part=town, lengths={"name": 3})
    before = {f for f in files(tmp_path) if "part=A" not in f and "part=D" not in f}

    def rows():
        return sorted((r.id, r.town) for r in wh.read("stg", "people").collect())

    wh.replace_parts(people(spark, [(9, "z", "A"), (8, "y", "N")]), "stg", "people", town, ["A", "D", "N"])
    assert rows() == [(3, odd), (8, "N"), (9, "A")] and before <= files(tmp_path)
    assert [r.id for r in wh.read("stg", "people", parts=[odd]).collect()] == [3]
    now = files(tmp_path)

    def no_nine(table):
        raise ValueError("refused" if table.where("id = 3").count() else "only a part was checked")

    for bad, message, checks in (([(7, "x", "A")], "refused", [no_nine]), ([(7, "x", "B")], "rows outside", []), ([(7, "xxxx", "A")], "longer", [])):
        with pytest.raises(Exception, match=message):
            wh.replace_parts(people(spark, bad), "stg", "people", town, ["A"], checks)
    assert files(tmp_path) == now and len(rows()) == 3
    wh.replace_parts(people(spark, []), "stg", "people", town, ["A", odd, "N"])
    assert rows() == []
    wh.refresh(people(spark, [(1, "a", "A")]), "stg", "whole")
    with pytest.raises(ValueError, match="not written in parts"):
        wh.replace_parts(people(spark, []), "stg", "whole", town, ["A"])


def test_expiry_frees_only_unused_files_of_its_own(spark, tmp_path):
    earlier = Warehouse(spark, str(tmp_path))
    earlier.refresh(people(spark, [(0, "old", "A")]), "stg", "people")
    wh = Warehouse(spark, str(tmp_path))
    for i in range(1, 5):
        wh.refresh(people(spark, [(i, "n", "A")]), "stg", "people")
        wh.append(people(spark, [(10 * i, "n", "B")]), "stg", "people")
    with pytest.raises(ValueError):
        wh.expire("stg", "people", 0)
    assert wh.versions("stg", "people") == list(range(1, 10))
    # The first version is another object's; the newest two share a segment.
    assert wh.expire("stg", "people") == [1, 8, 9] == wh.versions("stg", "people") == wh.expire("stg", "people")
    assert [sorted(r.id for r in wh.read("stg", "people", v).collect()) for v in (1, 8, 9)] == [[0], [4], [4, 40]]
    assert len({os.path.dirname(f) for f in files(tmp_path)}) == 3

"""Streams that stop part-way, and inserts into existing tables."""

import pytest
from pyspark.sql import functions as F

from skyledger.plans import incremental, marts, staging
from skyledger.plans.refresh import Landing
from skyledger.sources.airports import raw_airports
from skyledger.sources.flight_files import ingest_flight_lines
from skyledger.sources.tables import Warehouse, insert_select
from skyledger.sources.weather_files import weather_line_errors
from skyledger.streaming import flights
from tests.test_jobs import P, flight_line, landing


class Stopped(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """Stops the job right after each table it appends to."""

    def append(self, *args, **kwargs):
        super().append(*args, **kwargs)
        raise Stopped


def fact_rows(wh, table):
    return sorted(map(str, wh.read(*table).drop("flight_id", "cancellation_id", "processed_dttm").collect()))


def test_a_batch_stopped_after_any_write_is_completed_by_its_replay(spark, tiny_dir, tmp_path):
    land = Landing.from_folder(spark, tiny_dir)
    dimension = staging.publish_airport_dimension(staging.stage_airports(raw_airports(land.airport_directory))).persist()
    whole = Warehouse(spark, str(tmp_path / "whole"))
    flights.facts_batch(whole, land.flight_rows, land.flight_files, dimension)
    broken = StoppingWarehouse(spark, str(tmp_path / "broken"))
    stops = 0
    while stops < 10:
        try:
            flights.facts_batch(broken, land.flight_rows, lambda: land.flight_files, dimension)
            break
        except Stopped:
            stops += 1
    assert 5 <= stops <= 6
    for table in (flights.RAW, flights.STAGED, flights.STAGED_KEYS):
        assert broken.read(*table).count() == whole.read(*table).count() > 0
    for table in (flights.COMPLETED, flights.CANCELLED):
        assert fact_rows(broken, table) == fact_rows(whole, table)
    assert fact_rows(whole, flights.COMPLETED)


def test_inserts_keep_the_layout_of_the_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.refresh(spark.createDataFrame([(1, "a", 5)], "id int, name string, rank long"), "stg", "people")
    insert_select(wh, spark.createDataFrame([(2.5, "b", "7")], "x double, y string, z string"), "stg", "people")
    insert_select(wh, spark.createDataFrame([("c", 3)], "p string, q long"), "stg", "people", ["name", "id"], {"rank": F.lit(9)})
    insert_select(wh, spark.createDataFrame([(4,)], "id int"), "stg", "people", ["id"])
    table = wh.read("stg", "people")
    assert table.dtypes == [("id", "int"), ("name", "string"), ("rank", "bigint")]
    assert sorted(map(tuple, table.collect()), key=str) == sorted([(1, "a", 5), (2, "b", 7), (3, "c", 9), (4, None, None)], key=str)
    for columns in (None, ["id", "other"], ["id", "id"]):
        with pytest.raises(ValueError):
            insert_select(wh, spark.createDataFrame([(1, 2)], "id int, name int"), "stg", "people", columns)


def test_profile_counts_empty_text_as_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "tail string")
    found = marts.raw_profile(rows).first()
    assert (found["nulls"], round(found["distinct_estimate"])) == (1, 3)


def test_files_listed_after_their_lines_came_are_loaded(spark, tmp_path):
    names = ["ontime-2024-01-0000.csv", "ontime-2024-01-0001.csv", "ontime-2024-02-0000.csv", "ontime-2024-03-0000.csv"]
    lines = [flight_line(i, n, carrier_flight_num=str(i)) for i, n in enumerate(names)] + [flight_line(9, names[3], field_count=29)]
    rows, manifest = landing(spark, lines, names)
    wh = StoppingWarehouse(spark, str(tmp_path))

    def batch(number, name, listed):
        """One batch, replayed until no write stops it."""
        for _ in range(5):
            try:
                return flights.ingest_batch(wh, rows.where(F.col("source_file") == name), manifest.where(F.col("source_file").isin(listed)), P, number)
            except Stopped:
                pass
        raise AssertionError("a replay writes again")

    def state():
        loaded = sorted(r.source_file for r in wh.read(*flights.RAW).collect()) if wh.exists(*flights.RAW) else []
        return loaded, sorted(tuple(r) for r in flights.rejected_files(wh).collect())

    batch(0, names[0], [])
    batch(1, names[3], [])
    assert state() == ([], [(names[0], "unlisted", 1, 0, 0), (names[3], "unlisted", 2, 1, 1)])
    batch(2, names[1], names)
    assert state() == (names[:2], [(names[3], "rejected", 2, 1, 2)])
    batch(3, names[2], names)
    assert state() == (names[:3], [(names[3], "rejected", 2, 1, 2)])


def test_facts_of_a_file_listed_late(spark, tmp_path):
    names = ["ontime-2024-01-0000.csv", "ontime-2024-01-0001.csv"]
    rows, manifest = landing(spark, [flight_line(i, n, carrier_flight_num=str(i)) for i, n in enumerate(names)], names)
    dimension = spark.createDataFrame([(1, "JAC")], "id long, iata_code string")
    wh = Warehouse(spark, str(tmp_path))
    for name, listed in zip(names, ([], names), strict=True):
        flights.facts_batch(wh, rows.where(F.col("source_file") == name), manifest.where(F.col("source_file").isin(listed)), dimension)
    assert sorted(r.carrier_flight_num for r in wh.read(*flights.COMPLETED).collect()) == ["0", "1"]


def test_a_line_of_very_many_fields_is_reported(spark):
    lines = spark.createDataFrame([(1, "KJAC.csv", 2, ";" * 50_000)], "line_id long, station_file string, line_no int, line string")
    assert weather_line_errors(lines).count() == 1


def test_good_lines_of_rejected_files_are_recovered_once(spark, tmp_path):
    names = ["ontime-2024-01-0000.csv", "ontime-2024-01-0000-s.csv"]
    lines = [flight_line(1, names[0]), flight_line(2, names[1]), flight_line(3, names[1], distance="100.40"), flight_line(4, names[1], distance="100.40"),
             flight_line(5, names[1], dep_delay_min="1,5"), flight_line(6, "ontime-2024-09-0000.csv", carrier_flight_num="7")]
    rows, manifest = landing(spark, lines, names)
    wh = Warehouse(spark, str(tmp_path))
    first = wh.refresh(staging.stage_flights(ingest_flight_lines(rows, manifest, P), processed_at=P), "stg", "flights", lengths={"carrier_code": 5}).collect()
    for _ in range(2):
        table = incremental.recover_rejected_lines(wh, rows, manifest, P, "stg", "flights").collect()
        assert len(table) == 2 and set(first) < set(table) and {r.distance_miles for r in table} == {100}
    assert [r.row_id for r in wh.read("quarantine", "rejected_flight_lines").collect()] == [5]


def test_tables_published_together_change_all_or_none(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    one, two = spark.range(3), spark.range(5)
    wh.refresh_together({"a": one, "b": one}, "dm")
    with pytest.raises(Exception, match="made to fail"):
        wh.refresh_together({"a": two, "b": two.select(F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))}, "dm")
    assert wh.read("dm", "a").count() == wh.read("dm", "b").count() == 3
    assert {n: t.count() for n, t in wh.refresh_together({"a": two, "b": one}, "dm").items()} == {"a": 5, "b": 3}

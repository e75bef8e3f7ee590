"""Facts kept up to date from batches of flight files."""

import datetime as dt

from skyledger.sources.tables import Warehouse
from skyledger.streaming import flights
from tests.test_jobs import P, flight_line, landing


def test_a_batch_meets_only_keys_of_its_dates(spark, tmp_path):
    names = ["ontime-2024-01-0000.csv", "ontime-2024-02-0000.csv", "ontime-2024-06-0000.csv"]
    days = [["1/5/2024", "1/31/2024"], ["1/31/2024", "2/3/2024"], ["6/1/2024"]]
    # The last January flight comes again with the February file.
    lines = [flight_line(10 * i + j, name, flight_dt=f"{day} 12:00:00 AM") for i, name in enumerate(names) for j, day in enumerate(days[i])]
    rows, manifest = landing(spark, lines, names)
    dimension = spark.createDataFrame([(1, "JAC", "KJAC")], "id long, iata_code string, icao_code string")
    wh = Warehouse(spark, str(tmp_path))
    for name in names:
        flights.facts_batch(wh, rows.where(f"source_file = '{name}'"), manifest, dimension, processed_at=P)
    assert wh.read(*flights.COMPLETED).count() == wh.read(*flights.STAGED_KEYS).count() == 4
    june = {"lo": dt.date(2024, 6, 1), "hi": dt.date(2024, 6, 30)}
    assert flights._keys_near(wh, june).count() == 1


def test_a_batch_of_landing_lines_is_not_cached(spark, tmp_path, monkeypatch):
    def refuse(rows, *level):
        raise AssertionError("caching wide lines costs more than reading them again")

    names = ["ontime-2024-01-0000.csv", "ontime-2024-02-0000.csv"]
    rows, manifest = landing(spark, [flight_line(i, name) for i, name in enumerate(names)], names)
    monkeypatch.setattr(type(rows), "persist", refuse)
    wh = Warehouse(spark, str(tmp_path))
    assert flights.ingest_batch(wh, rows, manifest, P).count() == wh.read(*flights.RAW).count() == 2

"""Weather at departure kept from two streams equals the batch job, whatever comes first."""

import datetime as dt

from pyspark.sql import functions as F

from skyledger.plans import facts, marts, staging, weather
from skyledger.sources.flight_files import ingest_flight_lines
from skyledger.sources.tables import Warehouse
from skyledger.sources.weather_files import typed_weather_lines
from skyledger.streaming import departures
from tests.test_jobs import P, flight_line, landing

NAMES = ["ontime-2024-01-0000.csv", "ontime-2024-02-0000.csv", "ontime-2024-02-0001.csv"]


def inputs(spark):
    days = [["1/5/2024", "1/20/2024"], ["2/3/2024", "1/6/2024"], ["2/20/2024"]]
    lines = [flight_line(10 * i + j, name, flight_dt=f"{day} 12:00:00 AM", carrier_flight_num=str(10 * i + j), origin_code=("JAC", "LAR")[j])
             for i, name in enumerate(NAMES) for j, day in enumerate(days[i])]
    rows, manifest = landing(spark, lines, NAMES)
    # Made-up readings; the third chunk holds late ones, between others and before all flights.
    times = [["05.01.2024 08:00", "10.02.2024 00:00"], ["05.01.2024 09:30", "19.01.2024 00:00"], ["05.01.2024 08:30", "01.01.2024 00:00", "05.02.2023 00:00"]]
    chunks = [[f'{time};{10 * i + j}.0;700.0;1000.0;50;;3;;"text {i}{j}";;;10.0;-1.0;' for j, time in enumerate(chunk)] for i, chunk in enumerate(times)]
    readings = spark.createDataFrame([(100 * i + j, "KJAC.csv", 100 * i + j + 2, i, line) for i, chunk in enumerate(chunks) for j, line in enumerate(chunk)],
                                     "line_id long, station_file string, line_no int, chunk int, line string")
    dimension = spark.createDataFrame([(1, "JAC", "KJAC"), (2, "LAR", "KLAR")], "id long, iata_code string, icao_code string")
    return rows, manifest, readings, dimension


def text(rows):
    return sorted(map(str, rows.drop("flight_date").collect()))


def test_batches_equal_the_batch_job(spark, tmp_path):
    # Flights before any reading, late readings, and a batch that comes again.
    order = ["f0", "w0 f1", "w2", "f2 w1", "f2 w1"]
    rows, manifest, readings, dimension = inputs(spark)
    wh = Warehouse(spark, str(tmp_path))
    for number, batch in enumerate(order):
        files, chunks = [NAMES[int(x[1])] for x in batch.split() if x[0] == "f"], [int(x[1]) for x in batch.split() if x[0] == "w"]
        departures.departures_batch(wh, rows.where(F.col("source_file").isin(files)), readings.where(F.col("chunk").isin(chunks)).drop("chunk"),
                                    manifest, dimension, batch_id=number)
    completed = facts.completed_flights(staging.stage_flights(ingest_flight_lines(rows, manifest, P), processed_at=P), dimension, processed_at=P)
    in_time = readings.where("line not like '%2023 %'")
    history = weather.build_weather_history(staging.stage_weather(typed_weather_lines(in_time.drop("chunk"))), dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    got = text(wh.read(*departures.RESULT))
    assert got == text(marts.departure_weather(completed, history, dimension)) and len(got) == 5


def test_flights_of_a_file_listed_late_join_a_published_month(spark, tmp_path):
    rows, manifest, readings, dimension = inputs(spark)
    wh, late = Warehouse(spark, str(tmp_path)), F.col("source_file") == NAMES[1]
    # The second file, with a January flight, is listed only after January is published.
    for number, (files, listed) in enumerate([(NAMES[:2], manifest.where(~late)), (NAMES[2:], manifest)]):
        departures.departures_batch(wh, rows.where(F.col("source_file").isin(files)), readings.where(F.col("chunk") == number).drop("chunk").limit(1 - number),
                                    listed, dimension, batch_id=number)
    assert wh.read(*departures.RESULT).count() == wh.read(*departures.flights.COMPLETED).count() == 5

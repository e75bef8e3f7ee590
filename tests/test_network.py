"""Shortest ways by air, and rules on unreadable dates and missing times."""

import pytest

from skyledger.plans import network, staging, weather
from skyledger.sources.flight_files import ingest_flight_lines
from skyledger.sources.weather_files import typed_weather_lines
from tests.test_jobs import P, flight_line, landing


def test_shortest_routes_prefer_miles_then_fewer_legs(spark):
    flights = spark.createDataFrame(
        [("JAC", "DEN", 400, False), ("JAC", "DEN", 900, False), ("DEN", "ORD", 900, False), ("JAC", "ORD", 1400, False),
         ("ORD", "JAC", 1, False), ("JAC", "SLC", 200, False), ("SLC", "DEN", 200, False), ("DEN", "SEA", 5, True),
         ("DEN", None, 5, False), ("DEN", "LAX", 0, False), ("XXX", "YYY", 7, False)],
        "origin_airport_dk string, dest_airport_dk string, distance_miles int, cancelled_flag boolean")
    rows = {tuple(r) for r in network.shortest_routes(flights, ["JAC", "RIW"]).collect()}
    assert rows == {("JAC", "DEN", 400, 1), ("JAC", "ORD", 1300, 2), ("JAC", "SLC", 200, 1)}


def test_unreadable_flight_date_fails_only_in_loaded_files(spark):
    good = [flight_line(1, "ontime-2024-01-0000.csv")]
    rejected = [flight_line(2, "ontime-2024-02-0000.csv", flight_dt="soon", field_count=29)]
    rows, files = landing(spark, good + rejected, ["ontime-2024-01-0000.csv", "ontime-2024-02-0000.csv"])
    assert staging.stage_flights(ingest_flight_lines(rows, files, P)).count() == 1
    rows, files = landing(spark, [flight_line(1, "ontime-2024-01-0000.csv", flight_dt="soon")], ["ontime-2024-01-0000.csv"])
    with pytest.raises(Exception, match="not a US date"):
        staging.stage_flights(ingest_flight_lines(rows, files, P)).collect()


def test_missing_weather_time_is_counted(spark):
    lines = spark.createDataFrame(
        [(1, "KJAC.csv", 1, "header"), (2, "KJAC.csv", 2, ";1.0;700.0;1000.0;50;;3;;;;;10.0;-1.0;"),
         (3, "KJAC.csv", 3, "05.01.2024 09:53;1.0;700.0;1000.0;50;;3;;;;;10.0;-1.0;")],
        "line_id long, station_file string, line_no int, line string")
    staged = staging.stage_weather(typed_weather_lines(lines))
    found = weather.history_checks(weather.build_weather_history(staged, P, strict=False))
    assert {r.check_name: r.violations for r in found.collect()}["effective_from_not_null"] == 1

"""Results do not depend on the session time zone or on ANSI mode."""

import pytest

from skyledger.plans import catalog
from skyledger.plans.reference_sql import RANDOM_ID_COLUMNS, REFERENCE_SQL
from tests.compare import assert_same, duck

JOBS = ["build_completed_flights", "completed_flights_mountain_time", "build_weather_history",
        "hub_departures_by_hour", "cancellation_summary", "stage_weather", "ingest_weather_files",
        "flight_key_violations", "weather_in_force_hourly", "departure_weather", "daily_station_weather"]


@pytest.fixture()
def foreign_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_in_another_zone_without_ansi(foreign_session, small_dir, name):
    df = getattr(catalog, name)(foreign_session, small_dir)
    assert_same(df, duck(small_dir), REFERENCE_SQL[name], RANDOM_ID_COLUMNS.get(name, []))

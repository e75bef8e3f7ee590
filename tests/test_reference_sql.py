"""Every job with reference SQL returns exactly the rows the SQL states."""

import pytest

from skyledger.plans import catalog, operator_jobs
from skyledger.plans.reference_sql import RANDOM_ID_COLUMNS, REFERENCE_SQL
from tests.compare import assert_same, duck


ALIASES = {"stg_airports": "stage_airports", "dict_airports": "publish_airport_dimension",
           "stg_weather": "stage_weather", "weather_history": "build_weather_history",
           "stg_flights": "stage_flights", "completed_flights": "build_completed_flights",
           "cancelled_flights": "build_cancelled_flights",
           "completed_flights_reference_minutes": "completed_flights_zero_small_minutes",
           "cancelled_flights_reference_minutes": "cancelled_flights_zero_small_minutes"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, small_dir, name):
    job = getattr(catalog, name, None) or getattr(operator_jobs, name, None) or getattr(catalog, ALIASES[name])
    df = job(spark, small_dir)
    con = duck(small_dir)
    assert_same(df, con, REFERENCE_SQL[name], RANDOM_ID_COLUMNS.get(name, []))


# Jobs that must refuse to publish on the odd tables: two carriers share a
# flight number, time and in-scope origin there, which breaks the fact key.
FAILS_ON_ODD = {"build_completed_flights", "completed_flights_mountain_time",
                "completed_flights_reference_minutes", "refresh_layer_table", "completed_flights",
                "backfill_flight_month"}


@pytest.mark.parametrize("name", sorted(set(REFERENCE_SQL) - FAILS_ON_ODD))
def test_job_matches_reference_sql_on_odd_tables(spark, name):
    from tests.conftest import data_dir
    folder = data_dir("odd")
    job = getattr(catalog, name, None) or getattr(operator_jobs, name, None) or getattr(catalog, ALIASES[name])
    assert_same(job(spark, folder), duck(folder), REFERENCE_SQL[name], RANDOM_ID_COLUMNS.get(name, []))

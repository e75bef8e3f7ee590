"""Property tests: invariants of the history and rerun stability."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.operators.history import validity_intervals
from skyledger.plans import catalog, weather
from skyledger.plans.refresh import Landing

BASE = dt.datetime(2024, 1, 1)

readings = st.lists(
    st.tuples(st.sampled_from(["KGCC", "KJAC", "KLAR"]),
              st.integers(min_value=0, max_value=60 * 24 * 120),
              st.one_of(st.none(), st.integers(min_value=-300, max_value=300))),
    min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings)
def test_intervals_chain_and_one_current_per_station(spark, rows):
    data = [(s, BASE + dt.timedelta(minutes=m), v) for s, m, v in rows]
    df = spark.createDataFrame(data, "airport_rk string, local_time timestamp_ntz, v int")
    out = validity_intervals(df, ["airport_rk"], "local_time", ["v"]).collect()
    by_station = {}
    for r in out:
        by_station.setdefault(r.airport_rk, []).append(r)
    assert len(out) == len(data)
    for station, versions in by_station.items():
        versions.sort(key=lambda r: (r.local_time, r.v is not None, r.v if r.v is not None else 0))
        for a, b in zip(versions, versions[1:]):
            assert a.effective_to_dttm == b.effective_from_dttm - dt.timedelta(milliseconds=1)
        open_ends = [r for r in versions if r.effective_to_dttm.year == 5998]
        assert open_ends == [versions[-1]]


def test_rerun_with_same_load_time_is_identical(spark, tiny_dir):
    land = Landing.from_folder(spark, tiny_dir)

    def rows(df, drop=()):
        keep = [c for c in df.columns if c not in drop]
        return Counter(tuple(r) for r in df.select(*[F.col(c).cast("string") for c in keep]).collect())

    stg = catalog._stg_weather(land)
    p = dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc)
    assert rows(weather.build_weather_history(stg, p)) == rows(weather.build_weather_history(stg, p))
    first, second = catalog._completed(land), catalog._completed(land)
    assert rows(first, ["flight_id"]) == rows(second, ["flight_id"])
    ids = first.select("flight_id").collect()
    assert len({r.flight_id for r in ids}) == len(ids)
    assert all(len(r.flight_id) == 36 for r in ids)

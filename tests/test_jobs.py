"""Warehouse jobs: hand-built landing rows, equivalences and guarantees."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.operators.checks import CheckFailed
from skyledger.plans import catalog, facts, staging
from skyledger.plans.refresh import Landing
from skyledger.schemas import FLIGHT_FIELD_NAMES
from skyledger.sources.flight_files import file_load_report, ingest_flight_lines
from skyledger.sources.tables import Warehouse
from tests.conftest import data_dir

ROW_COLUMNS = ["row_id", "source_file", "line_no", "field_count"] + FLIGHT_FIELD_NAMES
P = dt.datetime(2024, 7, 15, 6, tzinfo=dt.timezone.utc)


def flight_line(row_id, source_file, **fields):
    # Made-up flight line for the tests; fields override the defaults below.
    base = dict(year="2024", month="1", flight_dt="1/5/2024 12:00:00 AM", carrier_code="ZD", tail_num="N1",
                carrier_flight_num="100", origin_code="JAC", origin_city_name="Jackson, WY", dest_code="DEN",
                dest_city_name="Denver, CO", scheduled_dep_tm="0905", actual_dep_tm="0910",
                dep_delay_min="5.00", dep_delay_group_num="0.00", wheels_off_tm="0920", wheels_on_tm="1010",
                scheduled_arr_tm="1015", actual_arr_tm="1020", arr_delay_min="5.00", arr_delay_group_num="0.00",
                cancelled_flg="0.00", cancellation_code=None, flights_cnt="1.00", distance="100.00",
                distance_group_num="1.00", carrier_delay_min=None, weather_delay_min=None, nas_delay_min=None,
                security_delay_min=None, late_aircraft_delay_min=None)
    field_count = fields.pop("field_count", 30)
    base.update(fields)
    return (row_id, source_file, row_id + 1, field_count, *[base[c] for c in FLIGHT_FIELD_NAMES])


def landing(spark, lines, files):
    rows = spark.createDataFrame(lines, ", ".join(
        f"{c} {'bigint' if c == 'row_id' else 'int' if c in ('line_no', 'field_count') else 'string'}"
        for c in ROW_COLUMNS))
    manifest = spark.createDataFrame(
        [(f, f[7:14], dt.datetime(2024, 2, 1) + dt.timedelta(days=i)) for i, f in enumerate(files)],
        "source_file string, period string, arrived_at timestamp")
    return rows, manifest


def test_files_load_whole_or_not_at_all(spark):
    lines = [flight_line(1, "ontime-2024-01-0000.csv"),
             flight_line(2, "ontime-2024-01-0000.csv", carrier_flight_num="101"),
             flight_line(3, "ontime-2024-02-0000-s.csv", field_count=29),
             flight_line(4, "ontime-2024-02-0000-s.csv", dep_delay_min="1,5"),
             flight_line(5, "ontime-2024-02-0000-s.csv", distance="1O5.00"),
             flight_line(6, "ontime-2024-02-0000-s.csv"),
             flight_line(7, "ontime-2024-09-0000.csv")]
    rows, manifest = landing(spark, lines, ["ontime-2024-01-0000.csv", "ontime-2024-02-0000-s.csv",
                                            "ontime-2024-03-0000.csv"])
    report = {r.source_file: (r.lines, r.bad_lines, r.status) for r in file_load_report(rows, manifest).collect()}
    assert report == {"ontime-2024-01-0000.csv": (2, 0, "loaded"),
                      "ontime-2024-02-0000-s.csv": (4, 3, "rejected"),
                      "ontime-2024-03-0000.csv": (0, 0, "missing"),
                      "ontime-2024-09-0000.csv": (1, 0, "unlisted")}
    raw = ingest_flight_lines(rows, manifest, P)
    assert sorted(r.carrier_flight_num for r in raw.collect()) == ["100", "101"]
    assert raw.schema["dep_delay_min"].dataType.typeName() == "double"


def test_staging_rules(spark):
    f = "ontime-2024-01-0000.csv"
    lines = [flight_line(1, f), flight_line(2, f, tail_num="N2"),            # differ only in tail: one row
             flight_line(3, f, carrier_flight_num="7", distance="100.10"),
             flight_line(4, f, carrier_flight_num="7", distance="100.20"),   # one key, two staged rows
             flight_line(5, f, carrier_flight_num="8", cancelled_flg=None, cancellation_code="a"),
             flight_line(6, f, carrier_flight_num="9", flight_dt="12/31/2023 12:00:00 AM"),
             flight_line(7, f, carrier_flight_num="10", distance="2.50"),
             flight_line(8, f, carrier_flight_num="11", scheduled_dep_tm="2400")]
    rows, manifest = landing(spark, lines, [f])
    stg = staging.stage_flights(ingest_flight_lines(rows, manifest, P), processed_at=P)
    got = {(r.carrier_flight_num, r.distance_miles, r.cancelled_flag) for r in stg.collect()}
    assert got == {("100", 100, False), ("7", 100, False), ("8", 100, True), ("10", 2, False), ("11", 100, False)}
    assert stg.count() == 6
    dim = spark.createDataFrame([(1, "KJAC", "small", "Jackson", "KJAC", "JAC")],
                                "id bigint, ident string, type string, name string, icao_code string, iata_code string")
    done = facts.completed_flights(stg, dim, processed_at=P)
    keys = done.groupBy("carrier_flight_num", "scheduled_dep_tm", "origin_airport_dk").count()
    assert keys.where("count > 1").count() == 1
    midnight = done.where("carrier_flight_num = '11'").select(
        F.col("scheduled_dep_tm").cast("string")).first()[0]
    assert midnight == "2024-01-06 00:00:00"
    cancelled = facts.cancelled_flights(stg, dim, processed_at=P).collect()
    assert [(r.carrier_flight_num, r.cancellation_reason) for r in cancelled] == [("8", "Unknown")]


def test_over_long_text_fails(spark):
    f = "ontime-2024-01-0000.csv"
    rows, manifest = landing(spark, [flight_line(1, f, carrier_code="ABCDEF")], [f])
    with pytest.raises(Exception, match="carrier_code longer than 5"):
        staging.stage_flights(ingest_flight_lines(rows, manifest, P), processed_at=P).collect()


def test_repeated_iata_code_multiplies_and_fails_the_fact(spark, tmp_path):
    f = "ontime-2024-01-0000.csv"
    rows, manifest = landing(spark, [flight_line(1, f)], [f])
    stg = staging.stage_flights(ingest_flight_lines(rows, manifest, P), processed_at=P)
    dim = spark.createDataFrame([(1, "a", "t", "n", "KJAC", "JAC"), (2, "b", "closed", "m", None, "JAC")],
                                "id bigint, ident string, type string, name string, icao_code string, iata_code string")
    done = facts.completed_flights(stg, dim, processed_at=P)
    assert done.count() == 2
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(CheckFailed):
        wh.refresh(done, "dds", "completed_flights", [catalog._unique])
    assert not wh.exists("dds", "completed_flights")


def test_failed_refresh_keeps_previous_contents(spark, tiny_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    good = catalog._completed(Landing.from_folder(spark, tiny_dir))
    first = wh.refresh(good, "dds", "completed_flights", [catalog._unique])
    before = sorted(r.flight_id for r in first.collect())
    with pytest.raises(CheckFailed):
        wh.refresh(good.unionByName(good), "dds", "completed_flights", [catalog._unique])
    after = sorted(r.flight_id for r in wh.read("dds", "completed_flights").collect())
    assert after == before and len(after) > 0


def test_odd_tables_make_the_fact_build_fail(spark):
    with pytest.raises(CheckFailed):
        catalog.build_completed_flights(spark, data_dir("odd"))


def _without(df, cols):
    from collections import Counter
    return Counter(tuple(r) for r in df.drop(*cols).select(
        *[F.col(c).cast("string") for c in df.drop(*cols).columns]).collect())


def test_merge_equals_full_rebuild(spark, small_dir):
    merged = catalog.merge_weather_history(spark, small_dir)
    full = catalog._history(Landing.from_folder(spark, small_dir))
    assert _without(merged, ["hash_key", "processed_dttm"]) == _without(full, ["hash_key", "processed_dttm"])
    assert merged.select("hash_key").distinct().count() == merged.count()
    assert merged.select("processed_dttm").distinct().count() == 2


def test_upsert_equals_rebuild(spark, small_dir):
    upserted = catalog.upsert_flight_facts(spark, small_dir)
    full = catalog._completed(Landing.from_folder(spark, small_dir))
    assert _without(upserted, ["flight_id", "processed_dttm"]) == _without(full, ["flight_id", "processed_dttm"])


def test_resume_equals_one_load_and_is_idempotent(spark, small_dir):
    resumed = catalog.resume_flight_ingest(spark, small_dir)
    full = catalog.ingest_flight_files(spark, small_dir)
    assert _without(resumed, ["processed_dttm"]) == _without(full, ["processed_dttm"])
    assert resumed.select("processed_dttm").distinct().count() == 2


def test_restart_after_success_rebuilds_nothing(spark, tiny_dir, tmp_path):
    from skyledger.plans import refresh
    wh = Warehouse(spark, str(tmp_path / "wh"))
    land = Landing.from_folder(spark, tiny_dir)
    opts = refresh.Options(P)
    first = {r.table_name: r.row_count for r in refresh.refresh_warehouse(wh, land, opts, "run1").collect()}
    versions = {t: wh._versions(s.layer, t) for t, s in refresh.STEP_BY_TABLE.items()}
    again = {r.table_name: r.row_count for r in refresh.refresh_warehouse(wh, land, opts, "run1").collect()}
    assert first == again and len(first) == 10
    assert versions == {t: wh._versions(s.layer, t) for t, s in refresh.STEP_BY_TABLE.items()}
    assert first["completed_flights"] == catalog._completed(land).count()
    assert first["weather_history"] == catalog._history(land).count()


def test_estimates_are_within_bounds(spark, small_dir):
    land = Landing.from_folder(spark, small_dir)
    profile = {r.column_name: r for r in catalog.raw_flight_profile(spark, small_dir).collect()}
    rows = land.flight_rows
    assert len(profile) == 34
    for c in rows.columns:
        exact = rows.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert profile[c].rows == rows.count()
        assert profile[c].nulls == rows.where(F.col(c).isNull()).count()
        assert abs(profile[c].distinct_estimate - exact) <= 0.05 * exact
    raw = catalog._raw_flights(land)
    d = F.to_date(F.substring_index("flight_dt", " ", 1), "M/d/yyyy")
    exact = (raw.where(d.between("2024-01-01", "2024-06-30") & (F.col("cancelled_flg") == 0)
                       & F.col("tail_num").isNotNull())
             .groupBy("carrier_code", F.trunc(d, "month").alias("month"))
             .agg(F.countDistinct("tail_num").alias("n")))
    est = catalog.active_aircraft_estimate(spark, small_dir)
    joined = exact.join(est, ["carrier_code", "month"], "full").collect()
    assert joined and all(abs(r.aircraft_estimate - r.n) <= 0.05 * r.n for r in joined)


def test_quantiles_are_values_of_the_right_rank(spark, small_dir):
    stg = catalog._stg_flights(Landing.from_folder(spark, small_dir))
    values = {}
    for r in stg.where("dep_delay_min is not null").select("origin_airport_dk", "dep_delay_min").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in catalog.delay_quantiles(spark, small_dir).collect():
        vs = sorted(values[r.origin_airport_dk])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (r.origin_airport_dk, q, v)
            assert min(abs(k / n - q) for k in ranks) <= 0.01 or (
                ranks[0] / n <= q <= ranks[-1] / n), (r.origin_airport_dk, q, v)


def test_history_checks_pass_and_properties_hold(spark, small_dir):
    checks = {r.check_name: r.violations for r in catalog.weather_history_checks(spark, small_dir).collect()}
    assert checks == {"hash_key_not_null": 0, "effective_from_not_null": 0, "hash_key_unique": 0,
                      "text_length": 0, "one_current_per_station": 0, "interval_chain": 0}
    current = catalog.weather_current_readings(spark, small_dir)
    assert current.count() == current.select("airport_rk").distinct().count() == 4


def test_reconciliation_law(spark, small_dir):
    for r in catalog.fact_reconciliation(spark, small_dir).collect():
        if r.dimension_rows == 1:
            assert r.completed + r.cancelled == r.staged


def test_plans_stay_in_the_jvm_and_broadcast_the_dimension(spark, small_dir):
    for name in ["build_completed_flights", "departure_weather", "stage_flights", "ingest_weather_files",
                 "weather_in_force_hourly", "raw_flight_profile"]:
        df = getattr(catalog, name)(spark, small_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    land = Landing.from_folder(spark, small_dir)
    plan = catalog._completed(land)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_change_history_stitches_runs_across_months(spark):
    from decimal import Decimal
    from skyledger.plans import weather

    def reading(when, temp, text="Mist"):
        # Made-up staged reading for the test.
        return ("KJAC", when, Decimal(temp), Decimal("600.1"), Decimal("1010.0"), 50, "calm", 2, None,
                text, "Clear", Decimal("16.0"))

    rows = [reading(dt.datetime(2024, 1, 30, 9), "-3.9"), reading(dt.datetime(2024, 2, 2, 9), "-4.1"),
            reading(dt.datetime(2024, 3, 5, 9), "-4.0"), reading(dt.datetime(2024, 3, 6, 9), "2.0"),
            reading(dt.datetime(2024, 4, 1, 9), "2.2"), reading(dt.datetime(2024, 4, 2, 9), "-4.0"),
            reading(dt.datetime(2024, 4, 2, 9), "-4.0", "Snow")]
    stg = spark.createDataFrame(rows, "airport_rk string, local_time timestamp_ntz, air_temperature decimal(4,1), "
                                      "pressure_ground decimal(5,1), pressure_sea decimal(5,1), humidity int, "
                                      "mean_wind string, wind_speed int, wind_speed_10_m string, "
                                      "description_rain string, descr_vision string, horiz_vision decimal(4,1)")
    runs = sorted((r.effective_from_dttm, r.air_temperature, r.description_rain, r.versions, r.is_current_flg)
                  for r in weather.change_history(stg, P).collect())
    assert runs == [(dt.datetime(2024, 1, 30, 9), -4, "Mist", 3, False),
                    (dt.datetime(2024, 3, 6, 9), 2, "Mist", 2, False),
                    (dt.datetime(2024, 4, 2, 9), -4, "Mist", 1, False),
                    (dt.datetime(2024, 4, 2, 9), -4, "Snow", 1, True)]


def test_rejected_file_rows_never_fail_a_later_step(spark):
    good, bad = "ontime-2024-01-0000.csv", "ontime-2024-01-0000-s.csv"
    lines = [flight_line(1, good),
             flight_line(2, bad, origin_code="JACKSONHOLEX", carrier_code="TOOLONG"),
             flight_line(3, bad, field_count=29)]
    rows, manifest = landing(spark, lines, [good, bad])
    stg = staging.stage_flights(ingest_flight_lines(rows, manifest, P), processed_at=P)
    dim = spark.createDataFrame([(1, "KJAC", "small", "Jackson", "KJAC", "JAC")],
                                "id bigint, ident string, type string, name string, icao_code string, iata_code string")
    assert facts.completed_flights(stg, dim, processed_at=P).count() == 1
    assert stg.count() == 1


def test_times_stay_on_the_flight_date_and_origins_are_a_parameter(spark):
    f = "ontime-2024-01-0000.csv"
    lines = [flight_line(1, f, scheduled_dep_tm="2340", actual_dep_tm="2350", wheels_off_tm="2355",
                         wheels_on_tm="0115"),
             flight_line(2, f, carrier_flight_num="200", origin_code="DEN")]
    rows, manifest = landing(spark, lines, [f])
    stg = staging.stage_flights(ingest_flight_lines(rows, manifest, P), processed_at=P)
    dim = spark.createDataFrame([(1, "KJAC", "small", "Jackson", "KJAC", "JAC"),
                                 (2, "KDEN", "large", "Denver", "KDEN", "DEN")],
                                "id bigint, ident string, type string, name string, icao_code string, iata_code string")
    jac = facts.completed_flights(stg, dim, processed_at=P).collect()
    assert [r.origin_airport_dk for r in jac] == ["JAC"]
    # A landing after midnight is attached to the flight date, so it precedes the departure.
    assert jac[0].wheels_on_tm < jac[0].actual_dep_tm
    den = facts.completed_flights(stg, dim, origins=["DEN"], processed_at=P).collect()
    assert [r.carrier_flight_num for r in den] == ["200"]

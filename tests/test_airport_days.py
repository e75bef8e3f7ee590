"""Journeys, stays, late days and delay scores against plain computations."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.plans import airport_days, catalog, forecast, network
from skyledger.sources.flight_files import ingest_flight_lines
from tests.test_jobs import P, flight_line, landing

FILE = "ontime-2024-01-0000.csv"


def clock(minutes):
    return f"{minutes // 60 % 24:02}{minutes % 60:02}"


def test_earliest_arrivals_equal_all_journeys(spark):
    # A made-up timetable of one day among six airports, repeated lines included.
    rng, timetable = random.Random(3), []
    for _ in range(60):
        a, b = rng.sample(["JAC", "LAR", "A", "B", "C", "D"], 2)
        departs = rng.randrange(0, 1440, 5)
        timetable.append((a, b, departs, departs + rng.randrange(-180, 600, 5)))
    timetable += timetable[:5]
    lines = [flight_line(i, FILE, origin_code=a, dest_code=b, scheduled_dep_tm=clock(d), scheduled_arr_tm=clock(r)) for i, (a, b, d, r) in enumerate(timetable)]
    lines += [flight_line(90, FILE, origin_code="JAC", dest_code="X", scheduled_arr_tm=None), flight_line(91, FILE, origin_code="JAC", dest_code="X", cancelled_flg="1.00")]
    raw = ingest_flight_lines(*landing(spark, lines, [FILE]), P)

    best = {}

    def travel(origin, at, ready, flights):
        for a, b, departs, arrives in timetable:
            if a == at and departs >= ready and flights < 8:
                if b != origin and (arrives, flights + 1) < best.get((origin, b), (9999, 0)):
                    best[origin, b] = arrives, flights + 1
                if (arrives, flights + 1) <= seen.get((origin, b, flights + 1), (9999, 0)):
                    seen[origin, b, flights + 1] = arrives, flights + 1
                    travel(origin, b, arrives + 30, flights + 1)

    seen = {}
    for origin in ("JAC", "LAR"):
        travel(origin, origin, -9999, 0)
    got = {(r.origin_airport_dk, r.dest_airport_dk): (r.arrival_tm, r.flights) for r in network.earliest_arrivals(raw, ["JAC", "LAR"]).collect()}
    assert got == {k: (dt.datetime(2024, 1, 5) + dt.timedelta(minutes=m), n) for k, (m, n) in best.items()}


def test_aircraft_on_the_ground(spark):
    day = dt.datetime(2024, 1, 5)
    stays = [("A", 0, 100), ("A", 50, 60), ("A", 60, 3000), ("A", 1500, 1600), ("A", 1500, 1550), ("B", 5, 6), ("A", 2900, 2950)]
    frame = spark.createDataFrame([(a, day + dt.timedelta(minutes=s), day + dt.timedelta(minutes=e)) for a, s, e in stays],
                                  "airport_code string, since timestamp_ntz, until timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in airport_days.most_at_once(frame).collect()}
    assert got == {"A": (6, 3, day + dt.timedelta(minutes=1500)), "B": (1, 1, day + dt.timedelta(minutes=5))}


def test_legs_past_midnight_and_at_2400(spark):
    lines = [flight_line(1, FILE, scheduled_dep_tm="2350", dep_delay_min="20.00", wheels_off_tm="0025", wheels_on_tm="2400", dest_code="DEN"),
             flight_line(2, FILE, scheduled_dep_tm="0100", dep_delay_min="-5.50", wheels_off_tm="0055", wheels_on_tm="0030", dest_code="SEA", tail_num="N2"),
             flight_line(3, FILE, tail_num=None), flight_line(4, FILE, wheels_on_tm="9999", tail_num="N3")]
    legs = {r.tail_num: (r.take_off, r.landing) for r in airport_days.flown_legs(ingest_flight_lines(*landing(spark, lines, [FILE]), P)).collect()}
    assert legs == {"N1": (dt.datetime(2024, 1, 6, 0, 25), dt.datetime(2024, 1, 6)), "N2": (dt.datetime(2024, 1, 5, 0, 55), dt.datetime(2024, 1, 5, 0, 30))}


def staged(spark, rows):
    return spark.createDataFrame(rows, "flight_date date, origin_airport_dk string, dest_airport_dk string, dep_delay_min int, arr_delay_min int, cancelled_flag boolean")


def test_sets_of_late_airports_equal_counting(spark):
    rng, rows = random.Random(5), []
    for day in range(60):
        for airport, chance in (("A", 0.7), ("B", 0.6), ("C", 0.6), ("D", 0.3), ("E", 0.5)):
            late = rng.random() < chance
            rows += [(dt.date(2024, 1, 1) + dt.timedelta(day), airport, "X", 20 if late or i > 6 else 0, None, False) for i in range(rng.choice([4, 8, 8, 8]))]
    rows += [(dt.date(2024, 2, 1), None, "X", 30, 1, False), (dt.date(2024, 3, 1), "A", "X", 30, 1, True)]
    by_day, late = {}, {}
    for day, airport, _, delay, _, cancelled in rows:
        if airport and not cancelled:
            by_day.setdefault((day, airport), []).append(delay >= 15)
    for (day, airport), flags in by_day.items():
        if len(flags) >= 5 and 2 * sum(flags) >= len(flags):
            late.setdefault(airport, set()).add(day)
    dates = len({d for d, _ in by_day})
    want = {}
    for size in range(2, 6):
        for group in combinations(sorted(late), size):
            days = len(set.intersection(*[late[a] for a in group]))
            if days >= 5:
                want[group] = days, pytest.approx(days / dates / prod(len(late[a]) / dates for a in group))
    got = {tuple(r.airports): (r.days, r.lift) for r in airport_days.airports_late_together(staged(spark, rows)).collect()}
    assert got == want and len(want) > 5
    assert airport_days.airports_late_together(staged(spark, [])).count() == 0


def test_spreading_scores_solve_their_equations(spark):
    rng, day = random.Random(6), dt.date(2024, 1, 1)
    rows = [(day, rng.choice("ABCDEFGH"), rng.choice("ABCDEFXY"), 0, rng.randint(0, 90), rng.random() < 0.1) for _ in range(300)]
    rows += [(day, "G", None, 0, 50, False), (day, "Z", "A", 0, 14, False)]
    w = Counter()
    for _, a, b, _, late, cancelled in rows:
        if b and a != b and late >= 15 and not cancelled:
            w[a, b] += late
    names = sorted({x for pair in w for x in pair})
    table = np.array([[w[a, b] for b in names] for a in names], dtype=float)
    arriving = table.sum(axis=0)
    step = np.where(arriving > 0, table / np.maximum(arriving, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step, np.full(len(names), 0.15 / len(names)))
    got = {r.airport_code: (r.delay_minutes, r.score) for r in network.delay_spreaders(staged(spark, rows)).collect()}
    assert got == {a: (table[i].sum(), pytest.approx(exact[i], rel=1e-3)) for i, a in enumerate(names)}
    assert network.delay_spreaders(staged(spark, [])).count() == 0


def test_delays_are_predicted_from_what_is_known_at_take_off(spark, small_dir, tmp_path):
    flights = catalog.completed_flights_all_origins(spark, small_dir)
    past, later = flights.where("flight_date < '2024-05-01'"), flights.where("flight_date >= '2024-05-01'").persist()
    forecast.learn_arrival_delays(past, str(tmp_path / "model"))
    found = forecast.predict_arrival_delays(later, str(tmp_path / "model"))
    errors = found.agg(F.avg(F.abs(F.col("predicted_arr_delay") - F.col("arr_delay_min"))), F.avg(F.abs(F.col("dep_delay_min") - F.col("arr_delay_min")))).first()
    assert found.count() == later.count() and errors[0] < 0.7 * errors[1]
    unknown = later.select(*[F.lit(None).cast(t).alias(c) if c in ("arr_delay_min", "wheels_on_tm", "late_aircraft_min") else F.col(c) for c, t in later.dtypes])
    total = F.sum("predicted_arr_delay")
    assert forecast.predict_arrival_delays(unknown, str(tmp_path / "model")).agg(total).first() == found.agg(total).first()
    empty = later.limit(3).select(*[F.lit(None).cast(t).alias(c) for c, t in later.dtypes])
    assert all(np.isfinite(r.predicted_arr_delay) for r in forecast.predict_arrival_delays(empty, str(tmp_path / "model")).collect())
    with pytest.raises(ValueError, match="no past flight"):
        forecast.learn_arrival_delays(past.where("false"), str(tmp_path / "other"))


def test_flights_stay_dealt_out_by_date_and_airport(spark):
    rows = [("2024-01-0%d" % (i % 3 + 1), f"A{i % 7}", f"B{i}") for i in range(50)]
    kept = network.kept_by_departure(spark.createDataFrame(rows + rows, "flight_date string, leaves string, reaches string"))
    assert kept.count() == 50
    ready = spark.createDataFrame(rows[:5], "flight_date string, leaves string, ready string").hint("merge")
    looked_up = ready.join(kept, ["flight_date", "leaves"])
    plan = looked_up._jdf.queryExecution().executedPlan().toString()
    own = plan.split("InMemoryRelation")[0]
    assert "SortMergeJoin" in own and own.count("Exchange") == 1
    kept.unpersist()

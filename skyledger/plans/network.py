"""Flights seen as a network: chains of an aircraft's day, and ways by air."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import clock_int, next_clock_seconds, valid_clock, wall_seconds, wall_time
from skyledger.plans.facts import DEFAULT_ORIGINS
from skyledger.plans.staging import flights_in_period

LEG_ORDER = ["scheduled_dep_tm", "carrier_code", "carrier_flight_num", "origin_code", "dest_code",
             "dep_delay_min", "arr_delay_min"]


def knock_on_chains(raw_flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Chains of flights in which a late arrival delays the aircraft's next leg.

    A leg inherits delay if the aircraft's leg before it, on the same date,
    landed late where this one starts, and this one left late too.  A chain is a
    leg that inherits nothing and the unbroken run of inheriting legs after
    it; chains of one leg are left out.  NULL delays and codes never inherit.
    """
    legs = (flights_in_period(raw_flights).where("cancelled_flg = 0 and tail_num is not null and scheduled_dep_tm is not null")
            .withColumn("scheduled_dep_tm", clock_int(F.col("scheduled_dep_tm")))
            .select("tail_num", "flight_date", *LEG_ORDER).distinct())
    day = Window.partitionBy("tail_num", "flight_date").orderBy(*[F.asc_nulls_first(c) for c in LEG_ORDER])
    inherits = ((F.lag("dest_code").over(day) == F.col("origin_code"))
                & (F.lag("arr_delay_min").over(day) >= late_minutes) & (F.col("dep_delay_min") >= late_minutes))
    placed = legs.select("*", F.row_number().over(day).alias("place"),
                         F.coalesce(inherits, F.lit(False)).alias("inherits"))
    chained = placed.withColumn("chain", F.count_if(~F.col("inherits")).over(day.rowsBetween(Window.unboundedPreceding, 0)))
    chains = chained.groupBy("tail_num", "flight_date", "chain").agg(
        F.min_by(F.struct("scheduled_dep_tm", "carrier_flight_num", "origin_code", "arr_delay_min"), "place").alias("first"),
        F.max_by("dest_code", "place").alias("last_dest"), F.count("*").alias("legs"),
        F.sum(F.when(F.col("inherits"), F.col("dep_delay_min"))).alias("knock_on_min"))
    return chains.where("legs > 1").select(
        "tail_num", "flight_date", F.col("first.scheduled_dep_tm").alias("first_dep_tm"),
        F.col("first.carrier_flight_num").alias("first_flight_num"), F.col("first.origin_code").alias("first_origin"),
        F.col("first.arr_delay_min").alias("first_arr_delay"), "last_dest", "legs", "knock_on_min")


def shortest_routes(stg_flights: DataFrame, origins: Sequence[str] = DEFAULT_ORIGINS) -> DataFrame:
    """Shortest way from each origin to every airport it can reach.

    Flown routes are one-way links as long as their shortest flight.  Each round
    extends the ways that the last one shortened by one link, until none gets
    shorter; of equally long ways the one with fewest links counts.  Links number
    at most the pairs of airports, however many flights there are; every round is
    written to the shared checkpoint folder.
    """
    links = (stg_flights.where("not cancelled_flag and distance_miles > 0")
             .where("origin_airport_dk is not null and dest_airport_dk is not null")
             .groupBy(F.col("origin_airport_dk").alias("from"), F.col("dest_airport_dk").alias("to"))
             .agg(F.min("distance_miles").cast("bigint").alias("length")).checkpoint())
    start = links.sparkSession.createDataFrame([(o, o, 0, 0) for o in dict.fromkeys(origins)],
                                               "origin string, airport string, miles bigint, legs int")
    ways = start.withColumn("new", F.lit(True))
    while ways.where("new").head(1):
        longer = ways.where("new").join(links, F.col("airport") == F.col("from")).select(
            "origin", F.col("to").alias("airport"), (F.col("miles") + F.col("length")).alias("miles"),
            (F.col("legs") + 1).alias("legs"), F.lit(True).alias("new"))
        known = ways.withColumn("new", F.lit(False))
        # Among equal ways the known one sorts first, so it isn't extended again.
        ways = (known.unionByName(longer).groupBy("origin", "airport")
                .agg(F.min(F.struct("miles", "legs", "new")).alias("best"))
                .select("origin", "airport", "best.*").checkpoint())
    return ways.where("origin <> airport").select(
        F.col("origin").alias("origin_airport_dk"), F.col("airport").alias("dest_airport_dk"), "miles", "legs")


def kept_by_departure(flights: DataFrame) -> DataFrame:
    """Distinct flights, dealt out once by ``flight_date`` and the airport they leave, and cached so.

    Joins on these two columns then shuffle only their other side.
    """
    parts = int(flights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return flights.repartition(parts, "flight_date", "leaves").distinct().persist()


def earliest_arrivals(raw_flights: DataFrame, origins: Sequence[str] = DEFAULT_ORIGINS, change_minutes: int = 30) -> DataFrame:
    """Earliest arrival at every airport that a day's journey from each origin reaches.

    A journey takes flights of one date, with ``change_minutes`` or more between
    them.  Each round adds one flight to the journeys that the last one made
    earlier, so the first round that reaches a time does it with the fewest
    flights.  Files give clock times only: a flight lands when the clock at its
    destination shows the scheduled arrival, from four hours before to twenty
    hours after departure.  Rounds are written to the shared checkpoint folder.
    """
    departs = wall_seconds(F.col("flight_date"), valid_clock(F.col("scheduled_dep_tm")))
    lands = next_clock_seconds(departs - 4 * 3600, valid_clock(F.col("scheduled_arr_tm")))
    flights = flights_in_period(raw_flights).where("cancelled_flg = 0").select(
        "flight_date", F.col("origin_code").alias("leaves"), F.col("dest_code").alias("reaches"), departs.alias("departs"), lands.alias("lands"))
    flights = kept_by_departure(flights.dropna())
    first = flights.where(F.col("leaves").isin(*origins)).select(F.col("leaves").alias("origin"), "flight_date", F.col("reaches").alias("airport"), "lands")
    found, legs = None, 1
    while True:
        if found is not None:
            ready = F.col("lands") + 60 * change_minutes
            waiting = found.where(F.col("flights") == legs - 1).select("origin", "flight_date", F.col("airport").alias("leaves"), ready.alias("ready"))
            first = waiting.join(flights, ["flight_date", "leaves"]).where("departs >= ready").select("origin", "flight_date", F.col("reaches").alias("airport"), "lands")
        new = first.where("airport <> origin").select("*", F.lit(legs).alias("flights"))
        # Of equal arrivals the one with fewer flights sorts first.
        every = new if found is None else found.unionByName(new)
        found = every.groupBy("origin", "flight_date", "airport").agg(F.min(F.struct("lands", "flights")).alias("best")).select(
            "origin", "flight_date", "airport", "best.*").checkpoint()
        if not found.where(F.col("flights") == legs).head(1):
            flights.unpersist()
            return found.select(F.col("origin").alias("origin_airport_dk"), "flight_date", F.col("airport").alias("dest_airport_dk"),
                                wall_time(F.col("lands")).alias("arrival_tm"), "flights")
        legs += 1


def delay_spreaders(stg_flights: DataFrame, late_minutes: int = 15, follow: float = 0.85, precision: float = 1e-3) -> DataFrame:
    """Score airports by the delay they pass on to airports that pass delay on.

    An airport's score is an equal share of ``1 - follow`` plus ``follow`` of the
    scores of the airports that its late flights reach, in proportion to its part
    of the delay minutes arriving there; the scores of airports that receive none
    are shared equally.  That equal sharing only scales all scores, so it is left
    to the end, where they are made to add up to 1.

    Steps go on until none raises a score by a tenth of ``precision``; later
    ones add less and less, by ``follow`` each.  Routes number at most the pairs of
    airports; scores are written to the shared checkpoint folder every few steps.
    """
    late = stg_flights.where("not cancelled_flag and origin_airport_dk <> dest_airport_dk").where(F.col("arr_delay_min") >= late_minutes)
    routes = late.groupBy(F.col("origin_airport_dk").alias("a"), F.col("dest_airport_dk").alias("b")).agg(F.sum("arr_delay_min").alias("w")).checkpoint()
    arriving = routes.groupBy("b").agg(F.sum("w").alias("arriving"))
    links = routes.join(arriving, "b").select("a", "b", (F.col("w") / F.col("arriving")).alias("part")).checkpoint()
    sent = routes.select(F.inline(F.array(F.struct(F.col("a").alias("airport"), "w"), F.struct(F.col("b").alias("airport"), F.lit(0).cast("bigint").alias("w")))))
    scores = sent.groupBy("airport").agg(F.sum("w").alias("delay_minutes")).withColumn("score", F.lit(1.0)).checkpoint()
    growth = 1.0
    while growth > precision / 10:
        for _ in range(4):
            reached = links.join(scores.select(F.col("airport").alias("b"), "score"), "b")
            passed = reached.groupBy("a").agg(F.sum(F.col("score") * F.col("part")).alias("passed"))
            raised = 1 + follow * F.coalesce("passed", F.lit(0.0))
            scores = scores.join(passed, F.col("airport") == F.col("a"), "left").select(
                "airport", "delay_minutes", raised.alias("score"), (raised / F.col("score") - 1).alias("growth"))
        scores = scores.checkpoint()
        growth = scores.agg(F.max("growth")).first()[0] or 0.0
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select(F.col("airport").alias("airport_code"), "delay_minutes", (F.col("score") / total).alias("score"))

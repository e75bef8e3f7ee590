"""Airports through their days: aircraft on the ground, and late days in common."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import next_clock_seconds, valid_clock, wall_seconds, wall_time
from skyledger.plans.staging import flights_in_period

LEG = ["tail_num", "take_off", "landing", "origin_code", "dest_code"]


def flown_legs(raw_flights: DataFrame) -> DataFrame:
    """Distinct flown legs of each aircraft with wall-clock take-off and landing.

    Files give the time of day only.  Take-off is the first time its clock value
    comes round after the delayed departure; landing lies from four hours before
    to twenty hours after take-off, as each clock is local.  Lines that lack a
    value give no leg.
    """
    left = wall_seconds(F.col("flight_date"), valid_clock(F.col("scheduled_dep_tm"))) + F.ceil(F.col("dep_delay_min") * 60)
    off = next_clock_seconds(left, valid_clock(F.col("wheels_off_tm")))
    on = next_clock_seconds(F.col("off") - 4 * 3600, valid_clock(F.col("wheels_on_tm")))
    legs = flights_in_period(raw_flights).where("cancelled_flg = 0").withColumn("off", off).withColumns(
        {"take_off": wall_time(F.col("off")), "landing": wall_time(on)})
    return legs.select(*LEG).dropna().distinct()


def ground_stays(legs: DataFrame) -> DataFrame:
    """Stays ``airport_code``, ``since``, ``until`` between an aircraft's legs.

    A stay is known if the next leg leaves from where the last one landed, and
    later.
    """
    order = Window.partitionBy("tail_num").orderBy(*LEG[1:])
    next_leg = legs.select("dest_code", "landing", F.lead("origin_code").over(order).alias("left_from"), F.lead("take_off").over(order).alias("left_at"))
    return next_leg.where("left_from = dest_code and left_at > landing").select(
        F.col("dest_code").alias("airport_code"), F.col("landing").alias("since"), F.col("left_at").alias("until"))


def most_at_once(stays: DataFrame) -> DataFrame:
    """Per airport: ``stays``, ``peak_aircraft`` at one moment, and ``peak_from``, the first such moment.

    Arrivals and departures are summed by minute of change, counted up within
    each day, and days are carried forward from a table of one row per airport
    and day; so a hub's changes spread over its days.
    """
    changes = stays.select("airport_code", F.inline(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("stay")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("stay")))))
    changes = changes.groupBy("airport_code", F.to_date("at").alias("day"), "at").agg(F.sum("step").alias("step"), F.sum("stay").alias("stay"))
    in_day = Window.partitionBy("airport_code", "day").orderBy("at")
    counted = changes.withColumn("present", F.sum("step").over(in_day))
    # The fullest moment sorts first, of equal ones the earliest.
    days = counted.groupBy("airport_code", "day").agg(
        F.sum("step").alias("step"), F.sum("stay").alias("stays"), F.min(F.struct((-F.col("present")).alias("room"), "at")).alias("peak"))
    before = Window.partitionBy("airport_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carried", F.coalesce(F.sum("step").over(before), F.lit(0)))
    peaks = days.groupBy("airport_code").agg(
        F.sum("stays").alias("stays"), F.min(F.struct((F.col("peak.room") - F.col("carried")).alias("room"), F.col("peak.at").alias("at"))).alias("peak"))
    return peaks.select("airport_code", "stays", (-F.col("peak.room")).alias("peak_aircraft"), F.col("peak.at").alias("peak_from"))


def airports_late_together(stg_flights: DataFrame, least_days: int = 5, least_departures: int = 5, late_minutes: int = 15) -> DataFrame:
    """Sets of two or more airports that run late on the same dates.

    An airport is late on a date with at least ``least_departures`` departures
    of which half or more left ``late_minutes`` late.  Returns every set that
    was late together on ``least_days`` dates or more: ``airports``, ``days`` and
    ``lift``, how much oftener than if the airports were late independently.
    """
    known = stg_flights.where("not cancelled_flag and origin_airport_dk is not null and dep_delay_min is not null")
    by_day = known.groupBy("flight_date", F.col("origin_airport_dk").alias("airport")).agg(
        F.count("*").alias("flights"), F.count_if(F.col("dep_delay_min") >= late_minutes).alias("late")).checkpoint()
    dates = by_day.agg(F.count_distinct("flight_date")).first()[0]
    late = by_day.where((F.col("flights") >= least_departures) & (F.col("late") * 2 >= F.col("flights")))
    baskets = late.groupBy("flight_date").agg(F.collect_set("airport").alias("items"))
    # The share lies between two whole numbers of dates, so rounding cannot move it.
    share = min((least_days - 0.5) / max(baskets.count(), 1), 1.0)
    sets = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets.where(F.col("freq") >= least_days)
    alone = late.groupBy("airport").agg(F.count("*").alias("late_days"))
    members = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("airports"), F.col("freq").alias("days"), F.explode("items").alias("airport"))
    chance = members.join(alone, "airport").groupBy("airports", "days").agg(F.product(F.col("late_days") / dates).alias("chance"))
    return chance.select("airports", "days", (F.col("days") / dates / F.col("chance")).alias("lift"))

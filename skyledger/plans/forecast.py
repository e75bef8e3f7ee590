"""Arrival delays predicted at take-off from past flights."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES = ["origin", "dest", "carrier"]
NUMBERS = ["left_late", "taxi_min", "hundred_miles", "taxi_unknown", "miles_unknown", "late_unknown"]
#: Flights' worth of the overall mean that a rare airport's or carrier's own mean is mixed with.
SMOOTHING = 50.0


def _minutes(later: Column, earlier: Column) -> Column:
    return (F.unix_seconds(later) - F.unix_seconds(earlier)) / 60


def at_take_off(flights: DataFrame) -> DataFrame:
    """Completed flights with the features that are known when they take off.

    Departure delay counts as reported, else by the clock; the time from gate
    to take-off may pass midnight.  A missing value counts as usual and is
    marked as unknown.
    """
    late = F.coalesce(F.col("dep_delay_min").cast("double"), _minutes(F.col("actual_dep_tm"), F.col("scheduled_dep_tm")))
    taxi = F.pmod(_minutes(F.col("wheels_off_tm"), F.col("actual_dep_tm")), F.lit(1440.0))
    return flights.withColumns({
        "left_late": F.coalesce(late, F.lit(0.0)), "late_unknown": late.isNull().cast("double"),
        "taxi_min": F.coalesce(taxi, F.lit(15.0)), "taxi_unknown": taxi.isNull().cast("double"),
        "hundred_miles": F.coalesce(F.col("distance_miles") / 100, F.lit(5.0)), "miles_unknown": F.col("distance_miles").isNull().cast("double"),
        "origin": F.coalesce("origin_airport_dk", F.lit("")), "dest": F.coalesce("dest_airport_dk", F.lit("")), "carrier": F.coalesce("carrier_code", F.lit(""))})


def learn_arrival_delays(flights: DataFrame, path: str) -> PipelineModel:
    """Fit the model on flights with a known arrival delay and save it at ``path``.

    What is learnt beyond the departure delay is how much a flight makes up or
    loses on its way: by time from gate to take-off, distance, airports and
    carrier.
    """
    past = at_take_off(flights.where("arr_delay_min is not null")).withColumn("lost_min", F.col("arr_delay_min") - F.col("left_late"))
    if past.isEmpty():
        raise ValueError("no past flight with an arrival delay to learn from")
    indexed, encoded = [f"{p}_index" for p in PLACES], [f"{p}_usual" for p in PLACES]
    model = Pipeline(stages=[
        StringIndexer(inputCols=PLACES, outputCols=indexed, handleInvalid="keep"),
        TargetEncoder(inputCols=indexed, outputCols=encoded, labelCol="lost_min", targetType="continuous", smoothing=SMOOTHING, handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *encoded], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="lost_min", predictionCol="lost_predicted", regParam=0.01)]).fit(past)
    model.write().save(path)
    return model


def predict_arrival_delays(flights: DataFrame, path: str) -> DataFrame:
    """Predicted arrival delay in minutes of every flight, by the model saved at ``path``."""
    predicted = PipelineModel.load(path).transform(at_take_off(flights))
    return predicted.select("carrier_flight_num", "flight_date", "scheduled_dep_tm", "origin_airport_dk", "dest_airport_dk", "carrier_code",
                            "dep_delay_min", "arr_delay_min", (F.col("left_late") + F.col("lost_predicted")).alias("predicted_arr_delay"))

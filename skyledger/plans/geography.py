"""Places on the globe: the weather station nearest to each airport."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Sides of the search cubes in earth radii: about 100, 400 and 1,600 km, then the whole sphere.
CUBE_SIDES = (1 / 64, 1 / 16, 1 / 4, 2.0)


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between two positions in degrees; 0 for equal ones."""
    up, across = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    part = up * up + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * across * across
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0)))


def _on_sphere(lat: Column, lon: Column) -> dict[str, Column]:
    """Position as ``x``, ``y``, ``z`` in earth radii from the centre."""
    flat = F.cos(F.radians(lat))
    return {"x": flat * F.cos(F.radians(lon)), "y": flat * F.sin(F.radians(lon)), "z": F.sin(F.radians(lat))}


def station_positions(stations: DataFrame, airports: DataFrame) -> DataFrame:
    """Stations (``airport_rk``) that lie at an airport with a known position.

    A station's code is the airport's ICAO code; of several airports the one
    with the lowest id counts.
    """
    placed = airports.where("icao_code is not null and latitude_deg is not null and longitude_deg is not null").groupBy("icao_code").agg(
        F.min_by(F.struct(F.col("latitude_deg").cast("double").alias("lat"), F.col("longitude_deg").cast("double").alias("lon")), "id").alias("at"))
    return stations.select("airport_rk").distinct().join(placed, F.col("airport_rk") == F.col("icao_code")).select("airport_rk", "at.lat", "at.lon")


def nearest_stations(airports: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest weather station of each airport: ``airport_rk`` and ``distance_km``.

    Rows with one id are one airport.  Stations are entered in their cube and
    the 26 around it, so an airport finds every station within a cube's side by
    its own cube.  Cubes grow until the station found is surely the nearest, so
    airports near a station never meet distant ones.  Of equally near stations
    the first code counts; both values are NULL without a known position.
    """
    axes, lat, lon = ["x", "y", "z"], F.col("lat"), F.col("lon")
    places = station_positions(stations, airports).withColumns(_on_sphere(lat, lon))
    for axis in axes:
        places = places.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias(f"beside_{axis}"))
    places = places.withColumnsRenamed({"lat": "station_lat", "lon": "station_lon"}).checkpoint()
    rows = airports.groupBy("id").agg(F.first("iata_code").alias("iata_code"), F.first(F.col("latitude_deg").cast("double")).alias("lat"),
                                      F.first(F.col("longitude_deg").cast("double")).alias("lon"))
    rows = rows.withColumns({**_on_sphere(lat, lon), "best": F.lit(None).cast("struct<km:double,code:string>")})
    surely = 0.0
    for side in CUBE_SIDES:
        entered = places.select("airport_rk", "station_lat", "station_lon",
                                *[(F.floor(F.col(a) / side) + F.col(f"beside_{a}")).alias(f"cube_{a}") for a in axes])
        # Airports that are settled, or lie nowhere, look up no cube.
        looking = F.col("best").isNull() | (F.col("best.km") > surely)
        asked = rows.withColumns({f"cube_{a}": F.when(looking, F.floor(F.col(a) / side)) for a in axes})
        near = F.when(F.col("airport_rk").isNotNull(), F.struct(
            great_circle_km(lat, lon, F.col("station_lat"), F.col("station_lon")).alias("km"), F.col("airport_rk").alias("code")))
        found = asked.join(entered, [f"cube_{a}" for a in axes], "left").groupBy("id").agg(
            *[F.first(c).alias(c) for c in ("iata_code", "lat", "lon", *axes)], F.first("best").alias("known"), F.min(near).alias("near"))
        rows = found.withColumn("best", F.least("known", "near")).drop("known", "near")
        surely = side * EARTH_KM
    return rows.select(F.col("id").alias("airport_id"), "iata_code", F.col("best.code").alias("airport_rk"), F.col("best.km").alias("distance_km"))

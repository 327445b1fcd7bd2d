"""Reports that set a city against its surroundings: near cities and the wind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _distance_km() -> Column:
    """Great-circle distance between ``latitude, longitude`` and ``lat2, lon2``."""
    a, b = F.radians("latitude"), F.radians("lat2")
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians("lon2") - F.radians("longitude")) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def near_cities(cities: DataFrame, radius_km: float) -> DataFrame:
    """``city_name, near``: ordered pairs of different cities at most ``radius_km`` apart.

    Cities are points in space, dealt to cubes a radius wide.  A city within
    reach lies in the same cube or one next to it, also across the date line
    and at the poles, so only cities of neighbouring cubes are compared.
    """
    edge = max(radius_km, 1.0) * 1.001
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = cities.where("latitude is not null and longitude is not null").select(
        "slug", "latitude", "longitude", *[F.floor(v * EARTH_RADIUS_KM / edge).alias(k) for k, v in point.items()]
    )
    around = placed.select(F.col("slug").alias("near"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), *point)
    for axis in point:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
    pairs = placed.join(around, list(point)).where(F.col("slug") != F.col("near"))
    return pairs.where(_distance_km() <= radius_km).select(F.col("slug").alias("city_name"), "near")


def regional_excess_pm25(pollution_daily: DataFrame, cities: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """How far a city's daily PM2.5 lies above the mean of the cities around it.

    Cities without coordinates are left out; a day without neighbours has a
    count of 0 and no background.
    """
    located = cities.where("latitude is not null and longitude is not null").select(F.col("slug").alias("city_name"))
    levels = pollution_daily.where("pm2_5 is not null").select("city_name", "time", "pm2_5").join(located, "city_name", "left_semi")
    levels = levels.checkpoint()  # read twice below
    background = (
        levels.withColumnRenamed("city_name", "near")
        .join(near_cities(cities, radius_km), "near")
        .groupBy("city_name", "time")
        .agg(F.count(F.lit(1)).alias("neighbours"), F.avg("pm2_5").alias("background_pm2_5"))
    )
    return levels.join(background, ["city_name", "time"], "left").select(
        "city_name",
        "time",
        "pm2_5",
        F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
        "background_pm2_5",
        (F.col("pm2_5") - F.col("background_pm2_5")).alias("excess"),
    )


def pollution_rose(combined: DataFrame) -> DataFrame:
    """Mean PM2.5 and NO2 per city and compass sector of the day's main wind.

    A sector spans the 45 degrees around its direction, lower bound included.
    """
    wind = F.col("winddirection_10m_dominant")
    nth = F.floor(F.pmod(wind + 22.5, F.lit(360.0)) / 45).cast("int")
    sector = F.get(F.array(*[F.lit(s) for s in SECTORS]), nth)
    return (
        combined.where(wind.between(0, 360))
        .groupBy("city_name", sector.alias("sector"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg("pm2_5").alias("pm2_5"), F.avg("no2").alias("no2"))
    )

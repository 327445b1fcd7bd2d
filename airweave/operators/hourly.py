"""The clean hourly series and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airweave.columns import COMPONENTS


def distinct_hourly_readings(readings: DataFrame) -> DataFrame:
    """One reading per city and timestamp: the one of the newest file version
    (greatest fetched_at, then greater batch), then the smaller position.

    The choice is a max over a struct ordered by those keys; it is combined
    map-side, so an hour repeated in many files never gathers in one task.
    """
    payload = ["aqi", *COMPONENTS, "batch", "fetched_at"]
    best = F.max(
        F.struct(
            F.col("fetched_at").alias("_f"),
            F.col("batch").alias("_b"),
            (-F.col("pos")).alias("_p"),
            *payload,
        )
    ).alias("best")
    picked = readings.where(F.col("timestamp").isNotNull()).groupBy("city_name", "timestamp").agg(best)
    return picked.select("city_name", "timestamp", *[F.col("best")[c].alias(c) for c in payload])


def hourly_no2_profile(hourly: DataFrame) -> DataFrame:
    return (
        hourly.where(F.col("no2").isNotNull())
        .groupBy("city_name", F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("no2").alias("mean_no2"))
    )


def daily_peak_hour(hourly: DataFrame) -> DataFrame:
    """Largest pm10 of each city-day and the hour of its earliest occurrence."""
    best = F.max(F.struct(F.col("pm10"), (-F.unix_seconds("timestamp")).alias("t"), "timestamp")).alias("b")
    return (
        hourly.where(F.col("pm10").isNotNull())
        .groupBy("city_name", F.to_date("timestamp").alias("day"))
        .agg(best, F.count(F.lit(1)).alias("readings"))
        .select("city_name", "day", F.col("b.pm10").alias("peak_pm10"), F.hour("b.timestamp").alias("peak_hour"), "readings")
    )


def reading_completeness(hourly: DataFrame) -> DataFrame:
    hour = F.hour("timestamp")
    hours = F.count_distinct(hour)
    day_hours = F.count_distinct(F.when(hour.between(6, 23), hour))
    return (
        hourly.groupBy("city_name", F.to_date("timestamp").alias("day"))
        .agg(hours.cast("int").alias("hours"), day_hours.cast("int").alias("daytime_hours"))
        .withColumn("complete", F.col("hours") / F.lit(24.0))
    )


def sensor_outages(hourly: DataFrame, min_missing: int = 3) -> DataFrame:
    """Gaps between consecutive readings of a city with ``min_missing`` or more
    missing hours.  The window sorts each city's timestamps once."""
    w = Window.partitionBy("city_name").orderBy("timestamp")
    pairs = hourly.select("city_name", F.col("timestamp").alias("gap_start"), F.lead("timestamp").over(w).alias("gap_end"))
    missing = F.floor((F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / F.lit(3600)) - F.lit(1)
    return (
        pairs.where(F.col("gap_end").isNotNull())
        .withColumn("missing_hours", missing.cast("bigint"))
        .where(F.col("missing_hours") >= min_missing)
    )


def approx_pm25_percentiles(hourly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-city percentiles from Spark's mergeable quantile sketch.

    ``accuracy`` 10000 bounds the rank error at 1/10000 of the count, well inside
    the 0.01 required; the sketch is merged map-side, so a hot city is summarised
    by many tasks before its partial sketches meet.
    """
    q = F.percentile_approx("pm2_5", [0.5, 0.9, 0.99], accuracy)
    return (
        hourly.where(F.col("pm2_5").isNotNull())
        .groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("city_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_city_days(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, exact reading count and a HyperLogLog++ estimate of the
    distinct city-days (relative standard deviation ``rsd``)."""
    rows = readings.where(F.col("timestamp").isNotNull())
    key = F.concat_ws("|", F.col("city_name"), F.to_date("timestamp").cast("string"))
    return rows.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct(key, rsd).alias("city_days")
    )

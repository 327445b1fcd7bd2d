"""Holding back combined city-days with impossible values before they are exported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.columns import COMPONENTS

# The possible values of each measure, bounds included; None is no bound.
POSSIBLE = {
    **{c: (0, None) for c in COMPONENTS},
    "aqi_mode": (1, 5),
    "precipitation_sum": (0, None),
    "snowfall_sum": (0, None),
    "windgusts_10m_max": (0, None),
    "shortwave_radiation_sum": (0, None),
    "cloudcover_mean": (0, 100),
    "winddirection_10m_dominant": (0, 360),
}


def _impossible(measure: str) -> Column:
    value, (low, high) = F.col(measure), POSSIBLE[measure]
    return (value < low) if high is None else ~value.between(low, high)


def with_impossible_values(combined: DataFrame) -> DataFrame:
    """Adds ``impossible``, an array of ``measure, value``; empty if all values can be true.

    Nulls are possible.  A least temperature above the greatest one is listed once,
    under ``temperature_2m_min``.
    """
    tests = {m: _impossible(m) for m in POSSIBLE} | {"temperature_2m_min": F.col("temperature_2m_min") > F.col("temperature_2m_max")}
    found = [F.when(test, F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))) for m, test in tests.items()]
    return combined.withColumn("impossible", F.array_compact(F.array(*found)))


def impossible_values(checked: DataFrame) -> DataFrame:
    """``city_name, time, measure, value`` of every impossible value."""
    return checked.select("city_name", "time", F.inline("impossible"))

"""The combined city-day table: daytime pollution joined with the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airweave.columns import COMBINED, METRICS


def combine(pollution_daily: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Inner join on ``city_name, time``; days with one feed only give no row.

    ``lat``, ``lon`` and ``population`` come from the pollution side.  Both
    inputs leave their last aggregation hash-partitioned on ``city_name, time``,
    so the sort-merge join reuses that partitioning instead of shuffling again.
    """
    weather = weather_daily.select("city_name", "time", *METRICS)
    return pollution_daily.join(weather, ["city_name", "time"], "inner").select(*COMBINED)

"""The daily profile: one run date's one-day files turned into combined rows.

A daily run reads, per listed city and feed, the newest version of the file
named for the run date.  Its pollution file is summarised as a whole (hours 6
to 22, labelled with the date of the third daytime reading) and its weather
rows keep the first position per date.  Many run dates can be computed in one
pass: every output row carries its ``run_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.columns import COMBINED, METRICS, WEATHER_DAILY
from airweave.functions import day_of_one_day_file
from airweave.operators.pollution import payload_summaries
from airweave.operators.weather import weather_rows_of_versions
from airweave.operators.raw import keep_newest, latest_keys


def run_files(raw: DataFrame, first: str, last: str, as_of: str, lag_days: int) -> DataFrame:
    """Files named for a run date in ``[first, last]`` that is at least
    ``lag_days`` older than ``as_of``.

    One-day files are named ``YYYY-MM-DD.json``, so the plain string range on
    ``file_name`` is pushed to the Parquet scan and skips row groups of other
    days before the exact date test runs.
    """
    day = day_of_one_day_file("file_name")
    newest_run = F.date_sub(F.to_date(F.to_timestamp(F.lit(as_of))), lag_days)
    in_range = (F.col("file_name") >= F.lit(first)) & (F.col("file_name") <= F.lit(f"{last}.json"))
    return raw.where(in_range).where(
        day.between(F.to_date(F.lit(first)), F.to_date(F.lit(last))) & (day <= newest_run)
    )


def daily_parts(
    pollution_raw: DataFrame,
    weather_raw: DataFrame,
    cities: DataFrame,
    first: str,
    last: str,
    as_of: str,
    lag_days: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Pollution summaries and weather rows of the daily runs in ``[first, last]``.

    Pollution: one row per one-day file (``POLLUTION_DAILY`` columns, ``batch``
    and ``run_date``).  Weather: per file and date the row of the first
    position (``WEATHER_DAILY`` columns, ``batch`` and ``run_date``).
    """
    p_raw = run_files(pollution_raw, first, last, as_of, lag_days)
    w_raw = run_files(weather_raw, first, last, as_of, lag_days)
    pollution = payload_summaries(p_raw, cities).withColumn("run_date", day_of_one_day_file(F.concat("batch", F.lit(".json"))))
    rows = weather_rows_of_versions(w_raw).where(F.col("time").isNotNull())
    rows = rows.join(cities.select(F.col("slug").alias("city")), "city", "left_semi")
    newest = keep_newest(rows, latest_keys(w_raw), ["pos"])
    first_pos = F.min(F.struct("pos", *METRICS, "lat", "lon")).alias("w")
    weather = (
        newest.groupBy(F.col("city").alias("city_name"), "batch", "time")
        .agg(first_pos)
        .select("city_name", "batch", "time", *[F.col("w")[m].alias(m) for m in [*METRICS, "lat", "lon"]])
        .join(cities.select(F.col("slug").alias("city_name"), "population"), "city_name")
        .withColumn("run_date", day_of_one_day_file(F.concat("batch", F.lit(".json"))))
        .select(*WEATHER_DAILY, "batch", "run_date")
    )
    return pollution, weather


def combined_runs(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """The two parts of the daily runs joined: the combined columns and ``run_date``."""
    weather = weather.select("city_name", "batch", "time", *METRICS)
    return pollution.join(weather, ["city_name", "batch", "time"]).select(*COMBINED, "run_date")


def daily_runs(
    pollution_raw: DataFrame,
    weather_raw: DataFrame,
    cities: DataFrame,
    first: str,
    last: str,
    as_of: str,
    lag_days: int = 2,
) -> DataFrame:
    """Combined rows of the daily runs for every run date in ``[first, last]``.

    Columns: the 24 combined columns and ``run_date``.  A city gives at most
    one row per run date.
    """
    return combined_runs(*daily_parts(pollution_raw, weather_raw, cities, first, last, as_of, lag_days))

"""Lazily built frames shared by the jobs over one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.operators import cities as city_ops
from airweave.operators import combine as combine_ops
from airweave.operators import hourly as hourly_ops
from airweave.operators import pollution as pollution_ops
from airweave.operators import weather as weather_ops
from airweave.operators.raw import newest_landed
from airweave.session import configure
from airweave.sources.tables import raw_table, read_table


class Inputs:
    """The tables of one folder and the backfill frames derived from them.

    Nothing is computed when a property is read; each is a lazy plan that Spark
    optimises as a whole once an action runs.
    """

    def __init__(self, spark: SparkSession, root: str, city: str | None = None):
        """``city`` limits the landed files to those of one folder."""
        self.spark = configure(spark)
        self.root = root
        self.city = city

    def _raw(self, feed: str) -> DataFrame:
        raw = raw_table(self.spark, self.root, feed)
        return raw if self.city is None else raw.where(F.col("city") == self.city)

    @cached_property
    def pollution_raw(self) -> DataFrame:
        return self._raw("pollution")

    @cached_property
    def weather_raw(self) -> DataFrame:
        return self._raw("weather")

    @cached_property
    def city_list(self) -> DataFrame:
        return read_table(self.spark, self.root, "city_list").select("name", "latitude", "longitude", "population")

    @cached_property
    def stored_combined(self) -> DataFrame:
        return read_table(self.spark, self.root, "stored_combined")

    @cached_property
    def slugs(self) -> DataFrame:
        """Every listed name with its slug and whether the slug is shared."""
        return city_ops.city_slugs(self.city_list)

    @cached_property
    def cities(self) -> DataFrame:
        """Listed cities by slug, broadcast when the list is of bounded size."""
        return city_ops.bounded_broadcast(city_ops.listed_cities(self.city_list))

    @cached_property
    def pollution_daily(self) -> DataFrame:
        return self.pollution_daily_of(*pollution_ops.VALUES)

    def pollution_daily_of(self, *values: str) -> DataFrame:
        """``pollution_daily`` for a report that uses only these ``values`` of the readings."""
        return pollution_ops.pollution_daily(self.pollution_raw, self.cities, values)

    @cached_property
    def file_day_groups(self) -> DataFrame:
        return pollution_ops.file_day_groups(self.pollution_raw, self.cities)

    @cached_property
    def weather_daily(self) -> DataFrame:
        return weather_ops.weather_daily(self.weather_raw, self.cities)

    @cached_property
    def pollution_days(self) -> DataFrame:
        """The city-days of ``pollution_daily``, without computing its values."""
        return self.file_day_groups.select("city_name", "time").distinct()

    @cached_property
    def weather_days(self) -> DataFrame:
        """The city-days of ``weather_daily``, without computing its values."""
        return self.listed_weather_rows.select("city_name", "time").distinct()

    @cached_property
    def combined(self) -> DataFrame:
        return combine_ops.combine(self.pollution_daily, self.weather_daily)

    @cached_property
    def pollution_readings(self) -> DataFrame:
        """Every reading of the newest file versions."""
        return pollution_ops.reading_columns(pollution_ops.readings_of_versions(newest_landed(self.pollution_raw)))

    @cached_property
    def weather_unzip(self) -> DataFrame:
        return weather_ops.weather_unzip(newest_landed(self.weather_raw))

    @cached_property
    def daytime_readings(self) -> DataFrame:
        return pollution_ops.daytime_readings(self.pollution_readings)

    @cached_property
    def hourly(self) -> DataFrame:
        return hourly_ops.distinct_hourly_readings(self.pollution_readings)

    @cached_property
    def payload_summaries(self) -> DataFrame:
        return pollution_ops.payload_summaries(self.pollution_raw, self.cities)

    @cached_property
    def listed_weather_rows(self) -> DataFrame:
        """Unzipped weather rows with a date, of listed cities only."""
        return weather_ops.listed_weather_rows(self.weather_raw, self.cities)

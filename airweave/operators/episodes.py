"""Regional episodes: poor-air days of near cities that follow each other.

The consecutive poor days of one city are a spell, named by its first day and
city.  Spells of near cities that share a day or follow within one are linked,
and an episode is a connected group of spells.  Its least spell by name is the
one that starts first, so that name is also the episode's key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airweave.operators.regions import near_cities
from airweave.sinks.store import staging_path


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so that it is computed once."""
    path = staging_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spells(poor: DataFrame) -> DataFrame:
    """``poor`` days with ``spell``, the first day and city of the unbroken run that each belongs to."""
    by_day = Window.partitionBy("city_name").orderBy("time")
    run = F.date_sub("time", F.row_number().over(by_day))
    first = F.min("time").over(Window.partitionBy("city_name", "run"))
    return poor.withColumn("run", run).withColumn("spell", F.struct(first.alias("day"), F.col("city_name").alias("city"))).drop("run")


def _links(days: DataFrame, near: DataFrame) -> DataFrame:
    """``a, b``: spells of near cities with days equal or one apart, each pair once, the greater first.

    Near cities come in both orders, so looking at the same and the next day finds
    also those one day before.
    """
    reach = days.select("city_name", "time", F.col("spell").alias("a")).join(near, "city_name")
    reach = reach.select("a", F.col("near").alias("city_name"), F.explode(F.array("time", F.date_add("time", 1))).alias("time"))
    met = reach.join(days.select("city_name", "time", F.col("spell").alias("b")), ["city_name", "time"])
    return met.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def least_reached(links: DataFrame) -> DataFrame:
    """``spell, episode``: the least spell that each linked one reaches, itself left out.

    In each round the greater neighbours of every spell, then its smaller ones, are
    linked to its least neighbour, until every group is a star around its least.
    """

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = _written(links, "episode-links")
    seen, now = None, state(links)
    while now != seen:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        greater = _written(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct(), "episode-links")
        least = greater.groupBy("a").agg(F.min("b").alias("to"))
        smaller = greater.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = _written(smaller.unionByName(least.withColumnRenamed("to", "b")).where("a <> b").distinct(), "episode-links")
        seen, now = now, state(links)
    return links.select(F.col("a").alias("spell"), F.col("b").alias("episode"))


def regional_episodes(pollution_daily: DataFrame, cities: DataFrame, radius_km: float = 300.0) -> DataFrame:
    """One row per episode: its days, cities, population and highest PM2.5.

    Poor days have an air-quality class of 4 or 5.  Cities without coordinates are
    near no other, so their spells are episodes of their own.
    """
    poor = pollution_daily.where("aqi_mode >= 4").select("city_name", "time", "pm2_5", "population")
    days = _written(spells(poor), "poor-days")
    episodes = least_reached(_links(days, near_cities(cities, radius_km)))
    per_city = (
        days.join(episodes, "spell", "left")
        .groupBy(F.coalesce("episode", "spell").alias("episode"), "city_name")
        .agg(F.count("*").alias("days"), F.max("time").alias("last"), F.max("population").alias("population"), F.max("pm2_5").alias("pm2_5"))
    )
    return (
        per_city.groupBy("episode")
        .agg(
            F.max("last").alias("last_day"),
            F.count("*").alias("cities"),
            F.sum("days").alias("city_days"),
            F.sum("population").alias("population"),
            F.max("pm2_5").alias("peak_pm2_5"),
        )
        .select(F.col("episode.day").alias("first_day"), F.col("episode.city").alias("first_city"), "last_day", "cities", "city_days", "population", "peak_pm2_5")
    )

"""The city dimension: slugs, listed cities and a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airweave.functions import city_slug

# Largest city list that is broadcast to every task; a longer list is joined
# with a shuffle instead.
BROADCAST_ROW_LIMIT = 200_000


def city_slugs(city_list: DataFrame) -> DataFrame:
    """Each listed name with its folder slug; ``shared`` when another listed
    name has the same slug."""
    w = Window.partitionBy("slug")
    return (
        city_list.select("name", city_slug("name").alias("slug"))
        .withColumn("shared", F.count(F.lit(1)).over(w) > 1)
    )


def listed_cities(city_list: DataFrame) -> DataFrame:
    """One row per distinct slug: ``slug, name, latitude, longitude, population``.

    On a shared slug the row of the smallest name wins.
    """
    best = F.min(F.struct("name", "latitude", "longitude", "population")).alias("c")
    return (
        city_list.groupBy(city_slug("name").alias("slug"))
        .agg(best)
        .select("slug", "c.name", "c.latitude", "c.longitude", "c.population")
    )


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``limit`` rows.

    Counting stops after ``limit + 1`` rows, so the check stays cheap; a larger
    frame is returned unmarked and joined with a shuffle.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


# The same table in SQL over the ``city_list`` table, for checking
# ``city_slugs`` against an independent engine.
CITY_SLUGS_SQL = """
SELECT name,
       replace(lower(name), ' ', '_') AS slug,
       count(*) OVER (PARTITION BY replace(lower(name), ' ', '_')) > 1 AS shared
FROM city_list
"""

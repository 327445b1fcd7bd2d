"""Weather: parallel daily arrays turned into one row per listed date.

A weather document holds ``latitude``, ``longitude`` and ``daily``, an object
of parallel arrays: ``time`` (dates) and one array per metric.  The length of
``daily.time`` sets the row count; shorter metric arrays give nulls past their
end and longer ones are cut.  Arrays are extracted once per document, before
the dates are unnested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.columns import METRICS, WEATHER_DAILY
from airweave.functions import iso_date, json_number, json_text, numbers_as_text
from airweave.operators.raw import keep_newest, latest_keys, usable_docs


def _metric_array(daily: Column, metric: str) -> Column:
    return F.try_variant_get(daily, f"$.{metric}", "array<variant>")


def weather_cells_of_versions(raw: DataFrame, as_text: bool = False) -> DataFrame:
    """One row per date position of every usable landed version, with each
    metric's cell still as a JSON value (``cell_<metric>``).

    ``as_text`` adds each cell's text in the body (``text_<metric>``)."""
    docs = usable_docs(raw, "weather")
    daily = F.col("doc.daily")
    texts = METRICS if as_text else []
    lists = ", ".join(f"{m}: array<string>" for m in METRICS)
    written = F.from_json(numbers_as_text(F.col("body")), f"daily struct<{lists}>")["daily"]
    if as_text:
        docs = docs.select("*", F.inline(F.array(F.struct(written.alias("written")))))
    arrays = docs.select(
        "city",
        "file_name",
        "batch",
        "fetched_at",
        json_number(F.col("doc.latitude")).alias("lat"),
        json_number(F.col("doc.longitude")).alias("lon"),
        F.try_variant_get(daily, "$.time", "array<variant>").alias("times"),
        *[_metric_array(daily, m).alias(f"arr_{m}") for m in METRICS],
        *[F.col(f"written.{m}").alias(f"txt_{m}") for m in texts],
    )
    exploded = arrays.select(
        "city",
        "file_name",
        "batch",
        "fetched_at",
        "lat",
        "lon",
        *[f"arr_{m}" for m in METRICS],
        *[f"txt_{m}" for m in texts],
        F.posexplode("times").alias("pos", "t"),
    )
    return exploded.select(
        "city",
        "file_name",
        "batch",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        iso_date(F.try_variant_get(F.col("t"), "$", "string")).alias("time"),
        *[F.get(F.col(f"arr_{m}"), F.col("pos")).alias(f"cell_{m}") for m in METRICS],
        *[F.get(F.col(f"txt_{m}"), F.col("pos")).alias(f"text_{m}") for m in texts],
        "lat",
        "lon",
    )


def weather_rows_of_versions(raw: DataFrame) -> DataFrame:
    cells = weather_cells_of_versions(raw)
    return cells.select(
        "city",
        "file_name",
        "batch",
        "fetched_at",
        "pos",
        "time",
        *[json_number(F.col(f"cell_{m}")).alias(m) for m in METRICS],
        "lat",
        "lon",
    )


def weather_unzip(newest: DataFrame) -> DataFrame:
    """Typed rows of landed files that are there once, in their newest version."""
    return weather_rows_of_versions(newest).select(F.col("city").alias("city_name"), "batch", "fetched_at", "pos", "time", *METRICS, "lat", "lon")


def rows_per_file_day(raw: DataFrame) -> DataFrame:
    """``city_name, time, rows`` of the newest version of every weather file, copies
    once; ``time`` is null for entries without a date.  Only counts are shuffled."""
    docs = usable_docs(raw, "weather").select("landed", "city", "file_name", "fetched_at", "doc")
    dates = F.explode(F.try_variant_get("doc.daily", "$.time", "array<variant>")).alias("t")
    days = docs.select("landed", "city", "file_name", "fetched_at", dates).withColumn("time", iso_date(F.try_variant_get("t", "$", "string")))
    counts = days.groupBy("landed", "city", "file_name", "fetched_at", "time").agg(F.count("*").alias("rows"))
    return keep_newest(counts, latest_keys(raw), ["time"]).select(F.col("city").alias("city_name"), "time", "rows")


def weather_text_view(newest: DataFrame) -> DataFrame:
    """The unzipped cells of the same files as text: numbers as written, string content, compact
    JSON of nested values, and '' for null, NaN, past-the-end or missing cells."""
    return weather_cells_of_versions(newest, as_text=True).select(
        F.col("city").alias("city_name"),
        "batch",
        "pos",
        "time",
        *[json_text(F.col(f"cell_{m}"), F.col(f"text_{m}")).alias(m) for m in METRICS],
    )


def listed_weather_rows(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Dated rows of the newest version of every listed city's weather file;
    a file landed twice may give its rows twice."""
    rows = weather_rows_of_versions(raw).where(F.col("time").isNotNull())
    newest = rows.join(latest_keys(raw), ["city", "file_name", "fetched_at"], "left_semi")
    listed = newest.withColumnRenamed("city", "city_name").join(cities.select(F.col("slug").alias("city_name")), "city_name", "left_semi")
    return listed.select("city_name", "batch", "fetched_at", "pos", "time", *METRICS, "lat", "lon")


def newest_row_per_day(rows: DataFrame) -> DataFrame:
    """Per city and date, the row of the newest file (greatest fetched_at, ties
    the greater batch), then its smallest position.

    The choice is a max over a struct, combined map-side before the shuffle;
    copies of a row do not change it.
    """
    values = [*METRICS, "lat", "lon"]
    best = F.max(F.struct("fetched_at", "batch", (-F.col("pos")).alias("place"), *values)).alias("best")
    picked = rows.groupBy("city_name", "time").agg(best)
    return picked.select("city_name", "time", *[F.col("best")[c].alias(c) for c in ["fetched_at", *values]])


def weather_daily(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Backfill weather table: one row per listed city and date.  Dates are
    labels and are not shifted for the request's zone."""
    picked = newest_row_per_day(listed_weather_rows(raw, cities))
    return picked.join(cities.select(F.col("slug").alias("city_name"), "population"), "city_name").select(*WEATHER_DAILY)

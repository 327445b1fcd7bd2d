"""Pollution: hourly readings, daytime filter and city-day summaries.

A pollution document holds ``coord`` and a ``list`` of hourly readings, each
with ``dt`` (epoch seconds), ``main.aqi`` and a ``components`` object.  Readings
are unnested and summarised where the document was read, so a summary table
shuffles one row per landed file and day, never its readings or raw bodies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.columns import BACKFILL_HOURS, COMPONENTS, DAILY_HOURS, POLLUTION_DAILY
from airweave.functions import (
    batch_of,
    computed_once,
    epoch_to_timestamp,
    is_json_name,
    json_integer,
    json_number,
    number_from_text,
    plain_number,
    round3,
)
from airweave.operators.raw import fits, is_object, keep_newest, latest_keys, numbered, parse_body, parse_plain_body, usable_docs


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


# What a reading can hold beside its time, by the object of the document that holds it.
_PLACES = {"coord": ["lon", "lat"], "main": ["aqi"], "components": COMPONENTS}
VALUES = [*COMPONENTS, "aqi", "lat", "lon"]


def _places(values: Sequence[str]) -> dict[str, list[str]]:
    """The objects that hold any of ``values``, with those they hold."""
    wanted = {place: [c for c in names if c in values] for place, names in _PLACES.items()}
    return {place: names for place, names in wanted.items() if names}


def _plain_doc(values: Sequence[str]) -> str:
    """A document of the shape that the feed documents, with only ``values`` of each reading.

    Numbers are often quoted, so they are read as text; times and classes only count as bare
    integers, which a variant tells from quoted ones.
    """
    kind = lambda c: "variant" if c == "aqi" else "string"
    parts = {place: f"{place} struct<{', '.join(f'{c} {kind(c)}' for c in names)}>" for place, names in _places(values).items()}
    coord = parts.pop("coord", None)
    items = f"list array<struct<{', '.join(['dt variant', *parts.values()])}>>"
    return f"{coord}, {items}" if coord else items


_PLAIN_DOC = _plain_doc(VALUES)


def label_day(items: Column, hours: tuple[int, int]) -> Column:
    """UTC date of the third reading of a list within ``hours``, or of the first
    when there are fewer than three; null when there is none."""
    first, last = hours
    times = F.filter(
        F.transform(items, lambda e: epoch_to_timestamp(json_integer(e["dt"]))),
        lambda t: t.isNotNull() & F.hour(t).between(first, last),
    )
    return F.to_date(F.when(F.size(times) >= 3, F.get(times, 2)).otherwise(F.get(times, 0)))


def _as_plain(parts: Column, values: Sequence[str]) -> Column:
    """A body parsed without a fixed shape as a plain document; what has another shape is null."""
    doc = F.when(is_object(parts), F.get(parts, 0))
    places = _places(values)
    coord = places.pop("coord", [])
    number = lambda v, path: json_number(_field(v, path)).cast("string")
    value = lambda e, place, c: (_field if c == "aqi" else number)(e, f"$.{place}.{c}").alias(c)
    items = F.transform(
        F.try_variant_get(doc["list"], "$", "array<variant>"),
        lambda e: F.struct(
            _field(e, "$.dt").alias("dt"),
            *[F.struct(*[value(e, place, c) for c in names]).alias(place) for place, names in places.items()],
        ),
    )
    located = [F.struct(*[number(doc["coord"], f"$.{c}").alias(c) for c in coord]).alias("coord")] if coord else []
    return F.struct(*located, items.alias("list"))


def typed_readings(
    raw: DataFrame, label_hours: tuple[int, int] | None = None, values: Sequence[str] = VALUES
) -> DataFrame:
    """One typed row per list element of every usable landed version, without the map of all components.

    Each row has its time and ``values``.  Others are skipped as bodies are parsed: the
    optimizer can't drop unused fields of a parsed list, and making them takes most of the time.

    Keeps ``file_name`` so that rows can be matched to the newest version, and
    ``landed``, a number of the landed row that its copies do not share.  With
    ``label_hours`` each row also carries its document's ``label_day``.
    """
    keys = ["landed", "city", "file_name", "fetched_at"]
    bodies = numbered(raw).where(is_json_name("file_name") & (F.col("n_bytes") > 0))
    read = bodies.select(*keys, "body", computed_once(read=parse_plain_body(F.col("body"), _plain_doc(values))))
    other = F.get(F.transform(F.array(parse_body(F.col("body"), "pollution")), lambda parts: _as_plain(parts, values)), 0)
    coord = _places(values).get("coord", [])
    located = ["coord"] if coord else []
    plain = F.struct(*[F.get("read.parts", 0)[c].alias(c) for c in (*located, "list")])
    doc = F.when(fits(F.col("read")), plain).otherwise(other)
    docs = read.select(*keys, computed_once(doc=doc))
    keep = [label_day(F.col("doc.list"), label_hours).alias("label_day")] if label_hours else []
    readings = docs.select(*keys, *[f"doc.{c}" for c in located], *keep, F.posexplode("doc.list").alias("pos", "e"))
    # The time is used by filters and groups above, so it is read from the variant once.
    timed = readings.select("*", computed_once(dt=json_integer(F.col("e.dt"))))
    return timed.select(
        *keys,
        batch_of("file_name").alias("batch"),
        *(["label_day"] if label_hours else []),
        "pos",
        *[plain_number(F.col("coord")[c]).alias(c) for c in coord],
        "dt",
        *([json_integer(F.col("e.main.aqi")).alias("aqi")] if "aqi" in values else []),
        *[plain_number(F.col("e.components")[c]).alias(c) for c in COMPONENTS if c in values],
        epoch_to_timestamp("dt").alias("timestamp"),
    )


def readings_of_versions(raw: DataFrame) -> DataFrame:
    """The rows of :func:`typed_readings` with ``components``, the map of every component key.

    Fields are read from each element after the list is unnested, in plain
    projections that whole-stage code generation compiles.
    """
    docs = usable_docs(raw, "pollution")
    items = F.try_variant_get(F.col("doc.list"), "$", "array<variant>")
    coord = F.col("doc.coord")
    docs = docs.select(
        "landed",
        "city",
        "file_name",
        "batch",
        "fetched_at",
        json_number(_field(coord, "$.lon")).alias("lon"),
        json_number(_field(coord, "$.lat")).alias("lat"),
        computed_once(items=items),
    )
    exploded = docs.select(
        "landed",
        "city",
        "file_name",
        "batch",
        "fetched_at",
        "lon",
        "lat",
        F.posexplode("items").alias("pos", "e"),
    )
    e = F.col("e")
    comps = F.try_variant_get(e, "$.components", "map<string,variant>")
    # The time by itself, as most jobs first drop readings by their hour.  All other fields in one look at
    # the element, as each look costs more than reading a number.
    timed = exploded.select("*", computed_once(dt=json_integer(_field(e, "$.dt"))))
    texts = ", ".join(f"{c} string" for c in COMPONENTS)
    seen = F.try_variant_get(e, "$", f"struct<main struct<aqi variant>, components struct<{texts}>>")
    typed = timed.withColumn("seen", seen).select(
        "landed",
        "city",
        "file_name",
        "batch",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        "lon",
        "lat",
        "dt",
        json_integer(F.col("seen.main.aqi")).alias("aqi"),
        *[number_from_text(F.col("seen.components")[c], _field(e, f"$.components.{c}")).alias(c) for c in COMPONENTS],
        comps.alias("raw_components"),
    )
    return typed.select(
        *[c for c in typed.columns if c != "raw_components"],
        epoch_to_timestamp(F.col("dt")).alias("timestamp"),
        F.transform_values("raw_components", lambda k, v: json_number(v)).alias("components"),
    )


def pollution_readings(raw: DataFrame) -> DataFrame:
    """Readings of the newest version of every pollution file, copies once."""
    return reading_columns(keep_newest(readings_of_versions(raw), latest_keys(raw), ["pos"]))


def newest_readings(raw: DataFrame) -> DataFrame:
    """The same without the ``components`` map, which takes most of the time."""
    return reading_columns(keep_newest(typed_readings(raw), latest_keys(raw), ["pos"]))


def reading_columns(readings: DataFrame) -> DataFrame:
    """``city_name, batch, fetched_at, pos, lon, lat, dt, aqi``, the eight
    components, ``timestamp`` and, if there, the ``components`` map of every key."""
    return readings.select(
        F.col("city").alias("city_name"),
        "batch",
        "fetched_at",
        "pos",
        "lon",
        "lat",
        "dt",
        "aqi",
        *COMPONENTS,
        "timestamp",
        *[c for c in readings.columns if c == "components"],
    )


def daytime(readings: DataFrame, hours: tuple[int, int] = BACKFILL_HOURS) -> DataFrame:
    """Readings whose UTC hour lies in ``hours`` (both ends included)."""
    first, last = hours
    return readings.where(F.col("timestamp").isNotNull() & F.hour("timestamp").between(first, last))


def daytime_readings(readings: DataFrame) -> DataFrame:
    return daytime(readings).select("city_name", "batch", "fetched_at", "pos", "timestamp", "aqi", *COMPONENTS)


def readings_per_file_day(raw: DataFrame, hours: tuple[int, int] = BACKFILL_HOURS) -> DataFrame:
    """``city_name, time, rows, daytime`` of the newest version of every pollution file, copies once.

    ``time`` is the UTC date, null for readings without a usable time.  Readings are
    counted where their file was parsed, so only counts are shuffled.
    """
    readings = readings_of_versions(raw).withColumn("time", F.to_date("timestamp"))
    counts = readings.groupBy("landed", "city", "file_name", "fetched_at", "time").agg(
        F.count("*").alias("rows"), F.count(F.when(F.hour("timestamp").between(*hours), 1)).alias("daytime")
    )
    return keep_newest(counts, latest_keys(raw), ["time"]).select(F.col("city").alias("city_name"), "time", "rows", "daytime")


def summary_aggregates(values: Sequence[str] = VALUES) -> list[Column]:
    """Means rounded at 3 decimals, the most common AQI (ties to the smallest)
    and the file's coordinates, as far as they are among ``values``."""
    summaries = {c: round3(F.avg(c)).alias(c) for c in COMPONENTS} | {
        "aqi": F.mode("aqi", deterministic=True).alias("aqi_mode"),
        "lat": F.min("lat").alias("lat"),
        "lon": F.min("lon").alias("lon"),
    }
    return [summary for c, summary in summaries.items() if c in values]


def _summaries(readings: DataFrame, by: list[str], values: list[Column]) -> DataFrame:
    """Summaries ``values`` of each landed row's readings, grouped ``by`` more columns.

    All readings of a landed row are in one task, so the aggregation is complete
    before its shuffle: only summaries move.
    """
    return readings.groupBy("landed", "city", "file_name", "fetched_at", "batch", *by).agg(*values).drop("landed")


def day_summaries_of_versions(
    raw: DataFrame, hours: tuple[int, int] = BACKFILL_HOURS, values: Sequence[str] = VALUES
) -> DataFrame:
    """One summary per landed file version and UTC date of its daytime readings, older versions and copies too."""
    readings = daytime(typed_readings(raw, values=values), hours).withColumn("time", F.to_date("timestamp"))
    return _summaries(readings, ["time"], summary_aggregates(values))


def _newest_summaries(summaries: DataFrame, by: list[str], raw: DataFrame, cities: DataFrame) -> DataFrame:
    """The summaries of the newest versions of listed cities' files, copies once."""
    newest = keep_newest(summaries, latest_keys(raw), by).drop("file_name")
    listed = cities.select(F.col("slug").alias("city_name"), "population")
    return newest.withColumnRenamed("city", "city_name").join(listed, "city_name")


def file_day_groups(
    raw: DataFrame, cities: DataFrame, hours: tuple[int, int] = BACKFILL_HOURS, values: Sequence[str] = VALUES
) -> DataFrame:
    """One summary per newest file version and UTC date of its daytime readings,
    for files of listed cities.

    ``cities`` holds ``slug, population``.  Columns: ``city_name, batch,
    fetched_at, time``, the summary columns of ``values`` and ``population``.
    """
    return _newest_summaries(day_summaries_of_versions(raw, hours, values), ["time"], raw, cities)


def daytime_and_allday_means(raw: DataFrame, cities: DataFrame, hours: tuple[int, int] = BACKFILL_HOURS) -> DataFrame:
    """Each component's daytime mean of a city-day beside its mean over all hours.

    Both come from the file whose values the daily table keeps.  A city-day
    without a daytime reading gives no row.
    """
    readings = typed_readings(raw).where(F.col("timestamp").isNotNull()).withColumn("time", F.to_date("timestamp"))
    by_day = F.hour("timestamp").between(*hours)
    means = [
        mean
        for c in COMPONENTS
        for mean in (round3(F.avg(F.when(by_day, F.col(c)))).alias(c), round3(F.avg(c)).alias(f"{c}_allday"))
    ]
    summaries = _summaries(readings, ["time"], [*means, F.bool_or(by_day).alias("has_daytime")])
    groups = _newest_summaries(summaries, ["time"], raw, cities)
    names = [n for c in COMPONENTS for n in (c, f"{c}_allday")]
    return newest_group_per_day(groups.where("has_daytime")).select("city_name", "time", *names)


def newest_group_per_day(groups: DataFrame) -> DataFrame:
    """Per city and date, the group of the newest file (greatest fetched_at,
    ties the greater batch).  Groups of different files are never pooled.

    Each column is chosen by itself, so those that a report leaves out are never
    summarised or read.  The choice is combined map-side, so a city-day covered by
    many files does not gather in one task.
    """
    newest = F.struct("fetched_at", "batch")
    values = [c for c in groups.columns if c not in ("city_name", "time")]
    return groups.groupBy("city_name", "time").agg(*[F.max_by(c, newest).alias(c) for c in values])


def pollution_daily(raw: DataFrame, cities: DataFrame, values: Sequence[str] = VALUES) -> DataFrame:
    """Backfill pollution table: one row per listed city and UTC day.

    A report that uses few of the readings' ``values`` names them, so that only these
    are read from the bodies.  The rows are the same.
    """
    daily = newest_group_per_day(file_day_groups(raw, cities, values=values))
    return daily.select(*[c for c in POLLUTION_DAILY if c in daily.columns])


def payload_summaries(raw: DataFrame, cities: DataFrame) -> DataFrame:
    """Daily-profile summary of each newest one-day file of a listed city.

    Readings of UTC hours 6 to 22 are pooled over the whole file, whatever
    their date.  The row is labelled with the UTC date of the third such reading
    in list order, or of the first when fewer than three exist; the label is
    computed on each document's own list, before the readings are unnested.
    """
    one_day = raw.where(F.col("file_name").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\.json$"))
    readings = daytime(typed_readings(one_day, label_hours=DAILY_HOURS), DAILY_HOURS)
    values = [*summary_aggregates(), F.min("label_day").alias("time")]
    return _newest_summaries(_summaries(readings, [], values), [], one_day, cities).select(*POLLUTION_DAILY, "batch")

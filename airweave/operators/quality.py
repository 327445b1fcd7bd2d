"""Feed-quality reports over the landed files, before anything is aggregated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airweave.columns import COMPONENTS
from airweave.functions import batch_of, day_of_one_day_file, json_kind, json_number
from airweave.operators.raw import keep_newest, latest_keys, with_doc

_VERSION = ["city", "file_name", "fetched_at"]


def latest_raw_versions(raw: DataFrame, feed: str) -> DataFrame:
    """Every landed path once: its newest version, distinct versions and copies.

    One aggregation over the key columns only; the body is never read.
    """
    newest = F.max(F.struct("fetched_at", "n_bytes")).alias("newest")
    return raw.groupBy("city", "file_name").agg(
        newest, F.count_distinct("fetched_at").alias("versions"), F.count(F.lit(1)).alias("copies")
    ).select(
        F.lit(feed).alias("feed"),
        "city",
        "file_name",
        batch_of("file_name").alias("batch"),
        F.col("newest.fetched_at").alias("fetched_at"),
        F.col("newest.n_bytes").alias("n_bytes"),
        "versions",
        "copies",
    )


def late_arrivals(raw: DataFrame, feed: str, late_after_days: int = 7) -> DataFrame:
    day = day_of_one_day_file("file_name")
    rows = raw.select(*_VERSION, day.alias("day")).where(F.col("day").isNotNull()).distinct()
    lag = F.datediff(F.to_date("fetched_at"), F.col("day"))
    return rows.select(
        F.lit(feed).alias("feed"),
        *_VERSION,
        "day",
        lag.cast("int").alias("lag_days"),
        (lag > late_after_days).alias("late"),
    )


def corrupt_payloads(raw: DataFrame, feed: str) -> DataFrame:
    """Versions whose body is not one JSON object, with the body's first 100
    characters, ready to be written to a reject table."""
    rows = with_doc(raw, feed).where(F.col("status") == "corrupt")
    rows = rows.select(F.lit(feed).alias("feed"), *_VERSION, "n_bytes", F.substring("body", 1, 100).alias("head"))
    return rows.dropDuplicates(_VERSION)


def error_responses(raw: DataFrame, feed: str) -> DataFrame:
    rows = with_doc(raw, feed).where(F.col("status") == "error")
    if feed == "pollution":
        cod = F.col("doc.cod")
        kind = F.schema_of_variant(cod)
        as_int = F.try_variant_get(cod, "$", "bigint")
        code = F.when(kind == "BIGINT", as_int).when(
            (kind == "STRING") & F.try_variant_get(cod, "$", "string").rlike(r"^-?[0-9]+$"), as_int
        )
        message = F.col("doc.message")
    else:
        code = F.lit(None).cast("bigint")
        message = F.col("doc.reason")
    text = F.when(json_kind(message) != "null", F.try_variant_get(message, "$", "string"))
    return rows.select(
        F.lit(feed).alias("feed"),
        *_VERSION,
        code.alias("code"),
        text.alias("message"),
        "n_bytes",
        (F.col("n_bytes") > 100).alias("blocks_refetch"),
    ).dropDuplicates(_VERSION)


def _newest(rows: DataFrame, raw: DataFrame, grain: list[str]) -> DataFrame:
    """Small ``rows`` made of each parsed version: those of newest versions, copies once."""
    return keep_newest(rows, latest_keys(raw), grain)


def empty_payloads(pollution_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Newest files that parse but give no stored row, with the reason.

    Whether a file has a daytime reading (or a dated row) is decided on its own
    list with array functions, so no reading is unnested for this report and only
    files with a reason are shuffled.
    """
    items = F.try_variant_get(F.col("doc.list"), "$", "array<variant>")
    dts = F.transform(items, lambda e: F.try_variant_get(e, "$.dt", "variant"))
    day_hour = F.exists(
        dts,
        lambda v: (F.schema_of_variant(v) == "BIGINT")
        & F.try_variant_get(v, "$", "bigint").between(-9223372036, 9223372036)
        & F.hour(F.timestamp_seconds(F.try_variant_get(v, "$", "bigint"))).between(6, 23),
    )
    p_reason = F.when(F.col("status") == "no_data", F.lit("no_readings")).when(~F.coalesce(day_hour, F.lit(False)), F.lit("no_daytime"))
    times = F.try_variant_get(F.col("doc.daily"), "$.time", "array<variant>")
    dated = F.exists(
        times,
        lambda t: F.try_variant_get(t, "$", "string").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & F.call_function("try_to_date", F.try_variant_get(t, "$", "string"), F.lit("yyyy-MM-dd")).isNotNull(),
    )
    w_reason = F.when((F.col("status") == "no_data") | ~F.coalesce(dated, F.lit(False)), F.lit("no_dates"))

    def found(raw: DataFrame, feed: str, reason: Column) -> DataFrame:
        docs = with_doc(raw, feed).where(F.col("status").isin("no_data", "ok"))
        reasons = docs.select(F.lit(feed).alias("feed"), *_VERSION, reason.alias("reason")).where(F.col("reason").isNotNull())
        return _newest(reasons, raw, []).select("feed", "city", "file_name", "reason")

    return found(pollution_raw, "pollution", p_reason).unionByName(found(weather_raw, "weather", w_reason))


def reading_defects(raw: DataFrame) -> DataFrame:
    """Per newest ok pollution file, counts of malformed readings and cells.

    All readings of a landed row are counted in the task that parsed it, so one
    row of counts per landed file is shuffled.
    """
    docs = with_doc(raw, "pollution").where(F.col("status") == "ok")
    docs = docs.select(
        "landed",
        *_VERSION,
        (json_kind(F.col("doc.coord")) == "null").alias("no_coord"),
        F.try_variant_get(F.col("doc.list"), "$", "array<variant>").alias("items"),
    )

    def integer(v: Column, path: str) -> Column:
        value = F.try_variant_get(v, path, "variant")
        return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))

    # Readings whose dt already occurred earlier in the list.
    dts = F.array_compact(F.transform("items", lambda e: integer(e, "$.dt")))
    repeated = (F.size(dts) - F.size(F.array_distinct(dts))).cast("bigint")
    docs = docs.withColumn("repeated_dt", repeated)  # once per list, before it is unnested
    readings = docs.select("landed", *_VERSION, "no_coord", "repeated_dt", F.explode("items").alias("e"))
    readings = readings.withColumn("components", F.try_variant_get("e", "$.components", "map<string,variant>"))
    e, comps = F.col("e"), F.col("components")
    bad = F.lit(0)
    neg = F.lit(0)
    for c in COMPONENTS:
        cell = F.try_element_at(comps, F.lit(c))
        present = F.map_contains_key(comps, F.lit(c))
        num = json_number(cell)
        bad = bad + F.when(F.coalesce(present, F.lit(False)) & num.isNull(), 1).otherwise(0)
        neg = neg + F.when(num < 0, 1).otherwise(0)
    in_range = F.coalesce(integer(e, "$.dt").between(-9223372036, 9223372036), F.lit(False))
    counts = readings.groupBy("landed", *_VERSION).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~in_range).alias("bad_time"),
        F.count_if(integer(e, "$.main.aqi").isNull()).alias("null_aqi"),
        F.sum(bad).alias("bad_cells"),
        F.sum(neg).alias("negative_cells"),
        F.max("repeated_dt").alias("repeated_dt"),
        F.max("no_coord").alias("no_coord"),
    )
    return _newest(counts, raw, []).drop("landed", "fetched_at")


def _daily_entries(raw: DataFrame) -> DataFrame:
    """Each key of ``daily`` in every ok version of a weather file, with its value."""
    docs = with_doc(raw, "weather").where(F.col("status") == "ok")
    daily = F.try_variant_get(F.col("doc.daily"), "$", "map<string,variant>")
    times = F.try_variant_get(F.col("doc.daily"), "$.time", "array<variant>")
    landed = F.col("landed")
    return docs.select(landed, *_VERSION, F.size(times).alias("time_len"), F.explode(daily).alias("metric", "v"))


def weather_cell_types(raw: DataFrame) -> DataFrame:
    """JSON kinds of the cells of every daily key, over all newest ok files.

    Each file's arrays are counted where the file was read, so one row of counts
    per landed file and key is shuffled.  An ok file always has the key ``time``,
    so the files with that key are all files.
    """
    arr = F.try_variant_get(F.col("v"), "$", "array<variant>")
    keys = ["landed", *_VERSION, "metric"]
    cells = _daily_entries(raw).select(*keys, arr.isNull().alias("not_array"), F.posexplode_outer(arr).alias("pos", "cell"))
    kinds = {"numbers": "number", "texts": "text", "nulls": "null", "nans": "nan", "nested": "nested"}
    is_cell, kind = F.col("pos").isNotNull(), json_kind(F.col("cell"))
    per_file = cells.groupBy(*keys).agg(
        *[F.count_if(is_cell & (kind == k)).alias(name) for name, k in kinds.items()], F.max("not_array").alias("not_array")
    )
    per_metric = _newest(per_file, raw, ["metric"]).groupBy("metric").agg(
        *[F.sum(name).alias(name) for name in kinds], F.count_if("not_array").alias("not_array"), F.count("*").alias("files")
    )
    # One row per key is left, so a window over all of them stays small.
    ok_files = F.max(F.when(F.col("metric") == "time", F.col("files"))).over(Window.partitionBy())
    return per_metric.withColumn("missing", ok_files - F.col("files")).where(F.col("metric") != "time").drop("files")


def ragged_weather_files(raw: DataFrame) -> DataFrame:
    """Arrays of newest ok files that are longer or shorter than their file's dates; only these are shuffled."""
    lengths = _daily_entries(raw).select(
        *_VERSION, "metric", "time_len", F.size(F.try_variant_get(F.col("v"), "$", "array<variant>")).alias("metric_len")
    )
    ragged = lengths.where((F.col("metric") != "time") & (F.col("metric_len") >= 0) & (F.col("metric_len") != F.col("time_len")))
    return _newest(ragged, raw, ["metric"]).drop("fetched_at")


def two_date_payloads(readings_newest_ok: DataFrame) -> DataFrame:
    """One-day files whose readings fall on more than one UTC date.

    ``readings_newest_ok`` holds the readings of newest ok files with
    ``city, file_name, timestamp``.
    """
    named = day_of_one_day_file("file_name")
    rows = readings_newest_ok.where(F.col("timestamp").isNotNull() & named.isNotNull())
    d = F.to_date("timestamp")
    return (
        rows.groupBy("city", "file_name")
        .agg(
            F.min(d).alias("first_date"),
            F.max(d).alias("last_date"),
            F.count_distinct(d).alias("dates"),
            F.count(F.when(d != named, F.lit(1))).alias("off_day"),
        )
        .where(F.col("dates") > 1)
    )


def unknown_city_folders(raw: DataFrame, feed: str, slugs: DataFrame) -> DataFrame:
    known = slugs.select(F.col("slug").alias("city")).distinct()
    return (
        raw.select("city", "file_name")
        .join(known, "city", "left_anti")
        .groupBy("city")
        .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "city", "files", "rows")
    )


# Both raw tables as one, tagged with their feed, for the SQL versions below.
_BOTH_FEEDS_SQL = """
SELECT 'pollution' AS feed, * FROM pollution_raw
UNION ALL
SELECT 'weather' AS feed, * FROM weather_raw
"""

# ``latest_raw_versions`` in SQL: per feed and landed path, the newest row's
# fetch time and size, distinct fetch times and all copies.
LATEST_RAW_VERSIONS_SQL = f"""
WITH raw AS ({_BOTH_FEEDS_SQL}),
newest AS (
    SELECT feed, city, file_name, fetched_at, n_bytes FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY feed, city, file_name
                   ORDER BY fetched_at DESC NULLS LAST, n_bytes DESC NULLS LAST
               ) AS pick
        FROM raw
    ) WHERE pick = 1
),
counted AS (
    SELECT feed, city, file_name, count(DISTINCT fetched_at) AS versions, count(*) AS copies
    FROM raw GROUP BY feed, city, file_name
)
SELECT n.feed, n.city, n.file_name,
       CASE WHEN suffix(n.file_name, '.json') THEN left(n.file_name, length(n.file_name) - 5) END AS batch,
       n.fetched_at, n.n_bytes, c.versions, c.copies
FROM newest n JOIN counted c
  ON n.feed = c.feed AND n.city IS NOT DISTINCT FROM c.city AND n.file_name IS NOT DISTINCT FROM c.file_name
"""

# ``late_arrivals`` in SQL: one-day files with the days between the day they
# cover and the UTC date they landed; more than 7 days is late.
LATE_ARRIVALS_SQL = f"""
WITH raw AS ({_BOTH_FEEDS_SQL}),
dated AS (
    SELECT DISTINCT feed, city, file_name, fetched_at,
           try_cast(left(file_name, 10) AS DATE) AS day
    FROM raw
    WHERE regexp_full_match(file_name, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}\\.json')
)
SELECT feed, city, file_name, fetched_at, day,
       CAST(date_diff('day', day, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS lag_days,
       date_diff('day', day, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) > 7 AS late
FROM dated WHERE day IS NOT NULL
"""

# ``unknown_city_folders`` in SQL: folders of either feed whose city is no
# listed slug, with their distinct file names and all rows.
UNKNOWN_CITY_FOLDERS_SQL = f"""
WITH raw AS ({_BOTH_FEEDS_SQL}),
slugs AS (SELECT DISTINCT replace(lower(name), ' ', '_') AS slug FROM city_list)
SELECT feed, city, count(DISTINCT file_name) AS files, count(*) AS rows
FROM raw
WHERE NOT EXISTS (SELECT 1 FROM slugs WHERE slugs.slug = raw.city)
GROUP BY feed, city
"""

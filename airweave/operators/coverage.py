"""Bookkeeping over the backfill's stages: coverage, overlaps and row counts.

These replace the existence checks and log lines of a file-per-city-day job
with tables computed from the stage outputs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airweave.columns import COMBINED
from airweave.functions import day_of_one_day_file, range_of_file


def ready_city_days(pollution_daily: DataFrame, weather_daily: DataFrame) -> DataFrame:
    keys = ["city_name", "time"]
    return pollution_daily.select(*keys).join(weather_daily.select(*keys), keys, "left_semi").distinct()


def common_dates(pollution_daily: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Per city, dates in both feeds, in one only, and the shared span.

    A full outer join on the city-day marks each date's sides; one aggregation
    per city then counts them.
    """
    p = pollution_daily.select("city_name", "time", F.lit(True).alias("p")).distinct()
    w = weather_daily.select("city_name", "time", F.lit(True).alias("w")).distinct()
    sides = p.join(w, ["city_name", "time"], "full")
    both = F.col("p").isNotNull() & F.col("w").isNotNull()
    return sides.groupBy("city_name").agg(
        F.count(F.when(both, F.lit(1))).alias("both"),
        F.count(F.when(F.col("w").isNull(), F.lit(1))).alias("pollution_only"),
        F.count(F.when(F.col("p").isNull(), F.lit(1))).alias("weather_only"),
        F.min(F.when(both, F.col("time"))).alias("first_common"),
        F.max(F.when(both, F.col("time"))).alias("last_common"),
    )


def weather_gap_days(pollution_days: DataFrame, weather_days: DataFrame) -> DataFrame:
    """City-days that only one feed has, and the feed without a row: what the
    inner join of the combined table drops."""
    keys = ["city_name", "time"]
    no_weather = pollution_days.join(weather_days, keys, "left_anti").select(*keys, F.lit("weather").alias("missing"))
    no_pollution = weather_days.join(pollution_days, keys, "left_anti").select(*keys, F.lit("pollution").alias("missing"))
    return no_weather.unionByName(no_pollution)


def city_day_freshness(stored: DataFrame, pollution: DataFrame, weather: DataFrame, as_of: F.Column) -> DataFrame:
    """Age of the newest landed file behind every stored city-day.

    ``pollution`` and ``weather`` hold ``city_name, time, fetched_at`` of the
    files whose values the daily tables keep, so a refetch without data for the
    day refreshes nothing.  City-days without any file stay, with nulls.
    """
    keys = ["city_name", "time"]
    newest = F.greatest("pollution_fetched_at", "weather_fetched_at")
    return (
        stored.select(*keys)
        .distinct()
        .join(pollution.select(*keys, F.col("fetched_at").alias("pollution_fetched_at")), keys, "left")
        .join(weather.select(*keys, F.col("fetched_at").alias("weather_fetched_at")), keys, "left")
        .withColumn("newest_fetched_at", newest)
        .withColumn("age_days", F.datediff(as_of, "newest_fetched_at"))
    )


def days_of_files(raw: DataFrame) -> DataFrame:
    """``city, day`` once for every day that some landed file is named for: the date
    of a one-day file, or every date of a range file's span.

    Each file adds one to the count of files at its first day and takes it away
    after its last.  These changes are summed by city and day before they are
    shuffled, and a day is covered where the running count is not zero.
    """
    first, last = range_of_file("file_name")
    one = day_of_one_day_file("file_name")
    spans = raw.select("city", F.coalesce(one, first).alias("first"), F.coalesce(one, last).alias("last")).where("first <= last")
    ends = F.explode(F.create_map("first", F.lit(1), F.date_add("last", 1), F.lit(-1))).alias("day", "change")
    changes = spans.select("city", ends).groupBy("city", "day").agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("city").orderBy("day")
    stretches = changes.select("city", "day", F.sum("change").over(by_day).alias("files"), F.lead("day").over(by_day).alias("next"))
    return stretches.where("files > 0").select("city", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"))


def backfill_status(coverage: DataFrame) -> DataFrame:
    """What the backfill made of every city-day of a :func:`coverage_report`.

    ``written``: it has a combined row.  ``missing``: a feed has no file for the
    day, so one must still be fetched.  ``empty``: both feeds have a file, but at
    least one gave no row.
    """
    lacks_file = (F.col("pollution") == "missing") | (F.col("weather") == "missing")
    status = F.when(F.col("combined") == "written", "written").when(lacks_file, "missing").otherwise("empty")
    return coverage.select("city_name", "day", status.alias("status"))


def coverage_report(
    slugs: DataFrame,
    first: str,
    last: str,
    pollution_daily: DataFrame,
    weather_daily: DataFrame,
    pollution_raw: DataFrame,
    weather_raw: DataFrame,
) -> DataFrame:
    """Status of every listed city and day of ``[first, last]`` at each stage.

    The expected keys are the listed slugs times the days of the range, built
    with ``sequence``; every stage is left-joined on those keys.  A city-day has
    a combined row when both daily tables hold it.
    """
    first_day, last_day = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    days = F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day)).otherwise(F.array()))
    expected = slugs.select(F.col("slug").alias("city_name"), days.alias("day"))

    def written(daily: DataFrame, flag: str) -> DataFrame:
        return daily.select("city_name", F.col("time").alias("day"), F.lit(True).alias(flag)).distinct()

    def received(raw: DataFrame, flag: str) -> DataFrame:
        return days_of_files(raw).select(F.col("city").alias("city_name"), "day", F.lit(True).alias(flag))

    keys = ["city_name", "day"]
    joined = (
        expected.join(written(pollution_daily, "pw"), keys, "left")
        .join(received(pollution_raw, "pr"), keys, "left")
        .join(written(weather_daily, "ww"), keys, "left")
        .join(received(weather_raw, "wr"), keys, "left")
    )

    def status(w: str, r: str) -> F.Column:
        return F.when(F.col(w), F.lit("written")).when(F.col(r), F.lit("empty")).otherwise(F.lit("missing"))

    return joined.select(
        "city_name",
        "day",
        status("pw", "pr").alias("pollution"),
        status("ww", "wr").alias("weather"),
        F.when(F.col("pw") & F.col("ww"), F.lit("written")).otherwise(F.lit("missing")).alias("combined"),
    )


def stage_row_counts(pollution: DataFrame, weather: DataFrame, cities: DataFrame) -> DataFrame:
    """``stage, city_name, rows``: how many rows each stage of the backfill has for a city.

    ``pollution`` and ``weather`` hold the counts of each file and day, taken as the
    files were parsed.  All stages follow from their sums by city and day, so no
    body is parsed twice.
    """
    both = pollution.unionByName(weather.withColumnRenamed("rows", "weather_rows"), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    days = both.groupBy("city_name", "time").agg(*map(total, ("rows", "daytime", "weather_rows")))
    listed = cities.select(F.col("slug").alias("city_name"), F.lit(True).alias("listed"))
    dated = F.col("listed") & F.col("time").isNotNull()
    has_pollution, has_weather = dated & (F.col("daytime") > 0), dated & (F.col("weather_rows") > 0)
    counts = {
        "readings": F.sum("rows"),
        "daytime": F.sum("daytime"),
        "pollution_daily": F.count_if(has_pollution),
        "weather_rows": F.sum("weather_rows"),
        "weather_daily": F.count_if(has_weather),
        "combined": F.count_if(has_pollution & has_weather),
    }
    by_city = days.join(listed, "city_name", "left").groupBy("city_name").agg(*[n.alias(stage) for stage, n in counts.items()])
    return by_city.unpivot("city_name", list(counts), "stage", "rows").where("rows > 0").select("stage", "city_name", "rows")


def _versions_per_day(rows: DataFrame, feed: str) -> DataFrame:
    """City-days covered by two or more distinct (batch, fetched_at) pairs, with
    the winning pair (greatest fetched_at, then greater batch)."""
    pairs = rows.select("city_name", "time", "batch", "fetched_at").distinct()
    return (
        pairs.groupBy("city_name", "time")
        .agg(F.count(F.lit(1)).alias("versions"), F.max(F.struct("fetched_at", "batch")).alias("w"))
        .where(F.col("versions") >= 2)
        .select(
            F.lit(feed).alias("feed"),
            "city_name",
            "time",
            "versions",
            F.col("w.batch").alias("winner_batch"),
            F.col("w.fetched_at").alias("winner_fetched_at"),
        )
    )


def overlapping_batches(pollution_groups: DataFrame, weather_rows: DataFrame) -> DataFrame:
    return _versions_per_day(pollution_groups, "pollution").unionByName(_versions_per_day(weather_rows, "weather"))


def refetch_value_drift(groups: DataFrame) -> DataFrame:
    """For city-days with groups of two or more files, pm2_5 of the newest and
    of the oldest group (smallest fetched_at, then smaller batch)."""
    per_day = groups.groupBy("city_name", "time").agg(
        F.count_distinct("batch", "fetched_at").alias("n"),
        F.max(F.struct("fetched_at", "batch", "pm2_5")).alias("new"),
        F.min(F.struct("fetched_at", "batch", "pm2_5")).alias("old"),
    )
    return per_day.where(F.col("n") >= 2).select(
        "city_name",
        "time",
        F.col("new.pm2_5").alias("newest_pm2_5"),
        F.col("old.pm2_5").alias("oldest_pm2_5"),
        (F.col("new.pm2_5") - F.col("old.pm2_5")).alias("diff"),
    )


def profile_disagreement(summaries: DataFrame, groups: DataFrame) -> DataFrame:
    """Daily-profile summary of each one-day file beside the backfill group of
    the same file and date; both come from the file's newest version."""
    backfill = groups.select(
        "city_name",
        "batch",
        "time",
        F.col("pm2_5").alias("backfill_pm2_5"),
        F.col("aqi_mode").alias("backfill_aqi"),
    )
    daily = summaries.select(
        "city_name",
        "batch",
        "time",
        F.col("pm2_5").alias("daily_pm2_5"),
        F.col("aqi_mode").alias("daily_aqi"),
    )
    joined = daily.join(backfill, ["city_name", "batch", "time"], "left")
    same = F.col("daily_pm2_5").eqNullSafe(F.col("backfill_pm2_5")) & F.col("daily_aqi").eqNullSafe(F.col("backfill_aqi"))
    return joined.select(
        "city_name", "batch", "time", "daily_pm2_5", "backfill_pm2_5", "daily_aqi", "backfill_aqi", same.alias("same")
    )


def city_day_lookup(combined: DataFrame, city: str, day: str) -> DataFrame:
    return combined.where((F.col("city_name") == F.lit(city)) & (F.col("time") == F.to_date(F.lit(day))))


def partition_preview(combined: DataFrame, day: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of one day by city (a preview; the limit is the point)."""
    return combined.where(F.col("time") == F.to_date(F.lit(day))).orderBy("city_name").limit(n).select(*COMBINED)


def _same_rows(a: str, b: str) -> F.Column:
    """Null-safe equality where NaN equals only NaN (Spark's ``<=>`` does this)."""
    return F.col(a).eqNullSafe(F.col(b))


def stored_vs_recomputed(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Status of every city-day of the stored table or a fresh backfill.

    Stored rows are joined to the fresh row of their key; per key an
    aggregation counts stored rows and whether all of them equal it.
    """
    keys = ["city_name", "time"]
    values = [c for c in COMBINED if c not in keys]
    new = fresh.select(*keys, *[F.col(c).alias(f"n_{c}") for c in values], F.lit(True).alias("is_new"))
    old = stored.select(*keys, *[F.col(c).alias(f"s_{c}") for c in values], F.lit(True).alias("is_stored"))
    joined = old.join(new, keys, "full")
    equal = F.lit(True)
    for c in values:
        equal = equal & _same_rows(f"s_{c}", f"n_{c}")
    per_key = joined.groupBy(*keys).agg(
        F.count(F.when(F.col("is_stored"), F.lit(1))).alias("stored_rows"),
        F.max(F.col("is_new").isNotNull()).alias("has_new"),
        F.bool_and(equal).alias("all_equal"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, F.lit("only_new"))
        .when(~F.col("has_new"), F.lit("only_stored"))
        .when(F.col("all_equal"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return per_key.select(*keys, status.alias("status"), "stored_rows")


def stored_duplicates(stored: DataFrame) -> DataFrame:
    """City-days stored more than once and how many distinct rows they hold.

    ``variants`` compares rows with null equal to null and NaN equal to NaN.
    Rows are first counted per distinct row (map-side combined), then those
    counts are summed per city-day, so no join is needed and city-days with a
    null key are kept like any other.
    """
    keys = ["city_name", "time"]
    per_row = stored.groupBy(*COMBINED).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(*keys)
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") >= 2)
    )


# ``stored_duplicates`` in SQL over ``stored_combined``; DISTINCT treats null as
# equal to null and NaN as equal to NaN, as the Spark version does.
STORED_DUPLICATES_SQL = """
WITH counted AS (
    SELECT city_name, time, count(*) AS rows
    FROM stored_combined GROUP BY city_name, time HAVING count(*) >= 2
),
variants AS (
    SELECT city_name, time, count(*) AS variants
    FROM (SELECT DISTINCT * FROM stored_combined) GROUP BY city_name, time
)
SELECT c.city_name, c.time, c.rows, v.variants
FROM counted c JOIN variants v
  ON c.city_name IS NOT DISTINCT FROM v.city_name AND c.time IS NOT DISTINCT FROM v.time
"""

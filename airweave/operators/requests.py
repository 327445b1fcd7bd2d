"""Request planning for the two feeds: which city, feed and day to fetch.

The plan is the listed cities times the feeds times the days of the range.
The feeds and the day range are small generated columns (``explode`` of a
literal array and of ``sequence``), so the plan is built by unnesting on each
city row rather than by joining tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airweave.columns import FEEDS
from airweave.functions import batch_of, is_json_name, iso_text, utc_midnight_epoch


def _feeds() -> F.Column:
    return F.explode(F.array(*[F.lit(f) for f in FEEDS]))


def request_plan(cities: DataFrame, first: str, last: str, as_of: str) -> DataFrame:
    """One request per listed city, feed and day of ``[first, last]``.

    ``cities`` holds ``slug, latitude, longitude``.  The end bound is the next
    UTC midnight, or ``as_of`` when that is earlier.
    """
    first_day, last_day = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    days = F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day)).otherwise(F.array()))
    as_of_epoch = F.unix_seconds(F.to_timestamp(F.lit(as_of)))
    plan = cities.select(
        F.col("slug").alias("city_name"), "latitude", "longitude", _feeds().alias("feed")
    ).select("*", days.alias("day"))
    start = utc_midnight_epoch("day")
    return plan.select(
        "city_name",
        "feed",
        "day",
        iso_text("day").alias("batch"),
        start.alias("start_epoch"),
        F.least(start + F.lit(86400), as_of_epoch).alias("end_epoch"),
        "latitude",
        "longitude",
    )


def backfill_requests(cities: DataFrame, first: str, last: str) -> DataFrame:
    """One whole-range request per listed city and feed, bounds in UTC."""
    first_day, last_day = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    return cities.select(
        F.col("slug").alias("city_name"),
        _feeds().alias("feed"),
        F.concat(F.lit("full_"), iso_text(first_day), F.lit("_"), iso_text(last_day)).alias("batch"),
        utc_midnight_epoch(first_day).alias("start_epoch"),
        utc_midnight_epoch(F.date_add(last_day, 1)).alias("end_epoch"),
        "latitude",
        "longitude",
    )


def pending_requests(plan: DataFrame, raw_versions: DataFrame, as_of: str, lag_days: int = 2) -> DataFrame:
    """Planned requests old enough to be available and not yet landed.

    ``raw_versions`` holds ``feed, city, file_name, n_bytes`` of the newest
    version of every landed file.  A file over 100 bytes counts as landed,
    whatever its content.
    """
    available = plan.where(F.col("day") <= F.date_sub(F.to_date(F.to_timestamp(F.lit(as_of))), lag_days))
    landed = raw_versions.where(F.col("n_bytes") > 100).select(
        "feed", F.col("city").alias("city_name"), F.col("file_name")
    )
    keyed = available.withColumn("file_name", F.concat(F.col("batch"), F.lit(".json")))
    return keyed.join(landed, ["feed", "city_name", "file_name"], "left_anti").select(*plan.columns)


def history_gap_requests(cities: DataFrame, present: DataFrame, first: str, last: str) -> DataFrame:
    """One range request per listed city, feed and stretch of days without data.

    ``present`` holds ``feed, city_name, time`` of the days that have data.  A
    gap lies between two neighbouring days of that list, closed off by the days
    just outside ``[first, last]``, so the days of a gap are never listed.
    """
    first_day, last_day = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    ends = cities.where(first_day <= last_day).select(
        _feeds().alias("feed"),
        F.col("slug").alias("city_name"),
        F.explode(F.array(F.date_sub(first_day, 1), F.date_add(last_day, 1))).alias("time"),
    )
    inside = present.where(F.col("time").between(first_day, last_day)).select("feed", "city_name", "time")
    order = Window.partitionBy("feed", "city_name").orderBy("time")
    gaps = (
        inside.unionByName(ends)
        .withColumn("until", F.lead("time").over(order))
        .where(F.datediff("until", "time") > 1)
        .select("feed", "city_name", F.date_add("time", 1).alias("first_day"), F.date_sub("until", 1).alias("last_day"))
    )
    places = cities.select(F.col("slug").alias("city_name"), "latitude", "longitude")
    return gaps.join(places, "city_name").select(
        "city_name",
        "feed",
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"),
        F.concat(F.lit("full_"), iso_text("first_day"), F.lit("_"), iso_text("last_day")).alias("batch"),
        utc_midnight_epoch("first_day").alias("start_epoch"),
        (utc_midnight_epoch("last_day") + F.lit(86400)).alias("end_epoch"),
        "latitude",
        "longitude",
    )


def fetch_retry_queue(cities: DataFrame, landed: DataFrame, failures: DataFrame) -> DataFrame:
    """Requests of listed cities whose last attempt failed, with their attempts.

    ``landed`` holds the triage ``status`` of every landed file version,
    ``failures`` the requests that got no response.  An attempt that landed is
    later than one that failed at the same time.
    """
    request = ["feed", "city", "file_name"]
    responses = landed.select(*request, F.col("fetched_at").alias("at"), F.lit(True).alias("landed"), "status")
    lost = failures.select(*request, F.col("failed_at").alias("at"), F.lit(False).alias("landed"), F.lit("connection").alias("status"))
    attempts = responses.unionByName(lost.distinct()).where(is_json_name("file_name"))
    last = F.max(F.struct("at", "landed", "status")).alias("last")
    return (
        attempts.groupBy(*request)
        .agg(F.count(F.lit(1)).alias("attempts"), last)
        .where(F.col("last.status").isin("connection", "error"))
        .join(cities.select(F.col("slug").alias("city")), "city", "left_semi")
        .select(
            "feed",
            F.col("city").alias("city_name"),
            batch_of("file_name").alias("batch"),
            F.col("last.status").alias("reason"),
            "attempts",
            F.col("last.at").alias("last_attempt_at"),
        )
    )


# Listed cities in SQL: one row per slug, the smallest name's row.
_LISTED_CITIES_SQL = """
SELECT slug, latitude, longitude FROM (
    SELECT replace(lower(name), ' ', '_') AS slug, name, latitude, longitude,
           row_number() OVER (
               PARTITION BY replace(lower(name), ' ', '_')
               ORDER BY name NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, population NULLS FIRST
           ) AS pick
    FROM city_list
) WHERE pick = 1
"""

# ``request_plan`` in SQL with its default range 2025-06-06 to 2025-09-30 and
# as_of 2025-10-05T00:00:00Z, for checking the Spark plan.
REQUEST_PLAN_SQL = f"""
WITH listed AS ({_LISTED_CITIES_SQL}),
days AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(TIMESTAMP '2025-06-06', TIMESTAMP '2025-09-30', INTERVAL 1 DAY) AS t(d)
),
feeds AS (SELECT * FROM (VALUES ('pollution'), ('weather')) AS f(feed))
SELECT slug AS city_name, feed, day, strftime(day, '%Y-%m-%d') AS batch,
       CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) AS start_epoch,
       least(CAST(epoch(CAST(day AS TIMESTAMP)) AS BIGINT) + 86400,
             CAST(epoch(TIMESTAMP '2025-10-05 00:00:00') AS BIGINT)) AS end_epoch,
       latitude, longitude
FROM listed, feeds, days
"""

# ``backfill_requests`` in SQL with its default range 2023-01-01 to 2025-06-05.
BACKFILL_REQUESTS_SQL = f"""
WITH listed AS ({_LISTED_CITIES_SQL}),
feeds AS (SELECT * FROM (VALUES ('pollution'), ('weather')) AS f(feed))
SELECT slug AS city_name, feed, 'full_2023-01-01_2025-06-05' AS batch,
       CAST(epoch(TIMESTAMP '2023-01-01 00:00:00') AS BIGINT) AS start_epoch,
       CAST(epoch(TIMESTAMP '2025-06-06 00:00:00') AS BIGINT) AS end_epoch,
       latitude, longitude
FROM listed, feeds
"""

# ``pending_requests`` in SQL with the ``request_plan`` defaults: planned days
# on or before as_of's date minus 2 days whose file has no newest version over
# 100 bytes in the same feed's table.
PENDING_REQUESTS_SQL = f"""
WITH plan AS ({REQUEST_PLAN_SQL}),
raw AS (
    SELECT 'pollution' AS feed, city, file_name, fetched_at, n_bytes FROM pollution_raw
    UNION ALL
    SELECT 'weather' AS feed, city, file_name, fetched_at, n_bytes FROM weather_raw
),
newest AS (
    SELECT feed, city, file_name, n_bytes FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY feed, city, file_name
                   ORDER BY fetched_at DESC NULLS LAST, n_bytes DESC NULLS LAST
               ) AS pick
        FROM raw
    ) WHERE pick = 1
)
SELECT * FROM plan
WHERE day <= DATE '2025-10-05' - INTERVAL 2 DAY
  AND NOT EXISTS (
      SELECT 1 FROM newest n
      WHERE n.feed = plan.feed AND n.city = plan.city_name
        AND n.file_name = plan.batch || '.json' AND n.n_bytes > 100
  )
"""

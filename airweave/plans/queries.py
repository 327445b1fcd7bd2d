"""Named jobs over one folder of tables: each takes ``(spark, root)``.

``root`` is the folder holding ``city_list``, ``pollution_raw``,
``weather_raw`` and ``stored_combined`` as Parquet.  Jobs return DataFrames
over the whole tables.  Those that keep stores up to date write them below
``stores``, by default a fresh folder in the session's checkpoint folder, and
return the stored rows; the reports of ``airweave.plans.backfill`` and
``airweave.plans.daily`` tell what became of each city-day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.columns import COMBINED
from airweave.operators import analytics as A
from airweave.operators import coverage as C
from airweave.operators import daily as D
from airweave.operators import hourly as H
from airweave.operators import quality as Q
from airweave.operators import raw as R
from airweave.operators import requests as RQ
from airweave.operators import release as RL
from airweave.operators import episodes, history, regions, trends
from airweave.operators.pollution import daytime_and_allday_means, newest_group_per_day, readings_per_file_day
from airweave.operators.weather import newest_row_per_day, rows_per_file_day
from airweave.plans.backfill import run_backfill
from airweave.plans.daily import replay_runs, run_daily
from airweave.plans.inputs import Inputs
from airweave.session import configure
from airweave.sinks import export as X
from airweave.sinks.store import read_folders, read_store, staging_path, upsert_store, write_by_day
from airweave.sources.feeds import request_urls
from airweave.sources.tables import COMBINED_SCHEMA, read_table

# Default parameters of the parameterised jobs.
DAY = "2025-07-15"
CITY = "nova_calendra"
AS_OF = "2025-10-05"
AS_OF_TIME = "2025-10-05T00:00:00Z"
DAILY_FIRST, DAILY_LAST = "2025-06-06", "2025-09-30"
BACKFILL_FIRST, BACKFILL_LAST = "2023-01-01", "2025-06-05"
COVERAGE_FIRST, COVERAGE_LAST = "2023-01-01", "2025-09-30"


def _both(fn, inp: Inputs) -> DataFrame:
    return fn(inp.pollution_raw, "pollution").unionByName(fn(inp.weather_raw, "weather"))


# Core tables -------------------------------------------------------------


def backfill_combined(
    spark: SparkSession, root: str, stores: str | None = None, first: str = COVERAGE_FIRST, last: str = COVERAGE_LAST
) -> DataFrame:
    """The combined table after the backfill has written it, its parts, its rejects
    and ``report``, the status of every listed city-day."""
    stores = stores or staging_path(spark, "backfill")
    run_backfill(spark, root, stores, first, last).write.mode("overwrite").parquet(f"{stores}/report")
    return read_store(spark, f"{stores}/combined", Inputs(spark, root).combined.schema)


def combined_history(spark: SparkSession, root: str) -> DataFrame:
    """Every row the combined table has held, with the period in which it did, to reproduce earlier reports."""
    inp = Inputs(spark, root)
    return history.combined_history(inp.pollution_raw, inp.weather_raw, inp.cities)


def pollution_daily(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).pollution_daily


def weather_daily(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).weather_daily


def pollution_readings(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).pollution_readings


def daytime_readings(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).daytime_readings


def distinct_hourly_readings(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).hourly


def payload_summaries(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).payload_summaries


def weather_unzip(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).weather_unzip


def weather_text_view(spark: SparkSession, root: str) -> DataFrame:
    from airweave.operators.weather import weather_text_view as text_view

    return text_view(R.newest_landed(Inputs(spark, root).weather_raw))


def raw_file_triage(spark: SparkSession, root: str) -> DataFrame:
    return _both(R.triage, Inputs(spark, root))


def latest_raw_versions(spark: SparkSession, root: str) -> DataFrame:
    return _both(Q.latest_raw_versions, Inputs(spark, root))


def city_slugs(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).slugs


# Daily runs, stores and export -------------------------------------------


def daily_run(
    spark: SparkSession, root: str, run_date: str = DAY, as_of: str = AS_OF, stores: str | None = None
) -> DataFrame:
    """The combined rows that the run of one date produced, after it has upserted them.

    ``report/run_date=...`` below ``stores`` keeps the status of every listed city.
    """
    stores = stores or staging_path(spark, "daily")
    rows, report = run_daily(spark, root, stores, run_date, as_of)
    report.write.mode("overwrite").parquet(f"{stores}/report/run_date={run_date}")
    return rows


def catchup_replay(spark: SparkSession, root: str, first: str = DAILY_FIRST, last: str = DAILY_LAST, as_of: str = AS_OF) -> DataFrame:
    """The store after replaying every daily run of ``[first, last]`` in order.

    The store starts as ``stored_combined`` and lives in a fresh folder below
    the session's checkpoint folder; each run's upsert is committed before the
    next run, so the latest run wins where runs give the same city-day.
    """
    inp = Inputs(spark, root)
    runs = D.daily_runs(inp.pollution_raw, inp.weather_raw, inp.cities, first, last, as_of)
    return replay_runs(spark, inp.stored_combined, runs, first, last, staging_path(spark, "replay-store"))


def store_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """A day-partitioned copy of ``stored_combined`` after the backfill's rows replaced their city-days."""
    inp = Inputs(spark, root)
    stored = inp.stored_combined.select(*COMBINED)
    store = store or staging_path(spark, "combined-store")
    write_by_day(stored, store)
    fresh = staging_path(spark, "combined-fresh")
    inp.combined.write.parquet(fresh)
    upsert_store(spark, store, spark.read.parquet(fresh), stored.schema)
    return read_store(spark, store, stored.schema)


def export_search_documents(spark: SparkSession, root: str, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Documents of all combined rows, sent first where ``send`` is given.

    ``send`` is usually ``airweave.sinks.export.send_documents`` with its endpoint.
    """
    return X.sent(X.documents(Inputs(spark, root).combined), send)


def export_day_documents(
    spark: SparkSession, root: str, day: str = DAY, send: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    inp = Inputs(spark, root)
    return X.sent(X.day_documents(inp.combined, inp.slugs, day), send)


def export_tagged_documents(spark: SparkSession, root: str, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    return X.sent(X.documents(Inputs(spark, root).combined, X.TAGGED_INDEX, tagged=True), send)


def incremental_export(spark: SparkSession, root: str, send: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The documents to create, replace or delete so that the index shows today's combined table.

    With ``send``, usually ``airweave.sinks.export.send_documents`` with its endpoint,
    exactly these are sent; an index that can't be reached fails the job.
    """
    actions = X.export_actions(combined_history(spark, root), read_table(spark, root, "index_documents"))
    if send:
        path = staging_path(spark, "export-actions")
        actions.write.parquet(path)
        actions = spark.read.parquet(path)
        send(actions)
    return actions.select("_id", "action")


# Requests -----------------------------------------------------------------


def request_plan(
    spark: SparkSession, root: str, first: str = DAILY_FIRST, last: str = DAILY_LAST, as_of: str = AS_OF_TIME
) -> DataFrame:
    return RQ.request_plan(Inputs(spark, root).cities, first, last, as_of)


def backfill_requests(spark: SparkSession, root: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    return RQ.backfill_requests(Inputs(spark, root).cities, first, last)


def pending_requests(
    spark: SparkSession, root: str, first: str = DAILY_FIRST, last: str = DAILY_LAST, as_of: str = AS_OF_TIME
) -> DataFrame:
    inp = Inputs(spark, root)
    plan = RQ.request_plan(inp.cities, first, last, as_of)
    versions = _both(Q.latest_raw_versions, inp)
    return RQ.pending_requests(plan, versions, as_of)


def history_gap_requests(spark: SparkSession, root: str, first: str = BACKFILL_FIRST, last: str = BACKFILL_LAST) -> DataFrame:
    """Range requests for the stretches of days that a feed has no data for."""
    inp = Inputs(spark, root)
    days = {"pollution": inp.pollution_days, "weather": inp.weather_days}
    present = [d.withColumn("feed", F.lit(feed)) for feed, d in days.items()]
    return RQ.history_gap_requests(inp.cities, present[0].unionByName(present[1]), first, last)


def fetch_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose last attempt failed, for a scheduler to send again."""
    inp = Inputs(spark, root)
    return RQ.fetch_retry_queue(inp.cities, _both(R.triage, inp), read_table(spark, root, "fetch_failures"))


def fetch_pollution(
    spark: SparkSession, root: str, as_of: str = AS_OF_TIME, send: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The pollution requests that are due, single days and whole ranges, with their URLs.

    With ``send``, usually ``airweave.sources.feeds.fetch_and_land`` with its raw
    tables and key, they are sent and the responses landed; the result is then
    what could not be landed.
    """
    requests = due_requests(spark, root, "pollution", as_of)
    return send(requests) if send else requests


def fetch_weather(
    spark: SparkSession, root: str, as_of: str = AS_OF_TIME, send: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """The weather requests that are due, sent and landed like those of ``fetch_pollution``."""
    requests = due_requests(spark, root, "weather", as_of)
    return send(requests) if send else requests


def due_requests(spark: SparkSession, root: str, feed: str, as_of: str) -> DataFrame:
    """Requests of one feed whose file has not landed yet.

    A range asks for its days in the time zone of the backfill, a day in that of
    the daily runs.
    """
    inp = Inputs(spark, root)
    versions = Q.latest_raw_versions(inp.pollution_raw if feed == "pollution" else inp.weather_raw, feed)
    days = RQ.request_plan(inp.cities, DAILY_FIRST, DAILY_LAST, as_of)
    ranges = RQ.backfill_requests(inp.cities, BACKFILL_FIRST, BACKFILL_LAST).withColumn("day", F.to_date(F.lit(BACKFILL_LAST)))
    parts = [
        request_urls(RQ.pending_requests(plan.where(F.col("feed") == feed), versions, as_of), profile)
        for plan, profile in ((days, "daily"), (ranges, "backfill"))
    ]
    return parts[0].unionByName(parts[1])


# Coverage and reconciliation ----------------------------------------------


def ready_city_days(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return C.ready_city_days(inp.pollution_days, inp.weather_days)


def common_dates(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return C.common_dates(inp.pollution_days, inp.weather_days)


def coverage_report(spark: SparkSession, root: str, first: str = COVERAGE_FIRST, last: str = COVERAGE_LAST) -> DataFrame:
    inp = Inputs(spark, root)
    return C.coverage_report(
        inp.cities, first, last, inp.pollution_days, inp.weather_days, inp.pollution_raw, inp.weather_raw
    )


def backfill_status(spark: SparkSession, root: str, first: str = COVERAGE_FIRST, last: str = COVERAGE_LAST) -> DataFrame:
    """Whether the backfill wrote each listed city-day, found files that gave nothing, or lacks a file."""
    return C.backfill_status(coverage_report(spark, root, first, last))


def release_check(spark: SparkSession, root: str, stores: str | None = None) -> DataFrame:
    """Every impossible value of the combined table.

    City-days with one are written to ``quarantine`` below ``stores``, with the
    reasons, and all others to ``released``.
    """
    stores = stores or staging_path(spark, "release")
    RL.with_impossible_values(Inputs(spark, root).combined).write.mode("overwrite").parquet(f"{stores}/checked")
    checked = spark.read.parquet(f"{stores}/checked")
    held = F.size("impossible") > 0
    checked.where(~held).drop("impossible").write.mode("overwrite").parquet(f"{stores}/released")
    checked.where(held).write.mode("overwrite").parquet(f"{stores}/quarantine")
    return RL.impossible_values(spark.read.parquet(f"{stores}/quarantine"))


def weather_gap_days(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return C.weather_gap_days(inp.pollution_days, inp.weather_days)


def city_day_freshness(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Age of every stored city-day at ``as_of``, by default the time of the last landing."""
    inp = Inputs(spark, root)
    landings = inp.pollution_raw.select("fetched_at").unionByName(inp.weather_raw.select("fetched_at"))
    now = F.to_timestamp(F.lit(as_of)) if as_of else landings.agg(F.max("fetched_at")).scalar()
    return C.city_day_freshness(
        inp.stored_combined, newest_group_per_day(inp.file_day_groups), newest_row_per_day(inp.listed_weather_rows), now
    )


def export_reconciliation(spark: SparkSession, root: str, index: str = X.SEARCH_INDEX) -> DataFrame:
    return X.export_reconciliation(Inputs(spark, root).stored_combined, read_table(spark, root, "index_documents"), index)


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return C.stage_row_counts(readings_per_file_day(inp.pollution_raw), rows_per_file_day(inp.weather_raw), inp.cities)


def overlapping_batches(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return C.overlapping_batches(inp.file_day_groups, inp.listed_weather_rows)


def refetch_value_drift(spark: SparkSession, root: str) -> DataFrame:
    return C.refetch_value_drift(Inputs(spark, root).file_day_groups)


def profile_disagreement(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return C.profile_disagreement(inp.payload_summaries, inp.file_day_groups)


def ordered_city_days(spark: SparkSession, root: str) -> DataFrame:
    return A.ordered_city_days(Inputs(spark, root).combined)


def _combined_day(spark: SparkSession, root: str, day: str, stores: str | None, city: str | None = None) -> DataFrame:
    """The combined table for reading one day: that day's folder below ``stores``, or computed without one."""
    if stores is None:
        return Inputs(spark, root, city).combined
    return read_folders(configure(spark), f"{stores}/combined", COMBINED_SCHEMA, "time", [day])


def partition_preview(spark: SparkSession, root: str, day: str = DAY, stores: str | None = None) -> DataFrame:
    """The first rows of one day; ``stores`` is where ``backfill_combined`` has written its tables."""
    return C.partition_preview(_combined_day(spark, root, day, stores), day)


def city_day_lookup(spark: SparkSession, root: str, city: str = CITY, day: str = DAY, stores: str | None = None) -> DataFrame:
    """One city-day of the combined table.

    From the tables that ``backfill_combined`` has written below ``stores`` only the
    day's folder is read.  Without them the row is computed from that city's files.
    """
    return C.city_day_lookup(_combined_day(spark, root, day, stores, city), city, day)


def stored_vs_recomputed(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return C.stored_vs_recomputed(inp.stored_combined, inp.combined)


def stored_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return C.stored_duplicates(Inputs(spark, root).stored_combined)


# Raw-file quality ---------------------------------------------------------


def corrupt_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _both(Q.corrupt_payloads, Inputs(spark, root))


def error_responses(spark: SparkSession, root: str) -> DataFrame:
    return _both(Q.error_responses, Inputs(spark, root))


def empty_payloads(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return Q.empty_payloads(inp.pollution_raw, inp.weather_raw)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _both(Q.late_arrivals, Inputs(spark, root))


def reading_defects(spark: SparkSession, root: str) -> DataFrame:
    return Q.reading_defects(Inputs(spark, root).pollution_raw)


def weather_cell_types(spark: SparkSession, root: str) -> DataFrame:
    return Q.weather_cell_types(Inputs(spark, root).weather_raw)


def ragged_weather_files(spark: SparkSession, root: str) -> DataFrame:
    return Q.ragged_weather_files(Inputs(spark, root).weather_raw)


def two_date_payloads(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    ok = R.triage(inp.pollution_raw, "pollution").where((F.col("status") == "ok") & F.col("newest"))
    readings = inp.pollution_readings.select(
        F.col("city_name").alias("city"), F.concat("batch", F.lit(".json")).alias("file_name"), "timestamp"
    )
    return Q.two_date_payloads(readings.join(ok.select("city", "file_name"), ["city", "file_name"], "left_semi"))


def unknown_city_folders(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return Q.unknown_city_folders(inp.pollution_raw, "pollution", inp.slugs).unionByName(
        Q.unknown_city_folders(inp.weather_raw, "weather", inp.slugs)
    )


# Reports over the daily tables --------------------------------------------


def monthly_city_means(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_city_means(Inputs(spark, root).pollution_daily_of("pm2_5", "pm10", "no2", "o3"))


def seasonal_means(spark: SparkSession, root: str) -> DataFrame:
    return A.seasonal_means(Inputs(spark, root).pollution_daily_of("pm2_5", "o3", "no2"))


def yearly_change(spark: SparkSession, root: str) -> DataFrame:
    return A.yearly_change(Inputs(spark, root).pollution_daily_of("pm2_5"))


def aqi_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.aqi_day_counts(Inputs(spark, root).pollution_daily_of("aqi"))


def pm_rollup(spark: SparkSession, root: str) -> DataFrame:
    return A.pm_rollup(Inputs(spark, root).pollution_daily_of("pm10"))


def city_pm25_top10(spark: SparkSession, root: str) -> DataFrame:
    return A.city_pm25_top(Inputs(spark, root).pollution_daily_of("pm2_5"), 10)


def rolling_pm25_7day(spark: SparkSession, root: str) -> DataFrame:
    return A.rolling_pm25_7day(Inputs(spark, root).pollution_daily_of("pm2_5"))


def poor_air_streaks(spark: SparkSession, root: str) -> DataFrame:
    return A.poor_air_streaks(Inputs(spark, root).pollution_daily_of("aqi"))


def pm25_exceedance_days(spark: SparkSession, root: str, limit: float = 15.0) -> DataFrame:
    return A.pm25_exceedance_days(Inputs(spark, root).pollution_daily_of("pm2_5"), limit)


def population_weighted_pm25(spark: SparkSession, root: str) -> DataFrame:
    return A.population_weighted_pm25(Inputs(spark, root).pollution_daily_of("pm2_5"))


def anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return A.anomaly_days(Inputs(spark, root).pollution_daily_of("pm2_5"))


def aqi_transitions(spark: SparkSession, root: str) -> DataFrame:
    return A.aqi_transitions(Inputs(spark, root).pollution_daily_of("aqi"))


def worst_days_per_city(spark: SparkSession, root: str) -> DataFrame:
    return A.worst_days_per_city(Inputs(spark, root).pollution_daily_of("aqi", "pm2_5"))


def daily_city_rank(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_city_rank(Inputs(spark, root).pollution_daily_of("pm2_5"))


def gap_filled_pm25(spark: SparkSession, root: str) -> DataFrame:
    return A.gap_filled_pm25(Inputs(spark, root).pollution_daily_of("pm2_5"))


def weather_monthly_climate(spark: SparkSession, root: str) -> DataFrame:
    return A.weather_monthly_climate(Inputs(spark, root).weather_daily)


def weather_pollution_correlation(spark: SparkSession, root: str) -> DataFrame:
    return A.weather_pollution_correlation(Inputs(spark, root).combined)


def wet_dry_pm10(spark: SparkSession, root: str) -> DataFrame:
    return A.wet_dry_pm10(Inputs(spark, root).combined)


def daytime_vs_allday_means(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return daytime_and_allday_means(inp.pollution_raw, inp.cities)


def regional_excess_pm25(spark: SparkSession, root: str, radius_km: float = 500.0) -> DataFrame:
    inp = Inputs(spark, root)
    return regions.regional_excess_pm25(inp.pollution_daily_of("pm2_5"), inp.cities, radius_km)


def pollution_rose(spark: SparkSession, root: str) -> DataFrame:
    return regions.pollution_rose(Inputs(spark, root).combined)


def weather_adjusted_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.weather_adjusted_trend(Inputs(spark, root).combined)


def regional_episodes(spark: SparkSession, root: str, radius_km: float = 300.0) -> DataFrame:
    inp = Inputs(spark, root)
    return episodes.regional_episodes(inp.pollution_daily_of("aqi", "pm2_5"), inp.cities, radius_km)


# Reports over the hourly series -------------------------------------------


def hourly_no2_profile(spark: SparkSession, root: str) -> DataFrame:
    return H.hourly_no2_profile(Inputs(spark, root).hourly)


def daily_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    return H.daily_peak_hour(Inputs(spark, root).hourly)


def reading_completeness(spark: SparkSession, root: str) -> DataFrame:
    return H.reading_completeness(Inputs(spark, root).hourly)


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    return H.sensor_outages(Inputs(spark, root).hourly)


def approx_pm25_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return H.approx_pm25_percentiles(Inputs(spark, root).hourly)


def approx_distinct_city_days(spark: SparkSession, root: str) -> DataFrame:
    return H.approx_distinct_city_days(Inputs(spark, root).pollution_readings)


# Models -------------------------------------------------------------------

"""Daily runs that write their results into the day-partitioned stores.

``run_daily`` is the job a scheduler starts once per run date: it computes
that date's pollution summaries, weather rows and combined rows with the daily
profile and upserts each into its store, replacing only the city-days it
produced.  ``replay_runs`` replays a period of run dates in ascending order,
committing every run's upsert before the next one starts, so a later run wins
wherever two runs produce the same city-day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airweave.columns import COMBINED, POLLUTION_DAILY, WEATHER_DAILY
from airweave.operators import daily as D
from airweave.plans.inputs import Inputs
from airweave.sinks.store import read_store, staging_path, upsert_store, write_by_day


REPORT = "city_name string, time date, status string"


def _dates(first: str, last: str) -> list[str]:
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def run_daily(
    spark: SparkSession,
    root: str,
    stores: str,
    run_date: str,
    as_of: str,
    lag_days: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Runs one date and upserts into ``pollution``, ``weather`` and ``combined`` below ``stores``.

    Only the city-days that the run produced are replaced.  A date less than
    ``lag_days`` old gives no rows and leaves every store as it is; so does a city
    whose files give nothing.  Returns the combined rows of the run and its report,
    ``city_name, time, status`` per listed city: written, empty (its files landed
    but gave no combined row) or missing; no rows for a date that is too recent.
    """
    inp = Inputs(spark, root)
    files = [D.run_files(raw, run_date, run_date, as_of, lag_days) for raw in (inp.pollution_raw, inp.weather_raw)]
    pollution, weather = D.daily_parts(inp.pollution_raw, inp.weather_raw, inp.cities, run_date, run_date, as_of, lag_days)
    if dt.date.fromisoformat(run_date) > dt.date.fromisoformat(as_of[:10]) - dt.timedelta(days=lag_days):
        nothing = D.combined_runs(pollution, weather).select(*COMBINED)
        return spark.createDataFrame([], nothing.schema), spark.createDataFrame([], REPORT)
    staged = staging_path(spark, f"daily-{run_date}")
    rows = {}
    for feed, part in {"pollution": pollution, "weather": weather}.items():
        part.write.parquet(f"{staged}/{feed}")
        rows[feed] = spark.read.schema(part.schema).parquet(f"{staged}/{feed}")
    combined = D.combined_runs(rows["pollution"], rows["weather"])
    combined.write.parquet(f"{staged}/combined")
    rows["combined"] = spark.read.schema(combined.schema).parquet(f"{staged}/combined")
    for name, columns in {"pollution": POLLUTION_DAILY, "weather": WEATHER_DAILY, "combined": COMBINED}.items():
        fresh = rows[name].select(*columns)
        upsert_store(spark, f"{stores}/{name}", fresh, fresh.schema)
    written = rows["combined"].select("city_name").distinct().withColumn("written", F.lit(True))
    landed = files[0].select("city").unionByName(files[1].select("city")).distinct()
    landed = landed.select(F.col("city").alias("city_name"), F.lit(True).alias("landed"))
    status = F.when(F.col("written"), "written").when(F.col("landed"), "empty").otherwise("missing")
    report = (
        inp.cities.select(F.col("slug").alias("city_name"))
        .join(written, "city_name", "left")
        .join(landed, "city_name", "left")
        .select("city_name", F.to_date(F.lit(run_date)).alias("time"), status.alias("status"))
    )
    return rows["combined"].select(*COMBINED), report


def replay_runs(
    spark: SparkSession,
    stored: DataFrame,
    runs: DataFrame,
    first: str,
    last: str,
    store_path: str,
) -> DataFrame:
    """Replays the combined rows of every run date in ``[first, last]`` into a store.

    ``stored`` is the initial store, ``runs`` the combined rows of the daily
    runs with their ``run_date``.  The runs are computed in one pass and staged
    partitioned by run date, so each run reads only its own partition; the
    runs are then upserted one at a time in ascending date order, each
    committed before the next.  Returns the store after the last run.
    """
    schema = T.StructType([stored.schema[c] for c in COMBINED])
    write_by_day(stored.select(*COMBINED), store_path)
    staged = staging_path(spark, "daily-runs")
    runs.select(*COMBINED, "run_date").write.mode("overwrite").partitionBy("run_date").parquet(staged)
    run_schema = T.StructType([*schema.fields, T.StructField("run_date", T.DateType())])
    staged_runs = spark.read.schema(run_schema).parquet(staged)
    # The days each run writes, found in one job.  A run reads only the
    # one-day files named for its date, so it writes a few days at most and
    # the list grows with the period, not with the number of cities.  Run
    # dates without rows would leave the store as it is and are skipped.
    produced: dict[str, list] = {}
    for r in staged_runs.select("run_date", "time").distinct().collect():
        produced.setdefault(r.run_date.isoformat(), []).append(r.time)
    # Days the store holds: at most one value per calendar day.  Each upsert
    # adds its own days, so the store is never listed again.
    present = {r.time for r in read_store(spark, store_path, schema).select("time").distinct().collect() if r.time}
    for run_date in [d for d in _dates(first, last) if d in produced]:
        fresh = staged_runs.where(F.col("run_date") == F.lit(run_date).cast("date")).select(*COMBINED)
        upsert_store(spark, store_path, fresh, schema, days=produced[run_date], present=present)
    return read_store(spark, store_path, schema)

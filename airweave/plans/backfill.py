"""The historical backfill that stores its results.

``run_backfill`` turns every landed file into the two daily tables and the
combined table, each written by day, lists files that are not JSON in a reject
table and reports what became of every listed city-day.  The combined table is
joined from the two tables just written, so no body is parsed again for it and a
lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.operators.combine import combine
from airweave.operators.coverage import backfill_status, coverage_report
from airweave.operators.quality import corrupt_payloads
from airweave.plans.inputs import Inputs
from airweave.sinks.store import read_store, write_by_day


def run_backfill(spark: SparkSession, root: str, stores: str, first: str, last: str) -> DataFrame:
    """Writes ``pollution``, ``weather``, ``combined`` and ``rejects`` below ``stores``.

    Returns ``city_name, time, status`` for every listed city and day of
    ``[first, last]``: written, empty (both feeds have a file, but one gave no row)
    or missing (a feed has no file for the day).  The tables hold all days, also those outside
    the range.  Running it again over the same files writes the same tables.
    """
    inp = Inputs(spark, root)
    rejects = corrupt_payloads(inp.pollution_raw, "pollution").unionByName(corrupt_payloads(inp.weather_raw, "weather"))
    rejects.write.mode("overwrite").parquet(f"{stores}/rejects")
    daily = {}
    for feed, table in {"pollution": inp.pollution_daily, "weather": inp.weather_daily}.items():
        write_by_day(table, f"{stores}/{feed}")
        daily[feed] = read_store(spark, f"{stores}/{feed}", table.schema)
    combined = combine(daily["pollution"], daily["weather"])
    write_by_day(combined, f"{stores}/combined")
    coverage = coverage_report(inp.cities, first, last, daily["pollution"], daily["weather"], inp.pollution_raw, inp.weather_raw)
    return backfill_status(coverage).withColumnRenamed("day", "time")

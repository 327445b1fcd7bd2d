"""Landed bodies are dealt evenly before they are parsed, and each table is computed once."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from airweave.functions import json_number, number_from_text
from airweave.operators.analytics import aqi_transitions, yearly_change
from airweave.operators.raw import BYTES_PER_TASK, spread
from airweave.operators.regions import regional_excess_pm25
from airweave.session import configure

DAILY = "city_name string, time date, aqi_mode long, pm2_5 double"


def _landed(spark, n_bytes: int):
    rows = [("a", f"{i}.json", datetime.datetime(2025, 1, 1), n_bytes, "{}") for i in range(40)]
    return spark.createDataFrame(rows, "city string, file_name string, fetched_at timestamp, n_bytes long, body string").coalesce(1)


def test_many_bodies_in_one_task_are_spread(spark):
    raw = _landed(spark, BYTES_PER_TASK // 4)
    dealt = spread(raw)
    assert dealt.select(F.spark_partition_id()).distinct().count() > 3
    assert sorted(dealt.collect()) == sorted(raw.collect())


def test_few_bodies_stay_where_they_are(spark):
    raw = _landed(spark, 100)
    assert spread(raw) is raw


def test_number_from_text_agrees_with_json_number(spark):
    cells = """[1, -1.50, 1e3, 1E-7, 12345678901234567890.5, NaN, Infinity, -Infinity, true, null, {"a": 1}, [1],
                "2.5", " 4 ", "5d", "0x1p3", "NaN", "Infinity", "", "x"]"""
    rows = spark.createDataFrame([(cells,)], "body string").select(F.explode(F.from_json("body", "array<variant>")).alias("v"))
    text = F.try_variant_get("v", "$", "string")
    got = rows.select(json_number(F.col("v")).alias("a"), number_from_text(text, F.col("v")).alias("b")).collect()
    assert len(got) == 20 and sum(r.a is not None for r in got) == 9
    assert all(r.a == r.b for r in got)


def _days(spark):
    day = datetime.date
    rows = [("a", day(2023, 12, 31), 1, 10.0), ("a", day(2024, 1, 1), 2, 20.0), ("a", day(2024, 1, 2), None, 40.0),
            ("a", day(2024, 1, 3), 2, None), ("a", day(2024, 1, 5), 3, None), ("b", day(2022, 1, 6), 1, 5.0), ("b", day(2024, 1, 6), 1, 7.0)]
    return spark.createDataFrame(rows, DAILY)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transitions_compute_the_daily_table_once(spark):
    moves = aqi_transitions(_days(spark))
    assert [tuple(r) for r in moves.collect()] == [("a", 1, 2, 1)]
    assert "Join" not in _plan(moves)


def test_yearly_changes_compute_the_daily_table_once(spark):
    years = yearly_change(_days(spark))
    assert sorted(tuple(r) for r in years.collect()) == [
        ("a", 2023, 10.0, None, None), ("a", 2024, 30.0, 10.0, 20.0), ("b", 2022, 5.0, None, None), ("b", 2024, 7.0, None, None)]
    assert "Join" not in _plan(years)


def test_regional_excess_computes_the_daily_table_once(spark, tmp_path):
    _days(spark).write.parquet(f"{tmp_path}/daily")
    cities = spark.createDataFrame([("a", 10.0, 10.0), ("b", 10.1, 10.0)], "slug string, latitude double, longitude double")
    excess = regional_excess_pm25(spark.read.parquet(f"{tmp_path}/daily"), cities)
    assert excess.count() == 5
    assert "FileScan" not in _plan(excess)


def test_python_gets_few_large_bodies_at_once(spark):
    """40 made-up bodies of a megabyte in one task."""
    rows = configure(spark).range(40, numPartitions=1).select(F.repeat(F.lit("x"), 1 << 20).alias("body"))
    counts = rows.mapInPandas(lambda batches: (b.agg({"body": "count"}).to_frame("n") for b in batches), "n long")
    held = [r.n for r in counts.collect()]
    assert sum(held) == 40 and max(held) <= 10

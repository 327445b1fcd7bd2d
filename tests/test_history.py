"""The combined table through time and the export of its changes, on files made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airweave.columns import COMBINED
from airweave.operators.combine import combine
from airweave.operators.pollution import pollution_daily
from airweave.operators.weather import weather_daily
from airweave.plans import queries as q
from airweave.plans.inputs import Inputs
from airweave.sinks.export import bulk_body, export_actions
from tests.landed import FETCHED, landed, pollution_body, weather_body, write_tables

DAY = "2025-07-15"
CITY = "full_town"


def at(hours: int) -> dt.datetime:
    return FETCHED + dt.timedelta(hours=hours)


def texts(df) -> list[str]:
    return sorted(r.j for r in df.select(F.to_json(F.struct(*COMBINED)).alias("j")).collect())


def table_at(inp: Inputs, moment: dt.datetime) -> list[str]:
    """The combined table computed anew from the files landed until ``moment``."""
    pollution, weather = (raw.where(F.col("fetched_at") <= F.lit(moment)) for raw in (inp.pollution_raw, inp.weather_raw))
    return texts(combine(pollution_daily(pollution, inp.cities), weather_daily(weather, inp.cities)))


def history_at(history, moment: dt.datetime) -> list[str]:
    now = F.lit(moment)
    return texts(history.where((F.col("valid_from") <= now) & (F.col("valid_to").isNull() | (F.col("valid_to") > now))))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    one, longer = f"{DAY}.json", "full_2025-07-01_2025-07-31.json"
    files = [
        landed("pollution", CITY, longer, pollution_body(DAY, 10.0), at(0)),
        landed("weather", CITY, one, weather_body(DAY), at(1)),
        landed("pollution", CITY, one, pollution_body(DAY, 20.0), at(2)),
        landed("pollution", CITY, one, pollution_body(DAY, 20.0), at(3)),  # unchanged
        landed("pollution", CITY, longer, pollution_body("2025-07-16", 5.0), at(4)),  # covered by the newer file
        landed("pollution", CITY, one, "{", at(5)),  # corrupt: no file holds the day
        landed("pollution", CITY, longer, pollution_body(DAY, 10.0), at(6)),
        landed("pollution", CITY, one, pollution_body(DAY, 30.0), at(7)),
        landed("pollution", CITY, one, pollution_body(DAY, 30.0), at(7)),  # a copy
        landed("pollution", CITY, one, "", at(8)),  # empty: the older file takes over
        landed("pollution", "unlisted", one, pollution_body(DAY), at(0)),
        landed("weather", "unlisted", one, weather_body(DAY), at(0)),
    ]
    root = write_tables(spark, str(tmp_path_factory.mktemp("tables") / "t"), ["Full Town"], files)
    written = [
        (f"{CITY}:{DAY}", "environment_data", at(7)),
        (f"{CITY}:{DAY}", "environment_data", at(7)),
        ("Full_Town:2025-07-15", "environment_data", at(9)),
        (f"{CITY}:2025-07-20", "another_index", at(9)),
    ]
    spark.createDataFrame(written, "doc_id string, index_name string, written_at timestamp").write.parquet(f"{root}/index_documents.parquet")
    return root


@pytest.fixture(scope="module")
def history(spark, root):
    q.combined_history(spark, root).write.parquet(f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def test_each_row_has_its_periods(history):
    periods = history.orderBy("valid_from").select("pm2_5", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect()
    start = int(FETCHED.timestamp())
    hours = [(value, (a - start) // 3600, b and (b - start) // 3600) for value, a, b in periods]
    assert hours == [(10.0, 1, 2), (20.0, 2, 5), (10.0, 6, 7), (30.0, 7, 8), (10.0, 8, None)]


def test_history_gives_the_table_of_every_moment(spark, root, history):
    for hour in range(9):
        assert history_at(history, at(hour)) == table_at(Inputs(spark, root), at(hour)), hour


def test_history_of_odd_rows(spark, data_dir, tmp_path):
    inp = Inputs(spark, f"{data_dir}/odd")
    q.combined_history(spark, inp.root).write.parquet(f"{tmp_path}/history")
    history = spark.read.parquet(f"{tmp_path}/history")
    assert texts(history.where("valid_to is null")) == texts(inp.combined)
    landings = sorted(r[0] for r in inp.pollution_raw.union(inp.weather_raw).select("fetched_at").distinct().collect())
    for moment in landings[:: max(1, len(landings) // 3)]:
        assert history_at(history, moment) == table_at(inp, moment), moment


def test_only_changes_are_exported(spark, root):
    sent = []
    actions = q.incremental_export(spark, root, lambda docs: sent.extend(docs.collect()))
    assert {tuple(r) for r in actions.collect()} == {(f"{CITY}:{DAY}", "replace"), ("Full_Town:2025-07-15", "delete")}
    assert {r["_id"]: r["_source"] and json.loads(r["_source"])["pm2_5"] for r in sent} == {f"{CITY}:{DAY}": 10.0, "Full_Town:2025-07-15": None}
    body = bulk_body((r["_index"], r["_id"], r["_source"]) for r in sorted(sent, key=lambda r: r["_id"])).decode().splitlines()
    assert [next(iter(json.loads(line))) for line in (body[0], body[1])] == ["delete", "index"]
    assert len(body) == 3


def test_documents_written_since_the_last_change_stay(spark, history):
    written = [(f"{CITY}:{DAY}", "environment_data", at(8))]
    table = spark.createDataFrame(written, "doc_id string, index_name string, written_at timestamp")
    assert export_actions(history, table).isEmpty()
    assert [r.action for r in export_actions(history, table.limit(0)).collect()] == ["create"]

"""Fetching, landing, upserts and replays: exact round trips on small tables."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from airweave.columns import COMBINED
from airweave.operators import daily as D
from airweave.operators import requests as RQ
from airweave.plans import queries as q
from airweave.plans.inputs import Inputs
from airweave.sinks.store import merge_city_days, read_store, upsert_store
from airweave.plans.daily import replay_runs
from airweave.session import checkpoint_root
from airweave.sources import feeds


def _scratch(spark, name: str) -> str:
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex}"


def _canon(df):
    return df.select(F.to_json(F.struct(*df.columns)).alias("j"))


def _same_multiset(a, b) -> None:
    assert _canon(a).exceptAll(_canon(b)).count() == 0
    assert _canon(b).exceptAll(_canon(a)).count() == 0


def _cities(spark):
    rows = [("alpha", 10.5, -3.25), ("beta", 48.0, 2.0)]
    return spark.createDataFrame(rows, "slug string, latitude double, longitude double")


def test_urls_carry_no_key_and_name_the_days(spark):
    plan = RQ.request_plan(_cities(spark), "2025-06-01", "2025-06-02", "2025-10-05T00:00:00Z")
    urls = {(r.city_name, r.feed, r.batch): r.url for r in feeds.request_urls(plan).collect()}
    assert len(urls) == 8
    p = urls[("alpha", "pollution", "2025-06-01")]
    assert p.startswith("https://") and "appid" not in p
    assert "lat=10.5&lon=-3.25&start=1748736000&end=1748822400" in p
    w = urls[("beta", "weather", "2025-06-02")]
    assert "start_date=2025-06-02&end_date=2025-06-02" in w and "timezone=GMT" in w
    assert "daily=temperature_2m_max,temperature_2m_min," in w


def test_fetch_and_land_round_trip(spark):
    # Made-up responses for the test: one success per pollution request, an
    # error body for one weather request and a refused connection for another.
    def transport(url: str) -> tuple[int, str]:
        if "archive" in url and "latitude=48.0" in url and "2025-06-01" in url:
            return 400, json.dumps({"error": True, "reason": "made up"})
        if "archive" in url and "latitude=48.0" in url:
            raise ConnectionError("refused")
        assert "appid=k" in url or "archive" in url
        return 200, json.dumps({"url": url})

    as_of = "2025-10-05T00:00:00Z"
    plan = RQ.request_plan(_cities(spark), "2025-06-01", "2025-06-02", as_of)
    requests = feeds.request_urls(plan)
    responses = feeds.fetch(requests, transport, tasks=3, pause_seconds=0, keys={"pollution": {"appid": "k"}})
    raw = {feed: _scratch(spark, f"raw-{feed}") for feed in ("pollution", "weather")}
    rejected = feeds.land(responses, raw, _scratch(spark, "responses"))
    assert sorted((r.city, r.file_name, r.status) for r in rejected.collect()) == [
        ("beta", "2025-06-01.json", 400),
        ("beta", "2025-06-02.json", None),
    ]
    landed = spark.read.parquet(raw["pollution"]).unionByName(spark.read.parquet(raw["weather"]))
    assert landed.count() == 6
    assert landed.where(F.col("n_bytes") != F.length(F.encode("body", "utf-8"))).count() == 0
    assert landed.where(F.col("body").contains("appid")).count() == 4

    versions = landed.select(
        F.when(F.col("body").contains("archive"), "weather").otherwise("pollution").alias("feed"),
        "city",
        "file_name",
        "n_bytes",
    )
    still = RQ.pending_requests(plan, versions, as_of)
    assert sorted((r.city_name, r.feed, r.batch) for r in still.collect()) == [
        ("beta", "weather", "2025-06-01"),
        ("beta", "weather", "2025-06-02"),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_is_idempotent_and_matches_merge(spark, data_dir, folder):
    inp = Inputs(spark, f"{data_dir}/{folder}")
    stored = inp.stored_combined.select(*COMBINED)
    schema = stored.schema
    path = _scratch(spark, "store")
    upsert_store(spark, path, stored, schema)
    # Into an empty store the first upsert writes the stored rows as they are.
    _same_multiset(read_store(spark, path, schema), stored)
    upsert_store(spark, path, inp.combined, schema)
    once = spark.createDataFrame(read_store(spark, path, schema).collect(), schema)
    _same_multiset(once, merge_city_days(stored, inp.combined))
    upsert_store(spark, path, inp.combined, schema)
    _same_multiset(read_store(spark, path, schema), once)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_latest_run_merge(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    inp = Inputs(spark, root)
    runs = D.daily_runs(inp.pollution_raw, inp.weather_raw, inp.cities, q.DAILY_FIRST, q.DAILY_LAST, q.AS_OF)
    latest = runs.groupBy("city_name", "time").agg(F.max("run_date").alias("run_date"))
    winners = runs.join(latest, ["city_name", "time", "run_date"], "left_semi").select(*COMBINED)
    expected = merge_city_days(inp.stored_combined.select(*COMBINED), winners)
    replayed = replay_runs(spark, inp.stored_combined, runs, q.DAILY_FIRST, q.DAILY_LAST, _scratch(spark, "replay"))
    assert replayed.columns == COMBINED
    _same_multiset(replayed, expected)

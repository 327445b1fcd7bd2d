"""Row counts, coverage, number text and single-day reads, on files made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest

from airweave.columns import COMPONENTS, METRICS
from airweave.operators.coverage import days_of_files
from airweave.plans import queries as q
from tests.landed import FETCHED, landed, pollution_body, weather_body, write_tables

DAY, NEXT = "2025-07-15", "2025-07-16"


@pytest.fixture
def root(spark, tmp_path):
    later = FETCHED + dt.timedelta(hours=1)
    odd = json.loads(pollution_body(NEXT, 3.0, range(5, 8)))
    odd["list"].append({"dt": None, "main": {"aqi": 1}, "components": {}})
    files = [
        landed("pollution", "alpha", f"{DAY}.json", pollution_body(DAY, 1.0)),
        landed("pollution", "alpha", f"{DAY}.json", pollution_body(DAY, 2.0, range(12)), later),
        landed("pollution", "alpha", f"{DAY}.json", pollution_body(DAY, 2.0, range(12)), later),
        landed("pollution", "alpha", f"{NEXT}.json", json.dumps(odd)),
        landed("pollution", "unlisted", f"{DAY}.json", pollution_body(DAY)),
        landed("pollution", "beta", f"{DAY}.json", "{"),
        landed("weather", "alpha", f"{DAY}.json", weather_body(DAY)),
        landed("weather", "beta", f"{DAY}.json", json.dumps({"daily": {"time": [DAY, None]}})),
    ]
    return write_tables(spark, f"{tmp_path}/tables", ["Alpha", "Beta"], files)


def test_rows_of_every_stage(spark, root):
    counts = q.stage_row_counts(spark, root)
    assert {(r.stage, r.city_name): r.rows for r in counts.collect()} == {
        ("readings", "alpha"): 12 + 4, ("readings", "unlisted"): 24,
        ("daytime", "alpha"): 6 + 2, ("daytime", "unlisted"): 18,
        ("pollution_daily", "alpha"): 2, ("weather_rows", "alpha"): 1, ("weather_rows", "beta"): 2,
        ("weather_daily", "alpha"): 1, ("weather_daily", "beta"): 1, ("combined", "alpha"): 1,
    }
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # one for each feed


def test_status_of_every_listed_day(spark, root):
    found = {(r.city_name, str(r.day)): (r.pollution, r.weather, r.combined) for r in q.coverage_report(spark, root, DAY, "2025-07-17").collect()}
    assert found == {
        ("alpha", DAY): ("written",) * 3, ("alpha", NEXT): ("written", "missing", "missing"), ("alpha", "2025-07-17"): ("missing",) * 3,
        ("beta", DAY): ("empty", "written", "missing"), ("beta", NEXT): ("missing",) * 3, ("beta", "2025-07-17"): ("missing",) * 3,
    }


def test_days_that_overlapping_ranges_name(spark):
    rng, start = random.Random(1), dt.date(2025, 1, 1)
    files, expected = [("a", "notes.json"), ("a", "full_2025-03-02_2025-03-01.json")], set()
    for _ in range(60):
        city, first, n = rng.choice("ab"), start + dt.timedelta(rng.randrange(90)), rng.randrange(6)
        days = [first + dt.timedelta(i) for i in range(n + 1)]
        files.append((city, f"full_{days[0]}_{days[-1]}.json" if n else f"{first}.json"))
        expected |= {(city, d) for d in days}
    found = [tuple(r) for r in days_of_files(spark.createDataFrame(files + files[:20], "city string, file_name string")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_numbers_keep_the_text_of_the_body(spark, tmp_path):
    cells = {
        "1e3": "1e3", "1.50": "1.50", "-0.0": "-0.0", "10000000000000000000000": "10000000000000000000000", "[1.50, 2]": "[1.50,2]",
        '{"a": [1.0, "2.0"]}': '{"a":[1.0,"2.0"]}', '"7.0"': "7.0", r'"say \"1.0\", 2"': 'say "1.0", 2', "NaN": "", "null": "", "true": "true",
    }
    dates = [str(dt.date(2025, 1, 1) + dt.timedelta(i)) for i in range(len(cells) + 1)]
    body = f'{{"latitude": 1.0, "daily": {{"time": {json.dumps(dates)}, "{METRICS[0]}": [{", ".join(cells)}]}}}}'
    root = write_tables(spark, f"{tmp_path}/tables", ["Alpha"], [landed("weather", "alpha", "full_x.json", body)])
    rows = q.weather_text_view(spark, root).orderBy("pos").collect()
    assert [r[METRICS[0]] for r in rows] == [*cells.values(), ""]
    assert {r[METRICS[1]] for r in rows} == {""}


def test_single_days_are_read_from_their_folder(spark, root, tmp_path):
    stores = f"{tmp_path}/stores"
    q.backfill_combined(spark, root, stores, DAY, NEXT)
    for job, more in ((q.city_day_lookup, {"city": "alpha"}), (q.partition_preview, {})):
        computed, stored = job(spark, root, day=DAY, **more), job(spark, root, day=DAY, stores=stores, **more)
        assert stored.collect() == computed.collect() and stored.count() == 1
        assert all(re.search(f"/combined/time={DAY}/", f) for f in stored.inputFiles())
        assert job(spark, root, day="2024-01-01", stores=stores, **more).collect() == []
    assert [r[c] for r in q.city_day_lookup(spark, root, "alpha", DAY, stores).collect() for c in COMPONENTS] == [1.0] * 5 + [2.0] + [1.0] * 2

"""Release check, trends, episodes and backfill status on made-up city-days, beside plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from airweave.operators import coverage, release
from airweave.operators.episodes import regional_episodes
from airweave.operators.trends import WEATHER, weather_adjusted_trend

START = dt.date(2025, 1, 1)


def _day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_impossible_values_are_listed_and_bounds_are_possible(spark):
    fine = dict.fromkeys([*release.POSSIBLE, "temperature_2m_min", "temperature_2m_max"], 1.0)
    days = {
        "fine": fine | {"cloudcover_mean": 100.0, "winddirection_10m_dominant": 360.0, "co": 0.0, "aqi_mode": 5.0},
        "unknown": dict.fromkeys(fine),
        "marked": fine | {"co": -9999.0, "nh3": None, "aqi_mode": 6.0, "cloudcover_mean": 100.5},
        "swapped": fine | {"temperature_2m_min": 3.0, "winddirection_10m_dominant": -1.0},
    }
    rows = [(city, START, *values.values()) for city, values in days.items()]
    schema = "city_name string, time date, " + ", ".join(f"{m} double" for m in fine)
    checked = release.with_impossible_values(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in release.impossible_values(checked).collect()} == {
        ("marked", START, "co", -9999.0),
        ("marked", START, "aqi_mode", 6.0),
        ("marked", START, "cloudcover_mean", 100.5),
        ("swapped", START, "temperature_2m_min", 3.0),
        ("swapped", START, "winddirection_10m_dominant", -1.0),
    }
    assert {r.city_name for r in checked.where("size(impossible) = 0").collect()} == {"fine", "unknown"}


def test_trend_without_the_part_of_the_weather(spark):
    """PM2.5 falls by 3 a year at equal weather, but the weather worsens it."""
    rng = random.Random(5)
    rows = []
    for n in range(0, 700, 3):
        heat, rain, gust, sun = (rng.uniform(0, 20) + n / 50, rng.uniform(0, 9), rng.uniform(5, 60), rng.uniform(1, 30))
        level = 90 - 3 * n / 365.25 + 2 * heat - rain + 0.5 * gust - 0.1 * sun
        rows += [("a", _day(n), level, heat, rain, gust, sun), ("dry", _day(n), level, heat, 0.1, gust, sun)]
    rows += [("a", _day(1), -9999.0, 1.0, 1.0, 1.0, 1.0), ("a", _day(2), 5.0, None, 1.0, 1.0, 1.0), ("once", _day(0), 5.0, 1.0, 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "city_name string, time date, pm2_5 double, " + ", ".join(f"{m} double" for m in WEATHER))
    found = {r.city_name: (r.days, r.raw_trend, r.adjusted_trend) for r in weather_adjusted_trend(table).collect()}
    years = [(r[1] - START).days / 365.25 for r in rows if r[0] == "dry"]
    raw = np.polyfit(years, [r[2] for r in rows if r[0] == "dry"], 1)[0]
    assert found["a"] == (234, pytest.approx(raw), pytest.approx(-3.0))
    assert found["dry"] == (234, pytest.approx(raw), None)
    assert found["once"] == (1, None, None)


def _km(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(half))


def test_episodes_match_a_search_over_all_links(spark):
    rng = random.Random(11)
    places = {f"c{i}": (rng.uniform(40, 50), rng.uniform(0, 15)) for i in range(12)} | {"lost": (None, 3.0)}
    people = {c: None if c == "c3" else 10 * i for i, c in enumerate(places)}
    cities = spark.createDataFrame([(c, *p) for c, p in places.items()], "slug string, latitude double, longitude double")
    rows = [(c, _day(n), rng.choice([1, 2, 3, 3, 3, 4, 5, None]), rng.choice([None, 10.0 * n])) for c in places for n in range(60)]
    daily = spark.createDataFrame([(*r, people[r[0]]) for r in rows], "city_name string, time date, aqi_mode bigint, pm2_5 double, population bigint")

    left = {(day, city): pm for city, day, aqi, pm in rows if aqi in (4, 5)}
    poor, expected = dict(left), set()
    near = {(a, b) for a in places for b in places if a == b or "lost" not in (a, b) and _km(places[a], places[b]) <= 300}
    while left:
        group = [min(left)]
        del left[group[0]]
        for day, city in group:
            linked = [k for k in left if abs((k[0] - day).days) <= 1 and (city, k[1]) in near]
            group += linked
            for k in linked:
                del left[k]
        members = {c for _, c in group}
        known = [people[c] for c in members if people[c] is not None]
        levels = [poor[k] for k in group if poor[k] is not None]
        expected.add((*min(group), max(group)[0], len(members), len(group), sum(known) if known else None, max(levels, default=None)))
    found = [tuple(r) for r in regional_episodes(daily, cities).collect()]
    assert len(found) == len(expected) > 20
    assert set(found) == expected
    assert regional_episodes(daily.limit(0), cities).count() == 0


def test_backfill_status_needs_a_file_of_both_feeds(spark):
    states = {
        ("written", "written", "written"): "written",
        ("written", "missing", "missing"): "missing",
        ("empty", "missing", "missing"): "missing",
        ("written", "empty", "missing"): "empty",
        ("empty", "empty", "missing"): "empty",
    }
    rows = [(str(i), START, *state) for i, state in enumerate(states)]
    table = spark.createDataFrame(rows, "city_name string, day date, pollution string, weather string, combined string")
    assert [r.status for r in coverage.backfill_status(table).orderBy("city_name").collect()] == list(states.values())

"""Reports on gaps, retries, freshness and surroundings against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from airweave.operators.regions import pollution_rose
from airweave.plans import queries as q
from tests import brute
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]
DAY = dt.timedelta(days=1)
KEYS = ["city_name", "time"]


def _days(df: pd.DataFrame) -> set[tuple]:
    return set(zip(df["city_name"], df["time"], strict=True))


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir) -> str:
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def daily(root) -> dict[str, pd.DataFrame]:
    return {"pollution": brute.pollution_daily(root), "weather": brute.weather_daily(root)}


def test_history_gap_requests(spark, root, daily):
    first, last = dt.date(2023, 1, 1), dt.date(2025, 6, 5)
    rows = []
    for city, place in brute.listed(root).items():
        for feed, table in daily.items():
            have = {t for c, t in _days(table) if c == city}
            gap, day = None, first
            while day <= last + DAY:
                if day <= last and day not in have:
                    gap = gap or day
                elif gap:
                    end = day - DAY
                    start = int(dt.datetime(gap.year, gap.month, gap.day, tzinfo=dt.timezone.utc).timestamp())
                    n = (day - gap).days
                    rows.append((city, feed, gap, end, n, f"full_{gap}_{end}", start, start + n * 86400, place["latitude"], place["longitude"]))
                    gap = None
                day += DAY
    actual = q.history_gap_requests(spark, root)
    assert_same_rows(actual.toPandas(), pd.DataFrame(rows, columns=actual.columns), ["city_name", "feed", "first_day"])
    assert q.history_gap_requests(spark, root, "2025-02-09", "2025-02-01").isEmpty()


def test_weather_gap_days(spark, root, daily):
    p, w = _days(daily["pollution"]), _days(daily["weather"])
    rows = [(*k, "weather") for k in p - w] + [(*k, "pollution") for k in w - p]
    assert_same_rows(q.weather_gap_days(spark, root).toPandas(), pd.DataFrame(rows, columns=[*KEYS, "missing"]), KEYS)


def test_city_day_freshness(spark, root):
    fetched = {"pollution": {}, "weather": {}}
    for feed, rows in (("pollution", brute.pollution_groups(root)), ("weather", brute.weather_rows(root))):
        for r in rows:
            key = (r["city_name"], r["time"])
            if r["city_name"] in brute.listed(root):
                fetched[feed][key] = max(fetched[feed].get(key, r["fetched_at"]), r["fetched_at"])
    now = max(brute.table(root, f"{f}_raw")["fetched_at"].max() for f in fetched)
    rows = []
    for key in _days(brute.table(root, "stored_combined")):
        both = [fetched[f].get(key) for f in ("pollution", "weather")]
        newest = max((t for t in both if t is not None), default=None)
        rows.append((*key, *both, newest, None if newest is None else (now.date() - newest.date()).days))
    actual = q.city_day_freshness(spark, root)
    assert_same_rows(actual.toPandas(), pd.DataFrame(rows, columns=actual.columns, dtype=object), KEYS)


def test_fetch_retry_queue(spark, root):
    attempts = defaultdict(set)
    for feed in ("pollution", "weather"):
        for r in brute.table(root, f"{feed}_raw").to_dict("records"):
            doc = brute.parse_object(r["body"]) if r["n_bytes"] else None
            failed = doc is not None and (
                (doc.get("cod") is not None and doc.get("list") is None) if feed == "pollution" else doc.get("error") is True
            )
            attempts[feed, r["city"], r["file_name"]].add((r["fetched_at"], 1, "error" if failed else ""))
    for r in brute.table(root, "fetch_failures").to_dict("records"):
        attempts[r["feed"], r["city"], r["file_name"]].add((r["failed_at"], 0, "connection"))
    rows = []
    for (feed, city, name), tried in attempts.items():
        at, _, reason = max(tried)
        if reason and name.endswith(".json") and city in brute.listed(root):
            rows.append((feed, city, name[:-5], reason, len(tried), at))
    assert rows
    actual = q.fetch_retry_queue(spark, root)
    assert_same_rows(actual.toPandas(), pd.DataFrame(rows, columns=actual.columns), ["feed", "city_name", "batch"])


def test_daytime_vs_allday_means(spark, root):
    best = {}
    for g in brute.pollution_groups(root):
        key = (g["city_name"], g["time"])
        if key not in best or (g["fetched_at"], g["batch"]) > (best[key]["fetched_at"], best[key]["batch"]):
            best[key] = g
    of_day = defaultdict(list)
    for r in brute.readings(root):
        if r["timestamp"]:
            of_day[r["city_name"], r["batch"], r["timestamp"].date()].append(r)
    rows = []
    for (city, day), g in best.items():
        row = {"city_name": city, "time": day}
        for c in brute.COMPONENTS:
            values = [r[c] for r in of_day[city, g["batch"], day] if r[c] is not None]
            row |= {c: g[c], f"{c}_allday": brute._round3(sum(values) / len(values)) if values else None}
        rows.append(row)
    assert_same_rows(q.daytime_vs_allday_means(spark, root).toPandas(), pd.DataFrame(rows), KEYS)


def test_regional_excess_pm25(spark, root, daily):
    places = {s: (r["latitude"], r["longitude"]) for s, r in brute.listed(root).items()}
    places = {s: p for s, p in places.items() if not any(x is None or math.isnan(x) for x in p)}
    points = {s: np.array([math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)])
              for s, (a, b) in ((s, map(math.radians, p)) for s, p in places.items())}
    near = {a: {b for b in points if a != b and 2 * 6371 * math.asin(min(1, np.linalg.norm(points[a] - points[b]) / 2)) <= 500} for a in points}
    levels = defaultdict(dict)
    for r in daily["pollution"].dropna(subset="pm2_5").to_dict("records"):
        if r["city_name"] in places:
            levels[r["time"]][r["city_name"]] = r["pm2_5"]
    rows = []
    for day, of_day in levels.items():
        for city, level in of_day.items():
            around = [of_day[c] for c in near[city] & of_day.keys()]
            mean = sum(around) / len(around) if around else None
            rows.append((city, day, level, len(around), mean, None if mean is None else level - mean))
    actual = q.regional_excess_pm25(spark, root)
    assert_same_rows(actual.toPandas(), pd.DataFrame(rows, columns=actual.columns, dtype=object), KEYS, tol=1e-6)


def test_pollution_rose_sectors(spark):
    winds = [0.0, 22.4, 22.5, 337.5, 360.0, 180.0, 361.0, -1.0, None]
    rows = [("a", w, float(i), None) for i, w in enumerate(winds)]
    df = spark.createDataFrame(rows, "city_name string, winddirection_10m_dominant double, pm2_5 double, no2 double")
    found = {r.sector: (r.days, r.pm2_5, r.no2) for r in pollution_rose(df).collect()}
    assert found == {"N": (4, 2.0, None), "NE": (1, 2.0, None), "S": (1, 5.0, None)}


def test_pollution_rose_counts_every_day_with_wind(spark, root):
    wind = pd.to_numeric(brute.combined(root)["winddirection_10m_dominant"])
    assert q.pollution_rose(spark, root).toPandas()["days"].sum() == wind.between(0, 360).sum()

"""Reports over daily and hourly tables, on made-up random rows, beside plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import correlation, fmean, pstdev

import pytest

from airweave.operators import analytics as A
from airweave.operators import hourly as H

DAY = dt.timedelta(days=1)
MEASURES = ["pm2_5", "pm10", "no2", "o3", "precipitation_sum", "windgusts_10m_max", "temperature_2m_mean", "temperature_2m_min"]


def _rows() -> list[dict]:
    rng = random.Random(3)
    rows = []
    for i, city in enumerate("abcd"):
        for n in range(400):
            if rng.random() < 0.2:
                continue
            values = {m: None if rng.random() < 0.1 else float(rng.choice([0, rng.randint(1, 40)])) for m in MEASURES}
            if n == 200 and values["pm2_5"] is not None:
                values["pm2_5"] = 900.0
            aqi = rng.choice([None, 1, 2, 3, 4, 5])
            rows.append({"city_name": city, "time": dt.date(2024, 10, 1) + n * DAY, "aqi_mode": aqi, "population": [None, 0, 10, 30][i], **values})
    return rows


ROWS = _rows()


@pytest.fixture(scope="module")
def daily(spark):
    schema = "city_name string, time date, aqi_mode bigint, population bigint, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame([tuple(r.values()) for r in ROWS], schema).cache()


def mean(values):
    known = [v for v in values if v is not None]
    return fmean(known) if known else None


def grouped(key, rows=ROWS) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def known(*names: str) -> list[dict]:
    return [r for r in ROWS if all(r[n] is not None for n in names)]


def same(df, expected: dict[tuple, tuple], keys: int) -> None:
    """``df`` has exactly the ``expected`` rows, by its first ``keys`` columns."""
    rows = [tuple(r) for r in df.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows) == len(expected) > 0
    for key, values in expected.items():
        assert found[key] == tuple(pytest.approx(v) if isinstance(v, float) else v for v in values), key


def test_monthly_and_seasonal_means(daily):
    months = grouped(lambda r: (r["city_name"], r["time"].year, r["time"].month))
    same(A.monthly_city_means(daily), {k: (len(g), *[mean(r[m] for r in g) for m in ("pm2_5", "pm10", "no2", "o3")]) for k, g in months.items()}, 3)
    names = ["winter", "spring", "summer", "autumn"]
    seasons = grouped(lambda r: (r["city_name"], names[r["time"].month % 12 // 3]))
    same(A.seasonal_means(daily), {k: (len(g), *[mean(r[m] for r in g) for m in ("pm2_5", "o3", "no2")]) for k, g in seasons.items()}, 2)


def test_yearly_change_and_exceedances(daily):
    years = {k: mean(r["pm2_5"] for r in g) for k, g in grouped(lambda r: (r["city_name"], r["time"].year)).items()}
    before = {(c, y): years.get((c, y - 1)) for c, y in years}
    same(A.yearly_change(daily), {k: (v, before[k], None if before[k] is None else v - before[k]) for k, v in years.items()}, 2)
    expected = {}
    for k, g in grouped(lambda r: (r["city_name"], r["time"].year), known("pm2_5")).items():
        over = sum(r["pm2_5"] > 15 for r in g)
        expected[k] = (len(g), over, over / len(g))
    same(A.pm25_exceedance_days(daily), expected, 2)


def test_shares_of_classes_and_their_changes(daily):
    days = Counter(r["city_name"] for r in ROWS)
    counts = Counter((r["city_name"], r["aqi_mode"]) for r in ROWS)
    same(A.aqi_day_counts(daily), {k: (n, n / days[k[0]]) for k, n in counts.items()}, 2)
    rated = {(r["city_name"], r["time"]): r["aqi_mode"] for r in known("aqi_mode")}
    steps = Counter((c, aqi, rated[c, t + DAY]) for (c, t), aqi in rated.items() if (c, t + DAY) in rated)
    same(A.aqi_transitions(daily), {k: (n,) for k, n in steps.items()}, 3)


def test_rollup_levels(daily):
    expected = {}
    for level, parts in {"month": 3, "year": 2, "city": 1, "all": 0}.items():
        for k, g in grouped(lambda r: (r["city_name"], r["time"].year, r["time"].month)[:parts]).items():
            values = [r["pm10"] for r in g]
            expected[level, *k, *[None] * (3 - parts)] = (len(g), mean(values), max(v for v in values if v is not None))
    same(A.pm_rollup(daily), expected, 4)


def test_ranks_and_rolling_means(daily):
    means = {c: (mean(r["pm2_5"] for r in g), len(g)) for (c,), g in grouped(lambda r: (r["city_name"],), known("pm2_5")).items()}
    best = sorted(means, key=lambda c: (-means[c][0], c))[:3]
    same(A.city_pm25_top(daily, 3), {(i, c): means[c] for i, c in enumerate(best, 1)}, 2)
    ranks = {}
    for (day,), g in grouped(lambda r: (r["time"],), known("pm2_5")).items():
        ranks |= {(r["city_name"], day): (1 + sum(o["pm2_5"] > r["pm2_5"] for o in g), len(g)) for r in g}
    same(A.daily_city_rank(daily), ranks, 2)
    level = {(r["city_name"], r["time"]): r["pm2_5"] for r in ROWS}
    week = {k: [v for n in range(7) if (v := level.get((k[0], k[1] - n * DAY))) is not None] for k in level}
    same(A.rolling_pm25_7day(daily), {k: (mean(v), len(v)) for k, v in week.items()}, 2)


def test_outstanding_days_and_population_weights(daily):
    expected = {}
    for (c,), g in grouped(lambda r: (r["city_name"],), known("pm2_5")).items():
        mu, sigma = fmean(r["pm2_5"] for r in g), pstdev(r["pm2_5"] for r in g)
        expected |= {(c, r["time"]): (r["pm2_5"], mu, sigma, (r["pm2_5"] - mu) / sigma) for r in g if r["pm2_5"] > mu + 3 * sigma}
    same(A.anomaly_days(daily), expected, 2)
    weighted = {}
    for k, g in grouped(lambda r: (r["time"],), [r for r in known("pm2_5") if r["population"]]).items():
        people = sum(r["population"] for r in g)
        weighted[k] = (sum(r["population"] * r["pm2_5"] for r in g) / people, len(g), people)
    same(A.population_weighted_pm25(daily), weighted, 1)


def test_gaps_are_filled_between_measured_days(daily):
    expected = {}
    for (c,), g in grouped(lambda r: (r["city_name"],), known("pm2_5")).items():
        for r, after in zip(g, [*g[1:], None]):
            expected[c, r["time"]] = (r["pm2_5"], False)
            span = (after["time"] - r["time"]).days if after else 1
            for n in range(1, span):
                expected[c, r["time"] + n * DAY] = (r["pm2_5"] + (after["pm2_5"] - r["pm2_5"]) * n / span, True)
    same(A.gap_filled_pm25(daily), expected, 2)


def test_weather_beside_pollution(daily):
    expected = {}
    for k, g in grouped(lambda r: (r["city_name"],)).items():
        expected[k] = ()
        for m in ("windgusts_10m_max", "precipitation_sum"):
            pairs = [(r["pm2_5"], r[m]) for r in g if r["pm2_5"] is not None and r[m] is not None]
            expected[k] += (len(pairs), correlation(*zip(*pairs)))
    same(A.weather_pollution_correlation(daily), expected, 1)
    rain = grouped(lambda r: (r["city_name"], r["precipitation_sum"] > 0), known("pm10", "precipitation_sum"))
    same(A.wet_dry_pm10(daily), {k: (len(g), mean(r["pm10"] for r in g)) for k, g in rain.items()}, 2)


def test_hourly_reports(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 3, 1)
    rows = [
        (c, start + dt.timedelta(hours=h), *[None if rng.random() < 0.1 else float(rng.randint(0, 9)) for _ in range(3)])
        for c in "ab"
        for h in range(240)
        if rng.random() < 0.5
    ]
    hourly = spark.createDataFrame(rows, "city_name string, timestamp timestamp, no2 double, pm10 double, pm2_5 double").cache()
    profile, peaks, hours, levels = defaultdict(list), defaultdict(list), defaultdict(set), defaultdict(list)
    for c, t, no2, pm10, pm2_5 in rows:
        hours[c, t.date()].add(t.hour)
        if no2 is not None:
            profile[c, t.hour].append(no2)
        if pm10 is not None:
            peaks[c, t.date()].append((-pm10, t.hour))
        if pm2_5 is not None:
            levels[c,].append(pm2_5)
    same(H.hourly_no2_profile(hourly), {k: (len(v), fmean(v)) for k, v in profile.items()}, 2)
    same(H.daily_peak_hour(hourly), {k: (-min(v)[0], min(v)[1], len(v)) for k, v in peaks.items()}, 2)
    same(H.reading_completeness(hourly), {k: (len(v), sum(h >= 6 for h in v), len(v) / 24) for k, v in hours.items()}, 2)
    gaps = {(a[0], a[1]): (b[1], n) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and (n := (b[1] - a[1]).total_seconds() // 3600 - 1) >= 3}
    same(H.sensor_outages(hourly), gaps, 2)
    for city, n, *found in H.approx_pm25_percentiles(hourly).collect():
        own = sorted(levels[city,])
        assert n == len(own)
        for p, value in zip((0.5, 0.9, 0.99), found):
            assert sum(v < value for v in own) <= p * n + 1 and sum(v <= value for v in own) >= p * n - 1

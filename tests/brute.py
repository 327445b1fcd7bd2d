"""Brute-force versions of the core tables, in plain Python, for the tests.

Each table is recomputed row by row with the standard ``json`` module from the
Parquet files, independently of the Spark code, so the two can be compared.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

COMPONENTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
METRICS = [
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "precipitation_sum",
    "snowfall_sum",
    "cloudcover_mean",
    "windgusts_10m_max",
    "winddirection_10m_dominant",
    "shortwave_radiation_sum",
    "et0_fao_evapotranspiration",
]
LIMIT = 9223372036
NUMERIC_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
ISO_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def slug(name: str) -> str:
    return name.lower().replace(" ", "_")


def listed(root: str) -> dict[str, dict]:
    """Slug -> row of the smallest name with that slug."""
    out: dict[str, dict] = {}
    for row in table(root, "city_list").to_dict("records"):
        s = slug(row["name"])
        if s not in out or row["name"] < out[s]["name"]:
            out[s] = row
    return out


def parse_object(body: str):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and NUMERIC_TEXT.match(v):
        x = float(v)
    else:
        return None
    return None if math.isnan(x) else x


def integer(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


def iso_day(v):
    if not isinstance(v, str) or not ISO_DAY.match(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def newest_versions(raw: pd.DataFrame) -> list[dict]:
    """The newest row of every (city, file_name), identical copies once."""
    best: dict[tuple, dict] = {}
    for row in raw.to_dict("records"):
        key = (row["city"], row["file_name"])
        if key not in best or row["fetched_at"] > best[key]["fetched_at"]:
            best[key] = row
    return list(best.values())


def readings(root: str) -> list[dict]:
    out = []
    for row in newest_versions(table(root, "pollution_raw")):
        if not row["file_name"].endswith(".json"):
            continue
        doc = parse_object(row["body"])
        if doc is None or not isinstance(doc.get("list"), list):
            continue
        coord = doc.get("coord") if isinstance(doc.get("coord"), dict) else {}
        for pos, e in enumerate(doc["list"]):
            e = e if isinstance(e, dict) else {}
            d = integer(e.get("dt"))
            main = e.get("main") if isinstance(e.get("main"), dict) else {}
            comps = e.get("components") if isinstance(e.get("components"), dict) else {}
            ts = None
            if d is not None and -LIMIT <= d <= LIMIT:
                ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=d)
            rec = {
                "city_name": row["city"],
                "batch": row["file_name"][:-5],
                "fetched_at": row["fetched_at"],
                "pos": pos,
                "lon": number(coord.get("lon")),
                "lat": number(coord.get("lat")),
                "dt": d,
                "aqi": integer(main.get("aqi")),
                "timestamp": ts,
            }
            for c in COMPONENTS:
                rec[c] = number(comps.get(c))
            out.append(rec)
    return out


def _round3(x):
    if x is None:
        return None
    r = float(np.rint(x * 1000.0) / 1000.0)
    return 0.0 if r == 0 else r


def _summary(rows: list[dict]) -> dict:
    out = {}
    for c in COMPONENTS:
        vals = [r[c] for r in rows if r[c] is not None]
        out[c] = _round3(sum(vals) / len(vals)) if vals else None
    aqis = Counter(r["aqi"] for r in rows if r["aqi"] is not None)
    if aqis:
        top = max(aqis.values())
        out["aqi_mode"] = min(a for a, n in aqis.items() if n == top)
    else:
        out["aqi_mode"] = None
    out["lat"] = rows[0]["lat"]
    out["lon"] = rows[0]["lon"]
    return out


def pollution_groups(root: str) -> list[dict]:
    """Per newest file and UTC date of its daytime readings (hours 6 to 23)."""
    cities = listed(root)
    groups: dict[tuple, list] = defaultdict(list)
    for r in readings(root):
        ts = r["timestamp"]
        if ts is None or not 6 <= ts.hour <= 23 or r["city_name"] not in cities:
            continue
        groups[(r["city_name"], r["batch"], r["fetched_at"], ts.date())].append(r)
    out = []
    for (city, batch, fetched, day), rows in groups.items():
        rec = _summary(rows)
        rec.update(city_name=city, batch=batch, fetched_at=fetched, time=day, population=cities[city]["population"])
        out.append(rec)
    return out


def pollution_daily(root: str) -> pd.DataFrame:
    best: dict[tuple, dict] = {}
    for g in pollution_groups(root):
        key = (g["city_name"], g["time"])
        if key not in best or (g["fetched_at"], g["batch"]) > (best[key]["fetched_at"], best[key]["batch"]):
            best[key] = g
    cols = COMPONENTS + ["aqi_mode", "lat", "lon", "time", "city_name", "population"]
    return pd.DataFrame([{c: g[c] for c in cols} for g in best.values()], columns=cols)


def weather_rows(root: str) -> list[dict]:
    out = []
    for row in newest_versions(table(root, "weather_raw")):
        if not row["file_name"].endswith(".json"):
            continue
        doc = parse_object(row["body"])
        if doc is None or not isinstance(doc.get("daily"), dict):
            continue
        daily = doc["daily"]
        times = daily.get("time")
        if not isinstance(times, list):
            continue
        for pos, t in enumerate(times):
            rec = {
                "city_name": row["city"],
                "batch": row["file_name"][:-5],
                "fetched_at": row["fetched_at"],
                "pos": pos,
                "time": iso_day(t),
                "lat": number(doc.get("latitude")),
                "lon": number(doc.get("longitude")),
            }
            for m in METRICS:
                arr = daily.get(m)
                v = arr[pos] if isinstance(arr, list) and pos < len(arr) else None
                rec[m] = None if isinstance(v, (list, dict)) else number(v)
            out.append(rec)
    return out


def weather_daily(root: str) -> pd.DataFrame:
    cities = listed(root)
    best: dict[tuple, dict] = {}
    for r in weather_rows(root):
        if r["time"] is None or r["city_name"] not in cities:
            continue
        key = (r["city_name"], r["time"])
        rank = (r["fetched_at"], r["batch"], -r["pos"])
        if key not in best or rank > best[key]["_rank"]:
            best[key] = dict(r, _rank=rank, population=cities[r["city_name"]]["population"])
    cols = ["time"] + METRICS + ["lat", "lon", "city_name", "population"]
    return pd.DataFrame([{c: r[c] for c in cols} for r in best.values()], columns=cols)


def combined(root: str) -> pd.DataFrame:
    p = pollution_daily(root)
    w = weather_daily(root).drop(columns=["lat", "lon", "population"])
    return p.merge(w, on=["city_name", "time"], how="inner")

"""Importing files written by hand: odd names, drifting types and malformed records, all made up."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from airweave.columns import METRICS
from airweave.plans import imports, queries
from airweave.session import configure
from tests.landed import pollution_body, weather_body


def _file(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_raw_files_come_in_as_they_are(spark, tmp_path):
    bodies = {
        "pollution/_blank /2025-01-01.json": b'\r\n {"list": []}\n ',
        "pollution/café 50%25/_first.json": b"{}",
        "weather/a/.hidden.json": "é".encode(),
        "weather/a/empty.json": b"",
        "weather/a/latin1.json": b"caf\xe9",
    }
    others = ["weather/a/notes.txt", "weather/a/2025-01-01.JSON", "weather/a/b/deeper.json", "weather/higher.json"]
    for name in [*bodies, *others]:
        _file(tmp_path / "tree" / name, bodies.get(name, b"{}"))
    landed = dt.datetime(2025, 3, 1, 12, 30, tzinfo=dt.timezone.utc).timestamp()
    os.utime(tmp_path / "tree/weather/a/.hidden.json", (landed, landed))
    found = {f"{r.feed}/{r.city}/{r.file_name}": r for r in imports.import_raw_files(spark, str(tmp_path / "tree"), str(tmp_path / "tables")).collect()}
    assert {k: (r.n_bytes, r.body) for k, r in found.items()} == {k: (len(b), b.decode(errors="replace")) for k, b in bodies.items()}
    assert found["weather/a/.hidden.json"].fetched_at.timestamp() == landed


def test_imported_files_feed_the_backfill(spark, tmp_path):
    for day in ("2025-01-01", "2025-01-02"):
        _file(tmp_path / f"tree/pollution/alpha/{day}.json", pollution_body(day).encode())
        _file(tmp_path / f"tree/weather/alpha/{day}.json", weather_body(day).encode())
    _file(tmp_path / "cities.csv", b"name,latitude,longitude,population\nAlpha,48.0,2.0,\n")
    tables = str(tmp_path / "tables")
    imports.import_city_list(spark, str(tmp_path / "cities.csv"), tables)
    for _ in range(2):
        imports.import_raw_files(spark, str(tmp_path / "tree"), tables)
    rows = queries.backfill_combined(spark, tables).orderBy("time").collect()
    assert [(r.city_name, str(r.time), r.pm2_5) for r in rows] == [("alpha", "2025-01-01", 10.0), ("alpha", "2025-01-02", 10.0)]


def test_types_that_drift_between_parquet_files(spark, tmp_path):
    configure(spark)
    tree, metric = tmp_path / "tree", METRICS[0]
    files = {
        "a/1.parquet": {"city_name": ["a"], "time": ["2025-01-01"], metric: ["1.5"], "population": [7.0], "__index_level_0__": [3]},
        "a/_2.parquet": {"city_name": ["a"], "time": ["2025-01-02"], metric: [""], "population": [float("nan")]},
        "b/3.parquet": {"time": [dt.date(2025, 1, 1)] * 2, "city_name": ["b"] * 2, metric: [4, 5], "aqi_mode": [2, None]},
        "b/text.parquet": {"city_name": ["b"], "time": ["2025-01-03"], metric: ["mild"]},
    }
    for name, columns in files.items():
        (tree / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), tree / name)
    _file(tree / "b/cut.parquet", (tree / "a/1.parquet").read_bytes()[:-50])
    _file(tree / "notes.txt", b"")
    for _ in range(2):
        rows = imports.import_combined_files(spark, str(tree), str(tmp_path / "tables")).collect()
        found = sorted((r.city_name, str(r.time), r[metric] or 0, r.population, r.aqi_mode or 0) for r in rows)
        assert found == [
            ("a", "2025-01-01", 1.5, 7, 0), ("a", "2025-01-02", 0, None, 0), ("b", "2025-01-01", 4.0, None, 2), ("b", "2025-01-01", 5.0, None, 0)
        ]
    skipped = {r.skipped_file: r.reason for r in spark.read.parquet(str(tmp_path / "tables/skipped_files")).collect()}
    assert set(skipped) == {"b/text.parquet", "b/cut.parquet", "notes.txt"} and "mild" in skipped["b/text.parquet"]


def test_malformed_city_records_are_set_aside(spark, tmp_path):
    names = ["Plain", " outer  blanks ", "Comma, City", 'The "Old" Town', "Two\r\nLines\nMore", "NA", "null", "", "#1", "Šíwo\\"]
    quoted = lambda n: '"' + n.replace('"', '""') + '"' if n == "" or set(n) & set(',"\r\n') else n
    good = [f"{quoted(n)},{i}.5,,{i}" for i, n in enumerate(names)]
    bad = ["Five,1,2,3,4", '"Far, North",north,2,3', "Many,1,2,lots", "Short,1"]
    lines = [x for pair in zip(good, bad) for x in pair] + good[len(bad) :]
    _file(tmp_path / "cities.csv", "\n".join(["name,latitude,longitude,population", *lines, ""]).encode())
    rows = imports.import_city_list(spark, str(tmp_path / "cities.csv"), str(tmp_path / "tables")).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [(n, i + 0.5, None, i) for i, n in enumerate(names)]
    rejected = {r.record.strip(): r.reason for r in spark.read.parquet(str(tmp_path / "tables/rejected_cities")).collect()}
    assert rejected == dict(zip(bad, ["more than 4 fields", "latitude is not a number", "population is not a number", "not 4 fields"]))

"""Each landed file once, in its newest version; the files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from airweave.operators import raw
from airweave.operators.cities import bounded_broadcast
from airweave.plans import queries as q
from airweave.sources.tables import raw_table
from tests.landed import FETCHED, landed, pollution_body, write_tables

DAY = "2025-07-15"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    later = FETCHED + dt.timedelta(hours=1)
    files = [
        landed("pollution", "a", f"{DAY}.json", pollution_body(DAY, 1.0)),
        landed("pollution", "a", f"{DAY}.json", pollution_body(DAY, 2.0), later),
        landed("pollution", "a", f"{DAY}.json", pollution_body(DAY, 2.0), later),
        landed("pollution", "b", f"{DAY}.json", "{", later),
        landed("pollution", "b", f"{DAY}.json", pollution_body(DAY, 3.0)),
        landed("pollution", "c", f"{DAY}.json", pollution_body(DAY, 4.0)),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("tables") / "t"), ["A"], files)


@pytest.mark.parametrize("limit", [100, 0])
def test_each_file_is_there_once(spark, root, monkeypatch, limit):
    monkeypatch.setattr(raw, "bounded_broadcast", lambda replaced: bounded_broadcast(replaced, limit))
    newest = raw.newest_landed(raw_table(spark, root, "pollution"))
    assert newest.columns == ["city", "file_name", "fetched_at", "n_bytes", "body"]
    hours = [(r.city, r.fetched_at.hour - FETCHED.hour, r.body == "{") for r in newest.orderBy("city").collect()]
    assert hours == [("a", 1, False), ("b", 1, True), ("c", 0, False)]


def test_readings_are_not_shuffled(spark, root, capsys):
    readings = q.pollution_readings(spark, root)
    assert {(r.city_name, r.pm2_5) for r in readings.collect()} == {("a", 2.0), ("c", 4.0)}
    readings.explain()
    plan = capsys.readouterr().out.splitlines()
    moved = [below for line, below in zip(plan, plan[1:], strict=False) if "Exchange hashpartitioning" in line]
    assert moved and not any("body" in rows or "dt#" in rows for rows in moved)

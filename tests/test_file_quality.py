"""Reports on the quality of landed files; all files are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from airweave.operators import quality as Q
from tests.landed import FETCHED, landed, pollution_body, weather_body, write_tables

NOON = 1740830400  # 2025-03-01 12:00 UTC


def _list(*readings: dict, **top) -> str:
    return json.dumps({"list": list(readings)} | top)


def _reading(time, aqi=1, **cells) -> dict:
    return {"dt": time, "main": {"aqi": aqi}, "components": cells}


MALFORMED = _list(
    _reading(NOON, co=-1.0, no="2.5", no2="n/a"),
    _reading(NOON, aqi=None, pm10=None),
    _reading("soon", pm1=None),
    _reading(None, co="-3"),
    _reading(10**17),
    _reading(NOON),
    coord=None,
)
UNEVEN = json.dumps(
    {
        "daily": {
            "time": ["2025-03-01", "2025-03-02"],
            "snowfall_sum": [1.5, "2", None],
            "cloudcover_mean": 7,
            "precipitation_sum": [[1, 2], float("nan")],
        }
    }
)


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    newer = FETCHED + dt.timedelta(days=1)
    files = [
        landed("pollution", "a", "2025-03-01.json", MALFORMED, newer),
        landed("pollution", "a", "2025-03-01.json", MALFORMED, newer),
        landed("pollution", "a", "2025-03-01.json", pollution_body("2025-03-01")),
        landed("pollution", "a", "2025-03-02.json", pollution_body("2025-03-02", hours=range(3))),
        landed("pollution", "a", "2025-03-03.json", _list()),
        landed("pollution", "a", "2025-03-04.json", _list(), FETCHED),
        landed("pollution", "a", "2025-03-04.json", "{", newer),
        landed("weather", "a", "2025-03-01.json", UNEVEN, newer),
        landed("weather", "a", "2025-03-01.json", UNEVEN, newer),
        landed("weather", "a", "2025-03-01.json", weather_body("2025-03-01")),
        landed("weather", "a", "2025-03-02.json", json.dumps({"daily": {"time": ["2025-03-02"], "snowfall_sum": [0]}})),
        landed("weather", "a", "2025-03-03.json", json.dumps({"daily": {"time": ["March"]}})),
        landed("weather", "a", "2025-03-04.json", json.dumps({"daily": {"time": []}})),
    ]
    root = write_tables(spark, str(tmp_path_factory.mktemp("files")), ["a"], files)
    return {feed: spark.read.parquet(f"{root}/{feed}_raw.parquet") for feed in ("pollution", "weather")}


def _rows(df, *names: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*names).collect())


def test_malformed_readings_are_counted_in_newest_files_once(raw):
    names = ["file_name", "readings", "bad_time", "null_aqi", "bad_cells", "negative_cells", "repeated_dt", "no_coord"]
    assert _rows(Q.reading_defects(raw["pollution"]), *names) == [
        ("2025-03-01.json", 6, 3, 1, 2, 2, 2, True),
        ("2025-03-02.json", 3, 0, 0, 0, 0, 0, False),
    ]


def test_files_without_a_row_have_a_reason(raw):
    assert _rows(Q.empty_payloads(raw["pollution"], raw["weather"]), "feed", "file_name", "reason") == [
        ("pollution", "2025-03-02.json", "no_daytime"),
        ("pollution", "2025-03-03.json", "no_readings"),
        ("weather", "2025-03-03.json", "no_dates"),
        ("weather", "2025-03-04.json", "no_dates"),
    ]


def test_kinds_of_weather_cells(raw):
    names = ["metric", "numbers", "texts", "nulls", "nans", "nested", "not_array", "missing"]
    assert _rows(Q.weather_cell_types(raw["weather"]), *names) == [
        ("cloudcover_mean", 0, 0, 0, 0, 0, 1, 2),
        ("precipitation_sum", 0, 0, 0, 1, 1, 0, 2),
        ("snowfall_sum", 2, 1, 1, 0, 0, 0, 1),
    ]


def test_arrays_of_another_length_than_the_dates(raw):
    assert _rows(Q.ragged_weather_files(raw["weather"]), "file_name", "metric", "time_len", "metric_len") == [
        ("2025-03-01.json", "snowfall_sum", 2, 3)
    ]


def test_no_parsed_document_is_shuffled(raw):
    for report in (
        Q.reading_defects(raw["pollution"]),
        Q.empty_payloads(raw["pollution"], raw["weather"]),
        Q.weather_cell_types(raw["weather"]),
        Q.ragged_weather_files(raw["weather"]),
    ):
        nodes, found = [report._jdf.queryExecution().executedPlan().initialPlan()], 0
        while nodes:
            node = nodes.pop()
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
            if "Exchange" in node.nodeName():
                found += 1
                assert "variant" not in node.schema().simpleString()
        assert found

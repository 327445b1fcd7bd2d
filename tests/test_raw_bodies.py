"""How landed bodies and their cells are judged, on made-up and partly broken bodies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from airweave.operators.pollution import _PLAIN_DOC, daytime, pollution_daily, pollution_readings, readings_of_versions, typed_readings
from airweave.operators.quality import weather_cell_types
from airweave.operators.raw import fits, parse_plain_body, triage, with_doc
from airweave.operators.weather import weather_text_view
from airweave.plans import queries as q
from airweave.session import configure
from tests.landed import landed, pollution_body, write_tables

RAW = "city string, file_name string, fetched_at timestamp, n_bytes long, body string"
GOOD = '{"list":[{"main":{"aqi":1},"components":{"co":1.5},"dt":1735732800}]}'


def _landed(spark, *bodies):
    configure(spark)
    day = dt.datetime(2025, 1, 2)
    return spark.createDataFrame([(f"c{i}", "2025-01-01.json", day, len(b), b) for i, b in enumerate(bodies)], RAW)


@pytest.mark.parametrize(
    ("body", "status"),
    [
        (GOOD, "ok"),
        (" \n" + GOOD + " \n" * 200, "ok"),
        (GOOD.replace('"co":1.5', '"co":1.5,"co":2'), "ok"),
        (GOOD.replace("1.5", "NaN"), "ok"),
        (GOOD + " " + GOOD, "corrupt"),
        (GOOD + "," + GOOD, "corrupt"),
        (GOOD + " junk }", "corrupt"),
        (GOOD + "]", "corrupt"),
        (GOOD[:-1], "corrupt"),
        (GOOD.replace('"', "'"), "corrupt"),
        (f"[{GOOD}]", "corrupt"),
        ("null", "corrupt"),
        ("5", "corrupt"),
        ("{}", "no_data"),
    ],
)
def test_a_body_is_one_json_object(spark, body, status):
    assert [r["status"] for r in triage(_landed(spark, body), "pollution").collect()] == [status]


def test_quoted_numbers_count_in_decimal_notation_only(spark):
    cells = {'"5"': 5.0, '"-1.5e1"': -15.0, '"5d"': None, '"0x1p3"': None, '"inf"': None, '"NaN"': None, "NaN": None, "2": 2.0, "true": None}
    raw = _landed(spark, *(GOOD.replace("1.5", c) for c in cells))
    found = {r["city_name"]: r["co"] for r in pollution_readings(raw).collect()}
    assert [found[f"c{i}"] for i in range(len(cells))] == list(cells.values())


def test_weather_cells_as_text_and_by_kind(spark):
    cells = '0.0, -5.0, 12, NaN, "NaN", null, [1,2], {"a": 1.0}, "é"'
    days = ", ".join(f'"2025-01-0{i}"' for i in range(1, 10))
    raw = _landed(spark, f'{{"daily": {{"time": [{days}], "snowfall_sum": [{cells}], "cloudcover_mean": 5}}}}')
    rows = sorted(weather_text_view(raw).collect(), key=lambda r: r["pos"])
    assert [r["snowfall_sum"] for r in rows] == ["0.0", "-5.0", "12", "", "NaN", "", "[1,2]", '{"a":1.0}', "é"]
    assert {r["cloudcover_mean"] for r in rows} == {""}
    kinds = {r["metric"]: tuple(r)[1:] for r in weather_cell_types(raw).collect()}
    assert kinds == {"snowfall_sum": (3, 2, 1, 1, 2, 0, 0), "cloudcover_mean": (0, 0, 0, 0, 0, 1, 0)}


def test_a_reading_is_unpacked_once(spark, tmp_path):
    """The hour filter must not look up the time again, nor the triage unpack the list."""
    raw = spark.createDataFrame([("c", "2025-01-01.json", 1, len(GOOD), GOOD)], "city string, file_name string, fetched_at long, n_bytes long, body string")
    readings = daytime(readings_of_versions(raw)).select("timestamp", "pm2_5")
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array<variant>") + plan.count("ArrayType(VariantType") == 1
    assert plan.count("$.dt") <= 2  # its kind and its value
    assert readings.count() == 1


@pytest.mark.parametrize(("items", "status"), [("[]", "no_data"), ("{}", "no_data"), ("7", "no_data"), ("null", "no_data"), ("[null]", "ok"), ("[[]]", "ok")])
def test_a_list_with_any_element_has_data(spark, items, status):
    body = f'{{"list":{items}}}'
    raw = spark.createDataFrame([("c", "2025-01-01.json", 1, len(body), body)], "city string, file_name string, fetched_at long, n_bytes long, body string")
    assert with_doc(raw, "pollution").first().status == status


def test_fields_of_odd_readings(spark):
    """Made-up readings: what can't be read in one of them leaves its other fields as they are."""
    items = '[null,3,{"dt":1735732800,"main":5,"components":{"co":{"a":1},"no":"1.5","o3":Infinity,"no2":"Infinity","pm10":true}},{"dt":"1735732800","main":{"aqi":"2"},"components":4},{"dt":7,"main":{"aqi":2}}]'
    body = f'{{"list":{items}}}'
    raw = spark.createDataFrame([("c", "2025-01-01.json", 1, len(body), body)], "city string, file_name string, fetched_at long, n_bytes long, body string")
    found = readings_of_versions(raw).orderBy("pos").select("dt", "aqi", "co", "no", "o3", "no2", "pm10").collect()
    none = (None,) * 7
    assert [tuple(r) for r in found] == [none, none, (1735732800, None, None, 1.5, float("inf"), None, None), none, (7, 2, *none[2:])]


def test_a_daily_report_summarises_only_its_columns(spark):
    raw = spark.createDataFrame([("c", "2025-01-01.json", 1, len(GOOD), GOOD)], "city string, file_name string, fetched_at long, n_bytes long, body string")
    cities = spark.createDataFrame([("c", 5)], "slug string, population long")
    plan = pollution_daily(raw, cities).select("city_name", "time", "pm2_5")._jdf.queryExecution().optimizedPlan().toString()
    assert "avg(pm2_5" in plan and "avg(nh3" not in plan


def test_a_daily_report_reads_only_its_values_from_the_bodies(spark, tmp_path):
    root = write_tables(spark, f"{tmp_path}/tables", ["alpha"], [landed("pollution", "alpha", "2025-01-01.json", pollution_body("2025-01-01"))])
    week = q.rolling_pm25_7day(spark, root)
    plan = week._jdf.queryExecution().optimizedPlan().toString()
    assert "StructField(pm2_5," in plan and "StructField(nh3," not in plan and "StructField(lon," not in plan
    assert [tuple(r) for r in week.collect()] == [("alpha", dt.date(2025, 1, 1), 10.0, 1)]


@pytest.mark.parametrize("values", [["pm2_5"], ["aqi"], ["lat", "nh3"], []])
def test_readings_with_few_values_are_the_same(spark, values):
    """Made-up bodies: of the documented shape, with odd values, of another shape, and not one JSON object."""
    reading = '{"dt":1735732800,"main":{"aqi":2},"components":{"pm2_5":"1.50","nh3":NaN}}'
    lists = [reading, f'{reading},{{"dt":"7","main":{{"aqi":"2"}},"components":{{"pm2_5":Infinity}}}}', f'3,{{"dt":7,"main":5,"components":4}},{reading}']
    bodies = [f'{{"coord":{{"lon":"1.5","lat":2}},"list":[{x}]}}' for x in lists]
    raw = _landed(spark, *bodies, f'{{"coord":[1,2],"list":[{reading}]}}', f"{bodies[0]} x")
    few = typed_readings(raw, values=values)
    assert set(few.columns) & {"pm2_5", "aqi", "lat", "nh3", "co"} == set(values)
    found, expected = (sorted(map(str, df.collect())) for df in (few, typed_readings(raw).select(*few.columns)))
    assert found == expected and len(found) == 7


def test_readings_without_the_map_are_the_same(spark):
    """Made-up bodies: of the documented shape, with odd values, of other shapes, and not one JSON object."""
    reading = '{"dt":1735732800,"main":{"aqi":2},"components":{"co":1.50,"no":"2.5","no2":1e-7,"o3":NaN,"nh3":null,"pm10":true,"so2":{"a":1}}}'
    lists = [
        reading,
        f'{{"dt":"7","main":null}},{reading},null',
        f'{{"dt":7,"dt":"8","main":{{"aqi":2.0}}}},{{"dt":8.5,"components":{{"co":"5d","no":" 7 ","no2":""}}}},{{"dt":99999999999999999999}}',
        f'3,{{"dt":7,"main":5,"components":4}},[],{reading}',
        '{"dt":7,"components":{"co":Infinity,"no":"Infinity","o3":-INF,"no2":"-INF"}}',
        '{"dt":7,"components":{"co":1e400,"no":-1e400,"no2":0.1234567890123456789,"o3":12345678901234567890123}}',
    ]
    bodies = [f'{{"coord":{{"lon":"1.5","lat":2}},"list":[{x}]}}' for x in lists]
    bodies += [f'{{"coord":[1,2],"list":[{reading}]}}', f"{bodies[0]} x", f"{bodies[0]},{{}}", f"[{bodies[0]}]"]
    rows = [(f"c{i}", "2025-01-01.json", 1, len(b), b) for i, b in enumerate(bodies)]
    raw = configure(spark).createDataFrame(rows, "city string, file_name string, fetched_at long, n_bytes long, body string")
    full = readings_of_versions(raw).drop("components", "landed")
    typed = typed_readings(raw).select(*full.columns)
    found, expected = (sorted(map(str, df.collect())) for df in (typed, full))
    assert found == expected and len(found) == 14


def test_summaries_read_quoted_numbers_without_unpacking_the_body(spark):
    """Most bodies hold a quoted number or a null, which must not send them the slow way."""
    body = '{"coord":{"lon":1,"lat":"2"},"list":[{"dt":"7","main":null,"components":{"co":"1.5","no":2}}]}'
    read = spark.createDataFrame([(body,), (f"{body},",), ('{"list":[5]}',)], "body string").select(parse_plain_body(F.col("body"), _PLAIN_DOC).alias("read"))
    assert [r[0] for r in read.select(fits(F.col("read"))).collect()] == [True, False, False]

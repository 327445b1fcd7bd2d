"""Reports on a few made-up city-days whose results can be read off."""

from __future__ import annotations

import datetime as dt

import pytest

from airweave.operators import analytics as A
from airweave.operators import coverage as C
from airweave.operators.requests import backfill_requests


def day(n: int) -> dt.date:
    return dt.date(2025, 3, n)


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def daily(spark):
    """City a: two streaks of equal length, a gap and a null class; city b: never poor."""
    a = [(1, 4, 30.0), (2, 5, 40.0), (3, 2, 40.0), (5, 4, 10.0), (6, 4, None), (7, None, 50.0), (9, 5, 5.0)]
    data = [("a", day(d), aqi, pm) for d, aqi, pm in a] + [("b", day(2), 3, 7.0)]
    return spark.createDataFrame(data, "city_name string, time date, aqi_mode bigint, pm2_5 double")


def test_longest_streak_is_the_earliest_of_equals(daily):
    found = rows(A.poor_air_streaks(daily).select("city_name", "longest", "start", "end"))
    assert found == {("a", 2, day(1), day(2)), ("b", 0, None, None)}


def test_worst_days_break_ties_by_date(daily):
    assert rows(A.worst_days_per_city(daily)) == {
        ("a", 1, day(7), 50.0, None),
        ("a", 2, day(2), 40.0, 5),
        ("a", 3, day(3), 40.0, 2),
        ("b", 1, day(2), 7.0, 3),
    }


def test_city_days_are_numbered_by_date(daily):
    numbered = [("a", day(d), i) for i, d in enumerate((1, 2, 3, 5, 6, 7, 9), 1)]
    assert rows(A.ordered_city_days(daily)) == {*numbered, ("b", day(2), 1)}


def test_days_of_both_feeds(spark, daily):
    weather = spark.createDataFrame([("a", day(2)), ("a", day(5)), ("a", day(8)), ("c", day(1))], "city_name string, time date")
    assert rows(C.ready_city_days(daily, weather)) == {("a", day(2)), ("a", day(5))}
    assert rows(C.common_dates(daily, weather)) == {
        ("a", 2, 5, 1, day(2), day(5)),
        ("b", 0, 1, 0, None, None),
        ("c", 0, 0, 1, None, None),
    }


def test_range_requests_end_after_the_last_day(spark):
    cities = spark.createDataFrame([("a", 1.0, 2.0)], "slug string, latitude double, longitude double")
    found = rows(backfill_requests(cities, "2025-03-01", "2025-03-02"))
    bounds = ("full_2025-03-01_2025-03-02", 1740787200, 1740787200 + 2 * 86400, 1.0, 2.0)
    assert found == {("a", "pollution", *bounds), ("a", "weather", *bounds)}

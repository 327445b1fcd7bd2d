"""Small folders of tables with landed files, made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from airweave.columns import COMPONENTS, METRICS
from airweave.streaming.state import LANDED_SCHEMA

FETCHED = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def pollution_body(day: str, pm2_5: float = 10.0, hours=range(24)) -> str:
    start = int(dt.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp())
    parts = {c: 1.0 for c in COMPONENTS} | {"pm2_5": pm2_5}
    items = [{"dt": start + 3600 * h, "main": {"aqi": 2}, "components": parts} for h in hours]
    return json.dumps({"coord": {"lon": 2.0, "lat": 48.0}, "list": items})


def weather_body(day: str, value: float = 5.0) -> str:
    daily = {"time": [day]} | {m: [value] for m in METRICS}
    return json.dumps({"latitude": 48.0, "longitude": 2.0, "daily": daily})


def landed(feed: str, city: str, file_name: str, body: str, fetched_at: dt.datetime = FETCHED) -> tuple:
    return feed, city, file_name, fetched_at, len(body.encode()), body


def write_tables(spark, root: str, cities: list[str], files: list[tuple]) -> str:
    """A folder with the city list and both raw tables."""
    rows = [(c, 48.0, 2.0, 1000) for c in cities]
    spark.createDataFrame(rows, "name string, latitude double, longitude double, population bigint").write.parquet(
        f"{root}/city_list.parquet"
    )
    both = spark.createDataFrame(files, LANDED_SCHEMA)
    for feed in ("pollution", "weather"):
        both.where(f"feed = '{feed}'").drop("feed").write.parquet(f"{root}/{feed}_raw.parquet")
    return root

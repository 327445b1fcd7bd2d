"""The two web feeds: request URLs, distributed fetching and landing.

A request table (from ``airweave.operators.requests``) gets one URL per row
from column expressions.  ``fetch`` spreads the requests over a fixed number of
tasks and sends them from the executors through a transport, a function
``url -> (status, body)``; the number of tasks and a pause after each request
bound the request rate the feed sees.  ``land`` appends the successful
responses to a raw table in the layout the jobs read, so a landed file is
picked up by the next run like any other.

The pollution feed needs an API key.  It is never stored in a table: the URL
column leaves it out and ``fetch`` appends it inside the task that sends the
request, over HTTPS only.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.columns import METRICS, RAW

POLLUTION_URL = "https://api.openweathermap.org/data/2.5/air_pollution/history"
WEATHER_URL = "https://archive-api.open-meteo.com/v1/archive"

# Time zone the weather feed labels its days in, per processing profile.
WEATHER_ZONES = {"daily": "GMT", "backfill": "Europe/Paris"}

RESPONSE_SCHEMA = (
    "city string, feed string, file_name string, fetched_at timestamp, "
    "status int, n_bytes bigint, body string, error string"
)

Transport = Callable[[str], tuple[int, str]]


def _first_and_last_day(requests: DataFrame) -> tuple[Column, Column]:
    start = F.to_date(F.timestamp_seconds(F.col("start_epoch")))
    last = F.to_date(F.timestamp_seconds(F.col("end_epoch") - F.lit(1)))
    return F.date_format(start, "yyyy-MM-dd"), F.date_format(last, "yyyy-MM-dd")


def pollution_urls(requests: DataFrame) -> DataFrame:
    """Adds the pollution history URL of every pollution request, without the key."""
    url = F.format_string(
        f"{POLLUTION_URL}?lat=%s&lon=%s&start=%d&end=%d",
        F.col("latitude").cast("string"),
        F.col("longitude").cast("string"),
        F.col("start_epoch"),
        F.col("end_epoch"),
    )
    return requests.where(F.col("feed") == "pollution").withColumn("url", url)


def weather_urls(requests: DataFrame, profile: str = "daily") -> DataFrame:
    """Adds the weather archive URL of every weather request."""
    first, last = _first_and_last_day(requests)
    url = F.format_string(
        f"{WEATHER_URL}?latitude=%s&longitude=%s&start_date=%s&end_date=%s&daily=%s&timezone=%s",
        F.col("latitude").cast("string"),
        F.col("longitude").cast("string"),
        first,
        last,
        F.lit(",".join(METRICS)),
        F.lit(WEATHER_ZONES[profile]),
    )
    return requests.where(F.col("feed") == "weather").withColumn("url", url)


def request_urls(requests: DataFrame, profile: str = "daily") -> DataFrame:
    """Both feeds' requests with their URLs."""
    return pollution_urls(requests).unionByName(weather_urls(requests, profile))


def http_get(url: str, timeout: float = 60.0) -> tuple[int, str]:
    """Sends one GET request; an HTTP error gives its status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _sender(
    transport: Transport, pause_seconds: float, keys: dict[str, str]
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for city, feed, file_name, url in zip(batch["city_name"], batch["feed"], batch["file_name"], batch["url"]):
                status, body, error = None, None, None
                try:
                    key = keys.get(feed)
                    status, body = transport(f"{url}&{urllib.parse.urlencode(key)}" if key else url)
                except Exception as err:
                    error = f"{type(err).__name__}: {err}"
                out.append(
                    {
                        "city": city,
                        "feed": feed,
                        "file_name": file_name,
                        "fetched_at": pd.Timestamp.now(tz="UTC"),
                        "status": status,
                        "n_bytes": None if body is None else len(body.encode("utf-8")),
                        "body": body,
                        "error": error,
                    }
                )
                if pause_seconds:
                    time.sleep(pause_seconds)
            yield pd.DataFrame(out, columns=[f.split()[0] for f in RESPONSE_SCHEMA.split(", ")])

    return send


def fetch(
    requests: DataFrame,
    transport: Transport = http_get,
    tasks: int = 8,
    pause_seconds: float = 1.0,
    keys: dict[str, dict[str, str]] | None = None,
) -> DataFrame:
    """Sends every request (rows with ``city_name, feed, batch, url``) from the executors.

    ``keys`` maps a feed to the query parameters that carry its credentials,
    for example ``{"pollution": {"appid": ...}}``; they are added to the URL
    only when the request is sent.  At most ``tasks`` requests are in flight
    at once, each task pausing ``pause_seconds`` after a request.  A request that fails to connect gives
    a row with ``error`` set and no status.  The result is lazy; write it once
    (see ``land``) so that no request is sent twice.
    """
    keyed = requests.select("city_name", "feed", F.concat("batch", F.lit(".json")).alias("file_name"), "url")
    return keyed.repartition(tasks).mapInPandas(_sender(transport, pause_seconds, keys or {}), RESPONSE_SCHEMA)


def land(responses: DataFrame, raw_paths: dict[str, str], staging: str) -> DataFrame:
    """Appends the successful responses of each feed to its raw table.

    The responses are first written once to ``staging`` (a fresh folder on
    shared storage), so every request is sent by a single job and each feed is
    landed from that copy.  A response counts as successful with status 200
    and a body; error bodies and failed requests are not landed, so they never
    block a later refetch.  ``raw_paths`` maps a feed to its raw table folder.
    Returns the responses that were not landed, for the caller to report or
    retry.
    """
    responses.write.mode("errorifexists").parquet(staging)
    staged = responses.sparkSession.read.schema(RESPONSE_SCHEMA).parquet(staging)
    ok = F.coalesce((F.col("status") == 200) & F.col("body").isNotNull(), F.lit(False))
    for feed, path in raw_paths.items():
        staged.where(ok & (F.col("feed") == feed)).select(*RAW).write.mode("append").parquet(path)
    return staged.where(~ok).drop("body")


def fetch_and_land(requests: DataFrame, raw_paths: dict[str, str], staging: str, **sending) -> DataFrame:
    """Sends ``requests`` (see ``fetch`` for ``sending``) and lands the responses;
    returns those that could not be landed."""
    return land(fetch(requests, **sending), raw_paths, staging)

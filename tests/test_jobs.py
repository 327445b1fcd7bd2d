"""Jobs that store, report, send and stream, on files made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from airweave.plans import queries as q
from airweave.plans import streams
from airweave.plans.backfill import run_backfill
from airweave.plans.inputs import Inputs
from airweave.sinks import export
from airweave.sinks.export import send_documents
from airweave.sinks.store import write_by_day
from airweave.sources.feeds import fetch_and_land
from airweave.sources.tables import raw_tables
from airweave.streaming.alerts import poor_air_alerts
from airweave.streaming.landing import hourly_volume
from tests.landed import FETCHED, landed, pollution_body, weather_body, write_tables

DAY = "2025-07-15"
LATER = FETCHED + dt.timedelta(days=1)


def rows(df) -> list[str]:
    return sorted(r.j for r in df.select(F.to_json(F.struct(*df.columns)).alias("j")).collect())


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    """Files of three cities: one complete, one without readings, one that never landed."""
    files = [
        landed("pollution", "full_town", f"{DAY}.json", pollution_body(DAY, 80.0)),
        landed("pollution", "full_town", f"{DAY}.json", pollution_body(DAY, 20.0), LATER),
        landed("weather", "full_town", f"{DAY}.json", weather_body(DAY)),
        landed("pollution", "hollow", f"{DAY}.json", '{"coord": null, "list": []}'),
        landed("weather", "hollow", f"{DAY}.json", weather_body(DAY)),
        landed("weather", "hollow", "2025-07-16.json", '{"daily": {"time"'),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("tables") / "t"), ["Full Town", "Hollow", "Never"], files)


def test_backfill_stores_rejects_and_reports(spark, root, tmp_path):
    stores = f"{tmp_path}/stores"
    results = []
    for _ in range(2):
        report = run_backfill(spark, root, stores, DAY, "2025-07-16")
        found = {(r.city_name, str(r.time)): r.status for r in report.collect()}
        tables = [rows(spark.read.parquet(f"{stores}/{t}")) for t in ("pollution", "weather", "combined", "rejects")]
        results.append((found, tables))
    assert results[0] == results[1]
    assert found == {
        ("full_town", DAY): "written",
        ("full_town", "2025-07-16"): "missing",
        ("hollow", DAY): "empty",
        ("hollow", "2025-07-16"): "missing",  # only one feed has a file
        ("never", DAY): "missing",
        ("never", "2025-07-16"): "missing",
    }
    assert [len(t) for t in tables] == [1, 2, 1, 1]
    assert json.loads(tables[2][0])["pm2_5"] == 20.0
    assert json.loads(tables[3][0])["file_name"] == "2025-07-16.json"
    assert os.path.isdir(f"{stores}/combined/time={DAY}")


def test_backfill_stores_its_tables_without_a_given_folder(spark, root):
    (file,) = q.backfill_combined(spark, root).inputFiles()
    stores, _, name = file.partition("/combined/")
    assert name.startswith(f"time={DAY}/")
    assert [spark.read.parquet(f"{stores}/{t}").count() for t in ("pollution", "weather", "combined", "rejects")] == [1, 2, 1, 1]
    statuses = {r.status for r in spark.read.parquet(f"{stores}/report").collect()}
    assert statuses == {"written", "empty", "missing"}


def test_upsert_stores_by_day_without_a_given_folder(spark, root, tmp_path):
    tables = f"{tmp_path}/tables"
    shutil.copytree(root, tables)
    old = q.backfill_combined(spark, root).withColumn("pm2_5", F.lit(1.0))
    old.unionByName(old.withColumn("time", F.date_sub("time", 1))).write.mode("overwrite").parquet(f"{tables}/stored_combined.parquet")
    stored = q.store_upsert(spark, tables)
    assert sorted((str(r.time), r.pm2_5) for r in stored.collect()) == [("2025-07-14", 1.0), (DAY, 20.0)]
    assert sorted(f.split("/")[-2] for f in stored.inputFiles()) == ["time=2025-07-14", f"time={DAY}"]


def test_small_days_are_written_by_several_tasks(spark, tmp_path):
    days = spark.range(64).select("id", F.expr("date_add(date'2025-01-01', int(id))").alias("time"))
    write_by_day(days, f"{tmp_path}/store")
    files = spark.read.parquet(f"{tmp_path}/store").inputFiles()
    assert len(files) == 64
    assert len({f.split("/part-")[1][:5] for f in files}) > 1


def test_daily_run_upserts_and_tells_empty_from_missing(spark, root, tmp_path):
    stores = f"{tmp_path}/stores"
    assert q.daily_run(spark, root, DAY, "2025-07-16", stores).isEmpty()
    assert not os.path.exists(f"{stores}/combined")
    ran = q.daily_run(spark, root, DAY, "2025-07-17", stores)
    assert [(r.city_name, str(r.time), r.pm2_5) for r in ran.collect()] == [("full_town", DAY, 20.0)]
    report = spark.read.parquet(f"{stores}/report")
    assert {r.city_name: r.status for r in report.collect()} == {"full_town": "written", "hollow": "empty", "never": "missing"}
    before = {t: rows(spark.read.parquet(f"{stores}/{t}")) for t in ("pollution", "weather", "combined")}
    assert [len(t) for t in before.values()] == [1, 2, 1]
    # A later run without any rows leaves the stores as they are.
    q.daily_run(spark, root, "2025-07-20", "2025-08-01", stores)
    assert before == {t: rows(spark.read.parquet(f"{stores}/{t}")) for t in before}


def test_due_requests_are_sent_and_landed_once(spark, root, tmp_path):
    def transport(url: str) -> tuple[int, str]:
        return (503, "made up") if "2023-01-01" in url else (200, json.dumps({"url": url, "pad": "x" * 100}))

    as_of = "2025-07-20T00:00:00Z"
    due = q.fetch_weather(spark, root, as_of)
    # 43 days from 2025-06-06 to 2025-07-18 and a range for each city, less two landed files over 100 bytes.
    assert due.count() == 3 * (43 + 1) - 2
    assert due.where("url like '%Europe/Paris%'").count() == 3

    def send(requests):
        return fetch_and_land(requests, {"weather": f"{tmp_path}/raw"}, f"{tmp_path}/responses", transport=transport, pause_seconds=0)

    failed = q.fetch_weather(spark, root, as_of, send)
    assert {(r.city, r.file_name, r.status) for r in failed.collect()} == {
        (c, "full_2023-01-01_2025-06-05.json", 503) for c in ("full_town", "hollow", "never")
    }
    assert spark.read.parquet(f"{tmp_path}/raw").count() == 3 * 43 - 2


def test_documents_are_sent_in_bounded_batches(spark, tmp_path):
    docs = spark.range(25).select(
        F.lit("index").alias("_index"), F.col("id").cast("string").alias("_id"), F.lit("{}").alias("_source")
    ).coalesce(1)
    folder = str(tmp_path)

    def post(url: str, body: bytes) -> dict:
        lines = body.decode().splitlines()
        with open(f"{folder}/{json.loads(lines[0])['index']['_id']}", "w") as out:
            out.write(str(len(lines) // 2))
        return {"errors": False}

    def reject(url: str, body: bytes) -> dict:
        return {"errors": True, "items": [{"index": {"error": "made up"}}]}

    def unreachable(url: str) -> None:
        raise ConnectionError(url)

    send_documents(docs, "http://index", 10, post, lambda url: None)
    assert {name: open(f"{folder}/{name}").read() for name in os.listdir(folder)} == {"0": "10", "10": "10", "20": "5"}
    with pytest.raises(Py4JJavaError, match="rejected 1 documents"):
        send_documents(docs, "http://index", 10, reject, lambda url: None)
    with pytest.raises(ConnectionError):
        send_documents(docs, "http://index", 10, post, unreachable)


def test_a_busy_index_gets_only_refused_documents_again():
    """The replies are made up: each document is refused as often as its id says."""
    refusals, batches = {"a": 0, "b": 1, "c": 2}, []

    def post(url: str, body: bytes) -> dict:
        ids = [json.loads(line)["index"]["_id"] for line in body.decode().splitlines()[::2]]
        batches.append(ids)
        items = [{"index": {"status": 429, "error": "busy"} if refusals[i] else {"status": 200}} for i in ids]
        refusals.update({i: max(0, refusals[i] - 1) for i in ids})
        return {"errors": any("error" in x["index"] for x in items), "items": items}

    documents = [{"_index": "i", "_id": i, "_source": "{}"} for i in "abc"]
    export._sender("http://index", 2, post, attempts=3, pause_seconds=0)(documents)
    assert batches == [["a", "b"], ["b"], ["c"], ["c"], ["c"]]
    refusals["a"] = 9
    with pytest.raises(RuntimeError, match="refused 1 documents 3 times"):
        export._sender("http://index", 2, post, attempts=3, pause_seconds=0)(documents)


def test_exports_send_what_they_return(spark, root):
    taken = []
    docs = q.export_day_documents(spark, root, DAY, lambda d: taken.extend(rows(d)))
    assert taken == rows(docs)
    assert [(r["_index"], r["_id"]) for r in docs.collect()] == [("environment_data", f"full_town:{DAY}")]
    tagged = json.loads(q.export_tagged_documents(spark, root).first()["_source"])
    assert (tagged["city"], tagged["date"], tagged["pm2_5"]) == ("full_town", DAY, 20.0)


def test_streams_resume_and_replace_older_versions(spark, root, tmp_path):
    """Runs each stream twice, with a newer version of a file landing in between."""
    first = [tuple(r) for r in raw_tables(spark, root).where(F.col("fetched_at") < F.lit(LATER)).collect()]
    grown = write_tables(spark, f"{tmp_path}/t", ["Full Town", "Hollow", "Never"], first)
    jobs = {
        streams.incremental_catchup: lambda: Inputs(spark, grown).combined,
        streams.poor_air_alerts_stream: lambda: poor_air_alerts(Inputs(spark, grown).hourly),
        streams.landing_volume_stream: lambda: hourly_volume(raw_tables(spark, grown)),
    }
    counts = []
    for newer in (None, landed("pollution", "full_town", f"{DAY}.json", pollution_body(DAY, 20.0, range(12)), LATER)):
        if newer:
            more = spark.createDataFrame([newer[1:]], spark.read.parquet(f"{grown}/pollution_raw.parquet").schema)
            more.write.mode("append").parquet(f"{grown}/pollution_raw.parquet")
        for job, batch in jobs.items():
            streamed = job(spark, grown, f"{tmp_path}/{job.__name__}")
            assert rows(streamed) == rows(batch())
            counts.append(streamed.count())
    assert counts == [1, 24, 2, 1, 0, 3]


@pytest.mark.parametrize("job", ["incremental_catchup", "poor_air_alerts_stream"])
def test_stream_equals_batch_on_odd_rows(spark, data_dir, job):
    odd = f"{data_dir}/odd"
    inp = Inputs(spark, odd)
    expected = inp.combined if job == "incremental_catchup" else poor_air_alerts(inp.hourly)
    assert rows(getattr(streams, job)(spark, odd)) == rows(expected)

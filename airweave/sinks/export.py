"""Search-index documents and their bulk export.

A document is ``_index``, ``_id`` (``<city_name>:<YYYY-MM-DD>``) and ``_source``,
the row as flat JSON with null fields left out.  The id is stable, so loading
the same rows again replaces documents instead of duplicating them.

Documents are sent from the executors with ``foreachPartition`` in bounded
bulk requests; no document passes through the driver.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.columns import COMBINED
from airweave.functions import iso_text

SEARCH_INDEX = "environment_data"
TAGGED_INDEX = "pollution_weather_index"


def document_id() -> Column:
    """The stable id of a city-day's document."""
    return F.concat(F.col("city_name"), F.lit(":"), iso_text("time"))


def document_source(*more: Column) -> Column:
    """A combined row, and the columns ``more``, as a document's JSON."""
    return F.to_json(F.struct(*COMBINED, *more), {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"})


def documents(combined: DataFrame, index: str = SEARCH_INDEX, tagged: bool = False) -> DataFrame:
    """One document per combined row; ``tagged`` adds ``city`` and ``date``."""
    tags = [F.col("city_name").alias("city"), iso_text("time").alias("date")] if tagged else []
    return combined.select(F.lit(index).alias("_index"), document_id().alias("_id"), document_source(*tags).alias("_source"))


def day_documents(combined: DataFrame, slugs: DataFrame, day: str) -> DataFrame:
    """Documents of one day's rows for the listed cities only."""
    rows = combined.where(F.col("time") == F.to_date(F.lit(day)))
    listed = rows.join(slugs.select(F.col("slug").alias("city_name")).distinct(), "city_name", "left_semi")
    return documents(listed)


def export_reconciliation(stored: DataFrame, written: DataFrame, index: str = SEARCH_INDEX) -> DataFrame:
    """Documents that ``index`` lacks for a stored city-day (``missing``) or holds
    without one (``orphaned``).

    ``written`` lists the documents of all indexes: ``doc_id, index_name,
    written_at``.  Ids are compared exactly.
    """
    expected = stored.select("city_name", "time").distinct().select(document_id().alias("_id"), "city_name", "time")
    found = written.where(F.col("index_name") == index).groupBy(F.col("doc_id").alias("_id")).agg(F.max("written_at").alias("written_at"))
    both = expected.withColumn("expected", F.lit(True)).join(found.withColumn("found", F.lit(True)), "_id", "full")
    status = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "orphaned")
    return both.withColumn("status", status).where("status is not null").select("_id", "status", "city_name", "time", "written_at")


# ``export_reconciliation`` of the default index in SQL.
EXPORT_RECONCILIATION_SQL = """
WITH expected AS (
    SELECT DISTINCT city_name || ':' || strftime(time, '%Y-%m-%d') AS _id, city_name, time FROM stored_combined
),
found AS (
    SELECT DISTINCT doc_id AS _id, written_at FROM index_documents WHERE index_name = 'environment_data'
)
SELECT _id, 'missing' AS status, city_name, time, CAST(NULL AS TIMESTAMP) AS written_at
FROM expected ANTI JOIN found USING (_id)
UNION ALL
SELECT _id, 'orphaned', NULL, NULL, written_at FROM found ANTI JOIN expected USING (_id)
"""


def export_actions(history: DataFrame, written: DataFrame, index: str = SEARCH_INDEX) -> DataFrame:
    """What brings ``index`` up to date: one row per document to create, replace or delete.

    ``history`` is the combined table through time.  A document of ``written`` shows
    the row that was current at its ``written_at``, so it is replaced only if a later
    row holds now.  Documents to delete have a null ``_source``.
    """
    wanted = history.where("valid_to is null").select(document_id().alias("_id"), "valid_from", document_source().alias("_source"))
    held = written.where(F.col("index_name") == index).groupBy(F.col("doc_id").alias("_id")).agg(F.max("written_at").alias("written_at"))
    action = (
        F.when(F.col("written_at").isNull(), "create")
        .when(F.col("valid_from").isNull(), "delete")
        .when(F.col("written_at") < F.col("valid_from"), "replace")
    )
    both = wanted.join(held, "_id", "full").withColumn("action", action).where("action is not null")
    return both.select(F.lit(index).alias("_index"), "_id", "_source", "action")


def http_post(url: str, body: bytes, timeout: float = 30.0) -> dict:
    """POSTs an NDJSON bulk body and returns the decoded JSON reply."""
    req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/x-ndjson"}, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


def http_reachable(url: str, timeout: float = 10.0) -> None:
    """Raises when the index endpoint does not answer."""
    with urllib.request.urlopen(urllib.request.Request(url, method="HEAD"), timeout=timeout):
        pass


Document = tuple[str, str, str | None]


def bulk_body(docs: Iterable[Document]) -> bytes:
    """NDJSON bulk body: an index action line and the source line per document, one
    delete action line for a document without a source."""
    lines = []
    for index, doc_id, source in docs:
        action = "delete" if source is None else "index"
        lines.append(json.dumps({action: {"_index": index, "_id": doc_id}}))
        if source is not None:
            lines.append(source)
    return ("\n".join(lines) + "\n").encode("utf-8")


# Statuses by which an index refuses a document only for the moment.
BUSY = (429, 503)


def _refused(batch: list[Document], reply: dict) -> list[Document]:
    """The documents of a batch to send again; fails on any that is refused for good."""
    if not reply.get("errors"):
        return []
    results = [next(iter(item.values())) for item in reply.get("items", [])]
    failed = [r for r in results if r.get("error") and r.get("status") not in BUSY]
    if failed or len(results) != len(batch):
        raise RuntimeError(f"bulk load rejected {len(failed)} documents")
    return [doc for doc, r in zip(batch, results, strict=True) if r.get("error")]


def _sender(endpoint: str, batch_size: int, post: Callable[[str, bytes], dict], attempts: int, pause_seconds: float):
    url = endpoint.rstrip("/") + "/_bulk"

    def load(batch: list[Document]) -> None:
        for attempt in range(attempts):
            batch = _refused(batch, post(url, bulk_body(batch)))
            if not batch:
                return
            if attempt < attempts - 1:
                time.sleep(pause_seconds * 2**attempt)
        raise RuntimeError(f"bulk load refused {len(batch)} documents {attempts} times")

    def send(rows) -> None:
        documents = ((row["_index"], row["_id"], row["_source"]) for row in rows)
        while batch := list(islice(documents, batch_size)):
            load(batch)

    return send


def send_documents(
    docs: DataFrame,
    endpoint: str,
    batch_size: int = 500,
    post: Callable[[str, bytes], dict] = http_post,
    reachable: Callable[[str], None] = http_reachable,
    attempts: int = 6,
    pause_seconds: float = 1.0,
) -> None:
    """Bulk-loads ``docs`` into the index at ``endpoint``; those with a null ``_source`` are deleted there.

    The endpoint is checked first, so an unreachable index fails the job before
    any work; every task then posts its documents in batches of at most
    ``batch_size`` and fails on any rejected document.  Documents that a busy index
    refuses for the moment are sent again, without the others of their batch, up to
    ``attempts`` times in all; the pause doubles from ``pause_seconds`` on.
    """
    reachable(endpoint)
    docs.select("_index", "_id", "_source").foreachPartition(_sender(endpoint, batch_size, post, attempts, pause_seconds))


def sent(docs: DataFrame, send: Callable[[DataFrame], None] | None) -> DataFrame:
    """``docs`` after ``send`` took them, or as they are without one."""
    if send:
        send(docs)
    return docs


def write_bulk_files(docs: DataFrame, path: str) -> None:
    """Writes the bulk bodies as text files, for loading by another tool."""
    action = F.to_json(F.struct(F.struct(F.col("_index"), F.col("_id")).alias("index")))
    docs.select(F.concat_ws("\n", action, F.col("_source")).alias("value")).write.mode("overwrite").text(path)

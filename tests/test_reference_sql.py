"""Queries against their SQL versions, run by DuckDB over the same tables."""

import duckdb
import pytest

from airweave.operators import cities, coverage, quality, requests
from airweave.plans import queries as q
from airweave.sinks import export
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]
TABLES = ["city_list", "pollution_raw", "weather_raw", "stored_combined", "index_documents"]

CASES = {
    "city_slugs": (q.city_slugs, cities.CITY_SLUGS_SQL, ["name"]),
    "request_plan": (q.request_plan, requests.REQUEST_PLAN_SQL, ["city_name", "feed", "day"]),
    "backfill_requests": (q.backfill_requests, requests.BACKFILL_REQUESTS_SQL, ["city_name", "feed"]),
    "stored_duplicates": (q.stored_duplicates, coverage.STORED_DUPLICATES_SQL, ["city_name", "time"]),
    "latest_raw_versions": (q.latest_raw_versions, quality.LATEST_RAW_VERSIONS_SQL, ["feed", "city", "file_name"]),
    "late_arrivals": (q.late_arrivals, quality.LATE_ARRIVALS_SQL, ["feed", "city", "file_name", "fetched_at"]),
    "unknown_city_folders": (q.unknown_city_folders, quality.UNKNOWN_CITY_FOLDERS_SQL, ["feed", "city"]),
    "export_reconciliation": (q.export_reconciliation, export.EXPORT_RECONCILIATION_SQL, ["_id"]),
    "pending_requests": (q.pending_requests, requests.PENDING_REQUESTS_SQL, ["city_name", "feed", "day"]),
}


def _duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, data_dir, folder, name):
    fn, sql, key = CASES[name]
    root = f"{data_dir}/{folder}"
    actual = fn(spark, root).toPandas()
    expected = _duckdb_rows(root, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, key)

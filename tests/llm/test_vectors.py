"""Vector search against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airweave.llm import vectors
from airweave.llm.ball_tree import largest_inner_products
from airweave.llm.neighbour_graph import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def _rows(n: int) -> list[tuple]:
    """Clustered vectors with many copies of one, and odd rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 16))
    points = (centres[rng.integers(0, 8, n)] + rng.normal(size=(n, 16)) * 0.5).astype(np.float32)
    points[: n // 3] = points[0]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)]
    odd = [None, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [0.0] * 16, [1.0, 2.0], []]
    return rows + [(n + i, v, None) for i, v in enumerate(odd)] + [(None, [1.0] * 16, None), rows[1]]


def _brute(rows, every, k, scale=None):
    known = {i: np.array(v, float) for i, v, _ in rows if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    if scale:
        known = {i: np.floor(scale * v) for i, v in known.items()}
    out = {}
    for q in (i for i in known if i % every == 0):
        scores = [(-float(v @ known[q]), i) for i, v in known.items() if i != q and len(v) == len(known[q])]
        out[q] = sorted(scores)[:k]
    return out


@pytest.mark.parametrize("shard_rows", [8192, 150])
def test_exact_search_matches_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vectors, "SHARD_ROWS", shard_rows)
    rows = _rows(700)
    found = largest_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    expected = [(q, r + 1, i, int(-s)) for q, best in _brute(rows, 50, 10, 1024).items() for r, (s, i) in enumerate(best)]
    assert sorted(tuple(r) for r in found) == sorted(expected)


@pytest.mark.parametrize("shard_rows", [8192, 150])
def test_graph_search_finds_nearly_all(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vectors, "SHARD_ROWS", shard_rows)
    rows = [r for r in _rows(700) if r[1] is None or any(x != 0 for x in r[1])]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    expected = {(q, i): -s for q, best in _brute(rows, 10, 20).items() for s, i in best}
    hits = [r for r in found if (r["query_id"], r["vec_id"]) in expected]
    assert len(hits) >= 0.95 * len(expected)
    assert all(abs(r["score"] - expected[r["query_id"], r["vec_id"]]) < 1e-9 for r in hits)
    assert len(found) == len(expected)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert largest_inner_products(none, F.lit(True)).collect() == []
    assert nearest_neighbours(none, F.lit(True)).collect() == []


def test_query_blocks_are_not_broadcast(spark):
    rows = vectors.usable(spark.createDataFrame(_rows(50), SCHEMA), "vec_id", "embedding")
    shards = vectors.build_shards(rows, lambda ids, points: {"ids": ids})
    found = vectors.search_shards(rows, shards, lambda index, block: iter([(0, index["ids"], index["ids"])]), "long")
    assert found.count() > 0
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()

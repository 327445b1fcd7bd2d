"""Searching a table of vectors shard by shard, with queries in blocks.

Vectors are dealt to shards of bounded size.  A shard's vectors, and whatever
index is built on them, are one row of a stored table.  Queries travel in blocks,
each block once to every shard, and a query's best from all shards are merged.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airweave.llm.tables import stored

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
Arrays = dict[str, np.ndarray]


def packed(arrays: Arrays, save: Callable[..., None] = np.savez) -> bytes:
    out = io.BytesIO()
    save(out, **arrays)
    return out.getvalue()


def unpacked(data: bytes) -> Arrays:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector``: one row per id, without null vectors or null or non-finite components.

    Of several vectors with one id the least counts, so the choice does not
    depend on the order of rows.  Rows without an id are left out.
    """
    finite: Callable[[Column], Column] = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _dealt(rows: DataFrame, n: int, name: str) -> DataFrame:
    """Rows dealt to ``n`` parts by id; vectors of different lengths never meet."""
    return rows.withColumn("dims", F.size("vector")).withColumn(name, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))


def build_shards(rows: DataFrame, build: Callable[[np.ndarray, np.ndarray], Arrays]) -> tuple[DataFrame, int]:
    """``dims, shard, index``: ``build(ids, vectors)`` run on every shard; and the number of shards."""
    n = 1 + rows.count() // SHARD_ROWS

    def one(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        index = packed(build(group["id"].to_numpy(), np.array(group["vector"].tolist(), float).reshape(len(group), -1)))
        return pd.DataFrame({"dims": group["dims"].iloc[:1], "shard": group["shard"].iloc[:1], "index": [index]})

    # A fixed number of partitions keeps Spark from putting several small shards into one slow task.
    shards = _dealt(rows, n, "shard").repartition(4 * n, "dims", "shard").groupBy("dims", "shard").applyInPandas(one, "dims int, shard int, index binary")
    return stored(shards, "vector-shards"), n


def search_shards(
    queries: DataFrame, shards: tuple[DataFrame, int], search: Callable[[Arrays, Arrays], Iterator[tuple[int, np.ndarray, np.ndarray]]], score: str
) -> DataFrame:
    """``query_id, vec_id, score``: ``search(index, block)`` for all queries in every shard.

    ``queries`` holds ``id``, ``vector`` and any numbers that the search needs; a
    block is a dictionary of these columns as arrays.
    """
    index, n = shards
    names = queries.columns

    def block(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        columns = {c: np.array(group[c].tolist()) for c in names}
        columns["vector"] = columns["vector"].astype(float).reshape(len(group), -1)
        return pd.DataFrame({"dims": group["dims"].iloc[:1], "queries": [packed(columns, np.savez_compressed)]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for one, asked in zip(batch["index"], batch["queries"], strict=True):
                found = [(np.full(len(ids), q), ids, scores) for q, ids, scores in search(unpacked(one), unpacked(asked))]
                if found:
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    blocks = _dealt(queries, 1 + queries.count() // BLOCK_ROWS, "block").groupBy("dims", "block")
    asked = blocks.applyInPandas(block, "dims int, queries binary").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    # There is a copy of each block for every shard, far more than its estimated size: never to be broadcast.
    return asked.join(index.hint("merge"), ["dims", "shard"]).select("index", "queries").mapInPandas(run, f"query_id long, vec_id long, score {score}")


def best(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores, ties to the smaller id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def leading(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]

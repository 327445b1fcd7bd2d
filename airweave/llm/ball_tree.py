"""Exact search for the largest inner products with a ball tree per shard.

A ball with centre ``c`` and radius ``r`` holds no vector whose inner product
with ``q`` exceeds ``q.c + |q| r``.  A search opens balls in the order of this
bound and ends when no bound reaches the score of the k-th best so far.  The
k-th score is shared between shards: a first round looks only into each shard's
most promising leaves, and the best k-th score found there is where every shard
starts from in the second round.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.llm.vectors import Arrays, best, build_shards, leading, search_shards, usable
from airweave.llm.tables import stored

LEAF_ROWS = 64
NEIGHBOURS = 10


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    """Flat arrays of a tree; node ``i`` covers rows ``first[i]`` to ``last[i]``, its children are ``child[i]`` and the next."""
    order = np.arange(len(ids))
    first, last, child, centre, radius = [0], [len(ids)], [0], [], []
    for node in range(2 * len(ids)):
        if node == len(first):
            break
        rows = order[first[node] : last[node]]
        points = vectors[rows]
        centre.append(points.mean(0))
        away = np.linalg.norm(points - centre[-1], axis=1)
        radius.append(away.max())
        if len(rows) > LEAF_ROWS and radius[-1] > 0:
            one = points[away.argmax()]
            other = points[np.linalg.norm(points - one, axis=1).argmax()]
            half = len(rows) // 2
            order[first[node] : last[node]] = rows[np.argpartition(points @ (other - one), half)]
            child[node] = len(first)
            first += [first[node], first[node] + half]
            last += [first[node] + half, last[node]]
            child += [0, 0]
    columns = {"first": first, "last": last, "child": child, "centre": centre, "radius": radius}
    return {k: np.array(v) for k, v in columns.items()} | {"ids": ids[order], "vectors": vectors[order]}


def search_tree(tree: Arrays, query: np.ndarray, own: int, k: int, floor: float, leaves: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows that reach ``floor``, without the row ``own``.

    With ``leaves``, the search stops after so many leaves with rows in them.
    """
    bounds = tree["centre"] @ query + np.linalg.norm(query) * tree["radius"]
    bounds += 1e-9 * (1 + np.abs(bounds))  # rounding must not hide a tie
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    heap = [(-bounds[0], 0)]
    while heap and -heap[0][0] >= floor and leaves != 0:
        node = heapq.heappop(heap)[1]
        if child := int(tree["child"][node]):
            for c in (child, child + 1):
                if bounds[c] >= floor:
                    heapq.heappush(heap, (-bounds[c], c))
            continue
        leaves = None if leaves is None else leaves - 1
        rows = slice(tree["first"][node], tree["last"][node])
        new_ids, new = tree["ids"][rows], tree["vectors"][rows] @ query
        keep = (new >= floor) & (new_ids != own)
        ids, scores = np.concatenate([ids, new_ids[keep]]), np.concatenate([scores, new[keep]])
        at = leading(scores, ids, k)
        ids, scores = ids[at], scores[at]
        if len(ids) == k:
            floor = max(floor, scores[-1])
    return ids, scores


def largest_inner_products(
    vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, scale: int = 1024, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query, exactly.

    Components become the whole numbers ``floor(scale * x)``, so scores are
    whole too, as long as they stay below 2**53.  ``queries`` tells which rows
    are queries; a query's own id is no candidate.  Equal scores go to the
    smaller id.  With fewer candidates all are returned.  Vectors that are null
    or hold null or non-finite components take no part, nor do rows without an
    id; rows that share an id count once; vectors are compared with those of the
    same length.  An empty table gives no rows.
    """
    asked = vectors.withColumn("_asked", queries)
    whole = F.transform("vector", lambda x: F.floor(scale * x).cast("double"))
    rows = stored(usable(vectors, key, vector).withColumn("vector", whole), "whole-vectors")
    ids = asked.filter("_asked").select(F.col(key).cast("long").alias("id")).distinct()
    shards = build_shards(rows, build_tree)
    asked = stored(rows.join(ids, "id", "left_semi"), "whole-queries")

    def first_look(tree: Arrays, block: Arrays) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for query, own in zip(block["vector"], block["id"], strict=True):
            scores = search_tree(tree, query, own, k, -np.inf, leaves=2)[1]
            if len(scores) == k:
                yield own, np.zeros(1, np.int64), scores[-1:]

    def search(tree: Arrays, block: Arrays) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for query, own, floor in zip(block["vector"], block["id"], block["floor"], strict=True):
            yield own, *search_tree(tree, query, own, k, floor)

    shared = search_shards(asked, shards, first_look, "double").groupBy("query_id").agg(F.max("score").alias("floor"))
    with_floor = asked.join(shared, F.col("id") == F.col("query_id"), "left")
    with_floor = stored(with_floor.select("id", "vector", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")), "query-floors")
    return best(search_shards(with_floor, shards, search, "double"), k).withColumn("score", F.col("score").cast("long"))

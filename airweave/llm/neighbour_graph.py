"""Approximate nearest neighbours from a hierarchical navigable small-world graph per shard.

Every vector links to near and diverse neighbours on the lowest layer; a share of
them, thinned out by layer, also on higher ones.  A search walks from the top
layer's entry towards the query and looks around more widely on the lowest.
The links of a layer are one flat array with a row per vector.

Vectors get one more component that makes all their lengths equal, so the graph's
neighbours by angle, distance and inner product are the same, and a query's
inner products do not change.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.llm.tables import stored
from airweave.llm.vectors import Arrays, best, build_shards, leading, search_shards, usable

LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
NEIGHBOURS = 20


class Layers:
    """The links of all layers over the rows of ``points``; -1 stands for no link."""

    def __init__(self, points: np.ndarray, links: list[np.ndarray], entry: int) -> None:
        self.points, self.links, self.entry = points, links, entry
        self.seen = np.zeros(len(points), np.int64)
        self.walk = 0

    def near(self, query: np.ndarray, entries: list[int], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` best rows that a walk from ``entries`` finds, best first."""
        self.walk += 1
        links, points, seen, walk = self.links[layer], self.points, self.seen, self.walk
        seen[entries] = walk
        found = [(float(points[e] @ query), e) for e in entries]
        ahead = [(-s, e) for s, e in found]
        heapq.heapify(found)
        heapq.heapify(ahead)
        while ahead:
            score, row = heapq.heappop(ahead)
            if len(found) >= width and -score < found[0][0]:
                break
            new = links[row]
            new = new[new >= 0]
            new = new[seen[new] != walk]
            seen[new] = walk
            for s, e in zip((points[new] @ query).tolist(), new.tolist(), strict=True):
                if len(found) < width:
                    heapq.heappush(found, (s, e))
                elif s > found[0][0]:
                    heapq.heapreplace(found, (s, e))
                else:
                    continue
                heapq.heappush(ahead, (-s, e))
        return sorted(found, reverse=True)

    def diverse(self, found: list[tuple[float, int]], most: int) -> list[int]:
        """Of rows by nearness, those nearer to the query than to any row taken before; then the rest."""
        rows = [e for _, e in found]
        between = self.points[rows] @ self.points[rows].T
        taken, left = [], []
        for i, (s, _) in enumerate(found):
            if len(taken) == most:
                break
            (taken if not taken or s > between[i, taken].max() else left).append(i)
        return [rows[i] for i in (taken + left)[:most]]

    def link(self, row: int, to: list[int], layer: int) -> None:
        """Links in both directions; a row without a free place keeps its best and most diverse links."""
        links = self.links[layer]
        links[row, : len(to)] = to
        for other in to:
            free = np.flatnonzero(links[other] < 0)
            if len(free):
                links[other, free[0]] = row
                continue
            rows = np.append(links[other], row)
            found = sorted(zip((self.points[rows] @ self.points[other]).tolist(), rows.tolist(), strict=True), reverse=True)
            kept = self.diverse(found, links.shape[1])
            links[other] = -1
            links[other, : len(kept)] = kept


def build_graph(ids: np.ndarray, vectors: np.ndarray) -> Arrays:
    """Inserts every distinct vector; equal ones share a place in the graph.

    Of the ids at one place the ``NEIGHBOURS + 1`` smallest are kept: ties go to
    smaller ids, so no search returns another, whichever of them asks.
    """
    distinct, place = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, place.ravel()))
    at = place.ravel()[order]
    nth = np.arange(len(at)) - np.searchsorted(at, at)
    order, at = order[nth <= NEIGHBOURS], at[nth <= NEIGHBOURS]
    square = (distinct**2).sum(1)
    points = np.column_stack([distinct, np.sqrt(np.maximum(square.max() - square, 0))]).astype(np.float32)
    rng = np.random.default_rng(0)
    levels = (-np.log(rng.random(len(points)) + 1e-12) / np.log(LINKS)).astype(int)
    levels[0] = levels.max()
    graph = Layers(points, [np.full((len(points), LINKS * (1 + (i == 0))), -1, np.int32) for i in range(levels.max() + 1)], 0)
    for row in rng.permutation(np.arange(1, len(points))).tolist():
        entries = [0]
        for layer in range(levels.max(), -1, -1):
            if layer > levels[row]:
                entries = [graph.near(points[row], entries, 1, layer)[0][1]]
            else:
                found = graph.near(points[row], entries, BUILD_WIDTH, layer)
                graph.link(row, graph.diverse(found, LINKS), layer)
                entries = [e for _, e in found]
    links = {f"links{i}": x for i, x in enumerate(graph.links)}
    return links | {"points": points, "vectors": distinct, "ids": ids[order], "first": np.searchsorted(at, np.arange(len(points) + 1))}


def search_graph(index: Arrays, block: Arrays, k: int, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    n_layers = sum(name.startswith("links") for name in index)
    graph = Layers(index["points"], [index[f"links{i}"] for i in range(n_layers)], 0)
    for query, own in zip(block["vector"], block["id"], strict=True):
        short, entries = np.append(query, 0).astype(np.float32), [0]
        for layer in range(n_layers - 1, 0, -1):
            entries = [graph.near(short, entries, 1, layer)[0][1]]
        rows = np.array([e for _, e in graph.near(short, entries, width, 0)])
        sizes = index["first"][rows + 1] - index["first"][rows]
        ids = np.concatenate([index["ids"][index["first"][r] : index["first"][r + 1]] for r in rows])
        scores = np.repeat(index["vectors"][rows] @ query, sizes)
        ids, scores = ids[ids != own], scores[ids != own]
        at = leading(scores, ids, k)
        yield own, ids[at], scores[at]


def nearest_neighbours(
    vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", width: int = SEARCH_WIDTH
) -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``NEIGHBOURS`` largest inner products of each query.

    Scores are exact, in double precision on the given vectors.  ``queries`` tells
    which rows are queries; a query's own id is no candidate.  Equal scores go to
    the smaller id.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows without an id; rows that share an id
    count once.  An empty table gives no rows.
    """
    rows = usable(vectors, key, vector).filter(F.exists("vector", lambda x: x != 0))
    rows = stored(rows, "vectors")
    ids = vectors.withColumn("_asked", queries).filter("_asked").select(F.col(key).cast("long").alias("id")).distinct()
    asked = stored(rows.join(ids, "id", "left_semi"), "queries")
    shards = build_shards(rows, build_graph)
    return best(search_shards(asked, shards, lambda index, block: search_graph(index, block, NEIGHBOURS, width), "double"), NEIGHBOURS)

"""Document quality from a convolutional network over bytes.

Filters slide over a document's bytes in overlapping chunks that cover all of
it.  Each filter's strongest response in a chunk is kept; the document's
features are the maximum and the mean of these over its chunks, and a logistic
unit combines them into one probability.  A filter is a table of one weight per
position and byte value, so a convolution is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 5
FILTERS = 24
CHUNK = 512
STRIDE = 448
TRAINING_ROWS = 4000
TRAINING_BYTES = 64 << 20
EPOCHS = 12
BATCH = 64
CHUNKS_AT_ONCE = 512


def chunks(text: bytes) -> np.ndarray:
    """All chunks of a text, one per row; the last is filled up with zero bytes."""
    n = max(1, -(-(len(text) - (CHUNK - STRIDE)) // STRIDE))
    padded = np.zeros((n - 1) * STRIDE + CHUNK, np.uint8)
    padded[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


@dataclass
class Network:
    filters: np.ndarray  # position, byte, filter
    weights: np.ndarray  # of the maxima, then of the means
    bias: float

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in every chunk, and where it was."""
        best = np.empty((len(rows), self.filters.shape[2]), np.float32)
        where = np.empty(best.shape, np.int64)
        for i in range(0, len(rows), 64):
            part = rows[i : i + 64]
            response = self.filters[0][part[:, : CHUNK - WIDTH + 1]]
            for w in range(1, WIDTH):
                response += self.filters[w][part[:, w : CHUNK - WIDTH + 1 + w]]
            at = response.argmax(1)
            where[i : i + 64] = at
            best[i : i + 64] = np.take_along_axis(response, at[:, None], 1)[:, 0]
        return np.maximum(best, 0), where

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))

    def score(self, text: bytes) -> float:
        """The probability of good quality, from the whole text in bounded memory."""
        rows = chunks(text)
        most, total = np.zeros(self.filters.shape[2]), np.zeros(self.filters.shape[2])
        for i in range(0, len(rows), CHUNKS_AT_ONCE):
            best = self.pooled(rows[i : i + CHUNKS_AT_ONCE])[0]
            most, total = np.maximum(most, best.max(0)), total + best.sum(0, dtype=np.float64)
        return float(self.probability(np.concatenate([most, total / len(rows)])))


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> Network:
    """Fits filters and output by Adam on the chunks of labelled documents.

    Without documents of both labels there is nothing to learn: every score is
    then the share of label 1, or 0.5 without any document.
    """
    rng = np.random.default_rng(seed)
    net = Network(rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), rng.normal(0, 0.1, 2 * FILTERS), 0.0)
    share = float(np.mean(labels)) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        return Network(net.filters, np.zeros(2 * FILTERS), {0.0: -30.0, 1.0: 30.0}.get(share, 0.0))
    moments = [[np.zeros_like(p, np.float32) for p in (net.filters, net.weights, np.zeros(1))] for _ in range(2)]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            some = order[i : i + BATCH]
            step += 1
            _step(net, [texts[j] for j in some], labels[some], moments, step, 0.01 * (1 - epoch / EPOCHS))
    return net


def _step(net: Network, texts: list[np.ndarray], labels: np.ndarray, moments: list, step: int, rate: float) -> None:
    rows = np.concatenate(texts)
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    starts = np.searchsorted(doc, np.arange(len(texts)))
    sizes = np.diff(np.r_[starts, len(doc)])[:, None]
    best, where = net.pooled(rows)
    most = np.maximum.reduceat(best, starts)
    features = np.concatenate([most, np.add.reduceat(best, starts) / sizes], axis=1)
    error = (net.probability(features) - labels) / len(labels)
    # A chunk's response counts in its document's mean, and in the maximum if it is the largest.
    down = error[:, None] * net.weights
    wide = (down[:, FILTERS:] / sizes)[doc] + np.where(best == most[doc], down[:, :FILTERS][doc], 0)
    wide = np.where(best > 0, wide, 0).astype(np.float32)
    gradient = np.zeros_like(net.filters)
    row, filt = np.arange(len(rows))[:, None], np.arange(FILTERS)[None, :]
    for w in range(WIDTH):
        np.add.at(gradient[w], (rows[row, where + w], filt), wide)
    gradients = (gradient, features.T @ error + 1e-4 * net.weights, np.array([error.sum()]))
    moves = []
    for k, g in enumerate(gradients):
        moments[0][k] = 0.9 * moments[0][k] + 0.1 * g
        moments[1][k] = 0.99 * moments[1][k] + 0.01 * g * g
        moves.append(rate * (moments[0][k] / (1 - 0.9**step)) / (np.sqrt(moments[1][k] / (1 - 0.99**step)) + 1e-8))
    net.filters -= moves[0].astype(np.float32)
    net.weights -= moves[1]
    net.bias -= float(moves[2][0])


def held_out(key: Column) -> Column:
    """True for the third of all keys that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    rows: int = TRAINING_ROWS, size: int = TRAINING_BYTES,
) -> Network:
    """Learns from the whole texts of at most ``rows`` labelled documents, chosen by the hash of their key.

    Held-out keys, null labels and keys whose labels differ are left out, and of rows
    that share a key the one with the least text counts.  No further document is
    taken once the texts have ``size`` bytes, which bounds what the driver receives.
    """
    known = labels.filter(~held_out(F.col(key)) & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key"))
    known = known.agg(F.min(label).alias("_label"), F.max(label).alias("_other")).filter("_label = _other")
    known = known.orderBy(F.xxhash64("_key"), "_key").limit(rows)
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(known), "_key")
    found = found.groupBy("_key").agg(F.min("_label").cast("int").alias("_label"), F.coalesce(F.min("_text"), F.lit("")).alias("_text"))
    before = Window.orderBy(F.xxhash64("_key"), "_key").rowsBetween(Window.unboundedPreceding, -1)  # over ``rows`` rows at most
    found = found.withColumn("_before", F.coalesce(F.sum(F.octet_length("_text")).over(before), F.lit(0)))
    sample = found.filter(F.col("_before") < size).select("_key", "_label", "_text").toPandas().sort_values("_key")
    return train([chunks(t.encode()) for t in sample["_text"]], sample["_label"].to_numpy(float))


def quality_score(text: Column, net: Network) -> Column:
    """The probability that a text is of good quality; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([net.score((t or "").encode()) for t in texts], dtype=float)

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row; an empty table gives no rows.

    Only the text enters a score, so repeated rows score alike.
    """
    net = fit(docs, labels, key, text)
    scored = docs.select(key, held_out(F.col(key)).alias("held_out"), quality_score(F.col(text), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

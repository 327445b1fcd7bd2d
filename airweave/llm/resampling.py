"""Drawing the documents that look most like a target collection.

Runs of one to three words are hashed into a fixed number of buckets.  How much
more often a bucket occurs in the target than in the corpus is its gain, and a
document's weight is the sum of the gains of its runs.  With random noise of a
Gumbel distribution added, the documents with the highest scores are a sample
without replacement in proportion to the weights' exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.llm.sample_sort import with_ranks
from airweave.llm.tables import plain_words, stored

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """How many words each block of a text adds, and the buckets of all runs that end in them.

    The checksum of a run continues that of the run without its last word.
    """
    before: list[bytes] = []
    for block in plain_words(text):
        words = before + block
        spaced = [b" " + w for w in words]
        sums, found = list(map(crc32, words)), []
        for n in range(1, LONGEST_RUN + 1):
            if n > 1:
                sums = list(map(crc32, spaced[n - 1 :], sums))
            found += sums[max(0, len(before) - n + 1) :]
        yield len(words) - len(before), np.array(found, np.int64) % BUCKETS
        before = words[-(LONGEST_RUN - 1) :]


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in batch["text"]:
                for _, buckets in feature_buckets(t):
                    total += np.bincount(buckets, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})[total > 0]

    parts = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the
    target, rounded down; every bucket counts once more than it occurs."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, key: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """One row per input row: key, ``n_words``, ``n_features``, ``weight``, ``score``, ``rank``.

    Of the documents with at least ``LEAST_WORDS`` words, ``percent`` in a hundred
    are drawn, rounded down; ``rank`` numbers them by falling score, ties by key.
    The others have none.  A null text has no words.  The noise depends on the key
    and ``seed``, so reruns agree and rows with equal keys share their noise; a null
    key counts as an empty one and comes first among ties.  Without any target
    text, the documents whose words are rare in the corpus weigh most.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = np.zeros((len(texts), 3), np.int64)
        for i, t in enumerate(texts):
            for words, buckets in feature_buckets(t):
                rows[i] += words, len(buckets), gain[buckets].sum()
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    seeded = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    hashed = F.conv(F.substring(F.sha2(seeded, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 2.0**32)))
    weighed = docs.select(F.col(key).alias("key"), noise.alias("noise"), weigh(text).alias("w")).select(
        "key", "w.*", (F.col("w.weight") + F.col("noise")).alias("score"), F.monotonically_increasing_id().alias("row")
    )
    rows = stored(
        weighed.withColumns({"short": F.col("n_words") < LEAST_WORDS, "falling": -F.col("score")}), "resampling-scores"
    )
    drawn = rows.filter("not short").count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    ranked = with_ranks(rows, ["short", "falling", "key", "row"])
    return ranked.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", rank)

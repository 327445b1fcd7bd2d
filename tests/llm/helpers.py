"""Small tables for the tests of corpus operations; all their texts and numbers are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, sources=None):
    """Documents with one column more, named like the ones that operators add."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_key(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}

"""The corpus operations over a folder of tables: hashes, counts and labels against plain versions."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from airweave.llm import queries
from tests.llm.helpers import by_key, documents, prose
from tests.llm.test_deduplication import _bytes_kept, _corpus, _words_kept
from tests.llm.test_notices_and_turns import words

NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    named = [" ".join(rng.choice([*" ".join(NAMES).split(), "MIT License", "cc-BY 4.0", "other"]) for _ in range(40)) for _ in range(30)]
    return [*_corpus(), *named]


@pytest.fixture(scope="module")
def root(spark, texts, tmp_path_factory):
    """Tables made up for the tests, with columns named like those that the operations add."""
    root = str(tmp_path_factory.mktemp("tables"))
    clashing = documents(spark, texts, [("a", "b", None)[i % 3] for i in range(len(texts))]).selectExpr(
        "*", "1 as _copies", "2 as _score", "3 as _row_hash", "4 as size", "5 as rank"
    )
    clashing.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(0, "plain words of a benchmark"), (1, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_what_deduplication_keeps(spark, root, texts):
    found = by_key(queries.unrepeated_passages(spark, root))
    for i, (n, removed, kept) in enumerate(_words_kept(texts, 50)):
        assert tuple(found[i]) == (i, n, removed, sha256(kept.encode()).hexdigest())
    found = by_key(queries.unrepeated_strings(spark, root))
    for i, (n, removed, spans, kept) in enumerate(_bytes_kept(texts, 100)):
        assert tuple(found[i]) == (i, n, removed, spans, sha256(kept).hexdigest())


def test_licence_names_and_labels(spark, root, texts):
    found = by_key(queries.licence_notices(spark, root))
    for i, text in enumerate(texts):
        plain, places, labels = words(text), [], set()
        for name, label in NAMES.items():
            n = name.split()
            at = [k for k in range(len(plain)) if plain[k : k + len(n)] == n]
            places, labels = places + at, labels | ({label} if at else set())
        row = found[i]
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(plain), len(places), ",".join(sorted(labels)))
        assert (row["first_word"], row["last_word"]) == (min(places, default=None), max(places, default=None))
        assert labels <= set(row["labels"].split(",")) and row["labels"].split(",") == sorted(set(row["labels"].split(",")))
        assert 0 <= row["score"] <= 1


def test_words_taken_by_the_mix(spark, root, texts):
    rows = queries.source_mix(spark, root).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode().split())
        assert r["taken"] in [r["size"] * k for k in range(4)]
    for source in range(3):
        own = [r for r in rows if r["doc_id"] % 3 == source]
        # Whole copies can miss a target by half of the longest document, which one source is mostly made of.
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2


def test_a_twentieth_is_drawn(spark, root, texts):
    drawn = [r for r in queries.target_like_documents(spark, root).collect() if r["rank"]]
    long = sum(len(words(t)) >= 20 for t in texts)
    assert sorted(r["rank"] for r in drawn) == list(range(1, long * 5 // 100 + 1))

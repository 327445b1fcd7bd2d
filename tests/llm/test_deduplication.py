"""Passage, string and near-duplicate removal against brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from airweave.llm import repeats
from airweave.llm.components import components
from airweave.llm.simhash import near_duplicates
from airweave.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages
from airweave.llm.suffix_dedup import remove_repeated_strings, suffix_array
from tests.llm.helpers import DOCUMENTS, by_key, documents, prose


def _corpus() -> list[str | None]:
    rng = random.Random(1)
    shared, line = prose(rng, 70), prose(rng, 12)
    texts: list[str | None] = [None, "", "short text", " \t ", prose(rng, 49)]
    texts += [f"{prose(rng, 30)} {shared} {prose(rng, 20)}" for _ in range(6)]
    texts += [f"{prose(rng, 40)} {line} {prose(rng, 40)}" for _ in range(6)]
    texts += [texts[5]] * 3 + [shared * 2, "ab " * 90, "ab " * 90, "é" * 150, "x" + "é" * 150, prose(rng, 5000)]
    words = texts[6].split()
    return texts + [" ".join([*words[:60], "new", *words[61:]]), texts[-1][3000:9000]]


def _words_kept(texts, window):
    first, out = {}, []
    words = [(t or "").encode().split() for t in texts]
    for i, w in enumerate(words):
        for j in range(len(w) - window + 1):
            first.setdefault(tuple(w[j : j + window]), i)
    for i, w in enumerate(words):
        gone = np.zeros(len(w), bool)
        for j in range(len(w) - window + 1):
            if first[tuple(w[j : j + window])] < i:
                gone[j : j + window] = True
        out.append((len(w), int(gone.sum()), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    return out


def _bytes_kept(texts, window):
    seen, out = set(), []
    for t in texts:
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for j in range(len(b) - window + 1):
            if b[j : j + window] in seen:
                gone[j : j + window] = True
            seen.add(b[j : j + window])
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((len(b), int(gone.sum()), runs, np.frombuffer(b, np.uint8)[~gone].tobytes()))
    return out


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_passages_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = _corpus()
    found = by_key(remove_repeated_passages(documents(spark, texts)))
    assert [tuple(found[i])[1:] for i in range(len(texts))] == _words_kept(texts, 50)


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_strings_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = _corpus()
    found = by_key(remove_repeated_strings(documents(spark, texts)))
    assert [(r[1], r[2], r[3], bytes(r[4])) for r in (found[i] for i in range(len(texts)))] == _bytes_kept(texts, 100)


def test_rows_without_or_with_a_shared_key(spark):
    text = prose(random.Random(2), 80)
    rows = [(None, text, None, None, None), (1, text, None, None, None), (1, text, None, None, None), (2, text, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for remove in (remove_repeated_passages, remove_repeated_strings):
        got = sorted((r["doc_id"] or 0, r["n_removed"] > 0) for r in remove(docs).collect())
        assert got == [(0, False), (1, False), (1, False), (2, True)]


def test_empty_tables(spark):
    none = documents(spark, [])
    for remove in (remove_repeated_passages, remove_repeated_strings, near_duplicates):
        assert remove(none).collect() == []


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = rng.integers(1, rng.integers(2, 5), rng.integers(0, 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_automaton_finds_longest_matches():
    rng = random.Random(3)
    for _ in range(100):
        known = [[rng.choice("abc") for _ in range(rng.randrange(12))] for _ in range(3)]
        asked = [rng.choice("abcd") for _ in range(15)]
        automaton = SuffixAutomaton()
        for words in known:
            automaton.add(words)
        runs = {tuple(w[a:b]) for w in known for a in range(len(w)) for b in range(a, len(w) + 1)} | {()}
        longest = [max(n for n in range(end + 2) if tuple(asked[end + 1 - n : end + 1]) in runs) for end in range(len(asked))]
        assert list(automaton.matches(asked)) == longest


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("crowded", [64, 2])
def test_near_duplicates_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr("airweave.llm.simhash.CROWDED", crowded)
    rng = random.Random(4)
    texts: list[str | None] = [None, "", "One two", "one TWO", "a b c d"]
    for _ in range(8):
        words = prose(rng, 400).split()
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(words))
            words[rng.randrange(400)] = "changed"
    prints = [_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    found = by_key(near_duplicates(documents(spark, texts)))
    assert [(found[i]["fingerprint"], found[i]["component_id"]) for i in range(len(texts))] == [
        (f"{p:016x}", c) for p, c in zip(prints, component)
    ]
    assert len(set(component)) < len(texts) - 5


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = by_key(components(spark.createDataFrame(links, "a long, b long")), "node")
    assert {n: r["component"] for n, r in found.items()} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).filter(F.lit(True)).collect() == []

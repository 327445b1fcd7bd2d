"""Licence notices, repaired conversations and resampling, against plain versions."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from airweave.llm import conversations, sample_sort
from airweave.llm.conversations import costs, repair, repaired
from airweave.llm.licences import LICENCES, find_licences
from airweave.llm.resampling import resample
from airweave.llm.sample_sort import with_ranks
from tests.llm.helpers import by_key, documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


# Texts made up around the names and notices of licences.
def test_licence_names_stand_word_for_word(spark):
    rng = random.Random(3)
    some = ["GNU", "gnu general", "General Public", "license", "public license;", "mit", "MIT License.", "cc-by", "CC", "by", "élan", "Apache\nLicense"]
    texts = [" ".join(rng.choice(some) for _ in range(rng.randrange(60))) for _ in range(80)] + [None, "", "mit license " * 200_000]
    found = by_key(find_licences(documents(spark, texts)))
    names = [licence for licence in LICENCES if not licence.must_have]
    for i, text in enumerate(texts[:-1]):
        plain = words(text)
        places = [(n.text, at) for n in names for k in [n.text.split()] for at in range(len(plain)) if plain[at : at + len(k)] == k]
        assert found[i]["n_words"] == len(plain)
        assert [(x["text"], x["word"]) for x in found[i]["notices"]] == places
    assert len(found[len(texts) - 1]["notices"]) == 200_000


@pytest.mark.parametrize("licence", [x for x in LICENCES if x.must_have], ids=lambda x: x.label)
def test_long_notices_may_differ_in_some_words(spark, licence):
    plain = licence.text.split()
    free = [i for i, w in enumerate(plain) if all(w not in p.split() for p in licence.must_have)]
    changed = [w if i not in free[:1] else "other" for i, w in enumerate(plain)]
    without = licence.text.replace(licence.must_have[0].split()[-1], "other")
    texts = [f"{prose(random.Random(1), 30)} {' '.join(t)}" for t in (plain, changed, without.split(), sorted(plain))]
    found = by_key(find_licences(documents(spark, texts)))
    notices = [[(x["word"], x["share"]) for x in found[i]["notices"] if x["text"] == licence.text] for i in range(4)]
    assert notices[0] == [(30, 1.0)]
    assert [at for at, _ in notices[1]] == [30] and 0.8 < notices[1][0][1] <= 1
    assert notices[2:] == [[], []]


def _cheapest(turns: list[tuple]) -> tuple[int, str, list]:
    """Cost, edits and result of the best repair, by trying all edits in order of cost and letters."""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    heap, seen = [(0, "", 0, "", [])], set()
    while heap:
        cost, edits, i, last, out = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        for role in ("user", "assistant"):
            if (last, role[0]) in follows:
                heapq.heappush(heap, (cost + 2, edits + "I", i, role[0], [*out, (role, "")]))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                stays = fault == "truncated"
                for name, letter, price in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    if (last, name[:1]) in follows:
                        heapq.heappush(heap, (cost + price + stays, edits + letter, i + 1, name[:1], [*out, (name, text)]))
    raise AssertionError


def _judged(rows: list[tuple]) -> list[tuple]:
    out, seen = [], set()
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", hashlib.sha256((r[2] or "").encode()).hexdigest())):
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        out.append((role, text, fault))
    return out


# Chat turns made up for the test.
@pytest.mark.parametrize("chunk", [8192, 5])
def test_conversations_are_repaired_at_the_least_cost(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversations, "CHUNK_ROWS", chunk)
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "And", "", " \n", None, "Why? ", "é."]
    rows = [
        (c, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}.", "x")
        for c in [None, *range(40)] for _ in range(rng.randrange(1, 12))
    ]
    rows += [(99, t, "user" if t % 2 else "assistant", f"{t}.", "x") for t in range(60)] + rows[:9]
    found = repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rank string")).persist()
    turns, lines, prices = defaultdict(list), defaultdict(list), Counter()
    for r in found.withColumn("price", costs()).orderBy("rank").collect():
        turns[r["conv_id"]].append(r)
        prices[r["conv_id"]] += r["price"]
    for r in repaired(found).orderBy("rank", "step").collect():
        lines[r["conv_id"]].append((r["role"], r["text"]))
    by_conversation = defaultdict(list)
    for c, turn, role, text, _ in rows:
        by_conversation[c].append((turn, role, text))
    assert set(turns) == set(by_conversation)
    for c, own in by_conversation.items():
        judged = _judged(own)
        cost, edits, out = _cheapest(judged)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(judged, judged[1:], strict=False)]
        assert [r["fault"] for r in turns[c]] == [f for _, _, f in judged]
        assert ("".join(r["edits"] for r in turns[c]), prices[c], lines[c]) == (edits, cost, out)
        assert [r["illegal"] for r in turns[c]] == [False, *(p not in ("su", "ua", "au") for p in pairs)]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair(none).collect() == repaired(repair(none)).collect() == []


@pytest.mark.parametrize("segment_rows", [1_000_000, 10])
def test_ranks_of_all_rows(spark, tmp_path, monkeypatch, segment_rows):
    monkeypatch.setattr(sample_sort, "SEGMENT_ROWS", segment_rows)
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 1, 1, 2, -3]), rng.choice([None, "a", "b"]), i) for i in range(1000)]
    spark.createDataFrame(rows, "a int, b string, i int").repartition(7).write.parquet(f"{tmp_path}/rows")
    ranked = with_ranks(spark.read.parquet(f"{tmp_path}/rows"), ["a", "b", "i"])
    expected = sorted(rows, key=lambda r: [(v is not None, v or 0) if not isinstance(v, str) else (True, v) for v in r])
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [(*r, n) for n, r in enumerate(expected, 1)]


def test_resampling_matches_its_formula(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(1, 90), 50 if i % 3 else 500) for i in range(300)] + [None, "", "É a-B " * 15, "x " * 900_000]
    wanted = [prose(rng, 60, 50) for _ in range(10)] + [None]
    drawn = by_key(resample(documents(spark, texts), spark.createDataFrame([(t,) for t in wanted], "text string"), percent=10))

    def buckets(text: str | None) -> list[int]:
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    features = [buckets(t) for t in texts]
    s, t = Counter(b for f in features for b in f), Counter(b for w in wanted for b in buckets(w))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    scores = {}
    for i, found in enumerate(features):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (drawn[i]["n_features"], drawn[i]["weight"], drawn[i]["score"]) == (len(found), weight, score)
        if len(words(texts[i])) >= 20:
            scores[i] = score
    best = sorted(scores, key=lambda i: (-scores[i], i))[: len(scores) // 10]
    assert {i: r["rank"] for i, r in drawn.items() if r["rank"]} == {i: n for n, i in enumerate(best, 1)}


def test_resampling_without_documents_or_target(spark):
    docs, none = documents(spark, ["one two", *["a b c d " * 6] * 40]), spark.createDataFrame([], "text string")
    assert resample(docs.limit(0), docs).collect() == []
    same_key = docs.withColumn("doc_id", F.when(F.col("doc_id") > 20, F.col("doc_id")))
    assert sorted(r["rank"] for r in resample(same_key, none).collect() if r["rank"]) == [1, 2]

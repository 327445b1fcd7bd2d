"""Quality, personal data, sharding, packing and mixing on small rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airweave.llm import pii, quality
from airweave.llm.mixing import apply_mix, mix_sources
from airweave.llm.packing import first_fit_decreasing, pack_documents, packed_sequences
from airweave.llm.sharding import assign_shards, write_shards
from tests.llm.helpers import DOCUMENTS, by_key, documents, prose


def test_quality_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_documents(docs, labels).filter("held_out").join(labels, "doc_id")
    right = dict(scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect())
    assert right[1] > 0.98 and right[0] > 0.85


def test_quality_without_anything_to_learn(spark):
    docs = documents(spark, [None, "", "text", "x" * 5000])
    labels = spark.createDataFrame([(0, None), (2, 1)], "doc_id long, quality int")
    assert {r["predicted"] for r in quality.score_documents(docs, labels).collect()} == {1}
    assert {r["score"] for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(docs.limit(0), labels).collect() == []


def test_chunks_cover_every_byte():
    for n in (0, 1, 64, 65, 511, 512, 513, 960, 961, 5000):
        text = bytes(i % 251 + 1 for i in range(n))
        rows = quality.chunks(text)
        joined = b"".join(r[: quality.STRIDE].tobytes() for r in rows[:-1]) + rows[-1].tobytes()
        assert joined.rstrip(b"\0") == text


# All identifiers below are made up for these tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _plain(text: str) -> list:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    fits = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        "card": lambda m: 12 <= len(digits(m)) <= 19 and pii.luhn(digits(m)),
        "phone": lambda m: 9 <= len(digits(m)) <= 15,
    }
    found = [(m.start(), m.end(), k) for k, p in PLAIN.items() for m in re.finditer(p, text) if fits[k](m)]
    return sorted(found, key=lambda s: (s[0], list(PLAIN).index(s[2])))


def test_plain_identifiers_match_their_patterns():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@-+ 20_(5.@") for _ in range(rng.randrange(40)))
        assert pii.identifiers(text) == _plain(text)


@pytest.mark.parametrize(
    ("text", "hidden"),
    [
        ("ask ann (at) mail (dot) example (dot) com now", "ask <EMAIL> now"),
        ("ask ann at mail dot example dot org please", "ask <EMAIL> please"),
        ("ask john dot smith at example dot com now", "ask <EMAIL> now"),
        ("ask john dot smith (at) example (dot) com now", "ask <EMAIL> now"),
        ("ask ann at mail dot example dot ca now", "ask <EMAIL> now"),
        ("look at the dot product, then meet at example.com", "look at the dot product, then meet at example.com"),
        ("ask аnn@exаmple.com", "ask <EMAIL>"),
        ("ask jоhn@example.com now", "ask <EMAIL> now"),
        ("ask ann@mail.exаmple.com now", "ask <EMAIL> now"),
        ("ask jo\u00adhn@example.com now", "ask <EMAIL> now"),
        ("ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ!", "<EMAIL>!"),
        ("call plus four four seven seven zero zero nine zero zero one two now", "call <PHONE> now"),
        ("four one one one one one one one one one one one one one one one", "<CARD>"),
        ("look at the dot on it, one two three four", "look at the dot on it, one two three four"),
        ("é a@b.co 10.0.0.1", "é <EMAIL> <IP>"),
    ],
)
def test_disguised_identifiers(text, hidden):
    assert pii.redact_text(text) == hidden


def test_disguised_identifiers_beside_their_plain_fragments():
    text = "jоhn@example.com, a@b.co"
    plain = pii.identifiers(text)
    assert pii.listed(plain) == "email:2:16,email:18:24"
    assert pii.disguised(text, plain) == [(0, 16, "email")]


def test_personal_data_of_odd_rows(spark):
    docs = documents(spark, [None, "", "a@b.co " + "x" * 100_000 + " 10.0.0.1"])
    found = by_key(pii.find_personal_data(docs))
    assert [found[i]["spans"] for i in range(3)] == ["", "", "email:0:6,ip:100008:100016"]
    assert [r[0] for r in docs.select(pii.redacted(F.col("text"))).collect()][:2] == [None, ""]


def test_shards_keep_their_limit(spark, tmp_path):
    rng = random.Random(7)
    texts = [None, "", "x" * 5000] + ["y" * rng.randrange(1, 900) for _ in range(400)]
    docs = documents(spark, texts)
    repeated = spark.createDataFrame([(None, "z" * 300, None, None, None)] * 20, DOCUMENTS)
    shards = assign_shards(docs.unionByName(repeated), 2000)
    rows = shards.collect()
    sizes, prefixes = defaultdict(list), {r["shard"] for r in rows}
    for r in rows:
        sizes[r["shard"], r["page"]].append(r["n_bytes"])
    assert len(rows) == len(texts) + 20
    assert all(sum(s) <= 2000 or len([x for x in s if x]) == 1 for s in sizes.values())
    assert not any(a != b and b.startswith(a) for a in prefixes for b in prefixes)
    # No split without need: two halves of a bucket exceed the limit together.
    total = Counter()
    for r in rows:
        for n in range(1, len(r["shard"]) + 1):
            total[r["shard"][:n]] += r["n_bytes"]
    assert all(total[p[:-1]] > 2000 for p in prefixes if len(p) > 1)
    assert {r["shard"] for r in assign_shards(docs, 1 << 30).collect()} == {"b"}
    assert assign_shards(docs.limit(0), 2000).collect() == []
    write_shards(docs, assign_shards(docs, 20_000), str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(texts)


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    rng = random.Random(8)
    odd = [None, "", "It's 2024, ISN'T it?!.. <|endoftext|> ÉÉ x\x1cy", "<|ENDOFTEXT|> a", prose(rng, 4000)]
    return odd + [prose(rng, rng.randrange(600)) for _ in range(60)]


def test_pieces_hold_every_token_once(spark, tokenizer):
    texts, own = _texts(), Tokenizer.from_file(tokenizer)
    found = defaultdict(list)
    used = defaultdict(list)
    for r in pack_documents(documents(spark, texts), tokenizer).collect():
        found[r["doc_id"]].append(r)
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*own.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(found[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for pieces in used.values():
        ends = [0, *(a + n for a, n in sorted(pieces))]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 2048
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


def test_sequences_give_back_the_documents(spark, tokenizer):
    own = Tokenizer.from_file(tokenizer)
    texts = _texts()
    back = defaultdict(dict)
    for r in packed_sequences(documents(spark, texts), tokenizer).collect():
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["n_tokens"] <= 2048
        for doc, start, a, b in zip(r["doc_ids"], r["starts"], r["offsets"], [*r["offsets"][1:], len(ids)]):
            back[doc][start] = ids[a:b].tolist()
    joined = {doc: [i for _, piece in sorted(pieces.items()) for i in piece] for doc, pieces in back.items()}
    assert joined == {i: [*own.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_first_fit_decreasing_matches_a_plain_search():
    rng = np.random.default_rng(9)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        room, expected = [], np.zeros(len(lengths), int)
        for i in np.argsort(-lengths, kind="stable"):
            fits = [b for b, left in enumerate(room) if left >= lengths[i]]
            expected[i] = fits[0] if fits else len(room)
            room = room if fits else [*room, 100]
            room[expected[i]] -= lengths[i]
        assert first_fit_decreasing(lengths, 100)[0].tolist() == expected.tolist()


def test_mix_meets_its_targets(spark):
    rng = random.Random(10)
    sources = [None] * 40 + ["b"] * 500 + ["a"] * 30 + ["é"] * 200 + ["empty"]
    texts = [prose(rng, rng.choice([1, 5, 50, 300])) for _ in sources[:-1]] + [None]
    docs = documents(spark, texts, sources)
    rows = mix_sources(docs).collect()
    size = defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").split()) and 0 <= r["copies"] <= 3
        size[sources[r["doc_id"]]] += r["size"]
    weights = dict(zip(["a", "b", "empty", "é", None], [1, 2, 3, 1, 2]))
    expected, free, left = {}, set(weights), sum(size.values())
    while over := [s for s in free if left * weights[s] / sum(weights[x] for x in free) >= 3 * size[s]]:
        for s in over:
            expected[s] = 3 * size[s]
        free, left = free - set(over), left - sum(expected[s] for s in over)
    expected |= {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
    taken = defaultdict(int)
    for r in rows:
        s = sources[r["doc_id"]]
        assert r["source_size"] == size[s] and r["target"] == pytest.approx(expected[s])
        taken[s] += r["copies"] * r["size"]
    assert all(abs(taken[s] - expected[s]) <= 5 for s in size)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    assert apply_mix(docs, mix_sources(docs)).count() == sum(r["copies"] for r in rows)
    assert mix_sources(docs.limit(0)).collect() == []

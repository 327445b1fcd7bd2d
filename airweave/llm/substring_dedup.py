"""Removing word passages that an earlier document already has, with suffix automata.

Passages that may repeat are dealt to tasks by anchor (:mod:`airweave.llm.repeats`).
There each shard of reference passages becomes a suffix automaton, and later
documents' passages stream through it for their matching statistics: the length
of the longest match that ends at each word.  Where that reaches the threshold,
the words of the match are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.llm.repeats import Passages, kept_parts, repeated_spans, with_spans

WINDOW_WORDS = 50


class SuffixAutomaton:
    """Recognises every run of words of the sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length, self.last, self.ends = [-1], [0], 0, 0

    def add(self, words: list[bytes]) -> None:
        """Adds a sequence; a mark that equals no word keeps it apart from the next one."""
        for word in words:
            self._extend(word)
        self.ends += 1
        self._extend(self.ends)

    def _extend(self, word: bytes | int) -> None:
        steps, link, length = self.next, self.link, self.length
        new, at = len(steps), self.last
        steps.append({})
        link.append(0)
        length.append(length[at] + 1)
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            to = steps[at][word]
            if length[at] + 1 < length[to]:
                copy = len(steps)
                steps.append(steps[to].copy())
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = copy
                    at = link[at]
                link[to] = to = copy
            link[new] = to
        self.last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """For every word, the length of the longest known run that ends there."""
        steps, link, length = self.next, self.link, self.length
        at = n = 0
        for word in words:
            while at and word not in steps[at]:
                at = link[at]
                n = length[at]
            if word in steps[at]:
                at, n = steps[at][word], n + 1
            yield n


def _compare(window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Matches every document's passages against those of the documents before it."""
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        spans: list[tuple[int, int, int]] = []
        for _, of_anchor in groupby(rows, key=lambda row: row[0]):
            known = SuffixAutomaton()
            for doc_id, own in groupby(of_anchor, key=lambda row: row[1]):
                passages = [(start, text.split(b" ")) for _, _, start, _, text in own]
                for start, words in passages:
                    if known.ends:
                        spans += [(doc_id, start + i + 1 - window, start + i + 1) for i, n in enumerate(known.matches(words)) if n >= window]
                for words in {tuple(words) for _, words in passages}:
                    known.add(words)
            if len(spans) > 100_000:
                yield _batch(spans)
                spans = []
        yield _batch(spans)

    return compare


def _batch(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """Spans, each with the following ones of its document that it overlaps."""
    ends = np.array(spans, np.int64).reshape(-1, 3)
    doc, first, last = ends.T
    new = np.ones(len(ends), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (first[1:] > last[:-1]) | (first[1:] < first[:-1])
    starts = np.flatnonzero(new)
    columns = (doc[starts], first[starts], last[np.append(starts[1:] - 1, len(ends) - 1)] if len(ends) else last)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "from", "to"])


def _word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _words(text: bytes):
    words = text.split()
    return lambda a, b: b" ".join(words[a:b])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, ``n_words``, ``n_removed``, ``kept``.

    A word is removed if some ``window`` consecutive words around it also occur in
    a document with a smaller key.  Documents are judged as they come in, not by
    what is left of them.  ``kept`` joins the remaining words by single spaces.
    A null or empty text has no words.  A row with a null key is returned whole
    and removes nothing; rows that share a key are versions of one document, and
    a passage removed from one of them is removed at the same place of all.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    what = Passages(window, 1 << (window // 5).bit_length() - 1, _word_hashes, _words, within=False)
    spans = repeated_spans(docs, what, _compare(window))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch[1].cast(pa.binary()), batch[2].to_pylist(), strict=True):
                words = (text.as_py() or b"").split()
                parts, removed, _ = kept_parts(len(words), spans)
                rows.append((len(words), removed, b" ".join(b" ".join(words[a:b]) for a, b in parts).decode()))
            n, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch[0], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    kept = with_spans(docs, spans).mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")
    return kept.withColumnRenamed("doc_id", key)

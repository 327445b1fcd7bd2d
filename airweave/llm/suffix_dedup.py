"""Removing repeated byte strings with suffix arrays built by difference cover.

Passages that may repeat are dealt to tasks by anchor (:mod:`airweave.llm.repeats`).
A task sorts all suffixes of its passages: those at two of every three places
first, by triples of bytes that are named and sorted again by name until all names
differ; the remaining ones by their first byte and the suffix after it; then both
are merged.  Equal strings are now neighbours, so comparing the prefixes of
neighbours finds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airweave.llm.repeats import Passages, kept_parts, mixed, repeated_spans, with_spans

WINDOW_BYTES = 100
GRAM_BYTES = 32
BYTES_AT_ONCE = 1 << 20


def _packed(*keys: np.ndarray) -> np.ndarray:
    """Rows of keys as one number each, in the same order."""
    packed = keys[0]
    for key in keys[1:]:
        span = int(key.max(initial=0)) + 1
        if (int(packed.max(initial=0)) + 1) * span >= 1 << 63:
            packed = np.unique(packed, return_inverse=True)[1]
        packed = packed * span + key
    return packed


def _names(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of packed rows, and each row's rank; equal rows have equal ranks from 1."""
    order = np.argsort(rows)
    ordered = rows[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
    return order, rank


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order; ``text`` holds numbers from 1."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    # Places 1 and 2 of every three; one more at the end where the last remaining suffix needs it.
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    order, name = _names(_packed(s[sample], s[sample + 1], s[sample + 2]))
    if name.max() < len(sample):
        order = suffix_array(name)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sampled = sample[order]
    rest = np.arange(0, n, 3)
    key = _packed(s[rest], rank[rest + 1])
    rest = rest[np.argsort(key)]
    # A remaining suffix comes after all smaller ones of its own kind and of both kinds of samples.
    before = np.arange(len(rest))
    for kind in (1, 2):
        own = sampled[sampled % 3 == kind]
        both = np.concatenate([own, rest])
        key = _packed(*(s[both + i] for i in range(kind)), rank[both + kind])
        before += np.searchsorted(key[: len(own)], key[len(own) :])
    merged = np.full(len(sampled) + len(rest), -1, np.int64)
    merged[before] = rest
    merged[merged < 0] = sampled
    return merged[merged < n]


def later_windows(text: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of the windows at ``starts`` equal one further left in ``text``."""
    at = np.full(len(text), -1, np.int64)
    at[starts] = np.arange(len(starts))
    order = at[suffix_array(text.astype(np.int64) + 1)]
    order = order[order >= 0]
    # Neighbours are compared eight bytes at a time, and only as long as they agree.
    eight = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(8, np.uint8)), 8)
    same = np.arange(1, len(order))
    for offset in [*range(0, window - 8, 8), window - 8]:
        a, b = starts[order[same - 1]] + offset, starts[order[same]] + offset
        same = same[eight[a].view(np.uint64)[:, 0] == eight[b].view(np.uint64)[:, 0]]
    new = np.ones(len(order), bool)
    new[same] = False
    later = np.ones(len(order), bool)
    later[np.minimum.reduceat(order, np.flatnonzero(new))] = False
    return later


def _spans(rows: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """Repeats among passages sorted by anchor, document and place.

    Equal windows have equal anchors, so the one further left is the earlier one.
    """
    table = pa.Table.from_batches(rows)
    doc, start, windows = (table[c].to_numpy() for c in ("doc_id", "start", "windows"))
    text = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
    ends = np.cumsum(windows.astype(np.int64) + window - 1)
    nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    later = later_windows(text, np.repeat(np.append(0, ends[:-1]), windows) + nth, window)
    doc, place = np.repeat(doc, windows)[later], (np.repeat(start, windows) + nth)[later]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:] - 1, len(doc) - 1) if len(doc) else first
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[first], place[first], place[last] + window)], ["doc_id", "from", "to"])


def _compare(window: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorts passages some megabytes at a time, all of an anchor together."""
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            anchor = batch["anchor"].to_numpy()
            if size > BYTES_AT_ONCE:
                cut = int(np.searchsorted(anchor, held[-1]["anchor"][-1].as_py(), "right"))
                if cut < len(anchor):
                    yield _spans([*held, batch[:cut]], window)
                    held, size, batch = [], 0, batch[cut:]
            held.append(batch)
            size += batch["text"].nbytes
        if size:
            yield _spans(held, window)

    return compare


def _byte_hashes(text: bytes) -> np.ndarray:
    return _OF_BYTE[np.frombuffer(text, np.uint8)]


_OF_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    A byte of the UTF-8 text is removed if some ``window`` bytes around it also
    start earlier: in a document with a smaller key, or further left in the same
    one.  Texts are judged as they come in.  ``kept`` holds the remaining bytes,
    which may split a character.  A null or empty text has no bytes.  A row with
    a null key is returned whole and removes nothing; rows that share a key are
    versions of one document, and a string removed from one of them is removed
    at the same place of all.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gram = min(GRAM_BYTES, 1 << (window // 3).bit_length() - 1)
    what = Passages(window, gram, _byte_hashes, lambda text: lambda a, b: text[a:b], within=True)
    spans = repeated_spans(docs, what, _compare(window))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch[1].cast(pa.binary()), batch[2].to_pylist(), strict=True):
                text = text.as_py() or b""
                parts, removed, n_spans = kept_parts(len(text), spans)
                rows.append((len(text), removed, n_spans, b"".join(text[a:b] for a, b in parts)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = [pa.int64()] * 3 + [pa.binary()]
            arrays = [batch[0], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kept = with_spans(docs, spans).mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumnRenamed("doc_id", key)

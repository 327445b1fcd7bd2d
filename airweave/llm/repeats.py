"""Finding passages that repeat across a corpus, without comparing all documents.

A text is a sequence of units (words or bytes), and a window is a fixed number
of consecutive ones.  Each window has an anchor, the least hash of the short
grams in it.  Equal windows have equal anchors, so only texts around equal
anchors need to meet.  Neighbouring windows mostly share their anchor: such a run
of windows is one row, with a hash of all the text it covers.

- A run whose text also occurs earlier is repeated as a whole.
- A run whose anchor occurs with other texts is compared with them: its text, cut
  out of the document, goes to the task of its anchor.
- So is a run in which the anchor's gram stands twice, as it may repeat itself.
- Any other run repeats nothing.

Where an anchor has very many runs, their windows are compared one by one by two
independent hashes, which Spark aggregates before it shuffles; no task gathers such
an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airweave.llm.tables import stored

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE = 1 << 18
LONGEST_RUN = 128
CROWDED = 20_000

RUNS = "anchor long, content long, doc_id long, start long, windows int, folded boolean"
SPANS = "doc_id long, from long, to long"


@dataclass(frozen=True)
class Passages:
    """What counts as a passage.

    ``window``: its length in units.  ``gram``: units of a gram, a power of two.
    ``units``: a hash for each unit of a text.  ``cut``: the text of units ``a``
    to ``b``.  ``within``: a passage may repeat one of its own document.
    """

    window: int
    gram: int
    units: Callable[[bytes], np.ndarray]
    cut: Callable[[bytes], Callable[[int, int], bytes]]
    within: bool


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def content_hashes(units: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the units from each ``first`` to its ``last``, wherever they stand."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(units * _powers(BASE, len(units)))])
    return mixed((sums[last] - sums[first]) * _powers(INVERSE, len(units) + 1)[first])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    if base not in _KNOWN or len(_KNOWN[base]) < n:
        _KNOWN[base] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n, SLICE), base)]))
    return _KNOWN[base][:n]


_KNOWN: dict[np.uint64, np.ndarray] = {}


def gram_hashes(units: np.ndarray, gram: int) -> np.ndarray:
    grams, size, base = units, 1, BASE
    while size < gram:
        grams = grams[:-size] * base + grams[size:]
        size, base = 2 * size, np.uint64(int(base) ** 2 % (1 << 64))
    return mixed(grams)


def sliding_minimum(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values."""
    reach = 1
    while reach < n:
        step = min(reach, n - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _stand_twice(grams: np.ndarray, anchor: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each run's anchor stands more than once among its ``sizes`` grams."""
    before = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(first - before, sizes)
    return np.add.reduceat(grams[at] == np.repeat(anchor, sizes), before, dtype=np.int64) > 1


def runs(units: np.ndarray, what: Passages) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first window and number of windows of every run, and if it may repeat itself."""
    window, per_window = what.window, what.window - what.gram + 1
    if len(units) < window:
        return *(np.zeros(0, np.int64),) * 4, np.zeros(0, bool)
    grams = gram_hashes(units, what.gram)
    anchor = sliding_minimum(grams, per_window)
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.append(first, len(anchor)))
    parts = -(-sizes // LONGEST_RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, left = np.repeat(first, parts) + nth * LONGEST_RUN, np.repeat(sizes, parts) - nth * LONGEST_RUN
    sizes = np.minimum(left, LONGEST_RUN)
    content = content_hashes(units, first, first + sizes + window - 1)
    folded = _stand_twice(grams, anchor[first], first, sizes + per_window - 1) if what.within else np.zeros(len(first), bool)
    return anchor[first].view(np.int64), content.view(np.int64), first, sizes, folded


def _all_runs(what: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), strict=True):
                units = what.units(text.as_py())
                for at in range(0, max(1, len(units) - what.window + 1), SLICE):
                    anchor, content, first, sizes, folded = runs(units[at : at + SLICE + what.window - 1], what)
                    found.append((anchor, content, np.full(len(first), doc_id), first + at, sizes.astype(np.int32), folded))
            if found:
                names = ["anchor", "content", "doc_id", "start", "windows", "folded"]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)

    return find


def _cut_out(what: Passages) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts of the runs to compare; for a crowded anchor a hash for each window instead."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, marks in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), batch[2].to_pylist(), strict=True):
                text = text.as_py()
                part = what.cut(text)
                units = None
                for m in marks:
                    start, n = m["start"], m["windows"]
                    if not m["crowded"]:
                        rows.append((m["anchor"], 0, doc_id, start, n, part(start, start + n + what.window - 1)))
                        continue
                    units = what.units(text) if units is None else units
                    at, own = np.arange(n), units[start : start + n + what.window - 1]
                    pair = [content_hashes(u, at, at + what.window).view(np.int64).tolist() for u in (own, mixed(own + BASE))]
                    rows += [(h, other, doc_id, start + i, 1, None) for i, (h, other) in enumerate(zip(*pair, strict=True))]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            names = ["anchor", "other", "doc_id", "start", "windows", "text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return cut


def repeated_spans(
    docs: DataFrame, what: Passages, compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """``doc_id, from, to``: units covered by windows that also start earlier.

    ``docs`` has ``doc_id`` and ``text``.  ``compare`` gets the runs to compare,
    all of an anchor in one task and sorted by anchor, document and start, as
    ``anchor, doc_id, start, windows, text``, and returns such spans.
    """
    docs = docs.filter("doc_id is not null and text is not null")
    order = ["content", "doc_id", "start"]
    anchor = Window.partitionBy("anchor").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = Window.partitionBy("anchor", "content").orderBy(*order[1:])
    first = F.first(F.struct("doc_id", "start")).over(same)
    earlier = first < F.struct("doc_id", "start") if what.within else first["doc_id"] < F.col("doc_id")
    marked = stored(
        docs.mapInArrow(_all_runs(what), RUNS)
        .withColumn("varied", F.col("folded") | (F.min("content").over(anchor) != F.max("content").over(anchor)))
        .withColumn("crowded", F.count("*").over(anchor) > CROWDED)
        .withColumn("copy", earlier)
        .filter("copy or varied")
        .select("anchor", "doc_id", "start", "windows", "copy", "crowded"),
        "repeated-runs",
    )
    marks = marked.filter("not copy").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("marks")
    )
    cut = docs.join(marks.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "marks")
    cut = stored(cut.mapInArrow(_cut_out(what), "anchor long, other long, doc_id long, start long, windows int, text binary"), "compared-runs")
    compared = (
        cut.filter("text is not null").drop("other").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(compare, SPANS)
    )
    single = cut.filter("text is null").drop("text")
    least = single.groupBy("anchor", "other").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    is_later = F.col("first") < F.struct("doc_id", "start") if what.within else F.col("first.doc_id") < F.col("doc_id")
    later = single.join(least, ["anchor", "other"]).filter(is_later)
    whole = [
        rows.select("doc_id", F.col("start").alias("from"), (F.col("start") + F.col("windows") + what.window - 1).alias("to"))
        for rows in (marked.filter("copy"), later)
    ]
    return compared.unionByName(whole[0]).unionByName(whole[1])


def joined(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one, in order."""
    if not len(first):
        return first, last
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.concatenate([[True], first[1:] > last[:-1]])
    return first[new], last[np.append(np.flatnonzero(new)[1:] - 1, len(last) - 1)]


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the spans of its id, ``spans``: null without any."""
    own = spans.groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    return docs.join(own.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "spans")


def kept_parts(n: int, spans: list[dict] | None) -> tuple[list[tuple[int, int]], int, int]:
    """What spans leave of ``n`` units; how many units and joined spans they remove."""
    ends = np.array([(s["from"], s["to"]) for s in spans or []], np.int64).reshape(-1, 2).clip(0, n)
    first, last = joined(ends[:, 0], ends[:, 1])
    parts = zip(np.append(0, last).tolist(), np.append(first, n).tolist(), strict=True)
    return [(a, b) for a, b in parts if a < b], int((last - first).sum()), int((last > first).sum())

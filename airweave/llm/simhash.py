"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two fingerprints up to four bits apart meet in the middle: some value lies
within two bits of both.  Emitting all values within two bits of a 64-bit
fingerprint takes 2,081 rows.  Most fingerprints have no partner, so a first
round works on parts: of three blocks, the two that differ least hold at most
two of four differing bits, and a value within one bit of both fingerprints
there takes 43 rows for each pair of blocks.  Buckets of such values are
verified on all 64 bits.  Where a bucket is crowded, its fingerprints emit their
whole ball instead; all that share a value there are links without comparison of
all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airweave.llm.components import components, spanning_links
from airweave.llm.tables import stored

SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4
CROWDED = 64
ROWS_PER_TASK = 2_000_000
BLOCKS = ((0, 22), (22, 43), (43, 64))


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    Letters A to Z count as lower case.  A bit is 1 if more than half of the
    shingles' hashes have it.  A text with fewer words than a shingle is one
    shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[shingle:] or starts[-1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for part in range(0, len(ends), 1 << 16):
        some = ends[part : part + (1 << 16)]
        hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts[part:], some)), np.uint64, len(some))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(ends), bitorder="little").view(np.int64)[0])


def _fingerprints(shingle: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", shingle) for t in batch[1].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found, pa.int64())], ["doc_id", "bits"])

    return run


def _block_keys(bits: Column) -> Column:
    """Every value within one bit of the fingerprint on each two of the three blocks."""
    keys = []
    for left_out in range(3):
        free = range(*BLOCKS[left_out])
        kept = [i for i in range(64) if i not in free]
        mask, tag = _signed(sum(1 << i for i in kept)), _signed(left_out << free[0])
        flips = [_signed(tag ^ (1 << i)) for i in kept]
        keys += [bits.bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip)) for flip in (tag, *flips)]
    return F.array(*keys)


def _ball_keys(bits: Column) -> Column:
    """Every 64-bit value within half of ``MAX_BITS`` of the fingerprint."""
    flips = [_signed(sum(1 << i for i in at)) for n in range(MAX_BITS // 2 + 1) for at in combinations(range(64), n)]
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: bits.bitwiseXOR(flip))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _bucket_links(whole_ball: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within the buckets of one task: ``a, b``, or ``a`` alone if its bucket is crowded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b[0].to_numpy(), b[1].to_numpy()) for b in batches]
        if not got:
            return
        key, bits = (np.concatenate(x) for x in zip(*got, strict=True))
        order = np.lexsort((bits, key))
        key, bits = key[order], bits[order]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[first, len(key)])
        crowded = np.zeros(0, np.int64)
        if whole_ball:
            at, most = np.flatnonzero(key[1:] == key[:-1]), 2
        else:
            size = np.repeat(sizes, sizes)
            crowded = np.unique(bits[size > CROWDED])
            at, most = np.flatnonzero((size > 1) & (size <= CROWDED)), CROWDED
        pairs = []
        for step in range(1, most):
            at = at[at + step < len(key)]
            at = at[key[at] == key[at + step]]
            near = at[np.bitwise_count((bits[at] ^ bits[at + step]).view(np.uint64)) <= MAX_BITS]
            pairs.append(np.stack([bits[near], bits[near + step]]))
            if not len(at):
                break
        a, b = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        a, b = spanning_links(a, b)
        ends = pa.concat_arrays([pa.array(b, pa.int64()), pa.nulls(len(crowded), pa.int64())])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([a, crowded]), pa.int64()), ends], ["a", "b"])

    return run


def _links(bits: DataFrame, keys: Callable[[Column], Column], per_row: int, whole_ball: bool) -> DataFrame:
    spark = bits.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + bits.count() * per_row // ROWS_PER_TASK)
    rows = bits.select(F.explode(keys(F.col("bits"))).alias("key"), "bits").repartition(tasks, "key")
    return stored(rows.mapInArrow(_bucket_links(whole_ball), "a long, b long"), "fingerprint-links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: key, ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in ``MAX_BITS`` bits or fewer are linked,
    and ``component_id`` is the smallest key that links reach.  Null and empty
    texts have fingerprint 0 and are linked like any other; so are repeated rows.
    A row with a null key is kept and takes part, but names no component unless
    all keys of its component are null.  An empty table gives no rows.
    """
    marked = stored(
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
            _fingerprints(shingle), "doc_id long, bits long"
        ),
        "fingerprints",
    )
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    links = _links(distinct.select("bits"), _block_keys, 131, False)
    crowded = stored(links.filter("b is null").select(F.col("a").alias("bits")).distinct(), "crowded-fingerprints")
    if not crowded.isEmpty():
        links = links.unionByName(_links(crowded, _ball_keys, 2081, True))
    groups = components(links.filter("b is not null"))
    joined = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    joined = stored(joined, "fingerprint-components")
    smallest = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = joined.join(smallest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        F.col("doc_id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )

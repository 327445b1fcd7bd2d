"""Packing tokenised documents into sequences of fixed length.

Documents are cut into full pieces and a rest.  Pieces are dealt to random
groups of bounded size, and each group is packed by first-fit decreasing: from
the longest piece on, each goes to the first sequence that has room.  A
tournament tree over the sequences' free room finds it in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_BYTES = 32 << 20
GROUP_DOCUMENTS = 20_000
CACHED_WORDS = 800_000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Little-endian unsigned 32-bit token ids by word, encoded when first asked for.

    For tokenizers that drop white space and lower all letters: those never join
    characters across white space, so a text's ids are its words' ids in order.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: bytes) -> bytes:
        ids = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        special = b"<|" in text  # only in its own spelling is a special token one id
        return b"".join(map(self.__getitem__, (text if special else text.lower()).split()))


@cache
def word_ids(path: str) -> WordIds:
    """One cache per Python process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def _pieces(tokenizer: str, length: int, end_id: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()), strict=True):
                ids = words.of(text.as_py() or b"") + end
                for start in range(0, len(ids), 4 * length):
                    piece = ids[start : start + 4 * length]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece if with_ids else None))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
            types = [pa.int64()] * 5 + [pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return cut


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every length; none may exceed ``room``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if tree[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, room - tree[node]
        tree[node] -= need
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins, offsets


def _pack(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        return group.assign(sequence_id=group.pop("group_no") * 2**32 + bins, offset=offsets)

    return pack


def _groups(docs: DataFrame, tokenizer: str, length: int, end_id: int, with_ids: bool, key: str, text: str) -> DataFrame:
    n_bytes, n = docs.agg(F.sum(F.octet_length(text)), F.count("*")).first()
    groups = 1 + max((n_bytes or 0) // GROUP_BYTES, n // GROUP_DOCUMENTS)
    return (
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .mapInArrow(_pieces(tokenizer, length, end_id, with_ids), PIECES)
        .withColumn("group_no", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``tokenizer`` is the path, on every executor, of a tokenizer file that drops
    white space.  Each document's ids end with ``end_id``, so a null or empty
    text is a piece of one token.  A null key is kept; rows equal in all columns
    are packed one by one.  An empty table gives no rows.
    """
    pieces = _groups(docs, tokenizer, length, end_id, False, key, text).drop("ids")
    return pieces.groupBy("group_no").applyInPandas(_pack(length), PLACED)


def packed_sequences(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The sequences themselves: ``sequence_id, n_tokens, doc_ids, starts, offsets, ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids without padding.  For
    each piece in its order there, ``doc_ids`` names its document, ``starts``
    where it begins in the document, and ``offsets`` where in the sequence.
    """
    pack = _pack(length)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        placed = pack(group).sort_values(["sequence_id", "offset"])
        rows = placed.groupby("sequence_id", sort=False).agg(
            n_tokens=("length", "sum"), doc_ids=("doc_id", list), starts=("start", list), offsets=("offset", list), ids=("ids", b"".join)
        )
        return rows.reset_index()

    pieces = _groups(docs, tokenizer, length, end_id, True, key, text)
    return pieces.groupBy("group_no").applyInPandas(
        fill, "sequence_id long, n_tokens long, doc_ids array<long>, starts array<long>, offsets array<long>, ids binary"
    )

"""Reading documents, and tables that cut a long plan in two."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.session import checkpoint_root
from airweave.sources.tables import read_table

# A word is a run of anything but ASCII white space; ``bytes.split()`` splits alike.
WORD = r"[^\x20\x09-\x0D]+"

# Digits, small letters and all bytes of characters beyond ASCII make plain words.
_IN_WORDS = bytes(b if b >= 0x80 or chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" else 0x20 for b in range(256))


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Later steps start from the files, so a lost executor costs its own tasks and
    not the steps before.  The folder keeps the files until it is cleaned.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; a null text has no bytes.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def plain_words(text: str | None, block_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text without punctuation and A-Z in small letters, by blocks of bounded size."""
    plain, start = (text or "").encode().lower().translate(_IN_WORDS), 0
    while start < len(plain):
        end = plain.find(b" ", start + block_bytes)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end

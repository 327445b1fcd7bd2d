"""Splitting a corpus into shards of bounded size by extendible hashing.

A directory is indexed by the first bits of each row's hash.  It starts with one
bucket for all rows; a bucket over the byte limit is split on the next bit, and
only such buckets are, until every one fits.  Bucket sizes at many depths come
from one aggregation, so the rows are read once for several bits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airweave.llm.tables import stored

MAX_SHARD_BYTES = 64 << 20
BITS_PER_ROUND = 8


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, ``n_bytes``, ``shard``, ``page``.

    ``shard`` is ``b`` and the hash bits that its rows share.  A null text has 0
    bytes; a null key is a key like any other, as the hash also covers the text.
    Rows equal in key and text cannot be told apart by any bit: where they exceed
    the limit together, they fill numbered pages of the shard, and each page
    keeps the limit.  A text over the limit by itself is alone on its page.  An
    empty table gives no rows.  Other columns are not read.
    """
    rows = stored(
        docs.select(
            F.col(key).alias("key"),
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64(key, text).alias("hash"),
        ),
        "shard-sizes",
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    low, high = 0, min(63, math.ceil(math.log2(1 + total / max_bytes)) + 3)
    placed = []
    while True:
        in_cells = rows.withColumn("cell", F.shiftrightunsigned("hash", 64 - high))
        directory = stored(_directory(in_cells, low, high, max_bytes), "shard-directory")
        found = in_cells.join(directory, "cell")
        placed.append(found.filter("depth is not null"))
        if directory.filter("depth is null").isEmpty():
            break
        rows = found.filter("depth is null").select("key", "n_bytes", "hash")
        low, high = high, min(64, high + BITS_PER_ROUND)
    return _named(reduce(DataFrame.unionAll, [_paged(x, max_bytes) for x in placed]), key)


def _directory(rows: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """Per cell of ``high`` bits, the depth of its shard; null where more bits are needed."""
    cells = rows.groupBy("cell").agg(
        F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("first"), F.max("hash").alias("last")
    )
    ladder = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn(
        "bucket", F.expr(f"shiftrightunsigned(cell, {high} - depth)")
    )
    fits = F.sum("n_bytes") <= max_bytes
    buckets = ladder.groupBy("depth", "bucket").agg(
        (fits | (F.min("first") == F.max("last"))).alias("final"), (~fits).alias("paged")
    )
    return ladder.join(buckets, ["depth", "bucket"]).groupBy("cell").agg(
        F.min(F.when(F.col("final"), F.struct("depth", "paged"))).alias("at")
    ).select("cell", "at.depth", "at.paged")


def _paged(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Equal rows over the limit are dealt to pages; all other shards have page 0."""
    nth = F.row_number().over(Window.partitionBy("hash").orderBy("key")) - 1
    per_page = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest("n_bytes", F.lit(1))))
    whole = rows.filter("not paged").withColumn("page", F.lit(0).cast("long"))
    return whole.unionByName(rows.filter("paged").withColumn("page", F.floor(nth / per_page)))


def _named(rows: DataFrame, key: str) -> DataFrame:
    bits: Column = F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.col("depth"))
    return rows.select(F.col("key").alias(key), "n_bytes", F.concat(F.lit("b"), bits).alias("shard"), "page")


def write_shards(docs: DataFrame, shards: DataFrame, path: str, key: str = "doc_id") -> None:
    """Writes the documents as one folder per shard and page below ``path``.

    ``docs`` needs a unique key; a document's row carries all its columns.
    """
    places = shards.select(key, "shard", "page")
    docs.drop("shard", "page").join(places, key).repartition("shard", "page").write.partitionBy("shard", "page").parquet(path)

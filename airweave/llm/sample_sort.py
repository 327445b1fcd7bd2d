"""Exact ranks of all rows, by sorting in parallel with regular sampling.

Every task sorts its own rows and names one of them at regular distances.  These
samples, sorted, give splitters that cut all rows into segments of about equal
size.  Each segment is merged by one task, and the sizes of the segments before
it tell the rank of its first row.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS = 1_000_000
SAMPLES_PER_SEGMENT = 32


def _place(batch: pa.RecordBatch, order: list[str], i: int) -> tuple:
    """A row's sort key; like Spark, a null comes before any value."""
    values = [batch.column(c)[i].as_py() for c in order]
    return tuple((v is not None, 0 if v is None else v) for v in values)


def with_ranks(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 1, in ascending order of the columns ``order``.

    ``rows`` is read several times, so it should come from files, and ``order``
    should tell all rows apart: then no segment is much larger than the others,
    and reruns agree.  The driver receives the samples only, at most
    ``SAMPLES_PER_SEGMENT`` for each segment and one for each task.
    """
    spark, total = rows.sparkSession, rows.count()
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SEGMENT_ROWS)
    distance = max(1, total // (segments * SAMPLES_PER_SEGMENT))
    runs = rows.sortWithinPartitions(*order)

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = distance // 2
        for batch in batches:
            yield batch.take(pa.array(range(at, batch.num_rows, distance), pa.int64()))
            at = (at - batch.num_rows) % distance if at < batch.num_rows else at - batch.num_rows

    keys = runs.select(*order)
    samples = keys.mapInArrow(regular, keys.schema).toArrow().combine_chunks().to_batches()
    places = sorted(_place(b, order, i) for b in samples for i in range(b.num_rows))
    splitters = [places[len(places) * i // segments] for i in range(1, segments)] if places else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            # A sorted batch spans few segments, so only the splitters within it are looked for.
            low, high = (bisect_right(splitters, _place(batch, order, i)) for i in (0, batch.num_rows - 1))
            firsts = [bisect_left(range(batch.num_rows), s, key=lambda i: _place(batch, order, i)) for s in splitters[low:high]]
            segment = low + np.searchsorted(firsts, np.arange(batch.num_rows), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int64())], [*batch.schema.names, "segment"])

    exchanged = runs.mapInArrow(cut, rows.select("*", F.lit(0).cast("long").alias("segment")).schema)
    sizes = exchanged.groupBy("segment").count()
    before = F.sum("count").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))
    first = sizes.select("segment", F.coalesce(before, F.lit(0)).alias("before"))  # one row per segment
    place = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return exchanged.join(F.broadcast(first), "segment").withColumn("rank", F.col("before") + place).drop("segment", "before")

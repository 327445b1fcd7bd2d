"""Streaming landing monitor: files and bytes landed per feed and UTC hour.

A stateful windowed aggregation over the stream, in update mode: each
micro-batch emits the new totals of the windows it touched, and those rows
replace the same windows in an output table kept by day.  No watermark is set, so a
row arriving late still counts in its hour; the state holds one row per feed
and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airweave.sinks.store import read_or_empty, upsert_store

VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("files", T.LongType()),
        T.StructField("bytes", T.LongType()),
    ]
)


def hourly_volume(landed: DataFrame) -> DataFrame:
    """Files and bytes per feed and hour of ``fetched_at``; works on a stream
    or on a static frame alike."""
    return (
        landed.groupBy("feed", F.window("fetched_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("n_bytes").alias("bytes"))
        .select("feed", F.col("w.start").alias("window_start"), "files", "bytes")
    )


class LandingVolume:
    def __init__(self, spark: SparkSession, state_root: str):
        self.spark, self.path = spark, f"{state_root.rstrip('/')}/volume"
        self.schema = T.StructType([*VOLUME_SCHEMA.fields, T.StructField("time", T.DateType())])

    def volume(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema).drop("time")

    def process(self, updates: DataFrame, micro_batch: int) -> None:
        """``foreachBatch`` handler: replaces the windows whose totals changed."""
        updates = updates.withColumn("time", F.to_date("window_start")).persist()
        upsert_store(self.spark, self.path, updates, self.schema, keys=["feed", "window_start"])
        updates.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> StreamingQuery:
        return (
            hourly_volume(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

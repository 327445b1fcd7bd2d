"""Session settings every job relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on for correct results.

    All dates and hours are UTC, so the session time zone must be UTC.  Adaptive
    execution re-plans joins and shuffle partition counts from runtime sizes.  A
    landed JSON object may repeat a key; the last value counts.  Landed bodies can be
    megabytes long, so a scan holds few rows at a time, and so does a batch that is
    sent to Python.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "256")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their state, staging tables and stream checkpoints below it, so it
    must be a folder every executor can reach (a distributed file system on a
    cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")

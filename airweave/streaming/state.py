"""Rows of landed files, kept by day, with the newest version of a file in force."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airweave.columns import FEEDS, RAW
from airweave.functions import batch_of
from airweave.sinks.store import KEYS, read_folders, read_or_empty, upsert_store, write_by_day

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

FILE = ["city_name", "batch"]

# What is known of a file: its newest version, the days that this holds, the
# micro-batch it came in, and what was known before.
_VERSION = [T.StructField("fetched_at", T.TimestampType()), T.StructField("days", T.ArrayType(T.DateType()))]
_FILES = T.StructType(
    [
        T.StructField("city_name", T.StringType()),
        T.StructField("batch", T.StringType()),
        *_VERSION,
        T.StructField("micro_batch", T.LongType()),
        T.StructField("before", T.StructType(_VERSION)),
        T.StructField("part", T.StringType()),
    ]
)


def _part(batch: Column) -> Column:
    """The part of the state that a file is in: all files named for the same first day share one."""
    return F.regexp_replace(F.substring(batch, 1, len("full_2025-01-01")), "[^0-9A-Za-z_-]", "_")


def matched(rows: DataFrame, others: DataFrame, on: list[str], how: str) -> DataFrame:
    """A join that shuffles both sides, however small ``others`` seems.

    Cities, files and days repeat so much that millions of them compress to a few
    megabytes.  Spark would take them for small, gather them in the driver and send
    them to every task.
    """
    return rows.join(others.hint("merge"), on, how)


def kept(rows: DataFrame) -> DataFrame:
    """``rows`` computed once for all their uses, until ``unpersist``.

    They wait on the executors' disks, so that joins and sorts have the memory.
    """
    return rows.persist(StorageLevel.DISK_ONLY)


def landed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of landed raw rows from Parquet files arriving under ``path``."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select("feed", *RAW)


def table_stream(spark: SparkSession, root: str) -> DataFrame:
    """Both raw tables below ``root`` as one stream of landed rows.

    The trailing pattern lets a table be one Parquet file or a folder of them.
    """
    raw = T.StructType([f for f in LANDED_SCHEMA if f.name != "feed"])
    feeds = [
        spark.readStream.schema(raw).parquet(f"{root.rstrip('/')}/{feed}_raw.parquet*").select(F.lit(feed).alias("feed"), *RAW)
        for feed in FEEDS
    ]
    return feeds[0].unionByName(feeds[1])


class FileRows:
    """What the landed files of one feed hold, as rows of a city and day.

    ``parse`` turns raw rows into rows with ``city_name, batch, fetched_at,
    time`` and more columns.  ``rows`` below ``root`` keeps those of each file's
    newest version by day; a day that a newer version no longer holds keeps a mark
    (``present`` is false).  ``files`` keeps one row per file, by the day that its
    name begins with.  Both are replaced part by part, so a micro-batch reads and
    writes only the parts that its own files belong to, however long the history.

    A micro-batch run again after a failure starts from what was known ``before``
    it, and so writes the same parts once more.
    """

    def __init__(self, spark: SparkSession, root: str, parse: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.parse = spark, root, parse
        empty = spark.createDataFrame([], LANDED_SCHEMA).select(*RAW)
        self.schema = T.StructType([*parse(empty).schema.fields, T.StructField("present", T.BooleanType())])

    def _newer(self, arrived: DataFrame, micro_batch: int) -> DataFrame:
        """The ``arrived`` files that are newer than any version before them, with that version as ``before``."""
        seen = self._files([r.part for r in arrived.select("part").distinct().collect()])
        known = F.when(F.col("micro_batch") == micro_batch, F.col("before")).otherwise(F.struct("fetched_at", "days"))
        newer = matched(arrived, seen.select(*FILE, known.alias("before")), FILE, "left")
        return newer.where("before.fetched_at is null or fetched_at > before.fetched_at")

    def _files(self, parts: list[str]) -> DataFrame:
        return read_folders(self.spark, f"{self.root}/files", _FILES, "part", parts)

    def add(self, raw: DataFrame, micro_batch: int) -> DataFrame:
        """Stores the rows of the batch's newer files; returns the days that these hold, or no longer hold.

        The result is ``kept``, one row per file and day; the caller releases it.
        """
        arrived = raw.groupBy(F.col("city").alias("city_name"), batch_of("file_name").alias("batch")).agg(
            F.max("fetched_at").alias("fetched_at")
        )
        arrived = kept(arrived.where("batch is not null").withColumn("part", _part(F.col("batch"))))
        self._newer(arrived, micro_batch).write.mode("overwrite").parquet(f"{self.root}/arrived/files")
        arrived.unpersist()
        newer = self.spark.read.parquet(f"{self.root}/arrived/files")
        rows = matched(self.parse(raw).where("time is not null"), newer, [*FILE, "fetched_at"], "left_semi")
        rows = kept(rows.withColumn("present", F.lit(True)))
        held = rows.select(*FILE, "fetched_at", "time", "present").distinct()
        before = newer.select(*FILE, "fetched_at", F.explode("before.days").alias("time"))
        gone = matched(before, held, [*FILE, "time"], "left_anti").withColumn("present", F.lit(False))
        file_days = kept(held.unionByName(gone))
        changed = rows.unionByName(file_days.where("not present"), allowMissingColumns=True)
        upsert_store(self.spark, f"{self.root}/rows", changed, self.schema, distinct_days(file_days), keys=[*FILE, "time"])
        rows.unpersist()
        self._remember(newer, file_days, micro_batch)
        return file_days

    def _remember(self, newer: DataFrame, file_days: DataFrame, micro_batch: int) -> None:
        days = file_days.where("present").groupBy(*FILE).agg(F.collect_set("time").alias("days"))
        fresh = matched(newer, days, FILE, "left").withColumn("micro_batch", F.lit(micro_batch).cast("long"))
        parts = [r.part for r in newer.select("part").distinct().collect()]
        others = matched(self._files(parts), newer, FILE, "left_anti")
        write_by_day(others.unionByName(fresh.select(*_FILES.names)), f"{self.root}/files", by="part")

    def of(self, city_days: DataFrame, days: list) -> DataFrame:
        """The rows in force of ``city_days``; only the folders of ``days`` are read."""
        rows = read_folders(self.spark, f"{self.root}/rows", self.schema, "time", days)
        return matched(rows.where("present").drop("present"), city_days, KEYS, "left_semi")


class CityDays:
    """An output table by day, of which each micro-batch replaces the changed city-days.

    A city-day left without rows keeps a mark (``present`` is false), so that its
    folder is replaced too.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.columns = spark, path, schema.fieldNames()
        self.schema = T.StructType([*schema.fields, T.StructField("present", T.BooleanType())])

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, self.schema).where("present").select(*self.columns)

    def replace(self, city_days: DataFrame, rows: DataFrame, days: list) -> None:
        marked = matched(city_days, rows.withColumn("present", F.lit(True)), KEYS, "left").na.fill(False, ["present"])
        upsert_store(self.spark, self.path, marked, self.schema, days=days)


def distinct_days(rows: DataFrame) -> list:
    """The calendar days of ``rows``, which are few."""
    return [r.time for r in rows.select("time").distinct().collect()]


def all_changed(file_days: list[DataFrame]) -> tuple[DataFrame, list]:
    """The city-days of all ``file_days`` once, ``kept`` in their place, and their calendar days."""
    changed = kept(reduce(DataFrame.unionByName, [x.select(*KEYS) for x in file_days]).distinct())
    days = distinct_days(changed)
    for x in file_days:
        x.unpersist()
    return changed, days

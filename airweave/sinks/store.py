"""Day-partitioned Parquet stores and city-day upserts.

A store is a Parquet folder partitioned by ``time``.  An upsert replaces only
the city-days the new rows cover: it reads the stored partitions of those
days, drops the replaced city-days, adds the new rows and overwrites exactly
those day partitions (dynamic partition overwrite).
Nothing else in the store is rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airweave.session import checkpoint_root

KEYS = ["city_name", "time"]


def merge_city_days(stored: DataFrame, fresh: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Every fresh row, plus every stored row whose city-day no fresh row has.

    Stored rows are kept exactly as they are, repeats, NaN and nulls included.
    A stored city-day with several rows is replaced as a whole.  Merging the
    same fresh rows twice gives the same result as once.  Both sides are shuffled, as
    keys compress so well that Spark would send millions of them to every task.
    """
    columns = stored.columns
    kept = stored.join(fresh.select(*keys).distinct().hint("merge"), keys, "left_anti").select(*columns)
    return kept.unionByName(fresh.select(*columns))


def write_by_day(df: DataFrame, path: str, mode: str = "overwrite", by: str = "time") -> None:
    """Writes ``df`` partitioned by ``time``, or the column ``by``, one task per partition.

    With dynamic partition overwrite only the partitions present in ``df`` are
    replaced.  The number of tasks is fixed, as adaptive execution merges them by
    size: one task would then create the files of a thousand small days in turn.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(tasks, by).write.mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(by).parquet(path)


def read_store(spark: SparkSession, path: str, schema: T.StructType, base: str | None = None) -> DataFrame:
    """A partitioned store with a fixed schema; columns in ``schema`` order.

    ``base`` is the store's own folder where ``path`` names partitions of it.
    """
    return spark.read.schema(schema).option("basePath", base or path).parquet(path).select(*schema.fieldNames())


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, base: str | None = None) -> DataFrame:
    """The store at ``path``, or no rows where nothing has been written yet."""
    try:
        return read_store(spark, path, schema, base)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_folders(spark: SparkSession, path: str, schema: T.StructType, column: str, values: list) -> DataFrame:
    """The partitions ``column=value`` of a store, for those of ``values`` that it holds.

    Only their files are listed and read, so the cost does not grow with the store.
    Values are dates, or text of letters, digits, ``_`` and ``-``.
    """
    if not values:
        return spark.createDataFrame([], schema)
    return read_or_empty(spark, f"{path}/{column}={{{','.join(map(str, values))}}}", schema, base=path)


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for staged output."""
    return f"{checkpoint_root(spark)}/staging/{name}-{uuid.uuid4().hex}"


def read_store_days(spark: SparkSession, path: str, schema: T.StructType, days: list) -> DataFrame:
    """The day partitions ``days`` of a store, read by folder.

    Only those folders are listed, so the cost does not grow with the number
    of days the store holds.  Every day must have a folder in the store.
    """
    folders = [f"{path}/time={d.isoformat()}" for d in days]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def upsert_store(
    spark: SparkSession,
    path: str,
    fresh: DataFrame,
    schema: T.StructType,
    days: list | None = None,
    present: set | None = None,
    keys: list[str] = KEYS,
) -> int:
    """Replaces the city-days of ``fresh`` in the store at ``path``.

    Returns the number of day partitions rewritten.  The merge reads the
    store's own partitions and writes them back with dynamic partition
    overwrite: the output is staged by the commit protocol and the touched day
    folders are replaced only at job commit, after every task that reads them
    (retries and recomputed shuffle stages included) has finished.  A
    ``fresh`` with no rows leaves the store untouched.

    ``days``, when the caller already knows them, lists every ``time`` of
    ``fresh``; only those folders of the store are then listed and read, and no
    job is spent finding them.  ``present``, the days
    the store holds, lets the merge read just the folders of ``days`` without
    listing the whole store; the caller keeps it up to date.  ``keys`` are the
    columns by which rows replace each other, city and day unless told otherwise.
    """
    fresh = fresh.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if days is not None:
        touched = len(days)
    else:
        day_rows = fresh.select("time").distinct()
        touched = day_rows.count()
    if touched == 0:
        return 0
    if days is not None and present is not None:
        kept = [d for d in days if d in present]
        merged = merge_city_days(read_store_days(spark, path, schema, kept), fresh, keys) if kept else fresh
        write_by_day(merged.select(*schema.fieldNames()), path)
        present.update(days)
        return touched
    if days is not None:
        stored_days = read_folders(spark, path, schema, "time", days)
    else:
        stored_days = read_or_empty(spark, path, schema).join(day_rows, "time", "left_semi")
    write_by_day(merge_city_days(stored_days, fresh, keys).select(*schema.fieldNames()), path)
    return touched

"""Trees of files that other tools left behind, read by the tasks themselves.

Spark's own file readers leave out empty files and all names that begin with ``_``
or ``.``, take the types of a whole tree from one file, and can't tell which files
they skipped.  So here the tasks list the folders and open each file.  Only names
and sizes are shuffled; no list of files passes through the driver.

``connect`` opens the file system of a path.  The default knows local paths and the
addresses of HDFS, S3, Google and Azure storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from airweave.sinks.store import staging_path

Connect = Callable[[str], tuple[FileSystem, str]]

ENTRIES = "path string, is_folder boolean, size long, modified timestamp"
BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 8 << 20


def files_below(spark: SparkSession, root: str, connect: Connect = FileSystem.from_uri) -> DataFrame:
    """``path, size, modified`` of every file below ``root``; paths are relative to it.

    One job lists all folders of a level, each folder in one task.  A root that
    does not exist fails the job.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = connect(root)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = fs.get_file_info(FileSelector(f"{base}/{folder}"))
                rows = {
                    "path": [f"{folder}{x.base_name}" for x in found],
                    "is_folder": [x.type == FileType.Directory for x in found],
                    "size": [x.size for x in found],
                    "modified": [x.mtime for x in found],
                }
                yield pa.RecordBatch.from_pydict(rows, schema)

    schema = to_arrow_schema(T.StructType.fromDDL(ENTRIES))
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        path = staging_path(spark, "listing")
        folders.repartition(tasks, "path").mapInArrow(listed, ENTRIES).write.parquet(path)
        levels.append(spark.read.schema(ENTRIES).parquet(path))
        folders = levels[-1].where("is_folder").select(F.concat("path", F.lit("/")).alias("path"))
    return reduce(DataFrame.unionByName, levels).where("not is_folder").drop("is_folder")


def _dealt(files: DataFrame) -> DataFrame:
    """The files spread over tasks by their sizes' sum, not by that of their names."""
    least = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = files.agg(F.sum("size")).first()[0] or 0
    return files.repartition(max(least, total // BYTES_PER_TASK), "path")


RAW_FILES = "feed string, city string, file_name string, fetched_at timestamp, n_bytes long, body string"


def read_raw_tree(spark: SparkSession, root: str, connect: Connect = FileSystem.from_uri) -> DataFrame:
    """The files ``<feed>/<city>/<name>.json`` below ``root``, one row each.

    ``feed, city, file_name, fetched_at, n_bytes, body``: names are taken as they
    are written, ``fetched_at`` is the time of the file's last change, and the body
    is its whole text.  Bytes that are not UTF-8 become U+FFFD.  Other names and
    files at other depths are left out.
    """
    parts = F.split("path", "/")
    files = files_below(spark, root, connect).where(F.col("path").endswith(".json") & (F.size(parts) == 3))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = connect(root)
        rows, held = [], 0
        for batch in batches:
            for path, modified in zip(batch["path"].to_pylist(), batch["modified"], strict=True):
                with fs.open_input_stream(f"{base}/{path}", compression=None) as file:
                    body = file.read()
                rows.append([*path.split("/"), modified.as_py(), len(body), body.decode(errors="replace")])
                held += len(body)
                if held > BYTES_PER_BATCH:
                    yield _batch(rows, schema)
                    rows, held = [], 0
        if rows:
            yield _batch(rows, schema)

    schema = to_arrow_schema(T.StructType.fromDDL(RAW_FILES))
    return _dealt(files).mapInArrow(opened, RAW_FILES)


def _batch(rows: list[list[Any]], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def fitted(column: pa.ChunkedArray, to: pa.DataType) -> pa.ChunkedArray:
    """A column in another type; in numbers an empty text and NaN are missing values.

    Raises ``ArrowInvalid`` for a value that the type can't hold unchanged.
    """
    number = pa.types.is_floating(to) or pa.types.is_integer(to)
    if number and (pa.types.is_string(column.type) or pa.types.is_large_string(column.type)):
        column = pc.if_else(pc.equal(column, ""), None, column).cast(pa.float64())
    if number and pa.types.is_floating(column.type):
        column = pc.if_else(pc.is_nan(column), None, column)
    return column.cast(to)


def read_table_tree(
    spark: SparkSession, root: str, schema: T.StructType, connect: Connect = FileSystem.from_uri
) -> DataFrame:
    """The rows of all Parquet files below ``root`` with the types of ``schema``.

    Columns are matched by name: a file may lack some, which gives nulls, hold
    others, or hold numbers as text.  ``skipped_file`` and ``reason`` are null in
    these rows.  A file that is not Parquet, is damaged or holds a value that doesn't
    fit gives one row with its path and the reason instead, and none of its own.
    A task holds one file at a time.
    """
    marks = [T.StructField("skipped_file", T.StringType()), T.StructField("reason", T.StringType())]
    result = T.StructType([*schema.fields, *marks])
    wanted, whole = to_arrow_schema(schema), to_arrow_schema(result)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = connect(root)
        for batch in batches:
            for path in batch["path"].to_pylist():
                try:
                    with fs.open_input_file(f"{base}/{path}") as file:
                        table = pq.ParquetFile(file).read()
                    none = lambda kind: pa.chunked_array([pa.nulls(len(table), kind)])
                    columns = [fitted(table[f.name], f.type) if f.name in table.column_names else none(f.type) for f in wanted]
                    rows = pa.table([*columns, none(pa.string()), none(pa.string())], schema=whole)
                except (pa.ArrowException, OSError) as problem:
                    reason = str(problem).split("\n")[0] or type(problem).__name__
                    rows = pa.table([*[pa.nulls(1, f.type) for f in wanted], [path], [reason]], schema=whole)
                yield from rows.combine_chunks().to_batches()

    return _dealt(files_below(spark, root, connect)).mapInArrow(opened, result)

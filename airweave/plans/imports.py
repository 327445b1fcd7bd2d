"""Taking over what earlier tools kept in files: raw responses, daily tables and the city list.

Each job reads files only, writes tables that the other jobs read, and returns the
rows it imported.  What it can't use is listed beside them with the reason, and costs
no other row.  ``target`` is a folder of tables as ``airweave.plans.queries`` takes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airweave.columns import FEEDS, RAW
from airweave.session import configure
from airweave.sinks.store import read_store, staging_path, write_by_day
from airweave.sources.tables import COMBINED_SCHEMA, read_city_csv
from airweave.sources.trees import RAW_FILES, read_raw_tree, read_table_tree


def import_raw_files(spark: SparkSession, tree: str, target: str) -> DataFrame:
    """Appends the JSON files of ``tree`` to the raw tables of both feeds in ``target``.

    A tree imported twice adds copies, which the jobs count once.  Nothing is judged
    here: broken files and error responses come in as they are.
    """
    staged = staging_path(configure(spark), "imported-files")
    read_raw_tree(spark, tree).write.parquet(staged)
    files = spark.read.schema(RAW_FILES).parquet(staged)
    for feed in FEEDS:
        files.where(F.col("feed") == feed).select(*RAW).write.mode("append").parquet(f"{target}/{feed}_raw.parquet")
    return files


def import_combined_files(spark: SparkSession, tree: str, target: str) -> DataFrame:
    """Adds the combined rows of ``tree`` to the table ``stored_combined`` in ``target``, kept by day.

    Replaces the days that the tree holds, so running it again changes nothing.
    ``skipped_files`` beside it lists every file left out and why.
    """
    staged = staging_path(configure(spark), "imported-rows")
    read_table_tree(spark, tree, COMBINED_SCHEMA).write.parquet(staged)
    found = spark.read.parquet(staged)
    skipped = F.col("skipped_file").isNotNull()
    found.where(skipped).select("skipped_file", "reason").write.mode("overwrite").parquet(f"{target}/skipped_files")
    write_by_day(found.where(~skipped).select(*COMBINED_SCHEMA.names), f"{target}/stored_combined.parquet")
    return read_store(spark, f"{target}/stored_combined.parquet", COMBINED_SCHEMA)


def import_city_list(spark: SparkSession, file: str, target: str) -> DataFrame:
    """Replaces the table ``city_list`` in ``target`` by the well-formed records of a CSV file.

    ``rejected_cities`` beside it keeps the text of every other record and the reason.
    """
    staged = staging_path(configure(spark), "imported-cities")
    read_city_csv(spark, file).write.parquet(staged)
    found = spark.read.parquet(staged)
    found.where("reason is not null").select("record", "reason").write.mode("overwrite").parquet(f"{target}/rejected_cities")
    found.where("reason is null").drop("record", "reason").write.mode("overwrite").parquet(f"{target}/city_list.parquet")
    return spark.read.parquet(f"{target}/city_list.parquet")

"""Scans of the tables and files the jobs read.

Each reader names the columns it needs so that the Parquet scan reads only
those columns; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airweave.columns import COMBINED, RAW

CITY_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("population", T.LongType()),
    ]
)

_OTHER_TYPES = {"aqi_mode": T.LongType(), "population": T.LongType(), "time": T.DateType(), "city_name": T.StringType()}
COMBINED_SCHEMA = T.StructType([T.StructField(c, _OTHER_TYPES.get(c, T.DoubleType())) for c in COMBINED])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_table(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Landed files of one feed: ``city, file_name, fetched_at, n_bytes, body``."""
    return read_table(spark, root, f"{feed}_raw").select(*RAW)


def raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds in one frame with a ``feed`` column."""
    return raw_table(spark, root, "pollution").select(F.lit("pollution").alias("feed"), *RAW).unionByName(
        raw_table(spark, root, "weather").select(F.lit("weather").alias("feed"), *RAW)
    )


def read_city_csv(spark: SparkSession, path: str) -> DataFrame:
    """The city list kept as a CSV file with a header row.

    ``name, latitude, longitude, population, record, reason``.  The last two are
    null for a good record.  A record with too many or too few fields, or with
    anything but a number where one belongs, keeps its text and the reason.  Names
    come as they are written, quoted line breaks included; an empty number is null.
    """
    fields = CITY_SCHEMA.names
    typed = T.StructType([*CITY_SCHEMA.fields, T.StructField("record", T.StringType())])
    options = {"header": True, "multiLine": True, "escape": '"', "columnNameOfCorruptRecord": "record"}
    rows = spark.read.csv(path, schema=typed, enforceSchema=True, **options)
    # A record's own fields as text, one more than there should be, tell what is wrong with it.
    text = F.from_csv("record", ", ".join(f"f{i} string" for i in range(len(fields) + 1)), {"escape": '"', "multiLine": "true"})
    number = lambda i: text[f"f{i}"].isNotNull() & text[f"f{i}"].try_cast(CITY_SCHEMA[i].dataType).isNull()
    reason = F.when(text[f"f{len(fields)}"].isNotNull(), F.lit(f"more than {len(fields)} fields"))
    for i, name in list(enumerate(fields))[1:]:
        reason = reason.when(number(i), F.lit(f"{name} is not a number"))
    reason = F.when(F.col("record").isNotNull(), reason.otherwise(F.lit(f"not {len(fields)} fields")))
    return rows.select(F.coalesce("name", F.lit("")).alias("name"), *fields[1:], "record", reason.alias("reason"))

"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, sf_dir)`` over all that the stage
before it kept; its result is written as Parquet and read again by the next one.
All but the last return the columns of their input, so a stage can be left out or
run again from the files before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.mixing import apply_mix, mix_sources
from airweave.llm.packing import packed_sequences
from airweave.llm.pii import redacted
from airweave.llm.quality import fit, quality_score
from airweave.llm.queries import tokenizer_path
from airweave.llm.simhash import near_duplicates
from airweave.llm.tables import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; a null text is judged as an empty one."""
    net = fit(docs, table(spark, sf_dir, "labels"))
    scored = docs.select(F.struct(*docs.columns).alias("row"), quality_score(F.col("text"), net).alias("score"))
    return scored.filter("score >= 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    Rows without an id stay, as no group can name them; rows that share an id are
    one document and stay or go together.
    """
    others = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text. Null texts stay null."""
    hidden = docs.withColumn("text", redacted(F.col("text")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources reach their shares of all words.

    Null sources are one source; documents without words stay once.
    """
    return apply_mix(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, with the documents that they hold.

    A null text gives only the id that ends a document; an empty table gives no rows.
    """
    return packed_sequences(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

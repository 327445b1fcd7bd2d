"""Each operation of this package over a folder of tables, as a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airweave.llm.ball_tree import largest_inner_products
from airweave.llm.licences import find_licences
from airweave.llm.mixing import mix_sources
from airweave.llm.neighbour_graph import nearest_neighbours
from airweave.llm.packing import pack_documents
from airweave.llm.pii import find_personal_data
from airweave.llm.quality import score_documents
from airweave.llm.resampling import resample
from airweave.llm.sharding import assign_shards
from airweave.llm.simhash import near_duplicates
from airweave.llm.substring_dedup import remove_repeated_passages
from airweave.llm.suffix_dedup import remove_repeated_strings
from airweave.llm.tables import table

# The names of licences whose places are counted.
LICENCE_NAMES = ["gnu general public license", "apache license", "cc by", "mit license"]


def tokenizer_path() -> str:
    """The tokenizer file for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    return score_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return find_personal_data(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, each shard within the byte limit."""
    return assign_shards(table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of fixed length."""
    return pack_documents(table(spark, root, "documents"), tokenizer_path())


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    return near_duplicates(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    mix = mix_sources(table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, exactly."""
    return largest_inner_products(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector among all others."""
    return nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def unrepeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    kept = remove_repeated_passages(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that start earlier in the corpus."""
    kept = remove_repeated_strings(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Where documents name a licence, and the licences whose notices they hold."""
    found = find_licences(table(spark, root, "documents"))
    named = F.filter("notices", lambda x: x["text"].isin(LICENCE_NAMES))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")
    word = lambda best: best(F.transform("named", lambda x: x["word"]))
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        word(F.array_min).alias("first_word"), word(F.array_max).alias("last_word"),
        labels(F.col("named")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twentieth of all documents drawn to look most like the benchmark's texts."""
    drawn = resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

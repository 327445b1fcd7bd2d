"""Stages of the corpus pipeline on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents, prose


def _tables(spark, tmp_path, texts) -> str:
    clashing = documents(spark, texts).selectExpr("*", "1 as _copies", "2 as _score", "3 as _row_hash", "4 as copies", "5 as row")
    clashing.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(not (t or "").startswith("#"))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_every_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(12)
    good = [prose(rng, 120) for _ in range(120)]
    junk = ["#" + "".join(rng.choice("$%&!?=") for _ in range(400)) for _ in range(60)]
    texts = [*good, *junk, good[0], f"{good[1]} ask ann@example.com", None]
    root = _tables(spark, tmp_path, texts)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).persist()
        assert docs.columns == columns
        assert [tuple(r) for r in docs.select("_copies", "_score", "_row_hash", "copies", "row").distinct().collect()] == [(1, 2, 3, 4, 5)]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    first, one_each, hidden, mixed = kept.values()
    assert set(range(120)) <= set(first) and not set(range(120, 180)) & set(first)
    assert 180 not in one_each and set(range(120)) - {1} <= set(one_each)
    assert set(hidden) == set(one_each) and not any("@" in (t or "") for t in hidden.values())
    assert set(mixed) <= set(hidden)
    packed = corpus_pipeline.pack(spark, docs, root).select(F.explode("doc_ids").alias("d")).distinct()
    assert {r.d for r in packed.collect()} == set(mixed)


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [])).collect() == []

"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents, sample_texts


def test_stages_keep_columns_and_clean_documents(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = sample_texts()
    docs = documents(spark, texts)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert {0, 7, 14, 15} <= ids and not ids & {1, 2, 3, 4, 10, 17, 28, 29, 30}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, scratch_dir).collect()} == ids


def test_repeated_rows_and_rows_without_an_id(spark, scratch_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = {i: sample_texts(seed)[0] for i, seed in enumerate(range(1, 9))}
    docs = documents(spark, texts, repeat=3)
    # Three rows lose their id: a text of its own, twice, and a copy of one that keeps its id.
    nameless = docs.where("doc_id in (5, 6)").withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.where("doc_id <> 5").unionByName(nameless).unionByName(nameless.where(F.col("text") == texts[5]))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
        if name == "quality rules":
            assert kept.count() == docs.count()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        *((False, i, texts[i]) for i in (0, 1, 2, 3, 4, 6, 7)), (True, 0, texts[5])]
    packed = corpus_pipeline.run(spark, scratch_dir).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert packed.count() == 8 and packed.where("n <> tokens").isEmpty()

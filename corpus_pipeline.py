"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before left, and all but the last return them
with the columns they came with. A run writes every stage's result to the shared folder
and reads it back, so a lost executor never costs more than its stage.

Documents without an id are judged like any others, under an id made from their content; of
equal texts one with an id of its own stays. Of rows that repeat an id, one is left by the exact
deduplication.
"""

from __future__ import annotations

import os

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ackrelay.llm.exact_dedup import exact_duplicates
from ackrelay.llm.near_dedup import near_duplicates
from ackrelay.llm.packing import pack_documents
from ackrelay.llm.pseudonyms import pseudonymise, session_key
from ackrelay.llm.quality import quality_verdicts
from ackrelay.llm.tables import read_table, stored


#: Ids from here on stand for documents without one.
MADE_IDS = 2**62


def _document_id(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"], F.lit(MADE_IDS) + F.pmod(F.xxhash64(docs["text"], docs["lang"], docs["source"]), F.lit(MADE_IDS)))


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The ids that ``judge`` keeps, and how many rows have each."""
    verdicts = judge(docs.withColumn("doc_id", _document_id(docs)))
    return verdicts.where("kept").groupBy(F.col("doc_id").alias("kept_id")).agg(F.count(F.lit(1)).alias("n_rows"))


def _kept(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents with a kept id, whatever their other columns are called."""
    return docs.join(judged, _document_id(docs) == judged["kept_id"], "left_semi")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _kept(docs, _judged(docs, quality_verdicts))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text, and one row of every document."""
    judged = stored(_judged(docs, exact_duplicates), "kept-texts")
    repeated = judged.where("n_rows > 1")
    if repeated.isEmpty():
        return _kept(docs, judged)
    again = _kept(docs, repeated)
    once = again.select(F.struct("*").alias("doc"), _document_id(again).alias("id")).dropDuplicates(["id"]).select("doc.*")
    return _kept(docs, judged.where("n_rows = 1")).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: five-word shingles, similarity 0.8 or more."""
    return _kept(docs, _judged(docs, near_duplicates))


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal values; lengths are counted anew."""
    hidden = pseudonymise(docs, session_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else hidden


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", drop_junk),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("pseudonyms", hide_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

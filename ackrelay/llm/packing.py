"""Harmonic packing of tokenized documents into training sequences of a fixed length.

Lengths fall into reciprocal classes: class k holds pieces of which k, but not k + 1,
fit into a sequence, and each of its sequences takes exactly k pieces. No worker needs
to know what another has left over, so classes fill in parallel. Documents are cut so
that nearly all text lies in classes that fill a sequence without any padding.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ackrelay.llm.tables import read_table, stored

CAPACITY = 1024
#: Below this length a document's rest is not cut further.
SHORTEST_CUT = 64
#: Token that ends every document.
END_ID = 0
#: Documents that one worker numbers.
WORKER_DOCS = 100_000

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
#: How the vocabulary splits a text before merging; a run of letters is never tried twice.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def byte_encoding(tokenizer_dir: str):
    import tiktoken

    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cuts(tokens: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full sequences, then halves, quarters and so on, then the rest."""
    found, start, size = [], 0, CAPACITY
    while start < tokens:
        while size > SHORTEST_CUT and size > tokens - start:
            size //= 2
        length = min(size, tokens - start)
        found.append((start, length))
        start += length
    return found


def token_pieces(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Tokenize ``(doc_id, text)`` and cut every document into pieces: ``doc_id, start, length, ids_crc32, doc_tokens``."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END_ID).astype("<u4")
                rows += [(doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids))
                         for start, length in cuts(len(ids))]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(encode, PIECES)


def pack(pieces: DataFrame, workers: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``CAPACITY`` tokens.

    Each worker numbers its own pieces of a class; how many the workers before it hold
    turns that into a place in the class. Pieces beyond a class's last full sequence are
    fewer than k, so over all classes they are a few thousand at any input size, and
    one task lays them into the last sequences.
    """
    placed = pieces.withColumns({"k": F.floor(F.lit(CAPACITY) / F.col("length")).cast("long"),
                                 "worker": F.pmod(F.xxhash64("doc_id"), F.lit(workers))})
    held = placed.groupBy("k", "worker").agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(
        Window.partitionBy("k").orderBy("worker").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = held.withColumn("before", before).select("k", "worker", "before")
    classes = placed.groupBy("k").agg(F.floor(F.count(F.lit(1)) / F.col("k")).alias("full"))
    first = F.coalesce(F.sum("full").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    classes = classes.withColumn("first", first)  # one row for each class, at most CAPACITY rows

    own = F.row_number().over(Window.partitionBy("k", "worker").orderBy("doc_id", "start"))
    ranked = (placed.withColumn("own", own).join(F.broadcast(held), ["k", "worker"]).join(F.broadcast(classes), "k")
              .withColumn("rank", F.col("before") + F.col("own") - 1)
              .withColumn("bin", F.floor(F.col("rank") / F.col("k"))))
    keep = [c.split()[0] for c in PIECES.split(", ")]

    def offset(*by: str):
        return F.coalesce(F.sum("length").over(
            Window.partitionBy(*by).orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")

    full = (ranked.where("bin < full").withColumn("sequence_id", F.col("first") + F.col("bin"))
            .withColumn("offset", offset("sequence_id")))

    # Long rests are powers of two, so in falling order none crosses a sequence's end. Short
    # ones start a new sequence once the next might not fit.
    rest = ranked.where("bin >= full").withColumn("lane", (F.col("length") < SHORTEST_CUT).cast("int"))
    falling = Window.partitionBy("lane").orderBy(F.desc("length"), "k", "rank")
    ahead = F.coalesce(F.sum("length").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    room = F.when(F.col("lane") == 1, CAPACITY - SHORTEST_CUT).otherwise(CAPACITY)
    rest = rest.withColumn("ahead", ahead).withColumn("bin", F.floor(F.col("ahead") / room))
    total = classes.agg(F.coalesce(F.sum("full"), F.lit(0)).alias("total"))
    rest = (rest.withColumn("offset", (F.col("ahead") - F.min("ahead").over(Window.partitionBy("lane", "bin"))).cast("long"))
            .join(F.broadcast(total)).withColumn("sequence_id", F.col("total") + 2 * F.col("bin") + F.col("lane")))
    return full.select(*keep, "sequence_id", "offset").unionByName(rest.select(*keep, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``CAPACITY`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. Every document ends with ``END_ID``; a null or empty text is
    that token alone. Rows that repeat an id are packed like any other, and a null id
    stays null. An empty table gives an empty result. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(token_pieces(texts, tokenizer_dir), "token-pieces")
    return pack(pieces, 1 + pieces.where("start = 0").count() // WORKER_DOCS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences with next to no padding."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])

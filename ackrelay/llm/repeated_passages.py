"""Removal of passages that an earlier document has already, by level-wise doubling.

Passages are windows of a fixed number of words. A window can only be repeated if the
shorter sequences in it are, so the search starts at a short length and goes on, at twice
the length each time, with the windows whose sequence was repeated at the length before.

At the short lengths a window is represented by one of its sequences: the one with the
lowest hash. Equal windows choose equal sequences, and neighbouring windows mostly share
one, so a level passes about one row for a dozen words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ackrelay.llm.tables import read_table, stored, words_of
from ackrelay.llm.windows import joined, lowest, window_hashes, window_starts

WINDOW_WORDS = 50
#: Lengths are halved from the window's down to this at most.
FIRST_LEVEL = 32

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def levels(window: int) -> list[int]:
    """The lengths at which repeats are sought, each at most twice the one before."""
    found = [window]
    while found[0] > FIRST_LEVEL:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column behind each other, as unsigned numbers, and the rows' bounds."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


def _representatives(words: np.ndarray, length: int, window: int) -> np.ndarray:
    """For every window start, the lowest hash of a sequence of ``length`` words in the window."""
    return lowest(window_hashes(words, length), window - length + 1)


def _alive(rows: pa.RecordBatch, words: np.ndarray, offsets: np.ndarray, lengths: list[int], window: int) -> np.ndarray:
    """The starts of windows whose representative was repeated at the last of ``lengths``."""
    inside = window_starts(offsets, window)[:max(0, len(words) - window + 1)]
    if not lengths:
        return np.flatnonzero(inside)
    repeated, bounds = _flat(rows.column("repeated"))
    chosen = _representatives(words, lengths[-1], window)
    starts = np.flatnonzero(inside)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    # A repeated sequence counts only in the documents it was found in, so pairs are compared.
    known = np.sort(joined(repeated, np.repeat(np.arange(len(rows)), np.diff(bounds)).astype(np.uint64)))
    if not len(known):
        return starts[:0]
    wanted = joined(chosen[starts], doc.astype(np.uint64))
    return starts[known[np.minimum(np.searchsorted(known, wanted), len(known) - 1)] == wanted]


def _sequences(docs: DataFrame, length: int, before: list[int], window: int) -> DataFrame:
    """``(id, sequence)``: representatives of length ``length`` of the windows that are still candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            words, offsets = _flat(rows.column("words"))
            starts = _alive(rows, words, offsets, before, window)
            chosen = _representatives(words, length, window)[starts]
            doc = np.searchsorted(offsets, starts, side="right") - 1
            new = np.append(True, (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1]))[:len(starts)]
            yield pa.record_batch({"id": rows.column("id").take(pa.array(doc[new])), "sequence": chosen[new].view(np.int64)})

    return docs.mapInArrow(run, "id long, sequence long")


def _windows(docs: DataFrame, before: list[int], window: int) -> DataFrame:
    """``(a, b, id, start)``: 96 bits of hash and the place of every window that is still a candidate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            words, offsets = _flat(rows.column("words"))
            starts = _alive(rows, words, offsets, before, window)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            first = window_hashes(words, window)[starts]
            second = window_hashes(words ^ (words >> np.uint64(7)), window)[starts] >> np.uint64(32)
            yield pa.record_batch({"a": first.view(np.int64), "b": second.astype(np.uint32).view(np.int32),
                                   "id": rows.column("id").take(pa.array(doc)), "start": (starts - offsets[doc]).astype(np.int32)})

    return docs.mapInArrow(run, "a long, b int, id long, start int")


def _in_several(rows: DataFrame, *key: str) -> DataFrame:
    """The keys that more than one document has, with the smallest id; tasks combine their rows first."""
    return rows.groupBy(*key).agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last").drop("last")


def _cut(window: int, with_text: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, starts in zip(batch["id"], batch["text"], batch["starts"]):
                words = WORD.findall(text)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, np.asarray(starts) + window, -1)
                covered = np.cumsum(change[:-1]) > 0
                kept = " ".join([w for w, gone in zip(words, covered.tolist()) if not gone])
                rows.append((doc, len(words), int(covered.sum()), hashlib.sha256(kept.encode()).hexdigest(), *([kept] * with_text)))
            yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept_sha256", *(["kept_text"] * with_text)])

    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = WINDOW_WORDS, with_text: bool = True) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also stand in a document with a smaller id.

    Returns one row per input row: ``id_col, n_words, n_removed, kept_sha256`` and, with
    ``with_text``, ``kept_text``: the remaining words joined by blanks. Windows are judged
    on the input, not on what is left. A null text has no words; texts shorter than a
    window stay whole. Each document needs its own id; a row that is repeated as a whole
    gets the same result each time, and one without an id stays whole. Other columns are
    not read. An empty table gives an empty result.
    """
    *short, full = levels(window)
    suspects = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                           F.array().cast("array<long>").alias("repeated"))
    results, done = [], []
    for length in short:
        found = _sequences(_hashed(suspects), length, done, full)
        repeated = (found.join(_in_several(found, "sequence"), "sequence")
                    .groupBy("id").agg(F.collect_set("sequence").alias("repeated")))
        # Documents without a repeat are done, and only the others' texts go on.
        clean = F.col("repeated").isNull()
        judged = stored(
            suspects.drop("repeated").join(repeated, "id", "left").withColumn("words", F.when(clean, words_of(F.col("text"))))
            .select("id", "repeated", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                    F.when(clean, F.array_join("words", " ")).alias("kept_text"), F.when(~clean, F.col("text")).alias("text"))
            .withColumn("kept_sha256", F.sha2("kept_text", 256))
            .drop(*([] if with_text else ["kept_text"])), f"passages-{length}")
        results.append(judged.where("repeated is null").drop("repeated", "text"))
        suspects = judged.where("repeated is not null").select("id", "text", "repeated")
        done.append(length)

    found = _windows(_hashed(suspects), done, full)
    starts = (found.join(_in_several(found, "a", "b"), ["a", "b"]).where("id > owner")
              .groupBy("id").agg(F.collect_list("start").alias("starts")))
    kinds = "id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    results.append(suspects.select("id", "text").join(starts, "id", "left")
                   .withColumn("starts", F.coalesce("starts", F.array().cast("array<int>")))
                   .mapInPandas(_cut(full, with_text), kinds))
    whole = results[0]
    for part in results[1:]:
        whole = whole.unionByName(part)
    return whole.select(F.col("id").alias(id_col), "n_words", "n_removed", "kept_sha256", *(["kept_text"] if with_text else []))


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.where("id is not null").select(
        "id", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"), "repeated")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in an earlier one already, and a digest of what is left."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), with_text=False)

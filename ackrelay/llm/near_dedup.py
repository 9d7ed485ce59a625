"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

A sketch has a fixed number of coordinates. In each round every shingle falls into one
coordinate by its hash, and a coordinate keeps the lowest value of its first round. After
as many rounds as there are coordinates each is given all shingles in turn, so none stays
empty, and the share of equal coordinates keeps close to the sets' similarity.

Documents that agree in a whole band of coordinates are candidates. Each band's smallest
document is the pivot of the others, and documents with a common pivot are compared on
their full shingle sets: first with the pivot, then only those that it does not link.
Large groups are split into blocks, and a task never holds more than two of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ackrelay.llm.components import connected_components
from ackrelay.llm.portions import text_portions
from ackrelay.llm.tables import read_table, stored
from ackrelay.llm.windows import joined, mixed, window_hashes, window_starts

SHINGLE_WORDS = 3
#: Percent of the union that two sets must share.
SIMILARITY = 85
#: Coordinates of a band, and the share of pairs at the threshold that may agree in none of the bands.
BAND_ROWS, MISSED = 5, 1 / 4_000_000
#: Shingles of one comparison block; larger groups are split.
BLOCK_SHINGLES = 1_000_000

_NONE = np.uint64(2**64 - 1)


def band_count(similarity: int) -> int:
    """How many bands a sketch needs so that no more than ``MISSED`` of the pairs at the threshold are lost."""
    apart = 1 - (similarity / 100) ** BAND_ROWS
    return math.ceil(math.log(MISSED) / math.log(apart)) if apart else 1


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed shingles of every text behind each other, sorted, and the texts' bounds.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle, if it has any.
    """
    split = [(t or "").encode().lower().split() for t in texts]  # of bytes, both touch ASCII only
    sizes = np.array([len(w) for w in split], np.int64)
    flat = np.array([x for w in split for x in w], dtype=object)
    hashed = pd.util.hash_array(flat) if len(flat) else np.zeros(0, np.uint64)
    bounds = np.append(0, np.cumsum(sizes))
    starts = np.flatnonzero(window_starts(bounds, words)) if len(flat) else np.zeros(0, np.int64)
    shingles, doc = window_hashes(hashed, words)[starts], np.searchsorted(bounds, starts, side="right") - 1
    for size in range(1, words):
        short = np.flatnonzero(sizes == size)
        if len(short):
            alone = hashed[bounds[short]]
            for i in range(1, size):
                alone = joined(alone, hashed[bounds[short] + i])
            shingles, doc = np.append(shingles, mixed(alone + np.uint64(size))), np.append(doc, short)
    order = np.lexsort((shingles, doc))
    shingles, doc = shingles[order], doc[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (doc[1:] != doc[:-1]))[:len(doc)]
    return shingles[new], np.append(0, np.cumsum(np.bincount(doc[new], minlength=len(texts))))


def similarity_sketches(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """A row of ``size`` coordinates for each set; the rows of empty sets are without meaning."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sketch = np.full((len(bounds) - 1) * size, _NONE)
    for turn in range(2 * size):
        drawn = mixed(shingles + mixed(np.uint64([turn + 1])))
        place = (drawn >> np.uint64(40)).astype(np.int64) % size if turn < size else turn - size
        np.minimum.at(sketch, doc * size + place, (mixed(drawn) >> np.uint64(16)) | np.uint64(turn << 48))
        open_docs = (sketch.reshape(-1, size) == _NONE).any(axis=1)
        going = open_docs[doc]
        shingles, doc = shingles[going], doc[going]
        if not len(doc):
            break
    return sketch.reshape(-1, size)


def _described(words: int, bands: int):
    """Per text: the size and a 128-bit digest of its shingle set, and a key for each band of its sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_portions(batches):
            shingles, bounds = shingle_sets(rows.column("text").to_pylist(), words)
            sketch = similarity_sketches(shingles, bounds, bands * BAND_ROWS).reshape(-1, bands, BAND_ROWS)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), sketch.shape[:2])
            for i in range(BAND_ROWS):
                keys = joined(keys, sketch[:, :, i])
            sums = [np.append(np.uint64(0), np.cumsum(mixed(shingles ^ np.uint64(salt)), dtype=np.uint64)) for salt in (1, 2)]
            a, b = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
            yield pa.record_batch({
                "id": rows.column("id"), "n_shingles": np.diff(bounds), "a": a.view(np.int64), "b": b.view(np.int64),
                "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel().view(np.int64))})

    return run


def _with_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_portions(batches):
            shingles, bounds = shingle_sets(rows.column("text").to_pylist(), words)
            yield pa.record_batch({"id": rows.column("id"), "places": rows.column("places"),
                                   "shingles": pa.ListArray.from_arrays(bounds.astype(np.int32), shingles.view(np.int64))})

    return run


def _compared(similarity: int, across: bool):
    """Compare the documents of one block with as few full comparisons as their links allow.

    Emits a link ``(a, b)`` for every document that joins another's component, and
    ``(id, null)`` for every one that is not connected with the pivot. With ``across``,
    every document is compared with those of a higher ``turn`` instead, if its own is not the last.
    """
    def run(rows: pa.Table) -> pa.Table:
        if across:
            rows = rows.sort_by("turn")
        ids = rows.column("id").to_numpy()
        column = rows.column("shingles").combine_chunks()
        offsets = column.offsets.to_numpy().astype(np.int64)
        _, codes = np.unique(column.values.to_numpy()[offsets[0]:offsets[-1]], return_inverse=True)
        bounds, sizes = offsets - offsets[0], np.diff(offsets)
        marked = np.zeros(len(codes) + 1, np.int64)
        label, links = np.arange(len(ids)), []

        def ask(i: int, start: int = 0) -> None:
            own = codes[bounds[i]:bounds[i + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[codes[bounds[start]:]], bounds[start:-1] - bounds[start])
            marked[own] = 0
            alike = start + np.flatnonzero(100 * shared >= similarity * (sizes[start:] + sizes[i] - shared))
            _, first = np.unique(label[alike], return_index=True)
            for j in alike[first]:
                if label[j] != label[i]:
                    links.append((ids[i], ids[j]))
                    label[label == label[j]] = label[i]

        if across:
            turns = rows.column("turn").to_numpy()
            later = np.searchsorted(turns, turns, side="right")
            for i in np.flatnonzero(later < len(ids)):
                ask(i, later[i])
            alone = []
        else:
            pivot = int(np.argmin(ids))
            ask(pivot)
            for i in np.flatnonzero(label != label[pivot]):
                ask(i)
            alone = [(x, None) for x in ids[label != label[pivot]]]
        out = links + alone
        return pa.table({"pivot": pa.array([rows.column("pivot")[0].as_py()] * len(out), pa.int64()),
                         "a": pa.array([x[0] for x in out], pa.int64()), "b": pa.array([x[1] for x in out], pa.int64())})

    return run


def _block_pairs(split: DataFrame, found: DataFrame) -> DataFrame:
    """What the pivots of split groups do not link, with all that it still has to meet, as pairs of blocks.

    Documents that the pivot links and those it does not are put into blocks of their own,
    each made of whole former blocks. Every block of the second kind, ``left``, meets each
    of the first kind and each of its own kind once. Within a block only documents of
    different former blocks are compared, which take turns in their order.
    """
    alone = found.where("b is null").select("pivot", F.col("a").alias("id"), F.lit(True).alias("alone")).distinct()
    placed = (split.join(alone, ["pivot", "id"], "left")
              .select("pivot", "id", "shingles", "blocks", F.col("block")[0].alias("former"), F.coalesce("alone", F.lit(False)).alias("alone")))

    def blocks(of: Column) -> Column:
        needed = F.ceil(F.sum(F.when(of, F.size("shingles")).otherwise(0)) / BLOCK_SHINGLES)
        return F.least(F.first("blocks"), F.greatest(F.lit(1), needed)).cast("int")

    # As few rows as there are split groups.
    counts = placed.groupBy("pivot").agg(
        blocks(F.col("alone")).alias("n_alone"), blocks(~F.col("alone")).alias("n_linked"), F.max("alone").alias("open")).where("open").drop("open")
    own = F.floor(F.col("former") * F.when(F.col("alone"), F.col("n_alone")).otherwise(F.col("n_linked")) / F.col("blocks")).cast("int")
    keyed = placed.join(F.broadcast(counts), "pivot").withColumn("own", own)

    def pair(left: Column, right: Column, turn: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"), turn.cast("int").alias("turn"))

    # Blocks of linked documents are numbered behind the others.
    own, n_alone = F.col("own"), F.col("n_alone")
    lefts, linked = F.sequence(F.lit(0), n_alone - 1), F.sequence(n_alone, n_alone + F.col("n_linked") - 1)
    met = F.when(F.col("alone"), F.concat(
        F.transform(lefts, lambda x: pair(F.least(own, x), F.greatest(own, x), F.when(own == x, F.col("former")).otherwise((own > x).cast("int")))),
        F.transform(linked, lambda x: pair(own, x, F.lit(0))))).otherwise(F.transform(lefts, lambda x: pair(x, n_alone + own, F.lit(1))))
    return keyed.select("pivot", "id", "shingles", F.inline(met))


def _links(texts: DataFrame, described: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links that connect every two documents of ``described`` that are similar, directly or through others."""
    keys = described.select("id", "n_shingles", F.explode("bands").alias("band"))
    pivots = keys.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last").drop("last")
    groups = keys.join(pivots, "band").select("pivot", "id", "n_shingles").distinct()
    blocks = groups.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    # A pivot stands in all blocks of its group, any other document in one.
    block = F.when(F.col("id") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    places = (groups.join(blocks, "pivot").groupBy("id")
              .agg(F.collect_list(F.struct("pivot", "blocks", block.alias("block"))).alias("places")))
    kind = "array<struct<pivot:long,blocks:int,block:array<int>>>"
    sets = texts.join(places, "id").select("id", "text", "places").mapInArrow(
        _with_sets(words), f"id long, places {kind}, shingles array<long>")
    members = stored(sets.select("id", "shingles", F.inline("places")), "near-groups")

    out = "pivot long, a long, b long"
    found = stored(members.select("pivot", "id", "shingles", F.explode("block").alias("block"))
                   .groupBy("pivot", "block").applyInArrow(_compared(similarity, False), out), "near-links")
    across = _block_pairs(members.where("blocks > 1 and id <> pivot"), found).groupBy("pivot", "left", "right").applyInArrow(
        _compared(similarity, True), out)
    return found.where("b is not null").select("a", "b").unionByName(across.select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, similarity: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``similarity`` percent of their union.

    Returns one row per input row: ``id_col, n_shingles, component_id, kept``. A group
    holds all documents that links connect, is named by its smallest id, and keeps that
    document. Null, empty and blank texts have no shingles and stand alone. Each document
    needs its own id; a row repeated as a whole gets its result each time, and a row
    without an id is kept alone. Other columns are not read. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(_described(words, band_count(similarity)), "id long, n_shingles long, a long, b long, bands array<long>"), "sketches")
    # Equal sets are one document from here on, so copies are never compared with each other.
    full = described.where("n_shingles > 0 and id is not null")
    equal = full.groupBy("a", "b", "n_shingles").agg(F.min("id").alias("first"))
    classes = stored(full.join(equal, ["a", "b", "n_shingles"])
                     .select("id", "n_shingles", "first", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")), "equal-sets")
    firsts = classes.where("id = first").dropDuplicates(["id"])
    components = connected_components(_links(texts, firsts, words, similarity)).withColumnRenamed("id", "first")
    grouped = classes.drop("bands").join(components, "first", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "first").alias("component_id"))
    single = described.where("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.unionByName(single).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, by three-word shingles, and which one of each group stays?"""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=SHINGLE_WORDS, similarity=SIMILARITY)

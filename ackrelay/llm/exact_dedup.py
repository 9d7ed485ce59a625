"""Exact deduplication through an extendible-hash index on shared files.

The index holds the hash key of every text. Its directory has one slot for each value of
the key's first bits, and several slots may share a bucket. The directory doubles while any
bucket is overfull, which splits only the overfull ones. Buckets lie in the shared folder as
files of their own, written by tasks that each own a range of keys.

Every text looks its key up in its bucket. Only texts that find their key taken more than
once are compared byte for byte; different texts with one key form a chain of entries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ackrelay.llm.tables import read_table, stored
from ackrelay.session import scratch_path

#: Most keys that a bucket holds before it splits.
BUCKET_KEYS = 1_000_000
#: Rows with one key are spread over this many parts, so that no task gets all copies of a text.
PARTS = 1024


def normalised(text: Column) -> Column:
    """The text with every run of white space as one blank; empty for null.

    Only runs that are not a single blank already are matched, which is far fewer.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def slot_of(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a key."""
    return F.shiftrightunsigned(F.shiftrightunsigned(key, 1), 63 - depth)


def directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """``slot, bucket, depth`` for every slot that distinct ``key`` values fall into, and the bits of a slot.

    A bucket is named by its first slot. It is as wide as it can be without holding more than
    ``capacity`` keys; its depth is the number of bits that its keys share.
    """
    bits = max(0, math.ceil(math.log2(max(keys.count(), 1) / capacity)))
    while True:
        slots = keys.groupBy(slot_of(F.col("key"), bits).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
        if bits == 63 or slots.where(F.col("n") > capacity).isEmpty():
            break
        bits += 1
    width = F.expr(f"shiftleft(1L, {bits} - depth)")
    levels = (slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
              .withColumn("bucket", F.col("slot") - F.pmod("slot", width)))
    fitting = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("keys")).where((F.col("keys") <= capacity) | (F.col("depth") == bits))
    widest = levels.join(fitting, ["depth", "bucket"]).groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("b"))
    return widest.select("slot", "b.bucket", "b.depth"), bits


def build_index(keys: DataFrame, capacity: int = BUCKET_KEYS) -> tuple[DataFrame, DataFrame, int]:
    """Write distinct keys with their number of rows into buckets.

    Returns the index (``key, n_rows, bucket``), its directory and the bits of a slot.
    """
    slots, bits = directory(keys, capacity)
    slots = stored(slots, "exact-directory")
    path = scratch_path(keys.sparkSession, "exact-index")
    (keys.withColumn("slot", slot_of(F.col("key"), bits)).join(slots, "slot")
     .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")
     .select("bucket", "key", "n_rows").write.partitionBy("bucket").parquet(path))
    return keys.sparkSession.read.schema("key long, n_rows long, bucket long").parquet(path), slots, bits


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = BUCKET_KEYS, key_bits: int = 64) -> DataFrame:
    """Find documents with the same text, white space apart.

    Returns one row per input row: ``id_col, keep_id, group_size, kept, text_sha256``.
    The smallest id of a group stays. A null text counts as empty, so null, empty and
    missing texts form one group. Rows that repeat an id share its verdict, and a row
    without an id stays only if its whole group has none. Other columns are not read.
    An empty table gives an empty result. Fewer ``key_bits`` only make chains longer.
    """
    key = F.shiftleft(F.xxhash64("body"), 64 - key_bits)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("body")).select(
        "id", "body", key.alias("key"), F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part"))
    rows = stored(texts.select("id", "key", "part", F.sha2("body", 256).alias("text_sha256")), "exact-rows")
    parts = stored(rows.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n_rows")), "exact-parts")
    index, slots, bits = build_index(parts.groupBy("key").agg(F.sum("n_rows").alias("n_rows")), capacity)
    taken = stored(parts.select("key", "part", slot_of(F.col("key"), bits).alias("slot")).join(slots, "slot")
                   .join(index.where("n_rows > 1"), ["bucket", "key"]).select("key", "part"), "exact-taken")
    # The parts of a key are combined first, each to its different texts, and then together.
    chains = (texts.join(taken, ["key", "part"]).groupBy("key", "body")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = taken.join(chains, "key")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return rows.join(found, ["key", "part", "text_sha256"], "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which copy stays?"""
    return exact_duplicates(read_table(spark, data_dir, "documents"))

"""Shards: even shares, gapless slots, and moves only into or out of subtrees whose weights change."""

from __future__ import annotations

import collections
import zlib

import pytest
from pyspark.sql import functions as F

from ackrelay.llm.sharding import Place, shard_of, shard_tree, sharded_documents, write_shards
from tests.llm.texts import documents, sample_texts


def placements(spark, tree: list[Place], n: int = 40_000) -> dict[int, int]:
    return {r["id"]: r["shard"] for r in spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()}


def test_weights_set_the_shares(spark):
    tree = [Place(0, 0, 0, 1.0), Place(0, 0, 1, 3.0), Place(0, 1, 2, 2.0), Place(1, 2, 3, 2.0)]
    counts = collections.Counter(placements(spark, tree).values())
    assert all(abs(counts[p.shard] / 40_000 - p.weight / 8) < 0.01 for p in tree)


@pytest.mark.parametrize("shards", [5, 24, 25, 31])
def test_one_more_shard_takes_rows_only_into_itself(spark, shards):
    before, after = (placements(spark, shard_tree(n, founded=min(shards, 24))) for n in (shards, shards + 1))
    moved = [after[i] for i in before if before[i] != after[i]]
    assert set(before.values()) == set(range(shards)) and set(moved) == {shards}
    assert abs(len(moved) / 40_000 - 1 / (shards + 1)) < 0.01


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    tree = shard_tree(24)
    heavier = [Place(p.region, p.rack, p.shard, 2.0) if p.shard == 5 else p for p in tree]
    before, after = placements(spark, tree), placements(spark, heavier)
    place = {p.shard: p for p in tree}
    for i in before:
        old, new = place[before[i]], place[after[i]]
        if old != new:  # into the region, the rack or the shard that has grown
            assert (new.region == 0 if old.region != new.region else new.rack == 1 if old.rack != new.rack else new.shard == 5)


def test_written_shards_hold_all_rows_in_gapless_slots(spark, scratch_dir):
    texts = sample_texts() | {100 + i: f"text {i}" for i in range(300)}
    docs = documents(spark, texts, repeat=3).withColumn("slot", F.lit("own")).withColumn("Shard", F.lit("own"))
    docs = docs.unionByName(docs.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    shard, slot = write_shards(docs, f"{scratch_dir}/shards", shard_tree(3))
    assert (shard, slot) == ("_shard", "_slot")
    rows = spark.read.parquet(f"{scratch_dir}/shards")
    assert sorted(map(str, rows.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    slots = collections.defaultdict(list)
    for r in rows.collect():
        slots[r["_shard"]].append(r["_slot"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values()) and len(slots) == 3


def test_query_describes_every_document(spark, scratch_dir):
    texts = sample_texts()
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r["doc_id"]: r for r in sharded_documents(spark, scratch_dir).collect()}
    assert rows.keys() == texts.keys()
    for i, r in rows.items():
        data = (texts[i] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(data) + 8, zlib.crc32(data), "key")
        assert 0 <= r["shard"] < 24 and r["grown_shard"] in (r["shard"], 24)


def test_no_documents(spark, scratch_dir):
    documents(spark, {1: "x"}).where("false").write.parquet(f"{scratch_dir}/documents.parquet")
    assert sharded_documents(spark, scratch_dir).count() == 0


def test_a_tree_needs_shards_of_positive_weight():
    for tree in ([], [Place(0, 0, 0, 0.0)], [Place(0, 0, 0), Place(0, 1, 0)]):
        with pytest.raises(ValueError):
            shard_of(F.lit(1), tree)

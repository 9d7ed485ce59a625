"""Placing documents into shards by weighted hash draws down a tree of regions, racks and shards.

At every level each child draws a number for the document, an exponential one whose rate
is the child's weight, and the lowest draw wins. A child's draws do not depend on its
siblings. If a weight changes, documents therefore move only into or out of the subtrees
whose weights have changed, and in proportion to the change.

A shard that joins later stands in a region of its own. No other weight changes, so it
takes documents from everywhere but only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ackrelay.llm.tables import read_table
from ackrelay.session import scratch_path

#: Shards that the collection is founded with, and how they stand in racks and regions.
SHARDS, RACK_SHARDS, REGION_RACKS = 24, 4, 2
#: A shard's documents are numbered in so many parts, each by one task.
SHARD_PARTS = 1024


@dataclass(frozen=True)
class Place:
    """One shard: where it stands and how large a share it takes."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def shard_tree(shards: int, founded: int = SHARDS) -> list[Place]:
    """``shards`` shards of equal weight; those after the first ``founded`` joined one at a time."""
    region_shards = RACK_SHARDS * REGION_RACKS
    full = [Place(i // region_shards, i // RACK_SHARDS, i) for i in range(min(shards, founded))]
    regions, racks = -(-founded // region_shards), -(-founded // RACK_SHARDS)
    return full + [Place(regions + i, racks + i, founded + i) for i in range(shards - founded)]


def _nodes(tree: list[Place]) -> Column:
    """The tree as one literal: regions with their racks, these with their shards, each with its whole weight."""
    def level(places: list[Place], names: tuple[str, ...]) -> Column:
        groups: dict[int, list[Place]] = {}
        for place in places:
            groups.setdefault(getattr(place, names[0]), []).append(place)
        return F.array(*[F.struct(F.lit(node).alias("node"), F.lit(float(sum(p.weight for p in below))).alias("weight"),
                                  *([level(below, names[1:]).alias("below")] if names[1:] else []))
                         for node, below in sorted(groups.items())])

    return level(tree, ("region", "rack", "shard"))


def _drawn(children: Column, key: Column, level: str) -> Column:
    """The child with the lowest draw for the key."""
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(level), child["node"], key), 11)
        return F.struct((-F.log((bits + 0.5) / F.lit(2.0**53)) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, draw))["child"]


def shard_of(key: Column, tree: list[Place]) -> Column:
    """The shard of a document, from its key and the tree alone."""
    if not tree or any(place.weight <= 0 for place in tree) or len({place.shard for place in tree}) < len(tree):
        raise ValueError("a tree needs shards of different names and positive weights")
    rack = _drawn(_drawn(_nodes(tree), key, "region")["below"], key, "rack")
    return _drawn(rack["below"], key, "shard")["node"]


def _free(name: str, taken: list[str]) -> str:
    """The name, with lines in front if a column of the input has it already."""
    while name.lower() in {c.lower() for c in taken}:
        name = f"_{name}"
    return name


def write_shards(docs: DataFrame, path: str, tree: list[Place], id_col: str = "doc_id") -> tuple[str, str]:
    """Write the documents with all their columns to ``path``, a folder for each shard.

    Two columns are added, and their names returned: the shard, which names the folders,
    and the document's slot, which counts a shard's documents from 0 without gaps. Input
    columns of the same names are kept; the added ones then start with a line. Documents
    without an id have one shard together. A row that is repeated has a slot each time.
    An empty table gives an empty folder tree.
    """
    shard, slot = _free("shard", docs.columns), _free("slot", docs.columns)
    part, place, before = (_free(c, [*docs.columns, shard, slot]) for c in ("part", "place", "before"))
    key = F.col(id_col)
    placed = docs.withColumn(shard, shard_of(key, tree)).withColumn(
        part, F.pmod(F.xxhash64(F.lit("part"), key), F.lit(SHARD_PARTS)).cast("int"))
    # At most SHARD_PARTS rows for each shard, counted from the ids alone.
    counts = placed.groupBy(shard, part).count()
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, part, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias(before))
    # Neighbouring parts of a shard meet in one task, which so writes to few folders.
    numbered = placed.repartitionByRange(shard, part).withColumn(
        place, F.row_number().over(Window.partitionBy(shard, part).orderBy(id_col)))
    (numbered.join(F.broadcast(starts), [shard, part])
     .select(*[F.col(f"`{c}`") for c in docs.columns], (F.col(before) + F.col(place) - 1).cast("long").alias(slot), shard)
     .write.partitionBy(shard).parquet(path))
    return shard, slot


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which shard and slot does each document lie, and where would it lie with one more shard?"""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = scratch_path(spark, "shards")
    write_shards(docs, path, shard_tree(SHARDS))
    text = F.coalesce("text", F.lit(""))
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), shard_tree(SHARDS + 1)).alias("grown_shard"))

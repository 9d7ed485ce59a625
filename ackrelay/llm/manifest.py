"""A Merkle manifest of a table: one digest for the whole, and for every row a proof and a version of its own.

Each collection of rows (a language, say) is a tree in which eight neighbours make one
node, and the collections' roots make one more tree above them. The trees are built in
aligned blocks of ``8 ** BLOCK_LEVELS`` nodes, each by one task; the blocks' roots are the
leaves of the next tier. On the way back down every block learns what lies beside the way
from its root to the top.

A tree is persistent: nodes are never changed. A row with other content makes a new
version that copies only the row's ancestors and shares every other node. The copies within
the block are made from the block's nodes, those above it go on from there in the same
task, so the upper parts of all versions are spread over as many tasks as there are blocks.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ackrelay.llm.tables import stored
from ackrelay.operators.sequence import number_within_key

#: Neighbouring nodes that make one, and levels of a block.
FANOUT, BLOCK_LEVELS = 8, 4

_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_STEPS_SQL = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 over all fields: ``-`` for null, else the value's length in bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over a proof's digests, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "").cast("binary"), 256)


def _digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def tree_levels(leaves: list[str], height: int | None = None) -> list[list[str]]:
    """The nodes of all levels, leaves first, up to a single node or else ``height`` levels up."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        levels.append([_digest(levels[-1][i:i + FANOUT]) for i in range(0, len(levels[-1]), FANOUT)])
    return levels


def copied_path(levels: list[list[str]], leaf: int, digest: str) -> list[str]:
    """The nodes that a version with another digest of one leaf does not share: the leaf and its ancestors."""
    copies = [digest]
    for nodes in levels[:-1]:
        start = leaf - leaf % FANOUT
        copies.append(_digest([*nodes[start:leaf], copies[-1], *nodes[leaf + 1:start + FANOUT]]))
        leaf //= FANOUT
    return copies


def _siblings(levels: list[list[str]], leaf: int) -> list[dict[str, str]]:
    steps = []
    for nodes in levels[:-1]:
        start = leaf - leaf % FANOUT
        steps.append({"before": "".join(nodes[start:leaf]), "after": "".join(nodes[leaf + 1:start + FANOUT])})
        leaf //= FANOUT
    return steps


def _block_roots(height: int):
    """A block's root as part of a larger tree, and as the whole tree, which only a first block can be."""
    def run(key: tuple, nodes: pa.Table) -> pa.Table:
        digests, (tree, block) = nodes.sort_by("place").column("digest").to_pylist(), (k.as_py() for k in key)
        return pa.table({"tree": [tree], "place": pa.array([block], pa.int64()), "part": [tree_levels(digests, height)[-1][0]],
                         "whole": pa.array([None if block else tree_levels(digests)[-1][0]], pa.string())})

    return run


def _block_paths(height: int):
    """For every node of a block the way to the top, and the root of the version with its ``changed`` digest."""
    def run(nodes: pa.Table, parents: pa.Table) -> pa.Table:
        nodes, parent = nodes.sort_by("place"), parents.slice(0, 1).to_pylist()[0]
        levels = tree_levels(nodes.column("digest").to_pylist(), None if parent["is_whole"] else height)
        versions = []
        for leaf, digest in enumerate(nodes.column("changed").to_pylist()):
            if digest is not None:
                digest = copied_path(levels, leaf, digest)[-1]
                for step in parent["proof"]:
                    digest = _digest([step["before"], digest, step["after"]])
            versions.append(digest)
        return pa.table({
            "tree": nodes.column("tree"), "place": nodes.column("place"), "id": nodes.column("id"), "digest": nodes.column("digest"),
            "proof": pa.array([_siblings(levels, leaf) + parent["proof"] for leaf in range(len(versions))], _STEPS),
            "subroot": pa.array([parent["subroot"]] * len(versions), pa.string()),
            "root": pa.array([parent["root"]] * len(versions), pa.string()), "version": pa.array(versions, pa.string())})

    return run


def _paths(leaves: DataFrame, height: int, joined_above: bool) -> DataFrame:
    """The ways from all leaves ``(tree, place, id, digest, changed)`` to the roots of their trees, or to the one above these."""
    block = F.floor(F.col("place") / FANOUT ** height).cast("long").alias("block")
    tiers, tops = [leaves], []
    while True:
        roots = stored(tiers[-1].groupBy("tree", block).applyInArrow(
            _block_roots(height), "tree string, place long, part string, whole string"), "manifest-blocks")
        taller = roots.where("place > 0").select("tree").distinct()
        tops.append(roots.join(taller, "tree", "left_anti").select("tree", "place", F.col("whole").alias("subroot")))
        upper = roots.join(taller, "tree", "left_semi")
        if upper.isEmpty():
            break
        tiers.append(upper.select("tree", "place", F.lit(None).cast("long").alias("id"), F.col("part").alias("digest"),
                                  F.lit(None).cast("string").alias("changed")))
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.unionByName(top)
    if joined_above:
        order = number_within_key(subroots.select("tree", "subroot", F.lit("").alias("all")), "all", ["tree"], "id")
        above = _paths(order.select(F.col("all").alias("tree"), (F.col("id") - 1).alias("place"), "id", F.col("subroot").alias("digest"),
                                    F.lit(None).cast("string").alias("changed")), height, False)
        above = order.select("id", "tree").join(above.select("id", "proof", "root"), "id").drop("id")
    else:
        above = subroots.select("tree", F.array().cast(_STEPS_SQL).alias("proof"), F.col("subroot").alias("root"))
    paths = None
    for nodes, top in zip(reversed(tiers), reversed(tops)):
        parents = top.join(above, "tree").withColumn("is_whole", F.lit(True))
        if paths is not None:
            parents = parents.unionByName(paths.select("tree", "place", "subroot", "proof", "root", F.lit(False).alias("is_whole")))
        paths = nodes.groupBy("tree", block).cogroup(parents.groupBy("tree", "place")).applyInArrow(
            _block_paths(height), f"tree string, place long, id long, digest string, proof {_STEPS_SQL}, subroot string, root string, version string")
    return paths


def dataset_manifest(rows: DataFrame, digest: Column, changed: Column | None = None,
                     id_col: str = "doc_id", tree_col: str = "lang", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of a table: ``id_col, leaf, subroot, root, proof, version_root``, one row per input row.

    ``digest`` is a row's leaf. Rows with one value of ``tree_col`` make a tree in the order
    of their ids, repeated ids in that of their leaves; null is a value too and its tree
    comes first. ``proof`` has for each level up to the root the digests before and after the
    own one. ``version_root`` is the root of the version in which only this row's leaf is
    ``changed`` (by default the same). An empty table has an empty manifest.
    """
    tree = F.when(F.col(tree_col).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(tree_col).cast("string")))
    leaves = stored(rows.select(tree.alias("tree"), F.col(id_col).cast("long").alias("id"), digest.alias("digest"),
                                (digest if changed is None else changed).alias("changed")), "manifest-leaves")
    placed = number_within_key(leaves, "tree", ["id", "digest"], "place").withColumn("place", F.col("place") - 1)
    return _paths(placed, block_levels, True).select(F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
                                       F.col("version").alias("version_root"))

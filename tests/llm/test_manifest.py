"""The manifest equals a plain tree over all rows, also when blocks are small and trees have several tiers."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ackrelay.llm.manifest import copied_path, dataset_manifest, proof_digest, row_digest, tree_levels
from tests.llm.texts import documents


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every leaf its siblings on all levels, by plain loops."""
    proofs, nodes, over = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for leaf in over[node]:
                    proofs[leaf] += [nodes[other] for other in run if other != node]
        nodes, over = [sha256(*(nodes[i] for i in run)) for run in runs], [[leaf for i in run for leaf in over[i]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 4])
def test_equals_a_plain_tree(spark, levels):
    # Made-up rows: languages of one, 8, 9, some and 600 rows, one of them null.
    langs = {"b": 1, None: 8, "a": 9, "": 3, "é": 65, "z": 600}
    rows = [(1000 * at + i * 7, lang, f"Text {i}" if i % 4 else None) for at, (lang, n) in enumerate(langs.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("place", F.lit("own")).withColumn("tree", F.lit(1))
    changed = F.when(F.col("doc_id") % 2 == 0, row_digest(F.col("doc_id"), F.lower("text"))).otherwise(row_digest(F.col("doc_id"), F.col("text")))
    found = {r["doc_id"]: r for r in dataset_manifest(docs, row_digest(F.col("doc_id"), F.col("text")), changed, block_levels=levels)
             .withColumn("proof_sha256", proof_digest(F.col("proof"))).collect()}
    assert len(found) == len(rows)

    def leaf(i: int, text: str | None) -> str:
        return sha256(f"{len(str(i))}:{i}", "-" if text is None else f"{len(text)}:{text}")

    trees = {lang: plain_tree([leaf(i, t) for i, x, t in sorted(rows, key=lambda r: r[0]) if x == lang]) for lang in langs}
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    root, above = plain_tree([trees[lang][0] for lang in order])
    for lang in langs:
        mine = sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])
        for (i, _, text), proof in zip(mine, trees[lang][1]):
            row = found[i]
            assert (row["leaf"], row["subroot"], row["root"]) == (leaf(i, text), trees[lang][0], root)
            assert row["proof_sha256"] == sha256(*proof, *above[order.index(lang)])
            same = i % 2 or text is None
            digest = leaf(i, text if same else text.lower())
            for step in row["proof"]:
                digest = sha256(step["before"], digest, step["after"])
            assert row["version_root"] == digest and (digest == root) == bool(same)


def test_versions_share_all_but_the_path():
    levels = tree_levels([sha256(str(i)) for i in range(100)])
    copies = copied_path(levels, 77, "other")
    rebuilt = tree_levels([*levels[0][:77], "other", *levels[0][78:]])
    differing = [[i for i, (a, b) in enumerate(zip(old, new)) if a != b] for old, new in zip(levels, rebuilt)]
    assert differing == [[77], [9], [1], [0]] and copies == [nodes[at[0]] for nodes, at in zip(rebuilt, differing)]


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = documents(spark, {1: "a", 2: None, 3: ""}, repeat=2)
    docs = docs.unionByName(docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long")))
    rows = dataset_manifest(docs, row_digest(F.col("doc_id"), F.col("text"))).collect()
    assert len(rows) == 5 and all(r["version_root"] == r["root"] for r in rows)


def test_empty_table(spark):
    assert dataset_manifest(documents(spark, {1: "x"}).where("false"), row_digest(F.col("text"))).count() == 0

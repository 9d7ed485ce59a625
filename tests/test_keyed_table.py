"""Tables updated in place: only touched buckets are rewritten, and a replayed update changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ackrelay.operators import lookup
from ackrelay.schemas import SYNC_LOG_SCHEMA
from ackrelay.streaming.keyed_table import KeyedTable, hash_bucket


def added(old, changes):
    """Totals per key; a key whose total is zero is gone."""
    return old.unionByName(changes).groupBy("key").agg(F.sum("n").alias("n")).where("n <> 0")


@pytest.fixture()
def table(spark, scratch_dir):
    return KeyedTable(spark, f"{scratch_dir}/totals", "key string, n long", hash_bucket(8, "key"))


def changes(spark, **totals):
    return spark.createDataFrame(list(totals.items()), "key string, n long")


def content(table) -> dict:
    return {r["key"]: r["n"] for r in table.rows().collect()}


def test_updates_and_replays(spark, table, scratch_dir):
    assert content(table) == {}
    table.update(0, changes(spark, a=1, b=2, c=3), added)
    table.update(1, changes(spark, a=5, d=4), added)
    table.update(1, changes(spark, a=5, d=4), added)
    assert content(table) == {"a": 6, "b": 2, "c": 3, "d": 4}
    again = KeyedTable(spark, f"{scratch_dir}/totals", table.schema, table.bucket)  # after a restart
    again.update(1, changes(spark, a=5, d=4), added)
    again.update(2, changes(spark, a=-6), added)
    assert content(again) == {"b": 2, "c": 3, "d": 4} and again.versions() == [0, 1, 2]


def test_an_update_that_failed_before_its_commit_is_done_anew(spark, table):
    table.update(0, changes(spark, a=1), added)
    table.folder.write, commit = lambda *_: (_ for _ in ()).throw(OSError("lost")), table.folder.write
    with pytest.raises(OSError):
        table.update(1, changes(spark, a=1), added)
    table.folder.write = commit
    assert content(table) == {"a": 1}
    table.update(1, changes(spark, a=1), added)
    assert content(table) == {"a": 2}


def test_only_touched_buckets_are_rewritten(spark, table, scratch_dir):
    table.update(0, changes(spark, **{f"k{i}": 1 for i in range(100)}), added)
    table.update(1, changes(spark, k7=1), added)
    assert len([name for name in os.listdir(f"{scratch_dir}/totals/data/1") if name.startswith("in_bucket=")]) == 1
    assert sum(content(table).values()) == 101


def test_replaced_files_are_removed_one_version_later(spark, table, scratch_dir):
    for version in range(4):
        table.update(version, changes(spark, a=1), added)
    kept = [v for v in range(4) if any(n.startswith("in_bucket=") for n in os.listdir(f"{scratch_dir}/totals/data/{v}"))]
    assert kept == [2, 3] and content(table) == {"a": 4}


@pytest.mark.parametrize("most", [10, 1])
def test_a_lookup_moves_only_the_wanted_log_rows(spark, scratch_dir, monkeypatch, most):
    monkeypatch.setattr(lookup, "SENT_IDS", most)
    spark.createDataFrame([(f"r{i}", 1, 1, i, None, None, 0, None) for i in range(50)], SYNC_LOG_SCHEMA).write.parquet(f"{scratch_dir}/log")
    ids = spark.createDataFrame([("r3",), ("r4",), ("r3",), ("none",)], "req_id string")
    chosen = lookup.chosen_rows_for(spark.read.parquet(f"{scratch_dir}/log"), ids)
    assert {r["sync_id"] for r in chosen.collect()} == {"r3", "r4"}
    plan = chosen._jdf.queryExecution().sparkPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (most == 10)

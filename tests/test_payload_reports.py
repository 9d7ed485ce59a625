"""Payload members and recovered records against plain loops over all records."""

from __future__ import annotations

import collections
import json
import re

import pytest
from pyspark.sql import functions as F

from ackrelay.functions.payload import members
from ackrelay.operators.decode import allow_repeated_names, decode_acks
from ackrelay.plans import device_reports, recovery_job
from ackrelay.plans.request_reports import pending_requests
from ackrelay.sources import read_ack_records, read_sync_log

KINDS = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


class Members(list):
    """The members of a JSON object, repeated names included."""


def _refuse(name: str):
    raise ValueError(name)


def payload_members(value: bytes | None) -> set[tuple[str, str]]:
    try:
        found = json.loads((value or b"").decode(), object_pairs_hook=Members, parse_constant=_refuse)
    except ValueError:
        return set()
    return {(name, "object" if isinstance(v, Members) else KINDS[type(v)]) for name, v in found} if isinstance(found, Members) else set()


def test_members_of_made_up_payloads(spark):
    allow_repeated_names(spark)
    texts = ['{"a":1,"a":2,"a":"x","\\u0062":null," c ":[1],"d":{"e":1,"e":2},"f":true,"g":1.5e3}', "{}", "[1]", '{"a":1} x', "{'a':1}", "null", "", None]
    rows = spark.createDataFrame([(t.encode() if t is not None else None,) for t in texts] + [(b'{"a":"\xff"}',)], "value binary")
    for row in rows.select("value", members(F.col("value").cast("string")).alias("m")).collect():
        assert {tuple(m) for m in row["m"] or []} == payload_members(row["value"] and bytes(row["value"])), row["value"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_payload_member_profile(spark, root, folder):
    arrivals = collections.defaultdict(list)
    for row in read_ack_records(spark, f"{root}/{folder}").select("value", "arrival_ms").collect():
        for member in payload_members(row["value"] and bytes(row["value"])):
            arrivals[member].append(row["arrival_ms"])
    expected = {(*m, len(at), min(at), max(at), m[0] in device_reports.KNOWN_MEMBERS) for m, at in arrivals.items()}
    assert {tuple(r) for r in device_reports.payload_member_profile(spark, f"{root}/{folder}").collect()} == expected


def test_ids_are_named_whole(spark):
    ids = ["ab-1", "ab-12", "a b", "a.b\\Ec", "é", "x", ""]
    texts = ["ab-1", "{'id':ab-12", "xab-1 ab-1x", "a b", "za b", "(a.b\\Ec)", "café é", "xé\nx", "", "axb\\Ec"]
    table = spark.createDataFrame([("t", 0, i, text) for i, text in enumerate(texts)], "topic string, partition int, offset long, text string")
    found = recovery_job.named_requests(table, spark.createDataFrame([(i,) for i in ids], "sync_id string")).collect()
    part = "[A-Za-z0-9-]"
    assert sorted((r["offset"], r["sync_id"]) for r in found) == sorted(
        (i, s) for i, text in enumerate(texts) for s in ids if s and re.search(f"(?<!{part}){re.escape(s)}(?!{part})", text))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_recovery(spark, root, folder, scratch_dir):
    data_dir = f"{root}/{folder}"
    report = recovery_job.recover_quarantine(spark, data_dir, f"{scratch_dir}/out").collect()
    first = {}
    for r in decode_acks(read_ack_records(spark, data_dir), keep=("topic", "value")).collect():
        at = (r["topic"], r["partition"], r["offset"])
        if at not in first or r["arrival_ms"] < first[at]["arrival_ms"]:
            first[at] = r
    ids = {r["sync_id"] for r in read_sync_log(spark, data_dir).select("sync_id").collect()} - {""}
    open_ids = {r["sync_id"] for r in pending_requests(spark, data_dir).where("reason = 'no_ack'").collect()}
    timed = {r["sync_id"] for r in read_sync_log(spark, data_dir).groupBy("sync_id").agg(F.min_by("udt", F.struct(
        "cdt", F.col("udt").isNull(), "udt")).alias("udt")).where("udt is not null").collect()}
    expected = set()
    for at, r in first.items():
        if r["status"] != "ok":
            named = set(re.findall("[A-Za-z0-9-]+", bytes(r["value"] or b"").decode(errors="replace"))) & ids
            one = min(named) if len(named) == 1 else None
            expected.add((*at, r["arrival_ms"], r["status"], len(named), one, one in open_ids and one in timed))
    assert {tuple(r) for r in report} == expected and len(report) == len(expected)
    repaired = decode_acks(spark.read.parquet(f"{scratch_dir}/out/ack_records.parquet")).collect()
    assert sorted(r["req_id"] for r in repaired) == sorted(r[6] for r in expected if r[6]) and all(r["status"] == "ok" for r in repaired)
    assert spark.read.parquet(f"{scratch_dir}/out/ack_quarantine.parquet").count() == len(expected) - len(repaired)

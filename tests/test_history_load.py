"""The reporting table of acks and shifted machine times against plain loops over all rows."""

from __future__ import annotations

import collections
import datetime as dt
import json
import zoneinfo

import pytest
from pyspark.sql import functions as F

from ackrelay.functions.clock import message_timestamp
from ackrelay.operators.decode import decode_acks
from ackrelay.plans import history_load, time_jobs
from ackrelay.schemas import MACHINES_SCHEMA
from ackrelay.sources import read_ack_records, read_machines, read_sync_log, read_terminal_times
from tests import time_reference

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def utc_by_zone(local: dt.datetime, zone: str) -> dt.datetime:
    if zone in time_reference.REGIONS:
        return local.replace(tzinfo=zoneinfo.ZoneInfo(zone)).astimezone(dt.timezone.utc).replace(tzinfo=None)
    # A fixed offset shifts every time alike, so the conversion the other way tells it.
    there = time_reference.to_local("2024-01-01 12:00:00.0", zone)
    return local - (dt.datetime.fromisoformat(there) - dt.datetime(2024, 1, 1, 12))


def expected_shifts(times, machines) -> set[tuple]:
    zones = {r["machine_id"]: r["zone"] for r in machines if time_reference.zone_ok(r["zone"])}
    found, compared = collections.Counter(), collections.Counter()
    for r in times:
        utc = time_reference.to_utc(r["local_time"], r["utc_offset"])
        if utc is not None and r["machine_id"] in zones:
            local = time_reference.parse(r["local_time"], time_reference.LOCAL, 8)
            found[r["machine_id"], int((utc - utc_by_zone(local, zones[r["machine_id"]])).total_seconds())] += 1
            compared[r["machine_id"]] += 1
    return {(m, shift, n, compared[m]) for (m, shift), n in found.items() if shift}


@FOLDERS
def test_machine_time_shifts(spark, root, folder):
    data_dir = f"{root}/{folder}"
    rows = [tuple(r) for r in time_jobs.machine_time_shifts(spark, data_dir).collect()]
    expected = expected_shifts(read_terminal_times(spark, data_dir).collect(), read_machines(spark, data_dir).collect())
    assert rows and set(rows) == expected and len(rows) == len(expected)


def test_shifts_where_clocks_change(spark, scratch_dir):
    machines = [(1, "Asia/Kolkata"), (2, "Europe/Berlin"), (3, "+05:30"), (4, "IST"), (2, "Europe/Berlin")]
    times = [(1, "2024-12-17 03:00:00", "GMT+05:30"), (1, "2024-12-17 03:00:00", "UTC+05:30"), (1, "no time", "UTC+05:30"),
             (2, "2024-03-31 02:30:00.123", "UTC+01:00"), (2, "2024-10-27 02:30:00", "UTC+01:00"), (2, "2024-07-01 00:00:00", "UTC+02:00"),
             (3, "2024-07-01 00:00:00", "UTC+05:00"), (4, "2024-07-01 00:00:00", "UTC+05:00"), (5, "2024-07-01 00:00:00", "UTC+05:00")]
    (spark.createDataFrame([(m, "s", "a", 0, "", z, None) for m, z in machines], MACHINES_SCHEMA).write.parquet(f"{scratch_dir}/machines.parquet"))
    (spark.createDataFrame([(i, *row, None, None) for i, row in enumerate(times)],
                           "id long, machine_id long, local_time string, utc_offset string, utc_time string, zone string")
     .write.parquet(f"{scratch_dir}/terminal_times.parquet"))
    # Half past two is skipped in March (one hour ahead before it) and repeated in October (two hours before it).
    assert {tuple(r) for r in time_jobs.machine_time_shifts(spark, scratch_dir).collect()} == {
        (1, 39600, 1, 2), (2, 3600, 1, 3), (3, 1800, 1, 1)}


def test_message_timestamps(spark):
    cases = {"1772160841031": "2026-02-27 02:54:01.031", "-1": "1969-12-31 23:59:59.999", "2026-03-02T00:15:00.000+00:00": "2026-03-02 00:15:00",
             "2026-03-02": "2026-03-02 00:00:00", "2026-03-02T10:00": "2026-03-02 10:00:00", "2026-03-02T10:00:01.2349999Z": "2026-03-02 10:00:01.234",
             "2026-03-02T10:00:01+0530": "2026-03-02 04:30:01", "2026-03-02T10:00:01-05": "2026-03-02 15:00:01", "2026-02-30": None,
             "2026-03-02 10:00:00": None, "1.5": None, "": None, "true": None, "9" * 30: None, "2026-03-02T25:00Z": None}
    rows = spark.createDataFrame([(t,) for t in [*cases, None]], "t string")
    got = {r["t"]: r["s"] for r in rows.select("t", message_timestamp(F.col("t")).cast("string").alias("s")).collect()}
    assert got == cases | {None: None}


def test_typed_fields_of_made_up_messages(spark):
    payloads = ['{"reqId":"a","timestamp":5,"timestamp":"7","timestampType":1.50,"duration":"x"}', '{"reqId":"a","timestamp":"","duration":null}',
                '{"reqId":"a","timestamp":[1],"timestampType":{"a":1},"duration":true}', '{"reqId":"a","timestamp":1.5,"shiftTerminalTime":0}', "broken"]
    rows = [(None, p.encode(), "t", 0, i, i) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, arrival_ms long")
    got = history_load.typed_messages(records).orderBy("offset").select(
        "status", "device_ms", "timestamp_type", F.unix_millis("shift_terminal_time"), "duration").collect()
    assert [tuple(r) for r in got] == [("ok", 7, "1.50", None, "x"), ("ok", 0, None, None, None), ("ok", None, None, None, "true"),
                                       ("ok", None, None, 0, None), ("malformed", 0, None, None, None)]


def expected_history(spark, data_dir: str) -> set[tuple]:
    first = {}
    for r in decode_acks(read_ack_records(spark, data_dir), keep=("topic", "value")).collect():
        at = (r["topic"], r["partition"], r["offset"])
        if at not in first or r["arrival_ms"] < first[at]["arrival_ms"]:
            first[at] = r
    chosen = {}
    for r in read_sync_log(spark, data_dir).collect():
        order = [(r[c] is None, r[c]) for c in ("cdt", "udt", "machine_id", "trigger_type", "trigger_ref")]
        order = [(missing, 0 if missing else value) for missing, value in order]
        if r["sync_id"] not in chosen or order < chosen[r["sync_id"]][0]:
            chosen[r["sync_id"]] = order, r["machine_id"] or 0
    machines = {r["machine_id"]: r for r in read_machines(spark, data_dir).collect()}
    found = set()
    for at, r in first.items():
        if r["status"] == "ok":
            message = json.loads(bytes(r["value"]))
            shift = message.get("shiftTerminalTime")
            shift = shift if shift is None or isinstance(shift, int) else round(dt.datetime.fromisoformat(shift).timestamp() * 1000)
            machine_id = chosen[r["req_id"]][1] if r["req_id"] in chosen else None
            machine = machines.get(machine_id)
            arrived = dt.datetime.fromtimestamp(r["arrival_ms"] // 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.0")
            found.add((*at, r["arrival_ms"], r["req_id"], r["structure_id"], r["source_id"], r["license_id"], r["expiry_date"], r["key"],
                       int(message.get("timestamp") or 0), message.get("timestampType"), shift, message.get("duration"), machine_id,
                       machine and machine["site_code"], machine and time_reference.to_local(arrived, machine["zone"])))
    return found


@FOLDERS
def test_history_holds_each_usable_record_once(spark, root, folder, scratch_dir):
    data_dir, table_dir = f"{root}/{folder}", f"{scratch_dir}/history"

    def rows(table):
        return [tuple(r) for r in table.rows().withColumn("shift_terminal_time", F.unix_millis("shift_terminal_time")).collect()]

    expected = expected_history(spark, data_dir)
    for _ in range(2):
        got = rows(history_load.load_history(spark, data_dir, table_dir))
        assert set(got) == expected and len(got) == len(expected)

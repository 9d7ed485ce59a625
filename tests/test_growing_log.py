"""The ack job over a growing sync log against a plain loop over all events in their order."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from ackrelay.plans import dedup_jobs, growing_log_job, stream_jobs
from ackrelay.sources import read_machines, read_sync_log
from tests.compare import assert_same_rows, spark_rows

EPOCH = dt.datetime(1970, 1, 1)


def ms(time: dt.datetime) -> int:
    return (time - EPOCH) // dt.timedelta(milliseconds=1)


def replayed(log: list, machines: list, events: list) -> tuple[list[tuple], list[tuple]]:
    """Log rows and machines after all events, applied one by one."""
    rows = collections.defaultdict(list)
    for r in log:
        rows[r["sync_id"]].append(r.asDict() | {"applied_ms": None, "applied_by": None})
    locks = {}
    for e in sorted(events, key=lambda e: (e["event_ms"], e["kind"] != "expired", e["req_id"])):
        seen = [r for r in rows.get(e["req_id"], []) if ms(max(r["cdt"], r["udt"] or r["cdt"])) <= e["event_ms"]]
        if not seen:
            continue
        chosen = min(seen, key=lambda r: [(r[c] is None, r[c] or 0) if c != "udt" else (r[c] is None, r[c] or EPOCH)
                                          for c in ("cdt", "udt", "machine_id", "trigger_type", "trigger_ref")])
        if chosen["udt"] is None:
            continue
        seconds = abs((ms(chosen["cdt"]) - ms(chosen["udt"])) // 1000)
        for r in seen:
            r["status"], r["duration"] = 1, f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
            if r["applied_ms"] is None:
                r["applied_ms"], r["applied_by"] = e["event_ms"], e["kind"]
        if chosen["trigger_type"] == 4:
            locks[chosen["machine_id"] or 0] = chosen["trigger_ref"] or 0
    return ([tuple(r.values()) for found in rows.values() for r in found],
            [(m["machine_id"], locks.get(m["machine_id"], m["is_lock"])) for m in machines])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_growing_log_equals_a_plain_replay(spark, root, folder, scratch_dir):
    data_dir = f"{root}/{folder}"
    events = dedup_jobs.ack_events(spark, data_dir).where("kind <> 'duplicate'").collect()
    log, machines = replayed(read_sync_log(spark, data_dir).collect(), read_machines(spark, data_dir).collect(), events)
    # The log and the acks arrive in two runs: the second goes on from the checkpoints of the first.
    for name in ("sync_log", "ack_records"):
        os.makedirs(f"{scratch_dir}/{name}")
    for part, end in ((1, False), (0, True)):
        for name in ("sync_log", "ack_records"):
            table = pq.read_table(f"{data_dir}/{name}.parquet")
            half = table.num_rows // 2
            pq.write_table(table.slice(half) if part else table.slice(0, half), f"{scratch_dir}/{name}/{part}.parquet")
        run = stream_jobs.replay(spark, data_dir, "growing", records_path=f"{scratch_dir}/ack_records", work=f"{scratch_dir}/work", end=end)
        got = growing_log_job.run_growing_log(run, f"{scratch_dir}/sync_log")
    expected = [tuple(v.isoformat() if isinstance(v, dt.datetime) else v for v in r) for r in log]
    assert_same_rows(spark_rows(got["sync_log"]), expected, "sync log")
    assert_same_rows(spark_rows(got["machines"].select("machine_id", "is_lock")), machines, "machines")
    assert {r[-2] is None for r in log} == {True, False} and {"ack", "expired"} <= {r[-1] for r in log}

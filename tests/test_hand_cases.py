"""Hand cases for each rule of the ack job: decoding, fixed-TTL dedup, and the whole job.

All records and log rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ackrelay.operators.decode import decode_acks
from ackrelay.plans import dedup_jobs, request_reports, sync_jobs
from ackrelay.schemas import ACK_RECORD_SCHEMA, MACHINES_SCHEMA, SYNC_LOG_SCHEMA
from ackrelay.settings import AckSettings

BASE_MS = 1772582400000  # 2026-03-04 00:00:00 UTC
BASE = dt.datetime(2026, 3, 4)


def _records(spark, payloads, keys=None, arrivals_ms=None, partitions=None):
    rows = []
    for i, value in enumerate(payloads):
        raw = None if value is None else value.encode("utf-8")
        key = None if keys is None or keys[i] is None else keys[i].encode("utf-8")
        arrival = BASE_MS + i if arrivals_ms is None else arrivals_ms[i]
        partition = 0 if partitions is None else partitions[i]
        rows.append((key, raw, "acks", partition, 100 + i, BASE, 0, arrival))
    return spark.createDataFrame(rows, ACK_RECORD_SCHEMA)


PAYLOAD_CASES = [
    ('{"req_id":"a","x":1}', "ok", "a", None),
    ('{"reqId":"a","licenseId":"L"}', "ok", "a", "L"),
    ('{"req_id":"a","reqId":"b"}', "ok", "b", None),
    ('{"req_id":123}', "ok", "123", None),
    ('{"req_id":""}', "ok", "", None),
    ('{"req_id":"a","timestamp":"12"}', "ok", "a", None),
    ("{}", "missing_id", None, None),
    ('{"REQ_ID":"a"}', "missing_id", None, None),
    ('{"data":{"req_id":"a"}}', "missing_id", None, None),
    ('{"reqId":"b","req_id":null}', "missing_id", None, None),
    ('{"req_id":"a"', "malformed", None, None),
    ("{'req_id':'a'}", "malformed", None, None),
    ('[{"req_id":"a"}]', "malformed", None, None),
    ('{"req_id":{"a":1}}', "malformed", None, None),
    ("null", "malformed", None, None),
    ("", "malformed", None, None),
    (None, "malformed", None, None),
]


def test_payload_rules(spark):
    payloads = [p for p, _, _, _ in PAYLOAD_CASES]
    got = decode_acks(_records(spark, payloads)).orderBy("offset").collect()
    assert [(r.status, r.req_id, r.license_id) for r in got] == [(s, r, lic) for _, s, r, lic in PAYLOAD_CASES]


def test_key_comes_from_the_record_unless_it_has_none(spark):
    payload = '{"req_id":"a","key":"p","offset":7}'
    got = decode_acks(_records(spark, [payload, payload], keys=[None, "K1"])).orderBy("offset").collect()
    assert [(r.key, r.offset) for r in got] == [("p", 100), ("K1", 101)]


def _write_tables(spark, folder, acks, log_rows=(), machines=()):
    acks.write.parquet(f"{folder}/ack_records.parquet")
    spark.createDataFrame(list(log_rows), SYNC_LOG_SCHEMA).write.parquet(f"{folder}/sync_log.parquet")
    spark.createDataFrame(list(machines), MACHINES_SCHEMA).write.parquet(f"{folder}/machines.parquet")
    return folder


DEDUP_CASES = [
    ([0], [0], [120_000]),
    ([0, 100_000, 130_000, 240_000, 260_000], [0, 130_000, 260_000], [120_000, 250_000, 380_000]),
    ([0, 119_999, 120_000], [0, 120_000], [120_000, 240_000]),
]


@pytest.mark.parametrize("arrivals, admitted, expiries", DEDUP_CASES)
def test_fixed_ttl_runs_from_the_admission(spark, scratch_dir, arrivals, admitted, expiries):
    acks = _records(spark, ['{"req_id":"r"}'] * len(arrivals), arrivals_ms=[BASE_MS + a for a in arrivals])
    folder = _write_tables(spark, scratch_dir, acks)
    got = sorted(r.arrival_ms - BASE_MS for r in dedup_jobs.dedup_acks(spark, folder).collect())
    assert got == admitted
    ends = sorted(r.event_ms - BASE_MS for r in dedup_jobs.expiry_events(spark, folder).collect())
    assert ends == expiries


def test_acks_at_one_instant_admit_the_lower_position(spark, scratch_dir):
    acks = _records(spark, ['{"req_id":"r"}'] * 2, arrivals_ms=[BASE_MS + 5000] * 2, partitions=[3, 1])
    folder = _write_tables(spark, scratch_dir, acks)
    assert [(r.partition, r.offset) for r in dedup_jobs.dedup_acks(spark, folder).collect()] == [(1, 101)]
    assert [(r.partition, r.offset) for r in dedup_jobs.duplicate_acks(spark, folder).collect()] == [(3, 100)]


def _log(sync_id, trigger_type, trigger_ref, machine_id, seconds):
    cdt = BASE - dt.timedelta(hours=1)
    udt = None if seconds is None else cdt + dt.timedelta(seconds=seconds)
    return (sync_id, trigger_type, trigger_ref, machine_id, cdt, udt, 0, None)


END_TO_END_LOG = [
    _log("r1", 1, 0, 10, 3661), _log("r2", 4, 1, 20, 0.001), _log("r3", 4, 0, 20, 59.5),
    _log("r5", 4, 1, 30, None), _log("r6", 4, None, 40, 100 * 3600), _log("r7", 4, 1, 99, -1.5),
    _log("r8", None, 1, 10, 0), _log("r9", 4, 1, 10, 1),
]
END_TO_END_ACKS = [("r1", 0), ("r1", 100), ("r1", 130), ("r2", 10), ("r2", 125), ("r3", 20), ("r4", 30),
                   ("r5", 40), ("r6", 50), ("r7", 60), ("r8", 70)]
MACHINES = [(m, f"SN{m}", "S1", lock, "UTC+00:00", "UTC", BASE) for m, lock in [(10, 0), (20, 1), (30, 0), (40, 1)]]


@pytest.fixture()
def end_to_end(spark, scratch_dir):
    acks = _records(spark, [json.dumps({"req_id": r}) for r, _ in END_TO_END_ACKS],
                    arrivals_ms=[BASE_MS + s * 1000 for _, s in END_TO_END_ACKS])
    return _write_tables(spark, scratch_dir, acks, END_TO_END_LOG, MACHINES)


def test_the_log_after_the_job(spark, end_to_end):
    got = {r.sync_id: (r.status, r.duration) for r in sync_jobs.ack_sync_backfill(spark, end_to_end).collect()}
    assert got == {"r1": (1, "01:01:01"), "r2": (1, "00:00:01"), "r3": (1, "00:01:00"), "r5": (0, None),
                   "r6": (1, "100:00:00"), "r7": (1, "00:00:01"), "r8": (1, "00:00:00"), "r9": (0, None)}


def test_the_machines_after_the_job(spark, end_to_end):
    got = {r.machine_id: r.is_lock for r in sync_jobs.machine_lock_state(spark, end_to_end).collect()}
    assert got == {10: 0, 20: 0, 30: 0, 40: 0}


def test_outcome_of_every_record(spark, end_to_end):
    got = {(r.req_id, r.arrival_ms - BASE_MS): r.outcome for r in sync_jobs.ack_outcomes(spark, end_to_end).collect()}
    assert got == {("r1", 0): "applied", ("r1", 100_000): "duplicate", ("r1", 130_000): "applied",
                   ("r2", 10_000): "applied_lock", ("r2", 125_000): "duplicate", ("r3", 20_000): "applied_lock",
                   ("r4", 30_000): "unmatched", ("r5", 40_000): "missing_time", ("r6", 50_000): "applied_lock",
                   ("r7", 60_000): "applied_lock", ("r8", 70_000): "applied"}


def test_expiry_replay_puts_an_old_lock_back(spark, end_to_end):
    history = request_reports.lock_write_history(spark, end_to_end).where(F.col("machine_id") == 20)
    got = [(r.event_ms - BASE_MS, r.is_lock) for r in history.orderBy("seq").collect()]
    assert got == [(10_000, 1), (20_000, 0), (130_000, 1), (140_000, 0)]


def test_without_replay_the_lock_stays(spark, end_to_end):
    from ackrelay.plans.derived import ack_tables
    from ackrelay.operators.updates import final_lock_writes, lock_writes
    t = ack_tables(spark, end_to_end, AckSettings(replay_expired=False))
    finals = final_lock_writes(lock_writes(t.lookups, 4)).where(F.col("machine_id") == 20).first()
    assert (finals.is_lock, finals.writes) == (0, 2)


def test_a_repeated_sync_id_updates_every_row_alike(spark, scratch_dir):
    rows = [_log("r1", 1, 0, 10, 10), _log("r1", 1, 0, 11, 20)]
    # The second row starts later, so the first is the chosen one.
    rows[1] = rows[1][:4] + (rows[1][4] + dt.timedelta(seconds=5),) + rows[1][5:]
    acks = _records(spark, ['{"req_id":"r1"}'])
    folder = _write_tables(spark, scratch_dir, acks, rows, MACHINES)
    got = [(r.machine_id, r.status, r.duration) for r in sync_jobs.ack_sync_backfill(spark, folder).collect()]
    assert sorted(got) == [(10, 1, "00:00:10"), (11, 1, "00:00:10")]


def test_backfill_carries_an_open_admission_in(spark, scratch_dir):
    start = BASE_MS + 3_600_000
    # Made-up acks: one 10 s before the range (the carried admission) and two inside it.
    acks = _records(spark, ['{"req_id":"r"}'] * 3, arrivals_ms=[start - 10_000, start + 5_000, start + 115_000])
    folder = _write_tables(spark, scratch_dir, acks)
    carried = spark.createDataFrame([("r", start - 10_000), ("r", start - 500_000), ("gone", start - 200_000)],
                                    "req_id string, admitted_ms long")
    got = dedup_jobs.ack_backfill_from_state(spark, folder, carried, start, start + 3_600_000)
    assert [r.arrival_ms - start for r in got.collect()] == [115_000]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_from_state_equals_full_history(spark, root, folder):
    data_dir = f"{root}/{folder}"
    start, end = dedup_jobs.DEFAULT_BACKFILL_START_MS, dedup_jobs.DEFAULT_BACKFILL_END_MS
    earlier = (dedup_jobs.dedup_acks(spark, data_dir).where(F.col("arrival_ms") < start)
               .select("req_id", F.col("arrival_ms").alias("admitted_ms")))
    got = dedup_jobs.ack_backfill_from_state(spark, data_dir, earlier, start, end)
    want = dedup_jobs.ack_backfill_range(spark, data_dir, start, end)
    assert sorted(got.collect()) == sorted(want.collect())


def test_ttl_sensitivity_counts(spark, scratch_dir):
    # Made-up acks of one logged request: at 0, 70, 130 and 400 s.
    acks = _records(spark, ['{"req_id":"r1"}'] * 4, arrivals_ms=[BASE_MS + s * 1000 for s in (0, 70, 130, 400)])
    folder = _write_tables(spark, scratch_dir, acks, [_log("r1", 1, 0, 10, 5)], MACHINES)
    got = {r.ttl_ms: (r.admissions, r.suppressed, r.requests, r.lookups, r.log_writes)
           for r in dedup_jobs.dedup_ttl_sensitivity(spark, folder).collect()}
    # 60 s: 0, 70, 130, 400 admitted; 120 s: 0, 130, 400; 300 s: 0, 400.
    assert got == {60_000: (4, 0, 1, 8, 8), 120_000: (3, 1, 1, 6, 6), 300_000: (2, 2, 1, 4, 4)}


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_ttl_sensitivity_matches_dedup_at_the_job_ttl(spark, root, folder):
    data_dir = f"{root}/{folder}"
    rows = {r.ttl_ms: r for r in dedup_jobs.dedup_ttl_sensitivity(spark, data_dir).collect()}
    assert rows[120_000].admissions == dedup_jobs.dedup_acks(spark, data_dir).count()
    assert rows[60_000].admissions >= rows[120_000].admissions >= rows[300_000].admissions


def test_backfill_job_writes_each_result_once(spark, root, tmp_path):
    from pyspark.errors import AnalysisException

    from ackrelay.plans.backfill_job import run_backfill
    data_dir = f"{root}/odd"
    paths = run_backfill(spark, data_dir, str(tmp_path / "out"))
    from tests.compare import assert_same_rows, spark_rows
    log = spark.read.parquet(paths["sync_log"])
    assert_same_rows(spark_rows(log), spark_rows(sync_jobs.ack_sync_backfill(spark, data_dir)), "written log")
    assert spark.read.parquet(paths["ack_outcomes"]).count() == spark.read.parquet(
        f"{data_dir}/ack_records.parquet").count()
    with pytest.raises(AnalysisException):
        run_backfill(spark, data_dir, str(tmp_path / "out"))


def test_new_acks_and_log_rows_count_within_a_session(spark, root, tmp_path):
    from ackrelay.plans.derived import ack_tables

    log = spark.read.parquet(f"{root}/odd/sync_log.parquet").limit(1)

    def land(request, offset):
        acks = _records(spark, [json.dumps({"req_id": request})]).withColumn("offset", F.lit(offset).cast("long"))
        acks.write.mode("append").parquet(f"{tmp_path}/ack_records.parquet")
        log.withColumns({"sync_id": F.lit(request), "cdt": F.lit("2026-03-04 00:00:00").cast("timestamp"),
                         "udt": F.lit("2026-03-04 00:01:00").cast("timestamp")}).write.mode("append").parquet(f"{tmp_path}/sync_log.parquet")

    land("first", 1)
    before = ack_tables(spark, str(tmp_path))
    assert [r.sync_id for r in sync_jobs.acknowledged_requests(spark, str(tmp_path)).collect()] == ["first"]
    assert ack_tables(spark, str(tmp_path)) is before
    land("second", 2)
    assert {r.sync_id for r in sync_jobs.acknowledged_requests(spark, str(tmp_path)).collect()} == {"first", "second"}

"""Each batch job equals its DuckDB restatement, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from ackrelay.plans import dedup_jobs, sync_jobs
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "decode_acks": (dedup_jobs.decode_acks, dedup_jobs.DECODE_ACKS_SQL),
    "ack_quarantine": (dedup_jobs.ack_quarantine, dedup_jobs.ACK_QUARANTINE_SQL),
    "dedup_acks": (dedup_jobs.dedup_acks, dedup_jobs.DEDUP_ACKS_SQL),
    "duplicate_acks": (dedup_jobs.duplicate_acks, dedup_jobs.DUPLICATE_ACKS_SQL),
    "expiry_events": (dedup_jobs.expiry_events, dedup_jobs.EXPIRY_EVENTS_SQL),
    "ack_events": (dedup_jobs.ack_events, dedup_jobs.ACK_EVENTS_SQL),
    "ack_backfill_range": (dedup_jobs.ack_backfill_range, dedup_jobs.ACK_BACKFILL_RANGE_SQL),
    "dedup_state_as_of": (dedup_jobs.dedup_state_as_of, dedup_jobs.DEDUP_STATE_AS_OF_SQL),
    "sync_log_changes": (sync_jobs.sync_log_changes, sync_jobs.SYNC_LOG_CHANGES_SQL),
    "acknowledged_requests": (sync_jobs.acknowledged_requests, sync_jobs.ACKNOWLEDGED_REQUESTS_SQL),
    "ack_sync_backfill": (sync_jobs.ack_sync_backfill, sync_jobs.ACK_SYNC_BACKFILL_SQL),
    "request_lookup": (sync_jobs.request_lookup, sync_jobs.REQUEST_LOOKUP_SQL),
    "unmatched_acks": (sync_jobs.unmatched_acks, sync_jobs.UNMATCHED_ACKS_SQL),
    "machine_lock_changes": (sync_jobs.machine_lock_changes, sync_jobs.MACHINE_LOCK_CHANGES_SQL),
    "machine_lock_state": (sync_jobs.machine_lock_state, sync_jobs.MACHINE_LOCK_STATE_SQL),
    "request_durations": (sync_jobs.request_durations, sync_jobs.REQUEST_DURATIONS_SQL),
    "duration_intervals": (sync_jobs.duration_intervals, sync_jobs.DURATION_INTERVALS_SQL),
    "ack_outcomes": (sync_jobs.ack_outcomes, sync_jobs.ACK_OUTCOMES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql), f"{name}@{folder}")

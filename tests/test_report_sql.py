"""Each report equals its DuckDB restatement, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from ackrelay.plans import audit_reports, device_reports, request_reports, traffic_reports
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = {
    "request_ack_summary": (traffic_reports.request_ack_summary, traffic_reports.REQUEST_ACK_SUMMARY_SQL),
    "acks_per_request_histogram": (traffic_reports.acks_per_request_histogram,
                                   traffic_reports.ACKS_PER_REQUEST_HISTOGRAM_SQL),
    "hot_request_ids": (traffic_reports.hot_request_ids, traffic_reports.HOT_REQUEST_IDS_SQL),
    "partition_offset_summary": (traffic_reports.partition_offset_summary,
                                 traffic_reports.PARTITION_OFFSET_SUMMARY_SQL),
    "redelivered_records": (traffic_reports.redelivered_records, traffic_reports.REDELIVERED_RECORDS_SQL),
    "device_ack_counts": (traffic_reports.device_ack_counts, traffic_reports.DEVICE_ACK_COUNTS_SQL),
    "late_device_acks": (traffic_reports.late_device_acks, traffic_reports.LATE_DEVICE_ACKS_SQL),
    "license_ack_counts": (traffic_reports.license_ack_counts, traffic_reports.LICENSE_ACK_COUNTS_SQL),
    "ack_id_variants": (traffic_reports.ack_id_variants, traffic_reports.ACK_ID_VARIANTS_SQL),
    "outcome_counts_hourly": (traffic_reports.outcome_counts_hourly, traffic_reports.OUTCOME_COUNTS_HOURLY_SQL),
    "daily_ack_report": (traffic_reports.daily_ack_report, traffic_reports.DAILY_ACK_REPORT_SQL),
    "sink_write_load_hourly": (traffic_reports.sink_write_load_hourly,
                               traffic_reports.SINK_WRITE_LOAD_HOURLY_SQL),
    "duration_stats_by_type": (request_reports.duration_stats_by_type, request_reports.DURATION_STATS_BY_TYPE_SQL),
    "long_running_requests": (request_reports.long_running_requests, request_reports.LONG_RUNNING_REQUESTS_SQL),
    "inverted_request_times": (request_reports.inverted_request_times, request_reports.INVERTED_REQUEST_TIMES_SQL),
    "first_ack_latency": (request_reports.first_ack_latency, request_reports.FIRST_ACK_LATENCY_SQL),
    "sync_log_lookup_rows": (request_reports.sync_log_lookup_rows, request_reports.SYNC_LOG_LOOKUP_ROWS_SQL),
    "sync_log_repeated_ids": (request_reports.sync_log_repeated_ids, request_reports.SYNC_LOG_REPEATED_IDS_SQL),
    "pending_requests": (request_reports.pending_requests, request_reports.PENDING_REQUESTS_SQL),
    "machine_request_backlog": (request_reports.machine_request_backlog, request_reports.MACHINE_REQUEST_BACKLOG_SQL),
    "machine_ack_activity": (request_reports.machine_ack_activity, request_reports.MACHINE_ACK_ACTIVITY_SQL),
    "lock_requests": (request_reports.lock_requests, request_reports.LOCK_REQUESTS_SQL),
    "lock_write_history": (request_reports.lock_write_history, request_reports.LOCK_WRITE_HISTORY_SQL),
    "lock_request_conflicts": (request_reports.lock_request_conflicts, request_reports.LOCK_REQUEST_CONFLICTS_SQL),
    "machine_lock_intervals": (request_reports.machine_lock_intervals, request_reports.MACHINE_LOCK_INTERVALS_SQL),
    "machine_lock_as_of": (request_reports.machine_lock_as_of, request_reports.MACHINE_LOCK_AS_OF_SQL),
    "lock_replay_reversions": (request_reports.lock_replay_reversions, request_reports.LOCK_REPLAY_REVERSIONS_SQL),
    "lock_state_summary": (request_reports.lock_state_summary, request_reports.LOCK_STATE_SUMMARY_SQL),
    "site_lock_summary": (request_reports.site_lock_summary, request_reports.SITE_LOCK_SUMMARY_SQL),
    "open_requests_hourly": (audit_reports.open_requests_hourly, audit_reports.OPEN_REQUESTS_HOURLY_SQL),
    "sync_tables_audit": (audit_reports.sync_tables_audit, audit_reports.SYNC_TABLES_AUDIT_SQL),
    "stale_machine_locks": (audit_reports.stale_machine_locks, audit_reports.STALE_MACHINE_LOCKS_SQL),
    "misdirected_acks": (audit_reports.misdirected_acks, audit_reports.MISDIRECTED_ACKS_SQL),
    "machine_outages": (device_reports.machine_outages, device_reports.MACHINE_OUTAGES_SQL),
    "request_resend_plan": (device_reports.request_resend_plan, device_reports.REQUEST_RESEND_PLAN_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql), f"{name}@{folder}")

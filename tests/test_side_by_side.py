"""Jobs of one run that do not wait for each other."""

from __future__ import annotations

import os
import threading
import time

import pytest

from ackrelay.plans import growing_log_job, stream_jobs
from ackrelay.session import side_by_side


def test_jobs_run_at_once_and_a_failure_is_raised():
    both = threading.Barrier(2)
    side_by_side(lambda: both.wait(20), lambda: both.wait(20))
    with pytest.raises(ZeroDivisionError):
        side_by_side(lambda: None, lambda: 1 // 0)


def _wait_for(path: str) -> None:
    until = time.time() + 120
    while not os.path.exists(path):
        assert time.time() < until, f"{path} was not written meanwhile"
        time.sleep(0.2)


def test_stored_tables_are_loaded_while_the_first_acks_are_deduplicated(spark, root, scratch_dir, monkeypatch):
    load = stream_jobs.state_tables.SyncTables.load

    def late(self, *tables):
        _wait_for(f"{scratch_dir}/changes/0/_SUCCESS")
        load(self, *tables)

    monkeypatch.setattr(stream_jobs.state_tables.SyncTables, "load", late)
    assert stream_jobs.machine_status_stream(spark, f"{root}/sf0.001", work=scratch_dir).where("acknowledged > 0").count() > 0


def test_log_rows_are_taken_in_while_the_first_acks_are_deduplicated(spark, root, scratch_dir, monkeypatch):
    add_rows = growing_log_job.GrowingLog.add_rows

    def late(self, rows, batch_id):
        _wait_for(f"{scratch_dir}/changes/0/_SUCCESS")
        add_rows(self, rows, batch_id)

    monkeypatch.setattr(growing_log_job.GrowingLog, "add_rows", late)
    assert growing_log_job.ack_sync_growing_log(spark, f"{root}/sf0.001", work=scratch_dir).where("applied_ms is not null").count() > 0

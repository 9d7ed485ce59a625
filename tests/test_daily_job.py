"""Daily runs: a small case by hand, and the batch job's tables at the end."""

from __future__ import annotations

import datetime as dt

import pytest

from ackrelay.operators import lookup
from ackrelay.operators.updates import apply_log_changes
from ackrelay.plans import sync_jobs
from ackrelay.plans.daily_job import ACK_SYNC_DAILY_SQL, DAY_MS, DailyJob, run_days
from ackrelay.schemas import ACK_RECORD_SCHEMA, MACHINES_SCHEMA, SYNC_LOG_SCHEMA
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

DAY = 20_514  # 2026-03-02


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_add_up_to_the_backfill(spark, root, scratch_dir, folder):
    data_dir = f"{root}/{folder}"
    job = DailyJob(spark, data_dir, scratch_dir)
    assert_same_rows(spark_rows(run_days(job)), duck_rows(duck(data_dir), ACK_SYNC_DAILY_SQL), "report")
    assert_same_rows(spark_rows(job.log.rows()), spark_rows(sync_jobs.ack_sync_backfill(spark, data_dir)), "sync log")
    assert_same_rows(spark_rows(job.machines.rows()), spark_rows(sync_jobs.machine_lock_state(spark, data_dir)), "machines")
    outcomes = spark.read.parquet(*[f"{scratch_dir}/ack_outcomes/{d}" for d in range(DAY, DAY + 7)])
    assert_same_rows(spark_rows(outcomes), spark_rows(sync_jobs.ack_outcomes(spark, data_dir)), "outcomes")


def test_windows_and_expiries_cross_midnight(spark, scratch_dir):
    # Made-up acks around midnight. Request a locks machine 1 and b unlocks it; c is not in the log.
    def ack(req_id: str | None, seconds: int) -> tuple:
        value = b"broken" if req_id is None else f'{{"req_id":"{req_id}"}}'.encode()
        return None, value, "acks", 0, seconds, None, 0, (DAY + 1) * DAY_MS + seconds * 1000

    acks = [ack("a", -60), ack("a", 30), ack("a", 60), ack("b", 10), ack("c", -10), ack(None, -5), ack("b", 86_390)]
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    log = [("a", 4, 1, 1, at, at, 0, None), ("a", 4, 1, 1, at, at, 1, "00:00:00"), ("b", 4, 0, 1, at, at, 0, None)]
    for name, rows, schema in (("ack_records", acks, ACK_RECORD_SCHEMA), ("sync_log", log, SYNC_LOG_SCHEMA),
                               ("machines", [(1, None, None, 0, None, None, at)], MACHINES_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    job = DailyJob(spark, scratch_dir, f"{scratch_dir}/work")
    # Day 1: a and c admitted, one unusable; one of a's log rows changes, the machine is locked.
    # Day 2: a at 30 s is a duplicate, a at 60 s falls on the deadline and is admitted; b unlocks at 10 s and again at
    # 130 s, a's windows end at 60 s and 180 s: the machine stays locked until b's last ack unlocks it.
    # Day 3: only b's last window ends.
    want = [(dt.date(2026, 3, 2), 3, 1, 0, 2, 0, 1, 1), (dt.date(2026, 3, 3), 4, 0, 1, 3, 4, 1, 1), (dt.date(2026, 3, 4), 0, 0, 0, 0, 1, 0, 0)]
    assert [tuple(r) for r in run_days(job).orderBy("day").collect()] == want
    tables = spark_rows(job.log.rows()), spark_rows(job.machines.rows())
    again = DailyJob(spark, scratch_dir, f"{scratch_dir}/work")
    assert again.run(DAY + 2) == want[2][1:]
    assert (spark_rows(again.log.rows()), spark_rows(again.machines.rows())) == tables


def test_a_day_moves_its_changes_and_not_the_log(spark, root, scratch_dir, monkeypatch):
    data_dir = f"{root}/sf0.001"
    job = DailyJob(spark, data_dir, f"{scratch_dir}/work")
    job.run(DAY)
    changes = spark.read.parquet(f"{scratch_dir}/work/changes/{DAY}")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Neither side fits into a broadcast, as with a large log, and more requests than are sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(lookup, "SENT_IDS", 0)
    try:
        for rows in (apply_log_changes(job.log.rows(), changes),
                     lookup.chosen_rows_for(job.log.rows(), changes.withColumnRenamed("sync_id", "req_id"))):
            plan = rows._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

"""The streaming ack jobs equal their batch forms, however the stream is cut into micro-batches.

The odd tables (nulls, repeated rows and keys) are replayed one file per micro-batch,
from files cut by arrival time in reverse and from files cut by topic partition.
"""

from __future__ import annotations

import collections
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ackrelay.plans import dedup_jobs, stream_jobs, sync_jobs, traffic_reports
from ackrelay.schemas import ACK_RECORD_SCHEMA
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

PIECES = 3


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(root, request):
    return f"{root}/{request.param}"


@pytest.fixture(scope="module")
def split_records(data_dir, tmp_path_factory):
    """The ack table as Parquet files that the stream reads far out of arrival order."""
    table = pq.read_table(f"{data_dir}/ack_records.parquet")
    order = [("arrival_ms", "descending")] if data_dir.endswith("odd") else [("partition", "ascending")]
    table = table.take(pc.sort_indices(table, sort_keys=order))
    folder = tmp_path_factory.mktemp("split-records")
    step = -(-table.num_rows // PIECES)
    for i in range(PIECES):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # the order in which the stream takes the files
    return str(folder)


@pytest.fixture()
def stream(spark, data_dir, split_records, scratch_dir):
    """Runs a job over all pieces at once, or over the first ones and then, from its checkpoint, over the last."""
    def run(job):
        if data_dir.endswith("odd"):
            return job(spark, data_dir, records_path=split_records, max_files_per_trigger=1)
        for pieces, end in ((sorted(os.listdir(split_records))[:-1], False), (sorted(os.listdir(split_records))[-1:], True)):
            os.makedirs(f"{scratch_dir}/in", exist_ok=True)
            for piece in pieces:
                shutil.copy2(f"{split_records}/{piece}", f"{scratch_dir}/in/{piece}")
            got = job(spark, data_dir, records_path=f"{scratch_dir}/in", work=f"{scratch_dir}/work", end=end)
        return got

    return run


def test_event_stream_equals_batch_events(spark, data_dir, stream):
    got = stream(stream_jobs.ack_events_stream)
    assert_same_rows(spark_rows(got), spark_rows(dedup_jobs.ack_events(spark, data_dir)), "ack_events_stream")


def test_sync_stream_leaves_the_tables_of_the_batch_job(spark, data_dir, stream):
    got = stream(lambda *args, **options: stream_jobs.run_ack_sync(stream_jobs.replay(*args, "ack-sync", **options)))
    assert_same_rows(spark_rows(got["sync_log"]), spark_rows(sync_jobs.ack_sync_backfill(spark, data_dir)), "sync log")
    assert_same_rows(spark_rows(got["machines"]), spark_rows(sync_jobs.machine_lock_state(spark, data_dir)), "machines")
    assert_same_rows(spark_rows(got["ack_outcomes"]), spark_rows(sync_jobs.ack_outcomes(spark, data_dir)), "outcomes")
    assert_same_rows(spark_rows(got["ack_quarantine"]), spark_rows(dedup_jobs.ack_quarantine(spark, data_dir)), "quarantine")
    fleet = got["fleet"].selectExpr("machine_id", "is_lock", "acknowledged", "requests - acknowledged", "last_ack_ms")
    assert_same_rows(spark_rows(fleet), duck_rows(duck(data_dir), stream_jobs.MACHINE_STATUS_STREAM_SQL), "fleet")


def test_outcome_totals_equal_batch_outcomes(spark, data_dir, stream):
    got = stream(stream_jobs.outcome_counts_stream)
    want = collections.Counter(r.outcome for r in sync_jobs.ack_outcomes(spark, data_dir).collect())
    assert {r.outcome: r.records for r in got.collect()} == dict(want)


def test_state_upsert_equals_summary(spark, data_dir, stream):
    got = stream(stream_jobs.request_ack_state_upsert)
    want = traffic_reports.request_ack_summary(spark, data_dir).drop("duplicates", "matched")
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want), "request_ack_state_upsert")


def test_raw_ingest_holds_each_record_once(data_dir, stream):
    got = stream(stream_jobs.ack_raw_ingest)
    assert_same_rows(spark_rows(got), duck_rows(duck(data_dir), stream_jobs.ACK_RAW_INGEST_SQL), "ack_raw_ingest")
    assert got.groupBy("topic", "partition", "offset").count().where(F.col("count") > 1).isEmpty()


def test_raw_content_is_the_earliest_delivery_as_a_whole(spark, scratch_dir):
    # Made-up records: the first delivery of offset 1 has no key, the second a later time and another payload.
    rows = [(b"k", b"late", "acks", 0, 1, None, 0, 2000), (None, b"early", "acks", 0, 1, None, 1, 1000),
            (None, b"early", "acks", 0, 1, None, 1, 1000), (b"k", None, "acks", 0, 2, None, 0, 500)]
    for row in rows:  # the later delivery is read first
        spark.createDataFrame([row], ACK_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    got = stream_jobs.ack_raw_ingest(spark, scratch_dir, records_path=f"{scratch_dir}/in", max_files_per_trigger=1)
    key = lambda r: (r["offset"], r["key"] and bytes(r["key"]), r["value"] and bytes(r["value"]), r["timestamp_type"], r["first_arrival_ms"], r["deliveries"])
    assert sorted(map(key, got.collect())) == [(1, None, b"early", 1, 1000, 3), (2, b"k", None, 0, 500, 1)]


def test_live_clock_job_marks_the_same_requests(spark, root):
    data_dir = f"{root}/odd"
    got = stream_jobs.ack_sync_live_clock(spark, data_dir)
    assert_same_rows(spark_rows(got), spark_rows(sync_jobs.ack_sync_backfill(spark, data_dir)), "ack_sync_live_clock")


def test_wall_clock_expiry_fires_once_per_admission(spark, tmp_path):
    import time

    from ackrelay.settings import AckSettings
    from ackrelay.sources.stream import read_ack_stream_files
    from ackrelay.streaming.jobs import configure_state_store, live_dedup_events

    # Made-up acks: request a three times (one admission), b once, c with no usable id.
    rows = [(None, b'{"req_id":"a"}', "acks", 0, i, None, 0, 1000 + i) for i in range(3)]
    rows += [(None, b'{"req_id":"b"}', "acks", 1, 7, None, 0, 2000), (None, b"{}", "acks", 1, 8, None, 0, 2001)]
    spark.createDataFrame(rows, ACK_RECORD_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in"))
    configure_state_store(spark)
    events = live_dedup_events(read_ack_stream_files(spark, str(tmp_path / "in")), AckSettings(ttl_ms=2000))
    query = (events.writeStream.format("memory").queryName("live_expiry_check")
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="500 milliseconds").start())
    try:
        deadline = time.time() + 90
        while time.time() < deadline:
            if spark.sql("SELECT count(*) FROM live_expiry_check WHERE kind = 'expired'").first()[0] >= 2:
                break
            time.sleep(0.5)
    finally:
        query.stop()
    got = sorted((r.req_id, r.kind) for r in spark.sql("SELECT * FROM live_expiry_check").collect())
    assert got == [("a", "ack"), ("a", "duplicate"), ("a", "duplicate"), ("a", "expired"),
                   ("b", "ack"), ("b", "expired")]
    expiry = spark.sql("SELECT event_ms - admitted_ms AS ttl FROM live_expiry_check WHERE kind = 'expired'")
    assert {r.ttl for r in expiry.collect()} == {2000}

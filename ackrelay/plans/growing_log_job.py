"""The ack job over a sync log that is still being written: both the log and the acks are streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.operators.growing_log import log_spans, span_lock_writes, updated_log
from ackrelay.operators.updates import KIND_DUPLICATE
from ackrelay.plans.stream_jobs import Replay, replay
from ackrelay.schemas import SYNC_LOG_SCHEMA
from ackrelay.session import side_by_side
from ackrelay.sources import read_machines, table_path
from ackrelay.sources.stream import read_ack_stream_files
from ackrelay.streaming.jobs import run_available, write_batch
from ackrelay.streaming.keyed_table import KeyedTable, hash_bucket
from ackrelay.streaming.state_tables import KEY_BUCKETS, add_events, log_table, machine_table, written


class GrowingLog:
    """Log rows as they were logged, the events so far, and what both make of the log and the machines' locks.

    All lie in buckets by request id. A micro-batch of rows or of events lands in its own table
    and then has the buckets that it touches derived anew. That is no increment, so it does not
    matter which of the two came first or whether a micro-batch runs again after a restart.
    """

    def __init__(self, run: Replay):
        spark, self.work, self.lock_type = run.spark, run.work, run.settings.lock_type
        by_request, by_sync_id = hash_bucket(KEY_BUCKETS, "req_id"), hash_bucket(KEY_BUCKETS, "sync_id")
        self.logged = log_table(spark, f"{run.work}/logged")
        self.events = KeyedTable(spark, f"{run.work}/events", "req_id string, kind string, event_ms long, partition int, offset long, copies long",
                                 by_request)
        self.log = KeyedTable(spark, f"{run.work}/sync_log", f"{self.logged.schema}, applied_ms long, applied_by string", by_sync_id)
        self.locks = KeyedTable(spark, f"{run.work}/locks", "machine_id long, req_id string, is_lock int, event_ms long, rank int", by_request)
        self.machines = machine_table(spark, f"{run.work}/machines")

    def add_rows(self, rows: DataFrame, batch_id: int) -> None:
        self.logged.update(batch_id, rows, lambda old, new: old.unionByName(new))
        self._derive(rows.select(F.col("sync_id").alias("req_id")))

    def add_events(self, events: DataFrame, batch_id: int) -> None:
        events = events.where(F.col("kind") != KIND_DUPLICATE)
        self.events.update(batch_id, events, add_events)
        self._derive(events.select("req_id"))

    def _derive(self, requests: DataFrame) -> None:
        buckets = self.events.buckets_of(requests)
        version = max(self.log.versions() + self.locks.versions(), default=-1) + 1
        log = self.logged.rows(buckets)
        spans = written(log_spans(log, self.events.rows(buckets)), f"{self.work}/spans", version)
        self.log.update(version, requests.select(F.col("req_id").alias("sync_id")), lambda old, new: updated_log(log, spans))
        self.locks.update(version, requests, lambda old, new: span_lock_writes(spans, self.lock_type))

    def set_locks(self, machines: DataFrame) -> None:
        """Give the machines the value of their last lock write; update-only."""
        last = self.locks.rows().groupBy("machine_id").agg(F.max(F.struct("event_ms", "rank", "req_id", "is_lock")).alias("write"))
        locked = machines.join(last, "machine_id", "left").withColumn("is_lock", F.coalesce("write.is_lock", "is_lock")).drop("write")
        self.machines.update(max(self.machines.versions(), default=-1) + 1, locked, lambda old, new: new)


def run_growing_log(run: Replay, log_path: str) -> dict[str, DataFrame]:
    """Take in all new log rows and acks, then set the machines' locks. Returns sync_log, machines and ack_quarantine."""
    tables = GrowingLog(run)
    rows = read_ack_stream_files(run.spark, log_path, run.max_files_per_trigger, SYNC_LOG_SCHEMA)

    def take_in() -> None:
        run.events(tables.add_events, lambda: run_available(rows.writeStream.foreachBatch(tables.add_rows), f"{run.work}/checkpoint-log"))
        tables.set_locks(read_machines(run.spark, run.data_dir))

    side_by_side(take_in, lambda: run.quarantine(lambda records, batch_id: write_batch(records, f"{run.work}/quarantine", batch_id)))
    quarantine = run.spark.read.schema("partition int, offset long, arrival_ms long, key binary, value binary, reason string").parquet(
        f"{run.work}/quarantine")
    return {"sync_log": tables.log.rows(), "machines": tables.machines.rows(), "ack_quarantine": quarantine}


def ack_sync_growing_log(spark: SparkSession, data_dir: str, log_path: str | None = None, **options) -> DataFrame:
    """The sync log as the ack job leaves it if acks reach only the rows logged by then."""
    return run_growing_log(replay(spark, data_dir, "ack-sync-growing-log", **options), log_path or table_path(data_dir, "sync_log"))["sync_log"]

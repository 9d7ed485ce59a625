"""The ack job as one batch run per UTC day, each going on from what the day before left.

A run reads only its day's records. Between the runs lie the sync log, which stays in its
buckets while the day's changes are sent to it, the machines, and the open windows: the
admissions whose TTL has not ended. An open window suppresses acks of the next day and is
applied again there when it ends. A run's tables are numbered by its day, so running the
latest day again changes nothing and gives the same report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ackrelay.functions.payload import OK
from ackrelay.operators.decode import decode_acks, quarantine_records
from ackrelay.operators.dedup import admitted_acks_from_state
from ackrelay.operators.lookup import chosen_rows_for, lookup_requests
from ackrelay.operators.updates import (
    KIND_ACK,
    KIND_EXPIRED,
    acknowledged_changes,
    apply_lock_changes,
    apply_log_changes,
    final_lock_writes,
    lock_writes,
)
from ackrelay.plans import duckdb_ctes
from ackrelay.schemas import SYNC_LOG_SCHEMA
from ackrelay.session import scratch_path
from ackrelay.settings import AckSettings
from ackrelay.sources import read_ack_records, read_machines, read_sync_log
from ackrelay.streaming.clustered_table import ClusteredTable
from ackrelay.streaming.keyed_table import SharedFolder
from ackrelay.streaming.state_tables import ddl, machine_table, written

DAY_MS = 86_400_000

_OPEN = "req_id string, admitted_ms long"
_REPORT = ("day date, records long, quarantined long, duplicates long, admitted long, expired long, log_rows_changed long, "
           "machines_changed long")


class DailyJob:
    """The job's stored tables under ``work``: sync_log, machines, and per day ack_outcomes, ack_quarantine and open windows."""

    def __init__(self, spark: SparkSession, data_dir: str, work: str, settings: AckSettings | None = None):
        self.spark, self.data_dir, self.work = spark, data_dir, work
        self.settings = (settings or AckSettings()).validate()
        self.log = ClusteredTable(spark, f"{work}/sync_log", ddl(SYNC_LOG_SCHEMA), "sync_id")
        self.machines = machine_table(spark, f"{work}/machines")
        # The tables as they are before the first day; a job that goes on has them already.
        self.log.replace(-1, read_sync_log(spark, data_dir))
        self.machines.update(-1, read_machines(spark, data_dir), lambda old, new: new)

    def open_windows(self, day: int) -> DataFrame:
        """The admissions that the run of ``day`` left open; none if there was no run."""
        if str(day) not in SharedFolder(self.spark, self.work).names("open"):
            return self.spark.createDataFrame([], _OPEN)
        return self.spark.read.schema(_OPEN).parquet(f"{self.work}/open/{day}")

    def run(self, day: int) -> tuple:
        """Apply one day, counted from 1970. Returns its row of the report."""
        ttl, start, end = self.settings.ttl_ms, day * DAY_MS, (day + 1) * DAY_MS
        records = read_ack_records(self.spark, self.data_dir).where((F.col("arrival_ms") >= start) & (F.col("arrival_ms") < end))
        quarantine = written(quarantine_records(records), f"{self.work}/ack_quarantine", day)
        decoded = written(decode_acks(records).select("req_id", "partition", "offset", "arrival_ms", "status"), f"{self.work}/decoded", day)
        valid = decoded.where(F.col("status") == OK).drop("status")

        carried = self.open_windows(day - 1)
        admitted = written(admitted_acks_from_state(valid, carried, ttl, start, end), f"{self.work}/admitted", day)
        windows = carried.unionByName(admitted.select("req_id", F.col("arrival_ms").alias("admitted_ms")))
        ends = F.col("admitted_ms") + ttl
        written(windows.where(ends >= end), f"{self.work}/open", day)
        expired = windows.where(ends < end).select("req_id", F.lit(KIND_EXPIRED).alias("kind"), ends.alias("event_ms"))
        acks = admitted.select("req_id", F.lit(KIND_ACK).alias("kind"), F.col("arrival_ms").alias("event_ms"))
        events = acks.unionByName(expired) if self.settings.replay_expired else acks

        # Requests and changes are written down, so that they go to the buckets of the log and the log need not move.
        requests = written(events.select("req_id").distinct(), f"{self.work}/requests", day)
        log = self.log.rows(before=day)
        chosen = written(chosen_rows_for(log, requests), f"{self.work}/chosen", day)
        changes = written(acknowledged_changes(requests, chosen).select("sync_id", "duration"), f"{self.work}/changes", day)
        marked = log.join(changes.select("sync_id", F.col("duration").alias("new")), "sync_id")
        log_rows_changed = marked.where((F.col("status") != 1) | ~F.col("duration").eqNullSafe(F.col("new"))).count()
        if log_rows_changed:
            self.log.replace(day, apply_log_changes(log, changes))
        else:
            self.log.keep(day)

        locks = written(final_lock_writes(lock_writes(lookup_requests(events, chosen), self.settings.lock_type)), f"{self.work}/locks", day)
        before = self.machines.rows(self.machines.buckets_of(locks), before=day)
        locked = before.join(locks.select("machine_id", F.col("is_lock").alias("new")), "machine_id")
        machines_changed = locked.where(~F.col("is_lock").eqNullSafe(F.col("new"))).select("machine_id").distinct().count()
        self.machines.update(day, locks, apply_lock_changes)

        outcomes = written(record_outcomes(decoded, admitted, chosen, self.settings.lock_type), f"{self.work}/ack_outcomes", day)
        seen = outcomes.agg(F.count(F.lit(1)), F.count_if(F.col("outcome") == "duplicate")).first()
        kinds = dict(events.groupBy("kind").count().collect())
        return (seen[0], quarantine.count(), seen[1], kinds.get(KIND_ACK, 0), kinds.get(KIND_EXPIRED, 0), log_rows_changed, machines_changed)


def record_outcomes(decoded: DataFrame, admitted: DataFrame, chosen: DataFrame, lock_type: int) -> DataFrame:
    """What became of every record; of exact copies of an admitted one, one was admitted."""
    position = ["req_id", "arrival_ms", "partition", "offset"]
    copy = F.row_number().over(Window.partitionBy(*position).orderBy(F.lit(1)))
    usable = decoded.where(F.col("status") == OK).withColumn("copy", copy)
    log = chosen.select(F.col("sync_id").alias("req_id"), F.when(F.col("cdt").isNull() | F.col("udt").isNull(), F.lit("missing_time"))
                        .when(F.coalesce("trigger_type", F.lit(0)) == lock_type, F.lit("applied_lock"))
                        .otherwise(F.lit("applied")).alias("found"))
    # Only admitted acks are looked up, so a request that floods the topic does not flood the join.
    looked_up = admitted.join(log, "req_id", "left").select(*position, F.coalesce("found", F.lit("unmatched")).alias("outcome"), F.lit(1).alias("copy"))
    outcomes = usable.join(looked_up, [*position, "copy"], "left").withColumn("outcome", F.coalesce("outcome", F.lit("duplicate")))
    unusable = decoded.where(F.col("status") != OK).withColumn("outcome", F.col("status"))
    columns = ["partition", "offset", "arrival_ms", "req_id", "outcome"]
    return outcomes.select(columns).unionByName(unusable.select(columns))


def run_days(job: DailyJob) -> DataFrame:
    """Run every day from the first record to the last expiry, in order; returns the report, a row per day with any event."""
    first, last = read_ack_records(job.spark, job.data_dir).agg(F.min("arrival_ms"), F.max("arrival_ms")).first()
    report = []
    if first is not None:
        day, last = first // DAY_MS, (last + job.settings.ttl_ms * job.settings.replay_expired) // DAY_MS
        while day <= last:
            counts = job.run(day)
            if any(counts):
                report.append((day, *counts))
            day += 1
    rows = job.spark.createDataFrame(report, _REPORT.replace("day date", "day int"))
    return rows.withColumn("day", F.date_from_unix_date("day"))


def ack_sync_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What did each day's run of the ack job read, admit and change?"""
    job = DailyJob(spark, data_dir, scratch_path(spark, "ack-sync-daily"))
    try:
        return run_days(job)
    finally:
        job.log.close()


# DuckDB restatement: a log row changes on the day of its request's first ack, a machine whenever a day leaves another lock.
ACK_SYNC_DAILY_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},{duckdb_ctes.CHANGES_CTE},{duckdb_ctes.LOCK_WRITES_CTES},
received AS (
  SELECT arrival_ms // {DAY_MS} AS d, count(*) AS records, count(*) FILTER (WHERE status <> 'ok') AS quarantined FROM decoded GROUP BY 1),
suppressed AS (SELECT arrival_ms // {DAY_MS} AS d, count(*) AS duplicates FROM verdicts WHERE NOT admitted GROUP BY 1),
happened AS (
  SELECT event_ms // {DAY_MS} AS d, count(*) FILTER (WHERE kind = 'ack') AS admitted, count(*) FILTER (WHERE kind = 'expired') AS expired
  FROM events GROUP BY 1),
marked AS (
  SELECT f.first_ms // {DAY_MS} AS d, count(*) AS log_rows_changed
  FROM sync_log l JOIN changes c USING (sync_id) JOIN (SELECT req_id, min(arrival_ms) AS first_ms FROM valid GROUP BY 1) f ON f.req_id = l.sync_id
  WHERE l.status <> 1 OR l.duration IS DISTINCT FROM c.duration GROUP BY 1),
day_locks AS (
  SELECT machine_id, event_ms // {DAY_MS} AS d, arg_max(is_lock, (event_ms, rank, req_id)) AS is_lock FROM writes GROUP BY 1, 2),
lock_steps AS (
  SELECT l.d, l.machine_id, l.is_lock, row_number() OVER w AS step, lag(l.is_lock) OVER w AS before, m.is_lock AS given
  FROM day_locks l JOIN (SELECT DISTINCT machine_id, is_lock FROM machines) m USING (machine_id)
  WINDOW w AS (PARTITION BY l.machine_id ORDER BY l.d)),
locked AS (
  SELECT d, count(*) AS machines_changed FROM lock_steps WHERE is_lock IS DISTINCT FROM CASE WHEN step = 1 THEN given ELSE before END GROUP BY 1)
SELECT DATE '1970-01-01' + d::INTEGER AS day, coalesce(records, 0), coalesce(quarantined, 0), coalesce(duplicates, 0), coalesce(admitted, 0),
       coalesce(expired, 0), coalesce(log_rows_changed, 0), coalesce(machines_changed, 0)
FROM received FULL JOIN suppressed USING (d) FULL JOIN happened USING (d) FULL JOIN marked USING (d) FULL JOIN locked USING (d)"""

"""Reports that check the ack job's work: the backlog over time, and tables, locks and acks that went wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ackrelay.functions.durations import epoch_ms
from ackrelay.functions.payload import OK
from ackrelay.operators.updates import acknowledged_changes, final_lock_writes, lock_writes
from ackrelay.plans import duckdb_ctes, request_reports
from ackrelay.plans.derived import ack_tables

HOUR_MS = 3_600_000


def open_requests_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests started, closed and remained open in each hour?

    A start counts 1 and a close -1. The hours' sums are added up within each day, and the
    days' sums give what was open at the start of a day, so no task sees more than the hours
    of a day or the days.
    """
    t = ack_tables(spark, data_dir)
    first = request_reports.first_ack_latency(spark, data_dir).select("sync_id", "first_ack_ms")
    start = epoch_ms(F.col("cdt"))
    requests = t.chosen.select("sync_id", start.alias("start_ms")).join(first, "sync_id", "left")
    moves = requests.select(F.explode(F.array_compact(F.array(
        F.struct(F.col("start_ms").alias("at"), F.lit(1).alias("n")),
        F.when(F.col("first_ack_ms").isNotNull(), F.struct(F.greatest("first_ack_ms", "start_ms").alias("at"), F.lit(-1).alias("n")))))).alias("m"))
    hours = moves.groupBy(F.floor(F.col("m.at") / HOUR_MS).alias("hour")).agg(
        F.count_if(F.col("m.n") > 0).alias("started"), F.count_if(F.col("m.n") < 0).alias("closed"))
    hours = hours.withColumn("day", F.floor(F.col("hour") / 24))
    net = F.sum(F.col("started") - F.col("closed"))
    days = hours.groupBy("day").agg(net.alias("net")).select(
        "day", F.coalesce(F.sum("net").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("open_before"))
    return hours.join(days, "day").select(
        F.timestamp_millis(F.col("hour") * HOUR_MS).alias("hour_start"), "started", "closed",
        (F.col("open_before") + net.over(Window.partitionBy("day").orderBy("hour"))).alias("open_at_end"))


def sync_tables_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What did a failed or interrupted job leave wrong in the tables, and what should stand there?"""
    t = ack_tables(spark, data_dir)
    wanted = acknowledged_changes(t.acked_ids, t.chosen).select("sync_id", F.col("duration").alias("expected"), F.lit(True).alias("acked"))
    log = t.sync_log.join(wanted, "sync_id", "left")
    finding = (F.when(F.col("acked") & (F.col("status") != 1), "not_marked")
               .when(F.col("acked") & ~F.col("duration").eqNullSafe(F.col("expected")), "wrong_duration")
               .when(F.col("acked").isNull() & (F.col("status") == 1), "unproven"))
    rows = log.select(F.lit("sync_log").alias("target"), F.col("sync_id").alias("target_id"), finding.alias("finding"), "expected")
    finals = final_lock_writes(lock_writes(t.lookups, t.settings.lock_type)).select("machine_id", F.col("is_lock").alias("wanted"))
    locks = t.machines.join(finals, "machine_id").where(~F.col("is_lock").eqNullSafe(F.col("wanted"))).select(
        F.lit("machines").alias("target"), F.col("machine_id").cast("string").alias("target_id"), F.lit("wrong_lock").alias("finding"),
        F.col("wanted").cast("string").alias("expected"))
    return (rows.where("finding is not null").unionByName(locks).groupBy("target", "target_id", "finding", "expected")
            .agg(F.count(F.lit(1)).alias("rows_affected")))


def stale_machine_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which machines hold an older request's lock value, because its ack arrived after the newest request's?"""
    t = ack_tables(spark, data_dir)
    requests = request_reports.lock_requests(spark, data_dir).where("machine_known").join(t.chosen.select("sync_id", "cdt"), "sync_id")
    newest = requests.groupBy("machine_id").agg(F.max(F.struct("cdt", "sync_id", "is_lock")).alias("newest"))
    write = F.max(F.struct("event_ms", "rank", "req_id", "is_lock")).alias("last")
    last = lock_writes(t.lookups, t.settings.lock_type).groupBy("machine_id").agg(write)
    return newest.join(last, "machine_id").where("newest.is_lock <> last.is_lock").select(
        "machine_id", F.col("newest.sync_id").alias("newest_sync_id"), F.col("newest.cdt").alias("newest_cdt"),
        F.col("newest.is_lock").alias("wanted_is_lock"), F.col("last.is_lock").alias("actual_is_lock"), F.col("last.req_id").alias("last_sync_id"))


def misdirected_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requests were acknowledged by another device than the machine they were meant for?

    Acks are counted per request and device before the lookup, so a device that keeps
    resending one ack is one row in the join.
    """
    t = ack_tables(spark, data_dir)
    acks = (t.decoded.where((F.col("status") == OK) & F.col("key").isNotNull()).groupBy("req_id", F.col("key").alias("device"))
            .agg(F.count(F.lit(1)).alias("acks"), F.min("arrival_ms").alias("first_arrival_ms")))
    targets = t.chosen.select(F.col("sync_id").alias("req_id"), F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id"))
    serials = t.machines.where("serial_no is not null").select("machine_id", "serial_no").distinct()
    return (acks.join(targets, "req_id").join(serials, "machine_id").where(F.lower("device") != F.lower("serial_no"))
            .select("req_id", "device", "machine_id", "serial_no", "acks", "first_arrival_ms"))


# DuckDB restatements of the reports above, used to check them.
_BASE = f"WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},{duckdb_ctes.CHANGES_CTE}"

OPEN_REQUESTS_HOURLY_SQL = f"""{_BASE},
spans AS (
  SELECT c.sync_id, epoch_us(c.cdt) // 1000 AS start_ms,
         CASE WHEN g.sync_id IS NOT NULL THEN greatest(epoch_us(c.cdt) // 1000, f.first_ms) END AS close_ms
  FROM chosen c LEFT JOIN changes g USING (sync_id)
  LEFT JOIN (SELECT req_id AS sync_id, min(arrival_ms) AS first_ms FROM valid GROUP BY 1) f USING (sync_id)),
hours AS (SELECT DISTINCT unnest([start_ms // {HOUR_MS}, close_ms // {HOUR_MS}]) AS h FROM spans)
SELECT to_timestamp(h * 3600) AS hour_start, (SELECT count(*) FROM spans WHERE start_ms // {HOUR_MS} = h) AS started,
       (SELECT count(*) FROM spans WHERE close_ms // {HOUR_MS} = h) AS closed,
       (SELECT count(*) FROM spans WHERE start_ms // {HOUR_MS} <= h AND (close_ms IS NULL OR close_ms // {HOUR_MS} > h)) AS open_at_end
FROM hours WHERE h IS NOT NULL"""

SYNC_TABLES_AUDIT_SQL = f"""{_BASE},{duckdb_ctes.LOCK_WRITES_CTES}
SELECT 'sync_log' AS target, sync_id AS target_id, 'not_marked' AS finding, c.duration AS expected, count(*) AS rows_affected
FROM sync_log l JOIN changes c USING (sync_id) WHERE l.status <> 1 GROUP BY ALL
UNION ALL
SELECT 'sync_log', sync_id, 'wrong_duration', c.duration, count(*)
FROM sync_log l JOIN changes c USING (sync_id) WHERE l.status = 1 AND l.duration IS DISTINCT FROM c.duration GROUP BY ALL
UNION ALL
SELECT 'sync_log', sync_id, 'unproven', NULL, count(*)
FROM sync_log WHERE status = 1 AND sync_id NOT IN (SELECT sync_id FROM changes) GROUP BY ALL
UNION ALL
SELECT 'machines', machine_id::VARCHAR, 'wrong_lock', f.is_lock::VARCHAR, count(*)
FROM machines m JOIN finals f USING (machine_id) WHERE m.is_lock IS DISTINCT FROM f.is_lock GROUP BY ALL"""

STALE_MACHINE_LOCKS_SQL = f"""{_BASE},{duckdb_ctes.LOCK_WRITES_CTES},
newest AS (
  SELECT coalesce(machine_id, 0) AS machine_id, coalesce(trigger_ref, 0) AS wanted, sync_id, cdt,
         row_number() OVER (PARTITION BY coalesce(machine_id, 0) ORDER BY cdt DESC, sync_id DESC) AS age
  FROM changes WHERE coalesce(trigger_type, 0) = 4)
SELECT n.machine_id, n.sync_id AS newest_sync_id, n.cdt AS newest_cdt, n.wanted AS wanted_is_lock, f.is_lock AS actual_is_lock,
       (SELECT arg_max(w.req_id, (w.event_ms, w.rank, w.req_id)) FROM writes w WHERE w.machine_id = n.machine_id) AS last_sync_id
FROM newest n JOIN finals f USING (machine_id)
WHERE n.age = 1 AND n.wanted <> f.is_lock AND n.machine_id IN (SELECT machine_id FROM machines)"""

MISDIRECTED_ACKS_SQL = f"""{_BASE}
SELECT d.req_id, d.key AS device, m.machine_id, m.serial_no, count(*) AS acks, min(d.arrival_ms) AS first_arrival_ms
FROM decoded d JOIN chosen c ON c.sync_id = d.req_id
JOIN (SELECT DISTINCT machine_id, serial_no FROM machines) m ON m.machine_id = coalesce(c.machine_id, 0)
WHERE d.status = 'ok' AND lower(d.key) <> lower(m.serial_no) GROUP BY ALL"""

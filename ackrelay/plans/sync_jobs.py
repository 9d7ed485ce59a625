"""Batch form of the ack job's lookups and updates, and their change sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.functions.durations import duration_interval
from ackrelay.functions.payload import OK
from ackrelay.operators.lookup import unmatched_acks as unmatched
from ackrelay.operators.lookup import with_durations
from ackrelay.operators.updates import (
    acknowledged_changes,
    apply_lock_changes,
    apply_log_changes,
    final_lock_writes,
    lock_writes,
)
from ackrelay.plans import duckdb_ctes
from ackrelay.plans.derived import ack_tables


def sync_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update per acknowledged request: duration and the number of rows it touches."""
    t = ack_tables(spark, data_dir)
    return acknowledged_changes(t.acked_ids, t.chosen).select("sync_id", "duration", "rows_updated")


def acknowledged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requests did the ack job acknowledge, and how long did each take?"""
    t = ack_tables(spark, data_dir)
    return acknowledged_changes(t.acked_ids, t.chosen).select("sync_id", F.lit(1).alias("status"), "duration")


def ack_sync_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sync log after the ack job has processed every ack record (update-only)."""
    t = ack_tables(spark, data_dir)
    return apply_log_changes(t.sync_log, acknowledged_changes(t.acked_ids, t.chosen))


def request_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admitted ack and expiry with the values of its chosen log row."""
    return ack_tables(spark, data_dir).lookups.select(
        "req_id", "kind", "event_ms", "trigger_type", "trigger_ref", "machine_id", "cdt", "udt", "log_rows")


def unmatched_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted acks whose request id is not in the sync log."""
    t = ack_tables(spark, data_dir)
    return unmatched(t.admitted, t.sync_log).select("req_id", "partition", "offset", "arrival_ms")


def _lock_writes(t) -> DataFrame:
    return lock_writes(t.lookups, t.settings.lock_type)


def machine_lock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final lock value per existing machine that receives lock writes."""
    t = ack_tables(spark, data_dir)
    known = t.machines.select("machine_id").distinct()
    return final_lock_writes(_lock_writes(t)).join(known, "machine_id", "left_semi")


def machine_lock_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine table after the ack job applies lock requests, expiry replays included."""
    t = ack_tables(spark, data_dir)
    return apply_lock_changes(t.machines, final_lock_writes(_lock_writes(t)))


def request_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sync-log row with its unsigned elapsed seconds and H:MM:SS text."""
    t = ack_tables(spark, data_dir)
    return with_durations(t.sync_log).select("sync_id", "cdt", "udt", "duration_s", "duration")


def duration_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The duration text of each acknowledged request as a day-time interval."""
    return sync_log_changes(spark, data_dir).select(
        "sync_id", "duration", duration_interval(F.col("duration")).alias("duration_interval"))


def ack_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened to every raw record: malformed, missing_id, duplicate, unmatched,
    missing_time, applied or applied_lock."""
    t = ack_tables(spark, data_dir)
    bad = (t.decoded.where(F.col("status") != OK)
           .select("partition", "offset", "arrival_ms", F.lit(None).cast("string").alias("req_id"),
                   F.col("status").alias("outcome")))
    log = t.chosen.select(F.col("sync_id").alias("req_id"), F.lit(True).alias("_known"),
                          (F.col("cdt").isNull() | F.col("udt").isNull()).alias("_no_time"),
                          (F.coalesce("trigger_type", F.lit(0)) == F.lit(t.settings.lock_type)).alias("_lock"))
    # Only admitted acks are looked up: at most one per TTL per request, so a
    # request id that floods the topic does not flood one join partition.
    admitted = t.verdicts.where(F.col("admitted")).join(log, "req_id", "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("unmatched"))
               .when(F.col("_no_time"), F.lit("missing_time"))
               .when(F.col("_lock"), F.lit("applied_lock"))
               .otherwise(F.lit("applied")))
    applied = admitted.select("partition", "offset", "arrival_ms", "req_id", outcome.alias("outcome"))
    duplicates = (t.verdicts.where(~F.col("admitted"))
                  .select("partition", "offset", "arrival_ms", "req_id", F.lit("duplicate").alias("outcome")))
    return bad.unionByName(applied).unionByName(duplicates)


# DuckDB restatements of the outputs above, used to check them.
_BASE = f"WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},{duckdb_ctes.CHANGES_CTE}"

SYNC_LOG_CHANGES_SQL = f"""{_BASE}
SELECT sync_id, duration, rows_updated FROM changes"""

ACKNOWLEDGED_REQUESTS_SQL = f"""{_BASE}
SELECT sync_id, 1 AS status, duration FROM changes"""

ACK_SYNC_BACKFILL_SQL = f"""{_BASE}
SELECT l.sync_id, l.trigger_type, l.trigger_ref, l.machine_id, l.cdt, l.udt,
       CASE WHEN c.sync_id IS NOT NULL THEN 1 ELSE l.status END AS status,
       CASE WHEN c.sync_id IS NOT NULL THEN c.duration ELSE l.duration END AS duration
FROM sync_log l LEFT JOIN changes c USING (sync_id)"""

REQUEST_LOOKUP_SQL = f"""{_BASE}
SELECT e.req_id, e.kind, e.event_ms, coalesce(c.trigger_type, 0) AS trigger_type,
       coalesce(c.trigger_ref, 0) AS trigger_ref, coalesce(c.machine_id, 0) AS machine_id,
       c.cdt, c.udt, c.log_rows
FROM (SELECT req_id, 'ack' AS kind, arrival_ms AS event_ms FROM admitted
      UNION ALL SELECT req_id, 'expired', deadline_ms FROM admitted) e
JOIN chosen c ON c.sync_id = e.req_id"""

UNMATCHED_ACKS_SQL = f"""{_BASE}
SELECT req_id, "partition", "offset", arrival_ms FROM admitted
WHERE req_id NOT IN (SELECT sync_id FROM sync_log)"""

MACHINE_LOCK_CHANGES_SQL = f"""{_BASE},{duckdb_ctes.LOCK_WRITES_CTES}
SELECT machine_id, is_lock, last_event_ms, writes FROM finals
WHERE machine_id IN (SELECT machine_id FROM machines)"""

MACHINE_LOCK_STATE_SQL = f"""{_BASE},{duckdb_ctes.LOCK_WRITES_CTES}
SELECT m.machine_id, m.serial_no, m.site_code,
       CASE WHEN f.machine_id IS NOT NULL THEN f.is_lock ELSE m.is_lock END AS is_lock,
       m.utc_offset, m.zone, m.updated_at
FROM machines m LEFT JOIN finals f USING (machine_id)"""

DURATION_INTERVALS_SQL = f"""{_BASE}
SELECT sync_id, duration, to_seconds(duration_s) AS duration_interval FROM changes"""

REQUEST_DURATIONS_SQL = f"""SELECT sync_id, cdt, udt,
  CASE WHEN cdt IS NOT NULL AND udt IS NOT NULL THEN {duckdb_ctes.DURATION_S_SQL} END AS duration_s,
  {duckdb_ctes.DURATION_TEXT_SQL} AS duration
FROM sync_log"""

ACK_OUTCOMES_SQL = f"""{_BASE}
SELECT "partition", "offset", arrival_ms, NULL AS req_id, status AS outcome FROM decoded WHERE status <> 'ok'
UNION ALL
SELECT v."partition", v."offset", v.arrival_ms, v.req_id,
  CASE WHEN NOT v.admitted THEN 'duplicate'
       WHEN c.sync_id IS NULL THEN 'unmatched'
       WHEN c.cdt IS NULL OR c.udt IS NULL THEN 'missing_time'
       WHEN coalesce(c.trigger_type, 0) = 4 THEN 'applied_lock'
       ELSE 'applied' END
FROM verdicts v LEFT JOIN chosen c ON c.sync_id = v.req_id"""

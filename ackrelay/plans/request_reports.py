"""Reports on sync requests and machine locks as the ack job leaves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ackrelay.functions.durations import epoch_ms
from ackrelay.operators.sequence import number_within_key
from ackrelay.operators.updates import (
    acknowledged_changes,
    apply_lock_changes,
    final_lock_writes,
    lock_writes,
)
from ackrelay.plans import duckdb_ctes
from ackrelay.plans.derived import ack_tables

# 2026-03-05 12:00:00 UTC, the default instant of the lock snapshot.
DEFAULT_AS_OF_MS = 1772712000000
LONG_RUNNING_LIMIT = 50
# Relative accuracy asked of the percentile sketches (1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def _acknowledged(t) -> DataFrame:
    return acknowledged_changes(t.acked_ids, t.chosen)


def _machine_ids(t) -> DataFrame:
    return t.machines.select("machine_id").distinct()


def duration_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request type: acknowledged requests and the spread of their elapsed seconds."""
    acked = _acknowledged(ack_tables(spark, data_dir))
    return acked.groupBy("trigger_type").agg(
        F.count(F.lit(1)).alias("requests"), F.min("duration_s").alias("min_s"),
        F.max("duration_s").alias("max_s"), F.avg("duration_s").alias("avg_s"))


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of elapsed seconds per request type."""
    acked = _acknowledged(ack_tables(spark, data_dir))
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (acked.groupBy("trigger_type").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("trigger_type", "requests", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p90_s"), F.col("_q")[2].alias("p99_s")))


def long_running_requests(spark: SparkSession, data_dir: str, limit: int = LONG_RUNNING_LIMIT) -> DataFrame:
    """The acknowledged requests that took longest (ties by id)."""
    acked = _acknowledged(ack_tables(spark, data_dir))
    order = [F.col("duration_s").desc(), F.col("sync_id").asc()]
    # orderBy + limit plans as a distributed top-k; the unpartitioned window then
    # numbers only the ``limit`` rows it kept.
    top = acked.orderBy(*order).limit(limit)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "sync_id", "duration_s", "duration", "machine_id", "trigger_type"))


def inverted_request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose end precedes their start, with the gap in milliseconds."""
    log = ack_tables(spark, data_dir).sync_log
    return (log.where(F.col("udt") < F.col("cdt"))
            .select("sync_id", "cdt", "udt", (epoch_ms(F.col("cdt")) - epoch_ms(F.col("udt"))).alias("gap_ms")))


def _first_ack_latency(t) -> DataFrame:
    first = t.admitted.groupBy(F.col("req_id").alias("sync_id")).agg(F.min("arrival_ms").alias("first_ack_ms"))
    return (_acknowledged(t).join(first, "sync_id")
            .select("sync_id", "cdt", "first_ack_ms",
                    (F.col("first_ack_ms") - epoch_ms(F.col("cdt"))).alias("latency_ms"), "trigger_type"))


def first_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from each acknowledged request's start to its first ack."""
    return _first_ack_latency(ack_tables(spark, data_dir)).drop("trigger_type")


def ack_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of start-to-first-ack time per request type."""
    latency = _first_ack_latency(ack_tables(spark, data_dir))
    q = F.percentile_approx("latency_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (latency.groupBy("trigger_type").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("trigger_type", "requests", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms")))


def sync_log_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup columns of log rows whose id some valid ack carries (status and duration unread)."""
    t = ack_tables(spark, data_dir)
    return (t.sync_log.select("sync_id", "trigger_type", "trigger_ref", "machine_id", "cdt", "udt")
            .join(t.acked_ids.select(F.col("req_id").alias("sync_id")), "sync_id", "left_semi"))


def sync_log_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request ids logged on more than one row: rows, distinct full rows, distinct machines."""
    log = ack_tables(spark, data_dir).sync_log
    per_row = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy("sync_id")
            .agg(F.sum("_copies").cast("long").alias("log_rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("machine_id").alias("machines"))
            .where(F.col("log_rows") > 1))


def _pending(t) -> DataFrame:
    acked = t.acked_ids.select(F.col("req_id").alias("sync_id"), F.lit(True).alias("_acked"))
    done = _acknowledged(t).select("sync_id")
    return (t.chosen.join(done, "sync_id", "left_anti").join(acked, "sync_id", "left")
            .select("sync_id",
                    F.when(F.col("_acked").isNotNull(), F.lit("missing_time")).otherwise(F.lit("no_ack")).alias("reason"),
                    "log_rows", "status", "cdt", "machine_id"))


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests the ack job left unacknowledged, with the reason."""
    return _pending(ack_tables(spark, data_dir)).drop("machine_id")


def machine_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target machine: its pending requests, split by reason."""
    pending = _pending(ack_tables(spark, data_dir))
    return pending.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count(F.when(F.col("reason") == "no_ack", 1)).alias("no_ack"),
        F.count(F.when(F.col("reason") == "missing_time", 1)).alias("missing_time"))


def machine_ack_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target machine: acknowledged requests, lock requests among them, whether it exists."""
    t = ack_tables(spark, data_dir)
    acked = _acknowledged(t).withColumn("machine_id", F.coalesce("machine_id", F.lit(0).cast("long")))
    is_lock = F.coalesce("trigger_type", F.lit(0)) == F.lit(t.settings.lock_type)
    known = _machine_ids(t).withColumn("machine_known", F.lit(True))
    return (acked.groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("requests"), F.count(F.when(is_lock, 1)).alias("lock_requests"))
            .join(known, "machine_id", "left")
            .select("machine_id", "requests", "lock_requests",
                    F.coalesce("machine_known", F.lit(False)).alias("machine_known")))


def lock_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledged lock requests: machine, lock value, whether the machine exists, last write time."""
    t = ack_tables(spark, data_dir)
    ttl = t.settings.ttl_ms
    acked = _acknowledged(t).where(F.coalesce("trigger_type", F.lit(0)) == F.lit(t.settings.lock_type))
    last = (t.admitted.groupBy(F.col("req_id").alias("sync_id"))
            .agg((F.max("arrival_ms") + F.lit(ttl)).alias("last_event_ms")))
    known = _machine_ids(t).withColumn("machine_known", F.lit(True))
    return (acked.select("sync_id", F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id"),
                         F.coalesce("trigger_ref", F.lit(0)).alias("is_lock"))
            .join(known, "machine_id", "left").join(last, "sync_id")
            .select("sync_id", "machine_id", "is_lock", F.coalesce("machine_known", F.lit(False)).alias("machine_known"),
                    "last_event_ms"))


def lock_request_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines whose acknowledged lock requests carry different values, and the winning value."""
    t = ack_tables(spark, data_dir)
    requests = lock_requests(spark, data_dir)
    finals = final_lock_writes(lock_writes(t.lookups, t.settings.lock_type)).select(
        "machine_id", F.col("is_lock").alias("final_is_lock"))
    return (requests.groupBy("machine_id")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("is_lock").alias("distinct_values"),
                 F.max("machine_known").alias("machine_known"))
            .where(F.col("distinct_values") >= 2)
            .join(finals, "machine_id", "left")
            .select("machine_id", "requests", "distinct_values", "final_is_lock", "machine_known"))


def lock_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lock write per machine in write order, with the value it replaced."""
    t = ack_tables(spark, data_dir)
    writes = lock_writes(t.lookups, t.settings.lock_type)
    numbered = number_within_key(writes, "machine_id", ["event_ms", "rank", "req_id"])
    previous = numbered.select("machine_id", (F.col("seq") + 1).alias("seq"), F.col("is_lock").alias("_prev"))
    original = (t.machines.groupBy("machine_id").agg(F.first("is_lock").alias("_orig"))
                .withColumn("machine_known", F.lit(True)))
    return (numbered.join(previous, ["machine_id", "seq"], "left").join(original, "machine_id", "left")
            .select("machine_id", "seq", "event_ms", "kind", "req_id", "is_lock",
                    F.when(F.col("seq") == 1, F.col("_orig")).otherwise(F.col("_prev")).alias("previous_is_lock"),
                    F.coalesce("machine_known", F.lit(False)).alias("machine_known")))


def machine_lock_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each written machine's lock state as intervals of constant value."""
    history = lock_write_history(spark, data_dir).where("machine_known")
    changes = history.where(~F.col("is_lock").eqNullSafe(F.col("previous_is_lock")))
    numbered = number_within_key(changes.select("machine_id", "seq", "event_ms", "is_lock"), "machine_id",
                                 ["seq"], name="change_no")
    starts = numbered.select("machine_id", (F.col("change_no") + 1).alias("segment"),
                             F.col("event_ms").alias("valid_from_ms"), "is_lock")
    t = ack_tables(spark, data_dir)
    written = history.select("machine_id").distinct()
    first = (t.machines.groupBy("machine_id").agg(F.first("is_lock").alias("is_lock"))
             .join(written, "machine_id", "left_semi")
             .select("machine_id", F.lit(1).cast("long").alias("segment"),
                     F.lit(None).cast("long").alias("valid_from_ms"), "is_lock"))
    segments = first.unionByName(starts)
    ends = starts.select("machine_id", (F.col("segment") - 1).alias("segment"), F.col("valid_from_ms").alias("valid_to_ms"))
    return (segments.join(ends, ["machine_id", "segment"], "left")
            .select("machine_id", F.col("segment").cast("int").alias("segment"), "valid_from_ms", "valid_to_ms", "is_lock"))


def machine_lock_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Each machine's lock value at ``as_of_ms``, replaying lock writes up to then."""
    t = ack_tables(spark, data_dir)
    writes = lock_writes(t.lookups, t.settings.lock_type).where(F.col("event_ms") <= F.lit(as_of_ms))
    finals = final_lock_writes(writes).select("machine_id", F.col("is_lock").alias("_w"), "writes")
    machines = t.machines.groupBy("machine_id").agg(F.first("is_lock").alias("_orig"))
    return (machines.join(finals, "machine_id", "left")
            .select("machine_id", F.when(F.col("writes").isNotNull(), F.col("_w")).otherwise(F.col("_orig")).alias("is_lock"),
                    F.coalesce("writes", F.lit(0).cast("long")).alias("writes")))


def lock_replay_reversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expiry replays that put an older request's lock value back over a newer write."""
    history = lock_write_history(spark, data_dir)
    prior = history.select("machine_id", (F.col("seq") + 1).alias("seq"),
                           F.col("req_id").alias("overwritten_req_id"), F.col("is_lock").alias("overwritten_is_lock"))
    return (history.where((F.col("kind") == "expired") & F.col("machine_known") & (F.col("seq") > 1))
            .join(prior, ["machine_id", "seq"])
            .where((F.col("req_id") != F.col("overwritten_req_id"))
                   & ~F.col("is_lock").eqNullSafe(F.col("overwritten_is_lock")))
            .select("machine_id", "event_ms", "req_id", "is_lock", "overwritten_req_id", "overwritten_is_lock"))


def _before_after(t) -> DataFrame:
    finals = final_lock_writes(lock_writes(t.lookups, t.settings.lock_type))
    after = apply_lock_changes(t.machines, finals)
    before = t.machines.groupBy("machine_id").agg(F.first("is_lock").alias("before"), F.first("site_code").alias("site_code"))
    after1 = after.groupBy("machine_id").agg(F.first("is_lock").alias("after"))
    return before.join(after1, "machine_id")


def lock_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines per lock value before and after the ack job (null is a value)."""
    both = _before_after(ack_tables(spark, data_dir))
    values = (both.select(F.col("before").alias("is_lock"), F.lit(1).alias("_b"), F.lit(0).alias("_a"))
              .unionByName(both.select(F.col("after").alias("is_lock"), F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
    return values.groupBy("is_lock").agg(F.sum("_b").cast("long").alias("machines_before"),
                                         F.sum("_a").cast("long").alias("machines_after"))


def site_lock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant site: machines, locked before and after the ack job, and how many changed."""
    both = _before_after(ack_tables(spark, data_dir))
    return both.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("machines"),
        F.count(F.when(F.col("before") == 1, 1)).alias("locked_before"),
        F.count(F.when(F.col("after") == 1, 1)).alias("locked_after"),
        F.count(F.when(~F.col("before").eqNullSafe(F.col("after")), 1)).alias("changed"))


# DuckDB restatements of the reports above, used to check them.
_BASE = f"WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},{duckdb_ctes.CHANGES_CTE}"
_HISTORY = f"""{_BASE},{duckdb_ctes.LOCK_WRITES_CTES},
original AS (SELECT DISTINCT machine_id, is_lock FROM machines),
history AS (
  SELECT w.machine_id, row_number() OVER (PARTITION BY w.machine_id ORDER BY w.event_ms, w.rank, w.req_id) AS seq,
         w.event_ms, w.kind, w.req_id, w.is_lock, o.machine_id IS NOT NULL AS machine_known, o.is_lock AS orig
  FROM writes w LEFT JOIN original o USING (machine_id)),
history_prev AS (
  SELECT *, CASE WHEN seq = 1 THEN orig
                 ELSE lag(is_lock) OVER (PARTITION BY machine_id ORDER BY seq) END AS previous_is_lock
  FROM history)"""

DURATION_STATS_BY_TYPE_SQL = f"""{_BASE}
SELECT trigger_type, count(*) AS requests, min(duration_s) AS min_s, max(duration_s) AS max_s,
       avg(duration_s) AS avg_s
FROM changes GROUP BY trigger_type"""

LONG_RUNNING_REQUESTS_SQL = f"""{_BASE}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY duration_s DESC, sync_id) AS rank, sync_id, duration_s, duration,
         machine_id, trigger_type FROM changes) WHERE rank <= {LONG_RUNNING_LIMIT}"""

INVERTED_REQUEST_TIMES_SQL = """
SELECT sync_id, cdt, udt, epoch_us(cdt) // 1000 - epoch_us(udt) // 1000 AS gap_ms
FROM sync_log WHERE udt < cdt"""

FIRST_ACK_LATENCY_SQL = f"""{_BASE}
SELECT c.sync_id, c.cdt, f.first_ack_ms, f.first_ack_ms - epoch_us(c.cdt) // 1000 AS latency_ms
FROM changes c JOIN (SELECT req_id, min(arrival_ms) AS first_ack_ms FROM valid GROUP BY req_id) f
  ON f.req_id = c.sync_id"""

SYNC_LOG_LOOKUP_ROWS_SQL = f"""{_BASE}
SELECT sync_id, trigger_type, trigger_ref, machine_id, cdt, udt FROM sync_log
WHERE sync_id IN (SELECT req_id FROM valid)"""

SYNC_LOG_REPEATED_IDS_SQL = """
SELECT sync_id, count(*) AS log_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sync_log d WHERE d.sync_id = s.sync_id)) AS distinct_rows,
       count(DISTINCT machine_id) AS machines
FROM sync_log s GROUP BY sync_id HAVING count(*) > 1"""

PENDING_REQUESTS_SQL = f"""{_BASE}
SELECT c.sync_id,
       CASE WHEN c.sync_id IN (SELECT req_id FROM valid) THEN 'missing_time' ELSE 'no_ack' END AS reason,
       c.log_rows, c.status, c.cdt
FROM chosen c WHERE c.sync_id NOT IN (SELECT sync_id FROM changes)"""

MACHINE_REQUEST_BACKLOG_SQL = f"""{_BASE},
pending AS (
  SELECT c.machine_id, c.sync_id IN (SELECT req_id FROM valid) AS has_ack
  FROM chosen c WHERE c.sync_id NOT IN (SELECT sync_id FROM changes))
SELECT machine_id, count(*) AS pending, count(*) FILTER (WHERE NOT has_ack) AS no_ack,
       count(*) FILTER (WHERE has_ack) AS missing_time
FROM pending GROUP BY machine_id"""

MACHINE_ACK_ACTIVITY_SQL = f"""{_BASE}
SELECT coalesce(machine_id, 0) AS machine_id, count(*) AS requests,
       count(*) FILTER (WHERE coalesce(trigger_type, 0) = 4) AS lock_requests,
       coalesce(machine_id, 0) IN (SELECT machine_id FROM machines) AS machine_known
FROM changes GROUP BY 1"""

LOCK_REQUESTS_SQL = f"""{_BASE}
SELECT c.sync_id, coalesce(c.machine_id, 0) AS machine_id, coalesce(c.trigger_ref, 0) AS is_lock,
       coalesce(c.machine_id, 0) IN (SELECT machine_id FROM machines) AS machine_known,
       (SELECT max(a.deadline_ms) FROM admitted a WHERE a.req_id = c.sync_id) AS last_event_ms
FROM changes c WHERE coalesce(c.trigger_type, 0) = 4"""

LOCK_WRITE_HISTORY_SQL = f"""{_HISTORY}
SELECT machine_id, seq, event_ms, kind, req_id, is_lock, previous_is_lock, machine_known FROM history_prev"""

LOCK_REQUEST_CONFLICTS_SQL = f"""{_HISTORY},
requests AS (
  SELECT coalesce(machine_id, 0) AS machine_id, coalesce(trigger_ref, 0) AS is_lock FROM changes
  WHERE coalesce(trigger_type, 0) = 4)
SELECT r.machine_id, count(*) AS requests, count(DISTINCT r.is_lock) AS distinct_values,
       (SELECT arg_max(h.is_lock, h.seq) FROM history h WHERE h.machine_id = r.machine_id) AS final_is_lock,
       r.machine_id IN (SELECT machine_id FROM machines) AS machine_known
FROM requests r GROUP BY r.machine_id HAVING count(DISTINCT r.is_lock) >= 2"""

MACHINE_LOCK_INTERVALS_SQL = f"""{_HISTORY},
changes_only AS (
  SELECT machine_id, event_ms, is_lock,
         row_number() OVER (PARTITION BY machine_id ORDER BY seq) + 1 AS segment
  FROM history_prev WHERE machine_known AND is_lock IS DISTINCT FROM previous_is_lock),
segments AS (
  SELECT o.machine_id, 1 AS segment, NULL::BIGINT AS valid_from_ms, o.is_lock
  FROM original o WHERE o.machine_id IN (SELECT machine_id FROM history)
  UNION ALL
  SELECT machine_id, segment, event_ms, is_lock FROM changes_only)
SELECT machine_id, segment, valid_from_ms,
       lead(valid_from_ms) OVER (PARTITION BY machine_id ORDER BY segment) AS valid_to_ms, is_lock
FROM segments"""

MACHINE_LOCK_AS_OF_SQL = f"""{_HISTORY}
SELECT o.machine_id,
       CASE WHEN count(h.seq) > 0 THEN arg_max(h.is_lock, h.seq) ELSE any_value(o.is_lock) END AS is_lock,
       count(h.seq) AS writes
FROM original o LEFT JOIN history h ON h.machine_id = o.machine_id AND h.event_ms <= {DEFAULT_AS_OF_MS}
GROUP BY o.machine_id"""

LOCK_REPLAY_REVERSIONS_SQL = f"""{_HISTORY}
SELECT h.machine_id, h.event_ms, h.req_id, h.is_lock, p.req_id AS overwritten_req_id,
       p.is_lock AS overwritten_is_lock
FROM history h JOIN history p ON p.machine_id = h.machine_id AND p.seq = h.seq - 1
WHERE h.kind = 'expired' AND h.machine_known AND h.seq > 1
  AND p.req_id <> h.req_id AND h.is_lock IS DISTINCT FROM p.is_lock"""

_BEFORE_AFTER = f"""{_BASE},{duckdb_ctes.LOCK_WRITES_CTES},
original AS (SELECT DISTINCT machine_id, is_lock, site_code FROM machines),
both_states AS (
  SELECT o.machine_id, o.site_code, o.is_lock AS before,
         CASE WHEN f.machine_id IS NOT NULL THEN f.is_lock ELSE o.is_lock END AS after
  FROM original o LEFT JOIN finals f USING (machine_id))"""

LOCK_STATE_SUMMARY_SQL = f"""{_BEFORE_AFTER}
SELECT is_lock, sum(b) AS machines_before, sum(a) AS machines_after FROM (
  SELECT before AS is_lock, 1 AS b, 0 AS a FROM both_states
  UNION ALL SELECT after, 0, 1 FROM both_states) GROUP BY is_lock"""

SITE_LOCK_SUMMARY_SQL = f"""{_BEFORE_AFTER}
SELECT site_code, count(*) AS machines, count(*) FILTER (WHERE before = 1) AS locked_before,
       count(*) FILTER (WHERE after = 1) AS locked_after,
       count(*) FILTER (WHERE before IS DISTINCT FROM after) AS changed
FROM both_states GROUP BY site_code"""

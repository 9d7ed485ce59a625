"""The two update-only writes of the ack job: the sync log and the machines' lock state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackrelay.operators.lookup import with_durations

KIND_ACK = "ack"
KIND_EXPIRED = "expired"
KIND_DUPLICATE = "duplicate"
# Tie-break rank of events at one instant: an expiry fires before an ack.
KIND_RANK = {KIND_EXPIRED: 0, KIND_ACK: 1}


def acknowledged_changes(acked_ids: DataFrame, chosen: DataFrame) -> DataFrame:
    """The sync-log change set: one row per acknowledged sync_id.

    ``acked_ids`` holds the distinct req_id of valid acks. A request is acknowledged
    when its chosen log row has both cdt and udt. Output: sync_id, duration_s,
    duration, rows_updated (the number of log rows the update touches), and the
    chosen row's lookup values.
    """
    ids = acked_ids.select(F.col("req_id").alias("sync_id"))
    return (with_durations(chosen.join(ids, "sync_id", "left_semi")
                           .where(F.col("cdt").isNotNull() & F.col("udt").isNotNull()))
            .withColumnRenamed("log_rows", "rows_updated"))


def apply_log_changes(sync_log: DataFrame, changes: DataFrame) -> DataFrame:
    """Update-only merge: matched rows get status 1 and the change's duration.

    Every log row is kept (repeats included) and no row is added.
    """
    change = changes.select("sync_id", F.lit(True).alias("_hit"), F.col("duration").alias("_duration"))
    merged = sync_log.join(change, "sync_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        "sync_id", "trigger_type", "trigger_ref", "machine_id", "cdt", "udt",
        F.when(hit, F.lit(1)).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_duration")).otherwise(F.col("duration")).alias("duration"))


def lock_writes(events: DataFrame, lock_type: int) -> DataFrame:
    """Lock writes from looked-up events (see lookup_requests).

    An event writes when its chosen row has cdt and udt and its trigger_type (null
    read as 0) is the lock type. Output: machine_id, is_lock, event_ms, rank, kind, req_id.
    """
    return (events.where(F.col("cdt").isNotNull() & F.col("udt").isNotNull()
                         & (F.col("trigger_type") == F.lit(lock_type)))
            .select("machine_id", F.col("trigger_ref").alias("is_lock"), "event_ms",
                    F.when(F.col("kind") == KIND_EXPIRED, F.lit(0)).otherwise(F.lit(1)).alias("rank"),
                    "kind", "req_id"))


def final_lock_writes(writes: DataFrame) -> DataFrame:
    """Per machine: the winning write (greatest event_ms, rank, req_id) and the write count.

    A partial aggregate, so a machine that receives most writes is combined map-side.
    Output: machine_id, is_lock, last_event_ms, writes.
    """
    order = F.struct("event_ms", "rank", "req_id", "is_lock")
    return (writes.groupBy("machine_id")
            .agg(F.max(order).alias("_w"), F.count(F.lit(1)).alias("writes"))
            .select("machine_id", F.col("_w.is_lock").alias("is_lock"),
                    F.col("_w.event_ms").alias("last_event_ms"), "writes"))


def apply_lock_changes(machines: DataFrame, finals: DataFrame) -> DataFrame:
    """Update-only merge into machines: a written machine takes its final value.

    Writes to ids absent from machines are ignored; identical repeated machine rows
    change alike; no row is added or removed.
    """
    change = finals.select("machine_id", F.lit(True).alias("_hit"), F.col("is_lock").alias("_is_lock"))
    merged = machines.join(change, "machine_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        "machine_id", "serial_no", "site_code",
        F.when(hit, F.col("_is_lock")).otherwise(F.col("is_lock")).alias("is_lock"),
        "utc_offset", "zone", "updated_at")

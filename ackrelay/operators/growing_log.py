"""Applying acks to a sync log that is still being written: an event changes only the rows logged by then.

Rows of one request split time into spans: each begins when a row appears and ends with the next
one. Within a span all events see the same rows and choose the same one, so only a span's first
and last event matter, however many acks a request has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ackrelay.functions.durations import duration_seconds, duration_text, epoch_ms
from ackrelay.operators.lookup import LOOKUP_COLUMNS, ORDER_COLUMNS, nulls_last_key
from ackrelay.operators.updates import KIND_ACK, KIND_EXPIRED


def appeared_ms() -> Column:
    """When a log row appears, complete: at its later time."""
    return epoch_ms(F.greatest("cdt", "udt"))


def log_spans(log: DataFrame, events: DataFrame) -> DataFrame:
    """The spans of each request of ``log`` with its chosen row and the events (``req_id, kind, event_ms``) that fall into it.

    Output: sync_id, appeared_ms, the chosen row's lookup values, ``first`` and ``last``
    (structs of event_ms and rank; an expiry ranks 0, before an ack's 1), null in spans
    without events. Rows and events of one request are sorted in one task, which spills.
    """
    spans = (log.groupBy("sync_id", appeared_ms().alias("appeared_ms")).agg(F.min(nulls_last_key(ORDER_COLUMNS)).alias("row"))
             .withColumn("row", F.min("row").over(Window.partitionBy("sync_id").orderBy("appeared_ms"))))
    event = F.struct("event_ms", F.when(F.col("kind") == KIND_EXPIRED, 0).otherwise(1).alias("rank"))
    begins = spans.select("sync_id", F.col("appeared_ms").alias("at"), "appeared_ms", F.lit(None).cast("struct<event_ms:long,rank:int>").alias("event"))
    moments = begins.unionByName(events.select(
        F.col("req_id").alias("sync_id"), F.col("event_ms").alias("at"), F.lit(None).cast("long").alias("appeared_ms"), event.alias("event")))
    # All rows of one instant share a frame, so an event sees the row that appears with it.
    seen = moments.withColumn("appeared_ms", F.max("appeared_ms").over(Window.partitionBy("sync_id").orderBy("at")))
    found = (seen.where("event is not null and appeared_ms is not null").groupBy("sync_id", "appeared_ms")
             .agg(F.min("event").alias("first"), F.max("event").alias("last")))
    return spans.join(found, ["sync_id", "appeared_ms"], "left").select(
        "sync_id", "appeared_ms", *[F.col(f"row.{c}").alias(c) for c in LOOKUP_COLUMNS], "first", "last")


def updated_log(log: DataFrame, spans: DataFrame) -> DataFrame:
    """The log rows with their final status and duration, and the first event that updated each: ``applied_ms, applied_by``.

    A row takes part from its own span on. It is marked by the first event from then on whose
    chosen row has an end time, and keeps the duration that the last such event wrote.
    """
    effective = F.col("first").isNotNull() & F.col("udt").isNotNull()
    duration = duration_text(duration_seconds(F.col("cdt"), F.col("udt")))
    onwards = Window.partitionBy("sync_id").orderBy(F.desc("appeared_ms"))
    results = spans.select(
        "sync_id", "appeared_ms", F.min(F.when(effective, F.col("first"))).over(onwards).alias("applied"),
        F.max(F.when(effective, F.struct("appeared_ms", duration.alias("text")))).over(onwards).alias("written"))
    applied = F.col("applied").isNotNull()
    return (log.withColumn("appeared_ms", appeared_ms()).join(results, ["sync_id", "appeared_ms"])
            .withColumns({"status": F.when(applied, 1).otherwise(F.col("status")),
                          "duration": F.when(applied, F.col("written.text")).otherwise(F.col("duration")),
                          "applied_ms": F.col("applied.event_ms"),
                          "applied_by": F.when(F.col("applied.rank") == 0, KIND_EXPIRED).when(applied, KIND_ACK)})
            .select(*log.columns, "applied_ms", "applied_by"))


def span_lock_writes(spans: DataFrame, lock_type: int) -> DataFrame:
    """The last lock write of each request to each machine: machine_id, req_id, is_lock, event_ms, rank."""
    writes = spans.where(F.col("last").isNotNull() & F.col("udt").isNotNull() & (F.coalesce("trigger_type", F.lit(0)) == lock_type))
    last = F.max(F.struct("last", F.coalesce("trigger_ref", F.lit(0)).alias("is_lock"))).alias("write")
    return (writes.groupBy(F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id"), F.col("sync_id").alias("req_id")).agg(last)
            .select("machine_id", "req_id", "write.is_lock", "write.last.event_ms", "write.last.rank"))

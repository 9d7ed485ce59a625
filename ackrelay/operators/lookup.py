"""Looking acks up in the sync log: the chosen log row per request id.

A request id can be logged on several rows. The lookup reads one of them, chosen
deterministically as the first by (cdt, udt, machine_id, trigger_type,
trigger_ref) ascending with nulls last; the update later changes all of them.
The choice is a partial aggregate (``min`` of an ordering struct), so repeated ids
are combined map-side and no window over the log is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ackrelay.functions.durations import duration_seconds, duration_text

ORDER_COLUMNS = ("cdt", "udt", "machine_id", "trigger_type", "trigger_ref")
LOOKUP_COLUMNS = ("trigger_type", "trigger_ref", "machine_id", "cdt", "udt")
#: Most request ids that are sent to every task; at some 60 bytes each, 30 MB.
SENT_IDS = 500_000


def nulls_last_key(columns) -> F.Column:
    """A struct that orders rows by ``columns`` ascending, nulls last, and holds their values."""
    parts = []
    for name in columns:
        parts += [F.col(name).isNull().alias(f"_null_{name}"), F.col(name).alias(name)]
    return F.struct(*parts)


def chosen_log_rows(sync_log: DataFrame) -> DataFrame:
    """One row per sync_id: the chosen row's lookup values and the id's row count.

    Output: sync_id, trigger_type, trigger_ref, machine_id, cdt, udt, status,
    log_rows. Values are as logged (nulls kept).
    """
    key = F.struct(nulls_last_key(ORDER_COLUMNS).alias("o"), F.col("status"))
    return (sync_log.groupBy("sync_id")
            .agg(F.min(key).alias("_c"), F.count(F.lit(1)).alias("log_rows"))
            .select("sync_id", *[F.col(f"_c.o.{c}").alias(c) for c in LOOKUP_COLUMNS],
                    F.col("_c.status").alias("status"), "log_rows"))


def chosen_rows_for(sync_log: DataFrame, ids: DataFrame) -> DataFrame:
    """chosen_log_rows restricted to the request ids in ``ids`` (column req_id), which is read twice.

    Up to ``SENT_IDS`` distinct ids, counted first, are sent to the tasks that scan the log.
    These drop all other rows at once, and only a micro-batch's own log rows are moved. More
    ids meet the log in a shuffle, repeats and all: grouping them first would also move a log
    that lies in buckets by sync_id.
    """
    wanted = ids.select(F.col("req_id").alias("sync_id"))
    if wanted.distinct().limit(SENT_IDS + 1).count() <= SENT_IDS:
        wanted = F.broadcast(wanted.distinct())
    return chosen_log_rows(sync_log.join(wanted, "sync_id", "left_semi"))


def with_durations(chosen: DataFrame) -> DataFrame:
    """Add duration_s and duration (H:MM:SS) of the chosen row's cdt and udt."""
    seconds = duration_seconds(F.col("cdt"), F.col("udt"))
    return chosen.withColumn("duration_s", seconds).withColumn("duration", duration_text(F.col("duration_s")))


def lookup_requests(events: DataFrame, chosen: DataFrame) -> DataFrame:
    """Join events (with a req_id column) to their chosen log row; events without one drop out.

    Adds trigger_type, trigger_ref and machine_id with null read as 0, cdt, udt and
    log_rows. The log side has one row per id, so the join cannot multiply events.
    """
    log = chosen.select(F.col("sync_id").alias("req_id"),
                        F.coalesce("trigger_type", F.lit(0)).alias("trigger_type"),
                        F.coalesce("trigger_ref", F.lit(0)).alias("trigger_ref"),
                        F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id"),
                        "cdt", "udt", "log_rows")
    return events.join(log, "req_id")


def unmatched_acks(admitted: DataFrame, sync_log: DataFrame) -> DataFrame:
    """Admitted acks whose req_id equals no sync_id exactly."""
    ids = sync_log.select(F.col("sync_id").alias("req_id"))
    return admitted.join(ids, "req_id", "left_anti")

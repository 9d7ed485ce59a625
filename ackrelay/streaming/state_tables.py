"""Tables that the streamed ack job keeps current after every micro-batch.

A micro-batch brings changes of events (see :mod:`ackrelay.streaming.dedup_state`): each adds
or takes back one event. They are written down once, and every table takes in what concerns
it under the micro-batch's id. All tables are updated in place by buckets, so a micro-batch
costs as much as what it touches, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.operators.lookup import chosen_log_rows, with_durations
from ackrelay.operators.updates import KIND_ACK, KIND_EXPIRED, apply_log_changes
from ackrelay.schemas import MACHINES_SCHEMA, SYNC_LOG_SCHEMA
from ackrelay.session import side_by_side
from ackrelay.settings import AckSettings
from ackrelay.streaming.keyed_table import KeyedTable, hash_bucket

#: Buckets of the tables that are keyed by request or machine, and of each day of those kept by time.
KEY_BUCKETS, DAY_BUCKETS = 16, 4
#: Offsets of one topic partition that share a bucket.
OFFSETS = 1_000_000

_DAY_MS = 86_400_000


def ddl(schema) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)


def by_day(time_ms: str, *columns: str) -> Column:
    return F.concat_ws("-", F.floor(F.col(time_ms) / _DAY_MS), F.pmod(F.xxhash64(*columns), F.lit(DAY_BUCKETS)))


def written(batch: DataFrame, folder: str, batch_id: int, spark: SparkSession | None = None) -> DataFrame:
    """Write a micro-batch down once, so that its stateful step never runs for each table, and read it back.

    A streaming query runs in a session of its own without adaptive execution. What is read back
    through ``spark``, the job's session, is planned with it.
    """
    path = f"{folder}/{batch_id}"
    batch.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return (spark or batch.sparkSession).read.schema(batch.schema).parquet(path)


def request_changes(events: DataFrame) -> DataFrame:
    """What a micro-batch changes of each request: numbers of acks and admissions, the times of acks, the last admission."""
    is_ack = F.col("kind") == KIND_ACK
    arrived = F.when((F.col("kind") != KIND_EXPIRED) & (F.col("change") > 0), F.col("event_ms"))
    return events.groupBy("req_id").agg(
        F.sum(F.when(F.col("kind") != KIND_EXPIRED, F.col("change")).otherwise(0)).alias("acks"),
        F.sum(F.when(is_ack, F.col("change")).otherwise(0)).alias("admitted"),
        F.min(arrived).alias("first_arrival_ms"), F.max(arrived).alias("last_arrival_ms"),
        F.max("last_admitted_ms").alias("last_admitted_ms"), F.max("last_expired").alias("last_expired"))


# Events and outcomes: rows with a number of copies, which changes raise or lower ------------------

def event_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "req_id string, kind string, event_ms long, partition int, offset long, copies long",
                      by_day("event_ms", "req_id", "event_ms"))


def add_events(old: DataFrame, events: DataFrame) -> DataFrame:
    keys = ["req_id", "kind", "event_ms", "partition", "offset"]
    changes = events.select(*keys, F.col("change").cast("long").alias("copies"))
    return old.unionByName(changes).groupBy(*keys).agg(F.sum("copies").alias("copies")).where("copies > 0")


def each_copy(rows: DataFrame) -> DataFrame:
    """One row for every copy."""
    return rows.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("copies")


def outcome_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "partition int, offset long, arrival_ms long, req_id string, kind string, outcome string, "
                      "copies long, batch_id long", by_day("arrival_ms", "partition", "offset"))


def outcome_changes(events: DataFrame, chosen: DataFrame, lock_type: int, batch_id: int) -> DataFrame:
    """The outcomes of acks whose verdict has changed; only admitted ones are looked up in the log."""
    acks = events.where(F.col("kind") != KIND_EXPIRED)
    log = chosen.select(F.col("sync_id").alias("req_id"),
                        F.when(F.col("cdt").isNull() | F.col("udt").isNull(), F.lit("missing_time"))
                        .when(F.coalesce("trigger_type", F.lit(0)) == lock_type, F.lit("applied_lock"))
                        .otherwise(F.lit("applied")).alias("found"))
    admitted = (acks.where(F.col("kind") == KIND_ACK).join(log, "req_id", "left")
                .withColumn("outcome", F.coalesce("found", F.lit("unmatched"))).drop("found"))
    others = acks.where(F.col("kind") != KIND_ACK).withColumn("outcome", F.col("kind"))
    return admitted.unionByName(others).select(
        "partition", "offset", F.col("event_ms").alias("arrival_ms"), "req_id", "kind", "outcome",
        F.col("change").cast("long").alias("copies"), F.lit(batch_id).cast("long").alias("batch_id"))


def add_outcomes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """An ack that was looked up more than once keeps the latest answer."""
    return (old.unionByName(changes).groupBy("partition", "offset", "arrival_ms", "req_id", "kind")
            .agg(F.max_by("outcome", "batch_id").alias("outcome"), F.sum("copies").alias("copies"), F.max("batch_id").alias("batch_id"))
            .where("copies > 0"))


# Requests and machines -----------------------------------------------------------------------

def request_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "req_id string, acks long, admitted long, first_arrival_ms long, last_arrival_ms long, "
                      "last_admitted_ms long", hash_bucket(KEY_BUCKETS, "req_id"))


def add_requests(old: DataFrame, changes: DataFrame) -> DataFrame:
    """Only the last admission can move back; it is the newer one's."""
    both = old.withColumn("turn", F.lit(0)).unionByName(changes.drop("last_expired").withColumn("turn", F.lit(1)))
    return both.groupBy("req_id").agg(
        F.sum("acks").alias("acks"), F.sum("admitted").alias("admitted"), F.min("first_arrival_ms").alias("first_arrival_ms"),
        F.max("last_arrival_ms").alias("last_arrival_ms"), F.max_by("last_admitted_ms", "turn").alias("last_admitted_ms"))


def log_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ddl(SYNC_LOG_SCHEMA), hash_bucket(KEY_BUCKETS, "sync_id"))


def machine_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ddl(MACHINES_SCHEMA), hash_bucket(KEY_BUCKETS, "machine_id"))


class SyncTables:
    """The stored sync log and machines, and per machine what each acknowledged request contributes.

    The log gets no rows while the job runs, so each request's chosen row is found once, when
    the log is taken over, and looked up from then on.

    A machine's row is made from its requests' contributions. A request whose last event
    changes replaces its own, so nothing is counted twice and a lock write that is taken
    back gives way to the one before it.
    """

    def __init__(self, spark: SparkSession, path: str, settings: AckSettings):
        self.spark, self.settings, self.path = spark, settings, path
        self.log, self.machines = log_table(spark, f"{path}/sync_log"), machine_table(spark, f"{path}/machines")
        self.lookup = KeyedTable(spark, f"{path}/lookup", "sync_id string, trigger_type int, trigger_ref int, machine_id long, "
                                 "cdt timestamp, udt timestamp", hash_bucket(KEY_BUCKETS, "sync_id"))
        by_machine = hash_bucket(KEY_BUCKETS, "machine_id")
        self.fleet = KeyedTable(spark, f"{path}/fleet", "machine_id long, is_lock int, requests long, acknowledged long, last_ack_ms long",
                                by_machine)
        self.contributions = KeyedTable(spark, f"{path}/contributions", "machine_id long, req_id string, is_lock int, event_ms long, "
                                        "rank int, last_ack_ms long", by_machine)

    def load(self, sync_log: DataFrame, machines: DataFrame) -> None:
        """Take over the given tables as they are before the first micro-batch."""
        side_by_side(lambda: self.log.update(-1, sync_log, lambda old, new: new),
                     lambda: self.machines.update(-1, machines, lambda old, new: new),
                     lambda: self.load_lookup(sync_log))
        requests = (self.lookup.rows().groupBy(F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id"))
                    .agg(F.count(F.lit(1)).alias("requests")))
        fleet = (machines.groupBy("machine_id").agg(F.min("is_lock").alias("is_lock")).join(requests, "machine_id", "left")
                 .select("machine_id", "is_lock", F.coalesce("requests", F.lit(0).cast("long")).alias("requests"),
                         F.lit(0).cast("long").alias("acknowledged"), F.lit(None).cast("long").alias("last_ack_ms")))
        self.fleet.update(-1, fleet, lambda old, new: new)

    def load_lookup(self, sync_log: DataFrame) -> None:
        self.lookup.update(-1, chosen_log_rows(sync_log), lambda old, new: new)

    def chosen(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """The chosen log rows of a micro-batch's requests, from the buckets that hold them."""
        ids = requests.select(F.col("req_id").alias("sync_id"))
        return written(self.lookup.rows(self.lookup.buckets_of(ids)).join(ids, "sync_id", "left_semi"), f"{self.path}/chosen", batch_id)

    def apply(self, requests: DataFrame, chosen: DataFrame, batch_id: int) -> None:
        """Mark the requests acknowledged in the log, then set their machines' locks and totals."""
        timed = chosen.where("cdt is not null and udt is not null")
        expired = F.col("last_expired") & F.lit(self.settings.replay_expired)
        is_lock = F.when(F.coalesce("trigger_type", F.lit(0)) == self.settings.lock_type, F.coalesce("trigger_ref", F.lit(0)))
        contributed = (
            requests.join(timed, requests["req_id"] == timed["sync_id"]).select(
                F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id"), "req_id", is_lock.alias("is_lock"),
                (F.col("last_admitted_ms") + F.when(expired, self.settings.ttl_ms).otherwise(0)).alias("event_ms"),
                F.when(expired, 0).otherwise(1).alias("rank"), F.col("last_arrival_ms").alias("last_ack_ms")))
        # The machines follow once the log is marked.
        side_by_side(lambda: self.log.update(batch_id, with_durations(timed), apply_log_changes),
                     lambda: self._contribute(contributed, batch_id))
        changes = self.spark.read.schema(contributed.schema).parquet(f"{self.path}/contributed/{batch_id}")
        touched = changes.select("machine_id").distinct()
        contributions = self.contributions.rows(self.contributions.buckets_of(touched)).join(touched, "machine_id", "left_semi")
        states = written(_machine_states(contributions), f"{self.path}/states", batch_id)
        side_by_side(lambda: self.machines.update(batch_id, states, _set_locks), lambda: self.fleet.update(batch_id, states, _set_fleet))

    def _contribute(self, contributed: DataFrame, batch_id: int) -> None:
        self.contributions.update(batch_id, written(contributed, f"{self.path}/contributed", batch_id), _replace_contributions)


def _replace_contributions(old: DataFrame, new: DataFrame) -> DataFrame:
    both = old.withColumn("turn", F.lit(0)).unionByName(new.withColumn("turn", F.lit(1)))
    latest = F.max_by(F.struct("is_lock", "event_ms", "rank"), "turn").alias("latest")
    return (both.groupBy("machine_id", "req_id").agg(latest, F.max("last_ack_ms").alias("last_ack_ms"))
            .select("machine_id", "req_id", "latest.*", "last_ack_ms"))


def _machine_states(contributions: DataFrame) -> DataFrame:
    write = F.when(F.col("is_lock").isNotNull(), F.struct("event_ms", "rank", "req_id", "is_lock"))
    return (contributions.groupBy("machine_id")
            .agg(F.max(write).alias("write"), F.count(F.lit(1)).alias("new_acknowledged"), F.max("last_ack_ms").alias("new_last_ack_ms"))
            .select("machine_id", F.col("write.is_lock").alias("new_is_lock"), "new_acknowledged", "new_last_ack_ms"))


def _set_locks(machines: DataFrame, states: DataFrame) -> DataFrame:
    """Update-only: machines that are not in the table are left out."""
    return machines.join(states, "machine_id", "left").withColumn("is_lock", F.coalesce("new_is_lock", "is_lock"))


def _set_fleet(fleet: DataFrame, states: DataFrame) -> DataFrame:
    return _set_locks(fleet, states).withColumns({
        "acknowledged": F.coalesce("new_acknowledged", "acknowledged"), "last_ack_ms": F.coalesce("new_last_ack_ms", "last_ack_ms")})


# The raw topic ---------------------------------------------------------------------------------

def by_offset() -> Column:
    """Buckets by ranges of offsets: new records touch the last range of each topic partition, repeated ones their own."""
    return F.concat_ws("-", F.hex(F.crc32(F.col("topic").cast("binary"))), "partition", F.floor(F.col("offset") / OFFSETS))


def raw_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "topic string, partition int, offset long, key binary, value binary, record_ts timestamp, "
                      "timestamp_type int, first_arrival_ms long, deliveries long", by_offset())


def add_deliveries(old: DataFrame, records: DataFrame) -> DataFrame:
    """All content comes from the earliest delivery, nulls included; deliveries of one instant are copies."""
    content = F.struct("key", "value", "record_ts", "timestamp_type")
    new = records.withColumnRenamed("arrival_ms", "first_arrival_ms").withColumn("deliveries", F.lit(1).cast("long"))
    return (old.unionByName(new).groupBy("topic", "partition", "offset")
            .agg(F.min_by(content, "first_arrival_ms").alias("content"), F.min("first_arrival_ms").alias("first_arrival_ms"),
                 F.sum("deliveries").alias("deliveries"))
            .select("topic", "partition", "offset", "content.*", "first_arrival_ms", "deliveries"))

"""Running the ack job's streaming queries on the arrival clock or the wall clock.

On the arrival clock the sinks are tables updated in place (see state_tables). The job on
the wall clock stores a change set under each batch id, which a replay overwrites, and its
final log is read by reducing them. A restart neither loses nor doubles an effect.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.functions.payload import OK
from ackrelay.operators.decode import decode_acks, valid_acks
from ackrelay.operators.lookup import chosen_rows_for, lookup_requests
from ackrelay.operators.updates import (
    KIND_ACK,
    KIND_EXPIRED,
    acknowledged_changes,
    apply_log_changes,
    lock_writes,
)
from ackrelay.settings import AckSettings
from ackrelay.sources.stream import read_ack_stream_files
from ackrelay.streaming import dedup_state, live_dedup
from ackrelay.streaming.dedup_state import EVENT_SCHEMA, AckDedupProcessor
from ackrelay.streaming.live_dedup import LiveAckDedupProcessor

# The processors run in Python workers; shipping their modules by value means the
# executors need only PySpark and pandas, not this package installed.
cloudpickle.register_pickle_by_value(dedup_state)
cloudpickle.register_pickle_by_value(live_dedup)

#: Where the clock stands after a replay: in the year 2200.
FAR_FUTURE_MS = 7_258_118_400_000
_NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def configure_state_store(spark: SparkSession) -> None:
    """RocksDB state: per-request state spills to disk instead of living on the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def with_shard(acks: DataFrame) -> DataFrame:
    """Acks with the shard that holds their request's state."""
    return acks.withColumn("shard", F.pmod(F.xxhash64("req_id"), F.lit(dedup_state.SHARDS)))


def dedup_events(records: DataFrame, settings: AckSettings, ticks: DataFrame | None = None) -> DataFrame:
    """Changes of the events of a record stream on the arrival clock (columns: dedup_state.EVENT_SCHEMA).

    The clock is the latest arrival so far. It fires the expiry timers, but never drops an
    ack: Spark drops rows whose event time lies behind the watermark, and the rows that reach
    the stateful step have none. Their event-time column is null and only named as such.
    Each row of the stream ``ticks`` moves the clock to its ``arrival_ms`` at once, in all shards.
    """
    clocked = records.withColumn("arrival_ts", F.timestamp_millis(F.col("arrival_ms"))).withWatermark("arrival_ts", "0 seconds")
    rows = with_shard(valid_acks(clocked))
    if ticks is not None:
        shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(dedup_state.SHARDS - 1).cast("long"))).alias("shard")
        rows = rows.unionByName(ticks.select("arrival_ms", shard), allowMissingColumns=True)
    no_time = F.lit(None).cast("timestamp").alias("event_time", metadata={"spark.watermarkDelayMs": 0})
    return rows.select("*", no_time).groupBy("shard").transformWithStateInPandas(
        statefulProcessor=AckDedupProcessor(settings.ttl_ms, settings.repair_ms), outputStructType=EVENT_SCHEMA,
        outputMode="Append", timeMode="EventTime")


def live_dedup_events(records: DataFrame, settings: AckSettings) -> DataFrame:
    """Labelled dedup events on the wall clock: TTL and expiries in processing time."""
    valid = (decode_acks(records).where(F.col("status") == OK)
             .select("req_id", "partition", "offset", "arrival_ms"))
    return with_shard(valid).groupBy("shard").transformWithStateInPandas(
        statefulProcessor=LiveAckDedupProcessor(settings.ttl_ms), outputStructType=live_dedup.EVENT_SCHEMA,
        outputMode="Append", timeMode="ProcessingTime")


def run_until_caught_up(query_builder, checkpoint: str, trigger_interval: str = "1 second",
                        poll_seconds: float = 0.5) -> None:
    """Start a query on a fixed trigger interval and stop it once it has caught up.

    Processing-time timers keep a query scheduling batches even without new data, so
    ``processAllAvailable`` would not return; the query is caught up once its source
    reports no new data after a completed batch. A deployed job simply keeps running.
    """
    import time

    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(processingTime=trigger_interval).start())
    try:
        while query.isActive:
            status = query.status
            # Once the input is committed, the batches that follow only fire timers;
            # stopping aborts such a batch, which a restart reruns from the checkpoint.
            if query.lastProgress is not None and not status["isDataAvailable"]:
                break
            time.sleep(poll_seconds)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows under their batch id; a batch that runs again replaces its own rows."""
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_available(query_builder, checkpoint: str) -> None:
    """Run a query over everything available now and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def replay_events(spark: SparkSession, records_path: str, work: str, settings: AckSettings, sink,
                  max_files_per_trigger: int | None = None, end: bool = True) -> None:
    """Give ``sink(events, batch_id)`` the event changes of all records that are new since the last run in ``work``.

    With ``end``, the clock then passes every deadline: it is moved to the far future. If the
    records are cut into micro-batches, that comes after them, and the query goes on from its
    checkpoint. Else it happens in the records' own micro-batch, and none is needed for timers.
    """
    configure_state_store(spark)
    clock = f"{work}/clock"

    def tick(times: int) -> None:
        spark.range(times).select(F.lit(FAR_FUTURE_MS).alias("arrival_ms")).coalesce(1).write.mode("append").parquet(clock)

    def run() -> None:
        records = read_ack_stream_files(spark, records_path, max_files_per_trigger)
        ticks = spark.readStream.schema("arrival_ms long").parquet(clock)
        run_available(dedup_events(records, settings, ticks).writeStream.foreachBatch(sink), f"{work}/checkpoint")

    tick(0)
    if max_files_per_trigger or not end:
        run()
    if end:
        tick(1)
        before = spark.conf.get(_NO_DATA_BATCHES)
        spark.conf.set(_NO_DATA_BATCHES, "false")
        try:
            run()
        finally:
            spark.conf.set(_NO_DATA_BATCHES, before)


def sync_batch_writer(spark: SparkSession, data_dir: str, out_dir: str, settings: AckSettings):
    """foreachBatch function applying one batch of ack and expiry events.

    Per batch: look the events up in the sync log (re-read, so rows logged late are
    found), write the log change set, then the lock writes.
    """
    from ackrelay.sources import read_sync_log

    def write(events: DataFrame, batch_id: int) -> None:
        applied = events.where(F.col("kind").isin(KIND_ACK, KIND_EXPIRED))
        if not settings.replay_expired:
            applied = applied.where(F.col("kind") == KIND_ACK)
        applied = applied.persist()
        chosen = chosen_rows_for(read_sync_log(spark, data_dir), applied)
        changes = acknowledged_changes(applied.select("req_id").distinct(), chosen)
        write_batch(changes.select("sync_id", "duration"), f"{out_dir}/log_changes", batch_id)
        writes = lock_writes(lookup_requests(applied, chosen), settings.lock_type)
        write_batch(writes, f"{out_dir}/lock_writes", batch_id)
        applied.unpersist()

    return write


def final_sync_log(spark: SparkSession, sync_log: DataFrame, out_dir: str) -> DataFrame:
    """The sync log with every stored change set applied (update-only).

    A request changed by several batches (its ack, then its expiry replay) holds
    the value of the latest batch, as the target table would.
    """
    changes = (spark.read.parquet(f"{out_dir}/log_changes").groupBy("sync_id")
               .agg(F.max_by("duration", "batch_id").alias("duration")))
    return apply_log_changes(sync_log, changes)

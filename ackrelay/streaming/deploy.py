"""Starting the continuous ack job against a live topic and two external databases.

``start_ack_job`` wires the pieces a deployment needs: the Kafka reader (earliest
offset on first start, then the checkpointed position), the stateful
deduplication on the wall clock or the arrival clock, a quarantine stream for
records that cannot be decoded, and the database sink. Required settings are
checked before any query starts, so a missing topic or lock type fails at once
instead of after the first micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ackrelay.operators.decode import quarantine_records
from ackrelay.settings import AckSettings
from ackrelay.sources.stream import read_ack_stream_kafka, validate_kafka_options
from ackrelay.streaming.database_sink import JdbcTarget, database_batch_writer
from ackrelay.streaming.jobs import configure_state_store, dedup_events, live_dedup_events

WALL_CLOCK = "processing"
ARRIVAL_CLOCK = "arrival"


@dataclass
class AckJob:
    """The running queries of one deployment: the ack job and its quarantine."""

    updates: StreamingQuery
    quarantine: StreamingQuery

    def stop(self) -> None:
        self.updates.stop()
        self.quarantine.stop()


def validate_job(kafka_options: dict, settings: AckSettings | None, checkpoint_root: str, clock: str) -> AckSettings:
    """Check every required setting before start; return the validated job settings."""
    validate_kafka_options(kafka_options, None if settings is None else settings.lock_type)
    if not checkpoint_root:
        raise ValueError("missing required ack job settings: checkpoint_root")
    if clock not in (WALL_CLOCK, ARRIVAL_CLOCK):
        raise ValueError(f"clock must be {WALL_CLOCK!r} or {ARRIVAL_CLOCK!r}, got {clock!r}")
    return settings.validate()


def start_ack_job(spark: SparkSession, kafka_options: dict, sync_log_reader, log_target: JdbcTarget,
                  machines_target: JdbcTarget, quarantine_path: str, checkpoint_root: str,
                  settings: AckSettings | None = AckSettings(), clock: str = WALL_CLOCK,
                  trigger_interval: str = "10 seconds") -> AckJob:
    """Start the ack job and its quarantine stream; both restart from ``checkpoint_root``.

    ``sync_log_reader`` is a zero-argument function returning the sync log as a
    DataFrame (for example a ``spark.read.jdbc`` call); it is called for every
    micro-batch, so the lookup always sees the current log.
    """
    settings = validate_job(kafka_options, settings, checkpoint_root, clock)
    configure_state_store(spark)
    records = read_ack_stream_kafka(spark, kafka_options)
    if clock == WALL_CLOCK:
        events = live_dedup_events(records, settings)
    else:
        # The databases hold no events to take back.
        events = dedup_events(records, settings).where("change > 0")
    writer = database_batch_writer(spark, sync_log_reader, log_target, machines_target, settings)
    updates = (events.writeStream.foreachBatch(writer)
               .option("checkpointLocation", f"{checkpoint_root}/updates")
               .trigger(processingTime=trigger_interval).start())
    quarantine = (quarantine_records(records).writeStream.format("parquet").option("path", quarantine_path)
                  .option("checkpointLocation", f"{checkpoint_root}/quarantine")
                  .trigger(processingTime=trigger_interval).start())
    return AckJob(updates, quarantine)

"""The ack job as Structured Streaming queries over the ack table, run to completion.

Each job reads ``ack_records`` as a file stream and keeps its tables current in place, micro-
batch by micro-batch. They lie with the checkpoint in a folder ``work``: a job that is given
the folder of an earlier run goes on from where that run ended. By default the folder is a
fresh one in the shared checkpoint folder. Late acks repair what was decided before them, so
the result is the batch job's in whatever order the records reach the stream.

``records_path`` (a Parquet file or folder with the ack_records columns) replaces the data
folder's ack table, ``max_files_per_trigger`` cuts it into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.operators.decode import quarantine_records
from ackrelay.plans import duckdb_ctes, traffic_reports
from ackrelay.session import scratch_path, side_by_side
from ackrelay.settings import AckSettings
from ackrelay.sources import read_machines, read_sync_log, table_path
from ackrelay.sources.stream import read_ack_stream_files
from ackrelay.streaming import state_tables
from ackrelay.streaming.jobs import (
    configure_state_store,
    final_sync_log,
    live_dedup_events,
    replay_events,
    run_available,
    run_until_caught_up,
    sync_batch_writer,
    write_batch,
)
from ackrelay.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class Replay:
    """What the streaming jobs of one run share."""

    spark: SparkSession
    data_dir: str
    work: str
    settings: AckSettings
    records_path: str
    max_files_per_trigger: int | None
    end: bool

    def events(self, sink, prepare: Callable[[], object] = lambda: None) -> None:
        """Deduplicate all new records and give ``sink(events, batch_id)`` each micro-batch's changes, written down once.

        ``prepare`` readies what the sink needs. It runs while the first records are deduplicated.
        """
        with ThreadPoolExecutor(1) as pool:
            ready = pool.submit(prepare)

            def write(batch: DataFrame, batch_id: int) -> None:
                events = state_tables.written(batch, f"{self.work}/changes", batch_id, self.spark)
                ready.result()
                if not events.isEmpty():  # else only timers were looked through
                    sink(events, batch_id)

            replay_events(self.spark, self.records_path, self.work, self.settings, write, self.max_files_per_trigger, self.end)
            ready.result()

    def quarantine(self, sink) -> None:
        """Give ``sink(records, batch_id)`` the new records that cannot be used; a query of its own."""
        records = read_ack_stream_files(self.spark, self.records_path, self.max_files_per_trigger)
        run_available(quarantine_records(records).writeStream.foreachBatch(sink), f"{self.work}/checkpoint-quarantine")


def replay(spark: SparkSession, data_dir: str, name: str, settings: AckSettings | None = None, records_path: str | None = None,
           max_files_per_trigger: int | None = None, work: str | None = None, end: bool = True) -> Replay:
    """``end`` tells whether the clock passes every deadline once the records are read."""
    return Replay(spark, data_dir, work or scratch_path(spark, name), (settings or AckSettings()).validate(),
                  records_path or table_path(data_dir, "ack_records"), max_files_per_trigger, end)


def ack_events_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Streaming deduplication: acks, duplicates and expiries as the clock advances."""
    run = replay(spark, data_dir, "ack-events-stream", **options)
    table = state_tables.event_table(spark, f"{run.work}/events")
    run.events(lambda events, batch_id: table.update(batch_id, events, state_tables.add_events))
    return state_tables.each_copy(table.rows())


def run_ack_sync(run: Replay) -> dict[str, DataFrame]:
    """The whole continuous job. Returns its stored tables: sync_log, machines, fleet, ack_outcomes and ack_quarantine."""
    spark, settings = run.spark, run.settings
    tables = state_tables.SyncTables(spark, run.work, settings)
    outcomes = state_tables.outcome_table(spark, f"{run.work}/outcomes")

    def apply(events: DataFrame, batch_id: int) -> None:
        requests = state_tables.written(state_tables.request_changes(events), f"{run.work}/requests", batch_id)
        chosen = tables.chosen(requests, batch_id)
        tables.apply(requests, chosen, batch_id)
        outcomes.update(batch_id, state_tables.outcome_changes(events, chosen, settings.lock_type, batch_id), state_tables.add_outcomes)

    side_by_side(
        lambda: run.events(apply, lambda: tables.load(read_sync_log(spark, run.data_dir), read_machines(spark, run.data_dir))),
        lambda: run.quarantine(lambda records, batch_id: write_batch(records, f"{run.work}/quarantine", batch_id)))
    quarantine = spark.read.schema("partition int, offset long, arrival_ms long, key binary, value binary, reason string").parquet(
        f"{run.work}/quarantine").drop("batch_id")
    position = ["partition", "offset", "arrival_ms"]
    usable = state_tables.each_copy(outcomes.rows()).select(*position, "req_id", "outcome")
    unusable = quarantine.select(*position, F.lit(None).cast("string").alias("req_id"), F.col("reason").alias("outcome"))
    return {"sync_log": tables.log.rows(), "machines": tables.machines.rows(), "fleet": tables.fleet.rows(),
            "ack_outcomes": usable.unionByName(unusable), "ack_quarantine": quarantine}


def ack_sync_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The continuous ack job: the sync log as left after the whole stream is processed."""
    return run_ack_sync(replay(spark, data_dir, "ack-sync-stream", **options))["sync_log"]


def machine_status_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The fleet as the ack job sees it: each machine's lock, acknowledged and open requests, and last ack."""
    run = replay(spark, data_dir, "machine-status-stream", **options)
    tables = state_tables.SyncTables(spark, run.work, run.settings)

    def apply(events: DataFrame, batch_id: int) -> None:
        requests = state_tables.written(state_tables.request_changes(events), f"{run.work}/requests", batch_id)
        tables.apply(requests, tables.chosen(requests, batch_id), batch_id)

    run.events(apply, lambda: tables.load(read_sync_log(spark, data_dir), read_machines(spark, data_dir)))
    return tables.fleet.rows().select("machine_id", "is_lock", "acknowledged",
                                      (F.col("requests") - F.col("acknowledged")).alias("open"), "last_ack_ms")


def ack_sync_live_clock(spark: SparkSession, data_dir: str, settings: AckSettings | None = None,
                        records_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The continuous ack job on the wall clock: TTL and expiries in processing time.

    Returns the sync log once the stream has caught up with the ack table. The log's
    changes do not depend on the clock (every acked request is marked once its first
    ack is applied); the lock writes and expiry replays do, and keep firing in a
    deployed job.
    """
    settings = (settings or AckSettings()).validate()
    configure_state_store(spark)
    work = scratch_path(spark, "ack-sync-live")
    writer = sync_batch_writer(spark, data_dir, f"{work}/sinks", settings)
    records = read_ack_stream_files(spark, records_path or table_path(data_dir, "ack_records"),
                                    max_files_per_trigger)
    run_until_caught_up(live_dedup_events(records, settings).writeStream.foreachBatch(writer),
                        f"{work}/checkpoint")
    return final_sync_log(spark, read_sync_log(spark, data_dir), f"{work}/sinks")


def outcome_counts_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Running totals of record outcomes, kept in a table while the stream runs."""
    run = replay(spark, data_dir, "outcome-counts-stream", **options)
    tables = state_tables.SyncTables(spark, run.work, run.settings)
    usable, unusable = (KeyedTable(spark, f"{run.work}/{name}", "outcome string, records long", F.lit("all"))
                        for name in ("usable-totals", "unusable-totals"))

    def add(old: DataFrame, changes: DataFrame) -> DataFrame:
        return old.unionByName(changes).groupBy("outcome").agg(F.sum("records").alias("records")).where("records > 0")

    def count(events: DataFrame, batch_id: int) -> None:
        chosen = tables.chosen(events.where("kind = 'ack'").select("req_id").distinct(), batch_id)
        changes = state_tables.outcome_changes(events, chosen, run.settings.lock_type, batch_id)
        usable.update(batch_id, changes.groupBy("outcome").agg(F.sum("copies").alias("records")), add)

    side_by_side(
        lambda: run.events(count, lambda: tables.load_lookup(read_sync_log(spark, data_dir))),
        lambda: run.quarantine(lambda records, batch_id: unusable.update(
            batch_id, records.groupBy(F.col("reason").alias("outcome")).agg(F.count(F.lit(1)).alias("records")), add)))
    return usable.rows().unionByName(unusable.rows())


def request_ack_state_upsert(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Per-request ack state kept current by merging each micro-batch into a table."""
    run = replay(spark, data_dir, "request-ack-state", **options)
    table = state_tables.request_table(spark, f"{run.work}/states")
    run.events(lambda events, batch_id: table.update(batch_id, state_tables.request_changes(events), state_tables.add_requests))
    return table.rows()


def ack_raw_ingest(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Land the topic in a raw table that holds each record once, as first delivered."""
    run = replay(spark, data_dir, "ack-raw-ingest", **options)
    table = state_tables.raw_table(spark, f"{run.work}/raw")
    records = read_ack_stream_files(spark, run.records_path, run.max_files_per_trigger)
    run_available(records.writeStream.foreachBatch(
        lambda batch, batch_id: table.update(batch_id, batch, state_tables.add_deliveries)), f"{run.work}/checkpoint")
    return table.rows()


# DuckDB restatements of the final tables above, used to check them.
ACK_RAW_INGEST_SQL = """
SELECT topic, "partition", "offset", r.key, r.value, r.record_ts, r.timestamp_type, first_arrival_ms, deliveries
FROM (SELECT topic, "partition", "offset", min(arrival_ms) AS first_arrival_ms, count(*) AS deliveries,
             arg_min({'key': key, 'value': value, 'record_ts': record_ts, 'timestamp_type': timestamp_type}, arrival_ms) AS r
      FROM ack_records GROUP BY ALL)"""

OUTCOME_COUNTS_STREAM_SQL = f"""{traffic_reports.OUTCOMES_CTES}
SELECT outcome, count(*) AS records FROM outcomes GROUP BY outcome"""

REQUEST_ACK_STATE_UPSERT_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}
SELECT req_id, count(*) AS acks, count(*) FILTER (WHERE admitted) AS admitted,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms,
       max(arrival_ms) FILTER (WHERE admitted) AS last_admitted_ms
FROM verdicts GROUP BY req_id"""

MACHINE_STATUS_STREAM_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},{duckdb_ctes.CHANGES_CTE},{duckdb_ctes.LOCK_WRITES_CTES},
last_acks AS (SELECT req_id AS sync_id, max(arrival_ms) AS last_ms FROM valid GROUP BY req_id),
totals AS (
  SELECT coalesce(c.machine_id, 0) AS machine_id, count(g.sync_id) AS acknowledged, count(*) - count(g.sync_id) AS open,
         max(a.last_ms) FILTER (WHERE g.sync_id IS NOT NULL) AS last_ack_ms
  FROM chosen c LEFT JOIN changes g USING (sync_id) LEFT JOIN last_acks a USING (sync_id) GROUP BY 1)
SELECT m.machine_id, CASE WHEN f.machine_id IS NOT NULL THEN f.is_lock ELSE m.is_lock END AS is_lock,
       coalesce(t.acknowledged, 0) AS acknowledged, coalesce(t.open, 0) AS open, t.last_ack_ms
FROM (SELECT DISTINCT machine_id, is_lock FROM machines) m LEFT JOIN totals t USING (machine_id) LEFT JOIN finals f USING (machine_id)"""

"""Batch outputs of the decoding and deduplication steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.operators.decode import quarantine_records
from ackrelay.operators.dedup import admitted_acks, admitted_acks_from_state
from ackrelay.plans import duckdb_ctes
from ackrelay.plans.derived import ack_tables

# 2026-03-04 00:00 to 2026-03-05 00:00 UTC, the default backfill day.
DEFAULT_BACKFILL_START_MS = 1772582400000
DEFAULT_BACKFILL_END_MS = 1772668800000
# 2026-03-05 12:00:00 UTC, the default snapshot instant.
DEFAULT_AS_OF_MS = 1772712000000
# TTLs compared by the sensitivity report: one, two (the job's) and five minutes.
SENSITIVITY_TTLS_MS = (60_000, 120_000, 300_000)


def decode_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record decoded into typed ack columns with its status."""
    return ack_tables(spark, data_dir).decoded


def ack_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be decoded or carry no usable id, with the reason."""
    return quarantine_records(ack_tables(spark, data_dir).records)


def dedup_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted acks: the first of each request and each first ack after a TTL ends."""
    return ack_tables(spark, data_dir).admitted


def duplicate_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppressed acks with the admission whose window covered each."""
    return (ack_tables(spark, data_dir).verdicts.where(~F.col("admitted"))
            .select("req_id", "partition", "offset", "arrival_ms", "admitted_ms"))


def expiry_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One expiry per admission, one TTL after it."""
    t = ack_tables(spark, data_dir)
    return t.admitted.select("req_id", F.col("arrival_ms").alias("admitted_ms"),
                             F.col("deadline_ms").alias("event_ms"))


def ack_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled event stream of the deduplication step: ack, duplicate and expired."""
    return ack_tables(spark, data_dir).all_events.select("req_id", "kind", "event_ms", "partition", "offset")


def ack_backfill_range(spark: SparkSession, data_dir: str,
                       start_ms: int = DEFAULT_BACKFILL_START_MS,
                       end_ms: int = DEFAULT_BACKFILL_END_MS) -> DataFrame:
    """Admissions in [start_ms, end_ms), with state carried in from all earlier acks.

    The verdicts are computed over the whole history, so a window never admits an
    ack that an admission before the window still suppresses.
    """
    return ack_tables(spark, data_dir).admitted.where(
        (F.col("arrival_ms") >= F.lit(start_ms)) & (F.col("arrival_ms") < F.lit(end_ms)))


def ack_backfill_from_state(spark: SparkSession, data_dir: str, carried: DataFrame,
                            start_ms: int = DEFAULT_BACKFILL_START_MS,
                            end_ms: int = DEFAULT_BACKFILL_END_MS) -> DataFrame:
    """Admissions in [start_ms, end_ms) from that range's acks and the admissions carried in.

    ``carried`` (req_id, admitted_ms) is the dedup output of earlier runs; the result
    equals :func:`ack_backfill_range` without reading the acks before start_ms.
    """
    t = ack_tables(spark, data_dir)
    return admitted_acks_from_state(t.valid, carried, t.settings.ttl_ms, start_ms, end_ms)


def dedup_ttl_sensitivity(spark: SparkSession, data_dir: str,
                          ttls_ms: tuple[int, ...] = SENSITIVITY_TTLS_MS) -> DataFrame:
    """Admissions, suppressed acks and database writes the job would make under each TTL.

    Each admission is looked up and written twice (at once and at its expiry), so
    writes = 2 * admissions of logged requests; a longer TTL trades fewer writes for
    a longer wait before a retried request is applied again. Output: ttl_ms,
    admissions, suppressed, requests, lookups, log_writes.
    """
    t = ack_tables(spark, data_dir)
    logged = t.chosen.where(F.col("cdt").isNotNull() & F.col("udt").isNotNull()).select(
        F.col("sync_id").alias("req_id"), F.lit(True).alias("_writes"))
    rows = []
    for ttl in ttls_ms:
        admitted = admitted_acks(t.valid, ttl).join(logged, "req_id", "left")
        rows.append(admitted.agg(
            F.lit(ttl).cast("long").alias("ttl_ms"), F.count(F.lit(1)).alias("admissions"),
            F.count_distinct("req_id").alias("requests"),
            (F.count(F.lit(1)) * 2).alias("lookups"),
            (F.count(F.when(F.col("_writes"), 1)) * 2).alias("log_writes")))
    valid_acks = t.valid.count()
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out.select("ttl_ms", "admissions", (F.lit(valid_acks) - F.col("admissions")).alias("suppressed"),
                      "requests", "lookups", "log_writes")


def dedup_state_as_of(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Requests inside their TTL window at ``as_of_ms``, with the suppressed acks so far."""
    t = ack_tables(spark, data_dir)
    ttl = t.settings.ttl_ms
    open_windows = t.admitted.where((F.col("arrival_ms") <= F.lit(as_of_ms))
                                    & (F.col("arrival_ms") > F.lit(as_of_ms - ttl)))
    suppressed = (t.verdicts.where(~F.col("admitted") & (F.col("arrival_ms") <= F.lit(as_of_ms))
                                   & (F.col("admitted_ms") > F.lit(as_of_ms - ttl)))
                  .groupBy("req_id", "admitted_ms").agg(F.count(F.lit(1)).alias("suppressed")))
    return (open_windows.select("req_id", F.col("arrival_ms").alias("admitted_ms"), "deadline_ms")
            .join(suppressed, ["req_id", "admitted_ms"], "left")
            .select("req_id", "admitted_ms", "deadline_ms",
                    F.coalesce("suppressed", F.lit(0)).cast("long").alias("suppressed")))


# DuckDB restatements of the outputs above, used to check them.
DECODE_ACKS_SQL = f"""WITH {duckdb_ctes.DECODED_CTES}
SELECT req_id, structure_id, source_id, license_id, expiry_date, key, "partition", "offset", arrival_ms, status
FROM decoded"""

ACK_QUARANTINE_SQL = f"""WITH {duckdb_ctes.DECODED_CTES}
SELECT d."partition", d."offset", d.arrival_ms, r.key, r.value, d.status AS reason
FROM decoded d JOIN (SELECT DISTINCT "partition", "offset", arrival_ms, key, value FROM ack_records) r
  USING ("partition", "offset", arrival_ms)
WHERE d.status <> 'ok'"""

DEDUP_ACKS_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}
SELECT req_id, "partition", "offset", arrival_ms, deadline_ms FROM admitted"""

DUPLICATE_ACKS_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}
SELECT req_id, "partition", "offset", arrival_ms, admitted_ms FROM verdicts WHERE NOT admitted"""

EXPIRY_EVENTS_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}
SELECT req_id, arrival_ms AS admitted_ms, deadline_ms AS event_ms FROM admitted"""

ACK_EVENTS_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}
SELECT req_id, CASE WHEN admitted THEN 'ack' ELSE 'duplicate' END AS kind, arrival_ms AS event_ms,
       "partition", "offset" FROM verdicts
UNION ALL
SELECT req_id, 'expired', deadline_ms, NULL, NULL FROM admitted"""

ACK_BACKFILL_RANGE_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}
SELECT req_id, "partition", "offset", arrival_ms, deadline_ms FROM admitted
WHERE arrival_ms >= {DEFAULT_BACKFILL_START_MS} AND arrival_ms < {DEFAULT_BACKFILL_END_MS}"""

DEDUP_STATE_AS_OF_SQL = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}
SELECT a.req_id, a.arrival_ms AS admitted_ms, a.deadline_ms,
       (SELECT count(*) FROM verdicts v WHERE NOT v.admitted AND v.req_id = a.req_id
          AND v.admitted_ms = a.arrival_ms AND v.arrival_ms <= {DEFAULT_AS_OF_MS}) AS suppressed
FROM admitted a
WHERE a.arrival_ms <= {DEFAULT_AS_OF_MS} AND {DEFAULT_AS_OF_MS} < a.deadline_ms"""

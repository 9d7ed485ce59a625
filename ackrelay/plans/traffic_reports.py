"""Reports on ack traffic: per request, per device, per partition, per hour and per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ackrelay.functions.durations import epoch_ms
from ackrelay.functions.payload import MALFORMED, MISSING_ID, OK
from ackrelay.plans import duckdb_ctes
from ackrelay.plans.derived import ack_tables
from ackrelay.plans.sync_jobs import ack_outcomes

# Records buffered on the device for longer than this are reported as late.
LATE_AFTER_MS = 3_600_000
HOT_REQUEST_LIMIT = 20
# Heavy-hitter share: every id with at least this share of valid acks is reported.
HEAVY_HITTER_SHARE = 0.01
# Request ids the heavy-hitter sketch tracks; its error is about 3.5 / this share of all acks.
HEAVY_HITTER_TRACKED = 20_000
# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _hour(ms_col: str) -> F.Column:
    """The UTC hour of an epoch-millisecond column, whatever the session time zone."""
    ms = F.col(ms_col)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS))).alias("hour_start")


def _utc_day(ms_col: str) -> F.Column:
    """The UTC calendar date of an epoch-millisecond column, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ms_col) / F.lit(DAY_MS)).cast("int"))


def request_ack_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request id seen in valid acks: acks, admissions, duplicates, timing, whether logged."""
    t = ack_tables(spark, data_dir)
    per_request = t.verdicts.groupBy("req_id").agg(
        F.count(F.lit(1)).alias("acks"),
        F.count(F.when(F.col("admitted"), 1)).alias("admitted"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
        F.max(F.when(F.col("admitted"), F.col("arrival_ms"))).alias("last_admitted_ms"))
    logged = t.chosen.select(F.col("sync_id").alias("req_id"), F.lit(True).alias("_logged"))
    return (per_request.join(logged, "req_id", "left")
            .select("req_id", "acks", "admitted", (F.col("acks") - F.col("admitted")).alias("duplicates"),
                    "first_arrival_ms", "last_arrival_ms", "last_admitted_ms",
                    F.coalesce("_logged", F.lit(False)).alias("matched")))


def acks_per_request_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests received exactly n valid acks, for each n that occurs."""
    per_request = ack_tables(spark, data_dir).valid.groupBy("req_id").agg(F.count(F.lit(1)).alias("acks"))
    return per_request.groupBy("acks").agg(F.count(F.lit(1)).alias("requests"))


def hot_request_ids(spark: SparkSession, data_dir: str, limit: int = HOT_REQUEST_LIMIT) -> DataFrame:
    """The request ids with the most valid acks (ties by id), with their admissions."""
    t = ack_tables(spark, data_dir)
    per_request = t.verdicts.groupBy("req_id").agg(
        F.count(F.lit(1)).alias("acks"), F.count(F.when(F.col("admitted"), 1)).alias("admitted"))
    # orderBy + limit plans as a distributed top-k (per-partition top-k, then a merge).
    top = per_request.orderBy(F.col("acks").desc(), F.col("req_id").asc()).limit(limit)
    # The unpartitioned window numbers only the ``limit`` rows the top-k kept.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("acks").desc(), F.col("req_id").asc())).cast("int"))
    return ranked.select("rank", "req_id", "acks", "admitted")


def hot_request_ids_approx(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Request ids holding at least ``share`` of all valid acks, with estimated counts.

    A frequent-items sketch tracks a fixed number of ids, whatever the number of
    requests, and its counts are off by well under a tenth of ``share``. Ids that close
    below the share may be reported too.
    """
    valid = ack_tables(spark, data_dir).valid
    sketch = valid.agg(F.count(F.lit(1)).alias("total"),
                       F.expr(f"approx_top_k(req_id, {int(2 / share)}, {HEAVY_HITTER_TRACKED})").alias("top"))
    return (sketch.select("total", F.inline("top")).where(F.col("count") >= F.lit(0.9 * share) * F.col("total"))
            .select(F.col("item").alias("req_id"), F.col("count").alias("acks_estimate")))


def distinct_requests_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct requests per UTC hour (HyperLogLog++ sketch per hour)."""
    return (ack_tables(spark, data_dir).valid.groupBy(_hour("arrival_ms"))
            .agg(F.approx_count_distinct("req_id", rsd=DISTINCT_RSD).cast("double").alias("requests_estimate")))


def partition_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct, missing and repeated offsets, arrival range."""
    records = ack_tables(spark, data_dir).records
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("arrival_ms").alias("_first"), F.max("arrival_ms").alias("_last"))
    summary = per_offset.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_offsets"),
        F.min("_first").alias("first_arrival_ms"), F.max("_last").alias("last_arrival_ms"))
    return summary.select(
        "topic", "partition", F.col("rows").cast("long").alias("rows"), "offsets", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("offsets")).alias("missing_offsets"),
        "repeated_offsets", "first_arrival_ms", "last_arrival_ms")


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records delivered more than once, with how often and when."""
    records = ack_tables(spark, data_dir).records
    return (records.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("arrival_ms").alias("distinct_arrivals"),
                 F.min("arrival_ms").alias("first_arrival_ms"), F.max("arrival_ms").alias("last_arrival_ms"))
            .where(F.col("deliveries") > 1))


def device_ack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record key (device): records, usable records, requests acknowledged, arrival range."""
    decoded = ack_tables(spark, data_dir).decoded_records
    ok = F.col("status") == OK
    return decoded.groupBy(F.col("record_key").alias("device")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(ok, 1)).alias("valid"),
        F.count_distinct(F.when(ok, F.col("req_id"))).alias("requests"),
        F.min("arrival_ms").alias("first_arrival_ms"), F.max("arrival_ms").alias("last_arrival_ms"))


def late_device_acks(spark: SparkSession, data_dir: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records that reached the consumer more than ``late_after_ms`` after the device stamped them."""
    decoded = ack_tables(spark, data_dir).decoded_records
    per_record = decoded.groupBy("topic", "partition", "offset").agg(
        F.min("record_ts").alias("record_ts"), F.min("arrival_ms").alias("first_arrival_ms"),
        F.max(F.when(F.col("status") == OK, F.col("req_id"))).alias("req_id"))
    lag = F.col("first_arrival_ms") - epoch_ms(F.col("record_ts"))
    return (per_record.withColumn("lag_ms", lag).where(F.col("lag_ms") > late_after_ms)
            .select("topic", "partition", "offset", "record_ts", "first_arrival_ms", "lag_ms", "req_id"))


def ack_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ack ids that miss the log only by case or surrounding blanks, with the id they resemble."""
    t = ack_tables(spark, data_dir)

    def fold(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    per_id = t.valid.groupBy("req_id").agg(F.count(F.lit(1)).alias("acks"))
    unmatched = per_id.join(t.chosen.select(F.col("sync_id").alias("req_id")), "req_id", "left_anti")
    folded_log = (t.chosen.select(fold(F.col("sync_id")).alias("_fold"), "sync_id")
                  .groupBy("_fold").agg(F.min("sync_id").alias("matched_sync_id")))
    return (unmatched.withColumn("_fold", fold(F.col("req_id"))).join(folded_log, "_fold")
            .select("req_id", "matched_sync_id", "acks"))


def license_ack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per license in ack payloads: valid acks, requests, structures, sources, arrival range."""
    decoded = ack_tables(spark, data_dir).decoded.where(F.col("status") == OK)
    return decoded.groupBy("license_id").agg(
        F.count(F.lit(1)).alias("acks"), F.count_distinct("req_id").alias("requests"),
        F.count_distinct("structure_id").alias("structures"), F.count_distinct("source_id").alias("sources"),
        F.min("arrival_ms").alias("first_arrival_ms"), F.max("arrival_ms").alias("last_arrival_ms"))


def outcome_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ack record outcomes per UTC hour."""
    return (ack_outcomes(spark, data_dir).groupBy(_hour("arrival_ms"), "outcome")
            .agg(F.count(F.lit(1)).alias("records")))


def daily_ack_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per UTC day of ack traffic: volume, bad records, duplicates, applied acks, requests."""
    outcomes = ack_outcomes(spark, data_dir)

    def n(*names):
        return F.count(F.when(F.col("outcome").isin(*names), 1))

    usable = ~F.col("outcome").isin(MALFORMED, MISSING_ID)
    return outcomes.groupBy(_utc_day("arrival_ms").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), n(MALFORMED).alias("malformed"), n(MISSING_ID).alias("missing_id"),
        n("duplicate").alias("duplicates"), n("unmatched").alias("unmatched"),
        n("missing_time").alias("missing_time"), n("applied", "applied_lock").alias("applied"),
        n("applied_lock").alias("locks"), F.count_distinct(F.when(usable, F.col("req_id"))).alias("requests"))


def sink_write_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly database load: lookups, expiry replays, log updates and lock updates."""
    t = ack_tables(spark, data_dir)
    writes_log = t.chosen.select(
        F.col("sync_id").alias("req_id"),
        (F.col("cdt").isNotNull() & F.col("udt").isNotNull()).alias("_log"),
        (F.coalesce("trigger_type", F.lit(0)) == F.lit(t.settings.lock_type)).alias("_lock"))
    events = t.events.join(writes_log, "req_id", "left")
    log_update = F.coalesce(F.col("_log"), F.lit(False))
    return events.groupBy(_hour("event_ms")).agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("kind") == "expired", 1)).alias("replays"),
        F.count(F.when(log_update, 1)).alias("log_updates"),
        F.count(F.when(log_update & F.col("_lock"), 1)).alias("lock_updates"))


# DuckDB restatements of the reports above, used to check them.
_VERDICTS = f"WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}"
OUTCOMES_CTES = f"""WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},
outcomes AS (
  SELECT "partition", "offset", arrival_ms, NULL::VARCHAR AS req_id, status AS outcome FROM decoded WHERE status <> 'ok'
  UNION ALL
  SELECT v."partition", v."offset", v.arrival_ms, v.req_id,
    CASE WHEN NOT v.admitted THEN 'duplicate'
         WHEN c.sync_id IS NULL THEN 'unmatched'
         WHEN c.cdt IS NULL OR c.udt IS NULL THEN 'missing_time'
         WHEN coalesce(c.trigger_type, 0) = 4 THEN 'applied_lock'
         ELSE 'applied' END
  FROM verdicts v LEFT JOIN chosen c ON c.sync_id = v.req_id)"""

REQUEST_ACK_SUMMARY_SQL = f"""{_VERDICTS}
SELECT req_id, count(*) AS acks, count(*) FILTER (WHERE admitted) AS admitted,
       count(*) FILTER (WHERE NOT admitted) AS duplicates, min(arrival_ms) AS first_arrival_ms,
       max(arrival_ms) AS last_arrival_ms, max(arrival_ms) FILTER (WHERE admitted) AS last_admitted_ms,
       req_id IN (SELECT sync_id FROM sync_log) AS matched
FROM verdicts GROUP BY req_id"""

ACKS_PER_REQUEST_HISTOGRAM_SQL = f"""{_VERDICTS}
SELECT acks, count(*) AS requests FROM (SELECT req_id, count(*) AS acks FROM valid GROUP BY req_id) GROUP BY acks"""

HOT_REQUEST_IDS_SQL = f"""{_VERDICTS}
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, req_id) AS rank, req_id, count(*) AS acks,
         count(*) FILTER (WHERE admitted) AS admitted
  FROM verdicts GROUP BY req_id) WHERE rank <= {HOT_REQUEST_LIMIT}"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", sum(n) AS rows, count(*) AS offsets, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE n > 1) AS repeated_offsets, min(f) AS first_arrival_ms, max(l) AS last_arrival_ms
FROM (SELECT topic, "partition", "offset", count(*) AS n, min(arrival_ms) AS f, max(arrival_ms) AS l
      FROM ack_records GROUP BY ALL)
GROUP BY topic, "partition\""""

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries, count(DISTINCT arrival_ms) AS distinct_arrivals,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM ack_records GROUP BY ALL HAVING count(*) > 1"""

# Copies of a record (equal topic, partition, offset and arrival) decode alike, so each
# raw row takes the verdict of its position.
_RECORD_STATUS = f"""WITH {duckdb_ctes.DECODED_CTES},
record_status AS (
  SELECT DISTINCT ON ("partition", "offset", arrival_ms) "partition", "offset", arrival_ms, status, req_id
  FROM decoded),
records AS (SELECT r.*, s.status, s.req_id FROM ack_records r JOIN record_status s USING ("partition", "offset", arrival_ms))"""

DEVICE_ACK_COUNTS_SQL = f"""{_RECORD_STATUS}
SELECT decode(key) AS device, count(*) AS records, count(*) FILTER (WHERE status = 'ok') AS valid,
       count(DISTINCT req_id) FILTER (WHERE status = 'ok') AS requests,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM records GROUP BY 1"""

LATE_DEVICE_ACKS_SQL = f"""{_RECORD_STATUS}
SELECT topic, "partition", "offset", min(record_ts) AS record_ts, min(arrival_ms) AS first_arrival_ms,
       min(arrival_ms) - min(epoch_us(record_ts) // 1000) AS lag_ms,
       max(CASE WHEN status = 'ok' THEN req_id END) AS req_id
FROM records GROUP BY topic, "partition", "offset"
HAVING min(arrival_ms) - min(epoch_us(record_ts) // 1000) > {LATE_AFTER_MS}"""

LICENSE_ACK_COUNTS_SQL = f"""WITH {duckdb_ctes.DECODED_CTES}
SELECT license_id, count(*) AS acks, count(DISTINCT req_id) AS requests,
       count(DISTINCT structure_id) AS structures, count(DISTINCT source_id) AS sources,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms
FROM decoded WHERE status = 'ok' GROUP BY license_id"""

ACK_ID_VARIANTS_SQL = f"""{_VERDICTS}
SELECT v.req_id, min(s.sync_id) AS matched_sync_id, any_value(v.acks) AS acks
FROM (SELECT req_id, count(*) AS acks FROM valid
      WHERE req_id NOT IN (SELECT sync_id FROM sync_log) GROUP BY req_id) v
JOIN sync_log s
  ON lower(regexp_replace(s.sync_id, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(v.req_id, '^\\s+|\\s+$', '', 'g'))
GROUP BY v.req_id"""

OUTCOME_COUNTS_HOURLY_SQL = f"""{OUTCOMES_CTES}
SELECT date_trunc('hour', make_timestamp(arrival_ms * 1000)) AS hour_start, outcome, count(*) AS records
FROM outcomes GROUP BY ALL"""

DAILY_ACK_REPORT_SQL = f"""{OUTCOMES_CTES}
SELECT make_timestamp(arrival_ms * 1000)::DATE AS day, count(*) AS records,
       count(*) FILTER (WHERE outcome = 'malformed') AS malformed,
       count(*) FILTER (WHERE outcome = 'missing_id') AS missing_id,
       count(*) FILTER (WHERE outcome = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE outcome = 'unmatched') AS unmatched,
       count(*) FILTER (WHERE outcome = 'missing_time') AS missing_time,
       count(*) FILTER (WHERE outcome IN ('applied', 'applied_lock')) AS applied,
       count(*) FILTER (WHERE outcome = 'applied_lock') AS locks,
       count(DISTINCT req_id) FILTER (WHERE outcome NOT IN ('malformed', 'missing_id')) AS requests
FROM outcomes GROUP BY 1"""

SINK_WRITE_LOAD_HOURLY_SQL = f"""{_VERDICTS},{duckdb_ctes.CHOSEN_CTE},
events AS (SELECT req_id, 'ack' AS kind, arrival_ms AS event_ms FROM admitted
           UNION ALL SELECT req_id, 'expired', deadline_ms FROM admitted)
SELECT date_trunc('hour', make_timestamp(e.event_ms * 1000)) AS hour_start, count(*) AS lookups,
       count(*) FILTER (WHERE e.kind = 'expired') AS replays,
       count(*) FILTER (WHERE c.cdt IS NOT NULL AND c.udt IS NOT NULL) AS log_updates,
       count(*) FILTER (WHERE c.cdt IS NOT NULL AND c.udt IS NOT NULL AND coalesce(c.trigger_type, 0) = 4)
         AS lock_updates
FROM events e LEFT JOIN chosen c ON c.sync_id = e.req_id GROUP BY 1"""

"""Reports on devices: when machines went silent, what to send them again, and what their payloads hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ackrelay.functions.durations import epoch_ms
from ackrelay.functions.payload import members
from ackrelay.operators.decode import allow_repeated_names
from ackrelay.operators.sequence import number_within_key
from ackrelay.plans import duckdb_ctes, request_reports
from ackrelay.plans.derived import ack_tables

HOUR_MS = 3_600_000

#: Payload members that the ack message has a field for.
KNOWN_MEMBERS = (
    "reqId structureId sourceId licenseId expiryDate req_id structure_id source_id license_id expiry_date "
    "partition offset topic key timestamp timestampType shiftTerminalTime duration").split()


def next_acks(requests: DataFrame, acks: DataFrame) -> DataFrame:
    """Give each request (``machine_id, start_ms``) its machine's next ack (``machine_id, arrival_ms``) as ``next_ms``.

    The ack is looked for within the hour first. Only if there is none, the first ack of the machine's
    next hour with one counts, so no task needs more of a busy machine than an hour or one row for each hour.
    """
    moments = (requests.select("machine_id", F.col("start_ms").alias("at"), F.lit(None).cast("long").alias("ack_ms"))
               .unionByName(acks.distinct().select("machine_id", F.col("arrival_ms").alias("at"), F.col("arrival_ms").alias("ack_ms")))
               .withColumn("hour", F.floor(F.col("at") / HOUR_MS)))
    within = Window.partitionBy("machine_id", "hour").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.partitionBy("machine_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    hours = moments.groupBy("machine_id", "hour").agg(F.min("ack_ms").alias("first_ms"))
    hours = hours.select("machine_id", "hour", F.min("first_ms").over(later).alias("later_ms"))
    return (moments.withColumn("next_ms", F.min("ack_ms").over(within)).where("ack_ms is null")
            .join(hours, ["machine_id", "hour"])
            .select("machine_id", F.col("at").alias("start_ms"), F.coalesce("next_ms", "later_ms").alias("next_ms")))


def machine_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did requests wait for over an hour while their machine acknowledged nothing?

    Requests that wait for the same ack form one silence. One that no ack ends lasts until the latest record.
    """
    t = ack_tables(spark, data_dir)
    machine = F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id")
    requests = t.chosen.select("sync_id", machine, epoch_ms(F.col("cdt")).alias("start_ms"))
    acks = t.verdicts.select("req_id", "arrival_ms").distinct().join(requests, F.col("req_id") == F.col("sync_id")).select("machine_id", "arrival_ms")
    end = t.decoded.agg(F.max("arrival_ms")).first()[0]
    silences = next_acks(requests, acks).groupBy("machine_id", "next_ms").agg(
        F.min("start_ms").alias("silent_from_ms"), F.count(F.lit(1)).alias("requests"))
    return silences.where(F.coalesce("next_ms", F.lit(end).cast("long")) - F.col("silent_from_ms") > HOUR_MS).select(
        "machine_id", "silent_from_ms", F.col("next_ms").alias("silent_to_ms"), "requests")


def request_resend_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What should be done with each open request: send it again, repair its log row or drop it?

    Of a machine's lock requests only the newest is worth sending; an older one would put an old value back.
    """
    t = ack_tables(spark, data_dir)
    lock = F.lit(t.settings.lock_type)
    requests = t.chosen.select("sync_id", F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id"),
                               F.coalesce("trigger_type", F.lit(0)).alias("trigger_type"), "cdt", "status")
    newest = requests.where(F.col("trigger_type") == lock).groupBy("machine_id").agg(F.max(F.struct("cdt", "sync_id")).alias("newest"))
    known = t.machines.select("machine_id", F.lit(True).alias("known")).distinct()
    pending = request_reports.pending_requests(spark, data_dir).select("sync_id", "reason")
    action = (F.when(F.col("reason") == "missing_time", "repair")
              .when(F.col("known").isNull(), "no_machine")
              .when((F.col("trigger_type") == lock) & (F.struct("cdt", "sync_id") < F.col("newest")), "superseded")
              .otherwise("resend"))
    planned = (requests.where("status = 0").join(pending, "sync_id").join(known, "machine_id", "left").join(newest, "machine_id", "left")
               .select("sync_id", "machine_id", "trigger_type", "cdt", action.alias("action")).checkpoint())
    resent = number_within_key(planned.where("action = 'resend'"), "machine_id", ["cdt", "sync_id"], "send_order")
    dropped = planned.where("action <> 'resend'").withColumn("send_order", F.lit(None).cast("long"))
    return resent.select(*dropped.columns).unionByName(dropped)


def payload_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which members do payloads have, of which types, how often and since when?"""
    allow_repeated_names(spark)
    records = ack_tables(spark, data_dir).records
    found = records.select("arrival_ms", F.explode(F.array_distinct(members(F.col("value").cast("string")))).alias("member"))
    return (found.groupBy("member.name", "member.value_type")
            .agg(F.count(F.lit(1)).alias("records"), F.min("arrival_ms").alias("first_arrival_ms"), F.max("arrival_ms").alias("last_arrival_ms"))
            .withColumn("known", F.col("name").isin(KNOWN_MEMBERS)))


# DuckDB restatements of the reports above, used to check them.
_BASE = f"WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},{duckdb_ctes.CHANGES_CTE}"

MACHINE_OUTAGES_SQL = f"""{_BASE},
acks AS (SELECT DISTINCT coalesce(c.machine_id, 0) AS machine_id, v.arrival_ms FROM valid v JOIN chosen c ON c.sync_id = v.req_id),
starts AS (SELECT sync_id, coalesce(machine_id, 0) AS machine_id, epoch_us(cdt) // 1000 AS start_ms FROM chosen),
waits AS (
  SELECT s.sync_id, s.machine_id, s.start_ms, min(a.arrival_ms) AS next_ms
  FROM starts s LEFT JOIN acks a ON a.machine_id = s.machine_id AND a.arrival_ms >= s.start_ms GROUP BY ALL)
SELECT machine_id, min(start_ms) AS silent_from_ms, next_ms AS silent_to_ms, count(*) AS requests
FROM waits GROUP BY machine_id, next_ms
HAVING coalesce(next_ms, (SELECT max(arrival_ms) FROM ack_records)) - min(start_ms) > {HOUR_MS}"""

REQUEST_RESEND_PLAN_SQL = f"""{_BASE},
requests AS (
  SELECT sync_id, coalesce(machine_id, 0) AS machine_id, coalesce(trigger_type, 0) AS trigger_type, cdt, status FROM chosen),
planned AS (
  SELECT r.sync_id, r.machine_id, r.trigger_type, r.cdt,
         CASE WHEN r.sync_id IN (SELECT req_id FROM valid) THEN 'repair'
              WHEN r.machine_id NOT IN (SELECT machine_id FROM machines) THEN 'no_machine'
              WHEN r.trigger_type = 4 AND EXISTS (
                SELECT 1 FROM requests n WHERE n.trigger_type = 4 AND n.machine_id = r.machine_id
                AND (n.cdt > r.cdt OR n.cdt = r.cdt AND n.sync_id > r.sync_id)) THEN 'superseded'
              ELSE 'resend' END AS action
  FROM requests r WHERE r.status = 0 AND r.sync_id NOT IN (SELECT sync_id FROM changes))
SELECT *, CASE WHEN action = 'resend' THEN row_number() OVER (PARTITION BY machine_id, action ORDER BY cdt, sync_id) END AS send_order
FROM planned"""

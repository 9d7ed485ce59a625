"""Recovering quarantined ack records whose payload still names a logged request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.functions.payload import OK
from ackrelay.operators.updates import acknowledged_changes
from ackrelay.plans.derived import AckTables, ack_tables
from ackrelay.session import scratch_path

RECORD = ["topic", "partition", "offset"]
#: What ids are made of. None of these may stand directly before or after an id in a text.
ID_CHARS = "[A-Za-z0-9-]"


def _pieces(text: Column) -> Column:
    """Whole runs of id characters, and every other character on its own."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s){ID_CHARS}+|."), F.lit(0)))


def named_requests(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Which ``sync_id`` of ``ids`` does each text (``topic, partition, offset, text``) name?

    The longest run of id characters in an id is a whole run of any text that names the id, so
    texts and ids meet in a plain join on runs. Most ids are a single run, which settles it;
    ids with other characters are looked for in the texts that the join leaves.
    """
    longest = F.array_max(F.transform(_pieces(F.col("sync_id")), lambda p: F.struct(F.length(p), p.alias("piece"))))["piece"]
    keyed = ids.where("sync_id <> ''").select("sync_id", longest.alias("piece"))
    met = texts.select(*RECORD, F.explode(_pieces(F.col("text"))).alias("piece")).join(keyed, "piece")
    whole = F.col("sync_id").rlike(f"^{ID_CHARS}+$")
    quoted = F.concat(F.lit(rf"(?<!{ID_CHARS})\Q"), F.replace(F.col("sync_id"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(rf"\E(?!{ID_CHARS})"))
    searched = met.where(~whole).join(texts, RECORD).where(F.regexp_like("text", quoted))
    return met.where(whole).select(*RECORD, "sync_id").unionByName(searched.select(*RECORD, "sync_id"))


def quarantined(t: AckTables) -> DataFrame:
    """Each unusable record once, as first delivered, with ``reason``."""
    first = t.decoded_records.groupBy(*RECORD).agg(F.min(F.struct("arrival_ms", "status")).alias("first"))
    unusable = first.where(F.col("first.status") != OK).select(*RECORD, "first.arrival_ms", F.col("first.status").alias("reason"))
    return t.records.join(unusable, [*RECORD, "arrival_ms"]).dropDuplicates(RECORD)


def recover_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Repair the records that name exactly one logged request, and report on all unusable ones.

    Writes under ``out_dir``, which must not exist yet: ``ack_records.parquet``, the repaired records as the
    ack job reads them, and ``ack_quarantine.parquet``, the others with their reason and unchanged payload.
    """
    t = ack_tables(spark, data_dir)
    records = quarantined(t).checkpoint()
    texts = records.where("value is not null").select(*RECORD, F.col("value").cast("string").alias("text"))
    named = named_requests(texts, t.chosen.select("sync_id")).groupBy(*RECORD).agg(
        F.count(F.lit(1)).alias("named"), F.min("sync_id").alias("one"))
    judged = (records.join(named, RECORD, "left").withColumn("named", F.coalesce("named", F.lit(0).cast("long")))
              .withColumn("req_id", F.when(F.col("named") == 1, F.col("one"))).drop("one").checkpoint())
    payload = F.to_json(F.struct("req_id")).cast("binary")
    (judged.where("req_id is not null").withColumn("value", payload).select(*t.records.columns)
     .write.parquet(f"{out_dir.rstrip('/')}/ack_records.parquet"))
    judged.where("req_id is null").select(*t.records.columns, "reason").write.parquet(f"{out_dir.rstrip('/')}/ack_quarantine.parquet")
    done = acknowledged_changes(t.acked_ids, t.chosen).select(F.col("sync_id").alias("req_id"))
    repairable = t.chosen.where("udt is not null").select(F.col("sync_id").alias("req_id")).join(done, "req_id", "left_anti")
    return judged.join(repairable.withColumn("new", F.lit(True)), "req_id", "left").select(
        *RECORD, "arrival_ms", "reason", "named", "req_id", F.coalesce("new", F.lit(False)).alias("newly_acknowledged"))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which unusable ack records can be repaired, and which requests would that acknowledge?"""
    return recover_quarantine(spark, data_dir, scratch_path(spark, "recovered"))

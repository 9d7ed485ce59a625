"""Loading the ack topic into a reporting table: every usable record once, typed, with machine, site and local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.functions.clock import clock_text, instant_in_zone, message_timestamp, zone_is_valid
from ackrelay.functions.payload import DUAL_SPELLED_FIELDS, JSON_OPTIONS, OK, last_member, scalar_text
from ackrelay.operators.decode import decode_acks
from ackrelay.plans.derived import ack_tables
from ackrelay.session import scratch_path
from ackrelay.streaming.keyed_table import KeyedTable
from ackrelay.streaming.state_tables import by_offset

RECORD = ["topic", "partition", "offset"]
HISTORY_SCHEMA = ("topic string, partition int, offset long, arrival_ms long, req_id string, structure_id string, source_id string, "
                  "license_id string, expiry_date string, key string, device_ms long, timestamp_type string, "
                  "shift_terminal_time timestamp, duration string, machine_id long, site_code string, local_arrival string")


def first_deliveries(records: DataFrame) -> DataFrame:
    """Each record once, with the key and payload of its earliest delivery."""
    return (records.groupBy(*RECORD)
            .agg(F.min_by(F.struct("key", "value"), "arrival_ms").alias("content"), F.min("arrival_ms").alias("arrival_ms"))
            .select(*RECORD, "arrival_ms", "content.*"))


def typed_messages(records: DataFrame) -> DataFrame:
    """Decode records with all fields of the ack message; ``status`` is as in :func:`decode_acks`.

    ``device_ms`` is 0 where the device sent no time. Other values that do not fit a field give null.
    """
    payload = F.col("value").cast("string")
    found = (decode_acks(records, keep=("topic", "value"))
             .withColumn("entries", F.map_entries(F.from_json(payload, "map<string,variant>", JSON_OPTIONS))))
    members = {name: last_member(F.col("entries"), name) for name in ("timestamp", "timestampType", "shiftTerminalTime", "duration")}
    texts = {name: scalar_text(value, payload, name) for name, value in members.items()}
    sent, sent_text = members["timestamp"], texts["timestamp"]
    return found.select(
        *RECORD, "arrival_ms", "status", *DUAL_SPELLED_FIELDS, "key",
        F.when(sent.isNull() | F.is_variant_null(sent) | (sent_text == ""), F.lit(0).cast("long"))
        .when(sent_text.rlike(r"^-?[0-9]+\z"), sent_text.try_cast("long")).alias("device_ms"),
        texts["timestampType"].alias("timestamp_type"), message_timestamp(texts["shiftTerminalTime"]).alias("shift_terminal_time"),
        texts["duration"].alias("duration"))


def with_machines(messages: DataFrame, chosen: DataFrame, machines: DataFrame) -> DataFrame:
    """Add the machine of each message's request, its site and the arrival on the machine's clock."""
    requests = chosen.select(F.col("sync_id").alias("req_id"), F.coalesce("machine_id", F.lit(0).cast("long")).alias("machine_id"))
    places = machines.dropDuplicates(["machine_id"]).select(
        "machine_id", "site_code", F.when(zone_is_valid(F.col("zone")), F.col("zone")).alias("zone"))
    return (messages.join(requests, "req_id", "left").join(places, "machine_id", "left")
            .withColumn("local_arrival", clock_text(instant_in_zone(F.col("arrival_ms"), F.col("zone")))).drop("zone"))


def add_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Of each record the earliest delivery stays, the newly loaded one if both are equal, and only if it is usable."""
    content = [c for c in new.columns if c not in RECORD]
    both = (old.withColumns({"status": F.lit(OK), "loads_ago": F.lit(1)})
            .unionByName(new.withColumn("loads_ago", F.lit(0))))
    return (both.groupBy(*RECORD).agg(F.min_by(F.struct(*content), F.struct("arrival_ms", "loads_ago")).alias("content"))
            .select(*RECORD, "content.*").where(F.col("status") == OK))


def load_history(spark: SparkSession, data_dir: str, table_dir: str) -> KeyedTable:
    """Load all records into the reporting table under ``table_dir``, which is made if there is none.

    Loading the same records again adds none twice; it brings machine, site and local time up to date.
    """
    t = ack_tables(spark, data_dir)
    loaded = with_machines(typed_messages(first_deliveries(t.records)), t.chosen, t.machines).checkpoint()
    table = KeyedTable(spark, table_dir, HISTORY_SCHEMA, by_offset())
    table.update(max(table.versions(), default=-1) + 1, loaded, add_records)
    return table


def ack_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable ack record once, with all message fields typed and its machine, site and local time."""
    return load_history(spark, data_dir, scratch_path(spark, "ack-history")).rows()

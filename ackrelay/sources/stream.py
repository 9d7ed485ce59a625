"""Streaming readers for the ack topic: Kafka in production, Parquet files offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ackrelay.schemas import ACK_RECORD_SCHEMA

# Required settings of a live ack job, checked before the query starts.
REQUIRED_KAFKA_SETTINGS = ("kafka.bootstrap.servers", "subscribe")


def kafka_options(bootstrap_servers: str, topic: str, security: dict | None = None,
                  max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> dict:
    """Reader options for the ack topic: start at the checkpointed position, else the earliest.

    ``security`` carries ``kafka.*`` client settings such as SASL and TLS. Offsets
    are tracked in the query checkpoint, not committed to the consumer group. A job whose
    offsets were deleted before it read them fails, unless ``fail_on_data_loss`` is off.
    """
    options = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
               "startingOffsets": "earliest", "failOnDataLoss": str(fail_on_data_loss).lower()}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    for key, value in (security or {}).items():
        options[key if key.startswith("kafka.") else f"kafka.{key}"] = value
    return options


def validate_kafka_options(options: dict, lock_type) -> None:
    """Fail before start when a required setting is missing."""
    missing = [k for k in REQUIRED_KAFKA_SETTINGS if not options.get(k)]
    if lock_type is None:
        missing.append("lock_type")
    if missing:
        raise ValueError(f"missing required ack job settings: {', '.join(missing)}")


def read_ack_stream_kafka(spark: SparkSession, options: dict) -> DataFrame:
    """The ack topic as a stream with the raw record columns; arrival_ms is the read time."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        "key", "value", "topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
        F.col("timestampType").alias("timestamp_type"),
        F.unix_millis(F.current_timestamp()).alias("arrival_ms"))


def read_ack_stream_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                          schema: StructType = ACK_RECORD_SCHEMA) -> DataFrame:
    """Raw ack records landed as Parquet (the same columns as the topic), or rows of another ``schema``, read as a stream.

    ``path`` is a folder of Parquet files or a single Parquet file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # The file source treats a plain path as a folder; a one-name glob reads just the file.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)

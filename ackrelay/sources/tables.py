"""Batch readers for the job's tables, stored as Parquet under one folder.

Each reader applies the fixed schema's column names and types with a select, so
Catalyst can prune columns and push filters down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.schemas import (
    ACK_RECORD_SCHEMA,
    MACHINES_SCHEMA,
    SYNC_LOG_SCHEMA,
    TERMINAL_TIMES_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_ack_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records: key, value, topic, partition, offset, record_ts, timestamp_type, arrival_ms."""
    return _read(spark, table_path(data_dir, "ack_records"), ACK_RECORD_SCHEMA)


def read_sync_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log the acks refer to, one row per logged request (ids may repeat)."""
    return _read(spark, table_path(data_dir, "sync_log"), SYNC_LOG_SCHEMA)


def read_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The machine table whose lock state lock requests set."""
    return _read(spark, table_path(data_dir, "machines"), MACHINES_SCHEMA)


def read_terminal_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device terminal times for zone conversion."""
    return _read(spark, table_path(data_dir, "terminal_times"), TERMINAL_TIMES_SCHEMA)


# Per-dialect expression giving a non-negative integer hash of the sync_id column.
_ID_HASH = {
    "postgresql": "abs(hashtext(sync_id)::bigint)",
    "mysql": "crc32(sync_id)",
}


def sync_log_partition_predicates(dialect: str, partitions: int) -> list[str]:
    """WHERE clauses that split the log into ``partitions`` disjoint slices by a hash of sync_id.

    Rows with a null sync_id fall into the first slice, so every row is read once.
    """
    if dialect not in _ID_HASH:
        raise ValueError(f"unsupported dialect {dialect!r}")
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    slices = [f"{_ID_HASH[dialect]} % {partitions} = {i}" for i in range(partitions)]
    slices[0] = f"({slices[0]} OR sync_id IS NULL)"
    return slices


def read_sync_log_jdbc(spark: SparkSession, url: str, table: str, dialect: str, partitions: int,
                       properties: dict | None = None) -> DataFrame:
    """The sync log read over JDBC in parallel slices, with the fixed schema.

    Each of ``partitions`` tasks reads one hash slice of sync_id; Spark pushes the
    column projection and literal filters (such as ``isin`` on sync_id) into every
    slice's query.
    """
    df = spark.read.jdbc(url, table, predicates=sync_log_partition_predicates(dialect, partitions),
                         properties={k: str(v) for k, v in (properties or {}).items()})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SYNC_LOG_SCHEMA.fields])

"""Applying the ack job's change sets to the sync log and machine tables in external databases.

Spark's JDBC writer can insert but not update, and both tables are update-only. So
each micro-batch writes its change set to a staging table with ``write.jdbc`` (one
bulk insert per partition) and then runs one set-based UPDATE that joins the
target to the staging table: one statement per batch and table instead of one
round trip per ack. The log is written first, then the locks, each in its own
transaction, because the two tables live in different databases. A failure fails
the micro-batch, which Spark reruns from its checkpoint; both updates set values
rather than increment them, so a rerun repairs a half-applied batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.operators.lookup import chosen_rows_for, lookup_requests
from ackrelay.operators.updates import KIND_ACK, KIND_EXPIRED, acknowledged_changes, final_lock_writes, lock_writes
from ackrelay.settings import AckSettings

POSTGRESQL = "postgresql"
MYSQL = "mysql"


@dataclass(frozen=True)
class JdbcTarget:
    """One table in one database: connection URL, table name, dialect and driver properties."""

    url: str
    table: str
    dialect: str
    properties: dict = field(default_factory=dict)

    @property
    def staging_table(self) -> str:
        return f"{self.table}_ack_staging"


def log_update_sql(dialect: str, target: str, staging: str) -> str:
    """Mark every log row of a staged request acknowledged with its staged duration text."""
    if dialect == POSTGRESQL:
        return (f"UPDATE {target} AS t SET status = 1, duration = s.duration::interval "
                f"FROM {staging} AS s WHERE t.sync_id = s.sync_id")
    if dialect == MYSQL:
        return (f"UPDATE {target} AS t JOIN {staging} AS s ON t.sync_id = s.sync_id "
                f"SET t.status = 1, t.duration = s.duration")
    raise ValueError(f"unsupported dialect {dialect!r}")


def lock_update_sql(dialect: str, target: str, staging: str) -> str:
    """Set each staged machine's lock value; machines absent from the target are untouched."""
    if dialect == POSTGRESQL:
        return (f"UPDATE {target} AS t SET is_lock = s.is_lock "
                f"FROM {staging} AS s WHERE t.machine_id = s.machine_id")
    if dialect == MYSQL:
        return (f"UPDATE {target} AS t JOIN {staging} AS s ON t.machine_id = s.machine_id "
                f"SET t.is_lock = s.is_lock")
    raise ValueError(f"unsupported dialect {dialect!r}")


def _stage_and_update(spark: SparkSession, changes: DataFrame, target: JdbcTarget, statement: str) -> int:
    """Overwrite the staging table with ``changes``, then run ``statement`` in one transaction."""
    props = {key: str(value) for key, value in target.properties.items()}
    changes.write.jdbc(target.url, target.staging_table, mode="overwrite", properties=props)
    jvm = spark.sparkContext._jvm
    java_props = jvm.java.util.Properties()
    for key, value in props.items():
        java_props.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(target.url, java_props)
    try:
        connection.setAutoCommit(False)
        statement_handle = connection.createStatement()
        try:
            updated = statement_handle.executeUpdate(statement)
        finally:
            statement_handle.close()
        connection.commit()
        return updated
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def database_batch_writer(spark: SparkSession, sync_log: DataFrame | Callable[[], DataFrame],
                          log_target: JdbcTarget, machines_target: JdbcTarget, settings: AckSettings):
    """A ``foreachBatch`` function applying one batch of ack and expiry events to both databases.

    ``sync_log`` is a DataFrame (re-evaluated by every batch) or a function that
    builds one; either way each batch reads the current log, so a request logged
    after its first ack is found by its expiry replay.
    """
    settings = settings.validate()

    def write(events: DataFrame, batch_id: int) -> None:
        kinds = [KIND_ACK, KIND_EXPIRED] if settings.replay_expired else [KIND_ACK]
        applied = events.where(F.col("kind").isin(*kinds)).persist()
        try:
            log = sync_log() if callable(sync_log) else sync_log
            chosen = chosen_rows_for(log, applied)
            log_changes = acknowledged_changes(applied.select("req_id").distinct(), chosen)
            _stage_and_update(spark, log_changes.select("sync_id", "duration"), log_target,
                              log_update_sql(log_target.dialect, log_target.table, log_target.staging_table))
            locks = final_lock_writes(lock_writes(lookup_requests(applied, chosen), settings.lock_type))
            _stage_and_update(spark, locks.select("machine_id", "is_lock"), machines_target,
                              lock_update_sql(machines_target.dialect, machines_target.table,
                                              machines_target.staging_table))
        finally:
            applied.unpersist()

    return write

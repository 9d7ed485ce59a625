"""Statements of the database sink: set-based, update-only, one per table and batch."""

from __future__ import annotations

import pytest

from ackrelay.streaming.database_sink import MYSQL, POSTGRESQL, JdbcTarget, lock_update_sql, log_update_sql


def test_postgresql_log_update_casts_the_duration_text():
    sql = log_update_sql(POSTGRESQL, "ops.sync_log", "stage")
    assert sql == ("UPDATE ops.sync_log AS t SET status = 1, duration = s.duration::interval "
                   "FROM stage AS s WHERE t.sync_id = s.sync_id")


def test_mysql_lock_update_joins_the_staging_table():
    sql = lock_update_sql(MYSQL, "machines", "stage")
    assert sql == "UPDATE machines AS t JOIN stage AS s ON t.machine_id = s.machine_id SET t.is_lock = s.is_lock"


@pytest.mark.parametrize("build", [log_update_sql, lock_update_sql])
@pytest.mark.parametrize("dialect", [POSTGRESQL, MYSQL])
def test_statements_only_update(build, dialect):
    sql = build(dialect, "target", "stage").upper()
    assert sql.startswith("UPDATE ") and "INSERT" not in sql and "DELETE" not in sql


def test_unknown_dialect_is_refused():
    with pytest.raises(ValueError):
        log_update_sql("oracle", "t", "s")


def test_staging_table_sits_beside_its_target():
    assert JdbcTarget("jdbc:mysql://db/fleet", "machines", MYSQL).staging_table == "machines_ack_staging"


def test_the_live_job_checks_its_settings_before_start():
    from ackrelay.settings import AckSettings
    from ackrelay.streaming.deploy import validate_job

    good = {"kafka.bootstrap.servers": "broker:9093", "subscribe": "acks"}
    assert validate_job(good, AckSettings(), "/shared/ack-job", "processing").lock_type == 4
    with pytest.raises(ValueError, match="subscribe"):
        validate_job({"kafka.bootstrap.servers": "broker:9093"}, AckSettings(), "/shared/ack-job", "processing")
    with pytest.raises(ValueError, match="lock_type"):
        validate_job(good, None, "/shared/ack-job", "processing")
    with pytest.raises(ValueError, match="checkpoint_root"):
        validate_job(good, AckSettings(), "", "processing")
    with pytest.raises(ValueError, match="clock"):
        validate_job(good, AckSettings(), "/shared/ack-job", "sundial")


def test_jdbc_log_slices_are_disjoint_and_cover_null_ids():
    from ackrelay.sources.tables import sync_log_partition_predicates

    slices = sync_log_partition_predicates("postgresql", 3)
    assert slices == ["(abs(hashtext(sync_id)::bigint) % 3 = 0 OR sync_id IS NULL)",
                      "abs(hashtext(sync_id)::bigint) % 3 = 1", "abs(hashtext(sync_id)::bigint) % 3 = 2"]
    assert sync_log_partition_predicates("mysql", 1) == ["(crc32(sync_id) % 1 = 0 OR sync_id IS NULL)"]
    with pytest.raises(ValueError):
        sync_log_partition_predicates("mysql", 0)

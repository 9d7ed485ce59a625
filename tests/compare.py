"""Helpers to compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ("ack_records", "sync_log", "machines", "terminal_times")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, bool):
        return value
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], expected: list[tuple], label: str = "") -> None:
    g, e = collections.Counter(got), collections.Counter(expected)
    if g != e:
        extra = list((g - e).elements())[:5]
        missing = list((e - g).elements())[:5]
        raise AssertionError(f"{label}: {len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")

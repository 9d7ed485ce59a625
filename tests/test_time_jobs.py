"""Device time jobs: hand cases from the rules, and whole tables against a row-by-row restatement."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ackrelay.functions.clock import LOCAL_TIME_PATTERN, lenient_timestamp, zone_is_valid
from ackrelay.functions.offsets import offset_seconds
from ackrelay.plans import time_jobs
from tests import time_reference as ref
from tests.compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

OFFSET_CASES = [
    ("UTC+05:30", 19800, 19800), ("UTC-03:30", -12600, -12600), ("UTC+5:30", 19800, 19800),
    ("+05:30", -19800, 19800), ("GMT+05:30", -19800, 19800), ("utc+05:30", -19800, 19800),
    (" UTC+05:30", -19800, 19800), ("UTC", None, None), ("UTC+05", None, None), ("UTC+19:00", None, None),
    ("", None, None), (None, None, None), ("UTC+18:00", 64800, 64800), ("UTC+05:30:99", 19800, 19800),
    ("UTC+-05:30", None, None), ("UTC+٠٥:30", None, None),
]


def test_offset_seconds_hand_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in OFFSET_CASES], "t string")
    got = df.select("t", offset_seconds(F.col("t")).alias("dev"),
                    offset_seconds(F.col("t"), iso_sign=True).alias("iso")).collect()
    assert [(r.t, r.dev, r.iso) for r in got] == OFFSET_CASES


LOCAL_CASES = [
    ("2024-12-17 03:00:00", "2024-12-17 03:00:00"),
    ("2024-12-17 22:00:00.123456", "2024-12-17 22:00:00.123456"),
    ("2024-12-17 22:00:00.123", "2024-12-17 22:00:00.123000"),
    ("2024-12-17 03:00:00.1", None),
    ("2026-02-30 10:00:00", "2026-02-28 10:00:00"),
    ("2024-02-31 10:00:00", "2024-02-29 10:00:00"),
    ("2026-03-05 24:00:00", "2026-03-06 00:00:00"),
    ("2026-03-31 24:00:00.000", "2026-04-01 00:00:00"),
    ("2026-03-05 24:00:01", None), ("2026-03-05 24:00:00.001", None),
    ("2026-13-05 10:00:00", None), ("2026-03-32 10:00:00", None), ("2026-03-00 10:00:00", None),
    ("2026-03-05 10:60:00", None), ("2026/03/05 10:00:00", None), (" 2026-03-05 10:00:00", None),
    ("", None), (None, None),
]


def test_lenient_local_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in LOCAL_CASES], "t string")
    got = df.select(F.date_format(lenient_timestamp(F.col("t"), LOCAL_TIME_PATTERN),
                                  "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("v")).collect()
    expected = [e if e is None or "." in e else e + ".000000" for _, e in LOCAL_CASES]
    assert [r.v for r in got] == expected


ZONE_CASES = [("Asia/Kolkata", True), ("UTC+05:30", True), ("+05:30", True), ("Z", True), ("UTC", True),
              ("GMT", True), ("UT", True), ("+5", True), ("-0530", True), ("+05:30:15", True),
              ("UTC+18:00", True), ("UTC+18:01", False), ("IST", False), ("+5:30", False),
              ("Mars/Olympus", False), ("asia/kolkata", False), (" Asia/Kolkata", False), (None, False)]


def test_zone_validation(spark):
    df = spark.createDataFrame([(z,) for z, _ in ZONE_CASES], "z string")
    got = df.select(zone_is_valid(F.col("z")).alias("ok")).collect()
    assert [r.ok for r in got] == [ok for _, ok in ZONE_CASES]


def _rows(root, folder):
    return pq.read_table(f"{root}/{folder}/terminal_times.parquet").to_pylist()


def _fmt(ts, layout):
    return None if ts is None else ts.strftime(layout)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_jobs_match_row_rules(spark, root, folder):
    data_dir = f"{root}/{folder}"
    rows = _rows(root, folder)
    expected = {
        "utc_offset_seconds": [(r["id"], r["utc_offset"], ref.offset_s(r["utc_offset"])) for r in rows],
        "utc_offset_seconds_iso": [(r["id"], r["utc_offset"], ref.offset_s(r["utc_offset"], iso=True))
                                   for r in rows],
        "terminal_time_to_utc": [
            (r["id"], None if (u := ref.to_utc(r["local_time"], r["utc_offset"])) is None
             else u.strftime("%Y-%m-%d %H:%M:%S.") + f"{u.microsecond // 1000:03d}") for r in rows],
        "terminal_date_utc": [(r["id"], _fmt(ref.to_utc(r["local_time"], r["utc_offset"]), "%Y-%m-%d"))
                              for r in rows],
        "terminal_time_checked": [
            (r["id"], r["local_time"] if ref.to_utc(r["local_time"], r["utc_offset"]) else None) for r in rows],
        "utc_to_local_time": [(r["id"], ref.to_local(r["utc_time"], r["zone"])) for r in rows],
    }
    for name, want in expected.items():
        got = spark_rows(getattr(time_jobs, name)(spark, data_dir))
        assert_same_rows(got, want, f"{name}@{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejects_and_daily_counts(spark, root, folder):
    data_dir = f"{root}/{folder}"
    rows = _rows(root, folder)
    rejects, daily = [], {}
    for r in rows:
        flags = (ref.parse(r["local_time"], ref.LOCAL, 8) is None, ref.offset_s(r["utc_offset"]) is None,
                 ref.parse(r["utc_time"], ref.UTC, 7) is None, not ref.zone_ok(r["zone"]))
        if any(flags):
            rejects.append((r["id"], r["machine_id"], *flags))
        utc = ref.to_utc(r["local_time"], r["utc_offset"])
        if utc is not None:
            key = (r["machine_id"], utc.strftime("%Y-%m-%d"))
            daily[key] = daily.get(key, 0) + 1
    assert_same_rows(spark_rows(time_jobs.terminal_time_rejects(spark, data_dir)), rejects, "rejects")
    assert_same_rows(spark_rows(time_jobs.terminal_times_daily(spark, data_dir)),
                     [(m, d, n) for (m, d), n in daily.items()], "daily")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_machine_offsets_follow_the_offset_rule(spark, root, folder):
    machines = pq.read_table(f"{root}/{folder}/machines.parquet").to_pylist()
    want = {(m["machine_id"], m["utc_offset"], ref.offset_s(m["utc_offset"])) for m in machines}
    got = spark_rows(time_jobs.machine_offset_seconds(spark, f"{root}/{folder}"))
    assert len(got) == len({m["machine_id"] for m in machines})
    assert set(got) == want


def test_duration_text_to_interval(spark):
    import datetime as dt

    from ackrelay.functions.durations import duration_interval
    df = spark.createDataFrame([("00:00:01",), ("01:01:01",), ("100:00:00",), (None,)], "d string")
    got = [r.i for r in df.select(duration_interval(F.col("d")).alias("i")).collect()]
    assert got == [dt.timedelta(seconds=1), dt.timedelta(seconds=3661), dt.timedelta(days=4, hours=4), None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_intervals_equal_elapsed_seconds(spark, root, folder):
    from ackrelay.plans import sync_jobs
    data_dir = f"{root}/{folder}"
    seconds = {r.sync_id: r.duration_s for r in _acknowledged_seconds(spark, data_dir)}
    got = sync_jobs.duration_intervals(spark, data_dir).collect()
    assert len(got) == len(seconds)
    assert all(r.duration_interval.total_seconds() == seconds[r.sync_id] for r in got)


def _acknowledged_seconds(spark, data_dir):
    from ackrelay.operators.updates import acknowledged_changes
    from ackrelay.plans.derived import ack_tables
    t = ack_tables(spark, data_dir)
    return acknowledged_changes(t.acked_ids, t.chosen).select("sync_id", "duration_s").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["utc_offset_seconds", "utc_offset_seconds_iso", "machine_offset_seconds",
                                  "terminal_time_to_utc", "terminal_date_utc", "terminal_time_checked",
                                  "terminal_times_daily", "terminal_time_rejects"])
def test_time_jobs_match_duckdb(spark, root, folder, name):
    from tests.compare import duck, duck_rows
    data_dir = f"{root}/{folder}"
    want = duck_rows(duck(data_dir), getattr(time_jobs, f"{name.upper()}_SQL"))
    assert_same_rows(spark_rows(getattr(time_jobs, name)(spark, data_dir)), want, f"{name}@{folder}")


def test_offset_sql_hand_cases():
    import duckdb
    con = duckdb.connect()
    con.execute("CREATE TABLE terminal_times AS SELECT * FROM (VALUES "
                + ", ".join(f"({i}, {'NULL' if t is None else repr(t)})" for i, (t, _, _) in enumerate(OFFSET_CASES))
                + ") v(id, utc_offset)")
    device = dict(con.execute(time_jobs.UTC_OFFSET_SECONDS_SQL.replace("utc_offset, ", "", 1)).fetchall())
    iso = dict(con.execute(time_jobs.UTC_OFFSET_SECONDS_ISO_SQL.replace("utc_offset, ", "", 1)).fetchall())
    assert [(t, device[i], iso[i]) for i, (t, _, _) in enumerate(OFFSET_CASES)] == OFFSET_CASES

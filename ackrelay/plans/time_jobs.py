"""Device time jobs: offsets to seconds, local terminal times to UTC, UTC to zone-local text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ackrelay.functions.clock import (
    LOCAL_TIME_PATTERN,
    OFFSET_ZONE_PATTERN,
    UTC_TIME_PATTERN,
    clock_text,
    UTC_ZONE_IDS,
    lenient_timestamp,
    region_zone_ids,
    zone_is_valid,
)
from ackrelay.functions.offsets import offset_seconds
from ackrelay.sources import read_machines, read_terminal_times


def _utc_of_local(times: DataFrame) -> DataFrame:
    """Add local_ts (parsed local_time), offset_s (device sign rule) and utc_ts."""
    return (times
            .withColumn("local_ts", lenient_timestamp(F.col("local_time"), LOCAL_TIME_PATTERN))
            .withColumn("offset_s", offset_seconds(F.col("utc_offset")))
            .withColumn("utc_ts", F.when(F.col("offset_s").isNotNull(),
                                         F.timestamp_add("SECOND", -F.col("offset_s"), F.col("local_ts")))))


def utc_offset_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset strings to signed seconds; positive only after exactly 'UTC+'."""
    return read_terminal_times(spark, data_dir).select(
        "id", "utc_offset", offset_seconds(F.col("utc_offset")).alias("offset_s"))


def utc_offset_seconds_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset strings to signed seconds; the first '+' or '-' gives the sign."""
    return read_terminal_times(spark, data_dir).select(
        "id", "utc_offset", offset_seconds(F.col("utc_offset"), iso_sign=True).alias("offset_s"))


def terminal_time_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local terminal times to UTC 'yyyy-MM-dd HH:mm:ss.SSS' using each row's offset."""
    return _utc_of_local(read_terminal_times(spark, data_dir)).select(
        "id", clock_text(F.col("utc_ts"), 3).alias("utc_time_ms"))


def terminal_date_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC calendar date of each local terminal time."""
    return _utc_of_local(read_terminal_times(spark, data_dir)).select(
        "id", F.to_date("utc_ts").cast("string").alias("utc_date"))


def terminal_time_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local times passed through unchanged where both the time and its offset are valid."""
    return _utc_of_local(read_terminal_times(spark, data_dir)).select(
        "id", F.when(F.col("utc_ts").isNotNull(), F.col("local_time")).alias("local_time_checked"))


def _local_of_utc(times: DataFrame) -> DataFrame:
    """Add utc_in_ts (parsed utc_time), zone_ok and zone_ts (that instant in the row's zone)."""
    valid_zone = zone_is_valid(F.col("zone"))
    with_utc = (times.withColumn("utc_in_ts", lenient_timestamp(F.col("utc_time"), UTC_TIME_PATTERN))
                .withColumn("zone_ok", valid_zone))
    return with_utc.withColumn(
        "zone_ts", F.convert_timezone(F.lit("UTC"), F.when(F.col("zone_ok"), F.col("zone")), F.col("utc_in_ts")))


def utc_to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC times rendered in each row's zone as 'yyyy-MM-dd HH:mm:ss'."""
    return _local_of_utc(read_terminal_times(spark, data_dir)).select(
        "id", clock_text(F.col("zone_ts")).alias("local_text"))


def terminal_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal-time rows a conversion rejects, flagging the input at fault."""
    rows = _local_of_utc(_utc_of_local(read_terminal_times(spark, data_dir)))
    flags = rows.select(
        "id", "machine_id",
        F.col("local_ts").isNull().alias("bad_local_time"),
        F.col("offset_s").isNull().alias("bad_offset"),
        F.col("utc_in_ts").isNull().alias("bad_utc_time"),
        (~F.col("zone_ok")).alias("bad_zone"))
    return flags.where("bad_local_time OR bad_offset OR bad_utc_time OR bad_zone")


def terminal_times_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terminal times per machine and UTC day, rejected rows left out."""
    dated = _utc_of_local(read_terminal_times(spark, data_dir)).select(
        "machine_id", F.to_date("utc_ts").cast("string").alias("utc_date"))
    return (dated.where(F.col("utc_date").isNotNull())
            .groupBy("machine_id", "utc_date").agg(F.count(F.lit(1)).alias("records")))


def machine_offset_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's configured offset in signed seconds (device sign rule), null if unusable."""
    machines = read_machines(spark, data_dir).dropDuplicates(["machine_id"])
    return machines.select("machine_id", "utc_offset", offset_seconds(F.col("utc_offset")).alias("offset_s"))


def machine_time_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which machines send an offset that contradicts their time zone, and by how much does it shift their times?

    Every local time is converted by the row's offset and by the machine's zone. Where a zone skips or
    repeats a local time, the offset before the change counts.
    """
    machines = read_machines(spark, data_dir).dropDuplicates(["machine_id"]).select("machine_id", "zone")
    times = _utc_of_local(read_terminal_times(spark, data_dir)).select("machine_id", "local_ts", "utc_ts")
    by_zone = F.convert_timezone(F.col("zone"), F.lit("UTC"), F.col("local_ts"))
    shift = (F.col("utc_ts") - by_zone).cast("interval second").cast("long")
    shifts = (times.join(machines.where(zone_is_valid(F.col("zone"))), "machine_id")
              .groupBy("machine_id", shift.alias("shift_s")).agg(F.count(F.lit(1)).alias("records")))
    # As few rows for each machine as it has different shifts; rejected times have none.
    compared = F.sum(F.when(F.col("shift_s").isNotNull(), F.col("records"))).over(Window.partitionBy("machine_id"))
    return shifts.withColumn("compared", compared).where("shift_s <> 0")


# DuckDB restatements of the offset jobs above, used to check them.
def _offset_sql(column: str, iso_sign: bool) -> str:
    parts = f"regexp_split_to_array({column}, '[+\\-:]')"
    hours, minutes = f"{parts}[2]", f"{parts}[3]"
    total = f"(TRY_CAST({hours} AS HUGEINT) * 3600 + TRY_CAST({minutes} AS HUGEINT) * 60)"
    positive = (f"regexp_extract({column}, '[+-]') = '+'" if iso_sign else f"starts_with({column}, 'UTC+')")
    return (f"CASE WHEN regexp_full_match(coalesce({hours}, ''), '[0-9]+') "
            f"AND regexp_full_match(coalesce({minutes}, ''), '[0-9]+') AND {total} <= 64800 "
            f"THEN CAST(CASE WHEN {positive} THEN {total} ELSE -{total} END AS INTEGER) END")


UTC_OFFSET_SECONDS_SQL = f"SELECT id, utc_offset, {_offset_sql('utc_offset', False)} AS offset_s FROM terminal_times"
UTC_OFFSET_SECONDS_ISO_SQL = f"SELECT id, utc_offset, {_offset_sql('utc_offset', True)} AS offset_s FROM terminal_times"
MACHINE_OFFSET_SECONDS_SQL = (f"SELECT machine_id, utc_offset, {_offset_sql('utc_offset', False)} AS offset_s "
                              "FROM (SELECT DISTINCT machine_id, utc_offset FROM machines)")


# local_utc: each terminal-time row with utc_ts, its local time shifted by the row's
# offset (device sign rule), or null when either input is rejected.
_LOCAL_GROUPS = "['y', 'mo', 'd', 'h', 'mi', 's', 'dot', 'frac']"
LOCAL_UTC_CTE = f"""
local_fields AS (
  SELECT *, regexp_extract(local_time, '{LOCAL_TIME_PATTERN}', {_LOCAL_GROUPS}) AS f,
         regexp_matches(local_time, '{LOCAL_TIME_PATTERN}') AS shaped,
         {_offset_sql('utc_offset', False)} AS offset_s
  FROM terminal_times),
local_values AS (
  SELECT *, TRY_CAST(f.y AS INT) AS y, TRY_CAST(f.mo AS INT) AS mo, TRY_CAST(f.d AS INT) AS d,
         TRY_CAST(f.h AS INT) AS h, TRY_CAST(f.mi AS INT) AS mi, TRY_CAST(f.s AS INT) AS s,
         CASE WHEN f.frac = '' THEN 0 ELSE TRY_CAST(rpad(f.frac, 6, '0') AS INT) END AS micros
  FROM local_fields),
local_parsed AS (
  SELECT *, CASE WHEN coalesce(shaped, false) AND y >= 1 AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
                      AND mi BETWEEN 0 AND 59 AND s BETWEEN 0 AND 59
                      AND (h BETWEEN 0 AND 23 OR (h = 24 AND mi = 0 AND s = 0 AND micros = 0))
            THEN CAST(make_date(y, mo, 1)
                      + to_days(least(d, day(last_day(make_date(y, mo, 1)))) - 1 + CASE WHEN h = 24 THEN 1 ELSE 0 END)
                      AS DATE)
                 + make_time(h % 24, mi, s + micros / 1000000.0) END AS local_ts
  FROM local_values),
local_utc AS (
  SELECT *, CASE WHEN offset_s IS NOT NULL THEN local_ts - to_seconds(offset_s) END AS utc_ts
  FROM local_parsed)"""

TERMINAL_TIME_TO_UTC_SQL = f"""WITH {LOCAL_UTC_CTE}
SELECT id, strftime(utc_ts, '%Y-%m-%d %H:%M:%S.%g') AS utc_time_ms FROM local_utc"""

TERMINAL_DATE_UTC_SQL = f"""WITH {LOCAL_UTC_CTE}
SELECT id, strftime(utc_ts, '%Y-%m-%d') AS utc_date FROM local_utc"""

TERMINAL_TIME_CHECKED_SQL = f"""WITH {LOCAL_UTC_CTE}
SELECT id, CASE WHEN utc_ts IS NOT NULL THEN local_time END AS local_time_checked FROM local_utc"""

TERMINAL_TIMES_DAILY_SQL = f"""WITH {LOCAL_UTC_CTE}
SELECT machine_id, strftime(utc_ts, '%Y-%m-%d') AS utc_date, count(*) AS records
FROM local_utc WHERE utc_ts IS NOT NULL GROUP BY ALL"""


def _zone_ok_sql(column: str) -> str:
    """Zone validity in DuckDB: the ids of :func:`zone_is_valid`, the region list from this process."""
    regions = ", ".join(f"'{zone}'" for zone in region_zone_ids())
    utc_ids = ", ".join(f"'{zone}'" for zone in UTC_ZONE_IDS)
    digits = f"replace(regexp_extract({column}, '{OFFSET_ZONE_PATTERN}', 2), ':', '')"
    hh = f"TRY_CAST(CASE WHEN length({digits}) <= 2 THEN {digits} ELSE substr({digits}, 1, 2) END AS INT)"
    mm = f"TRY_CAST(CASE WHEN length({digits}) >= 4 THEN substr({digits}, 3, 2) ELSE '0' END AS INT)"
    ss = f"TRY_CAST(CASE WHEN length({digits}) = 6 THEN substr({digits}, 5, 2) ELSE '0' END AS INT)"
    offset_ok = (f"(regexp_matches({column}, '{OFFSET_ZONE_PATTERN}') AND {hh} <= 18 AND {mm} <= 59 "
                 f"AND {ss} <= 59 AND {hh} * 3600 + {mm} * 60 + {ss} <= 64800)")
    return f"coalesce({column} IN ({utc_ids}) OR {column} IN ({regions}) OR {offset_ok}, false)"


def _utc_time_ok_sql(column: str) -> str:
    """Whether a UTC time text parses: exact layout and in-range fields, lenient calendar as for local times."""
    f = f"regexp_extract({column}, '{UTC_TIME_PATTERN}', ['y', 'mo', 'd', 'h', 'mi', 's', 'dot', 'frac'])"
    return (f"coalesce(regexp_matches({column}, '{UTC_TIME_PATTERN}') AND TRY_CAST({f}.y AS INT) >= 1 "
            f"AND TRY_CAST({f}.mo AS INT) BETWEEN 1 AND 12 AND TRY_CAST({f}.d AS INT) BETWEEN 1 AND 31 "
            f"AND TRY_CAST({f}.mi AS INT) BETWEEN 0 AND 59 AND TRY_CAST({f}.s AS INT) BETWEEN 0 AND 59 "
            f"AND (TRY_CAST({f}.h AS INT) BETWEEN 0 AND 23 OR (TRY_CAST({f}.h AS INT) = 24 "
            f"AND TRY_CAST({f}.mi AS INT) = 0 AND TRY_CAST({f}.s AS INT) = 0 AND {f}.frac = '0')), false)")


TERMINAL_TIME_REJECTS_SQL = f"""WITH {LOCAL_UTC_CTE},
flags AS (
  SELECT id, machine_id, local_ts IS NULL AS bad_local_time, offset_s IS NULL AS bad_offset,
         NOT {_utc_time_ok_sql('utc_time')} AS bad_utc_time, NOT {_zone_ok_sql('zone')} AS bad_zone
  FROM local_utc)
SELECT * FROM flags WHERE bad_local_time OR bad_offset OR bad_utc_time OR bad_zone"""

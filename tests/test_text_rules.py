"""Payload and clock texts that look right at a glance, with results written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ackrelay.functions.clock import LOCAL_TIME_PATTERN, clock_text, lenient_timestamp, region_zone_ids, zone_is_valid
from ackrelay.functions.offsets import offset_seconds
from ackrelay.operators.decode import decode_acks


@pytest.mark.parametrize(("payload", "status"), [
    ('{"req_id":"a","x":{"k":1,"k":2}}', "ok"),
    ('{"req_id":"a","x":NaN}', "malformed"),
    ('{"req_id":"a"} trailing', "malformed"),
    ('{"req_id":"a"} {}', "malformed"),
    ('{"req_id":"a"}} {}', "malformed"),
    ('{"req_id":"a"}] {}', "malformed"),
    ('{"req_id":"a"},{"req_id":"b"}', "malformed"),
    (' {"req_id":"a}","x":{"y":[1, 2.50 ]}} \n', "ok"),
])
def test_strict_json_with_repeated_unused_names(spark, payload, status):
    row = spark.createDataFrame([(None, payload.encode(), 0, 1, 5)], "key binary, value binary, partition int, offset long, arrival_ms long")
    assert decode_acks(row).first()["status"] == status


@pytest.mark.parametrize("number", ["1.50", "1.0", "1e3", "-7", "-0.10", "12345678901234567890123456789012345678901234"])
def test_numeric_ids_keep_their_text(spark, number):
    payload = f'{{"reqId":2.5, "req_id" : {number}, "x":{{"req_id":3.25}}}}'
    row = spark.createDataFrame([(None, payload.encode(), 0, 1, 5)], "key binary, value binary, partition int, offset long, arrival_ms long")
    assert decode_acks(row).first()["req_id"] == number


@pytest.mark.parametrize(("payload", "req_id"), [
    ('{"req_id":1.50,"x":{"req_id":1.5}}', "1.50"),
    ('{"x":[{"req_id":1.5}],"req_id":1.50}', "1.50"),
    ('{"req_id":-0}', "-0"),
    ('{"req_id":0}', "0"),
    ('{"req_id":"0"}', "0"),
    ('{"r\\u0065q_id":2.50}', "2.50"),
    ('{"a":"say \\"req_id\\": 2.5","req_id" : 2.50 ,"b":"7, \\\\"}', "2.50"),
    ('{"req_id":2.50,"reqId":"2.5"}', "2.5"),
])
def test_numbers_are_read_at_the_top_level(spark, payload, req_id):
    row = spark.createDataFrame([(None, payload.encode(), 0, 1, 5)], "key binary, value binary, partition int, offset long, arrival_ms long")
    assert decode_acks(row).first()["req_id"] == req_id


def test_a_final_newline_is_not_accepted(spark):
    row = spark.createDataFrame([("UTC+05:30\n", "2024-12-17 03:00:00\n", "+05:30\n")], "o string, t string, z string")
    found = row.select(offset_seconds(F.col("o")), lenient_timestamp(F.col("t"), LOCAL_TIME_PATTERN), zone_is_valid(F.col("z"))).first()
    assert tuple(found) == (None, None, False)


def test_every_accepted_region_converts(spark):
    zones = spark.createDataFrame([(z,) for z in region_zone_ids()], "z string")
    assert zones.select(F.expr("convert_timezone('UTC', z, timestamp_ntz'2026-03-08 02:30:00')").alias("t")).where("t is null").count() == 0


def test_clock_text_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamp = F.lit("2026-03-08 02:30:00.05").cast("timestamp_ntz")
        assert tuple(spark.range(1).select(clock_text(stamp), clock_text(stamp, 3)).first()) == (
            "2026-03-08 02:30:00", "2026-03-08 02:30:00.050")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Payloads that are decoded by their known members alone, against the full rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ackrelay.functions.payload import common_fields, decode_common_first, decode_payload
from ackrelay.operators.decode import allow_repeated_names

# Made-up payloads; most differ from a plain object in one way.
PAYLOADS = [
    '{"req_id":"a","licenseId":"L1","key":"k"}', ' {"req_id" : "a" , "x" : -15 } ', '{"req_id":"a","x":{"y":1}}', '{"req_id":"a"} x', '{"req_id":"a",}',
    '{"req_id":"a","reqId":"b"}', '{"reqId":"a","req_id":"b"}', '{"req_id":"a","reqId":null}', '{"req_id":"a","req_id":null}', '{"r\\u0065qId":"b","req_id":"a"}',
    '{"req_id":1.50}', '{"req_id":1e5}', '{"req_id":-0}', '{"req_id":0}', '{"req_id":12345678901234567890123456789012345678901234567890}', '{"req_id":true}',
    '{"req_id":"a","source_id":[1]}', '{"req_id":"a","source_id":"[1]"}', '{"req_id":"a","key":[1, 2.50]}', '{"req_id":"a","x":NaN}', '{"req_id":""}',
    "{'req_id':'a'}", '[{"req_id":"a"}]', '{"req_id":"a"', "{}", "null", "", None, "{" + ",".join(f'"m{i}":"x"' for i in range(20_000)) + ',"req_id":"a"}',
]


def test_common_fields_give_what_the_full_rules_give(spark):
    allow_repeated_names(spark)
    rows = spark.createDataFrame([(text,) for text in PAYLOADS], "text string").withColumn("found", common_fields(F.col("text")))
    decoded = rows.select("text", decode_common_first(F.col("text"), F.col("found")).alias("first"), decode_payload(F.col("text")).alias("full")).collect()
    assert len(decoded) == len(PAYLOADS)
    for row in decoded:
        assert row["first"] == row["full"], row["text"]


@pytest.mark.parametrize("text, req_id", [('{"req_id":"a","x":7}', "a"), ('{"reqId":"b","source_id":"s"}', "b")])
def test_plain_payloads_need_no_second_look(spark, text, req_id):
    """The members that were found are enough: the text itself is not parsed again."""
    other = spark.createDataFrame([(text,)], "text string").select("text", common_fields(F.lit(text.replace(req_id, "other"))).alias("found"))
    assert other.select(decode_common_first(F.col("text"), F.col("found"))["req_id"]).first()[0] == text.replace(req_id, "other").split('"')[3]

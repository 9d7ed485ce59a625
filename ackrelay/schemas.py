"""Fixed schemas of the ack job's tables and outputs (no inference anywhere)."""

from pyspark.sql import types as T

ACK_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("arrival_ms", T.LongType()),
])

SYNC_LOG_SCHEMA = T.StructType([
    T.StructField("sync_id", T.StringType()),
    T.StructField("trigger_type", T.IntegerType()),
    T.StructField("trigger_ref", T.IntegerType()),
    T.StructField("machine_id", T.LongType()),
    T.StructField("cdt", T.TimestampType()),
    T.StructField("udt", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("duration", T.StringType()),
])

MACHINES_SCHEMA = T.StructType([
    T.StructField("machine_id", T.LongType()),
    T.StructField("serial_no", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("is_lock", T.IntegerType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

TERMINAL_TIMES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("machine_id", T.LongType()),
    T.StructField("local_time", T.StringType()),
    T.StructField("utc_offset", T.StringType()),
    T.StructField("utc_time", T.StringType()),
    T.StructField("zone", T.StringType()),
])

# Decoded ack message: the payload fields plus the record's position and clock.
DECODED_ACK_COLUMNS = [
    "req_id", "structure_id", "source_id", "license_id", "expiry_date", "key",
    "partition", "offset", "arrival_ms", "status",
]

# One labelled event of the deduplication step.
ACK_EVENT_SCHEMA = T.StructType([
    T.StructField("req_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

"""Decoding raw topic records into ack messages and classifying unusable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.functions.payload import DUAL_SPELLED_FIELDS, OK, common_fields, decode_common_first


def allow_repeated_names(spark: SparkSession) -> None:
    """A name repeated inside an unused member must not make the whole payload malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _decoded(records: DataFrame, *keep: str) -> DataFrame:
    """Decode each payload into the struct column ``_d`` (see :func:`decode_payload`)."""
    allow_repeated_names(records.sparkSession)
    payload = F.col("value").cast("string")
    found = records.select(*keep, payload.alias("_payload"), common_fields(payload).alias("_found"))
    return found.select(*keep, decode_common_first(F.col("_payload"), F.col("_found")).alias("_d"))


def _keep_where(decoded: DataFrame, condition, columns: list) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``.

    Written as a generator rather than a filter: Catalyst pushes a filter below
    the projection that parses the payload and would then parse it twice; it does
    not push through a generator, so each payload is parsed exactly once.
    """
    return decoded.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def decode_acks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode every raw record, repeats kept.

    Output: req_id, structure_id, source_id, license_id, expiry_date, key,
    partition, offset, arrival_ms, status. status is 'ok', 'missing_id' (a JSON
    object without a usable req_id/reqId member) or 'malformed' (null, empty or
    invalid JSON, not an object, or a field holding an object or array). The
    payload fields are null unless status is 'ok'. key is the record key as UTF-8
    when present, else the payload's ``key`` member. Columns named in ``keep`` are
    passed through from the record after these.
    """
    ok = F.col("_d.status") == OK
    passed = [F.col(name).alias(f"_keep_{name}") for name in keep]
    return _decoded(records.select("*", *passed), "key", "partition", "offset", "arrival_ms",
                    *[f"_keep_{name}" for name in keep]).select(
        *[F.when(ok, F.col(f"_d.{name}")).alias(name) for name in DUAL_SPELLED_FIELDS],
        F.coalesce(F.col("key").cast("string"), F.col("_d.payload_key")).alias("key"),
        "partition", "offset", "arrival_ms", F.col("_d.status").alias("status"),
        *[F.col(f"_keep_{name}").alias(name) for name in keep],
    )


def valid_acks(records: DataFrame) -> DataFrame:
    """Decoded acks with status 'ok' (repeats kept): req_id, partition, offset, arrival_ms.

    An empty request id is valid; only a missing or null id is dropped.
    """
    return _keep_where(_decoded(records, "partition", "offset", "arrival_ms"),
                       F.col("_d.status") == OK,
                       [F.col("_d.req_id").alias("req_id"), F.col("partition"), F.col("offset"),
                        F.col("arrival_ms")])


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records that cannot be used, with the reason, bytes unchanged.

    Output: partition, offset, arrival_ms, key, value, reason ('malformed' or 'missing_id').
    """
    return _keep_where(_decoded(records, "partition", "offset", "arrival_ms", "key", "value"),
                       F.col("_d.status") != OK,
                       [F.col("partition"), F.col("offset"), F.col("arrival_ms"), F.col("key"),
                        F.col("value"), F.col("_d.status").alias("reason")])

"""Intermediate tables shared by the ack job's batch outputs and reports.

Decoding every record, labelling every ack by the deduplication rule and looking
admitted events up in the sync log are shared by most outputs. ``AckTables``
writes each of them down once per session and state of the data folder, as files under
the session's shared checkpoint folder, the way a team would write the verdict table
once and point its reports at it. Later jobs read the files instead of recomputing the lineage.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.functions.payload import OK
from ackrelay.operators.decode import decode_acks
from ackrelay.operators.dedup import label_acks
from ackrelay.operators.lookup import chosen_log_rows, lookup_requests
from ackrelay.operators.updates import KIND_ACK, KIND_DUPLICATE, KIND_EXPIRED
from ackrelay.schemas import DECODED_ACK_COLUMNS
from ackrelay.session import checkpoint_dir, stored
from ackrelay.settings import AckSettings
from ackrelay.sources import read_ack_records, read_machines, read_sync_log
from ackrelay.sources.tables import table_path

_LOCK = threading.RLock()
# The latest tables of each folder, with the state of the files that they come from.
_CACHE: dict[tuple, tuple[tuple, "AckTables"]] = {}


class AckTables:
    """Tables derived from one data folder: decoded records, verdicts, events, lookups."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: AckSettings):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings.validate()
        self._frames: dict[str, DataFrame] = {}
        checkpoint_dir(spark)

    def _memo(self, name: str, build) -> DataFrame:
        with _LOCK:
            if name not in self._frames:
                self._frames[name] = stored(build(), f"ack-{name}")
            return self._frames[name]

    # Sources -----------------------------------------------------------------
    @property
    def records(self) -> DataFrame:
        return read_ack_records(self.spark, self.data_dir)

    @property
    def sync_log(self) -> DataFrame:
        return read_sync_log(self.spark, self.data_dir)

    @property
    def machines(self) -> DataFrame:
        return read_machines(self.spark, self.data_dir)

    # Derived -----------------------------------------------------------------
    @property
    def decoded_records(self) -> DataFrame:
        """decode_acks of every record (repeats kept), parsed once, plus the record's
        topic, record_ts and raw key (record_key, UTF-8 text)."""
        return self._memo("decoded", lambda: decode_acks(
            self.records.withColumn("record_key", F.col("key").cast("string")),
            keep=("topic", "record_ts", "record_key")))

    @property
    def decoded(self) -> DataFrame:
        """decode_acks of every record (repeats kept)."""
        return self.decoded_records.select(*DECODED_ACK_COLUMNS)

    @property
    def valid(self) -> DataFrame:
        """Valid acks: req_id, partition, offset, arrival_ms (repeats kept)."""
        return (self.decoded.where(F.col("status") == OK)
                .select("req_id", "partition", "offset", "arrival_ms"))

    @property
    def verdicts(self) -> DataFrame:
        """Every valid ack with admitted (boolean) and admitted_ms."""
        return self._memo("verdicts", lambda: label_acks(self.valid, self.settings.ttl_ms))

    @property
    def admitted(self) -> DataFrame:
        """Admitted acks: req_id, partition, offset, arrival_ms, deadline_ms."""
        return (self.verdicts.where("admitted")
                .select("req_id", "partition", "offset", "arrival_ms",
                        (F.col("arrival_ms") + F.lit(self.settings.ttl_ms)).alias("deadline_ms")))

    @property
    def events(self) -> DataFrame:
        """Admitted acks and their expiries: req_id, kind, event_ms, partition, offset."""
        ttl = self.settings.ttl_ms
        acks = self.admitted.select("req_id", F.lit(KIND_ACK).alias("kind"), F.col("arrival_ms").alias("event_ms"),
                                    "partition", "offset")
        expiries = self.admitted.select("req_id", F.lit(KIND_EXPIRED).alias("kind"),
                                        (F.col("arrival_ms") + F.lit(ttl)).alias("event_ms"),
                                        F.lit(None).cast("int").alias("partition"),
                                        F.lit(None).cast("long").alias("offset"))
        if not self.settings.replay_expired:
            return acks
        return acks.unionByName(expiries)

    @property
    def all_events(self) -> DataFrame:
        """events plus suppressed duplicates (kind 'duplicate')."""
        dups = (self.verdicts.where(~F.col("admitted"))
                .select("req_id", F.lit(KIND_DUPLICATE).alias("kind"), F.col("arrival_ms").alias("event_ms"),
                        "partition", "offset"))
        return self.events.unionByName(dups)

    @property
    def chosen(self) -> DataFrame:
        """Chosen sync-log row per sync_id with log_rows."""
        return self._memo("chosen", lambda: chosen_log_rows(self.sync_log))

    @property
    def lookups(self) -> DataFrame:
        """Admitted acks and expiries joined to their chosen log row (null ints read as 0)."""
        return self._memo("lookups", lambda: lookup_requests(self.events, self.chosen))

    @property
    def acked_ids(self) -> DataFrame:
        """Distinct req_id of valid acks; the first ack of each is admitted."""
        return self.admitted.select("req_id").distinct()


def _files_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number, size and latest change of the files that the shared tables are derived from."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(data_dir, name) for name in ("ack_records", "sync_log")]))
    return tuple(files.agg(F.count("path"), F.sum("length"), F.max("modificationTime")).first())


def ack_tables(spark: SparkSession, data_dir: str, settings: AckSettings | None = None) -> AckTables:
    """The shared AckTables of this session for ``data_dir`` and ``settings``.

    They are derived anew once acks or log rows have been added or replaced.
    """
    settings = settings or AckSettings()
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), settings)
    state = _files_state(spark, data_dir)
    with _LOCK:
        if key not in _CACHE or _CACHE[key][0] != state:
            _CACHE[key] = (state, AckTables(spark, data_dir, settings))
        return _CACHE[key][1]

"""Fixed-TTL deduplication of acks per request id, without a per-key sequential scan.

Rule: per req_id, order acks by (arrival_ms, partition, offset). The first is
admitted; a later ack is admitted when it arrives at least ``ttl`` after the
previous *admission* (duplicates do not extend the window); the others are
duplicates of the latest admission before them.

The rule is a sequential recurrence per key, and one request id may carry a large
share of all acks (a stuck device resending for days). Collecting a key's acks into
one task would not scale, so the recurrence is solved with bounded groups only.

Most acks need no recurrence. An ack at least ``ttl`` after the one before it starts a
session and is always admitted, and what follows within ``ttl`` of the start is its
duplicate. A window over each request's spans of ``SPAN_TTLS`` settles these. Only the
later acks of long sessions, and those of sessions that reach over the end of a span, go
through the steps below, together with the starts that they depend on:

1. Acks collapse to distinct instants ``(req_id, arrival_ms)`` keeping the least
   ``(partition, offset)`` (a partial aggregate, combined map-side).
2. Time is cut into buckets ``b = floor(arrival_ms / ttl)``. A bucket holds at most
   one admission, and the admission in bucket b is the first instant of b whose
   offset within the bucket is at least the offset of bucket b-1's admission (or
   the first instant of b when b-1 has none). So each bucket's *state* (its admitted
   offset, or -1 for none) is a function of the previous bucket's state only.
3. That transfer function is an array, built with windows partitioned by (req_id,
   bucket). States are numbered: 0 for none, i for the bucket's i-th instant, so the
   array's place is b-1's state and its value b's. It has at most ``ttl`` entries
   whatever the data volume, and two arrays are composed in linear time.
4. A bucket whose map is constant (always true at the start of a run of non-empty
   buckets, and usual once the possible chains merge) is resolved at once. The rest
   are resolved by pointer doubling: each round composes a bucket's map with the map
   of the bucket ``2^k`` before it, an equi-join on (req_id, bucket), so the work of
   one key spreads over as many tasks as it has buckets. Rounds grow with the log of
   the longest run and each round's result is checkpointed to cut the lineage.
5. With every bucket's state known, each instant is labelled by a join with the
   states of its own and the previous bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ackrelay.session import checkpoint_dir, stored

NO_ADMISSION = -1
#: Length of the spans, in TTLs, within which sessions are found.
SPAN_TTLS = 360
# Topic partition of the session starts that go along with unsettled acks.
_START = -2
# Safety bound on doubling rounds: 2**62 buckets exceeds any representable span.
_MAX_ROUNDS = 62


def _instants(valid: DataFrame, ttl_ms: int) -> DataFrame:
    """Distinct (req_id, arrival_ms) with the least (partition, offset), bucket and offset."""
    first = F.min(F.struct("partition", "offset")).alias("first")
    return (valid.groupBy("req_id", "arrival_ms").agg(first)
            .select("req_id", "arrival_ms",
                    F.col("first.partition").alias("partition"),
                    F.col("first.offset").alias("offset"),
                    F.floor(F.col("arrival_ms") / F.lit(ttl_ms)).cast("long").alias("bucket"),
                    F.pmod(F.col("arrival_ms"), F.lit(ttl_ms)).alias("off")))


def _base_maps(instants: DataFrame) -> DataFrame:
    """Per non-empty bucket: the map from the previous bucket's state to this bucket's state.

    Output: req_id, b, m (array<int>), s (state when the map is constant, else null),
    offs (the offsets that the states from 1 on stand for).
    """
    queries = instants.select("req_id", (F.col("bucket") + 1).alias("b"), F.col("off").alias("pos"),
                              F.lit(0).alias("kind"))
    targets = instants.select("req_id", F.col("bucket").alias("b"), F.col("off").alias("pos"),
                              F.lit(1).alias("kind"))
    # The targets before a query, equal offsets left out, number the one that it leads to:
    # a running frame, linear in the bucket's size.
    up = (Window.partitionBy("req_id", "b").orderBy("pos", "kind")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = queries.unionByName(targets).withColumn("before", F.sum("kind").over(up).cast("int"))
    nodes = (matched.groupBy("req_id", "b")
             .agg(F.sort_array(F.collect_list(F.when(F.col("kind") == 1, F.col("pos")))).alias("offs"),
                  F.sort_array(F.collect_list(F.when(F.col("kind") == 0, F.struct("pos", "before")))).alias("entries"))
             .where(F.size("offs") > 0))
    images = F.transform("entries", lambda e: F.when(e["before"] < F.size("offs"), e["before"] + 1).otherwise(0))
    return (nodes.select("req_id", "b", F.concat(F.array(F.lit(1)), images).alias("m"), "offs")
            .select("req_id", "b", "m", _constant_value(F.col("m")).alias("s"), "offs"))


def _constant_value(m: Column) -> Column:
    return F.when(F.array_min(m) == F.array_max(m), F.array_min(m))


def _resolved(nodes: DataFrame) -> DataFrame:
    """Buckets with a known state, as the admitted offset."""
    offset = F.when(F.col("s") > 0, F.get("offs", F.col("s") - 1)).otherwise(NO_ADMISSION)
    return nodes.where(F.col("s").isNotNull()).select("req_id", "b", offset.alias("s"))


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def bucket_states(instants: DataFrame) -> DataFrame:
    """State of every non-empty bucket: req_id, b, s (admitted offset, or -1 for none)."""
    spark: SparkSession = instants.sparkSession
    checkpoint_dir(spark)
    nodes = _checkpoint(_base_maps(instants))
    resolved = [_resolved(nodes)]
    pending = nodes.where(F.col("s").isNull()).select("req_id", "b", "m", "offs")
    if pending.isEmpty():
        return resolved[0]
    # Only keys with unresolved buckets take part in the doubling rounds.
    pool = _checkpoint(nodes.drop("offs").join(pending.select("req_id").distinct(), "req_id", "left_semi"))
    step = 1
    for _ in range(_MAX_ROUNDS):
        partner = pool.select("req_id", F.col("b").alias("pb"), F.col("m").alias("pm"), F.col("s").alias("ps"))
        partner = partner.withColumnRenamed("req_id", "_rid")
        joined = pending.join(partner, (F.col("req_id") == F.col("_rid"))
                              & (F.col("b") - F.lit(step) == F.col("pb")))
        composed = F.transform("pm", lambda state: F.get("m", state))
        new = _checkpoint(joined.select(
            "req_id", "b",
            F.when(F.col("ps").isNotNull(), F.get("m", "ps"))
             .otherwise(_constant_value(composed)).alias("s"),
            F.when(F.col("ps").isNull(), composed).alias("m"), "offs"))
        resolved.append(_resolved(new))
        pending = new.where(F.col("s").isNull()).select("req_id", "b", "m", "offs")
        if pending.isEmpty():
            break
        # A union of checkpointed pieces: its lineage stays one level deep.
        pool = pool.where(F.col("s").isNotNull()).unionByName(new.select("req_id", "b", F.col("m"), "s"))
        step *= 2
    else:
        raise RuntimeError("deduplication did not converge")
    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part)
    return out


def label_instants(valid: DataFrame, ttl_ms: int) -> DataFrame:
    """One row per distinct (req_id, arrival_ms) of the valid acks.

    Output: req_id, arrival_ms, partition, offset (the instant's first ack),
    admitted (whether that ack is admitted) and admitted_ms (the arrival_ms of the
    admission whose window covers the instant; equal to arrival_ms when admitted).
    """
    instants = _instants(valid, ttl_ms)
    states = bucket_states(instants)
    prev = states.select("req_id", (F.col("b") + 1).alias("b"), F.col("s").alias("s_prev"))
    both = states.join(prev, ["req_id", "b"], "left").withColumnRenamed("b", "bucket")
    labelled = instants.join(both, ["req_id", "bucket"])
    admitted = F.col("off") == F.col("s")
    own = (F.col("s") != NO_ADMISSION) & (F.col("s") <= F.col("off"))
    admitted_ms = (F.when(admitted, F.col("arrival_ms"))
                   .when(own, F.col("bucket") * ttl_ms + F.col("s"))
                   .otherwise((F.col("bucket") - 1) * ttl_ms + F.col("s_prev")))
    return labelled.select("req_id", "arrival_ms", "partition", "offset",
                           admitted.alias("admitted"), admitted_ms.alias("admitted_ms"))


def _sessions(valid: DataFrame, ttl_ms: int) -> DataFrame:
    """Every valid ack with ``start_ms``, the start of its session, and ``starts``, whether it is that start.

    start_ms is null if the session began in an earlier span. ``reaches`` tells whether acks of the next
    span can belong to the same session.
    """
    span_ms = ttl_ms * SPAN_TTLS
    span = F.floor(F.col("arrival_ms") / F.lit(span_ms))
    reaches = F.col("arrival_ms") + ttl_ms > (span + 1) * span_ms
    # Acks near the end of a span are also seen, but not returned, in the next one.
    seen = valid.select("req_id", "partition", "offset", "arrival_ms", reaches.alias("reaches"), span.alias("own"),
                        F.explode(F.when(reaches, F.array(span, span + 1)).otherwise(F.array(span))).alias("span"))
    order = Window.partitionBy("req_id", "span").orderBy("arrival_ms", "partition", "offset")
    before = F.lag("arrival_ms").over(order)
    starts = (F.col("own") == F.col("span")) & (before.isNull() | (F.col("arrival_ms") - before >= ttl_ms))
    start_ms = F.max(F.when(F.col("starts"), F.col("arrival_ms"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (seen.withColumn("starts", starts).withColumn("start_ms", start_ms).where("own = span")
            .select("req_id", "partition", "offset", "arrival_ms", "starts", "start_ms", "reaches"))


def label_acks(valid: DataFrame, ttl_ms: int, only_admitted: bool = False) -> DataFrame:
    """Every valid ack (repeats kept), or only the admitted ones, with its verdict.

    Output: req_id, partition, offset, arrival_ms, admitted (boolean), admitted_ms
    (the covering admission's arrival_ms; the ack's own when admitted). Of exact
    repeats of an admitted record only one is admitted.
    """
    settled = F.col("start_ms").isNotNull() & (F.col("arrival_ms") - F.col("start_ms") < ttl_ms)
    acks = _sessions(valid, ttl_ms).withColumn("settled", settled)
    acks = stored(acks.where("starts or reaches or not settled") if only_admitted else acks, "ack-sessions")
    position = ["req_id", "partition", "offset", "arrival_ms"]
    at_once = acks.where("settled").select(*position, F.col("starts").alias("admitted"), F.col("start_ms").alias("admitted_ms"))
    starts = (acks.where("start_ms is not null and (reaches or not settled)").select("req_id", "start_ms").distinct()
              .select("req_id", F.lit(_START).alias("partition"), F.lit(0).cast("long").alias("offset"), F.col("start_ms").alias("arrival_ms")))
    chained = _label_chains(acks.where("not settled").select(position).unionByName(starts), ttl_ms).where(F.col("partition") != _START)
    labelled = at_once.unionByName(chained)
    return labelled.where("admitted") if only_admitted else labelled


def admitted_acks(valid: DataFrame, ttl_ms: int) -> DataFrame:
    """Admitted acks: req_id, partition, offset, arrival_ms, deadline_ms."""
    return (label_acks(valid, ttl_ms, only_admitted=True)
            .select("req_id", "partition", "offset", "arrival_ms",
                    (F.col("arrival_ms") + F.lit(ttl_ms)).alias("deadline_ms")))


def _label_chains(valid: DataFrame, ttl_ms: int) -> DataFrame:
    """:func:`label_acks` by buckets alone, whatever the acks' sessions."""
    labels = label_instants(valid, ttl_ms).select("req_id", "arrival_ms", F.col("partition").alias("_p"),
                           F.col("offset").alias("_o"), F.col("admitted").alias("_adm"),
                           F.col("admitted_ms").alias("_adm_ms"))
    at_instant = Window.partitionBy("req_id", "arrival_ms").orderBy("partition", "offset")
    ranked = valid.withColumn("_rn", F.row_number().over(at_instant))
    joined = ranked.join(labels, ["req_id", "arrival_ms"])
    admitted = F.col("_adm") & (F.col("_rn") == 1)
    return joined.select("req_id", "partition", "offset", "arrival_ms", admitted.alias("admitted"),
                         F.col("_adm_ms").alias("admitted_ms"))


def admitted_acks_from_state(valid: DataFrame, carried: DataFrame, ttl_ms: int,
                             start_ms: int, end_ms: int) -> DataFrame:
    """Admissions among the acks in [start_ms, end_ms), given the admissions before start_ms.

    ``carried`` (req_id, admitted_ms) holds earlier admissions, such as a previous
    run's output; only each request's latest one matters. The state at start_ms is
    fully set by that admission when its TTL is still open: it suppresses acks until
    admitted_ms + ttl, and the rule runs on from there. So it enters as its
    request's first ack (hence admitted), the range's acks follow, and it is left
    out of the result. Only the range's acks are read, so a day is reprocessed in
    time proportional to the day, not to the history.
    """
    window = valid.where((F.col("arrival_ms") >= F.lit(start_ms)) & (F.col("arrival_ms") < F.lit(end_ms)))
    still_open = (carried.where(F.col("admitted_ms") < F.lit(start_ms))
                  .groupBy("req_id").agg(F.max("admitted_ms").alias("arrival_ms"))
                  .where(F.col("arrival_ms") > F.lit(start_ms - ttl_ms)))
    seeds = still_open.select("req_id", F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"),
                              "arrival_ms")
    admitted = admitted_acks(window.select("req_id", "partition", "offset", "arrival_ms").unionByName(seeds), ttl_ms)
    return admitted.where(F.col("arrival_ms") >= F.lit(start_ms))

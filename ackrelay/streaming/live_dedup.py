"""Deduplication per request on the wall clock, as the deployed job runs.

The clock is the processing time of the micro-batch that handles an ack, not its
arrival_ms, and an expiry is a processing-time timer one TTL after the admission.
Acks of one request that reach the same micro-batch share one instant, so at most
one of them is admitted: the first delivered, as in a consumer that handles
records in delivery order. Requests share the state of their shard (see
:mod:`ackrelay.streaming.dedup_state`), and each chunk of a shard's rows is decided
as a whole, so neither many requests nor one that floods the topic cost a state
call for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ackrelay.operators.updates import KIND_ACK, KIND_DUPLICATE, KIND_EXPIRED
from ackrelay.streaming.dedup_state import pack, unpack

EVENT_SCHEMA = "req_id string, kind string, event_ms long, partition int, offset long, admitted_ms long"
_TYPES = {"event_ms": "int64", "admitted_ms": "int64", "partition": "Int32", "offset": "Int64"}


class LiveAckDedupProcessor(StatefulProcessor):
    """Fixed-TTL deduplication per req_id on the processing-time clock, keyed by shard."""

    def __init__(self, ttl_ms: int):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # The admissions whose TTL has not ended.
        self.open = handle.getValueState("open", "admissions binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        # A timer may not have fired yet in this batch; the expiries come first.
        admissions, expiries = self._expire(now)
        yield from expiries
        for chunk in rows:
            if chunk.empty:
                continue
            ids = chunk["req_id"]
            first = ~(ids.duplicated() | ids.isin(admissions.index)).to_numpy()
            admissions = pd.concat([admissions, pd.Series(now, ids[first], dtype="int64")])
            yield pd.DataFrame({"req_id": ids.to_numpy(), "kind": np.where(first, KIND_ACK, KIND_DUPLICATE), "event_ms": now,
                                "partition": chunk["partition"].to_numpy(), "offset": chunk["offset"].to_numpy(),
                                "admitted_ms": admissions.reindex(ids).to_numpy()}).astype(_TYPES)
        self._keep(admissions)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        admissions, expiries = self._expire(max(timerValues.getCurrentProcessingTimeInMs(), expiredTimerInfo.getExpiryTimeInMs()))
        yield from expiries
        self._keep(admissions)

    def _expire(self, now: int) -> tuple[pd.Series, list[pd.DataFrame]]:
        """The shard's open admissions by request, and the expiries of those whose TTL has ended."""
        if not self.open.exists():
            return pd.Series(dtype="int64", index=pd.Index([], dtype="object")), []
        admissions = unpack(self.open.get()[0]).set_index("req_id")["admitted_ms"]
        due = admissions + self.ttl_ms <= now
        ended = admissions[due]
        expiries = pd.DataFrame({"req_id": ended.index, "kind": KIND_EXPIRED, "event_ms": ended.to_numpy() + self.ttl_ms,
                                 "partition": None, "offset": None, "admitted_ms": ended.to_numpy()}).astype(_TYPES)
        return admissions[~due], [expiries] if len(ended) else []

    def _keep(self, admissions: pd.Series) -> None:
        """Store the open admissions and set the timer of the first deadline."""
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if admissions.empty:
            self.open.clear()
            return
        self.open.update((pack(admissions.rename_axis("req_id").rename("admitted_ms").reset_index()),))
        self.handle.registerTimer(int(admissions.min()) + self.ttl_ms)

    def close(self) -> None:
        pass

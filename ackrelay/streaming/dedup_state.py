"""Deduplication state with expiry timers for a streaming query.

Records of one request can reach the stream in any order, for topic partitions are read
at different speeds. The processor therefore decides every ack at once and repairs its
decisions when an earlier ack turns up. The state keeps acks in spans of time, each ack with
its verdict. A late ack decides its request's span anew, and the spans after it only as long
as the last admission of the span before has changed. Every change of a verdict is emitted:
the old event with ``change`` -1 and the new one with 1. The events so add up to the batch
verdicts however the input is cut or ordered.

Each admission waits for its deadline, which emits the expiry and clears it. An admission
whose deadline has passed already expires at once. A row without a request id is no ack: it
moves its shard's clock to its arrival, so that deadlines up to then pass in the same micro-batch.

Requests share the state of their shard, a hash of the request id. A state call and a timer
cost about as much as deciding thousands of acks, so a shard's requests are loaded, decided
and stored together; every request keeps its own windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ackrelay.operators.updates import KIND_ACK, KIND_DUPLICATE, KIND_EXPIRED

#: ``last_admitted_ms`` is the request's latest admission after the micro-batch, ``last_expired`` whether that has expired.
EVENT_SCHEMA = ("req_id string, kind string, event_ms long, partition int, offset long, change int, "
                "last_admitted_ms long, last_expired boolean")
#: Number of shards. Every shard costs some twenty state calls in a micro-batch, whatever it holds, so there are
#: only as many as keep the workers of a cluster busy. A checkpoint can only be continued with the number that it began with.
SHARDS = 64
#: Length of a span in TTLs.
SPAN_TTLS = 360

_ACKS = {"req_id": "object", "arrival_ms": "int64", "partition": "int64", "offset": "int64", "admitted": "int8"}
_TIMES = {"req_id": "object", "admitted_ms": "int64"}
_NEVER = -(2 ** 62)


def empty(columns: dict[str, str]) -> pd.DataFrame:
    return pd.DataFrame({name: pd.Series(dtype=kind) for name, kind in columns.items()})


def pack(rows: pd.DataFrame) -> bytes:
    """Rows as compressed Arrow bytes, to be kept as one state value."""
    table = pa.table({name: pa.array(rows[name], pa.string() if name == "req_id" else None) for name in rows.columns})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_all().to_pandas()


def _admissions(request: np.ndarray, arrivals: np.ndarray, before: np.ndarray, ttl_ms: int) -> np.ndarray:
    """Which acks are admitted, all requests at once.

    The acks are sorted by ``request``, a number from 0, and arrival; ``before`` is each
    request's last earlier admission. Every round admits the next ack of all requests.
    """
    admitted = np.zeros(len(arrivals), np.int8)
    start = arrivals.min()
    width = int(arrivals.max() - start) + ttl_ms + 1
    place = request * width + (arrivals - start)
    who = np.arange(len(before))
    at = np.searchsorted(place, who * width + np.clip(before + ttl_ms - start, 0, width - 1))
    while len(at):
        found = request[np.minimum(at, len(request) - 1)] == who
        found &= at < len(request)
        at, who = at[found], who[found]
        admitted[at] = 1
        at = np.searchsorted(place, place[at] + ttl_ms)
    return admitted


def _without(rows: pd.DataFrame, gone: pd.DataFrame) -> pd.DataFrame:
    """The rows that are not among those of ``gone``."""
    if rows.empty or gone.empty:
        return rows
    return rows[~pd.MultiIndex.from_frame(rows).isin(pd.MultiIndex.from_frame(gone))]


def _events(rows: pd.DataFrame, kind: str, change: int) -> pd.DataFrame:
    """Acks, or expiries, whose rows have only an id and ``event_ms``, as event changes."""
    position = {name: rows[name].astype(kept) if name in rows else pd.array([pd.NA] * len(rows), kept)
                for name, kept in (("partition", "Int32"), ("offset", "Int64"))}
    return pd.DataFrame({"req_id": rows["req_id"], "kind": kind, "event_ms": rows["event_ms"], **position, "change": np.int32(change)})


class AckDedupProcessor(StatefulProcessor):
    """Fixed-TTL deduplication per req_id on the arrival clock, keyed by shard.

    With ``repair_ms``, spans that lie further behind the clock are forgotten whenever a
    timer fires, and an ack later than that no longer repairs anything.
    """

    def __init__(self, ttl_ms: int, repair_ms: int | None = None):
        self.ttl_ms, self.span_ms, self.repair_ms = ttl_ms, ttl_ms * SPAN_TTLS, repair_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.spans = handle.getMapState("spans", "span long", "acks binary")
        # Admissions that have not expired yet, the clock up to which others have, and each request's latest admission.
        self.open = handle.getValueState("open", "waiting binary, clock_ms long, latest binary")

    def _load(self, first: int, last: int, stored: set[int]) -> pd.DataFrame:
        """The acks of a stretch of spans."""
        found = [unpack(self.spans.getValue((span,))[0]) for span in range(first, last + 1) if span in stored] if stored else []
        return pd.concat(found, ignore_index=True) if found else empty(_ACKS)

    def _load_open(self) -> tuple[pd.DataFrame, int, pd.Series]:
        if not self.open.exists():
            return empty(_TIMES), -1, empty(_TIMES).set_index("req_id")["admitted_ms"]
        waiting, clock, latest = self.open.get()
        return unpack(waiting), clock, unpack(latest).set_index("req_id")["admitted_ms"]

    def _reaching(self, acks: pd.DataFrame, span: int) -> pd.Series:
        """Admissions of a span whose window goes on in the next one; at most one for each request."""
        reach = acks[(acks["admitted"] == 1) & (acks["arrival_ms"] > (span + 1) * self.span_ms - self.ttl_ms)]
        return reach.set_index("req_id")["arrival_ms"]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fresh = pd.concat([chunk[["req_id", "arrival_ms", "partition", "offset"]] for chunk in rows], ignore_index=True)
        ticks = fresh["req_id"].isna()
        now = max([timerValues.getCurrentWatermarkInMs(), *fresh.loc[ticks, "arrival_ms"]])
        if ticks.all():
            waiting, clock, latest = self._load_open()
            yield from self._emit([], waiting, max(clock, now), latest)
            return
        fresh = fresh[~ticks].assign(admitted=-1).astype(_ACKS)
        spans = fresh["arrival_ms"].to_numpy() // self.span_ms
        touched = np.unique(spans)
        # Consecutive spans are decided together.
        stretches = np.split(touched, np.flatnonzero(np.diff(touched) > 1) + 1)
        todo = [(int(stretch[0]), int(stretch[-1])) for stretch in reversed(stretches)]
        stored = {span for (span,) in self.spans.keys()}
        events, removed, added, standing = [], [empty(_TIMES)], [empty(_TIMES)], []
        previous = None, None  # last span and acks of the stretch decided before
        changed = pd.Index([])  # requests whose last admission there has changed
        while todo:
            first, last = todo.pop()
            old, new = self._load(first, last, stored), fresh[(spans >= first) & (spans <= last)]
            if previous[0] != first - 1:
                changed = changed[:0]
            concerned = old["req_id"].isin(changed.union(new["req_id"].unique()))
            acks = pd.concat([old[concerned], new], ignore_index=True)
            if acks.empty:
                continue
            request, ids = pd.factorize(acks["req_id"])
            order = np.lexsort((acks["admitted"] < 0, acks["offset"], acks["partition"], acks["arrival_ms"], request))
            acks, request = acks.iloc[order].reset_index(drop=True), request[order]
            before = np.full(len(ids), _NEVER)
            if acks["arrival_ms"].min() < first * self.span_ms + self.ttl_ms:
                earlier = previous[1] if previous[0] == first - 1 else self._load(first - 1, first - 1, stored)
                before = self._reaching(earlier, first - 1).reindex(ids, fill_value=_NEVER).to_numpy()
            arrivals, was = acks["arrival_ms"].to_numpy(), acks["admitted"].to_numpy()
            verdicts = _admissions(request, arrivals, before, self.ttl_ms)
            moved = acks.rename(columns={"arrival_ms": "event_ms"})
            for verdict, kind in ((1, KIND_ACK), (0, KIND_DUPLICATE)):
                for which, change in (((was == verdict) & (verdicts != verdict), -1), ((was != verdict) & (verdicts == verdict), 1)):
                    if which.any():
                        events.append(_events(moved[which], kind, change))
            times = acks[["req_id", "arrival_ms"]].rename(columns={"arrival_ms": "admitted_ms"})
            ended, begun = times[was == 1], times[verdicts == 1]
            removed.append(_without(ended, begun))
            added.append(_without(begun, ended))
            latest = before.copy()
            np.maximum.at(latest, request[verdicts == 1], arrivals[verdicts == 1])
            standing.append(pd.Series(latest, ids))
            decided = pd.concat([old[~concerned], acks.assign(admitted=verdicts)], ignore_index=True)
            at, rewritten = decided["arrival_ms"].to_numpy() // self.span_ms, np.unique(arrivals[was != verdicts] // self.span_ms).tolist()
            for span in rewritten:
                self.spans.updateValue((span,), (pack(decided[at == span]),))
            stored.update(rewritten)
            previous = last, decided
            follows = (last + 1) * self.span_ms - self.ttl_ms
            reach = pd.concat([removed[-1], added[-1]])
            changed = pd.Index(reach.loc[reach["admitted_ms"] > follows, "req_id"].unique())
            if len(changed) and (not todo or todo[-1][0] != last + 1) and last + 1 in stored:
                todo.append((last + 1, last + 1))
        removed, added = pd.concat(removed, ignore_index=True), pd.concat(added, ignore_index=True)
        waiting, clock, latest = self._load_open()
        # An admission that is gone was covered by one in the same span or at the end of the span before.
        standing = pd.concat(standing).groupby(level=0).max()
        known = latest.reindex(standing.index, fill_value=_NEVER)
        gone = removed.groupby("req_id")["admitted_ms"].max().reindex(standing.index, fill_value=_NEVER)
        latest = pd.concat([latest[~latest.index.isin(standing.index)], standing.where(known == gone, np.maximum(known, standing))])
        for change, times in ((-1, removed), (1, added)):
            passed = times[times["admitted_ms"] + self.ttl_ms <= clock]
            events.append(self._expiries(passed, change))
        waiting = pd.concat([_without(waiting, removed), added[added["admitted_ms"] + self.ttl_ms > clock]], ignore_index=True)
        yield from self._emit(events, waiting, max(clock, now), latest)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        waiting, clock, latest = self._load_open()
        clock = max(clock, timerValues.getCurrentWatermarkInMs())
        yield from self._emit([], waiting, clock, latest)
        if self.repair_ms is not None:
            for (span,) in list(self.spans.keys()):
                if (span + 2) * self.span_ms < clock - self.repair_ms:
                    self.spans.removeKey((span,))

    def _expiries(self, times: pd.DataFrame, change: int) -> pd.DataFrame:
        return _events(times.assign(event_ms=times["admitted_ms"] + self.ttl_ms), KIND_EXPIRED, change)

    def _emit(self, events: list, waiting: pd.DataFrame, clock: int, latest: pd.Series) -> Iterator[pd.DataFrame]:
        """Expire what is due, set the timer of the next deadline and give out all events."""
        due = waiting["admitted_ms"] + self.ttl_ms <= clock
        events = [found for found in (*events, self._expiries(waiting[due], 1)) if len(found)]
        waiting = waiting[~due]
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if len(waiting):
            self.handle.registerTimer(int(waiting["admitted_ms"].min()) + self.ttl_ms)
        self.open.update((pack(waiting), int(clock), pack(latest.rename_axis("req_id").rename("admitted_ms").reset_index())))
        for frame in events:
            last = latest.reindex(frame["req_id"]).to_numpy()
            yield frame.assign(last_admitted_ms=last, last_expired=last + self.ttl_ms <= clock)

    def close(self) -> None:
        pass

"""The streaming deduplication's state: right windows for every request, and few state calls for many requests."""

from __future__ import annotations

import collections
import random

import pandas as pd
import pytest

from ackrelay.streaming.dedup_state import AckDedupProcessor
from ackrelay.streaming.live_dedup import LiveAckDedupProcessor

TTL = 10


class State:
    """Value state, map state, timers and clock of one shard in memory; counts the calls."""

    def __init__(self):
        self.value, self.entries, self.timers, self.now, self.calls = None, {}, set(), 0, 0

    def getValueState(self, *_):
        return self

    getMapState = getValueState

    def __getattribute__(self, name):
        if name in ("exists", "get", "update", "getValue", "updateValue", "keys", "registerTimer", "listTimers"):
            self.calls += 1
        return super().__getattribute__(name)

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None

    def keys(self):
        return iter(list(self.entries))

    def containsKey(self, key):
        return key in self.entries

    def getValue(self, key):
        return self.entries[key]

    def updateValue(self, key, value):
        self.entries[key] = value

    def listTimers(self):
        return iter(sorted(self.timers))

    def registerTimer(self, at):
        self.timers.add(at)

    def deleteTimer(self, at):
        self.timers.discard(at)

    def getCurrentWatermarkInMs(self):
        return self.now

    getCurrentProcessingTimeInMs = getExpiryTimeInMs = getCurrentWatermarkInMs


def plain_events(acks: list[tuple]) -> collections.Counter:
    """The rule as a loop over (req_id, arrival_ms, partition, offset)."""
    events, ends = collections.Counter(), {}
    for req_id, at, partition, offset in sorted(acks):
        admitted = at >= ends.get(req_id, at)
        events[req_id, "ack" if admitted else "duplicate", at, partition, offset] += 1
        if admitted:
            ends[req_id] = at + TTL
            events[req_id, "expired", at + TTL, None, None] += 1
    return events


def started(processor, state):
    processor.init(state)
    return processor


@pytest.mark.parametrize("seed", range(12))
def test_events_add_up_in_whatever_order_acks_arrive(seed):
    # Made-up acks of a few requests, some at one instant and some delivered twice.
    rng = random.Random(seed)
    acks = [(rng.choice("abcde"), rng.choice([rng.randrange(400), rng.randrange(3000, 3100)]), rng.randrange(2), i) for i in range(150)]
    acks += rng.choices(acks, k=10)
    rng.shuffle(acks)
    state = State()
    processor = started(AckDedupProcessor(TTL), state)
    processor.span_ms = 5 * TTL  # many spans, so that late acks change the ones after their own
    total, latest, clock = collections.Counter(), {}, 0
    for start in range(0, len(acks), 20):
        batch = pd.DataFrame(acks[start:start + 20], columns=["req_id", "arrival_ms", "partition", "offset"])
        frames = list(processor.handleInputRows((0,), iter([batch[:7], batch[7:]]), state))
        clock = max(clock, batch["arrival_ms"].max())
        state.now = 10 ** 6 if start + 20 >= len(acks) else int(clock)
        if state.timers and min(state.timers) <= state.now:
            frames += processor.handleExpiredTimer((0,), state, state)
        for event in pd.concat(frames).astype(object).itertuples(index=False):
            place = [None if pd.isna(value) else value for value in (event.partition, event.offset)]
            total[event.req_id, event.kind, event.event_ms, *place] += event.change
            latest[event.req_id] = event.last_admitted_ms
    want = plain_events(acks)
    assert {event: copies for event, copies in total.items() if copies} == dict(want)
    assert latest == {req_id: max(at for r, kind, at, *_ in want if r == req_id and kind == "ack") for req_id in latest}
    assert not state.timers


@pytest.mark.parametrize("processor", [AckDedupProcessor, LiveAckDedupProcessor])
def test_state_calls_do_not_grow_with_the_number_of_requests(processor):
    calls = []
    for requests in (10, 1000):
        state = State()
        rows = pd.DataFrame({"req_id": [f"r{i}" for i in range(requests)] * 2, "arrival_ms": 5, "partition": 0, "offset": range(2 * requests)})
        events = pd.concat(started(processor(TTL), state).handleInputRows((0,), iter([rows]), state))
        assert events["kind"].value_counts().to_dict() == {"ack": requests, "duplicate": requests}
        calls.append(state.calls)
    assert calls[0] == calls[1] < 20


def test_a_tick_passes_the_deadlines_of_its_own_micro_batch():
    state = State()
    processor = started(AckDedupProcessor(TTL), state)
    # Made-up acks of two requests, and a row without an id that only moves the clock.
    rows = pd.DataFrame({"req_id": ["a", "b", None], "arrival_ms": [5, 7, 1000], "partition": [0, 0, None], "offset": [1, 2, None]})
    events = pd.concat(processor.handleInputRows((0,), iter([rows]), state))
    assert sorted(zip(events["req_id"], events["kind"], events["event_ms"])) == [
        ("a", "ack", 5), ("a", "expired", 5 + TTL), ("b", "ack", 7), ("b", "expired", 7 + TTL)]
    assert events["last_expired"].all() and not state.timers

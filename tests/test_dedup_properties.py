"""The bucketed dedup equals a plain sequential fold, on random and adversarial arrivals.

The fold is the rule itself: per request, walk acks in (arrival_ms, partition,
offset) order and admit an ack when none is open or the open one's TTL has ended.
"""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ackrelay.operators import dedup
from ackrelay.operators.dedup import SPAN_TTLS, label_acks

TTL = 120_000


def fold(rows):
    """Brute-force verdicts: {(req_id, partition, offset, arrival_ms): admitted_ms or None for admitted}."""
    out = {}
    by_key = {}
    for row in rows:
        by_key.setdefault(row[0], []).append(row)
    for key, acks in by_key.items():
        admitted = None
        for req_id, partition, offset, arrival in sorted(acks, key=lambda r: (r[3], r[1], r[2])):
            if admitted is None or arrival >= admitted + TTL:
                admitted = arrival
                out[(req_id, partition, offset, arrival)] = (True, arrival)
            else:
                out[(req_id, partition, offset, arrival)] = (False, admitted)
    return out


def spark_verdicts(spark, rows):
    df = spark.createDataFrame(rows, "req_id string, partition int, offset long, arrival_ms long")
    return {(r.req_id, r.partition, r.offset, r.arrival_ms): (r.admitted, r.admitted_ms)
            for r in label_acks(df, TTL).collect()}


def _rows(arrivals_by_key):
    rows, offset = [], 0
    for key, arrivals in arrivals_by_key.items():
        for arrival in arrivals:
            offset += 1
            rows.append((key, offset % 3, offset, arrival))
    return rows


def test_long_chains_need_many_doubling_rounds(spark):
    rng = random.Random(5)
    # Made-up arrivals: acks 50-70 s apart for six hours (hundreds of chained
    # buckets), a burst at one instant, and an ack exactly on a deadline.
    steady, t = [], 0
    while t < 6 * 3_600_000:
        steady.append(t)
        t += rng.randint(50_000, 70_000)
    rows = _rows({"steady": steady, "burst": [5_000] * 4 + [125_000], "edge": [0, 119_999, 120_000, 240_000]})
    assert spark_verdicts(spark, rows) == fold(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["a", "b", "", " a", "A"]),
                       st.lists(st.integers(min_value=0, max_value=2_000_000), min_size=1, max_size=40),
                       min_size=1, max_size=4))
def test_random_arrivals(spark, arrivals_by_key):
    rows = _rows(arrivals_by_key)
    got = spark_verdicts(spark, rows)
    assert got == fold(rows)
    admissions = sorted((k[0], k[3]) for k, (ok, _) in got.items() if ok)
    for (k1, t1), (k2, t2) in zip(admissions, admissions[1:]):
        assert k1 != k2 or t2 - t1 >= TTL


def test_sessions_over_the_end_of_a_span(spark):
    # Made-up arrivals around the end of a span: a start just before it, a chain over it, and acks on the border.
    end = TTL * SPAN_TTLS
    rows = _rows({"start": [end - 60_000, end + 10_000, end + 59_999, end + 60_000], "chain": [end - 250_000 + 70_000 * i for i in range(9)],
                  "border": [end - TTL, end, end + TTL - 1], "apart": [end - TTL - 1, end, end], "other": [5, 5, 3 * end]})
    assert spark_verdicts(spark, rows) == fold(rows)


def test_acks_of_short_sessions_skip_the_chains(spark, monkeypatch):
    # Made-up acks: only the last one lies a TTL or more behind the start of its session.
    chained = []
    label_chains = dedup._label_chains
    monkeypatch.setattr(dedup, "_label_chains", lambda valid, ttl_ms: chained.extend(valid.collect()) or label_chains(valid, ttl_ms))
    rows = _rows({**{f"r{i}": [i, i + 1000, i + 10 * TTL] for i in range(50)}, "long": [0, 100_000, 200_000]})
    assert spark_verdicts(spark, rows) == fold(rows)
    assert sorted((row.req_id, row.arrival_ms) for row in chained) == [("long", 0), ("long", 200_000)]

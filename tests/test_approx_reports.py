"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from ackrelay.plans import duckdb_ctes, request_reports, traffic_reports
from tests.compare import duck

FOLDERS = ["sf0.01", "odd"]
_VALID = f"WITH RECURSIVE {duckdb_ctes.VERDICT_CTES}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, root, folder):
    data_dir = f"{root}/{folder}"
    con = duck(data_dir)
    exact = dict(con.execute(f"{_VALID} SELECT req_id, count(*) FROM valid GROUP BY req_id").fetchall())
    total = sum(exact.values())
    got = {r.req_id: r.acks_estimate for r in traffic_reports.hot_request_ids_approx(spark, data_dir).collect()}
    assert {k for k, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_requests_per_hour_within_five_percent(spark, root, folder):
    data_dir = f"{root}/{folder}"
    sql = (f"{_VALID} SELECT date_trunc('hour', make_timestamp(arrival_ms * 1000)) AS h, "
           "count(DISTINCT req_id) FROM valid GROUP BY 1")
    exact = {h.replace(tzinfo=None): n for h, n in duck(data_dir).execute(sql).fetchall()}
    got = {r.hour_start: r.requests_estimate
           for r in traffic_reports.distinct_requests_hourly_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def _rank_ok(values: list, estimate, q: float) -> bool:
    """True when ``estimate`` is a value of rank r with |r - ceil(q*n)| <= 0.01*n."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def _groups(rows) -> dict:
    groups: dict = {}
    for key, value in rows:
        groups.setdefault(key, []).append(value)
    return groups


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_quantiles_have_the_right_rank(spark, root, folder):
    data_dir = f"{root}/{folder}"
    sql = (f"WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},{duckdb_ctes.CHANGES_CTE} "
           "SELECT trigger_type, duration_s FROM changes")
    groups = _groups(duck(data_dir).execute(sql).fetchall())
    got = request_reports.duration_quantiles_approx(spark, data_dir).collect()
    assert {r.trigger_type for r in got} == set(groups)
    for r in got:
        values = groups[r.trigger_type]
        assert r.requests == len(values)
        for q, estimate in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            assert _rank_ok(values, estimate, q), (r.trigger_type, q, estimate)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ack_latency_quantiles_have_the_right_rank(spark, root, folder):
    data_dir = f"{root}/{folder}"
    sql = (f"WITH RECURSIVE {duckdb_ctes.VERDICT_CTES},{duckdb_ctes.CHOSEN_CTE},{duckdb_ctes.CHANGES_CTE} "
           "SELECT c.trigger_type, f.first_ms - epoch_us(c.cdt) // 1000 FROM changes c "
           "JOIN (SELECT req_id, min(arrival_ms) AS first_ms FROM valid GROUP BY req_id) f ON f.req_id = c.sync_id")
    groups = _groups(duck(data_dir).execute(sql).fetchall())
    got = request_reports.ack_latency_quantiles_approx(spark, data_dir).collect()
    assert {r.trigger_type for r in got} == set(groups)
    for r in got:
        values = groups[r.trigger_type]
        assert r.requests == len(values)
        for q, estimate in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            assert _rank_ok(values, estimate, q), (r.trigger_type, q, estimate)

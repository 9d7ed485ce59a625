"""Learned reports: planted signals are found, and whole-table runs give sound output."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ackrelay.plans import learned_reports

DAY_MS = 86_400_000


def _healthy_fleet(rng: random.Random) -> list[tuple]:
    """Made-up decoded acks: 60 devices, each acking 15 requests one to three times."""
    rows = []
    for d in range(60):
        for r in range(15):
            for _ in range(rng.randint(1, 3)):
                rows.append((f"DEV{d:03d}", f"req-{d}-{r}", "ok", rng.randrange(7 * DAY_MS)))
    return rows


def test_storm_report_flags_a_stuck_device(spark):
    rng = random.Random(7)
    rows = _healthy_fleet(rng)
    # A made-up stuck device: one request resent 400 times, besides normal traffic.
    rows += [("DEV007", "stuck-req", "ok", i * 1_500_000) for i in range(400)]
    # Odd rows: no key, an unusable record, a busy but healthy device.
    rows += [(None, "stuck-req", "ok", 5), ("DEV001", None, "malformed", 9)]
    rows += [("BUSY", f"busy-{i}", "ok", i) for i in range(300)]
    decoded = spark.createDataFrame(rows, "record_key string, req_id string, status string, arrival_ms long")
    flagged = {(r.scope, r.id, r.req_id, r.acks) for r in learned_reports.storm_report(decoded).collect()}
    assert flagged == {("device", "DEV007", "stuck-req", 400), ("request", "stuck-req", "stuck-req", 401)}


def test_storm_report_is_quiet_on_a_healthy_fleet(spark):
    decoded = spark.createDataFrame(_healthy_fleet(random.Random(3)),
                                    "record_key string, req_id string, status string, arrival_ms long")
    assert learned_reports.storm_report(decoded).isEmpty()


def test_risk_model_learns_a_planted_signal(spark):
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        machine = rng.randrange(40)
        trigger = rng.choice([1, 2, 4, None])
        # Made-up history: machines 0-9 rarely acknowledge; type 2 a little less often.
        p_open = 0.8 if machine < 10 else (0.25 if trigger == 2 else 0.1)
        label = 1.0 if rng.random() < p_open else 0.0
        rows.append((f"s{i}", machine, trigger, label))
    chosen = spark.createDataFrame(
        [(s, t, 0, m, None, None, 0, 1) for s, m, t, _ in rows],
        "sync_id string, trigger_type int, trigger_ref int, machine_id long, cdt timestamp, udt timestamp,"
        " status int, log_rows long").withColumn("cdt", F.timestamp_millis(F.lit(1772582400000)))
    acknowledged = spark.createDataFrame([(s,) for s, _, _, label in rows if label == 0.0], "sync_id string")
    machines = spark.createDataFrame([(m,) for m in range(35)], "machine_id long")
    features = learned_reports.request_features(chosen, acknowledged, machines)
    model_auc, history_auc = learned_reports.holdout_auc(features)
    assert model_auc > 0.75
    assert model_auc >= history_auc - 0.02


def test_risk_scores_every_open_request(spark, root):
    data_dir = f"{root}/odd"
    scored = learned_reports.unacknowledged_request_risk(spark, data_dir)
    assert scored.columns == ["sync_id", "machine_id", "trigger_type", "cdt", "status", "risk"]
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).isEmpty()
    assert scored.select("sync_id").distinct().count() == scored.count()


def test_no_request_is_scored_by_a_model_that_saw_it(spark, root, monkeypatch):
    fitted, scored = [], []

    class Recorder:
        def fit(self, rows):
            fitted.append({r["sync_id"] for r in rows.select("sync_id").collect()})
            return self

        def transform(self, rows):
            scored.append({r["sync_id"] for r in rows.select("sync_id").collect()})
            return rows.withColumn("probability", F.lit(None))

    monkeypatch.setattr(learned_reports, "risk_pipeline", Recorder)
    monkeypatch.setattr(learned_reports, "_risk", lambda: F.lit(0.5))
    learned_reports.unacknowledged_request_risk(spark, f"{root}/sf0.001")
    assert len(fitted) == len(scored) == 2 and all(fitted) and all(scored)
    assert all(not seen & new for seen, new in zip(fitted, scored))


def test_storm_detection_on_the_tables_finds_the_hot_request(spark, root):
    from ackrelay.plans.traffic_reports import hot_request_ids
    data_dir = f"{root}/sf0.01"
    flagged = learned_reports.ack_storm_detection(spark, data_dir)
    top = hot_request_ids(spark, data_dir).orderBy("rank").first().req_id
    assert flagged.where((F.col("scope") == "request") & (F.col("id") == top)).count() == 1
    assert flagged.where(F.col("scope") == "device").count() >= 1

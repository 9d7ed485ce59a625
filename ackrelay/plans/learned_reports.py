"""Reports that learn what is normal from the ack history and flag what departs from it.

Ack storms: a healthy device acks each request a few times (retries seconds or
minutes apart); a stuck device resends one request for days. The norm is learned
from the fleet as the median and median absolute deviation (MAD) of the log of
acks per (device, request) pair; the same norm over requests is learned from acks
per request across all devices. A pair or request is flagged when its robust score
(distance from the median in scaled MADs) is large. Counting per request keeps
busy machines that legitimately ack many requests from looking stuck. Every statistic is a partial aggregate or a mergeable percentile sketch,
so a device or request holding a large share of all acks is combined map-side and
never collected whole.

Unacknowledged-request risk: a logistic regression (Spark ML) learns, over the
logged requests that are settled, the chance that the ack job leaves it unacknowledged from its
request type, its machine's history and its timing, and scores the requests that
are still open.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ackrelay.functions.payload import OK
from ackrelay.operators.updates import acknowledged_changes
from ackrelay.plans.derived import ack_tables

# Flag an entity whose log resend ratio lies this many scaled MADs above the fleet median.
STORM_SCORE = 6.0
# Scale that makes the MAD estimate a standard deviation for normal data.
MAD_SCALE = 1.4826
# Least spread assumed (natural log units), so a fleet of identical devices still
# needs a departure of exp(STORM_SCORE * MIN_LOG_SPREAD) ~ 20 times the norm.
MIN_LOG_SPREAD = 0.5
PERCENTILE_ACCURACY = 10_000

# Smoothing weight (in requests) of the fleet-wide acknowledged share in a machine's history.
HISTORY_PRIOR_WEIGHT = 5.0
RISK_SEED = 17
# Requests younger than this, seen from the latest one, may still be acknowledged.
SETTLED_DAYS = 0.25


def flag_departures(entities: DataFrame, scope: str, threshold: float = STORM_SCORE) -> DataFrame:
    """Entities (id, req_id, acks, first_arrival_ms, last_arrival_ms) whose ack count
    departs upwards from the norm learned over all of them.

    Output adds scope, fleet_acks (the median count) and score; flagged rows only.
    """
    log_acks = F.log(F.col("acks").cast("double"))
    # The fleet norm is two numbers, each one global sketch aggregate.
    median = float(entities.agg(F.percentile_approx(log_acks, 0.5, PERCENTILE_ACCURACY)).first()[0] or 0.0)
    deviation = F.abs(log_acks - F.lit(median))
    mad = float(entities.agg(F.percentile_approx(deviation, 0.5, PERCENTILE_ACCURACY)).first()[0] or 0.0)
    scale = max(mad * MAD_SCALE, MIN_LOG_SPREAD)
    score = (log_acks - F.lit(median)) / F.lit(scale)
    return (entities.withColumn("score", score).where(F.col("score") >= F.lit(threshold))
            .select(F.lit(scope).alias("scope"), "id", "req_id", "acks",
                    F.exp(F.lit(median)).alias("fleet_acks"), "score", "first_arrival_ms", "last_arrival_ms"))


def storm_report(decoded_records: DataFrame, threshold: float = STORM_SCORE) -> DataFrame:
    """Device-request pairs and requests resent far more often than the fleet norm.

    scope 'device': id is the record key, and the pair's norm is learned over all
    (device, request) pairs, so a stuck device stands out however many other
    requests it acks normally. scope 'request': id is the request, counted over all
    devices (and records without a key).
    """
    valid = decoded_records.where(F.col("status") == OK)
    counts = [F.count(F.lit(1)).alias("acks"), F.min("arrival_ms").alias("first_arrival_ms"),
              F.max("arrival_ms").alias("last_arrival_ms")]
    pairs = (valid.where(F.col("record_key").isNotNull())
             .groupBy(F.col("record_key").alias("id"), "req_id").agg(*counts))
    requests = valid.groupBy("req_id").agg(*counts).withColumn("id", F.col("req_id"))
    return (flag_departures(pairs, "device", threshold)
            .unionByName(flag_departures(requests, "request", threshold)))


def ack_storm_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices and requests resending one request far more than the fleet's learned norm."""
    return storm_report(ack_tables(spark, data_dir).decoded_records)


def request_features(chosen: DataFrame, acknowledged: DataFrame, machines: DataFrame) -> DataFrame:
    """One row per logged request with its label and features.

    label is 1.0 when the ack job leaves the request unacknowledged. Machine history
    is the smoothed acknowledged share of the machine's *other* requests (leave one
    out, so a request never sees its own label) and its request count.
    """
    acked_ids = acknowledged.select("sync_id", F.lit(1.0).alias("_acked"))
    known = machines.select("machine_id").distinct().select("machine_id", F.lit(1.0).alias("machine_known"))
    rows = (chosen.join(acked_ids, "sync_id", "left")
            .withColumn("acked", F.coalesce("_acked", F.lit(0.0)))
            .withColumn("machine", F.coalesce("machine_id", F.lit(0).cast("long"))))
    prior = float(rows.agg(F.avg("acked")).first()[0] or 0.0)
    history = rows.groupBy("machine").agg(F.count(F.lit(1)).alias("m_requests"),
                                          F.sum("acked").alias("m_acked"))
    others = F.col("m_requests") - F.lit(1)
    share = ((F.col("m_acked") - F.col("acked") + F.lit(prior * HISTORY_PRIOR_WEIGHT))
             / (others + F.lit(HISTORY_PRIOR_WEIGHT)))
    cdt_ms = F.unix_millis("cdt")
    return (rows.join(history, "machine")
            .join(known, "machine_id", "left")
            .select("sync_id", "machine_id", "trigger_type", "cdt", "status",
                    (F.lit(1.0) - F.col("acked")).alias("label"),
                    (F.coalesce("trigger_type", F.lit(-1)) + F.lit(1)).alias("type_index"),
                    share.alias("machine_acked_share"),
                    F.log1p(others.cast("double")).alias("machine_other_requests"),
                    F.coalesce("machine_known", F.lit(0.0)).alias("machine_known"),
                    # UTC hour of day and day of week (0 = Thursday), whatever the session zone.
                    F.pmod(F.floor(cdt_ms / F.lit(3_600_000)), F.lit(24)).cast("int").alias("cdt_hour"),
                    F.pmod(F.floor(cdt_ms / F.lit(86_400_000)), F.lit(7)).cast("int").alias("cdt_weekday"),
                    (cdt_ms / F.lit(86_400_000.0)).alias("cdt_day")))


def risk_pipeline() -> Pipeline:
    """Feature encoding and a regularised logistic regression."""
    encoder = OneHotEncoder(inputCols=["type_index", "cdt_hour", "cdt_weekday"],
                            outputCols=["type_vec", "hour_vec", "weekday_vec"], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["type_vec", "hour_vec", "weekday_vec", "machine_acked_share",
                   "machine_other_requests", "machine_known", "cdt_day"],
        outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               elasticNetParam=0.0, maxIter=50, standardization=True)
    return Pipeline(stages=[encoder, assembler, model])


def _risk() -> F.Column:
    """The model's probability of the positive class (left unacknowledged)."""
    return F.element_at(vector_to_array(F.col("probability")), 2)


def score_open_requests(features: DataFrame) -> DataFrame:
    """Score the requests that are still open, each by a model that was fitted without it.

    Requests are dealt into two halves by their ids; the model of one half scores the other.
    A request with status 1 that no ack explains was acknowledged before, so it is
    neither open nor an example of one that stays unacknowledged. The latest requests may
    still be acknowledged, so they are scored but not learned from.
    """
    explained = features.where((F.col("label") == F.lit(0.0)) | (F.col("status") != 1)).withColumn(
        "half", F.pmod(F.xxhash64("sync_id"), F.lit(2)))
    settled = F.col("cdt_day") <= F.lit(features.agg(F.max("cdt_day")).first()[0]) - F.lit(SETTLED_DAYS)
    scored = [risk_pipeline().fit(explained.where(settled & (F.col("half") != half)))
              .transform(explained.where((F.col("label") == F.lit(1.0)) & (F.col("half") == half))) for half in (0, 1)]
    return scored[0].unionByName(scored[1]).select("sync_id", "machine_id", "trigger_type", "cdt", "status", _risk().alias("risk"))


def unacknowledged_request_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open requests with their learned chance of never being acknowledged."""
    t = ack_tables(spark, data_dir)
    acknowledged = acknowledged_changes(t.acked_ids, t.chosen)
    features = request_features(t.chosen, acknowledged, t.machines).checkpoint(eager=True)
    return score_open_requests(features)


def holdout_auc(features: DataFrame, seed: int = RISK_SEED) -> tuple[float, float]:
    """Area under the ROC curve of the model and of the machine-history feature alone,
    on a held-out fifth of the requests."""
    train, test = features.randomSplit([0.8, 0.2], seed=seed)
    scored = risk_pipeline().fit(train).transform(test).withColumn("risk", _risk())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="risk")
    model_auc = evaluator.evaluate(scored)
    history_auc = evaluator.evaluate(scored.withColumn("risk", F.lit(1.0) - F.col("machine_acked_share")))
    return model_auc, history_auc


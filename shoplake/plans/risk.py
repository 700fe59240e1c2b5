"""Fraud-rule and air-quality queries over a warehouse folder's ``card_txns`` and ``air_readings``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.models import fraud
from shoplake.operators import recent, risk
from shoplake.session import scratch_path
from shoplake.sources import tables
from shoplake.sources.files import write_parquet

SCORED_COLUMNS = ("txn_id", "customer_id", "amount", "is_international", "merchant_category",
                  "label_is_fraud", "risk_score", "alert")


def fraud_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rule points and alert per card transaction."""
    return risk.score_transactions(tables.card_txns(spark, root)).select(*SCORED_COLUMNS)


def fraud_alert_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and false positive rate of the alert rule."""
    return risk.alert_metrics(fraud_risk_scores(spark, root))


def evaluate_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the rule score against reviewed labels."""
    return risk.auc_of_point_score(fraud_risk_scores(spark, root), "risk_score", "label_is_fraud")


def fraud_customer_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction with its customer's count and amount over the past hour, a burst flag and the rule score."""
    merged = risk.merged_transactions(risk.score_transactions(tables.card_txns(spark, root)))
    return recent.hourly_velocity(merged).select("customer_id", "txn_id", "ts", "amount", "txns_1h", "amount_1h",
                                                 "is_burst", "risk_score", "alert")


def fraud_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``card_txns`` with its customer's count and amount over the hour before it."""
    velocity = fraud_customer_velocity(spark, root).select("customer_id", "txn_id", "txns_1h", "amount_1h")
    return tables.card_txns(spark, root).join(velocity, ["customer_id", "txn_id"], "left")


@dataclass
class FraudScores:
    scored: DataFrame
    holdout_auc: float | None


def run_fraud_model(txns: DataFrame, model_path: str, scored_path: str) -> FraudScores:
    """Whole model job: learn from reviewed transactions, save the model and store a probability for all.

    The area under the ROC curve is measured on a fifth of the reviewed transactions, chosen by a hash
    of their ids, with a model that learned from the others.
    """
    spark = txns.sparkSession
    fifth = F.pmod(F.xxhash64("customer_id", "txn_id"), F.lit(5)) == 0
    held_out = fraud.score(fraud.train(txns.where(~fifth)), txns.where(fifth))
    scored_fifth = held_out.where(F.col(fraud.LABEL).isin(0, 1) & F.col("fraud_probability").isNotNull())
    classes = scored_fifth.select(fraud.LABEL).distinct().count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="fraud_probability", labelCol=fraud.LABEL).evaluate(
        scored_fifth.withColumn(fraud.LABEL, F.col(fraud.LABEL).cast("double"))) if classes == 2 else None
    model = fraud.train(txns)
    if model is not None:
        model.write().overwrite().save(model_path)
    write_parquet(fraud.score(model, txns), scored_path)
    return FraudScores(spark.read.parquet(scored_path), auc)


def score_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """A fraud probability for every card transaction, from a newly trained model."""
    inputs = scratch_path(spark, "fraud-inputs")
    fraud_inputs(spark, root).write.parquet(inputs)
    result = run_fraud_model(spark.read.parquet(inputs), scratch_path(spark, "fraud-model"), scratch_path(spark, "fraud-scores"))
    return result.scored.select("txn_id", "customer_id", "label_is_fraud", "fraud_probability")


def flag_sensor_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every air reading with its anomaly flag."""
    return risk.flag_anomalies(tables.air_readings(spark, root)).select(
        "sensor_id", "reading_ts", "pm25", "zone", "is_anomaly")


def anomaly_rate(spark: SparkSession, root: str) -> DataFrame:
    """Readings, anomalies and their ratio over the whole table."""
    return risk.anomaly_rate(flag_sensor_anomalies(spark, root))


def sensor_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Readings, fine dust and anomalies per sensor and hour."""
    return risk.hourly_profile(flag_sensor_anomalies(spark, root))


def top_anomalous_sensors(spark: SparkSession, root: str) -> DataFrame:
    """The three sensors with the most anomalous readings."""
    return risk.top_anomalous_sensors(flag_sensor_anomalies(spark, root))


# Reference SQL (DuckDB dialect) over the raw tables.
FRAUD_RISK_SCORES_SQL = """SELECT txn_id, customer_id, amount, is_international, merchant_category,
  label_is_fraud, risk_score, CAST(CASE WHEN risk_score >= 3 THEN 1 ELSE 0 END AS INTEGER) AS alert
FROM (SELECT *, CAST((CASE WHEN amount >= 1000 THEN 2 ELSE 0 END)
  + (CASE WHEN is_international = 1 THEN 2 ELSE 0 END)
  + (CASE WHEN merchant_category IN ('electronics', 'travel') THEN 1 ELSE 0 END) AS INTEGER) AS risk_score
  FROM card_txns)"""

FRAUD_ALERT_METRICS_SQL = f"""WITH c AS (
  SELECT count_if(alert = 1 AND label_is_fraud = 1) AS tp, count_if(alert = 1 AND label_is_fraud = 0) AS fp,
    count_if(alert = 0 AND label_is_fraud = 0) AS tn, count_if(alert = 0 AND label_is_fraud = 1) AS fn
  FROM ({FRAUD_RISK_SCORES_SQL}))
SELECT tp, fp, tn, fn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS false_positive_rate FROM c"""

EVALUATE_AUC_SQL = f"""WITH s AS (
  SELECT risk_score AS score, label_is_fraud AS y FROM ({FRAUD_RISK_SCORES_SQL}) WHERE label_is_fraud IN (0, 1)),
g AS (SELECT score, count_if(y = 1) AS pos, count_if(y = 0) AS neg FROM s GROUP BY score),
w AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
  AS neg_below FROM g),
t AS (SELECT coalesce(sum(pos), 0) AS positives, coalesce(sum(neg), 0) AS negatives,
  sum(pos * (neg_below + 0.5 * neg)) AS u FROM w)
SELECT CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS auc
FROM t"""

FLAG_SENSOR_ANOMALIES_SQL = """SELECT sensor_id, reading_ts, pm25, zone,
  CAST(CASE WHEN pm25 >= 80 THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly FROM air_readings"""

ANOMALY_RATE_SQL = f"""SELECT count(*) AS readings, CAST(coalesce(sum(is_anomaly), 0) AS BIGINT) AS anomalies,
  CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(is_anomaly), 0) / count(*) END AS anomaly_rate
FROM ({FLAG_SENSOR_ANOMALIES_SQL})"""

TOP_ANOMALOUS_SENSORS_SQL = f"""SELECT sensor_id, CAST(sum(is_anomaly) AS BIGINT) AS anomalies
FROM ({FLAG_SENSOR_ANOMALIES_SQL}) GROUP BY sensor_id ORDER BY anomalies DESC, sensor_id LIMIT 3"""

FRAUD_CUSTOMER_VELOCITY_SQL = """WITH s AS (
  SELECT *, coalesce(try_strptime(txn_ts, '%Y-%m-%d %H:%M:%S'), try_strptime(txn_ts, '%Y-%m-%dT%H:%M:%S')) AS t,
    (CASE WHEN amount >= 1000 THEN 2 ELSE 0 END) + (CASE WHEN is_international = 1 THEN 2 ELSE 0 END)
    + (CASE WHEN merchant_category IN ('electronics', 'travel') THEN 1 ELSE 0 END) AS points FROM card_txns),
m AS (SELECT customer_id, txn_id, min(t) AS ts, max(amount) AS amount, CAST(max(points) AS INTEGER) AS risk_score
  FROM s GROUP BY 1, 2),
v AS (SELECT *, CASE WHEN ts IS NOT NULL THEN count(*) OVER hour END AS txns_1h,
    CASE WHEN ts IS NOT NULL THEN sum(amount) OVER hour END AS amount_1h
  FROM m WINDOW hour AS (PARTITION BY customer_id ORDER BY ts
    RANGE BETWEEN INTERVAL 3599 SECOND PRECEDING AND CURRENT ROW))
SELECT customer_id, txn_id, ts, amount, txns_1h, amount_1h,
  CAST(coalesce(txns_1h >= 3, false) AS INTEGER) AS is_burst, risk_score, CAST(risk_score >= 3 AS INTEGER) AS alert
FROM v"""

SENSOR_HOURLY_PROFILE_SQL = f"""SELECT sensor_id, date_trunc('hour', coalesce(
    try_strptime(reading_ts, '%Y-%m-%d %H:%M:%S'), try_strptime(reading_ts, '%Y-%m-%dT%H:%M:%S'))) AS hour,
  count(*) AS readings, avg(pm25) AS mean_pm25, max(pm25) AS max_pm25, CAST(sum(is_anomaly) AS BIGINT) AS anomalies
FROM ({FLAG_SENSOR_ANOMALIES_SQL}) GROUP BY 1, 2"""

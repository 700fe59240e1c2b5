"""Rule-based fraud scoring and sensor anomaly flags, with their evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import SPACE_LAYOUT, T_LAYOUT, null_safe_ratio, parse_timestamp, safe_ratio

# Fraud rule points: a large amount, use abroad, and a risky merchant category.
LARGE_AMOUNT = 1000.0
LARGE_AMOUNT_POINTS = 2
INTERNATIONAL_POINTS = 2
RISKY_CATEGORIES = ("electronics", "travel")
RISKY_CATEGORY_POINTS = 1
ALERT_AT = 3

# Fine-dust reading at or above which a sensor reading is an anomaly.
PM25_THRESHOLD = 80.0


def risk_score(amount: str = "amount", international: str = "is_international",
               category: str = "merchant_category", large_amount: float = LARGE_AMOUNT,
               risky: Sequence[str] = RISKY_CATEGORIES) -> Column:
    """Sum of rule points; a NULL input earns no points. Categories compare exactly."""
    return (
        F.when(F.col(amount) >= large_amount, LARGE_AMOUNT_POINTS).otherwise(0)
        + F.when(F.col(international) == 1, INTERNATIONAL_POINTS).otherwise(0)
        + F.when(F.col(category).isin(*risky), RISKY_CATEGORY_POINTS).otherwise(0)
    ).cast("int")


def score_transactions(txns: DataFrame, alert_at: int = ALERT_AT) -> DataFrame:
    """Add ``risk_score`` and ``alert`` (1 from ``alert_at`` points, so any two rules)."""
    scored = txns.withColumn("risk_score", risk_score())
    return scored.withColumn("alert", F.when(F.col("risk_score") >= alert_at, 1).otherwise(0).cast("int"))


def time_in_either_layout(text: str) -> Column:
    """A time with a space or a T in the middle, as UTC; other text gives NULL."""
    return F.coalesce(parse_timestamp(text, SPACE_LAYOUT), parse_timestamp(text, T_LAYOUT))


def merged_transactions(scored: DataFrame) -> DataFrame:
    """One row per customer's transaction: repeats merge into the earliest time and the largest values."""
    return scored.groupBy("customer_id", "txn_id").agg(
        F.min(time_in_either_layout("txn_ts")).alias("ts"),
        *[F.max(c).alias(c) for c in ("amount", "risk_score", "alert")])


def alert_metrics(scored: DataFrame, alert: str = "alert", label: str = "label_is_fraud") -> DataFrame:
    """Confusion counts of the alert against reviewed labels, with precision, recall and FPR.

    Unlabelled rows count nowhere; an empty denominator gives 0.0.
    """
    a, y = F.col(alert), F.col(label)
    counts = scored.agg(
        F.count_if((a == 1) & (y == 1)).alias("tp"),
        F.count_if((a == 1) & (y == 0)).alias("fp"),
        F.count_if((a == 0) & (y == 0)).alias("tn"),
        F.count_if((a == 0) & (y == 1)).alias("fn"),
    )
    return counts.select(
        "tp", "fp", "tn", "fn",
        safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
        safe_ratio("fp", F.col("fp") + F.col("tn")).alias("false_positive_rate"),
    )


def auc_of_point_score(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Exact ROC AUC of a score with few distinct values (rule points), ties counting half.

    AUC is the chance that a random positive outscores a random negative.
    Rows are first reduced, in a distributed aggregate, to one row per distinct
    score with its positive and negative counts; the running count of
    negatives below each score is then a window over that handful of rows.
    Returns ``positives``, ``negatives`` and ``auc`` (NULL when a class is empty).
    """
    y = F.col(label)
    per_score = (scored.where(y.isin(0, 1))
                 .groupBy(score)
                 .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    below = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    wins = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = wins.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_u"),
    )
    return totals.select(
        "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
    )


def flag_anomalies(readings: DataFrame, col: str = "pm25", threshold: float = PM25_THRESHOLD) -> DataFrame:
    """``is_anomaly`` = 1 at or above ``threshold``, else 0 (a missing reading too)."""
    return readings.withColumn("is_anomaly", F.when(F.col(col) >= threshold, 1).otherwise(0).cast("int"))


def anomaly_rate(flagged: DataFrame) -> DataFrame:
    """Readings, anomalies and their ratio over the whole table (NULL when empty)."""
    agg = flagged.agg(F.count(F.lit(1)).alias("readings"),
                      F.coalesce(F.sum("is_anomaly"), F.lit(0)).cast("bigint").alias("anomalies"))
    return agg.select("readings", "anomalies", null_safe_ratio("anomalies", "readings").alias("anomaly_rate"))


def hourly_profile(flagged: DataFrame) -> DataFrame:
    """Readings, mean and highest fine dust, and anomalies per sensor and UTC hour.

    Readings without a readable time form one row per sensor, with a NULL hour.
    """
    hour = F.date_trunc("hour", time_in_either_layout("reading_ts")).alias("hour")
    return flagged.groupBy("sensor_id", hour).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("pm25").alias("mean_pm25"), F.max("pm25").alias("max_pm25"),
        F.sum("is_anomaly").cast("bigint").alias("anomalies"))


def top_anomalous_sensors(flagged: DataFrame, k: int = 3, sensor: str = "sensor_id") -> DataFrame:
    """The ``k`` sensors with the most anomalies, ties broken by sensor id.

    ``orderBy`` plus ``limit`` plans as a top-k (``TakeOrderedAndProject``), so
    no global sort of the per-sensor table happens.
    """
    return (flagged.groupBy(sensor)
            .agg(F.sum("is_anomaly").cast("bigint").alias("anomalies"))
            .orderBy(F.col("anomalies").desc(), F.col(sensor).asc())
            .limit(k))

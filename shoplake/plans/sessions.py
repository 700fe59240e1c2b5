"""Session dataset, purchase model, clustering and basket-rule jobs.

The dataset job turns landed events into per-session feature rows and
writes them as Parquet; the model jobs read that table. Query functions that
take a warehouse folder build the dataset from ``site_events`` first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.models import baskets, clusters, purchase
from shoplake.operators import lake
from shoplake.operators.dataset import GROUP_KEYS, complete_rows, session_dataset
from shoplake.session import scratch_path
from shoplake.sources import tables
from shoplake.sources.files import write_parquet
from shoplake.sources.landed_json import read_landing_events, read_landing_events_inferred


def build_session_dataset(spark: SparkSession, landing_root: str, dataset_path: str) -> DataFrame:
    """Whole dataset job: landed JSON lines to per-session feature rows, written as Parquet."""
    write_parquet(session_dataset(read_landing_events(spark, landing_root)), dataset_path)
    return spark.read.parquet(dataset_path)


def dataset_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per-session feature rows built from a warehouse folder's ``site_events``."""
    return session_dataset(tables.site_events(spark, root))


def materialized_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The session dataset of a warehouse folder written to a fresh Parquet table and read back."""
    path = scratch_path(spark, "session-dataset")
    dataset_from_tables(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered indexes of the dataset's countries and channels."""
    return purchase.category_indexes(dataset_from_tables(spark, root))


def one_hot_categories(spark: SparkSession, root: str) -> DataFrame:
    """Country and channel indicator arrays per session row."""
    out = purchase.one_hot(materialized_dataset(spark, root))
    return out.select(*GROUP_KEYS, "country_vec", "channel_vec")


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """Model input arrays of complete rows, with category slots indexed over all rows."""
    dataset = materialized_dataset(spark, root)
    rows = complete_rows(purchase.encode(dataset))
    assembled = purchase.feature_assembler().transform(rows)
    return assembled.select(*GROUP_KEYS, vector_to_array("features").alias("features"))


def scale_features(spark: SparkSession, root: str) -> DataFrame:
    """The five numerics of complete session rows scaled by their sample deviation."""
    return clusters.scaled_columns(complete_rows(materialized_dataset(spark, root)))


def run_clustering(spark: SparkSession, dataset_path: str, out: str) -> DataFrame:
    """Whole clustering job: the dataset table's complete rows with their cluster, written as Parquet."""
    write_parquet(clusters.cluster(complete_rows(spark.read.parquet(dataset_path))), out)
    return spark.read.parquet(out)


def cluster_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means behaviour clusters over the session dataset Parquet table."""
    return clusters.cluster(complete_rows(materialized_dataset(spark, root)))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per behaviour cluster: session count, mean raw features and purchase rate."""
    from shoplake.operators.dataset import NUMERIC_FEATURES

    rows = complete_rows(materialized_dataset(spark, root))
    clustered = clusters.cluster(rows, keep=GROUP_KEYS + NUMERIC_FEATURES + (purchase.LABEL,))
    return clusters.profile(clustered)


@dataclass
class TrainingResult:
    model: PipelineModel
    scored: DataFrame
    auc: float


def train_purchase_model(spark: SparkSession, dataset_path: str, model_path: str, scored_path: str) -> TrainingResult:
    """Whole training job: fit on the dataset table, save the model, store its rows' scores, report AUC.

    The reported AUC is measured on the training rows themselves; the label
    partly leaks through the counts, so it is not a measure of model quality
    (see ``holdout_auc``).
    """
    sessions = complete_rows(spark.read.parquet(dataset_path))
    model = purchase.train(sessions)
    purchase.save(model, model_path)
    write_parquet(purchase.score(model, sessions, keep=GROUP_KEYS + (purchase.LABEL,)), scored_path)
    scored = spark.read.parquet(scored_path)
    return TrainingResult(model, scored, purchase.scored_auc(scored))


def _trained_from_tables(spark: SparkSession, root: str) -> TrainingResult:
    path = scratch_path(spark, "session-dataset")
    dataset_from_tables(spark, root).write.parquet(path)
    return train_purchase_model(spark, path, scratch_path(spark, "purchase-model"),
                                scratch_path(spark, "scored-sessions"))


def train_purchase_model_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Train, score and save the purchase model on a warehouse folder; returns the scored rows."""
    return _trained_from_tables(spark, root).scored


def score_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Score complete session rows with the saved purchase model."""
    model_path = scratch_path(spark, "purchase-model")
    dataset = materialized_dataset(spark, root)
    sessions = complete_rows(dataset)
    purchase.save(purchase.train(sessions), model_path)
    return purchase.score(purchase.load(model_path), sessions)


def holdout_auc(sessions: DataFrame, train_share: float = 0.8, seed: int = 7) -> DataFrame:
    """Fit on a random ``train_share`` of rows and measure ROC AUC of ``p1`` on the rest.

    One row: ``train_rows``, ``test_rows`` and ``auc_test`` (NULL when the
    held-out rows lack either label).
    """
    spark = sessions.sparkSession
    train_part, test_part = sessions.randomSplit([train_share, 1 - train_share], seed)
    model = purchase.train(train_part)
    counts = test_part.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(F.col(purchase.LABEL) == 1).alias("pos")).first()
    n_train = train_part.count()
    auc = None
    if 0 < counts["pos"] < counts["n"]:
        scored = model.transform(test_part.withColumn(purchase.LABEL, F.col(purchase.LABEL).cast("double")))
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=purchase.LABEL,
                                            metricName="areaUnderROC", numBins=0).evaluate(scored)
    return spark.createDataFrame([(n_train, counts["n"], auc)], "train_rows bigint, test_rows bigint, auc_test double")


def purchase_model_holdout_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of the purchase model on a random 20% held out from fitting."""
    return holdout_auc(complete_rows(materialized_dataset(spark, root)))


def save_and_reload(model: PipelineModel, sessions: DataFrame, path: str) -> DataFrame:
    """Save ``model`` (replacing any copy), load it back and score with both.

    Both scores come from one pass over ``sessions``: the first model's
    output is renamed before the loaded copy scores the same rows.
    """
    purchase.save(model, path)
    loaded = purchase.load(path)
    first = model.transform(sessions).select(
        *sessions.columns, vector_to_array("probability")[1].alias("p1_saved"))
    both = purchase.score(loaded, first, keep=GROUP_KEYS + ("p1_saved",))
    return both.select(*GROUP_KEYS, "p1_saved", F.col("p1").alias("p1_loaded"))


def save_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the purchase model before saving and after loading it back."""
    sessions = complete_rows(materialized_dataset(spark, root))
    return save_and_reload(purchase.train(sessions), sessions, scratch_path(spark, "purchase-model"))


def score_report(scored: DataFrame) -> DataFrame:
    """One row: ``slice`` = overall, scored ``rows`` and mean non-NULL ``p1``."""
    return scored.agg(F.lit("overall").alias("slice"), F.count(F.lit(1)).alias("rows"),
                      F.avg("p1").alias("avg_score"))


def score_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Score report of the trained model, published as a one-row CSV."""
    return publish_score_report(_trained_from_tables(spark, root).scored, scratch_path(spark, "score-report"))


def publish_score_report(scored: DataFrame, path: str) -> DataFrame:
    """Write the report on stored scores as one CSV file and read it back."""
    lake.write_csv_report(score_report(scored), path)
    return scored.sparkSession.read.option("header", True).schema("slice string, rows bigint, avg_score double").csv(path)


def basket_rules_job(spark: SparkSession, landing_root: str) -> DataFrame:
    """Whole basket job: landed JSON lines (schema inferred) to product association rules."""
    return baskets.product_rules(read_landing_events_inferred(spark, landing_root))


def basket_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between products bought in the same session."""
    return baskets.product_rules(tables.site_events(spark, root))


def category_affinity_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between catalog categories bought in the same session."""
    return baskets.category_rules(tables.site_events(spark, root), tables.product_catalog(spark, root))


# Reference SQL (DuckDB dialect) for the session dataset and category indexes.
SESSION_DATASET_SQL = """WITH f AS (
  SELECT *, try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS ts FROM site_events
  WHERE user_agent IS NOT NULL AND NOT contains(lower(user_agent), 'bot')),
filled AS (SELECT event_id, user_id, session_id, event_type, product_id, qty, price,
  coalesce(country, 'UNKNOWN') AS country, coalesce(channel, 'UNKNOWN') AS channel, event_ts, user_agent, ts FROM f),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts DESC NULLS LAST,
    md5(concat_ws('|', user_id, session_id, event_type, product_id, qty, price, country, channel, event_ts, user_agent,
      ts)) DESC) AS rn FROM filled) WHERE rn = 1),
g AS (
  SELECT session_id, user_id, country, channel, count(*) AS events_total,
    count(*) FILTER (WHERE event_type = 'view') AS views,
    count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
    count(DISTINCT product_id) AS unique_products, max(ts) AS last_event_ts
  FROM kept GROUP BY 1, 2, 3, 4),
s AS (
  SELECT session_id, min(ts) AS session_start_ts, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS lbl
  FROM kept WHERE session_id IS NOT NULL GROUP BY 1)
SELECT g.session_id, g.user_id, g.country, g.channel, g.events_total, g.views, g.add_to_cart,
  g.unique_products, g.last_event_ts, s.session_start_ts,
  CAST(epoch(g.last_event_ts) - epoch(s.session_start_ts) AS BIGINT) AS session_duration_seconds,
  CAST(coalesce(s.lbl, 0) AS INTEGER) AS label_purchase_24h
FROM g LEFT JOIN s ON g.session_id = s.session_id"""

INDEX_CATEGORIES_SQL = f"""WITH d AS ({SESSION_DATASET_SQL}),
c AS (SELECT 'country' AS column_name, country AS value, count(*) AS frequency FROM d GROUP BY 2
      UNION ALL SELECT 'channel', channel, count(*) FROM d GROUP BY 2)
SELECT column_name, value, frequency,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS idx
FROM c WHERE value IS NOT NULL"""

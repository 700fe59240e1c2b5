from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shoplake.models import fraud
from shoplake.operators import risk
from shoplake.plans import risk as plans


def rank_auc(rows, score: str) -> float:
    """The chance that a fraud outscores a genuine transaction, ties counting half."""
    frame = rows.dropna(subset=["label_is_fraud"])
    ranks = frame[score].rank()
    frauds = frame["label_is_fraud"] == 1
    n, m = frauds.sum(), (~frauds).sum()
    return (ranks[frauds].sum() - n * (n + 1) / 2) / (n * m)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_probabilities_are_calibrated_and_rank_frauds(spark, data_root, tmp_dir, folder):
    inputs = risk.score_transactions(plans.fraud_inputs(spark, f"{data_root}/{folder}")).cache()
    model = os.path.join(tmp_dir, "model")
    result = plans.run_fraud_model(inputs, model, os.path.join(tmp_dir, "scored"))
    rows = result.scored.toPandas()
    assert len(rows) == spark.read.parquet(f"{data_root}/{folder}/card_txns.parquet").count()
    assert rows["fraud_probability"].between(0, 1).all()
    reviewed = rows.dropna(subset=["label_is_fraud"])
    assert abs(reviewed["fraud_probability"].mean() - reviewed["label_is_fraud"].mean()) < 0.02
    assert rank_auc(rows, "fraud_probability") >= rank_auc(rows, "risk_score") - 0.02
    same = rows.groupby([*fraud.NUMBERS, fraud.CATEGORY], dropna=False)["fraud_probability"].nunique()
    assert (same == 1).all()
    again = fraud.score(PipelineModel.load(model), inputs).agg(F.sum("fraud_probability")).first()[0]
    assert abs(again - rows["fraud_probability"].sum()) < 1e-6 * len(rows)
    assert folder == "odd" or result.holdout_auc > 0.6


def test_one_label_gives_no_probability(spark, tmp_dir):
    # Made-up transactions, all genuine or not reviewed.
    txns = spark.createDataFrame([("t1", "c", 5.0, 0, "fuel", 1, 5.0, 0), ("t2", "c", None, None, None, None, None, None)],
                                 "txn_id string, customer_id string, amount double, is_international int,"
                                 "merchant_category string, txns_1h long, amount_1h double, label_is_fraud int")
    result = plans.run_fraud_model(txns, os.path.join(tmp_dir, "model"), os.path.join(tmp_dir, "scored"))
    assert result.holdout_auc is None and result.scored.where("fraud_probability is null").count() == 2

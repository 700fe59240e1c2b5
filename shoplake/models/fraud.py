"""Fraud model: a probability for every card transaction, whatever inputs it lacks.

Each input is cut into ranges, with a range of its own for missing values, and a logistic regression
weighs the ranges. Its intercept is free and nothing is regularised, so the probabilities of the rows
it learns from add up to their frauds. Ranges follow the data's quantiles and the fraud rule's limit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.risk import LARGE_AMOUNT

NUMBERS = ("amount", "is_international", "txns_1h", "amount_1h")
CATEGORY = "merchant_category"
LABEL = "label_is_fraud"
RANGES = 16
# Largest error of a range's limit, as a share of all rows.
QUANTILE_ERROR = 0.001


def _prepared(txns: DataFrame) -> DataFrame:
    """Numbers as doubles and the category as text, so that a missing value is a value like others."""
    return txns.withColumns({**{f"_{name}": F.coalesce(F.col(name).cast("double"), F.lit(float("nan"))) for name in NUMBERS},
                             "_category": F.coalesce(F.concat(F.lit("="), CATEGORY), F.lit("none"))})


def _limits(txns: DataFrame, name: str) -> list[float]:
    """Where the ranges of an input begin: at quantiles of its values, at the rule's limit and at its integers."""
    shares = [i / RANGES for i in range(1, RANGES)]
    limits = set(txns.approxQuantile(name, shares, QUANTILE_ERROR))
    if name == "is_international":
        limits |= {0.5, 1.0}
    if name.startswith("amount"):
        limits.add(LARGE_AMOUNT)
    return [-float("inf"), *sorted(limits), float("inf")]


def train(txns: DataFrame, max_iter: int = 50) -> PipelineModel | None:
    """Fit on rows with a label; None if they lack one of the two labels."""
    reviewed = _prepared(txns.where(F.col(LABEL).isin(0, 1))).withColumn("_label", F.col(LABEL).cast("double"))
    if len(reviewed.select(LABEL).distinct().take(2)) < 2:
        return None
    ranges = Bucketizer(splitsArray=[_limits(txns, name) for name in NUMBERS], inputCols=[f"_{name}" for name in NUMBERS],
                        outputCols=[f"_{name}_range" for name in NUMBERS], handleInvalid="keep")
    category = StringIndexer(inputCol="_category", outputCol="_category_range", handleInvalid="keep")
    indexes = [*ranges.getOutputCols(), "_category_range"]
    encoder = OneHotEncoder(inputCols=indexes, outputCols=[f"{name}_vec" for name in indexes], handleInvalid="keep")
    features = VectorAssembler(inputCols=encoder.getOutputCols(), outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                                    rawPredictionCol="_raw", predictionCol="_prediction", maxIter=max_iter, regParam=0.0)
    return Pipeline(stages=[ranges, category, encoder, features, regression]).fit(reviewed)


def score(model: PipelineModel | None, txns: DataFrame) -> DataFrame:
    """``txns`` with ``fraud_probability``, NULL without a model. Rows with equal inputs get the same."""
    if model is None:
        return txns.withColumn("fraud_probability", F.lit(None).cast("double"))
    return model.transform(_prepared(txns)).select(*txns.columns, vector_to_array("_probability")[1].alias("fraud_probability"))

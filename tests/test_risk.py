from __future__ import annotations

import pytest

from shoplake.operators import risk
from shoplake.plans import risk as plans
from tests.helpers import assert_same_rows, duck

CASES = [
    (plans.fraud_risk_scores, plans.FRAUD_RISK_SCORES_SQL),
    (plans.fraud_alert_metrics, plans.FRAUD_ALERT_METRICS_SQL),
    (plans.evaluate_auc, plans.EVALUATE_AUC_SQL),
    (plans.flag_sensor_anomalies, plans.FLAG_SENSOR_ANOMALIES_SQL),
    (plans.anomaly_rate, plans.ANOMALY_RATE_SQL),
    (plans.fraud_customer_velocity, plans.FRAUD_CUSTOMER_VELOCITY_SQL),
    (plans.sensor_hourly_profile, plans.SENSOR_HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    root = f"{data_root}/{folder}"
    got = query(spark, root).toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


def test_top_sensors_multiset(spark, data_root):
    root = f"{data_root}/odd"
    got = sorted(r.anomalies for r in plans.top_anomalous_sensors(spark, root).collect())
    want = sorted(duck(root, plans.TOP_ANOMALOUS_SENSORS_SQL)["anomalies"].tolist())
    assert got == want


def test_rule_points(spark):
    # Made-up card transactions covering each rule and NULL inputs.
    rows = [("t1", 1000.0, 0, "travel", 1), ("t2", 999.0, 1, "fuel", 0), ("t3", 1000.0, 1, "electronics", None),
            ("t4", None, None, None, 1), ("t5", 5.0, 0, "Electronics", 0)]
    df = spark.createDataFrame(rows, "txn_id string, amount double, is_international int,"
                                     " merchant_category string, label_is_fraud int")
    out = {r.txn_id: (r.risk_score, r.alert) for r in risk.score_transactions(df).collect()}
    assert out == {"t1": (3, 1), "t2": (2, 0), "t3": (5, 1), "t4": (0, 0), "t5": (0, 0)}
    m = risk.alert_metrics(risk.score_transactions(df)).first()
    assert (m.tp, m.fp, m.tn, m.fn) == (1, 0, 2, 1)
    assert m.precision == 1.0 and m.recall == 0.5 and m.false_positive_rate == 0.0


def test_anomaly_threshold_and_rate(spark):
    # Made-up readings around the threshold.
    df = spark.createDataFrame([("a", 79.99), ("a", 80.0), ("b", None)], "sensor_id string, pm25 double")
    flagged = risk.flag_anomalies(df)
    assert [r.is_anomaly for r in flagged.orderBy("pm25").collect()] == [0, 0, 1]
    r = risk.anomaly_rate(flagged).first()
    assert (r.readings, r.anomalies) == (3, 1) and abs(r.anomaly_rate - 1 / 3) < 1e-12
    empty = risk.anomaly_rate(risk.flag_anomalies(df.limit(0))).first()
    assert empty.readings == 0 and empty.anomaly_rate is None


def test_auc_ties_and_empty_class(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (3, 1), (0, 0), (2, None)], "s int, y int")
    r = risk.auc_of_point_score(df, "s", "y").first()
    # Pairs: (1 vs 1) tie 0.5, (1 vs 0) 1, (3 vs 1) 1, (3 vs 0) 1 -> 3.5 / 4.
    assert (r.positives, r.negatives, r.auc) == (2, 2, 0.875)
    only_pos = risk.auc_of_point_score(df.where("y = 1"), "s", "y").first()
    assert only_pos.auc is None

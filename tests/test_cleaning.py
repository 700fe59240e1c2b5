from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.plans import cleaning
from tests.helpers import assert_same_rows, duck

CASES = [
    (cleaning.cleaned_from_tables, cleaning.CLEANED_SQL),
    (cleaning.enriched_from_tables, cleaning.ENRICHED_SQL),
    (cleaning.daily_funnel_from_tables, cleaning.DAILY_FUNNEL_SQL),
    (cleaning.product_performance_from_tables, cleaning.PRODUCT_PERFORMANCE_SQL),
    (cleaning.curated_quality_gate_from_tables, cleaning.CURATED_QUALITY_GATE_SQL),
    (cleaning.session_features_from_tables, cleaning.SESSION_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, query, sql):
    root = f"{data_root}/odd"
    got = query(spark, root).toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


def test_approx_funnel_within_five_percent(spark, sf_mid):
    exact = {(r.event_date, r.channel): r for r in cleaning.daily_funnel_from_tables(spark, sf_mid).collect()}
    approx = {(r.event_date, r.channel): r for r in cleaning.daily_funnel_approx_from_tables(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        for c in ("users_view", "users_add_to_cart", "users_purchase"):
            assert abs(getattr(a, c) - getattr(e, c)) <= 0.05 * getattr(e, c)


def test_clean_keeps_earlier_row_when_later_copy_is_a_bot(spark):
    # Made-up rows: one event id twice, the later row sent by a crawler.
    rows = [("e1", "u1", "s1", "view", "p1", 1, 2.0, "US", None, "2026-03-01 10:00:00", "Mozilla"),
            ("e1", "u1", "s1", "view", "p1", 1, 2.0, "US", None, "2026-03-01 11:00:00", "SomeBot/2")]
    raw = spark.createDataFrame(rows, "event_id string, user_id string, session_id string, event_type string,"
                                      " product_id string, qty int, price double, country string,"
                                      " channel string, event_ts string, user_agent string")
    clean, bad = cleaning.clean_events(raw)
    got = clean.collect()
    assert len(got) == 1 and got[0].user_agent == "Mozilla" and got[0].channel == "UNKNOWN"
    assert bad.count() == 1


def test_gate_raises_on_repeated_ids(spark):
    df = spark.createDataFrame([("a", "US"), ("a", None), ("a", "US"), ("b", "CA")],
                               "event_id string, country string")
    m = quality.gate_metrics(df).first()
    assert (m.rows, m.null_country, m.duplicate_event_ids) == (4, 1, 1)
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(quality.gate_metrics(df))
    assert quality.enforce_gate(quality.gate_metrics(df.where("event_id = 'b'")))["rows"] == 1


def test_session_without_purchase(spark):
    # Made-up enriched rows: one session without a purchase, one with.
    rows = [("s1", "u1", "view", None, "2026-03-01 10:00:00"), ("s1", "u2", "view", None, "2026-03-01 10:05:00"),
            ("s2", "u3", "view", 0.0, "2026-03-01 10:00:00"), ("s2", "u3", "purchase", 5.0, "2026-03-01 10:00:30")]
    df = spark.createDataFrame(rows, "session_id string, user_id string, event_type string, revenue double,"
                                     " event_ts string").withColumn("event_ts", F.to_timestamp("event_ts"))
    out = {r.session_id: r for r in cleaning.session_features(df).collect()}
    assert out["s1"].has_purchase == 0 and out["s1"].session_revenue is None and out["s1"].users_in_session == 2
    assert out["s2"].has_purchase == 1 and out["s2"].time_to_purchase_seconds == 30


def test_product_performance_is_ordered_by_revenue(spark, data_root):
    revenue = [r.total_revenue for r in cleaning.product_performance_from_tables(spark, f"{data_root}/sf0.01").collect()]
    non_null = [v for v in revenue if v is not None]
    assert non_null == sorted(non_null, reverse=True) and revenue[:len(non_null)] == non_null

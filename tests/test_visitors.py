from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import recent, visitors
from shoplake.plans import retail
from shoplake.plans import visitors as plans
from tests.helpers import assert_same_rows, duck

CASES = [
    (plans.weekly_retention, plans.WEEKLY_RETENTION_SQL),
    (plans.abandoned_carts, plans.ABANDONED_CARTS_SQL),
    (retail.drop_retail_retries, retail.DROP_RETAIL_RETRIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    root = f"{data_root}/{folder}"
    got = query(spark, root).toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


def test_looking_back_crosses_time_blocks(spark):
    # Made-up transactions of one customer around a block border at 06:00, and one without a time.
    times = ["05:00:00", "05:30:00", "05:59:59", "06:00:00", "06:29:59", None]
    txns = spark.createDataFrame([("c", i, 1.0, t and f"2026-03-01 {t}") for i, t in enumerate(times)],
                                 "customer_id string, txn_id int, amount double, ts string").withColumn("ts", F.to_timestamp("ts"))
    found = {r.txn_id: (r.txns_1h, r.amount_1h, r.is_burst) for r in recent.hourly_velocity(txns).collect()}
    assert found == {0: (1, 1.0, 0), 1: (2, 2.0, 0), 2: (3, 3.0, 1), 3: (3, 3.0, 1), 4: (4, 4.0, 1), 5: (None, None, 0)}


def test_a_chain_of_retries_keeps_its_first_row(spark):
    # Made-up events sent again every three seconds across a full hour.
    rows = spark.createDataFrame([(f"e{i}", "p", f"2026-03-01 {t}") for i, t in enumerate(
        ["09:59:56", "09:59:59", "10:00:02", "10:00:05", "10:00:09"])] + [(None, "p", None)] * 2,
        "event_id string, product_id string, event_ts string").withColumn("event_ts", F.to_timestamp("event_ts"))
    flagged = recent.flag_retries(rows, alike=("product_id",))
    assert sorted(r.event_id or "" for r in flagged.where("not is_retry").collect()) == ["", "", "e0", "e4"]


def test_pseudonyms_need_the_secret(spark, data_root):
    events = spark.read.parquet(f"{data_root}/odd/site_events.parquet")
    first, again, other = (visitors.pseudonymise(events, s) for s in (b"made up", b"made up", b"another"))
    counts = events.agg(F.count("*"), F.count("user_id"), F.count_distinct("user_id"), F.count_distinct("session_id")).first()
    tokens = first.agg(F.count("*"), F.count("user_token"), F.count_distinct("user_token"), F.count_distinct("session_token"))
    assert tuple(tokens.first()) == tuple(counts)
    assert first.select("user_token").distinct().join(again, "user_token", "left_anti").where("user_token is not null").count() == 0
    assert first.select("user_token").distinct().join(other, "user_token").count() == 0
    assert "made up" not in first._jdf.queryExecution().toString()
    rare = (events.groupBy("country").agg(F.count_distinct("user_id").alias("n")).where("n < 10 and country is not null"))
    assert first.join(rare, "country").count() == 0

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import forecast
from shoplake.plans import forecast as plans
from tests.helpers import assert_same_rows, duck

COLUMNS = "event_id string, user_id string, session_id string, event_type string, product_id string, ts string"


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", [
    (plans.purchase_forecast_dataset, plans.PURCHASE_FORECAST_DATASET_SQL),
    (plans.session_drift_report, plans.SESSION_DRIFT_REPORT_SQL)], ids=["dataset", "drift"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    root = f"{data_root}/{folder}"
    got, want = query(spark, root).toPandas(), duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


def _events(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).withColumn("ts", F.to_timestamp("ts"))


def test_a_later_event_changes_only_the_label(spark):
    # Made-up visits of one user: the label's edge lies exactly a day after the session's end.
    rows = [("a", "u", "s1", "purchase", "p", "2026-03-01 10:00:00"), ("b", "u", "s2", "view", "p", "2026-03-02 10:00:00"),
            ("c", "u", "s2", "view", "q", "2026-03-02 10:30:00"), ("z", "v", "s9", "view", "q", "2026-03-09 00:00:00")]

    def second(*more):
        return forecast.forecast_dataset(_events(spark, [*rows, *more])).where("session_id = 's2'").first().asDict()

    plain = second()
    assert (plain["past_purchases"], plain["duration_seconds"], plain["label"]) == (1, 1800, 0)
    on_time = second(("d", "u", "s3", "purchase", "p", "2026-03-03 10:30:00"))
    assert on_time == {**plain, "label": 1}
    assert second(("d", "u", "s3", "purchase", "p", "2026-03-03 10:30:01")) == plain
    last = forecast.forecast_dataset(_events(spark, rows[:3])).where("session_id = 's2'").first()
    assert last.label is None


def test_a_busy_visitor_is_split_by_hours(spark):
    """All lookups are dealt by visitor and hour; per visitor alone only one row for each hour is sorted."""
    # Made-up purchases every minute, each looked up at its own second.
    points = spark.range(0, 6000).selectExpr("'u' as user_id", "id * 60 as at")
    bought = points.withColumn("new", F.lit(1)).withColumn("bought_at", F.col("at"))
    found = forecast.around_purchases(points, bought).collect()
    assert all(r.bought_before == r["at"] // 60 for r in found) and len(found) == 6000
    assert all(r.next_purchase == (r["at"] + 60 if r["at"] < 5999 * 60 else None) for r in found)


def test_equal_weeks_do_not_drift(spark):
    # The same made-up sessions in two weeks.
    rows = [(f"s{week}{i}", week * 7 + day, i) for week in range(2) for day in range(3) for i in range(50)]
    data = spark.createDataFrame(rows, "session_id string, day int, n long").select(
        F.expr("timestamp '2026-03-01 12:00:00' + make_interval(0, 0, 0, day)").alias("session_start"),
        *[(F.col("n") * 97).alias(name) for name in forecast.FEATURES])
    drift = forecast.feature_drift(data).collect()
    assert len(drift) == len(forecast.FEATURES) and all(r.distance == 0 and r.mean_value == r.first_week_mean for r in drift)

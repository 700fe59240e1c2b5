from __future__ import annotations

import datetime as dt

from shoplake.plans import serving
from tests.helpers import assert_same_rows, duck


def test_kpi_daily_matches_reference_sql(spark, sf_mid):
    got = serving.kpi_daily_from_tables(spark, sf_mid).toPandas()
    want = duck(sf_mid, serving.KPI_DAILY_SQL)
    assert_same_rows(got, want)
    assert list(got.columns) == ["event_date", "sessions", "revenue"]


def test_kpi_daily_is_in_date_order(spark, sf_small):
    dates = [r.event_date for r in serving.kpi_daily_from_tables(spark, sf_small).collect()]
    assert dates[0] is None or dates == sorted(dates)
    non_null = [d for d in dates if d is not None]
    assert non_null == sorted(non_null)


def test_kpi_totals_counts_midnight_session_twice(spark):
    # Made-up events: a session across midnight, a crawler, a missing user and a junk time.
    events = spark.createDataFrame(
        [("e1", "u1", "s1", "view", "p1", 1, 5.0, "2026-03-01 23:59:00", "Mozilla"),
         ("e2", "u1", "s1", "purchase", "p1", 2, 5.0, "2026-03-02 00:01:00", "Mozilla"),
         ("e3", "u2", "s2", "purchase", "p2", 1, 7.5, "2026-03-02 00:02:00", "Crawl-BOT"),
         ("e4", None, "s3", "purchase", "p2", 1, 7.5, "2026-03-02 00:02:00", "Mozilla"),
         ("e5", "u3", "s4", "purchase", "p9", 1, None, "not-a-time", "Mozilla")],
        "event_id string, user_id string, session_id string, event_type string, product_id string,"
        " qty int, price double, event_ts string, user_agent string")
    catalog = spark.createDataFrame([("p1", "toys", "A"), ("p1", "toys", "B"), ("p2", "food", "C")],
                                    "product_id string, category string, brand string")
    daily = serving.kpi_daily(events, catalog)
    rows = {r.event_date: (r.sessions, r.revenue) for r in daily.collect()}
    assert rows[dt.date(2026, 3, 1)] == (1, 0.0)
    # The purchase's product is listed twice, so its revenue counts twice.
    assert rows[dt.date(2026, 3, 2)] == (1, 20.0)
    assert rows[None] == (1, None)
    totals = serving.kpi_totals(daily).first()
    assert totals.total_sessions == 3
    assert totals.total_revenue == 20.0


def test_days_are_utc_whatever_the_session_zone(spark, sf_small):
    want = serving.kpi_daily_from_tables(spark, sf_small).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = serving.kpi_daily_from_tables(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want

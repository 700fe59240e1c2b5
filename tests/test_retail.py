from __future__ import annotations

import pytest

from shoplake.operators import metrics
from shoplake.plans import retail
from tests.helpers import assert_same_rows, duck

CASES = [
    (retail.retail_rows_from_table, retail.RETAIL_ROWS_SQL),
    (retail.counts_by_event_type, retail.COUNTS_BY_EVENT_TYPE_SQL),
    (retail.counts_by_country_event_type, retail.COUNTS_BY_COUNTRY_EVENT_TYPE_SQL),
    (retail.conversion_pivot, retail.CONVERSION_PIVOT_SQL),
    (retail.retail_kpis, retail.RETAIL_KPIS_SQL),
    (retail.revenue_by_country, retail.REVENUE_BY_COUNTRY_SQL),
    (retail.revenue_by_country_category, retail.REVENUE_BY_COUNTRY_CATEGORY_SQL),
    (retail.cached_country_aggregates, retail.CACHED_COUNTRY_AGGREGATES_SQL),
    (retail.earliest_events, retail.EARLIEST_EVENTS_SQL),
    (retail.detect_schema_drift, retail.DETECT_SCHEMA_DRIFT_SQL),
    (retail.country_purchase_revenue, retail.COUNTRY_PURCHASE_REVENUE_SQL),
    (retail.retail_row_count, retail.RETAIL_ROW_COUNT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    root = f"{data_root}/{folder}"
    got = query(spark, root).toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


def test_top_products_revenue_multiset(spark, data_root):
    root = f"{data_root}/sf0.1"
    got = sorted(r.revenue for r in retail.top_products(spark, root).collect())
    want = sorted(duck(root, retail.TOP_PRODUCTS_SQL)["revenue"].tolist())
    assert got == want


def test_kpi_record_hand_worked(spark):
    # Made-up retail rows: one cart add, purchases of 10 and 30, a refund of 10.
    rows = [("add_to_cart", None), ("purchase", 10.0), ("purchase", 30.0), ("refund", 10.0)]
    df = spark.createDataFrame(rows, "event_type string, price double")
    r = metrics.retail_kpis(df).first()
    assert (r.revenue, r.aov, r.conversion_rate, r.cart_abandonment, r.refund_rate) == (40.0, 20.0, 0.0, -1.0, 0.25)


def test_conversion_pivot_edges(spark):
    only_views = spark.createDataFrame([("view",), ("view",)], "event_type string")
    r = metrics.conversion_pivot(only_views).first()
    assert (r.view, r.purchase, r.conversion_rate) == (2, None, None)
    only_purchases = spark.createDataFrame([("purchase",)], "event_type string")
    r = metrics.conversion_pivot(only_purchases).first()
    assert (r.view, r.purchase, r.conversion_rate) == (None, 1, 0.0)


def test_rounding_is_half_away_from_zero(spark):
    # Made-up purchases whose means sit exactly on half a cent.
    df = spark.createDataFrame([("purchase", "X", 1.005), ("purchase", "X", 1.0), ("purchase", "Y", 0.01),
                                ("purchase", "Y", 0.02)], "event_type string, country string, price double")
    out = {r.country: (r.revenue, r.aov) for r in metrics.revenue_by_country(df).collect()}
    # 1.005 is stored as cents 1.01 (two-decimal money); means 1.005 -> 1.01 and 0.015 -> 0.02.
    assert out == {"X": (2.01, 1.01), "Y": (0.03, 0.02)}


def test_header_parsing_by_name(spark):
    from shoplake.sources import landed_csv
    # Made-up batches: a reordered header with CRLF, an empty country, an N/A price, a bad time.
    body_a = "price,event_ts,event_id,user_id,session_id,event_type,product_id,country\r\n" \
             "1.50,2026-03-01 10:00:00,e1,u1,s1,purchase,p1,\r\nN/A,bad,e2,u2,s2,view,p2,US"
    body_b = "event_id,user_id,session_id,event_type,product_id,country,Event_TS,price\ne3,u,s,view,p,US,x,1\n"
    files = spark.createDataFrame([("a.csv", body_a), ("b.csv", body_b)], "file_name string, body string")
    rows = {r.event_id: r for r in landed_csv.retail_rows(files).collect()}
    assert set(rows) == {"e1", "e2"}
    assert rows["e1"].price == 1.5 and rows["e1"].country is None and rows["e1"].event_ts is not None
    assert rows["e2"].price is None and rows["e2"].event_ts is None and rows["e2"].country == "US"
    drift = {r.file_name: (r.missing, r.extra, r.drifted) for r in landed_csv.drift_report(files).collect()}
    assert drift["a.csv"] == ([], [], False)
    assert drift["b.csv"] == (["event_ts"], ["Event_TS"], True)


def test_csv_files_split_across_tasks_keep_every_line(spark, tmp_dir):
    import os

    from shoplake.sources import landed_csv
    root = os.path.join(tmp_dir, "landing")
    os.makedirs(os.path.join(root, "d"))
    # Made-up batches: a large reordered one with CRLF, one without a final newline, one drifted.
    big = ["price,event_id,user_id,session_id,event_type,product_id,country,event_ts"]
    big += [f"{i % 7}.25,e{i},u{i % 13},s{i % 31},view,p{i % 5},US,2026-03-01 10:00:00" for i in range(5000)]
    with open(os.path.join(root, "d", "big.csv"), "w", newline="") as fh:
        fh.write("\r\n".join(big) + "\r\n")
    with open(os.path.join(root, "small a+b%.csv"), "w") as fh:
        fh.write("event_id,user_id,session_id,event_type,product_id,country,event_ts,price\n"
                 "x1,u,s,purchase,p,,2026-03-01 11:00:00,N/A")
    with open(os.path.join(root, "drift.csv"), "w") as fh:
        fh.write("event_id,user_id,session_id,event_type,product_id,country,timestamp,price\nz,u,s,view,p,US,x,1\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = landed_csv.read_retail_csv(spark, root)
        assert df.rdd.getNumPartitions() > 1
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5001
    by_id = {r.event_id: r for r in rows}
    assert by_id["e42"].price == 0.25 and by_id["e42"].user_id == "u3" and by_id["e42"].file_name == "d/big.csv"
    assert by_id["x1"].price is None and by_id["x1"].country is None and by_id["x1"].file_name == "small a+b%.csv"
    assert "z" not in by_id and "event_id" not in by_id


def test_sorted_outputs_keep_their_order(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = [(r.country, r.event_type) for r in retail.counts_by_country_event_type(spark, root).collect()]
    key = [((c is not None, c or ""), (t is not None, t or "")) for c, t in rows]
    assert key == sorted(key)
    revenue = [r.revenue for r in retail.revenue_by_country(spark, root).collect()]
    assert revenue == sorted(revenue, reverse=True)
    top = [r.revenue for r in retail.top_products(spark, root).collect()]
    assert top == sorted(top, reverse=True) and len(top) == 10
    ts = [r.event_ts for r in retail.earliest_events(spark, root).collect()]
    assert ts == sorted(ts)


def test_csv_folder_with_only_drifted_files_reads_empty(spark, tmp_dir):
    import os

    from shoplake.sources import landed_csv
    root = os.path.join(tmp_dir, "landing")
    os.makedirs(root)
    # Made-up batch whose header drifted.
    with open(os.path.join(root, "a.csv"), "w") as fh:
        fh.write("event_id,user_id,session_id,event_type,product_id,country,timestamp,price\ne,u,s,view,p,US,x,1\n")
    df = landed_csv.read_retail_csv(spark, root)
    assert df.count() == 0
    assert df.columns == list(landed_csv.RETAIL_COLUMNS) + ["file_name"]

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from shoplake.functions import parse_timestamp
from shoplake.operators import enrich, quality
from shoplake.plans import clickstream, serving
from shoplake.sources import files, tables


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, sf_small):
    plan = _plan(clickstream.dedup_latest_events(spark, sf_small))
    lines = plan.splitlines()
    partial = [i for i, ln in enumerate(lines) if "WindowGroupLimit" in ln and "Partial" in ln]
    exchange = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning(event_id" in ln]
    assert partial and exchange and partial[0] > exchange[0]


def test_hot_null_key_keeps_one_row(spark):
    # A third of the rows share the NULL id; the rest are unique.
    rows = [(None, f"2026-03-01 10:{i % 60:02d}:00", i) for i in range(300)] + \
           [(f"e{i}", "2026-03-01 10:00:00", i) for i in range(600)]
    df = spark.createDataFrame(rows, "event_id string, event_ts string, n int").repartition(8)
    out = quality.dedup_latest(df, "event_id", parse_timestamp("event_ts"))
    assert out.count() == 601
    assert out.where(F.col("event_id").isNull()).first().n == 299


def test_row_digest_is_short_and_orders_as_md5(spark):
    df = spark.range(200).select("id", quality.row_digest(["id"]).alias("digest"), F.md5(F.col("id").cast("string")).alias("md5"))
    rows = df.orderBy("digest").collect()
    assert all(len(r.digest) == 8 for r in rows)
    assert [r.md5 for r in rows] == sorted(r.md5 for r in rows)


def test_tables_are_written_with_zstd(spark, tmp_dir):
    files.write_parquet(spark.range(3), f"{tmp_dir}/numbers")
    names = [name for name in os.listdir(f"{tmp_dir}/numbers") if name.endswith(".parquet")]
    assert names and all(name.endswith(".zstd.parquet") for name in names)


def test_filters_reach_the_scan_and_catalog_is_broadcast(spark, sf_small):
    plan = _plan(serving.kpi_daily_from_tables(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert re.search(r"PushedFilters: \[IsNotNull\(user_agent\)", plan)
    assert "device" not in re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)


def test_dimension_join_falls_back_without_broadcast(spark, sf_small):
    events = tables.site_events(spark, sf_small)
    catalog = tables.product_catalog(spark, sf_small).select("product_id", "category")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = enrich.enrich_catalog(events, catalog, columns=("category",))
        plan = _plan(big)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    small = enrich.enrich_catalog(events, catalog, columns=("category",))
    assert big.exceptAll(small).count() == 0 and small.exceptAll(big).count() == 0


def test_except_distinct_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    assert sorted(quality.except_distinct(a, b).collect()) == [(2, "x")]


def test_except_against_own_filter_plans_no_join(spark, sf_small):
    plan = _plan(clickstream.except_distinct_rows(spark, sf_small))
    assert "Join" not in plan
    assert len(re.findall(r"FileScan parquet", plan)) == 1


def test_funnel_does_not_shuffle_unused_columns(spark, sf_small):
    from shoplake.plans import cleaning

    funnel = cleaning.daily_funnel(cleaning.cleaned_from_tables(spark, sf_small))
    plan = spark._jvm.PythonSQLUtils.explainString(funnel._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and all("user_id#" in columns and "user_agent#" not in columns for columns in shuffled[:1])


def test_operators_on_whole_rows_read_small_splits(spark):
    """A task with Spark's usual 128 MB of files would not hold their rows in memory."""
    size = "spark.sql.files.maxPartitionBytes"
    df = spark.createDataFrame([("a", 1), ("a", 2)], "event_id string, ts int")
    for run in (lambda: quality.dedup_latest(df), lambda: quality.except_distinct(df, df.limit(0))):
        spark.conf.set(size, "128m")
        run()
        assert spark.conf.get(size) == str(32 << 20)
    spark.conf.set(size, "1m")
    quality.dedup_latest(df)
    assert spark.conf.get(size) == "1m"
    spark.conf.unset(size)

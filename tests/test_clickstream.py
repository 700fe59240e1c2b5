from __future__ import annotations

import pytest

from shoplake.operators import quality
from shoplake.plans import clickstream as cs
from tests.helpers import assert_same_rows, duck

CASES = [
    (cs.drop_incomplete_events, cs.DROP_INCOMPLETE_SQL),
    (cs.filter_bot_traffic, cs.FILTER_BOTS_SQL),
    (cs.fill_unknown_defaults, cs.FILL_UNKNOWN_SQL),
    (cs.parse_event_times, cs.PARSE_EVENT_TIMES_SQL),
    (cs.flag_event_validity, cs.FLAG_EVENT_VALIDITY_SQL),
    (cs.split_quarantine, cs.SPLIT_QUARANTINE_SQL),
    (cs.except_distinct_rows, cs.EXCEPT_DISTINCT_SQL),
    (cs.dedup_latest_events, cs.DEDUP_LATEST_SQL),
    (cs.duplicate_event_ids, cs.DUPLICATE_EVENT_IDS_SQL),
    (cs.profile_nulls, cs.PROFILE_NULLS_SQL),
    (cs.derive_revenue, cs.DERIVE_REVENUE_SQL),
    (cs.attach_session_start, cs.ATTACH_SESSION_START_SQL),
    (cs.session_label, cs.SESSION_LABEL_SQL),
    (cs.build_baskets, cs.BUILD_BASKETS_SQL),
    (cs.enrich_events_catalog, cs.ENRICH_EVENTS_CATALOG_SQL),
    (cs.rebalance_partitions, cs.REBALANCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, data_root, query, sql):
    root = f"{data_root}/odd"
    got = query(spark, root).toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


def test_split_accounts_for_every_row(spark, sf_small):
    good, bad = cs.split_quarantine_sides(spark, sf_small)
    total = cs.flag_event_validity(spark, sf_small)
    assert good.count() + bad.count() == total.count()
    assert good.unionAll(bad).exceptAll(total).count() == 0


def test_dedup_is_idempotent(spark, data_root):
    once = cs.dedup_latest_events(spark, f"{data_root}/odd")
    from shoplake.functions import parse_timestamp
    twice = quality.dedup_latest(once, "event_id", parse_timestamp("event_ts"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_rebalance_partition_counts(spark, sf_small):
    from shoplake.sources import tables
    df = tables.site_events(spark, sf_small)
    assert df.repartition(8).rdd.getNumPartitions() == 8
    assert cs.rebalance_partitions(spark, sf_small).rdd.getNumPartitions() == 2


def test_quarantine_edge_rows(spark):
    # Made-up rows covering each rule of the split.
    rows = [
        ("ok-null-price", "u", "view", 1, None, "2026-03-01 10:00:00", "Mozilla"),
        ("ok-null-type", "u", None, 1, 1.0, "2026-03-01 10:00:00", "Mozilla"),
        ("ok-null-agent", "u", "view", 1, 1.0, "2026-03-01 10:00:00", None),
        ("ok-neg-qty", "u", "view", -1, 1.0, "2026-03-01 10:00:00", "Mozilla"),
        ("bad-price", "u", "view", 1, -1.0, "2026-03-01 10:00:00", "Mozilla"),
        ("bad-type", "u", "checkout", 1, 1.0, "2026-03-01 10:00:00", "Mozilla"),
        ("bad-user", None, "view", 1, 1.0, "2026-03-01 10:00:00", "Mozilla"),
        ("bad-time", "u", "view", 1, 1.0, "not-a-time", "Mozilla"),
        ("bad-bot", "u", "view", 1, 1.0, "2026-03-01 10:00:00", "RoBoT"),
    ]
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, qty int,"
                                     " price double, event_ts string, user_agent string")
    good, bad = quality.split_quarantine(quality.flag_validity(df))
    assert sorted(r.event_id for r in good.collect()) == sorted(r[0] for r in rows if r[0].startswith("ok"))
    assert sorted(r.event_id for r in bad.collect()) == sorted(r[0] for r in rows if r[0].startswith("bad"))


def test_dedup_prefers_latest_and_non_null_time(spark):
    # Made-up rows: a repeated id, a NULL time and two NULL ids.
    rows = [("a", "2026-03-01 10:00:00", "x"), ("a", "2026-03-01 11:00:00", "y"), ("a", None, "z"),
            ("b", None, "p"), (None, "2026-03-01 09:00:00", "n1"), (None, None, "n2")]
    df = spark.createDataFrame(rows, "event_id string, event_ts string, v string")
    from shoplake.functions import parse_timestamp
    out = {r.event_id: r.v for r in quality.dedup_latest(df, "event_id", parse_timestamp("event_ts")).collect()}
    assert out == {"a": "y", "b": "p", None: "n1"}

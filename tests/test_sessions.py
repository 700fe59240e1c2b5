from __future__ import annotations

import itertools
import math

import pytest

from shoplake.models import baskets
from shoplake.plans import sessions
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("query,sql", [
    (sessions.dataset_from_tables, sessions.SESSION_DATASET_SQL),
    (sessions.index_categories, sessions.INDEX_CATEGORIES_SQL),
], ids=["session_dataset", "index_categories"])
def test_matches_reference_sql(spark, data_root, query, sql):
    root = f"{data_root}/odd"
    got = query(spark, root).toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


@pytest.fixture(scope="module")
def dataset(spark, sf_mid):
    return sessions.dataset_from_tables(spark, sf_mid).cache()


def _brute_force_rules(rows, min_support=0.01, min_conf=0.2):
    n = len(rows)
    need = math.ceil(min_support * n)
    counts = {}
    for b in rows:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), k):
                counts[s] = counts.get(s, 0) + 1
    freq = {s: c for s, c in counts.items() if c >= need}
    out = set()
    for s, c in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / freq[x]
            if conf >= min_conf:
                out.add((x, y, round(conf, 9), round(conf / (freq[(y,)] / n), 9), round(c / n, 9)))
    return out


def test_rules_match_brute_force(spark):
    # Made-up baskets: small item sets with overlapping pairs and triples.
    baskets_rows = [["a", "b"], ["a", "b", "c"], ["a", "c"], ["b", "c"], ["a", "b", "c", "d"], ["c", "d"],
                    ["a", "d"], ["b", "d"], ["a", "b"], ["e", "f"]]
    df = spark.createDataFrame([(b,) for b in baskets_rows], "items array<string>")
    got = {(tuple(r.antecedent), r.consequent[0], round(r.confidence, 9), round(r.lift, 9), round(r.support, 9))
           for r in baskets.association_rules(df, min_support=0.2, min_confidence=0.5).collect()}
    assert got == _brute_force_rules(baskets_rows, 0.2, 0.5)


def test_no_pairs_no_rules(spark):
    events = spark.createDataFrame([("s1", "p1", "purchase"), ("s2", "p2", "purchase")],
                                   "session_id string, product_id string, event_type string")
    assert baskets.product_rules(events).count() == 0


def test_product_rules_on_tables(spark, sf_mid):
    from shoplake.plans.clickstream import build_baskets
    rows = [list(r.items) for r in build_baskets(spark, sf_mid).collect()]
    got = {(tuple(r.antecedent), r.consequent[0], round(r.confidence, 9), round(r.lift, 9), round(r.support, 9))
           for r in sessions.basket_rules(spark, sf_mid).collect()}
    assert got == _brute_force_rules(rows)


def test_category_rules_match_brute_force(spark, sf_mid):
    baskets_df = duck(sf_mid, """SELECT session_id, list(DISTINCT c.category) AS items
        FROM site_events e JOIN product_catalog c ON e.product_id = c.product_id
        WHERE e.event_type = 'purchase' AND c.category IS NOT NULL
        GROUP BY session_id HAVING count(DISTINCT c.category) >= 2""")
    rows = [sorted(set(x)) for x in baskets_df["items"]]
    got = {(tuple(r.antecedent), r.consequent[0], round(r.confidence, 9), round(r.lift, 9), round(r.support, 9))
           for r in sessions.category_affinity_rules(spark, sf_mid).collect()}
    assert got == _brute_force_rules(rows)
    assert got


def test_kpi_daily_approx_within_five_percent(spark, sf_mid):
    from shoplake.plans import serving
    exact = {r.event_date: r for r in serving.kpi_daily_from_tables(spark, sf_mid).collect()}
    approx = {r.event_date: r for r in serving.kpi_daily_approx_from_tables(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for d, e in exact.items():
        assert abs(approx[d].sessions - e.sessions) <= 0.05 * e.sessions and approx[d].sessions >= 1
        assert approx[d].revenue == e.revenue

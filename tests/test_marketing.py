from __future__ import annotations

from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import marketing, paths
from shoplake.plans import marketing as plans
from shoplake.plans import recommend, serving
from tests.helpers import assert_same_rows, duck

CASES = [
    (plans.customer_value_scores, plans.CUSTOMER_VALUE_SCORES_SQL),
    (plans.channel_attribution, plans.CHANNEL_ATTRIBUTION_SQL),
    (serving.kpi_restatements_from_tables, serving.KPI_RESTATEMENTS_SQL),
    (serving.kpi_daily_from_tables, serving.KPI_DAILY_SQL),
    (recommend.recommend_products, recommend.RECOMMEND_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    root = f"{data_root}/{folder}"
    got, want = query(spark, root).toPandas(), duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert_same_rows(got, want)


def test_a_value_scores_by_the_share_at_or_below_it(spark):
    values = spark.createDataFrame([("few", 7), ("few", 7), ("many", -5)] + [("many", 70_000 * i) for i in range(9)],
                                   "name string, value long")
    limits = {row.name: row.limits for row in marketing.score_limits(values).collect()}
    assert limits == {"few": [None] * 4, "many": [0, 140_000, 280_000, 420_000]}


def taken(session: dict[str, int], path: tuple[str, ...]) -> bool:
    times = [session.get(step) for step in path]
    return None not in times and all(a < b for a, b in zip(times, times[1:]))


def test_frequent_paths_equal_trying_every_order_of_steps(spark):
    # Made-up sessions: the time at which each step is first reached, some at once, and some sessions alike.
    sessions = [{"a": 1, "b": 2, "c": 3}, {"a": 1, "b": 1, "c": 2}, {"c": 1, "b": 2, "a": 3, "d": 4}, {"d": 1}, {"a": 5, "d": 9, "c": 7},
                {"a": 1, "b": 2, "c": 3}, {"b": 4, "c": 4}]
    steps = spark.createDataFrame([(str(i), step, at) for i, session in enumerate(sessions) for step, at in session.items()],
                                  "session_id string, step string, ts int")
    for one_in in (2, 3, 7):
        every = [path for size in (2, 3, 4) for chosen in combinations("abcd", size) for path in permutations(chosen)]
        counts = {path: sum(taken(session, path) for session in sessions) for path in every}
        want = {path: (n, n / 7) for path, n in counts.items() if n * one_in >= 7}
        found = paths.frequent_paths(steps, one_in).collect()
        assert len(found) == len(want) and {tuple(r.path): (r.sessions, r.support) for r in found} == want
    assert paths.frequent_paths(steps.limit(0)).count() == 0


def test_paths_of_two_steps_equal_a_join(spark, data_root):
    root = f"{data_root}/odd"
    found = plans.frequent_paths(spark, root).where(F.size("path") == 2).toPandas()
    want = duck(root, """WITH s AS (SELECT session_id, event_type || ':' || category AS step,
      min(try_strptime(event_ts, '%Y-%m-%d %H:%M:%S')) AS ts FROM site_events JOIN product_catalog USING (product_id)
      WHERE user_agent IS NOT NULL AND NOT contains(lower(user_agent), 'bot') AND session_id IS NOT NULL
        AND event_type IN ('view', 'add_to_cart', 'purchase') AND category IS NOT NULL GROUP BY 1, 2 HAVING ts IS NOT NULL),
    n AS (SELECT count(DISTINCT session_id) AS n FROM s)
    SELECT [a.step, b.step] AS path, count(*) AS sessions, count(*) / any_value(n) AS support
    FROM s a JOIN s b ON a.session_id = b.session_id AND a.ts < b.ts, n GROUP BY 1 HAVING 100 * count(*) >= any_value(n)""")
    assert len(want) and list(found.columns) == list(want.columns)
    assert_same_rows(found, want)

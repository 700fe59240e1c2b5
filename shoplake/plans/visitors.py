"""Visitor reports over a warehouse folder's ``site_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions import parse_timestamp
from shoplake.operators import quality, visitors
from shoplake.sources import tables
from shoplake.sources.files import write_parquet


def timed_visits(spark: SparkSession, root: str) -> DataFrame:
    """Bot-free events with a user and a readable time, ``ts``."""
    events = quality.filter_bots(tables.site_events(spark, root))
    return events.withColumn("ts", parse_timestamp("event_ts")).where("user_id is not null and ts is not null")


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the visitors first seen in a week, how many come back in each later week."""
    return visitors.weekly_retention(timed_visits(spark, root))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, the products left in the cart and not bought since."""
    return visitors.abandoned_carts(timed_visits(spark, root).where("product_id is not null"))


def publish_pseudonymised(spark: SparkSession, root: str, path: str, secret: bytes) -> DataFrame:
    """Write the pseudonymised clickstream as a Parquet table for outside analysts, replacing it."""
    write_parquet(visitors.pseudonymise(tables.site_events(spark, root), secret), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over the raw tables.
TIMED_VISITS_SQL = """SELECT * FROM (SELECT *, try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS ts FROM site_events)
WHERE ts IS NOT NULL AND user_id IS NOT NULL AND user_agent IS NOT NULL AND NOT contains(lower(user_agent), 'bot')"""

WEEKLY_RETENTION_SQL = f"""WITH v AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week
  FROM ({TIMED_VISITS_SQL})),
c AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM v),
n AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM c GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, any_value(cohort_users) AS cohort_users,
  count(*) AS active_users, count(*) / any_value(cohort_users) AS retention
FROM c JOIN n USING (cohort_week) GROUP BY cohort_week, week"""

ABANDONED_CARTS_SQL = f"""WITH v AS (SELECT * FROM ({TIMED_VISITS_SQL}) WHERE product_id IS NOT NULL),
a AS (SELECT user_id, product_id, max(ts) AS added_ts FROM v WHERE event_type = 'add_to_cart' GROUP BY 1, 2)
SELECT user_id, product_id, added_ts, max(price * qty) AS cart_value
FROM a JOIN v USING (user_id, product_id)
WHERE v.ts = added_ts AND v.event_type = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM v p WHERE p.user_id = a.user_id AND p.product_id = a.product_id AND p.event_type = 'purchase'
    AND p.ts >= a.added_ts)
GROUP BY 1, 2, 3"""

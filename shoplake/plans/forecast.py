"""The honest purchase dataset and its drift report, from a warehouse folder's ``site_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import forecast, lake
from shoplake.plans.visitors import TIMED_VISITS_SQL, timed_visits
from shoplake.session import scratch_path
from shoplake.sources.files import write_parquet

DRIFT_SCHEMA = ("week int, feature string, sessions bigint, mean_value double, first_week_mean double, distance double")


def build_forecast_dataset(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Whole dataset job: features known at each session's end and purchases in the next day, as a Parquet table."""
    events = timed_visits(spark, root).where("event_id is not null and session_id is not null")
    write_parquet(forecast.forecast_dataset(events), path)
    return spark.read.parquet(path)


def purchase_forecast_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The forecast dataset in a new table."""
    return build_forecast_dataset(spark, root, scratch_path(spark, "forecast-dataset"))


def publish_drift_report(dataset: DataFrame, path: str) -> DataFrame:
    """Write how the features of a stored forecast dataset drift week by week as one CSV file."""
    lake.write_csv_report(forecast.feature_drift(dataset), path)
    return dataset.sparkSession.read.option("header", True).schema(DRIFT_SCHEMA).csv(path)


def session_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """The drift report of a newly built forecast dataset."""
    return publish_drift_report(purchase_forecast_dataset(spark, root), scratch_path(spark, "session-drift"))


# Reference SQL (DuckDB dialect) over the raw tables.
PURCHASE_FORECAST_DATASET_SQL = f"""WITH v AS (
  SELECT * FROM ({TIMED_VISITS_SQL}) WHERE event_id IS NOT NULL AND session_id IS NOT NULL),
s AS (SELECT session_id, user_id, min(ts) AS session_start, max(ts) AS session_end,
    count(DISTINCT event_id) AS events, count(DISTINCT event_id) FILTER (WHERE event_type = 'view') AS views,
    count(DISTINCT event_id) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
    count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchases,
    count(DISTINCT product_id) AS unique_products FROM v GROUP BY 1, 2),
b AS (SELECT user_id, event_id, ts FROM v WHERE event_type = 'purchase'),
past AS (SELECT s.session_id, s.user_id, count(DISTINCT event_id) AS n FROM s JOIN b ON b.user_id = s.user_id AND b.ts < session_start
  GROUP BY 1, 2),
soon AS (SELECT DISTINCT s.session_id, s.user_id FROM s JOIN b ON b.user_id = s.user_id AND b.ts > session_end
  AND b.ts <= session_end + INTERVAL 24 HOUR)
SELECT session_id, user_id, session_start, session_end,
  CAST(epoch(session_end) - epoch(session_start) AS BIGINT) AS duration_seconds, events, views, cart_adds, purchases,
  unique_products, coalesce(past.n, 0) AS past_purchases,
  CAST(CASE WHEN soon.user_id IS NOT NULL THEN 1
    WHEN session_end + INTERVAL 24 HOUR > (SELECT max(ts) FROM v) THEN NULL ELSE 0 END AS INTEGER) AS label
FROM s LEFT JOIN past USING (session_id, user_id) LEFT JOIN soon USING (session_id, user_id)"""

SESSION_DRIFT_REPORT_SQL = f"""WITH d AS ({PURCHASE_FORECAST_DATASET_SQL}),
w AS (SELECT *, CAST((CAST(session_start AS DATE) - (SELECT min(CAST(session_start AS DATE)) FROM d)) // 7 AS INTEGER) AS week FROM d),
f AS (UNPIVOT w ON duration_seconds, events, views, cart_adds, purchases, unique_products, past_purchases
  INTO NAME feature VALUE value),
steps AS (SELECT DISTINCT feature, value FROM f),
share AS (SELECT week, steps.feature, steps.value, count(*) FILTER (WHERE f.value <= steps.value) / count(*) AS up_to
  FROM f JOIN steps USING (feature) GROUP BY 1, 2, 3),
m AS (SELECT week, feature, count(*) AS sessions, avg(value) AS mean_value FROM f GROUP BY 1, 2)
SELECT a.week, a.feature, any_value(m.sessions) AS sessions, any_value(m.mean_value) AS mean_value,
  any_value(z.mean_value) AS first_week_mean, max(abs(a.up_to - b.up_to)) AS distance
FROM share a JOIN share b ON b.week = 0 AND a.feature = b.feature AND a.value = b.value
JOIN m ON m.week = a.week AND m.feature = a.feature JOIN m z ON z.week = 0 AND z.feature = a.feature
WHERE a.week > 0 GROUP BY 1, 2"""

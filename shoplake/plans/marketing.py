"""Marketing reports over a warehouse folder's ``site_events`` and ``product_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.functions import parse_timestamp
from shoplake.operators import marketing, paths, quality
from shoplake.plans.visitors import TIMED_VISITS_SQL, timed_visits
from shoplake.session import scratch_path
from shoplake.sources import tables
from shoplake.sources.files import write_parquet


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each buyer's last purchase, purchases and spending, scored 1 to 5 against all buyers."""
    return marketing.customer_values(timed_visits(spark, root))


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue per channel by first touch, by last touch and shared equally."""
    return marketing.channel_attribution(timed_visits(spark, root).where("session_id is not null"))


def publish_frequent_paths(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Whole job: write the paths that at least one session in a hundred takes as a Parquet table."""
    events = quality.filter_bots(tables.site_events(spark, root)).withColumn("ts", parse_timestamp("event_ts"))
    shopping = events.where("event_type in ('view', 'add_to_cart', 'purchase')")
    write_parquet(paths.frequent_paths(paths.first_steps(shopping, tables.product_catalog(spark, root))), path)
    return spark.read.parquet(path)


def frequent_paths(spark: SparkSession, root: str) -> DataFrame:
    """The frequent paths in a new table."""
    return publish_frequent_paths(spark, root, scratch_path(spark, "frequent-paths"))


# Reference SQL (DuckDB dialect) over the raw tables.
CUSTOMER_VALUE_SCORES_SQL = f"""WITH p AS (SELECT DISTINCT user_id, event_id, product_id, ts, price, qty FROM ({TIMED_VISITS_SQL})
  WHERE event_type = 'purchase' AND price IS NOT NULL AND qty IS NOT NULL),
b AS (SELECT user_id, max(ts) AS last_purchase, count(*) AS purchases,
  CAST(sum(CAST(price AS DECIMAL(18,2)) * qty) AS DOUBLE) AS spent FROM p GROUP BY 1)
SELECT *, CAST((5 * count(*) OVER (ORDER BY last_purchase) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST((5 * count(*) OVER (ORDER BY purchases) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST((5 * count(*) OVER (ORDER BY spent) + count(*) OVER () - 1) // count(*) OVER () AS INTEGER) AS spending_score FROM b"""

CHANNEL_ATTRIBUTION_SQL = f"""WITH v AS (SELECT * FROM ({TIMED_VISITS_SQL}) WHERE session_id IS NOT NULL),
t AS (SELECT user_id, session_id, channel, min(ts) AS touched FROM v WHERE channel IS NOT NULL GROUP BY ALL),
p AS (SELECT row_number() OVER () AS id, user_id, ts, price * qty AS revenue FROM (SELECT DISTINCT user_id, session_id, event_id,
  product_id, ts, price, qty FROM v WHERE event_type = 'purchase' AND price IS NOT NULL AND qty IS NOT NULL)),
j AS (SELECT id, revenue, coalesce(channel, 'UNKNOWN') AS channel, count(*) OVER (PARTITION BY id) AS touches,
  row_number() OVER (PARTITION BY id ORDER BY touched, channel) AS from_first,
  row_number() OVER (PARTITION BY id ORDER BY touched DESC, channel) AS from_last
  FROM p LEFT JOIN t ON t.user_id = p.user_id AND touched <= ts)
SELECT channel, sum(CASE WHEN from_first = 1 THEN revenue ELSE 0 END) AS revenue_first,
  sum(CASE WHEN from_last = 1 THEN revenue ELSE 0 END) AS revenue_last, sum(revenue / touches) AS revenue_shared
FROM j GROUP BY 1"""

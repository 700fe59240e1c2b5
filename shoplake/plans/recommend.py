"""Product recommendations from a warehouse folder's ``site_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import quality, recommend
from shoplake.session import scratch_path
from shoplake.sources import tables
from shoplake.sources.files import write_parquet


def publish_also_viewed(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Whole job: write each product's ten most similar products as a Parquet table for the shop."""
    write_parquet(similar_products(quality.filter_bots(tables.site_events(spark, root))).drop("sessions_either"), path)
    return spark.read.parquet(path)


def similar_products(events: DataFrame) -> DataFrame:
    """Each product's ten most similar ones by the sessions that view them."""
    return recommend.also_viewed(events.where("event_type = 'view' and session_id is not null and product_id is not null"))


def publish_recommendations(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Whole job: write ten products for every visitor, none of which they know yet, as a Parquet table."""
    events = quality.filter_bots(tables.site_events(spark, root))
    known = events.where("user_id is not null and product_id is not null")
    write_parquet(recommend.recommend_unknown(known, similar_products(events)), path)
    return spark.read.parquet(path)


def also_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    """The recommendations in a new table."""
    return publish_also_viewed(spark, root, scratch_path(spark, "also-viewed"))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """The visitors' recommendations in a new table."""
    return publish_recommendations(spark, root, scratch_path(spark, "recommendations"))


# Reference SQL (DuckDB dialect) over the raw tables.
SIMILAR_PRODUCTS_SQL = """WITH v AS (SELECT DISTINCT session_id, product_id FROM site_events
  WHERE event_type = 'view' AND session_id IS NOT NULL AND product_id IS NOT NULL
    AND user_agent IS NOT NULL AND NOT contains(lower(user_agent), 'bot')),
n AS (SELECT product_id, count(*) AS n FROM v GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS also_viewed, count(*) AS sessions_together
  FROM v a JOIN v b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY 1, 2),
s AS (SELECT p.*, x.n + y.n - sessions_together AS either, sessions_together / (x.n + y.n - sessions_together) AS similarity
  FROM p JOIN n x ON x.product_id = p.product_id JOIN n y ON y.product_id = p.also_viewed)
SELECT product_id, also_viewed, CAST(row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, also_viewed) AS INTEGER)
  AS rank, sessions_together, either, similarity FROM s
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, also_viewed) <= 10"""

ALSO_VIEWED_PRODUCTS_SQL = f"SELECT * EXCLUDE (either) FROM ({SIMILAR_PRODUCTS_SQL})"

RECOMMEND_PRODUCTS_SQL = f"""WITH k AS (SELECT DISTINCT user_id, product_id, event_type FROM site_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND user_agent IS NOT NULL AND NOT contains(lower(user_agent), 'bot')),
r AS (SELECT user_id, also_viewed AS product_id, CAST(sum(1000000 * sessions_together // either) AS BIGINT) AS score
  FROM k JOIN ({SIMILAR_PRODUCTS_SQL}) s USING (product_id) WHERE event_type = 'view' GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM r ANTI JOIN k USING (user_id, product_id) QUALIFY rank <= 10"""

"""Order-feed queries: decoding the warehouse copy of the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.sources import orders, tables


def parse_order_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every message of ``order_feed`` decoded into order fields, with the order time parsed."""
    return orders.decode_orders(orders.messages_from_feed(tables.order_feed(spark, root)))


# Reference SQL (DuckDB dialect): decode with DuckDB's own JSON functions and type checks.
PARSE_ORDER_PAYLOADS_SQL = """WITH m AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts, decode(msg_value) AS v FROM order_feed),
j AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN json(v) END AS j FROM m),
f AS (
  SELECT topic, kafka_partition, kafka_offset, kafka_ts,
    CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN j ->> '$.order_id' END AS order_id,
    CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN j ->> '$.product_id' END AS product_id,
    CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN j ->> '$.country' END AS country,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.price' AS DOUBLE) END
      AS price,
    CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.quantity' AS INTEGER) END
      AS quantity,
    CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN j ->> '$.event_time' END AS event_time
  FROM j)
SELECT *, try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') AS event_ts FROM f"""

INGESTED_ORDERS_SQL = f"""SELECT order_id, product_id, country, price, quantity, event_ts,
  CAST(CAST(price AS DECIMAL(18,2)) * CAST(quantity AS DECIMAL(10,0)) AS DOUBLE) AS revenue
FROM ({PARSE_ORDER_PAYLOADS_SQL})
WHERE event_ts IS NOT NULL AND country IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL"""

REVENUE_PER_MINUTE_SQL = f"""SELECT time_bucket(INTERVAL 1 minute, event_ts) AS window_start,
  time_bucket(INTERVAL 1 minute, event_ts) + INTERVAL 1 minute AS window_end,
  CAST(sum(CAST(revenue AS DECIMAL(28,2))) AS DOUBLE) AS revenue_per_min, count(*) AS orders_per_min
FROM ({INGESTED_ORDERS_SQL}) GROUP BY 1, 2"""

REVENUE_BY_COUNTRY_SQL = f"""SELECT country, CAST(sum(CAST(revenue AS DECIMAL(28,2))) AS DOUBLE) AS revenue_total,
  count(*) AS orders_total FROM ({INGESTED_ORDERS_SQL}) GROUP BY 1 ORDER BY revenue_total DESC"""

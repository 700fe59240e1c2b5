"""How much redelivered order messages inflate orders and revenue.

A topic may deliver an order again under a new offset. Every delivery is counted per country, and so
is every order once: a message with the same order id and payload as one that arrived at most ten
minutes before is the same order. Payloads are forgotten once the watermark has passed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.sources.orders import decode_orders, order_rows
from shoplake.streaming import orders
from shoplake.streaming.clickstream import start_append

WITHIN = "10 minutes"


def orders_once(messages: DataFrame, within: str = WITHIN) -> DataFrame:
    """``country`` and ``revenue`` of each order, without its deliveries again within ``within``.

    Arrival decides, so an order with an old event time counts like any other.
    """
    delivered = order_rows(decode_orders(messages, keep=("value",)), keep=("kafka_ts", "value"))
    return (delivered.withWatermark("kafka_ts", within).dropDuplicatesWithinWatermark(["order_id", "value"])
            .select("country", "revenue"))


def run_redeliveries(messages: DataFrame, snapshot: str, once: str, checkpoint_root: str,
                     state_partitions: int | None = None) -> DataFrame:
    """Whole job over the messages available: deliveries and orders per country, with the revenue of both.

    Country totals of all deliveries are kept as a snapshot, and orders without redeliveries are
    appended to the table ``once``. Each has its own checkpoint, so a restart counts no delivery twice
    and misses none.
    """
    root = checkpoint_root.rstrip("/")
    delivered = orders.run_snapshot(orders.revenue_by_country(orders.ingest_orders(messages)), snapshot,
                                    f"{root}/deliveries", state_partitions)
    start_append(orders_once(messages), once, f"{root}/once", state_partitions=state_partitions).awaitTermination()
    counted = (messages.sparkSession.read.schema("country string, revenue double").parquet(once)
               .groupBy("country").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue_once")))
    return delivered.join(counted, "country").select(
        "country", F.col("orders_total").alias("deliveries"), F.col("revenue_total").alias("revenue_delivered"),
        "orders", "revenue_once")

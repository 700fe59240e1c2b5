"""Card holders connected through the devices they use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.components import connected_components, stored


def card_rings(txns: DataFrame) -> DataFrame:
    """One row per customer with the ring they belong to, its size and its confirmed frauds.

    ``txns`` has ``customer_id``, ``txn_id``, ``device`` and ``label_is_fraud``. Customers with a device
    in common are in one ring, directly or through others; a ring is named by its least customer. Rows
    without a device link nobody but count as transactions.

    A device's customers are all linked to the least of them, not to each other, so a device with very
    many users gives one link per user. Transactions and devices are summed up per customer and per
    device before they meet their ring.
    """
    uses = stored(txns.where("customer_id is not null and device is not null").select("device", "customer_id").distinct(),
                  "device-uses")
    devices = uses.groupBy("device").agg(F.min("customer_id").alias("least"))
    links = uses.join(devices, "device").select(F.col("customer_id").alias("a"), F.col("least").alias("b"))
    members = connected_components(links).select(F.col("node").alias("customer_id"), F.col("component").alias("ring"))
    fraud = F.max(F.coalesce((F.col("label_is_fraud") == 1).cast("int"), F.lit(0)))
    customers = (txns.where("customer_id is not null").groupBy("customer_id", "txn_id").agg(fraud.alias("fraud"))
                 .groupBy("customer_id").agg(F.count("*").alias("txns"), F.sum("fraud").alias("frauds")))
    placed = stored(customers.join(members, "customer_id", "left").select(
        "customer_id", F.coalesce("ring", "customer_id").alias("ring_id"), "txns", "frauds"), "ring-members")
    ring_of = placed.select(F.col("customer_id").alias("least"), "ring_id")
    ring_devices = devices.join(ring_of, "least").groupBy("ring_id").agg(F.count("*").alias("ring_devices"))
    rings = placed.groupBy("ring_id").agg(
        F.count("*").alias("ring_customers"), F.sum("txns").alias("ring_txns"), F.sum("frauds").alias("ring_frauds"))
    return placed.join(rings.join(ring_devices, "ring_id", "left"), "ring_id").select(
        "customer_id", "ring_id", "ring_customers", F.coalesce("ring_devices", F.lit(0)).cast("long").alias("ring_devices"),
        "ring_txns", "ring_frauds")

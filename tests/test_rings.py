from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from shoplake.operators.rings import card_rings
from tests.helpers import assert_same_rows

SCHEMA = "customer_id string, txn_id string, device string, label_is_fraud int"


def rings_by_search(rows) -> list[tuple]:
    """Every customer's ring by walking from device to device."""
    users, devices = defaultdict(set), defaultdict(set)
    for customer, _, device, _ in rows:
        devices[customer] |= {device} - {None}
        if device is not None:
            users[device].add(customer)
    found = []
    for customer in devices:
        ring, todo = set(), [customer]
        while todo:
            member = todo.pop()
            if member not in ring:
                ring.add(member)
                todo += [user for device in devices[member] for user in users[device]]
        txns = {(c, t) for c, t, _, _ in rows if c in ring}
        frauds = {(c, t) for c, t, _, label in rows if c in ring and label == 1}
        found.append((customer, min(ring), len(ring), len(set().union(*(devices[c] for c in ring))), len(txns), len(frauds)))
    return found


def test_rings_equal_a_search(spark, data_root):
    # Made-up transactions: a chain of customers, one device used by many, an empty device, no device, and repeated rows.
    rows = [(f"c{i}", "t", f"d{j}", i % 2) for i in range(9) for j in (i, i + 1)]
    rows += [(f"h{i:03}", f"t{i}", "hot", None) for i in range(300)]
    rows += [("x", "t1", "", 1), ("y", "t1", "", None), ("z", "t1", None, 1), ("z", "t1", None, 0), ("z", None, None, 1)] * 2
    got = card_rings(spark.createDataFrame(rows, SCHEMA))
    want = spark.createDataFrame(rings_by_search(rows), got.schema)
    assert_same_rows(got.toPandas(), want.toPandas())

    txns = spark.read.parquet(f"{data_root}/odd/card_txns.parquet").withColumn("device", F.col("device_id"))
    stored = [tuple(row) for row in txns.select("customer_id", "txn_id", "device", "label_is_fraud").collect()]
    assert_same_rows(card_rings(txns).toPandas(), spark.createDataFrame(rings_by_search(stored), got.schema).toPandas())


def test_without_links_every_customer_is_a_ring(spark):
    rows = [("a", "1", "d1", 1), ("b", "1", None, 0)]  # made up
    assert sorted(map(tuple, card_rings(spark.createDataFrame(rows, SCHEMA)).collect())) == [
        ("a", "a", 1, 1, 1, 1), ("b", "b", 1, 0, 1, 0)]
    assert card_rings(spark.createDataFrame([], SCHEMA)).count() == 0

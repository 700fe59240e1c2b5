"""Connected components of a graph of links, by repeated contraction.

In each round all nodes get new random ranks, every node points to the lowest-ranked node among
itself and its neighbours, and the links are rewritten between the nodes pointed to. About half of
the nodes leave the graph each time, long chains included, until no link is left. Each round is a
few joins and grouped minimums, written to the shared folder; nothing is collected and no group is
held in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps do not repeat it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest linked node of every node that has a link: columns ``node``, ``component``.

    ``links`` holds two columns ``a`` and ``b`` of one ordered type without NULLs, in any
    direction; repeated links and links of a node to itself are allowed. No links give no rows.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    pointers = []
    while not edges.isEmpty():
        turn = F.lit(len(pointers))

        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(node, turn).alias("rank"), F.col(node).alias("node"))

        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointer = stored(both.groupBy("a").agg(F.min(ranked("b")).alias("next"))
                         .select(F.col("a").alias("node"), F.least(ranked("a"), "next")["node"].alias("to")),
                         "pointers")
        pointers.append(pointer)
        edges = stored(
            edges.join(pointer.toDF("a", "to_a"), "a").join(pointer.toDF("b", "to_b"), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links")
    if not pointers:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    found = pointers.pop().withColumnRenamed("to", "component")
    while pointers:
        later = found.select(F.col("node").alias("to"), "component")
        found = (pointers.pop().join(later, "to", "left")
                 .select("node", F.coalesce("component", "to").alias("component")))
    least = found.groupBy("component").agg(F.min("node").alias("least"))
    return found.join(least, "component").select("node", F.col("least").alias("component"))

"""Products that go together, from the sessions in which they are viewed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def also_viewed(views: DataFrame, top: int = 10) -> DataFrame:
    """For every product the ``top`` products most similar by the sessions that view them.

    ``similarity`` is the share of sessions with both among those with either, so a product that is in
    every second session does not lead every list. Sessions are joined with themselves: a session with
    very many products is split like any skewed key, and pairs are counted before they are shuffled.
    """
    viewed = views.select("session_id", "product_id").distinct()
    sessions = viewed.groupBy("product_id").agg(F.count("*").alias("sessions"))
    other = viewed.select("session_id", F.col("product_id").alias("also_viewed"))
    pairs = (viewed.join(other, "session_id").where("product_id < also_viewed")
             .groupBy("product_id", "also_viewed").agg(F.count("*").alias("sessions_together")))
    either = F.col("sessions") + F.col("other_sessions") - F.col("sessions_together")
    similar = (pairs.join(sessions, "product_id")
               .join(sessions.select(F.col("product_id").alias("also_viewed"), F.col("sessions").alias("other_sessions")),
                     "also_viewed")
               .select("product_id", "also_viewed", "sessions_together", either.alias("sessions_either"),
                       (F.col("sessions_together") / either).alias("similarity")))
    both_ways = similar.unionByName(similar.select(
        F.col("also_viewed").alias("product_id"), F.col("product_id").alias("also_viewed"), "sessions_together",
        "sessions_either", "similarity"))
    order = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "also_viewed")
    return (both_ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("product_id", "also_viewed", "rank", "sessions_together", "sessions_either", "similarity"))


def recommend_unknown(events: DataFrame, similar: DataFrame, top: int = 10) -> DataFrame:
    """For every visitor the ``top`` products new to them that go best with what they viewed.

    ``events`` has a visitor and a product, ``similar`` is the result of ``also_viewed``. A similar
    product scores its similarity in whole millionths, so sums do not depend on the order of rows. Any event makes a product known, only a view asks for similar ones.
    """
    known = events.groupBy("user_id", "product_id").agg(
        F.max(F.coalesce(F.col("event_type") == "view", F.lit(False))).alias("viewed"))
    points = F.expr("1000000 * sessions_together div sessions_either").alias("points")
    asked = known.where("viewed").join(similar.select("product_id", "also_viewed", points), "product_id")
    scores = (asked.groupBy("user_id", F.col("also_viewed").alias("product_id")).agg(F.sum("points").alias("score"))
              .join(known.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("user_id", "rank", "product_id", "score"))

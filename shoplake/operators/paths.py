"""Frequent ways through the shop: ordered steps that many sessions take."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import scratch_path


def first_steps(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """When each session first reaches each ``step``, an event type in a product category.

    ``events`` has ``session_id``, ``event_type``, ``product_id`` and ``ts``. A session's rows are first
    reduced to one per event type and product, so neither a hot session nor a hot product meets the
    catalog row by row. A product with two listings gives a step for each.
    """
    seen = (events.where("session_id is not null and ts is not null")
            .groupBy("session_id", "event_type", "product_id").agg(F.min("ts").alias("ts")))
    listed = catalog.where("category is not null").select("product_id", "category").distinct()
    return (seen.join(listed, "product_id")
            .groupBy("session_id", F.concat_ws(":", "event_type", "category").alias("step")).agg(F.min("ts").alias("ts")))


def frequent_paths(steps: DataFrame, one_in: int = 100) -> DataFrame:
    """Paths of two or more steps that at least one session in ``one_in`` takes, with their ``support``.

    ``steps`` has one row per ``session_id`` and ``step`` with the time ``ts`` it was first reached. A
    session takes a path if it reaches each step strictly later than the one before, whatever lies
    between. Steps reached at the same time form one set of the session's sequence, and paths with two
    steps from one set are left out.
    """
    spark = steps.sparkSession
    path = scratch_path(spark, "session-steps")
    moments = steps.groupBy("session_id", "ts").agg(F.collect_list("step").alias("reached"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("ts", "reached"))), lambda moment: moment["reached"])
    moments.groupBy("session_id").agg(ordered.alias("sequence")).select("sequence").write.parquet(path)
    sequences = spark.read.parquet(path)
    sessions, longest = sequences.agg(F.count("*"), F.max(F.aggregate(
        "sequence", F.lit(0), lambda total, reached: total + F.size(reached)))).first()
    # A little below the share, because a product of doubles may round up past a whole number of sessions.
    miner = PrefixSpan(minSupport=(1 - 1e-9) / one_in, maxPatternLength=max(longest or 0, 1), sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences) if sessions else spark.createDataFrame(
        [], "sequence array<array<string>>, freq long")
    single = F.forall("sequence", lambda reached: F.size(reached) == 1)
    return found.where((F.size("sequence") > 1) & single & (F.col("freq") * one_in >= sessions)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("sessions"), (F.col("freq") / F.lit(sessions)).alias("support"))

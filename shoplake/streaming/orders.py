"""Live order KPIs with Structured Streaming.

One subscription to the order topic feeds two stateful aggregates: revenue
per one-minute event-time window, and running totals per country. Neither has
a watermark, so late orders always count and the state keeps every window and
country; both emit their complete result after each micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.session import file_system, remove_made
from shoplake.sources.orders import decode_orders, order_rows
from shoplake.streaming.state import start_with


def ingest_orders(messages: DataFrame) -> DataFrame:
    """Decoded orders that carry a time, a country and a revenue (stateless)."""
    return order_rows(decode_orders(messages))


def revenue_per_minute(orders: DataFrame) -> DataFrame:
    """Revenue and order count per tumbling one-minute window of event time."""
    agg = orders.groupBy(F.window("event_ts", "1 minute").alias("w")).agg(
        F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("orders_per_min"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      F.col("_rev").alias("revenue_per_min"), "orders_per_min")


def revenue_by_country(orders: DataFrame) -> DataFrame:
    """Running revenue and order totals per country text, highest revenue first."""
    agg = orders.groupBy("country").agg(
        F.sum("revenue").alias("_rev"), F.count(F.lit(1)).alias("orders_total"))
    return agg.select("country", F.col("_rev").alias("revenue_total"), "orders_total") \
        .orderBy(F.col("revenue_total").desc())


# Versions of a snapshot that a run keeps: the newest, and the one that readers may still be reading.
KEPT_VERSIONS = 2


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The versions of the snapshot at ``path``, complete or not."""
    files, root = file_system(spark, path)
    return [status.getPath().toString() for status in files.listStatus(root)] if files.exists(root) else []


def _replace_snapshot(path: str, shown_rows: int = 0):
    """A batch handler that writes each complete result as a new version of the snapshot at ``path``.

    Versions are numbered on from the highest one there, also after a restart on another machine.
    """
    made: list[str] = []

    def write(batch: DataFrame, _batch_id: int) -> None:
        newest = max([made[-1]] if made else _versions(batch.sparkSession, path), default="-0")
        version = f"{path.rstrip('/')}/version-{int(newest.rpartition('-')[2]) + 1:020d}"
        batch.persist()
        try:
            if shown_rows:
                batch.orderBy("window_start").show(shown_rows, truncate=False)
            batch.write.parquet(version)
        finally:
            batch.unpersist()
        made.append(version)
        while len(made) > KEPT_VERSIONS:
            remove_made(batch.sparkSession, made.pop(0))
    return write


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the snapshot at ``path``.

    Spark marks a table complete when all its files are in place, so a version that is being
    written, or was cut short, is never read.
    """
    files, _ = file_system(spark, path)
    complete = [v for v in _versions(spark, path) if files.exists(spark._jvm.org.apache.hadoop.fs.Path(v, "_SUCCESS"))]
    return spark.read.parquet(max(complete))


def snapshot_sink(aggregate: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the complete current aggregate as a Parquet snapshot, replaced every micro-batch.

    The Parquet sink only appends, so the complete result goes through
    ``foreachBatch`` and becomes a new version of the snapshot, which
    :func:`read_snapshot` finds once it is complete. The aggregation state and
    source progress live in ``checkpoint``, so a restart resumes the totals
    without counting a message twice.
    """
    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(_replace_snapshot(path))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with(aggregate.sparkSession, writer, state_partitions)


@dataclass
class OrderKpiQueries:
    per_minute: StreamingQuery
    by_country: StreamingQuery


def start_order_kpis(messages: DataFrame, minute_path: str, country_path: str, checkpoint_root: str,
                     console_rows: int = 50, available_now: bool = True,
                     state_partitions: int | None = None) -> OrderKpiQueries:
    """Start both KPI queries on one subscription.

    Per-minute windows are shown (up to ``console_rows`` rows) after every
    micro-batch and kept as a snapshot; country totals go to their own
    snapshot. Each query has its own checkpoint under ``checkpoint_root``.
    """
    orders = ingest_orders(messages)
    root = checkpoint_root.rstrip("/")
    writer = (revenue_per_minute(orders).writeStream.outputMode("complete")
              .foreachBatch(_replace_snapshot(minute_path, console_rows))
              .option("checkpointLocation", f"{root}/per_minute"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    per_minute = start_with(messages.sparkSession, writer, state_partitions)
    by_country = snapshot_sink(revenue_by_country(orders), country_path, f"{root}/by_country", available_now,
                               state_partitions=state_partitions)
    return OrderKpiQueries(per_minute, by_country)


def run_order_kpis(spark: SparkSession, messages: DataFrame, minute_path: str, country_path: str,
                   checkpoint_root: str, state_partitions: int | None = None, available_now: bool = True) -> DataFrame:
    """Run both KPI queries and return the per-minute result.

    They end with the available messages, or else run until either of them stops.
    """
    spark.streams.resetTerminated()  # streams that ended earlier are not this job's
    queries = start_order_kpis(messages, minute_path, country_path, checkpoint_root, available_now=available_now,
                               state_partitions=state_partitions)
    both = (queries.per_minute, queries.by_country)
    try:
        spark.streams.awaitAnyTermination()
        for query in both if available_now else ():
            query.awaitTermination()
    finally:
        for query in both:
            query.stop()
    return read_snapshot(spark, minute_path)


def run_snapshot(aggregate: DataFrame, path: str, checkpoint: str, state_partitions: int | None = None) -> DataFrame:
    """Run an aggregate over everything available and return its final snapshot."""
    snapshot_sink(aggregate, path, checkpoint, state_partitions=state_partitions).awaitTermination()
    return read_snapshot(aggregate.sparkSession, path)


def run_append(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append a stateless stream's rows to Parquet until the available input is done."""
    spark = rows.sparkSession
    q = (rows.writeStream.outputMode("append").format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(path)

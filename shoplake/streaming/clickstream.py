"""Streaming clickstream jobs over a landing folder of JSON-lines files.

Cleaning is stateless: the batch expressions run unchanged on every
micro-batch and rows are appended to Parquet. Channel counts are watermarked
windowed counts: each window is emitted once, when the watermark passes its
end, and rows arriving after that are dropped, so the state stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import event_date, parse_timestamp
from shoplake.operators import quality
from shoplake.session import use_utc
from shoplake.sources.landed_json import EVENT_SCHEMA
from shoplake.streaming.state import start_with

# With one stateful operator, Spark then drops late rows by the current watermark. It must be set at
# every start, restarts included.
CURRENT_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def landing_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON-lines files under ``landing_root`` as a stream, with the declared event schema.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch. Progress is kept in the sink's checkpoint, so every file is
    processed once across restarts.
    """
    use_utc(spark)
    reader = spark.readStream.schema(EVENT_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(landing_root)


def clean_stream(events: DataFrame) -> DataFrame:
    """Parse times, drop bots, fill unknowns and add the event date; no validation or dedup."""
    kept = quality.fill_defaults(quality.filter_bots(events))
    return kept.select(
        "event_id", "user_id", "session_id", "event_type", "product_id", "qty", "price", "country", "channel",
        parse_timestamp("event_ts").alias("event_ts"), "user_agent",
        F.coalesce(quality.validity_flags()["is_bot"], F.lit(False)).alias("is_bot"),
        event_date(parse_timestamp("event_ts")).alias("event_date"),
    )


def _bot_free_times(events: DataFrame) -> DataFrame:
    """Bot-free rows with a parsable time (``ts``) and a filled channel."""
    return (quality.fill_defaults(quality.filter_bots(events), cols=("channel",))
            .withColumn("ts", parse_timestamp("event_ts")).where(F.col("ts").isNotNull()))


def channel_window_counts(events: DataFrame, size: str = "10 minutes", delay: str = "5 minutes") -> DataFrame:
    """Bot-free events per tumbling window and channel, each window written once.

    The watermark is the latest time of earlier micro-batches minus ``delay``. In append mode a
    window is written when the watermark passes its end. Start the query with
    :data:`CURRENT_WATERMARK`, so that a row is late against the current watermark and not the one
    before. Rows without a parsable time are ignored.
    """
    counts = (_bot_free_times(events).withWatermark("ts", delay)
              .groupBy(F.window("ts", size).alias("w"), "channel").agg(F.count(F.lit(1)).alias("events")))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "channel", "events")


def start_append(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                 state_partitions: int | None = None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Append finished rows to a Parquet table; the checkpoint makes restarts exactly-once."""
    writer = (rows.writeStream.outputMode("append").format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_with(rows.sparkSession, writer, state_partitions, settings)


def run_clean_stream(spark: SparkSession, landing_root: str, path: str, checkpoint: str) -> DataFrame:
    """Clean every landed file not yet processed, append to ``path`` and return the table."""
    q = start_append(clean_stream(landing_stream(spark, landing_root)), path, checkpoint)
    q.awaitTermination()
    return spark.read.parquet(path)


def run_channel_counts(spark: SparkSession, landing_root: str, path: str, checkpoint: str,
                       files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Count bot-free events per window and channel over landed files, one file per micro-batch."""
    counts = channel_window_counts(landing_stream(spark, landing_root, files_per_batch))
    q = start_append(counts, path, checkpoint, state_partitions=state_partitions, settings=CURRENT_WATERMARK)
    q.awaitTermination()
    return spark.read.parquet(path)

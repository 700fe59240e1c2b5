"""Order messages from a message topic: subscription and payload decoding.

A topic is read with Spark's Kafka source, whose rows carry ``key``,
``value`` (bytes), ``topic``, ``partition``, ``offset`` and ``timestamp``.
Any DataFrame with those columns (for instance Parquet files holding a copy of
a topic) decodes the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import T_LAYOUT, parse_timestamp
from shoplake.session import use_utc

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("event_time", T.StringType()),
])

# Columns of a message as the Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def subscribe(spark: SparkSession, servers: str, topic: str = "retail-events",
              starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of one Kafka topic (needs the Kafka connector on the classpath).

    ``max_offsets_per_trigger`` bounds each micro-batch, so a backlog is worked
    off in steps of known size instead of one huge first batch. Offsets are
    tracked in the sink's checkpoint, so a restart neither skips nor repeats a
    message.
    """
    use_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def topic_copy_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files that hold a topic's messages, oldest file first."""
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def messages_from_feed(feed: DataFrame) -> DataFrame:
    """The warehouse copy of the order feed, renamed to the Kafka source's columns."""
    return feed.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), "topic",
        F.col("kafka_partition").alias("partition"), F.col("kafka_offset").alias("offset"),
        F.col("kafka_ts").alias("timestamp"))


def _typed(field: str, data_type: T.DataType) -> Column:
    """A JSON field's value if it has the JSON type that ``data_type`` asks for, else NULL."""
    numbers = "^BIGINT" if data_type == T.IntegerType() else "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"
    wanted = "^STRING" if data_type == T.StringType() else numbers
    return F.when(F.schema_of_variant(field).rlike(wanted),
                  F.try_variant_get(field, "$", data_type.simpleString()))


def decode_orders(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bytes to text to JSON fields, one row per message, with ``event_ts`` parsed.

    ``keep`` names columns of the messages to keep as they are.

    A field that is absent, null or of another JSON type is NULL while the
    other fields still parse; a NULL, truncated or non-JSON value gives all
    fields NULL. ``event_ts`` reads ``event_time`` in the T layout only.
    """
    parsed = messages.select(
        "topic", F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.from_json(F.col("value").cast("string"), ", ".join(f"{f.name} variant" for f in ORDER_SCHEMA)).alias("_o"), *keep)
    typed = [_typed(f"_o.{field.name}", field.dataType).alias(field.name) for field in ORDER_SCHEMA]
    parsed = parsed.withColumn("_o", F.struct(*typed))
    return parsed.select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts",
        *[F.col(f"_o.{f.name}").alias(f.name) for f in ORDER_SCHEMA.fields],
        parse_timestamp(F.col("_o.event_time"), T_LAYOUT).alias("event_ts"), *keep)


def order_rows(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Orders with a time, a country and a revenue (price x quantity), and the columns to ``keep``."""
    withrev = decoded.withColumn("revenue", F.col("price") * F.col("quantity"))
    return withrev.where(F.col("event_ts").isNotNull() & F.col("country").isNotNull()
                         & F.col("revenue").isNotNull()) \
        .select("order_id", "product_id", "country", "price", "quantity", "event_ts", "revenue", *keep)

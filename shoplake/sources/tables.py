"""Readers for the Parquet tables of a warehouse folder.

A warehouse folder holds one Parquet table per name, ``<root>/<name>.parquet``.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import use_utc

# Columns of a landed clickstream event, in landing order.
EVENT_COLUMNS = (
    "event_id", "user_id", "session_id", "event_type", "product_id", "qty", "price",
    "country", "channel", "event_ts", "user_agent",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a warehouse folder."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def site_events(spark: SparkSession, root: str) -> DataFrame:
    """The landed clickstream events."""
    return table(spark, root, "site_events")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The product reference data."""
    return table(spark, root, "product_catalog")


def card_txns(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions with fraud labels."""
    return table(spark, root, "card_txns")


def air_readings(spark: SparkSession, root: str) -> DataFrame:
    """Air-quality sensor readings."""
    return table(spark, root, "air_readings")


def order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Order messages as read from the order topic."""
    return table(spark, root, "order_feed")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed retail CSV batches, one row per file."""
    return table(spark, root, "landing_files")

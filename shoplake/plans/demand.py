"""The sales forecast over a warehouse folder's ``site_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import parse_timestamp
from shoplake.operators import demand, quality
from shoplake.session import scratch_path
from shoplake.sources import tables
from shoplake.sources.files import write_parquet


def daily_units(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product and UTC day."""
    events = quality.filter_bots(tables.site_events(spark, root)).where("event_type = 'purchase' and qty > 0")
    sold = events.withColumn("day", F.to_date(parse_timestamp("event_ts"))).where("product_id is not null and day is not null")
    return sold.groupBy("product_id", "day").agg(F.sum("qty").alias("units"))


def publish_demand_forecast(spark: SparkSession, root: str, path: str) -> demand.ForecastError:
    """Whole job: write the forecast as a Parquet table and report its error on the last seven known days."""
    write_parquet(demand.demand_forecast(daily_units(spark, root)), path)
    return demand.forecast_error(spark.read.parquet(path))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """The forecast in a new table."""
    path = scratch_path(spark, "demand-forecast")
    publish_demand_forecast(spark, root, path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) for the known units; products without sales in a day have none.
DAILY_UNITS_SQL = """SELECT product_id, CAST(try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, CAST(sum(qty) AS BIGINT) AS units
FROM site_events WHERE event_type = 'purchase' AND qty > 0 AND product_id IS NOT NULL AND user_agent IS NOT NULL
  AND NOT contains(lower(user_agent), 'bot') AND try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1, 2"""

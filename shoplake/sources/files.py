"""Generic file readers and writers used by the jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.session import use_utc


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV files with a header line; types inferred unless ``schema`` is given.

    Inference costs an extra pass over the files, so pass a schema for large
    inputs. All files are read with the same column order, so use this only
    where every file shares one header (per-file headers: ``landed_csv``).
    """
    use_utc(spark)
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


# Names that Spark's stores have under other names in PyArrow.
ARROW_SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def arrow_uri(path: str) -> str:
    """A path or URI that Spark reads, as PyArrow's file systems take it."""
    for scheme, own in ARROW_SCHEMES.items():
        if path.startswith(scheme):
            return own + path[len(scheme):].lstrip("/")
    return path if "://" in path else "file://" + os.path.abspath(path.removeprefix("file:"))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``; zstd takes a third less space than Spark's usual codec."""
    df.write.mode("overwrite").parquet(path, compression="zstd")

"""Joins of fact tables to bounded dimensions such as the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_catalog(events: DataFrame, catalog: DataFrame, key: str = "product_id",
                   columns: tuple[str, ...] = ("category", "brand")) -> DataFrame:
    """Add catalog columns by exact product id, keeping events without a match.

    A NULL or unknown product keeps its row with NULL catalog columns; a key
    listed twice in the catalog pairs the event with both rows. Spark broadcasts the catalog while it
    is under the session's threshold; beyond it, adaptive execution splits a hot product's events.
    """
    dim = catalog.select(key, *columns).where(F.col(key).isNotNull())
    return events.join(dim, key, "left")

"""Association rules between items bought in the same session (FP-growth)."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.sessions import build_baskets

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.2


def association_rules(baskets: DataFrame, items: str = "items", min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``antecedent -> consequent`` with confidence, lift and support.

    An item set is frequent when at least ``ceil(min_support * N)`` baskets
    hold it, ``N`` being the number of baskets given. MLlib's parallel
    FP-growth splits the work by item groups, so no basket list is gathered
    in one place. Antecedents are sorted for stable output. No frequent pair
    gives no rules.
    """
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select(items))
    rules = model.associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"), "consequent",
                        F.col("confidence").cast("double"), F.col("lift").cast("double"),
                        F.col("support").cast("double"))


def product_rules(events: DataFrame, **kw) -> DataFrame:
    """Rules between products purchased in the same session, bots included."""
    return association_rules(build_baskets(events), **kw)


def category_rules(events: DataFrame, catalog: DataFrame, **kw) -> DataFrame:
    """Rules between catalog categories purchased in the same session.

    Purchases are joined to every catalog row of their product; unmatched
    products and NULL categories contribute nothing.
    """
    cats = catalog.where(F.col("category").isNotNull()).select("product_id", "category")
    purchases = events.where(F.col("event_type") == "purchase").select("session_id", "product_id", "event_type")
    joined = purchases.join(cats, "product_id")
    return association_rules(build_baskets(joined, item="category"), **kw)

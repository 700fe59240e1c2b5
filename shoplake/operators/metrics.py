"""Retail KPIs: counts, funnels, revenue by country and category, top products.

Money is summed as exact ``decimal(18,2)`` cents, so totals do not depend on
row order or partitioning; rounding to cents is half away from zero on the
exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import cents, money_total, safe_ratio
from shoplake.session import scratch_path

PURCHASE = "purchase"


def exact_mean_cents(price: str | Column) -> tuple[Column, Column]:
    """``(sum, count)`` aggregates of a money column in whole cents, for an exact mean."""
    p = F.col(price) if isinstance(price, str) else price
    return (F.sum((cents(p) * 100).cast("long")).alias("_cents"), F.count(p).alias("_n"))


def rounded_mean(cents_sum: str = "_cents", n: str = "_n") -> Column:
    """Mean of ``n`` values summing to ``cents_sum`` cents, rounded half away from zero to cents.

    Integer arithmetic on the exact sum avoids the double rounding a decimal
    average followed by ``round`` can introduce. NULL when there is no value.
    """
    magnitude = F.expr(f"(abs({cents_sum}) * 2 + {n}) div ({n} * 2)")
    return F.when(F.col(n) > 0, (F.signum(cents_sum) * magnitude / 100).cast("double"))


def rounded_total(price: str | Column) -> Column:
    """Exact sum of money values rounded half away from zero to cents, as double."""
    p = F.col(price) if isinstance(price, str) else price
    return F.round(F.sum(cents(p)), 2).cast("double")


def counts_by(df: DataFrame, *keys: str) -> DataFrame:
    """Row count per distinct key combination (NULL a value of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def counts_by_country_event_type(df: DataFrame) -> DataFrame:
    """Counts per country and event type, sorted by both, NULLs first."""
    return counts_by(df, "country", "event_type").orderBy(
        F.col("country").asc_nulls_first(), F.col("event_type").asc_nulls_first())


def conversion_pivot(df: DataFrame, event_type: str = "event_type") -> DataFrame:
    """One row: ``view`` and ``purchase`` counts (NULL when absent) and their ratio.

    The rate is 0.0 without views and NULL with views but no purchases.
    """
    t = F.col(event_type)
    agg = df.agg(F.nullif(F.count_if(t == "view"), F.lit(0)).alias("view"),
                 F.nullif(F.count_if(t == PURCHASE), F.lit(0)).alias("purchase"))
    return agg.select(
        F.col("view").cast("bigint"), F.col("purchase").cast("bigint"),
        F.when(F.col("view").isNull(), F.lit(0.0))
        .otherwise(F.col("purchase").cast("double") / F.col("view")).alias("conversion_rate"),
    )


def retail_kpis(df: DataFrame, event_type: str = "event_type", price: str = "price") -> DataFrame:
    """One-row KPI record: funnel counts, revenue, conversion, abandonment, drop-off, AOV, refunds.

    Steps are counted independently, so abandonment can be negative and rates
    can exceed one; nothing is clamped or rounded.
    """
    t = F.col(event_type)
    agg = df.agg(
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "add_to_cart").alias("add_to_cart"),
        F.count_if(t == "checkout").alias("checkouts"),
        F.count_if(t == PURCHASE).alias("purchases"),
        F.coalesce(money_total(F.when(t == PURCHASE, F.col(price))), F.lit(0.0)).alias("revenue"),
        F.coalesce(money_total(F.when(t == "refund", F.col(price))), F.lit(0.0)).alias("refunds"),
    )
    return agg.select(
        "views", "add_to_cart", "checkouts", "purchases", "revenue",
        safe_ratio("purchases", "views").alias("conversion_rate"),
        safe_ratio(F.col("add_to_cart") - F.col("purchases"), "add_to_cart").alias("cart_abandonment"),
        safe_ratio(F.col("checkouts") - F.col("purchases"), "checkouts").alias("checkout_dropoff"),
        safe_ratio("revenue", "purchases").alias("aov"),
        safe_ratio("refunds", "revenue").alias("refund_rate"),
    )


def retry_report(flagged: DataFrame) -> DataFrame:
    """One row: the number of retries (``is_retry``) and the purchase revenue they would add."""
    price = F.when(F.col("event_type") == PURCHASE, F.col("price"))
    return flagged.where("is_retry").agg(F.count(F.lit(1)).alias("retries"),
                                         F.coalesce(money_total(price), F.lit(0.0)).alias("purchase_revenue"))


def revenue_by_country(df: DataFrame, count_name: str = "num_purchases") -> DataFrame:
    """Over purchases per country: rounded ``revenue`` and ``aov`` and the purchase count.

    Highest revenue first (ties broken by country).
    """
    purchases = df.where(F.col("event_type") == PURCHASE)
    s, n = exact_mean_cents("price")
    agg = purchases.groupBy("country").agg(
        rounded_total("price").alias("revenue"), s, n, F.count(F.lit(1)).alias(count_name))
    return (agg.select("country", "revenue", rounded_mean().alias("aov"), count_name)
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first()))


def country_purchase_revenue(df: DataFrame) -> DataFrame:
    """Exact, unrounded purchase revenue per known country, highest first.

    Rows without a country are left out, as an analyst's per-country table
    would drop them.
    """
    return (df.where((F.col("event_type") == PURCHASE) & F.col("country").isNotNull())
            .groupBy("country").agg(money_total("price").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("country")))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows (a global aggregate, partial counts per task)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def revenue_by_country_category(enriched: DataFrame) -> DataFrame:
    """Rounded purchase revenue per country and catalog category, highest first."""
    return (enriched.where(F.col("event_type") == PURCHASE)
            .groupBy("country", "category").agg(rounded_total("price").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("country").asc_nulls_first(),
                     F.col("category").asc_nulls_first()))


def top_products(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest rounded purchase revenue (ties by product id).

    ``orderBy`` plus ``limit`` runs as a distributed top-k: each task keeps its
    best ``k`` and only those reach the final merge.
    """
    return (df.where(F.col("event_type") == PURCHASE)
            .groupBy("product_id")
            .agg(rounded_total("price").alias("revenue"), F.count(F.lit(1)).alias("num_purchases"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_first())
            .limit(k))


def earliest_events(df: DataFrame, n: int = 5, ts: str = "event_ts") -> DataFrame:
    """The ``n`` earliest rows by time, NULL times last (a top-k, not a full sort)."""
    tiebreak = [F.col(c).asc_nulls_last() for c in df.columns if c != ts]
    return df.orderBy(F.col(ts).asc_nulls_last(), *tiebreak).limit(n)


def country_aggregates(purchases: DataFrame, keep_in_memory: bool = True) -> DataFrame:
    """Revenue and mean price per country from one shared purchase table.

    The shared table (country and price of purchases) is persisted when
    ``keep_in_memory``, so the two aggregations read it once, and released when
    their result is stored; the result is the same either way. The two per-country results are joined null-safely, so
    the NULL country keeps its row.
    """
    shared = purchases.where(F.col("event_type") == PURCHASE).select("country", "price")
    if keep_in_memory:
        shared = shared.persist()
    revenue = shared.groupBy("country").agg(money_total("price").alias("revenue"))
    s, n = exact_mean_cents("price")
    mean = shared.groupBy("country").agg(s, n).select(
        F.col("country").alias("_country"),
        F.when(F.col("_n") > 0, F.col("_cents").cast("double") / (F.col("_n") * 100.0)).alias("aov"))
    both = revenue.join(mean, revenue["country"].eqNullSafe(mean["_country"]), "inner") \
        .select("country", "revenue", "aov")
    if not keep_in_memory:
        return both
    path = scratch_path(purchases.sparkSession, "country-aggregates")
    try:
        both.write.parquet(path)
    finally:
        shared.unpersist()
    return purchases.sparkSession.read.schema(both.schema).parquet(path)

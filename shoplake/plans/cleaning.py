"""Clickstream cleaning and curation jobs, and the serving tables built on them.

Cleaning flags every landed event, quarantines bad rows, keeps the latest
row per event id and fills unknown country and channel. Curation joins the
cleaned events to the catalog, derives revenue and the event date, checks that
event ids stay unique, and publishes the curated table and two serving tables
(daily funnel, product performance) plus per-session features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import event_date, revenue, safe_ratio
from shoplake.operators import quality, sessions
from shoplake.operators.enrich import enrich_catalog
from shoplake.session import remove_made, scratch_path
from shoplake.sources import tables
from shoplake.sources.files import write_parquet
from shoplake.sources.landed_json import read_json_array, read_landing_events
from shoplake.sources.tables import EVENT_COLUMNS

CLEAN_COLUMNS = EVENT_COLUMNS + quality.FLAG_COLUMNS


def clean_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` from raw landed events (the eleven landed columns).

    Quarantined rows keep their flags and are neither deduplicated nor
    filled. Good rows keep one row per event id (the latest parsed time, exact
    copies merged), then NULL country and channel become ``UNKNOWN``.
    """
    flagged = quality.flag_validity(raw.select(*EVENT_COLUMNS))
    good, bad = quality.split_quarantine(flagged)
    clean = quality.fill_defaults(quality.dedup_latest(good, "event_id", "event_ts"))
    return clean.select(*CLEAN_COLUMNS), bad


ENRICHED_COLUMNS = (*EVENT_COLUMNS, "category", "brand", "revenue", "event_date")


def enrich_cleaned(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cleaned rows with catalog ``category`` and ``brand``, purchase ``revenue`` and ``event_date``.

    A product listed twice in the catalog doubles its events.
    """
    return enrich_catalog(clean, catalog).withColumns(
        {"revenue": revenue("price", "qty"), "event_date": event_date("event_ts")})


def daily_funnel(clean: DataFrame, approx: bool = False, lg_k: int = 14) -> DataFrame:
    """Per event date and channel: distinct users per funnel step and step-to-step rates.

    Exact counts reduce rows to distinct (date, channel, type, user) first, a
    map-side-combined aggregate, and then count per group; this avoids the
    row expansion Spark uses for several distinct aggregates at once. With
    ``approx`` each count is a HyperLogLog sketch with 2**``lg_k`` registers,
    merged on the map side. Steps are counted independently
    and rates are not clamped.
    """
    steps = ("view", "add_to_cart", "purchase")
    rows = clean.select(event_date("event_ts").alias("event_date"), "channel", "event_type", "user_id")
    if approx:
        counts = rows.groupBy("event_date", "channel").agg(*[
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col("event_type") == s, F.col("user_id")), lg_k))
            .cast("bigint").alias(f"users_{s}") for s in steps])
    else:
        counts = rows.distinct().groupBy("event_date", "channel").agg(*[
            F.count_if((F.col("event_type") == s) & F.col("user_id").isNotNull())
            .cast("bigint").alias(f"users_{s}") for s in steps])
    return counts.select(
        "event_date", "channel", "users_view", "users_add_to_cart", "users_purchase",
        safe_ratio("users_add_to_cart", "users_view").alias("view_to_cart_rate"),
        safe_ratio("users_purchase", "users_add_to_cart").alias("cart_to_purchase_rate"),
    )


def product_performance(enriched: DataFrame) -> DataFrame:
    """Purchases per date, product, category and brand: orders, revenue and mean order value.

    Unrounded; highest revenue first. Sums run on exact decimals.
    """
    rev = F.col("revenue").cast("decimal(28,2)")
    agg = (enriched.where(F.col("event_type") == "purchase")
           .groupBy("event_date", "product_id", "category", "brand")
           .agg(F.count(F.lit(1)).alias("num_orders"), F.sum(rev).alias("_sum"), F.count(rev).alias("_n")))
    return agg.select(
        "event_date", "product_id", "category", "brand", "num_orders",
        F.col("_sum").cast("double").alias("total_revenue"),
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")).alias("avg_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())


def session_features(enriched: DataFrame) -> DataFrame:
    """Per-session span, counts, first purchase, revenue, flag and seconds to purchase."""
    return sessions.session_features(enriched)


@dataclass
class CleaningResult:
    clean: DataFrame
    quarantine: DataFrame
    profile: dict


def run_cleaning(spark: SparkSession, landing_root: str, clean_path: str, quarantine_path: str) -> CleaningResult:
    """Whole cleaning job: read landed JSON lines, profile, quarantine, clean, publish.

    The landed lines are parsed and flagged once and written as a Parquet
    staging table in the shared folder (``spark.checkpoint.dir``). The profile
    (three columns), the quarantine and the cleaned table all read that
    table, so the JSON is parsed once and a lost executor never sends the job
    back to the raw files. Both outputs are replaced, and the staging table is
    removed in the end.
    """
    staging = scratch_path(spark, "landed-flagged")
    write_parquet(quality.flag_validity(read_landing_events(spark, landing_root).select(*EVENT_COLUMNS)), staging)
    flagged = spark.read.parquet(staging)
    profile = quality.profile_nulls(flagged).first().asDict()
    good, bad = quality.split_quarantine(flagged)
    write_parquet(bad, quarantine_path)
    clean = quality.fill_defaults(quality.dedup_latest(good, "event_id", "event_ts")).select(*CLEAN_COLUMNS)
    write_parquet(clean, clean_path)
    remove_made(spark, staging)
    return CleaningResult(spark.read.parquet(clean_path), spark.read.parquet(quarantine_path), profile)


@dataclass
class CurationResult:
    curated: DataFrame
    daily_funnel: DataFrame
    product_performance: DataFrame
    gate: dict


def run_curation(spark: SparkSession, clean_path: str, catalog_json: str, curated_path: str,
                 serving_root: str) -> CurationResult:
    """Whole enrichment job: enrich, gate on repeated ids, publish curated and serving tables.

    The gate runs before anything is written and raises ``QualityGateError``
    when an event id occurs on more than one cleaned row. Events of a product
    that the catalog lists twice are doubled afterwards; that is reported in
    ``gate`` and does not stop the job. Serving tables are computed from the
    published curated table, so they read only the columns they need.
    """
    clean = spark.read.parquet(clean_path)
    catalog = read_json_array(spark, catalog_json)
    quality.enforce_gate(quality.gate_metrics(clean))
    write_parquet(enrich_cleaned(clean, catalog), curated_path)
    curated = spark.read.parquet(curated_path)
    gate = quality.gate_metrics(curated).first().asDict()
    root = serving_root.rstrip("/")
    write_parquet(daily_funnel(curated), f"{root}/daily_funnel")
    write_parquet(product_performance(curated), f"{root}/product_performance")
    write_parquet(session_features(curated), f"{root}/session_features")
    return CurationResult(curated, spark.read.parquet(f"{root}/daily_funnel"),
                          spark.read.parquet(f"{root}/product_performance"), gate)


# Queries over a warehouse folder, taking the tables as landed rows.

def cleaned_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned clickstream rows of a warehouse folder's ``site_events`` (flag, drop bad rows, dedup, fill)."""
    return clean_events(tables.site_events(spark, root))[0]


def enriched_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows joined to ``product_catalog`` with revenue and event date."""
    enriched = enrich_cleaned(cleaned_from_tables(spark, root), tables.product_catalog(spark, root))
    return enriched.select(*ENRICHED_COLUMNS)


def served(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as the serving Parquet table ``name`` and read back."""
    path = scratch_path(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def daily_funnel_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel per channel over the cleaned rows, with exact distinct users, as a serving table."""
    return served(daily_funnel(cleaned_from_tables(spark, root)), "daily-funnel")


def daily_funnel_approx_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily funnel per channel with distinct users counted by HyperLogLog++."""
    return daily_funnel(cleaned_from_tables(spark, root), approx=True)


def product_performance_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily purchase performance per product, category and brand, as a serving table."""
    return served(product_performance(enriched_from_tables(spark, root)), "product-performance").orderBy(
        F.col("total_revenue").desc_nulls_last())


def curated_quality_gate_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Figures of the enriched rows, after the gate found every event id on one cleaned row only."""
    clean = served(cleaned_from_tables(spark, root).select("event_id", "product_id", "country"), "cleaned-ids")
    quality.enforce_gate(quality.gate_metrics(clean))
    return quality.gate_metrics(enrich_catalog(clean, tables.product_catalog(spark, root)))


def session_features_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per-session features over the enriched rows, as a serving table."""
    return served(session_features(enriched_from_tables(spark, root)), "session-features")


# Reference SQL (DuckDB dialect) over the raw tables.
CLEANED_SQL = """WITH f AS (
  SELECT event_id, user_id, session_id, event_type, product_id, qty, price, country, channel,
    try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS event_ts, user_agent,
    event_type IN ('view', 'add_to_cart', 'purchase') AS is_valid_event_type,
    price >= 0 AS is_valid_price, qty >= 0 AS is_valid_qty, contains(lower(user_agent), 'bot') AS is_bot,
    (event_id IS NOT NULL AND user_id IS NOT NULL
     AND try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS has_required_fields
  FROM site_events),
good AS (
  SELECT * FROM f WHERE NOT (coalesce(NOT has_required_fields, false) OR coalesce(NOT is_valid_event_type, false)
    OR coalesce(NOT is_valid_price, false) OR coalesce(is_bot, false))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_ts DESC NULLS LAST,
    md5(concat_ws('|', user_id, session_id, event_type, product_id, qty, price, country, channel, event_ts, user_agent,
      is_valid_event_type, is_valid_price, is_valid_qty, is_bot, has_required_fields)) DESC) AS rn
  FROM good)
SELECT event_id, user_id, session_id, event_type, product_id, qty, price,
  coalesce(country, 'UNKNOWN') AS country, coalesce(channel, 'UNKNOWN') AS channel, event_ts, user_agent,
  is_valid_event_type, is_valid_price, is_valid_qty, is_bot, has_required_fields
FROM ranked WHERE rn = 1"""

ENRICHED_SQL = f"""WITH c AS ({CLEANED_SQL})
SELECT c.event_id, c.user_id, c.session_id, c.event_type, c.product_id, c.qty, c.price, c.country, c.channel,
  c.event_ts, c.user_agent, p.category, p.brand,
  CASE WHEN c.event_type = 'purchase'
       THEN CAST(CAST(c.price AS DECIMAL(18,2)) * CAST(c.qty AS DECIMAL(10,0)) AS DOUBLE) ELSE 0.0 END AS revenue,
  CAST(c.event_ts AS DATE) AS event_date
FROM c LEFT JOIN product_catalog p ON c.product_id = p.product_id"""

DAILY_FUNNEL_SQL = f"""WITH c AS ({CLEANED_SQL}),
g AS (
  SELECT CAST(event_ts AS DATE) AS event_date, channel,
    count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS users_view,
    count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN user_id END) AS users_add_to_cart,
    count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS users_purchase
  FROM c GROUP BY 1, 2)
SELECT event_date, channel, users_view, users_add_to_cart, users_purchase,
  CASE WHEN users_view = 0 THEN 0.0 ELSE users_add_to_cart / users_view END AS view_to_cart_rate,
  CASE WHEN users_add_to_cart = 0 THEN 0.0 ELSE users_purchase / users_add_to_cart END AS cart_to_purchase_rate
FROM g"""

PRODUCT_PERFORMANCE_SQL = f"""WITH e AS ({ENRICHED_SQL})
SELECT event_date, product_id, category, brand, count(*) AS num_orders,
  CAST(sum(CAST(revenue AS DECIMAL(28,2))) AS DOUBLE) AS total_revenue,
  CASE WHEN count(revenue) > 0 THEN CAST(sum(CAST(revenue AS DECIMAL(28,2))) AS DOUBLE) / count(revenue) END
    AS avg_order_value
FROM e WHERE event_type = 'purchase' GROUP BY 1, 2, 3, 4 ORDER BY total_revenue DESC"""

CURATED_QUALITY_GATE_SQL = f"""WITH e AS ({ENRICHED_SQL}), k AS (
  SELECT event_id, count(*) AS n, count_if(country IS NULL) AS nc FROM e GROUP BY event_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(coalesce(sum(nc), 0) AS BIGINT) AS null_country,
  count_if(n > 1) AS duplicate_event_ids FROM k"""

SESSION_FEATURES_SQL = f"""WITH e AS ({ENRICHED_SQL}), s AS (
  SELECT session_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS events_in_session, count(DISTINCT user_id) AS users_in_session,
    min(CASE WHEN event_type = 'purchase' THEN event_ts END) AS fp,
    CAST(sum(CASE WHEN event_type = 'purchase' THEN CAST(revenue AS DECIMAL(28,2)) END) AS DOUBLE) AS rev
  FROM e GROUP BY session_id)
SELECT session_id, session_start, session_end, events_in_session, users_in_session,
  CASE WHEN session_id IS NOT NULL THEN fp END AS first_purchase_ts,
  CASE WHEN session_id IS NOT NULL THEN rev END AS session_revenue,
  CAST(CASE WHEN session_id IS NOT NULL AND fp IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_purchase,
  CASE WHEN session_id IS NOT NULL THEN CAST(epoch(fp) - epoch(session_start) AS BIGINT) END
    AS time_to_purchase_seconds
FROM s"""

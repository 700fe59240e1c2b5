"""Retail KPI queries over landed CSV batches.

The batches arrive as a ``landing_files`` table (file name, landing time and
whole file text) or as files under a landing folder; both go through the same
per-file header parser in ``shoplake.sources.landed_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import metrics, recent
from shoplake.operators.lake import write_csv_report
from shoplake.session import scratch_path
from shoplake.sources import landed_csv, tables

RETAIL_OUTPUT = landed_csv.RETAIL_COLUMNS


def retail_rows_from_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed retail rows (with ``file_name``) of the conforming batches in ``landing_files``."""
    files = tables.landing_files(spark, root).select("file_name", "body")
    return landed_csv.retail_rows(files)


def _retail(spark: SparkSession, root: str) -> DataFrame:
    return retail_rows_from_table(spark, root).select(*RETAIL_OUTPUT)


def published(report: DataFrame, name: str) -> DataFrame:
    """A small report written as one CSV file with a header and read back."""
    path = scratch_path(report.sparkSession, name)
    write_csv_report(report, path)
    return report.sparkSession.read.option("header", True).schema(report.schema).csv(path)


def drop_retail_retries(spark: SparkSession, root: str) -> DataFrame:
    """Retail rows without those sent again within three seconds; a report counts what was left out."""
    flagged = recent.flag_retries(_retail(spark, root))
    published(metrics.retry_report(flagged), "retry-report")
    return flagged.where("not is_retry").drop("is_retry")


def counts_by_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Retail rows per event type."""
    return metrics.counts_by(_retail(spark, root), "event_type")


def counts_by_country_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Retail rows per country and event type, sorted by both."""
    return metrics.counts_by_country_event_type(_retail(spark, root))


def conversion_pivot(spark: SparkSession, root: str) -> DataFrame:
    """View and purchase counts side by side with their conversion rate."""
    return metrics.conversion_pivot(_retail(spark, root))


def retail_kpis(spark: SparkSession, root: str) -> DataFrame:
    """The one-row retail KPI record."""
    return metrics.retail_kpis(_retail(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Rounded purchase revenue, order value and purchase count per country."""
    return published(metrics.revenue_by_country(_retail(spark, root)), "revenue-by-country")


def country_purchase_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded purchase revenue per known country, highest first."""
    return metrics.country_purchase_revenue(_retail(spark, root))


def retail_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of retail rows in the conforming landed batches."""
    return metrics.row_count(_retail(spark, root))


def enrich_with_categories(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pair retail rows with every catalog row of their product (left join, size-checked broadcast)."""
    dim = catalog.where(F.col("product_id").isNotNull()).select("product_id", "category")
    return rows.join(dim, "product_id", "left")


def revenue_by_country_category(spark: SparkSession, root: str) -> DataFrame:
    """Rounded purchase revenue per country and catalog category."""
    enriched = enrich_with_categories(_retail(spark, root), tables.product_catalog(spark, root))
    return metrics.revenue_by_country_category(enriched)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest rounded purchase revenue."""
    return published(metrics.top_products(_retail(spark, root)), "top-products")


def earliest_events(spark: SparkSession, root: str) -> DataFrame:
    """The five earliest retail rows."""
    return metrics.earliest_events(_retail(spark, root))


def cached_country_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and mean price per country from one shared purchase table."""
    return metrics.country_aggregates(_retail(spark, root))


def detect_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Missing and extra header names of every landed batch."""
    files = tables.landing_files(spark, root).select("file_name", "body")
    return landed_csv.drift_report(files)


# Reference SQL (DuckDB dialect). The retail rows are rebuilt from the file
# bodies with plain string splitting, independently of Spark's CSV parser.
RETAIL_ROWS_SQL = """
WITH files AS (
  SELECT file_name, body,
    string_split(regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', ''), ',') AS hdr
  FROM landing_files),
ok AS (
  SELECT * FROM files WHERE len(hdr) = 8 AND list_sort(hdr) = list_sort(
    ['event_id', 'user_id', 'session_id', 'event_type', 'product_id', 'country', 'event_ts', 'price'])),
lines AS (
  SELECT file_name, hdr, regexp_replace(l.line, chr(13) || '$', '') AS line, l.pos
  FROM ok, LATERAL (SELECT unnest(string_split(body, chr(10))) AS line,
                           generate_subscripts(string_split(body, chr(10)), 1) AS pos) l),
fields AS (
  SELECT file_name, hdr, string_split(line, ',') AS f FROM lines WHERE pos > 1 AND line <> '')
SELECT nullif(f[list_position(hdr, 'event_id')], '') AS event_id,
  nullif(f[list_position(hdr, 'user_id')], '') AS user_id,
  nullif(f[list_position(hdr, 'session_id')], '') AS session_id,
  nullif(f[list_position(hdr, 'event_type')], '') AS event_type,
  nullif(f[list_position(hdr, 'product_id')], '') AS product_id,
  nullif(f[list_position(hdr, 'country')], '') AS country,
  try_strptime(nullif(f[list_position(hdr, 'event_ts')], ''), '%Y-%m-%d %H:%M:%S') AS event_ts,
  TRY_CAST(nullif(f[list_position(hdr, 'price')], '') AS DOUBLE) AS price,
  file_name
FROM fields"""


def _over_rows(body: str) -> str:
    return f"WITH retail AS ({RETAIL_ROWS_SQL})\n{body}"


_CENTS = "sum(CAST(CAST(price AS DECIMAL(18,2)) * 100 AS BIGINT))"
_ROUND_MEAN = f"CAST(sign({_CENTS}) * floor((2 * abs({_CENTS}) + count(price)) / (2 * count(price))) / 100 AS DOUBLE)"
_AOV = f"CASE WHEN count(price) > 0 THEN {_ROUND_MEAN} END"
_REV = "CAST(round(sum(CAST(price AS DECIMAL(18,2))), 2) AS DOUBLE)"

COUNTS_BY_EVENT_TYPE_SQL = _over_rows("SELECT event_type, count(*) AS count FROM retail GROUP BY 1")

COUNTS_BY_COUNTRY_EVENT_TYPE_SQL = _over_rows(
    "SELECT country, event_type, count(*) AS count FROM retail GROUP BY 1, 2"
    " ORDER BY 1 NULLS FIRST, 2 NULLS FIRST")

CONVERSION_PIVOT_SQL = _over_rows("""SELECT v AS view, p AS purchase,
  CASE WHEN v IS NULL THEN 0.0 ELSE p / v END AS conversion_rate
FROM (SELECT nullif(count_if(event_type = 'view'), 0) AS v,
             nullif(count_if(event_type = 'purchase'), 0) AS p FROM retail)""")

RETAIL_KPIS_SQL = _over_rows("""SELECT views, add_to_cart, checkouts, purchases, revenue,
  CASE WHEN views = 0 THEN 0.0 ELSE purchases / views END AS conversion_rate,
  CASE WHEN add_to_cart = 0 THEN 0.0 ELSE (add_to_cart - purchases) / add_to_cart END AS cart_abandonment,
  CASE WHEN checkouts = 0 THEN 0.0 ELSE (checkouts - purchases) / checkouts END AS checkout_dropoff,
  CASE WHEN purchases = 0 THEN 0.0 ELSE revenue / purchases END AS aov,
  CASE WHEN revenue = 0 THEN 0.0 ELSE refunds / revenue END AS refund_rate
FROM (SELECT count_if(event_type = 'view') AS views, count_if(event_type = 'add_to_cart') AS add_to_cart,
  count_if(event_type = 'checkout') AS checkouts, count_if(event_type = 'purchase') AS purchases,
  coalesce(CAST(sum(CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS revenue,
  coalesce(CAST(sum(CASE WHEN event_type = 'refund' THEN CAST(price AS DECIMAL(18,2)) END) AS DOUBLE), 0.0) AS refunds
  FROM retail)""")

REVENUE_BY_COUNTRY_SQL = _over_rows(f"""SELECT country, {_REV} AS revenue, {_AOV} AS aov,
  count(*) AS num_purchases
FROM retail WHERE event_type = 'purchase' GROUP BY country ORDER BY revenue DESC""")

REVENUE_BY_COUNTRY_CATEGORY_SQL = _over_rows(f"""SELECT r.country, c.category, {_REV} AS revenue
FROM retail r LEFT JOIN product_catalog c ON r.product_id = c.product_id
WHERE r.event_type = 'purchase' GROUP BY 1, 2 ORDER BY revenue DESC""")

COUNTRY_PURCHASE_REVENUE_SQL = _over_rows("""SELECT country,
  CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM retail WHERE event_type = 'purchase' AND country IS NOT NULL GROUP BY country ORDER BY revenue DESC""")

RETAIL_ROW_COUNT_SQL = _over_rows("SELECT count(*) AS rows FROM retail")

TOP_PRODUCTS_SQL = _over_rows(f"""SELECT product_id, {_REV} AS revenue, count(*) AS num_purchases
FROM retail WHERE event_type = 'purchase' GROUP BY 1
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS FIRST LIMIT 10""")

CACHED_COUNTRY_AGGREGATES_SQL = _over_rows("""SELECT country,
  CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
  CASE WHEN count(price) > 0 THEN CAST(sum(CAST(CAST(price AS DECIMAL(18,2)) * 100 AS BIGINT)) AS DOUBLE)
       / (count(price) * 100.0) END AS aov
FROM retail WHERE event_type = 'purchase' GROUP BY country""")

EARLIEST_EVENTS_SQL = _over_rows("""SELECT event_id, user_id, session_id, event_type, product_id, country,
  event_ts, price FROM retail ORDER BY event_ts NULLS LAST, event_id, user_id, session_id, event_type,
  product_id, country, price LIMIT 5""")

DETECT_SCHEMA_DRIFT_SQL = """WITH h AS (
  SELECT file_name,
    string_split(regexp_replace(split_part(body, chr(10), 1), chr(13) || '$', ''), ',') AS hdr,
    ['event_id', 'user_id', 'session_id', 'event_type', 'product_id', 'country', 'event_ts', 'price'] AS exp
  FROM landing_files)
SELECT file_name, list_filter(exp, lambda x: NOT list_contains(hdr, x)) AS missing,
  list_filter(hdr, lambda x: NOT list_contains(exp, x)) AS extra,
  len(list_filter(exp, lambda x: NOT list_contains(hdr, x))) + len(list_filter(hdr, lambda x: NOT list_contains(exp, x))) > 0
    AS drifted
FROM h"""

DROP_RETAIL_RETRIES_SQL = _over_rows("""SELECT event_id, user_id, session_id, event_type, product_id, country,
  event_ts, price FROM (SELECT *, lag(event_ts) OVER (
    PARTITION BY user_id, session_id, event_type, product_id, country, price, event_ts IS NULL
    ORDER BY event_ts, event_id NULLS LAST) AS before FROM retail)
WHERE event_ts IS NULL OR before IS NULL OR event_ts - before > INTERVAL 3 SECOND""")

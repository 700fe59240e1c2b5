"""Daily serving KPIs for the dashboard: sessions and purchase revenue per day.

The serving job keeps events that carry event, user and session ids and are
not crawler traffic, pairs each with its catalog listings (a product listed
twice counts twice), and aggregates per UTC day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shoplake.functions import event_date, not_bot, parse_timestamp, revenue_decimal
from shoplake.operators.quality import drop_incomplete
from shoplake.sources import tables

# Reference SQL (DuckDB dialect) for the daily KPI table over the raw tables.
KPI_DAILY_SQL = """
WITH kept AS (
  SELECT e.*, try_strptime(e.event_ts, '%Y-%m-%d %H:%M:%S') AS ts
  FROM site_events e
  WHERE e.event_id IS NOT NULL AND e.user_id IS NOT NULL AND e.session_id IS NOT NULL
    AND e.user_agent IS NOT NULL AND NOT contains(lower(e.user_agent), 'bot')
), enriched AS (
  SELECT k.* FROM kept k LEFT JOIN product_catalog c ON k.product_id = c.product_id
)
SELECT CAST(ts AS DATE) AS event_date,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(sum(CASE WHEN event_type = 'purchase'
                     THEN CAST(price AS DECIMAL(18,2)) * CAST(qty AS DECIMAL(10,0))
                     ELSE 0 END) AS DOUBLE) AS revenue
FROM enriched
GROUP BY 1
ORDER BY 1 NULLS FIRST
"""

# Reference SQL for the restatement log: every figure is computed anew from the rows landed until then.
KPI_RESTATEMENTS_SQL = """
WITH kept AS (
  SELECT session_id, product_id, event_type, price, qty,
    CAST(try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS DATE) AS event_date,
    CAST(try_strptime(substr(source_file, instr(source_file, 'dt=') + 3, 10), '%Y-%m-%d') AS DATE) AS landed_date
  FROM site_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
    AND user_agent IS NOT NULL AND NOT contains(lower(user_agent), 'bot') AND contains(source_file, 'dt=')
), dated AS (
  SELECT k.*, CASE WHEN event_type = 'purchase' THEN CAST(price AS DECIMAL(18,2)) * CAST(qty AS DECIMAL(10,0))
    * greatest(1, (SELECT count(*) FROM product_catalog c WHERE c.product_id = k.product_id)) ELSE 0 END AS amount
  FROM kept k WHERE event_date IS NOT NULL AND landed_date IS NOT NULL
), late AS (
  SELECT event_date, landed_date, count(*) AS late_events FROM dated WHERE landed_date > event_date GROUP BY 1, 2)
SELECT l.event_date, l.landed_date, any_value(late_events) AS late_events,
  count(DISTINCT session_id) FILTER (d.landed_date < l.landed_date) AS sessions_before,
  count(DISTINCT session_id) AS sessions_after,
  CAST(coalesce(sum(amount) FILTER (d.landed_date < l.landed_date), 0) AS DOUBLE) AS revenue_before,
  CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue_after
FROM late l JOIN dated d ON d.event_date = l.event_date AND d.landed_date <= l.landed_date GROUP BY 1, 2"""

# Reference SQL for the dashboard's two headline figures.
KPI_TOTALS_SQL = f"""
WITH daily AS ({KPI_DAILY_SQL.replace('ORDER BY 1 NULLS FIRST', '')})
SELECT CAST(sum(sessions) AS BIGINT) AS total_sessions, sum(revenue) AS total_revenue FROM daily
"""


def serving_events(events: DataFrame) -> DataFrame:
    """Events that carry all three ids and come from a browser or app, not a crawler."""
    return drop_incomplete(events).where(not_bot("user_agent"))


def catalog_listings(catalog: DataFrame, key: str = "product_id") -> DataFrame:
    """How many catalog rows list each product id.

    Joining this instead of the catalog itself keeps one row per event, and
    multiplying by ``listings`` reproduces the row multiplication of a left
    join to a catalog with repeated keys.
    """
    return catalog.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("listings"))


def daily_amounts(events: DataFrame, catalog: DataFrame, *extra: str) -> DataFrame:
    """The events that the daily KPIs count: ``session_id``, ``event_date``, purchase ``amount`` and ``extra`` columns."""
    kept = serving_events(events).select(
        "session_id", "product_id", "event_type", "price", "qty", *extra,
        event_date(parse_timestamp("event_ts")).alias("event_date"),
    )
    enriched = kept.join(catalog_listings(catalog), "product_id", "left")
    weight = F.coalesce(F.col("listings"), F.lit(1)).cast("decimal(10,0)")
    amount = F.when(F.col("event_type") == "purchase", revenue_decimal("price", "qty") * weight) \
        .otherwise(F.lit(0).cast("decimal(10,0)"))
    return enriched.select("session_id", "event_date", amount.alias("amount"), *extra)


def kpi_daily(events: DataFrame, catalog: DataFrame, approx_sessions: bool = False,
              lg_k: int = 14) -> DataFrame:
    """Per UTC day: distinct ``sessions`` and purchase ``revenue``, in date order.

    Unparseable times form one row with a NULL ``event_date``. With
    ``approx_sessions`` the distinct count is a HyperLogLog sketch with
    2**``lg_k`` registers: sketches merge on the map side, so no
    (day, session) pairs are shuffled; revenue stays exact.
    """
    enriched = daily_amounts(events, catalog)
    sessions = (F.hll_sketch_estimate(F.hll_sketch_agg("session_id", lg_k)) if approx_sessions
                else F.count_distinct("session_id"))
    return (
        enriched.groupBy("event_date")
        .agg(sessions.cast("bigint").alias("sessions"), F.sum("amount").cast("double").alias("revenue"))
        .orderBy(F.col("event_date").asc_nulls_first())
    )


def landed_date(source_file: str) -> Column:
    """The day after the first ``dt=`` in a landing file's path; NULL if no date stands there."""
    day = F.regexp_extract(source_file, r"^(?s:.*?)dt=(?s:(.{0,10}))", 1)
    return F.when(day.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.to_date(parse_timestamp(day, "yyyy-MM-dd")))


def kpi_restatements(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """How late events changed a day's published KPIs: one row per day and later day on which some of them landed.

    Sessions and revenue stand as of before and after that landing day. Rows without a readable event or
    landing date are left out. A session counts from the first landing day that has one of its rows, so
    the figures are running sums over the few landing days of an event day, and no row is counted twice.
    """
    dated = (daily_amounts(events, catalog, "source_file").withColumn("landed_date", landed_date("source_file"))
             .where("event_date is not null and landed_date is not null"))
    per_session = dated.groupBy("event_date", "session_id", "landed_date").agg(
        F.count("*").alias("events"), F.sum("amount").alias("amount"))
    first_landed = F.min("landed_date").over(Window.partitionBy("event_date", "session_id"))
    landings = (per_session.withColumn("new", (F.col("landed_date") == first_landed).cast("int"))
                .groupBy("event_date", "landed_date")
                .agg(F.sum("events").alias("late_events"), F.sum("new").alias("new"), F.sum("amount").alias("amount")))
    day = Window.partitionBy("event_date").orderBy("landed_date")
    until, earlier = (day.rowsBetween(Window.unboundedPreceding, last) for last in (Window.currentRow, -1))

    def revenue(span: WindowSpec) -> Column:
        return F.coalesce(F.sum("amount").over(span).cast("double"), F.lit(0.0))

    return landings.select(
        "event_date", "landed_date", "late_events",
        F.coalesce(F.sum("new").over(earlier), F.lit(0)).alias("sessions_before"), F.sum("new").over(until).alias("sessions_after"),
        revenue(earlier).alias("revenue_before"), revenue(until).alias("revenue_after")).where("landed_date > event_date")


def kpi_totals(daily: DataFrame) -> DataFrame:
    """Sum of daily sessions and revenue; a session seen on two days counts twice."""
    return daily.agg(
        F.sum("sessions").cast("bigint").alias("total_sessions"),
        F.sum("revenue").alias("total_revenue"),
    )


def kpi_daily_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily serving KPIs over a warehouse folder's ``site_events`` and ``product_catalog``."""
    return kpi_daily(tables.site_events(spark, root), tables.product_catalog(spark, root))


def kpi_daily_approx_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Daily serving KPIs with sessions counted by HyperLogLog++ (within a few percent)."""
    return kpi_daily(tables.site_events(spark, root), tables.product_catalog(spark, root),
                     approx_sessions=True)


def kpi_restatements_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The restatement log over a warehouse folder's ``site_events`` and ``product_catalog``."""
    return kpi_restatements(tables.site_events(spark, root), tables.product_catalog(spark, root))


def kpi_totals_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline figures over a warehouse folder."""
    return kpi_totals(kpi_daily_from_tables(spark, root))


def serving_views_job(spark: SparkSession, landing_root: str, catalog: DataFrame, table_path: str,
                      totals_path: str) -> DataFrame:
    """Whole serving job over landed JSON lines, written as layered SQL views.

    Four temporary views are defined in order (raw, clean, bot-free,
    enriched), each over the previous one; Catalyst inlines them into one plan,
    so filters still reach the scan. The daily KPI table is materialised as
    Parquet (replacing the previous one) and the dashboard's two figures are
    published beside it. Returns the daily table in date order.
    """
    from shoplake.sources.files import write_parquet
    from shoplake.sources.landed_json import read_landing_events_inferred

    read_landing_events_inferred(spark, landing_root).createOrReplaceTempView("serving_raw")
    catalog.createOrReplaceTempView("serving_catalog")
    spark.sql("""CREATE OR REPLACE TEMP VIEW serving_clean AS
      SELECT * FROM serving_raw
      WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL""")
    spark.sql("""CREATE OR REPLACE TEMP VIEW serving_no_bots AS
      SELECT * FROM serving_clean WHERE user_agent IS NOT NULL AND NOT contains(lower(user_agent), 'bot')""")
    spark.sql("""CREATE OR REPLACE TEMP VIEW serving_enriched AS
      SELECT e.*, c.category, c.brand
      FROM serving_no_bots e LEFT JOIN serving_catalog c ON e.product_id = c.product_id""")
    daily = spark.sql("""
      SELECT to_date(try_to_timestamp(event_ts, 'yyyy-MM-dd HH:mm:ss')) AS event_date,
             CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
             CAST(sum(CASE WHEN event_type = 'purchase'
                           THEN CAST(price AS DECIMAL(18,2)) * CAST(qty AS DECIMAL(10,0))
                           ELSE 0 END) AS DOUBLE) AS revenue
      FROM serving_enriched GROUP BY 1""")
    write_parquet(daily, table_path)
    table = spark.read.parquet(table_path)
    kpi_totals(table).coalesce(1).write.mode("overwrite").parquet(totals_path)
    return table.orderBy(F.col("event_date").asc_nulls_first())

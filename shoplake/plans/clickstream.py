"""Single-table clickstream queries over a warehouse folder's ``site_events``.

Each function takes ``(spark, root)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import SPACE_LAYOUT, T_LAYOUT, parse_timestamp, revenue
from shoplake.operators import quality, sessions
from shoplake.operators.enrich import enrich_catalog
from shoplake.sources import tables
from shoplake.sources.tables import EVENT_COLUMNS

FLAGGED_COLUMNS = ("event_id", "user_id", "event_type", "qty", "price", "event_ts", "user_agent",
                   "source_file") + quality.FLAG_COLUMNS


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.site_events(spark, root)


def drop_incomplete_events(spark: SparkSession, root: str) -> DataFrame:
    """Events carrying an event id, a user id and a session id."""
    return quality.drop_incomplete(_events(spark, root))


def filter_bot_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Events from browsers and apps: agent present and not naming a bot."""
    return quality.filter_bots(_events(spark, root))


def fill_unknown_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Events with NULL country and channel replaced by ``UNKNOWN``."""
    return quality.fill_defaults(_events(spark, root))


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event time under the space layout and, separately, the T layout."""
    return _events(spark, root).select(
        "event_id", "event_ts",
        parse_timestamp("event_ts", SPACE_LAYOUT).alias("ts_space"),
        parse_timestamp("event_ts", T_LAYOUT).alias("ts_t"),
    )


def flagged_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its parsed time and the five validity flags."""
    return quality.flag_validity(_events(spark, root))


def flag_event_validity(spark: SparkSession, root: str) -> DataFrame:
    """Every event with its parsed time and validity flags (selected columns)."""
    return flagged_events(spark, root).select(*FLAGGED_COLUMNS)


def split_quarantine_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` rows of the flagged events, flags kept on both sides."""
    good, bad = quality.split_quarantine(flag_event_validity(spark, root))
    return good, bad


def split_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantined side of the split (see ``split_quarantine_sides`` for both)."""
    return split_quarantine_sides(spark, root)[1]


def except_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Good rows as a set difference of the flagged rows and the bad ones."""
    a = quality.flag_validity(_events(spark, root).select(*EVENT_COLUMNS))
    _, b = quality.split_quarantine(a)
    return quality.except_distinct(a, b)


def dedup_latest_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id, the latest by parsed event time."""
    return quality.dedup_latest(_events(spark, root), "event_id", parse_timestamp("event_ts"))


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event ids found on two or more rows, with their counts."""
    return quality.duplicate_keys(_events(spark, root), "event_id")


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Row count, NULL counts and NULL rates of the landed events."""
    return quality.profile_nulls(_events(spark, root))


def derive_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchase revenue per event, plus the every-row variant the order stream uses."""
    return _events(spark, root).select(
        "event_id", "event_type", "price", "qty",
        revenue("price", "qty").alias("revenue"),
        revenue("price", "qty", event_type=None).alias("revenue_all_rows"),
    )


def attach_session_start(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its parsed time and its session's earliest time."""
    events = _events(spark, root).select("event_id", "session_id",
                                         parse_timestamp("event_ts").alias("ts"))
    return sessions.attach_session_start(events).select("event_id", "session_id", "ts",
                                                        "session_start_ts")


def session_label(spark: SparkSession, root: str) -> DataFrame:
    """Per session, 1 when it holds a purchase, else 0."""
    return sessions.session_label(_events(spark, root))


def build_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Per session, its distinct purchased products (two or more), bots included."""
    return sessions.build_baskets(_events(spark, root)).select(
        "session_id", "items", F.col("n_items").cast("int").alias("n_items"))


def enrich_events_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every event with catalog category and brand, unmatched events kept."""
    events = _events(spark, root)
    return enrich_catalog(events, tables.product_catalog(spark, root)).select(
        *events.columns, "category", "brand")


def rebalance(df: DataFrame, wide: int = 8, narrow: int = 2) -> DataFrame:
    """Spread rows over ``wide`` partitions with a shuffle, then merge to ``narrow`` without one."""
    return df.repartition(wide).coalesce(narrow)


def rebalance_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The events spread over eight partitions, then merged into two."""
    return rebalance(_events(spark, root))


# Reference SQL (DuckDB dialect) for the queries above, over the raw tables.
_TS = "try_strptime(event_ts, '%Y-%m-%d %H:%M:%S')"
_BOT = "contains(lower(user_agent), 'bot')"
_ALL_SITE = ("event_id, user_id, session_id, event_type, product_id, qty, price, country, channel,"
             " event_ts, user_agent, device, source_file")
_FLAGS = f"""event_type IN ('view', 'add_to_cart', 'purchase') AS is_valid_event_type,
  price >= 0 AS is_valid_price, qty >= 0 AS is_valid_qty, {_BOT} AS is_bot,
  (event_id IS NOT NULL AND user_id IS NOT NULL AND {_TS} IS NOT NULL) AS has_required_fields"""
_BAD = """(coalesce(NOT has_required_fields, false) OR coalesce(NOT is_valid_event_type, false)
  OR coalesce(NOT is_valid_price, false) OR coalesce(is_bot, false))"""

DROP_INCOMPLETE_SQL = f"""SELECT {_ALL_SITE} FROM site_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL"""

FILTER_BOTS_SQL = f"""SELECT {_ALL_SITE} FROM site_events
WHERE user_agent IS NOT NULL AND NOT {_BOT}"""

FILL_UNKNOWN_SQL = """SELECT event_id, user_id, session_id, event_type, product_id, qty, price,
  coalesce(country, 'UNKNOWN') AS country, coalesce(channel, 'UNKNOWN') AS channel,
  event_ts, user_agent, device, source_file FROM site_events"""

PARSE_EVENT_TIMES_SQL = f"""SELECT event_id, event_ts, {_TS} AS ts_space,
  try_strptime(event_ts, '%Y-%m-%dT%H:%M:%S') AS ts_t FROM site_events"""

FLAG_EVENT_VALIDITY_SQL = f"""SELECT event_id, user_id, event_type, qty, price, {_TS} AS event_ts,
  user_agent, source_file, {_FLAGS} FROM site_events"""

SPLIT_QUARANTINE_SQL = f"""SELECT * FROM ({FLAG_EVENT_VALIDITY_SQL}) WHERE {_BAD}"""

EXCEPT_DISTINCT_SQL = f"""WITH a AS (
  SELECT event_id, user_id, session_id, event_type, product_id, qty, price, country, channel,
    {_TS} AS event_ts, user_agent, {_FLAGS} FROM site_events)
SELECT * FROM a EXCEPT SELECT * FROM a WHERE {_BAD}"""

DEDUP_LATEST_SQL = f"""SELECT {_ALL_SITE} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_TS} DESC NULLS LAST,
    md5(concat_ws('|', user_id, session_id, event_type, product_id, qty, price, country, channel, event_ts, user_agent,
      device, source_file)) DESC) AS rn
  FROM site_events) WHERE rn = 1"""

DUPLICATE_EVENT_IDS_SQL = """SELECT event_id, count(*) AS count FROM site_events
GROUP BY event_id HAVING count(*) > 1"""

PROFILE_NULLS_SQL = """WITH p AS (
  SELECT count(*) AS rows, count_if(country IS NULL) AS country_nulls,
    count_if(channel IS NULL) AS channel_nulls, count_if(event_id IS NULL) AS event_id_nulls
  FROM site_events)
SELECT rows, country_nulls, channel_nulls, event_id_nulls,
  CASE WHEN rows = 0 THEN NULL ELSE country_nulls / rows END AS country_null_rate,
  CASE WHEN rows = 0 THEN NULL ELSE channel_nulls / rows END AS channel_null_rate FROM p"""

DERIVE_REVENUE_SQL = """SELECT event_id, event_type, price, qty,
  CASE WHEN event_type = 'purchase'
       THEN CAST(CAST(price AS DECIMAL(18,2)) * CAST(qty AS DECIMAL(10,0)) AS DOUBLE)
       ELSE 0.0 END AS revenue,
  CAST(CAST(price AS DECIMAL(18,2)) * CAST(qty AS DECIMAL(10,0)) AS DOUBLE) AS revenue_all_rows
FROM site_events"""

ATTACH_SESSION_START_SQL = f"""WITH e AS (
  SELECT event_id, session_id, {_TS} AS ts FROM site_events),
s AS (SELECT session_id, min(ts) AS session_start_ts FROM e WHERE session_id IS NOT NULL GROUP BY 1)
SELECT e.event_id, e.session_id, e.ts, s.session_start_ts
FROM e LEFT JOIN s ON e.session_id = s.session_id"""

SESSION_LABEL_SQL = """SELECT session_id,
  CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS label_purchase_24h
FROM site_events WHERE session_id IS NOT NULL GROUP BY session_id"""

BUILD_BASKETS_SQL = """SELECT session_id, list_sort(list(DISTINCT product_id)) AS items,
  CAST(count(DISTINCT product_id) AS INTEGER) AS n_items
FROM site_events WHERE event_type = 'purchase' AND product_id IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT product_id) >= 2"""

ENRICH_EVENTS_CATALOG_SQL = """SELECT e.event_id, e.user_id, e.session_id, e.event_type, e.product_id,
  e.qty, e.price, e.country, e.channel, e.event_ts, e.user_agent, e.device, e.source_file,
  c.category, c.brand
FROM site_events e LEFT JOIN product_catalog c ON e.product_id = c.product_id"""

REBALANCE_SQL = f"SELECT {_ALL_SITE} FROM site_events"

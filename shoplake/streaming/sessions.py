"""Visits cut from the clickstream as it lands, beside the session ids that came with it.

A visitor's session ends when more than the allowed time passes without an event. However late a row
lands, it still joins, extends or merges the sessions around it, so the result does not depend on the
order of arrival. For that the state keeps every session, as one small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.files import write_parquet
from shoplake.streaming import clickstream
from shoplake.streaming.orders import run_snapshot

INACTIVE_SECONDS = 30 * 60


def cut_sessions(events: DataFrame, inactive: int = INACTIVE_SECONDS) -> DataFrame:
    """Per visitor and session: first and last event, number of events and the session ids supplied.

    Two events that lie exactly ``inactive`` seconds apart are still in one session.
    """
    gap = F.session_window("event_ts", f"{inactive} seconds").alias("visit")
    return (events.where("user_id is not null and event_ts is not null").groupBy("user_id", gap).agg(
        F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"), F.count("*").alias("events"),
        F.collect_set("session_id").alias("supplied"), F.count_if(F.col("session_id").isNull()).alias("unnamed"))
        .drop("visit"))


def compare_with_supplied(sessions: DataFrame) -> DataFrame:
    """Finished sessions with ``supplied_sessions`` and whether they are the ``same_as_supplied``.

    They are if all their events carry one session id, and no other session's events carry it.
    """
    uses = (sessions.select(F.explode("supplied").alias("_id")).groupBy("_id").agg(F.count("*").alias("_sessions")))
    only = F.when((F.col("unnamed") == 0) & (F.size("supplied") == 1), F.get("supplied", F.lit(0)))
    return sessions.withColumn("_id", only).join(uses, "_id", "left").select(
        "user_id", "session_start", "session_end", "events", F.size("supplied").cast("long").alias("supplied_sessions"),
        F.coalesce(F.col("_sessions") == 1, F.lit(False)).alias("same_as_supplied"))


def run_session_windows(spark: SparkSession, landing_root: str, snapshot: str, path: str, checkpoint: str,
                        files_per_batch: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Whole job: add the newly landed files to the sessions and write all of them as a Parquet table.

    The checkpoint holds which files are done and the sessions so far, so a restart neither loses nor
    repeats a row.
    """
    events = clickstream.clean_stream(clickstream.landing_stream(spark, landing_root, files_per_batch))
    write_parquet(compare_with_supplied(run_snapshot(cut_sessions(events), snapshot, checkpoint, state_partitions)), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect): sessions by the gap to the visitor's previous row.
SESSION_WINDOWS_SQL = """WITH v AS (
  SELECT user_id, session_id, try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') AS ts FROM site_events
  WHERE user_id IS NOT NULL AND try_strptime(event_ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND user_agent IS NOT NULL AND NOT contains(lower(user_agent), 'bot')),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM v),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM g),
uses AS (SELECT session_id, count(DISTINCT (user_id, visit)) AS visits FROM n WHERE session_id IS NOT NULL GROUP BY 1)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
  count(DISTINCT session_id) AS supplied_sessions,
  count(session_id) = count(*) AND count(DISTINCT session_id) = 1 AND max(visits) = 1 AS same_as_supplied
FROM n LEFT JOIN uses USING (session_id) GROUP BY user_id, visit"""

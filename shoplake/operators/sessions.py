"""Per-session operators: session start, purchase label, features and baskets.

A session is the set of rows sharing a supplied ``session_id``. Every
operator is one grouped aggregation (partial aggregation on the map side, so
a hot session never lands whole in one task) plus, where rows need a
session-wide value, an equi-join back on the session key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import seconds_between


def session_start(events: DataFrame, ts: str = "ts", key: str = "session_id") -> DataFrame:
    """Earliest non-NULL time per non-NULL session: ``(session_id, session_start_ts)``."""
    return (events.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(ts).alias("session_start_ts")))


def attach_session_start(events: DataFrame, ts: str = "ts", key: str = "session_id") -> DataFrame:
    """Add ``session_start_ts``, the earliest time of the row's session.

    Computed as a per-session aggregate joined back on the key rather than a
    window over the session: the aggregate is reduced on the map side, and the
    join's skewed partitions can be split by adaptive execution, whereas a
    window would sort a hot session whole inside one task. NULL session ids
    never match, so their rows get NULL.
    """
    return events.join(session_start(events, ts, key), on=key, how="left")


def session_label(events: DataFrame, key: str = "session_id", event_type: str = "event_type",
                  purchase: str = "purchase") -> DataFrame:
    """``label_purchase_24h`` = 1 when the session has any row of type exactly ``purchase``.

    The label has no time limit despite its name.
    """
    return (events.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(F.when(F.col(event_type) == purchase, 1).otherwise(0)).cast("int")
                 .alias("label_purchase_24h")))


def build_baskets(events: DataFrame, item: str = "product_id", key: str = "session_id",
                  min_items: int = 2, purchase: str = "purchase") -> DataFrame:
    """Distinct purchased items per session, sorted, keeping baskets of ``min_items`` or more.

    Rows are first reduced to distinct (session, item) pairs, so even a hot
    session collects only its distinct items. NULL session ids form one basket.
    """
    pairs = (events.where((F.col("event_type") == purchase) & F.col(item).isNotNull())
             .select(key, item).distinct())
    return (pairs.groupBy(key)
            .agg(F.array_sort(F.collect_list(item)).alias("items"))
            .withColumn("n_items", F.size("items"))
            .where(F.col("n_items") >= min_items))


def session_features(enriched: DataFrame, key: str = "session_id", ts: str = "event_ts",
                     purchase: str = "purchase") -> DataFrame:
    """Per session: span, counts, first purchase, revenue, purchase flag and seconds to purchase.

    One grouped aggregate with conditional ``min`` and ``sum``; no self-join.
    The NULL session forms one row whose purchase columns are NULL and whose
    flag is 0.
    """
    is_purchase = F.col("event_type") == purchase
    agg = enriched.groupBy(key).agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count(F.lit(1)).alias("events_in_session"),
        F.count_distinct("user_id").alias("users_in_session"),
        F.min(F.when(is_purchase, F.col(ts))).alias("first_purchase_ts"),
        F.sum(F.when(is_purchase, F.col("revenue").cast("decimal(28,2)"))).cast("double")
        .alias("session_revenue"),
    )
    real = F.col(key).isNotNull()
    first = F.when(real, F.col("first_purchase_ts"))
    return agg.select(
        key, "session_start", "session_end",
        F.col("events_in_session").cast("bigint").alias("events_in_session"),
        F.col("users_in_session").cast("bigint").alias("users_in_session"),
        first.alias("first_purchase_ts"),
        F.when(real, F.col("session_revenue")).alias("session_revenue"),
        F.when(first.isNotNull(), 1).otherwise(0).cast("int").alias("has_purchase"),
        seconds_between(F.col("session_start"), first).cast("bigint").alias("time_to_purchase_seconds"),
    )

"""Visitor reports: who comes back, what was left in the cart, and a clickstream without identities."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import parse_timestamp


def weekly_retention(visits: DataFrame) -> DataFrame:
    """Per cohort and later week: the cohort's users, those active in that week, and their share.

    ``visits`` has ``user_id`` and ``ts``, neither NULL. A user belongs to the week, from Monday on,
    of their first visit. Every user is active in week 0, so its count is the cohort's size. Each
    user becomes one row with the few weeks they were seen in, collected before the shuffle.
    """
    weeks = visits.groupBy("user_id").agg(F.collect_set(F.to_date(F.date_trunc("week", "ts"))).alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = seen.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    users = active.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return active.join(users, "cohort_week").select(
        "cohort_week", F.expr("datediff(week, cohort_week) div 7").cast("int").alias("week_number"), "cohort_users",
        "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def abandoned_carts(visits: DataFrame) -> DataFrame:
    """Products that a visitor put in the cart and has not bought since, with the last add's time and value.

    ``visits`` has ``user_id``, ``product_id`` and ``ts``, none NULL. Of several adds at the last
    time the largest value counts. One grouped aggregate, combined before the shuffle.
    """
    added, bought = F.col("event_type") == "add_to_cart", F.col("event_type") == "purchase"
    last_add = F.max(F.when(added, F.struct("ts", (F.col("price") * F.col("qty")).alias("value"))))
    carts = visits.groupBy("user_id", "product_id").agg(
        last_add.alias("add"), F.max(F.when(bought, F.col("ts"))).alias("bought_ts"))
    unsold = F.col("bought_ts").isNull() | (F.col("bought_ts") < F.col("add.ts"))
    return carts.where(F.col("add").isNotNull() & unsold).select(
        "user_id", "product_id", F.col("add.ts").alias("added_ts"), F.col("add.value").alias("cart_value"))


def keyed_token(column: str, secret: bytes) -> Column:
    """An id's HMAC-SHA-256 under ``secret``; NULL stays NULL.

    The secret travels inside the function, because a literal would show in query plans and logs.
    """
    def tokens(ids: pd.Series) -> pd.Series:
        return pd.Series([hmac.digest(secret, f"{column}:{i}".encode(), "sha256").hex() if isinstance(i, str) else None
                          for i in ids], dtype=object)

    return F.pandas_udf(tokens, "string")(column)


def pseudonymise(events: DataFrame, secret: bytes, least_users: int = 10) -> DataFrame:
    """All events with ids as keyed tokens, times cut to the hour and rare countries merged.

    A country stays if at least ``least_users`` visitors have exactly its text, and becomes
    ``OTHER`` if not. Columns that could lead back to a visitor are left out.
    """
    common = (events.where("country is not null and user_id is not null").select("country", "user_id").distinct()
              .groupBy("country").count().where(F.col("count") >= least_users)
              .select(F.col("country").alias("common")))
    country = F.when(F.col("country").isNull() | F.col("common").isNotNull(), F.col("country")).otherwise("OTHER")
    return events.join(common, F.col("country") == F.col("common"), "left").select(
        keyed_token("user_id", secret).alias("user_token"), keyed_token("session_id", secret).alias("session_token"),
        "event_type", "product_id", "qty", "price", country.alias("country"), "channel", "device",
        F.date_trunc("hour", parse_timestamp("event_ts")).alias("event_hour"))

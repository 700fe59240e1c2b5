"""A purchase dataset that keeps to what was known at the time, and how its features drift.

Looking up what a visitor bought before a session, or buys after it, would sort all of a visitor's
events in one task. Here a visitor's purchases are summed up per hour first. A session then looks at
the purchases of its own hour and at the sums of the others, so a visitor with a large share of all
events spreads over as many tasks as there are hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import seconds_between

KEYS = ("session_id", "user_id")
FEATURES = ("duration_seconds", "events", "views", "cart_adds", "purchases", "unique_products", "past_purchases")
DAY_SECONDS = 24 * 3600
HOUR_SECONDS = 3600
WEEK_DAYS = 7
# Bits of a feature's value within one block of values, for running totals in two steps.
VALUE_BLOCK_BITS = 10


def session_counts(events: DataFrame) -> DataFrame:
    """One row per session and visitor with its times and its numbers of different events and products."""
    def different(event_type: str) -> Column:
        return F.count_distinct(F.when(F.col("event_type") == event_type, F.col("event_id")))

    return events.groupBy(*KEYS).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count_distinct("event_id").alias("events"), different("view").alias("views"),
        different("add_to_cart").alias("cart_adds"), different("purchase").alias("purchases"),
        F.count_distinct("product_id").alias("unique_products"),
    ).withColumn("duration_seconds", seconds_between("session_start", "session_end"))


def purchase_moments(events: DataFrame) -> DataFrame:
    """Per visitor and second with a purchase: ``bought_at``, and how many purchases are ``new`` then.

    An event id that lands several times is one purchase, made when it is first seen.
    """
    bought = events.where(F.col("event_type") == "purchase").withColumn("at", F.unix_timestamp("ts"))
    first = bought.groupBy("user_id", "event_id").agg(F.min("at").alias("at")).select("user_id", "at", F.lit(1).alias("new"))
    return (bought.select("user_id", "at", F.lit(0).alias("new")).unionByName(first)
            .groupBy("user_id", "at").agg(F.sum("new").alias("new")).withColumn("bought_at", F.col("at")))


def around_purchases(points: DataFrame, purchases: DataFrame, block: int = HOUR_SECONDS) -> DataFrame:
    """``points`` (``user_id`` and a second ``at``) with ``bought_before`` and ``next_purchase``.

    They are the visitor's number of purchases before that second and the second of the first one
    after it (NULL if none).
    """
    rows = (points.withColumn("_point", F.lit(True)).unionByName(purchases, allowMissingColumns=True)
            .withColumn("_block", F.floor(F.col("at") / block)))
    hour, visitor = Window.partitionBy("user_id", "_block"), Window.partitionBy("user_id")
    before, after = (Window.unboundedPreceding, -1), F.col("at").desc()
    earlier = visitor.orderBy("_block").rowsBetween(*before)
    later = visitor.orderBy(F.col("_block").desc()).rowsBetween(*before)
    blocks = (rows.groupBy("user_id", "_block").agg(F.sum("new").alias("_new"), F.min("bought_at").alias("_first"))
              .select("user_id", "_block", F.sum("_new").over(earlier).alias("_earlier"),
                      F.min("_first").over(later).alias("_later")))
    inside = rows.select("*", F.sum("new").over(hour.orderBy("at").rangeBetween(*before)).alias("_before"),
                         F.min("bought_at").over(hour.orderBy(after).rangeBetween(*before)).alias("_after"))
    none = F.lit(0)
    return inside.where("_point").join(blocks, ["user_id", "_block"]).select(
        *points.columns, (F.coalesce("_before", none) + F.coalesce("_earlier", none)).alias("bought_before"),
        F.coalesce("_after", "_later").alias("next_purchase"))


def forecast_dataset(events: DataFrame, horizon: int = DAY_SECONDS) -> DataFrame:
    """Per session and visitor what is known at its end, and ``label``: a purchase within ``horizon`` seconds.

    ``events`` have an event, visitor and session id and a time ``ts``. The label is NULL if the events
    end before the horizon does and no purchase is seen until then.
    """
    sessions = session_counts(events)
    start = sessions.select("user_id", F.unix_timestamp("session_start").alias("at"), F.struct(*sessions.columns).alias("session"))
    end = sessions.select("user_id", F.unix_timestamp("session_end").alias("at"), "session_id")
    points = start.withColumn("session_id", F.col("session.session_id")).unionByName(end, allowMissingColumns=True)
    found = around_purchases(points, purchase_moments(events))
    at_end = F.col("session").isNull()
    rows = found.groupBy(*KEYS).agg(
        F.max("session").alias("session"), F.max(F.when(~at_end, F.col("bought_before"))).alias("past_purchases"),
        F.max(F.when(at_end, F.col("next_purchase"))).alias("next_purchase"))
    latest = events.agg(F.max(F.unix_timestamp("ts")).alias("latest"))  # one row
    until = F.unix_timestamp("session.session_end") + horizon
    label = F.when(F.col("next_purchase") <= until, 1).when(until <= F.col("latest"), 0)
    return rows.join(F.broadcast(latest)).select(
        "session.session_id", "session.user_id", "session.session_start", "session.session_end",
        *[f"session.{name}" for name in FEATURES[:-1]], "past_purchases", label.alias("label"))


def feature_drift(dataset: DataFrame) -> DataFrame:
    """How far each feature has moved, per week, from the first week of sessions.

    ``distance`` is the largest difference between the shares of sessions up to any value
    (Kolmogorov-Smirnov). Sessions are first counted per value. Running totals are then taken over
    blocks of values and within each block, so no task sorts all values of a feature.
    """
    first_day = F.to_date("session_start")
    start = dataset.agg(F.min(first_day)).first()[0]
    week = F.floor(F.date_diff(first_day, F.lit(start)) / WEEK_DAYS).cast("int").alias("week")
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in FEATURES]))
    counts = (dataset.select(week, values.alias("v")).groupBy("week", "v.feature", "v.value").agg(F.count("*").alias("n")))
    weeks = [row.week for row in dataset.select(week).distinct().collect() if row.week]
    later = F.explode(F.lit(weeks).cast("array<int>"))
    both = (counts.where("week > 0").withColumn("first_n", F.lit(0).cast("long"))
            .unionByName(counts.where("week = 0").select(
                later.alias("week"), "feature", "value", F.lit(0).cast("long").alias("n"), F.col("n").alias("first_n")))
            .withColumn("block", F.shiftright("value", VALUE_BLOCK_BITS)))
    feature = Window.partitionBy("week", "feature")
    lower = feature.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"n": F.sum("n"), "first_n": F.sum("first_n"), "total": F.sum(F.col("value") * F.col("n")),
            "first_total": F.sum(F.col("value") * F.col("first_n"))}
    blocks = (both.groupBy("week", "feature", "block").agg(*[total.alias(name) for name, total in sums.items()])
              .select("week", "feature", "block",
                      *[F.coalesce(F.sum(name).over(lower), F.lit(0)).alias(f"{name}_below") for name in ("n", "first_n")],
                      *[F.sum(name).over(feature).alias(f"{name}_all") for name in sums]))
    inside = Window.partitionBy("week", "feature", "block").orderBy("value")

    def share(name: str) -> Column:
        return (F.col(f"{name}_below") + F.sum(name).over(inside)) / F.col(f"{name}_all")

    return (both.join(blocks, ["week", "feature", "block"])
            .select("week", "feature", *[f"{name}_all" for name in sums], F.abs(share("n") - share("first_n")).alias("apart"))
            .groupBy("week", "feature", "n_all", "first_n_all", "total_all", "first_total_all")
            .agg(F.max("apart").alias("distance"))
            .select("week", "feature", F.col("n_all").alias("sessions"), (F.col("total_all") / F.col("n_all")).alias("mean_value"),
                    (F.col("first_total_all") / F.col("first_n_all")).alias("first_week_mean"), "distance"))

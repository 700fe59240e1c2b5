"""Marketing figures: what buyers are worth and which channels brought them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import UNKNOWN, revenue_decimal

SCORES = 5
# Bits of a value within one block of values, for running totals in two steps.
VALUE_BLOCK_BITS = 16
# Columns that are equal when one purchase landed several times.
PURCHASE_KEYS = ("user_id", "event_id", "product_id", "ts", "price", "qty")


def score_limits(values: DataFrame, scores: int = SCORES) -> DataFrame:
    """One row per ``name`` with ``limits``: the largest value of each score but the highest.

    ``values`` has ``name`` and a whole-number ``value`` that is not NULL. A value's score is its share
    of values at or below it, times ``scores``, rounded up. Values are counted first; running totals are
    then taken over blocks of values and inside each block, so no task sorts all of them.
    """
    counts = (values.groupBy("name", "value").agg(F.count("*").alias("n"))
              .withColumn("block", F.shiftright("value", VALUE_BLOCK_BITS)))
    name = Window.partitionBy("name")
    lower = name.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("name", "block").agg(F.sum("n").alias("n")).select(
        "name", "block", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("below"), F.sum("n").over(name).alias("all"))
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy("name", "block").orderBy("value"))
    reached = counts.join(blocks, ["name", "block"]).select("name", "value", "all", (up_to * scores).alias("scaled"))
    limits = [F.max(F.when(F.col("scaled") <= F.col("all") * score, F.col("value"))) for score in range(1, scores)]
    return reached.groupBy("name").agg(F.array(*limits).alias("limits"))


def customer_values(events: DataFrame) -> DataFrame:
    """Per buyer the last purchase, the number of purchases and the money spent, each scored 1 to 5.

    ``events`` has a time ``ts``. 5 is best, and equal values get equal scores. A purchase that landed
    several times counts once.
    """
    bought = events.where("event_type = 'purchase'").dropna(subset=["user_id", "ts", "price", "qty"])
    buyers = bought.select(*PURCHASE_KEYS).distinct().groupBy("user_id").agg(
        F.max("ts").alias("last_purchase"), F.count("*").alias("purchases"), F.sum(revenue_decimal("price", "qty")).alias("spent"))
    measures = {"recency_score": F.unix_timestamp("last_purchase"), "frequency_score": F.col("purchases"),
                "spending_score": (F.col("spent") * 100).cast("long")}
    values = buyers.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), value.alias("value")) for name, value in measures.items()])).alias("v")).select("v.*")
    limits = score_limits(values).agg(F.map_from_entries(F.collect_list(F.struct("name", "limits"))).alias("limits"))  # one row

    def score(name: str, value: Column) -> Column:
        passed = F.filter(F.col("limits")[name], lambda limit: limit.isNull() | (value > limit))
        return (F.size(passed) + 1).alias(name)

    return buyers.join(F.broadcast(limits)).select(
        "user_id", "last_purchase", "purchases", F.col("spent").cast("double").alias("spent"),
        *[score(name, value) for name, value in measures.items()])


def channel_attribution(visits: DataFrame) -> DataFrame:
    """Purchase revenue per channel, credited to the first, to the last and equally to all touches before it.

    ``visits`` has a user, a session and a time ``ts``. A touch is a channel of one of the visitor's
    sessions, at its first time there. A purchase without an earlier touch credits ``UNKNOWN``.

    A visitor's touches and purchases are summed up per second before they are put in order, so the
    rows that one task sorts for a visitor are limited by the seconds covered, not by the visitor's events.
    Each touch then takes its share of all later purchases at once; the two are never paired.
    """
    touches = (visits.where("channel is not null").groupBy("user_id", "session_id", "channel").agg(F.min("ts").alias("ts"))
               .groupBy("user_id", "ts", "channel").agg(F.count("*").alias("touches")))
    bought = visits.where("event_type = 'purchase' and price is not null and qty is not null")
    purchases = (bought.select("session_id", *PURCHASE_KEYS).distinct().groupBy("user_id", "ts")
                 .agg(F.count("*").alias("purchases"), F.sum(revenue_decimal("price", "qty")).cast("double").alias("revenue")))
    moments = touches.unionByName(purchases, allowMissingColumns=True).groupBy("user_id", "ts").agg(
        F.coalesce(F.sum("touches"), F.lit(0)).alias("touches"), F.min("channel").alias("least"),
        F.collect_list(F.when(F.col("channel").isNotNull(), F.struct("channel", "touches"))).alias("channels"),
        F.coalesce(F.max("purchases"), F.lit(0)).alias("purchases"), F.coalesce(F.max("revenue"), F.lit(0.0)).alias("revenue"))
    visitor = Window.partitionBy("user_id")
    until = visitor.orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = visitor.orderBy(F.col("ts").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = moments.withColumns({
        "earlier": F.sum("touches").over(until), "first": F.first("least", ignorenulls=True).over(until),
        "last": F.last("least", ignorenulls=True).over(until)})
    each = F.when(F.col("earlier") > 0, F.col("revenue") / F.col("earlier")).otherwise(0.0)
    shared = known.withColumns({"later": F.sum("purchases").over(since), "share": F.sum(each).over(since)})

    def credit(channel: Column, first: Column, last: Column, share: Column) -> Column:
        return F.struct(channel.alias("channel"), first.alias("first"), last.alias("last"), share.alias("shared"))

    none, unknown, revenue = F.lit(0.0), F.lit(UNKNOWN), F.col("revenue")
    of_purchases = F.when(F.col("purchases") > 0, F.array(
        credit(F.coalesce("first", unknown), revenue, none, F.when(F.col("earlier") == 0, revenue).otherwise(none)),
        credit(F.coalesce("last", unknown), none, revenue, none)))
    of_touches = F.when(F.col("later") > 0, F.transform(
        "channels", lambda touch: credit(touch["channel"], none, none, touch["touches"] * F.col("share"))))
    credits = F.explode(F.concat(*[F.coalesce(part, F.array()) for part in (of_purchases, of_touches)]))
    return shared.select(credits.alias("c")).groupBy("c.channel").agg(
        *[F.sum(f"c.{way}").alias(f"revenue_{way}") for way in ("first", "last", "shared")])

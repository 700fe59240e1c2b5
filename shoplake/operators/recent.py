"""Looking back a short time per key, also where one key holds a large share of all rows.

A window over a whole key sorts all its rows in one task. Here the key's rows are cut into time
blocks, and a row near the end of a block is also copied into the next one. Each block then sees all
that its rows look back at, and a hot key spreads over as many tasks as it has blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Columns that are equal when a retail event is sent again under a new id.
ALIKE = ("user_id", "session_id", "event_type", "product_id", "country", "price")


def in_time_blocks(rows: DataFrame, second: Column, reach: int, block: int) -> DataFrame:
    """Each row in its own ``_block`` of ``block`` seconds and in those that look back ``reach`` seconds at it.

    ``_own`` is false for the copies. Rows without a time are dealt to other blocks by their content.
    """
    first = F.floor(second / block)
    untimed = F.array(-1 - F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)))
    blocks = F.coalesce(F.sequence(first, F.floor((second + reach) / block)), untimed)
    return rows.withColumn("_block", F.explode(blocks)).withColumn(
        "_own", F.coalesce(F.col("_block") == first, F.lit(True)))


def hourly_velocity(txns: DataFrame, burst_at: int = 3, within: int = 3600, block: int = 6 * 3600) -> DataFrame:
    """Add ``txns_1h``, ``amount_1h`` and ``is_burst`` to one row per transaction of a customer.

    They cover the customer's transactions of the ``within`` seconds up to and including ``ts``.
    Transactions of the same second count for each other; later ones never do. Without a time the
    first two are NULL and ``is_burst`` is 0.
    """
    second = F.unix_timestamp("ts")
    recent = (Window.partitionBy("customer_id", "_block").orderBy(second)
              .rangeBetween(-(within - 1), Window.currentRow))
    timed = F.col("ts").isNotNull()
    counted = in_time_blocks(txns, second, within - 1, block).withColumns({
        "txns_1h": F.when(timed, F.count(F.lit(1)).over(recent)),
        "amount_1h": F.when(timed, F.sum("amount").over(recent)),
    })
    return (counted.where("_own").drop("_own", "_block")
            .withColumn("is_burst", F.coalesce((F.col("txns_1h") >= burst_at).cast("int"), F.lit(0))))


def flag_retries(rows: DataFrame, alike: Sequence[str] = ALIKE, within: int = 3, block: int = 3600) -> DataFrame:
    """Add ``is_retry``: an alike row came at most ``within`` seconds before, the same second included.

    Rows are alike when all ``alike`` columns are equal, NULLs too. Of one second's rows the
    smallest event id comes first, a missing one last. Rows without a time are never retries.
    """
    order = Window.partitionBy(*alike, "_block").orderBy("event_ts", F.col("event_id").asc_nulls_last())
    gap = F.unix_timestamp("event_ts") - F.unix_timestamp(F.lag("event_ts").over(order))
    return (in_time_blocks(rows, F.unix_timestamp("event_ts"), within, block)
            .withColumn("is_retry", F.coalesce(gap <= within, F.lit(False)))
            .where("_own").drop("_own", "_block"))

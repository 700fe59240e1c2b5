"""Data-quality operators for landed clickstream events.

Flags, quarantine split, deduplication, default filling and profiling. All are
lazy DataFrame transforms except the gate, which runs one aggregate job and
raises when the data breaks its rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import (
    UNKNOWN,
    VALID_EVENT_TYPES,
    is_bot,
    not_bot,
    null_safe_ratio,
    parse_timestamp,
)
from shoplake.session import use_small_splits

REQUIRED_IDS = ("event_id", "user_id", "session_id")
FLAG_COLUMNS = ("is_valid_event_type", "is_valid_price", "is_valid_qty", "is_bot", "has_required_fields")


class QualityGateError(RuntimeError):
    """Raised when curated data breaks a rule that must hold before publishing."""


def drop_incomplete(df: DataFrame, cols: Sequence[str] = REQUIRED_IDS) -> DataFrame:
    """Keep rows where every listed column is non-NULL (empty strings count as present)."""
    return df.dropna(how="any", subset=list(cols))


def filter_bots(df: DataFrame, agent: str = "user_agent") -> DataFrame:
    """Drop crawler rows: a NULL agent, or one naming ``bot`` in any letter case."""
    return df.where(not_bot(agent))


def fill_defaults(df: DataFrame, cols: Sequence[str] = ("country", "channel"),
                  value: str = UNKNOWN) -> DataFrame:
    """NULL values of ``cols`` become ``value``; other values stay exactly as they are."""
    return df.fillna(value, subset=list(cols))


def validity_flags(event_type: str = "event_type", price: str = "price", qty: str = "qty",
                   agent: str = "user_agent", required: Sequence[str] = ("event_id", "user_id", "ts"),
                   allowed: Sequence[str] = VALID_EVENT_TYPES) -> dict[str, Column]:
    """The five validity flags as column expressions.

    The first four are NULL where their input is NULL; ``has_required_fields``
    is never NULL.
    """
    present = F.lit(True)
    for c in required:
        present = present & F.col(c).isNotNull()
    return {
        "is_valid_event_type": F.col(event_type).isin(*allowed),
        "is_valid_price": F.col(price) >= 0,
        "is_valid_qty": F.col(qty) >= 0,
        "is_bot": is_bot(agent),
        "has_required_fields": present,
    }


def flag_validity(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Parse ``event_ts`` in place and add the five validity flags in one projection."""
    parsed = df.withColumn(ts, parse_timestamp("event_ts"))
    flagged = parsed.withColumns(validity_flags(required=("event_id", "user_id", ts)))
    if ts != "event_ts":
        flagged = flagged.withColumn("event_ts", F.col(ts)).drop(ts)
    return flagged


def bad_row_rule(rules: Sequence[str] = ("has_required_fields", "is_valid_event_type",
                                         "is_valid_price", "is_bot")) -> Column:
    """True for a quarantined row, never NULL.

    A missing required field, an invalid type, a negative price or a bot agent
    makes a row bad; a NULL flag never does. The quantity flag is reported but
    not enforced. ``rules`` lists the flags in force; ``is_bot`` marks bad when
    true, every other flag when false.
    """
    bad = F.lit(False)
    for r in rules:
        hit = F.col(r) if r == "is_bot" else ~F.col(r)
        bad = bad | F.coalesce(hit, F.lit(False))
    return bad


def split_quarantine(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(good, bad)``; together they hold every input row exactly once."""
    bad = bad_row_rule()
    return flagged.where(~bad), flagged.where(bad)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` equal to no row of ``b``, NULL equal to NULL.

    When ``b`` is a filter of ``a``, Catalyst rewrites the set difference into
    a negated filter plus a distinct, so no join is planned. The distinct holds
    a task's rows in memory, so files are read in small splits.
    """
    use_small_splits(a.sparkSession)
    return a.subtract(b)


def row_digest(cols: Sequence[str]) -> Column:
    """Eight bytes that order rows as the md5 of their values does, at a quarter of its size in a shuffle."""
    return F.unhex(F.left(F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols])), F.lit(16)))


def dedup_latest(df: DataFrame, key: str = "event_id", order: str | Column = "ts") -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``order``.

    A NULL ``order`` ranks below every value and NULL keys form one group.
    Ties are broken by a digest of the row, so the result is deterministic,
    exact copies collapse into one row, and columns that nobody reads later
    are not shuffled. Catalyst plans the rank-1 filter as
    a partial ``WindowGroupLimit`` before the shuffle and a final one after it,
    so each map task already keeps a single row per key and a hot key (or the
    NULL key) never reaches one task whole. Both sort whole rows, so files are read
    in small splits that fit into memory. Running it on its own output
    changes nothing.
    """
    use_small_splits(df.sparkSession)
    order_col = F.col(order) if isinstance(order, str) else order
    digest = row_digest([c for c in df.columns if c != key])
    w = Window.partitionBy(key).orderBy(order_col.desc_nulls_last(), digest.desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def duplicate_keys(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Keys found on two or more rows, with their row count (NULL keys as one value)."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def profile_nulls(df: DataFrame, cols: Sequence[str] = ("country", "channel", "event_id"),
                  rate_cols: Sequence[str] = ("country", "channel")) -> DataFrame:
    """One row: ``rows``, ``<col>_nulls`` per column and ``<col>_null_rate`` for ``rate_cols``.

    Rates are NULL for an empty input instead of failing on division by zero.
    """
    counts = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in cols
    ]
    agg = df.agg(*counts)
    return agg.select(
        "rows",
        *[f"{c}_nulls" for c in cols],
        *[null_safe_ratio(f"{c}_nulls", "rows").alias(f"{c}_null_rate") for c in rate_cols],
    )


def gate_metrics(df: DataFrame, key: str = "event_id", country: str = "country") -> DataFrame:
    """One row: ``rows``, ``null_country`` and ``duplicate_event_ids`` (repeated keys).

    One shuffle on ``key``: per-key counts first (partially aggregated on the
    map side), then a global sum over the keys.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(country).isNull()).alias("_nc"),
    )
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_nc"), F.lit(0)).cast("bigint").alias("null_country"),
        F.count_if(F.col("_n") > 1).cast("bigint").alias("duplicate_event_ids"),
    )


def enforce_gate(metrics: DataFrame) -> dict:
    """Collect the one-row gate metrics of a cleaned table and raise when any key repeats."""
    row = metrics.first().asDict()
    if row["duplicate_event_ids"] > 0:
        raise QualityGateError(
            f"{row['duplicate_event_ids']} event ids occur more than once in {row['rows']} rows"
        )
    return row

"""Column expressions shared by batch and streaming jobs.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts of event times as they land.
SPACE_LAYOUT = "yyyy-MM-dd HH:mm:ss"
T_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss"

# Event types the clickstream accepts as valid.
VALID_EVENT_TYPES = ("view", "add_to_cart", "purchase")

# Token that marks a crawler's user agent, matched in any letter case.
BOT_TOKEN = "bot"

# Fill value for a missing country or channel.
UNKNOWN = "UNKNOWN"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column, layout: str = SPACE_LAYOUT) -> Column:
    """Text to timestamp in exactly ``layout``; anything else gives NULL.

    ``try_to_timestamp`` never raises under ANSI mode, so junk, impossible
    dates and fractional seconds all become NULL instead of failing the job.
    The session time zone must be UTC (see ``shoplake.session``).
    """
    return F.try_to_timestamp(_col(c), F.lit(layout))


def event_date(c: str | Column) -> Column:
    """Calendar day of a timestamp in the session zone (UTC)."""
    return F.to_date(_col(c))


def is_bot(agent: str | Column, token: str = BOT_TOKEN) -> Column:
    """True when the lower-cased agent contains ``token``; NULL for a NULL agent."""
    return F.lower(_col(agent)).contains(token.lower())


def not_bot(agent: str | Column, token: str = BOT_TOKEN) -> Column:
    """Keeps a row only when it has an agent and the agent does not name a bot."""
    a = _col(agent)
    return a.isNotNull() & ~is_bot(a, token)


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, or 0.0 when ``b`` is zero or NULL."""
    num, den = _col(a), _col(b)
    return (
        F.when(den.isNull() | (den == 0), F.lit(0.0))
        .otherwise(num.cast("double") / den.cast("double"))
    )


def null_safe_ratio(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, NULL when ``b`` is zero or NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def cents(price: str | Column) -> Column:
    """A money double with two decimals as an exact ``decimal(18,2)``.

    Summing decimals is exact and independent of row order, so money totals
    agree across runs, partitionings and engines.
    """
    return _col(price).cast("decimal(18,2)")


def money_total(price: str | Column) -> Column:
    """Exact sum of money values, returned as a double (NULL when none)."""
    return F.sum(cents(price)).cast("double")


def money_mean(price: str | Column) -> Column:
    """Mean of money values from their exact sum and count, as a double."""
    p = cents(price)
    return F.sum(p).cast("double") / F.count(p).cast("double")


def round_money(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero on the exact decimal, returned as double."""
    return F.round(_col(c), places).cast("double")


def revenue(price: str | Column, qty: str | Column, event_type: str | Column | None = "event_type",
            purchase: str = "purchase") -> Column:
    """Price times quantity, exact to the cent, as a double.

    With ``event_type`` given, non-purchase rows give 0.0 and a purchase with a
    NULL price or quantity gives NULL. With ``event_type=None`` every row counts.
    """
    amount = (cents(price) * _col(qty).cast("decimal(10,0)")).cast("double")
    if event_type is None:
        return amount
    return F.when(_col(event_type) == purchase, amount).otherwise(F.lit(0.0))


def revenue_decimal(price: str | Column, qty: str | Column) -> Column:
    """Price times quantity as an exact decimal, for sums."""
    return cents(price) * _col(qty).cast("decimal(10,0)")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def fill_unknown(c: str | Column) -> Column:
    """NULL becomes ``UNKNOWN``; every other value is kept as it is."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))

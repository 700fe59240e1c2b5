"""Scalar column expressions."""

from shoplake.functions.expressions import (
    BOT_TOKEN,
    SPACE_LAYOUT,
    T_LAYOUT,
    UNKNOWN,
    VALID_EVENT_TYPES,
    cents,
    event_date,
    fill_unknown,
    is_bot,
    money_mean,
    money_total,
    not_bot,
    null_safe_ratio,
    parse_timestamp,
    revenue,
    revenue_decimal,
    round_money,
    safe_ratio,
    seconds_between,
)

__all__ = [
    "BOT_TOKEN",
    "SPACE_LAYOUT",
    "T_LAYOUT",
    "UNKNOWN",
    "VALID_EVENT_TYPES",
    "cents",
    "event_date",
    "fill_unknown",
    "is_bot",
    "money_mean",
    "money_total",
    "not_bot",
    "null_safe_ratio",
    "parse_timestamp",
    "revenue",
    "revenue_decimal",
    "round_money",
    "safe_ratio",
    "seconds_between",
]

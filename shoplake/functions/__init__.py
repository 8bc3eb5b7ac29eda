"""Built-in column expressions: time parsing, category split, money, ratios."""

from shoplake.functions.columns import (
    FUNNEL_EVENTS,
    HEADER_TIME,
    MONEY,
    USER_FLOOR,
    as_date,
    brand_label,
    category_depth,
    category_levels,
    day_of,
    event_ts,
    is_event,
    money,
    money_sum,
    price_band,
    ratio_half_up,
    seconds_between,
)

__all__ = [
    "FUNNEL_EVENTS",
    "HEADER_TIME",
    "MONEY",
    "USER_FLOOR",
    "as_date",
    "brand_label",
    "category_depth",
    "category_levels",
    "day_of",
    "event_ts",
    "is_event",
    "money",
    "money_sum",
    "price_band",
    "ratio_half_up",
    "seconds_between",
]

"""The four warehouse layers as pure DataFrame transforms.

staging -> raw (``raw_layer``) -> clean (``clean_layer``) -> user-day
(``user_day_layer``) and funnel (``funnel_layer``).

Raw and clean are narrow (filter + project, no shuffle).  The user-day layer
is one hash aggregation on ``(user_id, dt)`` with map-side partial
aggregation, so a crawler account holding a large share of the rows is
collapsed before the shuffle.  The funnel is derived from per user-day step
flags, a second small aggregation on ``dt``; it never uses a multi-distinct
``Expand``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import (
    FUNNEL_EVENTS,
    HEADER_TIME,
    USER_FLOOR,
    category_levels,
    day_of,
    event_ts,
    money_sum,
    ratio_half_up,
)
from shoplake.schemas import FUNNEL, STAGING, USER_DAY


def raw_rule(event_types: Sequence[str] = FUNNEL_EVENTS, user_floor: int = USER_FLOOR) -> Column:
    """Rows the raw layer accepts: a real time (not NULL, not the header text),
    an exact funnel event type and a user id above the floor."""
    t = F.col("event_time")
    return (
        t.isNotNull()
        & (t != F.lit(HEADER_TIME))
        & F.col("event_type").isin(list(event_types))
        & (F.col("user_id") > F.lit(user_floor))
    )


def raw_layer(
    staging: DataFrame,
    event_types: Sequence[str] = FUNNEL_EVENTS,
    user_floor: int = USER_FLOOR,
) -> DataFrame:
    """Keep valid funnel events and add ``dt``; nothing is deduplicated."""
    return staging.where(raw_rule(event_types, user_floor)).select(
        *STAGING.fieldNames(), day_of("event_time").alias("dt")
    )


def priced_purchase_rule() -> Column:
    """Purchases need a positive price; views and carts pass whatever the price."""
    return (F.col("event_type") != F.lit("purchase")) | (F.col("price") > 0)


def clean_layer(raw: DataFrame) -> DataFrame:
    """Drop unpriced purchases, parse the time, split the category code."""
    l1, l2, l3 = category_levels("category_code")
    return raw.where(priced_purchase_rule()).select(
        event_ts("event_time").alias("event_ts"),
        "event_type",
        "product_id",
        "category_id",
        l1.alias("category_l1"),
        l2.alias("category_l2"),
        l3.alias("category_l3"),
        "brand",
        "price",
        "user_id",
        "user_session",
        "dt",
    )


def staging_to_clean(staging: DataFrame, **raw_params) -> DataFrame:
    return clean_layer(raw_layer(staging, **raw_params))


def _count(event_type: str) -> Column:
    return F.count_if(F.col("event_type") == F.lit(event_type))


def user_day_layer(clean: DataFrame) -> DataFrame:
    """Per (user_id, dt): counts of each step and exact purchase spend."""
    return clean.groupBy("user_id", "dt").agg(
        _count("view").cast("int").alias("view_cnt"),
        _count("cart").cast("int").alias("cart_cnt"),
        _count("purchase").cast("int").alias("purchase_cnt"),
        money_sum("price", F.col("event_type") == F.lit("purchase")).alias("purchase_amt"),
    ).select(USER_DAY.fieldNames())


def user_day_flags(clean: DataFrame) -> DataFrame:
    """Per (dt, user_id): whether the user viewed, carted and bought."""
    return clean.groupBy("dt", "user_id").agg(
        F.bool_or(F.col("event_type") == F.lit("view")).alias("viewed"),
        F.bool_or(F.col("event_type") == F.lit("cart")).alias("carted"),
        F.bool_or(F.col("event_type") == F.lit("purchase")).alias("bought"),
    )


def funnel_from_counts(
    steps: DataFrame,
    keys: Sequence[str] = ("dt",),
    viewed: Column | None = None,
    carted: Column | None = None,
    bought: Column | None = None,
) -> DataFrame:
    """Funnel users and rates per ``keys`` from one row per user and key with
    step indicators (flags or counts)."""
    viewed = F.col("viewed") if viewed is None else viewed
    carted = F.col("carted") if carted is None else carted
    bought = F.col("bought") if bought is None else bought
    agg = steps.groupBy(*keys).agg(
        F.count_if(viewed).alias("view_users"),
        F.count_if(carted).alias("cart_users"),
        F.count_if(bought).alias("purchase_users"),
    )
    return with_funnel_rates(agg, keys)


def with_funnel_rates(users: DataFrame, keys: Sequence[str] = ("dt",)) -> DataFrame:
    """Users per funnel step with the two conversion rates."""
    return users.select(
        *keys,
        "view_users",
        "cart_users",
        "purchase_users",
        ratio_half_up("cart_users", "view_users", 4).alias("view_to_cart_rate"),
        ratio_half_up("purchase_users", "cart_users", 4).alias("cart_to_purchase_rate"),
    )


def funnel_layer(clean: DataFrame) -> DataFrame:
    """Daily funnel: distinct viewers, carters and buyers and two rates."""
    return funnel_from_counts(user_day_flags(clean)).select(FUNNEL.fieldNames())


def funnel_from_user_day(user_day: DataFrame) -> DataFrame:
    """The same funnel from the user-day layer: a user counts for a step when
    its count is positive.  Reads the much smaller aggregated layer."""
    return funnel_from_counts(
        user_day,
        viewed=F.col("view_cnt") > 0,
        carted=F.col("cart_cnt") > 0,
        bought=F.col("purchase_cnt") > 0,
    ).select(FUNNEL.fieldNames())


def pv_uv(clean: DataFrame) -> DataFrame:
    """Daily page views and unique viewers, counting view events only."""
    per_user = (
        clean.where(F.col("event_type") == F.lit("view"))
        .groupBy("dt", "user_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    return per_user.groupBy("dt").agg(
        F.sum("views").cast("long").alias("pv"),
        F.count("user_id").alias("uv"),
    ).select("dt", "pv", "uv", ratio_half_up("pv", "uv", 2).alias("pv_per_uv"))



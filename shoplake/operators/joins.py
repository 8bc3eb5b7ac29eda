"""Joins between the clean and user-day layers.

Both sides are keyed by ``(user_id, dt)``.  When both are stored bucketed by
``user_id`` the join reads them bucket by bucket with no exchange.  A crawler's
user-day is a hot key on the event side; adaptive skew-join handling splits it
if the user-day side, with exactly one row per key, is read from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.columns import money_sum
from shoplake.settings import session_with

KEYS = ["user_id", "dt"]


def events_with_user_day(clean: DataFrame, user_day: DataFrame) -> DataFrame:
    day = user_day.select(
        *KEYS,
        F.col("view_cnt").alias("day_view_cnt"),
        F.col("cart_cnt").alias("day_cart_cnt"),
        F.col("purchase_cnt").alias("day_purchase_cnt"),
        F.col("purchase_amt").alias("day_purchase_amt"),
    )
    events = clean.select(*KEYS, "event_ts", "event_type", "product_id", "price", "user_session")
    return events.join(day, KEYS, "inner").select(
        "user_id",
        "dt",
        "event_ts",
        "event_type",
        "product_id",
        "price",
        "user_session",
        "day_view_cnt",
        "day_cart_cnt",
        "day_purchase_cnt",
        "day_purchase_amt",
    )


def session_for_buckets(spark: SparkSession) -> SparkSession:
    """A session over the same catalog in which a join may use buckets that are
    made from some of its keys only; the caller's session stays as it is."""
    return session_with(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def events_with_user_day_on_buckets(
    clean: DataFrame, user_day: DataFrame, spans: Sequence[tuple[str, str]] = ()
) -> DataFrame:
    """:func:`events_with_user_day` for two tables partitioned by ``dt`` and bucketed
    on ``user_id``.

    Both bucketed scans feed a join on user and day with no exchange, if the
    tables come from a :func:`session_for_buckets`.  A task joins one bucket of all
    days, or of one of the ``spans`` (first and last day) that the days are cut into.
    """
    if spans:
        return reduce(
            DataFrame.unionByName,
            [_joined_on_buckets(*(t.where(F.col("dt").between(*span)) for t in (clean, user_day))) for span in spans],
        )
    return _joined_on_buckets(clean, user_day)


def _joined_on_buckets(clean: DataFrame, user_day: DataFrame) -> DataFrame:
    day = user_day.select(
        F.col("user_id").alias("_d_user"),
        F.col("dt").alias("_d_dt"),
        F.col("view_cnt").alias("day_view_cnt"),
        F.col("cart_cnt").alias("day_cart_cnt"),
        F.col("purchase_cnt").alias("day_purchase_cnt"),
        F.col("purchase_amt").alias("day_purchase_amt"),
    )
    events = clean.select(*KEYS, "event_ts", "event_type", "product_id", "price", "user_session")
    cond = (events["user_id"] == day["_d_user"]) & (events["dt"] == day["_d_dt"])
    return events.join(day.hint("merge"), cond, "inner").select(
        "user_id",
        "dt",
        "event_ts",
        "event_type",
        "product_id",
        "price",
        "user_session",
        "day_view_cnt",
        "day_cart_cnt",
        "day_purchase_cnt",
        "day_purchase_amt",
    )


def viewers_with_purchases(clean: DataFrame) -> DataFrame:
    """Left join of viewer-days with same-day purchases; buyers who did not
    view are absent."""
    views = (
        clean.where(F.col("event_type") == "view")
        .groupBy("dt", "user_id")
        .agg(F.count(F.lit(1)).alias("view_cnt"))
    )
    buys = (
        clean.where(F.col("event_type") == "purchase")
        .groupBy("dt", "user_id")
        .agg(F.count(F.lit(1)).alias("p"), money_sum("price").alias("amt"))
    )
    joined = views.join(buys, ["dt", "user_id"], "left")
    return joined.select(
        "dt",
        "user_id",
        "view_cnt",
        F.coalesce("p", F.lit(0)).cast("long").alias("purchase_cnt"),
        F.coalesce("amt", F.lit(0.0)).alias("purchase_amt"),
    )


def buyer_days_with_views(clean: DataFrame, user_day: DataFrame) -> DataFrame:
    """Right join: every buyer-day, with its view count or NULL."""
    views = (
        clean.where(F.col("event_type") == "view")
        .groupBy("user_id", "dt")
        .agg(F.count(F.lit(1)).alias("view_events"))
    )
    buyers = user_day.where(F.col("purchase_cnt") > 0).select(*KEYS, "purchase_cnt", "purchase_amt")
    joined = views.join(buyers, KEYS, "right")
    return joined.select("user_id", "dt", "purchase_cnt", "purchase_amt", "view_events")


def cart_vs_buyer_users(clean: DataFrame) -> DataFrame:
    """Full outer join of carting and buying user-days."""
    carted = clean.where(F.col("event_type") == "cart").groupBy("dt", "user_id").agg(F.lit(True).alias("c"))
    bought = clean.where(F.col("event_type") == "purchase").groupBy("dt", "user_id").agg(F.lit(True).alias("b"))
    joined = carted.join(bought, ["dt", "user_id"], "full")
    return joined.select(
        "dt",
        "user_id",
        F.coalesce("c", F.lit(False)).alias("carted"),
        F.coalesce("b", F.lit(False)).alias("bought"),
    )

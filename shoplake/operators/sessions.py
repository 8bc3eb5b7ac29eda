"""Session analyses over the clean layer.

A session is a ``(user_id, user_session)`` group: it is not split by day, a
session id shared by two users is two sessions, and a user's NULL-session rows
form one group.  Every aggregation here is a hash aggregate with map-side
partial aggregation, so a crawler's long sessions are collapsed per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import is_event, seconds_between

SESSION_KEYS = ["user_id", "user_session"]


def session_type(view_cnt: str = "view_cnt", cart_cnt: str = "cart_cnt", purchase_cnt: str = "purchase_cnt"):
    """Outcome label from step presence only, never order."""
    v, c, p = F.col(view_cnt), F.col(cart_cnt), F.col(purchase_cnt)
    return (
        F.when((v > 0) & (c > 0) & (p > 0), F.lit("full_path"))
        .when((c > 0) & (p == 0), F.lit("cart_abandon"))
        .otherwise(F.lit("browse_only"))
    )


def session_paths(clean: DataFrame) -> DataFrame:
    """Per session: event counts and the outcome label."""
    agg = clean.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("event_cnt"),
        F.count_if(is_event("view")).alias("view_cnt"),
        F.count_if(is_event("cart")).alias("cart_cnt"),
        F.count_if(is_event("purchase")).alias("purchase_cnt"),
    )
    return agg.select(
        *SESSION_KEYS, "event_cnt", "view_cnt", "cart_cnt", "purchase_cnt", session_type().alias("session_type")
    )


def session_type_summary(paths: DataFrame) -> DataFrame:
    return paths.groupBy("session_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("event_cnt").cast("long").alias("events"),
        F.count_if(F.col("purchase_cnt") > 0).alias("sessions_with_purchase"),
    )


def session_duration(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy(*SESSION_KEYS).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("event_cnt"),
    )
    return agg.select(
        *SESSION_KEYS,
        "first_ts",
        "last_ts",
        seconds_between("first_ts", "last_ts").cast("long").alias("duration_s"),
        "event_cnt",
    )


def session_time_to_purchase(clean: DataFrame) -> DataFrame:
    agg = (
        clean.where(F.col("event_ts").isNotNull())
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min(F.when(is_event("view"), F.col("event_ts"))).alias("first_view_ts"),
            F.min(F.when(is_event("purchase"), F.col("event_ts"))).alias("first_purchase_ts"),
        )
        .where(F.col("first_view_ts").isNotNull() & F.col("first_purchase_ts").isNotNull())
    )
    return agg.select(
        *SESSION_KEYS,
        "first_view_ts",
        "first_purchase_ts",
        seconds_between("first_view_ts", "first_purchase_ts").cast("long").alias("seconds_to_purchase"),
    )


def cart_abandon_products(clean: DataFrame) -> DataFrame:
    """Per product: abandoned sessions that carted it and its cart rows there.

    Session labels and per-session product cart counts are both aggregated
    before they meet, so the join is between two aggregates keyed by session.
    """
    labels = session_paths(clean).where(F.col("session_type") == "cart_abandon").select(*SESSION_KEYS)
    carts = (
        clean.where(is_event("cart") & F.col("product_id").isNotNull())
        .groupBy(*SESSION_KEYS, "product_id")
        .agg(F.count(F.lit(1)).alias("cart_rows"))
    )
    cond = (carts["user_id"] == labels["user_id"]) & carts["user_session"].eqNullSafe(labels["user_session"])
    joined = carts.join(labels, cond, "left_semi")
    return joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("abandon_sessions"),
        F.sum("cart_rows").cast("long").alias("cart_rows"),
    )


def session_gap_split(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions by pauses: a user's events belong together until the next one
    comes more than ``gap_minutes`` later.

    ``matches_supplied`` tells whether all events of the session, and no others
    of that user, carry one supplied session id.  Pauses are looked for among a
    user's distinct times, so repeated rows never pile up in one task.
    """
    counts = (
        clean.where(F.col("event_ts").isNotNull())
        .groupBy("user_id", "event_ts", "user_session")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("user_id").orderBy("event_ts")
    pause = seconds_between(F.lag("event_ts").over(in_order), "event_ts")
    times = (
        counts.select("user_id", "event_ts")
        .distinct()
        .withColumn("first", F.coalesce(pause > gap_minutes * 60, F.lit(True)).cast("long"))
        .select("user_id", "event_ts", F.sum("first").over(in_order).alias("session_no"))
    )
    parts = (
        counts.join(times, ["user_id", "event_ts"])
        .groupBy("user_id", "user_session", "session_no")
        .agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("end"), F.sum("n").alias("n"))
        .withColumn("spread", F.count(F.lit(1)).over(Window.partitionBy(*SESSION_KEYS)))
    )
    own = F.count_if(F.col("user_session").isNotNull() & (F.col("spread") == 1))
    return parts.groupBy("user_id", "session_no").agg(
        F.min("start").alias("start_ts"),
        F.max("end").alias("end_ts"),
        F.sum("n").alias("event_cnt"),
        F.count("user_session").alias("supplied_sessions"),
        ((F.count(F.lit(1)) == 1) & (own == 1)).alias("matches_supplied"),
    )

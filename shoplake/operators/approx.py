"""Approximate daily measures for very large days.

Distinct users use HyperLogLog sketches (``hll_sketch_agg``, Apache
DataSketches): each task keeps a fixed-size sketch per group and only the
sketches are shuffled and merged, so memory does not grow with the number of
users.  Small groups are counted exactly (the sketch keeps exact coupon lists
until it fills), and with ``2**16`` buckets the relative standard error of
large groups is about 0.4%, far under the 2% target.  Quantiles use Spark's
Greenwald-Khanna summaries (``percentile_approx``) with a rank error far below
1% of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import is_event

# log2 of the number of buckets of the distinct-count sketches.
SKETCH_LG_K = 16
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def distinct_estimate(value, lg_k: int = SKETCH_LG_K):
    """Estimated number of distinct non-NULL values, as double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_uv_daily(clean: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return (
        clean.where(is_event("view"))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("pv"),
            distinct_estimate(F.col("user_id"), lg_k).alias("uv_est"),
        )
    )


def _est_ratio(n: str, d: str):
    return F.when(F.col(d) > 0, F.col(n) / F.col(d))


def approx_funnel_daily(clean: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    agg = clean.groupBy("dt").agg(
        distinct_estimate(F.when(is_event("view"), F.col("user_id")), lg_k).alias("view_users_est"),
        distinct_estimate(F.when(is_event("cart"), F.col("user_id")), lg_k).alias("cart_users_est"),
        distinct_estimate(F.when(is_event("purchase"), F.col("user_id")), lg_k).alias("purchase_users_est"),
    )
    return agg.select(
        "dt",
        "view_users_est",
        "cart_users_est",
        "purchase_users_est",
        _est_ratio("cart_users_est", "view_users_est").alias("view_to_cart_rate_est"),
        _est_ratio("purchase_users_est", "cart_users_est").alias("cart_to_purchase_rate_est"),
    )


def approx_spend_quantiles(user_day: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    agg = (
        user_day.where(F.col("purchase_amt") > 0)
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.percentile_approx("purchase_amt", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
    )
    return agg.select(
        "dt",
        "buyers",
        F.get("_q", 0).alias("p50"),
        F.get("_q", 1).alias("p90"),
        F.get("_q", 2).alias("p99"),
    )

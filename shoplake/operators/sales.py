"""Sales, product and category breakdowns over the clean layer.

Revenue is always an exact decimal sum of unit prices returned as double.
Distinct-user counts are computed as two-level aggregations (first per user
and group, then per group), which Spark plans with partial aggregation at
both levels instead of an ``Expand`` over every distinct column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import (
    brand_label,
    category_depth,
    huge_price,
    is_event,
    money,
    money_sum,
    money_total,
    price_band,
)
from shoplake.operators.layers import funnel_from_counts, user_day_flags
from shoplake.operators.ranking import top_n


def category_daily_sales(clean: DataFrame) -> DataFrame:
    per_user = clean.groupBy("dt", "category_l1", "user_id").agg(
        F.count_if(is_event("view")).alias("v"),
        F.count_if(is_event("cart")).alias("c"),
        F.count_if(is_event("purchase")).alias("p"),
        F.sum(F.when(is_event("purchase"), money("price"))).alias("amt"),
        F.sum(F.when(is_event("purchase"), huge_price("price"))).alias("huge"),
    )
    return per_user.groupBy("dt", "category_l1").agg(
        F.sum("v").cast("long").alias("views"),
        F.sum("c").cast("long").alias("carts"),
        F.sum("p").cast("long").alias("purchases"),
        money_total(F.sum("amt"), F.sum("huge")).alias("revenue"),
        F.count_if(F.col("p") > 0).alias("buyers"),
    )


def _purchase_sales(purchases: DataFrame, keys: list[str]) -> DataFrame:
    per_user = purchases.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("p"),
        F.sum(money("price")).alias("amt"),
        F.sum(huge_price("price")).alias("huge"),
    )
    return per_user.groupBy(*keys).agg(
        F.sum("p").cast("long").alias("purchases"),
        money_total(F.sum("amt"), F.sum("huge")).alias("revenue"),
        F.count(F.lit(1)).alias("buyers"),
    )


def brand_daily_sales(clean: DataFrame) -> DataFrame:
    purchases = clean.where(is_event("purchase")).withColumn("brand_label", brand_label("brand"))
    return _purchase_sales(purchases, ["dt", "brand_label"])


def product_daily_funnel(clean: DataFrame) -> DataFrame:
    per_user = clean.groupBy("dt", "product_id", "user_id").agg(
        F.count_if(is_event("view")).alias("v"),
        F.count_if(is_event("cart")).alias("c"),
        F.count_if(is_event("purchase")).alias("p"),
    )
    return per_user.groupBy("dt", "product_id").agg(
        F.sum("v").cast("long").alias("views"),
        F.sum("c").cast("long").alias("carts"),
        F.sum("p").cast("long").alias("purchases"),
        F.count_if(F.col("v") > 0).alias("viewers"),
        F.count_if(F.col("p") > 0).alias("buyers"),
    )


def top_products_daily(clean: DataFrame, n: int = 10) -> DataFrame:
    per_product = (
        clean.where(is_event("purchase") & F.col("product_id").isNotNull())
        .groupBy("dt", "product_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            money_sum("price").alias("revenue"),
        )
    )
    ranked = top_n(per_product, ["dt"], [F.col("purchases").desc()], n, rank_col="product_rank")
    return ranked.select("dt", "product_id", "purchases", "revenue", F.col("product_rank").cast("int"))


def hourly_traffic(clean: DataFrame) -> DataFrame:
    per_user = (
        clean.where(F.col("event_ts").isNotNull())
        .groupBy("dt", F.hour("event_ts").cast("int").alias("hour"), "event_type", "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_user.groupBy("dt", "hour", "event_type").agg(
        F.sum("n").cast("long").alias("events"),
        F.count(F.lit(1)).alias("users"),
    )


def funnel_by_category(clean: DataFrame) -> DataFrame:
    steps = clean.groupBy("dt", "category_l1", "user_id").agg(
        F.bool_or(is_event("view")).alias("viewed"),
        F.bool_or(is_event("cart")).alias("carted"),
        F.bool_or(is_event("purchase")).alias("bought"),
    )
    return funnel_from_counts(steps, keys=("dt", "category_l1"))


def funnel_by_hour(clean: DataFrame) -> DataFrame:
    """Funnel per day and hour of day (UTC wall time of ``event_ts``): distinct
    viewers, carters and buyers in that hour and the two rates.  Rows without
    a parsed time are left out."""
    steps = (
        clean.where(F.col("event_ts").isNotNull())
        .groupBy("dt", F.hour("event_ts").cast("int").alias("hour"), "user_id")
        .agg(
            F.bool_or(is_event("view")).alias("viewed"),
            F.bool_or(is_event("cart")).alias("carted"),
            F.bool_or(is_event("purchase")).alias("bought"),
        )
    )
    return funnel_from_counts(steps, keys=("dt", "hour"))


def price_band_purchases(clean: DataFrame) -> DataFrame:
    return (
        clean.where(is_event("purchase"))
        .groupBy("dt", price_band("price").alias("price_band"))
        .agg(F.count(F.lit(1)).alias("purchases"), money_sum("price").alias("revenue"))
    )


def category_path(l1: str = "category_l1", l2: str = "category_l2", l3: str = "category_l3"):
    """Non-NULL levels joined with '/', NULL when all are NULL."""
    path = F.concat_ws("/", F.col(l1), F.col(l2), F.col(l3))
    return F.when(F.col(l1).isNotNull() | F.col(l2).isNotNull() | F.col(l3).isNotNull(), path)


def product_dimension(clean: DataFrame) -> DataFrame:
    """One row per product: its usual category id, path and brand, event
    count and price range.

    The usual value is the most frequent one that is not NULL, ties to the
    smallest.  Events are counted once per combination of values; these few rows
    then meet by product, and all the rest is worked out there.
    """
    values = ["category_id", "category_path", "brand_label"]
    counts = (
        clean.where(F.col("product_id").isNotNull())
        .select(
            "product_id",
            "category_id",
            category_path().alias("category_path"),
            brand_label("brand").alias("brand_label"),
            "price",
        )
        .groupBy("product_id", *values)
        .agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("low"), F.max("price").alias("high"))
        .repartition("product_id")
    )
    for value in values:
        counts = counts.withColumn(f"{value}_n", F.sum("n").over(Window.partitionBy("product_id", value)))
    usual = [
        F.min_by(value, F.struct(F.col(value).isNull(), -F.col(f"{value}_n"), F.col(value))).alias(value)
        for value in values
    ]
    return counts.groupBy("product_id").agg(
        *usual, F.sum("n").alias("events"), F.min("low").alias("min_price"), F.max("high").alias("max_price")
    )


def category_depth_profile(raw: DataFrame) -> DataFrame:
    per_code = raw.groupBy(category_depth("category_code").alias("depth"), "category_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_code.groupBy("depth").agg(
        F.sum("n").cast("long").alias("events"),
        F.count("category_code").alias("codes"),
    )


def daily_active_users(clean: DataFrame) -> DataFrame:
    per_user = clean.groupBy("dt", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_session").alias("s"),
    )
    return per_user.groupBy("dt").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("s").cast("long").alias("sessions"),
        F.sum("n").cast("long").alias("events"),
    )


def user_day_funnel_flags(clean: DataFrame) -> DataFrame:
    return user_day_flags(clean).select("dt", "user_id", "viewed", "carted", "bought")


def brand_switching(clean: DataFrame) -> DataFrame:
    """Per buyer, the time of the first purchase and how many brands the user
    viewed before it.  Views without a brand do not count.

    Events collapse to one row per user and brand before anything meets by user.
    """
    per_brand = (
        clean.where(F.col("event_ts").isNotNull() & F.col("event_type").isin("view", "purchase"))
        .groupBy("user_id", brand_label("brand").alias("brand_label"))
        .agg(
            F.min(F.when(is_event("view"), F.col("event_ts"))).alias("viewed"),
            F.min(F.when(is_event("purchase"), F.col("event_ts"))).alias("bought"),
        )
        .withColumn("first_purchase_ts", F.min("bought").over(Window.partitionBy("user_id")))
    )
    before = (F.col("viewed") < F.col("first_purchase_ts")) & (F.col("brand_label") != "unknown")
    return (
        per_brand.where(F.col("first_purchase_ts").isNotNull())
        .groupBy("user_id", "first_purchase_ts")
        .agg(F.count_if(before).alias("brands_viewed"))
    )

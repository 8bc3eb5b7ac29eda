"""Typed schemas of the staging table and the four warehouse layers.

Columns are listed in storage order; inserts bind by position, so every
writer selects in this order.  All fields are nullable: the log has no keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a landing CSV record, in file order.
EVENT_FIELDS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

INTEGER_FIELDS = ["product_id", "category_id", "user_id"]
DECIMAL_FIELDS = ["price"]

STAGING = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Nine text columns, as a plain CSV scan gives them.
STAGING_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])

RAW = T.StructType(STAGING.fields + [T.StructField("dt", T.StringType())])

CLEAN = T.StructType(
    [
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_l1", T.StringType()),
        T.StructField("category_l2", T.StringType()),
        T.StructField("category_l3", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)

USER_DAY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("view_cnt", T.IntegerType()),
        T.StructField("cart_cnt", T.IntegerType()),
        T.StructField("purchase_cnt", T.IntegerType()),
        T.StructField("purchase_amt", T.DoubleType()),
        T.StructField("dt", T.StringType()),
    ]
)

FUNNEL = T.StructType(
    [
        T.StructField("view_users", T.LongType()),
        T.StructField("cart_users", T.LongType()),
        T.StructField("purchase_users", T.LongType()),
        T.StructField("view_to_cart_rate", T.DoubleType()),
        T.StructField("cart_to_purchase_rate", T.DoubleType()),
        T.StructField("dt", T.StringType()),
    ]
)

# Per user-day step flags, per user-day view counts and daily page views:
# the layers the streaming jobs keep current.
USER_DAY_FLAGS = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("viewed", T.BooleanType()),
        T.StructField("carted", T.BooleanType()),
        T.StructField("bought", T.BooleanType()),
    ]
)

USER_DAY_VIEWS = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("views", T.LongType()),
    ]
)

PV_UV = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("pv", T.LongType()),
        T.StructField("uv", T.LongType()),
        T.StructField("pv_per_uv", T.DoubleType()),
    ]
)

# Warehouse table names and their schemas, in load order.
LAYER_TABLES = {
    "ods_events_staging": STAGING,
    "ods_events_raw": RAW,
    "dwd_events_clean": CLEAN,
    "dws_user_behavior": USER_DAY,
    "ads_funnel_daily": FUNNEL,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

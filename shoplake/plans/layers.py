"""Jobs that build and store one warehouse layer from the input tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds the input tables.
Layer jobs write into a warehouse (a fresh one under the session's shared
checkpoint folder unless one is given) and return the stored layer read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.layers import clean_layer, funnel_layer, pv_uv, raw_layer, user_day_layer
from shoplake.plans.sql import ratio_sql, with_layers
from shoplake.sources import tables
from shoplake.sources.landing import staging_records
from shoplake.warehouse.catalog import (
    CLEAN_TABLE,
    FUNNEL_TABLE,
    RAW_TABLE,
    STAGING_TABLE,
    USER_DAY_TABLE,
    Warehouse,
    new_run_folder,
)


def open_warehouse(spark: SparkSession, warehouse: Warehouse | None = None, **kwargs) -> Warehouse:
    """The given warehouse, or a fresh one under the session's shared checkpoint folder."""
    if warehouse is not None:
        return warehouse
    return Warehouse(spark, new_run_folder(spark, "warehouse"), **kwargs)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-layer rows computed from the staging log, without storing."""
    return clean_layer(raw_layer(tables.shop_events(spark, data_dir)))


def user_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-day rows computed from the staging log, without storing."""
    return user_day_layer(clean_rows(spark, data_dir))


def staging_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Tolerant typed load of the landing lines into the staging table, which
    is replaced whole; malformed records are skipped."""
    wh = open_warehouse(spark, warehouse)
    wh.create_tables((STAGING_TABLE,))
    wh.replace(STAGING_TABLE, staging_records(tables.landing_lines(spark, data_dir)))
    return wh.table(STAGING_TABLE)


def ods_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw layer from the staging log, written by day (days in the batch are
    replaced, others kept) and read back."""
    wh = open_warehouse(spark, warehouse)
    wh.create_tables((RAW_TABLE,))
    wh.replace(RAW_TABLE, raw_layer(tables.shop_events(spark, data_dir)))
    return wh.table(RAW_TABLE)


def dwd_clean(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean layer from the staging log, written by day and read back."""
    wh = open_warehouse(spark, warehouse)
    wh.create_tables((CLEAN_TABLE,))
    wh.replace(CLEAN_TABLE, clean_rows(spark, data_dir))
    return wh.table(CLEAN_TABLE)


def dws_user_daily(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """User-day layer from the staging log, written by day and read back."""
    wh = open_warehouse(spark, warehouse)
    wh.create_tables((USER_DAY_TABLE,))
    wh.replace(USER_DAY_TABLE, user_day_rows(spark, data_dir))
    return wh.table(USER_DAY_TABLE)


def ads_funnel_daily(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Funnel layer from the staging log, written by day and read back."""
    wh = open_warehouse(spark, warehouse)
    wh.create_tables((FUNNEL_TABLE,))
    wh.replace(FUNNEL_TABLE, funnel_layer(clean_rows(spark, data_dir)))
    return wh.table(FUNNEL_TABLE)


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily funnel computed straight from the staging log, not stored."""
    return funnel_layer(clean_rows(spark, data_dir))


def pv_uv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views, unique viewers and views per viewer, counting view events only."""
    return pv_uv(clean_rows(spark, data_dir))


# -- reference SQL ---------------------------------------------------------

RAW_LAYER_SQL = with_layers("SELECT * FROM raw")

CLEAN_LAYER_SQL = with_layers("SELECT * FROM clean")

USER_DAY_LAYER_SQL = with_layers("SELECT * FROM user_day")

DAILY_FUNNEL_SQL = with_layers(
    f"""
SELECT view_users, cart_users, purchase_users,
       {ratio_sql('cart_users', 'view_users', 4)} AS view_to_cart_rate,
       {ratio_sql('purchase_users', 'cart_users', 4)} AS cart_to_purchase_rate,
       dt
FROM (
    SELECT dt,
           count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS view_users,
           count(DISTINCT CASE WHEN event_type = 'cart' THEN user_id END) AS cart_users,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchase_users
    FROM clean GROUP BY dt
) f
"""
)

PV_UV_DAILY_SQL = with_layers(
    f"""
SELECT dt, pv, uv, {ratio_sql('pv', 'uv', 2)} AS pv_per_uv
FROM (
    SELECT dt, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM clean WHERE event_type = 'view' GROUP BY dt
) v
"""
)


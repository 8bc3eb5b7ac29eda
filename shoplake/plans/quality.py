"""Data-quality jobs: quarantines, duplicate and late-arrival reports,
redelivered files, the overwrite dry run and the warehouse checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.columns import money_sum, ratio_half_up
from shoplake.operators import quality
from shoplake.operators.layers import priced_purchase_rule, raw_layer
from shoplake.plans.layers import open_warehouse
from shoplake.plans.sql import ratio_sql, with_layers
from shoplake.sources import tables
from shoplake.sources.landing import reject_lines
from shoplake.warehouse.catalog import CLEAN_TABLE, FUNNEL_TABLE, RAW_TABLE, USER_DAY_TABLE, Warehouse

log = logging.getLogger(__name__)


class QualityCheckFailed(RuntimeError):
    """Raised by :func:`assert_checks_pass` when any check fails."""


def _store(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write a report as a table of the warehouse, in place of an earlier run's,
    and return it read back."""
    df.write.format("parquet").mode("overwrite").saveAsTable(f"`{wh.database}`.`{name}`")
    return wh.spark.table(f"{wh.database}.{name}")


def ingest_rejects(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Staging rows that never reach the clean layer, stored as a quarantine
    table with the first rule each one failed."""
    wh = open_warehouse(spark, warehouse)
    return _store(wh, "quarantine_ingest", quality.ingest_rejects(tables.shop_events(spark, data_dir)))


def csv_reject_lines(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Landing lines the tolerant load skips, stored as a quarantine table."""
    wh = open_warehouse(spark, warehouse)
    return _store(wh, "quarantine_landing", reject_lines(tables.landing_lines(spark, data_dir)))


def layer_reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many staging rows reach the raw and clean layers and how
    many each rule drops; the numbers a load is reconciled against."""
    return quality.layer_reconciliation(tables.shop_events(spark, data_dir))


def duplicate_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows that occur more than once, with their number of copies."""
    return quality.duplicate_events(tables.shop_events(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records whose event day is before their file's landing day, by day pair."""
    lines = tables.landing_lines(spark, data_dir)
    from shoplake.sources.landing import classify_lines, typed_record

    kept = classify_lines(lines).where(F.col("problem").isNull())
    staged = kept.select("file_name", *typed_record(F.col("fields")))
    return quality.late_arrivals(staged)


def file_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that repeat another file line for line, with the first of each copy group."""
    return quality.file_redeliveries(tables.landing_lines(spark, data_dir))


def overwrite_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of a day-overwrite load: per day, rows that would be replaced and by how many."""
    return quality.overwrite_plan(tables.prior_events(spark, data_dir), tables.shop_events(spark, data_dir))


# -- warehouse checks ------------------------------------------------------------

DAY_METRICS = (
    "view_users",
    "cart_users",
    "purchase_users",
    "view_to_cart_rate",
    "cart_to_purchase_rate",
    "pv",
    "uv",
)
COUNT_METRICS = ("ods_rows", "dwd_rows", "dws_rows")
SPENDER_METRICS = ("top_spender_user_id", "top_spender_amount")


def _long(df: DataFrame, key: str | None, metrics: tuple[str, ...]) -> DataFrame:
    """Unpivot wide metric columns into ``(metric, dt, actual)`` rows."""
    dt = F.col(key) if key else F.lit(None).cast("string")
    return df.select(
        dt.alias("dt"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("actual")) for m in metrics])
        ).alias("m"),
    ).select("m.metric", "dt", "m.actual")


def warehouse_metrics(
    raw: DataFrame, clean: DataFrame, user_day: DataFrame, funnel: DataFrame
) -> DataFrame:
    """Every checkable metric as ``(metric, dt, actual)``; ``dt`` NULL means
    over all days.  All inputs are aggregated to at most one row per day
    before they meet, so the metric table is bounded by the number of days.
    Pass the stored layers: per-day row counts of a day-partitioned table
    then read little more than file footers."""

    def counts(df: DataFrame, name: str) -> DataFrame:
        per_day = df.groupBy("dt").agg(F.count(F.lit(1)).alias(name))
        total = per_day.agg(F.sum(name).alias(name)).select(F.lit(None).cast("string").alias("dt"), name)
        return _long(per_day.unionByName(total), "dt", (name,))

    views = user_day.where("view_cnt > 0").groupBy("dt").agg(F.sum("view_cnt").alias("pv"), F.count("user_id").alias("uv"))
    w = Window.partitionBy("dt").orderBy(F.col("purchase_amt").desc(), F.col("user_id").asc())
    best_day = (
        user_day.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("dt", F.col("user_id").alias("top_spender_user_id"), F.col("purchase_amt").alias("top_spender_amount"))
    )
    best_all = (
        best_day.orderBy(F.col("top_spender_amount").desc(), F.col("top_spender_user_id").asc(), F.col("dt").asc())
        .limit(1)
        .select(F.lit(None).cast("string").alias("dt"), "top_spender_user_id", "top_spender_amount")
    )
    parts = [
        *[counts(layer, name) for layer, name in zip((raw, clean, user_day), COUNT_METRICS)],
        _long(funnel, "dt", DAY_METRICS[:5]),
        _long(views, "dt", ("pv", "uv")),
        _long(best_day.unionByName(best_all), "dt", SPENDER_METRICS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metrics_from_log(staging: DataFrame) -> DataFrame:
    """:func:`warehouse_metrics` of the layers that a staging log would fill, from
    one scan of it.

    Every layer's metrics follow from counts per user and day, and those over all
    days from a rollup of the days.  A day that a layer has no rows for has no
    metrics of that layer.
    """

    def seen(event_type: str) -> Column:
        return priced_purchase_rule() & (F.col("event_type") == event_type)

    users = raw_layer(staging).groupBy("user_id", "dt").agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(priced_purchase_rule()).alias("clean"),
        F.count_if(seen("view")).alias("views"),
        F.count_if(seen("cart")).alias("carts"),
        F.count_if(seen("purchase")).alias("purchases"),
        money_sum("price", seen("purchase")).alias("spend"),
    )
    kept = F.col("clean") > 0
    days = users.groupBy("dt").agg(
        F.sum("raw").alias("ods_rows"),
        F.sum("clean").alias("dwd_rows"),
        F.count_if(kept).alias("dws_rows"),
        F.count_if(F.col("views") > 0).alias("view_users"),
        F.count_if(F.col("carts") > 0).alias("cart_users"),
        F.count_if(F.col("purchases") > 0).alias("purchase_users"),
        F.sum("views").alias("pv"),
        F.min(F.when(kept, F.struct((-F.col("spend")).alias("spend"), "user_id", "dt"))).alias("top"),
    )
    sums = [c for c in days.columns if c not in ("dt", "top")]
    totals = days.rollup("dt").agg(F.grouping("dt").alias("all"), *[F.sum(c).alias(c) for c in sums], F.min("top").alias("top"))
    whole = F.col("all") == 1
    of_day = F.when(~whole & (F.col("dwd_rows") > 0), F.lit(1))
    viewed = F.when(~whole & (F.col("pv") > 0), F.lit(1))
    wide = totals.where(whole | F.col("dt").isNotNull()).select(
        "dt",
        *[F.nullif(F.col(c), F.lit(0)).alias(c) for c in COUNT_METRICS],
        *[(F.col(c) * of_day).alias(c) for c in DAY_METRICS[:3]],
        (ratio_half_up("cart_users", "view_users", 4) * of_day).alias("view_to_cart_rate"),
        (ratio_half_up("purchase_users", "cart_users", 4) * of_day).alias("cart_to_purchase_rate"),
        (F.col("pv") * viewed).alias("pv"),
        (F.col("view_users") * viewed).alias("uv"),
        F.col("top.user_id").alias("top_spender_user_id"),
        (-F.col("top.spend")).alias("top_spender_amount"),
    )
    return _long(wide, "dt", (*COUNT_METRICS, *DAY_METRICS, *SPENDER_METRICS))


def compare_expectations(expectations: DataFrame, metrics: DataFrame) -> DataFrame:
    """Attach the actual value to each expectation and decide pass or fail.

    Day-only metrics asked without a day, days with no row and unknown metric
    names get a NULL actual and fail.
    """
    day_only = F.col("e.metric").isin(list(DAY_METRICS)) & F.col("e.dt").isNull()
    cond = (F.col("e.metric") == F.col("m.metric")) & F.col("e.dt").eqNullSafe(F.col("m.dt")) & ~day_only
    joined = expectations.alias("e").join(metrics.alias("m"), cond, "left")
    actual = F.col("m.actual")
    expected = F.col("e.expected")
    passed = F.coalesce(
        actual.isNotNull() & expected.isNotNull() & (F.abs(actual - expected) <= F.col("e.abs_tolerance")),
        F.lit(False),
    )
    return joined.select(
        F.col("e.check_name").alias("check_name"),
        F.col("e.metric").alias("metric"),
        F.col("e.dt").alias("dt"),
        actual.alias("actual"),
        expected.alias("expected"),
        passed.alias("passed"),
    )


def assert_checks_pass(results: DataFrame) -> None:
    """Raise :class:`QualityCheckFailed` naming the failed checks, if any."""
    failed = results.where(~F.col("passed")).select("check_name").collect()
    if failed:
        raise QualityCheckFailed("failed checks: " + ", ".join(r[0] for r in failed))


def warehouse_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    fail_on_error: bool = False,
) -> DataFrame:
    """Compare warehouse metrics with the stored expectations; results are
    stored as a table.  A failing check is logged, and raises
    :class:`QualityCheckFailed` when ``fail_on_error``.

    Given a loaded warehouse, metrics are read from its stored layers (per-day
    counts of a day-partitioned table read little more than file footers).
    Otherwise they come from one scan of the staging log, and nothing but the
    results is written.
    """
    if warehouse is not None and warehouse.exists(RAW_TABLE):
        wh = warehouse
        metrics = warehouse_metrics(
            wh.table(RAW_TABLE), wh.table(CLEAN_TABLE), wh.table(USER_DAY_TABLE), wh.table(FUNNEL_TABLE)
        )
    else:
        wh = open_warehouse(spark, warehouse)
        metrics = metrics_from_log(tables.shop_events(spark, data_dir))
    results = compare_expectations(tables.quality_expectations(spark, data_dir), metrics)
    stored = _store(wh, "quality_check_results", results)
    failures = stored.where(~F.col("passed")).count()
    if failures:
        log.warning("%d data-quality checks failed", failures)
        if fail_on_error:
            assert_checks_pass(stored)
    return stored


# -- reference SQL ------------------------------------------------------------------

INGEST_REJECTS_SQL = """
SELECT * FROM (
    SELECT *, CASE WHEN event_time IS NULL THEN 'null_time'
                   WHEN event_time = 'event_time' THEN 'header_row'
                   WHEN event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase') THEN 'bad_event_type'
                   WHEN user_id IS NULL OR user_id <= 100000 THEN 'bad_user'
                   WHEN event_type = 'purchase' AND (price IS NULL OR price <= 0) THEN 'bad_purchase_price'
              END AS reason
    FROM shop_events
) r WHERE reason IS NOT NULL
"""

LAYER_RECONCILIATION_SQL = """
WITH r AS (
    SELECT substr(event_time, 1, 10) AS dt,
           CASE WHEN event_time IS NULL THEN 'null_time'
                WHEN event_time = 'event_time' THEN 'header_row'
                WHEN event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase') THEN 'bad_event_type'
                WHEN user_id IS NULL OR user_id <= 100000 THEN 'bad_user'
                WHEN event_type = 'purchase' AND (price IS NULL OR price <= 0) THEN 'bad_purchase_price'
           END AS reason
    FROM shop_events
)
SELECT dt, count(*) AS staging_rows,
       count(*) FILTER (WHERE reason IS NULL OR reason = 'bad_purchase_price') AS raw_rows,
       count(*) FILTER (WHERE reason IS NULL) AS clean_rows,
       count(*) FILTER (WHERE reason = 'null_time') AS null_time,
       count(*) FILTER (WHERE reason = 'header_row') AS header_row,
       count(*) FILTER (WHERE reason = 'bad_event_type') AS bad_event_type,
       count(*) FILTER (WHERE reason = 'bad_user') AS bad_user,
       count(*) FILTER (WHERE reason = 'bad_purchase_price') AS bad_purchase_price
FROM r GROUP BY dt
"""

DUPLICATE_EVENTS_SQL = """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session,
       count(*) AS copies
FROM shop_events
GROUP BY ALL HAVING count(*) > 1
"""

OVERWRITE_PLAN_SQL = with_layers(
    """
SELECT coalesce(p.dt, b.dt) AS dt, coalesce(p.n, 0) AS prior_rows, coalesce(b.n, 0) AS batch_rows,
       CASE WHEN coalesce(p.n, 0) > 0 AND coalesce(b.n, 0) > 0 THEN 'replace'
            WHEN coalesce(b.n, 0) > 0 THEN 'new' ELSE 'keep' END AS action
FROM (SELECT dt, count(*) AS n FROM prior_events GROUP BY dt) p
FULL JOIN (SELECT dt, count(*) AS n FROM raw GROUP BY dt) b ON p.dt IS NOT DISTINCT FROM b.dt
"""
)

WAREHOUSE_CHECKS_SQL = with_layers(
    f"""
, funnel AS (
    SELECT dt, count(*) FILTER (WHERE view_cnt > 0) AS view_users, count(*) FILTER (WHERE cart_cnt > 0) AS cart_users,
           count(*) FILTER (WHERE purchase_cnt > 0) AS purchase_users
    FROM user_day GROUP BY dt
),
metrics AS (
    SELECT 'ods_rows' AS metric, dt, CAST(count(*) AS DOUBLE) AS actual FROM raw GROUP BY dt
    UNION ALL SELECT 'ods_rows', NULL, count(*) FROM raw
    UNION ALL SELECT 'dwd_rows', dt, count(*) FROM clean GROUP BY dt
    UNION ALL SELECT 'dwd_rows', NULL, count(*) FROM clean
    UNION ALL SELECT 'dws_rows', dt, count(*) FROM user_day GROUP BY dt
    UNION ALL SELECT 'dws_rows', NULL, count(*) FROM user_day
    UNION ALL SELECT 'view_users', dt, view_users FROM funnel
    UNION ALL SELECT 'cart_users', dt, cart_users FROM funnel
    UNION ALL SELECT 'purchase_users', dt, purchase_users FROM funnel
    UNION ALL SELECT 'view_to_cart_rate', dt, {ratio_sql('cart_users', 'view_users', 4)} FROM funnel
    UNION ALL SELECT 'cart_to_purchase_rate', dt, {ratio_sql('purchase_users', 'cart_users', 4)} FROM funnel
    UNION ALL SELECT 'pv', dt, count(*) FROM clean WHERE event_type = 'view' GROUP BY dt
    UNION ALL SELECT 'uv', dt, count(DISTINCT user_id) FROM clean WHERE event_type = 'view' GROUP BY dt
    UNION ALL SELECT 'top_spender_user_id', dt, arg_min(user_id, (-purchase_amt, user_id)) FROM user_day GROUP BY dt
    UNION ALL SELECT 'top_spender_amount', dt, max(purchase_amt) FROM user_day GROUP BY dt
    UNION ALL SELECT 'top_spender_user_id', NULL, arg_min(user_id, (-purchase_amt, user_id, dt)) FROM user_day
    UNION ALL SELECT 'top_spender_amount', NULL, max(purchase_amt) FROM user_day
)
SELECT e.check_name, e.metric, e.dt, m.actual, e.expected,
       coalesce(m.actual IS NOT NULL AND e.expected IS NOT NULL AND abs(m.actual - e.expected) <= e.abs_tolerance,
                false) AS passed
FROM quality_expectations e
LEFT JOIN metrics m ON e.metric = m.metric AND e.dt IS NOT DISTINCT FROM m.dt
    AND NOT (e.metric IN ('view_users', 'cart_users', 'purchase_users', 'view_to_cart_rate',
                          'cart_to_purchase_rate', 'pv', 'uv') AND e.dt IS NULL)
""".lstrip()
)


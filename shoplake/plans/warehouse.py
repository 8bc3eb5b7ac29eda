"""Warehouse jobs: end-to-end loads, refreshes, merges and layouts.

Every job writes into a fresh warehouse folder under the session's shared
checkpoint folder (or into the warehouse it is given) and returns what it
stored, read back from storage.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.joins import events_with_user_day_on_buckets, session_for_buckets
from shoplake.operators.layers import clean_layer, user_day_layer
from shoplake.operators.parity import count_copies, parity_by_day
from shoplake.operators.quality import file_redeliveries
from shoplake.plans.layers import clean_rows, open_warehouse
from shoplake.plans.sql import STAGED_FROM_SHOP_EVENTS, ratio_sql, with_layers
from shoplake.schemas import CLEAN, LAYER_TABLES, USER_DAY
from shoplake.sources import tables
from shoplake.sources.landing import staging_records
from shoplake.warehouse import layouts
from shoplake.warehouse.catalog import (
    FUNNEL_TABLE,
    PARTITIONED,
    RAW_TABLE,
    USER_DAY_TABLE,
    Warehouse,
    new_run_folder,
)
from shoplake.warehouse.compaction import compact_days, files_by_day
from shoplake.warehouse.load import (
    LoadInterrupted,
    append_raw,
    erase_users,
    full_refresh,
    layer_day_counts,
    load_batch,
    refresh_downstream,
    reload_days,
    store_raw_history,
    upsert_user_days,
)


SIDES = ("rows_before", "rows_loaded", "rows_restored", "differing")


def warehouse_load(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Landing lines -> staging -> raw -> clean -> user-day -> funnel; returns
    the funnel layer read back.  Safe to run again with the same input."""
    wh = open_warehouse(spark, warehouse)
    return load_batch(wh, staging_records(tables.landing_lines(spark, data_dir)))


def warehouse_resume_after_failure(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, stop_after: str = "clean"
) -> DataFrame:
    """Start a load that stops after ``stop_after``, then run it again with the
    same batch id: finished layers are skipped, the rest are written, and the
    result equals an uninterrupted load."""
    wh = open_warehouse(spark, warehouse)
    batch = staging_records(tables.landing_lines(spark, data_dir))
    batch_id = f"landing-{uuid.uuid4().hex[:8]}"
    try:
        load_batch(wh, batch, batch_id=batch_id, stop_after=stop_after)
    except LoadInterrupted:
        pass
    return load_batch(wh, batch, batch_id=batch_id)


def _with_prior(spark: SparkSession, data_dir: str, warehouse: Warehouse | None) -> Warehouse:
    wh = open_warehouse(spark, warehouse)
    store_raw_history(wh, tables.prior_events(spark, data_dir))
    return wh


def warehouse_full_refresh(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Empty every layer, rebuild from the staging log; per day of the rebuilt
    raw layer, its row counts in raw, clean and user-day."""
    wh = _with_prior(spark, data_dir, warehouse)
    full_refresh(wh, tables.shop_events(spark, data_dir))
    return layer_day_counts(wh)


def warehouse_reset(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Empty all five tables, keeping their definitions; row count per table."""
    wh = _with_prior(spark, data_dir, warehouse)
    wh.truncate()
    return wh.row_counts()


def day_overwrite_reload(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a batch into a stored raw layer: the batch's days are replaced
    whole, other days stay."""
    wh = open_warehouse(spark, warehouse)
    wh.create_tables()
    wh.replace(RAW_TABLE, tables.prior_events(spark, data_dir))
    reload_days(wh, tables.shop_events(spark, data_dir))
    return wh.table(RAW_TABLE)


def ods_append(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append a batch's accepted rows to a stored raw layer."""
    wh = open_warehouse(spark, warehouse)
    wh.create_tables()
    wh.replace(RAW_TABLE, tables.prior_events(spark, data_dir))
    append_raw(wh, tables.shop_events(spark, data_dir))
    return wh.table(RAW_TABLE)


def downstream_day_refresh(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Day-overwrite the raw layer, then recompute clean, user-day and funnel
    only for the touched days; returns the funnel layer."""
    wh = _with_prior(spark, data_dir, warehouse)
    days = reload_days(wh, tables.shop_events(spark, data_dir))
    refresh_downstream(wh, days)
    return wh.table(FUNNEL_TABLE)


def user_day_upsert(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the batch's user-day totals into the stored user-day layer by key."""
    wh = open_warehouse(spark, warehouse)
    wh.create_tables()
    wh.replace(USER_DAY_TABLE, user_day_layer(clean_layer(tables.prior_events(spark, data_dir))))
    upsert_user_days(wh, user_day_layer(clean_rows(spark, data_dir)))
    return wh.table(USER_DAY_TABLE)


def load_without_redeliveries(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the landing area with files that repeat another one counted once.

    Skipped files are listed in the table ``skipped_redeliveries`` with the file
    that they repeat.  Returns the user-day layer.
    """
    wh = open_warehouse(spark, warehouse)
    lines = tables.landing_lines(spark, data_dir)
    skipped = f"`{wh.database}`.`skipped_redeliveries`"
    repeats = file_redeliveries(lines).where("file_name != first_copy")
    repeats.write.format("parquet").mode("overwrite").saveAsTable(skipped)
    once = lines.join(spark.table(skipped).select("file_name"), "file_name", "left_anti")
    load_batch(wh, staging_records(once))
    return wh.table(USER_DAY_TABLE)


def user_erasure(
    spark: SparkSession, data_dir: str, user_ids: list[int] | None = None, warehouse: Warehouse | None = None
) -> DataFrame:
    """Erase users from every stored layer and return the funnel that remains.
    Without ``user_ids``, the user with the most rows goes, as a crawler would."""
    wh = _with_prior(spark, data_dir, warehouse)
    if user_ids is None:
        rows = wh.table(RAW_TABLE).groupBy("user_id").count()
        user_ids = [r.user_id for r in rows.orderBy(F.desc("count"), "user_id").limit(1).collect()]
    erase_users(wh, user_ids)
    return wh.table(FUNNEL_TABLE)


def load_rollback(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load a faulty batch into all layers, undo it, and report per day the raw
    rows before, after the load and after the undo, and whether every layer holds
    the same rows as before."""
    wh = _with_prior(spark, data_dir, warehouse)
    folder, before = new_run_folder(spark, "before-load"), {}
    for table in PARTITIONED:
        wh.table(table).write.parquet(f"{folder}/{table}")
        before[table] = spark.read.schema(LAYER_TABLES[table]).parquet(f"{folder}/{table}")
    with wh.named_load("faulty"):
        refresh_downstream(wh, reload_days(wh, tables.shop_events(spark, data_dir)))
    wh.table(RAW_TABLE).groupBy("dt").count().write.parquet(f"{folder}/loaded")
    wh.undo("faulty")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("dt", *[(F.col("n") if c == name else F.lit(0)).cast("long").alias(c) for c in SIDES])

    loaded = spark.read.schema("dt string, count long").parquet(f"{folder}/loaded").withColumnRenamed("count", "n")
    parts = [side(loaded, "rows_loaded")]
    for table in PARTITIONED:
        days = parity_by_day(count_copies(before[table], wh.table(table)))
        parts.append(side(days.withColumn("n", F.col("only_old") + F.col("only_new")), "differing"))
        if table == RAW_TABLE:
            parts.append(side(days.withColumn("n", F.col("old_rows")), "rows_before"))
            parts.append(side(days.withColumn("n", F.col("new_rows")), "rows_restored"))
    totals = reduce(DataFrame.unionByName, parts).groupBy("dt").agg(*[F.sum(c).alias(c) for c in SIDES])
    return totals.select("dt", *SIDES[:3], (F.col("differing") == 0).alias("restored"))


def compacted_raw_layer(wh: Warehouse, target_mb: float = 128) -> DataFrame:
    """Merge the small files of a warehouse's raw layer; per day, its rows, and
    its data files before and after."""
    report = f"{wh.root}/compactions/{uuid.uuid4().hex[:12]}"
    files_by_day(wh.table(RAW_TABLE)).write.parquet(report)
    compact_days(wh, RAW_TABLE, target_mb)
    before = wh.spark.read.schema("dt string, files long").parquet(report).select(F.col("dt").alias("day"), "files")
    after = files_by_day(wh.table(RAW_TABLE)).withColumnRenamed("files", "files_after")
    joined = after.join(before, F.col("dt").eqNullSafe(F.col("day")))
    return joined.select("dt", "rows", F.col("files").alias("files_before"), "files_after")


def external_raw_scan(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store the raw layer as day folders, declare a table over them, discover
    the partitions, and count rows per day."""
    root = open_warehouse(spark, warehouse).root
    path = f"{root}/external_raw"
    layouts.write_parquet_days(tables.prior_events(spark, data_dir), path)
    db = f"shoplake_ext_{uuid.uuid4().hex[:10]}"
    layouts.create_database(spark, db, f"{root}/catalog")
    table = layouts.register_external_days(spark, db, "raw_days", path)
    return table.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"))


def orc_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean layer as day-partitioned Snappy ORC, read back by schema."""
    path = new_run_folder(spark, "dwd-orc")
    layouts.write_orc_days(clean_rows(spark, data_dir), path, compression="snappy")
    return layouts.read_orc_days(spark, path, CLEAN)


def dwd_bucketed_write(spark: SparkSession, data_dir: str, buckets: int = layouts.DEFAULT_BUCKETS) -> DataFrame:
    """The clean layer stored per day in ``buckets`` buckets on user_id."""
    path = new_run_folder(spark, "dwd-bucketed")
    db = f"shoplake_bkt_{uuid.uuid4().hex[:10]}"
    layouts.create_database(spark, db, f"{path}/catalog")
    layouts.write_bucketed_days(clean_rows(spark, data_dir), db, "dwd_events_bucketed", f"{path}/dwd", buckets)
    return spark.table(f"{db}.dwd_events_bucketed").select(CLEAN.fieldNames())


def bucketed_user_join(
    spark: SparkSession, data_dir: str, buckets: int = layouts.DEFAULT_BUCKETS, task_rows: int = 200_000
) -> DataFrame:
    """Events joined with user-day totals, both stored in the same user_id
    buckets per day, so the join reads matching buckets with no exchange.

    A task joins a bucket of as many days as hold about ``task_rows`` events, one
    day at least."""
    root = new_run_folder(spark, "bucketed-join")
    db = f"shoplake_bkt_{uuid.uuid4().hex[:10]}"
    layouts.create_database(spark, db, f"{root}/catalog")
    layouts.write_bucketed_days(clean_rows(spark, data_dir), db, "dwd_events_bucketed", f"{root}/dwd", buckets)
    # Read as plain files: from the buckets, one task would add up a bucket of all days.
    clean = layouts.read_parquet_days(spark, f"{root}/dwd", CLEAN)
    layouts.write_bucketed_days(user_day_layer(clean), db, "dws_user_bucketed", f"{root}/dws", buckets)
    session = session_for_buckets(spark)
    return events_with_user_day_on_buckets(
        session.table(f"{db}.dwd_events_bucketed"),
        session.table(f"{db}.dws_user_bucketed").select(USER_DAY.fieldNames()),
        layouts.day_spans(clean, task_rows * buckets),
    )


def dwd_cluster_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean layer rewritten in user_id order within each day."""
    path = new_run_folder(spark, "dwd-clustered")
    layouts.write_clustered_days(clean_rows(spark, data_dir), path)
    return layouts.read_parquet_days(spark, path, CLEAN)


def day_partition_scan(spark: SparkSession, data_dir: str, day: str = "2025-10-01") -> DataFrame:
    """Store the clean layer by day, then read one day: only that day's
    folder is listed and scanned (a partition filter)."""
    path = new_run_folder(spark, "dwd-days")
    layouts.write_parquet_days(clean_rows(spark, data_dir), path)
    return layouts.read_parquet_days(spark, path, CLEAN).where(F.col("dt") == F.lit(day))


# -- reference SQL ---------------------------------------------------------------------

PRIOR_CTES = r"""
prior_clean AS (
    SELECT CASE WHEN regexp_matches(regexp_replace(event_time, ' UTC$', ''),
                                    '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN TRY_CAST(regexp_replace(event_time, ' UTC$', '') AS TIMESTAMP) END AS event_ts,
           event_type, user_id, price, dt
    FROM prior_events WHERE event_type <> 'purchase' OR price > 0
),
prior_user_day AS (
    SELECT user_id,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS INTEGER) AS view_cnt,
           CAST(count(*) FILTER (WHERE event_type = 'cart') AS INTEGER) AS cart_cnt,
           CAST(count(*) FILTER (WHERE event_type = 'purchase') AS INTEGER) AS purchase_cnt,
           CAST(coalesce(sum(CASE WHEN event_type = 'purchase'
                                  THEN CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 6)) END), 0) AS DOUBLE)
               AS purchase_amt,
           dt
    FROM prior_clean GROUP BY user_id, dt
)
"""

DAY_OVERWRITE_RELOAD_SQL = with_layers(
    """
SELECT * FROM raw
UNION ALL
SELECT * FROM prior_events WHERE dt NOT IN (SELECT DISTINCT dt FROM raw)
"""
)

ODS_APPEND_SQL = with_layers("SELECT * FROM raw UNION ALL SELECT * FROM prior_events")

USER_DAY_UPSERT_SQL = with_layers(
    f"""
, {PRIOR_CTES.strip()}
SELECT * FROM user_day
UNION ALL
SELECT p.* FROM prior_user_day p ANTI JOIN user_day b ON p.user_id = b.user_id AND p.dt = b.dt
""".lstrip()
)

DOWNSTREAM_DAY_REFRESH_SQL = with_layers(
    f"""
, merged AS (
    SELECT * FROM raw
    UNION ALL SELECT * FROM prior_events WHERE dt NOT IN (SELECT DISTINCT dt FROM raw)
),
m_clean AS (
    SELECT event_type, user_id, dt FROM merged WHERE event_type <> 'purchase' OR price > 0
),
f AS (
    SELECT dt,
           count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS view_users,
           count(DISTINCT CASE WHEN event_type = 'cart' THEN user_id END) AS cart_users,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchase_users
    FROM m_clean GROUP BY dt
)
SELECT view_users, cart_users, purchase_users,
       {ratio_sql('cart_users', 'view_users', 4)} AS view_to_cart_rate,
       {ratio_sql('purchase_users', 'cart_users', 4)} AS cart_to_purchase_rate, dt
FROM f
""".lstrip()
)

WAREHOUSE_FULL_REFRESH_SQL = with_layers(
    """
SELECT r.dt, r.n AS ods_rows, coalesce(c.n, 0) AS dwd_rows, coalesce(u.n, 0) AS dws_rows
FROM (SELECT dt, count(*) AS n FROM raw GROUP BY dt) r
LEFT JOIN (SELECT dt, count(*) AS n FROM clean GROUP BY dt) c USING (dt)
LEFT JOIN (SELECT dt, count(*) AS n FROM user_day GROUP BY dt) u USING (dt)
"""
)

LOAD_ROLLBACK_SQL = with_layers(
    """
SELECT dt, coalesce(p.n, 0) AS rows_before, coalesce(r.n, p.n) AS rows_loaded, coalesce(p.n, 0) AS rows_restored,
       true AS restored
FROM (SELECT nullif(dt, '') AS dt, count(*) AS n FROM prior_events GROUP BY 1) p
FULL JOIN (SELECT nullif(dt, '') AS dt, count(*) AS n FROM raw GROUP BY 1) r USING (dt)
"""
)

EXTERNAL_RAW_SCAN_SQL = "SELECT nullif(dt, '') AS dt, count(*) AS rows FROM prior_events GROUP BY 1"

WAREHOUSE_RESET_SQL = """
SELECT * FROM (VALUES ('ods_events_staging', 0), ('ods_events_raw', 0), ('dwd_events_clean', 0),
                      ('dws_user_behavior', 0), ('ads_funnel_daily', 0)) t(table_name, rows)
"""

CLEAN_DAY_SQL = with_layers("SELECT * FROM clean WHERE dt = '2025-10-01'")

USER_ERASURE_SQL = with_layers(
    f"""
, {PRIOR_CTES.strip().replace("prior_events", "remaining")}
SELECT view_users, cart_users, purchase_users,
       {ratio_sql('cart_users', 'view_users', 4)} AS view_to_cart_rate,
       {ratio_sql('purchase_users', 'cart_users', 4)} AS cart_to_purchase_rate, dt
FROM (
    SELECT dt, count(*) FILTER (WHERE view_cnt > 0) AS view_users, count(*) FILTER (WHERE cart_cnt > 0) AS cart_users,
           count(*) FILTER (WHERE purchase_cnt > 0) AS purchase_users
    FROM prior_user_day GROUP BY dt
) f
""",
    staged=f"""remaining AS (
    SELECT * FROM prior_events
    WHERE user_id <> (SELECT user_id FROM prior_events GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
),
{STAGED_FROM_SHOP_EVENTS}""",
)

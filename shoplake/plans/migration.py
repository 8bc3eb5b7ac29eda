"""Jobs that move the warehouse to new tables and prove that nothing changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.layers import raw_layer
from shoplake.operators.parity import count_copies, parity_by_day, unpaired
from shoplake.plans.landing import CSV_SCAN_STRINGS_SQL, STAGED_FROM_LANDING
from shoplake.plans.layers import open_warehouse
from shoplake.plans.sql import with_layers
from shoplake.schemas import DECIMAL_FIELDS, INTEGER_FIELDS, RAW
from shoplake.sources import tables
from shoplake.sources.landing import staging_records, text_records
from shoplake.warehouse import layouts
from shoplake.warehouse.catalog import RAW_TABLE, Warehouse, new_run_folder

NUMBER = r"^[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)$"


class MigrationDiffers(RuntimeError):
    """Raised when a copied table does not equal its source."""


def copy_raw_layer(wh: Warehouse, source: DataFrame) -> DataFrame:
    """Copy stored raw rows into the warehouse's raw table and compare both by
    day; the source is only read.  Copying again replaces the same days."""
    wh.create_tables()
    wh.replace(RAW_TABLE, source)
    days = parity_by_day(count_copies(source, wh.table(RAW_TABLE))).select(
        "dt",
        F.col("old_rows").alias("source_rows"),
        F.col("new_rows").alias("target_rows"),
        F.col("only_old").alias("missing_rows"),
        F.col("only_new").alias("extra_rows"),
        ((F.col("only_old") == 0) & (F.col("only_new") == 0)).alias("identical"),
    )
    report = f"`{wh.database}`.`raw_layer_copy_check`"
    days.write.format("parquet").mode("overwrite").saveAsTable(report)
    differing = wh.spark.table(report).where("not identical").count()
    if differing:
        raise MigrationDiffers(f"{differing} days differ, see {report}")
    return wh.spark.table(report)


def raw_layer_migration(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Move a raw layer of ORC day folders into a Parquet table; per day, whether
    both hold the same rows."""
    old = new_run_folder(spark, "raw-orc")
    layouts.write_orc_days(tables.prior_events(spark, data_dir), old)
    return copy_raw_layer(open_warehouse(spark, warehouse), layouts.read_orc_days(spark, old, RAW))


def _number(name: str) -> Column:
    """Text as a number the lenient way: integers lose their fraction, and text
    that is no number becomes NULL."""
    text = F.when(F.col(name).rlike(NUMBER), F.col(name))
    if name in DECIMAL_FIELDS:
        return text.try_cast("double").alias(name)
    return F.regexp_extract(text, "^[+-]?[0-9]*", 0).try_cast("bigint").alias(name)


def lenient_records(lines: DataFrame) -> DataFrame:
    """Every data line as a staging row, also those with a wrong number of fields
    or bad numbers, as a load without checks keeps them."""
    rows = text_records(lines)
    return rows.select([_number(c) if c in INTEGER_FIELDS + DECIMAL_FIELDS else F.col(c) for c in rows.columns])


def migration_parity_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the landing lines without checks and with them, and compare both raw
    layers by day.  Rows without a partner are kept in the table
    ``raw_layer_differences`` with their side and number of copies."""
    wh = open_warehouse(spark, warehouse)
    lines = tables.landing_lines(spark, data_dir)
    copies = count_copies(raw_layer(lenient_records(lines)), raw_layer(staging_records(lines)))
    folder = new_run_folder(spark, "parity")  # both loads are parsed once, for the rows and for the days
    copies.write.parquet(folder)
    copies = spark.read.schema(copies.schema).parquet(folder)
    differences = f"`{wh.database}`.`raw_layer_differences`"
    unpaired(copies).write.format("parquet").mode("overwrite").saveAsTable(differences)
    return parity_by_day(copies)


# -- reference SQL ------------------------------------------------------------------

RAW_LAYER_MIGRATION_SQL = """
SELECT nullif(dt, '') AS dt, count(*) AS source_rows, count(*) AS target_rows, 0 AS missing_rows, 0 AS extra_rows,
       true AS identical
FROM prior_events GROUP BY ALL
"""


def _number_sql(name: str) -> str:
    return f"""CASE WHEN regexp_full_match({name}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(regexp_extract({name}, '^[+-]?[0-9]*') AS BIGINT) END AS {name}"""


MIGRATION_PARITY_SQL = with_layers(
    f"""
, scanned AS ({CSV_SCAN_STRINGS_SQL}),
lenient AS (
    SELECT event_time, event_type, {_number_sql('product_id')}, {_number_sql('category_id')}, category_code, brand,
           TRY_CAST(price AS DOUBLE) AS price, {_number_sql('user_id')}, user_session, substr(event_time, 1, 10) AS dt
    FROM scanned
),
old_raw AS (
    SELECT * FROM lenient
    WHERE event_time IS NOT NULL AND event_time <> 'event_time'
      AND event_type IN ('view', 'cart', 'purchase') AND user_id > 100000
),
counted AS (
    SELECT dt, 'old' AS side FROM old_raw
    UNION ALL SELECT dt, 'new' FROM raw
    UNION ALL SELECT dt, 'common' FROM (SELECT * FROM old_raw INTERSECT ALL SELECT * FROM raw) c
    UNION ALL SELECT dt, 'only_old' FROM (SELECT * FROM old_raw EXCEPT ALL SELECT * FROM raw) o
    UNION ALL SELECT dt, 'only_new' FROM (SELECT * FROM raw EXCEPT ALL SELECT * FROM old_raw) n
)
SELECT dt, count(*) FILTER (WHERE side = 'old') AS old_rows, count(*) FILTER (WHERE side = 'new') AS new_rows,
       count(*) FILTER (WHERE side = 'common') AS common_rows, count(*) FILTER (WHERE side = 'only_old') AS only_old,
       count(*) FILTER (WHERE side = 'only_new') AS only_new
FROM counted GROUP BY dt
""",
    staged=STAGED_FROM_LANDING,
)

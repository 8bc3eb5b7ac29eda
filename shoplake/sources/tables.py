"""Reading the input tables of a data folder.

A data folder holds one Parquet data set per table, ``<folder>/<name>.parquet``.
Only the columns and rows a query uses are read: filters and projections reach
the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import RAW, STAGING


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed staging log (nine columns)."""
    return read_table(spark, data_dir, "shop_events").select(STAGING.fieldNames())


def prior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A raw layer loaded earlier (nine columns plus ``dt``)."""
    return read_table(spark, data_dir, "prior_events").select(RAW.fieldNames())


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of the landing files: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "landing_lines").select("file_name", "line_no", "line")


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quality_expectations")

"""Intermediate tables of one run, stored in the session's shared folder.

Writing a table cuts lineage: after the loss of an executor, later stages read
the stored files again instead of recomputing the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplake.warehouse.catalog import new_run_folder


class Scratch:
    """A folder of Parquet tables: a fresh one under the shared folder, or ``root``."""

    def __init__(self, spark: SparkSession, prefix: str, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_folder(spark, prefix)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, name: str, df: DataFrame, mode: str = "error") -> DataFrame:
        """Write ``df`` and return the stored table."""
        df.write.mode(mode).parquet(self.path(name))
        return self.read(name, df.schema)

    def complete(self, name: str) -> bool:
        """Whether a table was written to its end."""
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_SUCCESS")
        return mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(mark)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def make(self, name: str) -> None:
        """Create the folder of a table, which stays empty if nothing is written."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).mkdirs(folder)

    def size(self, name: str) -> int:
        """Bytes of a stored table."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and no longer needs."""
        for name in names:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

"""The warehouse: five catalog tables in one database at a chosen location.

Tables are managed tables of a database created at ``root``, so they can be
truncated, and their files live in the shared storage the caller names (never
a machine-local temporary folder).

A load never writes into folders that readers use.  It writes the new days into
a folder of its own, and then points the table's partitions at them.  A reader
finds a day's old rows or its new ones, also when a load is stopped midway, and
the files of earlier versions stay, so that a load can be undone.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import LAYER_TABLES

STAGING_TABLE = "ods_events_staging"
RAW_TABLE = "ods_events_raw"
CLEAN_TABLE = "dwd_events_clean"
USER_DAY_TABLE = "dws_user_behavior"
FUNNEL_TABLE = "ads_funnel_daily"

PARTITIONED = (RAW_TABLE, CLEAN_TABLE, USER_DAY_TABLE, FUNNEL_TABLE)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Jobs cut lineage and store layers there, so it must be storage every
    executor can reach.  A session that names none gets a folder inside its
    warehouse, which executors share as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _day_of(partition: str) -> str | None:
    """The day of a partition folder named ``dt=<day>``."""
    name = partition.removeprefix("dt=")
    return None if name == NO_DAY else unquote(name)


def _partition_sql(partition: str) -> str:
    day = _day_of(partition)
    return f"PARTITION (dt = {'null' if day is None else _literal(day)})"


def _ddl_type(dt: T.DataType) -> str:
    return dt.simpleString()


@dataclass
class Warehouse:
    """The five warehouse tables in database ``database`` stored under ``root``.

    ``fmt`` is the file format of the layers (``parquet`` or ``orc``);
    ``compression`` is passed to the writer when set.  With
    ``clean_buckets``, the clean layer is also bucketed on ``user_id`` inside
    each day: writes keep at most that many files per day, and user-level
    aggregations and joins over it read bucket by bucket with no shuffle.
    """

    spark: SparkSession
    root: str
    database: str = field(default_factory=lambda: f"shoplake_{uuid.uuid4().hex[:10]}")
    fmt: str = "parquet"
    compression: str | None = None
    clean_buckets: int | None = None
    load_name: str = "load"

    def __post_init__(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    # -- table management -------------------------------------------------
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def create_tables(self, tables: tuple[str, ...] | None = None) -> None:
        """Declare the typed tables if absent; existing rows are kept."""
        for table in tables or tuple(LAYER_TABLES):
            schema = LAYER_TABLES[table]
            cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
            options = f"OPTIONS ('compression' = '{self.compression}')" if self.compression else ""
            partitioned = "PARTITIONED BY (dt)" if table in PARTITIONED else ""
            bucketed = ""
            if table == CLEAN_TABLE and self.clean_buckets:
                bucketed = f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {self.clean_buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING {self.fmt} "
                f"{options} {partitioned} {bucketed}"
            )

    def truncate(self, tables: tuple[str, ...] | None = None) -> list[str]:
        """Empty each listed table that exists, keeping its definition.

        Returns the tables that were emptied; missing ones are skipped.
        """
        done = []
        for table in tables or tuple(LAYER_TABLES):
            if self.exists(table):
                self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")
                self.spark.catalog.refreshTable(f"{self.database}.{table}")
                done.append(table)
        return done

    def table(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def row_counts(self) -> DataFrame:
        """One row per existing table: its name and row count."""
        parts = [
            self.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
            for t in LAYER_TABLES
            if self.exists(t)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- writes -------------------------------------------------------------
    def _ordered(self, df: DataFrame, table: str) -> DataFrame:
        ordered = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LAYER_TABLES[table].fields])
        if table == CLEAN_TABLE and self.clean_buckets:
            # One task per day-bucket, so each day has at most clean_buckets files.
            bucket = F.pmod(F.hash(F.col("user_id")), F.lit(self.clean_buckets))
            ordered = ordered.repartition(F.col("dt"), bucket)
        elif table == USER_DAY_TABLE:
            # It comes from a shuffle by user: without this, every task would
            # write a file for every day.  Large days still get several tasks.
            ordered = ordered.hint("rebalance", F.col("dt"))
        return ordered

    def _versions(self, table: str) -> str:
        return f"{self.root}/versions/{table}"

    def _files(self, path: str):
        """The storage that holds ``path``, and the path for it."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark._jsc.hadoopConfiguration()), at

    def _make(self, path: str) -> None:
        files, at = self._files(path)
        files.mkdirs(at)

    def _folders(self, path: str) -> list[str]:
        files, at = self._files(path)
        return sorted(f.getPath().getName() for f in files.listStatus(at) if f.isDirectory()) if files.exists(at) else []

    def _partitions(self, table: str) -> list[str]:
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()]

    def _point(self, table: str, folders: dict[str, str]) -> None:
        """Let each partition (``dt=<day>``) show the files of a folder.  Each
        partition changes in one step."""
        known = set(self._partitions(table))
        new = [p for p in folders if p not in known]
        for i in range(0, len(new), 1000):
            added = " ".join(f"{_partition_sql(p)} LOCATION {_literal(folders[p])}" for p in new[i : i + 1000])
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {added}")
        for p in known.intersection(folders):
            place = _literal(folders[p])
            self.spark.sql(f"ALTER TABLE {self.name(table)} {_partition_sql(p)} SET LOCATION {place}")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def replace(
        self,
        table: str,
        df: DataFrame,
        days: Sequence[str | None] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> list[str | None]:
        """Overwrite: the whole table if unpartitioned, else only the days present
        in ``df``; returns these.  Those of ``days`` that ``df`` has no rows for
        are emptied.  ``df`` is evaluated once, and may read the table itself.
        ``check`` is called with the new days before readers see them, and stops
        the replacement by raising an error."""
        folder = f"{self._versions(table)}/{time.time_ns():020d}-{self.load_name}-{uuid.uuid4().hex[:8]}"
        writer = self._ordered(df, table).write.format(self.fmt)
        if self.compression:
            writer = writer.option("compression", self.compression)
        if table not in PARTITIONED:
            writer.save(folder)
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION {_literal(folder)}")
            self.spark.catalog.refreshTable(f"{self.database}.{table}")
            return []
        if table == CLEAN_TABLE and self.clean_buckets:
            writer = writer.bucketBy(self.clean_buckets, "user_id").sortBy("user_id")
        # A table over the new folder tells which days were written.
        written = f"{table}_{uuid.uuid4().hex[:8]}"
        writer.partitionBy("dt").option("path", folder).saveAsTable(f"{self.database}.{written}")
        if check:
            check(self.table(written))
        partitions = self._partitions(written)
        self.spark.sql(f"DROP TABLE {self.name(written)}")  # its files stay
        filled = [_day_of(p) for p in partitions]
        missing = {day or None for day in days}.difference(filled)
        if missing:
            partitions += [p for p in self._partitions(table) if _day_of(p) in missing]
            for p in partitions[len(filled) :]:
                self._make(f"{folder}/{p}")
        self._make(f"{folder}/_applied")
        self._point(table, {p: f"{folder}/{p}" for p in partitions})
        return filled

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to their day partitions; no partition is rewritten."""
        self._ordered(df, table).write.insertInto(f"{self.database}.{table}", overwrite=False)

    @contextmanager
    def named_load(self, name: str) -> Iterator[None]:
        """Everything replaced inside counts as the load ``name``, for :meth:`undo`."""
        if not re.fullmatch(r"[A-Za-z0-9_]+", name):
            raise ValueError("a load's name may only have letters, digits and _")
        before, self.load_name = self.load_name, name
        try:
            yield
        finally:
            self.load_name = before

    def undo(self, name: str) -> None:
        """Bring back what the days that a load replaced held without it.

        Each day shows its latest version that was not undone.  Rows appended
        to the load's days after it go with them.  Undoing again changes
        nothing, and finishes an undo that was stopped.
        """
        for table in PARTITIONED:
            root = self._versions(table)
            versions = {v: self._folders(f"{root}/{v}") for v in self._folders(root)}
            touched = {p for v, parts in versions.items() if v.split("-")[1] == name for p in parts if p.startswith("dt=")}
            for v, parts in versions.items():
                if v.split("-")[1] == name and "_applied" in parts:
                    self._make(f"{root}/{v}/_undone")
                    parts.append("_undone")
            # Days that were only ever appended to lie in the table's own folder.
            shown = {p: f"{self.root}/{table}/{p}" for p in touched}
            for v, parts in versions.items():
                if "_applied" in parts and "_undone" not in parts:
                    shown |= {p: f"{root}/{v}/{p}" for p in touched.intersection(parts)}
            if shown:
                self._point(table, shown)

    def days(self, table: str, days: Sequence[str | None]) -> DataFrame:
        """Rows of the listed days, where None or '' stands for rows without one;
        a partition filter, so only those day folders are read."""
        chosen = F.col("dt").isin([day for day in days if day])
        return self.table(table).where(chosen if all(days) else chosen | F.col("dt").isNull())


def batch_days(df: DataFrame) -> list[str | None]:
    """The distinct ``dt`` values of a batch, None for rows without a day.

    One small aggregation; the result is bounded by the number of calendar
    days in the batch, not by its size.
    """
    return sorted({r[0] or None for r in df.select("dt").distinct().collect()}, key=lambda day: day or "")

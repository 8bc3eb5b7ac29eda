"""Merging the many small files that frequent loads leave in a layer's days."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.parity import count_copies
from shoplake.warehouse.catalog import Warehouse


class CompactionDiffers(RuntimeError):
    """Raised when rewritten files do not hold the rows of the old ones; the old
    ones then stay in use."""


def files_by_day(layer: DataFrame) -> DataFrame:
    """Per ``dt`` of a stored layer: its rows, data files and their bytes.  Only
    the files' row counts are read, no column of theirs."""
    files = layer.groupBy("dt", F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")
    )
    return files.groupBy("dt").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")
    )


def compact_days(wh: Warehouse, table: str, target_mb: float = 128) -> list[str | None]:
    """Rewrite every day of a layer that has more files than it needs at
    ``target_mb`` megabytes each, into exactly that many; returns these days.

    The new files are compared with the old ones, row by row and copy by copy,
    before readers are pointed at them.  Each file is written by one task.  After
    a stop, running it again does what is left.
    """
    plan, slots = [], 0
    for day in files_by_day(wh.table(table)).collect():  # bounded by the calendar
        needed = max(1, math.ceil(day["bytes"] / (target_mb * 2**20)))
        if day["files"] > needed:
            plan.append((day["dt"] or "", slots, needed))
            slots += needed
    if not plan:
        return []
    days = [day or None for day, _, _ in plan]
    places = wh.spark.createDataFrame(plan, "day string, first int, needed int")
    fields = wh.table(table).columns
    placed = (
        wh.days(table, days)
        .withColumn("turn", F.monotonically_increasing_id())
        .join(F.broadcast(places), F.coalesce("dt", F.lit("")) == F.col("day"))
        .select(*fields, (F.col("first") + F.pmod("turn", "needed")).cast("int").alias("slot"))
    )

    def same_rows(written: DataFrame) -> None:
        copies = count_copies(wh.days(table, days).select(fields), written.select(fields))
        if not copies.where("old_rows != new_rows").isEmpty():
            raise CompactionDiffers(table)

    wh.replace(table, placed.repartitionById(slots, F.col("slot")), check=same_rows)
    return days

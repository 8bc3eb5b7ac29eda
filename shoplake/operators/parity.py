"""Comparison of two sets of rows, copy by copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every distinct row with its number of copies on either side (``old_rows``,
    ``new_rows``).  NULLs and NaNs count as equal.  Copies are summed before the
    shuffle."""
    sides = old.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    return sides.groupBy(*old.columns).agg(F.sum("_old").alias("old_rows"), F.sum("_new").alias("new_rows"))


def parity_by_day(copies: DataFrame) -> DataFrame:
    """Per ``dt``: rows of each side, rows that pair up, and rows left over."""
    common = F.least("old_rows", "new_rows")
    return copies.groupBy("dt").agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        F.sum(common).alias("common_rows"),
        F.sum(F.col("old_rows") - common).alias("only_old"),
        F.sum(F.col("new_rows") - common).alias("only_new"),
    )


def unpaired(copies: DataFrame) -> DataFrame:
    """Rows with more copies on one side: that ``side`` and how many more."""
    more = F.col("old_rows") - F.col("new_rows")
    return copies.where(more != 0).select(
        F.when(more > 0, "old").otherwise("new").alias("side"),
        F.abs(more).alias("copies"),
        *[c for c in copies.columns if c not in ("old_rows", "new_rows")],
    )

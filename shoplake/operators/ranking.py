"""Ranks that stay distributed at any data size.

``F.rank().over(Window.orderBy(x))`` without a partition puts every row in one
task.  :func:`rank_by_count` computes the same rank (1 + the number of rows
ordered strictly before) from counts instead:

1. count rows per distinct value (map-side partial aggregation, skew-safe);
2. put values into ordered bands by magnitude and total each band -- a table
   of at most a few hundred rows per partition key;
3. a running sum over the band totals gives each band's offset, and a running
   sum inside each band (a window partitioned by band, holding only that
   band's distinct values) gives the offset within the band;
4. join the per-value rank back to the rows.

The band table is tiny; the per-value table has one row per distinct value.
The final join is a plain equi-join, which adaptive execution turns into a
broadcast when the per-value table is measured small, and splits when a hot
value (for instance every non-buyer at zero) skews it.

Top-N per group uses ``rank() <= n`` over a partitioned window, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.warehouse.catalog import new_run_folder


def magnitude_band(value: Column, per_octave: int = 16) -> Column:
    """A monotone non-decreasing integer band of a number: ``per_octave``
    bands per doubling of the magnitude, mirrored for negative values."""
    a = F.abs(value).cast("double")
    b = F.floor(F.log2(a + F.lit(1.0)) * F.lit(float(per_octave))).cast("long")
    return F.when(value >= 0, b).otherwise(-b - F.lit(1))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    right_renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right_renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(right_renamed, cond, "inner")
    return joined.drop(*[f"__r_{k}" for k in keys])


def rank_by_count(
    df: DataFrame,
    value: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    band: Callable[[Column], Column] = magnitude_band,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows in the same partition whose
    ``value`` comes strictly before (larger when ``descending``).

    Equal values share a rank and the next rank leaves a gap, exactly as
    ``rank()``; NULL values come last.  ``band`` must be non-decreasing in
    ``value``.
    """
    parts = list(partition_by)

    def order(c: Column) -> Column:
        return c.desc_nulls_last() if descending else c.asc_nulls_last()

    counts = df.groupBy(*parts, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_band", band(F.col(value)))
    band_totals = counts.groupBy(*parts, "_band").agg(F.sum("_n").alias("_band_n"))
    before_band = Window.partitionBy(*parts).orderBy(order(F.col("_band"))).rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_totals = band_totals.select(
        *parts, "_band", F.coalesce(F.sum("_band_n").over(before_band), F.lit(0)).alias("_before_band")
    )
    in_band = Window.partitionBy(*parts, "_band").orderBy(order(F.col(value))).rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = counts.select(
        *parts, value, "_band", F.coalesce(F.sum("_n").over(in_band), F.lit(0)).alias("_before_value")
    )
    ranks = _null_safe_join(counts, band_totals, [*parts, "_band"]).select(
        *parts,
        value,
        (F.lit(1) + F.col("_before_band") + F.col("_before_value")).alias(rank_col),
    )
    return _null_safe_join(df, ranks, [*parts, value])


def top_n(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose ``rank()`` within their partition is at most ``n`` (ties at
    the boundary kept).  Planned with a partial per-task limit."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= F.lit(n))


def sequence_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_col: str,
    tie_breakers: Sequence[str],
    seq_col: str = "seq",
) -> DataFrame:
    """Number rows 1..k within each partition in ``order_col`` order (NULLs
    last), then by ``tie_breakers``; identical rows get numbers of their own."""
    order = [F.col(order_col).asc_nulls_last(), *[F.col(c).asc() for c in tie_breakers]]
    return number_rows(df, partition_by, order, seq_col)


def number_rows(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], seq_col: str) -> DataFrame:
    """Number rows 1..k within each partition (or over all rows) in a given order.

    All rows are range-sorted once over as many tasks as needed and stored, so
    neither a busy partition nor a flood of identical rows ends up in one task.
    A row's number is its place in its range, less where its partition starts
    there, plus the partition's rows in earlier ranges.  The rows must come in a
    repeatable order, as a scan of stored files gives them.
    """
    spark, parts = df.sparkSession, list(partition_by)
    # The last key lets a range end between identical rows.
    order = [*[F.col(c).asc() for c in parts], *order_by, F.col("_copy").asc()]
    copies = df.withColumn("_copy", F.monotonically_increasing_id())
    placed = copies.repartitionByRange(*order).sortWithinPartitions(*order).drop("_copy")
    placed = placed.withColumn("_place", F.monotonically_increasing_id())
    path = new_run_folder(spark, "sequence")
    placed.write.parquet(path)
    # The upper bits of a place are the number of its range.
    stored = spark.read.schema(placed.schema).parquet(path).withColumn("_range", F.shiftright("_place", 33))

    earlier = Window.partitionBy(*parts).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy(*parts, "_range")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    seq = F.col("_place") - F.col("_first") + F.col("_before") + 1
    return _null_safe_join(stored, starts, [*parts, "_range"]).select(*df.columns, seq.alias(seq_col))

"""Data-quality reports: rejects, duplicates, late arrivals, redeliveries.

These feed quarantine tables and load dry runs.  Each is a filter or a hash
aggregation; the file comparison hashes whole files into a fingerprint per
file first, so only one small row per file is shuffled to find copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import FUNNEL_EVENTS, HEADER_TIME, USER_FLOOR, as_date, day_of
from shoplake.operators.layers import raw_layer
from shoplake.schemas import EVENT_FIELDS
from shoplake.sources.landing import landing_day

# Reasons a staging row does not reach the clean layer, in test order.
INGEST_REASONS = ("null_time", "header_row", "bad_event_type", "bad_user", "bad_purchase_price")


def ingest_reject_reason(event_types=FUNNEL_EVENTS, user_floor: int = USER_FLOOR):
    t, e, u, p = F.col("event_time"), F.col("event_type"), F.col("user_id"), F.col("price")
    return (
        F.when(t.isNull(), F.lit("null_time"))
        .when(t == F.lit(HEADER_TIME), F.lit("header_row"))
        .when(e.isNull() | ~e.isin(list(event_types)), F.lit("bad_event_type"))
        .when(u.isNull() | (u <= F.lit(user_floor)), F.lit("bad_user"))
        .when((e == F.lit("purchase")) & (p.isNull() | (p <= 0)), F.lit("bad_purchase_price"))
    )


def ingest_rejects(staging: DataFrame) -> DataFrame:
    """Staging rows that do not reach the clean layer, with the first failed rule."""
    return (
        staging.withColumn("reason", ingest_reject_reason())
        .where(F.col("reason").isNotNull())
        .select(*EVENT_FIELDS, "reason")
    )


def layer_reconciliation(staging: DataFrame) -> DataFrame:
    """Per day (first 10 characters of the raw time; NULL for a NULL time):
    staging rows, rows reaching the raw and clean layers, and the rows each
    rule dropped.  One aggregation over the staging log; by construction
    ``staging_rows = clean_rows + all drops`` and
    ``raw_rows = clean_rows + bad_purchase_price``."""
    reason = ingest_reject_reason()
    counts = [F.count_if(reason == F.lit(r)).alias(r) for r in INGEST_REASONS]
    return staging.groupBy(day_of("event_time").alias("dt")).agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_if(reason.isNull() | (reason == F.lit("bad_purchase_price"))).alias("raw_rows"),
        F.count_if(reason.isNull()).alias("clean_rows"),
        *counts,
    )


def duplicate_events(staging: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies.
    NULLs group together, so NULL-equal rows are copies."""
    return (
        staging.groupBy(*EVENT_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def late_arrivals(staged_with_file: DataFrame) -> DataFrame:
    """Records whose event day is before the landing day of their file.

    Input: staged records with the ``file_name`` they came from.
    """
    df = staged_with_file.select(
        landing_day("file_name").alias("landing_day"),
        day_of("event_time").alias("event_day"),
    )
    df = df.withColumn("_ld", as_date("landing_day")).withColumn("_ed", as_date("event_day"))
    df = df.where(F.col("_ed").isNotNull() & F.col("_ld").isNotNull() & (F.col("_ed") < F.col("_ld")))
    return df.groupBy("landing_day", "event_day").agg(
        F.first(F.datediff("_ld", "_ed")).cast("int").alias("days_late"),
        F.count(F.lit(1)).alias("late_rows"),
    )


def overwrite_plan(prior_raw: DataFrame, batch_staging: DataFrame) -> DataFrame:
    """Per day: stored rows, incoming accepted rows and the resulting action."""
    prior = prior_raw.groupBy("dt").agg(F.count(F.lit(1)).alias("prior_rows"))
    batch = raw_layer(batch_staging).groupBy("dt").agg(F.count(F.lit(1)).alias("batch_rows"))
    cond = prior["dt"].eqNullSafe(batch["dt"])
    joined = prior.join(batch, cond, "full").select(
        F.coalesce(prior["dt"], batch["dt"]).alias("dt"),
        F.coalesce("prior_rows", F.lit(0)).cast("long").alias("prior_rows"),
        F.coalesce("batch_rows", F.lit(0)).cast("long").alias("batch_rows"),
    )
    action = (
        F.when((F.col("prior_rows") > 0) & (F.col("batch_rows") > 0), F.lit("replace"))
        .when(F.col("batch_rows") > 0, F.lit("new"))
        .otherwise(F.lit("keep"))
    )
    return joined.withColumn("action", action)


def file_redeliveries(lines: DataFrame) -> DataFrame:
    """Files that repeat another file line for line.

    One aggregation reduces each file to a fingerprint (its line count and two
    hash sums over numbered lines).  Only files that share theirs, a small part,
    are then compared with the first of them line by line; a file that differs
    there is no copy.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"))
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_h2"),
    )
    groups = prints.groupBy("lines", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_members"), F.min("file_name").alias("first_copy")
    ).where(F.col("_members") > 1)
    alike = prints.join(groups, ["lines", "_h1", "_h2"]).select("file_name", "lines", "first_copy")
    return same_as_first(lines, alike)


def same_as_first(lines: DataFrame, alike: DataFrame) -> DataFrame:
    """Those of ``alike`` (``file_name, lines, first_copy``) whose lines equal the
    first copy's, and first copies that at least one other file equals."""
    found = lines.join(alike, "file_name").select("first_copy", "file_name", "line_no", "line")
    first = found.where("file_name = first_copy").select("first_copy", "line_no", F.col("line").alias("first_line"))
    matched = found.join(first, ["first_copy", "line_no"]).where(F.col("line").eqNullSafe(F.col("first_line")))
    counts = matched.groupBy("first_copy", "file_name").agg(F.count(F.lit(1)).alias("matched"))
    same = alike.join(counts, ["first_copy", "file_name"]).where("matched = lines")
    copied = same.where("file_name != first_copy").select("first_copy").distinct()
    return same.join(copied, "first_copy", "left_semi").select("file_name", "lines", "first_copy")

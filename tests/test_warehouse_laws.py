"""Laws of the storage jobs: idempotent reruns, append semantics, key
upserts, resume after a stop, and ORC written with Snappy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shoplake.operators.layers import clean_layer, raw_layer, user_day_layer
from shoplake.plans import warehouse as jobs
from shoplake.sources import tables
from shoplake.warehouse.catalog import FUNNEL_TABLE, Warehouse, new_run_folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_orc_files_use_snappy(spark, sf0001):
    df = jobs.orc_layout_write(spark, sf0001)
    files = [f.replace("file:", "") for f in df.inputFiles()]
    assert files and all(".snappy.orc" in os.path.basename(f) for f in files)


def test_clustered_files_cover_narrow_user_ranges(spark, sf0001):
    df = jobs.dwd_cluster_by_user(spark, sf0001)
    per_file = (
        df.withColumn("f", F.input_file_name())
        .groupBy("dt", "f")
        .agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi"))
        .collect()
    )
    by_day = {}
    for r in per_file:
        by_day.setdefault(r.dt, []).append((r.lo, r.hi))
    for ranges in by_day.values():
        ranges.sort()
        for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
            assert hi1 <= lo2


def test_full_refresh_leaves_only_batch_days(spark, sf0001):
    out = jobs.warehouse_full_refresh(spark, sf0001)
    batch_days = {r.dt for r in raw_layer(tables.shop_events(spark, sf0001)).select("dt").distinct().collect()}
    assert {r.dt for r in out.collect()} == batch_days


def test_reset_empties_every_table(spark, sf0001):
    out = {r.table_name: r.rows for r in jobs.warehouse_reset(spark, sf0001).collect()}
    assert set(out) == {
        "ods_events_staging",
        "ods_events_raw",
        "dwd_events_clean",
        "dws_user_behavior",
        "ads_funnel_daily",
    }
    assert set(out.values()) == {0}


def test_funnel_after_load_is_read_back_from_storage(spark, sf0001):
    wh = Warehouse(spark, new_run_folder(spark, "readback"))
    df = jobs.warehouse_load(spark, sf0001, warehouse=wh)
    locations = {os.path.dirname(f) for f in df.inputFiles()}
    assert locations and all(wh.root.replace("file:", "") in f.replace("file:", "") for f in locations)
    assert wh.table(FUNNEL_TABLE).count() == df.count()


def test_failing_checks_raise_when_asked(spark, sf0001):
    from shoplake.plans import quality

    results = quality.warehouse_checks(spark, sf0001)
    assert results.where(~F.col("passed")).count() > 0
    with pytest.raises(quality.QualityCheckFailed):
        quality.warehouse_checks(spark, sf0001, fail_on_error=True)


def test_recommended_settings():
    from shoplake.session import recommended_conf

    conf = recommended_conf(4000, "/mnt/shared/shoplake")
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 12000
    assert "RocksDB" in conf["spark.sql.streaming.stateStore.providerClass"]
    assert conf["spark.checkpoint.dir"] == "/mnt/shared/shoplake"

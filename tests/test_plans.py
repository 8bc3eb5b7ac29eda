"""Physical-plan properties: pruning, pushdown, no Python in the row path,
no multi-distinct expansion, exchange-free bucketed joins."""

from __future__ import annotations

import pytest

from shoplake.plans import analytics, layers, quality, warehouse
from shoplake.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_scan_reads_one_partition(spark, sf001):
    df = warehouse.day_partition_scan(spark, sf001, day="2025-10-01")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(dt" in plan and "(dt#" in plan and "2025-10-01" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(layers.pv_uv_daily(spark, sf001))
    assert "PushedFilters: [IsNotNull(" in plan
    assert "ReadSchema: struct<event_time:string,event_type:string,user_id:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [
        layers.daily_funnel,
        layers.pv_uv_daily,
        analytics.spending_rank,
        analytics.session_paths,
        analytics.product_dimension,
        analytics.user_event_sequence,
        analytics.category_daily_sales,
    ],
)
def test_no_python_and_no_expand(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Expand" not in plan


def test_bucketed_join_moves_no_rows(spark, sf001):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = warehouse.bucketed_user_join(spark, sf001)
        plan = plan_of(df)
        assert "SortMergeJoin" in plan
        assert "Exchange" not in plan
        assert "SortMergeJoin [user_id" in plan and "dt#" in plan.split("SortMergeJoin")[1].split("Inner")[0]
        assert df.count() == layers.clean_rows(spark, sf001).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_bucketed_join_takes_few_days_at_a_time(spark, sf0001):
    df = warehouse.bucketed_user_join(spark, sf0001, task_rows=1)
    plan = plan_of(df)
    days = layers.clean_rows(spark, sf0001).where("dt IS NOT NULL").select("dt").distinct().count()
    assert plan.count("SortMergeJoin") == days > 1 and "Exchange" not in plan
    assert df.rdd.getNumPartitions() == 8 * days


def test_bucketed_layout_has_at_most_eight_files_per_day(spark, sf001):
    import collections
    import os

    df = warehouse.dwd_bucketed_write(spark, sf001)
    files = df.inputFiles()
    per_day = collections.Counter(os.path.basename(os.path.dirname(f)) for f in files)
    assert per_day and max(per_day.values()) <= 8


def test_spending_rank_reads_one_partition(spark, sf0001):
    plan = plan_of(analytics.spending_rank(spark, sf0001, day="2025-10-02"))
    assert "PartitionFilters: [isnotnull(dt" in plan and "2025-10-02" in plan and "shop_events" not in plan


def test_warehouse_metrics_scan_the_log_once(spark, sf0001):
    metrics = quality.metrics_from_log(tables.shop_events(spark, sf0001))
    assert plan_of(metrics).count("FileScan") == 1


def test_top_n_uses_a_group_limit(spark, sf001):
    plan = plan_of(analytics.spending_rank_top_n(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_product_dimension_reads_the_log_once(spark, sf001):
    plan = plan_of(analytics.product_dimension(spark, sf001))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_a_crawlers_day_is_split_in_the_join_with_its_totals(spark, sf001, monkeypatch):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    old = {k: spark.conf.get(k, None) for k in low}
    clean_rows = analytics.clean_rows
    # Several map tasks, as a large log has.
    monkeypatch.setattr(analytics, "clean_rows", lambda *args: clean_rows(*args).repartition(8))
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        df = analytics.events_with_user_day(spark, sf001)
        df.collect()
        assert "skew=true" in plan_of(df)
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_user_days_are_written_in_few_files(spark, sf001, tmp_path):
    import collections
    import os

    from shoplake.warehouse.catalog import USER_DAY_TABLE, Warehouse

    store = Warehouse(spark, str(tmp_path / "store"))
    store.create_tables()
    store.replace(USER_DAY_TABLE, layers.user_day_rows(spark, sf001).repartition(40))
    files = store.table(USER_DAY_TABLE).inputFiles()
    per_day = collections.Counter(os.path.basename(os.path.dirname(f)) for f in files)
    assert per_day and max(per_day.values()) <= 2

"""Day versions: what readers see while a load is stopped, rows without a day,
and undoing a load."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.operators.layers import raw_layer
from shoplake.schemas import LAYER_TABLES, STAGING
from shoplake.warehouse.catalog import (
    RAW_TABLE,
    STAGING_TABLE,
    Warehouse,
    new_run_folder,
)
from shoplake.warehouse.compaction import CompactionDiffers, compact_days, files_by_day

USER, OTHER = 200001, 200002


def events(spark, rows):
    """Made-up staging rows from (time, type, price, user)."""
    full = [(time, kind, 1, 2, "a.b", "brand", price, user, "s") for time, kind, price, user in rows]
    return spark.createDataFrame(full, STAGING)


def batch(spark, price, days=("2025-10-01", "2025-10-02", "odd/day's%", "")):
    times = [f"{day} 10:00:00 UTC" if day.startswith("2025") else day for day in days]
    rows = [(t, kind, price, user) for t in times for kind in ("view", "purchase") for user in (USER, OTHER)]
    return events(spark, rows)


def by_day(df):
    days = {}
    for row in df.collect():
        days.setdefault(row.dt, Counter())[tuple(row)] += 1
    return days


class StoppingSession:
    """A session whose SQL statements fail from the given one on."""

    def __init__(self, spark, left):
        self.spark, self.left = spark, left

    def __getattr__(self, name):
        return getattr(self.spark, name)

    def sql(self, *args, **kwargs):
        self.left -= 1
        if self.left < 0:
            raise RuntimeError("stopped for the test")
        return self.spark.sql(*args, **kwargs)


def run_with_stops(wh, work, check):
    """Run ``work`` with a stop at every statement, then to its end."""
    spark, stops = wh.spark, 0
    while True:
        wh.spark = StoppingSession(spark, stops)
        try:
            return work()
        except RuntimeError as err:
            assert "stopped for the test" in str(err)
            stops += 1
        finally:
            wh.spark = spark
        check()


def test_staging_is_replaced_in_one_step(spark):
    wh = Warehouse(spark, new_run_folder(spark, "staging"))
    wh.create_tables()
    wh.replace(STAGING_TABLE, batch(spark, 1.0))

    def check():
        assert {r.price for r in wh.table(STAGING_TABLE).collect()} == {1.0}

    run_with_stops(wh, lambda: wh.replace(STAGING_TABLE, batch(spark, 2.0)), check)
    assert {r.price for r in wh.table(STAGING_TABLE).collect()} == {2.0}
    assert wh.table(STAGING_TABLE).columns == LAYER_TABLES[STAGING_TABLE].fieldNames()


def test_compaction_writes_as_many_files_as_needed(spark):
    wh = Warehouse(spark, new_run_folder(spark, "compact"))
    wh.create_tables()
    many = raw_layer(batch(spark, 1.0)).crossJoin(spark.range(3000)).drop("id")
    for part in range(3):
        wh.append(RAW_TABLE, many.withColumn("brand", F.uuid()).repartition(2 + part))
    single = raw_layer(batch(spark, 1.0, ["2025-10-20"])).coalesce(1)
    wh.append(RAW_TABLE, single)
    before, files = by_day(wh.table(RAW_TABLE)), {r.dt: r for r in files_by_day(wh.table(RAW_TABLE)).collect()}
    target = files["2025-10-01"].bytes / 2.5 / 2**20

    def check():
        assert by_day(wh.table(RAW_TABLE)) == before

    days = run_with_stops(wh, lambda: compact_days(wh, RAW_TABLE, target), check)
    check()
    after = {r.dt: r.files for r in files_by_day(wh.table(RAW_TABLE)).collect()}
    assert after == dict.fromkeys(files, 3) | {"2025-10-20": 1} and "2025-10-20" not in days
    assert compact_days(wh, RAW_TABLE, target) == []


def test_a_compaction_that_differs_changes_nothing(spark, monkeypatch):
    wh = Warehouse(spark, new_run_folder(spark, "differs"))
    wh.create_tables()
    wh.append(RAW_TABLE, raw_layer(batch(spark, 1.0)).repartition(4))
    before, replace = by_day(wh.table(RAW_TABLE)), Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", lambda wh, table, df, **kw: replace(wh, table, df.where("user_id % 2 = 0"), **kw))
    with pytest.raises(CompactionDiffers):
        compact_days(wh, RAW_TABLE)
    assert by_day(wh.table(RAW_TABLE)) == before

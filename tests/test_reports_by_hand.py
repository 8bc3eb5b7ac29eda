"""Reports over a few made-up events, with results worked out by hand."""

import tempfile

import pytest

from shoplake.plans import analytics, migration, quality, warehouse
from shoplake.schemas import EVENT_FIELDS, RAW, STAGING

ANN, BEN, CLEO = 200001, 200002, 200003

# Time, type, product, brand, price, user, session.
EVENTS = [
    ("2025-10-01 10:00:00 UTC", "view", 1, "Acme", 5.0, ANN, "a"),
    ("2025-10-01 10:01:00 UTC", "view", 2, " acme ", 5.0, ANN, "a"),
    ("2025-10-01 10:02:00 UTC", "view", 3, "Café", 5.0, ANN, "a"),
    ("2025-10-01 10:03:00 UTC", "cart", 1, "Acme", 5.0, ANN, "a"),
    ("2025-10-03 09:00:00 UTC", "purchase", 1, "Acme", 5.0, ANN, "b"),
    ("2025-10-03 09:05:00 UTC", "view", 4, "Later", 5.0, ANN, "b"),
    ("2025-10-01 11:00:00 UTC", "cart", 1, "Acme", 5.0, BEN, "c"),
    ("2025-10-01 11:01:00 UTC", "cart", 1, "Acme", 5.0, BEN, "c"),
    ("2025-10-09 11:00:00 UTC", "view", 1, None, 5.0, BEN, "d"),
    ("2025-10-03 12:00:00 UTC", "purchase", 5, "Other", 2.0, CLEO, "e"),
    ("2025-10-03 12:01:00 UTC", "purchase", 5, "Other", 0.0, CLEO, "e"),
]
LINES = [
    ",".join(EVENT_FIELDS),
    "2025-10-01 10:00:00 UTC,view,1,7,a,x,2.0,200001,s",
    "2025-10-02 10:00:00 UTC,purchase,1,7,a,x,2.0,200001,s",
    "2025-10-02 10:00:00 UTC,view,35.79,7,a,x,2.0,200001,s",  # no valid product id
]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="by-hand-")
    staged = [(t, kind, p, 7, "a.b", brand, price, user, s) for t, kind, p, brand, price, user, s in EVENTS]
    spark.createDataFrame(staged, STAGING).write.parquet(f"{root}/shop_events.parquet")
    prior = [(*row, day) for row, day in zip(staged, ("2025-09-30", "2025-10-01", "2025-10-01"), strict=False)]
    spark.createDataFrame(prior, RAW).write.parquet(f"{root}/prior_events.parquet")
    # The second file repeats the first.
    files = ("landing/2025-10-02/a.csv", "landing/2025-10-04/a_redo.csv")
    lines = [(name, i + 1, line) for name in files for i, line in enumerate(LINES)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{root}/landing_lines.parquet")
    return root


EXPECTED = [
    (
        analytics.rolling_active_users,
        "dt users_1d users_7d users_30d",
        {("2025-10-01", 2, 2, 2), ("2025-10-03", 2, 3, 3), ("2025-10-09", 1, 3, 3)},
    ),
    (analytics.brand_switching, "user_id brands_viewed", {(ANN, 2), (CLEO, 0)}),
    (analytics.cart_abandon_products, "product_id abandon_sessions cart_rows", {(1, 2, 3)}),
    (
        analytics.retention_cohort,
        "cohort_dt day_offset users",
        {("2025-10-01", 0, 2), ("2025-10-01", 2, 1), ("2025-10-01", 8, 1), ("2025-10-03", 0, 1)},
    ),
    (
        quality.overwrite_plan,
        "dt prior_rows batch_rows action",
        {
            ("2025-09-30", 1, 0, "keep"),
            ("2025-10-01", 2, 6, "replace"),
            ("2025-10-03", 0, 4, "new"),
            ("2025-10-09", 0, 1, "new"),
        },
    ),
    (
        quality.late_arrivals_report,
        "landing_day event_day days_late late_rows",
        {("2025-10-02", "2025-10-01", 1, 1), ("2025-10-04", "2025-10-01", 3, 1), ("2025-10-04", "2025-10-02", 2, 1)},
    ),
    (
        migration.migration_parity_report,
        "dt old_rows new_rows common_rows only_old only_new",
        {("2025-10-01", 2, 2, 2, 0, 0), ("2025-10-02", 4, 2, 2, 2, 0)},
    ),
    (
        warehouse.load_without_redeliveries,
        "user_id view_cnt cart_cnt purchase_cnt purchase_amt dt",
        {(ANN, 1, 0, 0, 0.0, "2025-10-01"), (ANN, 0, 0, 1, 2.0, "2025-10-02")},
    ),
    (
        migration.raw_layer_migration,
        "dt source_rows target_rows identical",
        {("2025-09-30", 1, 1, True), ("2025-10-01", 2, 2, True)},
    ),
    (
        warehouse.load_rollback,
        "dt rows_before rows_loaded rows_restored restored",
        {
            ("2025-09-30", 1, 1, 1, True),
            ("2025-10-01", 2, 6, 2, True),
            ("2025-10-03", 0, 4, 0, True),
            ("2025-10-09", 0, 1, 0, True),
        },
    ),
]


@pytest.mark.parametrize("job,columns,rows", EXPECTED, ids=[job.__name__ for job, _, _ in EXPECTED])
def test_report(spark, folder, job, columns, rows):
    got = job(spark, folder).select(columns.split()).collect()
    assert {tuple(r) for r in got} == rows and len(got) == len(rows)

"""Layer rules on small hand-built inputs, including odd rows.

All ids, sessions and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplake.operators import layers, sessions
from shoplake.operators.quality import same_as_first
from shoplake.operators.ranking import rank_by_count
from shoplake.schemas import STAGING

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"

# One day of a made-up garden, toy and book shop: 14 records of five shoppers,
# of which one has no valid user id.
SHOP_DAY = [
    "2025-11-03 08:15:00 UTC,view,70000001,3100000000000000001,garden.tools.saws,oakley,24.90,810000011,m1",
    "2025-11-03 08:16:10 UTC,cart,70000001,3100000000000000001,garden.tools.saws,oakley,24.90,810000011,m1",
    "2025-11-03 09:00:00 UTC,view,70000002,3100000000000000002,toys,bimbo,8.00,810000022,m2",
    "2025-11-03 09:05:00 UTC,view,70000003,3100000000000000002,toys,,9.50,810000022,m2",
    "2025-11-03 10:30:00 UTC,purchase,70000004,3100000000000000003,books.novels,quill,12.25,810000033,m3",
    "2025-11-03 10:31:00 UTC,purchase,70000005,3100000000000000003,books.novels,quill,7.75,810000033,m3",
    "2025-11-03 11:00:00 UTC,view,70000006,3100000000000000004,,,100.00,810000044,m4",
    "2025-11-03 11:01:00 UTC,cart,70000006,3100000000000000004,,,100.00,810000044,m4",
    "2025-11-03 11:02:00 UTC,purchase,70000006,3100000000000000004,,,100.00,810000044,m4",
    "2025-11-03 11:30:00 UTC,view,70000006,3100000000000000004,,,100.00,guest,m8",
    "2025-11-03 12:00:00 UTC,view,70000007,3100000000000000005,garden,fern,3.10,810000055,m5",
    "2025-11-03 12:10:00 UTC,view,70000007,3100000000000000005,garden,fern,3.10,810000055,m5",
    "2025-11-03 13:00:00 UTC,view,70000001,3100000000000000001,garden.tools.saws,oakley,24.90,810000011,m6",
    "2025-11-03 18:00:00 UTC,cart,70000002,3100000000000000002,toys,bimbo,8.00,810000022,m7",
]


def landing(spark, records, file_name="landing/2019-10-01/events_2019-10-01_ld00_000.csv"):
    rows = [(file_name, 1, HEADER)] + [(file_name, i + 2, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def staging(spark, rows):
    return spark.createDataFrame(rows, STAGING)


def ev(time, etype, user, price=10.0, session="s", code=None, product=1):
    return (time, etype, product, 7, code, "b", price, user, session)


# -- one day from files to reports --------------------------------------------------


# -- CSV records -----------------------------------------------------------------------


# -- raw and clean rules -------------------------------------------------------------------


def test_raw_rule_floor_types_and_repeats(spark):
    rows = [
        ev("2025-10-01 00:00:00 UTC", "view", 100000),
        ev("2025-10-01 00:00:00 UTC", "view", 100001),
        ev("2025-10-01 00:00:00 UTC", "view", None),
        ev("2025-10-01 00:00:00 UTC", "remove_from_cart", 100002),
        ev("2025-10-01 00:00:00 UTC", "VIEW", 100002),
        ev("2025-10-01 00:00:00 UTC", " view", 100002),
        ev("2025-10-01 00:00:00 UTC", None, 100002),
        ev(None, "view", 100002),
        ev("event_time", "view", 100002),
        ev("2025-10-01 00:00:09 UTC", "cart", 100003),
        ev("2025-10-01 00:00:09 UTC", "cart", 100003),
        ev("2025-13-41 00:00:00", "view", 100004),
    ]
    raw = layers.raw_layer(staging(spark, rows)).collect()
    assert sorted(r.user_id for r in raw) == [100001, 100003, 100003, 100004]
    assert {r.dt for r in raw} == {"2025-10-01", "2025-13-41"}


def test_price_rule_only_hits_purchases(spark):
    rows = [ev("2025-10-01 00:00:00 UTC", t, 100001, p) for t in ("view", "cart", "purchase") for p in (None, 0.0, -1.0)]
    rows.append(ev("2025-10-01 00:00:00 UTC", "purchase", 100001, 0.01))
    clean = layers.clean_layer(layers.raw_layer(staging(spark, rows))).collect()
    kinds = sorted(r.event_type for r in clean)
    assert kinds == ["cart"] * 3 + ["purchase"] + ["view"] * 3


def test_category_levels_and_times(spark):
    codes = [None, "a", "a.b", "a..c", "a.b.c.d", "a.b.", "Kids.Toys"]
    rows = [ev("2025-10-01 10:11:12 UTC", "view", 100001, code=c) for c in codes]
    rows += [
        ev("2025-10-01T10:11:12", "view", 100001, code="t"),
        ev("2025-13-41 10:11:12 UTC", "view", 100001, code="bad"),
        ev("2025-10-01 10:11 UTC", "view", 100001, code="short"),
    ]
    clean = layers.clean_layer(layers.raw_layer(staging(spark, rows)))
    got = {(r.category_l1, r.category_l2, r.category_l3): r.event_ts for r in clean.collect()}
    ts = dt.datetime(2025, 10, 1, 10, 11, 12)
    assert got[(None, None, None)] == ts
    assert got[("a", None, None)] == ts
    assert got[("a", "b", None)] == ts
    assert got[("a", "", "c")] == ts
    assert got[("a", "b", "c")] == ts
    assert got[("a", "b", "")] == ts
    assert got[("Kids", "Toys", None)] == ts
    assert got[("t", None, None)] == ts
    assert got[("bad", None, None)] is None
    assert got[("short", None, None)] is None


def test_time_parse_ignores_session_zone(spark):
    rows = [ev("2025-03-30 02:30:00 UTC", "view", 100001)]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        r = layers.clean_layer(layers.raw_layer(staging(spark, rows))).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.event_ts == dt.datetime(2025, 3, 30, 2, 30) and r.dt == "2025-03-30"


# -- user-day, funnel, ranks, sessions ----------------------------------------------------


def test_user_day_two_days_and_zero_spend(spark):
    rows = [
        ev("2025-10-01 00:00:00 UTC", "view", 100001),
        ev("2025-10-02 00:00:00 UTC", "purchase", 100001, 10.1),
        ev("2025-10-02 00:00:00 UTC", "purchase", 100001, 20.2),
    ]
    ud = {r.dt: r for r in layers.user_day_layer(layers.staging_to_clean(staging(spark, rows))).collect()}
    assert ud["2025-10-01"].purchase_amt == 0.0
    assert ud["2025-10-02"].purchase_amt == 30.3 and ud["2025-10-02"].purchase_cnt == 2


def test_funnel_zero_denominators_and_rates_above_one(spark):
    rows = [
        ev("2025-10-01 00:00:00 UTC", "purchase", 100001),
        ev("2025-10-02 00:00:00 UTC", "view", 100001),
        ev("2025-10-02 00:00:00 UTC", "cart", 100002),
        ev("2025-10-02 00:00:00 UTC", "cart", 100003),
    ]
    f = {r.dt: r for r in layers.funnel_layer(layers.staging_to_clean(staging(spark, rows))).collect()}
    assert f["2025-10-01"].view_to_cart_rate is None and f["2025-10-01"].cart_to_purchase_rate is None
    assert (f["2025-10-02"].view_to_cart_rate, f["2025-10-02"].cart_to_purchase_rate) == (2.0, 0.0)
    pv = {r.dt for r in layers.pv_uv(layers.staging_to_clean(staging(spark, rows))).collect()}
    assert pv == {"2025-10-02"}


def test_pv_per_uv_rounds_half_up(spark):
    rows = [ev("2025-10-01 00:00:00 UTC", "view", 100001 + i) for i in range(200)]
    rows.append(ev("2025-10-01 00:00:00 UTC", "view", 100001))
    r = layers.pv_uv(layers.staging_to_clean(staging(spark, rows))).collect()[0]
    assert (r.pv, r.uv, r.pv_per_uv) == (201, 200, 1.01)


def test_rank_ties_and_gaps(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 5.0), (4, 0.0)], "user_id bigint, purchase_amt double")
    ranks = {r.user_id: r["rank"] for r in rank_by_count(df, "purchase_amt").collect()}
    assert ranks == {1: 1, 2: 1, 3: 3, 4: 4}


def test_distributed_rank_equals_window_rank(spark):
    vals = [(i, float((i * 7919) % 97) / 4 - 5) for i in range(2000)] + [(5000 + i, 0.0) for i in range(300)]
    df = spark.createDataFrame(vals, "user_id bigint, v double")
    from pyspark.sql import Window

    want = df.withColumn("w", F.rank().over(Window.orderBy(F.desc("v"))))
    got = rank_by_count(df, "v", rank_col="r")
    diff = got.join(want, ["user_id", "v"]).where(F.col("r") != F.col("w")).count()
    assert diff == 0 and got.count() == 2300


def test_session_labels(spark):
    def s(name, *types):
        return [ev(f"2025-10-01 00:00:0{i} UTC", t, 100001, session=name) for i, t in enumerate(types)]

    rows = (
        s("p", "purchase")
        + s("vp", "view", "purchase")
        + s("cp", "cart", "purchase")
        + s("c", "cart")
        + s("pcv", "purchase", "cart", "view")
    )
    rows += [ev("2025-10-01 23:59:59 UTC", "view", 100002, session="x"), ev("2025-10-02 00:00:01 UTC", "view", 100002, session="x")]
    rows += [ev("2025-10-01 00:00:00 UTC", "view", 100003, session="x")]
    paths = {(r.user_id, r.user_session): r for r in sessions.session_paths(layers.staging_to_clean(staging(spark, rows))).collect()}
    labels = {k[1]: v.session_type for k, v in paths.items() if k[0] == 100001}
    assert labels == {"p": "browse_only", "vp": "browse_only", "cp": "browse_only", "c": "cart_abandon", "pcv": "full_path"}
    assert paths[(100002, "x")].event_cnt == 2 and paths[(100003, "x")].event_cnt == 1


def test_sessions_by_pauses(spark):
    rows = [
        ev("2025-10-01 23:50:00 UTC", "view", 100001, session="a"),
        ev("2025-10-02 00:20:00 UTC", "cart", 100001, session="a"),
        ev("2025-10-02 00:50:01 UTC", "view", 100001, session="b"),
        ev("2025-10-02 00:50:01 UTC", "view", 100001, session="b"),
        ev("2025-10-02 00:50:01 UTC", "view", 100001, session="c"),
        ev("2025-10-02 09:00:00 UTC", "view", 100001, session="c"),
        ev("2025-10-02 09:00:00 UTC", "view", 100002, session=None),
    ]
    got = sessions.session_gap_split(layers.staging_to_clean(staging(spark, rows))).collect()
    found = {(r.user_id, r.session_no): (r.event_cnt, r.supplied_sessions, r.matches_supplied) for r in got}
    assert found == {
        (100001, 1): (2, 1, True),
        (100001, 2): (3, 2, False),
        (100001, 3): (1, 1, False),
        (100002, 1): (1, 0, False),
    }


def test_user_event_sequence_laws(spark, sf0001):
    from shoplake.plans.analytics import user_event_sequence

    seq = user_event_sequence(spark, sf0001)
    per_user = seq.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("seq").alias("d"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
    )
    assert per_user.where((F.col("n") != F.col("d")) | (F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
    a, b = seq.alias("a"), seq.alias("b")
    out_of_order = a.join(
        b,
        (F.col("a.user_id") == F.col("b.user_id"))
        & (F.col("a.seq") < F.col("b.seq"))
        & (F.col("b.event_ts").isNotNull())
        & (F.col("a.event_ts").isNull() | (F.col("a.event_ts") > F.col("b.event_ts"))),
    )
    assert out_of_order.count() == 0


# -- reloads -----------------------------------------------------------------------------------


@pytest.fixture
def many_ranges(spark):
    """Small shuffles keep all their partitions, as large ones do."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)


def test_sequence_survives_a_flood_of_identical_rows(spark, many_ranges):
    import datetime as _dt
    from collections import Counter

    from shoplake.operators.ranking import sequence_within

    t0 = _dt.datetime(2025, 10, 1, 10, 0, 0)
    rows = [(1, t0 + _dt.timedelta(seconds=i % 7), "view", i % 3) for i in range(50)]
    rows += [(1, None, "cart", 5)] * 4 + [(1, t0, "view", 0)] * 2500 + [(2, t0, "view", 1)] * 3
    df = spark.createDataFrame(rows, "user_id bigint, event_ts timestamp_ntz, event_type string, product_id bigint")
    out = sequence_within(df, ["user_id"], "event_ts", ["event_type"]).collect()
    assert Counter(tuple(r[:4]) for r in out) == Counter(rows)
    for user in (1, 2):
        mine = sorted((r.seq, r.event_ts) for r in out if r.user_id == user)
        assert [s for s, _ in mine] == list(range(1, len(mine) + 1))
        times = [t for _, t in mine]
        known = [t for t in times if t is not None]
        assert known == sorted(known) and times[: len(known)] == known


def test_sequence_splits_a_crowded_second(spark, many_ranges):
    import datetime as _dt

    from shoplake.operators.ranking import sequence_within

    t0 = _dt.datetime(2025, 10, 1, 10, 0, 0)
    rows = [(1, t0, "view", i % 40) for i in range(120)] + [(1, t0 + _dt.timedelta(seconds=1), "cart", 1)]
    rows += [(1, None, "view", 3)] * 2 + [(1, t0 - _dt.timedelta(seconds=1), "view", 9)]
    df = spark.createDataFrame(rows, "user_id bigint, event_ts timestamp_ntz, event_type string, product_id bigint")
    out = sequence_within(df, ["user_id"], "event_ts", ["event_type"]).collect()
    mine = sorted((r.seq, r.event_ts) for r in out)
    assert [s for s, _ in mine] == list(range(1, len(rows) + 1))
    times = [t for _, t in mine]
    known = [t for t in times if t is not None]
    assert known == sorted(known) and times[: len(known)] == known
    from collections import Counter

    assert Counter(tuple(r[:4]) for r in out) == Counter(rows)


def test_files_with_equal_fingerprints_are_compared_line_by_line(spark):
    # Made-up files: b repeats a; c has other text, and d stands for a group whose first file nothing equals.
    lines = {"a": ["h", "x", "x"], "b": ["h", "x", "x"], "c": ["h", "x", "y"], "d": ["h", "1"], "e": ["h", "2"]}
    rows = [(f, i + 1, line) for f, body in lines.items() for i, line in enumerate(body)]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    alike = spark.createDataFrame(
        [("a", 3, "a"), ("b", 3, "a"), ("c", 3, "a"), ("d", 2, "d"), ("e", 2, "d")],
        "file_name string, lines long, first_copy string",
    )
    assert {tuple(r) for r in same_as_first(table, alike).collect()} == {("a", 3, "a"), ("b", 3, "a")}

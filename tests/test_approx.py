"""Approximate measures stay within their stated error of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shoplake.operators import layers
from shoplake.plans import analytics
from shoplake.plans.layers import pv_uv_daily, user_day_rows


def test_approx_uv_within_two_percent(spark, sf001):
    est = {r.dt: r for r in analytics.approx_uv_daily(spark, sf001).collect()}
    exact = {r.dt: r for r in pv_uv_daily(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for d, e in exact.items():
        assert est[d].pv == e.pv
        assert abs(est[d].uv_est - e.uv) <= 0.02 * e.uv


def test_approx_funnel_within_bounds(spark, sf001):
    from shoplake.plans.layers import daily_funnel

    est = {r.dt: r for r in analytics.approx_funnel_daily(spark, sf001).collect()}
    exact = {r.dt: r for r in daily_funnel(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for d, e in exact.items():
        a = est[d]
        for got, want in [
            (a.view_users_est, e.view_users),
            (a.cart_users_est, e.cart_users),
            (a.purchase_users_est, e.purchase_users),
        ]:
            assert abs(got - want) <= 0.02 * want
        if e.view_users and e.cart_users:
            exact_rate = e.cart_users / e.view_users
            assert abs(a.view_to_cart_rate_est - exact_rate) <= 0.05 * exact_rate


def test_approx_quantiles_near_rank(spark, sf001):
    est = {r.dt: r for r in analytics.approx_spend_quantiles(spark, sf001).collect()}
    amounts = (
        user_day_rows(spark, sf001)
        .where(F.col("purchase_amt") > 0)
        .groupBy("dt")
        .agg(F.sort_array(F.collect_list("purchase_amt")).alias("a"))
        .collect()
    )
    assert len(amounts) == len(est)
    for row in amounts:
        vals = row.a
        n = len(vals)
        e = est[row.dt]
        assert e.buyers == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got in [(0.5, e.p50), (0.9, e.p90), (0.99, e.p99)]:
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(pos - target) <= slack for pos in positions)


def test_layers_law_counts_sum_to_clean_rows(spark, sf001):
    from shoplake.plans.layers import clean_rows

    clean = clean_rows(spark, sf001)
    total = clean.count()
    ud = layers.user_day_layer(clean).agg(F.sum(F.col("view_cnt") + F.col("cart_cnt") + F.col("purchase_cnt"))).first()[0]
    assert ud == total


def test_session_counts_sum_to_clean_rows_and_uv_equals_viewers(spark, sf001):
    from shoplake.operators import sessions
    from shoplake.plans.layers import clean_rows, daily_funnel

    clean = clean_rows(spark, sf001)
    total = clean.count()
    paths = sessions.session_paths(clean)
    assert paths.agg(F.sum("event_cnt")).first()[0] == total
    summary = sessions.session_type_summary(paths)
    assert summary.agg(F.sum("events")).first()[0] == total
    uv = {r.dt: r.uv for r in pv_uv_daily(spark, sf001).collect()}
    viewers = {r.dt: r.view_users for r in daily_funnel(spark, sf001).collect() if r.view_users > 0}
    assert uv == viewers

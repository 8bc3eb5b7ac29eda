"""Reference SQL (DuckDB dialect) for the warehouse layers.

These common table expressions restate the layer rules in plain SQL over the
input tables (``shop_events`` and friends registered as views).  Each query's
reference SQL is built on them and sits beside the query's code; the tests run
both and compare.  Ratios are rounded in integer arithmetic and money is
summed as decimals parsed from each price's shortest text, the same exact
definitions the Spark code uses.
"""

from __future__ import annotations

# raw -> clean -> user-day, as CTEs over a staging-shaped relation ``staged``.
LAYER_CTES = r"""
raw AS (
    SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
           user_session, substr(event_time, 1, 10) AS dt
    FROM staged
    WHERE event_time IS NOT NULL AND event_time <> 'event_time'
      AND event_type IN ('view', 'cart', 'purchase') AND user_id > 100000
),
clean AS (
    SELECT CASE WHEN regexp_matches(regexp_replace(event_time, ' UTC$', ''),
                                    '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN TRY_CAST(regexp_replace(event_time, ' UTC$', '') AS TIMESTAMP) END AS event_ts,
           event_type, product_id, category_id,
           string_split(category_code, '.')[1] AS category_l1,
           string_split(category_code, '.')[2] AS category_l2,
           string_split(category_code, '.')[3] AS category_l3,
           brand, price, user_id, user_session, dt
    FROM raw
    WHERE event_type <> 'purchase' OR price > 0
),
user_day AS (
    SELECT user_id,
           CAST(count(*) FILTER (WHERE event_type = 'view') AS INTEGER) AS view_cnt,
           CAST(count(*) FILTER (WHERE event_type = 'cart') AS INTEGER) AS cart_cnt,
           CAST(count(*) FILTER (WHERE event_type = 'purchase') AS INTEGER) AS purchase_cnt,
           CAST(coalesce(sum(CASE WHEN event_type = 'purchase'
                                  THEN CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 6)) END), 0) AS DOUBLE)
               AS purchase_amt,
           dt
    FROM clean
    GROUP BY user_id, dt
)
"""

STAGED_FROM_SHOP_EVENTS = "staged AS (SELECT * FROM shop_events)"


def with_layers(body: str, staged: str = STAGED_FROM_SHOP_EVENTS) -> str:
    """A full query: the staged relation, the layer CTEs, then ``body``."""
    return f"WITH {staged},\n{LAYER_CTES}\n{body}"


def ratio_sql(n: str, d: str, places: int) -> str:
    """``n / d`` rounded half up to ``places`` decimals in integer arithmetic."""
    k = 10**places
    return f"CAST((2 * ({n}) * {k} + ({d})) // (2 * NULLIF({d}, 0)) AS DOUBLE) / {k}"


def money_sql(price: str) -> str:
    return f"CAST(CAST({price} AS VARCHAR) AS DECIMAL(38, 6))"

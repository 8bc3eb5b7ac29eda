"""Analysis jobs over the layers, computed from the input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The reference SQL beside each job states the same result in DuckDB
over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import approx, joins, sales, sessions, users
from shoplake.operators.layers import raw_layer, user_day_layer
from shoplake.plans.layers import clean_rows, open_warehouse, user_day_rows
from shoplake.plans.sql import money_sql, ratio_sql, with_layers
from shoplake.sources import tables
from shoplake.operators.users import DEFAULT_DAY
from shoplake.warehouse.catalog import USER_DAY_TABLE, Warehouse, new_run_folder


# -- ranks and spenders --------------------------------------------------------


def spending_rank(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, warehouse: Warehouse | None = None
) -> DataFrame:
    """All users of ``day`` ranked by spend.

    Only that day's partition of the stored user-day layer is read.  Without a
    warehouse, the layer is first stored in a new one.
    """
    if warehouse is None:
        warehouse = open_warehouse(spark)
        warehouse.create_tables((USER_DAY_TABLE,))
        warehouse.replace(USER_DAY_TABLE, user_day_rows(spark, data_dir))
    return users.spending_rank(warehouse.days(USER_DAY_TABLE, [day]), day)


def spending_rank_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every day, the users ranked in the top ``n`` by spend (boundary ties kept): the daily best customers."""
    return users.spending_rank_top_n(user_day_rows(spark, data_dir), n)


def top_spender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best user-day by spend across all days (ties to the smaller user, then the earlier day)."""
    return users.top_spender(user_day_rows(spark, data_dir))


def lifetime_spending_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user ranked by total spend over all days, computed without a single-task window."""
    return users.lifetime_spending_rank(clean_rows(spark, data_dir))


def high_volume_users(spark: SparkSession, data_dir: str, min_views: int = 200) -> DataFrame:
    """User-days with more than ``min_views`` views, to spot crawlers and heavy browsers."""
    return users.high_volume_users(user_day_rows(spark, data_dir), min_views)


def user_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's clean events numbered in time order (NULL times last), for path analysis."""
    return users.user_event_sequence(clean_rows(spark, data_dir))


def user_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user over all days: active days, event counts by type, sessions, spend, first and last day."""
    return users.user_lifetime_summary(clean_rows(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the distinct users of that day, of the last 7 and of the last 30 days."""
    return users.rolling_active_users(clean_rows(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who bought on at least two different days, with their buying days, purchases and spend."""
    return users.repeat_buyers(clean_rows(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, active users split into first-time and returning users."""
    return users.new_vs_returning_daily(clean_rows(spark, data_dir))


def retention_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped by their first active day and counted again on each later active day."""
    return users.retention_cohort(clean_rows(spark, data_dir))


# -- sessions --------------------------------------------------------------------


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: event counts by type and the outcome full_path, cart_abandon or browse_only."""
    return sessions.session_paths(clean_rows(spark, data_dir))


def session_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions end in each outcome, with their events and buying sessions."""
    return sessions.session_type_summary(sessions.session_paths(clean_rows(spark, data_dir)))


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: first and last event time, duration in seconds and event count."""
    return sessions.session_duration(clean_rows(spark, data_dir))


def session_time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session with a view and a purchase: seconds from the first view to the first purchase."""
    return sessions.session_time_to_purchase(clean_rows(spark, data_dir))


def cart_abandon_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products most often left in carts: abandoned sessions that carted each product."""
    return sessions.cart_abandon_products(clean_rows(spark, data_dir))


# -- sales and products -------------------------------------------------------------


def category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and top-level category: views, carts, purchases, revenue and buyers."""
    return sales.category_daily_sales(clean_rows(spark, data_dir))


def brand_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and normalised brand: purchases, revenue and buyers."""
    return sales.brand_daily_sales(clean_rows(spark, data_dir))


def product_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day: view, cart and purchase counts and distinct viewers and buyers."""
    return sales.product_daily_funnel(clean_rows(spark, data_dir))


def top_products_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every day, the products with the most purchases (boundary ties kept)."""
    return sales.top_products_daily(clean_rows(spark, data_dir), n)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per day, hour of day and event type."""
    return sales.hourly_traffic(clean_rows(spark, data_dir))


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily funnel per top-level category."""
    return sales.funnel_by_category(clean_rows(spark, data_dir))


def funnel_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When in the day shoppers convert: the funnel per day and hour."""
    return sales.funnel_by_hour(clean_rows(spark, data_dir))


def price_band_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, purchases and revenue by unit price band."""
    return sales.price_band_purchases(clean_rows(spark, data_dir))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: usual category, readable path, normalised brand, events, price range."""
    return sales.product_dimension(clean_rows(spark, data_dir))


def category_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events by number of category-code levels, with the distinct codes at each depth."""
    return sales.category_depth_profile(raw_layer(tables.shop_events(spark, data_dir)))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: active users, sessions and events in the clean layer."""
    return sales.daily_active_users(clean_rows(spark, data_dir))


def user_day_funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: whether the user viewed, carted and bought (the funnel's step table)."""
    return sales.user_day_funnel_flags(clean_rows(spark, data_dir))


# -- joins ---------------------------------------------------------------------------


def events_with_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean event joined with its user's totals for that day.

    The totals are stored first: adaptive execution splits a crawler's day only
    if both sides of the join are plain shuffles, not aggregates.
    """
    clean = clean_rows(spark, data_dir)
    totals, folder = user_day_layer(clean), new_run_folder(spark, "user-days")
    totals.write.parquet(folder)
    return joins.events_with_user_day(clean, spark.read.schema(totals.schema).parquet(folder))


def session_gap_split(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions derived from pauses in a user's activity, to check the supplied session ids."""
    return sessions.session_gap_split(clean_rows(spark, data_dir), gap_minutes)


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer, how many brands the user viewed before the first purchase."""
    return sales.brand_switching(clean_rows(spark, data_dir))


def viewers_with_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user-day with a view, with that user's same-day purchases (left join)."""
    return joins.viewers_with_purchases(clean_rows(spark, data_dir))


def buyer_days_with_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer-day, with the views that user made that day if any (right join)."""
    clean = clean_rows(spark, data_dir)
    return joins.buyer_days_with_views(clean, user_day_layer(clean))


def cart_vs_buyer_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, users who carted against users who bought, keeping both sides (full join)."""
    return joins.cart_vs_buyer_users(clean_rows(spark, data_dir))


# -- approximate -----------------------------------------------------------------------


def approx_uv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views with a sketch estimate of unique viewers, for very large days."""
    return approx.approx_uv_daily(clean_rows(spark, data_dir))


def approx_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily funnel with sketch estimates of the distinct users per step."""
    return approx.approx_funnel_daily(clean_rows(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile spend of buying user-days."""
    return approx.approx_spend_quantiles(user_day_rows(spark, data_dir))


# -- reference SQL -----------------------------------------------------------------------

SPENDING_RANK_SQL = with_layers(
    f"""
SELECT user_id, view_cnt, cart_cnt, purchase_cnt, purchase_amt,
       CAST(rank() OVER (ORDER BY purchase_amt DESC) AS INTEGER) AS spending_rank
FROM user_day WHERE dt = '{DEFAULT_DAY}'
"""
)

SPENDING_RANK_TOP_N_SQL = with_layers(
    """
SELECT dt, user_id, purchase_amt, spending_rank FROM (
    SELECT dt, user_id, purchase_amt,
           CAST(rank() OVER (PARTITION BY dt ORDER BY purchase_amt DESC) AS INTEGER) AS spending_rank
    FROM user_day
) r WHERE spending_rank <= 10
"""
)

TOP_SPENDER_SQL = with_layers(
    "SELECT user_id, purchase_amt FROM user_day ORDER BY purchase_amt DESC, user_id, dt LIMIT 1"
)

LIFETIME_SPENDING_RANK_SQL = with_layers(
    f"""
SELECT user_id, total_amt, CAST(rank() OVER (ORDER BY total_amt DESC) AS BIGINT) AS spending_rank
FROM (
    SELECT user_id,
           CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN {money_sql('price')} END), 0) AS DOUBLE)
               AS total_amt
    FROM clean GROUP BY user_id
) t
"""
)

HIGH_VOLUME_USERS_SQL = with_layers(
    "SELECT user_id, dt, view_cnt, cart_cnt, purchase_cnt FROM user_day WHERE view_cnt > 200"
)

ROLLING_ACTIVE_USERS_SQL = with_layers(
    """
, active AS (
    SELECT DISTINCT user_id, dt, TRY_CAST(dt AS DATE) AS day FROM clean
    WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(dt AS DATE) IS NOT NULL
)
SELECT t.dt, count(DISTINCT a.user_id) FILTER (WHERE a.day = t.day) AS users_1d,
       count(DISTINCT a.user_id) FILTER (WHERE a.day > t.day - 7) AS users_7d,
       count(DISTINCT a.user_id) AS users_30d
FROM (SELECT DISTINCT dt, day FROM active) t JOIN active a ON a.day > t.day - 30 AND a.day <= t.day
GROUP BY t.dt
"""
)

USER_LIFETIME_SUMMARY_SQL = with_layers(
    f"""
SELECT user_id, count(DISTINCT dt) AS active_days, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_session) AS sessions,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN {money_sql('price')} END), 0) AS DOUBLE) AS spend,
       min(dt) AS first_dt, max(dt) AS last_dt
FROM clean GROUP BY user_id
"""
)

REPEAT_BUYERS_SQL = with_layers(
    f"""
SELECT user_id, count(DISTINCT dt) AS purchase_days, count(*) AS purchases,
       CAST(sum({money_sql('price')}) AS DOUBLE) AS spend
FROM clean WHERE event_type = 'purchase' GROUP BY user_id HAVING count(DISTINCT dt) >= 2
"""
)

NEW_VS_RETURNING_DAILY_SQL = with_layers(
    """
SELECT d.dt, count(*) AS active_users,
       count(*) FILTER (WHERE d.dt = f.first_dt) AS new_users,
       count(*) FILTER (WHERE d.dt <> f.first_dt) AS returning_users
FROM (SELECT DISTINCT user_id, dt FROM clean) d
JOIN (SELECT user_id, min(dt) AS first_dt FROM clean GROUP BY user_id) f USING (user_id)
GROUP BY d.dt
"""
)

RETENTION_COHORT_SQL = with_layers(
    """
, days AS (
    SELECT DISTINCT user_id, TRY_CAST(dt AS DATE) AS day FROM clean
    WHERE regexp_matches(dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND TRY_CAST(dt AS DATE) IS NOT NULL
)
SELECT CAST(c.cohort_day AS VARCHAR) AS cohort_dt, CAST(d.day - c.cohort_day AS INTEGER) AS day_offset,
       count(*) AS users
FROM days d JOIN (SELECT user_id, min(day) AS cohort_day FROM days GROUP BY user_id) c USING (user_id)
GROUP BY 1, 2
""".lstrip()
)

_SESSION_COUNTS = """
    SELECT user_id, user_session, count(*) AS event_cnt,
           count(*) FILTER (WHERE event_type = 'view') AS view_cnt,
           count(*) FILTER (WHERE event_type = 'cart') AS cart_cnt,
           count(*) FILTER (WHERE event_type = 'purchase') AS purchase_cnt
    FROM clean GROUP BY user_id, user_session
"""

_SESSION_LABEL = """
    CASE WHEN view_cnt > 0 AND cart_cnt > 0 AND purchase_cnt > 0 THEN 'full_path'
         WHEN cart_cnt > 0 AND purchase_cnt = 0 THEN 'cart_abandon'
         ELSE 'browse_only' END
"""

SESSION_PATHS_SQL = with_layers(
    f"SELECT *, {_SESSION_LABEL} AS session_type FROM ({_SESSION_COUNTS}) s"
)

SESSION_TYPE_SUMMARY_SQL = with_layers(
    f"""
SELECT session_type, count(*) AS sessions, sum(event_cnt) AS events,
       count(*) FILTER (WHERE purchase_cnt > 0) AS sessions_with_purchase
FROM (SELECT *, {_SESSION_LABEL} AS session_type FROM ({_SESSION_COUNTS}) s) p
GROUP BY session_type
"""
)

SESSION_DURATION_SQL = with_layers(
    """
SELECT user_id, user_session, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       CAST(date_diff('second', min(event_ts), max(event_ts)) AS BIGINT) AS duration_s,
       count(*) AS event_cnt
FROM clean GROUP BY user_id, user_session
"""
)

SESSION_TIME_TO_PURCHASE_SQL = with_layers(
    """
SELECT * , CAST(date_diff('second', first_view_ts, first_purchase_ts) AS BIGINT) AS seconds_to_purchase FROM (
    SELECT user_id, user_session,
           min(event_ts) FILTER (WHERE event_type = 'view') AS first_view_ts,
           min(event_ts) FILTER (WHERE event_type = 'purchase') AS first_purchase_ts
    FROM clean WHERE event_ts IS NOT NULL GROUP BY user_id, user_session
) s WHERE first_view_ts IS NOT NULL AND first_purchase_ts IS NOT NULL
"""
)

CART_ABANDON_PRODUCTS_SQL = with_layers(
    f"""
SELECT c.product_id, count(DISTINCT (c.user_id, c.user_session)) AS abandon_sessions, count(*) AS cart_rows
FROM clean c
JOIN (SELECT user_id, user_session FROM ({_SESSION_COUNTS}) s WHERE cart_cnt > 0 AND purchase_cnt = 0) a
  ON c.user_id = a.user_id AND c.user_session IS NOT DISTINCT FROM a.user_session
WHERE c.event_type = 'cart' AND c.product_id IS NOT NULL
GROUP BY c.product_id
"""
)

CATEGORY_DAILY_SALES_SQL = with_layers(
    f"""
SELECT dt, category_l1,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN {money_sql('price')} END), 0) AS DOUBLE) AS revenue,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers
FROM clean GROUP BY dt, category_l1
"""
)

_BRAND_LABEL = "coalesce(nullif(lower(trim(brand, ' ')), ''), 'unknown')"

BRAND_DAILY_SALES_SQL = with_layers(
    f"""
SELECT dt, {_BRAND_LABEL} AS brand_label, count(*) AS purchases,
       CAST(sum({money_sql('price')}) AS DOUBLE) AS revenue, count(DISTINCT user_id) AS buyers
FROM clean WHERE event_type = 'purchase' GROUP BY 1, 2
"""
)

PRODUCT_DAILY_FUNNEL_SQL = with_layers(
    """
SELECT dt, product_id,
       count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS viewers,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS buyers
FROM clean GROUP BY dt, product_id
"""
)

TOP_PRODUCTS_DAILY_SQL = with_layers(
    f"""
SELECT * FROM (
    SELECT dt, product_id, purchases, revenue,
           CAST(rank() OVER (PARTITION BY dt ORDER BY purchases DESC) AS INTEGER) AS product_rank
    FROM (
        SELECT dt, product_id, count(*) AS purchases, CAST(sum({money_sql('price')}) AS DOUBLE) AS revenue
        FROM clean WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY dt, product_id
    ) p
) r WHERE product_rank <= 10
"""
)

HOURLY_TRAFFIC_SQL = with_layers(
    """
SELECT dt, CAST(hour(event_ts) AS INTEGER) AS hour, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM clean WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3
"""
)

FUNNEL_BY_CATEGORY_SQL = with_layers(
    f"""
SELECT dt, category_l1, view_users, cart_users, purchase_users,
       {ratio_sql('cart_users', 'view_users', 4)} AS view_to_cart_rate,
       {ratio_sql('purchase_users', 'cart_users', 4)} AS cart_to_purchase_rate
FROM (
    SELECT dt, category_l1,
           count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS view_users,
           count(DISTINCT CASE WHEN event_type = 'cart' THEN user_id END) AS cart_users,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchase_users
    FROM clean GROUP BY dt, category_l1
) f
"""
)

FUNNEL_BY_HOUR_SQL = with_layers(
    f"""
SELECT dt, hour, view_users, cart_users, purchase_users,
       {ratio_sql('cart_users', 'view_users', 4)} AS view_to_cart_rate,
       {ratio_sql('purchase_users', 'cart_users', 4)} AS cart_to_purchase_rate
FROM (
    SELECT dt, CAST(hour(event_ts) AS INTEGER) AS hour,
           count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END) AS view_users,
           count(DISTINCT CASE WHEN event_type = 'cart' THEN user_id END) AS cart_users,
           count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END) AS purchase_users
    FROM clean WHERE event_ts IS NOT NULL GROUP BY 1, 2
) f
"""
)

PRICE_BAND_PURCHASES_SQL = with_layers(
    f"""
SELECT dt,
       CASE WHEN price < 10 THEN 'under_10' WHEN price < 50 THEN '10_50' WHEN price < 200 THEN '50_200'
            WHEN price < 1000 THEN '200_1000' ELSE '1000_plus' END AS price_band,
       count(*) AS purchases, CAST(sum({money_sql('price')}) AS DOUBLE) AS revenue
FROM clean WHERE event_type = 'purchase' GROUP BY 1, 2
"""
)

PRODUCT_DIMENSION_SQL = with_layers(
    f"""
, rows AS (
    SELECT product_id, category_id,
           CASE WHEN category_l1 IS NOT NULL OR category_l2 IS NOT NULL OR category_l3 IS NOT NULL
                THEN concat_ws('/', category_l1, category_l2, category_l3) END AS category_path,
           {_BRAND_LABEL} AS brand_label, price
    FROM clean WHERE product_id IS NOT NULL
),
cat AS (
    SELECT product_id, arg_min(category_id, (-n, category_id)) AS category_id FROM (
        SELECT product_id, category_id, count(*) AS n FROM rows WHERE category_id IS NOT NULL GROUP BY 1, 2
    ) c GROUP BY 1
),
path AS (
    SELECT product_id, arg_min(category_path, (-n, category_path)) AS category_path FROM (
        SELECT product_id, category_path, count(*) AS n FROM rows WHERE category_path IS NOT NULL GROUP BY 1, 2
    ) c GROUP BY 1
),
brand AS (
    SELECT product_id, arg_min(brand_label, (-n, brand_label)) AS brand_label FROM (
        SELECT product_id, brand_label, count(*) AS n FROM rows GROUP BY 1, 2
    ) c GROUP BY 1
)
SELECT b.product_id, cat.category_id, path.category_path, brand.brand_label, b.events, b.min_price, b.max_price
FROM (SELECT product_id, count(*) AS events, min(price) AS min_price, max(price) AS max_price
      FROM rows GROUP BY 1) b
LEFT JOIN cat USING (product_id) LEFT JOIN path USING (product_id) LEFT JOIN brand USING (product_id)
""".lstrip()
)

CATEGORY_DEPTH_PROFILE_SQL = with_layers(
    """
SELECT CAST(coalesce(len(string_split(category_code, '.')), 0) AS INTEGER) AS depth,
       count(*) AS events, count(DISTINCT category_code) AS codes
FROM raw GROUP BY 1
"""
)

DAILY_ACTIVE_USERS_SQL = with_layers(
    """
SELECT dt, count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN user_session IS NOT NULL THEN (user_id, user_session) END) AS sessions,
       count(*) AS events
FROM clean GROUP BY dt
"""
)

USER_DAY_FUNNEL_FLAGS_SQL = with_layers(
    """
SELECT dt, user_id, bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'cart') AS carted,
       bool_or(event_type = 'purchase') AS bought
FROM clean GROUP BY dt, user_id
"""
)

EVENTS_WITH_USER_DAY_SQL = with_layers(
    """
SELECT c.user_id, c.dt, c.event_ts, c.event_type, c.product_id, c.price, c.user_session,
       u.view_cnt AS day_view_cnt, u.cart_cnt AS day_cart_cnt, u.purchase_cnt AS day_purchase_cnt,
       u.purchase_amt AS day_purchase_amt
FROM clean c JOIN user_day u ON c.user_id = u.user_id AND c.dt = u.dt
"""
)

VIEWERS_WITH_PURCHASES_SQL = with_layers(
    f"""
SELECT v.dt, v.user_id, v.view_cnt, coalesce(p.purchase_cnt, 0) AS purchase_cnt,
       coalesce(p.purchase_amt, 0.0) AS purchase_amt
FROM (SELECT dt, user_id, count(*) AS view_cnt FROM clean WHERE event_type = 'view' GROUP BY 1, 2) v
LEFT JOIN (SELECT dt, user_id, count(*) AS purchase_cnt, CAST(sum({money_sql('price')}) AS DOUBLE) AS purchase_amt
           FROM clean WHERE event_type = 'purchase' GROUP BY 1, 2) p
  ON v.dt = p.dt AND v.user_id = p.user_id
"""
)

BUYER_DAYS_WITH_VIEWS_SQL = with_layers(
    """
SELECT u.user_id, u.dt, u.purchase_cnt, u.purchase_amt, v.view_events
FROM (SELECT user_id, dt, count(*) AS view_events FROM clean WHERE event_type = 'view' GROUP BY 1, 2) v
RIGHT JOIN (SELECT * FROM user_day WHERE purchase_cnt > 0) u ON v.user_id = u.user_id AND v.dt = u.dt
"""
)

CART_VS_BUYER_USERS_SQL = with_layers(
    """
SELECT coalesce(c.dt, b.dt) AS dt, coalesce(c.user_id, b.user_id) AS user_id,
       c.user_id IS NOT NULL AS carted, b.user_id IS NOT NULL AS bought
FROM (SELECT DISTINCT dt, user_id FROM clean WHERE event_type = 'cart') c
FULL JOIN (SELECT DISTINCT dt, user_id FROM clean WHERE event_type = 'purchase') b
  ON c.dt = b.dt AND c.user_id = b.user_id
"""
)

SESSION_GAP_SPLIT_SQL = with_layers(
    """
, timed AS (
    SELECT user_id, user_session, event_ts, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS before
    FROM clean WHERE event_ts IS NOT NULL
),
numbered AS (
    SELECT user_id, user_session, event_ts,
           CAST(sum(CASE WHEN event_ts <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY user_id ORDER BY event_ts) AS BIGINT) AS session_no
    FROM timed
),
spread AS (
    SELECT user_id, user_session, count(DISTINCT session_no) AS spread
    FROM numbered WHERE user_session IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_cnt,
       count(DISTINCT user_session) AS supplied_sessions,
       count(DISTINCT user_session) = 1 AND count(user_session) = count(*) AND max(spread) = 1 AS matches_supplied
FROM numbered LEFT JOIN spread USING (user_id, user_session) GROUP BY 1, 2
""".lstrip()
)

BRAND_SWITCHING_SQL = with_layers(
    f"""
, bought AS (
    SELECT user_id, min(event_ts) AS first_purchase_ts FROM clean
    WHERE event_type = 'purchase' AND event_ts IS NOT NULL GROUP BY 1
),
viewed AS (
    SELECT user_id, event_ts, {_BRAND_LABEL} AS brand_label FROM clean WHERE event_type = 'view'
)
SELECT b.user_id, b.first_purchase_ts, count(DISTINCT v.brand_label) AS brands_viewed
FROM bought b LEFT JOIN viewed v
  ON v.user_id = b.user_id AND v.event_ts < b.first_purchase_ts AND v.brand_label <> 'unknown'
GROUP BY 1, 2
""".lstrip()
)

"""Reports on products, carts and sales; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import propensity, shoppers, shopping
from clickpulse.plans.common import read_table, use_utc_clock
from clickpulse.plans.reference_sql import CURATED_SELECT, KST_DATE, RAW_SESSIONS, WEEK, valid_cte

#: First day of the week that purchases are predicted for.
CAMPAIGN_START = dt.date(2025, 4, 24)

KIND = "translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
SESSIONS = f"{RAW_SESSIONS}, c AS (SELECT {CURATED_SELECT}, t FROM s), k AS (SELECT *, {KIND} AS kind FROM c)"

SESSION_PATH_LENGTH_SQL = f"""{SESSIONS},
f AS (SELECT session_id, any_value(user_id) AS user_id, min(t) FILTER (kind = 'purchase') AS bought_t FROM k GROUP BY session_id)
SELECT f.session_id, f.user_id, f.bought_t IS NOT NULL AS bought,
       count(DISTINCT k.product_id) FILTER (k.kind = 'view' AND (f.bought_t IS NULL OR k.t < f.bought_t)) AS products_viewed
FROM f JOIN k USING (session_id) GROUP BY ALL"""

ALSO_VIEWED_PRODUCTS_SQL = f"""{SESSIONS},
d AS (SELECT DISTINCT session_id, product_id FROM k WHERE kind = 'view' AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS sessions FROM d GROUP BY product_id),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions
      FROM d a JOIN d b ON a.session_id = b.session_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS rank, other_product_id, shared_sessions, shared_sessions / sessions AS share
FROM p JOIN n USING (product_id) WINDOW w AS (PARTITION BY product_id ORDER BY shared_sessions DESC, other_product_id) QUALIFY rank <= 10"""

OPEN_CARTS_SQL = f"""WITH {valid_cte('raw_events', 'r')}, {valid_cte('late_events', 'l')},
e AS (SELECT user_id, product_id, t, price, {KIND} AS kind FROM (FROM r UNION ALL FROM l) WHERE product_id IS NOT NULL),
o AS (SELECT user_id, product_id, max(t) AS out_t FROM e WHERE kind IN ('remove_from_cart', 'purchase') GROUP BY ALL),
c AS (SELECT e.*, max(t) OVER (PARTITION BY user_id, product_id) AS last_t FROM e LEFT JOIN o USING (user_id, product_id)
      WHERE kind = 'cart' AND (out_t IS NULL OR t > out_t))
SELECT user_id, product_id, make_timestamp(min(t) * 1000000) AS carted_since_utc, make_timestamp(max(t) * 1000000) AS last_carted_utc,
       max(price) FILTER (t = last_t) AS price FROM c GROUP BY user_id, product_id"""

SALES_BY_CATEGORY_SQL = f"""WITH {valid_cte('raw_events', 'r')},
p AS (SELECT *, {KST_DATE} AS event_date, string_split(category_code, '.') AS parts FROM r WHERE {KIND} = 'purchase'),
l AS (SELECT *, unnest(list_distinct(list_concat([''], coalesce(list_transform(range(1, len(parts) + 1), lambda i: array_to_string(parts[1:i], '.')), [])))) AS category FROM p)
SELECT {WEEK} AS week_start_kst, category, count(*) AS units, round(sum(coalesce(price, 0)), 6) AS revenue, count(DISTINCT user_id) AS buyers FROM l GROUP BY ALL"""

CUSTOMER_SEGMENTS_SQL = f"""{SESSIONS},
b AS (SELECT user_id, max(t) AS last_t, count(DISTINCT session_id) AS orders, round(sum(coalesce(price, 0)), 2) AS spent FROM k WHERE kind = 'purchase' GROUP BY user_id)
SELECT user_id, make_timestamp(last_t * 1000000) AS last_purchase_utc, orders, spent,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_t) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS money_score FROM b"""

PURCHASE_JOURNEYS_SQL = f"""{SESSIONS},
f AS (SELECT session_id, user_id, min(t) AS start_t, min(t) FILTER (kind = 'purchase') AS bought_t FROM k GROUP BY ALL),
j AS (SELECT *, count(bought_t) OVER (PARTITION BY user_id ORDER BY start_t) + CAST(bought_t IS NULL AS BIGINT) AS order_no FROM f),
o AS (SELECT user_id, order_no, max(session_id) FILTER (bought_t IS NOT NULL) AS session_id, count(*) AS visits, min(start_t) AS first_t,
             max(bought_t) AS bought_t FROM j GROUP BY ALL HAVING max(bought_t) IS NOT NULL)
SELECT o.session_id, o.user_id, o.order_no, o.visits, make_timestamp(first_t * 1000000) AS started_utc, make_timestamp(o.bought_t * 1000000) AS ordered_utc,
       o.bought_t - first_t AS seconds_to_order, count(DISTINCT product_id) FILTER (kind = 'view' AND t < o.bought_t) AS products_viewed
FROM o JOIN j ON o.user_id = j.user_id AND o.order_no = j.order_no JOIN k ON j.session_id = k.session_id GROUP BY ALL"""

SHOPPERS_ONLINE_SQL = f"""{RAW_SESSIONS},
f AS (SELECT user_id, start_t, max(t) AS end_t FROM s GROUP BY ALL),
u AS (SELECT user_id, unnest(range(start_t, end_t + 1)) + 32400 AS sec FROM f),
c AS (SELECT sec, count(*) AS online FROM u GROUP BY sec),
h AS (SELECT sec // 3600 AS hour, max(online) AS peak, arg_max(sec, (online, -sec)) AS peak_at FROM c GROUP BY ALL)
SELECT make_timestamp(hour * 3600000000) AS hour_start_kst, peak AS peak_shoppers, make_timestamp(peak_at * 1000000) AS peak_at_kst,
       count(DISTINCT user_id) AS shoppers FROM h JOIN u ON sec // 3600 = hour GROUP BY ALL"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc_clock(spark)
    return read_table(spark, data_dir, "raw_events")


def session_path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, distinct products viewed before the first purchase."""
    return shopping.session_path_length(_raw(spark, data_dir))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten others most often viewed in the same session."""
    return shopping.also_viewed_products(_raw(spark, data_dir))


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products still in users' carts after the raw and the late delivery."""
    return shopping.open_carts(_raw(spark, data_dir).unionByName(read_table(spark, data_dir, "late_events")))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units, revenue and buyers at every level of the category tree."""
    return shopping.sales_by_category(_raw(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's chance to buy in the campaign's week."""
    return propensity.purchase_propensity(_raw(spark, data_dir), CAMPAIGN_START)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored by how recently, how often and for how much they bought."""
    return shoppers.customer_segments(_raw(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each order, the visits, viewed products and time that led up to it."""
    return shoppers.purchase_journeys(_raw(spark, data_dir))


def shoppers_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the most shoppers online in the same second, and when."""
    return shoppers.shoppers_online(_raw(spark, data_dir))


def shop_queries() -> dict[str, str]:
    """Statement by the name of the function above that it describes."""
    return {
        "session_path_length": SESSION_PATH_LENGTH_SQL,
        "also_viewed_products": ALSO_VIEWED_PRODUCTS_SQL,
        "open_carts": OPEN_CARTS_SQL,
        "sales_by_category": SALES_BY_CATEGORY_SQL,
        "customer_segments": CUSTOMER_SEGMENTS_SQL,
        "purchase_journeys": PURCHASE_JOURNEYS_SQL,
        "shoppers_online": SHOPPERS_ONLINE_SQL,
    }

"""DuckDB SQL stating what the warehouse queries return.

Each ``*_SQL`` constant is one self-contained statement over the delivered
feeds registered as views under their file names (``raw_orders``, ...). The
statements are written independently of the Spark plans, in plain SQL, and
serve as the test oracle for them. Surrogate keys are hashes that DuckDB
cannot reproduce, so the SQL joins on natural keys instead; queries whose
output contains such keys have no statement here.
"""

from __future__ import annotations

from starmart.functions.text import WHITE_SPACE
from starmart.sources.feeds import FEED_COLUMNS, FEED_FILES, MISSING_TOKENS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?"


def _nz(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '\\A{WHITE_SPACE}+|{WHITE_SPACE}+\\z', '', 'g')"


def _money(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DECIMAL(18,2)) END)"


def _double(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END)"


def _int(x: str) -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{_NUMBER}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DECIMAL(38,10))) AS INTEGER) END)")


def _ts(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN regexp_full_match({s}, '{_STAMP}') THEN TRY_CAST({s} AS TIMESTAMP) END)"


def _ratio(num: str, den: str, digits: int) -> str:
    """num/den rounded half away from zero, as a double; NULL when den is 0."""
    s = 10 ** digits
    q = f"((abs({num}) * {2 * s} + ({den})) // (2 * ({den})))"
    return (f"(CASE WHEN ({den}) > 0 THEN CAST(CASE WHEN ({num}) < 0 THEN -{q} ELSE {q} END AS DOUBLE)"
            f" / {s} END)")


def _feed_ctes() -> str:
    parts = []
    for feed, cols in FEED_COLUMNS.items():
        sel = ", ".join(f"{_nz(c)} AS {c}" for c in cols)
        parts.append(f"f_{feed} AS (SELECT {sel}, received_at, ingest_seq FROM {FEED_FILES[feed]})")
    return ",\n".join(parts)


FIRST = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY received_at, ingest_seq) = 1"
LAST = "QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY received_at DESC, ingest_seq DESC) = 1"

_CLEAN = f"""
c_customers AS (
  SELECT customer_id, customer_unique_id, {_strip('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         lower({_strip("coalesce(customer_city, 'unknown')")}) AS customer_city,
         coalesce(upper({_strip('customer_state')}), 'UNKNOWN') AS customer_state
  FROM f_customers {FIRST.format(k='customer_id')}),
c_sellers AS (
  SELECT seller_id, seller_zip_code_prefix,
         lower({_strip("coalesce(seller_city, 'unknown')")}) AS seller_city,
         coalesce(upper({_strip('seller_state')}), 'UNKNOWN') AS seller_state
  FROM f_sellers {FIRST.format(k='seller_id')}),
p_first AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
         product_name_lenght, product_description_lenght, product_photos_qty,
         {_double('product_weight_g')} AS w, {_double('product_length_cm')} AS l,
         {_double('product_height_cm')} AS h, {_double('product_width_cm')} AS wd
  FROM f_products {FIRST.format(k='product_id')}),
p_median AS (SELECT median(w) AS mw, median(l) AS ml, median(h) AS mh, median(wd) AS mwd FROM p_first),
c_products AS (
  SELECT p.product_id, p.product_category_name,
         coalesce(t.product_category_name_english, p.product_category_name) AS category_name_en,
         p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
         coalesce(w, mw) AS product_weight_g, coalesce(l, ml) AS product_length_cm,
         coalesce(h, mh) AS product_height_cm, coalesce(wd, mwd) AS product_width_cm
  FROM p_first p CROSS JOIN p_median
  LEFT JOIN f_product_category_name_translation t ON t.product_category_name = p.product_category_name),
o_first AS (SELECT * FROM f_orders {FIRST.format(k='order_id')}),
c_orders AS (
  SELECT order_id, customer_id, lower({_strip('order_status')}) AS order_status,
         {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_ts('order_approved_at')} AS order_approved_at,
         {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM o_first WHERE {_ts('order_purchase_timestamp')} IS NOT NULL),
i_first AS (SELECT * FROM f_order_items {FIRST.format(k='order_id, order_item_id')}),
c_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
         {_money('price')} AS price, coalesce({_money('freight_value')}, 0.00::DECIMAL(18,2)) AS freight_value
  FROM i_first WHERE {_money('price')} IS NOT NULL),
c_order_payments AS (
  SELECT order_id, payment_sequential,
         coalesce(lower({_strip('payment_type')}), 'unknown') AS payment_type,
         coalesce({_int('payment_installments')}, 1) AS payment_installments,
         coalesce({_money('payment_value')}, 0.00::DECIMAL(18,2)) AS payment_value
  FROM f_order_payments {FIRST.format(k='order_id, payment_sequential')}),
r_last AS (SELECT * FROM f_order_reviews {LAST.format(k='order_id')}),
c_order_reviews AS (
  SELECT order_id, review_id, {_int('review_score')} AS review_score, review_comment_title,
         review_comment_message, review_creation_date, review_answer_timestamp
  FROM r_last WHERE {_int('review_score')} IS NOT NULL)"""

_HISTORY = f"""
cust_batch AS (
  SELECT customer_id, received_at, {_strip('customer_zip_code_prefix')} AS zip,
         lower({_strip("coalesce(customer_city, 'unknown')")}) AS city,
         coalesce(upper({_strip('customer_state')}), 'UNKNOWN') AS state
  FROM f_customers QUALIFY row_number() OVER (PARTITION BY customer_id, received_at ORDER BY ingest_seq) = 1),
cust_prev AS (
  SELECT *, lag(city) OVER w AS prev_city, lag(state) OVER w AS prev_state, row_number() OVER w AS rn
  FROM cust_batch WINDOW w AS (PARTITION BY customer_id ORDER BY received_at)),
cust_open AS (
  SELECT customer_id, city, state, zip, received_at FROM cust_prev
  WHERE rn = 1 OR city IS DISTINCT FROM prev_city OR state IS DISTINCT FROM prev_state),
dim_customer AS (
  SELECT customer_id, city AS customer_city, state AS customer_state, zip AS customer_zip_prefix,
         CAST(received_at AS DATE) AS valid_from,
         lead(CAST(received_at AS DATE)) OVER w AS valid_to,
         CAST(row_number() OVER w AS INTEGER) AS version
  FROM cust_open WINDOW w AS (PARTITION BY customer_id ORDER BY received_at))"""

_FACT = """
ppo AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS payment_value,
         arg_min(payment_type, payment_sequential) FILTER (WHERE {seq1}) AS payment_type,
         arg_min(payment_installments, payment_sequential) FILTER (WHERE {seq1}) AS installments
  FROM c_order_payments GROUP BY order_id),
fact AS (
  SELECT o.order_id, i.order_item_id,
         cur.customer_id AS cust_id, cur.customer_city AS cust_city, cur.customer_state AS cust_state,
         dp.product_id AS prod_id, dp.category_name_en, ds.seller_id AS sell_id,
         o.order_status, i.price, i.freight_value, ppo.payment_value, ppo.payment_type,
         ppo.installments, r.review_score,
         CAST(o.order_purchase_timestamp AS DATE) AS order_date,
         CAST(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE) AS INTEGER) AS delivery_days,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS is_late,
         o.customer_id AS order_customer_id
  FROM c_orders o JOIN c_order_items i ON i.order_id = o.order_id
  LEFT JOIN ppo ON ppo.order_id = o.order_id
  LEFT JOIN c_order_reviews r ON r.order_id = o.order_id
  LEFT JOIN (SELECT * FROM dim_customer WHERE valid_to IS NULL) cur ON cur.customer_id = o.customer_id
  LEFT JOIN c_products dp ON dp.product_id = i.product_id
  LEFT JOIN c_sellers ds ON ds.seller_id = i.seller_id),
live AS (
  SELECT * FROM fact
  WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
    AND order_date BETWEEN DATE '2016-01-01' AND DATE '2020-12-31')""".format(
    seq1=f"{_int('payment_sequential')} = 1")

WAREHOUSE_CTES = "WITH " + _feed_ctes() + "," + _CLEAN + "," + _HISTORY + "," + _FACT


def _with(select: str) -> str:
    return WAREHOUSE_CTES + "\n" + select


MONTHLY_REVENUE_SQL = _with("""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       strftime(order_date, '%B') AS month_name,
       CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS revenue
FROM live GROUP BY 1, 2, 3 ORDER BY 1, 2""")

TOP_CATEGORIES_SQL = _with("""
SELECT coalesce(category_name_en, 'unknown') AS category,
       CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS revenue, count(*) AS line_items
FROM live WHERE prod_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10""")

_DELIVERY_STATS = (
    f"{_ratio('sum(delivery_days)', 'count(delivery_days)', 1)} AS avg_delivery_days, "
    f"{_ratio('100 * count_if(is_late)', 'count(is_late)', 1)} AS pct_late_deliveries, "
    "count(*) AS delivered_orders")

DELIVERY_BY_STATE_SQL = _with(f"""
SELECT cust_state AS customer_state, {_DELIVERY_STATS}
FROM fact WHERE delivery_days IS NOT NULL AND cust_id IS NOT NULL
GROUP BY 1 ORDER BY 3 DESC NULLS FIRST, 1""")

_AS_OF = """
as_of AS (
  SELECT f.*, dc.customer_state AS state_then, dc.customer_id AS cust_then, dc.version AS version_then,
         dc.customer_city AS city_then
  FROM fact f
  LEFT JOIN dim_customer dc ON dc.customer_id = f.order_customer_id
   AND (dc.version = 1 OR dc.valid_from <= f.order_date)
   AND (dc.valid_to IS NULL OR f.order_date < dc.valid_to))"""

DELIVERY_BY_STATE_AS_OF_SQL = WAREHOUSE_CTES + "," + _AS_OF + f"""
SELECT state_then AS customer_state, {_DELIVERY_STATS}
FROM as_of WHERE delivery_days IS NOT NULL AND cust_then IS NOT NULL
GROUP BY 1 ORDER BY 3 DESC NULLS FIRST, 1"""


def _retention(identity_ctes: str) -> str:
    return WAREHOUSE_CTES + "," + identity_ctes + f""",
cohorts AS (SELECT ident, m, min(m) OVER (PARTITION BY ident) AS c FROM activity),
counts AS (
  SELECT c, (year(m) - year(c)) * 12 + month(m) - month(c) AS off, count(*) AS a
  FROM cohorts GROUP BY 1, 2),
sized AS (SELECT *, max(CASE WHEN off = 0 THEN a END) OVER (PARTITION BY c) AS n FROM counts)
SELECT CAST(c AS DATE) AS cohort_month, CAST(off AS INTEGER) AS month_offset,
       a AS active_customers, n AS cohort_customers, {_ratio('100 * a', 'n', 1)} AS retention_pct
FROM sized ORDER BY 1, 2"""


COHORT_RETENTION_SQL = _retention("""
activity AS (
  SELECT DISTINCT cust_id AS ident, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM fact WHERE cust_id IS NOT NULL AND order_date BETWEEN DATE '2016-01-01' AND DATE '2020-12-31')""")

COHORT_RETENTION_BY_PERSON_SQL = _retention("""
activity AS (
  SELECT DISTINCT cc.customer_unique_id AS ident, CAST(date_trunc('month', order_date) AS DATE) AS m
  FROM fact JOIN c_customers cc ON cc.customer_id = fact.cust_id
  WHERE order_date BETWEEN DATE '2016-01-01' AND DATE '2020-12-31')""")

PAYMENT_MIX_SQL = _with(f"""
SELECT coalesce(category_name_en, 'unknown') AS category, payment_type, count(*) AS orders,
       {_ratio('sum(installments)', 'count(installments)', 1)} AS avg_installments
FROM fact WHERE payment_type IS NOT NULL AND prod_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2""")

REVIEW_BY_DELIVERY_SQL = _with(f"""
SELECT CASE WHEN is_late THEN 'late' ELSE 'on_time' END AS delivery_outcome,
       {_ratio('sum(review_score)', 'count(*)', 2)} AS avg_review_score, count(*) AS orders
FROM fact WHERE is_late IS NOT NULL AND review_score IS NOT NULL GROUP BY 1 ORDER BY 1""")

# ---- dashboard -------------------------------------------------------------

_SALES = """
sales AS (
  SELECT order_id, order_item_id, price, freight_value, payment_value, payment_type, installments,
         review_score, delivery_days, is_late, order_status, order_date,
         CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         strftime(order_date, '%B') AS month_name, cust_state AS customer_state,
         cust_city AS customer_city, category_name_en,
         CAST(price + freight_value AS DECIMAL(18,2)) AS revenue
  FROM live),
top_states AS (
  SELECT customer_state FROM sales WHERE customer_state IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2),
filtered AS (
  SELECT * FROM sales
  WHERE order_date BETWEEN DATE '2017-06-01' AND DATE '2017-12-31'
    AND customer_state IN (SELECT customer_state FROM top_states))"""


def _dash(select: str) -> str:
    return WAREHOUSE_CTES + "," + _SALES + "\n" + select


SALES_VIEW_SQL = _dash("SELECT * FROM sales")

FILTER_OPTIONS_SQL = _dash("""
SELECT min(order_date) AS min_date, max(order_date) AS max_date,
       coalesce(list_sort(list(DISTINCT customer_state) FILTER (WHERE customer_state IS NOT NULL)), []) AS states,
       coalesce(list_sort(list(DISTINCT category_name_en) FILTER (WHERE category_name_en IS NOT NULL)), []) AS categories
FROM sales""")

FILTER_SALES_SQL = _dash("SELECT * FROM filtered")

KPI_SUMMARY_SQL = _dash("""
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       avg(delivery_days) AS avg_delivery_days, avg(review_score) AS avg_review_score
FROM filtered""")

REVENUE_OVER_TIME_SQL = _dash("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM filtered GROUP BY 1 ORDER BY 1""")

TOP_CATEGORY_REVENUE_SQL = _dash("""
SELECT * FROM (
  SELECT category_name_en, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
  FROM filtered WHERE category_name_en IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
ORDER BY revenue, category_name_en DESC""")

SLOWEST_STATES_SQL = _dash("""
SELECT * FROM (
  SELECT customer_state, avg(delivery_days) AS avg_delivery_days
  FROM filtered WHERE delivery_days IS NOT NULL AND customer_state IS NOT NULL
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15)
ORDER BY avg_delivery_days, customer_state DESC""")

LATE_RATE_BY_STATE_SQL = _dash("""
SELECT * FROM (
  SELECT customer_state, 100.0 * count_if(is_late) / count(*) AS late_pct
  FROM filtered WHERE is_late IS NOT NULL AND customer_state IS NOT NULL
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15)
ORDER BY late_pct, customer_state DESC""")

ORDER_DETAIL_SQL = _dash("""
SELECT order_id, order_item_id, order_date, customer_state, category_name_en, revenue,
       delivery_days, is_late, review_score
FROM filtered ORDER BY order_date DESC""")

# ---- clean tables and primitives ------------------------------------------

CLEAN_CUSTOMERS_SQL = _with("SELECT * FROM c_customers")
CLEAN_PRODUCTS_SQL = _with("SELECT * FROM c_products")
CLEAN_SELLERS_SQL = _with("SELECT * FROM c_sellers")
CLEAN_ORDERS_SQL = _with("SELECT * FROM c_orders")
CLEAN_ORDER_ITEMS_SQL = _with("SELECT * FROM c_order_items")
CLEAN_ORDER_PAYMENTS_SQL = _with("SELECT * FROM c_order_payments")
CLEAN_ORDER_REVIEWS_SQL = _with("SELECT * FROM c_order_reviews")

DEDUP_KEEP_FIRST_SQL = _with("SELECT * EXCLUDE (received_at) FROM o_first")
DEDUP_KEEP_LAST_SQL = _with("SELECT order_id, * EXCLUDE (received_at, order_id) FROM r_last")

NORMALIZE_TEXT_SQL = _with(f"""
SELECT ingest_seq, customer_id, {_strip('customer_zip_code_prefix')} AS customer_zip_code_prefix,
       lower({_strip('customer_city')}) AS customer_city, upper({_strip('customer_state')}) AS customer_state
FROM f_customers QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY ingest_seq) = 1""")

FILL_DEFAULTS_SQL = _with("""
SELECT ingest_seq, customer_id, coalesce(customer_city, 'unknown') AS customer_city,
       coalesce(customer_state, 'UNKNOWN') AS customer_state
FROM f_customers QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY ingest_seq) = 1""")

COERCE_NUMERIC_SQL = _with(f"""
SELECT ingest_seq, order_id, order_item_id, {_money('price')} AS price, {_money('freight_value')} AS freight_value
FROM f_order_items QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY ingest_seq) = 1""")

COERCE_TIMESTAMPS_SQL = _with(f"""
SELECT ingest_seq, order_id, {_ts('order_purchase_timestamp')} AS purchase_ts,
       {_ts('order_approved_at')} AS approved_ts, {_ts('order_delivered_carrier_date')} AS carrier_ts,
       {_ts('order_delivered_customer_date')} AS delivered_ts,
       {_ts('order_estimated_delivery_date')} AS estimated_ts
FROM f_orders QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY ingest_seq) = 1""")

DROP_MISSING_SQL = _with(f"""
SELECT ingest_seq, order_id, {_ts('order_purchase_timestamp')} AS purchase_ts
FROM f_orders WHERE {_ts('order_purchase_timestamp')} IS NOT NULL""")

IMPUTE_MEDIAN_SQL = _with("""
SELECT product_id, coalesce(w, mw) AS weight_g, coalesce(l, ml) AS length_cm,
       coalesce(h, mh) AS height_cm, coalesce(wd, mwd) AS width_cm
FROM p_first CROSS JOIN p_median""")

TRANSLATE_WITH_FALLBACK_SQL = _with("""
SELECT c.category, coalesce(t.product_category_name_english, c.category) AS category_name_en,
       t.product_category_name IS NOT NULL AS translated
FROM (SELECT DISTINCT product_category_name AS category FROM f_products
      WHERE product_category_name IS NOT NULL) c
LEFT JOIN f_product_category_name_translation t ON t.product_category_name = c.category""")

PAYMENTS_PER_ORDER_SQL = _with("SELECT * FROM ppo")

DELIVERY_METRICS_SQL = _with("""
SELECT order_id,
       CAST(strftime(CAST(order_purchase_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(CAST(order_delivered_customer_date AS DATE), '%Y%m%d') AS INTEGER) AS delivery_date_key,
       CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE) AS INTEGER) AS delivery_days,
       CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS is_late
FROM c_orders""")

# ---- merges -----------------------------------------------------------------

_SELLER_SPLIT = f"""
s_target AS (
  SELECT seller_id, seller_zip_code_prefix,
         lower({_strip("coalesce(seller_city, 'unknown')")}) AS seller_city,
         coalesce(upper({_strip('seller_state')}), 'UNKNOWN') AS seller_state
  FROM f_sellers WHERE received_at < TIMESTAMP '2018-01-01' {FIRST.format(k='seller_id')}),
s_source AS (
  SELECT seller_id, seller_zip_code_prefix,
         lower({_strip("coalesce(seller_city, 'unknown')")}) AS seller_city,
         coalesce(upper({_strip('seller_state')}), 'UNKNOWN') AS seller_state
  FROM f_sellers WHERE received_at >= TIMESTAMP '2018-01-01' {FIRST.format(k='seller_id')})"""

UPSERT_SQL = WAREHOUSE_CTES + "," + _SELLER_SPLIT + """
SELECT * FROM s_target WHERE seller_id NOT IN (SELECT seller_id FROM s_source)
UNION ALL SELECT * FROM s_source"""

INSERT_IF_ABSENT_SQL = WAREHOUSE_CTES + "," + _SELLER_SPLIT + """
SELECT * FROM s_target
UNION ALL SELECT * FROM s_source WHERE seller_id NOT IN (SELECT seller_id FROM s_target)"""

DETECT_CHANGES_SQL = (WAREHOUSE_CTES.replace("FROM f_customers QUALIFY row_number() OVER (PARTITION BY customer_id, received_at",
                                             "FROM f_customers WHERE received_at < TIMESTAMP '2018-01-01' QUALIFY row_number() OVER (PARTITION BY customer_id, received_at")
                      + f""",
src AS (
  SELECT customer_id, lower({_strip("coalesce(customer_city, 'unknown')")}) AS city,
         coalesce(upper({_strip('customer_state')}), 'UNKNOWN') AS state
  FROM f_customers WHERE received_at >= TIMESTAMP '2018-01-01' {FIRST.format(k='customer_id')})
SELECT d.customer_id, d.customer_city AS old_city, d.customer_state AS old_state,
       s.city AS new_city, s.state AS new_state
FROM dim_customer d JOIN src s ON s.customer_id = d.customer_id
WHERE d.valid_to IS NULL
  AND (d.customer_city IS DISTINCT FROM s.city OR d.customer_state IS DISTINCT FROM s.state)""")

# ---- incremental extraction (the mark stepped run by run) --------------------

_REPLAY = f"""
o_parsed AS (SELECT *, {_ts('order_purchase_timestamp')} AS ts FROM f_orders),
runs AS (SELECT run_at, row_number() OVER (ORDER BY run_at) AS k
         FROM (SELECT DISTINCT received_at AS run_at FROM f_orders)),
batch_newest AS (SELECT received_at AS run_at, ts FROM o_parsed WHERE ts IS NOT NULL),
steps(k, run_at, mark_before, mark_after) AS (
  SELECT 0, NULL::TIMESTAMP, TIMESTAMP '1970-01-01', TIMESTAMP '1970-01-01'
  UNION ALL
  SELECT r.k, r.run_at, s.mark_after,
         greatest(s.mark_after, coalesce((SELECT max(b.ts) FROM batch_newest b
                                          WHERE b.run_at = r.run_at AND b.ts > s.mark_after),
                                         s.mark_after))
  FROM steps s JOIN runs r ON r.k = s.k + 1),
marks AS (SELECT run_at, mark_before, mark_after FROM steps WHERE k > 0),
o_replayed AS (
  SELECT o.*, m.mark_before AS mark_at_arrival, coalesce(o.ts > m.mark_before, false) AS loaded
  FROM o_parsed o JOIN marks m ON m.run_at = o.received_at),
loaded_orders AS (SELECT DISTINCT order_id, received_at AS run_at FROM o_replayed WHERE loaded),
child_loads AS (
  SELECT 'order_items' AS feed, l.run_at, c.ingest_seq, c.order_id
  FROM f_order_items c JOIN loaded_orders l ON l.order_id = c.order_id AND c.received_at <= l.run_at
  UNION ALL
  SELECT 'order_payments' AS feed, l.run_at, c.ingest_seq, c.order_id
  FROM f_order_payments c JOIN loaded_orders l ON l.order_id = c.order_id AND c.received_at <= l.run_at)"""

_REPLAY_CTES = "WITH RECURSIVE " + _feed_ctes() + "," + _REPLAY

INCREMENTAL_BY_TIMESTAMP_SQL = _REPLAY_CTES + """
SELECT received_at AS run_at, ingest_seq, order_id, ts AS purchase_ts FROM o_replayed WHERE loaded"""

INCREMENTAL_CHILDREN_SQL = _REPLAY_CTES + "\nSELECT * FROM child_loads"

LATE_ORDER_AUDIT_SQL = _REPLAY_CTES + """
SELECT DISTINCT ingest_seq, order_id, received_at, ts AS purchase_ts, mark_at_arrival,
       CASE WHEN ts IS NULL THEN 'unparseable' ELSE 'late' END AS reason
FROM o_replayed WHERE ingest_seq NOT IN (SELECT ingest_seq FROM o_replayed WHERE loaded)"""

CHILDREN_LOST_AUDIT_SQL = _REPLAY_CTES + """,
children AS (
  SELECT DISTINCT 'order_items' AS feed, ingest_seq, order_id, received_at FROM f_order_items
  UNION ALL
  SELECT DISTINCT 'order_payments' AS feed, ingest_seq, order_id, received_at FROM f_order_payments)
SELECT c.feed, c.ingest_seq, c.order_id, c.received_at,
       CASE WHEN c.order_id NOT IN (SELECT order_id FROM f_orders WHERE order_id IS NOT NULL) THEN 'orphan'
            WHEN c.order_id NOT IN (SELECT order_id FROM loaded_orders) THEN 'order_not_loaded'
            ELSE 'late' END AS reason
FROM children c
WHERE NOT EXISTS (SELECT 1 FROM child_loads l WHERE l.feed = c.feed AND l.ingest_seq = c.ingest_seq)"""

# ---- one extract run and staging -----------------------------------------------

RUN_EXTRACT_SQL = _with(f"""
, loaded AS (SELECT order_id FROM f_orders WHERE {_ts('order_purchase_timestamp')} > TIMESTAMP '1970-01-01')
SELECT 'orders' AS table_name, (SELECT count(*) FROM loaded) AS rows_loaded
UNION ALL SELECT 'customers', (SELECT count(*) FROM f_customers)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM f_order_items WHERE order_id IN (SELECT order_id FROM loaded))
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM f_order_payments WHERE order_id IN (SELECT order_id FROM loaded))
UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM f_order_reviews
                                   WHERE {_ts('review_creation_date')} > TIMESTAMP '1970-01-01')
UNION ALL SELECT 'products', (SELECT count(*) FROM f_products)
UNION ALL SELECT 'sellers', (SELECT count(*) FROM f_sellers)
UNION ALL SELECT 'geolocation', (SELECT count(*) FROM f_geolocation)
UNION ALL SELECT 'product_category_name_translation',
                 (SELECT count(*) FROM f_product_category_name_translation)""".replace("\n, loaded", ",\nloaded", 1))

STAGE_APPEND_SQL = _with("""
SELECT * EXCLUDE (received_at), received_at AS _loaded_at FROM f_orders""")

FULL_REFRESH_SQL = _with("""
SELECT * EXCLUDE (received_at), (SELECT max(received_at) FROM f_sellers) AS _loaded_at FROM f_sellers""")

# ---- data-quality checks on the fact ----------------------------------------------

CHECK_ROW_COUNT_SQL = _with("""
SELECT 'fact_row_count' AS "check", count(*) AS observed, count(*) BETWEEN 1 AND 5000000 AS passed FROM fact""")

CHECK_NOT_NULL_SQL = _with("""
SELECT "check", observed, observed = 0 AS passed FROM (
  SELECT 'not_null:order_id' AS "check", count_if(order_id IS NULL) AS observed FROM fact
  UNION ALL SELECT 'not_null:customer_key', count_if(cust_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null:order_date_key', count_if(order_date IS NULL) FROM fact)""")

CHECK_FOREIGN_KEY_SQL = _with("""
SELECT "check", observed, observed = 0 AS passed FROM (
  SELECT 'fk:customer_key' AS "check", count_if(cust_id IS NOT NULL AND cust_id NOT IN
         (SELECT customer_id FROM dim_customer)) AS observed FROM fact
  UNION ALL SELECT 'fk:product_key', count_if(prod_id IS NOT NULL AND prod_id NOT IN
         (SELECT product_id FROM c_products)) FROM fact
  UNION ALL SELECT 'fk:seller_key', count_if(sell_id IS NOT NULL AND sell_id NOT IN
         (SELECT seller_id FROM c_sellers)) FROM fact)""")

CHECK_UNIQUE_SQL = _with("""
SELECT 'unique:order_id+order_item_id' AS "check", count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT order_id, order_item_id FROM fact GROUP BY 1, 2 HAVING count(*) > 1)""")

CHECK_NON_NEGATIVE_SQL = _with("""
SELECT "check", observed, observed = 0 AS passed FROM (
  SELECT 'non_negative:delivery_days' AS "check", count_if(delivery_days < 0) AS observed FROM fact
  UNION ALL SELECT 'non_negative:payment_value', count_if(payment_value < 0) FROM fact)""")

CHECK_ONE_CURRENT_SQL = _with("""
SELECT 'one_current:customer_id' AS "check", count(*) AS observed, count(*) = 0 AS passed
FROM (SELECT customer_id FROM dim_customer GROUP BY 1 HAVING count_if(valid_to IS NULL) <> 1)""")

# ---- cleaning reports ------------------------------------------------------------


def _report_select(src: str) -> str:
    """Per-cleaner report rows over feeds named ``{src}_<feed>``."""
    def n(x):
        return f"count_if({x} IS NULL)"

    def note(cnt: str, fmt: str, *args: str) -> str:
        extra = "".join(", " + a for a in args)
        return f"CASE WHEN {cnt} > 0 THEN printf('{fmt}'{extra}, {cnt}) END"

    def notes(*items: str) -> str:
        return f"list_filter([{', '.join(items)}]::VARCHAR[], lambda x: x IS NOT NULL)"

    measures = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    product_notes = [note("untranslated", "%d products without an English category name")]
    for i, m in enumerate(measures):
        product_notes.append(
            f"CASE WHEN gap{i} > 0 THEN printf('imputed %d {m} values with median %.1f', gap{i}, med{i}) END")
    return f"""
rep_customers AS (
  SELECT 'customers' AS "table", (SELECT count(*) FROM {src}_customers) AS rows_in, count(*) AS kept,
         {n('customer_city')} + {n('customer_state')} AS nulls_handled, 0 AS rows_dropped,
         {notes(note(n('customer_city'), "filled %d missing cities with ''unknown''"),
                note(n('customer_state'), "filled %d missing states with ''UNKNOWN''"))} AS notes
  FROM (SELECT * FROM {src}_customers {FIRST.format(k='customer_id')})),
rep_sellers AS (
  SELECT 'sellers', (SELECT count(*) FROM {src}_sellers), count(*),
         {n('seller_city')} + {n('seller_state')}, 0,
         {notes(note(n('seller_city'), "filled %d missing cities with ''unknown''"),
                note(n('seller_state'), "filled %d missing states with ''UNKNOWN''"))}
  FROM (SELECT * FROM {src}_sellers {FIRST.format(k='seller_id')})),
rep_p AS (
  SELECT p.*, {', '.join(f'{_double(m)} AS v{i}' for i, m in enumerate(measures))},
         t.product_category_name IS NULL AS no_match
  FROM (SELECT * FROM {src}_products {FIRST.format(k='product_id')}) p
  LEFT JOIN {src}_product_category_name_translation t
    ON t.product_category_name = coalesce(p.product_category_name, 'unknown')),
rep_pm AS (SELECT {', '.join(f'median(v{i}) AS med{i}' for i in range(4))} FROM rep_p),
rep_products AS (
  SELECT 'products', (SELECT count(*) FROM {src}_products), count(*),
         {n('product_category_name')} + count_if(coalesce(v0, med0) IS NULL), 0,
         {notes(*product_notes)}
  FROM (SELECT *, count_if(no_match) OVER () AS untranslated,
               {', '.join(f'count_if(v{i} IS NULL) OVER () AS gap{i}' for i in range(4))}
        FROM rep_p CROSS JOIN rep_pm)
  GROUP BY untranslated, gap0, gap1, gap2, gap3, med0, med1, med2, med3),
rep_orders AS (
  SELECT 'orders', (SELECT count(*) FROM {src}_orders), count(*),
         {' + '.join(n(c) for c in ['order_purchase_timestamp', 'order_approved_at',
                                   'order_delivered_carrier_date', 'order_delivered_customer_date',
                                   'order_estimated_delivery_date'])},
         count_if({_ts('order_purchase_timestamp')} IS NULL),
         {notes(note(f"count_if({_ts('order_purchase_timestamp')} IS NULL)",
                     'dropped %d orders without a purchase time'))}
  FROM (SELECT * FROM {src}_orders {FIRST.format(k='order_id')})),
rep_items AS (
  SELECT 'order_items', (SELECT count(*) FROM {src}_order_items), count(*),
         {n('price')} + {n('freight_value')}, count_if({_money('price')} IS NULL),
         {notes(note(f"count_if({_money('price')} IS NULL)", 'dropped %d lines without a valid price'))}
  FROM (SELECT * FROM {src}_order_items {FIRST.format(k='order_id, order_item_id')})),
rep_payments AS (
  SELECT 'order_payments', (SELECT count(*) FROM {src}_order_payments), count(*),
         {n('payment_value')}, 0,
         {notes(note(n('payment_value'), 'filled %d missing payment values with 0'))}
  FROM (SELECT * FROM {src}_order_payments {FIRST.format(k='order_id, payment_sequential')})),
rep_reviews AS (
  SELECT 'order_reviews', (SELECT count(*) FROM {src}_order_reviews), count(*),
         {n('review_score')}, count_if({_int('review_score')} IS NULL),
         {notes(note(f"count_if({_int('review_score')} IS NULL)", 'dropped %d reviews without a valid score'))}
  FROM (SELECT * FROM {src}_order_reviews {LAST.format(k='order_id')})),
rep AS (
  SELECT "table", CAST(rows_in AS BIGINT) AS rows_in, CAST(kept - rows_dropped AS BIGINT) AS rows_out,
         CAST(nulls_handled AS BIGINT) AS nulls_handled, CAST(rows_in - kept AS BIGINT) AS duplicates_removed,
         CAST(rows_dropped AS BIGINT) AS rows_dropped, notes
  FROM (SELECT * FROM rep_customers UNION ALL SELECT * FROM rep_products UNION ALL SELECT * FROM rep_sellers
        UNION ALL SELECT * FROM rep_orders UNION ALL SELECT * FROM rep_items
        UNION ALL SELECT * FROM rep_payments UNION ALL SELECT * FROM rep_reviews))"""


CLEANING_REPORT_SQL = "WITH " + _feed_ctes() + "," + _report_select("f") + """
SELECT * FROM rep
UNION ALL
SELECT 'total', sum(rows_in), sum(rows_out), sum(nulls_handled), sum(duplicates_removed), sum(rows_dropped),
       []::VARCHAR[] FROM rep"""

_EPOCH = "TIMESTAMP '1970-01-01'"
_STAGED = f"""
s_orders AS (SELECT * FROM f_orders WHERE {_ts('order_purchase_timestamp')} > {_EPOCH}),
s_order_reviews AS (SELECT * FROM f_order_reviews WHERE {_ts('review_creation_date')} > {_EPOCH}),
s_order_items AS (SELECT * FROM f_order_items WHERE order_id IN (SELECT order_id FROM s_orders)),
s_order_payments AS (SELECT * FROM f_order_payments WHERE order_id IN (SELECT order_id FROM s_orders)),
s_customers AS (SELECT * FROM f_customers),
s_products AS (SELECT * FROM f_products),
s_sellers AS (SELECT * FROM f_sellers),
s_geolocation AS (SELECT * FROM f_geolocation),
s_product_category_name_translation AS (SELECT * FROM f_product_category_name_translation)"""

RUN_CLEAN_SQL = "WITH " + _feed_ctes() + "," + _STAGED + "," + _report_select("s") + "\nSELECT * FROM rep"

_STAGED_CLEAN = _CLEAN
for _feed in sorted(FEED_COLUMNS, key=len, reverse=True):
    _STAGED_CLEAN = _STAGED_CLEAN.replace(f"FROM f_{_feed} ", f"FROM s_{_feed} ").replace(
        f"JOIN f_{_feed} ", f"JOIN s_{_feed} ")

RUN_LOAD_SQL = "WITH " + _feed_ctes() + "," + _STAGED + "," + _STAGED_CLEAN + """
SELECT * FROM (
  SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM c_customers
  UNION ALL SELECT 'dim_date', 1827
  UNION ALL SELECT 'dim_geography', count(DISTINCT geolocation_zip_code_prefix) FROM s_geolocation
  UNION ALL SELECT 'dim_product', count(*) FROM c_products
  UNION ALL SELECT 'dim_seller', count(*) FROM c_sellers
  UNION ALL SELECT 'fact_orders', count(*) FROM c_orders o JOIN c_order_items i ON i.order_id = o.order_id)
ORDER BY table_name"""

# ---- schema constraints and the quality gate ---------------------------------------

_CONSTRAINTS = f"""
geo AS (SELECT DISTINCT geolocation_zip_code_prefix AS zip_code_prefix FROM f_geolocation
        WHERE geolocation_zip_code_prefix IS NOT NULL),
cal AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date
        FROM range(DATE '2016-01-01', DATE '2021-01-01', INTERVAL 1 DAY) t(d)),
fact_keys AS (
  SELECT f.*, CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
         CAST(strftime(CAST(o.order_delivered_customer_date AS DATE), '%Y%m%d') AS INTEGER) AS delivery_date_key
  FROM fact f JOIN c_orders o ON o.order_id = f.order_id),
dup AS (
  SELECT 'dim_date.date_key' AS k, count(*) AS n FROM (SELECT date_key FROM cal GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_date.full_date', count(*) FROM (SELECT full_date FROM cal GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_customer.customer_key', count(*) FROM (SELECT customer_id, version FROM dim_customer GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_customer.customer_id+version', count(*) FROM (SELECT customer_id, version FROM dim_customer GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_product.product_key', count(*) FROM (SELECT product_id FROM c_products GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_product.product_id', count(*) FROM (SELECT product_id FROM c_products GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_seller.seller_key', count(*) FROM (SELECT seller_id FROM c_sellers GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_seller.seller_id', count(*) FROM (SELECT seller_id FROM c_sellers GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_geography.geo_key', count(*) FROM (SELECT zip_code_prefix FROM geo GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_geography.zip_code_prefix', count(*) FROM (SELECT zip_code_prefix FROM geo GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'fact_orders.order_key', count(*) FROM (SELECT order_id, order_item_id FROM fact GROUP BY 1, 2 HAVING count(*) > 1)
  UNION ALL SELECT 'fact_orders.order_id+order_item_id', count(*) FROM (SELECT order_id, order_item_id FROM fact GROUP BY 1, 2 HAVING count(*) > 1)),
nulls AS (
  SELECT 'dim_date.date_key' AS k, count_if(date_key IS NULL) AS n FROM cal
  UNION ALL SELECT 'dim_date.full_date', count_if(full_date IS NULL) FROM cal
  UNION ALL SELECT 'dim_customer.customer_key', count_if(customer_id IS NULL OR version IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_customer.customer_id', count_if(customer_id IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_customer.version', count_if(version IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_customer.valid_from', count_if(valid_from IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_customer.is_current', 0
  UNION ALL SELECT 'dim_product.product_key', count_if(product_id IS NULL) FROM c_products
  UNION ALL SELECT 'dim_product.product_id', count_if(product_id IS NULL) FROM c_products
  UNION ALL SELECT 'dim_seller.seller_key', count_if(seller_id IS NULL) FROM c_sellers
  UNION ALL SELECT 'dim_seller.seller_id', count_if(seller_id IS NULL) FROM c_sellers
  UNION ALL SELECT 'dim_geography.geo_key', count_if(zip_code_prefix IS NULL) FROM geo
  UNION ALL SELECT 'dim_geography.zip_code_prefix', count_if(zip_code_prefix IS NULL) FROM geo
  UNION ALL SELECT 'fact_orders.order_key', count_if(order_id IS NULL OR order_item_id IS NULL) FROM fact
  UNION ALL SELECT 'fact_orders.order_id', count_if(order_id IS NULL) FROM fact
  UNION ALL SELECT 'fact_orders.order_item_id', count_if(order_item_id IS NULL) FROM fact),
constraint_rows AS (
  SELECT k || ':unique' AS "check", CAST(n AS BIGINT) AS observed FROM dup
  UNION ALL SELECT k || ':not_null', CAST(n AS BIGINT) FROM nulls
  UNION ALL SELECT 'fact_orders.order_date_key:in_dim_date',
         count_if(order_date_key IS NOT NULL AND order_date_key NOT IN (SELECT date_key FROM cal)) FROM fact_keys
  UNION ALL SELECT 'fact_orders.delivery_date_key:in_dim_date',
         count_if(delivery_date_key IS NOT NULL AND delivery_date_key NOT IN (SELECT date_key FROM cal)) FROM fact_keys
  UNION ALL SELECT 'load_log.status:allowed', 0)"""

CHECK_CONSTRAINTS_SQL = WAREHOUSE_CTES + "," + _CONSTRAINTS + """
SELECT "check", observed, observed = 0 AS passed FROM constraint_rows"""


def _strip_with(sql: str) -> str:
    return sql[len(WAREHOUSE_CTES):].strip()


QUALITY_GATE_SQL = WAREHOUSE_CTES + "," + _CONSTRAINTS + f""",
gate AS (
  {_strip_with(CHECK_ROW_COUNT_SQL)}
  UNION ALL {_strip_with(CHECK_NOT_NULL_SQL)}
  UNION ALL {_strip_with(CHECK_FOREIGN_KEY_SQL)}
  UNION ALL {_strip_with(CHECK_UNIQUE_SQL)}
  UNION ALL {_strip_with(CHECK_NON_NEGATIVE_SQL)}
  UNION ALL {_strip_with(CHECK_ONE_CURRENT_SQL)}
  UNION ALL SELECT "check", observed, observed = 0 FROM constraint_rows)
SELECT *, bool_and(passed) OVER () AS gate_passed FROM gate"""

SELLER_PERFORMANCE_SQL = _with(f"""
SELECT sell_id AS seller_id, s.seller_state, count(*) AS line_items,
       CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS revenue,
       {_ratio('sum(delivery_days)', 'count(delivery_days)', 1)} AS avg_delivery_days,
       {_ratio('100 * count_if(is_late)', 'count(is_late)', 1)} AS pct_late_deliveries
FROM fact JOIN c_sellers s ON s.seller_id = fact.sell_id
WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1, 2 ORDER BY 4 DESC, 1""")

# The warehouse one pipeline run loads: clean tables from the extract's staged
# rows, and one customer version per customer opened on the load date.
_SNAPSHOT_CUSTOMERS = """
dim_customer AS (
  SELECT customer_id, customer_city, customer_state, customer_zip_code_prefix AS customer_zip_prefix,
         DATE '2018-10-20' AS valid_from, CAST(NULL AS DATE) AS valid_to, 1 AS version
  FROM c_customers)"""

_RUN_WAREHOUSE = ("WITH " + _feed_ctes() + "," + _STAGED + "," + _STAGED_CLEAN + ","
                  + _SNAPSHOT_CUSTOMERS + "," + _FACT)


def _on_run_warehouse(sql: str) -> str:
    return _RUN_WAREHOUSE + _strip_with(sql)


RUN_END_TO_END_SQL = _RUN_WAREHOUSE + "," + _CONSTRAINTS.replace("FROM f_geolocation", "FROM s_geolocation") + f""",
gate AS (
  {_strip_with(CHECK_ROW_COUNT_SQL)}
  UNION ALL {_strip_with(CHECK_NOT_NULL_SQL)}
  UNION ALL {_strip_with(CHECK_FOREIGN_KEY_SQL)}
  UNION ALL {_strip_with(CHECK_UNIQUE_SQL)}
  UNION ALL {_strip_with(CHECK_NON_NEGATIVE_SQL)}
  UNION ALL {_strip_with(CHECK_ONE_CURRENT_SQL)}
  UNION ALL SELECT "check", observed, observed = 0 FROM constraint_rows)
SELECT *, bool_and(passed) OVER () AS gate_passed FROM gate"""

# ---- natural-key content of tables whose keys are hashes ---------------------------
# These state everything but the surrogate keys; tests map the keys back to
# natural ids before comparing.

CUSTOMER_HISTORY_NATURAL_SQL = _with("""
SELECT customer_id, customer_city, customer_state, customer_zip_prefix, valid_from, valid_to,
       valid_to IS NULL AS is_current, version
FROM dim_customer""")

FACT_ORDERS_NATURAL_SQL = _with("""
SELECT f.order_id, f.order_item_id, f.cust_id AS customer_id, cur.version AS customer_version,
       f.prod_id AS product_id, f.sell_id AS seller_id,
       CAST(strftime(f.order_date, '%Y%m%d') AS INTEGER) AS order_date_key,
       CAST(strftime(CAST(o.order_delivered_customer_date AS DATE), '%Y%m%d') AS INTEGER) AS delivery_date_key,
       f.order_status, f.price, f.freight_value, f.payment_value, f.payment_type, f.installments,
       f.review_score, f.delivery_days, f.is_late,
       CAST(year(f.order_date) * 100 + month(f.order_date) AS INTEGER) AS order_month
FROM fact f JOIN c_orders o ON o.order_id = f.order_id
LEFT JOIN dim_customer cur ON cur.customer_id = f.cust_id AND cur.valid_to IS NULL""")

LOOKUP_AS_OF_NATURAL_SQL = _with("""
SELECT o.order_id, o.customer_id, dc.version
FROM c_orders o LEFT JOIN dim_customer dc ON dc.customer_id = o.customer_id
  AND (dc.version = 1 OR dc.valid_from <= CAST(o.order_purchase_timestamp AS DATE))
  AND (dc.valid_to IS NULL OR CAST(o.order_purchase_timestamp AS DATE) < dc.valid_to)""")

GEOGRAPHY_NATURAL_SQL = _with("""
SELECT zip, city, state, lat, lng FROM (
  SELECT geolocation_zip_code_prefix AS zip,
         avg(CAST(geolocation_lat AS DECIMAL(38,18))) ::DOUBLE AS lat,
         avg(CAST(geolocation_lng AS DECIMAL(38,18))) ::DOUBLE AS lng
  FROM f_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1) g
LEFT JOIN (SELECT zip, city FROM (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_city AS city,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_city) AS r
    FROM f_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
    GROUP BY 1, 2) WHERE r = 1) c USING (zip)
LEFT JOIN (SELECT zip, state FROM (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
           row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_state) AS r
    FROM f_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_state IS NOT NULL
    GROUP BY 1, 2) WHERE r = 1) s USING (zip)""")

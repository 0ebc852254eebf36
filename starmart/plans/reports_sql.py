"""DuckDB SQL that states what the reports return."""

from starmart.plans.duckdb_sql import _REPLAY_CTES, FIRST, WAREHOUSE_CTES, _int, _money, _ratio, _strip, _ts, _with

_PERSONS = WAREHOUSE_CTES + """,
lines AS (SELECT cc.customer_unique_id, fact.* FROM fact JOIN c_customers cc ON cc.customer_id = fact.cust_id)"""

CUSTOMER_RFM_SQL = _PERSONS + """,
persons AS (
  SELECT customer_unique_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS orders,
         CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS revenue
  FROM lines WHERE order_status NOT IN ('canceled', 'unavailable') GROUP BY 1)
SELECT customer_unique_id, last_order_date, CAST(max(last_order_date) OVER () - last_order_date AS INTEGER) AS recency_days,
       orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM persons"""

REPEAT_PURCHASE_RATE_SQL = _PERSONS + f""",
persons AS (
  SELECT customer_unique_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month, count(DISTINCT order_id) > 1 AS r
  FROM lines GROUP BY 1)
SELECT cohort_month, count(*) AS persons, count(*) FILTER (WHERE r) AS repeat_persons,
       {_ratio('100 * count(*) FILTER (WHERE r)', 'count(*)', 1)} AS repeat_rate_pct
FROM persons GROUP BY 1 ORDER BY 1"""

PAYMENT_RECONCILIATION_SQL = _with("""
SELECT order_id, any_value(c_orders.order_status) AS order_status, sum(cost) AS invoiced, sum(paid) AS paid,
       coalesce(sum(paid), 0) - coalesce(sum(cost), 0) AS difference,
       CASE WHEN sum(cost) IS NULL THEN 'no_lines' WHEN sum(paid) IS NULL THEN 'no_payment'
            WHEN sum(paid) = sum(cost) THEN 'matched' WHEN sum(paid) < sum(cost) THEN 'underpaid' ELSE 'overpaid' END AS outcome
FROM (SELECT order_id, price + freight_value AS cost, NULL AS paid FROM c_order_items
      UNION ALL SELECT order_id, NULL, payment_value FROM c_order_payments) LEFT JOIN c_orders USING (order_id)
GROUP BY 1""")

_PARTIES = f"""
places AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(CAST(geolocation_lat AS DECIMAL(38,18))) AS lat, avg(CAST(geolocation_lng AS DECIMAL(38,18))) AS lng
  FROM f_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1),
modal AS (
  SELECT zip, max(v) FILTER (WHERE k = 'city') AS geo_city, max(v) FILTER (WHERE k = 'state') AS geo_state
  FROM (SELECT zip, k, v FROM (
          SELECT geolocation_zip_code_prefix AS zip, 'city' AS k, geolocation_city AS v FROM f_geolocation
          UNION ALL SELECT geolocation_zip_code_prefix, 'state', geolocation_state FROM f_geolocation)
        WHERE v IS NOT NULL GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY zip, k ORDER BY count(*) DESC, v) = 1)
  GROUP BY 1),
parties AS (
  SELECT 'customer' AS party_type, customer_id AS party_id, {_strip('customer_zip_prefix')} AS zip, customer_city AS city, customer_state AS state
  FROM dim_customer WHERE valid_to IS NULL
  UNION ALL SELECT 'seller', seller_id, {_strip('seller_zip_code_prefix')}, seller_city, seller_state FROM c_sellers),
located AS (
  SELECT party_type, party_id, parties.zip AS zip_code_prefix, city, state, geo_city, geo_state, lat, lng
  FROM parties LEFT JOIN places ON places.zip = parties.zip LEFT JOIN modal ON modal.zip = parties.zip)"""

GEOGRAPHY_ENRICHMENT_SQL = WAREHOUSE_CTES + "," + _PARTIES + " SELECT * FROM located"

FREIGHT_BY_DISTANCE_SQL = WAREHOUSE_CTES + "," + _PARTIES + f""",
apart AS (
  SELECT fact.*, CASE WHEN abs(a.lat) <= 90 AND abs(b.lat) <= 90 AND abs(a.lng) <= 180 AND abs(b.lng) <= 180 THEN
    6371 * acos(least(1, greatest(-1, sin(radians(a.lat)) * sin(radians(b.lat))
                                     + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng - b.lng))))) END AS km
  FROM fact LEFT JOIN located a ON a.party_type = 'seller' AND a.party_id = sell_id
  LEFT JOIN located b ON b.party_type = 'customer' AND b.party_id = cust_id)
SELECT CAST(500 * floor(km / 500) AS INTEGER) AS distance_from_km, count(*) AS lines,
       {_ratio('CAST(100 * sum(freight_value) AS BIGINT)', '100 * count(*)', 2)} AS avg_freight,
       {_ratio('sum(delivery_days)', 'count(delivery_days)', 1)} AS avg_delivery_days,
       {_ratio('100 * count(*) FILTER (WHERE is_late)', 'count(is_late)', 1)} AS pct_late_deliveries
FROM apart GROUP BY 1"""

LATE_DELIVERY_CAUSES_SQL = _with(f"""
SELECT coalesce(seller_state, 'UNKNOWN') AS seller_state,
       CASE WHEN handed > due THEN 'seller' WHEN handed <= due THEN 'carrier' ELSE 'unknown' END AS cause,
       count(*) AS late_lines, {_ratio('sum(delivered - promised)', 'count(*)', 1)} AS avg_days_late
FROM (SELECT order_id, seller_id, CAST({_ts('shipping_limit_date')} AS DATE) AS due FROM c_order_items)
JOIN (SELECT order_id, CAST(order_delivered_carrier_date AS DATE) AS handed, CAST(order_delivered_customer_date AS DATE) AS delivered,
             CAST(order_estimated_delivery_date AS DATE) AS promised FROM c_orders) USING (order_id)
LEFT JOIN c_sellers USING (seller_id) WHERE delivered > promised GROUP BY 1, 2""")

DIM_DATE_SQL = _with("""
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date, CAST(day(d) AS INTEGER) AS day,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, dayname(d) AS day_of_week, isodow(d) > 5 AS is_weekend
FROM (SELECT unnest(generate_series(date_trunc('year', min(x)), date_trunc('year', max(x)) + INTERVAL 1 YEAR - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
      FROM (SELECT unnest([order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date]) AS x FROM c_orders))""")

BOUGHT_TOGETHER_SQL = _PERSONS + """,
bought AS (SELECT DISTINCT customer_unique_id AS person, i.product_id
           FROM lines JOIN c_order_items i USING (order_id, order_item_id) WHERE order_status NOT IN ('canceled', 'unavailable')),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS buyers_both, any_value(x.n) AS buyers_a, any_value(y.n) AS buyers_b,
       (SELECT count(DISTINCT person) FROM bought) * count(*) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.person = b.person AND a.product_id < b.product_id
JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id GROUP BY 1, 2"""

REVIEW_WORDS_SQL = _with(f"""
SELECT word, count(*) AS reviews, {_ratio('sum(review_score)', 'count(*)', 2)} AS avg_review_score
FROM (SELECT review_score, unnest(list_distinct(regexp_extract_all(
        lower(nfc_normalize(concat_ws(chr(10), review_comment_title, review_comment_message))), '\\p{{L}}[\\p{{L}}\\p{{M}}]*'))) AS word
      FROM c_order_reviews) GROUP BY 1""")

_KEYS = {"customers": "customer_id", "products": "product_id", "sellers": "seller_id", "orders": "order_id",
         "order_items": "order_id, order_item_id", "order_payments": "order_id, payment_sequential", "order_reviews": "order_id"}
_BAD = {"orders": f"{_ts('order_purchase_timestamp')} IS NULL", "order_items": f"{_money('price')} IS NULL",
        "order_reviews": f"{_int('review_score')} IS NULL"}


def _rejected(table: str, keys: str) -> str:
    order = "received_at DESC, ingest_seq DESC" if table == "order_reviews" else "received_at, ingest_seq"
    return f"""
SELECT '{table}' AS "table", ingest_seq, CASE WHEN place > 1 THEN 'duplicate' ELSE 'dropped' END AS reason, count(*) AS copies,
       any_value(lost) AS key_lost
FROM (SELECT *, first_value({_BAD.get(table, 'false')}) OVER w AS lost, row_number() OVER w AS place FROM f_{table}
      WINDOW w AS (PARTITION BY {keys} ORDER BY {order})) WHERE place > 1 OR lost GROUP BY 1, 2, 3"""


QUARANTINED_RECORDS_SQL = _with(" UNION ALL ".join(_rejected(t, k) for t, k in _KEYS.items()))

_LIVE_LINES = """
  SELECT year(o.ts) * 100 + month(o.ts) AS order_month, i.price + i.freight AS revenue
  FROM (SELECT * FROM o_parsed WHERE {orders} {first_order}) o
  JOIN (SELECT order_id, {money} AS price, coalesce({freight}, 0) AS freight FROM f_order_items WHERE {items} {first_line}) i USING (order_id)
  WHERE o.ts IS NOT NULL AND i.price IS NOT NULL AND lower({status}) NOT IN ('canceled', 'unavailable')"""


def _live_lines(orders: str, items: str) -> str:
    return _LIVE_LINES.format(orders=orders, items=items, first_order=FIRST.format(k="order_id"), first_line=FIRST.format(
        k="order_id, order_item_id"), money=_money("price"), freight=_money("freight_value"), status=_strip("order_status"))


BACKFILL_LOST_ROWS_SQL = _REPLAY_CTES + f""",
early AS ({_live_lines("ingest_seq IN (SELECT ingest_seq FROM o_replayed WHERE loaded)",
                       "ingest_seq IN (SELECT ingest_seq FROM child_loads WHERE feed = 'order_items')")}),
whole AS ({_live_lines("ts IS NOT NULL", "order_id IN (SELECT order_id FROM o_parsed WHERE ts IS NOT NULL)")})
SELECT CAST(order_month AS INTEGER) AS order_month, count(*) FILTER (WHERE side = 1) AS lines_before, count(*) FILTER (WHERE side = 2) AS lines_after,
       CAST(coalesce(sum(revenue) FILTER (WHERE side = 1), 0) AS DECIMAL(18,2)) AS revenue_before,
       CAST(coalesce(sum(revenue) FILTER (WHERE side = 2), 0) AS DECIMAL(18,2)) AS revenue_after
FROM (SELECT 1 AS side, * FROM early UNION ALL SELECT 2, * FROM whole) GROUP BY 1"""

"""Plain-SQL statements of the star schema, at their default parameters.

Each returns the same rows as the operator of the same name in
``aisle.operators.model``; the tests run them on DuckDB and compare.
"""

from aisle.functions.sqltext import numbered_key_sql, key_sql as _k

_BLANK = "(customer_id IS NULL OR trim(customer_id, ' \t') = '')"

DIM_DATE_SQL = """
WITH span AS (SELECT MIN(transaction_date) AS lo, MAX(transaction_date) AS hi FROM tx_headers),
d AS (SELECT CAST(x AS DATE) AS full_date FROM span,
      generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi AS TIMESTAMP), INTERVAL 1 DAY) t(x))
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, day(full_date) AS day,
       month(full_date) AS month, year(full_date) AS year, quarter(full_date) AS quarter,
       weekofyear(full_date) AS week_of_year, isodow(full_date) >= 6 AS is_weekend
FROM d
"""

DIM_STORE_SQL = f"""
SELECT {_k('store_id')} AS store_key, * FROM stores
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
"""

DIM_VENDOR_SQL = f"""
WITH v AS (
  SELECT vendor_id, vendor_name, country, tier, is_shared_catalog FROM vendor_master
  UNION ALL
  SELECT DISTINCT vendor_id, 'Vendor Desconocido', NULL, NULL, CAST(NULL AS BOOLEAN) FROM products p
  WHERE vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM vendor_master WHERE vendor_id IS NOT NULL))
SELECT {_k('vendor_id')} AS vendor_key, * FROM v
"""

DIM_PRODUCT_SQL = f"""
WITH v AS ({DIM_VENDOR_SQL})
SELECT {_k('p.item_id')} AS product_key, p.item_id, p.item_name, p.brand, p.category, p.department, p.cost,
       coalesce(v.vendor_key, -1) AS vendor_key
FROM products p LEFT JOIN v ON p.vendor_id = v.vendor_id
UNION ALL SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL, -1
"""

DIM_CUSTOMER_SQL = f"""
SELECT {numbered_key_sql('customer_id', 'CUST_', 8)} AS customer_key, customer_id, true AS is_identified, MIN(transaction_date) AS first_tx_date,
       CAST(date_trunc('month', MIN(transaction_date)) AS DATE) AS cohort_month
FROM tx_headers WHERE NOT {_BLANK} GROUP BY customer_id
UNION ALL SELECT -1, 'CUST_00000', false, NULL, NULL
"""

_PROMO_COLS = "store_id, promo_name, variant, promo_type, start_date, end_date"
DIM_PROMOTION_SQL = f"""
SELECT {_k('store_id', 'promo_name', 'variant', 'promo_type', 'start_date', 'end_date')} AS promo_key, *
FROM (SELECT DISTINCT {_PROMO_COLS} FROM store_promotions)
UNION ALL SELECT -1, NULL, 'NONE', NULL, NULL, NULL, NULL
"""

FLAG_EXCLUSIONS_SQL = """
WITH conflicted AS (SELECT store_id FROM store_promotions GROUP BY store_id HAVING COUNT(DISTINCT variant) >= 2),
r AS (
  SELECT t.transaction_id, t.store_id, t.transaction_date,
    CASE WHEN t.total_amount <= 0 THEN 'ZERO_AMOUNT'
         WHEN t.transaction_date < s.opening_date THEN 'PRE_OPENING'
         WHEN t.store_id IN (SELECT store_id FROM conflicted) AND EXISTS (
              SELECT 1 FROM store_promotions p WHERE p.store_id = t.store_id
              AND t.transaction_date BETWEEN p.start_date AND p.end_date) THEN 'AB_CONFLICT' END AS exclusion_reason
  FROM tx_headers t LEFT JOIN stores s ON t.store_id = s.store_id)
SELECT transaction_id, store_id, transaction_date, exclusion_reason IS NOT NULL AS is_excluded, exclusion_reason FROM r
"""

FACT_TRANSACTIONS_SQL = f"""
WITH promo AS (
  SELECT t.transaction_id, CASE WHEN COUNT(p.store_id) = 1 THEN
         MIN({_k('p.store_id', 'p.promo_name', 'p.variant', 'p.promo_type', 'p.start_date', 'p.end_date')})
         ELSE -1 END AS promo_key
  FROM tx_headers t LEFT JOIN (SELECT DISTINCT {_PROMO_COLS} FROM store_promotions) p
    ON p.store_id = t.store_id AND t.transaction_date BETWEEN p.start_date AND p.end_date
  GROUP BY t.transaction_id),
j AS (
  SELECT l.transaction_id, l.item_id, l.line_number, l.quantity, l.unit_price, l.was_on_promo,
         row_number() OVER (PARTITION BY l.transaction_id, l.line_number ORDER BY l.item_id NULLS FIRST,
                            l.quantity NULLS FIRST, l.unit_price NULLS FIRST, l.was_on_promo NULLS FIRST) - 1 AS repeat,
         t.transaction_date, t.customer_id, t.store_id, t.total_amount, t.payment_method, t.status
  FROM tx_lines l JOIN tx_headers t ON l.transaction_id = t.transaction_id)
SELECT CASE WHEN regexp_full_match(j.transaction_id, 'TX_[0-9]{{12}}') AND j.line_number BETWEEN 0 AND 8191 AND j.repeat < 256
              THEN CAST(substr(j.transaction_id, 4) AS BIGINT) * {1 << 22} + j.line_number * 256 + j.repeat
              ELSE {_k('j.transaction_id', 'false', 'j.line_number', 'j.repeat')} + {1 << 62} END AS transaction_key,
       j.transaction_id, j.item_id, j.line_number, j.transaction_date,
       CAST(strftime(j.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
       CASE WHEN s.store_id IS NULL THEN -1 ELSE {_k('s.store_id')} END AS store_key,
       CASE WHEN (j.customer_id IS NULL OR trim(j.customer_id, ' \t') = '') THEN -1 ELSE {numbered_key_sql('j.customer_id', 'CUST_', 8)} END
         AS customer_key,
       CASE WHEN p.item_id IS NULL THEN -1 ELSE {_k('p.item_id')} END AS product_key,
       promo.promo_key, j.quantity, j.unit_price, CAST(j.quantity * j.unit_price AS DECIMAL(28,2)) AS line_amount,
       j.total_amount, j.payment_method, j.was_on_promo,
       NOT (j.customer_id IS NULL OR trim(j.customer_id, ' \t') = '') AS is_identified_customer, j.status
FROM j LEFT JOIN stores s ON j.store_id = s.store_id
LEFT JOIN products p ON j.item_id = p.item_id
JOIN promo ON promo.transaction_id = j.transaction_id
"""

REPORTING_VIEW_SQL = f"""
WITH f AS (
  SELECT l.transaction_id, t.total_amount, l.quantity * l.unit_price AS line_amount, s.format AS group_value
  FROM tx_lines l JOIN tx_headers t ON l.transaction_id = t.transaction_id
  LEFT JOIN stores s ON t.store_id = s.store_id
  JOIN ({FLAG_EXCLUSIONS_SQL}) x ON x.transaction_id = t.transaction_id
  WHERE NOT x.is_excluded),
s AS (SELECT group_value, transaction_id, MIN(total_amount) AS h, SUM(line_amount) AS l, COUNT(*) AS n
      FROM f GROUP BY ALL)
SELECT group_value, CAST(SUM(h) AS DECIMAL(28,2)) AS header_gmv, CAST(SUM(l) AS DECIMAL(38,2)) AS line_gmv,
       CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(n) AS BIGINT) AS lines
FROM s GROUP BY group_value
"""

WRITE_PARTITIONED_FACT_SQL = """
SELECT t.transaction_date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(38,2)) AS line_amount
FROM tx_lines l JOIN tx_headers t ON l.transaction_id = t.transaction_id
GROUP BY t.transaction_date
"""

STAR_SCHEMA_BUILD_SQL = f"""
WITH x AS ({FLAG_EXCLUSIONS_SQL}),
s AS (
  SELECT t.transaction_date, t.transaction_id, COUNT(*) AS n, SUM(l.quantity * l.unit_price) AS l,
         MIN(t.total_amount) AS h, bool_or(x.is_excluded) AS ex
  FROM tx_lines l JOIN tx_headers t ON l.transaction_id = t.transaction_id
  JOIN x ON x.transaction_id = t.transaction_id
  GROUP BY ALL)
SELECT transaction_date, CAST(SUM(n) AS BIGINT) AS fact_rows, CAST(SUM(l) AS DECIMAL(28,2)) AS line_amount,
       CAST(SUM(h) AS DECIMAL(28,2)) AS header_amount,
       CAST(SUM(CASE WHEN ex THEN n ELSE 0 END) AS BIGINT) AS excluded_rows
FROM s GROUP BY transaction_date
"""

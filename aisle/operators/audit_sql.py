"""Plain-SQL statements of the audit checks, at their default parameters.

Each returns the same rows as the operator of the same name in
``aisle.operators.audit``; the tests run them on DuckDB and compare.
"""

from aisle.functions.sqltext import ratio_sql as _r

_BLANK = "(customer_id IS NULL OR trim(customer_id, ' \t') = '')"

TABLE_PROFILE_SQL = """
SELECT 'stores' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, 8 AS column_count FROM stores
UNION ALL SELECT 'products', COUNT(*), 7 FROM products
UNION ALL SELECT 'vendor_master', COUNT(*), 5 FROM vendor_master
UNION ALL SELECT 'store_promotions', COUNT(*), 6 FROM store_promotions
UNION ALL SELECT 'tx_headers', COUNT(*), 8 FROM tx_headers
UNION ALL SELECT 'tx_lines', COUNT(*), 6 FROM tx_lines
"""

_TEXT = ("transaction_id", "customer_id", "store_id", "payment_method", "status")
_OTHER = ("transaction_date", "total_amount", "loyalty_card")
COMPLETENESS_SQL = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, COUNT(*) AS rows, "
     f"COUNT(*) FILTER (WHERE {c} IS NULL OR trim({c}, ' \t') = '') AS missing FROM tx_headers" for c in _TEXT]
    + [f"SELECT '{c}', COUNT(*), COUNT(*) FILTER (WHERE {c} IS NULL) FROM tx_headers" for c in _OTHER])
COMPLETENESS_SQL = f"""
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing,
       coalesce({_r('missing', 'rows', 2, 100)}, 0.0) AS missing_pct
FROM ({COMPLETENESS_SQL}) t
"""

NULL_FLAG_AGREEMENT_SQL = f"""
SELECT {_BLANK} AS customer_missing, loyalty_card, CAST(COUNT(*) AS BIGINT) AS sales,
       {_r('COUNT(*)', '(SELECT COUNT(*) FROM tx_headers)', 2, 100)} AS share_pct
FROM tx_headers GROUP BY ALL
"""

FILL_UNKNOWN_CUSTOMER_SQL = f"""
SELECT transaction_id, CASE WHEN {_BLANK} THEN 'CUST_00000' ELSE customer_id END AS customer_id,
       transaction_date, store_id, total_amount, payment_method, loyalty_card, status
FROM tx_headers
"""

_TOTALS = """
h AS (SELECT transaction_id, SUM(total_amount) AS header_total FROM tx_headers GROUP BY transaction_id),
l AS (SELECT transaction_id, SUM(quantity * unit_price) AS line_total,
             bool_or(coalesce(was_on_promo, false)) AS has_promo FROM tx_lines GROUP BY transaction_id),
t AS (SELECT coalesce(h.transaction_id, l.transaction_id) AS transaction_id, h.header_total, l.line_total,
             coalesce(l.has_promo, false) AS has_promo, h.transaction_id IS NOT NULL AS in_headers,
             l.transaction_id IS NOT NULL AS in_lines
      FROM h FULL OUTER JOIN l ON h.transaction_id = l.transaction_id)
"""

RECONCILE_TOTALS_SQL = f"""
WITH {_TOTALS}
SELECT CAST((SELECT SUM(total_amount) FROM tx_headers) AS DECIMAL(28,2)) AS header_total,
       CAST((SELECT SUM(quantity * unit_price) FROM tx_lines) AS DECIMAL(38,2)) AS line_total,
       CAST(COUNT(*) FILTER (WHERE in_headers) AS BIGINT) AS header_ids,
       CAST(COUNT(*) FILTER (WHERE in_lines) AS BIGINT) AS line_ids,
       CAST(COUNT(*) FILTER (WHERE coalesce(header_total, 0) <> coalesce(line_total, 0)) AS BIGINT) AS mismatched,
       {_r("COUNT(*) FILTER (WHERE coalesce(header_total, 0) <> coalesce(line_total, 0))",
           "COUNT(*) FILTER (WHERE in_headers)", 2, 100)} AS mismatched_pct
FROM t
"""

AMOUNT_MISMATCHES_SQL = f"""
WITH {_TOTALS}
SELECT transaction_id, CAST(header_total AS DECIMAL(18,2)) AS header_total,
       CAST(line_total AS DECIMAL(38,2)) AS line_total,
       CAST(header_total - line_total AS DECIMAL(38,2)) AS difference, has_promo, in_headers, in_lines
FROM t WHERE NOT in_headers OR NOT in_lines OR abs(header_total - line_total) > 0
"""

KEY_UNIQUENESS_SQL = """
SELECT 'tx_headers' AS table_name, 'transaction_id' AS key_columns, CAST(SUM(n) AS BIGINT) AS rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_keys, CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       SUM(n) = COUNT(*) AS is_unique
FROM (SELECT transaction_id, COUNT(*) AS n FROM tx_headers GROUP BY ALL)
UNION ALL
SELECT 'tx_lines', 'transaction_id', SUM(n), COUNT(*), COUNT(*) FILTER (WHERE n > 1), SUM(n) = COUNT(*)
FROM (SELECT transaction_id, COUNT(*) AS n FROM tx_lines GROUP BY ALL)
UNION ALL
SELECT 'tx_lines', 'transaction_id,item_id', SUM(n), COUNT(*), COUNT(*) FILTER (WHERE n > 1), SUM(n) = COUNT(*)
FROM (SELECT transaction_id, item_id, COUNT(*) AS n FROM tx_lines GROUP BY ALL)
"""

INVALID_AMOUNTS_SQL = """
SELECT h.transaction_id, h.total_amount, h.status, l.item_id, l.unit_price, l.was_on_promo,
       true AS invalid_header, coalesce(l.unit_price <= 0, false) AS invalid_line
FROM tx_headers h LEFT JOIN tx_lines l ON h.transaction_id = l.transaction_id
WHERE h.total_amount <= 0
UNION ALL
SELECT l.transaction_id, h.total_amount, h.status, l.item_id, l.unit_price, l.was_on_promo, false, true
FROM tx_lines l LEFT JOIN tx_headers h ON h.transaction_id = l.transaction_id
WHERE l.unit_price <= 0 AND (h.transaction_id IS NULL OR h.total_amount > 0)
"""

ORPHAN_KEYS_SQL = """
SELECT 'tx_headers.store_id->stores' AS relation, store_id AS orphan_key, CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST([] AS VARCHAR[]) AS child_detail
FROM tx_headers t WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = t.store_id) GROUP BY store_id
UNION ALL
SELECT 'stores.store_id->tx_headers', store_id, COUNT(*), CAST([] AS VARCHAR[])
FROM stores s WHERE NOT EXISTS (SELECT 1 FROM tx_headers t WHERE s.store_id = t.store_id) GROUP BY store_id
UNION ALL
SELECT 'tx_lines.transaction_id->tx_headers', transaction_id, COUNT(*), CAST([] AS VARCHAR[])
FROM tx_lines l WHERE NOT EXISTS (SELECT 1 FROM tx_headers t WHERE l.transaction_id = t.transaction_id)
GROUP BY transaction_id
UNION ALL
SELECT 'products.vendor_id->vendor_master', vendor_id, COUNT(*),
       coalesce(list_sort(list_distinct(list(category))), [])
FROM products p WHERE NOT EXISTS (SELECT 1 FROM vendor_master v WHERE v.vendor_id = p.vendor_id) GROUP BY vendor_id
"""

STORE_DAY_COVERAGE_SQL = """
WITH d AS (
  SELECT store_id, COUNT(DISTINCT transaction_date) AS n, MIN(transaction_date) AS f, MAX(transaction_date) AS l
  FROM tx_headers WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30' GROUP BY store_id)
SELECT s.store_id, CAST(coalesce(d.n, 0) AS BIGINT) AS selling_days, 547 AS calendar_days,
       CAST(547 - coalesce(d.n, 0) AS BIGINT) AS missing_days, d.f AS first_sale, d.l AS last_sale,
       coalesce(d.n, 0) = 547 AS full_coverage
FROM stores s LEFT JOIN d ON s.store_id = d.store_id
"""

PRE_OPENING_SALES_SQL = """
SELECT t.store_id, s.opening_date, MIN(t.transaction_date) AS first_sale,
       CAST(COUNT(*) FILTER (WHERE t.transaction_date < s.opening_date) AS BIGINT) AS bad_sales,
       CAST(COUNT(DISTINCT t.transaction_date) FILTER (WHERE t.transaction_date < s.opening_date) AS BIGINT) AS bad_days,
       CAST(coalesce(SUM(t.total_amount) FILTER (WHERE t.transaction_date < s.opening_date), 0) AS DECIMAL(28,2)) AS bad_amount
FROM tx_headers t JOIN stores s ON t.store_id = s.store_id
GROUP BY t.store_id, s.opening_date
HAVING COUNT(*) FILTER (WHERE t.transaction_date < s.opening_date) > 0
"""

VARIANT_CONFLICTS_SQL = """
SELECT store_id, list_sort(list_distinct(list(variant))) AS variants, CAST(COUNT(*) AS BIGINT) AS assignments,
       MIN(start_date) AS first_start, MAX(end_date) AS last_end
FROM store_promotions GROUP BY store_id HAVING COUNT(DISTINCT variant) >= 2
"""

CONFLICT_IMPACT_SQL = f"""
WITH c AS ({VARIANT_CONFLICTS_SQL}),
hit AS (
  SELECT t.store_id, t.total_amount FROM tx_headers t
  WHERE t.store_id IN (SELECT store_id FROM c) AND EXISTS (
    SELECT 1 FROM store_promotions p WHERE p.store_id = t.store_id
      AND t.transaction_date BETWEEN p.start_date AND p.end_date))
SELECT c.store_id, CAST(COUNT(hit.store_id) AS BIGINT) AS affected_sales,
       CAST(coalesce(SUM(hit.total_amount), 0) AS DECIMAL(28,2)) AS affected_amount
FROM c LEFT JOIN hit ON c.store_id = hit.store_id GROUP BY c.store_id
"""

EXPERIMENT_POPULATION_SQL = f"""
WITH c AS ({VARIANT_CONFLICTS_SQL})
SELECT t.transaction_id, t.store_id, t.transaction_date, t.total_amount, t.customer_id, t.loyalty_card,
       p.variant, p.promo_name, p.promo_type
FROM tx_headers t JOIN store_promotions p ON p.store_id = t.store_id
 AND t.transaction_date BETWEEN p.start_date AND p.end_date
WHERE t.total_amount > 0 AND t.status = 'COMPLETED' AND t.store_id NOT IN (SELECT store_id FROM c)
"""

AUDIT_REPORT_SQL = f"""
WITH {_TOTALS},
checks AS (
  SELECT 1 AS o, 'missing_customer' AS check_name, (SELECT COUNT(*) FROM tx_headers WHERE {_BLANK}) AS n, 'correct' AS action
  UNION ALL SELECT 2, 'amount_mismatch', (SELECT COUNT(*) FROM t WHERE in_headers
        AND coalesce(header_total, 0) <> coalesce(line_total, 0)), 'alert'
  UNION ALL SELECT 3, 'duplicate_header_id',
        (SELECT COUNT(*) - COUNT(DISTINCT transaction_id) FROM tx_headers), 'none'
  UNION ALL SELECT 4, 'invalid_amount', (SELECT COUNT(*) FROM tx_headers WHERE total_amount <= 0), 'exclude'
  UNION ALL SELECT 5, 'orphan_vendor', (SELECT COUNT(*) FROM products p WHERE NOT EXISTS
        (SELECT 1 FROM vendor_master v WHERE v.vendor_id = p.vendor_id)), 'alert'
  UNION ALL SELECT 6, 'orphan_store', (SELECT COUNT(*) FROM tx_headers t WHERE NOT EXISTS
        (SELECT 1 FROM stores s WHERE s.store_id = t.store_id)), 'alert'
  UNION ALL SELECT 7, 'incomplete_coverage', (SELECT COUNT(*) FROM ({STORE_DAY_COVERAGE_SQL}) x
        WHERE NOT full_coverage), 'alert'
  UNION ALL SELECT 8, 'pre_opening_sale', (SELECT COUNT(DISTINCT t.store_id) FROM tx_headers t JOIN stores s
        ON t.store_id = s.store_id WHERE t.transaction_date < s.opening_date), 'exclude'
  UNION ALL SELECT 9, 'variant_conflict', (SELECT COUNT(*) FROM ({VARIANT_CONFLICTS_SQL}) x), 'exclude')
SELECT check_name, CAST(n AS BIGINT) AS affected_rows, action, n = 0 AS passed FROM checks
"""

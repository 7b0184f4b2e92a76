"""Plain-SQL statement of the typed source load report, at its default parameters."""

SOURCE_LOAD_SQL = """
SELECT 'stores' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(*) AS BIGINT) AS rows_written,
       CAST(0 AS BIGINT) AS blank_customer_ids, CAST(COUNT(*) - COUNT(DISTINCT (store_id)) AS BIGINT) AS key_repeats
FROM stores
UNION ALL SELECT 'products', COUNT(*), COUNT(*), 0, COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT item_id FROM products)) FROM products
UNION ALL SELECT 'vendor_master', COUNT(*), COUNT(*), 0,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT vendor_id FROM vendor_master)) FROM vendor_master
UNION ALL SELECT 'store_promotions', COUNT(*), COUNT(*), 0,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT store_id, variant FROM store_promotions)) FROM store_promotions
UNION ALL SELECT 'tx_headers', COUNT(*), COUNT(*),
       COUNT(*) FILTER (WHERE customer_id IS NULL OR trim(customer_id, ' \t') = ''),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT transaction_id FROM tx_headers)) FROM tx_headers
UNION ALL SELECT 'tx_lines', COUNT(*), COUNT(*), 0,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT transaction_id, line_number FROM tx_lines)) FROM tx_lines
"""

"""Plain-SQL statements of the landing-feed, merge and governance operators, at default parameters.

Each returns the same rows as the operator of the same name; the tests run
them on DuckDB and compare. Silent stores and the feed monitor are restated by
brute force over every store, hour and sale.
"""

from aisle.operators.sales_sql import (COHORT_RETENTION_SQL, COMP_SALES_SQL, PROMO_UPLIFT_SQL,
                                       STOCKOUT_GAPS_SQL, STORE_PRODUCTIVITY_SQL, VENDOR_GMROI_SQL)


HOURLY_SALES_SQL = """
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
             ORDER BY load_timestamp, {tie}) AS rn FROM pos_feed) WHERE rn = 1)
SELECT store_id, date_trunc('hour', timezone('UTC', event_ts)) AS hour_start, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(total_amount) AS DECIMAL(28,2)) AS amount, MAX(load_timestamp) AS last_load
FROM f GROUP BY ALL
""".replace("{tie}", ", ".join(f"{c} NULLS FIRST" for c in (
    "store_id", "customer_id", "event_ts", "total_amount", "payment_method", "loyalty_card", "status", "source_file")))

SETTLED_SALES_SQL = """
WITH s AS (SELECT * FROM pos_feed WHERE load_timestamp < TIMESTAMPTZ '2025-07-28 09:00:00+00'),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id
        ORDER BY load_timestamp DESC, store_id DESC NULLS LAST, customer_id DESC NULLS LAST, event_ts DESC NULLS LAST, total_amount DESC NULLS LAST, payment_method DESC NULLS LAST, loyalty_card DESC NULLS LAST, status DESC NULLS LAST, source_file DESC NULLS LAST) AS rn FROM s)
SELECT transaction_id, store_id, customer_id, event_ts, total_amount, payment_method, loyalty_card, status,
       load_timestamp, source_file, CAST(timezone('UTC', event_ts) AS DATE) AS event_date
FROM r WHERE rn = 1
"""

SALES_RESTATEMENT_SQL = """
WITH f AS (SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS d FROM pos_feed),
days AS (SELECT DISTINCT d, timezone('UTC', d + INTERVAL 1 DAY + h * INTERVAL 1 HOUR) AS refresh_at
         FROM f, (VALUES (6), (12)) AS hours(h) WHERE d IS NOT NULL),
seen AS (SELECT days.d AS day, refresh_at, f.* FROM days JOIN f ON load_timestamp < refresh_at
         QUALIFY row_number() OVER (PARTITION BY refresh_at, transaction_id ORDER BY load_timestamp DESC, {tie}) = 1),
last AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_timestamp DESC NULLS LAST, {tie}) = 1),
parts AS (
  SELECT store_id, d, refresh_at, status, total_amount, total_amount AS shown, 0 AS final, 0 AS late FROM seen WHERE d = day
  UNION ALL
  SELECT l.store_id, l.d, days.refresh_at, l.status, l.total_amount, 0, l.total_amount,
         CASE WHEN s.transaction_id IS NULL THEN l.total_amount ELSE 0 END
  FROM last l JOIN days ON l.d = days.d
  LEFT JOIN seen s ON s.refresh_at = days.refresh_at AND s.transaction_id IS NOT DISTINCT FROM l.transaction_id),
sums AS (SELECT store_id, d, refresh_at, SUM(shown) AS shown, SUM(final) AS final, SUM(late) AS late FROM parts
         WHERE total_amount > 0 AND status = 'COMPLETED' AND store_id IS DISTINCT FROM 'TIENDA_037' GROUP BY ALL),
keys AS (SELECT DISTINCT store_id, d FROM sums)
SELECT k.store_id, k.d AS sale_date, days.refresh_at, COALESCE(shown, 0) AS gmv_shown, COALESCE(final, 0) AS gmv_final,
       COALESCE(late, 0) AS late_gmv, COALESCE(final - shown - late, 0) AS corrected_gmv
FROM keys k JOIN days ON k.d = days.d
LEFT JOIN sums s ON s.store_id IS NOT DISTINCT FROM k.store_id AND s.refresh_at = days.refresh_at
""".replace("{tie}", ", ".join(f"{c} DESC NULLS LAST" for c in (
    "store_id", "customer_id", "event_ts", "total_amount", "payment_method", "loyalty_card", "status", "source_file")))

DATA_FRESHNESS_SQL = """
SELECT TIMESTAMPTZ '2025-07-28 12:00:00+00' AS as_of, MAX(load_timestamp) AS data_current_until,
       CAST(COUNT(*) AS BIGINT) AS settled_rows
FROM pos_feed WHERE load_timestamp < TIMESTAMPTZ '2025-07-28 09:00:00+00'
"""

_FIRST = """
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                   ORDER BY load_timestamp, store_id NULLS FIRST, customer_id NULLS FIRST, event_ts NULLS FIRST, total_amount NULLS FIRST, payment_method NULLS FIRST, loyalty_card NULLS FIRST, status NULLS FIRST, source_file NULLS FIRST) AS rn FROM pos_feed) WHERE rn = 1),
placed AS (SELECT transaction_id, store_id, date_trunc('hour', timezone('UTC', event_ts)) AS h, load_timestamp
           FROM firsts)
"""

_GRID = """
span AS (SELECT MIN(date_trunc('hour', timezone('UTC', event_ts))) AS lo,
                MAX(date_trunc('hour', timezone('UTC', event_ts))) AS hi FROM pos_feed),
hours AS (SELECT x AS h FROM span, generate_series(span.lo, span.hi, INTERVAL 1 HOUR) t(x)),
grid AS (SELECT s.store_id, hours.h FROM stores s, hours),
cells AS (SELECT g.store_id, g.h, CAST(COUNT(p.transaction_id) AS BIGINT) AS received
          FROM grid g LEFT JOIN placed p ON p.store_id = g.store_id AND p.h = g.h GROUP BY ALL)
"""

HOURLY_EXPECTED_VOLUME_SQL = f"""
WITH {_FIRST}, {_GRID},
u AS (SELECT *, avg(received) OVER (PARTITION BY store_id, hour(h) ORDER BY h
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual FROM cells)
SELECT store_id, h AS hour_start, received, usual, CASE WHEN usual <> 0 THEN received / usual END AS ratio FROM u
"""

SILENT_STORES_SQL = f"""
WITH {_FIRST}, {_GRID},
c AS (SELECT *, received = 0 AND hour(h) >= 6 AS quiet FROM cells WHERE h < TIMESTAMP '2025-07-29 00:00:00'),
a AS (SELECT x.store_id, x.h FROM c x
      WHERE x.quiet AND (SELECT COUNT(*) FROM c y WHERE y.store_id = x.store_id AND y.quiet
                         AND y.h BETWEEN x.h - INTERVAL 3 HOUR AND x.h) = 4)
SELECT a.store_id, a.h AS alert_hour,
       coalesce((SELECT MAX(y.h) FROM c y WHERE y.store_id = a.store_id AND y.h < a.h AND NOT y.quiet)
                + INTERVAL 1 HOUR, (SELECT MIN(h) FROM c)) AS silent_since
FROM a
"""

STORE_FEED_MONITOR_SQL = f"""
WITH {_FIRST},
span AS (SELECT MIN(date_trunc('hour', timezone('UTC', event_ts))) AS lo FROM pos_feed),
evals AS (SELECT x AS t FROM span, generate_series(span.lo + INTERVAL 4 HOUR, TIMESTAMP '2025-07-29 00:00:00',
                                                   INTERVAL 1 HOUR) g(x)
          WHERE hour(x - INTERVAL 4 HOUR) >= 6 AND hour(x - INTERVAL 1 HOUR) >= 6
            AND hour(x - INTERVAL 4 HOUR) <= hour(x - INTERVAL 1 HOUR)),
cand AS (SELECT s.store_id, e.t FROM stores s, evals e)
SELECT c.store_id, c.t AS evaluated_at,
       CAST((SELECT COUNT(*) FROM placed p WHERE p.store_id = c.store_id
             AND p.h BETWEEN c.t - INTERVAL 4 HOUR AND c.t - INTERVAL 1 HOUR) AS BIGINT) AS late_sales,
       (SELECT COUNT(*) FROM placed p WHERE p.store_id = c.store_id
             AND p.h BETWEEN c.t - INTERVAL 4 HOUR AND c.t - INTERVAL 1 HOUR) > 0 AS false_alarm
FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM placed p WHERE p.store_id = c.store_id
                  AND p.h BETWEEN c.t - INTERVAL 4 HOUR AND c.t - INTERVAL 1 HOUR
                  AND timezone('UTC', p.load_timestamp) < c.t)
"""

UPSERT_FACT_SQL = """
WITH d AS (SELECT DISTINCT transaction_id, item_id, line_number, quantity, unit_price, was_on_promo, load_timestamp
           FROM pos_feed_lines)
SELECT * FROM d WHERE load_timestamp = (SELECT MAX(load_timestamp) FROM pos_feed_lines x
                                        WHERE x.transaction_id = d.transaction_id AND x.item_id = d.item_id)
"""

PSEUDONYMIZE_CUSTOMERS_SQL = """
SELECT transaction_id,
       CASE WHEN customer_id IS NULL OR customer_id = '' OR customer_id = 'CUST_00000' THEN customer_id
            ELSE sha256('' || customer_id) END AS customer_id,
       transaction_date, store_id, total_amount, payment_method, loyalty_card, status
FROM tx_headers
"""

CUSTOMER_MAPPING_SQL = """
SELECT sha256('' || customer_id) AS customer_hash, customer_id
FROM (SELECT DISTINCT customer_id FROM tx_headers WHERE customer_id IS NOT NULL AND customer_id <> '')
"""

EXPLAIN_GMV_DIFFERENCE_SQL = """
WITH l AS (SELECT transaction_id, SUM(quantity * unit_price) AS lines, COUNT(*) AS n FROM tx_lines GROUP BY ALL),
s AS (
  SELECT t.*, coalesce(l.lines, 0) AS lines, coalesce(l.n, 0) AS n,
         t.status IS NOT DISTINCT FROM 'COMPLETED' AS completed,
         t.status IS NOT DISTINCT FROM 'COMPLETED' AND t.total_amount > 0 AND t.store_id NOT IN ('TIENDA_037') AS valid
  FROM tx_headers t LEFT JOIN l ON l.transaction_id = t.transaction_id)
SELECT store_id, transaction_date,
       CAST(coalesce(SUM(total_amount) FILTER (WHERE valid), 0) AS DECIMAL(28,2)) AS header_gmv,
       CAST(coalesce(SUM(lines), 0) AS DECIMAL(38,2)) AS line_gmv,
       CAST(coalesce(SUM(lines) FILTER (WHERE valid), 0) - coalesce(SUM(total_amount) FILTER (WHERE valid), 0)
            AS DECIMAL(38,2)) AS measure,
       CAST(coalesce(SUM(lines) FILTER (WHERE NOT completed), 0) AS DECIMAL(38,2)) AS returns,
       CAST(coalesce(SUM(lines) FILTER (WHERE completed AND NOT valid), 0) AS DECIMAL(38,2)) AS exclusions,
       CAST(coalesce(SUM(total_amount * (n - 1)) FILTER (WHERE valid), 0) AS DECIMAL(38,2)) AS fan_out
FROM s GROUP BY store_id, transaction_date
"""

PUBLISH_REPORTS_SQL = f"""
WITH f AS (SELECT MAX(load_timestamp) AS u FROM pos_feed WHERE load_timestamp < TIMESTAMPTZ '2025-07-28 09:00:00+00')
SELECT 'comp_sales' AS report_name, CAST((SELECT COUNT(*) FROM ({COMP_SALES_SQL})) AS BIGINT) AS rows,
       (SELECT u FROM f) AS data_current_until
UNION ALL SELECT 'store_productivity', (SELECT COUNT(*) FROM ({STORE_PRODUCTIVITY_SQL})), (SELECT u FROM f)
UNION ALL SELECT 'cohort_retention', (SELECT COUNT(*) FROM ({COHORT_RETENTION_SQL})), (SELECT u FROM f)
UNION ALL SELECT 'vendor_gmroi', (SELECT COUNT(*) FROM ({VENDOR_GMROI_SQL})), (SELECT u FROM f)
UNION ALL SELECT 'stockout_gaps', (SELECT COUNT(*) FROM ({STOCKOUT_GAPS_SQL})), (SELECT u FROM f)
UNION ALL SELECT 'promo_uplift', (SELECT COUNT(*) FROM ({PROMO_UPLIFT_SQL})), (SELECT u FROM f)
"""

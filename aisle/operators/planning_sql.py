"""The planning aids and the current day's sales as SQL over the source tables."""

CURRENT_DAY_SALES_SQL = """
WITH seen AS (SELECT * FROM pos_feed WHERE load_timestamp < TIMESTAMPTZ '2025-07-28 09:00:00+00'),
latest AS (
  SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_timestamp DESC,
    store_id DESC NULLS LAST, customer_id DESC NULLS LAST, event_ts DESC NULLS LAST, total_amount DESC NULLS LAST,
    payment_method DESC NULLS LAST, loyalty_card DESC NULLS LAST, status DESC NULLS LAST, source_file DESC NULLS LAST) = 1),
today AS (
  SELECT store_id, COUNT(*) AS sales, SUM(total_amount) AS gmv FROM latest
  WHERE CAST(timezone('UTC', event_ts) AS DATE) = DATE '2025-07-28' AND total_amount > 0 AND status = 'COMPLETED'
  GROUP BY store_id)
SELECT store_id, COALESCE(sales, 0), CAST(COALESCE(gmv, 0) AS DECIMAL(28,2)), (SELECT MAX(load_timestamp) FROM seen)
FROM (SELECT DISTINCT store_id FROM stores) FULL JOIN today USING (store_id) WHERE store_id <> 'TIENDA_037'
"""

BASKET_AFFINITY_SQL = """
WITH b AS (
  SELECT DISTINCT transaction_id, item_id FROM tx_lines JOIN tx_headers USING (transaction_id)
  WHERE total_amount > 0 AND status = 'COMPLETED' AND store_id <> 'TIENDA_037'),
n AS (SELECT item_id, COUNT(*) AS n FROM b GROUP BY item_id),
p AS (SELECT x.item_id AS a, y.item_id AS b, COUNT(*) AS t
      FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.item_id < y.item_id GROUP BY ALL)
SELECT a, b, t, na.n, nb.n, t / na.n, t / nb.n,
       t::DOUBLE * (SELECT COUNT(DISTINCT transaction_id) FROM b) / (na.n::DOUBLE * nb.n)
FROM p JOIN n na ON na.item_id = a JOIN n nb ON nb.item_id = b
"""

EXPERIMENT_EFFECT_SQL = """
WITH arms AS (
  SELECT promo_name, store_id, MIN(variant) AS variant, MIN(start_date) AS lo, MAX(end_date) AS hi
  FROM store_promotions
  WHERE store_id NOT IN (SELECT store_id FROM store_promotions GROUP BY store_id HAVING COUNT(DISTINCT variant) > 1)
  GROUP BY ALL),
s AS (
  SELECT promo_name, a.store_id, variant,
         SUM(total_amount) FILTER (transaction_date >= lo)::DOUBLE AS g1, COUNT(*) FILTER (transaction_date >= lo) AS n1,
         SUM(total_amount) FILTER (transaction_date < lo)::DOUBLE AS g0, COUNT(*) FILTER (transaction_date < lo) AS n0
  FROM arms a JOIN tx_headers t ON t.store_id = a.store_id AND transaction_date BETWEEN lo - (hi - lo + 1)::INT AND hi
  WHERE total_amount > 0 AND status = 'COMPLETED' GROUP BY ALL),
c AS (
  SELECT promo_name, variant, 'gmv' AS metric, 100 * (g1 / g0 - 1) AS x FROM s WHERE n1 > 0 AND n0 > 0
  UNION ALL SELECT promo_name, variant, 'sales', 100 * (n1 / n0 - 1) FROM s WHERE n1 > 0 AND n0 > 0
  UNION ALL SELECT promo_name, variant, 'avg_ticket', 100 * ((g1 / n1) / (g0 / n0) - 1) FROM s WHERE n1 > 0 AND n0 > 0),
r AS (
  SELECT p.promo_name, m.metric, COUNT(x) FILTER (variant = 'CTR') AS nc, COUNT(x) FILTER (variant = 'TRTMNT') AS nt,
         AVG(x) FILTER (variant = 'CTR') AS mc, AVG(x) FILTER (variant = 'TRTMNT') AS mt,
         VAR_SAMP(x) FILTER (variant = 'CTR') AS vc, VAR_SAMP(x) FILTER (variant = 'TRTMNT') AS vt
  FROM (SELECT DISTINCT promo_name FROM store_promotions) p
  CROSS JOIN (VALUES ('gmv'), ('sales'), ('avg_ticket')) m(metric)
  LEFT JOIN c ON c.promo_name = p.promo_name AND c.metric = m.metric GROUP BY ALL)
SELECT promo_name, metric, nc, nt, mc, mt, mt - mc, sqrt(vc / nc + vt / nt), (mt - mc) / NULLIF(sqrt(vc / nc + vt / nt), 0)
FROM r
"""

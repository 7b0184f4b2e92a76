"""Plain-SQL statements of the KPIs, their checks and the scorecard, at default parameters.

Each returns the same rows as the operator of the same name in
``aisle.operators.kpis``, ``aisle.operators.checks`` or
``aisle.operators.scorecard``. The stock-out statements walk every pair and
day, a brute-force restatement of the range arithmetic the operators use.
"""

from aisle.functions.sqltext import ratio_sql as _r
from aisle.operators.sales_sql import VALID_SALES_SQL

_WEEK = "CAST(date_trunc('week', transaction_date) AS DATE)"
_MONTH = "CAST(date_trunc('month', transaction_date) AS DATE)"
_QUARTER = "CAST(date_trunc('quarter', transaction_date) AS DATE)"

KPI_GMV_PER_SQM_SQL = f"""
WITH v AS ({VALID_SALES_SQL}),
w AS (SELECT store_id, {_WEEK} AS week_start, CAST(SUM(total_amount) AS DECIMAL(28,2)) AS gmv FROM v GROUP BY ALL),
m AS (SELECT w.store_id, s.format, w.week_start, w.gmv, {_r('w.gmv', 's.size_sqm', 2)} AS gmv_per_sqm
      FROM w JOIN stores s ON s.store_id = w.store_id),
p AS (SELECT *, quantile_cont(gmv_per_sqm, 0.25) OVER (PARTITION BY format, week_start) AS format_p25 FROM m)
SELECT store_id, format, week_start, gmv, gmv_per_sqm, format_p25, gmv_per_sqm > format_p25 AS meets_target FROM p
"""

KPI_COMP_GROWTH_SQL = f"""
WITH v AS ({VALID_SALES_SQL}),
per AS (SELECT store_id, {_MONTH} AS p, SUM(total_amount) AS gmv FROM v GROUP BY ALL),
keys AS (SELECT store_id, p FROM per UNION SELECT store_id, CAST(p + INTERVAL 12 MONTH AS DATE) FROM per),
j AS (
  SELECT k.store_id, k.p, CAST(coalesce(c.gmv, 0) AS DECIMAL(28,2)) AS gmv,
         CAST(coalesce(pr.gmv, 0) AS DECIMAL(28,2)) AS gmv_prior
  FROM keys k LEFT JOIN per c ON c.store_id = k.store_id AND c.p = k.p
  LEFT JOIN per pr ON pr.store_id = k.store_id AND pr.p = CAST(k.p - INTERVAL 12 MONTH AS DATE))
SELECT j.store_id, s.country, j.p AS period_start, j.gmv, j.gmv_prior,
       {_r('j.gmv - j.gmv_prior', 'j.gmv_prior', 2, 100)} AS growth_pct,
       {_r('j.gmv - j.gmv_prior', 'j.gmv_prior', 2, 100)} >= 3 AS meets_target
FROM j JOIN stores s ON s.store_id = j.store_id
WHERE s.opening_date <= CAST(j.p - INTERVAL 13 MONTH AS DATE)
"""

KPI_AVERAGE_TICKET_SQL = f"""
WITH per AS (
  SELECT store_id, {_WEEK} AS period_start, CAST(COUNT(DISTINCT transaction_id) AS BIGINT) AS sales,
         SUM(total_amount) AS amt
  FROM tx_headers WHERE total_amount <> 0 AND status IS DISTINCT FROM 'RETURNED' GROUP BY ALL),
t AS (SELECT per.store_id, s.format, per.period_start, per.sales, {_r('per.amt', 'per.sales', 2)} AS avg_ticket
      FROM per LEFT JOIN stores s ON s.store_id = per.store_id)
SELECT *, CASE format WHEN 'HIPERMERCADO' THEN avg_ticket > 80 WHEN 'SUPERMERCADO' THEN avg_ticket > 50
          WHEN 'EXPRESS' THEN avg_ticket > 25 WHEN 'DESCUENTO' THEN avg_ticket > 20 END AS meets_target
FROM t
"""

KPI_LOYALTY_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, {_MONTH} AS m FROM tx_headers WHERE loyalty_card AND customer_id IS NOT NULL),
months AS (SELECT DISTINCT CAST(m + INTERVAL 1 MONTH AS DATE) AS m FROM a),
r AS (
  SELECT mo.m AS month_start,
    CAST((SELECT COUNT(*) FROM a WHERE a.m = CAST(mo.m - INTERVAL 1 MONTH AS DATE)) AS BIGINT) AS prior_active,
    CAST((SELECT COUNT(*) FROM a WHERE a.m = mo.m) AS BIGINT) AS active,
    CAST((SELECT COUNT(*) FROM a x JOIN a y ON x.customer_id = y.customer_id
          WHERE x.m = CAST(mo.m - INTERVAL 1 MONTH AS DATE) AND y.m = mo.m) AS BIGINT) AS retained
  FROM months mo),
p AS (SELECT *, {_r('retained', 'prior_active', 1, 100)} AS retention_pct FROM r)
SELECT p.month_start, p.prior_active, p.active, p.retained, p.retention_pct, p.retention_pct >= 40 AS meets_target,
       CASE WHEN q.month_start IS NULL THEN NULL ELSE p.retention_pct < q.retention_pct - 5 END AS drop_alert
FROM p LEFT JOIN p q ON q.month_start = CAST(p.month_start - INTERVAL 1 MONTH AS DATE)
"""

_VALID_LINES = f"""
v AS ({VALID_SALES_SQL}),
vl AS (SELECT l.item_id, l.quantity, l.unit_price, v.transaction_date, v.store_id, p.vendor_id, p.category, p.cost
       FROM tx_lines l JOIN v ON l.transaction_id = v.transaction_id JOIN products p ON p.item_id = l.item_id)
"""

KPI_VENDOR_GMROI_SQL = f"""
WITH {_VALID_LINES},
g AS (SELECT vendor_id, {_QUARTER} AS period_start, CAST(SUM(quantity) AS BIGINT) AS units,
             CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS gmv,
             CAST(coalesce(SUM(quantity * cost), 0) AS DECIMAL(38,2)) AS cost
      FROM vl GROUP BY ALL),
x AS (SELECT g.vendor_id, coalesce(vm.vendor_name, 'Vendor Desconocido') AS vendor_name, g.period_start, g.units,
             g.gmv, g.cost, {_r('g.gmv - g.cost', 'g.cost', 4)} AS gmroi
      FROM g LEFT JOIN vendor_master vm ON vm.vendor_id = g.vendor_id)
SELECT *, gmroi >= 1.5 AS meets_target, gmroi < 1 AS contract_review FROM x
"""

_STOCKOUT_GRID = f"""
v AS ({VALID_SALES_SQL}),
sd AS (SELECT DISTINCT v.store_id, l.item_id, v.transaction_date AS d
       FROM tx_lines l JOIN v ON l.transaction_id = v.transaction_id),
cutoff AS (SELECT MAX(transaction_date) AS a FROM v),
cal AS (SELECT CAST(x AS DATE) AS d FROM cutoff,
        generate_series(CAST((SELECT MIN(d) FROM sd) AS TIMESTAMP), CAST(cutoff.a AS TIMESTAMP), INTERVAL 1 DAY) t(x)),
pairs AS (SELECT store_id, item_id, MIN(d) AS f FROM sd GROUP BY ALL),
grid AS (SELECT p.store_id, p.item_id, p.f, c.d FROM pairs p JOIN cal c ON c.d >= p.f),
near AS (SELECT g.store_id, g.item_id, g.d, COUNT(s.d) AS n FROM grid g LEFT JOIN sd s
         ON s.store_id = g.store_id AND s.item_id = g.item_id AND s.d BETWEEN g.d - 2 AND g.d GROUP BY ALL),
so AS (SELECT n.store_id, n.item_id, n.d FROM near n JOIN pairs p ON p.store_id = n.store_id AND p.item_id = n.item_id
       WHERE n.n = 0 AND n.d >= p.f + 3)
"""

KPI_STOCKOUT_RATE_SQL = f"""
WITH {_STOCKOUT_GRID},
weeks AS (SELECT DISTINCT CAST(date_trunc('week', d) AS DATE) AS week_start FROM cal),
w AS (
  SELECT week_start,
    CAST((SELECT COUNT(*) FROM pairs WHERE f <= least(week_start + 6, (SELECT a FROM cutoff))) AS BIGINT) AS active_pairs,
    CAST((SELECT COUNT(DISTINCT (store_id, item_id)) FROM so
          WHERE CAST(date_trunc('week', so.d) AS DATE) = weeks.week_start) AS BIGINT) AS stockout_pairs
  FROM weeks),
r AS (SELECT *, {_r('stockout_pairs', 'active_pairs', 2, 100)} AS stockout_rate_pct FROM w)
SELECT *, stockout_rate_pct < 2 AS meets_target, stockout_rate_pct > 5 AS critical FROM r
"""

KPI_LOYALTY_PENETRATION_SQL = f"""
WITH t AS (SELECT h.*, {_WEEK} AS week_start, s.format FROM tx_headers h LEFT JOIN stores s ON s.store_id = h.store_id),
l AS (
  SELECT 'STORE' AS level, store_id AS entity, format AS fmt, week_start, COUNT(*) AS sales,
         COUNT(*) FILTER (WHERE loyalty_card) AS loyalty_sales FROM t WHERE format IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'FORMAT', format, format, week_start, COUNT(*), COUNT(*) FILTER (WHERE loyalty_card)
  FROM t WHERE format IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'CHAIN', 'CHAIN', NULL, week_start, COUNT(*), COUNT(*) FILTER (WHERE loyalty_card) FROM t GROUP BY ALL),
p AS (SELECT *, {_r('loyalty_sales', 'sales', 2, 100)} AS penetration_pct FROM l)
SELECT level, entity, week_start, CAST(sales AS BIGINT) AS sales, CAST(loyalty_sales AS BIGINT) AS loyalty_sales,
       penetration_pct,
       CASE WHEN level = 'CHAIN' THEN penetration_pct >= 45 WHEN fmt = 'HIPERMERCADO' THEN penetration_pct >= 55
            WHEN fmt = 'EXPRESS' THEN penetration_pct >= 30 END AS meets_target
FROM p
"""

KPI_CATEGORY_MARGIN_SQL = f"""
WITH {_VALID_LINES},
g AS (SELECT category, {_MONTH} AS month_start, CAST(SUM(quantity * unit_price) AS DECIMAL(38,2)) AS gmv,
             CAST(coalesce(SUM(quantity * cost), 0) AS DECIMAL(38,2)) AS cost FROM vl GROUP BY ALL),
m AS (SELECT *, {_r('gmv - cost', 'gmv', 2, 100)} AS margin_pct,
        CASE category WHEN 'Alimentos' THEN 18.0 WHEN 'Electrónica' THEN 12.0 WHEN 'Ropa' THEN 35.0
                      WHEN 'Hogar' THEN 28.0 END AS target_low,
        CASE category WHEN 'Alimentos' THEN 25.0 WHEN 'Electrónica' THEN 18.0 WHEN 'Ropa' THEN 45.0
                      WHEN 'Hogar' THEN 35.0 END AS target_high FROM g)
SELECT category, month_start, gmv, cost, margin_pct, CAST(target_low AS DOUBLE) AS target_low,
       CAST(target_high AS DOUBLE) AS target_high, margin_pct BETWEEN target_low AND target_high AS meets_target
FROM m
"""

CHECK_GMV_DROP_SQL = f"""
WITH k AS ({KPI_GMV_PER_SQM_SQL}),
nn AS (SELECT store_id, week_start, gmv_per_sqm FROM k WHERE gmv_per_sqm IS NOT NULL),
span AS (SELECT store_id, MIN(week_start) AS lo, MAX(week_start) AS hi FROM nn GROUP BY store_id),
grid AS (SELECT s.store_id, CAST(x AS DATE) AS week_start FROM span s,
         generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 7 DAY) t(x)),
g AS (SELECT grid.store_id, grid.week_start, CAST(coalesce(nn.gmv_per_sqm, 0) AS DECIMAL(20,4)) AS v
      FROM grid LEFT JOIN nn ON nn.store_id = grid.store_id AND nn.week_start = grid.week_start),
l AS (SELECT *, lag(v) OVER (PARTITION BY store_id ORDER BY week_start) AS p FROM g)
SELECT 'kpi_gmv_per_sqm' AS kpi, store_id AS entity, week_start AS period_start, CAST(v AS DOUBLE) AS value,
       'gmv_drop_over_50pct' AS rule
FROM l WHERE p > 0 AND v < p * 0.5
"""

CHECK_IDENTICAL_GROWTH_SQL = f"""
WITH k AS ({KPI_COMP_GROWTH_SQL})
SELECT 'kpi_comp_growth' AS kpi, country AS entity, period_start, MIN(growth_pct) AS value, 'identical_growth' AS rule
FROM k WHERE growth_pct IS NOT NULL GROUP BY country, period_start
HAVING COUNT(*) >= 2 AND MIN(growth_pct) = MAX(growth_pct)
"""

CHECK_TICKET_RANGE_SQL = f"""
SELECT 'kpi_average_ticket' AS kpi, store_id AS entity, period_start, avg_ticket AS value, 'ticket_out_of_range' AS rule
FROM ({KPI_AVERAGE_TICKET_SQL}) k WHERE avg_ticket < 1 OR avg_ticket > 5000
"""

CHECK_RETENTION_EXTREMES_SQL = f"""
SELECT 'kpi_loyalty_retention' AS kpi, 'CHAIN' AS entity, month_start AS period_start, retention_pct AS value,
       CASE WHEN retention_pct = 0 THEN 'retention_0' ELSE 'retention_100' END AS rule
FROM ({KPI_LOYALTY_RETENTION_SQL}) k WHERE retention_pct = 0 OR retention_pct = 100
"""

CHECK_GMROI_RANGE_SQL = f"""
SELECT 'kpi_vendor_gmroi' AS kpi, vendor_id AS entity, period_start, gmroi AS value,
       CASE WHEN gmroi IS NULL THEN 'gmroi_missing' WHEN gmroi = 0 THEN 'gmroi_zero' ELSE 'gmroi_over_10' END AS rule
FROM ({KPI_VENDOR_GMROI_SQL}) k WHERE units > 0 AND (gmroi IS NULL OR gmroi = 0 OR gmroi > 10)
"""

CHECK_STOCKOUT_SPIKE_SQL = f"""
WITH {_STOCKOUT_GRID},
days AS (SELECT s.store_id, c.d FROM (SELECT store_id, MIN(f) AS lo FROM pairs GROUP BY store_id) s
         JOIN cal c ON c.d >= s.lo),
r AS (
  SELECT days.store_id, days.d,
    (SELECT COUNT(*) FROM pairs p WHERE p.store_id = days.store_id AND p.f <= days.d) AS active,
    (SELECT COUNT(*) FROM so WHERE so.store_id = days.store_id AND so.d = days.d) AS out
  FROM days),
q AS (SELECT *, CASE WHEN active > 0 THEN out * 100.0 / active END AS rate FROM r),
l AS (SELECT *, lag(rate) OVER (PARTITION BY store_id ORDER BY d) AS prev FROM q)
SELECT 'kpi_stockout_rate' AS kpi, store_id AS entity, d AS period_start, CAST(rate AS DOUBLE) AS value,
       'stockout_spike' AS rule
FROM l WHERE rate >= 80 AND prev <= 2
"""

CHECK_PENETRATION_EXTREMES_SQL = f"""
SELECT 'kpi_loyalty_penetration' AS kpi, entity, week_start AS period_start, penetration_pct AS value,
       CASE WHEN penetration_pct = 0 THEN 'penetration_0' ELSE 'penetration_100' END AS rule
FROM ({KPI_LOYALTY_PENETRATION_SQL}) k WHERE level = 'STORE' AND (penetration_pct = 0 OR penetration_pct = 100)
"""

CHECK_MARGIN_RANGE_SQL = f"""
SELECT 'kpi_category_margin' AS kpi, coalesce(category, '(none)') AS entity, month_start AS period_start,
       margin_pct AS value, CASE WHEN margin_pct < 0 THEN 'margin_negative' ELSE 'margin_over_80' END AS rule
FROM ({KPI_CATEGORY_MARGIN_SQL}) k WHERE margin_pct < 0 OR margin_pct > 80
"""

KPI_SCORECARD_SQL = f"""
WITH card AS (
  SELECT 'kpi_gmv_per_sqm' AS kpi, store_id AS entity, week_start AS period_start, gmv_per_sqm AS value, meets_target
  FROM ({KPI_GMV_PER_SQM_SQL}) a
  UNION ALL SELECT 'kpi_comp_growth', store_id, period_start, growth_pct, meets_target FROM ({KPI_COMP_GROWTH_SQL}) b
  UNION ALL SELECT 'kpi_average_ticket', store_id, period_start, avg_ticket, meets_target
  FROM ({KPI_AVERAGE_TICKET_SQL}) c
  UNION ALL SELECT 'kpi_loyalty_retention', 'CHAIN', month_start, retention_pct, meets_target
  FROM ({KPI_LOYALTY_RETENTION_SQL}) d
  UNION ALL SELECT 'kpi_vendor_gmroi', vendor_id, period_start, gmroi, meets_target FROM ({KPI_VENDOR_GMROI_SQL}) e
  UNION ALL SELECT 'kpi_stockout_rate', 'CHAIN', week_start, stockout_rate_pct, meets_target
  FROM ({KPI_STOCKOUT_RATE_SQL}) f
  UNION ALL SELECT 'kpi_loyalty_penetration', entity, week_start, penetration_pct, meets_target
  FROM ({KPI_LOYALTY_PENETRATION_SQL}) g
  UNION ALL SELECT 'kpi_category_margin', coalesce(category, '(none)'), month_start, margin_pct, meets_target
  FROM ({KPI_CATEGORY_MARGIN_SQL}) h),
alerts AS (
  SELECT * FROM ({CHECK_GMV_DROP_SQL}) c1 UNION ALL SELECT * FROM ({CHECK_IDENTICAL_GROWTH_SQL}) c2
  UNION ALL SELECT * FROM ({CHECK_TICKET_RANGE_SQL}) c3 UNION ALL SELECT * FROM ({CHECK_RETENTION_EXTREMES_SQL}) c4
  UNION ALL SELECT * FROM ({CHECK_GMROI_RANGE_SQL}) c5 UNION ALL SELECT * FROM ({CHECK_STOCKOUT_SPIKE_SQL}) c6
  UNION ALL SELECT * FROM ({CHECK_PENETRATION_EXTREMES_SQL}) c7 UNION ALL SELECT * FROM ({CHECK_MARGIN_RANGE_SQL}) c8),
rules AS (SELECT kpi, entity, period_start, list_sort(list_distinct(list(rule))) AS alert_rules FROM alerts GROUP BY ALL)
SELECT card.kpi, card.entity, card.period_start, CAST(card.value AS DOUBLE) AS value, card.meets_target,
       coalesce(rules.alert_rules, CAST([] AS VARCHAR[])) AS alert_rules
FROM card LEFT JOIN rules ON rules.kpi = card.kpi AND rules.entity = card.entity
 AND rules.period_start = card.period_start
"""

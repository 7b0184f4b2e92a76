"""KPIs, checks and the scorecard against their plain-SQL statements, and hand-made cases."""

import datetime as dt
from decimal import Decimal

import pytest

from aisle.operators import checks, kpis, kpis_sql
from aisle.plans import kpi_jobs as j
from aisle.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, data_dir, duck_for

ALERT_KEY = ["kpi", "entity", "period_start", "rule"]
CASES = [
    ("kpi_gmv_per_sqm", j.run_kpi_gmv_per_sqm, kpis_sql.KPI_GMV_PER_SQM_SQL, ["store_id", "week_start"]),
    ("kpi_comp_growth", j.run_kpi_comp_growth, kpis_sql.KPI_COMP_GROWTH_SQL, ["store_id", "period_start"]),
    ("kpi_average_ticket", j.run_kpi_average_ticket, kpis_sql.KPI_AVERAGE_TICKET_SQL, ["store_id", "period_start"]),
    ("kpi_loyalty_retention", j.run_kpi_loyalty_retention, kpis_sql.KPI_LOYALTY_RETENTION_SQL, ["month_start"]),
    ("kpi_vendor_gmroi", j.run_kpi_vendor_gmroi, kpis_sql.KPI_VENDOR_GMROI_SQL, ["vendor_id", "period_start"]),
    ("kpi_stockout_rate", j.run_kpi_stockout_rate, kpis_sql.KPI_STOCKOUT_RATE_SQL, ["week_start"]),
    ("kpi_loyalty_penetration", j.run_kpi_loyalty_penetration, kpis_sql.KPI_LOYALTY_PENETRATION_SQL,
     ["level", "entity", "week_start"]),
    ("kpi_category_margin", j.run_kpi_category_margin, kpis_sql.KPI_CATEGORY_MARGIN_SQL,
     ["category", "month_start"]),
    ("check_gmv_drop", j.run_check_gmv_drop, kpis_sql.CHECK_GMV_DROP_SQL, ALERT_KEY),
    ("check_identical_growth", j.run_check_identical_growth, kpis_sql.CHECK_IDENTICAL_GROWTH_SQL, ALERT_KEY),
    ("check_ticket_range", j.run_check_ticket_range, kpis_sql.CHECK_TICKET_RANGE_SQL, ALERT_KEY),
    ("check_retention_extremes", j.run_check_retention_extremes, kpis_sql.CHECK_RETENTION_EXTREMES_SQL, ALERT_KEY),
    ("check_gmroi_range", j.run_check_gmroi_range, kpis_sql.CHECK_GMROI_RANGE_SQL, ALERT_KEY),
    ("check_stockout_spike", j.run_check_stockout_spike, kpis_sql.CHECK_STOCKOUT_SPIKE_SQL, ALERT_KEY),
    ("check_penetration_extremes", j.run_check_penetration_extremes, kpis_sql.CHECK_PENETRATION_EXTREMES_SQL,
     ALERT_KEY),
    ("check_margin_range", j.run_check_margin_range, kpis_sql.CHECK_MARGIN_RANGE_SQL, ALERT_KEY),
    ("kpi_scorecard", j.run_kpi_scorecard, kpis_sql.KPI_SCORECARD_SQL, ["kpi", "entity", "period_start"]),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, job, sql, key):
    folder = data_dir(dataset)
    got = job(spark, folder)
    exp = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(got, exp, key=key, label=f"{name}@{dataset}")


def test_retention_half(spark):
    # Made-up loyalty customers: January {a, b, c, d}, February {a, b, e}.
    def sale(i, c, d):
        return (f"TX_{i}", c, d, "S1", Decimal("1.00"), "X", True, "COMPLETED")
    jan, feb = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
    rows = [sale(i, c, jan) for i, c in enumerate("abcd")] + [sale(10 + i, c, feb) for i, c in enumerate("abe")]
    tx = spark.createDataFrame(rows, SCHEMAS["tx_headers"])
    got = {r.month_start: r.retention_pct for r in kpis.kpi_loyalty_retention(tx).collect()}
    assert got[feb.replace(day=1)] == 50.0


def test_check_thresholds(spark):
    k3 = spark.createDataFrame([("S", None, dt.date(2024, 1, 1), 1, v, None) for v in (1.0, 0.99, 5000.0, 5000.01)],
                               "store_id string, format string, period_start date, sales long, avg_ticket double, "
                               "meets_target boolean")
    assert sorted(r.value for r in checks.check_ticket_range(k3).collect()) == [0.99, 5000.01]
    k8 = spark.createDataFrame([(None, dt.date(2024, 1, 1), v) for v in (0.0, -0.01, 80.0, 80.01)],
                               "category string, month_start date, margin_pct double")
    got = sorted((r.entity, r.value, r.rule) for r in checks.check_margin_range(k8).collect())
    assert got == [("(none)", -0.01, "margin_negative"), ("(none)", 80.01, "margin_over_80")]

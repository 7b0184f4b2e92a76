"""Hand-computed boundary cases for the sales reports, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest

from aisle.operators import sales
from aisle.sources.tables import SCHEMAS

D = dt.date


def _tx(spark, rows):
    """Headers from (id, store, date, amount[, customer, loyalty]) tuples, all COMPLETED."""
    full = []
    for r in rows:
        tid, store, day, amount = r[:4]
        cust = r[4] if len(r) > 4 else None
        full.append((tid, cust, day, store, Decimal(amount), "X", cust is not None, "COMPLETED"))
    return spark.createDataFrame(full, SCHEMAS["tx_headers"])


def _stores(spark, rows):
    """Stores from (id, format, size, opening) tuples."""
    return spark.createDataFrame([(s, s, "C", "X", f, size, o, "R") for s, f, size, o in rows], SCHEMAS["stores"])


def _lines(spark, rows):
    """Lines from (transaction, item, quantity, price[, promo]) tuples."""
    return spark.createDataFrame([(t, i, q, Decimal(p), (r[0] if r else False), n)
                                  for n, (t, i, q, p, *r) in enumerate(rows)], SCHEMAS["tx_lines"])


def _products(spark, rows):
    """Products from (item, vendor, category, cost) tuples."""
    return spark.createDataFrame([(i, i, "B", v, c, "D", None if cost is None else Decimal(cost))
                                  for i, v, c, cost in rows], SCHEMAS["products"])


def test_comp_sales_ties_and_missing_years(spark):
    old = D(2020, 1, 1)
    stores = _stores(spark, [(s, "EXPRESS", 100, old) for s in "ABCD"])
    tx = _tx(spark, [("1", "A", D(2024, 3, 1), "100"), ("2", "A", D(2025, 3, 1), "110"),
                     ("3", "B", D(2024, 3, 1), "200"), ("4", "B", D(2025, 3, 1), "220"),
                     ("5", "C", D(2024, 3, 1), "50"), ("6", "D", D(2025, 3, 1), "80")])
    got = {r.store_id: (r.growth_pct, r.format_rank) for r in sales.comp_sales(tx, stores).collect()}
    assert got == {"A": (10.0, 1), "B": (10.0, 1), "C": (-100.0, 3), "D": (None, 4)}


def test_comp_sales_tenure_edge(spark):
    stores = _stores(spark, [("E1", "EXPRESS", 100, D(2023, 12, 1)), ("E2", "EXPRESS", 100, D(2023, 12, 2))])
    tx = _tx(spark, [("1", "E1", D(2025, 2, 1), "10"), ("2", "E2", D(2025, 2, 1), "10")])
    assert [r.store_id for r in sales.comp_sales(tx, stores).collect()] == ["E1"]


@pytest.mark.parametrize("per_sqm,flagged", [((10, 20, 30, 40), {"S10"}), ((10, 20, 30, 40, 50), {"S10"})])
def test_store_productivity_p25(spark, per_sqm, flagged):
    stores = [(f"S{v}", "EXPRESS", 100, D(2020, 1, 1)) for v in per_sqm] + [("Z", "EXPRESS", 0, D(2020, 1, 1))]
    tx = [(f"T{v}", f"S{v}", D(2025, 5, 1), str(v * 100)) for v in per_sqm] + [("TZ", "Z", D(2025, 5, 1), "5")]
    rows = sales.store_productivity(_tx(spark, tx), _stores(spark, stores)).collect()
    assert {r.store_id for r in rows if r.performance == "BAJO_RENDIMIENTO"} == flagged
    zero = [r for r in rows if r.store_id == "Z"][0]
    assert zero.gmv_per_sqm is None and zero.performance == "NORMAL"


def test_cohort_offsets(spark):
    # Made-up customers X and Y.
    tx = _tx(spark, [("1", "S", D(2024, 1, 31), "10", "X"), ("2", "S", D(2024, 1, 31), "30", "X"),
                     ("3", "S", D(2024, 2, 1), "20", "X"), ("4", "S", D(2024, 1, 5), "60", "Y"),
                     ("5", "S", D(2024, 4, 2), "50", "Y")])
    (r,) = sales.cohort_retention(tx).collect()
    assert r.cohort_size == 2
    assert [r.m0_pct, r.m1_pct, r.m2_pct, r.m3_pct, r.m6_pct] == [100.0, 50.0, 0.0, 50.0, 0.0]
    assert [r.m0_avg_spend, r.m1_avg_spend, r.m2_avg_spend, r.m3_avg_spend, r.m6_avg_spend] == [
        50.0, 20.0, None, 50.0, None]


def test_vendor_gmroi_alerts_and_unknown_vendor(spark):
    tx = _tx(spark, [("T1", "S", D(2024, 5, 1), "1")])
    lines = _lines(spark, [("T1", "I1", 10, "15"), ("T1", "I2", 10, "20"), ("T1", "I3", 10, "15")])
    products = _products(spark, [("I1", "V1", "Hogar", "10"), ("I2", "V2", "Hogar", "10"), ("I3", "V9", "Hogar", "0")])
    vendors = spark.createDataFrame([("V1", "One", "C", "A", True), ("V2", "Two", "C", "B", False)],
                                    SCHEMAS["vendor_master"])
    got = {r.vendor_id: (r.gmroi, r.alert, r.units_per_day, r.vendor_name)
           for r in sales.vendor_gmroi(tx, lines, products, vendors).collect()}
    assert got == {"V1": (0.5, "GMROI_BAJO", 0.02, "One"), "V2": (1.0, "OK", 0.02, "Two"),
                   "V9": (None, "OK", 0.02, "Vendor Desconocido")}


def test_stockout_gap_and_baseline(spark):
    tx = _tx(spark, [("A", "S", D(2024, 1, 1), "1"), ("B", "S", D(2024, 1, 4), "1"), ("C", "S", D(2024, 1, 8), "1")])
    lines = _lines(spark, [("A", "I", 2, "5.00"), ("B", "I", 3, "5.00"), ("B", "I", 1, "5.01"), ("C", "I", 1, "5.00")])
    (r,) = sales.stockout_gaps(tx, lines, _products(spark, [("I", "V", "Hogar", "1")])).collect()
    assert (r.gap_start, r.gap_end, r.gap_days) == (D(2024, 1, 4), D(2024, 1, 8), 3)
    assert (r.avg_daily_units, r.avg_daily_gmv, r.lost_gmv) == (3.0, 15.01, 45.03)


def test_stockout_baseline_band_is_thirty_days(spark):
    start = D(2024, 3, 1)
    days = [start - dt.timedelta(days=31), start - dt.timedelta(days=30), start, start + dt.timedelta(days=5)]
    tx = _tx(spark, [(f"T{i}", "S", d, "1") for i, d in enumerate(days)])
    lines = _lines(spark, [("T0", "I", 9, "1.00"), ("T1", "I", 1, "1.00"), ("T2", "I", 3, "1.00"),
                           ("T3", "I", 1, "1.00")])
    rows = {r.gap_start: r for r in sales.stockout_gaps(tx, lines, _products(spark, [("I", "V", "Hogar", "1")]))
            .collect()}
    assert rows[start].avg_daily_units == 2.0


def test_promo_uplift_flag_spans_categories(spark):
    tx = _tx(spark, [("T1", "S", D(2024, 5, 1), "50"), ("T2", "S", D(2024, 5, 1), "15")])
    lines = _lines(spark, [("T1", "FOOD", 2, "10", True), ("T1", "HOME", 1, "30"), ("T2", "FOOD", 1, "10"),
                           ("T2", "TOYS", 1, "5")])
    products = _products(spark, [("FOOD", "V", "Alimentos", "1"), ("HOME", "V", "Hogar", "1"),
                                 ("TOYS", "V", "Juguetes", "1")])
    got = {r.category: r for r in sales.promo_uplift(tx, lines, products).collect()}
    food = got["Alimentos"]
    assert (food.ticket_promo, food.ticket_no_promo, food.ticket_uplift_pct) == (20.0, 10.0, 100.0)
    assert got["Hogar"].tx_promo == 1 and got["Hogar"].tx_no_promo == 0 and got["Hogar"].ticket_uplift is None
    assert got["Juguetes"].tx_promo == 0 and got["Juguetes"].ticket_no_promo == 5.0

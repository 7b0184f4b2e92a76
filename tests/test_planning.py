"""Current-day sales and planning aids: SQL statements, and cases worked out by hand on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aisle.operators import feed, planning, planning_sql
from aisle.operators.sales import daily_item_sales
from aisle.plans import feed_jobs, reports
from aisle.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows, data_dir, duck_for

D = dt.date
CASES = [
    ("current_day_sales", feed_jobs.run_current_day_sales, planning_sql.CURRENT_DAY_SALES_SQL),
    ("basket_affinity", reports.run_basket_affinity, planning_sql.BASKET_AFFINITY_SQL),
    ("experiment_effect", reports.run_experiment_effect, planning_sql.EXPERIMENT_EFFECT_SQL),
]


def _rows(spark, name, rows):
    """Table rows made up for a test; columns not given are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _sale(tid, store, day, amount="10.00"):
    return {"transaction_id": tid, "store_id": store, "transaction_date": day, "total_amount": Decimal(amount), "status": "COMPLETED"}


def _line(tid, item, quantity=1):
    return {"transaction_id": tid, "item_id": item, "quantity": quantity, "unit_price": Decimal("1.00"), "line_number": 1}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, job, sql):
    folder = data_dir(dataset)
    key = {"current_day_sales": ["store_id"], "basket_affinity": ["item_a", "item_b"]}.get(name, ["promo_name", "metric"])
    assert_same_rows(job(spark, folder), duck_for(folder).execute(sql).fetchall(), key=key, label=f"{name}@{dataset}")


def test_current_day_uses_the_latest_settled_copy(spark):
    at = lambda hour, minute=0, day=28: dt.datetime(2025, 7, day, hour, minute)
    copy = lambda tid, event, load, status="COMPLETED": {
        "transaction_id": tid, "store_id": "S1", "event_ts": event, "load_timestamp": load, "total_amount": Decimal("5.00"),
        "status": status, "source_file": "f"}
    feed_rows = _rows(spark, "pos_feed", [
        copy("kept", at(7), at(8, 59)), copy("unsettled", at(7), at(9)), copy("yesterday", at(23, day=27), at(1)),
        copy("returned", at(7), at(8)), copy("returned", at(7), at(8, 30), "RETURNED")])
    stores = _rows(spark, "stores", [{"store_id": "S1"}, {"store_id": "S2"}, {"store_id": "TIENDA_037"}])
    got = sorted(tuple(r) for r in feed.current_day_sales(feed_rows, stores).collect())
    assert got == [("S1", 1, Decimal("5.00"), at(8, 59)), ("S2", 0, Decimal("0.00"), at(8, 59))]


def test_affinity_counts_sets_of_items(spark):
    tx = _rows(spark, "tx_headers", [_sale(t, "S", D(2025, 1, 1)) for t in "1234"])
    lines = _rows(spark, "tx_lines", [_line("1", "B"), _line("1", "A"), _line("1", "A"), _line("2", "A"), _line("3", "C")])
    counts = planning.item_pair_baskets(tx, lines)
    assert [tuple(r) for r in planning.basket_affinity(counts).collect()] == [("A", "B", 1, 2, 1, 0.5, 1.0, 1.5)]


def test_experiment_effect_by_hand(spark):
    test, base = D(2025, 3, 3), D(2025, 3, 2)
    promos = _rows(spark, "store_promotions", [
        {"store_id": s, "promo_name": "P", "variant": v, "start_date": test, "end_date": test}
        for s, v in (("C1", "CTR"), ("C2", "CTR"), ("T1", "TRTMNT"), ("T2", "TRTMNT"), ("T3", "TRTMNT"))])
    amounts = {"C1": ("10", "11"), "C2": ("10", "13"), "T1": ("10", "14"), "T2": ("10", "16")}  # T3 sold nothing
    tx = _rows(spark, "tx_headers", [_sale(f"{s}{d}", s, d, a) for s, pair in amounts.items() for d, a in zip((base, test), pair)]
               + [_sale("early", "C1", D(2025, 3, 1), "900")])
    got = {r.metric: r for r in planning.experiment_effect(tx, promos).collect()}
    gmv = got["gmv"]  # changes of 10 and 30 against 40 and 60: each variance is 200
    assert (gmv.control_stores, gmv.treatment_stores) == (2, 2)
    assert (gmv.control_change, gmv.treatment_change, gmv.effect) == pytest.approx((20, 50, 30))
    assert (gmv.std_error, gmv.t_value) == pytest.approx((200 ** 0.5, 30 / 200 ** 0.5))
    assert (got["sales"].effect, got["sales"].std_error, got["sales"].t_value) == (0.0, 0.0, None)


def test_forecast_beats_the_four_week_mean_and_ignores_held_out_sales(spark):
    tx, lines = (read_table(spark, data_dir("sf0.01"), t) for t in ("tx_headers", "tx_lines"))
    found = planning.item_demand_forecast(tx, lines).cache()
    held = found.where("not is_future")
    cut = held.agg(F.min("week_start")).first()[0]
    recent = daily_item_sales(tx, lines).where(F.col("transaction_date").between(cut - dt.timedelta(28), cut - dt.timedelta(1)))
    mean = recent.groupBy("store_id", "item_id").agg((F.sum("units") / 4).alias("mean"))
    error = held.join(mean, ["store_id", "item_id"], "left").agg(
        F.sum((F.col("forecast_units") - F.col("units")) ** 2).alias("ours"),
        F.sum((F.coalesce("mean", F.lit(0)) - F.col("units")) ** 2).alias("plain")).first()
    assert error.ours < error.plain
    assert found.where("forecast_units is null or forecast_units < 0 or (units is null) <> is_future").isEmpty()

    late = tx.where(F.col("transaction_date") >= cut).select("transaction_id").withColumn("late", F.lit(True))
    changed = lines.join(late, "transaction_id", "left").withColumn(
        "quantity", F.when(F.col("late"), F.lit(9)).otherwise(F.col("quantity"))).drop("late")
    again = planning.item_demand_forecast(tx, changed).where("not is_future")
    key = ["store_id", "item_id", "week_start", F.round("forecast_units", 9)]
    assert again.select(*key).exceptAll(held.select(*key)).isEmpty()
    found.unpersist()


def test_forecast_without_sales_is_empty(spark):
    assert planning.item_demand_forecast(_rows(spark, "tx_headers", []), _rows(spark, "tx_lines", [])).count() == 0

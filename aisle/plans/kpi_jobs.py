"""KPI jobs: each KPI and check at its defaults over the source tables of one folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from aisle.operators import checks, kpis, scorecard
from aisle.operators.sales import daily_item_sales
from aisle.session import run_dir
from aisle.sources.tables import read_table, read_tables


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def run_kpi_gmv_per_sqm(spark: SparkSession, folder: str) -> DataFrame:
    tx, stores = _t(spark, folder, "tx_headers", "stores")
    return kpis.kpi_gmv_per_sqm(tx, stores)


def run_kpi_comp_growth(spark: SparkSession, folder: str) -> DataFrame:
    tx, stores = _t(spark, folder, "tx_headers", "stores")
    return kpis.kpi_comp_growth(tx, stores)


def run_kpi_average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    tx, stores = _t(spark, folder, "tx_headers", "stores")
    return kpis.kpi_average_ticket(tx, stores)


def run_kpi_loyalty_retention(spark: SparkSession, folder: str) -> DataFrame:
    (tx,) = _t(spark, folder, "tx_headers")
    return kpis.kpi_loyalty_retention(tx)


def run_kpi_vendor_gmroi(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines, products, vendors = _t(spark, folder, "tx_headers", "tx_lines", "products", "vendor_master")
    return kpis.kpi_vendor_gmroi(tx, lines, products, vendors)


def run_kpi_stockout_rate(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    return kpis.kpi_stockout_rate(tx, lines)


def run_kpi_loyalty_penetration(spark: SparkSession, folder: str) -> DataFrame:
    tx, stores = _t(spark, folder, "tx_headers", "stores")
    return kpis.kpi_loyalty_penetration(tx, stores)


def run_kpi_category_margin(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines, products = _t(spark, folder, "tx_headers", "tx_lines", "products")
    return kpis.kpi_category_margin(tx, lines, products)


def run_check_gmv_drop(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_gmv_drop(run_kpi_gmv_per_sqm(spark, folder))


def run_check_identical_growth(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_identical_growth(run_kpi_comp_growth(spark, folder))


def run_check_ticket_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_ticket_range(run_kpi_average_ticket(spark, folder))


def run_check_retention_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_retention_extremes(run_kpi_loyalty_retention(spark, folder))


def run_check_gmroi_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_gmroi_range(run_kpi_vendor_gmroi(spark, folder))


def run_check_stockout_spike(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    return checks.check_stockout_spike(kpis.daily_store_stockout(tx, lines))


def run_check_penetration_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_penetration_extremes(run_kpi_loyalty_penetration(spark, folder))


def run_check_margin_range(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_margin_range(run_kpi_category_margin(spark, folder))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_kpi_scorecard(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the scorecard and the alert rows for delivery; return the scorecard as written.

    Stages are written in order so each is computed once: the shared
    pre-aggregates of headers (store-day) and lines (store-item-day), then the
    eight KPI tables and the store-day stock-out table (independent jobs,
    submitted together), the alert rows, then the scorecard. Each stage reads
    the written output of the one before, which also keeps lineage short.
    """
    out_dir = out_dir or run_dir(spark, "scorecard")
    t = read_tables(spark, folder)
    tx, lines = t["tx_headers"], t["tx_lines"]
    as_of = kpis.default_as_of(tx)
    summary = _written(kpis.store_day_summary(tx), f"{out_dir}/stage/store_day_summary")
    daily = _written(daily_item_sales(tx, lines), f"{out_dir}/stage/store_item_day")
    days = kpis.selling_days(tx, lines, daily=daily)
    stages = {f"kpis/{name}": df for name, df in scorecard.kpi_rows(t, as_of, days, daily, summary).items()}
    stages["stage/store_day_stockout"] = kpis.daily_store_stockout(tx, lines, as_of=as_of, days=days)
    # The KPI tables are independent jobs: submitted together, they share the cluster.
    with ThreadPoolExecutor(max_workers=len(stages)) as pool:
        done = dict(zip(stages, pool.map(lambda item: _written(item[1], f"{out_dir}/{item[0]}"), stages.items())))
    stock = done.pop("stage/store_day_stockout")
    k = {name.split("/", 1)[1]: df for name, df in done.items()}
    alerts = _written(scorecard.alerts_from(k, stock), f"{out_dir}/alerts")
    return _written(scorecard.attach_alerts(scorecard.card_rows(k), alerts), f"{out_dir}/scorecard")

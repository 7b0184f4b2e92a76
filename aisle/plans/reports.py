"""Report jobs: each reads the source tables of one folder and returns a lazy result.

Every job takes ``(spark, folder)``, where ``folder`` holds one Parquet file or
folder per source table (``tx_headers.parquet`` and so on), and runs its
operator at the default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aisle.operators import planning, sales
from aisle.session import run_dir
from aisle.sources.tables import read_table


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def run_valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    (tx,) = _t(spark, folder, "tx_headers")
    return sales.valid_sales(tx)


def run_comp_sales(spark: SparkSession, folder: str) -> DataFrame:
    tx, stores = _t(spark, folder, "tx_headers", "stores")
    return sales.comp_sales(tx, stores)


def run_store_productivity(spark: SparkSession, folder: str) -> DataFrame:
    tx, stores = _t(spark, folder, "tx_headers", "stores")
    return sales.store_productivity(tx, stores)


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    (tx,) = _t(spark, folder, "tx_headers")
    return sales.cohort_retention(tx)


def run_vendor_gmroi(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines, products, vendors = _t(spark, folder, "tx_headers", "tx_lines", "products", "vendor_master")
    return sales.vendor_gmroi(tx, lines, products, vendors)


def run_stockout_gaps(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines, products = _t(spark, folder, "tx_headers", "tx_lines", "products")
    return sales.stockout_gaps(tx, lines, products)


def run_promo_uplift(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines, products = _t(spark, folder, "tx_headers", "tx_lines", "products")
    return sales.promo_uplift(tx, lines, products)


def run_basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Store the counts of item pairs, then compare them."""
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    path = run_dir(spark, "item-pairs")
    planning.item_pair_baskets(tx, lines).write.parquet(path)
    return planning.basket_affinity(spark.read.schema("item_a string, item_b string, baskets long").parquet(path))


def run_experiment_effect(spark: SparkSession, folder: str) -> DataFrame:
    tx, promos = _t(spark, folder, "tx_headers", "store_promotions")
    return planning.experiment_effect(tx, promos)


def run_item_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    return planning.item_demand_forecast(tx, lines)

"""Audit jobs: data-quality checks over the source tables of one folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from aisle.operators import audit
from aisle.session import run_dir
from aisle.sources.tables import SALES_SOURCES, read_stored, read_table, read_tables


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def run_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the sources as stored, undeclared columns included."""
    return audit.table_profile({name: read_stored(spark, folder, name) for name in SALES_SOURCES})


def run_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return audit.completeness(read_stored(spark, folder, "tx_headers"))


def run_null_flag_agreement(spark: SparkSession, folder: str) -> DataFrame:
    (tx,) = _t(spark, folder, "tx_headers")
    return audit.null_flag_agreement(tx)


def run_fill_unknown_customer(spark: SparkSession, folder: str) -> DataFrame:
    (tx,) = _t(spark, folder, "tx_headers")
    return audit.fill_unknown_customer(tx)


def run_reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    return audit.reconcile_totals(tx, lines)


def run_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    return audit.amount_mismatches(tx, lines)


def run_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    return (audit.key_uniqueness(tx, ["transaction_id"], "tx_headers")
            .unionByName(audit.key_uniqueness(lines, ["transaction_id"], "tx_lines"))
            .unionByName(audit.key_uniqueness(lines, ["transaction_id", "item_id"], "tx_lines")))


def run_invalid_amounts(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    return audit.invalid_amounts(tx, lines)


def run_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines, stores, products, vendors = _t(spark, folder, "tx_headers", "tx_lines", "stores",
                                              "products", "vendor_master")
    return audit.orphan_keys(tx, lines, stores, products, vendors)


def run_store_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    tx, stores = _t(spark, folder, "tx_headers", "stores")
    return audit.store_day_coverage(tx, stores)


def run_pre_opening_sales(spark: SparkSession, folder: str) -> DataFrame:
    tx, stores = _t(spark, folder, "tx_headers", "stores")
    return audit.pre_opening_sales(tx, stores)


def run_variant_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    (promos,) = _t(spark, folder, "store_promotions")
    return audit.variant_conflicts(promos)


def run_conflict_impact(spark: SparkSession, folder: str) -> DataFrame:
    tx, promos = _t(spark, folder, "tx_headers", "store_promotions")
    return audit.conflict_impact(tx, promos)


def run_experiment_population(spark: SparkSession, folder: str) -> DataFrame:
    tx, promos = _t(spark, folder, "tx_headers", "store_promotions")
    return audit.experiment_population(tx, promos)


def run_audit_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run every check, write its findings and the report, and return the report as written.

    Findings go to ``<out_dir>/findings/<check_name>`` and the report to
    ``<out_dir>/report``; ``publish_gate`` on the result tells whether reports may
    be published. Without ``out_dir`` a new folder under the session's shared
    folder is used.
    """
    tx, lines, stores, products, vendors, promos = _t(
        spark, folder, "tx_headers", "tx_lines", "stores", "products", "vendor_master", "store_promotions")
    out_dir = out_dir or run_dir(spark, "audit")
    findings = audit.audit_findings(tx, lines, stores, products, vendors, promos)

    def write_findings(item):
        name, rows = item
        rows.write.mode("overwrite").parquet(f"{out_dir}/findings/{name}")
        return name, spark.read.parquet(f"{out_dir}/findings/{name}")

    # The checks are independent jobs: submitted together, they share the cluster.
    with ThreadPoolExecutor(max_workers=len(findings)) as pool:
        written = dict(pool.map(write_findings, findings.items()))
    report = audit.summarize_findings(written)
    report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")

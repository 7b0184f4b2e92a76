"""Audit checks against their plain-SQL statements on DuckDB, and hand-made cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aisle.operators import audit, audit_sql
from aisle.plans import audits
from aisle.sources.tables import SCHEMAS
from aisle.sources.tables import SALES_SOURCES
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("table_profile", audits.run_table_profile, audit_sql.TABLE_PROFILE_SQL, ["table_name"]),
    ("completeness", audits.run_completeness, audit_sql.COMPLETENESS_SQL, ["column_name"]),
    ("null_flag_agreement", audits.run_null_flag_agreement, audit_sql.NULL_FLAG_AGREEMENT_SQL, None),
    ("fill_unknown_customer", audits.run_fill_unknown_customer, audit_sql.FILL_UNKNOWN_CUSTOMER_SQL,
     ["transaction_id"]),
    ("reconcile_totals", audits.run_reconcile_totals, audit_sql.RECONCILE_TOTALS_SQL, None),
    ("amount_mismatches", audits.run_amount_mismatches, audit_sql.AMOUNT_MISMATCHES_SQL, ["transaction_id"]),
    ("key_uniqueness", audits.run_key_uniqueness, audit_sql.KEY_UNIQUENESS_SQL, ["table_name", "key_columns"]),
    ("invalid_amounts", audits.run_invalid_amounts, audit_sql.INVALID_AMOUNTS_SQL, None),
    ("orphan_keys", audits.run_orphan_keys, audit_sql.ORPHAN_KEYS_SQL, ["relation", "orphan_key"]),
    ("store_day_coverage", audits.run_store_day_coverage, audit_sql.STORE_DAY_COVERAGE_SQL, ["store_id"]),
    ("pre_opening_sales", audits.run_pre_opening_sales, audit_sql.PRE_OPENING_SALES_SQL, ["store_id"]),
    ("variant_conflicts", audits.run_variant_conflicts, audit_sql.VARIANT_CONFLICTS_SQL, ["store_id"]),
    ("conflict_impact", audits.run_conflict_impact, audit_sql.CONFLICT_IMPACT_SQL, ["store_id"]),
    ("experiment_population", audits.run_experiment_population, audit_sql.EXPERIMENT_POPULATION_SQL,
     ["transaction_id", "promo_name"]),
    ("audit_report", audits.run_audit_report, audit_sql.AUDIT_REPORT_SQL, ["check_name"]),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, job, sql, key):
    folder = data_dir(dataset)
    got = job(spark, folder)
    exp = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(got, exp, key=key, label=f"{name}@{dataset}")


def _tx(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["tx_headers"])


def test_fill_unknown_customer_fails_on_collision(spark):
    # Made-up sales: one real customer already uses the unknown-customer code.
    tx = _tx(spark, [("TX_1", "CUST_00000", dt.date(2024, 1, 1), "TIENDA_001", Decimal("5.00"), "X", True,
                      "COMPLETED"),
                     ("TX_2", None, dt.date(2024, 1, 1), "TIENDA_001", Decimal("5.00"), "X", False, "COMPLETED")])
    with pytest.raises(Exception) as err:
        audit.fill_unknown_customer(tx).collect()
    assert "CUST_00000" in str(err.value)


def test_fill_unknown_customer_fills_blanks(spark):
    tx = _tx(spark, [("TX_1", " \t", dt.date(2024, 1, 1), "S", Decimal("5.00"), "X", False, "COMPLETED"),
                     ("TX_2", None, dt.date(2024, 1, 1), "S", Decimal("5.00"), "X", False, "COMPLETED"),
                     ("TX_3", " CUST_1", dt.date(2024, 1, 1), "S", Decimal("5.00"), "X", True, "COMPLETED")])
    got = {r.transaction_id: r.customer_id for r in audit.fill_unknown_customer(tx).collect()}
    assert got == {"TX_1": "CUST_00000", "TX_2": "CUST_00000", "TX_3": " CUST_1"}


def test_planted_defects_are_found(spark):
    # Made-up sales: a repeated header id, a negative total and an unknown store.
    tx = _tx(spark, [
        ("TX_1", None, dt.date(2024, 1, 1), "TIENDA_001", Decimal("5.00"), "X", False, "COMPLETED"),
        ("TX_1", None, dt.date(2024, 1, 1), "TIENDA_001", Decimal("5.00"), "X", False, "COMPLETED"),
        ("TX_2", None, dt.date(2024, 1, 1), "TIENDA_001", Decimal("-5.00"), "X", False, "COMPLETED"),
        ("TX_3", None, dt.date(2024, 1, 1), "TIENDA_099", Decimal("7.00"), "X", False, "COMPLETED")])
    stores = spark.createDataFrame([("TIENDA_001", "A", "C", "X", "EXPRESS", 100, dt.date(2020, 1, 1), "R")],
                                   SCHEMAS["stores"])
    lines = spark.createDataFrame([], SCHEMAS["tx_lines"])
    products = spark.createDataFrame([], SCHEMAS["products"])
    vendors = spark.createDataFrame([], SCHEMAS["vendor_master"])
    promos = spark.createDataFrame([], SCHEMAS["store_promotions"])
    rep = {r.check_name: r.affected_rows
           for r in audit.audit_report(tx, lines, stores, products, vendors, promos).collect()}
    assert rep["duplicate_header_id"] == 1
    assert rep["invalid_amount"] == 1
    assert rep["orphan_store"] == 1
    with pytest.raises(audit.AuditGateError):
        audit.publish_gate(audit.audit_report(tx, lines, stores, products, vendors, promos))


def test_pre_opening_day_before_and_day_of(spark):
    tx = _tx(spark, [
        ("TX_1", None, dt.date(2024, 5, 31), "S1", Decimal("5.00"), "X", False, "COMPLETED"),
        ("TX_2", None, dt.date(2024, 6, 1), "S1", Decimal("7.00"), "X", False, "COMPLETED")])
    stores = spark.createDataFrame([("S1", "A", "C", "X", "EXPRESS", 100, dt.date(2024, 6, 1), "R")],
                                   SCHEMAS["stores"])
    rows = audit.pre_opening_sales(tx, stores).collect()
    assert [(r.bad_sales, r.bad_days, r.bad_amount) for r in rows] == [(1, 1, Decimal("5.00"))]


def test_unknown_customer_collision_fails_whatever_is_read(spark):
    tx = spark.createDataFrame([("T1", "CUST_00000"), ("T2", None)], "transaction_id string, customer_id string")
    with pytest.raises(audit.SentinelInUseError):
        audit.fill_unknown_customer(tx).count()


def test_profiles_count_columns_as_stored(spark, tmp_path):
    for name in SALES_SOURCES:
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        table.withColumn("added", F.lit(None).cast("int")).write.parquet(f"{tmp_path}/{name}.parquet")
    before = {r.table_name: r.column_count for r in audits.run_table_profile(spark, data_dir("sf0.001")).collect()}
    after = {r.table_name: r.column_count for r in audits.run_table_profile(spark, str(tmp_path)).collect()}
    assert after == {name: n + 1 for name, n in before.items()}
    added = audits.run_completeness(spark, str(tmp_path)).where("column_name = 'added'").first()
    assert added.missing == added.rows > 0


def test_pre_opening_check_counts_stores(spark):
    report = audits.run_audit_report(spark, data_dir("sf0.01")).where("check_name = 'pre_opening_sale'").first()
    assert report.affected_rows == audits.run_pre_opening_sales(spark, data_dir("sf0.01")).count()


def test_tasks_group_a_fixed_number_of_rows(spark, monkeypatch):
    """Sales with one line each, one without lines, lines without a sale, and one row without an id on each side."""
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 50)
    tx = spark.range(400).selectExpr("nullif(concat('T', id), 'T7') AS transaction_id", "cast(5 AS decimal(18,2)) AS total_amount")
    lines = spark.range(1, 401).selectExpr("nullif(concat('T', id), 'T7') AS transaction_id", "1 AS quantity",
                                           "cast(if(id = 9, 4, 5) AS decimal(18,2)) AS unit_price", "id = 9 AS was_on_promo")
    totals = audit.header_line_totals(tx, lines)
    assert totals.rdd.getNumPartitions() == 17  # for 800 rows
    found = {(r.transaction_id, r.difference, r.has_promo, r.in_headers, r.in_lines) for r in audit.amount_mismatches(tx, lines).collect()}
    assert found == {("T9", 1, True, True, True), ("T0", None, False, True, False), ("T400", None, False, False, True),
                     (None, None, False, True, False), (None, None, False, False, True)}
    assert audit.key_uniqueness(tx, "transaction_id", "tx").first()[2:] == (400, 400, 0, True)


def test_totals_reconcile_whatever_the_number_of_tasks(spark, monkeypatch):
    tx, lines = (spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("tx_headers", "tx_lines"))
    whole = audit.reconcile_totals(tx, lines).collect()
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 500)
    assert audit.header_line_totals(tx, lines).rdd.getNumPartitions() == (tx.count() + lines.count()) // 500 + 1
    assert audit.reconcile_totals(tx, lines).collect() == whole


def test_rows_are_dealt_without_holding_them(spark, monkeypatch):
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 1)
    dealt = audit.spread_by(spark.range(1000), "id")
    assert dealt.rdd.getNumPartitions() == 200  # with more, a task keeps all its rows in memory before it writes them
    assert dealt.distinct().count() == 1000

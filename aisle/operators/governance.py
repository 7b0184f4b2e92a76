"""Governance: customer pseudonymisation, the restricted mapping table, and GMV-gap lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.functions import cents, from_cents, line_cents
from aisle.operators.audit import UNKNOWN_CUSTOMER
from aisle.operators.sales import DEFAULT_EXCLUDED


def customer_digest(col="customer_id", salt: str = "") -> F.Column:
    """Lower-case hex SHA-256 of ``salt`` followed by the id's UTF-8 bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sha2(F.concat(F.lit(salt or ""), c), 256)


def pseudonymize_customers(df: DataFrame, salt: str = "", column: str = "customer_id",
                           keep=(UNKNOWN_CUSTOMER,)) -> DataFrame:
    """Replace customer ids by their digest; NULL, empty and the unknown-member code stay as they are.

    Equal ids give equal digests, so per-customer results such as cohorts do not
    change. A secret ``salt`` stops reversal by enumerating the id pattern.
    """
    c = F.col(column)
    plain = c.isNull() | (c == "") | c.isin(list(keep))
    hashed = F.when(plain, c).otherwise(customer_digest(column, salt))
    return df.select(*[hashed.alias(x) if x == column else F.col(x) for x in df.columns])


def customer_mapping(tx: DataFrame, salt: str = "", column: str = "customer_id") -> DataFrame:
    """Digest-to-id pairs for every distinct non-empty customer id, for restricted storage."""
    ids = tx.select(F.col(column).alias("customer_id")).filter(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != "")).distinct()
    return ids.select(customer_digest("customer_id", salt).alias("customer_hash"), "customer_id")


def explain_gmv_difference(tx: DataFrame, lines: DataFrame, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Split each store-day's gap between header GMV of valid sales and line GMV of all lines.

    ``header_gmv + measure + returns + exclusions = line_gmv`` holds on every
    row. ``fan_out`` is what summing a header amount on each of its lines would
    add. Lines are summed per sale first, so the header join sees one row per sale.
    """
    per_sale = lines.groupBy("transaction_id").agg(F.sum(line_cents()).alias("_lines"),
                                                   F.count(F.lit(1)).alias("_n"))
    s = tx.join(per_sale.hint("merge"), "transaction_id", "left").withColumn("_lines", F.coalesce("_lines", F.lit(0)))
    s = s.withColumn("_n", F.coalesce("_n", F.lit(0)))
    completed = F.col("status").eqNullSafe("COMPLETED")
    excluded = (F.col("store_id").isin(list(excluded_stores)) if excluded_stores else F.lit(False))
    valid = completed & (F.col("total_amount") > 0) & ~F.coalesce(excluded, F.lit(False))
    def total(cond, value_cents, precision=38):
        return from_cents(F.coalesce(F.sum(F.when(cond, value_cents)), F.lit(0)), precision)

    amount = cents("total_amount")
    out = s.groupBy("store_id", "transaction_date").agg(
        total(valid, amount, 28).alias("header_gmv"),
        total(F.lit(True), F.col("_lines")).alias("line_gmv"),
        total(valid, F.col("_lines")).alias("_valid_lines"),
        total(~completed, F.col("_lines")).alias("returns"),
        total(completed & ~valid, F.col("_lines")).alias("exclusions"),
        total(valid, amount * (F.col("_n") - 1)).alias("fan_out"))
    return out.select("store_id", "transaction_date", "header_gmv", "line_gmv",
                      (F.col("_valid_lines") - F.col("header_gmv")).cast("decimal(38,2)").alias("measure"),
                      "returns", "exclusions", "fan_out")

"""Data-quality audit of the raw sales sources.

Each check returns a DataFrame of findings; ``audit_report`` condenses them into
one row per check with the prescribed action, and ``publish_gate`` stops a
refresh when a check without a remedy fails. Per-key checks aggregate each
side by key before joining, so every join sees at most one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from aisle.functions import cents, from_cents, is_blank, line_cents, round_div
from aisle.operators.sales import valid_sales

UNKNOWN_CUSTOMER = "CUST_00000"


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each table, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def completeness(df: DataFrame, columns=None) -> DataFrame:
    """Count and share of missing values per column: NULL, or blank text."""
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        miss = is_blank(c) if types[c] == "string" else F.col(c).isNull()
        aggs.append(F.count_if(miss).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _m{i}" for i, c in enumerate(columns))
    long = wide.selectExpr("_rows", f"stack({len(columns)}, {stack}) AS (column_name, missing)")
    return long.select(
        F.col("column_name").cast("string"), F.col("_rows").cast("long").alias("rows"),
        F.col("missing").cast("long"),
        F.coalesce(round_div("missing", "_rows", 2, factor=100), F.lit(0.0)).alias("missing_pct"))


def null_flag_agreement(tx: DataFrame, column: str = "customer_id", flag: str = "loyalty_card") -> DataFrame:
    """Cross-tab of missing customer id against the loyalty flag, with shares of all sales."""
    cells = (tx.groupBy(is_blank(column).alias("customer_missing"), F.col(flag).alias("loyalty_card"))
             .agg(F.count(F.lit(1)).alias("sales")))
    total = F.sum("sales").over(Window.partitionBy())
    return cells.select("customer_missing", "loyalty_card", F.col("sales").cast("long"),
                        round_div(F.col("sales"), total, 2, factor=100).alias("share_pct"))


class SentinelInUseError(ValueError):
    """The code for unknown customers is a real customer's id."""


def fill_unknown_customer(tx: DataFrame, sentinel: str = UNKNOWN_CUSTOMER) -> DataFrame:
    """Give anonymous sales the unknown-customer code.

    Raises ``SentinelInUseError`` if any sale already carries the code as a real id,
    since the two could no longer be told apart. That is looked up at once, in a
    read of the id column that ends at the first such sale.
    """
    cid = F.col("customer_id")
    if not tx.filter(cid == sentinel).select(cid).isEmpty():
        raise SentinelInUseError(f"customer_id '{sentinel}' is already in use")
    filled = F.when(is_blank(cid), F.lit(sentinel)).otherwise(cid)
    return tx.select(*[filled.alias(c) if c == "customer_id" else F.col(c) for c in tx.columns])


ROWS_PER_TASK = 1_000_000


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by key to tasks of about ``ROWS_PER_TASK`` rows, for grouping by keys that seldom repeat.

    Such groups are as many as the rows, so a task needs memory for all the rows it
    groups. Up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks, rows are dealt
    straight to one file for each; for more, a task would first hold all the rows that it
    reads from the table. So larger tables give each task more rows, not more tasks.
    """
    most = int(df.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return df.repartition(min(df.count() // ROWS_PER_TASK + 1, max(most, 1)), *keys)


def header_line_totals(tx: DataFrame, lines: DataFrame) -> DataFrame:
    """Per transaction id: header total, line total and promo flag, from either side.

    Headers and lines are grouped together, in one shuffle and without a join. A
    header without an id and a line without one are not taken for the same sale.
    """
    heads = tx.select("transaction_id", F.lit(True).alias("is_head"), cents("total_amount").alias("head_cents"),
                      F.lit(None).cast("long").alias("line_cents"), F.lit(False).alias("promo"))
    items = lines.select("transaction_id", F.lit(False).alias("is_head"), F.lit(None).cast("long").alias("head_cents"),
                         line_cents().alias("line_cents"), F.coalesce("was_on_promo", F.lit(False)).alias("promo"))
    per_id = spread_by(heads.unionByName(items), "transaction_id").groupBy(
        "transaction_id", F.when(F.col("transaction_id").isNull(), F.col("is_head")).alias("side")).agg(
        F.sum("head_cents").alias("head_cents"), F.sum("line_cents").alias("line_cents"), F.max("promo").alias("has_promo"),
        F.max("is_head").alias("in_headers"), (~F.min("is_head")).alias("in_lines"))
    return per_id.select("transaction_id", from_cents("head_cents", 18).alias("header_total"), "in_headers",
                         from_cents("line_cents", 38).alias("line_total"), "has_promo", "in_lines")


def _mismatch(t: DataFrame, tolerance=0) -> F.Column:
    diff = F.coalesce("header_total", F.lit(0)) - F.coalesce("line_total", F.lit(0))
    return F.abs(diff) > F.lit(tolerance)


def reconcile_totals(tx: DataFrame, lines: DataFrame) -> DataFrame:
    """Header total against line total over all sales, and the share that disagrees."""
    t = header_line_totals(tx, lines)
    return t.agg(
        F.sum("header_total").cast("decimal(28,2)").alias("header_total"),
        F.sum("line_total").cast("decimal(38,2)").alias("line_total"),
        F.count_if("in_headers").cast("long").alias("header_ids"),
        F.count_if("in_lines").cast("long").alias("line_ids"),
        F.count_if(_mismatch(t)).cast("long").alias("mismatched"),
    ).withColumn("mismatched_pct", round_div("mismatched", "header_ids", 2, factor=100))


def amount_mismatches(tx: DataFrame, lines: DataFrame, tolerance=0) -> DataFrame:
    """Sales whose header total differs from their lines, or that lack one side."""
    t = header_line_totals(tx, lines)
    diff = (F.col("header_total") - F.col("line_total")).cast("decimal(38,2)")
    return (t.filter((F.abs(diff) > F.lit(tolerance)) | ~F.col("in_headers") | ~F.col("in_lines"))
            .select("transaction_id", "header_total", "line_total", diff.alias("difference"),
                    "has_promo", "in_headers", "in_lines"))


def key_uniqueness(df: DataFrame, keys, table_name: str) -> DataFrame:
    """Rows against distinct key tuples (NULLs equal), and keys seen more than once."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    per_key = spread_by(df.select(*keys), *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
             F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
             F.col("distinct_keys").cast("long"), F.col("repeated_keys").cast("long"),
             (F.coalesce(F.col("rows"), F.lit(0)) == F.col("distinct_keys")).alias("is_unique"))


def invalid_amounts(tx: DataFrame, lines: DataFrame) -> DataFrame:
    """Zero or negative sale totals with each of their lines, and non-positive line prices."""
    head_cols = tx.select("transaction_id", "total_amount", "status")
    line_cols = lines.select("transaction_id", "item_id", "unit_price", "was_on_promo")
    bad_heads = (head_cols.filter(F.col("total_amount") <= 0)
                 .join(line_cols, "transaction_id", "left")
                 .withColumn("invalid_header", F.lit(True))
                 .withColumn("invalid_line", F.coalesce(F.col("unit_price") <= 0, F.lit(False))))
    bad_lines = (line_cols.filter(F.col("unit_price") <= 0)
                 .join(head_cols, "transaction_id", "left")
                 .filter(F.col("total_amount").isNull() | (F.col("total_amount") > 0))
                 .withColumn("invalid_header", F.lit(False))
                 .withColumn("invalid_line", F.lit(True)))
    cols = ["transaction_id", "total_amount", "status", "item_id", "unit_price", "was_on_promo",
            "invalid_header", "invalid_line"]
    return bad_heads.select(*cols).unionByName(bad_lines.select(*cols))


ORPHAN_RELATIONS = ("tx_headers.store_id->stores", "stores.store_id->tx_headers",
                    "tx_lines.transaction_id->tx_headers", "products.vendor_id->vendor_master")


def orphans(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None,
            relation: str = "", detail: str | None = None) -> DataFrame:
    """Child key values (NULL included) with no equal parent value, with their row counts."""
    aggs = [F.count(F.lit(1)).cast("long").alias("child_rows")]
    if detail:
        aggs.append(F.sort_array(F.collect_set(detail)).alias("child_detail"))
    else:
        aggs.append(F.array().cast(ArrayType(StringType())).alias("child_detail"))
    per_key = child.groupBy(F.col(key).alias("orphan_key")).agg(*aggs)
    parent_keys = parent.select(F.col(parent_key or key).alias("orphan_key")).distinct()
    return (per_key.join(parent_keys, "orphan_key", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("orphan_key").cast("string"),
                    "child_rows", "child_detail"))


def orphan_keys(tx: DataFrame, lines: DataFrame, stores: DataFrame, products: DataFrame,
                vendors: DataFrame) -> DataFrame:
    """Keys used by a child table that its parent lacks, for the four sales relations."""
    parts = [
        orphans(tx, stores, "store_id", relation=ORPHAN_RELATIONS[0]),
        orphans(stores, tx, "store_id", relation=ORPHAN_RELATIONS[1]),
        orphans(lines, tx, "transaction_id", relation=ORPHAN_RELATIONS[2]),
        orphans(products, vendors, "vendor_id", relation=ORPHAN_RELATIONS[3], detail="category"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _d(x):
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def store_day_coverage(tx: DataFrame, stores: DataFrame, start="2024-01-01", end="2025-06-30") -> DataFrame:
    """Distinct selling days per store against the calendar days of a range."""
    start, end = _d(start), _d(end)
    days = (tx.filter(F.col("transaction_date").between(start, end))
            .groupBy("store_id", "transaction_date").agg(F.count(F.lit(1)).alias("_n")))
    per_store = days.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("selling_days"),
        F.min("transaction_date").alias("first_sale"), F.max("transaction_date").alias("last_sale"))
    calendar = (end - start).days + 1
    return (stores.select("store_id").join(per_store, "store_id", "left")
            .select("store_id", F.coalesce("selling_days", F.lit(0)).cast("long").alias("selling_days"),
                    F.lit(calendar).cast("int").alias("calendar_days"),
                    (F.lit(calendar) - F.coalesce("selling_days", F.lit(0))).cast("long").alias("missing_days"),
                    "first_sale", "last_sale",
                    (F.coalesce("selling_days", F.lit(0)) == calendar).alias("full_coverage")))


def pre_opening_sales(tx: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store: sales dated before its opening date, counted and summed."""
    days = tx.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_amt"))
    judged = days.join(stores.select("store_id", "opening_date"), "store_id")
    bad = F.col("transaction_date") < F.col("opening_date")
    per_store = judged.groupBy("store_id", "opening_date").agg(
        F.min("transaction_date").alias("first_sale"),
        F.sum(F.when(bad, F.col("_n")).otherwise(0)).cast("long").alias("bad_sales"),
        F.count_if(bad).cast("long").alias("bad_days"),
        F.coalesce(F.sum(F.when(bad, F.col("_amt"))), F.lit(0)).cast("decimal(28,2)").alias("bad_amount"))
    return per_store.filter(F.col("bad_sales") > 0).select(
        "store_id", "opening_date", "first_sale", "bad_sales", "bad_days", "bad_amount")


def variant_conflicts(promos: DataFrame) -> DataFrame:
    """Stores assigned to two or more distinct A/B variants."""
    per_store = promos.groupBy("store_id").agg(
        F.sort_array(F.collect_set("variant")).alias("variants"),
        F.count(F.lit(1)).cast("long").alias("assignments"),
        F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"))
    return per_store.filter(F.size("variants") >= 2)


def _in_range(tx: DataFrame, ranges: DataFrame) -> F.Column:
    return ((tx["store_id"] == ranges["_ps"]) &
            tx["transaction_date"].between(ranges["_start"], ranges["_end"]))


def _ranges(promos: DataFrame) -> DataFrame:
    return promos.select(F.col("store_id").alias("_ps"), F.col("start_date").alias("_start"),
                         F.col("end_date").alias("_end")).distinct()


def conflict_impact(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Sales and amount of variant-conflicted stores inside their experiment dates."""
    conflicted = variant_conflicts(promos).select("store_id")
    ranges = _ranges(promos.join(conflicted, "store_id", "left_semi"))
    hit = tx.join(ranges, _in_range(tx, ranges), "left_semi")
    per_store = hit.groupBy("store_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amt"))
    return (conflicted.join(per_store, "store_id", "left")
            .select("store_id", F.coalesce("n", F.lit(0)).cast("long").alias("affected_sales"),
                    F.coalesce("amt", F.lit(0)).cast("decimal(28,2)").alias("affected_amount")))


def experiment_population(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Valid in-window sales of the A/B test tagged with their variant, conflicted stores removed."""
    conflicted = variant_conflicts(promos).select("store_id")
    clean = promos.join(conflicted, "store_id", "left_anti")
    arms = clean.select(F.col("store_id").alias("_ps"), F.col("start_date").alias("_start"),
                        F.col("end_date").alias("_end"), "variant", "promo_name", "promo_type")
    sales = valid_sales(tx, ())
    return (sales.join(arms, _in_range(sales, arms), "inner")
            .select("transaction_id", "store_id", "transaction_date", "total_amount", "customer_id",
                    "loyalty_card", "variant", "promo_name", "promo_type"))


# Checks of the audit report, in order, with the action each prescribes:
# correct = repaired by the load, alert = reported, exclude = flagged out of
# analysis, none = expected clean, with no remedy if it is not.
AUDIT_ACTIONS = (
    ("missing_customer", "correct"),
    ("amount_mismatch", "alert"),
    ("duplicate_header_id", "none"),
    ("invalid_amount", "exclude"),
    ("orphan_vendor", "alert"),
    ("orphan_store", "alert"),
    ("incomplete_coverage", "alert"),
    ("pre_opening_sale", "exclude"),
    ("variant_conflict", "exclude"),
)


def audit_findings(tx: DataFrame, lines: DataFrame, stores: DataFrame, products: DataFrame,
                   vendors: DataFrame, promos: DataFrame, start="2024-01-01",
                   end="2025-06-30") -> dict[str, DataFrame]:
    """The detail rows behind each audit check, by check name."""
    t = header_line_totals(tx, lines).filter(F.col("in_headers"))
    return {
        "missing_customer": tx.filter(is_blank("customer_id")),
        "amount_mismatch": t.filter(_mismatch(t)),
        "duplicate_header_id": spread_by(tx.select("transaction_id"), "transaction_id")
                                 .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1),
        "invalid_amount": tx.filter(F.col("total_amount") <= 0),
        "orphan_vendor": products.join(vendors.select("vendor_id").distinct(), "vendor_id", "left_anti"),
        "orphan_store": tx.join(stores.select("store_id").distinct(), "store_id", "left_anti"),
        "incomplete_coverage": store_day_coverage(tx, stores, start, end).filter(~F.col("full_coverage")),
        "pre_opening_sale": tx.join(stores.select("store_id", "opening_date"), "store_id")
                              .filter(F.col("transaction_date") < F.col("opening_date")),
        "variant_conflict": variant_conflicts(promos),
    }


def audit_report(tx: DataFrame, lines: DataFrame, stores: DataFrame, products: DataFrame,
                 vendors: DataFrame, promos: DataFrame, start="2024-01-01", end="2025-06-30") -> DataFrame:
    """One row per check: affected rows (stores for the last three), action and pass flag."""
    return summarize_findings(audit_findings(tx, lines, stores, products, vendors, promos, start, end))


def summarize_findings(found: dict[str, DataFrame]) -> DataFrame:
    """The audit report from the detail rows of each check."""
    counts = {
        "duplicate_header_id": found["duplicate_header_id"].agg(
            F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).alias("n")),
        "pre_opening_sale": found["pre_opening_sale"].agg(F.count_distinct("store_id").alias("n")),
    }
    parts = []
    for name, action in AUDIT_ACTIONS:
        c = counts.get(name) or found[name].agg(F.count(F.lit(1)).alias("n"))
        parts.append(c.select(F.lit(name).alias("check_name"), F.col("n").cast("long").alias("affected_rows"),
                              F.lit(action).alias("action")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("affected_rows") == 0)


class AuditGateError(RuntimeError):
    """A check without a prescribed remedy failed, so reports must not be published."""


def publish_gate(report: DataFrame, blocking_actions=("none",)) -> None:
    """Raise ``AuditGateError`` when a failed check has one of the blocking actions.

    Checks whose action is ``none`` are expected to pass; when one fails, no step
    of the load repairs or excludes the defect, so publishing stops.
    """
    failed = (report.filter(~F.col("passed") & F.col("action").isin(list(blocking_actions)))
              .select("check_name", "affected_rows").collect())
    if failed:
        names = ", ".join(f"{r.check_name} ({r.affected_rows})" for r in failed)
        raise AuditGateError(f"audit gate failed: {names}")

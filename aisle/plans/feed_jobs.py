"""Landing-feed, governance and refresh jobs over the source tables of one folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aisle.operators import audit, feed, governance, model, sales
from aisle.session import private_dir, run_dir
from aisle.sources.sinks import write_partitioned
from aisle.sources.table_set import TableSet
from aisle.sources.tables import read_table, read_tables
from aisle.streaming.fact_merge import upsert_lines


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def run_settled_sales(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "pos_feed")
    return feed.settled_sales(f)


def run_current_day_sales(spark: SparkSession, folder: str) -> DataFrame:
    f, stores = _t(spark, folder, "pos_feed", "stores")
    return feed.current_day_sales(f, stores)


def run_data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "pos_feed")
    return feed.data_freshness(f)


def run_hourly_expected_volume(spark: SparkSession, folder: str) -> DataFrame:
    f, stores = _t(spark, folder, "pos_feed", "stores")
    return feed.hourly_expected_volume(f, stores)


def run_silent_stores(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write this run's alert rows and return them as written."""
    f, stores = _t(spark, folder, "pos_feed", "stores")
    path = f"{out_dir or run_dir(spark, 'silent')}/alerts"
    feed.silent_stores(f, stores).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_store_feed_monitor(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the store-hour volume table and the monitor's alert rows; return the alerts."""
    f, stores = _t(spark, folder, "pos_feed", "stores")
    out_dir = out_dir or run_dir(spark, "monitor")
    feed.hourly_expected_volume(f, stores).write.mode("overwrite").parquet(f"{out_dir}/store_hour_volume")
    feed.store_feed_monitor(f, stores).write.mode("overwrite").parquet(f"{out_dir}/alerts")
    return spark.read.parquet(f"{out_dir}/alerts")


def run_sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "pos_feed")
    return feed.sales_restatement(f)


def run_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sales per store from the feed's first copies, computed in one batch."""
    (f,) = _t(spark, folder, "pos_feed")
    return feed.hourly_sales(feed.first_copies(f))


def run_approx_monthly_active_loyal(spark: SparkSession, folder: str) -> DataFrame:
    (tx,) = _t(spark, folder, "tx_headers")
    return feed.approx_monthly_active_loyal(tx)


def run_approx_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    (f,) = _t(spark, folder, "pos_feed")
    return feed.approx_feed_lateness(f)


def run_upsert_fact(spark: SparkSession, folder: str, cut="2025-07-15T00:00:00+00:00",
                    out_dir: str | None = None) -> DataFrame:
    """Build the current line table from lines landed before ``cut``, then merge the rest into it."""
    (lines,) = _t(spark, folder, "pos_feed_lines")
    path, cut = f"{out_dir or run_dir(spark, 'upsert')}/lines", F.lit(feed._ts(cut))
    upsert_lines(spark, path, lines.filter(F.col("load_timestamp") < cut))
    return upsert_lines(spark, path, lines.filter(F.col("load_timestamp") >= cut))


def run_pseudonymize_customers(spark: SparkSession, folder: str, salt: str = "",
                               out_dir: str | None = None) -> DataFrame:
    """Write the hashed sales fact and customer dimension; return the hashed headers.

    Ids are hashed before any key is derived from them, so no key leaks the
    plain id; the plain ids survive only in the mapping table.
    """
    t = read_tables(spark, folder)
    out_dir = out_dir or run_dir(spark, "pseudonymized")
    hashed = governance.pseudonymize_customers(t["tx_headers"], salt)
    fact = model.fact_transactions(hashed, t["tx_lines"], t["stores"], t["products"], t["vendor_master"],
                                   t["store_promotions"])
    write_partitioned(fact, f"{out_dir}/fact_transactions", "transaction_date")
    model.dim_customer(hashed).write.mode("overwrite").parquet(f"{out_dir}/dim_customer")
    return hashed


def run_customer_mapping(spark: SparkSession, folder: str, salt: str = "",
                         restricted_dir: str | None = None) -> DataFrame:
    """Write the digest-to-id table to restricted storage and return it as written.

    Without ``restricted_dir`` it goes to a new folder that only its owner can open.
    """
    (tx,) = _t(spark, folder, "tx_headers")
    path = f"{restricted_dir or private_dir(spark, 'restricted')}/customer_mapping"
    governance.customer_mapping(tx, salt).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_explain_gmv_difference(spark: SparkSession, folder: str) -> DataFrame:
    tx, lines = _t(spark, folder, "tx_headers", "tx_lines")
    return governance.explain_gmv_difference(tx, lines)


REPORTS = ("comp_sales", "store_productivity", "cohort_retention", "vendor_gmroi", "stockout_gaps", "promo_uplift")


def sales_reports(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six sales reports at their default parameters."""
    tx, lines, stores, products = t["tx_headers"], t["tx_lines"], t["stores"], t["products"]
    return {
        "comp_sales": sales.comp_sales(tx, stores),
        "store_productivity": sales.store_productivity(tx, stores),
        "cohort_retention": sales.cohort_retention(tx),
        "vendor_gmroi": sales.vendor_gmroi(tx, lines, products, t["vendor_master"]),
        "stockout_gaps": sales.stockout_gaps(tx, lines, products),
        "promo_uplift": sales.promo_uplift(tx, lines, products),
    }


def run_publish_reports(spark: SparkSession, folder: str, as_of=feed.DEFAULT_AS_OF, out_dir: str | None = None,
                        gate: bool = True) -> DataFrame:
    """Refresh the dashboard's report tables and the data-current-until time.

    When ``gate`` is set the audit gate runs first and a failing check stops the
    refresh before anything is written. The reports are a ``TableSet`` in ``out_dir``, read with
    ``TableSet(spark, out_dir).read(name)``: they change together once all are written,
    and a refresh that stops before leaves the last ones in place. Returns one row per
    written report with its row count and the freshness time.
    """
    t = read_tables(spark, folder, ("stores", "products", "vendor_master", "store_promotions", "tx_headers",
                                    "tx_lines", "pos_feed"))
    if gate:
        audit.publish_gate(audit.audit_report(t["tx_headers"], t["tx_lines"], t["stores"], t["products"],
                                              t["vendor_master"], t["store_promotions"]))
    published = TableSet(spark, out_dir or run_dir(spark, "published"))
    reports = sales_reports(t)
    tables = reports | {"data_freshness": feed.data_freshness(t["pos_feed"], as_of)}
    # The reports are independent jobs: submitted together, they share the cluster.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: published.write(*item), tables.items()))
    published.commit()
    until = published.read("data_freshness", draft=True).select(F.max("data_current_until")).scalar()
    counts = [published.read(name, draft=True).agg(F.count(F.lit(1)).cast("long").alias("rows"))
              .select(F.lit(name).alias("report_name"), "rows") for name in reports]
    return reduce(DataFrame.unionByName, counts).select("report_name", "rows", until.alias("data_current_until"))

"""Landing-feed, merge and governance operators against their SQL statements, plus laws and bounds."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aisle.operators import feed, feed_sql
from aisle.operators.sales import cohort_retention
from aisle.operators.governance import pseudonymize_customers
from aisle.plans import feed_jobs as j
from aisle.sources.tables import SCHEMAS, read_table
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    ("hourly_sales", j.run_hourly_sales, feed_sql.HOURLY_SALES_SQL, ["store_id", "hour_start"]),
    ("settled_sales", j.run_settled_sales, feed_sql.SETTLED_SALES_SQL, ["transaction_id"]),
    ("sales_restatement", j.run_sales_restatement, feed_sql.SALES_RESTATEMENT_SQL, ["store_id", "sale_date", "refresh_at"]),
    ("data_freshness", j.run_data_freshness, feed_sql.DATA_FRESHNESS_SQL, None),
    ("hourly_expected_volume", j.run_hourly_expected_volume, feed_sql.HOURLY_EXPECTED_VOLUME_SQL,
     ["store_id", "hour_start"]),
    ("silent_stores", j.run_silent_stores, feed_sql.SILENT_STORES_SQL, ["store_id", "alert_hour"]),
    ("store_feed_monitor", j.run_store_feed_monitor, feed_sql.STORE_FEED_MONITOR_SQL, ["store_id", "evaluated_at"]),
    ("upsert_fact", j.run_upsert_fact, feed_sql.UPSERT_FACT_SQL, None),
    ("pseudonymize_customers", j.run_pseudonymize_customers, feed_sql.PSEUDONYMIZE_CUSTOMERS_SQL, ["transaction_id"]),
    ("customer_mapping", j.run_customer_mapping, feed_sql.CUSTOMER_MAPPING_SQL, ["customer_hash"]),
    ("explain_gmv_difference", j.run_explain_gmv_difference, feed_sql.EXPLAIN_GMV_DIFFERENCE_SQL,
     ["store_id", "transaction_date"]),
    ("publish_reports", j.run_publish_reports, feed_sql.PUBLISH_REPORTS_SQL, ["report_name"]),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, dataset, name, job, sql, key):
    folder = data_dir(dataset)
    got = job(spark, folder)
    exp = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(got, exp, key=key, label=f"{name}@{dataset}")


def test_restatement_of_late_and_corrected_sales(spark):
    # Sales made up for the test; all happened at noon of July 1.
    def copy(sale, amount, landed, status="COMPLETED"):
        return (sale, "S1", None, dt.datetime(2025, 7, 1, 12, tzinfo=dt.timezone.utc), Decimal(amount), "CASH", False, status,
                dt.datetime(2025, 7, *landed, tzinfo=dt.timezone.utc), "f")

    rows = [copy("on time", 10, (1, 13)), copy("on time", 10, (1, 13)),
            copy("corrected", 20, (1, 13)), copy("corrected", 25, (2, 8)), copy("late", 40, (2, 6)),
            copy("returned", 80, (1, 13)), copy("returned", 80, (3, 1), "RETURNED")]
    found = feed.sales_restatement(spark.createDataFrame(rows, SCHEMAS["pos_feed"])).orderBy("refresh_at").collect()
    assert [(r.refresh_at.hour, *map(int, r[3:])) for r in found] == [(6, 110, 75, 40, -75), (12, 155, 75, 0, -80)]


def test_customer_mapping_is_open_to_its_owner_only(spark):
    written = j.run_customer_mapping(spark, data_dir("odd")).inputFiles()[0].removeprefix("file:").replace("///", "/")
    assert os.stat(os.path.dirname(os.path.dirname(written))).st_mode & 0o777 == 0o700


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_approx_distinct_within_five_percent(spark, dataset):
    got = j.run_approx_monthly_active_loyal(spark, data_dir(dataset))
    tx = read_table(spark, data_dir(dataset), "tx_headers").filter("loyalty_card AND customer_id IS NOT NULL")
    exact = tx.groupBy("store_id", F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.count_distinct("customer_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = got.join(exact, ["store_id", "month_start"], "full").collect()
    assert rows
    for r in rows:
        assert r.sales == r.n
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_lateness_quantiles_within_one_percent_of_rank(spark, dataset):
    f = read_table(spark, data_dir(dataset), "pos_feed")
    got = {r.store_id: r for r in feed.approx_feed_lateness(f).collect()}
    pdf = f.select("store_id", ((F.unix_micros("load_timestamp") - F.unix_micros("event_ts")) / 6e7)
                   .alias("d")).toPandas()
    for store, grp in pdf.groupby("store_id"):
        vals = sorted(grp.d)
        n = len(vals)
        r = got[store]
        assert r.rows == n and r.max_delay == pytest.approx(vals[-1])
        assert r.share_over_grace == pytest.approx(sum(v > 180 for v in vals) / n)
        for p, q in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_pseudonymized_cohorts_unchanged(spark):
    tx = read_table(spark, data_dir("odd"), "tx_headers")
    a = cohort_retention(tx)
    b = cohort_retention(pseudonymize_customers(tx, salt="s3cret"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_settled_grace_boundary(spark):
    as_of = dt.datetime(2025, 7, 28, 12, tzinfo=dt.timezone.utc)
    rows = [(f"TX_{i}", "S1", None, as_of - dt.timedelta(hours=5), Decimal("1.00"), "X", False, "COMPLETED",
             as_of - dt.timedelta(hours=3) - dt.timedelta(seconds=s), "f") for i, s in ((1, 0), (2, 1))]
    f = spark.createDataFrame(rows, SCHEMAS["pos_feed"])
    assert [r.transaction_id for r in feed.settled_sales(f, as_of).collect()] == ["TX_2"]


def test_silent_store_runs(spark):
    # Made-up feed: store S1 sells every hour of 2025-07-01 except 10:00-13:59,
    # S2 is quiet 10:00-12:59, S3 is quiet 01:00-04:59 only.
    day = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    quiet = {"S1": range(10, 14), "S2": range(10, 13), "S3": range(1, 5)}
    rows = []
    for s, q in quiet.items():
        for h in range(24):
            if h not in q:
                t = day + dt.timedelta(hours=h, minutes=5)
                rows.append((f"TX_{s}_{h}", s, None, t, Decimal("1.00"), "X", False, "COMPLETED", t, "f"))
    f = spark.createDataFrame(rows, SCHEMAS["pos_feed"])
    stores = spark.createDataFrame([(s, s, "C", "X", "EXPRESS", 100, dt.date(2020, 1, 1), "R") for s in quiet],
                                   SCHEMAS["stores"])
    got = [(r.store_id, r.alert_hour.hour, r.silent_since.hour)
           for r in feed.silent_stores(f, stores, as_of=day + dt.timedelta(days=1)).collect()]
    assert got == [("S1", 13, 10)]


def test_monitor_without_an_hour_to_evaluate(spark):
    t = dt.datetime(2025, 7, 28, 22, tzinfo=dt.timezone.utc)
    stores = spark.createDataFrame([("S1", "A", "C", "X", "EXPRESS", 100, dt.date(2020, 1, 1), "R")], SCHEMAS["stores"])
    f = spark.createDataFrame([("TX_1", "S1", None, t, Decimal("1.00"), "X", False, "COMPLETED", t, "f")], SCHEMAS["pos_feed"])
    assert feed.store_feed_monitor(f, stores).count() == 0
    assert feed.store_feed_monitor(f.limit(0), stores).count() == 0


def plain_outages(rows, stores, end):
    """The outage log by definition, from (sale, store, made, landed) rows."""
    first, out = {}, []
    for sale, store, made, landed in rows:
        if sale not in first or landed < first[sale][2]:
            first[sale] = (store, made, landed)
    hour = dt.timedelta(hours=1)
    start = min(made for _, _, made, _ in rows).replace(minute=0, second=0, microsecond=0) + 4 * hour
    for store in stores:
        own, at, opened = [s for s in first.values() if s[0] == store], start, None
        while at <= end:
            quiet = (at - 4 * hour).hour >= 6 and (at - hour).hour >= 9 and not any(
                at - 4 * hour <= made < at and landed < at for _, made, landed in own)
            if opened and opened[1] and at > opened[1]:
                opened = None
            if quiet and opened:
                out[-1][3] += 1
            elif quiet:
                later = [(landed, made) for _, made, landed in own if landed >= at and made >= at - 4 * hour]
                closed = min(later)[0] if later else None
                opened = (at, closed)
                out.append([store, at, closed, 1, any(made < at for landed, made in later if landed == closed) if later else None])
            at += hour
    return sorted(map(tuple, out))


def test_outages_by_definition(spark):
    # Made-up feed of three days: stores sell on some hours only, and some sales land late or twice.
    rng, day = random.Random(8), dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    rows = []
    for store in ("S1", "S2", "S3"):
        for h in range(72):
            if rng.random() < 0.25:
                made = day + dt.timedelta(hours=h, minutes=rng.randrange(60))
                landed = made + dt.timedelta(minutes=rng.choice((1, 5, 30, 200, 700)))
                rows += [(f"TX_{store}_{h}", store, made, landed + dt.timedelta(minutes=k)) for k in (0, 30)[:rng.randrange(1, 3)]]
    f = spark.createDataFrame([(sale, s, None, made, Decimal("1.00"), "X", False, "COMPLETED", landed, "f") for sale, s, made, landed in rows],
                              SCHEMAS["pos_feed"])
    names, end = ["S1", "S2", "S3", "S4"], day + dt.timedelta(hours=70)  # S4 never reports
    stores = spark.createDataFrame([(s, s, "C", "X", "EXPRESS", 100, dt.date(2020, 1, 1), "R") for s in names], SCHEMAS["stores"])
    got = feed.store_outages(feed.arrivals(feed.first_copies(f)), feed.store_feed_monitor(f, stores, end))
    utc = lambda t: t and t.replace(tzinfo=dt.timezone.utc)
    assert sorted((r.store_id, utc(r.opened_at), utc(r.closed_at), r.alerts, r.late_data) for r in got.collect()) == plain_outages(rows, names, end)

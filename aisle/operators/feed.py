"""Operators over the point-of-sale landing feed.

The feed holds every delivered copy of a sale: re-sends, identical copies and
later corrections. Operators pick the copy they need per ``transaction_id``
with a window or an aggregate over that key, which has only a handful of rows.
Hours are UTC hours computed from epoch microseconds, independent of the
session time zone.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aisle.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, hour_of_day, utc_date, utc_hour
from aisle.operators.sales import DEFAULT_EXCLUDED, valid_sales

UTC = dt.timezone.utc
DEFAULT_AS_OF = dt.datetime(2025, 7, 28, 12, 0, tzinfo=UTC)
DEFAULT_MONITOR_END = dt.datetime(2025, 7, 29, 0, 0, tzinfo=UTC)
GRACE = dt.timedelta(hours=3)
FEED_COLUMNS = ["transaction_id", "store_id", "customer_id", "event_ts", "total_amount", "payment_method",
                "loyalty_card", "status", "load_timestamp", "source_file"]


def _ts(x) -> dt.datetime:
    if isinstance(x, dt.datetime):
        return x if x.tzinfo else x.replace(tzinfo=UTC)
    v = dt.datetime.fromisoformat(str(x))
    return v if v.tzinfo else v.replace(tzinfo=UTC)


def _hours(x) -> dt.timedelta:
    return x if isinstance(x, dt.timedelta) else dt.timedelta(hours=float(x))


# Columns, in table order, that order copies landed at the same time, so that the
# chosen copy does not depend on how rows are split into partitions or batches.
TIE_BREAK = [c for c in FEED_COLUMNS if c not in ("transaction_id", "load_timestamp")]


def latest_copies(feed: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: its copy with the greatest ``load_timestamp``."""
    w = Window.partitionBy("transaction_id").orderBy(F.col("load_timestamp").desc(),
                                                     *[F.col(c).desc_nulls_last() for c in TIE_BREAK])
    return feed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_copies(feed: DataFrame, preferred: str | None = None) -> DataFrame:
    """One row per ``transaction_id``: its first landed copy (smallest ``load_timestamp``).

    Of equal copies, one with the flag ``preferred`` is taken.
    """
    w = Window.partitionBy("transaction_id").orderBy("load_timestamp",
                                                     *[F.col(c).asc_nulls_first() for c in TIE_BREAK],
                                                     *([F.desc(preferred)] if preferred else []))
    return feed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def settled_sales(feed: DataFrame, as_of=DEFAULT_AS_OF, grace=GRACE) -> DataFrame:
    """Latest version of each sale among copies landed at least ``grace`` before ``as_of``."""
    cut = _ts(as_of) - _hours(grace)
    settled = feed.filter(F.col("load_timestamp") < F.lit(cut))
    return latest_copies(settled).withColumn("event_date", utc_date("event_ts"))


def current_day_sales(feed: DataFrame, stores: DataFrame, as_of=DEFAULT_AS_OF, grace=GRACE,
                      excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Sales and GMV per store on the UTC day of ``as_of``, from copies landed before the grace period.

    A sale counts by its latest such copy, so one returned or moved to another day
    since doesn't. Stores without sales show 0. ``data_current_until`` is the latest
    arrival among all those copies.
    """
    seen = feed.filter(F.col("load_timestamp") < F.lit(_ts(as_of) - _hours(grace)))
    today = F.lit(_ts(as_of).astimezone(UTC).date())
    per_store = (valid_sales(latest_copies(seen), excluded_stores).filter(utc_date("event_ts") == today)
                 .groupBy("store_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("gmv")))
    listed = stores.select("store_id").distinct().filter(~F.col("store_id").isin(list(excluded_stores)))
    return listed.join(per_store, "store_id", "full").select(
        "store_id", F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("gmv", F.lit(0)).cast("decimal(28,2)").alias("gmv"),
        seen.select(F.max("load_timestamp")).scalar().alias("data_current_until"))


def sales_restatement(feed: DataFrame, refresh_hours=(6, 12), excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """How far a day's sales, as shown at the next day's refreshes, changed later.

    A copy of a sale is what a refresh shows if it landed before the refresh and the
    sale's next copy did not. One pass over each sale's copies in order of arrival thus
    gives every refresh and the final state, without joining refreshes to copies. Sales
    that had not landed at all by the refresh make up ``late_gmv``; what else changed is
    ``corrected_gmv``. A copy without an event time belongs to no day.
    """
    copies = Window.partitionBy("transaction_id").orderBy(F.col("load_timestamp").asc_nulls_first(),
                                                          *[F.col(c).asc_nulls_first() for c in TIE_BREAK])
    sale = Window.partitionBy("transaction_id")
    landed, following = F.col("load_timestamp"), F.col("_next")
    versions = (feed.withColumn("_next", F.lead("load_timestamp").over(copies))
                .withColumn("_final", F.lead(F.lit(True)).over(copies).isNull())
                .withColumn("_first", F.min("load_timestamp").over(sale)))

    def at(hour: int) -> F.Column:
        refresh = F.timestamp_micros((F.unix_date("sale_date").cast("long") + 1) * MICROS_PER_DAY + hour * MICROS_PER_HOUR)
        shown = F.coalesce((landed < refresh) & (F.col("_final") | (following >= refresh)), F.lit(False))
        return F.struct(refresh.alias("refresh_at"), shown.alias("shown"),
                        (F.col("_final") & ~F.coalesce(F.col("_first") < refresh, F.lit(False))).alias("late"))

    def gmv(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("total_amount")).otherwise(0)).cast("decimal(28,2)")

    refreshes = F.array(*map(at, refresh_hours))
    per_refresh = (valid_sales(versions, excluded_stores).withColumn("sale_date", utc_date("event_ts"))
                   .filter(F.col("sale_date").isNotNull())
                   .select("store_id", "sale_date", "total_amount", "_final", refreshes.alias("_refreshes"))
                   .filter(F.col("_final") | F.exists("_refreshes", lambda r: r.shown))
                   .select("store_id", "sale_date", "total_amount", "_final", F.inline("_refreshes"))
                   .groupBy("store_id", "sale_date", "refresh_at")
                   .agg(gmv(F.col("shown")).alias("gmv_shown"), gmv(F.col("_final")).alias("gmv_final"),
                        gmv(F.col("late")).alias("late_gmv")))
    return per_refresh.withColumn("corrected_gmv", (F.col("gmv_final") - F.col("gmv_shown") - F.col("late_gmv")).cast("decimal(28,2)"))


def data_freshness(feed: DataFrame, as_of=DEFAULT_AS_OF, grace=GRACE) -> DataFrame:
    """The data-current-until time: latest arrival among settled copies, and their count."""
    cut = _ts(as_of) - _hours(grace)
    settled = feed.filter(F.col("load_timestamp") < F.lit(cut))
    return settled.agg(F.max("load_timestamp").alias("data_current_until"),
                       F.count(F.lit(1)).cast("long").alias("settled_rows")).select(
        F.lit(_ts(as_of)).cast("timestamp").alias("as_of"), "data_current_until", "settled_rows")


def hourly_sales(first_copies: DataFrame) -> DataFrame:
    """Sales, amount and latest counted arrival per store and UTC event hour."""
    return first_copies.groupBy("store_id", utc_hour("event_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("long").alias("sales"),
        F.sum("total_amount").cast("decimal(28,2)").alias("amount"),
        F.max("load_timestamp").alias("last_load"))


def arrivals(first_copies: DataFrame) -> DataFrame:
    """Sales per store and event hour by the hour in which they landed, with the first landing."""
    return first_copies.groupBy("store_id", utc_hour("event_ts").alias("hour_start"), utc_hour("load_timestamp").alias("load_hour")).agg(
        F.count(F.lit(1)).cast("long").alias("sales"), F.min("load_timestamp").alias("first_load"))


def placed_sales(feed: DataFrame) -> DataFrame:
    """Each sale once, in the UTC hour of its first landed copy's event time."""
    return first_copies(feed).select("transaction_id", "store_id", utc_hour("event_ts").alias("hour_start"),
                                     "load_timestamp")


def _span(feed: DataFrame):
    """First and last UTC event hour of the feed, as two driver-side values."""
    r = feed.agg(F.min(F.unix_micros(utc_hour("event_ts"))).alias("lo"),
                 F.max(F.unix_micros(utc_hour("event_ts"))).alias("hi")).first()
    if r.lo is None:
        return None, None
    return from_micros(r.lo), from_micros(r.hi)


def from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=us)


def store_hour_grid(stores: DataFrame, lo, hi) -> DataFrame:
    """Every store times every hour from ``lo`` to ``hi`` inclusive."""
    if lo is None:
        return stores.select("store_id", F.lit(None).cast("timestamp").alias("hour_start")).limit(0)
    return stores.select("store_id", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 HOUR")))
                         .alias("hour_start"))


def hourly_received(feed: DataFrame, stores: DataFrame, end=None) -> DataFrame:
    """Sales received per store and hour over the store-hour grid, 0 when none.

    ``end`` (exclusive) cuts the grid; by default it runs to the feed's last event hour.
    """
    lo, hi = _span(feed)
    if end is not None and lo is not None:
        hi = min(_aware(hi), _ts(end) - dt.timedelta(hours=1))
        if hi < _aware(lo):
            lo = hi = None
    counts = placed_sales(feed).groupBy("store_id", "hour_start").agg(F.count(F.lit(1)).alias("received"))
    grid = store_hour_grid(stores, lo, hi)
    return (grid.join(counts, ["store_id", "hour_start"], "left")
            .withColumn("received", F.coalesce("received", F.lit(0)).cast("long")))


def _aware(t):
    return t if t.tzinfo else t.replace(tzinfo=UTC)


def hourly_expected_volume(feed: DataFrame, stores: DataFrame) -> DataFrame:
    """Received sales per store-hour against that store's mean for the hour of day on earlier days."""
    cells = hourly_received(feed, stores)
    w = (Window.partitionBy("store_id", hour_of_day("hour_start")).orderBy("hour_start")
         .rowsBetween(Window.unboundedPreceding, -1))
    usual = F.avg("received").over(w)
    return (cells.withColumn("usual", usual)
            .withColumn("ratio", F.when(F.col("usual") != 0, F.col("received") / F.col("usual")))
            .select("store_id", "hour_start", "received", "usual", "ratio"))


def silent_stores(feed: DataFrame, stores: DataFrame, as_of=DEFAULT_MONITOR_END, hours: int = 4,
                  night=(0, 6)) -> DataFrame:
    """Alert rows: store-hours closing ``hours`` consecutive daytime hours without a sale.

    Night hours ``[night[0], night[1])`` break a run. ``silent_since`` is the
    first hour of the unbroken silent run; the run start is carried along each
    store's hours with a running ``max``, so no window holds more than a store's hours.
    """
    cells = hourly_received(feed, stores, end=as_of)
    h = hour_of_day("hour_start")
    is_night = (h >= night[0]) & (h < night[1])
    quiet = (F.col("received") == 0) & ~is_night
    w = Window.partitionBy("store_id").orderBy("hour_start")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    breaker = F.when(~quiet, F.col("hour_start"))
    grid_start = F.min("hour_start").over(Window.partitionBy("store_id"))
    r = (cells.withColumn("_quiet", quiet)
         .withColumn("_last_break", F.max(breaker).over(upto))
         .withColumn("_start", F.when(F.col("_last_break").isNull(), grid_start)
                     .otherwise(F.col("_last_break") + F.expr("INTERVAL 1 HOUR"))))
    run_hours = (F.unix_micros("hour_start") - F.unix_micros("_start")) / MICROS_PER_HOUR + 1
    return (r.filter(F.col("_quiet") & (run_hours >= hours))
            .select("store_id", F.col("hour_start").alias("alert_hour"), F.col("_start").alias("silent_since")))


def store_feed_monitor(feed: DataFrame, stores: DataFrame, end=DEFAULT_MONITOR_END, hours: int = 4,
                       day_starts: int = 6) -> DataFrame:
    """Hourly monitor replayed over the feed, with the false alarms it would have raised."""
    return silence_alerts(arrivals(first_copies(feed)), stores, _span(feed)[0], end, hours, day_starts)


def silence_alerts(landed: DataFrame, stores: DataFrame, first_hour, end=DEFAULT_MONITOR_END, hours: int = 4,
                   day_starts: int = 6) -> DataFrame:
    """Alerts of an hourly monitor over ``arrivals``, from ``hours`` after ``first_hour`` to ``end``.

    At each whole hour ``t`` only sales landed before ``t`` are visible. A store
    alerts when the ``hours`` hours before ``t`` all start at ``day_starts`` or
    later and none holds a visible sale. Sales of hour ``e`` matter to the ``hours``
    evaluations after it: at most ``hours`` rows per store, event hour and landing hour, so
    the work grows with the hours on record, not with stores times hours times sales.
    """
    end = _ts(end)
    first_eval = end if first_hour is None else _aware(first_hour) + dt.timedelta(hours=hours)
    if first_hour is None or first_eval > end:  # no hour to evaluate
        return stores.select("store_id", F.lit(None).cast("timestamp").alias("evaluated_at"),
                             F.lit(0).cast("long").alias("late_sales"), F.lit(False).alias("false_alarm")).limit(0)
    offsets = F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("_k")
    per = landed.select("store_id", "hour_start", "first_load", "sales", offsets)
    per = per.withColumn("evaluated_at", F.col("hour_start") + F.make_dt_interval(hours=F.col("_k")))
    counts = per.groupBy("store_id", "evaluated_at").agg(
        F.count_if(F.col("first_load") < F.col("evaluated_at")).alias("visible"), F.sum("sales").alias("late_sales"))
    evals = stores.select("store_id", F.explode(F.sequence(F.lit(first_eval), F.lit(end), F.expr("INTERVAL 1 HOUR")))
                          .alias("evaluated_at"))
    first_hour = hour_of_day(F.col("evaluated_at") - F.make_dt_interval(hours=F.lit(hours)))
    # The window's hours are all daytime when the first is at or after day_starts and
    # the window does not cross midnight (its last hour is not before the first).
    daytime = (first_hour >= day_starts) & (first_hour + hours - 1 <= 23)
    out = (evals.filter(daytime).join(counts, ["store_id", "evaluated_at"], "left")
           .filter(F.coalesce("visible", F.lit(0)) == 0)
           .withColumn("late_sales", F.coalesce("late_sales", F.lit(0)).cast("long")))
    return out.select("store_id", "evaluated_at", "late_sales", (F.col("late_sales") > 0).alias("false_alarm"))


OUTAGE = "store_id string, opened_us long, closed_us long, alerts long, late_data boolean"


def store_outages(landed: DataFrame, alerts: DataFrame, hours: int = 4) -> DataFrame:
    """Outages from the alerts of ``silence_alerts`` and the ``arrivals`` they came from.

    A store's first alert opens an outage. It closes with the first landing, from then on,
    of a sale no more than ``hours`` older than the opening, and takes in the alerts up to
    that time; the next alert opens the next outage. ``late_data`` tells that such a sale
    was made before the opening, so only its data was late. An outage without a later
    landing stays open: ``closed_at`` and ``late_data`` are null.

    The outages of a store follow from each other, so a task takes a store's alerts and
    arrivals, a few rows for each hour on record.
    """
    def follow(key, alerts, landed):
        found, at = [], alerts["at"].sort_values().to_numpy()
        made, first = landed["made"].to_numpy(), landed["first"].to_numpy()
        while len(at):
            since = at[0] - hours * MICROS_PER_HOUR
            later = (first >= at[0]) & (made >= since)
            if not later.any():
                found.append((key[0], int(at[0]), None, len(at), None))
                break
            closed = first[later].min()
            taken = int((at <= closed).sum())
            found.append((key[0], int(at[0]), int(closed), taken, bool((made[later & (first == closed)] < at[0]).any())))
            at = at[taken:]
        return pd.DataFrame(found, columns=["store_id", "opened_us", "closed_us", "alerts", "late_data"]).astype(
            {"closed_us": "Int64", "late_data": "object"})

    rows = alerts.select("store_id", F.unix_micros("evaluated_at").alias("at")).groupBy("store_id").cogroup(
        landed.select("store_id", F.unix_micros("hour_start").alias("made"), F.unix_micros("first_load").alias("first")).groupBy("store_id"))
    return rows.applyInPandas(follow, OUTAGE).select(
        "store_id", F.timestamp_micros("opened_us").alias("opened_at"), F.timestamp_micros("closed_us").alias("closed_at"),
        "alerts", "late_data")


def approx_monthly_active_loyal(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct loyalty customers per store and month, with the exact sale count.

    Each group keeps a DataSketches HLL sketch of ``2^lg_config_k`` buckets
    (about 0.8% relative error at the default), merged map-side, so no customer
    id is shuffled. Small groups stay in the sketch's list and set modes, where
    the count is exact up to rare 26-bit hash collisions.
    """
    rows = tx.filter(F.col("loyalty_card") & F.col("customer_id").isNotNull())
    return rows.groupBy("store_id", F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("approx_customers"),
        F.count(F.lit(1)).cast("long").alias("sales"))


def approx_feed_lateness(feed: DataFrame, accuracy: int = 10000, grace_minutes: float = 180) -> DataFrame:
    """Arrival delay quantiles per store (approximate), with exact maximum and share over the grace."""
    delay = (F.unix_micros("load_timestamp") - F.unix_micros("event_ts")) / 60_000_000.0
    rows = feed.select("store_id", delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), q.alias("_q"), F.max("delay").alias("max_delay"),
        (F.count_if(F.col("delay") > grace_minutes) / F.count(F.lit(1))).alias("share_over_grace")
    ).select("store_id", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
             F.col("_q")[2].alias("p99"), "max_delay", "share_over_grace")

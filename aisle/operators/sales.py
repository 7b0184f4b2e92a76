"""Sales reports over the transaction history.

``valid_sales`` defines which sales count; the six reports apply it themselves.
Reports aggregate before they join dimensions, so the only large join is the
one between sale lines and sale headers on ``transaction_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aisle.functions import cents, from_cents, line_cents, month_start, money_sum, round_div, round_div_int

# Store left out of the analysis by default: it sold before its opening date
# and sits in both arms of the A/B test.
DEFAULT_EXCLUDED = ("TIENDA_037",)
UNKNOWN_VENDOR = "Vendor Desconocido"
LOW_PERFORMANCE = "BAJO_RENDIMIENTO"
NORMAL = "NORMAL"
LOW_GMROI = "GMROI_BAJO"


def _date(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def valid_sales(tx: DataFrame, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Sales that count: positive amount, status exactly COMPLETED, store not excluded."""
    cond = (F.col("total_amount") > 0) & (F.col("status") == "COMPLETED") & F.col("store_id").isNotNull()
    if excluded_stores:
        cond = cond & ~F.col("store_id").isin(list(excluded_stores))
    return tx.filter(cond)


def valid_lines(tx: DataFrame, lines: DataFrame, excluded_stores=DEFAULT_EXCLUDED,
                header_cols=()) -> DataFrame:
    """Lines of valid sales, with the chosen header columns attached.

    This is the one large join. Both sides grow with the data, so it is
    planned as a sort-merge join on ``transaction_id`` whatever the size
    estimate; operators downstream keep that partitioning.
    """
    heads = valid_sales(tx, excluded_stores).select("transaction_id", *header_cols).hint("merge")
    if not header_cols:
        return lines.join(heads, "transaction_id", "left_semi")
    return lines.join(heads, "transaction_id", "inner")


def comp_sales(tx: DataFrame, stores: DataFrame, year: int = 2025, months=(1, 6),
               min_tenure_months: int = 13, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Year-over-year header GMV growth of established stores, ranked within format.

    Stores opened on or before ``year-01-01`` minus ``min_tenure_months`` take part.
    GMV of months ``months[0]..months[1]`` of ``year`` is compared with the same
    months a year before; a missing year counts as 0.
    """
    first, last = months
    cutoff = F.add_months(F.lit(dt.date(year, 1, 1)), -min_tenure_months)
    cur_lo, cur_hi = _month_range(year, first, last)
    pri_lo, pri_hi = _month_range(year - 1, first, last)
    d = F.col("transaction_date")
    sales = (valid_sales(tx, excluded_stores)
             .filter(d.between(pri_lo, pri_hi) | d.between(cur_lo, cur_hi)))
    per_store = sales.groupBy("store_id").agg(
        from_cents(F.sum(F.when(d <= pri_hi, cents("total_amount")).otherwise(F.lit(0))), 28).alias("gmv_prior"),
        from_cents(F.sum(F.when(d >= cur_lo, cents("total_amount")).otherwise(F.lit(0))), 28).alias("gmv_current"))
    eligible = stores.filter(F.col("opening_date") <= cutoff)
    if excluded_stores:
        eligible = eligible.filter(~F.col("store_id").isin(list(excluded_stores)))
    out = (per_store.join(eligible.select("store_id", "country", "format", "store_name"), "store_id")
           .withColumn("growth_pct", round_div(F.col("gmv_current") - F.col("gmv_prior"),
                                               F.col("gmv_prior"), 2, factor=100)))
    w = Window.partitionBy("format").orderBy(F.col("growth_pct").desc_nulls_last())
    return (out.withColumn("format_rank", F.rank().over(w).cast("int"))
            .select("store_id", "country", "format", "store_name", "gmv_prior", "gmv_current",
                    "growth_pct", "format_rank")
            .orderBy("format", "format_rank", "store_id"))


def _month_range(year: int, first: int, last: int):
    lo = dt.date(year, first, 1)
    nxt = dt.date(year + (last == 12), last % 12 + 1, 1)
    return lo, nxt - dt.timedelta(days=1)


def store_productivity(tx: DataFrame, stores: DataFrame, start="2025-04-01", end="2025-06-30",
                       percentile: float = 0.25, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Floor-space productivity per store for a period, ranked within format.

    A store is flagged ``BAJO_RENDIMIENTO`` when its GMV per m² is strictly below
    the interpolated ``percentile`` of its format. Ranks and percentiles run on
    one row per store, never on sales.
    """
    sales = valid_sales(tx, excluded_stores).filter(
        F.col("transaction_date").between(_date(start), _date(end)))
    # transaction_id is unique in the headers, so counting ids counts distinct sales.
    per_store = sales.groupBy("store_id").agg(
        money_sum("total_amount", 28).alias("gmv"),
        F.count("transaction_id").cast("long").alias("tx_count"))
    out = (per_store.join(stores.select("store_id", "store_name", "country", "format", "size_sqm"),
                          "store_id")
           .withColumn("gmv_per_sqm", round_div("gmv", "size_sqm", 2))
           .withColumn("tx_per_sqm", round_div("tx_count", "size_sqm", 4))
           .withColumn("avg_ticket", round_div("gmv", "tx_count", 2)))
    rank_w = Window.partitionBy("format").orderBy(F.col("gmv_per_sqm").desc_nulls_last())
    fmt_w = Window.partitionBy("format")
    out = (out.withColumn("format_rank", F.rank().over(rank_w).cast("int"))
           .withColumn("_p", F.percentile("gmv_per_sqm", percentile).over(fmt_w))
           .withColumn("performance", F.when(F.col("gmv_per_sqm") < F.col("_p"), F.lit(LOW_PERFORMANCE))
                       .otherwise(F.lit(NORMAL))))
    return (out.select("store_id", "store_name", "country", "format", "size_sqm", "gmv", "gmv_per_sqm",
                       "tx_per_sqm", "avg_ticket", "tx_count", "format_rank", "performance")
            .orderBy("format", "format_rank", "store_id"))


def loyalty_sales(tx: DataFrame) -> DataFrame:
    """Valid loyalty sales with a customer id, over every store."""
    return valid_sales(tx, ()).filter(F.col("loyalty_card") & F.col("customer_id").isNotNull())


def cohort_retention(tx: DataFrame, offsets=(0, 1, 2, 3, 6)) -> DataFrame:
    """Retention and monthly spend of loyalty customers by first-purchase month.

    Sales are first reduced to one row per customer and month, so the cohort
    window and the distinct counts run on at most one row per customer-month.
    """
    cm = (loyalty_sales(tx)
          .groupBy("customer_id", month_start("transaction_date").alias("month"))
          .agg(F.sum(cents("total_amount")).alias("spend_cents")))
    cm = cm.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cm = cm.withColumn("n", F.months_between("month", "cohort_month").cast("int"))
    aggs = [F.count_if(F.col("n") == 0).cast("long").alias("cohort_size")]
    for k in offsets:
        aggs.append(F.count_if(F.col("n") == k).alias(f"_c{k}"))
        aggs.append(from_cents(F.sum(F.when(F.col("n") == k, F.col("spend_cents"))), 38).alias(f"_s{k}"))
    per_cohort = cm.groupBy("cohort_month").agg(*aggs)
    cols = [F.col("cohort_month"), F.col("cohort_size")]
    for k in offsets:
        cols.append(F.coalesce(round_div(f"_c{k}", "cohort_size", 1, factor=100), F.lit(0.0)).alias(f"m{k}_pct"))
        cols.append(round_div(f"_s{k}", f"_c{k}", 2).alias(f"m{k}_avg_spend"))
    return per_cohort.select(*cols).orderBy("cohort_month")


def _item_totals(lines: DataFrame, keys=()) -> DataFrame:
    """Units and line GMV per item (and extra keys), pre-aggregated before any join."""
    return lines.groupBy("item_id", *keys).agg(
        F.sum("quantity").cast("long").alias("units"),
        from_cents(F.sum(line_cents()), 38).alias("gmv"))


def vendor_gmroi(tx: DataFrame, lines: DataFrame, products: DataFrame, vendors: DataFrame,
                 period_days: int = 547, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Gross margin return on cost of goods per vendor and category.

    Lines are summed per item first, so the product and vendor joins see one row
    per item instead of one per line. Cost is units times the item's unit cost.
    """
    items = _item_totals(valid_lines(tx, lines, excluded_stores))
    priced = items.join(products.select("item_id", "vendor_id", "category", "cost"), "item_id")
    per_vendor = priced.groupBy("vendor_id", "category").agg(
        F.count("item_id").cast("long").alias("active_skus"),
        F.sum("units").cast("long").alias("units"),
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
        F.coalesce(F.sum(F.col("units").cast("decimal(20,0)") * F.col("cost")), F.lit(0))
        .cast("decimal(38,2)").alias("cost"))
    names = vendors.select("vendor_id", "vendor_name")
    out = (per_vendor.join(names, "vendor_id", "left")
           .withColumn("vendor_name", F.coalesce("vendor_name", F.lit(UNKNOWN_VENDOR)))
           .withColumn("gross_margin", (F.col("gmv") - F.col("cost")).cast("decimal(38,2)"))
           .withColumn("gmroi", round_div("gross_margin", "cost", 4))
           .withColumn("units_per_day", round_div("units", F.lit(period_days), 2))
           .withColumn("alert", F.when(F.col("gmroi") < 1, F.lit(LOW_GMROI)).otherwise(F.lit("OK"))))
    return (out.select("vendor_name", "vendor_id", "category", "active_skus", "units", "gmv", "cost",
                       "gross_margin", "gmroi", "units_per_day", "alert")
            .orderBy(F.col("gmroi").asc_nulls_first(), "vendor_id", "category"))


def daily_item_sales(tx: DataFrame, lines: DataFrame, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Units and line GMV (in cents) per store, item and selling day of valid sales."""
    joined = valid_lines(tx, lines, excluded_stores, header_cols=("store_id", "transaction_date"))
    return joined.groupBy("store_id", "item_id", "transaction_date").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_cents()).alias("gmv_cents"))


def stockout_gaps(tx: DataFrame, lines: DataFrame, products: DataFrame, min_gap_days: int = 3,
                  lookback_days: int = 30, excluded_stores=DEFAULT_EXCLUDED, sort: bool = False) -> DataFrame:
    """Runs of ``min_gap_days`` or more days without a sale between two selling days.

    One window per store-item, ordered by day, gives both the next selling day
    and the baseline over ``[gap_start - lookback_days, gap_start]``; the daily
    table has at most one row per store, item and day, so no window grows with
    the number of sales. The result grows with the data, so it is returned
    unsorted unless ``sort`` asks for the report order (largest lost GMV first).
    """
    daily = daily_item_sales(tx, lines, excluded_stores).withColumn(
        "_day", F.unix_date("transaction_date"))
    w = Window.partitionBy("store_id", "item_id").orderBy("_day")
    band = w.rangeBetween(-lookback_days, 0)
    gaps = (daily
            .withColumn("gap_end", F.lead("transaction_date").over(w))
            .withColumn("_n", F.count(F.lit(1)).over(band))
            .withColumn("_u", F.sum("units").over(band))
            .withColumn("_g", F.sum("gmv_cents").over(band))
            .withColumn("gap_days", (F.datediff("gap_end", "transaction_date") - 1).cast("int"))
            .filter(F.col("gap_days") >= min_gap_days))
    out = (gaps.select(
        "store_id", "item_id", F.col("transaction_date").alias("gap_start"), "gap_end", "gap_days",
        round_div_int("_u", "_n", 2).alias("avg_daily_units"),
        round_div_int("_g", "_n", 2, num_scale=2).alias("avg_daily_gmv"))
        .withColumn("lost_gmv", (F.col("avg_daily_gmv").cast("decimal(20,2)") * F.col("gap_days"))
                    .cast("decimal(28,2)").cast("double")))
    out = out.join(products.select("item_id", "item_name", "category"), "item_id")
    out = out.select("store_id", "item_id", "item_name", "category", "gap_start", "gap_end", "gap_days",
                     "avg_daily_units", "avg_daily_gmv", "lost_gmv")
    return out.orderBy(F.col("lost_gmv").desc(), "store_id", "item_id", "gap_start") if sort else out


def _dec(c):
    return F.col(c).cast("decimal(20,2)")


def promo_uplift(tx: DataFrame, lines: DataFrame, products: DataFrame,
                 excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Category spend and units per basket, promo baskets against the rest.

    A basket is promo when any of its lines is on promotion, judged over all its
    lines before products are joined. The flag is a window over the lines of one
    sale, which are already partitioned by ``transaction_id`` after the header join.
    """
    vl = valid_lines(tx, lines, excluded_stores)
    vl = vl.withColumn("_promo", F.max(F.coalesce("was_on_promo", F.lit(False)))
                       .over(Window.partitionBy("transaction_id")))
    vl = vl.join(products.select("item_id", "category"), "item_id")
    basket = vl.groupBy("transaction_id", "category").agg(
        F.first("_promo").alias("promo"),
        F.sum(line_cents()).alias("spend_cents"),
        F.sum("quantity").cast("long").alias("units"))
    p, np_ = F.col("promo"), ~F.col("promo")
    per_cat = basket.groupBy("category").agg(
        F.count_if(p).cast("long").alias("tx_promo"),
        F.count_if(np_).cast("long").alias("tx_no_promo"),
        from_cents(F.sum(F.when(p, F.col("spend_cents"))), 38).alias("_sp"),
        from_cents(F.sum(F.when(np_, F.col("spend_cents"))), 38).alias("_sn"),
        F.sum(F.when(p, F.col("units"))).alias("_up"),
        F.sum(F.when(np_, F.col("units"))).alias("_un"))
    out = per_cat.select(
        "category", "tx_promo", "tx_no_promo",
        round_div("_sp", "tx_promo", 2).alias("ticket_promo"),
        round_div("_sn", "tx_no_promo", 2).alias("ticket_no_promo"),
        round_div("_up", "tx_promo", 2).alias("units_promo"),
        round_div("_un", "tx_no_promo", 2).alias("units_no_promo"))
    out = (out.withColumn("ticket_uplift", (_dec("ticket_promo") - _dec("ticket_no_promo")).cast("double"))
           .withColumn("ticket_uplift_pct", round_div(_dec("ticket_promo") - _dec("ticket_no_promo"),
                                                      _dec("ticket_no_promo"), 1, factor=100))
           .withColumn("units_uplift", (_dec("units_promo") - _dec("units_no_promo")).cast("double")))
    return (out.select("category", "tx_promo", "tx_no_promo", "ticket_promo", "ticket_no_promo",
                       "ticket_uplift", "ticket_uplift_pct", "units_promo", "units_no_promo", "units_uplift")
            .orderBy(F.col("ticket_uplift_pct").desc_nulls_last(), F.col("category").asc_nulls_first()))

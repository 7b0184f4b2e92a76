"""The eight store-productivity KPIs, each with its target status.

Every KPI first reduces sales to one row per entity and period, and only then
joins dimensions or runs windows, so windows never hold more than one row per
entity and period. Targets are parameters whose defaults are the chain's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aisle.functions import cents, from_cents, month_start, quarter_start, round_div, week_start
from aisle.operators.sales import DEFAULT_EXCLUDED, UNKNOWN_VENDOR, daily_item_sales, valid_sales

# Minimum average ticket by store format.
TICKET_TARGETS = {"HIPERMERCADO": 80, "SUPERMERCADO": 50, "EXPRESS": 25, "DESCUENTO": 20}
# Minimum loyalty penetration (%) for the whole chain and by store format.
CHAIN_PENETRATION_TARGET = 45
FORMAT_PENETRATION_TARGETS = {"HIPERMERCADO": 55, "EXPRESS": 30}
# Target gross margin band (%), inclusive, by product category.
MARGIN_BANDS = {"Alimentos": (18, 25), "Electrónica": (12, 18), "Ropa": (35, 45), "Hogar": (28, 35)}


def _period(grain: str, d="transaction_date") -> F.Column:
    if grain == "day":
        return F.col(d)
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return month_start(d)
    if grain == "quarter":
        return quarter_start(d)
    raise ValueError(f"unknown grain {grain!r}")


def _lookup(col: str, table: dict, cmp):
    """CASE expression applying ``cmp(value, target)`` with the target chosen by ``col``."""
    expr = None
    for k, target in table.items():
        cond = F.col(col) == k
        expr = F.when(cond, cmp(target)) if expr is None else expr.when(cond, cmp(target))
    return expr.otherwise(F.lit(None).cast("boolean"))


def store_day_summary(tx: DataFrame, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """One row per store and day with the header counts and sums every header KPI needs.

    ``valid_*`` covers valid sales, ``ticket_*`` sales with a non-zero amount that
    are not returns (NULL status kept), and ``sales``/``loyalty_sales`` all rows.
    Header KPIs roll up from this table, so the headers are read once for all.
    """
    amount = cents("total_amount")
    valid = (F.col("total_amount") > 0) & (F.col("status") == "COMPLETED") & F.col("store_id").isNotNull()
    if excluded_stores:
        valid = valid & ~F.col("store_id").isin(list(excluded_stores))
    valid = F.coalesce(valid, F.lit(False))
    ticket = F.coalesce((F.col("total_amount") != 0) & ~F.col("status").eqNullSafe("RETURNED"), F.lit(False))
    return tx.groupBy("store_id", "transaction_date").agg(
        F.sum(F.when(valid, amount)).alias("valid_cents"), F.count_if(valid).alias("valid_sales"),
        F.sum(F.when(ticket, amount)).alias("ticket_cents"), F.count_if(ticket).alias("ticket_sales"),
        F.count(F.lit(1)).alias("sales"), F.count_if(F.col("loyalty_card")).alias("loyalty_sales"))


def kpi_gmv_per_sqm(tx: DataFrame, stores: DataFrame, percentile: float = 0.25,
                    excluded_stores=DEFAULT_EXCLUDED, summary: DataFrame | None = None) -> DataFrame:
    """Weekly header GMV per m² of each store against its format's weekly P25."""
    summary = summary if summary is not None else store_day_summary(tx, excluded_stores)
    weekly = (summary.filter(F.col("valid_sales") > 0)
              .groupBy("store_id", week_start("transaction_date").alias("week_start"))
              .agg(from_cents(F.sum("valid_cents"), 28).alias("gmv")))
    out = (weekly.join(stores.select("store_id", "format", "size_sqm"), "store_id")
           .withColumn("gmv_per_sqm", round_div("gmv", "size_sqm", 2)))
    out = out.withColumn("format_p25", F.percentile("gmv_per_sqm", percentile)
                         .over(Window.partitionBy("format", "week_start")))
    return out.select("store_id", "format", "week_start", "gmv", "gmv_per_sqm", "format_p25",
                      (F.col("gmv_per_sqm") > F.col("format_p25")).alias("meets_target"))


def kpi_comp_growth(tx: DataFrame, stores: DataFrame, grain: str = "month", min_tenure_months: int = 13,
                    target_pct: float = 3, excluded_stores=DEFAULT_EXCLUDED,
                    summary: DataFrame | None = None) -> DataFrame:
    """Growth on the same period a year before, for stores open ``min_tenure_months`` at period start."""
    summary = summary if summary is not None else store_day_summary(tx, excluded_stores)
    per = (summary.filter(F.col("valid_sales") > 0)
           .groupBy("store_id", _period(grain).alias("period_start"))
           .agg(from_cents(F.sum("valid_cents"), 28).alias("gmv")))
    prior = per.select("store_id", F.add_months("period_start", 12).alias("period_start"),
                       F.col("gmv").alias("gmv_prior"))
    both = per.join(prior, ["store_id", "period_start"], "full")
    eligible = stores.select("store_id", "country", "opening_date")
    out = (both.join(eligible, "store_id")
           .filter(F.col("opening_date") <= F.add_months("period_start", -min_tenure_months))
           .withColumn("gmv", F.coalesce("gmv", F.lit(0)).cast("decimal(28,2)"))
           .withColumn("gmv_prior", F.coalesce("gmv_prior", F.lit(0)).cast("decimal(28,2)"))
           .withColumn("growth_pct", round_div(F.col("gmv") - F.col("gmv_prior"), "gmv_prior", 2, factor=100)))
    return out.select("store_id", "country", "period_start", "gmv", "gmv_prior", "growth_pct",
                      (F.col("growth_pct") >= target_pct).alias("meets_target"))


def kpi_average_ticket(tx: DataFrame, stores: DataFrame, grain: str = "week", targets=None,
                       summary: DataFrame | None = None) -> DataFrame:
    """Average ticket per store and day or week, against a minimum per format.

    Zero totals and returns are left out; a NULL status is kept. transaction_id
    is unique in the headers, so counting sales counts distinct ids.
    """
    targets = targets or TICKET_TARGETS
    summary = summary if summary is not None else store_day_summary(tx)
    per = (summary.filter(F.col("ticket_sales") > 0)
           .groupBy("store_id", _period(grain).alias("period_start"))
           .agg(F.sum("ticket_sales").cast("long").alias("sales"), from_cents(F.sum("ticket_cents"), 28).alias("_amt")))
    out = (per.join(stores.select("store_id", "format"), "store_id", "left")
           .withColumn("avg_ticket", round_div("_amt", "sales", 2)))
    meets = _lookup("format", targets, lambda t: F.col("avg_ticket") > t)
    return out.select("store_id", "format", "period_start", "sales", "avg_ticket", meets.alias("meets_target"))


def active_customer_months(tx: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with a loyalty sale, any amount or status."""
    return (tx.filter(F.col("loyalty_card") & F.col("customer_id").isNotNull())
            .select("customer_id", month_start("transaction_date").alias("month")).distinct())


def kpi_loyalty_retention(tx: DataFrame, target_pct: float = 40, drop_points: float = 5) -> DataFrame:
    """Share of last month's active loyalty customers active again this month.

    Each customer's next active month comes from a window over that customer's
    months, so retained customers are counted without joining months to months.
    """
    cm = active_customer_months(tx)
    nxt = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    cm = cm.withColumn("_kept", nxt == F.add_months("month", 1))
    per = cm.groupBy("month").agg(F.count(F.lit(1)).alias("_active"),
                                  F.count_if("_kept").alias("_kept_next"))
    prev = per.select(F.add_months("month", 1).alias("month"), F.col("_active").alias("prior_active"),
                      F.col("_kept_next").alias("retained"))
    cur = per.select("month", F.col("_active").alias("active"))
    out = (prev.join(cur, "month", "left")
           .select(F.col("month").alias("month_start"), F.col("prior_active").cast("long"),
                   F.coalesce("active", F.lit(0)).cast("long").alias("active"),
                   F.col("retained").cast("long"))
           .withColumn("retention_pct", round_div("retained", "prior_active", 1, factor=100)))
    w = Window.orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_pct = F.lag("retention_pct").over(w)
    drop = F.when(prev_month == F.add_months("month_start", -1),
                  (F.col("retention_pct").cast("decimal(10,1)") < prev_pct.cast("decimal(10,1)") - drop_points))
    return out.select("month_start", "prior_active", "active", "retained", "retention_pct",
                      (F.col("retention_pct") >= target_pct).alias("meets_target"), drop.alias("drop_alert"))


def _period_item_totals(tx, lines, products, grain, excluded_stores, key_cols, daily=None):
    """Units, line GMV and cost per item and period, rolled up from store-item-day totals."""
    daily = daily if daily is not None else daily_item_sales(tx, lines, excluded_stores)
    items = daily.groupBy("item_id", _period(grain).alias("period_start")).agg(
        F.sum("units").cast("long").alias("units"), from_cents(F.sum("gmv_cents"), 38).alias("gmv"))
    return (items.join(products.select("item_id", "cost", *key_cols), "item_id")
            .withColumn("cost", F.coalesce(F.col("units").cast("decimal(20,0)") * F.col("cost"), F.lit(0))))


def kpi_vendor_gmroi(tx: DataFrame, lines: DataFrame, products: DataFrame, vendors: DataFrame,
                     grain: str = "quarter", target: float = 1.5, review_below: float = 1,
                     excluded_stores=DEFAULT_EXCLUDED, daily: DataFrame | None = None) -> DataFrame:
    """Gross margin return on cost of goods per vendor and quarter (or month)."""
    items = _period_item_totals(tx, lines, products, grain, excluded_stores, ("vendor_id",), daily)
    per = items.groupBy("vendor_id", "period_start").agg(
        F.sum("units").cast("long").alias("units"), F.sum("gmv").cast("decimal(38,2)").alias("gmv"),
        F.sum("cost").cast("decimal(38,2)").alias("cost"))
    out = (per.join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "left")
           .withColumn("vendor_name", F.coalesce("vendor_name", F.lit(UNKNOWN_VENDOR)))
           .withColumn("gmroi", round_div(F.col("gmv") - F.col("cost"), "cost", 4)))
    return out.select("vendor_id", "vendor_name", "period_start", "units", "gmv", "cost", "gmroi",
                      (F.col("gmroi") >= target).alias("meets_target"),
                      (F.col("gmroi") < review_below).alias("contract_review"))


def selling_days(tx: DataFrame, lines: DataFrame, excluded_stores=DEFAULT_EXCLUDED,
                 daily: DataFrame | None = None) -> DataFrame:
    """Distinct (store, item, day) with a line of a valid sale."""
    daily = daily if daily is not None else daily_item_sales(tx, lines, excluded_stores)
    return daily.select("store_id", "item_id", F.col("transaction_date").alias("day"))


def stockout_intervals(days: DataFrame, as_of, min_gap_days: int = 3) -> DataFrame:
    """Per store-item pair: its first selling day and its stock-out day ranges.

    Day ``d`` is a stock-out day when ``d`` and the ``min_gap_days - 1`` days
    before it are not selling days but an earlier day is. Between selling days
    ``s`` and ``next`` (or ``as_of`` for an open run) they are
    ``[s + min_gap_days, next - 1]``. Returns ``store_id, item_id, first_day,
    start, end`` with ``start``/``end`` NULL for a pair's row without a range.
    """
    w = Window.partitionBy("store_id", "item_id").orderBy("day")
    capped = days.filter(F.col("day") <= as_of)
    out = (capped
           .withColumn("first_day", F.min("day").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_next", F.lead("day").over(w))
           .withColumn("start", F.date_add("day", min_gap_days))
           .withColumn("end", F.least(F.coalesce(F.date_sub("_next", 1), F.lit(as_of)), F.lit(as_of))))
    keep = F.col("start") <= F.col("end")
    return out.select("store_id", "item_id", "first_day",
                      F.when(keep, F.col("start")).alias("start"), F.when(keep, F.col("end")).alias("end"))


def _default_as_of(tx: DataFrame, excluded_stores) -> F.Column:
    return valid_sales(tx, excluded_stores).agg(F.max("transaction_date").alias("as_of"))


def default_as_of(tx: DataFrame, excluded_stores=DEFAULT_EXCLUDED):
    """The latest transaction date of valid sales (one small aggregate)."""
    return _default_as_of(tx, excluded_stores).first().as_of


def kpi_stockout_rate(tx: DataFrame, lines: DataFrame, as_of=None, min_gap_days: int = 3,
                      target_pct: float = 2, critical_pct: float = 5,
                      excluded_stores=DEFAULT_EXCLUDED, days: DataFrame | None = None) -> DataFrame:
    """Weekly share of active store-item pairs with a stock-out day in the week.

    No store-item-week grid is built. Each pair's stock-out ranges become week
    ranges, made disjoint per pair, and each range adds +1 at its first week and
    -1 after its last; a running sum over the weeks gives the pairs in stock-out
    per week, and the same over first selling weeks gives the active pairs.
    ``days`` may pass in ``selling_days`` already built for other KPIs.
    """
    days = days if days is not None else selling_days(tx, lines, excluded_stores)
    if as_of is None:
        as_of = default_as_of(tx, excluded_stores)
    iv = stockout_intervals(days, as_of, min_gap_days)
    pair_w = Window.partitionBy("store_id", "item_id").orderBy("start")
    ranges = (iv.filter(F.col("start").isNotNull())
              .withColumn("wa", week_start("start")).withColumn("wb", week_start("end"))
              .withColumn("_prev_wb", F.lag("wb").over(pair_w))
              .withColumn("wa", F.when(F.col("wa") == F.col("_prev_wb"), F.date_add("wa", 7)).otherwise(F.col("wa")))
              .filter(F.col("wa") <= F.col("wb")))
    deltas = (ranges.select(F.col("wa").alias("week_start"), F.lit(1).alias("d"))
              .unionByName(ranges.select(F.date_add("wb", 7).alias("week_start"), F.lit(-1).alias("d"))))
    firsts = (iv.groupBy("store_id", "item_id").agg(F.min("first_day").alias("first_day"))
              .select(week_start("first_day").alias("week_start"), F.lit(1).alias("a")))
    out_deltas = deltas.groupBy("week_start").agg(F.sum("d").alias("d"))
    act_deltas = firsts.groupBy("week_start").agg(F.sum("a").alias("a"))
    span = act_deltas.agg(F.min("week_start").alias("lo"))
    weeks = span.select(F.explode(F.sequence("lo", week_start(F.lit(as_of)), F.expr("INTERVAL 7 DAYS")))
                        .alias("week_start"))
    w = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    out = (weeks.join(out_deltas, "week_start", "left").join(act_deltas, "week_start", "left")
           .withColumn("stockout_pairs", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long"))
           .withColumn("active_pairs", F.sum(F.coalesce("a", F.lit(0))).over(w).cast("long"))
           .withColumn("stockout_rate_pct", round_div("stockout_pairs", "active_pairs", 2, factor=100)))
    return out.select("week_start", "active_pairs", "stockout_pairs", "stockout_rate_pct",
                      (F.col("stockout_rate_pct") < target_pct).alias("meets_target"),
                      (F.col("stockout_rate_pct") > critical_pct).alias("critical"))


def daily_store_stockout(tx: DataFrame, lines: DataFrame, as_of=None, min_gap_days: int = 3,
                         excluded_stores=DEFAULT_EXCLUDED, days: DataFrame | None = None) -> DataFrame:
    """Per store and day from its first selling day to ``as_of``: active pairs and pairs in stock-out.

    Counts come from +1/-1 deltas at range ends and first selling days, summed
    along a store-day calendar, so the work grows with stores times days and with
    the number of ranges, never with stores times items times days.
    """
    days = days if days is not None else selling_days(tx, lines, excluded_stores)
    if as_of is None:
        as_of = default_as_of(tx, excluded_stores)
    iv = stockout_intervals(days, as_of, min_gap_days)
    ranges = iv.filter(F.col("start").isNotNull())
    deltas = (ranges.select("store_id", F.col("start").alias("day"), F.lit(1).alias("d"))
              .unionByName(ranges.select("store_id", F.date_add("end", 1).alias("day"), F.lit(-1).alias("d"))))
    firsts = iv.groupBy("store_id", "item_id").agg(F.min("first_day").alias("day"))
    d_per = deltas.groupBy("store_id", "day").agg(F.sum("d").alias("d"))
    a_per = firsts.groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("a"))
    cal = (a_per.groupBy("store_id").agg(F.min("day").alias("lo"))
           .select("store_id", F.explode(F.sequence("lo", F.lit(as_of))).alias("day")))
    w = Window.partitionBy("store_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (cal.join(d_per, ["store_id", "day"], "left").join(a_per, ["store_id", "day"], "left")
            .withColumn("stockout_pairs", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long"))
            .withColumn("active_pairs", F.sum(F.coalesce("a", F.lit(0))).over(w).cast("long"))
            .select("store_id", "day", "active_pairs", "stockout_pairs"))


def kpi_loyalty_penetration(tx: DataFrame, stores: DataFrame, chain_target: float = CHAIN_PENETRATION_TARGET,
                            format_targets=None, summary: DataFrame | None = None) -> DataFrame:
    """Weekly share of sales with a loyalty card, per store, format and the whole chain."""
    format_targets = format_targets or FORMAT_PENETRATION_TARGETS
    summary = summary if summary is not None else store_day_summary(tx)
    per = (summary.groupBy("store_id", week_start("transaction_date").alias("week_start"))
           .agg(F.sum("sales").alias("sales"), F.sum("loyalty_sales").alias("loyalty_sales"))
           .join(stores.select("store_id", "format"), "store_id", "left"))
    known = per.filter(F.col("format").isNotNull())

    def level(df, name, entity, fmt):
        g = df.groupBy(entity.alias("entity"), fmt.alias("_fmt"), "week_start").agg(
            F.sum("sales").alias("sales"), F.sum("loyalty_sales").alias("loyalty_sales"))
        return g.select(F.lit(name).alias("level"), "entity", "_fmt", "week_start", "sales", "loyalty_sales")

    rows = (level(known, "STORE", F.col("store_id"), F.col("format"))
            .unionByName(level(known, "FORMAT", F.col("format"), F.col("format")))
            .unionByName(level(per, "CHAIN", F.lit("CHAIN"), F.lit(None).cast("string"))))
    rows = rows.withColumn("penetration_pct", round_div("loyalty_sales", "sales", 2, factor=100))
    fmt_meets = _lookup("_fmt", format_targets, lambda t: F.col("penetration_pct") >= t)
    meets = F.when(F.col("level") == "CHAIN", F.col("penetration_pct") >= chain_target).otherwise(fmt_meets)
    return rows.select("level", "entity", "week_start", F.col("sales").cast("long"),
                       F.col("loyalty_sales").cast("long"), "penetration_pct", meets.alias("meets_target"))


def kpi_category_margin(tx: DataFrame, lines: DataFrame, products: DataFrame, grain: str = "month",
                        bands=None, excluded_stores=DEFAULT_EXCLUDED, daily: DataFrame | None = None) -> DataFrame:
    """Monthly gross margin % per product category against its target band."""
    bands = bands or MARGIN_BANDS
    items = _period_item_totals(tx, lines, products, grain, excluded_stores, ("category",), daily)
    per = items.groupBy("category", F.col("period_start").alias("month_start")).agg(
        F.sum("gmv").cast("decimal(38,2)").alias("gmv"), F.sum("cost").cast("decimal(38,2)").alias("cost"))
    lo = hi = None
    for cat, (a, b) in bands.items():
        c = F.col("category") == cat
        lo = F.when(c, F.lit(float(a))) if lo is None else lo.when(c, F.lit(float(a)))
        hi = F.when(c, F.lit(float(b))) if hi is None else hi.when(c, F.lit(float(b)))
    out = (per.withColumn("margin_pct", round_div(F.col("gmv") - F.col("cost"), "gmv", 2, factor=100))
           .withColumn("target_low", lo.otherwise(F.lit(None).cast("double")))
           .withColumn("target_high", hi.otherwise(F.lit(None).cast("double"))))
    return out.select("category", "month_start", "gmv", "cost", "margin_pct", "target_low", "target_high",
                      F.col("margin_pct").between(F.col("target_low"), F.col("target_high")).alias("meets_target"))

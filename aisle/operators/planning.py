"""Planning aids: items bought together, the read-out of store experiments, and demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.functions import cents
from aisle.operators.audit import variant_conflicts
from aisle.operators.sales import DEFAULT_EXCLUDED, daily_item_sales, valid_lines, valid_sales

CONTROL, TREATMENT = "CTR", "TRTMNT"
HELD_WEEKS = 4
HALF_LIFE_DAYS = 60


def item_pair_baskets(tx: DataFrame, lines: DataFrame, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Number of ``baskets`` that hold ``item_a`` and ``item_b``.

    A basket is the set of items of one valid sale. Each item is also paired with
    itself, and a row without items counts all baskets, so one shuffle after
    partial counts gives every number that affinity needs.
    """
    baskets = valid_lines(tx, lines, excluded_stores).groupBy("transaction_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    pair = lambda a, b: F.struct(a.cast("string").alias("item_a"), b.cast("string").alias("item_b"))
    pairs = F.flatten(F.transform("items", lambda a, i: F.transform(
        F.slice("items", i + 1, F.size("items")), lambda b: pair(a, b))))
    return (baskets.select(F.explode(F.concat(pairs, F.array(pair(F.lit(None), F.lit(None))))).alias("p"))
            .groupBy("p.item_a", "p.item_b").agg(F.count(F.lit(1)).alias("baskets")))


def basket_affinity(pair_baskets: DataFrame) -> DataFrame:
    """Confidence and lift of each pair of items, from the counts of ``item_pair_baskets``.

    The counts are read several times, so pass them stored.
    """
    together = pair_baskets.where("item_a < item_b").withColumnRenamed("baskets", "baskets_together")
    single = pair_baskets.where("item_a = item_b")
    everything = pair_baskets.where("item_a is null").select("baskets").scalar()
    a = single.select("item_a", F.col("baskets").alias("baskets_a"))
    b = single.select("item_b", F.col("baskets").alias("baskets_b"))
    n = F.col("baskets_together").cast("double")
    return together.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "baskets_together", "baskets_a", "baskets_b",
        (n / F.col("baskets_a")).alias("confidence_ab"), (n / F.col("baskets_b")).alias("confidence_ba"),
        (n * everything / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


def experiment_effect(tx: DataFrame, promos: DataFrame) -> DataFrame:
    """Change of sales in treatment stores against control stores, per experiment and metric.

    Each store's sales during the test are compared with as many days just before.
    Stores assigned to several variants, or without sales in one of the spans, are
    left out. The effect is the difference between the groups' mean changes in
    percent; its standard error allows for unequal variances. Sales are summed by
    store and day first, so the spans meet one row per store-day.
    """
    spans = (promos.join(variant_conflicts(promos).select("store_id"), "store_id", "left_anti")
             .groupBy("promo_name", "store_id", "variant")
             .agg(F.min("start_date").alias("first"), F.max("end_date").alias("last"))
             .withColumn("days", F.datediff("last", "first") + 1))
    days = valid_sales(tx, ()).groupBy("store_id", "transaction_date").agg(
        F.sum(cents("total_amount")).alias("gmv"), F.count(F.lit(1)).alias("sales"))
    d = F.col("transaction_date")
    testing = d >= F.col("first")
    both = days.join(spans, "store_id").where((d <= F.col("last")) & (d >= F.date_sub("first", F.col("days"))))
    stores = both.groupBy("promo_name", "store_id", "variant").agg(
        *[F.sum(F.when(when, F.col(c))).cast("double").alias(f"{c}_{span}")
          for c in ("gmv", "sales") for span, when in (("test", testing), ("base", ~testing))])
    ratio = {"gmv": F.col("gmv_test") / F.col("gmv_base"), "sales": F.col("sales_test") / F.col("sales_base")}
    ratio["avg_ticket"] = (F.col("gmv_test") / F.col("sales_test")) / (F.col("gmv_base") / F.col("sales_base"))
    changes = stores.where("sales_test > 0 and sales_base > 0").select("promo_name", "variant", F.explode(F.array(
        *[F.struct(F.lit(m).alias("metric"), (100 * (r - 1)).alias("change")) for m, r in ratio.items()])).alias("c"))

    def group(name: str, variant: str) -> list:
        change = F.when(F.col("variant") == variant, F.col("c.change"))
        return [F.count(change).alias(f"{name}_stores"), F.avg(change).alias(f"{name}_change"),
                F.var_samp(change).alias(f"{name}_variance")]

    read_out = changes.groupBy("promo_name", F.col("c.metric").alias("metric")).agg(
        *group("control", CONTROL), *group("treatment", TREATMENT))
    every = promos.select("promo_name").distinct().withColumn("metric", F.explode(F.array(*map(F.lit, ratio))))
    error = F.sqrt(F.try_divide("control_variance", "control_stores") + F.try_divide("treatment_variance", "treatment_stores"))
    return (every.join(read_out, ["promo_name", "metric"], "left")
            .withColumn("effect", F.col("treatment_change") - F.col("control_change")).withColumn("std_error", error)
            .select("promo_name", "metric", F.coalesce("control_stores", F.lit(0)).cast("long").alias("control_stores"),
                    F.coalesce("treatment_stores", F.lit(0)).cast("long").alias("treatment_stores"),
                    "control_change", "treatment_change", "effect", "std_error",
                    F.try_divide("effect", "std_error").alias("t_value")))


def item_demand_forecast(tx: DataFrame, lines: DataFrame, excluded_stores=DEFAULT_EXCLUDED) -> DataFrame:
    """Expected weekly units per store and item: the last four weeks, held out, and the next four.

    The forecast is the pair's mean of past daily units, in which a day counts half as
    much as one ``HALF_LIFE_DAYS`` later. It draws on more days than a plain
    four-week mean, which steadies slow sellers, yet follows lasting changes. The
    held-out weeks are forecast from sales before them only. One aggregate per
    pair gives both forecasts and the units sold. Without valid sales there are no rows.
    """
    span = valid_sales(tx, excluded_stores).agg(
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")).first()
    first, last = span.first, span.last
    if last is None:
        first = last = dt.date(1970, 1, 1)
    cut = last - dt.timedelta(days=7 * HELD_WEEKS)  # the last day before the held-out weeks
    day, units = F.col("transaction_date"), F.col("units")

    def level(upto: dt.date) -> F.Column:
        decay = 0.5 ** (1 / HALF_LIFE_DAYS)
        total = (1 - decay ** ((upto - first).days + 1)) / (1 - decay) if upto >= first else 1.0
        weight = F.pow(F.lit(decay), F.datediff(F.lit(upto), day))
        return F.coalesce(F.sum(F.when(day <= upto, units * weight)), F.lit(0.0)) * (7 / total)

    held = [cut + dt.timedelta(days=7 * w + 1) for w in range(HELD_WEEKS)]
    sold = [F.coalesce(F.sum(F.when(day.between(w, w + dt.timedelta(days=6)), units)), F.lit(0)) for w in held]
    week = lambda start, future, count, forecast: F.struct(
        F.lit(start).alias("week_start"), F.lit(future).alias("is_future"), count.cast("long").alias("units"),
        F.col(forecast).alias("forecast_units"))
    weeks = [week(w, False, F.col(f"sold_{i}"), "before") for i, w in enumerate(held)]
    weeks += [week(last + dt.timedelta(days=7 * w + 1), True, F.lit(None), "now") for w in range(HELD_WEEKS)]
    pairs = daily_item_sales(tx, lines, excluded_stores).groupBy("store_id", "item_id").agg(
        F.min(day).alias("since"), level(cut).alias("before"), level(last).alias("now"),
        *[s.alias(f"sold_{i}") for i, s in enumerate(sold)])
    return (pairs.where(F.col("since") <= cut)
            .select("store_id", "item_id", F.explode(F.array(*weeks)).alias("w")).select("store_id", "item_id", "w.*"))

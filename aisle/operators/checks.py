"""Bad-data checks on the KPIs.

Each takes its KPI's output and returns alert rows ``(kpi, entity,
period_start, value, rule)``; ``kpi`` names the KPI the alert is about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ALERT_COLUMNS = ["kpi", "entity", "period_start", "value", "rule"]
NO_CATEGORY = "(none)"


def _alerts(df: DataFrame, kpi: str, entity, period, value, rule) -> DataFrame:
    return df.select(F.lit(kpi).alias("kpi"), entity.cast("string").alias("entity"),
                     period.cast("date").alias("period_start"), value.cast("double").alias("value"),
                     rule.alias("rule"))


def _dec(c: str) -> F.Column:
    return F.col(c).cast("decimal(20,4)")


def check_gmv_drop(k1: DataFrame, max_drop: float = 0.5) -> DataFrame:
    """Weekly GMV per m² below ``1 - max_drop`` of the week before (a missing week counts as 0).

    Each store's weeks from its first to its last row form a gap-free grid of at
    most one row per store and week.
    """
    vals = k1.filter(F.col("gmv_per_sqm").isNotNull()).select("store_id", "week_start", "gmv_per_sqm")
    grid = (vals.groupBy("store_id").agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
            .select("store_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start")))
    g = (grid.join(vals, ["store_id", "week_start"], "left")
         .withColumn("v", F.coalesce(_dec("gmv_per_sqm"), F.lit(0).cast("decimal(20,4)"))))
    prev = F.lag("v").over(Window.partitionBy("store_id").orderBy("week_start"))
    keep_share = F.lit(1 - max_drop).cast("decimal(20,4)")
    hits = g.withColumn("_p", prev).filter((F.col("_p") > 0) & (F.col("v") < F.col("_p") * keep_share))
    return _alerts(hits, "kpi_gmv_per_sqm", F.col("store_id"), F.col("week_start"), F.col("v"),
                   F.lit("gmv_drop_over_50pct"))


def check_identical_growth(k2: DataFrame) -> DataFrame:
    """Countries where two or more stores show the same non-NULL growth in a period."""
    per = (k2.filter(F.col("growth_pct").isNotNull())
           .groupBy("country", "period_start")
           .agg(F.count(F.lit(1)).alias("n"), F.min("growth_pct").alias("lo"), F.max("growth_pct").alias("hi")))
    hits = per.filter((F.col("n") >= 2) & (F.col("lo") == F.col("hi")))
    return _alerts(hits, "kpi_comp_growth", F.col("country"), F.col("period_start"), F.col("lo"),
                   F.lit("identical_growth"))


def check_ticket_range(k3: DataFrame, low: float = 1, high: float = 5000) -> DataFrame:
    """Average tickets below ``low`` or above ``high``."""
    hits = k3.filter((F.col("avg_ticket") < low) | (F.col("avg_ticket") > high))
    return _alerts(hits, "kpi_average_ticket", F.col("store_id"), F.col("period_start"), F.col("avg_ticket"),
                   F.lit("ticket_out_of_range"))


def check_retention_extremes(k4: DataFrame) -> DataFrame:
    """Months with retention of exactly 0% or 100%."""
    r = F.col("retention_pct")
    hits = k4.filter((r == 0) | (r == 100))
    return _alerts(hits, "kpi_loyalty_retention", F.lit("CHAIN"), F.col("month_start"), r,
                   F.when(r == 0, F.lit("retention_0")).otherwise(F.lit("retention_100")))


def check_gmroi_range(k5: DataFrame, high: float = 10) -> DataFrame:
    """Active vendor-periods with GMROI of zero, missing, or above ``high``."""
    g = F.col("gmroi")
    rule = (F.when(g.isNull(), F.lit("gmroi_missing")).when(g == 0, F.lit("gmroi_zero"))
            .when(g > high, F.lit(f"gmroi_over_{high:g}")))
    hits = k5.filter(F.col("units") > 0).withColumn("_rule", rule).filter(F.col("_rule").isNotNull())
    return _alerts(hits, "kpi_vendor_gmroi", F.col("vendor_id"), F.col("period_start"), g, F.col("_rule"))


def check_stockout_spike(daily: DataFrame, low_pct: float = 2, high_pct: float = 80) -> DataFrame:
    """Store-days whose stock-out rate reaches ``high_pct`` from at most ``low_pct`` the day before.

    ``daily`` is ``daily_store_stockout``: one row per store and day with active
    and stocked-out pairs. A rate needs active pairs.
    """
    rate = F.when(F.col("active_pairs") > 0, F.col("stockout_pairs") * 100.0 / F.col("active_pairs"))
    w = Window.partitionBy("store_id").orderBy("day")
    r = (daily.withColumn("rate", rate)
         .withColumn("_prev_rate", F.lag("rate").over(w))
         .withColumn("_prev_day", F.lag("day").over(w)))
    hits = r.filter((F.col("rate") >= high_pct) & (F.col("_prev_rate") <= low_pct)
                    & (F.col("_prev_day") == F.date_sub("day", 1)))
    return _alerts(hits, "kpi_stockout_rate", F.col("store_id"), F.col("day"), F.col("rate"),
                   F.lit("stockout_spike"))


def check_penetration_extremes(k7: DataFrame) -> DataFrame:
    """Store-weeks with loyalty penetration of exactly 0% or 100%."""
    p = F.col("penetration_pct")
    hits = k7.filter((F.col("level") == "STORE") & ((p == 0) | (p == 100)))
    return _alerts(hits, "kpi_loyalty_penetration", F.col("entity"), F.col("week_start"), p,
                   F.when(p == 0, F.lit("penetration_0")).otherwise(F.lit("penetration_100")))


def check_margin_range(k8: DataFrame, high: float = 80) -> DataFrame:
    """Category-months with a negative margin or one above ``high`` %."""
    m = F.col("margin_pct")
    hits = k8.filter((m < 0) | (m > high))
    return _alerts(hits, "kpi_category_margin", F.coalesce(F.col("category"), F.lit(NO_CATEGORY)),
                   F.col("month_start"), m,
                   F.when(m < 0, F.lit("margin_negative")).otherwise(F.lit(f"margin_over_{high:g}")))

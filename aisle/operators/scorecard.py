"""The KPI scorecard: every KPI row with its target status and the alerts raised on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from aisle.operators import checks, kpis
from aisle.operators.checks import NO_CATEGORY
from aisle.operators.sales import daily_item_sales


def kpi_rows(tables: dict[str, DataFrame], as_of=None, days=None, daily=None,
             summary=None) -> dict[str, DataFrame]:
    """The eight KPIs at their defaults, by KPI name.

    ``summary`` (``store_day_summary``) and ``daily`` (``daily_item_sales``) are
    the shared pre-aggregates of headers and lines; they are built here when absent.
    """
    tx, lines, stores = tables["tx_headers"], tables["tx_lines"], tables["stores"]
    products, vendors = tables["products"], tables["vendor_master"]
    summary = summary if summary is not None else kpis.store_day_summary(tx)
    daily = daily if daily is not None else daily_item_sales(tx, lines)
    days = days if days is not None else kpis.selling_days(tx, lines, daily=daily)
    return {
        "kpi_gmv_per_sqm": kpis.kpi_gmv_per_sqm(tx, stores, summary=summary),
        "kpi_comp_growth": kpis.kpi_comp_growth(tx, stores, grain="month", summary=summary),
        "kpi_average_ticket": kpis.kpi_average_ticket(tx, stores, grain="week", summary=summary),
        "kpi_loyalty_retention": kpis.kpi_loyalty_retention(tx),
        "kpi_vendor_gmroi": kpis.kpi_vendor_gmroi(tx, lines, products, vendors, daily=daily),
        "kpi_stockout_rate": kpis.kpi_stockout_rate(tx, lines, as_of=as_of, days=days),
        "kpi_loyalty_penetration": kpis.kpi_loyalty_penetration(tx, stores, summary=summary),
        "kpi_category_margin": kpis.kpi_category_margin(tx, lines, products, daily=daily),
    }


def alerts_from(k: dict[str, DataFrame], daily_stockout: DataFrame) -> DataFrame:
    """The eight checks over KPI outputs and the store-day stock-out table."""
    daily = daily_stockout
    parts = [
        checks.check_gmv_drop(k["kpi_gmv_per_sqm"]),
        checks.check_identical_growth(k["kpi_comp_growth"]),
        checks.check_ticket_range(k["kpi_average_ticket"]),
        checks.check_retention_extremes(k["kpi_loyalty_retention"]),
        checks.check_gmroi_range(k["kpi_vendor_gmroi"]),
        checks.check_stockout_spike(daily),
        checks.check_penetration_extremes(k["kpi_loyalty_penetration"]),
        checks.check_margin_range(k["kpi_category_margin"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row(df, kpi, entity, period, value):
    return df.select(F.lit(kpi).alias("kpi"), entity.cast("string").alias("entity"),
                     period.cast("date").alias("period_start"), value.cast("double").alias("value"),
                     F.col("meets_target"))


def card_rows(k: dict[str, DataFrame]) -> DataFrame:
    """The KPI outputs in the scorecard's common shape, without alert rules."""
    c = F.col
    rows = [
        _row(k["kpi_gmv_per_sqm"], "kpi_gmv_per_sqm", c("store_id"), c("week_start"), c("gmv_per_sqm")),
        _row(k["kpi_comp_growth"], "kpi_comp_growth", c("store_id"), c("period_start"), c("growth_pct")),
        _row(k["kpi_average_ticket"], "kpi_average_ticket", c("store_id"), c("period_start"), c("avg_ticket")),
        _row(k["kpi_loyalty_retention"], "kpi_loyalty_retention", F.lit("CHAIN"), c("month_start"),
             c("retention_pct")),
        _row(k["kpi_vendor_gmroi"], "kpi_vendor_gmroi", c("vendor_id"), c("period_start"), c("gmroi")),
        _row(k["kpi_stockout_rate"], "kpi_stockout_rate", F.lit("CHAIN"), c("week_start"), c("stockout_rate_pct")),
        _row(k["kpi_loyalty_penetration"], "kpi_loyalty_penetration", c("entity"), c("week_start"),
             c("penetration_pct")),
        _row(k["kpi_category_margin"], "kpi_category_margin", F.coalesce(c("category"), F.lit(NO_CATEGORY)),
             c("month_start"), c("margin_pct")),
    ]
    card = rows[0]
    for r in rows[1:]:
        card = card.unionByName(r)
    return card


def attach_alerts(card: DataFrame, alerts: DataFrame) -> DataFrame:
    """The scorecard: each KPI row with the sorted distinct rules of its alerts."""
    rules = alerts.groupBy("kpi", "entity", "period_start").agg(
        F.sort_array(F.collect_set("rule")).alias("alert_rules"))
    card = (card.join(rules, ["kpi", "entity", "period_start"], "left")
            .withColumn("alert_rules", F.coalesce("alert_rules", F.array().cast(ArrayType(StringType())))))
    return card.select("kpi", "entity", "period_start", "value", "meets_target", "alert_rules")

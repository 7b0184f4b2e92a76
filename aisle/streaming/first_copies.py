"""Sales of the feed counted once, by the copy that landed first, with their hourly tables.

Nothing is kept in a stream's state: a batch is compared with the stored sales, which
``places`` finds by id. Sent-again copies change nothing, so a batch rewrites only the
dates of sales that are new or whose first copy landed late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aisle.functions import utc_date, utc_hour
from aisle.operators.feed import DEFAULT_MONITOR_END, from_micros, arrivals, first_copies, hourly_sales, silence_alerts, store_outages
from aisle.sources.table_set import TableSet
from aisle.sources.tables import SCHEMAS
from aisle.streaming.fact_merge import BLOCK, ID, different, newer_batches, only, read_batches, sale_block, without

DAY = "event_date"
SALES = StructType([*SCHEMAS["pos_feed"].fields]).add(DAY, "date")
PLACES = StructType().add(ID, "string").add(DAY, "date").add(BLOCK, "string")
SUMMARIES = {"hourly": hourly_sales, "arrivals": arrivals}


def refresh_first_copies(spark: SparkSession, work: str) -> None:
    """Merge the header batches staged under ``work`` into the tables of first copies.

    These are a ``TableSet`` in ``<work>/first_copies``: ``sales``, and for each store and
    hour ``hourly`` and ``arrivals``; ``first_copies_table`` and ``summary_table`` read them.
    """
    tables, staging = TableSet(spark, f"{work}/first_copies"), f"{work}/staging/pos_feed"
    batches = newer_batches(spark, staging, tables.marks.get("pos_feed", -1))
    if not batches:
        return
    rows = read_batches(spark, staging, "pos_feed", batches)
    first = rows.agg(F.min(F.unix_micros(utc_hour("event_ts")))).first()[0]
    landed = first_copies(rows).withColumn(DAY, utc_date("event_ts"))
    places = tables.read("places", PLACES, BLOCK, different(landed.withColumn(BLOCK, sale_block()), BLOCK))
    stored = only(tables.read("sales", SALES, DAY, different(only(places, landed), DAY)), landed)
    both = stored.withColumn("_stored", F.lit(True)).unionByName(landed.withColumn("_stored", F.lit(False)))
    tables.write("changed", first_copies(both, "_stored").where("not _stored").drop("_stored"))
    changed = tables.read("changed", SALES, draft=True)
    blocks = different(changed.withColumn(BLOCK, sale_block()), BLOCK)
    days = different(changed.select(DAY).unionByName(only(places, changed).select(DAY)), DAY)
    if days:
        tables.write("sales", without(tables.read("sales", SALES, DAY, days), changed).unionByName(changed), DAY, days)
        tables.write("places", without(places.where(F.col(BLOCK).isin(blocks)), changed).unionByName(
            changed.select(ID, DAY).withColumn(BLOCK, sale_block())), BLOCK, blocks)
        sales = tables.read("sales", SALES, DAY, days, draft=True)
        for name, summary in SUMMARIES.items():
            tables.write(name, summary(sales).withColumn(DAY, utc_date("hour_start")), DAY, days)
    firsts = [t for t in (first, tables.marks.get("first_hour")) if t is not None]
    tables.commit(pos_feed=max(batches), **({"first_hour": min(firsts)} if firsts else {}))


def first_copies_table(spark: SparkSession, work: str) -> DataFrame:
    """Each sale of the feed once, as it landed first."""
    return TableSet(spark, f"{work}/first_copies").read("sales", SALES, DAY).drop(DAY)


def summary_table(spark: SparkSession, work: str, name: str = "hourly") -> DataFrame:
    """The hourly table ``hourly`` or ``arrivals``."""
    schema = SUMMARIES[name](spark.createDataFrame([], SALES)).schema
    return TableSet(spark, f"{work}/first_copies").read(name, StructType([*schema.fields]).add(DAY, "date"), DAY).drop(DAY)


def refresh_outage_log(spark: SparkSession, work: str, stores: DataFrame, end=DEFAULT_MONITOR_END) -> DataFrame:
    """Bring the log of store outages up to ``end`` and return it.

    The log follows from the stored arrivals by hour, so a store that stops selling gets
    its entry without a new row, and one that sells again gets its entry closed. It is the
    table ``outages`` of the set in ``<work>/outages``.
    """
    first = TableSet(spark, f"{work}/first_copies").marks.get("first_hour")
    landed = summary_table(spark, work, "arrivals")
    alerts = silence_alerts(landed, stores, None if first is None else from_micros(first), end)
    log = TableSet(spark, f"{work}/outages")
    log.write("outages", store_outages(landed, alerts))
    log.commit()
    return log.read("outages", draft=True)

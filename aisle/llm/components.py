"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's neighbours together with the smallest of them and the node itself."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``, the smallest node reachable, for every linked node but the roots.

    ``links`` has two non-null columns ``a`` and ``b`` of one comparable type, in
    either direction and repeated or not. Rounds of large-star and small-star steps
    shorten every path to its smallest node; the links of a node are never gathered
    in one row, and their number never grows. No links give no rows.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .where("a <> b").distinct())
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _to_smallest(down)
        links = stored(small.select(F.col("b").alias("a"), F.col("root").alias("b"))
                       .union(small.select("a", F.col("root").alias("b")))
                       .where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state

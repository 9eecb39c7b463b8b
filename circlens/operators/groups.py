"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlens.sources.storage import cut_lineage


def _towards_lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link everything around a node to the lowest of it: its higher neighbours if ``both_ways``, else the node and its lower ones."""
    around = links.union(links.select("low", "high")).toDF("node", "near") if both_ways else links.toDF("node", "near")
    lowest = around.groupBy("node").agg(F.min("near").alias("lowest")).select("node", F.least("node", "lowest").alias("lowest"))
    moved = around.join(lowest, "node")
    if both_ways:
        moved = moved.filter("near > node").select(F.col("near").alias("high"), F.col("lowest").alias("low"))
    else:
        moved = moved.select(F.col("near").alias("high"), F.col("lowest").alias("low")).union(lowest.select("node", "lowest"))
    return moved.filter("high <> low").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``lowest``, the lowest member of its group, for everything in ``links`` (two columns of numbers).

    Each round moves links towards the lowest number in reach, until every member is linked to the lowest of its group and
    nothing else.  Long chains take few rounds, and no group is ever gathered in one place.
    """
    one, other = links.columns
    links = links.filter(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct()
    before = None
    while True:
        links = cut_lineage(links)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            lows = links.select("low", "low").distinct()
            return links.union(lows).toDF("member", "lowest")
        before = now
        links = _towards_lowest(_towards_lowest(links, both_ways=True), both_ways=False)

"""Connected components of a links table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlens.llm.storage import written


def _joined_to_least(arcs: DataFrame) -> DataFrame:
    """``arcs`` (node, other) with ``least``, the smallest of each node and its others."""
    least = arcs.groupBy("node").agg(F.min("other").alias("least"))
    return arcs.join(least, "node").withColumn("least", F.least("node", "least"))


def _links_of(node: str, other: str, links: DataFrame) -> DataFrame:
    return links.select(F.col(node).alias("node"), F.col(other).alias("other"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other; any integers), root being the smallest in reach.

    Each round links every node's larger neighbours, and then its smaller ones,
    to the smallest of them, which keeps all components and needs a number of
    rounds that grows with the logarithm of their size.  A round is written as a
    table, so nothing before it is repeated.
    """
    links = links.filter("node <> other").select(F.greatest("node", "other").alias("node"),
                                                 F.least("node", "other").alias("other")).distinct()
    state = None
    while True:
        links = written(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = links.union(_links_of("other", "node", links))
        larger = _joined_to_least(both).filter("other > node").select(F.col("other").alias("node"),
                                                                      F.col("least").alias("other")).distinct()
        smaller = _joined_to_least(larger)
        links = (_links_of("other", "least", smaller).union(_links_of("node", "least", smaller))
                 .filter("node <> other").distinct())
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return links.select("node", F.col("other").alias("root")).union(roots)

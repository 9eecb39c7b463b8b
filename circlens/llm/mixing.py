"""Mixing sources to target weights by entropy balancing.

Each source should give a set number of words to the mix.  Of all document rates that do so, entropy
balancing takes those closest to taking every word once, in relative entropy over words.  The convex
dual of that problem has one multiplier for each source, and a document's rate
is the exponential of its source's multiplier.  Newton iterations find the multipliers from the
sources' word counts, which Spark adds up before, so an iteration never
reads the documents again.

Rates become whole copies.  The documents of a source stand in order of size,
and their fractions add up along that order; a document gets one more copy where
the sum passes a whole number.  What is then missing from the target, or too much, is about one document.  The
document whose size is nearest to it makes up for it, and as many short ones as it takes for what still remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens.llm.storage import documents, written

#: Most copies of a document, and most words of a source in terms of its size.
MOST_COPIES = 3
#: Newton's method doubles its correct digits each time once it is near; a rate
#: far below one takes about one step for each factor of e.
NEWTON_STEPS = 60
#: Parts into which documents of one source and size are dealt.
SALTS = 16
WORD = r"[^\x20\x09-\x0D]+"


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words in ``text``; a missing text has none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` (one row each) with ``weight``, dealt in turn by code point order, a missing source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1))


def targets(sources: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``.

    The targets add up to all sizes and follow the weights, but none exceeds
    ``most`` times its source's size; what a source can't take goes to the others
    by weight.  The sources that reach their limit are those with the least room for their weight, so a running sum in
    that order finds the common share of the rest.
    """
    room = most * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shares = sources.withColumn("share", left / weights_left)
    common = F.max(F.when(F.col("share") * F.col("weight") <= room, F.col("share"))).over(everything)
    return shares.withColumn("common", common).select(
        *sources.columns, F.least(room, F.col("common") * F.col("weight")).cast("double").alias("target"))


def multiplier(size: Column, target: Column) -> Column:
    """The dual's multiplier for a source of ``size`` words that should give ``target``.

    The dual is ``size * exp(m) - target * m``.  Its slope and curvature at ``m`` are the words that rates of exp(m)
    take beyond the target and the words that they take.
    """
    # One Newton step at a time; from a start at or above the solution they fall steadily towards it.
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.log(F.lit(float(MOST_COPIES))),
                       lambda m, _: m - (size * F.exp(m) - target) / (size * F.exp(m)))


def rates(sized: DataFrame) -> DataFrame:
    """(source, source_size, target, rate) for each source of ``sized`` (source, size).

    A source without words has no target to meet; its documents are taken once.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    aimed = targets(repeating_weights(sources))
    found = F.least(F.exp(multiplier(F.col("source_size"), F.col("target"))), F.lit(float(MOST_COPIES)))
    return aimed.select("source", "source_size", "target",
                        F.when(F.col("target") > 0, found).otherwise(F.lit(1.0)).alias("rate"))


def spread(cells: DataFrame) -> DataFrame:
    """``cells`` (source, size, salt, count, copies, missing) with ``copies`` changed by the words that are ``missing`` from each source.

    Where too many words are taken, ``missing`` is negative.  First each document gives or takes one copy at most, the
    shortest first, and only then more, between none and ``MOST_COPIES``.  A running sum of the words that cells have
    room for tells how much is left for each, so what remains is at most half of the last document changed.
    """
    source = Window.partitionBy("source")
    before = source.orderBy("size", "salt").rowsBetween(Window.unboundedPreceding, -1)
    size, missing = F.col("size"), F.col("missing")
    room = F.when(size == 0, 0).when(missing > 0, MOST_COPIES * F.col("count") - F.col("copies")).otherwise(F.col("copies"))
    once = F.least(room, F.col("count"))

    def change(room: Column, left: Column) -> Column:
        left = left - F.coalesce(F.sum(size * room).over(before), F.lit(0))
        return F.greatest(F.lit(0), F.least(room, F.round(left / F.greatest(size, F.lit(1))).cast("long")))

    changes = change(once, F.abs(missing)) + change(room - once, F.abs(missing) - F.sum(size * once).over(source))
    return cells.withColumn("copies", F.col("copies") + F.signum(missing).cast("long") * changes)


def mix(sized: DataFrame) -> DataFrame:
    """``sized`` (doc_id, source, size and any columns) with source_size, target and ``copies``, how often the mix takes a row.

    The result depends only on the rows, not on their order or partitions.  Rows
    with equal doc_id, source and size may swap their copies.  The columns salt and
    rank, and those of the result, must be free.
    """
    salted = sized.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    by_source = rates(sized)
    counts = salted.groupBy("source", "size", "salt").count()
    along = Window.partitionBy("source").orderBy(F.desc("size"), "salt").rowsBetween(Window.unboundedPreceding, -1)
    placed = counts.withColumn("before", F.coalesce(F.sum("count").over(along), F.lit(0)))
    part = F.col("rate") - F.floor("rate")
    more = F.floor(part * (F.col("before") + F.col("count")) + 0.5) - F.floor(part * F.col("before") + 0.5)
    cells = (placed.join(by_source.withColumnRenamed("source", "cell_source"), F.col("source").eqNullSafe(F.col("cell_source")))
             .withColumn("more", more))
    # What is still missing or too much goes to the one document whose size is nearest to it.
    whole = Window.partitionBy("source")
    missing = F.col("target") - F.sum(F.col("size") * (F.floor("rate") * F.col("count") + F.col("more"))).over(whole)
    cells = cells.withColumn("missing", missing)
    can = F.when(F.col("missing") > 0, (F.col("more") < F.col("count")) & (F.floor("rate") < MOST_COPIES)).otherwise(F.col("more") > 0)
    off = F.abs(F.col("size") - F.abs("missing"))
    cells = cells.withColumn("off", F.when(can & (off < F.abs("missing")), off))
    nearest = F.row_number().over(whole.orderBy(F.col("off").asc_nulls_last(), "size", "salt")) == 1
    cells = cells.withColumn("mend", F.when(nearest & F.col("off").isNotNull(), F.signum("missing")).otherwise(0).cast("long"))
    cells = cells.withColumn("copies", F.floor("rate") * F.col("count") + F.col("more") + F.col("mend"))
    cells = spread(cells.withColumn("missing", F.col("missing") - F.sum(F.col("size") * F.col("mend")).over(whole)))
    cells = written(cells.select("cell_source", F.col("size").alias("cell_size"), F.col("salt").alias("cell_salt"),
                                 "source_size", "target", "count", F.col("copies").alias("cell_copies")), "cells")
    in_cell = Window.partitionBy("source", "size", "salt").orderBy(F.xxhash64("doc_id"), "doc_id")
    copies = F.floor(F.col("cell_copies") / F.col("count")) + (F.col("rank") <= F.col("cell_copies") % F.col("count")).cast("int")
    return (salted.withColumn("rank", F.row_number().over(in_cell))
            .join(cells, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("size") == F.col("cell_size"))
                  & (F.col("salt") == F.col("cell_salt")))
            .select(*sized.columns, "source_size", "target", copies.cast("int").alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text and any columns) as the mix takes them, repeated or left out."""
    rows = with_sizes(docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("document"))).drop("text")
    return mix(rows).select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("document.*")


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, the sources weighing 1, 2, 3 and so on."""
    sized = written(with_sizes(documents(spark, data_dir)).select("doc_id", "source", "size"), "sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))

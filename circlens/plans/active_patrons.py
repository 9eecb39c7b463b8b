"""Active borrowers over any period, from a small history that never needs the log again.

Distinct patrons can't be added up over days or branches.  The history therefore keeps
a sketch for each date and branch; sketches of any dates and branches can be
united, and the union estimates their distinct patrons.  A patron who is in several of them counts once, so
late, overlapping and repeated deliveries do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens.config import CHECKOUT, TREND_EXCLUDED_BRANCHES
from circlens.functions.time import date_lit
from circlens.sources.published import publish, read_all_latest, read_latest
from circlens.sources.storage import cut_lineage

TS = "systemtimestamp"
#: Logarithm of a sketch's size in bytes.  Its standard error is below 1 %.
SKETCH_BITS = 14
PERIOD_DAYS = 30


def daily_sketches(txlog: DataFrame, excluded_branches: tuple[int, ...] = TREND_EXCLUDED_BRANCHES) -> DataFrame:
    """``date``, ``branch`` and ``patrons``, a sketch of who borrowed there."""
    rows = txlog.filter((F.col("transactiontype") == CHECKOUT) & F.col(TS).isNotNull() & F.col("envbranch").isNotNull()
                        & ~F.col("envbranch").isin(*excluded_branches))
    return rows.groupBy(F.to_date(TS).alias("date"), F.col("envbranch").alias("branch")).agg(
        F.hll_sketch_agg("patronid", SKETCH_BITS).alias("patrons"))


def add_patrons(txlog: DataFrame, path: str) -> None:
    """Take a delivery of log rows into the history at ``path``.

    Each month is a series of its own, and only months in the delivery are written again, as one set of
    files each, however many deliveries there have been.  A run that stops halfway can be repeated.
    """
    spark = txlog.sparkSession
    month = F.date_format("date", "yyyy-MM")
    new = cut_lineage(daily_sketches(txlog))
    for row in new.select(month.alias("month")).distinct().orderBy("month").collect():
        part, kept = new.filter(month == row["month"]), read_latest(spark, path, row["month"])
        if kept is not None:
            part = kept.unionByName(part).groupBy("date", "branch").agg(F.hll_union_agg("patrons").alias("patrons"))
        publish(part, path, row["month"])


def read_patrons(spark: SparkSession, path: str) -> DataFrame:
    """The history written by ``add_patrons``: ``date``, ``branch``, ``patrons``."""
    return read_all_latest(spark, path, "date date, branch int, patrons binary")


def patrons_between(history: DataFrame, start, end) -> DataFrame:
    """Distinct borrowers from ``start`` to ``end``, both included: by branch, and with branch NULL for all together."""
    by_branch = history.filter(F.col("date").between(date_lit(start), date_lit(end))).groupBy("branch").agg(
        F.hll_union_agg("patrons").alias("patrons"))
    total = by_branch.agg(F.hll_union_agg("patrons").alias("patrons")).filter("patrons is not null")
    return by_branch.unionByName(total.withColumn("branch", F.lit(None).cast("int"))).select(
        "branch", F.hll_sketch_estimate("patrons").alias("patrons_est"))


def rolling_active_patrons(history: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Distinct borrowers in the ``days`` days up to each date, by branch, and with branch NULL for all together.

    There is a row for every calendar date from the first to the last one of the history.  Dates are cut into blocks of
    ``days``; a period is the end of one block and the beginning of the next, so each
    sketch is united a few times, not once for every period that it is in.
    """
    first, last = history.agg(F.min("date"), F.max("date")).first()
    everyone = history.groupBy("date").agg(F.hll_union_agg("patrons").alias("patrons"))
    daily = history.select("date", "branch", "patrons").union(everyone.select("date", F.lit(None).cast("int"), "patrons"))
    if first is None:
        return daily.select("date", "branch", F.lit(0).cast("long").alias("patrons_est"))
    dates = daily.select(F.col("branch").alias("place")).distinct().withColumn(
        "day", F.explode(F.sequence(date_lit(first), date_lit(last))))
    dense = dates.join(daily, (F.col("day") == F.col("date")) & F.col("place").eqNullSafe(F.col("branch")), "left").select(
        "place", "day", "patrons", F.floor(F.date_diff("day", date_lit(first)) / days).alias("block"))
    block = Window.partitionBy("place", "block")

    def united(days_of_block) -> Column:
        """The union over a block's days up to this one, NULL without any sketch."""
        return F.when(F.count("patrons").over(days_of_block) > 0, F.hll_union_agg("patrons").over(days_of_block))

    ends = dense.select("place", "day", united(block.orderBy("day")).alias("so_far"),
                        united(block.orderBy(F.col("day").desc())).alias("from_here"))
    before = F.lag("from_here", days - 1).over(Window.partitionBy("place").orderBy("day"))
    period = F.hll_union(F.coalesce("before", "so_far"), F.coalesce("so_far", "before"))
    return ends.withColumn("before", before).select(
        F.col("day").alias("date"), F.col("place").alias("branch"),
        F.coalesce(F.hll_sketch_estimate(period), F.lit(0)).alias("patrons_est"))

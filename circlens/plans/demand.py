"""What readers want: titles borrowed together, demand by subject, and the traffic to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens.config import ACTIVE_HOLD_CODE, CHECKOUT, DEFAULT_AS_OF, TREND_EXCLUDED_BRANCHES
from circlens.functions.text import trimmed_or_null
from circlens.functions.time import as_date, date_lit, ts_lit
from circlens.operators.rows import once_per_key
from circlens.sources.tables import Tables

TS = "systemtimestamp"
#: Patron types that are no single reader: in-house use and the like.
SHARED_CARD_TYPES = (12, 14)
SUBJECT_TAG = "650"
#: Titles of one reader that a task pairs with as many others.
TITLES_PAIRED = 1000
#: Pairs of titles, one for each reader, that a task builds or counts.
PAIRS_COUNTED = 4_000_000
#: Weeks that a forecast looks back on, and days that it covers.
FORECAST_WEEKS = 8
FORECAST_DAYS = 28


def also_borrowed(txlog: DataFrame, copies: DataFrame, bibs: DataFrame, patrons: DataFrame, k: int = 10,
                  least_shared: int = 2, titles_paired: int = TITLES_PAIRED, pairs_counted: int = PAIRS_COUNTED) -> DataFrame:
    """For each title, the ``k`` others that most of its borrowers have borrowed too.

    Pairs with fewer than ``least_shared`` common patrons don't count, so no single reader's history
    shows.  Titles with fewer patrons than that can't be in such a pair and go before titles are paired, and
    each pair is built once, not in both directions.  Shared cards, the only ones with a large part of the log, are left out.
    The titles of a reader with very many fall into blocks, and each two blocks are paired by themselves.

    Hardly any pair comes twice in one task, so pairs are numbered once they are shuffled, not counted before, and those with too few
    patrons go at once.  There are far more pairs than loans, and they grow faster: a first pass over the loans finds how many
    there can be, and with them grows the number of tasks, not the memory of each.
    """
    readers = patrons.filter(~F.col("bty").isin(*SHARED_CARD_TYPES)).select("patronid")
    loans = (
        txlog.filter((F.col("transactiontype") == F.lit(CHECKOUT)) & F.col("item").isNotNull() & F.col("patronid").isNotNull())
        .select("patronid", "item").distinct()
    )
    items = loans.groupBy("patronid").agg(F.count(F.lit(1)).cast("double").alias("n")).join(readers, "patronid", "left_semi")
    most_pairs = items.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = int(most_pairs // pairs_counted) + 1
    read = (
        loans.join(readers, "patronid", "left_semi")
        .join(copies.select("item", "bid"), "item")
        .join(bibs.select("bid"), "bid", "left_semi")
        .select("patronid", "bid").distinct()
    )
    popular = read.groupBy("bid").count().filter(F.col("count") >= least_shared)
    read = read.join(popular, "bid", "left_semi")
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("patronid")) / titles_paired).cast("int")
    read = read.withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("bid"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ones = read.select("patronid", "bid", F.col("block").alias("one"), every.alias("other"))
    others = read.select("patronid", F.col("bid").alias("other_bid"), every.alias("one"), F.col("block").alias("other"))
    keys = ["patronid", "one", "other"]
    nth = F.row_number().over(Window.partitionBy("bid", "other_bid").orderBy(F.lit(1)))
    pairs = (
        ones.repartition(tasks, *keys).join(others.repartition(tasks, *keys), keys)
        .filter(F.col("bid") < F.col("other_bid")).select("bid", "other_bid")
        .repartition(tasks, "bid", "other_bid").withColumn("nth", nth)
        .filter(F.col("nth") >= least_shared)
        .groupBy("bid", "other_bid").agg(F.max("nth").cast("bigint").alias("shared"))
    )
    both = pairs.select("shared", F.explode(F.array(
        F.struct("bid", "other_bid"), F.struct(F.col("other_bid").alias("bid"), F.col("bid").alias("other_bid")))).alias("pair"))
    rank = F.row_number().over(Window.partitionBy("bid").orderBy(F.desc("shared"), "other_bid"))
    top = both.select("pair.*", "shared").withColumn("rank", rank).filter(F.col("rank") <= k)
    titles = bibs.select(F.col("bid").alias("other_bid"), F.col("title").alias("other_title"))
    return top.join(titles, "other_bid").select("bid", "rank", "other_bid", "other_title", "shared")


ALSO_BORROWED_SQL = """
WITH r AS (SELECT DISTINCT t.patronid, b.bid FROM txlog t JOIN copies c ON t.item = c.item JOIN bibs b ON c.bid = b.bid
           JOIN patrons p ON t.patronid = p.patronid WHERE t.transactiontype = 'CH' AND p.bty NOT IN (12, 14)),
s AS (SELECT a.bid, o.bid AS other_bid, COUNT(*) AS shared FROM r a JOIN r o ON a.patronid = o.patronid AND a.bid <> o.bid
      GROUP BY a.bid, o.bid HAVING COUNT(*) >= 2),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY bid ORDER BY shared DESC, other_bid) AS INTEGER) AS rank FROM s)
SELECT n.bid, n.rank, n.other_bid, b.title AS other_title, n.shared FROM n JOIN bibs b ON n.other_bid = b.bid WHERE n.rank <= 10
"""


def subject_demand(bibs: DataFrame, copies: DataFrame, txlog: DataFrame, title_holds: DataFrame) -> DataFrame:
    """Per catalogue subject: titles, copies, checkouts of these copies and waiting holds.

    Everything is counted per title first, so a subject with very many titles adds up one row for each.
    """
    tag = F.col("tag")
    subject = F.lower(trimmed_or_null(tag["worddata"]))
    subjects = (
        bibs.select("bid", F.explode("tags").alias("tag")).filter(tag["tagnumber"] == F.lit(SUBJECT_TAG))
        .select("bid", subject.alias("subject")).filter(F.col("subject").isNotNull()).distinct()
    )
    lent = once_per_key(
        txlog.filter((F.col("transactiontype") == F.lit(CHECKOUT)) & F.col("item").isNotNull()).select("txid", "item"), "txid"
    ).groupBy("item").agg(F.count(F.lit(1)).alias("lent"))
    shelves = (
        copies.filter(~F.col("item").startswith("B")).select("item", "bid").join(lent, "item", "left")
        .groupBy("bid").agg(F.count(F.lit(1)).alias("copies"), F.sum("lent").alias("checkouts"))
    )
    waiting = title_holds.filter(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE)).groupBy("bid").agg(F.count(F.lit(1)).alias("holds"))
    found = subjects.join(shelves, "bid", "left").join(waiting, "bid", "left")
    return found.groupBy("subject").agg(F.count(F.lit(1)).alias("titles"), *[
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("copies", "checkouts", "holds")])


SUBJECT_DEMAND_SQL = """
WITH g AS (SELECT bid, unnest(tags) AS tag FROM bibs),
s AS (SELECT DISTINCT bid, lower(regexp_replace(tag.worddata, '^\\s+|\\s+$', '', 'g')) AS subject FROM g
      WHERE tag.tagnumber = '650' AND regexp_replace(tag.worddata, '^\\s+|\\s+$', '', 'g') <> ''),
c AS (SELECT bid, item FROM copies WHERE NOT starts_with(item, 'B')),
nc AS (SELECT s.subject, COUNT(*) AS n FROM s JOIN c ON s.bid = c.bid GROUP BY 1),
nt AS (SELECT s.subject, COUNT(*) AS n FROM s JOIN c ON s.bid = c.bid
       JOIN (SELECT DISTINCT txid, item FROM txlog WHERE transactiontype = 'CH') t ON t.item = c.item GROUP BY 1),
nh AS (SELECT s.subject, COUNT(*) AS n FROM s JOIN title_holds h ON s.bid = h.bid WHERE h.transcode = 'R*' GROUP BY 1)
SELECT s.subject, COUNT(*) AS titles, COALESCE(ANY_VALUE(nc.n), 0) AS copies, COALESCE(ANY_VALUE(nt.n), 0) AS checkouts,
  COALESCE(ANY_VALUE(nh.n), 0) AS holds
FROM s LEFT JOIN nc USING (subject) LEFT JOIN nt USING (subject) LEFT JOIN nh USING (subject) GROUP BY s.subject
"""


def branch_traffic_forecast(txlog: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = FORECAST_DAYS,
                            weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Checkouts expected at each branch on each of the ``days`` before ``as_of``, beside those that took place.

    The forecast knows only what happened before those days.  It is the branch's mean for the same weekday over
    the last ``weeks`` weeks, or over those since its first checkout; a branch that opened so late that it hasn't had that
    weekday yet gets its mean over all days.
    """
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    rows = txlog.filter(
        (F.col("transactiontype") == F.lit(CHECKOUT)) & (F.col(TS) < ts_lit(as_date(as_of)))
        & F.col("envbranch").isNotNull() & ~F.col("envbranch").isin(*TREND_EXCLUDED_BRANCHES))
    daily = once_per_key(rows.select("txid", TS, "envbranch"), "txid").groupBy(
        F.col("envbranch").alias("branch"), F.date_diff(F.to_date(TS), date_lit(cutoff)).alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    # Days count from the cutoff; a branch's map holds no more than the weeks looked back on and the days forecast.
    recent = F.when(F.col("day") >= -7 * weeks, F.struct("day", "n"))
    branches = daily.groupBy("branch").agg(
        F.min("day").alias("first"), F.map_from_entries(F.collect_list(recent)).alias("counts")).filter(F.col("first") < 0)

    def count_on(day: Column) -> Column:
        return F.coalesce(F.try_element_at("counts", day), F.lit(0))

    def mean(past: Column) -> Column:
        return F.aggregate(past, F.lit(0).cast("long"), lambda total, day: total + count_on(day)) / F.size(past)

    open_days = F.sequence(F.greatest("first", F.lit(-7 * weeks)), F.lit(-1))
    ahead = branches.withColumns({"open_days": open_days}).withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    same_weekday = F.filter("open_days", lambda day: F.pmod(day - F.col("day"), F.lit(7)) == 0)
    return ahead.withColumn("past", same_weekday).select(
        "branch", F.date_add(date_lit(cutoff), F.col("day")).alias("date"),
        F.when(F.size("past") > 0, mean(F.col("past"))).otherwise(mean(F.col("open_days"))).alias("forecast"),
        count_on(F.col("day")).alias("actual"))


# ------------------------------------------------------------- loaders ---

def also_borrowed_query(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``also_borrowed`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return also_borrowed(t.txlog, t.copies, t.bibs, t.patrons, k)


def subject_demand_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``subject_demand`` over the extracts in ``data_dir``."""
    t = Tables(spark, data_dir)
    return subject_demand(t.bibs, t.copies, t.txlog, t.title_holds)


def branch_traffic_forecast_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``branch_traffic_forecast`` over the extracts in ``data_dir``, with default parameters."""
    return branch_traffic_forecast(Tables(spark, data_dir).txlog, as_of)

"""What happens to copies over time: loans and trips between branches.

Both reports need, for a row of the log, the next one of the same copy.  A much
used copy can have a large share of all rows, so no task handles a copy's whole
history: each day is put in order by itself, and what follows a day is looked up among
the first rows of the later days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens.config import CHECKIN, CHECKOUT, RENEWAL, TRANSIT_TYPES
from circlens.functions.time import elapsed_days, elapsed_micros
from circlens.operators.rows import once_per_key
from circlens.sources.tables import Tables

TS = "systemtimestamp"
MICROS_PER_HOUR = 3_600_000_000


def with_next(events: DataFrame, counts: Column, *columns: str) -> DataFrame:
    """``events`` (item, systemtimestamp, txid, ...) with ``next``, the copy's next event for which ``counts`` is true.

    Events are in order of time, then ``txid``.  ``next`` holds both and the named columns; it is NULL after the last.
    """
    event = F.when(counts, F.struct(TS, "txid", *columns))
    days = events.withColumns({"_day": F.to_date(TS), "_event": event})
    later_that_day = Window.partitionBy("item", "_day").orderBy(F.desc(TS), F.desc("txid")).rowsBetween(
        Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("item").orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = days.groupBy("item", "_day").agg(F.min("_event").alias("_first"))
    following = firsts.select("item", "_day", F.last("_first", ignorenulls=True).over(later_days).alias("_following"))
    return (
        days.withColumn("_next", F.last("_event", ignorenulls=True).over(later_that_day))
        .join(following, ["item", "_day"])
        .withColumn("next", F.coalesce("_next", "_following"))
        .select(*events.columns, "next")
    )


def loan_history(txlog: DataFrame) -> DataFrame:
    """One row per checkout: who borrowed what where, its renewals, and how the loan ended.

    A loan ends at the copy's next check-in (``returned``) or checkout
    (``reissued``: the return was never logged); otherwise it is ``open``.
    Renewals lead to the same end as their loan, by which they are counted.
    """
    kind = F.col("transactiontype")
    events = once_per_key(
        txlog.filter(kind.isin(CHECKOUT, RENEWAL, CHECKIN) & F.col("item").isNotNull() & F.col(TS).isNotNull())
        .select("txid", "item", "patronid", "transactiontype", TS, "envbranch"), "txid")
    ended = with_next(events, kind != F.lit(RENEWAL), "transactiontype", "envbranch")
    same_end = Window.partitionBy("item", "next.txid")
    loans = ended.withColumn("renewals", F.count_if(kind == F.lit(RENEWAL)).over(same_end)).filter(kind == F.lit(CHECKOUT))
    returned = F.col("next.transactiontype") == F.lit(CHECKIN)
    back = F.when(returned, F.col(f"next.{TS}"))
    return loans.select(
        "txid", "item", "patronid", F.col(TS).alias("checked_out"), F.col("envbranch").alias("lent_at"), "renewals",
        back.alias("returned_at"), F.when(returned, F.col("next.envbranch")).alias("returned_to"),
        elapsed_days(F.col(TS), back).alias("loan_days"),
        F.when(returned, "returned").when(F.col("next").isNotNull(), "reissued").otherwise("open").alias("outcome"),
    )


LOAN_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT txid, item, patronid, transactiontype AS kind, systemtimestamp AS ts, envbranch FROM txlog
           WHERE transactiontype IN ('CH', 'RN', 'CI') AND item IS NOT NULL AND systemtimestamp IS NOT NULL),
s AS (SELECT *, LEAD(kind) OVER w AS end_kind, LEAD(ts) OVER w AS end_ts, LEAD(txid) OVER w AS end_txid,
        LEAD(envbranch) OVER w AS end_branch
      FROM e WHERE kind <> 'RN' WINDOW w AS (PARTITION BY item ORDER BY ts, txid)),
n AS (SELECT s.txid, COUNT(*) AS renewals FROM s JOIN e ON e.item = s.item AND e.kind = 'RN'
        AND (e.ts > s.ts OR (e.ts = s.ts AND e.txid > s.txid))
        AND (s.end_ts IS NULL OR e.ts < s.end_ts OR (e.ts = s.end_ts AND e.txid < s.end_txid))
      GROUP BY s.txid)
SELECT s.txid, s.item, s.patronid, s.ts AS checked_out, s.envbranch AS lent_at, COALESCE(n.renewals, 0) AS renewals,
  CASE WHEN end_kind = 'CI' THEN end_ts END AS returned_at, CASE WHEN end_kind = 'CI' THEN end_branch END AS returned_to,
  CASE WHEN end_kind = 'CI' THEN (epoch_us(end_ts) - epoch_us(s.ts)) / 86400000000.0 END AS loan_days,
  CASE WHEN end_kind = 'CI' THEN 'returned' WHEN end_kind = 'CH' THEN 'reissued' ELSE 'open' END AS outcome
FROM s LEFT JOIN n ON s.txid = n.txid WHERE s.kind = 'CH'
"""


def transit_times(txlog: DataFrame, slow_days: int = 5) -> DataFrame:
    """Trips between branches per route: number, median hours, and the share longer than ``slow_days``.

    A trip is a transit discharge whose copy is next seen at another branch.
    Trips are counted for each hour of length first, so only those in the hour that holds a route's median are put in order.
    """
    rows = once_per_key(
        txlog.filter(F.col("item").isNotNull() & F.col(TS).isNotNull() & F.col("envbranch").isNotNull())
        .select("txid", "item", "transactiontype", TS, "envbranch"), "txid")
    trips = with_next(rows, F.lit(True), "envbranch").filter(
        F.col("transactiontype").isin(*TRANSIT_TYPES) & (F.col("next.envbranch") != F.col("envbranch")))
    lengths = trips.groupBy(
        F.col("envbranch").alias("from_branch"), F.col("next.envbranch").alias("to_branch"),
        elapsed_micros(F.col(TS), F.col(f"next.{TS}")).alias("length"),
    ).agg(F.count(F.lit(1)).alias("n"))
    # The join below drops missing hours on one side; doing so first keeps both sides alike, so that Spark computes them once.
    lengths = lengths.withColumn("hour", F.floor(F.col("length") / MICROS_PER_HOUR)).filter(F.col("hour").isNotNull())
    slow = F.sum(F.when(F.col("length") > slow_days * 24 * MICROS_PER_HOUR, F.col("n")).otherwise(0))
    hours = lengths.groupBy("from_branch", "to_branch", "hour").agg(F.sum("n").alias("in_hour"), slow.alias("slow"))
    route = Window.partitionBy("from_branch", "to_branch")
    upto = F.sum("in_hour").over(route.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours = hours.withColumns({"before": upto - F.col("in_hour"), "trips": F.sum("in_hour").over(route),
                               "slow_share": F.sum("slow").over(route) / F.sum("in_hour").over(route)})
    # With an even number of trips, the median lies halfway between two, which may be in different hours.
    lower, upper = F.floor((F.col("trips") + 1) / 2), F.floor(F.col("trips") / 2) + 1
    middle = hours.filter((F.col("before") < upper) & (F.col("before") + F.col("in_hour") >= lower)).drop("in_hour", "slow")
    in_hour = Window.partitionBy("from_branch", "to_branch", "hour").orderBy("length").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (lengths.join(middle, ["from_branch", "to_branch", "hour"])
              .withColumn("upto", F.col("before") + F.sum("n").over(in_hour)))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col("length")))

    return placed.groupBy("from_branch", "to_branch", "trips", "slow_share").agg(
        ((at(lower) + at(upper)) / 2 / MICROS_PER_HOUR).alias("median_hours")
    ).select("from_branch", "to_branch", "trips", "median_hours", "slow_share")


TRANSIT_TIMES_SQL = """
WITH e AS (SELECT DISTINCT txid, item, transactiontype AS kind, systemtimestamp AS ts, envbranch FROM txlog
           WHERE item IS NOT NULL AND systemtimestamp IS NOT NULL AND envbranch IS NOT NULL),
n AS (SELECT *, LEAD(ts) OVER w AS next_ts, LEAD(envbranch) OVER w AS next_branch
      FROM e WINDOW w AS (PARTITION BY item ORDER BY ts, txid)),
t AS (SELECT envbranch AS from_branch, next_branch AS to_branch, (epoch_us(next_ts) - epoch_us(ts)) / 3600000000.0 AS hours
      FROM n WHERE kind IN ('DC', 'DN', 'DS') AND next_branch <> envbranch)
SELECT from_branch, to_branch, COUNT(*) AS trips, quantile_cont(hours, 0.5) AS median_hours,
  COUNT(*) FILTER (WHERE hours > 120) / COUNT(*) AS slow_share
FROM t GROUP BY from_branch, to_branch
"""


# ------------------------------------------------------------- loaders ---

def loan_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``loan_history`` over the extracts in ``data_dir``."""
    return loan_history(Tables(spark, data_dir).txlog)


def transit_times_query(spark: SparkSession, data_dir: str, slow_days: int = 5) -> DataFrame:
    """``transit_times`` over the extracts in ``data_dir``, with default parameters."""
    return transit_times(Tables(spark, data_dir).txlog, slow_days)

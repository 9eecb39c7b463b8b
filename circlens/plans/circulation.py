"""Circulation traffic: hourly trends, heat maps and borrowing summaries.

All reports here read the transaction log, the largest table.  They share
three habits that keep them cheap at scale:

* filters on ``transactiontype`` and ``systemtimestamp`` are plain literal
  comparisons, so they reach the Parquet scan (and date partitions of the
  ingested log);
* repeated rows (same ``txid``) are dropped with one ``dropDuplicates`` on
  ``txid`` over the pruned columns; ``txid`` is near-unique, so that shuffle
  is even, and every later count is map-side combined, so a busy copy,
  branch or patron never sends all its rows to one task;
* distinct counts over groups that can be very busy (a branch-month, a
  format) aggregate per (group, value) first and then count rows per
  group, in the same pass as the other counts; the hourly trend counts
  distinct patrons directly, as one branch-hour holds only the people who
  came in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlens.config import (
    CHECKIN, CHECKOUT, DEFAULT_AS_OF, HOLD_PICKUP, RENEWAL, TRANSIT_TYPES, TREND_EXCLUDED_BRANCHES,
)
from circlens.functions.time import (
    as_date, date_lit, elapsed_micros, month_start, ts_lit, weekday,
)
from circlens.operators.dimensions import CodeTables
from circlens.operators.rows import once_per_key
from circlens.sources.tables import Tables, read_clean_txlog

TS = "systemtimestamp"


def _window(start: dt.date | dt.datetime | None, end: dt.date | dt.datetime | None) -> Column:
    cond = F.col(TS).isNotNull()
    if start is not None:
        cond = cond & (F.col(TS) >= ts_lit(start))
    if end is not None:
        cond = cond & (F.col(TS) < ts_lit(end))
    return cond


def _sql_window(start, end) -> str:
    terms = ["systemtimestamp IS NOT NULL"]
    if start is not None:
        terms.append(f"systemtimestamp >= TIMESTAMP '{ts_text(start)}'")
    if end is not None:
        terms.append(f"systemtimestamp < TIMESTAMP '{ts_text(end)}'")
    return " AND ".join(terms)


def ts_text(value) -> str:
    """A date or datetime as SQL timestamp text."""
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    return f"{value} 00:00:00"


# ----------------------------------------------------------------- trends ---

def default_trend_window(as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[dt.date, dt.date]:
    """The daily window: the day before ``as_of``."""
    end = as_date(as_of)
    return end - dt.timedelta(days=1), end


def circ_trends(txlog: DataFrame, start: dt.date | None, end: dt.date | None,
                excluded_branches: tuple[int, ...] = TREND_EXCLUDED_BRANCHES) -> DataFrame:
    """Distinct patrons checking out per date, hour and branch in ``[start, end)``.

    ``None`` leaves that side of the window open.  Repeated and late rows
    count by event time and cannot change a distinct count.
    """
    rows = txlog.filter(
        (F.col("transactiontype") == F.lit(CHECKOUT))
        & _window(start, end)
        & F.col("envbranch").isNotNull()
        & ~F.col("envbranch").isin(*excluded_branches)
    )
    return (
        rows.groupBy(
            F.to_date(TS).alias("date"),
            F.hour(TS).alias("hour"),
            F.col("envbranch").alias("branch"),
        )
        .agg(F.count_distinct("patronid").alias("transactions"))
        .select("date", weekday(F.col("date")).alias("day"), "hour", "branch", "transactions")
    )


def circ_trends_sql(start, end) -> str:
    """Expected-result SQL of ``circ_trends`` for a window (``None`` leaves a side open)."""
    return f"""
SELECT CAST(systemtimestamp AS DATE) AS date, CAST(dayofweek(systemtimestamp) + 1 AS INTEGER) AS day,
  CAST(hour(systemtimestamp) AS INTEGER) AS hour, envbranch AS branch,
  COUNT(DISTINCT patronid) AS transactions
FROM txlog
WHERE transactiontype = 'CH' AND {_sql_window(start, end)}
  AND envbranch IS NOT NULL AND envbranch NOT IN (42, 2, 11, 13, 14)
GROUP BY 1, 2, 3, 4
"""


CIRC_TRENDS_SQL = circ_trends_sql(*default_trend_window())


def circ_trends_backfill(txlog: DataFrame) -> DataFrame:
    """Trend rows for every date in the log: ``circ_trends`` with an open window.

    An open window equals ``[earliest date, day after latest date)``, so the
    rows match a daily run on any date range without first scanning for the
    bounds.
    """
    return circ_trends(txlog, None, None)


CIRC_TRENDS_BACKFILL_SQL = circ_trends_sql(None, None)


def append_daily(trends: DataFrame, history_path: str) -> None:
    """Write trend rows into a history partitioned by year and date.

    Dynamic partition overwrite replaces exactly the dates present in
    ``trends``: a rerun of a day replaces it, other days are untouched, and
    an empty window writes no partition.  Each date's file lists branches,
    then hours, in order.
    """
    (
        trends.withColumn("year", F.year("date"))
        .repartition("year", "date")
        .sortWithinPartitions("year", "date", "branch", "hour")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "date")
        .parquet(history_path)
    )


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The trend history with the columns of ``circ_trends``."""
    schema = "day int, hour int, branch int, transactions long, year int, date date"
    return spark.read.schema(schema).parquet(history_path).select("date", "day", "hour", "branch", "transactions")


def run_circ_trends_daily(spark: SparkSession, data_dir: str, history_path: str,
                          as_of: dt.datetime = DEFAULT_AS_OF, table: str | None = None) -> None:
    """Daily job: count yesterday's traffic and put it into the history.

    With ``table``, the ingested transaction table, only that day's partition is
    read; otherwise the whole extract in ``data_dir`` is.
    """
    start, end = default_trend_window(as_of)
    rows = Tables(spark, data_dir).txlog if table is None else read_clean_txlog(spark, table, start, end)
    append_daily(circ_trends(rows, start, end), history_path)


def run_circ_trends_backfill(spark: SparkSession, data_dir: str, history_path: str) -> None:
    """Recompute every date of the history from the whole log."""
    append_daily(circ_trends_backfill(Tables(spark, data_dir).txlog), history_path)


# -------------------------------------------------------------- heat maps ---

def _trend_rows(trends: DataFrame, start: dt.date | None, end: dt.date | None, branch: int | None) -> DataFrame:
    df = trends
    if start is not None:
        df = df.filter(F.col("date") >= date_lit(start))
    if end is not None:
        df = df.filter(F.col("date") <= date_lit(end))
    if branch is not None:
        df = df.filter(F.col("branch") == F.lit(branch))
    return df


def _dense_grids(trends: DataFrame, keys: list[str]) -> DataFrame:
    """One 168-cell hour x weekday grid per group of ``keys`` (one grid when empty).

    The cell sums of a group (at most 168) are gathered into a map in the
    same aggregate, the dense grid is read out of it cell by cell, and the
    minimum and maximum come from that array, so there is neither a join
    against a generated grid nor a window.
    """
    sums = trends.groupBy(*keys, "hour", "day").agg(F.sum("transactions").alias("total"))
    cell = F.col("hour") * 7 + F.col("day") - 1
    grids = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(cell.alias("cell"), F.col("total")))).alias("cells")
    )
    totals = F.transform(
        F.sequence(F.lit(0), F.lit(167)),
        lambda i: F.coalesce(F.try_element_at(F.col("cells"), i), F.lit(0)).cast("bigint"),
    )
    grids = grids.select(*keys, totals.alias("totals")).select(
        *keys, "totals", F.array_min("totals").alias("lo"), F.array_max("totals").alias("hi")
    )
    exploded = grids.select(*keys, "lo", "hi", F.posexplode("totals").alias("pos", "total"))
    intensity = F.when(F.col("hi") > F.col("lo"), (F.col("total") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return exploded.select(
        *keys,
        (F.col("pos") / 7).cast("int").alias("hour"),
        (F.col("pos") % 7 + 1).cast("int").alias("day"),
        "total",
        F.coalesce(intensity, F.lit(0.0)).cast("double").alias("intensity"),
    )


def circ_heat_map(trends: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                  branch: int | None = None) -> DataFrame:
    """Hour x weekday busyness over an inclusive date range, with a 0-1 intensity.

    Always 168 rows; cells without trend rows are 0, and a flat grid has
    intensity 0 everywhere.
    """
    return _dense_grids(_trend_rows(trends, start, end, branch), [])


def branch_heat_maps(trends: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One 168-cell heat map per branch, each scaled within its own cells."""
    return _dense_grids(_trend_rows(trends, start, end, None), ["branch"])


def heat_intensity_midpoint(heat_map: DataFrame, p: float = 0.5) -> DataFrame:
    """Two-piece intensity through the ``p``-th percentile of the 168 totals."""
    w = Window.partitionBy()
    total = F.col("total")
    lo, hi = F.min(total).over(w), F.max(total).over(w)
    mid = F.percentile(total, p).over(w)
    df = heat_map.select("hour", "day", "total", lo.alias("lo"), hi.alias("hi"), mid.alias("mid"))
    below = F.when(F.col("mid") > F.col("lo"), 0.5 * (total - F.col("lo")) / (F.col("mid") - F.col("lo"))).otherwise(0.0)
    above = 0.5 + 0.5 * (total - F.col("mid")) / (F.col("hi") - F.col("mid"))
    return df.select(
        "hour", "day", "total",
        F.when(total <= F.col("mid"), below).otherwise(above).cast("double").alias("intensity"),
    )


def _grid_sql(trend_sql: str, where: str) -> str:
    return f"""
WITH t AS ({trend_sql}),
s AS (SELECT hour, day, SUM(transactions) AS total FROM t WHERE {where} GROUP BY hour, day),
g AS (SELECT CAST(h AS INTEGER) AS hour, CAST(d AS INTEGER) AS day
      FROM range(24) r1(h), range(1, 8) r2(d)),
c AS (SELECT g.hour, g.day, CAST(COALESCE(s.total, 0) AS BIGINT) AS total FROM g LEFT JOIN s USING (hour, day))
"""


CIRC_HEAT_MAP_SQL = _grid_sql(circ_trends_sql(None, None), "TRUE") + """
SELECT hour, day, total,
  CASE WHEN MAX(total) OVER () > MIN(total) OVER ()
       THEN CAST(total - MIN(total) OVER () AS DOUBLE) / (MAX(total) OVER () - MIN(total) OVER ())
       ELSE 0.0 END AS intensity
FROM c
"""

HEAT_INTENSITY_MIDPOINT_SQL = _grid_sql(circ_trends_sql(None, None), "TRUE") + """,
m AS (SELECT MIN(total) AS lo, MAX(total) AS hi, quantile_cont(total, 0.5) AS mid FROM c)
SELECT hour, day, total,
  CASE WHEN total <= mid THEN (CASE WHEN mid > lo THEN 0.5 * (total - lo) / (mid - lo) ELSE 0.0 END)
       ELSE 0.5 + 0.5 * (total - mid) / (hi - mid) END AS intensity
FROM c, m
"""

BRANCH_HEAT_MAPS_SQL = f"""
WITH t AS ({circ_trends_sql(None, None)}),
s AS (SELECT branch, hour, day, SUM(transactions) AS total FROM t GROUP BY branch, hour, day),
g AS (SELECT b.branch, CAST(h AS INTEGER) AS hour, CAST(d AS INTEGER) AS day
      FROM (SELECT DISTINCT branch FROM s) b, range(24) r1(h), range(1, 8) r2(d)),
c AS (SELECT g.branch, g.hour, g.day, CAST(COALESCE(s.total, 0) AS BIGINT) AS total
      FROM g LEFT JOIN s USING (branch, hour, day))
SELECT branch, hour, day, total,
  CASE WHEN MAX(total) OVER (PARTITION BY branch) > MIN(total) OVER (PARTITION BY branch)
       THEN CAST(total - MIN(total) OVER (PARTITION BY branch) AS DOUBLE)
            / (MAX(total) OVER (PARTITION BY branch) - MIN(total) OVER (PARTITION BY branch))
       ELSE 0.0 END AS intensity
FROM c
"""


def trends_for_dates(txlog: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Trend rows for the inclusive date range ``start..end``."""
    upper = None if end is None else as_date(end) + dt.timedelta(days=1)
    return circ_trends(txlog, start, upper)


# ---------------------------------------------------- monthly summaries ---

def _dated_branch_rows(txlog: DataFrame) -> DataFrame:
    return txlog.filter(F.col(TS).isNotNull() & F.col("envbranch").isNotNull())


def monthly_branch_circulation(txlog: DataFrame) -> DataFrame:
    """Checkouts, renewals, check-ins and distinct borrowers per month and branch.

    One pass over the log: transactions are de-duplicated on ``txid`` (an
    even shuffle), counted per month, branch and patron (map-side combined,
    so a shared card collapses before the shuffle), and those per-patron
    counts are summed per month and branch, where each patron with a
    checkout is one row, so distinct borrowers are a plain count.
    """
    rows = once_per_key(
        _dated_branch_rows(txlog).select("txid", TS, "envbranch", "transactiontype", "patronid"), "txid"
    )
    kind = F.col("transactiontype")
    per_patron = rows.groupBy(
        month_start(F.col(TS)).alias("month"), F.col("envbranch").alias("branch"), "patronid"
    ).agg(
        F.count_if(kind == F.lit(CHECKOUT)).alias("checkouts"),
        F.count_if(kind == F.lit(RENEWAL)).alias("renewals"),
        F.count_if(kind == F.lit(CHECKIN)).alias("checkins"),
    )
    return per_patron.groupBy("month", "branch").agg(
        F.sum("checkouts").alias("checkouts"),
        F.sum("renewals").alias("renewals"),
        F.sum("checkins").alias("checkins"),
        F.count_if(F.col("patronid").isNotNull() & (F.col("checkouts") > 0)).alias("patrons"),
    )


MONTHLY_BRANCH_CIRCULATION_SQL = """
WITH r AS (SELECT DISTINCT txid, systemtimestamp, envbranch, transactiontype, patronid FROM txlog
           WHERE systemtimestamp IS NOT NULL AND envbranch IS NOT NULL)
SELECT CAST(date_trunc('month', systemtimestamp) AS DATE) AS month, envbranch AS branch,
  COUNT(*) FILTER (WHERE transactiontype = 'CH') AS checkouts,
  COUNT(*) FILTER (WHERE transactiontype = 'RN') AS renewals,
  COUNT(*) FILTER (WHERE transactiontype = 'CI') AS checkins,
  COUNT(DISTINCT patronid) FILTER (WHERE transactiontype = 'CH') AS patrons
FROM r GROUP BY 1, 2
"""


def approx_patrons_per_branch_month(txlog: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct borrowers per month and branch.

    Sketches are merged map-side and are insensitive to repeated rows, so no
    de-duplication shuffle is needed.
    """
    rows = _dated_branch_rows(txlog)
    return rows.groupBy(month_start(F.col(TS)).alias("month"), F.col("envbranch").alias("branch")).agg(
        F.approx_count_distinct(
            F.when(F.col("transactiontype") == F.lit(CHECKOUT), F.col("patronid")), rsd
        ).alias("patrons_est")
    )


def daily_checkout_percentiles(txlog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each branch's daily checkouts.

    Checkouts are de-duplicated on ``txid`` first, so daily counts are plain
    map-side combined counts even for a branch with most of the traffic.
    """
    checkouts = once_per_key(
        txlog.filter((F.col("transactiontype") == F.lit(CHECKOUT)) & F.col("envbranch").isNotNull()
                     & F.col(TS).isNotNull()).select("txid", "envbranch", TS),
        "txid",
    )
    daily = checkouts.groupBy(F.col("envbranch").alias("branch"), F.to_date(TS).alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return daily.groupBy("branch").agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        "branch", "days", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90")
    )


def _checkouts_per_item(txlog: DataFrame, start=None, end=None, by_month: bool = False) -> DataFrame:
    """Checkouts counted once per ``txid``, pre-aggregated per copy (and month).

    De-duplicating on ``txid`` spreads rows evenly; the per-copy count is
    then map-side combined, so a heavily borrowed copy never lands in one
    task with all of its rows.
    """
    rows = txlog.filter((F.col("transactiontype") == F.lit(CHECKOUT)) & _window(start, end) & F.col("item").isNotNull())
    rows = once_per_key(rows.select("txid", "item", TS), "txid")
    keys = [F.col("item")] + ([month_start(F.col(TS)).alias("month")] if by_month else [])
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def checkouts_by_format_month(txlog: DataFrame, copies: DataFrame, bibs: DataFrame, codes: CodeTables) -> DataFrame:
    """Checkouts and distinct titles per month and material format.

    Formats are few, so titles are counted in two steps: checkouts per
    month, format and title first (spread over many tasks), then one row per
    title counted per month and format.
    """
    per_item = _checkouts_per_item(txlog, by_month=True)
    per_title = (
        per_item.join(copies.select("item", "bid"), "item")
        .join(bibs.select("bid", "format"), "bid")
        .join(codes.formats(), "format", "left")
        .groupBy("month", F.col("format_name").alias("format"), "bid")
        .agg(F.sum("n").alias("n"))
    )
    return per_title.groupBy("month", "format").agg(
        F.sum("n").alias("checkouts"), F.count(F.lit(1)).alias("titles")
    )


CHECKOUTS_BY_FORMAT_MONTH_SQL = """
WITH r AS (SELECT DISTINCT txid, item, systemtimestamp FROM txlog
           WHERE transactiontype = 'CH' AND systemtimestamp IS NOT NULL),
f AS (SELECT number, name FROM codes WHERE kind = 'format' AND number IS NOT NULL)
SELECT CAST(date_trunc('month', r.systemtimestamp) AS DATE) AS month, f.name AS format,
  COUNT(*) AS checkouts, COUNT(DISTINCT c.bid) AS titles
FROM r JOIN copies c ON r.item = c.item JOIN bibs b ON c.bid = b.bid LEFT JOIN f ON b.format = f.number
GROUP BY 1, 2
"""


def top_titles_by_checkouts(txlog: DataFrame, copies: DataFrame, bibs: DataFrame,
                            start: dt.datetime | None = None, end: dt.datetime | None = None,
                            k: int = 100) -> DataFrame:
    """The ``k`` most borrowed titles in ``[start, end)``, ties broken by ``bid``.

    ``orderBy().limit(k)`` runs as a per-partition top-k and a merge of k rows
    per task, never a global sort; ranks are numbered on those k rows.
    """
    per_title = (
        _checkouts_per_item(txlog, start, end)
        .join(copies.select("item", "bid"), "item")
        .groupBy("bid")
        .agg(F.sum("n").alias("checkouts"))
        .join(bibs.select("bid", "title"), "bid")
    )
    top = per_title.orderBy(F.col("checkouts").desc(), F.col("bid").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("checkouts").desc(), F.col("bid").asc()))
    return top.select(rank.cast("int").alias("rank"), "bid", "title", F.col("checkouts").cast("bigint").alias("checkouts"))


TOP_TITLES_BY_CHECKOUTS_SQL = """
WITH r AS (SELECT DISTINCT txid, item FROM txlog WHERE transactiontype = 'CH' AND systemtimestamp IS NOT NULL),
t AS (SELECT c.bid, b.title, COUNT(*) AS checkouts
      FROM r JOIN copies c ON r.item = c.item JOIN bibs b ON c.bid = b.bid GROUP BY c.bid, b.title),
n AS (SELECT CAST(row_number() OVER (ORDER BY checkouts DESC, bid ASC) AS INTEGER) AS rank, bid, title, checkouts FROM t)
SELECT rank, bid, title, checkouts FROM n WHERE rank <= 100
"""


def patron_activity(txlog: DataFrame) -> DataFrame:
    """Per borrower: checkouts, first and last checkout, branches used.

    De-duplicating on ``txid`` first spreads the shuffle evenly; the per-patron
    aggregate then combines map-side, so a shared card used on a tenth of all
    rows becomes a handful of partial rows per task.
    """
    rows = txlog.filter(
        (F.col("transactiontype") == F.lit(CHECKOUT)) & F.col("patronid").isNotNull() & F.col(TS).isNotNull()
    ).select("txid", "patronid", TS, "envbranch")
    rows = once_per_key(rows, "txid")
    return rows.groupBy("patronid").agg(
        F.count(F.lit(1)).alias("checkouts"),
        F.min(TS).alias("first_checkout"),
        F.max(TS).alias("last_checkout"),
        F.count_distinct("envbranch").alias("branches"),
    )


PATRON_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT txid, patronid, systemtimestamp, envbranch FROM txlog
           WHERE transactiontype = 'CH' AND patronid IS NOT NULL AND systemtimestamp IS NOT NULL)
SELECT patronid, COUNT(*) AS checkouts, MIN(systemtimestamp) AS first_checkout,
  MAX(systemtimestamp) AS last_checkout, COUNT(DISTINCT envbranch) AS branches
FROM r GROUP BY patronid
"""


def dormant_patrons(patrons: DataFrame, txlog: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    days: int = 180) -> DataFrame:
    """Patrons with no checkout or renewal in the ``days`` before ``as_of``."""
    last = (
        txlog.filter(
            F.col("transactiontype").isin(CHECKOUT, RENEWAL)
            & F.col("patronid").isNotNull()
            & (F.col(TS) < ts_lit(as_of))
        )
        .groupBy("patronid")
        .agg(F.max(TS).alias("last_activity"))
    )
    cutoff = ts_lit(as_of - dt.timedelta(days=days))
    return (
        patrons.select("patronid", "registered")
        .join(last, "patronid", "left")
        .filter(F.col("last_activity").isNull() | (F.col("last_activity") < cutoff))
    )


DORMANT_PATRONS_SQL = """
WITH l AS (SELECT patronid, MAX(systemtimestamp) AS last_activity FROM txlog
           WHERE transactiontype IN ('CH', 'RN') AND patronid IS NOT NULL
             AND systemtimestamp < TIMESTAMP '2024-07-01 00:00:00' GROUP BY patronid)
SELECT p.patronid, p.registered, l.last_activity FROM patrons p LEFT JOIN l ON p.patronid = l.patronid
WHERE l.last_activity IS NULL OR l.last_activity < TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 180 DAY
"""


def latest_checkouts(txlog: DataFrame) -> DataFrame:
    """Latest checkout time per copy barcode in the log (a map-side-combined maximum)."""
    return (
        txlog.filter((F.col("transactiontype") == F.lit(CHECKOUT)) & F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.max(TS).alias("last_checkout"))
    )


def last_checkout_per_copy(copies: DataFrame, txlog: DataFrame) -> DataFrame:
    """Latest checkout of each copy, falling back to its status date."""
    last = latest_checkouts(txlog)
    return copies.select("item", "statusdate").join(last, "item", "left").select(
        "item", "last_checkout", F.coalesce(F.col("last_checkout"), F.col("statusdate")).alias("last_activity")
    )


LAST_CHECKOUT_PER_COPY_SQL = """
WITH l AS (SELECT item, MAX(systemtimestamp) AS last_checkout FROM txlog
           WHERE transactiontype = 'CH' AND item IS NOT NULL GROUP BY item)
SELECT c.item, l.last_checkout, COALESCE(l.last_checkout, c.statusdate) AS last_activity
FROM copies c LEFT JOIN l ON c.item = l.item
"""


def transit_routes(txlog: DataFrame, copies: DataFrame, start: dt.datetime | None = None,
                   end: dt.datetime | None = None) -> DataFrame:
    """Transit discharges from the sending branch to each copy's owning branch.

    Events are de-duplicated on ``txid``, then pre-aggregated per copy and
    sender (map-side combined) before the join with the copies.
    """
    events = txlog.filter(
        F.col("transactiontype").isin(*TRANSIT_TYPES)
        & _window(start, end)
        & F.col("envbranch").isNotNull()
        & F.col("item").isNotNull()
    ).select("txid", "item", "envbranch")
    per_item = once_per_key(events, "txid").groupBy("item", "envbranch").agg(F.count(F.lit(1)).alias("n"))
    owned = copies.filter(F.col("owningbranch").isNotNull()).select("item", "owningbranch")
    return (
        per_item.join(owned, "item")
        .groupBy(F.col("envbranch").alias("from_branch"), F.col("owningbranch").alias("to_branch"))
        .agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("copies"))
    )


TRANSIT_ROUTES_SQL = """
WITH r AS (SELECT DISTINCT txid, item, envbranch FROM txlog
           WHERE transactiontype IN ('DC', 'DN', 'DS') AND systemtimestamp IS NOT NULL AND envbranch IS NOT NULL)
SELECT r.envbranch AS from_branch, c.owningbranch AS to_branch, COUNT(*) AS events, COUNT(DISTINCT r.item) AS copies
FROM r JOIN copies c ON r.item = c.item WHERE c.owningbranch IS NOT NULL
GROUP BY 1, 2
"""


def hold_pickups_by_branch_month(title_holds: DataFrame, txlog: DataFrame) -> DataFrame:
    """Title holds placed for pickup at each branch against hold pickups there, per month.

    Holds are counted by the month they were placed and their pickup branch;
    pickups are ``HP`` transactions, once per ``txid``, by month and branch.
    A branch-month with only one side shows 0 for the other.
    """
    placed = (
        title_holds.filter(F.col("placed").isNotNull() & F.col("pickupbranch").isNotNull())
        .groupBy(month_start(F.col("placed")).alias("month"), F.col("pickupbranch").alias("branch"))
        .agg(F.count(F.lit(1)).alias("holds_placed"))
    )
    pickups = once_per_key(
        txlog.filter((F.col("transactiontype") == F.lit(HOLD_PICKUP)) & F.col(TS).isNotNull()
                     & F.col("envbranch").isNotNull()).select("txid", TS, "envbranch"),
        "txid",
    ).groupBy(month_start(F.col(TS)).alias("month"), F.col("envbranch").alias("branch")).agg(
        F.count(F.lit(1)).alias("pickups")
    )
    return placed.join(pickups, ["month", "branch"], "full").select(
        "month", "branch",
        F.coalesce(F.col("holds_placed"), F.lit(0)).alias("holds_placed"),
        F.coalesce(F.col("pickups"), F.lit(0)).alias("pickups"),
    )


HOLD_PICKUPS_BY_BRANCH_MONTH_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', placed) AS DATE) AS month, pickupbranch AS branch, COUNT(*) AS holds_placed
           FROM title_holds WHERE placed IS NOT NULL AND pickupbranch IS NOT NULL GROUP BY 1, 2),
u AS (SELECT CAST(date_trunc('month', systemtimestamp) AS DATE) AS month, envbranch AS branch, COUNT(*) AS pickups
      FROM (SELECT DISTINCT txid, systemtimestamp, envbranch FROM txlog
            WHERE transactiontype = 'HP' AND systemtimestamp IS NOT NULL AND envbranch IS NOT NULL) GROUP BY 1, 2)
SELECT COALESCE(p.month, u.month) AS month, COALESCE(p.branch, u.branch) AS branch,
  COALESCE(p.holds_placed, 0) AS holds_placed, COALESCE(u.pickups, 0) AS pickups
FROM p FULL OUTER JOIN u ON p.month = u.month AND p.branch = u.branch
"""


def checkout_ownership_flow(txlog: DataFrame, copies: DataFrame) -> DataFrame:
    """Checkouts per borrowing branch and owning branch of the copy.

    Shows how much of a branch's borrowing comes from other branches'
    shelves.  Checkouts are de-duplicated on ``txid`` and pre-aggregated per
    copy and branch before the join with the copies.
    """
    rows = txlog.filter(
        (F.col("transactiontype") == F.lit(CHECKOUT)) & F.col(TS).isNotNull()
        & F.col("envbranch").isNotNull() & F.col("item").isNotNull()
    ).select("txid", "item", "envbranch")
    per_item = once_per_key(rows, "txid").groupBy("item", "envbranch").agg(F.count(F.lit(1)).alias("n"))
    owned = copies.filter(F.col("owningbranch").isNotNull()).select("item", "owningbranch")
    return (
        per_item.join(owned, "item")
        .groupBy(F.col("envbranch").alias("borrowing_branch"), F.col("owningbranch").alias("owning_branch"))
        .agg(F.sum("n").alias("checkouts"), F.count(F.lit(1)).alias("copies"))
    )


CHECKOUT_OWNERSHIP_FLOW_SQL = """
WITH r AS (SELECT DISTINCT txid, item, envbranch FROM txlog
           WHERE transactiontype = 'CH' AND systemtimestamp IS NOT NULL AND envbranch IS NOT NULL AND item IS NOT NULL)
SELECT r.envbranch AS borrowing_branch, c.owningbranch AS owning_branch, COUNT(*) AS checkouts,
  COUNT(DISTINCT r.item) AS copies
FROM r JOIN copies c ON r.item = c.item WHERE c.owningbranch IS NOT NULL
GROUP BY 1, 2
"""


def late_arrival_audit(txlog: DataFrame, lag: dt.timedelta = dt.timedelta(days=1),
                       bucket_width: int = 1 << 20) -> DataFrame:
    """Rows that arrived after newer events, counted per event date.

    ``high`` is the running maximum event time over all earlier ``txid``s.  A
    single ordered window would put the whole log in one task, so the prefix
    maximum is computed in two levels over ``txid`` ranges of
    ``bucket_width`` (each bucket holds at most that many distinct ids): an
    exclusive running maximum inside each bucket, and an exclusive running
    maximum over the per-bucket maxima.  The per-bucket maxima come straight
    from a two-column scan with a map-side-combined ``max`` (repeated rows
    cannot change a maximum), so the log is de-duplicated and shuffled by
    bucket only once.
    """
    bucket = F.floor(F.col("txid") / F.lit(bucket_width))
    dated = txlog.filter(F.col(TS).isNotNull()).select("txid", TS)
    rows = once_per_key(dated, "txid").withColumn("bucket", bucket)
    inside = Window.partitionBy("bucket").orderBy("txid").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("local_high", F.max(TS).over(inside))
    per_bucket = dated.groupBy(bucket.alias("bucket")).agg(F.max(TS).alias("bucket_high"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("bucket", F.max("bucket_high").over(before).alias("carried_high"))
    high = F.greatest(F.col("local_high"), F.col("carried_high"))
    lag_micros = int(lag.total_seconds() * 1_000_000)
    scored = rows.join(carried, "bucket").withColumn("high", high).withColumn(
        "delay", elapsed_micros(F.col(TS), F.col("high"))
    )
    late = scored.filter(F.col("delay") > F.lit(lag_micros))
    return late.groupBy(F.to_date(TS).alias("date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.floor(F.col("delay") / F.lit(1_000_000))).cast("bigint").alias("max_delay_seconds"),
    )


LATE_ARRIVAL_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT txid, systemtimestamp FROM txlog WHERE systemtimestamp IS NOT NULL),
h AS (SELECT txid, systemtimestamp,
        MAX(systemtimestamp) OVER (ORDER BY txid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM r)
SELECT CAST(systemtimestamp AS DATE) AS date, COUNT(*) AS late_rows,
  CAST(MAX(floor((epoch_us(high) - epoch_us(systemtimestamp)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM h WHERE systemtimestamp < high - INTERVAL 1 DAY GROUP BY 1
"""


# ------------------------------------------------------------- loaders ---

def circ_trends_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``circ_trends`` over the extracts in ``data_dir``, with default parameters."""
    start, end = default_trend_window(as_of)
    return circ_trends(Tables(spark, data_dir).txlog, start, end)


def circ_trends_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``circ_trends_backfill`` over the extracts in ``data_dir``, with default parameters."""
    return circ_trends_backfill(Tables(spark, data_dir).txlog)


def circ_heat_map_query(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                        end: dt.date | None = None, branch: int | None = None) -> DataFrame:
    """``circ_heat_map`` over the extracts in ``data_dir``, with default parameters."""
    trends = trends_for_dates(Tables(spark, data_dir).txlog, start, end)
    return circ_heat_map(trends, start, end, branch)


def branch_heat_maps_query(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                           end: dt.date | None = None) -> DataFrame:
    """``branch_heat_maps`` over the extracts in ``data_dir``, with default parameters."""
    trends = trends_for_dates(Tables(spark, data_dir).txlog, start, end)
    return branch_heat_maps(trends, start, end)


def heat_intensity_midpoint_query(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                                  end: dt.date | None = None, branch: int | None = None,
                                  p: float = 0.5) -> DataFrame:
    """``heat_intensity_midpoint`` over the extracts in ``data_dir``, with default parameters."""
    return heat_intensity_midpoint(circ_heat_map_query(spark, data_dir, start, end, branch), p)


def monthly_branch_circulation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``monthly_branch_circulation`` over the extracts in ``data_dir``, with default parameters."""
    return monthly_branch_circulation(Tables(spark, data_dir).txlog)


def approx_patrons_per_branch_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``approx_patrons_per_branch_month`` over the extracts in ``data_dir``, with default parameters."""
    return approx_patrons_per_branch_month(Tables(spark, data_dir).txlog)


def daily_checkout_percentiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``daily_checkout_percentiles`` over the extracts in ``data_dir``, with default parameters."""
    return daily_checkout_percentiles(Tables(spark, data_dir).txlog)


def checkouts_by_format_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``checkouts_by_format_month`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return checkouts_by_format_month(t.txlog, t.copies, t.bibs, CodeTables(t.codes))


def top_titles_by_checkouts_query(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                                  end: dt.datetime | None = None, k: int = 100) -> DataFrame:
    """``top_titles_by_checkouts`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return top_titles_by_checkouts(t.txlog, t.copies, t.bibs, start, end, k)


def patron_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``patron_activity`` over the extracts in ``data_dir``, with default parameters."""
    return patron_activity(Tables(spark, data_dir).txlog)


def dormant_patrons_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                          days: int = 180) -> DataFrame:
    """``dormant_patrons`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return dormant_patrons(t.patrons, t.txlog, as_of, days)


def last_checkout_per_copy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``last_checkout_per_copy`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return last_checkout_per_copy(t.copies, t.txlog)


def transit_routes_query(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                         end: dt.datetime | None = None) -> DataFrame:
    """``transit_routes`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return transit_routes(t.txlog, t.copies, start, end)


def hold_pickups_by_branch_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hold_pickups_by_branch_month`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return hold_pickups_by_branch_month(t.title_holds, t.txlog)


def checkout_ownership_flow_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``checkout_ownership_flow`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return checkout_ownership_flow(t.txlog, t.copies)


def late_arrival_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``late_arrival_audit`` over the extracts in ``data_dir``, with default parameters."""
    return late_arrival_audit(Tables(spark, data_dir).txlog)

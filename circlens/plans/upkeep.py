"""Keeping records right and private: duplicate titles, statuses that the log contradicts, and old patron ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.config import ACTIVE_HOLD_CODE, CHECKIN, CHECKOUT, DEFAULT_AS_OF, ISBN_TAG, RENEWAL, TRANSIT_TYPES
from circlens.functions.text import clean_isbn
from circlens.functions.time import ts_lit
from circlens.operators.dimensions import CodeTables
from circlens.operators.groups import linked_groups
from circlens.operators.rows import once_per_key
from circlens.plans.circulation import ts_text
from circlens.plans.isbn import DUPLICATE_ISBN_TITLES_SQL, catalog_tags
from circlens.plans.journeys import LOAN_HISTORY_SQL
from circlens.sources.tables import Tables

TS = "systemtimestamp"
KEEP_DAYS = 30


def record_merge_plan(bibs: DataFrame, copies: DataFrame, title_holds: DataFrame, order_lines: DataFrame) -> DataFrame:
    """For titles that share an ISBN, directly or through others: the record to keep, and what hangs on each one.

    The record with the most copies is kept, on a tie the one with the lowest ``bid``.
    """
    isbns = catalog_tags(bibs).filter(F.col("tagnumber") == F.lit(ISBN_TAG)).select(
        clean_isbn(F.col("worddata")).alias("isbn"), "bid").filter(F.length("isbn") > 0).distinct()
    # One link for each further title of an ISBN, not one for each pair.
    links = isbns.join(isbns.groupBy("isbn").agg(F.min("bid").alias("first")), "isbn").select("first", "bid")
    groups = linked_groups(links).withColumnRenamed("member", "bid")

    def per_title(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bid").agg(F.count(F.lit(1)).alias(name))

    titles = groups
    for rows, name in ((copies, "copies"), (title_holds.filter(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE)), "holds"),
                       (order_lines, "order_lines")):
        titles = titles.join(per_title(rows, name), "bid", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    kept = titles.groupBy("lowest").agg(
        F.min_by("bid", F.struct(-F.col("copies"), "bid")).alias("keep_bid"), F.count(F.lit(1)).alias("group_size"))
    return titles.join(kept, "lowest").select("bid", "keep_bid", "group_size", "copies", "holds", "order_lines")


RECORD_MERGE_PLAN_SQL = f"""
WITH RECURSIVE k AS (SELECT isbn, unnest(bids) AS bid FROM ({DUPLICATE_ISBN_TITLES_SQL})),
e AS (SELECT DISTINCT a.bid AS one, b.bid AS other FROM k a JOIN k b ON a.isbn = b.isbn),
r AS (SELECT one AS bid, other FROM e UNION SELECT r.bid, e.other FROM r JOIN e ON r.other = e.one),
g AS (SELECT bid, MIN(other) AS lowest FROM r GROUP BY bid),
t AS (SELECT g.*, (SELECT COUNT(*) FROM copies c WHERE c.bid = g.bid) AS copies,
        (SELECT COUNT(*) FROM title_holds h WHERE h.bid = g.bid AND h.transcode = 'R*') AS holds,
        (SELECT COUNT(*) FROM order_lines o WHERE o.bid = g.bid) AS order_lines FROM g)
SELECT bid, FIRST_VALUE(bid) OVER (PARTITION BY lowest ORDER BY copies DESC, bid) AS keep_bid,
  COUNT(*) OVER (PARTITION BY lowest) AS group_size, copies, holds, order_lines FROM t
"""


#: What a copy's last event says about where it is, by transaction type.
LOG_STATES = {CHECKOUT: "checked out", RENEWAL: "checked out", CHECKIN: "in library"} | dict.fromkeys(TRANSIT_TYPES, "in transit")
#: What a status says, by words in its name; the first that fits counts.
STATUS_STATES = (("checked out", "checked out"), ("in transit", "in transit"), ("shelf", "in library"), ("shelving", "in library"),
                 ("missing", "missing"), ("lost", "missing"))


def copy_status_conflicts(copies: DataFrame, txlog: DataFrame, codes: CodeTables) -> DataFrame:
    """Copies whose recorded status differs from what the log last saw of them, unless the status was set since then."""
    events = txlog.filter(F.col("transactiontype").isin(*LOG_STATES) & F.col("item").isNotNull() & F.col(TS).isNotNull())
    last = events.groupBy("item").agg(F.max(F.struct(TS, "txid", "transactiontype", "envbranch")).alias("last"))
    name = F.lower("status_name")
    status_state = F.coalesce(*[F.when(name.contains(word), state) for word, state in STATUS_STATES])
    log_state = F.coalesce(*[F.when(F.col("last.transactiontype") == kind, state) for kind, state in LOG_STATES.items()])
    states = copies.select("item", "bid", "status", "statusdate").join(
        codes.statuses().withColumn("status_state", status_state).filter("status_state is not null"), "status").join(last, "item")
    return states.withColumn("log_state", log_state).filter(
        (F.col("status_state") != F.col("log_state"))
        & (F.col("statusdate").isNull() | (F.col("statusdate") < F.col(f"last.{TS}")))
    ).select("item", "bid", "status", "status_state", "statusdate", "log_state", F.col(f"last.{TS}").alias("last_seen"),
             F.col("last.envbranch").alias("last_branch"), F.col("last.txid").alias("txid"))


COPY_STATUS_CONFLICTS_SQL = """
WITH e AS (SELECT item, systemtimestamp AS last_seen, envbranch AS last_branch, txid,
             CASE WHEN transactiontype IN ('CH', 'RN') THEN 'checked out' WHEN transactiontype = 'CI' THEN 'in library'
                  ELSE 'in transit' END AS log_state,
             ROW_NUMBER() OVER (PARTITION BY item ORDER BY systemtimestamp DESC, txid DESC) AS place
           FROM txlog WHERE transactiontype IN ('CH', 'RN', 'CI', 'DC', 'DN', 'DS')
             AND item IS NOT NULL AND systemtimestamp IS NOT NULL),
s AS (SELECT code, CASE WHEN name ILIKE '%checked out%' THEN 'checked out' WHEN name ILIKE '%in transit%' THEN 'in transit'
        WHEN name ILIKE '%shelf%' OR name ILIKE '%shelving%' THEN 'in library'
        WHEN name ILIKE '%missing%' OR name ILIKE '%lost%' THEN 'missing' END AS status_state FROM codes WHERE kind = 'status')
SELECT c.item, c.bid, c.status, s.status_state, c.statusdate, e.log_state, e.last_seen, e.last_branch, e.txid
FROM copies c JOIN s ON c.status = s.code JOIN e ON c.item = e.item AND e.place = 1
WHERE s.status_state <> e.log_state AND (c.statusdate IS NULL OR c.statusdate < e.last_seen)
"""


def anonymised_txlog(txlog: DataFrame, patrons: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = KEEP_DAYS) -> DataFrame:
    """The log without patron ids that are no longer needed: those of the last ``days`` days and of open loans stay.

    A loan is open if its copy has been neither returned nor lent again; its renewals belong to it.  ``patron_type``
    stays with every row, so counts by branch, hour and type of patron are the same as before.
    """
    rows = once_per_key(txlog, "txid")
    moment = F.struct(TS, "txid")
    # The last checkout or return of a copy says whether a loan is open, and since when.
    last = txlog.filter(F.col("transactiontype").isin(CHECKOUT, CHECKIN) & F.col("item").isNotNull() & F.col(TS).isNotNull()).groupBy(
        "item").agg(F.max_by("transactiontype", moment).alias("kind"), F.max(moment).alias("since"))
    on_loan = last.filter(F.col("kind") == F.lit(CHECKOUT)).select("item", "since")
    needed = (F.col(TS) >= ts_lit(as_of - dt.timedelta(days=days))) | (
        F.col("transactiontype").isin(CHECKOUT, RENEWAL) & F.col(TS).isNotNull() & (moment >= F.col("since")))
    return rows.join(on_loan, "item", "left").join(patrons.select("patronid", "bty"), "patronid", "left").select(
        "txid", "item", F.when(needed, F.col("patronid")).alias("patronid"), F.col("bty").alias("patron_type"),
        "transactiontype", TS, "envbranch", "envcode")


def anonymised_txlog_sql(as_of: dt.datetime = DEFAULT_AS_OF, days: int = KEEP_DAYS) -> str:
    """Expected-result SQL of ``anonymised_txlog``."""
    return f"""
WITH o AS (SELECT txid, item, checked_out FROM ({LOAN_HISTORY_SQL}) WHERE outcome = 'open'),
x AS (SELECT DISTINCT * FROM txlog)
SELECT x.txid, x.item,
  CASE WHEN x.systemtimestamp >= TIMESTAMP '{ts_text(as_of - dt.timedelta(days=days))}' OR x.txid = o.txid
         OR (x.transactiontype = 'RN' AND x.systemtimestamp IS NOT NULL AND (x.systemtimestamp, x.txid) > (o.checked_out, o.txid)) THEN x.patronid END AS patronid,
  p.bty AS patron_type, x.transactiontype, x.systemtimestamp, x.envbranch, x.envcode
FROM x LEFT JOIN o ON x.item = o.item LEFT JOIN patrons p ON x.patronid = p.patronid
"""


ANONYMISED_TXLOG_SQL = anonymised_txlog_sql()


# ------------------------------------------------------------- loaders ---

def record_merge_plan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``record_merge_plan`` over the extracts in ``data_dir``."""
    t = Tables(spark, data_dir)
    return record_merge_plan(t.bibs, t.copies, t.title_holds, t.order_lines)


def copy_status_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``copy_status_conflicts`` over the extracts in ``data_dir``."""
    t = Tables(spark, data_dir)
    return copy_status_conflicts(t.copies, t.txlog, CodeTables(t.codes))


def anonymised_txlog_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = KEEP_DAYS) -> DataFrame:
    """``anonymised_txlog`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return anonymised_txlog(t.txlog, t.patrons, as_of, days)

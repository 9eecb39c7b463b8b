"""Where copies were last seen, kept so that the reports on it needn't read the whole log.

The transit lists and the weeding list ask for a copy's latest transit or checkout.
Of a log of many years they use a few rows for each copy.  These rows are kept as a table
of their own, which takes in each new part of the log and stands in for the log in those reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.config import CHECKOUT, TRANSIT_TYPES
from circlens.functions.time import ts_lit
from circlens.operators.rows import latest_per_key
from circlens.sources.published import publish, read_latest
from circlens.sources.tables import read_clean_txlog

TS = "systemtimestamp"
#: Rows reach the log up to so many days late.
LATE_DAYS = 10


def last_events(log: DataFrame, settled: dt.datetime) -> DataFrame:
    """The rows of ``log`` that reports on latest events can need, if they look back from ``settled`` or later.

    These are each copy's latest checkout, its latest transit before ``settled``, and every transit since, because a
    report's cutoff may lie before or after it.  Transits without a branch count apart: some lists pass over them.
    Rows at the same time are all kept, repeated ones once.
    """
    checkout = F.col("transactiontype") == CHECKOUT
    rows = log.filter(F.col("item").isNotNull() & F.col(TS).isNotNull() & F.col("transactiontype").isin(CHECKOUT, *TRANSIT_TYPES))
    rows = rows.select("item", "transactiontype", TS, *[F.when(~checkout, F.col(c)).alias(c) for c in ("envbranch", "envcode")])
    recent = ~checkout & (F.col(TS) >= ts_lit(settled))
    older = (rows.filter(~recent).withColumn("checkout", checkout).withColumn("sent", F.col("envbranch").isNotNull()))
    return latest_per_key(older, ["item", "checkout", "sent"], TS).select(*rows.columns).union(rows.filter(recent).distinct())


def add_events(log: DataFrame, path: str, settled: dt.datetime) -> int:
    """Take new rows of the log into the table kept at ``path``; returns its version.

    Rows may come late, overlap others or be taken twice.  ``settled`` must not go back from one time to the next.
    """
    kept = read_latest(log.sparkSession, path)
    new = last_events(log, settled)
    return publish(new if kept is None else last_events(kept.unionByName(new), settled), path)


def run_add_events(spark: SparkSession, table: str, path: str, as_of: dt.datetime, days: int = 5, since: dt.date | None = None) -> int:
    """Bring the kept events up to ``as_of`` from the ingested log at ``table``, for reports that look back ``days`` days.

    Only dates from ``since``, less the days that rows may be late, are read; without it, all are.
    """
    start = None if since is None else since - dt.timedelta(days=LATE_DAYS)
    return add_events(read_clean_txlog(spark, table, start), path, as_of - dt.timedelta(days=days))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The kept events, to be used in place of the log."""
    kept = read_latest(spark, path)
    if kept is None:
        raise ValueError(f"no events are kept at {path}")
    return kept

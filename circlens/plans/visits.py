"""Hourly traffic from log deliveries, late and repeated rows included, without reading the log again.

Counts can't take in late rows, as they don't tell whether a patron has been counted.  So two tables are kept by date:
``visits`` says who borrowed where in which hour, and ``counts`` how many did.  A delivery compares its rows with the
visits of its own dates and adds the new ones; reports read the small counts only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.config import CHECKOUT, TREND_EXCLUDED_BRANCHES
from circlens.functions.time import weekday
from circlens.sources.dated import current_parts, read_parts, record_delivery, write_part
from circlens.sources.storage import cut_lineage
from circlens.sources.tables import Tables, read_clean_txlog

TS = "systemtimestamp"
VISITS = "hour int, branch int, patronid string, date date"
COUNTS = "hour int, branch int, transactions long, date date"


def visits_of(txlog: DataFrame, excluded_branches: tuple[int, ...] = TREND_EXCLUDED_BRANCHES) -> DataFrame:
    """Who borrowed where, once per date and hour."""
    rows = txlog.filter((F.col("transactiontype") == F.lit(CHECKOUT)) & F.col(TS).isNotNull()
                        & F.col("envbranch").isNotNull() & ~F.col("envbranch").isin(*excluded_branches))
    return rows.select(F.hour(TS).alias("hour"), F.col("envbranch").alias("branch"), "patronid",
                       F.to_date(TS).alias("date")).distinct()


def add_visits(txlog: DataFrame, path: str, excluded_branches: tuple[int, ...] = TREND_EXCLUDED_BRANCHES) -> list[str]:
    """Take a delivery of log rows into the tables at ``path``; returns the dates that it changed.

    Only dates in the delivery are read.  It may come late, overlap others, be taken twice, or be repeated
    after a failure; two deliveries at once are both taken.
    """
    spark = txlog.sparkSession
    new = cut_lineage(visits_of(txlog, excluded_branches))
    # One value for each date in the delivery.
    dates = sorted(str(row["date"]) for row in new.select("date").distinct().collect())
    while True:
        before, attempt = current_parts(spark, path), f"run-{uuid.uuid4().hex}"
        kept = read_parts(spark, path, "visits", VISITS, before, dates)
        old = kept.select(*[F.col(name).alias(f"old_{name}") for name in new.columns])
        same = [F.col(name).eqNullSafe(F.col(f"old_{name}")) if name == "patronid" else F.col(name) == F.col(f"old_{name}")
                for name in new.columns]
        unknown = new.join(old, same, "left_anti")
        full = before.full(dates)
        write_part(unknown.unionByName(kept.filter(F.col("date").cast("string").isin(full))) if full else unknown,
                   path, "visits", attempt)
        written = spark.read.schema(VISITS).parquet(f"{path.rstrip('/')}/visits/attempt={attempt}")
        counts = cut_lineage(written.groupBy("date", "hour", "branch").agg(F.count("patronid").alias("transactions")))
        added = sorted(str(row["date"]) for row in counts.select("date").distinct().collect())
        if not added:
            return []
        write_part(counts, path, "counts", attempt)
        if record_delivery(spark, path, before, attempt, added, full):
            return added


def read_visits(spark: SparkSession, path: str) -> DataFrame:
    """The visits kept by ``add_visits``: ``date``, ``hour``, ``branch``, ``patronid``."""
    return read_parts(spark, path, "visits", VISITS, current_parts(spark, path))


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """The kept counts as rows of ``circ_trends``."""
    counts = read_parts(spark, path, "counts", COUNTS, current_parts(spark, path))
    return counts.groupBy("date", "hour", "branch").agg(F.sum("transactions").alias("transactions")).select(
        "date", weekday(F.col("date")).alias("day"), "hour", "branch", "transactions")


def run_add_visits(spark: SparkSession, path: str, data_dir: str | None = None, table: str | None = None, since=None) -> list[str]:
    """Take in the extract in ``data_dir``, or the dates from ``since`` on of the ingested ``table``."""
    rows = Tables(spark, data_dir).txlog if table is None else read_clean_txlog(spark, table, since)
    return add_visits(rows, path)

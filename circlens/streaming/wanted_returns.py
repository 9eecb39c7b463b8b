"""Returned copies that a waiting patron wants, told to staff as they come back.

The transaction log is read as a stream; holds and copies are read as they are when a batch arrives.  The stream's state
remembers the returns that it has reported, so a return delivered twice is reported once, however late.  Returns that nobody
could want leave no state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circlens.config import ACTIVE_HOLD_CODE, CHECKIN
from circlens.plans.holds import HOLDABLE_SQL_PREDICATE, holdable_copies
from circlens.sources.storage import run_folder
from circlens.sources.tables import Tables
from circlens.streaming.circ_trends import read_txlog_stream
from circlens.streaming.sinks import read_batches, write_batch

TS = "systemtimestamp"
ALERTS = ("txid long, item string, bid long, returned_at timestamp_ntz, returned_to int, waiting long, holdid long, "
          "pickupbranch int, batch_id long")


def returns_of_held_titles(txlog: DataFrame, title_holds: DataFrame, copies: DataFrame) -> DataFrame:
    """Returns, once each, of copies that can fill a hold and whose title has any active one."""
    returns = txlog.filter((F.col("transactiontype") == F.lit(CHECKIN)) & F.col(TS).isNotNull() & F.col("item").isNotNull())
    held = title_holds.filter(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE)).select("bid")
    wanted = holdable_copies(copies).select("item", "bid").join(held, "bid", "left_semi")
    return returns.join(wanted, "item").select(
        "txid", "item", "bid", F.col(TS).alias("returned_at"), F.col("envbranch").alias("returned_to")).dropDuplicates(["txid"])


def wanted_returns(returns: DataFrame, title_holds: DataFrame) -> DataFrame:
    """Returns whose title had holds by then: how many were waiting, and the first of them with its pickup branch.

    Holds of earlier days are looked up in running totals by day, so a return only meets the single holds of its own day.
    """
    holds = title_holds.filter(F.col("transcode") == F.lit(ACTIVE_HOLD_CODE)).select(
        "bid", "placed", "holdid", "pickupbranch", F.to_date("placed").alias("day"))
    by_day = Window.partitionBy("bid").orderBy("day")
    totals = holds.groupBy("bid", "day").agg(F.count(F.lit(1)).alias("n")).select(
        "bid", "day", F.lead("day").over(by_day).alias("next_day"), F.sum("n").over(by_day).alias("n"))
    returned = returns.withColumn("returned_day", F.to_date("returned_at"))
    earlier = returned.join(totals, "bid").filter(
        (F.col("day") < F.col("returned_day")) & (F.col("next_day").isNull() | (F.col("next_day") >= F.col("returned_day"))))
    same_day = returned.join(holds.withColumnRenamed("day", "returned_day"), ["bid", "returned_day"]).filter("placed <= returned_at")
    waiting = earlier.select("txid", "n").union(same_day.select("txid", F.lit(1).cast("long"))).groupBy("txid").agg(
        F.sum("n").alias("waiting"))
    first = holds.groupBy("bid").agg(F.min(F.struct("placed", "holdid", "pickupbranch")).alias("first"))
    return returns.join(waiting, "txid").join(first, "bid").select(
        "txid", "item", "bid", "returned_at", "returned_to", "waiting", "first.holdid", "first.pickupbranch")


def _write_alerts(returns: DataFrame, title_holds: DataFrame, output: str, batch_id: int) -> None:
    # The batch is read several times, and its state should be looked up once.
    returns = returns.persist()
    try:
        write_batch(wanted_returns(returns, title_holds), output, batch_id)
    finally:
        returns.unpersist()


def start_wanted_returns_stream(spark: SparkSession, source: str, data_dir: str, output: str, checkpoint: str,
                                glob: str | None = None, max_files_per_trigger: int | None = None,
                                available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream over the log files in ``source``, with the holds and copies in ``data_dir``.

    Progress lives in ``checkpoint``.  Each batch's alerts have a folder of their own in ``output``, which a repeated batch replaces.
    """
    tables = Tables(spark, data_dir)
    log = read_txlog_stream(spark, source, glob, max_files_per_trigger)
    writer = (
        returns_of_held_titles(log, tables.title_holds, tables.copies)
        .writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: _write_alerts(df, tables.title_holds, output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_wanted_returns(spark: SparkSession, output: str) -> DataFrame:
    """Every alert that the stream has written."""
    return read_batches(spark, output, ALERTS).drop("batch_id")


def stream_wanted_returns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the transaction extract in ``data_dir`` to its end and return the alerts."""
    folder = run_folder(spark, "stream_wanted_returns")
    output = os.path.join(folder, "alerts")
    start_wanted_returns_stream(spark, os.path.join(data_dir, "{txlog.parquet}"), data_dir, output,
                                os.path.join(folder, "checkpoint"), available_now=True).awaitTermination()
    return read_wanted_returns(spark, output)


STREAM_WANTED_RETURNS_SQL = f"""
WITH r AS (SELECT DISTINCT txid, item, systemtimestamp AS returned_at, envbranch AS returned_to FROM txlog
           WHERE transactiontype = 'CI' AND systemtimestamp IS NOT NULL)
SELECT r.txid, r.item, c.bid, r.returned_at, r.returned_to, COUNT(*) AS waiting,
  ARG_MIN(h.holdid, (h.placed, h.holdid)) AS holdid,
  LIST(h.pickupbranch ORDER BY h.placed, h.holdid)[1] AS pickupbranch
FROM r JOIN (SELECT item, bid FROM copies WHERE {HOLDABLE_SQL_PREDICATE}) c ON r.item = c.item
JOIN title_holds h ON h.bid = c.bid AND h.transcode = 'R*' AND h.placed <= r.returned_at
GROUP BY r.txid, r.item, c.bid, r.returned_at, r.returned_to
"""

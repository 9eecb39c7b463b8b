"""Hourly checkout traffic kept current from the transaction log as a stream.

The stream counts distinct patrons per one-hour window and branch.  Its state
holds one small entry for each patron seen at a branch in an hour, spread over all
tasks, so a busy branch never makes a large state value.  Only a patron's first visit in a window passes on;
every micro-batch writes how many there were in its own batch folder, and
readers add the batches up.

Rows may arrive late; a watermark of ``delay`` bounds the state, so rows more than
``delay`` behind the newest event seen may be dropped, and re-running the
batch report for that day repairs them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circlens import schemas
from circlens.config import CHECKOUT, TREND_EXCLUDED_BRANCHES
from circlens.functions.time import instant_to_ntz, ntz_to_instant
from circlens.sources.storage import run_folder
from circlens.streaming.sinks import read_batches, write_batch

TS = "systemtimestamp"
WINDOW_KEYS = ["window_start", "window_end", "branch"]


def first_visits(events: DataFrame, delay: str = "1 day",
                 excluded_branches: tuple[int, ...] = TREND_EXCLUDED_BRANCHES) -> DataFrame:
    """Streaming (or batch) rows ``w``, ``branch``, ``patronid``: each patron's first visit in an hour window."""
    rows = events.filter(
        (F.col("transactiontype") == F.lit(CHECKOUT))
        & F.col(TS).isNotNull()
        & F.col("envbranch").isNotNull()
        & ~F.col("envbranch").isin(*excluded_branches)
    ).select(ntz_to_instant(F.col(TS)).alias("event_time"), F.col("envbranch").alias("branch"), "patronid")
    if events.isStreaming:
        rows = rows.withWatermark("event_time", delay)
    # The window carries the watermark, so Spark forgets a window's patrons once it is closed.
    return rows.select(F.window("event_time", "1 hour").alias("w"), "branch", "patronid").dropDuplicates(["w", "branch", "patronid"])


def count_visits(visits: DataFrame) -> DataFrame:
    """Visits per window and branch; visits without a patron open a window but don't count."""
    return visits.groupBy("w", "branch").agg(F.count("patronid").alias("transactions")).select(
        instant_to_ntz(F.col("w.start")).alias("window_start"),
        instant_to_ntz(F.col("w.end")).alias("window_end"),
        "branch", "transactions",
    )


def hourly_patron_windows(events: DataFrame, excluded_branches: tuple[int, ...] = TREND_EXCLUDED_BRANCHES) -> DataFrame:
    """Distinct patrons per hour window and branch, of a log that is read at once."""
    return count_visits(first_visits(events, excluded_branches=excluded_branches))


def read_txlog_stream(spark: SparkSession, source: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The transaction log as a stream of Parquet files, read with the declared schema.

    Files are taken in arrival order; ``glob`` narrows a shared landing folder
    to the transaction files.
    """
    reader = spark.readStream.schema(schemas.TXLOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_circ_trends_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                             delay: str = "1 day", glob: str | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; progress lives in ``checkpoint``, each batch's new visits in ``output``."""
    visits = first_visits(read_txlog_stream(spark, source, glob, max_files_per_trigger), delay)
    writer = (
        visits.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: write_batch(count_visits(df), output, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _added_up(batches: DataFrame) -> DataFrame:
    return batches.groupBy(*WINDOW_KEYS).agg(F.sum("transactions").alias("transactions"))


def current_windows(spark: SparkSession, output: str, compacted: str | None = None) -> DataFrame:
    """The current count of every window.

    With ``compacted`` (written by :func:`compact_windows`), only batches newer
    than the compaction are read on top of it, so readers do not slow down
    as the stream runs; older batch folders can then be retired by the
    deployment's retention policy.
    """
    batches = read_batches(spark, output)
    if compacted is not None:
        base = spark.read.parquet(compacted)
        upto = base.agg(F.max("batch_id")).head()[0]
        if upto is not None:
            batches = base.unionByName(batches.filter(F.col("batch_id") > F.lit(upto)))
    return _added_up(batches).select("window_start", "window_end", "branch", "transactions")


def compact_windows(spark: SparkSession, output: str, compacted: str) -> int:
    """Write the current count of every window, tagged with the newest batch id, to ``compacted``.

    Returns that batch id.  The stream's own folders are left as they are.
    """
    batches = read_batches(spark, output)
    upto = batches.agg(F.max("batch_id")).head()[0]
    current = _added_up(batches.filter(F.col("batch_id") <= F.lit(upto)))
    current.withColumn("batch_id", F.lit(upto).cast("long")).write.mode("overwrite").parquet(compacted)
    return int(upto)


def stream_circ_trends_query(spark: SparkSession, data_dir: str, delay: str = "1 day") -> DataFrame:
    """Run the stream over the transaction extract in ``data_dir`` to completion and return its windows."""
    # Braces make the path a pattern, which Spark reads whether it is a file or a folder of files.
    folder = run_folder(spark, "stream_circ_trends")
    query = start_circ_trends_stream(
        spark, os.path.join(data_dir, "{txlog.parquet}"), os.path.join(folder, "windows"), os.path.join(folder, "checkpoint"),
        delay=delay, available_now=True,
    )
    query.awaitTermination()
    return current_windows(spark, os.path.join(folder, "windows"))


STREAM_CIRC_TRENDS_SQL = """
SELECT date_trunc('hour', systemtimestamp) AS window_start,
  date_trunc('hour', systemtimestamp) + INTERVAL 1 HOUR AS window_end,
  envbranch AS branch, COUNT(DISTINCT patronid) AS transactions
FROM txlog
WHERE transactiontype = 'CH' AND systemtimestamp IS NOT NULL
  AND envbranch IS NOT NULL AND envbranch NOT IN (42, 2, 11, 13, 14)
GROUP BY 1, 2, 3
"""

"""Log-monitor checks applied to each monitoring message as it arrives.

Repeated deliveries are dropped by the stream itself: a ``dropDuplicates``
on ``message_id`` keeps the ids seen so far in the checkpointed state
store, so a repeat is dropped whenever it arrives, also after a restart.
The state grows with the number of distinct monitoring messages, which is
small (a few runs a day).  Each micro-batch's alerts go to their own batch
folder with overwrite, so a batch Spark re-executes after a failure
replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from circlens import schemas
from circlens.config import LogRules
from circlens.plans.monitoring import message_alerts
from circlens.sources.storage import run_folder
from circlens.streaming.sinks import write_batch

RULES = LogRules()


def read_mail_stream(spark: SparkSession, source: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Mailbox export files as a stream, read with the declared schema."""
    reader = spark.readStream.schema(schemas.MAIL_LOG)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def monitoring_messages(messages: DataFrame, rules: LogRules = RULES) -> DataFrame:
    """Messages under the monitoring label, each ``message_id`` once (stateful on a stream)."""
    return messages.filter(F.col("label") == F.lit(rules.label)).dropDuplicates(["message_id"])


def publish_alerts(messages: DataFrame, output: str, batch_id: int, rules: LogRules = RULES) -> None:
    """Check one micro-batch of new messages and write its alerts to the batch's folder."""
    write_batch(message_alerts(messages, rules).select("message_id", "thread_id", "label"), output, batch_id)


def start_log_alert_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           glob: str | None = None, max_files_per_trigger: int | None = None,
                           available_now: bool = False, processing_time: str | None = None,
                           rules: LogRules = RULES) -> StreamingQuery:
    """Start the alert stream; progress lives in ``checkpoint``, alerts in ``output``."""
    messages = monitoring_messages(read_mail_stream(spark, source, glob, max_files_per_trigger), rules)
    writer = (
        messages.writeStream.outputMode("append")
        .foreachBatch(lambda df, batch_id: publish_alerts(df, output, batch_id, rules))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts the stream has published."""
    return spark.read.parquet(output).select("message_id", "thread_id", "label")


def stream_log_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert stream over the mailbox export in ``data_dir`` to completion."""
    # Braces make the path a pattern, which Spark reads whether it is a file or a folder of files.
    folder = run_folder(spark, "stream_log_alerts")
    query = start_log_alert_stream(
        spark, os.path.join(data_dir, "{mail_log.parquet}"), os.path.join(folder, "alerts"), os.path.join(folder, "checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return read_alerts(spark, os.path.join(folder, "alerts"))

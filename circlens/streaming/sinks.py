"""Restart-safe micro-batch sinks for the streaming jobs.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite
semantics, so a batch that Spark re-executes after a failure replaces its
own partial output instead of adding to it.  Readers resolve the final state
from the batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into ``path/batch_id=<batch_id>``, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Every batch folder under ``path``, with its ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)

"""Readers for the reporting extracts.

Each extract is one Parquet dataset per view (a file or a folder of files) in
a data folder.  Reads always use the declared schema in ``circlens.schemas``;
Catalyst then prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_clean_txlog(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The ingested transaction table, optionally limited to ``[start, end)`` event dates.

    The date bounds prune ``event_date`` partitions, so a daily report reads
    one folder instead of the whole log.  ``txid`` carries a metadata mark
    saying it is already unique, which lets the reports skip their
    de-duplication shuffle.
    """
    df = spark.read.schema(schemas.CLEAN_TXLOG).parquet(path)
    if start is not None:
        df = df.filter(F.col("event_date") >= F.lit(str(start)[:10]).cast("date"))
    if end is not None:
        df = df.filter(F.col("event_date") < F.lit(str(end)[:10]).cast("date"))
    return df.withColumn("txid", F.col("txid").alias("txid", metadata={schemas.UNIQUE_KEY: True}))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).copies`` reads ``copies.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

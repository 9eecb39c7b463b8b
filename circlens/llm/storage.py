"""Intermediate tables and files of the corpus jobs, in a folder that every executor shares."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``.

    It lies in ``spark.checkpoint.dir``, or, where that is unset, in Spark's
    warehouse folder; both are shared by all executors on a cluster.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then read the table instead of repeating the work behind it,
    also after an executor is lost.
    """
    path = scratch_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def release_memory() -> None:
    """Give memory that Arrow has freed back to the system.

    Python workers live on between tasks, and would keep the room of their largest batches.
    """
    pa.default_memory_pool().release_unused()

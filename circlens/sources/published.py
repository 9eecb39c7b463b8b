"""Numbered writes of a table that readers see whole or not at all.

Each attempt writes its rows to a folder of its own.  A small record then
gives the attempt the next free number and makes it count; file systems let only one
writer create a file, so two runs at once get two numbers.  An attempt that fails, at any point, has no
record: readers never see it, and the run can simply be repeated.
"""

from __future__ import annotations

import json
import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "series string, number int, attempt string"


def _records_path(path: str) -> str:
    return f"{path.rstrip('/')}_runs"


def records(spark: SparkSession, path: str) -> DataFrame:
    """``series``, ``number`` and ``attempt`` of every published write of the table at ``path``."""
    try:
        return spark.read.schema(RECORD).json(_records_path(path)).filter("attempt is not null")
    except AnalysisException:  # nothing was published yet
        return spark.createDataFrame([], RECORD)


def attempt_path(path: str, attempt: str) -> str:
    """Where the rows of an attempt are."""
    return f"{path.rstrip('/')}/attempt={attempt}"


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with ``text`` unless it exists; tells whether it did."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getUri().getScheme() == "file":
        # Hadoop looks for a local file before it creates one, so two writers could both succeed.
        local = target.toUri().getPath()
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            with open(local, "x") as file:
                file.write(text)
        except FileExistsError:
            return False
        return True
    try:
        stream = files.create(target, False)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    stream.write(bytearray(text.encode()))
    stream.close()
    return True


def publish(df: DataFrame, path: str, series: str = "version") -> int:
    """Write ``df`` and publish it under the next number of ``series``, from 1 on; returns the number."""
    spark = df.sparkSession
    attempt = f"run-{uuid.uuid4().hex}"
    # A plain write leaves a file with the columns even if there are no rows.
    df.write.parquet(attempt_path(path, attempt))
    last = records(spark, path).filter(F.col("series") == series).agg(F.max("number")).first()[0]
    number = (last or 0) + 1
    while not create_once(spark, f"{_records_path(path)}/{series}-{number:08d}.json",
                       json.dumps({"series": series, "number": number, "attempt": attempt})):
        number += 1
    return number


def read_latest(spark: SparkSession, path: str, series: str = "version") -> DataFrame | None:
    """The rows published last in ``series``, or None before the first time."""
    last = records(spark, path).filter(F.col("series") == series).agg(F.max_by("attempt", "number")).first()[0]
    return None if last is None else spark.read.parquet(attempt_path(path, last))


def read_all_latest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows published last in each series, together; ``schema`` is that of the table."""
    last = records(spark, path).groupBy("series").agg(F.max_by("attempt", "number").alias("attempt"))
    paths = [attempt_path(path, row["attempt"]) for row in last.orderBy("series").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

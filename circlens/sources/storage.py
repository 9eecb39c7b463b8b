"""Where jobs keep state: checkpoints, snapshots and scratch tables.

On a cluster every executor must see the same folder, so the library never
invents a machine-local path.  It uses the folder the session names in
``spark.checkpoint.dir``; a caller without one must set it first.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "circlens", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so a lost executor does not replay its lineage.

    Uses ``DataFrame.checkpoint``, which writes to the shared checkpoint folder.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return df.checkpoint(eager=True)

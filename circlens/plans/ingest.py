"""Loading raw extracts into clean, typed tables.

* ``ingest_txlog`` cleans the transaction extract, quarantines bad rows,
  and merges by ``txid`` into a date-partitioned table, so reruns and
  repeated deliveries add nothing;
* ``normalize_copies`` gives the copy extract one notion of "absent";
* ``snapshot_views`` copies reporting views into typed Parquet tables,
  reading database views in parallel ranges (see ``sources.jdbc``).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens import schemas
from circlens.config import TRANSACTION_TYPES
from circlens.functions.text import blank_to_null, trimmed_or_null
from circlens.operators.rows import once_per_key
from circlens.sources.jdbc import read_view
from circlens.sources.storage import cut_lineage, run_folder
from circlens.sources.tables import Tables, read_table

TS = "systemtimestamp"


def _bad_reason() -> Column:
    return F.when(F.col(TS).isNull(), F.lit("missing time")).when(
        ~F.coalesce(F.col("transactiontype").isin(*TRANSACTION_TYPES), F.lit(False)), F.lit("unknown type")
    )


def clean_transactions(txlog: DataFrame) -> DataFrame:
    """Good rows, once per ``txid``, with trimmed codes and an ``event_date``."""
    good = txlog.filter(_bad_reason().isNull())
    good = once_per_key(good, "txid")
    return good.select(
        "txid",
        trimmed_or_null(F.col("item")).alias("item"),
        trimmed_or_null(F.col("patronid")).alias("patronid"),
        "transactiontype", TS, "envbranch",
        F.upper(trimmed_or_null(F.col("envcode"))).alias("envcode"),
        F.to_date(TS).alias("event_date"),
    )


CLEAN_TRANSACTIONS_SQL = """
SELECT DISTINCT txid, NULLIF(regexp_replace(item, '^\\s+|\\s+$', '', 'g'), '') AS item, NULLIF(regexp_replace(patronid, '^\\s+|\\s+$', '', 'g'), '') AS patronid, transactiontype,
  systemtimestamp, envbranch, upper(NULLIF(regexp_replace(envcode, '^\\s+|\\s+$', '', 'g'), '')) AS envcode, CAST(systemtimestamp AS DATE) AS event_date
FROM txlog
WHERE systemtimestamp IS NOT NULL AND transactiontype IN ('CH', 'RN', 'CI', 'DC', 'DN', 'DS', 'FP', 'HP')
"""


def quarantined_transactions(txlog: DataFrame) -> DataFrame:
    """Bad rows, once per ``txid``, with the reason they were rejected."""
    bad = txlog.withColumn("reason", _bad_reason()).filter(F.col("reason").isNotNull())
    return once_per_key(bad, "txid")


def _read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def merge_transactions(clean: DataFrame, table: str) -> None:
    """Append rows whose ``txid`` is not yet in ``table``, partitioned by ``event_date``.

    Only the date partitions the batch touches are read back (partition
    pruning on ``event_date``), and the anti-join shuffles on ``txid``.  The
    batch is checkpointed to the shared checkpoint folder first, so the
    extract is cleaned once and a lost executor does not replay the source.
    A day with very many rows is written by several tasks.
    """
    spark = clean.sparkSession
    batch = cut_lineage(clean)
    existing = _read_or_none(spark, table, schemas.CLEAN_TXLOG)
    if existing is not None:
        # One value for each day in the batch.
        days = [row["event_date"] for row in batch.select("event_date").distinct().collect()]
        touched = existing.filter(F.col("event_date").isin(days)).select("txid")
        batch = batch.join(touched, "txid", "left_anti")
    batch.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(table)


def run_ingest_txlog(spark: SparkSession, extract_path: str, table: str, quarantine: str) -> None:
    """Load one transaction extract (read with the declared schema) into the clean table."""
    raw = spark.read.schema(schemas.TXLOG).parquet(extract_path)
    merge_transactions(clean_transactions(raw), table)
    bad = quarantined_transactions(raw)
    old = _read_or_none(spark, quarantine, bad.schema)
    if old is not None:
        bad = bad.join(old.select("txid"), "txid", "left_anti")
    bad.write.mode("append").parquet(quarantine)


def normalize_copies(copies: DataFrame) -> DataFrame:
    """Copies with ``''`` turned into NULL in every string column; all else unchanged."""
    cols = [
        blank_to_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else F.col(f.name)
        for f in schemas.COPIES.fields
    ]
    return copies.select(*cols)


NORMALIZE_COPIES_SQL = """
SELECT NULLIF(item, '') AS item, bid, NULLIF(status, '') AS status, NULLIF(cn, '') AS cn, branch, owningbranch,
  location, media, price, circhistory, cumulativehistory, inhousecirc, creationdate, statusdate, editdate
FROM copies
"""


def run_normalize_copies(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Read the copy extract with its declared schema and write the typed table."""
    normalize_copies(read_table(spark, data_dir, "copies")).write.mode("overwrite").parquet(out_path)


# Views copied by the snapshot job: name -> column to split parallel reads on.
SNAPSHOT_VIEWS: dict[str, str | None] = {"copies": "bid", "txlog": "txid", "bibs": "bid"}


def snapshot_views(spark: SparkSession, read: Callable[[str, str | None], DataFrame], out_dir: str,
                   views: dict[str, str | None] = SNAPSHOT_VIEWS) -> DataFrame:
    """Copy each view into a typed Parquet table under ``out_dir``.

    ``read(name, split)`` returns the view as a DataFrame, read in parallel ranges of the column ``split`` if
    there is one: ``sources.jdbc.read_view`` for a database, or a Parquet reader for extracts.  Returns one row per
    view with the number of rows written, counted by Spark from the output.
    """
    counts = []
    for name, split in views.items():
        path = os.path.join(out_dir, name)
        read(name, split).write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.schema(schemas.TABLES[name]).parquet(path)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("view"), "rows", F.lit(path).alias("path"))
        )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def run_database_snapshot(spark: SparkSession, url: str, out_dir: str, views: dict[str, str | None] = SNAPSHOT_VIEWS,
                          names: dict[str, str] | None = None, properties: dict | None = None, num_partitions: int = 64,
                          ts_decoder: Callable[[Column], Column] | None = None) -> DataFrame:
    """Copy the reporting views of the database at ``url`` into typed Parquet tables under ``out_dir``.

    ``names`` gives a view's name in the database where it differs from the extract's; ``properties``
    are those of the JDBC connection (driver, user, ...).  Returns the rows and path of each table.
    """

    def read(name: str, split: str | None) -> DataFrame:
        return read_view(spark, url, (names or {}).get(name, name), schemas.TABLES[name], split, num_partitions,
                         properties=properties, ts_decoder=ts_decoder)

    return snapshot_views(spark, read, out_dir, views)


def reporting_view_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the views from the Parquet extracts in ``data_dir`` into a fresh run folder."""
    t = Tables(spark, data_dir)
    return snapshot_views(spark, lambda name, split: getattr(t, name), run_folder(spark, "view_snapshot"))


def ingest_txlog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ingest_txlog`` over the extracts in ``data_dir``, with default parameters."""
    return clean_transactions(Tables(spark, data_dir).txlog)


def normalize_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``normalize_copies`` over the extracts in ``data_dir``, with default parameters."""
    return normalize_copies(Tables(spark, data_dir).copies)

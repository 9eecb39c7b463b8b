"""Extracts kept in buckets of a join key, so that reports on this key needn't shuffle them.

``keep_bucketed`` writes them once after each extract.  ``BucketedTables`` then stands in for ``Tables``:
aggregates and joins on the key read each bucket where it lies.  All tables of one key have the same number of buckets.
A bucket is read by one task, so choose enough of them for the largest table, and prefer the plain extracts where
one key value has a large share of all rows.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from circlens import schemas
from circlens.sources.tables import Tables, read_table

#: Tables that reports join on each key.
TABLES_BY_KEY = {"bid": ("bibs", "copies", "title_holds", "order_lines"), "item": ("copies", "copy_holds", "txlog")}
BUCKETS = 512


def _folder(path: str, name: str, key: str) -> str:
    return f"{path.rstrip('/')}/by_{key}/{name}"


class BucketedTables(Tables):
    """Lazy accessor of tables in buckets of ``key``; any session can open them, with or without a metastore."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = BUCKETS):
        super().__init__(spark, path)
        self.key, self.buckets = key, buckets

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES_BY_KEY[self.key]:
            raise AttributeError(name)
        return self.spark.table(self.register(name))

    def register(self, name: str) -> str:
        """Make the table known to the session's catalogue; returns its name there."""
        folder = _folder(self.data_dir, name, self.key)
        # The name tells folders and numbers of buckets apart.
        entry = f"{name}_by_{self.key}_{self.buckets}_{zlib.crc32(folder.encode()):08x}"
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schemas.TABLES[name].fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {entry} ({columns}) USING parquet CLUSTERED BY ({self.key}) "
                       f"SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{folder}'")
        return entry


def keep_bucketed(spark: SparkSession, data_dir: str, path: str, key: str, buckets: int = BUCKETS) -> BucketedTables:
    """Write the extracts that reports join on ``key`` below ``path``, replacing those of an earlier run."""
    tables = BucketedTables(spark, path, key, buckets)
    for name in TABLES_BY_KEY[key]:
        # One file for each bucket, which Spark can then read in order.
        read_table(spark, data_dir, name).repartition(buckets, key).write.insertInto(tables.register(name), overwrite=True)
    return tables

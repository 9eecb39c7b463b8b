"""Code dimensions: status, branch, location, media, format and vendor lookups.

All code kinds share one small table, ``codes``.  The lookups are
plain joins and Spark's planner decides: it broadcasts a side only when its
size from the file statistics is under ``spark.sql.autoBroadcastJoinThreshold``
(and adaptive execution re-checks the real size at run time), otherwise it
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CodeTables:
    """Typed lookups carved out of the ``codes`` table."""

    def __init__(self, codes: DataFrame):
        self.codes = codes

    def kind(self, kind: str) -> DataFrame:
        return self.codes.filter(F.col("kind") == F.lit(kind))

    def statuses(self) -> DataFrame:
        """status code -> status_name."""
        return self.kind("status").select(F.col("code").alias("status"), F.col("name").alias("status_name"))

    def numbered(self, kind: str, key: str, **cols: str) -> DataFrame:
        """``number`` as ``key`` plus renamed columns, for number-keyed kinds."""
        df = self.kind(kind).filter(F.col("number").isNotNull())
        return df.select(F.col("number").alias(key), *[F.col(src).alias(dst) for dst, src in cols.items()])

    def branches(self, key: str = "branch", **cols: str) -> DataFrame:
        return self.numbered("branch", key, **cols)

    def locations(self, key: str = "location", **cols: str) -> DataFrame:
        return self.numbered("location", key, **cols)

    def media(self, key: str = "media", **cols: str) -> DataFrame:
        return self.numbered("media", key, **cols)

    def formats(self, key: str = "format", name: str = "format_name") -> DataFrame:
        return self.numbered("format", key, **{name: "name"})

    def vendors(self) -> DataFrame:
        """Registered vendor codes."""
        return self.kind("vendor").filter(F.col("code").isNotNull()).select(F.col("code").alias("vendorcode")).distinct()

    def sender_codes(self) -> DataFrame:
        """Two-letter branch abbreviation -> branch code."""
        df = self.kind("branch").filter(F.col("abbrev").isNotNull())
        return df.select(F.col("abbrev").alias("envcode"), F.col("code").alias("transit_from"))

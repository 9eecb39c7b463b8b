"""Parallel reads of reporting views from the operational database.

A view is read in ranges of a numeric column, one JDBC connection per range,
instead of through one cursor.  The ranges are cut at quantiles of a sample of the column, so they hold
about equally many rows even if the numbers have large gaps or repeat.
The result is cast to the declared schema so a snapshot written from it matches the Parquet extracts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType


#: Every so many values of a split column are sampled; a prime, so that regular steps in the values don't matter.
SAMPLED = 997


def range_predicates(column: str, cuts: list[int]) -> list[str]:
    """Conditions of which every row, also one without a value, meets exactly one."""
    cuts = sorted(set(cuts))
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def read_view(spark: SparkSession, url: str, view: str, schema: StructType, partition_column: str | None = None,
              num_partitions: int = 64, fetchsize: int = 10_000, properties: dict | None = None,
              ts_decoder: Callable[[Column], Column] | None = None) -> DataFrame:
    """Read ``view`` over JDBC, split into ranges of the integer ``partition_column`` when given.

    The sample that finds the ranges is a query for one column, filtered by the database.
    """
    props = {"fetchsize": str(fetchsize), **(properties or {})}
    if partition_column is None:
        return conform(spark.read.jdbc(url, view, properties=props), schema, ts_decoder)
    sample = spark.read.jdbc(
        url, f"(SELECT {partition_column} AS k FROM {view} WHERE MOD({partition_column}, {SAMPLED}) = 0) s", properties=props)
    shares = [part / num_partitions for part in range(1, num_partitions)]
    cuts = sample.agg(F.percentile_approx(F.col(sample.columns[0]).cast("long"), shares)).head()[0] if shares else []
    df = spark.read.jdbc(url, view, predicates=range_predicates(partition_column, cuts or []), properties=props)
    return conform(df, schema, ts_decoder)


def conform(df: DataFrame, schema: StructType, ts_decoder: Callable[[Column], Column] | None = None,
            blanks_to_null: bool = True) -> DataFrame:
    """Type a raw view to the declared schema.

    Columns are matched by name ignoring case and returned in declared
    order; missing ones are NULL.  Text that does not parse becomes NULL
    (``try_cast``) instead of failing the job, ``''`` becomes NULL when
    ``blanks_to_null``, and timestamp columns go through ``ts_decoder`` when
    the source stores times in its own encoding (default: a plain cast).
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(src)
        if blanks_to_null and isinstance(df.schema[src].dataType, StringType):
            col = F.when(col != F.lit(""), col)
        if isinstance(field.dataType, (TimestampNTZType, TimestampType)) and ts_decoder is not None:
            col = ts_decoder(col)
        cols.append(col.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)

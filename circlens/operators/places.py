"""Places and running sums in a global or grouped order, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlens.sources.storage import cut_lineage


def with_places(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "place",
                sums: dict[str, str] | None = None) -> DataFrame:
    """``df`` with each row's place 1, 2, ... among those with equal ``keys``, in ``order``, which must leave no ties.

    ``sums`` maps new columns to the columns that they add up as far as this row.  Rows are cut into even ranges, so a group with
    a large share of them spans several tasks; what lies in a group's earlier ranges is one small row for each.
    The ranges are written down first, as a repeated task could otherwise cut them elsewhere.
    """
    keys, sums = list(keys), sums or {}
    ranges = cut_lineage(df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("_range", *keys).orderBy(*order)
    totals = ranges.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    before = totals.select(
        F.col("_range").alias("_at"), *[F.col(key).alias(f"_of_{key}") for key in keys], F.sum("_rows").over(earlier).alias("_rows"),
        *[F.sum(f"_{n}").over(earlier).alias(f"_{n}") for n in sums]).filter("_rows is not null")
    same = F.col("_range") == F.col("_at")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    placed = ranges.withColumns({
        name: F.row_number().over(so_far).cast("long"),
        **{n: F.sum(c).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for n, c in sums.items()}})
    joined = placed.join(before, same, "left")
    return joined.select(
        *df.columns, (F.col(name) + F.coalesce("_rows", F.lit(0))).alias(name),
        *[(F.col(n) + F.coalesce(f"_{n}", F.lit(0))).alias(n) for n in sums])

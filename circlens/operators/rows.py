"""Row-level operators: de-duplication, latest-per-key, optional filters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlens.functions.time import ts_lit
from circlens.schemas import UNIQUE_KEY


def once_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key, for extracts where rows sharing a key are identical copies.

    Because the copies are identical, a ``distinct`` over the selected
    columns does it: one shuffle, planned as a hash aggregate (a
    ``dropDuplicates`` on the key alone keeps the first of each string
    column and falls back to a sort).  Select only the needed columns before
    calling it so the shuffle carries as little as possible.  A key column
    marked unique in its metadata (the ingested transaction table) needs no
    shuffle at all.
    """
    if len(keys) == 1 and keys[0] in df.columns and df.schema[keys[0]].metadata.get(UNIQUE_KEY):
        return df
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Distinct rows at each key's latest ``ts``, ties included; NULL times are dropped.

    Spark keeps only each task's top-ranked rows before the shuffle, so a key
    with a very large share of the rows arrives as a few candidates.
    """
    newest = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(ts).desc()))
    return df.filter(F.col(ts).isNotNull()).withColumn("_rank", newest).filter("_rank = 1").drop("_rank").distinct()


def code_list_filter(df: DataFrame, lists: Mapping[str, Sequence | None]) -> DataFrame:
    """Keep rows whose column is in its list; absent or empty lists apply no filter.

    Lists are ANDed.  A NULL value fails any non-empty list.
    """
    cond: Column | None = None
    for col, values in lists.items():
        if not values:
            continue
        term = F.coalesce(F.col(col).isin(*list(values)), F.lit(False))
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


Bound = dt.datetime | dt.date | str | None


def date_range_filter(df: DataFrame, ranges: Mapping[str, tuple[Bound, Bound]]) -> DataFrame:
    """Half-open ``[lower, upper)`` bounds per timestamp column; ``None`` skips a bound.

    Plain comparisons against literals, so Parquet filter pushdown and
    partition pruning apply.  A NULL value fails any bound on its column.
    """
    cond: Column | None = None
    for col, (lower, upper) in ranges.items():
        terms = []
        if lower is not None:
            terms.append(F.col(col) >= ts_lit(lower))
        if upper is not None:
            terms.append(F.col(col) < ts_lit(upper))
        for term in terms:
            cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def number_rows(df: DataFrame, split_cols: Sequence[str], name: str = "row_no") -> DataFrame:
    """Number rows 1, 2, ... in input order without a single-task sort.

    ``split_cols`` identify an input split in order (for files: path, then
    block start, from the scan's ``_metadata``).  Each split is numbered
    locally by its increasing row id; split offsets come from a running sum
    over the per-split counts (one row per split), so no task ever holds
    more than one split.  The offsets grow with the number of splits, so
    their join is left to Spark's size-based planning rather than forced
    to a broadcast.
    """
    cols = list(split_cols)
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    counts = pos.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*cols).orderBy("_pos"))
    return (
        pos.join(offsets, cols)
        .withColumn(name, (F.col("_offset") + local).cast("bigint"))
        .drop("_pos", "_offset", *cols)
    )

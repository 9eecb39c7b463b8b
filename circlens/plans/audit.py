"""Audit of the links between the extracts: keys that are absent or lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.operators.rows import once_per_key
from circlens.sources.tables import Tables

#: For each table, its linking columns and what they refer to: a table's key, or numbers or codes of a kind in ``codes``.
LINKS: dict[str, dict[str, str]] = {
    "copies": {"bid": "bibs.bid", "branch": "branch number", "owningbranch": "branch number", "location": "location number",
               "media": "media number", "status": "status code"},
    "title_holds": {"bid": "bibs.bid", "patronid": "patrons.patronid", "pickupbranch": "branch number"},
    "order_lines": {"bid": "bibs.bid", "vendorcode": "vendor code", "destination": "branch code"},
    "txlog": {"item": "copies.item", "patronid": "patrons.patronid", "envbranch": "branch number"},
    "copy_holds": {"item": "copies.item", "patronid": "patrons.patronid"},
    "notices": {"item": "copies.item", "patronid": "patrons.patronid", "noticebranch": "branch number",
                "holdingbranch": "branch number", "location": "location number", "media": "media number"},
    "bibs": {"format": "format number"},
}


def _values(rows: DataFrame, table: str) -> DataFrame:
    """(link, target, value, n): how often each value occurs in each linking column of a table."""
    links = F.array(*[
        F.struct(F.lit(f"{table}.{column}").alias("link"), F.lit(target).alias("target"),
                 F.col(column).cast("string").alias("value"))
        for column, target in LINKS[table].items()])
    return rows.select(F.explode(links).alias("x")).groupBy("x.link", "x.target", "x.value").agg(F.count(F.lit(1)).alias("n"))


def unmatched_keys_audit(t: Tables) -> DataFrame:
    """Per link between the extracts: rows whose key is absent, and rows whose key isn't known where it should be.

    Each table is read once for all its links.  Values are counted before they are looked up, so a value
    that fills a third of a table is one row by then.
    """
    tables = {name: getattr(t, name).select(*columns) for name, columns in LINKS.items() if name != "txlog"}
    tables["txlog"] = once_per_key(t.txlog.select("txid", *LINKS["txlog"]), "txid")
    values = reduce(DataFrame.unionByName, [_values(rows, name) for name, rows in tables.items()])
    keys = [getattr(t, table).select(F.lit(f"{table}.{key}").alias("target"), F.col(key).cast("string").alias("value"))
            for table, key in (("bibs", "bid"), ("copies", "item"), ("patrons", "patronid"))]
    keys += [t.codes.select(F.concat("kind", F.lit(f" {name}")).alias("target"), F.col(name).cast("string").alias("value"))
             for name in ("number", "code")]
    known = reduce(DataFrame.unionByName, keys).filter(F.col("value").isNotNull()).distinct().withColumn("known", F.lit(True))
    absent = F.col("value").isNull() | (F.col("value") == "")
    unknown = ~absent & F.col("known").isNull()
    found = values.join(known, ["target", "value"], "left").groupBy("link").agg(
        F.sum("n").alias("rows"), F.sum(F.when(absent, F.col("n"))).alias("absent"),
        F.sum(F.when(unknown, F.col("n"))).alias("unknown"), F.count_if(unknown).alias("unknown_values"))
    names = F.array(*[F.lit(f"{table}.{column}") for table, columns in LINKS.items() for column in columns])
    every = t.spark.range(1).select(F.explode(names).alias("link"))
    return every.join(found, "link", "left").na.fill(0)


def _link_sql(table: str, column: str, target: str) -> str:
    name, _, what = target.partition(" ")
    keys = f"SELECT {what} AS k FROM codes WHERE kind = '{name}'" if what else "SELECT {1} AS k FROM {0}".format(*target.split("."))
    source = "(SELECT DISTINCT txid, item, patronid, envbranch FROM txlog)" if table == "txlog" else table
    absent = f"({column} IS NULL OR CAST({column} AS VARCHAR) = '')"
    unknown = f"NOT {absent} AND {column} NOT IN (SELECT k FROM ({keys}) WHERE k IS NOT NULL)"
    return (f"SELECT '{table}.{column}' AS link, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {absent}) AS absent, "
            f"COUNT(*) FILTER (WHERE {unknown}) AS unknown, COUNT(DISTINCT {column}) FILTER (WHERE {unknown}) AS unknown_values "
            f"FROM {source}")


UNMATCHED_KEYS_AUDIT_SQL = "\nUNION ALL ".join(
    _link_sql(table, column, target) for table, columns in LINKS.items() for column, target in columns.items())


def unmatched_keys_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``unmatched_keys_audit`` over the extracts in ``data_dir``."""
    return unmatched_keys_audit(Tables(spark, data_dir))

"""Parallel reads of database views, checked with a stand-in for Spark's JDBC source (no database here)."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrameReader

from circlens import cli, schemas
from circlens.sources.jdbc import range_predicates, read_view


class _Reader:
    """Stands in for ``spark.read``: answers JDBC reads from made-up views and records them."""

    def __init__(self, spark, views):
        self.spark, self.views, self.calls = spark, views, []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append({"url": url, "table": table, "props": properties, "ranges": predicates})
        if table.startswith("("):
            table, condition = table.removeprefix("(SELECT ").removesuffix(") s").split(" FROM ")[1].split(" WHERE ")
            key = condition.split("(")[1].split(",")[0]
            return self.views[table].filter(condition).selectExpr(f"{key} AS K")
        rows = self.views[table]
        self.calls[-1]["rows"] = [rows.filter(part).count() for part in predicates or []]
        return rows


class _Session:
    def __init__(self, reader):
        self.read = reader


def _views(spark, keys):
    # Made-up database rows for the test.
    return {"txlog_v": keys.selectExpr("id AS TXID", "if(id % 2 = 0, 'I1', '') AS ITEM", "'CH' AS TRANSACTIONTYPE",
                                       "if(id % 3 = 0, 'x', '3') AS ENVBRANCH")}


def test_ranges_are_balanced_across_a_gap(spark):
    keys = spark.range(0, 60_000).union(spark.range(10**12, 10**12 + 40_000)).union(spark.sql("SELECT cast(NULL AS bigint)"))
    reader = _Reader(spark, _views(spark, keys))
    df = read_view(_Session(reader), "jdbc:example://reports", "txlog_v", schemas.TXLOG, "txid", num_partitions=10, fetchsize=5000)
    assert df.schema == schemas.TXLOG and df.count() == 100_001
    assert df.filter("item = ''").count() == 0 and df.filter("envbranch = 3").count() > 0
    read = reader.calls[-1]
    assert sum(read["rows"]) == 100_001 and len(read["rows"]) == 10 and max(read["rows"]) < 12_500
    assert read["props"]["fetchsize"] == "5000"


def test_small_and_empty_views_are_read_whole(spark):
    for n in (0, 5):
        reader = _Reader(spark, _views(spark, spark.range(1, 1 + n)))
        df = read_view(_Session(reader), "jdbc:example://reports", "txlog_v", schemas.TXLOG, partition_column="txid")
        assert df.count() == n and reader.calls[-1]["ranges"] == ["1 = 1"]


def test_every_row_is_in_one_range(spark):
    keys = spark.sql("SELECT explode(array(-5, 0, 1, 7, 7, 9, NULL)) AS k")
    for cuts in ([], [0], [7, 7, 7], [1, 7, 100]):
        assert sum(keys.filter(part).count() for part in range_predicates("k", cuts)) == 7


def test_snapshot_job_reads_each_view_with_its_schema_and_split(spark, scratch, sf0001, monkeypatch):
    source = {"reports.items": "copies", "txlog": "txlog", "bibs": "bibs"}
    reader = _Reader(spark, {view: spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")) for view, table in source.items()})
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda self, *args, **options: reader.jdbc(*args, **options))
    connection = os.path.join(scratch, "connection.json")
    with open(connection, "w") as file:
        json.dump({"driver": "org.example.Driver"}, file)
    cli.run(spark, cli.build_parser().parse_args([
        "snapshot-views", "--url", "jdbc:example://reports", "--out", f"{scratch}/views", "--connection", connection,
        "--view", "copies=reports.items", "--ranges", "4"]))
    for view, table in source.items():
        written = spark.read.parquet(f"{scratch}/views/{table}")
        assert written.schema == schemas.TABLES[table] and written.count() == reader.views[view].count()
    assert all(call["props"]["driver"] == "org.example.Driver" for call in reader.calls)
    assert all(sum(call["rows"]) == reader.views[call["table"]].count() for call in reader.calls if call["ranges"])

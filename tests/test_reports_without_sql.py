"""Reports without a fixed row set, checked against the reports they are built from."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from circlens.config import WeedingParams
from circlens.plans import circulation, collection, holds, ingest
from circlens.sources.tables import Tables, read_table
from helpers import spark_rows


def test_collection_check_agrees_with_its_parts(spark, sf001):
    report = collection.collection_check_query(spark, sf001)
    rows = {r["item"]: r for r in report.collect()}
    # Same copies as the enriched list restricted to ordinary titles (unknown codes drop a copy).
    bibs = read_table(spark, sf001, "bibs")
    ordinary = bibs.filter((F.col("bibtype") == 0) & (F.col("acqtype") == 0)).select("bid")
    enriched = {r["item"]: r for r in collection.enrich_copies_query(spark, sf001).join(ordinary, "bid").collect()}
    assert set(rows) == set(enriched)
    flags = {r["item"]: r["flag"] for r in collection.weeding_flags_query(spark, sf001).collect()}
    last = {r["item"]: r["last_activity"] for r in circulation.last_checkout_per_copy_query(spark, sf001).collect()}
    for item, row in rows.items():
        e = enriched[item]
        assert (row["status"], row["branch"], row["location"]) == (e["status_name"], e["branch"], e["location"])
        assert row["flag"] == flags[item]
        assert row["last_circ"] == last[item]


def test_collection_check_filters_narrow_the_list(spark, sf001):
    everything = collection.collection_check_query(spark, sf001)
    narrowed = collection.collection_check_query(
        spark, sf001, code_lists={"status": ["S", "C"], "branch": [1, 3, 5]},
        dates={"creationdate": (dt.datetime(2010, 1, 1), None)}, weeding=WeedingParams(idle_months=12),
    )
    kept = {r["item"] for r in narrowed.collect()}
    assert kept and kept < {r["item"] for r in everything.collect()}
    copies = {r["item"]: r for r in read_table(spark, sf001, "copies").collect()}
    for item in kept:
        c = copies[item]
        assert c["status"] in ("S", "C") and c["branch"] in (1, 3, 5)
        assert c["creationdate"] >= dt.datetime(2010, 1, 1)
        assert (dt.datetime(2024, 7, 1) - c["statusdate"]).total_seconds() / 86400 / 30 >= 12


def test_view_snapshot_is_an_exact_copy(spark, sf0001, scratch):
    t = Tables(spark, sf0001)
    summary = {r["view"]: r for r in ingest.snapshot_views(spark, lambda name, split: getattr(t, name), scratch).collect()}
    assert set(summary) == set(ingest.SNAPSHOT_VIEWS)
    for name, row in summary.items():
        copied = spark.read.parquet(os.path.join(scratch, name))
        source = read_table(spark, sf0001, name)
        assert row["rows"] == source.count()
        assert spark_rows(copied) == spark_rows(source)


def test_high_holds_changes_between_two_runs(spark):
    cols = "bid long, title string, holds long, ratio double"
    before = spark.createDataFrame([(1, "Stays", 9, 9.0), (2, "Leaves", 5, 5.0)], cols)
    after = spark.createDataFrame([(1, "Stays", 12, 12.0), (3, "Arrives", 7, 7.0)], cols)
    out = {r["bid"]: (r["change"], r["holds_before"], r["holds_after"]) for r in
           holds.high_holds_changes(before, after).collect()}
    assert out == {2: ("left", 5, None), 3: ("entered", None, 7)}

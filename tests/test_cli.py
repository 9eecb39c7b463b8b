"""The command line runs the scheduled jobs end to end."""

from __future__ import annotations

import os

from circlens.cli import build_parser, run
from circlens.plans import circulation
from circlens.sources.bucketed import BucketedTables
from helpers import spark_rows


def _run(spark, *argv):
    run(spark, build_parser().parse_args(list(argv)))


def test_branch_and_upkeep_jobs(spark, scratch, sf0001):
    out = {name: os.path.join(scratch, name) for name in (
        "hold-pull-list", "weeding-pull-list", "holds-purchase-plan", "record-merge-plan", "copy-status-conflicts", "anonymise-txlog")}
    for name, path in out.items():
        _run(spark, name, "--data", sf0001, "--out", path)
        assert spark.read.parquet(path).columns
    maps = os.path.join(scratch, "maps")
    _run(spark, "nightly-heat-maps", "--visits", os.path.join(scratch, "visits"), "--data", sf0001, "--out", maps)
    assert spark_rows(spark.read.parquet(maps)) == spark_rows(circulation.branch_heat_maps_query(spark, sf0001))
    _run(spark, "stream-wanted-returns", "--source", os.path.join(sf0001, "{txlog.parquet}"), "--data", sf0001,
         "--out", os.path.join(scratch, "returns"), "--checkpoint", os.path.join(scratch, "ckpt"), "--once")
    assert os.path.exists(os.path.join(scratch, "returns"))
    _run(spark, "bucket-tables", "--data", sf0001, "--out", os.path.join(scratch, "buckets"), "--buckets", "2")
    assert BucketedTables(spark, os.path.join(scratch, "buckets"), "bid", 2).copies.count() > 0

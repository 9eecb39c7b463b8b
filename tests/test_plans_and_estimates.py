"""Physical plans stay JVM-side and pushed down; approximate queries stay within their bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from circlens.plans import circulation, collection, notices, vendors


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_transaction_filters_reach_the_scan(spark, sf001, capsys):
    plan = _plan(circulation.circ_trends_query(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(transactiontype), EqualTo(transactiontype,CH)" in plan
    assert "GreaterThanOrEqual(systemtimestamp," in plan and "LessThan(systemtimestamp," in plan
    assert "ReadSchema: struct<patronid:string,transactiontype:string,systemtimestamp:timestamp_ntz,envbranch:int>" in plan


def test_code_lookups_are_broadcast(spark, sf001, capsys):
    plan = _plan(collection.enrich_copies_query(spark, sf001), capsys)
    assert plan.count("BroadcastHashJoin") >= 5


def test_code_lookups_fall_back_to_shuffles_above_the_size_limit(spark, sf001, capsys):
    from circlens.operators.dimensions import CodeTables
    from circlens.sources.tables import Tables
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        t = Tables(spark, sf001)
        plain = _plan(collection.enrich_copies(t.copies, t.bibs, CodeTables(t.codes)), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "BroadcastHashJoin" not in plain and "SortMergeJoin" in plain


def test_approx_patrons_within_bound(spark, sf001):
    exact = {(r["month"], r["branch"]): r["patrons"] for r in
             circulation.monthly_branch_circulation_query(spark, sf001).collect()}
    est = {(r["month"], r["branch"]): r["patrons_est"] for r in
           circulation.approx_patrons_per_branch_month_query(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.10 * n + 1, key


def test_daily_percentiles_within_bound(spark, sf001):
    from circlens.sources.tables import read_table
    from pyspark.sql import functions as F
    tx = read_table(spark, sf001, "txlog")
    daily = (tx.filter((F.col("transactiontype") == "CH") & F.col("envbranch").isNotNull()
                       & F.col("systemtimestamp").isNotNull())
             .groupBy("envbranch", F.to_date("systemtimestamp").alias("d")).agg(F.count_distinct("txid").alias("n")))
    counts = defaultdict(list)
    for r in daily.collect():
        counts[r["envbranch"]].append(r["n"])
    for r in circulation.daily_checkout_percentiles_query(spark, sf001).collect():
        days = counts[r["branch"]]
        assert r["days"] == len(days)
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert value in days
            assert sum(1 for n in days if n <= value) / len(days) >= q - 0.01
            assert sum(1 for n in days if n < value) / len(days) <= q + 0.01

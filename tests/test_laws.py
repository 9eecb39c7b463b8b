"""Laws the reports must satisfy on real tables, and properties of the shared operators."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from circlens.operators.rows import number_rows
from circlens.plans import circulation, collection, ingest, notices, vendors
from circlens.sources.tables import read_table
from helpers import spark_rows


def test_backfill_restricted_to_a_range_equals_the_daily_query(spark, sf001):
    backfill = circulation.circ_trends_backfill_query(spark, sf001)
    start, end = dt.date(2024, 3, 10), dt.date(2024, 3, 17)
    window = backfill.filter((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    daily = circulation.circ_trends(read_table(spark, sf001, "txlog"), start, end)
    assert spark_rows(window) == spark_rows(daily)


def test_ingest_keeps_or_quarantines_every_txid(spark, sf001):
    raw = read_table(spark, sf001, "txlog")
    good = ingest.clean_transactions(raw).select("txid")
    bad = ingest.quarantined_transactions(raw).select("txid")
    assert good.join(bad, "txid").count() == 0
    assert good.count() + bad.count() == raw.select("txid").distinct().count()


def test_format_totals_equal_matched_checkouts(spark, sf001):
    out = circulation.checkouts_by_format_month_query(spark, sf001)
    per_month = {r["month"]: r["n"] for r in out.groupBy("month").agg(F.sum("checkouts").alias("n")).collect()}
    tx = read_table(spark, sf001, "txlog")
    matched = (
        tx.filter((F.col("transactiontype") == "CH") & F.col("systemtimestamp").isNotNull())
        .select("txid", "item", "systemtimestamp").distinct()
        .join(read_table(spark, sf001, "copies").select("item", "bid"), "item")
        .join(read_table(spark, sf001, "bibs").select("bid"), "bid")
        .groupBy(F.trunc(F.to_date("systemtimestamp"), "month").alias("month")).count()
    )
    assert per_month == {r["month"]: r["count"] for r in matched.collect()}


def test_family_totals_preserve_vendor_sums(spark, sf001):
    totals = vendors.vendor_totals_query(spark, sf001)
    families = vendors.vendor_family_totals(totals)
    zero = F.lit(0)

    def summed(df):
        return df.agg(F.sum(F.coalesce("encumbered", zero)), F.sum(F.coalesce("spent", zero))).head()

    assert tuple(summed(totals)) == tuple(summed(families))


def test_summaries_count_every_row(spark, sf001):
    copies = read_table(spark, sf001, "copies")
    summary = collection.collection_status_summary_query(spark, sf001)
    assert summary.agg(F.sum("copies")).head()[0] == copies.count()
    volume = notices.notice_volume_daily_query(spark, sf001)
    assert volume.agg(F.sum("notices")).head()[0] == read_table(spark, sf001, "notices").count()


def test_heat_map_cells_sum_to_trend_rows(spark, sf001):
    grid = circulation.circ_heat_map_query(spark, sf001, dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    trends = circulation.circ_trends(read_table(spark, sf001, "txlog"), dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    assert grid.count() == 168
    assert grid.agg(F.sum("total")).head()[0] == trends.agg(F.sum("transactions")).head()[0]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 200), st.integers(1, 7))
def test_row_numbers_are_consecutive_in_order(spark, n, parts):
    df = spark.range(n, numPartitions=parts).withColumn("split", (F.col("id") / 37).cast("int"))
    out = number_rows(df, ["split"]).collect()
    assert sorted((r["row_no"], r["id"]) for r in out) == [(i + 1, i) for i in range(n)]


def test_branch_maps_add_up_to_the_all_branch_map(spark, sf001):
    start, end = dt.date(2024, 4, 1), dt.date(2024, 4, 30)
    trends = circulation.trends_for_dates(read_table(spark, sf001, "txlog"), start, end)
    everyone = {(r["hour"], r["day"]): r["total"] for r in circulation.circ_heat_map(trends, start, end).collect()}
    branches = [r["branch"] for r in trends.select("branch").distinct().collect()]
    summed: dict = {}
    for b in branches:
        for r in circulation.circ_heat_map(trends, start, end, b).collect():
            summed[(r["hour"], r["day"])] = summed.get((r["hour"], r["day"]), 0) + r["total"]
    assert summed == everyone
    per_branch = circulation.branch_heat_maps(trends, start, end)
    one = branches[0]
    assert {(r["hour"], r["day"]): r["total"] for r in per_branch.filter(F.col("branch") == one).collect()} == \
        {(r["hour"], r["day"]): r["total"] for r in circulation.circ_heat_map(trends, start, end, one).collect()}

"""Tables in buckets give the same reports without shuffling."""

from __future__ import annotations

import re

import pytest

from circlens.plans import circulation, holds
from circlens.sources.bucketed import keep_bucketed
from circlens.sources.tables import Tables
from helpers import spark_rows


@pytest.fixture()
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"\bExchange hashpartitioning", plan))


def test_supply_and_demand_read_titles_where_they_lie(spark, scratch, sf0001, no_broadcasts):
    plain, kept = Tables(spark, sf0001), keep_bucketed(spark, sf0001, scratch, "bid", 4)
    reports = [holds.title_supply_demand(t.bibs, t.title_holds, t.copies, t.order_lines) for t in (plain, kept)]
    assert _shuffles(reports[0]) >= 4 and _shuffles(reports[1]) == 0
    assert spark_rows(reports[0]) == spark_rows(reports[1])
    # Writing again replaces the tables.
    again = keep_bucketed(spark, sf0001, scratch, "bid", 4)
    assert again.copies.count() == plain.copies.count()
    with pytest.raises(AttributeError):
        again.txlog


def test_last_checkouts_read_copies_where_they_lie(spark, scratch, sf0001, no_broadcasts):
    plain, kept = Tables(spark, sf0001), keep_bucketed(spark, sf0001, scratch, "item", 4)
    reports = [circulation.last_checkout_per_copy(t.copies, t.txlog) for t in (plain, kept)]
    assert _shuffles(reports[0]) >= 2 and _shuffles(reports[1]) == 0
    assert spark_rows(reports[0]) == spark_rows(reports[1])

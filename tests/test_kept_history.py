"""Tables that take in the log bit by bit: latest events and borrowers, against the whole log."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from circlens.plans import active_patrons, circulation, visits
from circlens.sources import dated
from circlens.sources.published import records
from circlens.sources.tables import Tables
from helpers import spark_rows
from tables import table

AS_OF = dt.datetime(2024, 7, 1)


def _exact(txlog, start, end):
    rows = txlog.filter((F.col("transactiontype") == "CH") & F.to_date("systemtimestamp").between(F.lit(start), F.lit(end))
                        & ~F.col("envbranch").isin(42, 2, 11, 13, 14))
    found = {r["envbranch"]: r["n"] for r in rows.groupBy("envbranch").agg(F.count_distinct("patronid").alias("n")).collect()}
    return found | {None: rows.agg(F.count_distinct("patronid")).first()[0]}


def test_borrowers_of_any_period_come_from_the_history(spark, scratch, sf01):
    txlog = Tables(spark, sf01).txlog
    path = os.path.join(scratch, "patrons")
    middle = txlog.agg(F.percentile_approx("txid", 0.5)).first()[0]
    for part in (txlog.filter(F.col("txid") > middle), txlog.filter(F.col("txid") <= middle), txlog.filter(F.col("txid") <= middle)):
        active_patrons.add_patrons(part, path)
    history = active_patrons.read_patrons(spark, path)
    assert history.groupBy("date", "branch").count().filter("count > 1").count() == 0
    rolling = active_patrons.rolling_active_patrons(history).cache()
    dates, branches = rolling.select("date").distinct().count(), rolling.select("branch").distinct().count()
    assert rolling.count() == dates * branches
    for day in (dt.date(2024, 1, 5), dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 6, 30)):
        exact = _exact(txlog, day - dt.timedelta(days=29), day)
        got = {r["branch"]: r["patrons_est"] for r in rolling.filter(F.col("date") == F.lit(day)).collect()}
        assert got.keys() == exact.keys()
        assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] + 1 for b in exact), day
    exact = _exact(txlog, dt.date(2024, 2, 3), dt.date(2024, 5, 20))
    got = {r["branch"]: r["patrons_est"] for r in active_patrons.patrons_between(history, dt.date(2024, 2, 3), dt.date(2024, 5, 20)).collect()}
    assert got.keys() == exact.keys() and all(abs(got[b] - exact[b]) <= 0.05 * exact[b] + 1 for b in exact)


def _checkout(txid, ts, patron, branch=3):
    return {"txid": txid, "item": "I1", "patronid": patron, "transactiontype": "CH", "systemtimestamp": ts, "envbranch": branch}


def test_rolling_periods_and_bounded_files(spark, scratch):
    path = os.path.join(scratch, "patrons")
    days = [_checkout(k, f"2024-01-{1 + k:02} 09:00:00", f"P{k % 3}", 3 + k % 2) for k in range(12)]
    days += [_checkout(20, "2024-02-20 09:00:00", None), _checkout(21, "2024-02-21 09:00:00", "P9")]
    assert active_patrons.rolling_active_patrons(active_patrons.read_patrons(spark, path)).count() == 0
    for at in range(0, len(days), 3):
        active_patrons.add_patrons(table(spark, "txlog", days[at:at + 3] + days[:1]), path)
    history = active_patrons.read_patrons(spark, path)
    got = {(str(r["date"]), r["branch"]): r["patrons_est"] for r in active_patrons.rolling_active_patrons(history, 4).collect()}
    assert len(got) == 52 * 3
    for day in range(12):
        known = [(d["envbranch"], d["patronid"]) for d in days[max(0, day - 3):day + 1]]
        for branch in (3, 4, None):
            assert got[f"2024-01-{1 + day:02}", branch] == len({p for b, p in known if branch in (b, None)}), (day, branch)
    assert got["2024-02-19", None] == got["2024-02-20", 3] == 0 and got["2024-02-21", 3] == 1
    assert records(spark, path).count() == 6 and len(history.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism


def _visits(*keys):
    return [_checkout(k, f"2024-01-{1 + k % 3:02d} {k % 2:02d}:00:00", f"p{k % 5}" if k % 7 else None, 1 + 2 * (k % 2)) for k in keys]


def test_visits_take_late_and_repeated_deliveries(spark, scratch):
    path = os.path.join(scratch, "visits")
    assert visits.read_trends(spark, path).count() == 0
    for part in (_visits(*range(40)), _visits(*range(20, 50)), _visits(*range(20, 50)), _visits(*range(50, 60)),
                 [_checkout(99, "2024-01-01 00:00:00", "p") | {"transactiontype": "CI"}]):
        visits.add_visits(table(spark, "txlog", part), path)
    whole = table(spark, "txlog", _visits(*range(60)))
    assert spark_rows(visits.read_trends(spark, path)) == spark_rows(circulation.circ_trends(whole, None, None))
    assert visits.read_visits(spark, path).count() == visits.visits_of(whole).count()


def test_parts_of_a_date_stay_few_and_other_dates_are_not_touched(spark, scratch, monkeypatch):
    monkeypatch.setattr(dated, "MOST_PARTS", 3)
    path = os.path.join(scratch, "visits")
    rows = [_checkout(k, f"2024-01-{1 + k // 5:02d} 10:00:00", f"p{k}") for k in range(10)]
    for k, row in enumerate(rows):
        assert visits.add_visits(table(spark, "txlog", [row]), path) == [f"2024-01-{1 + k // 5:02d}"]
        parts = dated.current_parts(spark, path)
        assert parts.number == k + 1 and max(map(len, parts.current.values())) <= 3
    assert {r["transactions"] for r in visits.read_trends(spark, path).collect()} == {5}
    replaced = dated.replaced_parts(spark, path, "visits")
    assert len(replaced) + sum(map(len, parts.current.values())) == 10 and all(os.path.isdir(folder) for folder in replaced)


def test_a_delivery_counts_once_after_a_failure_or_beside_another(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "visits")
    first, second = (table(spark, "txlog", [_checkout(k, "2024-01-01 10:00:00", p) for k, p in enumerate(names)])
                     for names in ("ab", "bc"))
    record = visits.record_delivery

    def fails(*args):
        raise OSError("the store is away")

    monkeypatch.setattr(visits, "record_delivery", fails)
    try:
        visits.add_visits(first, path)
    except OSError:
        pass
    assert visits.read_trends(spark, path).count() == 0

    def meanwhile(*args):
        """Another delivery is recorded just before this one."""
        monkeypatch.setattr(visits, "record_delivery", record)
        visits.add_visits(second, path)
        return record(*args)

    monkeypatch.setattr(visits, "record_delivery", meanwhile)
    visits.add_visits(first, path)
    [row] = visits.read_trends(spark, path).collect()
    assert row["transactions"] == 3 and dated.current_parts(spark, path).number == 2

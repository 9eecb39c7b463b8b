"""Loans, trips, titles borrowed together, demand by subject, forecasts and the key audit, on made-up tables."""

from __future__ import annotations

import datetime as dt

from circlens.operators.dimensions import CodeTables
from circlens.plans import audit, circulation, collection, demand, journeys
from tables import codes, table

AS_OF = dt.datetime(2024, 7, 1)


def _log(spark, *rows):
    names = ("txid", "transactiontype", "item", "patronid", "systemtimestamp", "envbranch")
    return table(spark, "txlog", [dict(zip(names, row)) for row in rows])


def test_loans_end_at_the_next_checkin_or_checkout(spark):
    log = _log(
        spark,
        (1, "CH", "a", "p", "2024-01-01 10:00", 1),
        (2, "RN", "a", "q", "2024-01-01 12:00", 1),  # another card's renewal counts too
        (3, "RN", "a", "p", "2024-01-09 12:00", 1),
        (3, "RN", "a", "p", "2024-01-09 12:00", 1),  # delivered twice
        (9, "CI", "a", None, "2024-01-11 10:00", 3),
        (5, "RN", "a", "p", "2024-01-12 10:00", 3),  # belongs to no loan
        (7, "CH", "a", None, "2024-01-13 10:00", None),
        (6, "CH", "a", "r", "2024-01-13 10:00", 1),  # the same time: the lower txid comes first
        (8, "RN", "a", "r", "2024-03-01 10:00", 1),
        (10, "CH", None, "r", "2024-03-01 10:00", 1),
        (11, "CH", "b", "r", None, 1),
    )
    loans = {r["txid"]: r for r in journeys.loan_history(log).collect()}
    assert {k: (r["outcome"], r["renewals"], r["returned_to"], r["loan_days"]) for k, r in loans.items()} == {
        1: ("returned", 2, 3, 10.0), 6: ("reissued", 0, None, None), 7: ("open", 1, None, None)}
    assert loans[1]["returned_at"] == dt.datetime(2024, 1, 11, 10) and loans[7]["lent_at"] is None


def test_a_trip_ends_at_another_branch(spark):
    log = _log(
        spark,
        (1, "DC", "a", None, "2024-01-01 00:00", 1), (2, "CI", "a", None, "2024-01-02 00:00", 2),
        (3, "DN", "b", None, "2024-01-01 00:00", 1), (4, "CH", "b", None, "2024-01-07 00:00", 2),
        (5, "DS", "c", None, "2024-01-01 00:00", 1), (6, "CI", "c", None, "2024-01-06 00:00", 2),  # five days: not slow
        (7, "DS", "d", None, "2024-01-01 00:00", 1), (8, "CI", "d", None, "2024-01-01 02:00", 2),
        (9, "DC", "e", None, "2024-01-01 00:00", 1), (10, "CI", "e", None, "2024-01-02 00:00", 1),  # never left
        (11, "DC", "f", None, "2024-01-01 00:00", 1),  # not seen again
        (12, "CI", "g", None, "2024-01-01 00:00", 1), (13, "CI", "g", None, "2024-01-02 00:00", 2),  # no discharge
    )
    assert [tuple(r) for r in journeys.transit_times(log).collect()] == [(1, 2, 4, (24 + 120) / 2, 0.25)]


def test_the_median_of_a_route_may_lie_between_two_hours(spark):
    minutes = [5, 5, 50, 130, 190, 7300]
    trips = [(2 * k + end, "CI" if end else "DC", f"i{k}", None, dt.datetime(2024, 1, 1) + end * dt.timedelta(minutes=m), 1 + end)
             for k, m in enumerate(minutes) for end in (0, 1)]
    assert [tuple(r) for r in journeys.transit_times(_log(spark, *trips)).collect()] == [(1, 2, 6, 1.5, 1 / 6)]


def test_titles_borrowed_together(spark):
    readers = [{"patronid": p, "bty": 1} for p in "pqr"] + [{"patronid": "shared", "bty": 12}]
    copies = table(spark, "copies", [{"item": f"{bid}{c}", "bid": bid} for bid in (1, 2, 3, 4) for c in "ab"])
    bibs = table(spark, "bibs", [{"bid": b, "title": f"t{b}"} for b in (1, 2, 3, 4)])
    # p and q share titles 1, 2 and 3; only r and p share 4, which r has borrowed twice.
    read = [("p", "1a"), ("p", "1b"), ("p", "2a"), ("p", "3a"), ("q", "1a"), ("q", "2b"), ("q", "3a"), ("r", "1a"), ("r", "2a"),
            ("r", "4a"), ("r", "4b"), ("p", "4a"), ("shared", "3a"), ("shared", "4a"), ("nobody", "3a"), ("nobody", "4a")]
    log = _log(spark, *[(k, "CH", item, p, "2024-01-01", 1) for k, (p, item) in enumerate(read)])
    found = demand.also_borrowed(log, copies, bibs, table(spark, "patrons", readers), k=2).collect()
    assert sorted((r["bid"], r["rank"], r["other_bid"], r["other_title"], r["shared"]) for r in found) == [
        (1, 1, 2, "t2", 3), (1, 2, 3, "t3", 2), (2, 1, 1, "t1", 3), (2, 2, 3, "t3", 2),
        (3, 1, 1, "t1", 2), (3, 2, 2, "t2", 2), (4, 1, 1, "t1", 2), (4, 2, 2, "t2", 2)]
    # Blocks of single titles, as a reader with very many would have them, change nothing.
    split = demand.also_borrowed(log, copies, bibs, table(spark, "patrons", readers), k=2, titles_paired=1).collect()
    assert sorted(split) == sorted(found)


def test_more_pairs_of_titles_take_more_tasks(spark):
    bids = range(1, 9)
    copies, bibs = table(spark, "copies", [{"item": f"i{b}", "bid": b} for b in bids]), table(spark, "bibs", [{"bid": b} for b in bids])
    readers = table(spark, "patrons", [{"patronid": p, "bty": 1} for p in "pq"])
    log = _log(spark, *[(k, "CH", f"i{b}", p, None, 1) for k, (p, b) in enumerate((p, b) for p in "pq" for b in bids)])
    found = demand.also_borrowed(log, copies, bibs, readers, pairs_counted=4)
    # Two readers make 28 pairs each, and none is added up before all are dealt out.
    lines = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dealt = [k for k, line in enumerate(lines) if "RepartitionByExpression" in line and line.rstrip().endswith(", 15")]
    assert len(dealt) == 3 and "Aggregate" not in "".join(lines[dealt[0]:dealt[1]])
    assert sorted(found.collect()) == sorted(demand.also_borrowed(log, copies, bibs, readers).collect())
    assert found.count() == 56 and {r["shared"] for r in found.collect()} == {2}


def test_subjects_count_each_title_once(spark):
    tags = [{"tagid": k, "tagnumber": "650", "worddata": word} for k, word in enumerate([" Élan ", "éLAN", "", None])]
    bibs = table(spark, "bibs", [{"bid": 1, "tags": tags}, {"bid": 2, "tags": tags[:1]},
                                 {"bid": 3, "tags": [{"tagid": 9, "tagnumber": "245", "worddata": "x"}]}])
    copies = table(spark, "copies", [{"item": "a", "bid": 1}, {"item": "B1", "bid": 1}])
    log = _log(spark, (1, "CH", "a", "p", None, 1), (1, "CH", "a", "p", None, 1), (2, "CH", "B1", "p", None, 1), (3, "CI", "a", "p", None, 1))
    holds = table(spark, "title_holds", [{"bid": 2, "transcode": "R*"}, {"bid": 2, "transcode": "RX"}])
    assert [tuple(r) for r in demand.subject_demand(bibs, copies, log, holds).collect()] == [("élan", 2, 1, 1, 1)]


def test_forecast_knows_only_the_past(spark):
    cutoff = AS_OF - dt.timedelta(days=28)
    # Branch 1 lends four on each weekday of the cutoff and none otherwise; branch 3 opened the day before.
    past = [(100 * week + k, "CH", "a", "p", str(cutoff - dt.timedelta(days=7 * week)), 1) for week in range(1, 9) for k in range(4)]
    past.append((5000, "CH", "a", "p", str(cutoff - dt.timedelta(hours=1)), 3))
    later = [(6000, "CH", "a", "p", str(cutoff), 1), (6001, "CH", "a", "p", str(cutoff), 4), (6002, "CH", "a", "p", str(AS_OF), 1)]
    before = demand.branch_traffic_forecast(_log(spark, *past), AS_OF).collect()
    rows = demand.branch_traffic_forecast(_log(spark, *past, *later), AS_OF).collect()
    forecast = {(r["branch"], r["date"]): r["forecast"] for r in rows}
    assert forecast == {(r["branch"], r["date"]): r["forecast"] for r in before} and len(rows) == 56
    assert all(n == (1.0 if branch == 3 else 4.0 if (day - cutoff.date()).days % 7 == 0 else 0.0)
               for (branch, day), n in forecast.items())
    assert sum(r["actual"] for r in rows) == 1


def test_audit_names_every_link(spark):
    class Given:
        def __init__(self, **tables):
            self.spark, self.tables = spark, tables

        def __getattr__(self, name):
            return table(spark, name, self.tables.get(name, [])) if name != "codes" else codes(spark)

    given = Given(bibs=[{"bid": 1, "format": 99}], copies=[{"item": "a", "bid": 1, "status": "c", "branch": 1},
                                                          {"item": "b", "bid": 7, "status": "", "branch": 1},
                                                          {"item": "c", "bid": 7, "status": "C", "branch": 1}],
                  txlog=[{"txid": 1, "item": "a "}] * 2)
    found = {r["link"]: tuple(r)[1:] for r in audit.unmatched_keys_audit(given).collect()}
    assert len(found) == 24 and found["notices.item"] == (0, 0, 0, 0)
    assert found["copies.bid"] == (3, 0, 2, 1) and found["copies.status"] == (3, 1, 1, 1)
    assert found["copies.branch"] == (3, 0, 0, 0) and found["bibs.format"] == (1, 0, 1, 1)
    assert found["txlog.item"] == (1, 0, 1, 1) and found["txlog.patronid"] == (1, 1, 0, 0)


def test_pull_list_keeps_copies_at_unknown_places(spark):
    copies = table(spark, "copies", [
        {"item": item, "bid": 1, "status": status, "branch": branch, "location": 1, "cn": "", "cumulativehistory": 500}
        for item, status, branch in (("a", "CT", 1), ("b", "IH", 99), ("c", "??", 3))])
    bibs = table(spark, "bibs", [{"bid": 1, "title": "t", "bibtype": 0, "acqtype": 0}])
    found = collection.weeding_pull_list(copies, bibs, _log(spark), CodeTables(codes(spark))).collect()
    assert sorted((r["item"], r["branch"], r["call_number"], r["availability"]) for r in found) == [
        ("a", "ALDWD", None, "checked out or on hold"), ("b", None, None, "other"), ("c", "BIRCH", None, "other")]

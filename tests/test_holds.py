"""Edge cases of the hold demand and supply reports, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from circlens.operators.dimensions import CodeTables
from circlens.plans import holds
from tables import codes, table

AS_OF = dt.datetime(2024, 7, 1)
OLD = "2020-01-01 00:00:00"


def _copy(item, bid, status="S", owner=1, media=1, created=OLD):
    return {"item": item, "bid": bid, "status": status, "owningbranch": owner, "branch": owner, "media": media,
            "location": 1, "creationdate": created, "statusdate": created, "editdate": created,
            "circhistory": 0, "cumulativehistory": 0, "inhousecirc": 0}


def _holds(bid, n, start=0):
    return [{"holdid": bid * 1000 + start + i, "bid": bid, "patronid": f"P{i}", "transcode": "R*",
             "placed": "2024-06-01 10:00:00", "pickupbranch": 1} for i in range(n)]


def _run(spark, bibs, title_holds, copies, orders):
    return holds.high_holds(
        table(spark, "bibs", bibs), table(spark, "title_holds", title_holds), table(spark, "copies", copies),
        table(spark, "order_lines", orders), CodeTables(codes(spark)),
    )


def _bib(bid, fmt):
    return {"bid": bid, "title": f"Title {bid}", "author": "A", "format": fmt, "bibtype": 0, "acqtype": 0, "tags": []}


def test_high_holds_boundaries(spark):
    bibs = [_bib(1, 1), _bib(2, 1), _bib(3, 3), _bib(4, 3), _bib(5, 5), _bib(6, 6), _bib(7, 8), _bib(8, None)]
    th = _holds(1, 5) + _holds(2, 8) + _holds(3, 9) + _holds(4, 10) + _holds(5, 5) + _holds(6, 5) + _holds(7, 5) + _holds(8, 5)
    cps = [_copy("I2a", 2), _copy("I2b", 2), _copy("I3", 3), _copy("I4", 4), _copy("I5", 5), _copy("I6", 6),
           _copy("I7", 7), _copy("I8", 8)]
    out = {r["bid"]: r for r in _run(spark, bibs, th, cps, []).collect()}
    # Book with 5 holds and no supply: kept, ratio 5.
    assert out[1]["ratio"] == 5.0 and out[1]["items"] == 0 and out[1]["on_order"] == 0
    # Book with 8 holds and 2 copies: 8/2 = 4 fails the strict gate.
    assert 2 not in out
    # DVD needs 10: 9 holds on one copy is dropped, 10 is kept.
    assert 3 not in out and out[4]["ratio"] == 10.0
    # 5 holds on 1 copy: Music CD kept (>= 5), Book on CD dropped (needs 6), Magazine dropped, NULL format kept.
    assert 5 in out and 6 not in out and 7 not in out and 8 in out
    assert out[8]["format"] is None


def test_high_holds_gate_and_reported_ratio_differ(spark):
    bibs = [_bib(1, 1)]
    th = _holds(1, 30)
    cps = [_copy("I1", 1, created="2024-01-01 00:00:00")]
    orders = [
        {"lineid": 1, "bid": 1, "status": "O", "fund": "2024ADU", "destination": "ALDWD", "vendorcode": "BT1",
         "copycount": 2, "unitsreceivedcount": 0, "statusdate": "2024-05-01 00:00:00"},
        {"lineid": 2, "bid": 1, "status": "RC", "fund": "2017ALL", "destination": "BIRCH", "vendorcode": "BT1",
         "copycount": 3, "unitsreceivedcount": 3, "statusdate": "2024-06-01 00:00:00"},
    ]
    [row] = _run(spark, bibs, th, cps, orders).collect()
    # Gate: 30 / (1 + 2 + 3) = 5 > 4.  Reported: on order 2, ratio 30 / (1 + 2) = 10.
    assert row["on_order"] == 2 and row["ratio"] == 10.0 and row["items"] == 1


def test_reading_station_lines_and_old_receipts_are_not_pending(spark):
    orders = [
        {"lineid": 1, "bid": 1, "status": "R", "fund": "2024ADU", "destination": "NRS-RS", "vendorcode": "BT1",
         "copycount": 4, "unitsreceivedcount": 4, "statusdate": "2024-06-01 00:00:00"},
        {"lineid": 2, "bid": 1, "status": "R", "fund": "2024ADU", "destination": "BIRCH", "vendorcode": "BT1",
         "copycount": 2, "unitsreceivedcount": 2, "statusdate": "2019-06-01 00:00:00"},
        {"lineid": 3, "bid": 1, "status": "RF", "fund": "2024ADU", "destination": "BIRCH", "vendorcode": "BT1",
         "copycount": 5, "unitsreceivedcount": 5, "statusdate": "2024-06-02 00:00:00"},
        {"lineid": 4, "bid": 2, "status": "R", "fund": "2024ADU", "destination": "BIRCH", "vendorcode": "BT1",
         "copycount": 7, "unitsreceivedcount": 7, "statusdate": "2024-06-02 00:00:00"},
    ]
    cps = [_copy("I1", 1, created="2020-01-01 00:00:00"), _copy("I2", 2, created=None)]
    out = holds.received_not_catalogued(table(spark, "order_lines", orders), table(spark, "copies", cps)).collect()
    # Only line 3 counts; title 2 has no dated copy and never matches.
    assert [(r["bid"], r["pending"]) for r in out] == [(1, 5)]


def test_placeholder_variant_counts_received_units(spark):
    bibs = [_bib(1, 1)]
    th = _holds(1, 9)
    cps = [_copy("B1", 1, status="R", owner=13, media=45)]
    orders = [{"lineid": 1, "bid": 1, "status": "R", "fund": "2024ADU", "destination": "ALDWD", "vendorcode": "BT1",
               "copycount": 2, "unitsreceivedcount": 2, "statusdate": "2024-06-01 00:00:00"}]
    out = holds.high_holds_placeholder(
        table(spark, "bibs", bibs), table(spark, "title_holds", th), table(spark, "copies", cps),
        table(spark, "order_lines", orders), CodeTables(codes(spark)),
    ).collect()
    assert [(r["bid"], r["items"], r["on_order"]) for r in out] == [(1, 0, 2)]


def test_holdable_rules(spark):
    cps = [
        _copy("a", 1, status="S"), _copy("b", 1, status="SP", owner=13), _copy("c", 1, status="SP", owner=3),
        _copy("d", 1, status="S", owner=2), _copy("e", 1, status="S", media=42), _copy("f", 1, status="s"),
        _copy("g", 1, status="S", media=None), _copy("h", 1, status="L"),
    ]
    got = sorted(r["item"] for r in holds.holdable_copies(table(spark, "copies", cps)).collect())
    assert got == ["a", "c"]


def test_active_holds_are_exact_code_and_keep_unknown_titles(spark):
    th = [
        {"holdid": 1, "bid": 9, "patronid": "p", "transcode": "R*", "placed": OLD},
        {"holdid": 2, "bid": 9, "patronid": "p", "transcode": "r*", "placed": OLD},
        {"holdid": 3, "bid": 9, "patronid": "p", "transcode": "R", "placed": OLD},
    ]
    out = holds.active_holds_per_title(table(spark, "title_holds", th)).collect()
    assert [(r["bid"], r["holds"]) for r in out] == [(9, 1)]
    orphans = holds.orphan_title_holds(table(spark, "title_holds", th), table(spark, "bibs", [_bib(1, 1)])).collect()
    assert [r["holdid"] for r in orphans] == [1]


def test_supply_demand_keeps_every_title_and_nulls(spark):
    bibs = [_bib(1, 1), _bib(2, 1)]
    th = _holds(1, 3)
    cps = [_copy("I1", 1, status="L")]
    out = {r["bid"]: r for r in holds.title_supply_demand(
        table(spark, "bibs", bibs), table(spark, "title_holds", th), table(spark, "copies", cps),
        table(spark, "order_lines", [])).collect()}
    assert out[1]["holds"] == 3 and out[1]["holdable"] is None and out[1]["gate_ratio"] == 3.0
    assert out[2]["holds"] is None and out[2]["gate_ratio"] is None


def test_format_thresholds(spark):
    bibs = [_bib(i, i) for i in range(1, 10)] + [_bib(20, None), _bib(21, 77)]
    out = {r["bid"]: (r["format"], r["min_ratio"], r["admitted"]) for r in
           holds.format_thresholds(table(spark, "bibs", bibs), CodeTables(codes(spark))).collect()}
    assert out[5] == ("Music CD", 5.0, True)
    assert out[6] == ("Book on CD", 6.0, True)
    assert out[9] == ("Audiobook", 4.0, True)
    assert out[8] == ("Magazine", None, False)
    assert out[4] == ("Blu-ray", 10.0, True)
    assert out[20] == (None, None, True) and out[21] == (None, None, True)


def test_branch_hold_pressure(spark):
    th = _holds(1, 4) + [{"holdid": 99, "bid": 1, "patronid": "x", "transcode": "R", "placed": OLD, "pickupbranch": 3}]
    cps = [_copy("a", 1, owner=1), _copy("b", 1, owner=1), _copy("c", 1, owner=4)]
    out = {r["branch"]: r for r in holds.branch_hold_pressure(table(spark, "title_holds", th),
                                                              table(spark, "copies", cps)).collect()}
    assert out[1]["active_holds"] == 4 and out[1]["holdable"] == 2 and out[1]["pressure"] == 2.0
    assert out[3]["active_holds"] == 0 and out[3]["pressure"] is None
    assert out[4]["active_holds"] == 0 and out[4]["pressure"] == 0.0


def test_stale_placeholders(spark):
    cps = [_copy("B1", 1, status="R", created="2024-05-01 12:00:00"), _copy("B2", 2, status="R", created="2024-06-20 00:00:00"),
           _copy("b3", 3, status="R", created="2024-01-01 00:00:00")]
    out = holds.stale_placeholders(table(spark, "copies", cps), table(spark, "bibs", [_bib(1, 1)]), AS_OF, 30).collect()
    assert [(r["item"], r["title"], r["days_waiting"]) for r in out] == [("B1", "Title 1", 60)]

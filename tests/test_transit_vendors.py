"""Edge cases of the in-transit lists and the vendor budget reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from circlens.operators.dimensions import CodeTables
from circlens.plans import vendors
from tables import codes, table

AS_OF = dt.datetime(2024, 7, 1)


def _days_ago(n: float) -> str:
    return (AS_OF - dt.timedelta(days=n)).isoformat(sep=" ")


def _copy(item, status, branch=1, owner=1, status_age=8):
    return {"item": item, "bid": 1, "status": status, "cn": f"CN {item}", "branch": branch, "owningbranch": owner,
            "location": 1, "media": 1, "statusdate": _days_ago(status_age), "creationdate": _days_ago(900),
            "editdate": _days_ago(8), "circhistory": 0, "cumulativehistory": 0, "inhousecirc": 0}


def _event(txid, item, age, code="BH", branch=3, kind="DC"):
    return {"txid": txid, "item": item, "transactiontype": kind, "systemtimestamp": _days_ago(age),
            "envbranch": branch, "envcode": code}


def _line(lineid, vendor, status, price=None, cost=None, copies=1, fund="2024ADU"):
    return {"lineid": lineid, "bid": 1, "status": status, "fund": fund, "destination": "ALDWD", "vendorcode": vendor,
            "copycount": copies, "unitsreceivedcount": 0, "price": price, "cost": cost,
            "statusdate": _days_ago(10)}


def _ledger(spark):
    # Made-up budget sheet for the test.
    return table(spark, "budget_ledger", [
        {"vendorcode": "BT", "name": "Wholesaler", "budget1": 60, "budget2": 40, "spent": 1, "encumbered": 40},
        {"vendorcode": "OLD", "name": "Closed", "budget1": 10, "spent": 3, "balance": 7, "encumbered": 2},
        {"vendorcode": "GAL", "name": "Large print", "budget1": 5},
    ])


def test_vendor_spending_merges_families_without_inserting(spark):
    lines = [_line(1, "BT1", "X", cost=10), _line(2, "BT2", "RC", cost=5), _line(3, "REC1", "O", price=7),
             _line(4, "bt2", "X", cost=100), _line(5, "BT1", "X", cost=1000, fund="2023ADU"), _line(6, "BT1", None, cost=9)]
    out = {r["vendorcode"]: r for r in vendors.vendor_spending(
        table(spark, "order_lines", lines), CodeTables(codes(spark)), _ledger(spark), "2024", AS_OF).collect()}
    assert set(out) == {"BT", "OLD", "GAL"}
    bt = out["BT"]
    assert (bt["spent"], bt["encumbered"], bt["balance"]) == (Decimal("15.00"), Decimal("0.00"), Decimal("85.00"))
    old = out["OLD"]
    assert (old["spent"], old["encumbered"], old["balance"]) == (Decimal("3.00"), Decimal("2.00"), Decimal("7.00"))
    assert out["GAL"]["spent"] is None and out["GAL"]["balance"] == Decimal("5.00")
    assert str(bt["updated_on"]) == "2024-07-01"


def test_vendor_totals_status_rules(spark):
    lines = [_line(1, "BT1", "O", price=2, copies=3), _line(2, "BT1", "O$", cost=4), _line(3, "MID1", None, cost=1),
             _line(4, "THP1", "N", price=None)]
    out = {r["vendorcode"]: (r["encumbered"], r["spent"]) for r in
           vendors.vendor_totals(table(spark, "order_lines", lines), CodeTables(codes(spark)), "2024").collect()}
    assert out == {"BT1": (Decimal("6.00"), Decimal("4.00")), "THP1": (None, None)}
    fam = {r["family"]: (r["encumbered"], r["spent"]) for r in
           vendors.vendor_family_totals(vendors.vendor_totals(table(spark, "order_lines", lines),
                                                              CodeTables(codes(spark)), "2024")).collect()}
    assert fam == {"BT": (Decimal("6.00"), Decimal("4.00")), "GAL": (Decimal("0.00"), Decimal("0.00"))}


def test_open_orders_aging_buckets(spark):
    lines = [dict(_line(i, "THP1", "O", price=1), statusdate=_days_ago(age)) for i, age in
             enumerate([-2, 0, 30, 30.5, 31, 90, 91, 180, 181, 400], start=1)]
    out = {r["bucket"]: r["lines"] for r in vendors.open_orders_aging(table(spark, "order_lines", lines), AS_OF).collect()}
    assert out == {"0-30": 4, "31-90": 2, "91-180": 2, "181+": 2}


def test_ledger_balance_blanks_are_zero(spark):
    out = {r["vendorcode"]: r["balance"] for r in vendors.ledger_balance(_ledger(spark)).collect()}
    assert out == {"BT": Decimal("99.00"), "OLD": Decimal("7.00"), "GAL": Decimal("5.00")}

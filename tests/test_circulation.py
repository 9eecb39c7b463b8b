"""Edge cases of the traffic reports, on small made-up transaction logs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from circlens.plans import circulation
from tables import table


def _tx(txid, ts, patron="P1", kind="CH", branch=3, item="I1", code="BH"):
    return {"txid": txid, "item": item, "patronid": patron, "transactiontype": kind, "systemtimestamp": ts,
            "envbranch": branch, "envcode": code}


def test_distinct_patrons_per_hour_and_half_open_window(spark):
    rows = [
        _tx(1, "2024-06-30 09:05:00"), _tx(2, "2024-06-30 09:50:00"), _tx(3, "2024-06-30 10:00:00"),
        _tx(3, "2024-06-30 10:00:00"),                       # delivered twice
        _tx(4, "2024-06-30 00:00:00", patron="P2"),          # exactly at the start: counted
        _tx(5, "2024-07-01 00:00:00", patron="P3"),          # exactly at the end: not counted
        _tx(6, "2024-06-30 11:00:00", patron=None),          # a bucket with only NULL patrons
        _tx(7, "2024-06-30 12:00:00", branch=13),            # excluded branch
        _tx(8, "2024-06-30 12:00:00", kind="RN"),
        _tx(9, None),
    ]
    out = circulation.circ_trends(table(spark, "txlog", rows), dt.date(2024, 6, 30), dt.date(2024, 7, 1))
    got = sorted((str(r["date"]), r["day"], r["hour"], r["branch"], r["transactions"]) for r in out.collect())
    assert got == [
        ("2024-06-30", 1, 0, 3, 1), ("2024-06-30", 1, 9, 3, 1), ("2024-06-30", 1, 10, 3, 1),
        ("2024-06-30", 1, 11, 3, 0),
    ]


def test_heat_map_is_dense_and_sums_to_trends(spark):
    rows = [_tx(i, f"2024-06-{10 + i % 5:02d} {8 + i % 3:02d}:15:00", patron=f"P{i}") for i in range(40)]
    trends = circulation.circ_trends(table(spark, "txlog", rows), None, None)
    grid = circulation.circ_heat_map(trends, dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    cells = grid.collect()
    assert len(cells) == 168 and len({(r["hour"], r["day"]) for r in cells}) == 168
    assert sum(r["total"] for r in cells) == trends.agg(F.sum("transactions")).head()[0]
    assert min(r["intensity"] for r in cells) == 0.0 and max(r["intensity"] for r in cells) == 1.0
    empty = circulation.circ_heat_map(trends, dt.date(2023, 1, 1), dt.date(2023, 1, 2)).collect()
    assert {(r["total"], r["intensity"]) for r in empty} == {(0, 0.0)}


def test_branch_heat_maps_scale_each_branch(spark):
    rows = [_tx(1, "2024-06-10 09:00:00", branch=3), _tx(2, "2024-06-10 09:00:00", branch=4, patron="P9"),
            _tx(3, "2024-06-10 10:00:00", branch=4, patron="P8")]
    out = circulation.branch_heat_maps(circulation.circ_trends(table(spark, "txlog", rows), None, None)).collect()
    assert len(out) == 2 * 168
    assert {r["intensity"] for r in out if r["branch"] == 4 and r["total"] == 1} == {1.0}


def test_midpoint_intensity(spark):
    rows = [_tx(i, "2024-06-10 09:00:00", patron=f"P{i}") for i in range(4)] + [_tx(9, "2024-06-11 10:00:00")]
    grid = circulation.circ_heat_map(circulation.circ_trends(table(spark, "txlog", rows), None, None))
    out = {(r["hour"], r["day"]): r["intensity"] for r in circulation.heat_intensity_midpoint(grid, 0.5).collect()}
    # Median of 168 cells is 0 = minimum: cells at 0 get 0; others go above the midpoint.
    assert out[(9, 2)] == 1.0
    assert out[(10, 3)] == 0.5 + 0.5 * 1 / 4
    assert out[(0, 1)] == 0.0


def test_monthly_counts_once_per_txid(spark):
    rows = [_tx(1, "2024-05-03 10:00:00"), _tx(1, "2024-05-03 10:00:00"), _tx(2, "2024-05-04 10:00:00", kind="RN"),
            _tx(3, "2024-05-04 11:00:00", kind="CI"), _tx(4, "2024-06-01 00:00:00", patron="P2"),
            _tx(5, "2024-06-02 00:00:00", branch=None), _tx(6, "2024-06-02 00:00:00", branch=42, kind="FP")]
    out = {(str(r["month"]), r["branch"]): (r["checkouts"], r["renewals"], r["checkins"], r["patrons"])
           for r in circulation.monthly_branch_circulation(table(spark, "txlog", rows)).collect()}
    assert out == {("2024-05-01", 3): (1, 1, 1, 1), ("2024-06-01", 3): (1, 0, 0, 1), ("2024-06-01", 42): (0, 0, 0, 0)}


def _late_brute_force(rows, lag):
    seen, high, late = set(), None, {}
    for r in sorted((r for r in rows if r["systemtimestamp"] is not None), key=lambda r: r["txid"]):
        if r["txid"] in seen:
            continue
        seen.add(r["txid"])
        ts = dt.datetime.fromisoformat(r["systemtimestamp"])
        if high is not None and ts < high - lag:
            d = ts.date()
            n, worst = late.get(d, (0, 0))
            late[d] = (n + 1, max(worst, int((high - ts).total_seconds() // 1)))
        high = ts if high is None else max(high, ts)
    return late


def test_late_arrival_audit_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for txid in range(1, 400):
        offset = dt.timedelta(hours=txid) - (dt.timedelta(days=rng.randint(1, 9), seconds=rng.randint(0, 999))
                                             if rng.random() < 0.1 else dt.timedelta(0))
        rows.append(_tx(txid, (base + offset).isoformat(sep=" ")))
    rows.append(dict(rows[10]))                                  # a repeated delivery
    rows.append(_tx(1000, None))                                 # no time: ignored
    lag = dt.timedelta(days=1)
    got = circulation.late_arrival_audit(table(spark, "txlog", rows), lag, bucket_width=16).collect()
    assert {r["date"]: (r["late_rows"], r["max_delay_seconds"]) for r in got} == _late_brute_force(rows, lag)


def test_checkouts_by_format_and_top_titles(spark):
    from tests_support import small_catalogue
    bibs, copies, codes_df = small_catalogue(spark)
    rows = [_tx(1, "2024-05-01 10:00:00", item="I1"), _tx(1, "2024-05-01 10:00:00", item="I1"),
            _tx(2, "2024-05-02 10:00:00", item="I2"), _tx(3, "2024-05-03 10:00:00", item="I3"),
            _tx(4, "2024-05-03 10:00:00", item="UNKNOWN"), _tx(5, "2024-05-04 10:00:00", item="I2")]
    tx = table(spark, "txlog", rows)
    from circlens.operators.dimensions import CodeTables
    by_format = {(str(r["month"]), r["format"]): (r["checkouts"], r["titles"]) for r in
                 circulation.checkouts_by_format_month(tx, copies, bibs, CodeTables(codes_df)).collect()}
    assert by_format == {("2024-05-01", "Book"): (1, 1), ("2024-05-01", "DVD"): (2, 1), ("2024-05-01", None): (1, 1)}
    top = [(r["rank"], r["bid"], r["checkouts"]) for r in
           circulation.top_titles_by_checkouts(tx, copies, bibs, k=2).orderBy("rank").collect()]
    assert top == [(1, 2, 2), (2, 1, 1)]


def test_patron_activity_and_dormancy(spark):
    rows = [_tx(1, "2024-01-05 10:00:00", branch=3), _tx(2, "2024-06-05 10:00:00", branch=4),
            _tx(2, "2024-06-05 10:00:00", branch=4), _tx(3, "2024-06-06 10:00:00", patron="P2", kind="RN")]
    act = {r["patronid"]: (r["checkouts"], r["branches"]) for r in
           circulation.patron_activity(table(spark, "txlog", rows)).collect()}
    assert act == {"P1": (2, 2)}
    patrons = table(spark, "patrons", [{"patronid": p, "bty": 1, "registered": "2020-01-01 00:00:00"}
                                       for p in ("P1", "P2", "P3")])
    dormant = {r["patronid"] for r in circulation.dormant_patrons(patrons, table(spark, "txlog", rows),
                                                                  dt.datetime(2024, 7, 1), 30).collect()}
    assert dormant == {"P3"}

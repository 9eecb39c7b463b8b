"""Pull lists, purchases, merged records, anonymised logs and wanted returns, on made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

from pyspark.sql import functions as F

from circlens.operators.dimensions import CodeTables
from circlens.operators.groups import linked_groups
from circlens.operators.places import with_places
from circlens.plans import fulfilment, upkeep
from circlens.streaming import wanted_returns
from tables import codes, table


def test_places_run_on_across_tasks(spark):
    rows = [(None if k % 10 == 0 else "busy" if k % 10 < 8 else "calm", k, k % 7) for k in range(2000)]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "name string, n int, size int").repartition(5)
    for keys in (["name"], []):
        so_far, expected = {}, set()
        for name, n, size in sorted(rows, key=lambda row: -row[1]):
            place, total = so_far.get(name if keys else "", (0, 0))
            so_far[name if keys else ""] = place + 1, total + size
            expected.add((name, n, size, place + 1, total + size))
        got = with_places(df, keys, [F.desc("n")], "place", {"total": "size"}).collect()
        assert len(got) == 2000 and set(map(tuple, got)) == expected
    assert with_places(df.limit(0), ["name"], [F.col("n")]).count() == 0


def test_groups_follow_chains_to_their_end(spark):
    ring = [(k, (k + 1) % 40) for k in range(40)]
    hub = [(100, 100 + k) for k in range(1, 60)]
    chance = random.Random(8)
    tree = [(200 + k, 200 + chance.randrange(k)) for k in range(1, 80)]
    links = spark.createDataFrame(ring + hub + tree + [(7, 7), (500, 500), (40, 39)], "a long, b long")
    got = {r["member"]: r["lowest"] for r in linked_groups(links).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 160)} | {k: 200 for k in range(200, 280)}
    assert linked_groups(links.limit(0)).count() == 0


def _holds(*rows):
    names = ("holdid", "placed", "pickupbranch", "transcode")
    return [{"bid": 1, "transcode": "R*"} | dict(zip(names, row)) for row in rows]


def test_holds_meet_copies_at_their_branch_first(spark):
    copies = [{"item": item, "bid": 1, "status": status, "branch": branch, "owningbranch": 1, "media": 1, "location": 9, "cn": ""}
              for item, branch, status in (("a", 3, "S"), ("b", 1, "S"), ("c", 1, "S"), ("d", 4, "C"))]
    holds = _holds((5, "2024-01-02", 1), (4, "2024-01-02", None), (6, "2024-01-01", 4), (7, "2024-01-03", 3),
                   (8, "2023-01-01", 3, "r*"))
    got = fulfilment.hold_pull_list(table(spark, "title_holds", holds), table(spark, "copies", copies),
                                    table(spark, "bibs", []), CodeTables(codes(spark))).collect()
    # Hold 7 came too late for the three copies on the shelf, although one of them is at its branch.
    assert {(r["holdid"], r["item"], r["branch"], r["pickupbranch"]) for r in got} == {(5, "b", 1, 1), (6, "a", 3, 4), (4, "c", 1, None)}
    assert {(r["title"], r["location"], r["call_number"]) for r in got} == {(None, None, None)}


def test_a_later_run_never_keeps_an_id_that_an_earlier_one_removed(spark):
    def row(txid, kind, ts, patron="p", item="a"):
        return {"txid": txid, "transactiontype": kind, "systemtimestamp": ts, "patronid": patron, "item": item}

    log = table(spark, "txlog", [
        row(1, "CH", "2024-01-01"), row(2, "RN", "2024-01-05"), row(3, "CI", "2024-01-09"), row(4, "RN", "2024-01-10"),
        row(5, "CH", "2024-01-11"), row(6, "RN", "2024-01-12"), row(6, "RN", "2024-01-12"), row(7, "FP", "2024-01-13"),
        row(8, "CH", None), row(9, "CH", "2024-01-02", "q", None), row(10, "CI", "2024-02-20", "q", "b"), row(11, "RN", "2024-01-11", "z")])
    patrons = table(spark, "patrons", [{"patronid": "p", "bty": 4}, {"patronid": "q", "bty": 5}])
    kept = []
    for as_of in (dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)):
        rows = upkeep.anonymised_txlog(log, patrons, as_of).collect()
        assert len(rows) == 11 and {r["txid"]: r["patron_type"] for r in rows} == {k: 4 for k in range(1, 9)} | {9: 5, 10: 5, 11: None}
        kept.append({r["txid"] for r in rows if r["patronid"] is not None})
    assert kept == [{5, 6, 10, 11}, {5, 6, 11}]


def test_wanted_returns_are_told_once_after_a_restart(spark, scratch):
    data, landing, out = (os.path.join(scratch, name) for name in ("data", "landing", "out"))
    copy = {"bid": 1, "status": "S", "owningbranch": 1, "media": 1}
    table(spark, "copies", [{"item": "a", **copy}, {"item": "b", **copy, "bid": 2}]).write.parquet(f"{data}/copies.parquet")
    holds = _holds((5, "2024-01-02 09:00:00", 1), (4, "2024-01-02 09:00:00", None), (6, "2024-01-04 12:00:00", 4), (7, "2024-01-03", 3, "X"))
    table(spark, "title_holds", holds).write.parquet(f"{data}/title_holds.parquet")

    def deliver(name, *returns):
        rows = [{"txid": txid, "item": item, "transactiontype": "CI", "systemtimestamp": ts, "envbranch": 3} for txid, item, ts in returns]
        table(spark, "txlog", rows).coalesce(1).write.parquet(f"{landing}/{name}")
        time.sleep(1.1)
        wanted_returns.start_wanted_returns_stream(spark, f"{landing}/*", data, out, f"{scratch}/progress", available_now=True).awaitTermination()
        return sorted((r["txid"], r["waiting"], r["holdid"], r["pickupbranch"]) for r in wanted_returns.read_wanted_returns(spark, out).collect())

    first = [(1, 2, 4, None), (3, 2, 4, None)]
    assert deliver("one", (1, "a", "2024-01-02 09:00:00"), (2, "a", "2024-01-02 08:59:59"), (3, "a", "2024-01-04 11:00:00"),
                   (3, "a", "2024-01-04 11:00:00"), (4, "b", "2024-01-05"), (5, None, "2024-01-05"), (6, "a", None)) == first
    assert deliver("two", (1, "a", "2024-01-02 09:00:00"), (9, "a", "2024-01-05 00:00:00")) == first + [(9, 3, 4, None)]

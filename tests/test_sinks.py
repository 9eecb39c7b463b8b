"""Writers: idempotent histories, snapshots, versions, tab lists and the transaction ingest."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from circlens.plans import circulation, ingest, notices, vendors
from circlens.sources.jdbc import conform
from circlens.sources.tables import read_table
from circlens import schemas
from helpers import spark_rows
from tables import table


def _tx(txid, ts, patron="P1", kind="CH", branch=3):
    return {"txid": txid, "item": "I1", "patronid": patron, "transactiontype": kind, "systemtimestamp": ts,
            "envbranch": branch, "envcode": " bh "}


def test_daily_history_replaces_dates_and_skips_empty_windows(spark, scratch):
    history = os.path.join(scratch, "history")
    day1 = table(spark, "txlog", [_tx(1, "2024-06-29 09:00:00"), _tx(2, "2024-06-29 09:30:00", patron="P2")])
    circulation.append_daily(circulation.circ_trends(day1, dt.date(2024, 6, 29), dt.date(2024, 6, 30)), history)
    day2 = table(spark, "txlog", [_tx(3, "2024-06-30 10:00:00")])
    circulation.append_daily(circulation.circ_trends(day2, dt.date(2024, 6, 30), dt.date(2024, 7, 1)), history)
    # Rerun of the first day with different data replaces it.
    rerun = table(spark, "txlog", [_tx(1, "2024-06-29 09:00:00")])
    circulation.append_daily(circulation.circ_trends(rerun, dt.date(2024, 6, 29), dt.date(2024, 6, 30)), history)
    circulation.append_daily(circulation.circ_trends(rerun, dt.date(2024, 7, 5), dt.date(2024, 7, 6)), history)
    got = sorted((str(r["date"]), r["hour"], r["transactions"]) for r in circulation.read_history(spark, history).collect())
    assert got == [("2024-06-29", 9, 1), ("2024-06-30", 10, 1)]
    assert sorted(os.listdir(os.path.join(history, "year=2024"))) == ["date=2024-06-29", "date=2024-06-30"]


def test_backfill_twice_equals_once(spark, scratch, sf0001):
    history = os.path.join(scratch, "history")
    circulation.run_circ_trends_backfill(spark, sf0001, history)
    once = spark_rows(circulation.read_history(spark, history))
    circulation.run_circ_trends_backfill(spark, sf0001, history)
    assert spark_rows(circulation.read_history(spark, history)) == once
    assert once == spark_rows(circulation.circ_trends_backfill_query(spark, sf0001))


def test_ingest_is_idempotent_and_quarantines(spark, scratch):
    extract = os.path.join(scratch, "extract")
    rows = [_tx(1, "2024-06-29 09:00:00"), _tx(1, "2024-06-29 09:00:00"), _tx(2, None), _tx(3, "2024-06-30 10:00:00", kind="XX"),
            _tx(4, "2024-06-30 10:00:00", patron="  "), _tx(5, "2024-06-30 11:00:00", kind="ch")]
    table(spark, "txlog", rows).write.parquet(extract)
    clean, quarantine = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    ingest.run_ingest_txlog(spark, extract, clean, quarantine)
    first = spark_rows(spark.read.schema(schemas.CLEAN_TXLOG).parquet(clean))
    ingest.run_ingest_txlog(spark, extract, clean, quarantine)
    out = spark.read.schema(schemas.CLEAN_TXLOG).parquet(clean)
    assert spark_rows(out) == first
    assert sorted(r["txid"] for r in out.collect()) == [1, 4]
    assert {r["txid"]: r for r in out.collect()}[4]["patronid"] is None
    assert {r["envcode"] for r in out.collect()} == {"BH"}
    bad = {r["txid"]: r["reason"] for r in spark.read.parquet(quarantine).collect()}
    assert bad == {2: "missing time", 3: "unknown type", 5: "unknown type"}


def test_normalize_copies_round_trip(spark, scratch, sf0001):
    out = os.path.join(scratch, "copies")
    ingest.run_normalize_copies(spark, sf0001, out)
    written = spark.read.parquet(out)
    source = read_table(spark, sf0001, "copies")
    assert written.schema == schemas.COPIES
    assert written.count() == source.count()
    assert written.select("item").exceptAll(source.select("item")).count() == 0
    assert written.filter(F.col("cn") == "").count() == 0


def test_letters_written_in_print_order(spark, scratch, sf001):
    out = os.path.join(scratch, "letters")
    notices.run_patron_notices(spark, sf001, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    letters = [x for x in text.split("\n\f\n") if x.strip()]
    assert len(letters) == notices.patron_notices_query(spark, sf001).count()
    order = {intro: pos for pos, intro in enumerate(notices.INTRO.values())}

    def key(letter):
        section = next(pos for intro, pos in order.items() if intro in letter)
        card = next(line for line in letter.splitlines() if line.startswith("Card number: "))
        return section, card.removeprefix("Card number: ")

    keys = [key(x) for x in letters]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)


def test_conform_types_raw_views(spark):
    raw = spark.createDataFrame(
        [(1, "I1", "5.5", "", "1719792000"), (2, "I2", "n/a", "S", None)],
        "BID long, ITEM string, PRICE string, STATUS string, CREATIONDATE string",
    )
    def decode(col):
        # Made-up encoding for the test: seconds since 1970 stored as text.
        return F.timestamp_seconds(col.try_cast("bigint"))

    df = conform(raw, schemas.COPIES, ts_decoder=decode)
    assert df.schema == schemas.COPIES
    first, second = sorted(df.collect(), key=lambda r: r["bid"])
    assert (first["item"], float(first["price"]), first["status"]) == ("I1", 5.5, None)
    assert second["price"] is None and second["status"] == "S" and second["creationdate"] is None
    assert first["creationdate"] is not None


def test_reports_on_the_ingested_table_skip_deduplication(spark, scratch, sf001, capsys):
    from circlens.sources.tables import read_clean_txlog
    clean, bad = os.path.join(scratch, "clean"), os.path.join(scratch, "bad")
    ingest.run_ingest_txlog(spark, os.path.join(sf001, "txlog.parquet"), clean, bad)
    tx = read_clean_txlog(spark, clean)
    assert spark_rows(circulation.monthly_branch_circulation(tx)) == \
        spark_rows(circulation.monthly_branch_circulation(read_table(spark, sf001, "txlog")))
    circulation.monthly_branch_circulation(tx).explain()
    plan_clean = capsys.readouterr().out
    circulation.monthly_branch_circulation(read_table(spark, sf001, "txlog")).explain()
    plan_raw = capsys.readouterr().out
    assert plan_clean.count("Exchange") < plan_raw.count("Exchange")
    june = read_clean_txlog(spark, clean, "2024-06-01", "2024-07-01")
    june.explain()
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out
    assert june.agg(F.min("event_date")).head()[0] == dt.date(2024, 6, 1)


def _parts_in_order(spark, path):
    """Rows of a written dataset, part file by part file in name order."""
    rows = []
    for root, _, files in sorted(os.walk(path)):
        for name in sorted(f for f in files if f.startswith("part-") and f.endswith(".parquet")):
            rows.extend(spark.read.parquet(os.path.join(root, name)).collect())
    return rows


def test_isbn_check_written_in_list_order(spark, scratch, sf001):
    from circlens.plans import isbn
    out = os.path.join(scratch, "isbn")
    isbn.run_isbn_check(spark, sf001, out, dt.date(2024, 7, 1))
    rows = _parts_in_order(spark, out)
    assert [r["row_no"] for r in rows] == sorted(r["row_no"] for r in rows)
    assert len(rows) == read_table(spark, sf001, "isbn_checklist").count()
    assert {str(r["run_date"]) for r in rows} == {"2024-07-01"}


def test_high_holds_snapshot_is_written_by_format_then_ratio(spark, scratch, sf01):
    from circlens.plans import holds
    path = os.path.join(scratch, "snaps")
    assert holds.run_high_holds(spark, sf01, path, dt.date(2024, 7, 1)) == 1
    rows = _parts_in_order(spark, path)
    keys = [(r["format"] is None, r["format"] or "", r["ratio"], r["bid"]) for r in rows]
    assert len(rows) > 10 and keys == sorted(keys)


def test_history_files_list_branches_then_hours(spark, scratch, sf001):
    history = os.path.join(scratch, "history")
    circulation.run_circ_trends_backfill(spark, sf001, history)
    year = os.path.join(history, "year=2024")
    for day in sorted(os.listdir(year))[:20]:
        rows = _parts_in_order(spark, os.path.join(year, day))
        keys = [(r["branch"], r["hour"]) for r in rows]
        assert keys == sorted(keys), day

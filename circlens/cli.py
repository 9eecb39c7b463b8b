"""Command line for the scheduled report jobs.

Each subcommand reads the extracts in ``--data`` and writes its result to
the given location; ``--as-of`` replaces the clock so a job can be rerun for
any day.  Examples are in the README.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from circlens.config import DEFAULT_FUND_PREFIX, WeedingParams
from circlens.session import build_session


#: Date options of the weeding list, and the columns that they limit.
DATE_RANGES = {"created": "creationdate", "status-changed": "statusdate", "edited": "editdate"}


def _when(text: str | None) -> dt.datetime:
    if not text:
        today = dt.date.today()
        return dt.datetime(today.year, today.month, today.day)
    return dt.datetime.fromisoformat(text)


def _ints(text: str | None) -> list[int] | None:
    return [int(x) for x in text.split(",")] if text else None


def _strs(text: str | None) -> list[str] | None:
    return text.split(",") if text else None


def build_parser() -> argparse.ArgumentParser:
    """Arguments of every job."""
    parser = argparse.ArgumentParser(prog="circlens")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, *, data: bool = True, as_of: bool = True) -> argparse.ArgumentParser:
        p = sub.add_parser(name)
        if data:
            p.add_argument("--data", required=True, help="folder with the Parquet extracts")
        if as_of:
            p.add_argument("--as-of", help="reporting time, ISO format; default today 00:00")
        return p

    p = job("circ-trends-daily", data=False)
    p.add_argument("--history", required=True)
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with the Parquet extracts")
    source.add_argument("--table", help="table kept by ingest-txlog, of which only the day is read")
    job("circ-trends-backfill", as_of=False).add_argument("--history", required=True)
    p = job("high-holds")
    p.add_argument("--snapshots", required=True)
    p = job("high-holds-changes", data=False, as_of=False)
    p.add_argument("--snapshots", required=True)
    p.add_argument("--out", required=True)
    p = job("last-events", data=False)
    p.add_argument("--table", required=True, help="table kept by ingest-txlog")
    p.add_argument("--events", required=True, help="latest events of each copy, brought up to date")
    p.add_argument("--since", type=dt.date.fromisoformat, help="date of the last run; default: read the whole table")
    p.add_argument("--days", type=int, default=5, help="most days before a report's time that it looks back from")
    p = job("active-patrons", data=False, as_of=False)
    p.add_argument("--log", required=True, help="new part of the transaction log")
    p.add_argument("--history", required=True, help="daily history of borrowers, brought up to date")
    p.add_argument("--out", required=True, help="borrowers of the 30 days up to each date")
    p = job("nightly-heat-maps", data=False, as_of=False)
    p.add_argument("--visits", required=True, help="visits and counts kept by date, brought up to date")
    p.add_argument("--out", required=True)
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with the Parquet extracts")
    source.add_argument("--table", help="table kept by ingest-txlog")
    p.add_argument("--since", type=dt.date.fromisoformat, help="first date to read from --table")
    for name in ("hold-pull-list", "holds-purchase-plan", "record-merge-plan", "copy-status-conflicts"):
        job(name, as_of=False).add_argument("--out", required=True)
    job("weeding-pull-list").add_argument("--out", required=True)
    p = job("anonymise-txlog")
    p.add_argument("--out", required=True)
    p.add_argument("--days", type=int, default=30, help="days for which every patron id is kept")
    p = job("long-in-transit")
    p.add_argument("--out", required=True)
    p.add_argument("--events", help="events kept by last-events, read instead of the log")
    p.add_argument("--days", type=int, default=5)
    p = job("vendor-spending")
    p.add_argument("--ledger-history", required=True)
    p.add_argument("--ledger", help="budget sheet as CSV, instead of the extract's ledger")
    p.add_argument("--fund", default=DEFAULT_FUND_PREFIX)
    p = job("isbn-check")
    p.add_argument("--out", required=True)
    p.add_argument("--list", help="text file with one ISBN a line, instead of the extract's list")
    p = job("collection-check")
    p.add_argument("--out", required=True)
    for opt in ("pub-age", "idle-months", "owned-years", "big-circ", "circ-rate"):
        p.add_argument(f"--{opt}", type=float)
    p.add_argument("--statuses")
    p.add_argument("--branches")
    p.add_argument("--locations")
    p.add_argument("--media")
    for opt in DATE_RANGES:
        p.add_argument(f"--{opt}-from", type=dt.datetime.fromisoformat)
        p.add_argument(f"--{opt}-before", type=dt.datetime.fromisoformat)
    job("patron-notices").add_argument("--out", required=True)
    job("log-monitor").add_argument("--out", required=True)
    p = job("heat-maps", data=False, as_of=False)
    p.add_argument("--history", required=True, help="history kept by circ-trends-daily")
    p.add_argument("--out", required=True)
    p.add_argument("--start", type=dt.date.fromisoformat, help="first date")
    p.add_argument("--end", type=dt.date.fromisoformat, help="last date")
    p = job("ingest-txlog", data=False, as_of=False)
    p.add_argument("--extract", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    job("normalize-copies", as_of=False).add_argument("--out", required=True)
    p = job("bucket-tables", as_of=False)
    p.add_argument("--out", required=True)
    p.add_argument("--key", choices=("bid", "item"), default="bid", help="column that reports join on")
    p.add_argument("--buckets", type=int, default=512)
    p = job("snapshot-views", data=False, as_of=False)
    p.add_argument("--url", required=True, help="JDBC address of the database")
    p.add_argument("--out", required=True)
    p.add_argument("--connection", help="JSON file with the connection's properties, such as driver, user and password")
    p.add_argument("--view", action="append", default=[], metavar="NAME=VIEW", help="a view's name in the database, if it differs")
    p.add_argument("--ranges", type=int, default=64, help="parallel reads of a view")
    p = job("compact-circ-trends", data=False, as_of=False)
    p.add_argument("--out", required=True, help="output folder of stream-circ-trends")
    p.add_argument("--compacted", required=True)
    for name in ("stream-circ-trends", "stream-log-alerts", "stream-wanted-returns"):
        p = job(name, data=False, as_of=False)
        p.add_argument("--source", required=True, help="landing folder of arriving files")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="process what is there, then stop")
        if name == "stream-circ-trends":
            p.add_argument("--delay", default="1 day")
        if name == "stream-wanted-returns":
            p.add_argument("--data", required=True, help="folder with the extracts of holds and copies")

    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, start a session and run the job."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"circlens-{args.job}")
    run(spark, args)


def run(spark, args) -> None:
    """Run the parsed job on ``spark``."""
    from circlens.plans import (
        active_patrons, circulation, collection, fulfilment, holds, ingest, isbn, last_events, monitoring, notices, transit, upkeep,
        vendors, visits,
    )
    from circlens.schemas import TXLOG
    from circlens.sources.bucketed import keep_bucketed
    from circlens.sources.sinks import write_lists, write_ordered, write_version
    from circlens.streaming import circ_trends as trends_stream
    from circlens.streaming import log_alerts, wanted_returns

    as_of = _when(getattr(args, "as_of", None))
    if args.job == "circ-trends-daily":
        circulation.run_circ_trends_daily(spark, args.data, args.history, as_of, args.table)
    elif args.job == "circ-trends-backfill":
        circulation.run_circ_trends_backfill(spark, args.data, args.history)
    elif args.job == "high-holds":
        seq = holds.run_high_holds(spark, args.data, args.snapshots, as_of.date())
        print(f"snapshot {as_of.date()} #{seq}")
    elif args.job == "high-holds-changes":
        write_ordered(holds.high_holds_changes_from_snapshots(spark, args.snapshots), args.out, ["change", "bid"])
    elif args.job == "long-in-transit":
        transit.run_long_in_transit(spark, args.data, args.out, as_of, args.days, args.events)
    elif args.job == "last-events":
        print(f"events version {last_events.run_add_events(spark, args.table, args.events, as_of, args.days, args.since)}")
    elif args.job == "active-patrons":
        active_patrons.add_patrons(spark.read.schema(TXLOG).parquet(args.log), args.history)
        rolling = active_patrons.rolling_active_patrons(active_patrons.read_patrons(spark, args.history))
        write_ordered(rolling, args.out, ["date", "branch"])
    elif args.job == "vendor-spending":
        version = vendors.run_vendor_spending(spark, args.data, args.ledger_history, args.fund, as_of, args.ledger)
        print(f"ledger version {version}")
    elif args.job == "isbn-check":
        isbn.run_isbn_check(spark, args.data, args.out, as_of.date(), args.list)
    elif args.job == "collection-check":
        weeding = WeedingParams(pub_age=args.pub_age, idle_months=args.idle_months, owned_years=args.owned_years,
                                big_circ=args.big_circ, circ_rate=args.circ_rate)
        lists = {"status": _strs(args.statuses), "branch": _ints(args.branches),
                 "location": _ints(args.locations), "media": _ints(args.media)}
        given = vars(args)
        ranges = {column: (given[f"{opt.replace('-', '_')}_from"], given[f"{opt.replace('-', '_')}_before"])
                  for opt, column in DATE_RANGES.items()}
        report = collection.collection_check_query(spark, args.data, as_of, ranges, lists, weeding)
        switched = {k: v for k, v in vars(weeding).items() if k != "pub_age_statuses"}
        dates = {column: [str(x) if x else None for x in bounds] for column, bounds in ranges.items() if any(bounds)}
        collection.write_report(report, args.out, {**lists, **switched, **dates}, as_of)
    elif args.job == "patron-notices":
        notices.run_patron_notices(spark, args.data, args.out, as_of)
    elif args.job == "log-monitor":
        alerts = monitoring.log_monitor_query(spark, args.data, as_of)
        write_ordered(alerts, args.out, alerts.columns)
    elif args.job == "heat-maps":
        maps = circulation.branch_heat_maps(circulation.read_history(spark, args.history), args.start, args.end)
        write_ordered(maps, args.out, maps.columns)
    elif args.job == "nightly-heat-maps":
        visits.run_add_visits(spark, args.visits, args.data, args.table, args.since)
        maps = circulation.branch_heat_maps(visits.read_trends(spark, args.visits))
        write_ordered(maps, args.out, ["branch", "hour", "day"])
    elif args.job == "hold-pull-list":
        write_lists(fulfilment.hold_pull_list_query(spark, args.data), args.out, "branch", ["location", "call_number", "holdid"])
    elif args.job == "weeding-pull-list":
        write_lists(collection.weeding_pull_list_query(spark, args.data, as_of), args.out, "branch", ["location", "call_number"])
    elif args.job == "holds-purchase-plan":
        write_ordered(fulfilment.holds_purchase_plan_query(spark, args.data), args.out, ["rank"])
    elif args.job == "record-merge-plan":
        write_ordered(upkeep.record_merge_plan_query(spark, args.data), args.out, ["keep_bid", "bid"])
    elif args.job == "copy-status-conflicts":
        write_ordered(upkeep.copy_status_conflicts_query(spark, args.data), args.out, ["status", "item"])
    elif args.job == "anonymise-txlog":
        print(f"log version {write_version(upkeep.anonymised_txlog_query(spark, args.data, as_of, args.days), args.out)}")
    elif args.job == "ingest-txlog":
        ingest.run_ingest_txlog(spark, args.extract, args.table, args.quarantine)
    elif args.job == "normalize-copies":
        ingest.run_normalize_copies(spark, args.data, args.out)
    elif args.job == "bucket-tables":
        keep_bucketed(spark, args.data, args.out, args.key, args.buckets)
    elif args.job == "snapshot-views":
        properties = None
        if args.connection:
            with open(args.connection) as file:
                properties = json.load(file)
        names = dict(view.split("=", 1) for view in args.view)
        counts = ingest.run_database_snapshot(spark, args.url, args.out, names=names, properties=properties,
                                              num_partitions=args.ranges)
        counts.show(truncate=False)
    elif args.job == "stream-circ-trends":
        q = trends_stream.start_circ_trends_stream(spark, args.source, args.out, args.checkpoint, args.delay,
                                                   available_now=args.once, processing_time=None if args.once else "1 minute")
        q.awaitTermination()
    elif args.job == "compact-circ-trends":
        print(f"compacted up to batch {trends_stream.compact_windows(spark, args.out, args.compacted)}")
    elif args.job == "stream-log-alerts":
        q = log_alerts.start_log_alert_stream(spark, args.source, args.out, args.checkpoint, available_now=args.once,
                                              processing_time=None if args.once else "5 minutes")
        q.awaitTermination()
    elif args.job == "stream-wanted-returns":
        q = wanted_returns.start_wanted_returns_stream(spark, args.source, args.data, args.out, args.checkpoint, available_now=args.once,
                                                       processing_time=None if args.once else "1 minute")
        q.awaitTermination()
    else:
        raise SystemExit(f"unknown job {args.job}")


if __name__ == "__main__":
    main()

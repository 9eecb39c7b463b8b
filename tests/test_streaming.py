"""Streaming jobs: batch equivalence, restarts from the checkpoint and late rows."""

from __future__ import annotations

import datetime as dt
import os
import time

from circlens.plans import monitoring
from circlens.streaming import circ_trends as trends_stream
from circlens.streaming import log_alerts
from tables import table


def _tx(txid, ts, patron, branch=3):
    return {"txid": txid, "item": "I1", "patronid": patron, "transactiontype": "CH", "systemtimestamp": ts,
            "envbranch": branch, "envcode": "BH"}


def _land(spark, folder, name, rows, schema_table):
    """Write one arrival file; spaced in time so the file source sees arrival order."""
    table(spark, schema_table, rows).coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(1.1)


def _run_trends(spark, landing, out, ckpt):
    q = trends_stream.start_circ_trends_stream(spark, os.path.join(landing, "*"), out, ckpt, delay="1 hour",
                                               max_files_per_trigger=1, available_now=True)
    q.awaitTermination()


def _windows(spark, out):
    return {(str(r["window_start"]), r["branch"]): r["transactions"]
            for r in trends_stream.current_windows(spark, out).collect()}


def test_stream_counts_restart_and_late_rows(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    _land(spark, landing, "f1", [_tx(1, "2024-06-01 09:05:00", "A"), _tx(2, "2024-06-01 09:50:00", "A"),
                                 _tx(3, "2024-06-01 10:00:00", "B")], "txlog")
    _land(spark, landing, "f2", [_tx(4, "2024-06-01 09:30:00", "C"), _tx(2, "2024-06-01 09:50:00", "A"),
                                 _tx(5, "2024-06-01 12:00:00", "A", branch=13)], "txlog")
    _run_trends(spark, landing, out, ckpt)
    first = _windows(spark, out)
    assert first == {("2024-06-01 09:00:00", 3): 2, ("2024-06-01 10:00:00", 3): 1}

    # Restart with the same checkpoint: nothing is recounted; a new on-time row updates its window.
    _land(spark, landing, "f3", [_tx(6, "2024-06-01 10:40:00", "D"), _tx(7, "2024-06-01 14:00:00", "E")], "txlog")
    _run_trends(spark, landing, out, ckpt)
    second = _windows(spark, out)
    assert second[("2024-06-01 10:00:00", 3)] == 2 and second[("2024-06-01 09:00:00", 3)] == 2
    assert second[("2024-06-01 14:00:00", 3)] == 1

    # A row far behind the watermark may be dropped; the 09:00 window never goes above the all-rows count.
    _land(spark, landing, "f4", [_tx(8, "2024-06-01 09:10:00", "Z")], "txlog")
    _run_trends(spark, landing, out, ckpt)
    assert _windows(spark, out)[("2024-06-01 09:00:00", 3)] in (2, 3)

    # Compaction: the compacted table plus newer batches give the same answer as all batches.
    compacted = os.path.join(scratch, "compacted")
    upto = trends_stream.compact_windows(spark, out, compacted)
    _land(spark, landing, "f5", [_tx(9, "2024-06-01 14:30:00", "F")], "txlog")
    _run_trends(spark, landing, out, ckpt)
    full = {(str(r["window_start"]), r["branch"]): r["transactions"]
            for r in trends_stream.current_windows(spark, out).collect()}
    merged = {(str(r["window_start"]), r["branch"]): r["transactions"]
              for r in trends_stream.current_windows(spark, out, compacted).collect()}
    assert merged == full and full[("2024-06-01 14:00:00", 3)] == 2 and upto >= 0


def _msg(mid, subject, body, ts="2024-06-30 08:00:00", label="email-logs"):
    # Made-up log message for the test.
    return {"message_id": mid, "thread_id": mid, "label": label, "subject": subject, "body": body, "ts": ts}


def test_alert_stream_raises_each_message_once(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "alerts", "ckpt"))
    first = [_msg(1, "notice run", "Sent 1 out of 2"), _msg(2, "bounce run", "40 Messages found"),
             _msg(3, "other", "Sent 1 out of 2"), _msg(4, "notice run", "x", label="archive")]
    _land(spark, landing, "f1", first, "mail_log")
    _land(spark, landing, "f2", [_msg(1, "notice run", "Sent 1 out of 2"), _msg(5, "notice run", "nothing")], "mail_log")

    def run():
        q = log_alerts.start_log_alert_stream(spark, os.path.join(landing, "*"), out, ckpt, max_files_per_trigger=1,
                                              available_now=True)
        q.awaitTermination()

    run()
    alerts = sorted((r["message_id"], r["label"]) for r in log_alerts.read_alerts(spark, out).collect())
    assert alerts == [(1, "notice_failure"), (2, "bounce_incomplete"), (2, "high_bounce"), (5, "notice_failure")]
    run()                                   # restart, nothing new: no repeats
    assert sorted((r["message_id"], r["label"]) for r in log_alerts.read_alerts(spark, out).collect()) == alerts
    batch = monitoring.message_alerts(monitoring.read_mail_log(
        table(spark, "mail_log", first + [_msg(5, "notice run", "nothing")])))
    assert sorted((r["message_id"], r["label"]) for r in batch.collect()) == alerts


def test_hourly_windows_batch_form(spark):
    rows = [_tx(1, "2024-06-01 23:59:59", "A"), _tx(2, "2024-06-02 00:00:00", "A")]
    out = trends_stream.hourly_patron_windows(table(spark, "txlog", rows)).collect()
    got = sorted((r["window_start"], r["window_end"], r["transactions"]) for r in out)
    assert got == [(dt.datetime(2024, 6, 1, 23), dt.datetime(2024, 6, 2, 0), 1),
                   (dt.datetime(2024, 6, 2, 0), dt.datetime(2024, 6, 2, 1), 1)]


def test_stream_over_real_log_in_arrival_order_stays_within_bounds(spark, scratch, sf001):
    """The log split by txid range arrives file by file; counts must respect the on-time bound."""
    import pandas as pd
    from pyspark.sql import functions as F

    from circlens.config import TREND_EXCLUDED_BRANCHES
    from circlens.sources.tables import read_table

    tx = read_table(spark, sf001, "txlog")
    lo, hi = tx.agg(F.min("txid"), F.max("txid")).head()
    width = (hi - lo) // 6 + 1
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    for k in range(6):
        chunk = tx.filter((F.col("txid") >= lo + k * width) & (F.col("txid") < lo + (k + 1) * width))
        chunk.orderBy("txid").coalesce(1).write.parquet(os.path.join(landing, f"c{k}"))
        time.sleep(1.1)
    q = trends_stream.start_circ_trends_stream(spark, os.path.join(landing, "*"), out, ckpt, delay="1 day",
                                               max_files_per_trigger=1, available_now=True)
    q.awaitTermination()
    got = {(r["window_start"], r["branch"]): r["transactions"] for r in trends_stream.current_windows(spark, out).collect()}

    pdf = tx.select("txid", "patronid", "transactiontype", "systemtimestamp", "envbranch").toPandas()
    pdf = pdf.drop_duplicates("txid").sort_values("txid")
    prior_high = pdf["systemtimestamp"].cummax().shift(1)
    pdf["on_time"] = prior_high.isna() | (pdf["systemtimestamp"] >= prior_high - pd.Timedelta(days=1))
    counted = pdf[(pdf["transactiontype"] == "CH") & pdf["systemtimestamp"].notna() & pdf["envbranch"].notna()
                  & ~pdf["envbranch"].isin(TREND_EXCLUDED_BRANCHES)].copy()
    counted["window_start"] = counted["systemtimestamp"].dt.floor("h")
    upper = counted.groupby(["window_start", "envbranch"])["patronid"].nunique()
    lower = counted[counted["on_time"]].groupby(["window_start", "envbranch"])["patronid"].nunique()
    for (start, branch), n_all in upper.items():
        n_on_time = lower.get((start, branch), 0)
        n = got.get((start.to_pydatetime(), int(branch)), 0)
        assert n_on_time <= n <= n_all, (start, branch, n_on_time, n, n_all)
    assert set(got) <= {(s.to_pydatetime(), int(b)) for s, b in upper.index}

"""Edge cases of letter rendering and of the job-log monitor."""

from __future__ import annotations

import datetime as dt

from circlens.operators.dimensions import CodeTables
from circlens.plans import monitoring, notices
from tables import codes, table


def test_salutations(spark):
    # Made-up names for the test.
    pats = table(spark, "patrons", [
        {"patronid": "1", "firstname": "MARY ANN", "bty": 1, "registered": "2020-01-01 00:00:00"},
        {"patronid": "2", "firstname": "JEAN-LUC", "bty": 1, "registered": "2020-01-01 00:00:00"},
        {"patronid": "3", "firstname": None, "lastname": "SMITH", "bty": 1, "registered": "2020-01-01 00:00:00"},
        {"patronid": "4", "firstname": "ÉLODIE", "bty": 1, "registered": "2020-01-01 00:00:00"},
        {"patronid": "5", "firstname": "   ", "lastname": " o'BRIEN ", "bty": 1, "registered": "2020-01-01 00:00:00"},
        {"patronid": "6", "bty": 1, "registered": "2020-01-01 00:00:00"},
    ])
    out = {r["patronid"]: r["salutation"] for r in notices.patron_salutations(pats).collect()}
    assert out == {"1": "Mary Ann", "2": "Jean-luc", "3": "Smith", "4": "Élodie", "5": "O'brien", "6": None}


def test_money_and_date_text(spark):
    rows = [{"noticeid": i, "noticetype": "L1", "amountdebited": c, "dueornotneededafterdate": d}
            for i, (c, d) in enumerate([(0, "2024-07-01 10:00:00"), (5, None), (1250, None), (1200, None),
                                        (123456, None), (None, None)])]
    df = table(spark, "notices", rows + [{"noticeid": 99, "noticetype": "HL", "amountdebited": 7}])
    amounts = {r["noticeid"]: r["amount"] for r in notices.billing_amounts(df).collect()}
    assert amounts == {0: "$0.00", 1: "$0.05", 2: "$12.50", 3: "$12.00", 4: "$1234.56", 5: None}
    text = {r["noticeid"]: (r["letter_date"], r["due_text"]) for r in
            notices.notice_date_text(df, dt.datetime(2024, 12, 30)).collect()}
    assert text[0] == ("December 30, 2024", "Monday, July 1, 2024")
    assert text[1] == ("December 30, 2024", None)


def _notice(nid, ntype, date, item="I1", patron="P1", branch=1):
    return {"noticeid": nid, "item": item, "patronid": patron, "noticetype": ntype, "noticeformat": "f",
            "noticedeliverytype": "P", "processed": "N", "media": 1, "location": 1, "noticebranch": branch,
            "holdingbranch": 3, "amountdebited": 250, "noticedate": date, "transdate": date,
            "dueornotneededafterdate": "2024-07-08 00:00:00", "lastactiondate": date}


def _catalogue(spark):
    # Made-up patrons, copies and titles for the test.
    patrons = table(spark, "patrons", [
        {"patronid": "P1", "firstname": "ADA", "lastname": "BYRON", "street1": "1 Main St", "city1": "Town",
         "zip1": "00001", "bty": 1, "registered": "2020-01-01 00:00:00"},
        {"patronid": "P2", "firstname": "BO", "bty": 12, "registered": "2020-01-01 00:00:00"},
    ])
    copies = table(spark, "copies", [{"item": f"I{i}", "bid": 1, "status": "C", "cn": f"CN{i}", "branch": 1,
                                      "owningbranch": 1, "location": 1, "media": 1, "circhistory": 0,
                                      "cumulativehistory": 0, "inhousecirc": 0, "editdate": "2020-01-01 00:00:00"}
                                     for i in range(1, 5)])
    bibs = table(spark, "bibs", [{"bid": 1, "title": "A Title", "author": None, "bibtype": 0, "acqtype": 0, "tags": []}])
    return patrons, copies, bibs


def test_monday_lookback_and_grouping(spark):
    patrons, copies, bibs = _catalogue(spark)
    rows = [
        _notice(1, "L1", "2024-06-28 12:00:00", item="I2"),     # Friday noon
        _notice(2, "L1", "2024-06-28 13:00:00", item="I1"),
        _notice(3, "HL", "2024-06-29 09:00:00", item="I3"),
        _notice(4, "O1", "2024-06-29 09:00:00", item="I4"),     # not a printed section
        _notice(5, "O2", "2024-06-29 09:00:00", patron="P2"),    # excluded patron type
        _notice(6, "L1", "2024-06-28 14:00:00", item="I1"),     # queued twice: listed twice
        dict(_notice(7, "O2", "2024-06-30 09:00:00"), processed="Y"),
    ]
    df = table(spark, "notices", rows)
    monday = dt.datetime(2024, 7, 1, 7, 0)
    groups = {(r["section"], r["patronid"]): (r["n_items"], list(r["items"])) for r in
              notices.notice_item_groups(df, patrons, copies, bibs, CodeTables(codes(spark)), monday).collect()}
    assert groups == {("billing", "P1"): (3, ["I1", "I1", "I2"]), ("hold", "P1"): (1, ["I3"])}
    tuesday = dt.datetime(2024, 7, 2, 7, 0)
    assert notices.notice_item_groups(df, patrons, copies, bibs, CodeTables(codes(spark)), tuesday).count() == 0


def test_letters_render_without_nulls(spark):
    patrons, copies, bibs = _catalogue(spark)
    df = table(spark, "notices", [_notice(1, "L1", "2024-06-30 12:00:00", branch=13),
                                  _notice(2, "HL", "2024-06-30 12:00:00", item="I3")])
    letters = {r["section"]: r["letter"] for r in notices.patron_notices(
        df, patrons, copies, bibs, CodeTables(codes(spark)), dt.datetime(2024, 7, 1)).collect()}
    billing, hold = letters["billing"], letters["hold"]
    assert "null" not in billing.lower() and "None" not in billing
    assert billing.startswith("Library Administration\n1 Library Plaza")     # branch 13 has no street
    assert "Dear Ada," in billing and "$2.50" in billing and "barcode I1" in billing
    assert hold.startswith("Alderwood Library\n12 Quarry Lane") and "pick up at Alderwood Library" in hold


def test_return_addresses(spark):
    df = table(spark, "notices", [{"noticeid": i, "noticebranch": b} for i, b in enumerate([1, 13, 14, 77])])
    out = {r["noticeid"]: r["return_name"] for r in
           notices.letter_return_addresses(df, CodeTables(codes(spark))).collect()}
    assert out == {0: "Alderwood Library", 1: "Library Administration", 2: "Library Administration",
                   3: "Library Administration"}


# Made-up log bodies for the test.
def _msg(mid, subject, body, thread=None, ts="2024-06-30 08:00:00", label="email-logs"):
    return {"message_id": mid, "thread_id": thread if thread is not None else mid, "label": label,
            "subject": subject, "body": body, "ts": ts}


RELAY = "SMTP Server: relay.example.org"
BOUNCE_DONE = "Entering OutputManager Shutdown\nDONE PARSING EMAIL"


def test_notice_checks(spark):
    rows = [_msg(1, "notice run", f"Sent 49 out of 49\n{RELAY}"), _msg(2, "notice run", f"Sent 50 out of 50\n{RELAY}"),
            _msg(3, "notice run", f"Sent 300 out of 300\n{RELAY}"), _msg(4, "notice run", f"Sent 301 out of 301\n{RELAY}"),
            _msg(5, "notice run", f"Sent 99 out of 100\n{RELAY}"), _msg(6, "notice run", "Sent 10 out of 10"),
            _msg(7, "notice run", f"no counts {RELAY}"), _msg(8, "Notice run", "x"),
            _msg(9, "notice run", f"Sent 0012345 out of 12345\n{RELAY}"),
            _msg(10, "notice run", f"Sent 123456789012345678901234 out of 123456789012345678901234\n{RELAY}"),
            _msg(11, "notice run", f"Sent 123456789012345678901234 out of 123456789012345678901235\n{RELAY}")]
    out = {r["message_id"]: (r["failure"], r["high_volume"], r["low_volume"]) for r in
           monitoring.notice_run_checks(table(spark, "mail_log", rows)).collect()}
    assert out == {1: (False, False, True), 2: (False, False, False), 3: (False, False, False),
                   4: (False, True, False), 5: (True, False, False), 6: (True, False, True),
                   7: (True, False, False), 9: (False, True, False), 10: (False, True, False),
                   11: (True, False, False)}


def test_bounce_checks(spark):
    rows = [_msg(i, "bounce run", f"{n} Messages found\n{BOUNCE_DONE}") for i, n in enumerate([4, 5, 35, 36], start=1)]
    rows += [_msg(5, "bounce run", "36 Messages found\nentering outputmanager shutdown"),
             _msg(6, "bounce run", BOUNCE_DONE)]
    out = {r["message_id"]: (r["incomplete"], r["high_bounce"], r["low_bounce"]) for r in
           monitoring.bounce_run_checks(table(spark, "mail_log", rows)).collect()}
    assert out == {1: (False, False, True), 2: (False, False, False), 3: (False, False, False),
                   4: (False, True, False), 5: (True, True, False), 6: (True, False, False)}


def test_log_monitor_window_first_message_and_repeats(spark):
    rows = [
        _msg(1, "notice run", "Sent 10 out of 12", thread=1, ts="2024-06-30 09:00:00"),
        _msg(2, "bounce run", "1 Messages found", thread=1, ts="2024-06-30 10:00:00"),   # not first in thread
        _msg(3, "bounce run", "40 Messages found", thread=2, ts="2024-06-30 00:00:00"),  # exactly 24h: excluded
        _msg(4, "bounce run", f"2 Messages found\n{BOUNCE_DONE}", thread=3, ts="2024-06-30 23:59:59"),
        _msg(4, "bounce run", f"2 Messages found\n{BOUNCE_DONE}", thread=3, ts="2024-06-30 23:59:59"),
        _msg(5, "notice run", "Sent 1 out of 2", thread=4, ts="2024-06-30 12:00:00", label="archive"),
    ]
    out = sorted((r["thread_id"], r["label"]) for r in
                 monitoring.log_monitor(table(spark, "mail_log", rows), dt.datetime(2024, 7, 1)).collect())
    assert out == [(1, "notice_failure"), (3, "low_bounce")]


def test_recent_threads(spark):
    rows = [_msg(1, "a", "b", thread=1, ts="2024-06-01 00:00:00"), _msg(2, "a", "b", thread=1, ts="2024-06-05 00:00:00"),
            _msg(3, "a", "b", thread=2, ts="2024-06-05 00:00:00"), _msg(4, "a", "b", thread=3, ts="2024-06-02 00:00:00"),
            _msg(5, "a", "b", thread=3, ts="2024-06-02 00:00:00"), _msg(6, "a", "b", thread=9, label="archive")]
    out = [(r["rank"], r["thread_id"], r["first_message_id"]) for r in
           monitoring.recent_threads(table(spark, "mail_log", rows), k=2).orderBy("rank").collect()]
    assert out == [(1, 2, 3), (2, 1, 1)]

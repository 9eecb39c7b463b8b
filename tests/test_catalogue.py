"""Edge cases of the ISBN lookups and the collection (weeding) reports."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from circlens.config import WeedingFlagParams, WeedingParams
from circlens.operators.dimensions import CodeTables
from circlens.plans import collection, isbn
from tables import codes, table

AS_OF = dt.datetime(2024, 7, 1)


def _bib(bid, tags, **kw):
    """A made-up title with made-up catalogue tags (ISBNs and the like) for the tests."""
    return {"bid": bid, "title": f"T{bid}", "bibtype": 0, "acqtype": 0,
            "tags": [{"tagid": bid * 10 + i, "tagnumber": n, "worddata": w} for i, (n, w) in enumerate(tags)], **kw}


def test_isbn_check_example_and_non_matches(spark):
    bibs = table(spark, "bibs", [
        _bib(7, [("020", "9780000000002 (pbk.)")]), _bib(3, [("020", "9780000000002")]),
        _bib(5, [("245", "9781111111111")]), _bib(6, [("024", "97800000000")]),
    ])
    checklist = table(spark, "isbn_checklist", [
        {"row_no": 1, "isbn": "978-0-00-000000-2"}, {"row_no": 2, "isbn": ""}, {"row_no": 3, "isbn": "9781111111111"},
        {"row_no": 4, "isbn": None}, {"row_no": 5, "isbn": " 978000000000x "}, {"row_no": 6, "isbn": "978-0-00-000000-2"},
    ])
    out = {r["row_no"]: (r["isbn"], r["bid"], r["result"]) for r in isbn.isbn_check(checklist, bibs).collect()}
    assert out[1] == ("9780000000002", 3, "BID 3")
    assert out[6] == out[1]
    assert out[2] == ("", None, "")
    assert out[3] == ("9781111111111", None, "")
    assert out[4] == (None, None, "")
    assert out[5] == ("978000000000X", None, "")


def _naive_prefix(probes, tags):
    return {(r, b) for r, p in probes if p for b, n, w in tags if n in ("020", "024", "028") and w is not None
            and w.startswith(p)}


words = st.text(alphabet="0123456789Xx -", min_size=0, max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(words, min_size=1, max_size=6), st.lists(st.tuples(st.sampled_from(["020", "024", "245"]), words),
                                                         min_size=1, max_size=8))
def test_prefix_join_equals_naive_join(spark, raw_probes, raw_tags):
    bibs = table(spark, "bibs", [_bib(i, [t]) for i, t in enumerate(raw_tags)])
    checklist = table(spark, "isbn_checklist", [{"row_no": i, "isbn": p} for i, p in enumerate(raw_probes)])
    got = {(r["row_no"], r["bid"]) for r in isbn.isbn_tag_matches(checklist, bibs).collect()}
    cleaned = [(i, "".join(c for c in p.upper() if c in "0123456789X")) for i, p in enumerate(raw_probes)]
    assert got == _naive_prefix(cleaned, [(i, n, w) for i, (n, w) in enumerate(raw_tags)])
    assert isbn.isbn_check(checklist, bibs).count() == len(raw_probes)


def test_identifiers_match_within_their_range(spark):
    """Probes just shorter and longer than a range, and tags that share a range but go on differently."""
    stored = ["97800000", "978000000", "9780000000", "97800000000", "9780000000002 (pbk.)", "9780000000019", "978000000X",
              "9780000000002", "x9780000000", "", None]
    tags = [("020", text) for text in stored]
    bibs = table(spark, "bibs", [_bib(i, [tag]) for i, tag in enumerate(tags)] + [_bib(99, tags)])
    probes = ["9", "978000000", "9780000000", "97800000000", "9780000000002", "978000000000", "97800000000021", "978000000X1"]
    checklist = table(spark, "isbn_checklist", [{"row_no": i, "isbn": probe} for i, probe in enumerate(probes)])
    expected = _naive_prefix(enumerate(probes), [(i, *tag) for i, tag in enumerate(tags)] + [(99, *tag) for tag in tags])
    assert {tuple(r) for r in isbn.isbn_tag_matches(checklist, bibs).collect()} == expected
    lowest = {i: min((bid for row, bid in expected if row == i), default=None) for i in range(len(probes))}
    assert {r["row_no"]: r["bid"] for r in isbn.isbn_check(checklist, bibs).collect()} == lowest


def test_a_list_of_whole_isbns_takes_each_tag_once(spark):
    tags = spark.createDataFrame([(k, f"978{k:010d}") for k in range(50)] + [(50, "0000000001")], "bid long, worddata string")
    probes = spark.createDataFrame([("9780000000001",), ("0000000001",), ("",), (None,)], "probe string")
    ranged = isbn._in_ranges(tags, probes, "probe", "worddata")
    assert ranged.count() == tags.count()
    assert {r["bid"] for r in isbn.prefix_matches(probes, tags).collect()} == {1, 50}


def test_duplicate_isbns_ignore_formatting(spark):
    bibs = table(spark, "bibs", [
        _bib(1, [("020", "978-1-23 (pbk.)")]), _bib(2, [("020", "97812 3")]), _bib(3, [("020", "97812")]),
        _bib(4, [("024", "978123")]), _bib(5, [("020", "")]), _bib(6, [("020", "(pbk.)")]),
        _bib(2, [("020", "978123")]),
    ])
    out = [(r["isbn"], r["n_titles"], list(r["bids"])) for r in isbn.duplicate_isbn_titles(bibs).collect()]
    assert out == [("978123", 2, [1, 2])]


def test_catalog_tags_row_count_law(spark):
    bibs = table(spark, "bibs", [_bib(1, [("020", "a"), ("020", "a")]), _bib(2, [])])
    assert isbn.catalog_tags(bibs).count() == 2


def _copy(item, created_years, status="S", circs=0, statusdate=None, **kw):
    created = AS_OF - dt.timedelta(days=365 * created_years)
    row = {"item": item, "bid": 1, "status": status, "branch": 1, "owningbranch": 1, "location": 1, "media": 1,
           "creationdate": created.isoformat(sep=" "), "statusdate": statusdate, "editdate": "2024-01-01 00:00:00",
           "circhistory": 0, "cumulativehistory": circs, "inhousecirc": 0}
    row.update(kw)
    return row


def _flags(spark, copies, txlog=(), publishing="2000"):
    bibs = table(spark, "bibs", [_bib(1, [], publishingdate=publishing)])
    return {r["item"]: r["flag"] for r in collection.weeding_flags(
        table(spark, "copies", copies), bibs, table(spark, "txlog", list(txlog)), CodeTables(codes(spark)), AS_OF,
        WeedingFlagParams()).collect()}


def test_weeding_flag_priorities(spark):
    recent = (AS_OF - dt.timedelta(days=30)).isoformat(sep=" ")
    out = _flags(spark, [
        _copy("heavy", 2, circs=101, statusdate=recent),
        _copy("constant", 2, circs=100, statusdate=recent),
        _copy("never", 4, circs=0),
        _copy("idle", 4, circs=3),
        _copy("old_out", 1, status="C", circs=1, statusdate=recent),
        _copy("long_owned", 12, circs=20, statusdate=recent),
        _copy("young", 1, circs=0),
    ], publishing="1990")
    assert out == {
        "heavy": "Heavily circulated", "constant": "Constantly circulating", "never": "Never circulated",
        "idle": "No recent activity", "old_out": "Old and checked out", "long_owned": "Long owned, still active",
        "young": None,
    }


def test_last_checkout_overrides_status_date(spark):
    old_status = (AS_OF - dt.timedelta(days=2000)).isoformat(sep=" ")
    tx = [{"txid": 1, "item": "a", "transactiontype": "CH", "systemtimestamp": "2024-06-01 10:00:00"}]
    out = _flags(spark, [_copy("a", 5, circs=5, statusdate=old_status), _copy("b", 5, circs=5, statusdate=old_status)], tx)
    assert out == {"a": None, "b": "No recent activity"}


def test_weeding_candidates_optional_filters(spark):
    bibs = table(spark, "bibs", [_bib(1, [], publishingdate=" 2001 "), _bib(2, [], bibtype=1)])
    cps = [_copy("a", 10, circs=50, statusdate="2020-01-01 00:00:00"), _copy("b", 0, circs=0),
           _copy("c", 3, circs=2, statusdate="2024-06-01 00:00:00", status="C"), _copy("d", 10, bid=2)]
    cps_df = table(spark, "copies", cps)
    everything = {r["item"] for r in collection.weeding_candidates(cps_df, bibs, AS_OF).collect()}
    assert everything == {"a", "b", "c"}
    idle = {r["item"] for r in collection.weeding_candidates(cps_df, bibs, AS_OF, WeedingParams(idle_months=36)).collect()}
    assert idle == {"a"}
    rate = {r["item"] for r in collection.weeding_candidates(cps_df, bibs, AS_OF, WeedingParams(circ_rate=5)).collect()}
    assert rate == {"a"}
    pub = {r["item"] for r in collection.weeding_candidates(cps_df, bibs, AS_OF, WeedingParams(pub_age=20)).collect()}
    assert pub == {"c"}


def test_publication_years(spark):
    texts = ["c2015", "[2003?]", "n.d.", "2001.", "", None, " 1999 ", "12345", "０１２３"]
    bibs = table(spark, "bibs", [_bib(i, [], publishingdate=t) for i, t in enumerate(texts)])
    out = {r["bid"]: r["pub_year"] for r in collection.publication_years(bibs).collect()}
    assert out == {0: None, 1: None, 2: None, 3: None, 4: None, 5: None, 6: 1999, 7: None, 8: None}


def test_code_and_date_filters(spark):
    cps = table(spark, "copies", [
        _copy("a", 1, status="S", branch=1, location=2, media=1),
        _copy("b", 1, status="C", branch=3, location=None, media=2),
        dict(_copy("c", 1, status="S", branch=1, location=1), creationdate="2024-01-01 00:00:00"),
    ])
    got = {r["item"] for r in collection.copies_by_codes(cps, statuses=["S"]).collect()}
    assert got == {"a", "c"}
    got = {r["item"] for r in collection.copies_by_codes(cps, statuses=[], locations=[1, 2]).collect()}
    assert got == {"a", "c"}
    got = {r["item"] for r in collection.copies_by_dates(
        cps, creationdate=(dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2))).collect()}
    assert got == {"c"}
    got = {r["item"] for r in collection.copies_by_dates(
        cps, creationdate=(None, dt.datetime(2024, 1, 1))).collect()}
    assert got == {"a", "b"}
    got = {r["item"] for r in collection.copies_by_dates(cps, statusdate=(dt.datetime(2000, 1, 1), None)).collect()}
    assert got == set()


def test_flag_and_turnover_bands(spark):
    from circlens.functions.bands import flag_category, stock_band, turnover_band
    from pyspark.sql import functions as F
    df = spark.createDataFrame(
        [("Never circulated", "On shelf", 1.0, "Understocked"), (None, "Search for missing", 0.59, "fine"),
         (None, "On shelf", 0.6, None), ("Heavily circulated", "Lost", None, "overstocked")],
        "flag string, status string, turnover double, level string",
    )
    out = [tuple(r) for r in df.select(flag_category(F.col("flag"), F.col("status")), turnover_band(F.col("turnover")),
                                       stock_band(F.col("level"))).collect()]
    assert out == [("zero_circs", "high", "understocked"), ("missing", "low", None), (None, "normal", None),
                   ("worn", None, "overstocked")]

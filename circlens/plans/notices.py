"""Printed patron notices: the day's selection, grouping and letter text.

Every step is a column expression or a grouped aggregate, so rendering a
day's letters is one distributed job; the only ordered step is the final
print order, which sorts letters, not notices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlens.config import DEFAULT_AS_OF, NoticeRules, ReturnAddress
from circlens.functions.text import (
    long_date_text, money_text, salutation, trimmed_or_null, weekday_date_text,
)
from circlens.functions.time import ts_lit
from circlens.operators.dimensions import CodeTables
from circlens.sources.tables import Tables

RULES = NoticeRules()


def patron_salutations(patrons: DataFrame) -> DataFrame:
    """The name each patron is greeted by."""
    return patrons.select("patronid", salutation(F.col("firstname"), F.col("lastname")).alias("salutation"))


PATRON_SALUTATIONS_SQL = """
WITH n AS (SELECT patronid, lower(COALESCE(NULLIF(regexp_replace(firstname, '^\\s+|\\s+$', '', 'g'), ''), NULLIF(regexp_replace(lastname, '^\\s+|\\s+$', '', 'g'), ''))) AS s FROM patrons)
SELECT patronid,
  CASE WHEN s IS NOT NULL THEN
    array_to_string(list_transform(string_split(s, ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END AS salutation
FROM n
"""


def billing_amounts(notices: DataFrame, rules: NoticeRules = RULES) -> DataFrame:
    """Billing notice amounts as dollar text."""
    return notices.filter(F.col("noticetype").isin(*rules.billing_types)).select(
        "noticeid", money_text(F.col("amountdebited")).alias("amount")
    )


BILLING_AMOUNTS_SQL = """
SELECT noticeid, '$' || printf('%.2f', amountdebited / 100.0) AS amount
FROM notices WHERE noticetype IN ('L1', 'L2')
"""


def notice_date_text(notices: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Letter date and due/pickup date as text."""
    return notices.select(
        "noticeid",
        long_date_text(ts_lit(as_of)).alias("letter_date"),
        weekday_date_text(F.col("dueornotneededafterdate")).alias("due_text"),
    )


NOTICE_DATE_TEXT_SQL = """
SELECT noticeid, strftime(TIMESTAMP '2024-07-01 00:00:00', '%B %-d, %Y') AS letter_date,
  strftime(dueornotneededafterdate, '%A, %B %-d, %Y') AS due_text
FROM notices
"""


def _return_address(addr: ReturnAddress) -> dict[str, Column]:
    has_street = trimmed_or_null(F.col("b_street")).isNotNull()
    return {
        "return_name": F.when(has_street, F.col("b_name")).otherwise(F.lit(addr.name)),
        "return_street": F.when(has_street, F.col("b_street")).otherwise(F.lit(addr.street)),
        "return_city": F.when(has_street, F.col("b_city")).otherwise(F.lit(addr.city)),
        "return_zip": F.when(has_street, F.col("b_zip")).otherwise(F.lit(addr.zip)),
    }


def _issuing_branch(codes: CodeTables) -> DataFrame:
    return codes.branches("noticebranch", b_name="name", b_street="street", b_city="city", b_zip="zip")


def letter_return_addresses(notices: DataFrame, codes: CodeTables, addr: ReturnAddress = ReturnAddress()) -> DataFrame:
    """Return address per notice: the issuing branch, or the default when it has no street."""
    df = notices.select("noticeid", "noticebranch").join(_issuing_branch(codes), "noticebranch", "left")
    return df.select("noticeid", *[c.alias(n) for n, c in _return_address(addr).items()])


LETTER_RETURN_ADDRESSES_SQL = """
WITH b AS (SELECT number, name, street, city, zip FROM codes WHERE kind = 'branch'),
j AS (SELECT n.noticeid, b.*, NULLIF(regexp_replace(b.street, '^\\s+|\\s+$', '', 'g'), '') IS NOT NULL AS ok
      FROM notices n LEFT JOIN b ON n.noticebranch = b.number)
SELECT noticeid,
  CASE WHEN ok THEN name ELSE 'Library Administration' END AS return_name,
  CASE WHEN ok THEN street ELSE '1 Library Plaza' END AS return_street,
  CASE WHEN ok THEN city ELSE 'Alderwood' END AS return_city,
  CASE WHEN ok THEN zip ELSE '07101' END AS return_zip
FROM j
"""


def lookback_days(as_of: dt.datetime, rules: NoticeRules = RULES) -> int:
    """Monday runs look back over the weekend."""
    return rules.monday_lookback_days if as_of.weekday() == 0 else rules.weekday_lookback_days


def _section(noticetype: Column, rules: NoticeRules) -> Column:
    expr = None
    for code, name in rules.sections:
        expr = F.when(noticetype == code, F.lit(name)) if expr is None else expr.when(noticetype == code, F.lit(name))
    return expr


def _section_order(section: Column, rules: NoticeRules) -> Column:
    expr = None
    for pos, (_, name) in enumerate(rules.sections):
        expr = F.when(section == name, F.lit(pos)) if expr is None else expr.when(section == name, F.lit(pos))
    return expr


def selected_notices(notices: DataFrame, patrons: DataFrame, copies: DataFrame, bibs: DataFrame,
                     codes: CodeTables, as_of: dt.datetime = DEFAULT_AS_OF, rules: NoticeRules = RULES) -> DataFrame:
    """The day's printable notices with everything a letter needs.

    A notice without a qualifying patron, copy, title or code row is dropped.
    """
    since = ts_lit(as_of - dt.timedelta(days=lookback_days(as_of, rules)))
    picked = notices.filter(
        (F.col("noticedeliverytype") == F.lit(rules.delivery_type))
        & (F.col("processed") == F.lit(rules.unprocessed))
        & (F.col("noticedate") >= since)
    ).withColumn("section", _section(F.col("noticetype"), rules)).filter(F.col("section").isNotNull())
    people = patrons.filter(~F.col("bty").isin(*rules.excluded_patron_types)).select(
        "patronid", "firstname", "middlename", "lastname", "suffixname", "street1", "city1", "state1", "zip1"
    )
    return (
        picked.join(people, "patronid")
        .join(copies.select("item", "bid", "cn"), "item")
        .join(bibs.select("bid", "title", "author"), "bid")
        .join(codes.media("media", media_name="name"), "media")
        .join(codes.locations("location", location_name="name"), "location")
        .join(_issuing_branch(codes), "noticebranch")
        .join(codes.branches("holdingbranch", holding_name="name"), "holdingbranch")
    )


def notice_item_groups(notices: DataFrame, patrons: DataFrame, copies: DataFrame, bibs: DataFrame,
                       codes: CodeTables, as_of: dt.datetime = DEFAULT_AS_OF, rules: NoticeRules = RULES) -> DataFrame:
    """Per letter section and patron, the item barcodes one letter lists."""
    sel = selected_notices(notices, patrons, copies, bibs, codes, as_of, rules)
    grouped = sel.groupBy("section", "patronid").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.array_sort(F.collect_list(F.struct("item", "noticedate"))).alias("lines"),
    )
    return grouped.select("section", "patronid", "n_items", F.transform("lines", lambda x: x["item"]).alias("items"))


NOTICE_ITEM_GROUPS_SQL = """
WITH n AS (
  SELECT n.*, CASE n.noticetype WHEN 'L1' THEN 'billing' WHEN 'HL' THEN 'hold' WHEN 'O2' THEN 'overdue' END AS section
  FROM notices n
  WHERE n.noticedeliverytype = 'P' AND n.processed = 'N'
    AND n.noticedate >= TIMESTAMP '2024-07-01 00:00:00' - INTERVAL 3 DAY
),
k AS (
  SELECT n.* FROM n
  JOIN patrons p ON n.patronid = p.patronid AND p.bty NOT IN (12, 14)
  JOIN copies c ON n.item = c.item
  JOIN bibs b ON c.bid = b.bid
  JOIN (SELECT number FROM codes WHERE kind = 'media') m ON n.media = m.number
  JOIN (SELECT number FROM codes WHERE kind = 'location') l ON n.location = l.number
  JOIN (SELECT number FROM codes WHERE kind = 'branch') nb ON n.noticebranch = nb.number
  JOIN (SELECT number FROM codes WHERE kind = 'branch') hb ON n.holdingbranch = hb.number
  WHERE n.section IS NOT NULL
)
SELECT section, patronid, COUNT(*) AS n_items, list(item ORDER BY item, noticedate) AS items
FROM k GROUP BY section, patronid
"""

# ---------------------------------------------------------------- letters ---

INTRO = {
    "billing": "Our records show that the items below are long overdue and have been billed to your account.",
    "hold": "Good news: the items below that you asked for are waiting for you.",
    "overdue": "The items below are past their due date. Please return or renew them soon.",
}
OUTRO = {
    "billing": "If you have already returned these items, please contact us so we can correct your account.",
    "hold": "Items not collected by the date shown will go to the next person waiting.",
    "overdue": "Thank you for using the library.",
}


def _item_line(section: Column) -> Column:
    """Text of one listed item; missing fields are skipped, never printed as null."""
    base = F.concat_ws(
        ", ",
        F.col("title"),
        F.when(F.col("author").isNotNull(), F.concat(F.lit("by "), F.col("author"))),
        F.when(trimmed_or_null(F.col("cn")).isNotNull(), F.concat(F.lit("call number "), F.col("cn"))),
    )
    due = weekday_date_text(F.col("dueornotneededafterdate"))
    billing = F.concat_ws(", ", base, F.concat(F.lit("barcode "), F.col("item")), F.concat(F.lit("due "), due),
                          F.concat(F.lit("amount "), money_text(F.col("amountdebited"))))
    hold = F.concat_ws(", ", base, F.concat(F.lit("pick up at "), F.col("b_name")),
                       F.concat(F.lit("by "), due))
    overdue = F.concat_ws(", ", base, F.concat(F.lit("barcode "), F.col("item")), F.concat(F.lit("due "), due))
    return F.concat(
        F.lit("- "),
        F.when(section == "billing", billing).when(section == "hold", hold).otherwise(overdue),
    )


def patron_notices(notices: DataFrame, patrons: DataFrame, copies: DataFrame, bibs: DataFrame, codes: CodeTables,
                   as_of: dt.datetime = DEFAULT_AS_OF, rules: NoticeRules = RULES,
                   addr: ReturnAddress = ReturnAddress()) -> DataFrame:
    """One rendered letter per patron and section, with its print position.

    Items are ordered by barcode then notice date; the header (return
    address) comes from the first of them.
    """
    sel = selected_notices(notices, patrons, copies, bibs, codes, as_of, rules).withColumns(_return_address(addr))
    lines = sel.select(
        "section", "patronid", "firstname", "middlename", "lastname", "suffixname", "street1", "city1", "state1",
        "zip1",
        F.struct(
            "item", "noticedate", _item_line(F.col("section")).alias("line"),
            "return_name", "return_street", "return_city", "return_zip",
        ).alias("entry"),
    )
    grouped = lines.groupBy("section", "patronid").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.array_sort(F.collect_list("entry")).alias("entries"),
        F.first(F.struct("firstname", "middlename", "lastname", "suffixname", "street1", "city1", "state1", "zip1"),
                ignorenulls=True).alias("p"),
    )
    first = F.col("entries")[0]
    full_name = F.concat_ws(" ", *[trimmed_or_null(F.col(f"p.{c}")) for c in ("firstname", "middlename", "lastname", "suffixname")])
    city_line = F.concat_ws(" ", F.concat_ws(", ", trimmed_or_null(F.col("p.city1")), trimmed_or_null(F.col("p.state1"))),
                            trimmed_or_null(F.col("p.zip1")))
    intro = F.lit(None).cast("string")
    outro = F.lit(None).cast("string")
    for name in INTRO:
        intro = F.when(F.col("section") == name, F.lit(INTRO[name])).otherwise(intro)
        outro = F.when(F.col("section") == name, F.lit(OUTRO[name])).otherwise(outro)
    greeting = F.concat(F.lit("Dear "), F.coalesce(salutation(F.col("p.firstname"), F.col("p.lastname")), F.lit("Reader")), F.lit(","))
    letter = F.concat_ws(
        "\n",
        first["return_name"], first["return_street"],
        F.concat_ws(" ", first["return_city"], first["return_zip"]),
        F.lit(""), long_date_text(ts_lit(as_of)), F.lit(""),
        full_name, trimmed_or_null(F.col("p.street1")), city_line, F.lit(""),
        F.concat(F.lit("Card number: "), F.col("patronid")), F.lit(""),
        greeting, F.lit(""), intro, F.lit(""),
        F.array_join(F.transform("entries", lambda e: e["line"]), "\n"),
        F.lit(""), outro,
    )
    return grouped.select(
        "section", "patronid", "n_items", letter.alias("letter"),
        _section_order(F.col("section"), rules).alias("section_order"),
    )


def write_letters(letters: DataFrame, path: str) -> None:
    """Write letters as text in print order (section, then patron), one page each.

    A range-partitioned sort keeps the print order across output files
    without funnelling the letters through one task.
    """
    (
        letters.orderBy("section_order", "patronid")
        .select("letter")
        .write.mode("overwrite")
        .option("lineSep", "\n\f\n")
        .text(path)
    )


def notice_volume_daily(notices: DataFrame) -> DataFrame:
    """Queued notices and distinct patrons per day, notice type and channel.

    Counted per patron first, then per day, type and channel, so a busy day
    spreads over many tasks and distinct patrons are a plain count.
    """
    channel = F.upper(F.regexp_replace(F.col("noticedeliverytype"), r"\s", ""))
    keys = ["date", "noticetype", "channel"]
    per_patron = notices.groupBy(
        F.to_date("noticedate").alias("date"), "noticetype", channel.alias("channel"), "patronid"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_patron.groupBy(*keys).agg(
        F.sum("n").alias("notices"), F.count_if(F.col("patronid").isNotNull()).alias("patrons")
    )


NOTICE_VOLUME_DAILY_SQL = """
SELECT CAST(noticedate AS DATE) AS date, noticetype, upper(regexp_replace(noticedeliverytype, '\\s', '', 'g')) AS channel,
  COUNT(*) AS notices, COUNT(DISTINCT patronid) AS patrons
FROM notices GROUP BY 1, 2, 3
"""

# ------------------------------------------------------------- loaders ---


def patron_salutations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``patron_salutations`` over the extracts in ``data_dir``, with default parameters."""
    return patron_salutations(Tables(spark, data_dir).patrons)


def billing_amounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``billing_amounts`` over the extracts in ``data_dir``, with default parameters."""
    return billing_amounts(Tables(spark, data_dir).notices)


def notice_date_text_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``notice_date_text`` over the extracts in ``data_dir``, with default parameters."""
    return notice_date_text(Tables(spark, data_dir).notices, as_of)


def letter_return_addresses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``letter_return_addresses`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return letter_return_addresses(t.notices, CodeTables(t.codes))


def notice_item_groups_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``notice_item_groups`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    return notice_item_groups(t.notices, t.patrons, t.copies, t.bibs, CodeTables(t.codes), as_of)


def patron_notices_query(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``patron_notices`` over the extracts in ``data_dir``, with default parameters."""
    t = Tables(spark, data_dir)
    letters = patron_notices(t.notices, t.patrons, t.copies, t.bibs, CodeTables(t.codes), as_of)
    return letters.select("section", "patronid", "n_items", "letter")


def notice_volume_daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``notice_volume_daily`` over the extracts in ``data_dir``, with default parameters."""
    return notice_volume_daily(Tables(spark, data_dir).notices)


def run_patron_notices(spark: SparkSession, data_dir: str, out_path: str, as_of: dt.datetime = DEFAULT_AS_OF) -> None:
    """Daily job: render the day's letters to text in print order."""
    t = Tables(spark, data_dir)
    write_letters(patron_notices(t.notices, t.patrons, t.copies, t.bibs, CodeTables(t.codes), as_of), out_path)

"""Declared schemas of the reporting extracts.

Reading with a declared schema keeps a report from silently changing when an
extract drifts, and lets Spark skip footer-based inference on wide scans.
Timestamps are wall-clock times without a zone, hence ``TimestampNTZType``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Column metadata key marking a column whose values are known to be unique.
UNIQUE_KEY = "circlens.unique"

MONEY = DecimalType(12, 2)
TOTAL = DecimalType(18, 2)
TS = TimestampNTZType()


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


TAG = _struct(("tagid", LongType()), ("tagnumber", StringType()), ("worddata", StringType()))

BIBS = _struct(
    ("bid", LongType()), ("author", StringType()), ("title", StringType()), ("isbn", StringType()),
    ("upc", StringType()), ("callnumber", StringType()), ("publishingdate", StringType()),
    ("format", IntegerType()), ("bibtype", IntegerType()), ("acqtype", IntegerType()),
    ("tags", ArrayType(TAG, True)),
)

COPIES = _struct(
    ("item", StringType()), ("bid", LongType()), ("status", StringType()), ("cn", StringType()),
    ("branch", IntegerType()), ("owningbranch", IntegerType()), ("location", IntegerType()),
    ("media", IntegerType()), ("price", MONEY), ("circhistory", LongType()),
    ("cumulativehistory", LongType()), ("inhousecirc", LongType()),
    ("creationdate", TS), ("statusdate", TS), ("editdate", TS),
)

TXLOG = _struct(
    ("txid", LongType()), ("item", StringType()), ("patronid", StringType()),
    ("transactiontype", StringType()), ("systemtimestamp", TS), ("envbranch", IntegerType()),
    ("envcode", StringType()),
)

TITLE_HOLDS = _struct(
    ("holdid", LongType()), ("bid", LongType()), ("patronid", StringType()),
    ("transcode", StringType()), ("placed", TS), ("pickupbranch", IntegerType()),
)

COPY_HOLDS = _struct(
    ("holdid", LongType()), ("item", StringType()), ("patronid", StringType()),
    ("transcode", StringType()), ("renew", IntegerType()), ("placed", TS),
)

ORDER_LINES = _struct(
    ("lineid", LongType()), ("bid", LongType()), ("status", StringType()), ("fund", StringType()),
    ("destination", StringType()), ("vendorcode", StringType()), ("copycount", LongType()),
    ("unitsreceivedcount", LongType()), ("price", MONEY), ("cost", MONEY), ("statusdate", TS),
)

PATRONS = _struct(
    ("patronid", StringType()), ("firstname", StringType()), ("middlename", StringType()),
    ("lastname", StringType()), ("suffixname", StringType()), ("street1", StringType()),
    ("city1", StringType()), ("state1", StringType()), ("zip1", StringType()),
    ("bty", IntegerType()), ("registered", TS),
)

NOTICES = _struct(
    ("noticeid", LongType()), ("item", StringType()), ("patronid", StringType()),
    ("noticetype", StringType()), ("noticeformat", StringType()),
    ("noticedeliverytype", StringType()), ("processed", StringType()), ("media", IntegerType()),
    ("location", IntegerType()), ("noticebranch", IntegerType()), ("holdingbranch", IntegerType()),
    ("amountdebited", LongType()), ("noticedate", TS), ("transdate", TS),
    ("dueornotneededafterdate", TS), ("lastactiondate", TS), ("returndate", TS),
)

MAIL_LOG = _struct(
    ("message_id", LongType()), ("thread_id", LongType()), ("label", StringType()),
    ("subject", StringType()), ("body", StringType()), ("ts", TS),
)

ISBN_CHECKLIST = _struct(("row_no", LongType()), ("isbn", StringType()))

CODES = _struct(
    ("kind", StringType()), ("number", IntegerType()), ("code", StringType()),
    ("abbrev", StringType()), ("name", StringType()), ("street", StringType()),
    ("city", StringType()), ("zip", StringType()), ("phone", StringType()),
)

BUDGET_LEDGER = _struct(
    ("vendorcode", StringType()), ("name", StringType()), ("budget1", MONEY), ("budget2", MONEY),
    ("budget3", MONEY), ("budget4", MONEY), ("spent", MONEY), ("balance", MONEY),
    ("encumbered", MONEY),
)

# Output of the transaction ingest: the clean, typed transaction table.
CLEAN_TXLOG = _struct(
    ("txid", LongType()), ("item", StringType()), ("patronid", StringType()),
    ("transactiontype", StringType()), ("systemtimestamp", TS), ("envbranch", IntegerType()),
    ("envcode", StringType()), ("event_date", DateType()),
)

TABLES: dict[str, StructType] = {
    "bibs": BIBS,
    "copies": COPIES,
    "txlog": TXLOG,
    "title_holds": TITLE_HOLDS,
    "copy_holds": COPY_HOLDS,
    "order_lines": ORDER_LINES,
    "patrons": PATRONS,
    "notices": NOTICES,
    "mail_log": MAIL_LOG,
    "isbn_checklist": ISBN_CHECKLIST,
    "codes": CODES,
    "budget_ledger": BUDGET_LEDGER,
}

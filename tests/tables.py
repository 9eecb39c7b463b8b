"""Builders for small, made-up test tables with the declared schemas.

Rows are dicts holding only the columns a test cares about; every other
column is NULL.  Timestamps may be given as ``datetime`` or ISO text.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from circlens import schemas


def _coerce(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, TimestampNTZType) and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, DateType) and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, DecimalType) and not isinstance(value, decimal.Decimal):
        return decimal.Decimal(str(value))
    return value


def frame(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, f"unknown columns {unknown}"
    data = [tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return frame(spark, schemas.TABLES[name], rows)


# Made-up code table: branches, statuses, formats, locations, media and vendors.
BRANCHES = [
    (1, "ALDWD", "AW", "Alderwood Library", "12 Quarry Lane"),
    (2, "NRS-RS", "NR", "North Reading Station", "3 Depot Road"),
    (3, "BIRCH", "BH", "Birch Hill Library", "480 Ridge Avenue"),
    (4, "CEDAR", "CF", "Cedar Falls Library", "9 Millrace Street"),
    (11, "SRS-RS", "SR", "South Reading Station", "2 Ferry Street"),
    (13, "SYSHQ", "HQ", "System Headquarters", None),
    (14, "WEBSV", "OL", "Online Services", "  "),
]
FORMATS = ["Book", "Large Print", "DVD", "Blu-ray", "Music CD", "Book on CD", "Playaway", "Magazine", "Audiobook"]
STATUSES = [("C", "Checked out"), ("S", "On shelf"), ("I", "In transit"), ("IH", "In transit for hold"),
            ("IT", "In transit to owner"), ("R", "On order, received"), ("CT", "Checked out, claimed returned")]


def codes(spark: SparkSession) -> DataFrame:
    rows = []
    for num, code, abbrev, name, street in BRANCHES:
        rows.append({"kind": "branch", "number": num, "code": code, "abbrev": abbrev, "name": name,
                     "street": street, "city": f"{name} town", "zip": f"0{num:04d}"})
    for i, name in enumerate(FORMATS, start=1):
        rows.append({"kind": "format", "number": i, "name": name})
    for code, name in STATUSES:
        rows.append({"kind": "status", "code": code, "name": name})
    for i in range(1, 4):
        rows.append({"kind": "location", "number": i, "code": f"L{i:02d}", "name": f"Shelf {i}"})
    for i in (1, 2, 42, 45):
        rows.append({"kind": "media", "number": i, "code": f"M{i:02d}", "name": f"Media {i}"})
    for code in ("BT1", "BT2", "MID1", "THP1", "ING3", "REC1"):
        rows.append({"kind": "vendor", "code": code, "name": f"Vendor account {code}"})
    return table(spark, "codes", rows)

"""Tables kept by date that take in deliveries, with a bounded number of parts for each date.

A delivery writes one attempt: the new rows of the dates that it touches.  A small record then makes them count,
all at once.  A date that has collected ``MOST_PARTS`` parts is written anew as one part by the next delivery that
touches it, so reading a date stays cheap however many deliveries there have been, and most deliveries write new rows only.

Parts that a newer one has replaced aren't read any more.  ``replaced_parts`` lists them for whoever clears old files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from circlens.sources.published import create_once

RECORD = "number int, attempt string, added array<string>, rewritten array<string>"
#: Parts of one date at which the next delivery writes them as one.
MOST_PARTS = 8


@dataclass
class Parts:
    """Which attempts hold each date's rows, after delivery ``number``."""

    number: int = 0
    current: dict[str, list[str]] = field(default_factory=dict)
    replaced: list[tuple[str, str]] = field(default_factory=list)

    def full(self, dates: list[str]) -> list[str]:
        """Those of ``dates`` that are due to be written as one part."""
        return [date for date in dates if len(self.current.get(date, [])) >= MOST_PARTS]


def _records_path(path: str) -> str:
    return f"{path.rstrip('/')}/deliveries"


def current_parts(spark: SparkSession, path: str) -> Parts:
    """The parts that count now.  There is one record for each delivery, with the dates in it."""
    try:
        records = spark.read.schema(RECORD).json(_records_path(path)).filter("attempt is not null").orderBy("number").collect()
    except AnalysisException:  # nothing has been delivered yet
        return Parts()
    parts = Parts()
    for record in records:
        parts.number = record["number"]
        for date in record["rewritten"]:
            parts.replaced += [(date, attempt) for attempt in parts.current.pop(date, [])]
        for date in record["added"]:
            parts.current.setdefault(date, []).append(record["attempt"])
    return parts


def replaced_parts(spark: SparkSession, path: str, table: str) -> list[str]:
    """Folders of ``table`` that readers no longer need."""
    return [_folder(path, table, attempt, date) for date, attempt in current_parts(spark, path).replaced]


def _folder(path: str, table: str, attempt: str, date: str) -> str:
    return f"{path.rstrip('/')}/{table}/attempt={attempt}/date={date}"


def write_part(rows: DataFrame, path: str, table: str, attempt: str) -> None:
    """Write an attempt's rows of ``table``, by their ``date``.  They don't count before ``record_delivery``."""
    rows.hint("rebalance", "date").write.partitionBy("date").parquet(f"{path.rstrip('/')}/{table}/attempt={attempt}")


def record_delivery(spark: SparkSession, path: str, before: Parts, attempt: str, added: list[str], rewritten: list[str]) -> bool:
    """Make an attempt count.  False if another delivery has been recorded since ``before``, on which the attempt rests."""
    number = before.number + 1
    return create_once(spark, f"{_records_path(path)}/{number:08d}.json",
                       json.dumps({"number": number, "attempt": attempt, "added": added, "rewritten": rewritten}))


def read_parts(spark: SparkSession, path: str, table: str, schema: str, parts: Parts, dates: list[str] | None = None) -> DataFrame:
    """The rows of ``table`` in ``parts``, of all dates or of ``dates`` only."""
    wanted = parts.current if dates is None else {date: parts.current.get(date, []) for date in dates}
    folders = [_folder(path, table, attempt, date) for date in sorted(wanted) for attempt in wanted[date]]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{path.rstrip('/')}/{table}").parquet(*folders)
    return rows.drop("attempt")

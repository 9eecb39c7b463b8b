"""Time expressions on wall-clock (``TIMESTAMP_NTZ``) columns.

All arithmetic here is independent of the session time zone: literals are
built as ``TIMESTAMP_NTZ`` and differences use ``timestamp_diff``, which does
not pass through a zone.  Ages are elapsed time over fixed-length days,
never calendar months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a wall-clock time."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | dt.datetime | str) -> Column:
    """A ``DATE`` literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    """Normalise a parameter to a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def elapsed_micros(earlier: Column, later: Column) -> Column:
    """Microseconds from ``earlier`` to ``later`` (negative when reversed)."""
    return F.timestamp_diff("MICROSECOND", earlier, later)


def elapsed_days(earlier: Column, later: Column) -> Column:
    """Fractional days from ``earlier`` to ``later``."""
    return elapsed_micros(earlier, later) / F.lit(float(MICROS_PER_DAY))


def whole_days(earlier: Column, later: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    return F.floor(elapsed_days(earlier, later)).cast("bigint")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of ``ts``."""
    return F.trunc(F.to_date(ts), "month")


def weekday(ts: Column) -> Column:
    """Weekday with Sunday 1 through Saturday 7."""
    return F.dayofweek(ts)


EPOCH = "1970-01-01 00:00:00"


def ntz_to_instant(ts: Column) -> Column:
    """Read a wall-clock time as a UTC instant (``TIMESTAMP``), independent of the session zone.

    Streaming watermarks need ``TIMESTAMP``; a plain cast would shift or
    fold wall-clock times around daylight-saving changes of the session zone.
    """
    return F.timestamp_micros(elapsed_micros(ts_lit(EPOCH), ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`, rebuilt from calendar fields so no zone is involved."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    rest = micros - days * F.lit(MICROS_PER_DAY)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / F.lit(3_600_000_000)).cast("int"),
        F.floor((rest % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int"),
        ((rest % F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)"),
    )

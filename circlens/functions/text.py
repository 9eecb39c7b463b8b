"""String expressions: cleaning identifiers and rendering letter text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(col: Column) -> Column:
    """``''`` becomes NULL; every other value, spaces included, is kept."""
    return F.when(col != F.lit(""), col)


# The characters regular expressions call white space: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Surrounding white space (spaces, tabs, line breaks) removed, without a regex."""
    return F.btrim(col, F.lit(WHITESPACE))


def trimmed_or_null(col: Column) -> Column:
    """Surrounding white space removed, and then ``''`` becomes NULL."""
    return blank_to_null(strip_ws(col))


def clean_isbn(col: Column) -> Column:
    """Upper-case and keep only the characters 0-9 and X."""
    return F.regexp_replace(F.upper(col), "[^0-9X]", "")


def isbn_lead(col: Column) -> Column:
    """The leading run of 0-9 and X characters of a stored identifier.

    A cleaned ISBN can only be a prefix of text whose first characters all
    belong to that alphabet, so this run bounds every possible match.
    """
    return F.regexp_extract(col, "^[0-9X]*", 0)


def salutation(first: Column, last: Column) -> Column:
    """Name a patron is greeted by: trimmed first name, else last name.

    Lower-cased, then each space-separated word capitalised; hyphens do not
    start words, and non-ASCII letters are capitalised too.
    """
    return F.initcap(F.coalesce(trimmed_or_null(first), trimmed_or_null(last)))


def money_text(cents: Column) -> Column:
    """Cents as dollar text: ``$`` and two decimals, no thousands separator."""
    dollars = (cents.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(21,2)")
    return F.concat(F.lit("$"), dollars.cast("string"))


def typed_money(text: Column) -> Column:
    """Money as staff type it (``$1,250.50``, ``-$12``, ``($12.00)``) as an exact amount; a blank cell is NULL."""
    bare = F.regexp_replace(text, r"[$,()\s]", "")
    negative = F.startswith(strip_ws(text), F.lit("("))
    amount = blank_to_null(bare).cast("decimal(12,2)")
    return F.when(negative, -amount).otherwise(amount).cast("decimal(12,2)")


def long_date_text(ts: Column) -> Column:
    """``July 1, 2024``: calendar year, day without leading zero."""
    return F.date_format(ts, "MMMM d, yyyy")


def weekday_date_text(ts: Column) -> Column:
    """``Monday, July 1, 2024``."""
    return F.date_format(ts, "EEEE, MMMM d, yyyy")

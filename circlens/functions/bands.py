"""Category columns in place of the cell colours of spreadsheet reports.

Each rule returns a short category name instead of a cell colour, so any
front end can colour by it and reports can filter or count by it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from circlens import config
from circlens.config import TURNOVER_HIGH, TURNOVER_LOW

# Advisory weeding flag -> category, in priority order of the flags.
FLAG_CATEGORIES: tuple[tuple[str, str], ...] = (
    (config.FLAG_HEAVY, "worn"),
    (config.FLAG_CONSTANT, "high_rate"),
    (config.FLAG_OLD_OUT, "replace"),
    (config.FLAG_LONG_OWNED, "aging"),
    (config.FLAG_IDLE, "idle"),
    (config.FLAG_NEVER, "zero_circs"),
)
# What a status description says about a copy that can't be taken off the shelf, the first match deciding.
AVAILABILITY: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("checked out or on hold", ("checked out", "on hold")),
    ("missing", ("missing", "lost", "search", "claims", "billed", "found")),
)


def turnover_band(turnover: Column) -> Column:
    """``high`` at or above 1 circulation per copy, ``low`` under 0.6, else ``normal``."""
    return (
        F.when(turnover >= TURNOVER_HIGH, F.lit("high"))
        .when(turnover < TURNOVER_LOW, F.lit("low"))
        .when(turnover.isNotNull(), F.lit("normal"))
    )


def stock_band(level: Column) -> Column:
    """``understocked`` or ``overstocked`` when a stock-level column says so, else NULL."""
    text = F.lower(level)
    return F.when(text == "understocked", F.lit("understocked")).when(text == "overstocked", F.lit("overstocked"))


def availability(status_name: Column) -> Column:
    """``checked out or on hold``, ``missing`` or ``other``, from a copy's status description; case is ignored."""
    expr = F
    for name, words in AVAILABILITY:
        for word in words:
            expr = expr.when(F.lower(status_name).contains(word), F.lit(name))
    return expr.otherwise(F.lit("other"))


def flag_category(flag: Column, status_name: Column) -> Column:
    """Category of a weeding row: from its flag, else its availability if it can't be on the shelf."""
    expr = None
    for label, category in FLAG_CATEGORIES:
        expr = F.when(flag == label, F.lit(category)) if expr is None else expr.when(flag == label, F.lit(category))
    return expr.otherwise(F.nullif(availability(status_name), F.lit("other")))

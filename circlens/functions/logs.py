"""Expressions that read the notice and bounce job logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from circlens.config import LogRules


def log_kind(subject: Column) -> Column:
    """``notice`` if the subject mentions it, else ``bounce``, else NULL (case-sensitive)."""
    return F.when(subject.contains("notice"), F.lit("notice")).when(
        subject.contains("bounce"), F.lit("bounce")
    )


def first_digits(body: Column, pattern: str, group: int) -> Column:
    """Digits captured by the first match of ``pattern``, without leading zeros; NULL without a match.

    Kept as text so counts of any length compare exactly.
    """
    text = F.regexp_extract(body, pattern, group)
    return F.when(text != F.lit(""), F.regexp_replace(text, "^0+(?=[0-9])", ""))


def first_number(body: Column, pattern: str, group: int) -> Column:
    """The first captured count as a number; NULL without a match or beyond ``bigint``."""
    return first_digits(body, pattern, group).try_cast("bigint")


def digits_above(digits: Column, limit: int) -> Column:
    """``digits > limit`` for a digit string of any length (no leading zeros)."""
    bound = str(limit)
    return (F.length(digits) > len(bound)) | ((F.length(digits) == len(bound)) & (digits > F.lit(bound)))


def digits_below(digits: Column, limit: int) -> Column:
    """``digits < limit`` for a digit string of any length (no leading zeros)."""
    bound = str(limit)
    return (F.length(digits) < len(bound)) | ((F.length(digits) == len(bound)) & (digits < F.lit(bound)))


def contains_ignore_case(body: Column, marker: str) -> Column:
    """Whether ``body`` contains ``marker``, ignoring case."""
    return F.lower(body).contains(marker.lower())


def log_metric_columns(body: Column, rules: LogRules = LogRules()) -> dict[str, Column]:
    """Counts and markers of one log body."""
    return {
        "sent": first_number(body, rules.sent_pattern, 1),
        "total": first_number(body, rules.sent_pattern, 2),
        "bounces": first_number(body, rules.bounce_pattern, 1),
        "relay": F.coalesce(body.contains(rules.relay_marker), F.lit(False)),
        "shutdown": F.coalesce(contains_ignore_case(body, rules.shutdown_marker), F.lit(False)),
        "done": F.coalesce(contains_ignore_case(body, rules.done_marker), F.lit(False)),
    }


def count_digit_columns(body: Column, rules: LogRules = LogRules()) -> dict[str, Column]:
    """The counts of one log body as exact digit strings, for the checks."""
    return {
        "sent_digits": first_digits(body, rules.sent_pattern, 1),
        "total_digits": first_digits(body, rules.sent_pattern, 2),
        "bounce_digits": first_digits(body, rules.bounce_pattern, 1),
    }


def notice_checks(sent: Column, total: Column, relay: Column, rules: LogRules = LogRules()) -> dict[str, Column]:
    """Failure and volume flags of a notice run, from the sent and total digit strings."""
    counts_agree = sent.isNotNull() & total.isNotNull() & (sent == total)
    return {
        "failure": ~counts_agree | ~relay,
        "high_volume": counts_agree & digits_above(sent, rules.high_volume),
        "low_volume": counts_agree & digits_below(sent, rules.low_volume),
    }


def bounce_checks(bounces: Column, shutdown: Column, done: Column, rules: LogRules = LogRules()) -> dict[str, Column]:
    """Completeness and volume flags of a bounce run, from the bounce-count digit string."""
    return {
        "incomplete": ~(shutdown & done) | bounces.isNull(),
        "high_bounce": F.coalesce(digits_above(bounces, rules.high_bounce), F.lit(False)),
        "low_bounce": F.coalesce(digits_below(bounces, rules.low_bounce), F.lit(False)),
    }

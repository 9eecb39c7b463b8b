"""Rule expressions over library codes: holdability, formats, vendors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from circlens.config import FORMAT_RULES, VENDOR_FAMILIES, HoldRules


def is_holdable(media: Column, owner: Column, status: Column, rules: HoldRules = HoldRules()) -> Column:
    """True for a copy that can fill a hold.

    NULL media or owner fails; status is compared exactly.
    """
    media_ok = media.isNotNull() & ~media.isin(*rules.no_hold_media)
    owner_ok = owner.isNotNull() & ~owner.isin(*rules.no_hold_owners)
    status_ok = status.isin(*rules.holdable_statuses) | (
        (status == F.lit(rules.special_status)) & (owner != F.lit(rules.special_excluded_owner))
    )
    return F.coalesce(media_ok & owner_ok & status_ok, F.lit(False))


def format_min_ratio(format_name: Column, rules: tuple[tuple[str, float], ...] = FORMAT_RULES) -> Column:
    """Minimum hold ratio of a format: the first case-insensitive rule that matches."""
    expr = None
    for pattern, minimum in rules:
        cond = format_name.rlike(f"(?i){pattern}")
        expr = F.when(cond, F.lit(minimum)) if expr is None else expr.when(cond, F.lit(minimum))
    return expr.cast("double")


def vendor_family(vendorcode: Column, families: tuple[tuple[str, str], ...] = VENDOR_FAMILIES) -> Column:
    """Budget family of a vendor account: first matching prefix, else the code itself."""
    expr = None
    for prefix, family in families:
        cond = vendorcode.startswith(prefix)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return expr.otherwise(vendorcode)

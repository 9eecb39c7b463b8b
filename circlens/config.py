"""Business rules of the reports: code lists, thresholds and defaults.

Every value here is a local policy of the library system the reports were
written for.  They are gathered in frozen dataclasses so a deployment can
override them in one place instead of editing report code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default reporting clock: the extracts run up to the end of June 2024.
DEFAULT_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)

# Title-level hold code that marks an active hold; the star is a literal.
ACTIVE_HOLD_CODE = "R*"


@dataclass(frozen=True)
class HoldRules:
    """Which copies can fill a hold and which order lines count as supply."""

    # Media types that can never fill a hold (reference, equipment).
    no_hold_media: tuple[int, ...] = (42, 43)
    # Owning branches that cannot fill holds (the two reading stations).
    no_hold_owners: tuple[int, ...] = (2, 11)
    # Copy statuses that can fill a hold.
    holdable_statuses: tuple[str, ...] = ("C", "CT", "H", "HT", "I", "IT", "IH", "S", "ST")
    # Special processing counts too, unless the copy is owned by headquarters.
    special_status: str = "SP"
    special_excluded_owner: int = 13
    # Order-line statuses that count as copies still on order.
    on_order_statuses: tuple[str, ...] = ("N", "O", "O$", "R", "RC", "RF", "RG", "RI", "RN", "RP")
    # Fund whose lines are ignored when counting copies on order.
    excluded_fund: str = "2017ALL"
    # Order-line statuses of received copies.
    received_statuses: tuple[str, ...] = ("R", "RF", "RC")
    # Destinations that never add to public supply (the reading stations).
    excluded_destinations: tuple[str, ...] = ("NRS-RS", "SRS-RS")
    # A title is reported when holds per unit of supply exceed this.
    gate_ratio: float = 4.0


# Ordered format rules for the high-holds report: (regex, minimum ratio).
# Matching ignores case; the first rule that matches decides.
FORMAT_RULES: tuple[tuple[str, float], ...] = (
    ("dvd|blu", 10.0),
    ("book$|large", 4.0),
    ("music", 5.0),
    ("cd|playaway", 6.0),
)

# Circulation trends: branches left out of the hourly traffic counts
# (42 is not a branch; 2 and 11 are reading stations; 13 headquarters; 14 online).
TREND_EXCLUDED_BRANCHES: tuple[int, ...] = (42, 2, 11, 13, 14)
CHECKOUT = "CH"
RENEWAL = "RN"
CHECKIN = "CI"
HOLD_PICKUP = "HP"
# Transaction types written to the log; anything else is quarantined on ingest.
TRANSACTION_TYPES: tuple[str, ...] = ("CH", "RN", "CI", "DC", "DN", "DS", "FP", "HP")
# Discharge types recorded when a copy is sent in transit.
TRANSIT_TYPES: tuple[str, ...] = ("DC", "DN", "DS")


@dataclass(frozen=True)
class TransitRules:
    """Long-in-transit report settings."""

    days: int = 5
    hold_status: str = "IH"
    hold_code: str = "IH"
    plain_statuses: tuple[str, ...] = ("I", "IT")
    # Branch codes that get a list of their own; everything else goes to OTHER.
    tab_branches: tuple[str, ...] = (
        "ALDWD", "BIRCH", "CEDAR", "DUNMR", "ELMGR",
        "FERNV", "GLENS", "HARBR", "IVYBK", "JUNPR",
    )
    other_tab: str = "OTHER"
    # Sender code used when the two-letter code of the sending branch is unknown.
    unknown_sender: str = "SYSHQ"


# Vendor accounts rolled up into the budget families of the ledger:
# (code prefix, family), first match wins, case-sensitive.
VENDOR_FAMILIES: tuple[tuple[str, str], ...] = (("BT", "BT"), ("MID", "MID"), ("THP", "GAL"))
# Order statuses whose list price is encumbered; any other status is spent.
ENCUMBERED_STATUSES: tuple[str, ...] = ("O", "N")
DEFAULT_FUND_PREFIX = "2024"

# Catalogue tags that carry identifiers: ISBN, UPC, publisher number.
IDENTIFIER_TAGS: tuple[str, ...] = ("020", "024", "028")
ISBN_TAG = "020"


@dataclass(frozen=True)
class WeedingParams:
    """Weeding form.  ``None`` switches a filter off."""

    pub_age: float | None = None
    idle_months: float | None = None
    owned_years: float | None = None
    big_circ: float | None = None
    circ_rate: float | None = None
    # Statuses that the publication-age filter keeps.
    pub_age_statuses: tuple[str, ...] = ("C", "CT", "H", "IH")


@dataclass(frozen=True)
class WeedingFlagParams:
    """Thresholds of the advisory weeding flags."""

    big_circ: float = 100
    circ_rate: float = 15
    pub_age: float = 10
    owned_years: float = 10
    idle_months: float = 36


# Advisory weeding flags, highest priority first.
FLAG_HEAVY = "Heavily circulated"
FLAG_CONSTANT = "Constantly circulating"
FLAG_OLD_OUT = "Old and checked out"
FLAG_LONG_OWNED = "Long owned, still active"
FLAG_IDLE = "No recent activity"
FLAG_NEVER = "Never circulated"


@dataclass(frozen=True)
class NoticeRules:
    """Printed notices."""

    delivery_type: str = "P"
    unprocessed: str = "N"
    # Patron types that receive no printed letters.
    excluded_patron_types: tuple[int, ...] = (12, 14)
    # noticetype -> letter section, in print order.
    sections: tuple[tuple[str, str], ...] = (("L1", "billing"), ("HL", "hold"), ("O2", "overdue"))
    monday_lookback_days: int = 3
    weekday_lookback_days: int = 1
    billing_types: tuple[str, ...] = ("L1", "L2")


@dataclass(frozen=True)
class ReturnAddress:
    """Return address used when the issuing branch has no street on file."""

    name: str = "Library Administration"
    street: str = "1 Library Plaza"
    city: str = "Alderwood"
    zip: str = "07101"


@dataclass(frozen=True)
class LogRules:
    """Monitoring of the notice and bounce job logs."""

    label: str = "email-logs"
    relay_marker: str = "SMTP Server: relay.example.org"
    sent_pattern: str = r"Sent (\d+) out of (\d+)"
    bounce_pattern: str = r"(\d+) Messages found"
    shutdown_marker: str = "entering outputmanager shutdown"
    done_marker: str = "done parsing email"
    high_volume: int = 300
    low_volume: int = 50
    high_bounce: int = 35
    low_bounce: int = 5
    window_hours: int = 24


# Alert labels raised by the log monitor.
ALERT_NOTICE_FAILURE = "notice_failure"
ALERT_HIGH_VOLUME = "high_volume"
ALERT_LOW_VOLUME = "low_volume"
ALERT_BOUNCE_INCOMPLETE = "bounce_incomplete"
ALERT_HIGH_BOUNCE = "high_bounce"
ALERT_LOW_BOUNCE = "low_bounce"

# Open-order age buckets: (upper bound in days, inclusive, label); the rest are older.
ORDER_AGE_BUCKETS: tuple[tuple[int, str], ...] = ((30, "0-30"), (90, "31-90"), (180, "91-180"))
ORDER_AGE_OLDEST = "181+"

# Location turnover bands.
TURNOVER_HIGH = 1.0
TURNOVER_LOW = 0.6

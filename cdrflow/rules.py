"""Business rules of mediation and rating, as plain parameters.

Every rule the cleaning and pricing jobs apply lives here so that an operator
can change a numbering plan, a default marker or the eligibility test without
touching the jobs.  The defaults describe a Moroccan mobile operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Marker written into text fields whose value is missing or invalid.
UNKNOWN = "inconnu"

# Radio technology assumed when a record carries none.
DEFAULT_TECHNOLOGY = "4G"

# Technology aliases mapped to generation names; matching is exact.
TECHNOLOGY_ALIASES = {"LTE": "4G", "NR": "5G", "UMTS": "3G"}

# Country code of the home network: callees starting with it are national.
HOME_PREFIX = "212"

# Numbering plan: (prefix, digits that follow it).  The first two are the
# domestic mobile ranges, the rest the accepted foreign destinations.
NUMBERING_PLAN = (
    ("2126", 8),
    ("2127", 8),
    ("33", 9),
    ("34", 9),
    ("966", 9),
    ("971", 9),
    ("1", 10),
    ("7", 10),
    ("39", 10),
    ("44", 10),
    ("81", 10),
    ("49", 11),
)

# The services mediation knows, and the field naming each record's originator.
SERVICES = ("voice", "sms", "data")
ORIGINATOR = {"voice": "caller_id", "sms": "sender_id", "data": "user_id"}

# Product codes assigned by the cleaners.
VOICE_NATIONAL = "VOICE_NAT"
VOICE_INTERNATIONAL = "VOICE_INT"
SMS_PRODUCT = "SMS_STD"

# Rating status values.
READY = "ready"
NEEDS_REVIEW = "needs_review"
IMPUTED = "imputed"
UNMATCHED = "unmatched"
RATED = "rated"

# Subscriber lines eligible for rating.
ELIGIBLE_STATUS = "active"
ELIGIBLE_SUBSCRIPTION = "postpaid"

# Start of the billing cycle the bundled jobs mediate (records dated earlier
# are stale).  Jobs accept another date through their as_of argument.
CYCLE_START = date(2026, 3, 1)


@dataclass(frozen=True)
class Rules:
    """One set of mediation and rating rules, with the defaults above."""

    unknown: str = UNKNOWN
    default_technology: str = DEFAULT_TECHNOLOGY
    technology_aliases: dict = field(default_factory=lambda: dict(TECHNOLOGY_ALIASES))
    home_prefix: str = HOME_PREFIX
    numbering_plan: tuple = NUMBERING_PLAN
    eligible_status: str = ELIGIBLE_STATUS
    eligible_subscription: str = ELIGIBLE_SUBSCRIPTION
    # Volumes are summed exactly up to this many decimals.
    volume_scale: int = 12


DEFAULT_RULES = Rules()

"""Business rules of the engagement book, gathered in one place.

The default ``Rules()`` reproduces the production behaviour of the book
("compat" mode), including its known quirks:

* a person with no completion in the last 14 days is ``drop_off`` whatever
  their 30-day count;
* a declined shift counts as a flake whatever its title or role, while a
  no-show only counts when the shift is eligible;
* a person with two assignment rows has every sign-up, and therefore every
  tier count, doubled.

``Rules(mode="documented")`` applies the tier ladder as written in the
campaign's documentation, applies the eligibility exclusions to declines too,
and keeps one turf organizer per person (the smallest name).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

COMPAT = "compat"
DOCUMENTED = "documented"

# Activity tiers, from most to least likely to take a shift.
TIERS = ("super_active", "active", "almost_active", "drop_off")

# Statuses of a sign-up that still stands for a future shift.
STANDING_STATUSES = ("Scheduled", "Confirmed", "Conf Twice", "Sched-Web")

# Time of the morning sign-up export the bundled jobs analyse by default.
SNAPSHOT_AS_OF = datetime(2026, 10, 1, 9, 0, 0)

# When that export was pulled; sheets pulled later are not in it.
EXPORT_PULLED_AT = datetime(2026, 10, 1, 6, 30, 0)

# Prefix of a contact record's address; the encoded person id follows it.
CONTACT_URL_PREFIX = "https://contacts.example.org/record?id=EID"

NOT_ASSIGNED = "Not Assigned"

# Ids that scrubbing left in place of many people's.
PLACEHOLDER_IDS = (99999999,)


@dataclass(frozen=True)
class Rules:
    """Patterns, statuses, windows and thresholds used by every job."""

    # LIKE patterns (matched ignoring case) that make a title ineligible:
    # a cancelled marker after one leading character, and one-to-one meetings.
    ineligible_title_patterns: tuple[str, ...] = ("_Cancelled%", "%1:1%")
    # Roles whose shifts never count toward engagement.
    excluded_roles: tuple[str, ...] = ("Textbanker",)
    completed_status: str = "Completed"
    declined_status: str = "Declined"
    no_show_status: str = "No Show"
    cancelled_status: str = "Cancelled"
    # Case-sensitive substring that removes a title from "last attended event".
    attended_title_exclusion: str = "Cancelled"
    standing_statuses: tuple[str, ...] = STANDING_STATUSES
    short_window_days: int = 14
    long_window_days: int = 30
    super_active_min: int = 2
    active_min: int = 2
    almost_active_count: int = 1
    not_assigned: str = NOT_ASSIGNED
    mode: str = COMPAT
    tiers: tuple[str, ...] = field(default=TIERS)

    def documented(self) -> "Rules":
        return replace(self, mode=DOCUMENTED)

    @property
    def is_documented(self) -> bool:
        return self.mode == DOCUMENTED


DEFAULT_RULES = Rules()

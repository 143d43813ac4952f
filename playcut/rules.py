"""Configuration for parsing and segmenting a game log."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from enum import IntEnum

PERSONAL = "personal"
TEAM = "team"
KINDS = (PERSONAL, TEAM)

CODE_LENGTH = 7
CODE_PATTERN = f"[0-9]{{{CODE_LENGTH}}}"


def validate_code(code: str) -> None:
    """Raise `ValueError` if `code` is not a seven-digit event code."""
    if not re.fullmatch(CODE_PATTERN, code):
        raise ValueError(f"an event code has seven digits, not {code!r}")


class ErrorCode(IntEnum):
    """Reasons for rejecting a record. The numeric values are part of the quarantine file format."""

    NO_CODE = 101
    NO_TIME = 102
    NO_PARAMS = 104
    UNPARSABLE_LINE = 106
    NO_MONEY_ROLE = 108
    NO_REWARD_ROLE = 109
    NO_STALL_ROLE = 110
    NO_OFFER_ROLE = 111
    NO_DEAL_ROLE = 112
    UNEXPECTED_CODE = 113
    MISSING_FIELD = 114
    MALFORMED_ROLE = 115


@dataclass(frozen=True)
class Rules:
    """Parsing and segmentation parameters.

    Attributes:
        upgrade_code: Event code for gaining a grade; opens a personal segment.
        enter_code: Event code for entering a map; opens a team segment.
        leave_code: Event code for leaving a map.
        login_code: Event code for logging in.
        grade_position: Zero-based index of the grade in a personal marker's comma-separated fields.
        map_position: Zero-based index of the map id in an enter event's comma-separated fields.
        min_team_enters: Minimum number of enter events for a map to count as a team map.
        max_team_enters: Maximum number of enter events for a map to count as a team map.
        year: Expected timestamp year; lines from any other year are rejected.
        time_zone: Time zone of the server timestamps.
        sale_roles: Parse roles from offer and deal lines, which are otherwise rejected.
        corrected_pairing: Skip a role's first leave event only if it precedes the first enter event. By default
            it is skipped in the opposite case, which keeps results comparable with stored segments.
    """

    upgrade_code: str = "5300125"
    enter_code: str = "5300055"
    leave_code: str = "5300060"
    login_code: str = "5300010"
    grade_position: int = 2
    map_position: int = 13
    min_team_enters: int = 2
    max_team_enters: int = 6
    year: int = 2016
    time_zone: str = "UTC"
    sale_roles: bool = False
    corrected_pairing: bool = False

    def __post_init__(self) -> None:
        for code in (*self.landmark_codes, self.login_code):
            validate_code(code)
        if self.enter_code == self.leave_code:
            raise ValueError("entering and leaving a map need different codes")
        if min(self.grade_position, self.map_position) < 0:
            raise ValueError("mark positions count from 0")
        if not 1 <= self.min_team_enters <= self.max_team_enters:
            raise ValueError(
                "team size bounds must satisfy 1 <= min_team_enters <= max_team_enters"
            )
        if not 1971 <= self.year <= 9990:
            raise ValueError(f"year {self.year} is out of range")

    @property
    def move_codes(self) -> tuple[str, ...]:
        """Event codes for entering and leaving a map."""
        return (self.enter_code, self.leave_code)

    @property
    def landmark_codes(self) -> tuple[str, ...]:
        """Event codes that fully determine scope and segment boundaries."""
        return (self.upgrade_code, *self.move_codes)

    def corrected(self) -> Rules:
        """Return a copy of these rules with both optional corrections enabled."""
        return replace(self, sale_roles=True, corrected_pairing=True)


DEFAULT_RULES = Rules()

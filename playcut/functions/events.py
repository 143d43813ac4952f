"""SQL expressions for interpreting events. By default they read the `ts_ms`, `code` and `params` columns."""

from __future__ import annotations

from playcut.functions.clock import utc_date
from playcut.functions.text import last_token, matches, split_text
from playcut.rules import PERSONAL, TEAM, Rules

EVENT_SCHEMA = (
    "line_id bigint, pos int, role string, ts_ms bigint, code string, params string"
)
EVENT_COLUMNS = ("line_id", "pos", "role", "ts_ms", "code", "params")
# Timestamps have one-second resolution, so ties are common; input order is the tiebreaker.
EVENT_ORDER = ("ts_ms", "line_id", "pos")

# An event as serialized in segments: `millis@code@params`.
EVENT_TEXT = "concat_ws('@', ts_ms, code, params)"
EVENT_DATE = utc_date("ts_ms")

# Fields are delimited by two commas. Parameters never contain a newline, so it is a safe substitute delimiter.
_FIELD_LINES = r"replace(params, ',,', '\n')"
FIELDS = split_text(_FIELD_LINES, "\n")
FIRST_FIELD = "substring_index(params, ',,', 1)"
LAST_FIELD = last_token(_FIELD_LINES, "\n")

# Matches when the text before the first `@` is 1, ignoring surrounding whitespace and control characters.
FIRST_ENTER_PATTERN = r"\A[\x00-\x20]*+1[\x00-\x20]*+(?:@|\z)"


def field_at(index: str | int) -> str:
    """Return the parameter field at zero-based `index`, or null. Most roles are in field 0, which needs no split."""
    return f"if({index} = 0 AND NOT startswith(params, ',,'), {FIRST_FIELD}, get({FIELDS}, {index}))"


def mark_at(position: str | int, params: str = "params") -> str:
    """Split the parameters on single commas and return the token at `position`, as used for grades and map ids."""
    return f"get({split_text(params, ',')}, {position})"


def is_first_enter(rules: Rules, code: str = "code", params: str = "params") -> str:
    """Check whether the event is a new role's first enter, indicated by the flag 1."""
    return f"({code} = '{rules.enter_code}' AND {matches(params, FIRST_ENTER_PATTERN)})"


def starts_grade(rules: Rules, code: str = "code", params: str = "params") -> str:
    """Check whether the event starts a new grade for the role."""
    return f"({code} = '{rules.upgrade_code}' OR {is_first_enter(rules, code, params)})"


def play_kind(is_team: str) -> str:
    """Return the play kind label: team or personal."""
    return f"if({is_team}, '{TEAM}', '{PERSONAL}')"

"""SQL expressions for parsing role ids and extracting them from lines that have no lookup position.

The extraction expressions read the `line`, `code` and `params` columns; those for sales also read `family`.
"""

from __future__ import annotations

from playcut.functions.events import FIELDS, FIRST_FIELD
from playcut.functions.text import first_match, matches_fully, matches
from playcut.rules import ErrorCode, Rules

# Event codes with a special line format.
MONEY_CODE = "5300210"
REWARD_CODE = "5300510"
STALL_CODE = "5300581"
OFFER_CODE = "5300585"
DEAL_CODE = "5300586"
SALE_CODES = (OFFER_CODE, DEAL_CODE)

# The rejection error for each special code when its line contains no role.
SPECIAL_CODE_ERRORS = {
    MONEY_CODE: ErrorCode.NO_MONEY_ROLE,
    REWARD_CODE: ErrorCode.NO_REWARD_ROLE,
    STALL_CODE: ErrorCode.NO_STALL_ROLE,
    OFFER_CODE: ErrorCode.NO_OFFER_ROLE,
    DEAL_CODE: ErrorCode.NO_DEAL_ROLE,
}

# Patterns for a role id, an error code and the family that distinguishes sale formats.
ROLE_PATTERN = "[0-9]{7,12}"
ERROR_PATTERN = "[0-9]{3}"
FAMILY_PATTERN = r"INFO\|([A-Z]{4,6})"
# Matches four opening brackets (three tags and the code), ignoring trailing ones.
THREE_TAGS_PATTERN = r"(?:[^\[]*+\[){4}[^\[]++\[*+"


def strip_leading_zeros(digits: str) -> str:
    """Normalize a role id to its canonical form by removing leading zeros."""
    return (
        f"if(startswith({digits}, '0'), string(try_cast({digits} AS bigint)), {digits})"
    )


def parse_role_id(candidate: str) -> str:
    """Return the normalized role id, or null if the candidate is not a valid role id."""
    return f"if({matches_fully(candidate, ROLE_PATTERN)}, {strip_leading_zeros(candidate)}, NULL)"


def role_error(candidate: str) -> str:
    """Return the error code for an invalid role id. A three-digit candidate is treated as the error code itself."""
    return f"if({matches_fully(candidate, ERROR_PATTERN)}, try_cast({candidate} AS int), {ErrorCode.MALFORMED_ROLE:d})"


def error_text(error: ErrorCode) -> str:
    """Format an error code as a string literal, for use in place of a role candidate or in an error list."""
    return f"'{error:d}'"


def extract_tagged_role(tag: str) -> str:
    """Extract the role id from the first `<tag>=<role id>` in the parameters, or null if there is none."""
    return first_match("params", f"{tag}=({ROLE_PATTERN})")


def has_seller_and_buyer() -> str:
    """Check whether the line is a deal with both a seller id and a buyer id."""
    has_seller, has_buyer = (
        matches("params", f"{tag}={ROLE_PATTERN}") for tag in ("SellerId", "BuyerId")
    )
    return (
        f"(code = '{DEAL_CODE}' AND family = 'SALE' AND {has_seller} AND {has_buyer})"
    )


def extract_fallback_candidate(rules: Rules) -> str:
    """Return the first role candidate of a line whose code is not in the lookup, or an error code if it has none."""
    after_currency = f"if(size({FIELDS}) > 2, get({FIELDS}, 1), NULL)"
    tokens = "split(params, ' ', 3)"
    role_exprs = {
        MONEY_CODE: f"if({matches_fully('line', THREE_TAGS_PATTERN)}, {FIRST_FIELD}, {after_currency})",
        REWARD_CODE: extract_tagged_role("playerId"),
        STALL_CODE: f"if(size({tokens}) = 3, get({tokens}, 1), NULL)",
    }
    if rules.sale_roles:
        seller_exprs = {
            OFFER_CODE: extract_tagged_role("PlayerId"),
            DEAL_CODE: f"if({has_seller_and_buyer()}, {extract_tagged_role('SellerId')}, NULL)",
        }
        for code, seller in seller_exprs.items():
            role_exprs[code] = (
                f"CASE family WHEN 'PLAYER' THEN {FIRST_FIELD} WHEN 'SALE' THEN {seller} END"
            )
    cases = [
        f"WHEN '{code}' THEN coalesce({role_exprs.get(code, 'NULL')}, {error_text(error)})"
        for code, error in SPECIAL_CODE_ERRORS.items()
    ]
    return (
        f"CASE code {' '.join(cases)} ELSE {error_text(ErrorCode.UNEXPECTED_CODE)} END"
    )

"""SQL expressions for trimming, splitting and matching strings according to the log format.

Some of these run on every log line, so they use a byte comparison or search as a fast path.
Trimming by a character set is several times more expensive and only runs on the rare strings that need it.
"""

from __future__ import annotations

from playcut.functions.sql import literal

_CONTROLS_AND_SPACE = f"string(X'{bytes(range(ord(' ') + 1)).hex()}')"


def trim_blanks(text: str) -> str:
    """Strip characters up to U+0020 from both ends, preserving other Unicode whitespace."""
    is_trimmed = f"{text} >= '!' AND substring(binary({text}), -1) > X'20'"
    return f"if({is_trimmed}, {text}, btrim({text}, {_CONTROLS_AND_SPACE}))"


def split_text(text: str, separator: str) -> str:
    """Split on a comma, space or line break, dropping trailing empty tokens. An empty string yields one token."""
    stripped = _strip_trailing(text, separator)
    return f"if({stripped} = '' AND {text} != '', array(), split({stripped}, {literal(separator)}))"


def last_token(text: str, separator: str) -> str:
    """Return the last non-empty token for a single-character separator, or an empty string if there is none."""
    stripped = f"if(endswith({text}, {literal(separator)}), {_strip_trailing(text, separator)}, {text})"
    return f"substring_index({stripped}, {literal(separator)}, -1)"


def matches(text: str, pattern: str) -> str:
    """Check whether the pattern matches anywhere in the text."""
    return f"rlike({text}, {literal(pattern)})"


def matches_fully(text: str, pattern: str) -> str:
    """Check whether the entire text matches. Unlike `$`, this does not ignore a trailing line break."""
    return matches(text, rf"\A(?:{pattern})\z")


def first_match(text: str, pattern: str) -> str:
    """Extract group 1 of the first match, or null. The group must not be able to match an empty string."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}), '')"


def fingerprint(*columns: str) -> str:
    """Compute a SHA-256 digest to use as a compact join key for large values. Null and empty hash differently."""
    return f"unhex(sha2(to_json(struct({', '.join(columns)})), 256))"


def _strip_trailing(text: str, separator: str) -> str:
    return f"trim(TRAILING {literal(separator)} FROM {text})"

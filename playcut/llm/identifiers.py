"""Per-text PII detection helpers: validated entities, candidate identifiers and their context patterns."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"

MIN_CANDIDATE_CHARS = 6
MIN_CANDIDATE_DIGITS = 4
CONTEXT_CHARS = 48

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A token may contain internal punctuation, and spaces between digits.
_TOKEN_BODY = r"\w++(?:(?:[-./@+]|(?<=[0-9])\)?[ -]\(?(?=[0-9]))\w++)*+"
_TOKEN = re.compile(r"[+@]?" + _TOKEN_BODY)
# A token with a digit or an at sign near its start.
_CANDIDATE = re.compile(r"(?<![\w@])(?=[\w.+(-]{0,40}[0-9@])[+(@]?" + _TOKEN_BODY)
_DIGIT = re.compile(r"[0-9]")
_WORD_AND_GAP = re.compile(r"\w+\W*")
_GAP_AND_WORD = re.compile(r"\W*\w+")


class Span(NamedTuple):
    """An entity span covering the half-open code point range `[start, end)`."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each base kind that pass validation. Spans of the same kind never overlap."""
    ips = (
        match
        for match in _IP.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    )
    cards = (
        match for match in _CARD.finditer(text) if _is_card(_DIGIT.findall(match[0]))
    )
    phones = (
        match
        for match in _PHONE.finditer(text)
        if 9 <= len(_DIGIT.findall(match[0])) <= 15
    )
    by_kind = {"ip": ips, "card": cards, "phone": phones}
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for kind, matches in by_kind.items()
            for match in matches
        ),
    ]


def find_candidate_spans(text: str, excluded_spans: Sequence[Span]) -> Iterator[Span]:
    """Yield the spans of identifier-like tokens outside `excluded_spans`."""
    position = 0
    for _, start, end in [*merge_spans(excluded_spans), ("", len(text), len(text))]:
        for match in _CANDIDATE.finditer(text, position, start):
            is_identifier_like = (
                "@" in match[0] or len(_DIGIT.findall(match[0])) >= MIN_CANDIDATE_DIGITS
            )
            if is_identifier_like and len(match[0]) >= MIN_CANDIDATE_CHARS:
                yield Span(LEARNED_KIND, *match.span())
        position = end


def find_remaining_spans(text: str, excluded_spans: Sequence[Span]) -> Iterator[Span]:
    """Yield the spans of all tokens outside `excluded_spans`, regardless of format."""
    position = 0
    for _, start, end in [*merge_spans(excluded_spans), ("", len(text), len(text))]:
        for match in _TOKEN.finditer(text, position, start):
            yield Span(LEARNED_KIND, *match.span())
        position = end


def patterns_around(text: str, span: Span) -> list[str]:
    """Return context patterns, with `_` for the span: the previous word, the previous two, and the next two."""
    before = _WORD_AND_GAP.findall(
        text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    )
    after = _GAP_AND_WORD.findall(text[span.end : span.end + CONTEXT_CHARS])
    patterns = [[*before[-n:], " _"] for n in (1, 2) if len(before) >= n]
    if len(after) >= 2:
        patterns.append(["_ ", *after[:2]])
    return [
        " ".join(_DIGIT.sub("0", "".join(parts).lower()).split()) for parts in patterns
    ]


def merge_spans(spans: Sequence[Span]) -> list[Span]:
    """Sort spans by position and merge overlaps, keeping the kind of the earliest span (the longest on ties)."""
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    return merged


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span in the text with a placeholder such as `[EMAIL]`."""
    parts, position = [], 0
    for kind, start, end in merge_spans(spans):
        parts += [text[position:start], f"[{kind.upper()}]"]
        position = end
    return "".join([*parts, text[position:]])


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from `@`, since trying every start would be quadratic in word length."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def _is_card(digits: Sequence[str]) -> bool:
    """Return whether there are 13 to 19 digits and they pass the Luhn check."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )

"""Unoptimized pure-Python reference implementation of parsing and segmentation, used to verify the Spark plans."""

from __future__ import annotations

import re
from collections import Counter, defaultdict, namedtuple
from datetime import datetime, timedelta, timezone
from itertools import pairwise

from playcut.rules import DEFAULT_RULES
from tests.made_up import LOOKUP

Record = namedtuple("Record", "line_id pos role role_err ts_text code params errs")
Event = namedtuple("Event", "ts_ms line_id pos role code params")

TRIM_CHARS = "".join(map(chr, range(33)))
HEADER_PATTERN = r"INFO\|[A-Z]{1,10}\|\[([0-9]{7})"
# Error codes for events that have a custom log format.
ERROR_CODES_BY_EVENT = {
    "5300210": "108",
    "5300510": "109",
    "5300581": "110",
    "5300585": "111",
    "5300586": "112",
}


def split(text, delimiter):
    parts = text.split(delimiter)
    while text and parts and not parts[-1]:
        parts.pop()
    return parts


def get_or_default(items, index, default=None):
    return items[index] if 0 <= index < len(items) else default


def extract_group(pattern, text, group=1):
    match = re.search(pattern, text)
    return match and match[group]


def parse_timestamp_ms(ts_text):
    year, month, day, hours, minutes, seconds = map(int, re.findall("[0-9]+", ts_text))
    year_offset, month = divmod(month - 1, 12)
    month_start = datetime(year + year_offset, month + 1, 1, tzinfo=timezone.utc)
    return (
        int(
            (
                month_start
                + timedelta(day - 1, hours=hours, minutes=minutes, seconds=seconds)
            ).timestamp()
        )
        * 1000
    )


def candidates(line, code, params, lookup, rules):
    if params is None:
        return ["106"]
    fields = split(params, ",,")
    words = split(params, " ")
    if code in lookup:
        return [get_or_default(fields, position, "114") for position in lookup[code]]

    def extract_role_ids(*keys):
        return [extract_group(key + "=([0-9]{7,12})", params) for key in keys]

    first_field = get_or_default(fields, 0, "")
    family = rules.sale_roles and extract_group(r"INFO\|([A-Z]{4,6})", line)
    role_candidates = {
        "5300210": [
            (
                first_field
                if len(split(line, "[")) == 5
                else get_or_default(fields[:-1], 1)
            )
        ],
        "5300510": extract_role_ids("playerId"),
        "5300581": [get_or_default(words[:-1], 1)],
        "5300585": {"PLAYER": [first_field], "SALE": extract_role_ids("PlayerId")}.get(
            family
        ),
        "5300586": {
            "PLAYER": [first_field],
            "SALE": extract_role_ids("SellerId", "BuyerId"),
        }.get(family),
    }.get(code)
    return (
        role_candidates
        if role_candidates and None not in role_candidates
        else [ERROR_CODES_BY_EVENT.get(code, "113")]
    )


def records(lines, rules=DEFAULT_RULES, lookup=LOOKUP):
    for line_id, raw_line in enumerate(lines):
        line = (raw_line or "").strip(TRIM_CHARS)
        ts_text = extract_group(rf"(?a)\A({rules.year}-\d\d-\d\d \d\d:\d\d:\d\d)", line)
        code = extract_group(HEADER_PATTERN, line)
        body = extract_group(HEADER_PATTERN + "\\][^\n\r\x85\u2028\u2029]*", line, 0)
        params = body and body.rstrip("]").rpartition("]")[2].strip(TRIM_CHARS)
        missing_field_errs = [
            error
            for error, field in ((102, ts_text), (101, code), (104, params))
            if field is None
        ]
        for pos, candidate in enumerate(candidates(line, code, params, lookup, rules)):
            n_digits = (
                len(candidate) if candidate.isascii() and candidate.isdigit() else 0
            )
            role = str(int(candidate)) if 7 <= n_digits <= 12 else None
            role_errs = [] if role else [int(candidate) if n_digits == 3 else 115]
            errs = "@".join(map(str, role_errs + missing_field_errs)) or None
            yield Record(
                line_id,
                pos,
                role,
                get_or_default(role_errs, 0),
                ts_text,
                code,
                params,
                errs,
            )


def events(lines, rules=DEFAULT_RULES, lookup=LOOKUP):
    valid_records = (
        record for record in records(lines, rules, lookup) if not record.errs
    )
    return sorted(
        Event(parse_timestamp_ms(r.ts_text), r.line_id, r.pos, r.role, r.code, r.params)
        for r in valid_records
    )


def group_events_by_role(lines, rules=DEFAULT_RULES):
    events_by_role = defaultdict(list)
    for event in events(lines, rules):
        events_by_role[event.role].append(event)
    return events_by_role


def map_code(event):
    return split(event.params, ",,")[-1]


def starts_grade(event, rules=DEFAULT_RULES):
    is_first_enter = (
        event.code == rules.enter_code
        and event.params.partition("@")[0].strip(TRIM_CHARS) == "1"
    )
    return is_first_enter or event.code == rules.upgrade_code


def split_at_markers(rows, is_marker, keep_open=False):
    boundaries = [index for index, row in enumerate(rows) if is_marker(row)] + [
        len(rows)
    ] * keep_open
    return [rows[start:end] for start, end in pairwise(boundaries)]


def serialize_segment(segment):
    return [f"{event.ts_ms}@{event.code}@{event.params}" for event in segment]


def segments(lines, rules=DEFAULT_RULES):
    """Yield `(kind, role, seg_no, mark, seqs)` for each personal and team segment."""
    enter_counts = Counter(
        map_code(event)
        for event in events(lines, rules)
        if event.code == rules.enter_code
    )
    team_maps = {
        code
        for code, n in enter_counts.items()
        if rules.min_team_enters <= n <= rules.max_team_enters
    }
    for role, history in group_events_by_role(lines, rules).items():
        starts, ends = (
            [
                event.ts_ms
                for event in history
                if event.code == code and map_code(event) in team_maps
            ]
            for code in rules.move_codes
        )
        n_skipped = (
            bool(starts and ends) and (ends[0] < starts[0]) == rules.corrected_pairing
        )
        team_intervals = list(zip(starts, ends[n_skipped:], strict=False))
        team_events = [
            event
            for event in history
            if any(start <= event.ts_ms <= end for start, end in team_intervals)
        ]
        personal_events = sorted(set(history) - set(team_events))
        for kind, role_segments, mark_position in (
            (
                "personal",
                split_at_markers(
                    personal_events, lambda event: starts_grade(event, rules)
                ),
                rules.grade_position,
            ),
            (
                "team",
                split_at_markers(
                    team_events, lambda event: event.code == rules.enter_code
                ),
                rules.map_position,
            ),
        ):
            for seg_no, segment in enumerate(role_segments, 1):
                yield kind, role, seg_no, get_or_default(
                    split(segment[0].params, ","), mark_position
                ), serialize_segment(segment)

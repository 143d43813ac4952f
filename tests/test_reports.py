"""Tests for the reports on a small synthetic game log, with all expected values calculated by hand."""

from datetime import date, datetime
from math import log2
from statistics import mean, pstdev

import pytest

from playcut.analytics.roles import resolve_label_conflicts
from playcut.queries.catalog import QUERIES
from tests.helpers import to_multiset, create_df
from tests.made_up import (
    CHAT,
    ECHO,
    ENTER,
    GIFT,
    LEAVE,
    LOGIN,
    START_MS,
    UPGRADE,
    make_chat_line,
    enter,
    leave,
    make_log_line,
    make_upgrade_line,
)
from tests.tables import write_tables

A, B = "1111111", "2222222"
SECONDS_PER_DAY = 86_400
FIRST, SECOND = date(2016, 3, 1), date(2016, 3, 2)

# The default pairing skips A's first leave event, so A has one scope from second 10 to 23. B has no scopes.
LINES = [
    *(enter(0, A, "town", first=True, map_id=1001), leave(1, A, "town")),
    *(
        enter(10, A, "run1"),
        enter(11, B, "run1"),
        make_chat_line(12, A),
        leave(13, A, "run1"),
        leave(14, B, "run1"),
    ),
    *(
        make_upgrade_line(15, A, 2),
        enter(20, A, "run2"),
        enter(21, B, "run2"),
        leave(23, A, "run2"),
        make_upgrade_line(30, A, 3),
    ),
    *(
        make_chat_line(SECONDS_PER_DAY, A, "one,,more"),
        make_chat_line(SECONDS_PER_DAY, A, "one,,more"),
    ),
    *(
        make_log_line(40, "5309999", f"x,,{B}"),
        make_log_line(41, "5300586", f"SellerId={A} BuyerId={B} Price=5", "SALE"),
        None,
    ),
]
ROLE_A_GAPS_MS = [1000 * seconds for seconds in (1, 9, 2, 1, 2, 5, 3, 7, 0)]


def to_epoch_ms(offset_seconds):
    return START_MS + 1000 * offset_seconds


def build_timeline(*events):
    return (
        to_epoch_ms(events[0][0]),
        to_epoch_ms(events[-1][0]),
        [
            f"{to_epoch_ms(offset_seconds)}@{role}@{code}"
            for offset_seconds, role, code in events
        ],
    )


def entropy(*counts):
    return -sum(n / sum(counts) * log2(n / sum(counts)) for n in counts)


EXPECTED = {
    "role_split_summary": [
        (A, 5, 6, 1, to_epoch_ms(0), to_epoch_ms(SECONDS_PER_DAY)),
        (B, 3, 0, 0, to_epoch_ms(11), to_epoch_ms(21)),
    ],
    "segment_coverage": [
        ("personal", A, 2, 0, 2, 3, to_epoch_ms(30)),
        ("team", A, 2, 0, 4, 2, to_epoch_ms(20)),
        ("personal", B, 0, 3, 0, 0, None),
    ],
    "scope_audit": [(A, 1, "run1", "run2", "cross_map", 6)],
    "merged_scopes": [(A, to_epoch_ms(10), to_epoch_ms(23), 1, 6)],
    "pairing_agreement": [("default", 6, 7, 5, 5 / 8), ("corrected", 7, 7, 7, 1)],
    "intended_rules_impact": [(A, 1, 0, 1, 1, 2, 1, 1), (B, 1, 2, 0, 0, 0, 0, 0)],
    "map_counter": [("town", 1, 1), ("run1", 2, 2), ("run2", 2, 2)],
    "team_size_profile": [(1, 1, 1, 0, False), (2, 2, 0, 1000, True)],
    "event_context": [
        *(
            (line_id, 0, A, "1", map_code)
            for line_id, map_code in {
                0: "town",
                1: "town",
                2: "run1",
                4: "run1",
            }.items()
        ),
        *[
            (5, 0, A, "1", "run1"),
            (7, 0, A, "2", None),
            (8, 0, A, "2", "run2"),
            (10, 0, A, "2", "run2"),
        ],
        *((line_id, 0, A, "3", None) for line_id in (11, 12, 13)),
        *[(3, 0, B, None, "run1"), (6, 0, B, None, "run1"), (9, 0, B, None, "run2")],
    ],
    "map_visits": [
        (0, 0, A, "town", "1001", to_epoch_ms(0), to_epoch_ms(1), False),
        (2, 0, A, "run1", "2001", to_epoch_ms(10), to_epoch_ms(13), True),
        (3, 0, B, "run1", "2001", to_epoch_ms(11), to_epoch_ms(14), True),
        (8, 0, A, "run2", "2001", to_epoch_ms(20), to_epoch_ms(23), True),
        (9, 0, B, "run2", "2001", to_epoch_ms(21), None, True),
    ],
    "map_peak_occupancy": [
        ("1001", 1, 1000, 1, to_epoch_ms(0)),
        ("2001", 3, 9000, 2, to_epoch_ms(11)),
    ],
    "team_run_timeline": [
        (
            "run1",
            2,
            *build_timeline(
                (10, A, ENTER),
                (11, B, ENTER),
                (12, A, CHAT),
                (13, A, LEAVE),
                (14, B, LEAVE),
            ),
        ),
        ("run2", 2, *build_timeline((20, A, ENTER), (21, B, ENTER), (23, A, LEAVE))),
    ],
    "segment_mark_stats": [
        ("personal", "1", 1, 1, 2, 2, 30_000, 30_000),
        ("team", "2001", 1, 1, 4, 4, 10_000, 10_000),
    ],
    "leveling_speed_ranks": [(A, 1, 0.5, 0.5)],
    "grade_funnel": [(1, 0, 1, 1), (2, 0, 1, 1), (3, 1, 1, 1)],
    "team_retention": [(FIRST, True, 1, 1, 0)],
    "team_rosters": [([A, B], 2, to_epoch_ms(10), to_epoch_ms(21))],
    "teammate_pairs": [(A, B, 2, 1)],
    "trade_flows": [(A, B, 1, 5, 0)],
    "error_breakdown": [
        ("113", "5309999", 1, 1, 1, 0, 0, 0, 14, 1 / 17),
        ("112", "5300586", 1, 1, 1, 0, 0, 0, 15, 1 / 17),
        ("106@102@101@104", None, 1, 1, 1, 1, 1, 1, 16, 1 / 17),
    ],
    "file_quality": [
        ("file0", 17, 3, 1, 0, 1, to_epoch_ms(0), to_epoch_ms(SECONDS_PER_DAY))
    ],
    "format_drift": [("gs0", FIRST, CHAT, 4, 3, 1, 1)],
    "log_silences": [("gs0", to_epoch_ms(41), to_epoch_ms(SECONDS_PER_DAY))],
    "lookup_audit": [
        *(
            (code, position, 1, n, n, 0, 0)
            for code, position, n in [(UPGRADE, 0, 2), (ENTER, 2, 5), (LEAVE, 0, 4)]
        ),
        *(
            (code, position, 1, 0, 0, 0, 0)
            for code, position in [(LOGIN, 0), (GIFT, 0), (GIFT, 2), (ECHO, -1)]
        ),
        *[
            (CHAT, 0, 1, 3, 3, 0, 0),
            (ECHO, 1, 2, 0, 0, 0, 0),
            (ECHO, 2**31 - 1, 1, 0, 0, 0, 0),
        ],
    ],
    "unexpected_code_positions": [("5309999", 1, 1, 1, 1, 1)],
    "role_features": [
        (
            A,
            11,
            2,
            4,
            entropy(3, 3, 3, 2),
            6 / 11,
            mean(ROLE_A_GAPS_MS),
            pstdev(ROLE_A_GAPS_MS),
            1,
        ),
        (B, 3, 1, 2, entropy(2, 1), 0, 5000, 2000, 1),
    ],
    "activity_rollup": [
        *[("day_server", FIRST, "gs0", 12, 6, 2, 1), ("day", FIRST, None, 12, 6, 2, 1)],
        *[("day_server", SECOND, "gs0", 2, 0, 1, 0), ("day", SECOND, None, 2, 0, 1, 0)],
        *[("server", None, "gs0", 14, 6, 2, 1), ("all", None, None, 14, 6, 2, 1)],
    ],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("evening"), LINES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, tables, name):
    assert to_multiset(QUERIES[name](spark, tables)) == to_multiset(EXPECTED[name])


def test_label_conflicts_resolve_to_latest_review_and_ties_to_bot(spark):
    early = datetime(2016, 4, 1)
    late = datetime(2016, 4, 2)
    labels = [
        (A, True, early),
        (f"00{A}", False, late),
        (A, None, late),
        (B, False, late),
        (B, True, late),
    ]
    labels += [("3333333", False, None), ("junk", True, late)]
    resolved_df = resolve_label_conflicts(
        create_df(
            spark, labels, "role_id string, is_bot boolean, reviewed_at timestamp_ntz"
        )
    )
    assert to_multiset(resolved_df) == to_multiset(
        [(A, False, True), (B, True, True), ("3333333", False, False)]
    )

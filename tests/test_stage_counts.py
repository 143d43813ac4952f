"""Tests for the run report's stage counts on a synthetic log."""

from playcut import History, Rules
from playcut.operators import intervals
from playcut.operators.scan import scan
from playcut.plans.parsed_log import count_stages
from tests.made_up import make_chat_line, enter, leave, create_log_df, make_upgrade_line

ALWAYS_IN_TEAM = "1000001"
ALONE_ONCE = "1000002"
LEVELLING = "1000003"
NEVER_IN_TEAM = "1000004"


def test_roles_with_known_solo_play_are_counted_without_sorting_events(
    spark, parser, monkeypatch
):
    sorted_row_counts = []

    def scan_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return scan(df, *args, **kwargs)

    monkeypatch.setattr(intervals, "scan", scan_spy)
    team = ALWAYS_IN_TEAM, ALONE_ONCE, LEVELLING
    lines = [
        line
        for role in team
        for line in (
            enter(1, role, "77"),
            make_chat_line(2, role),
            leave(3, role, "77"),
        )
    ]
    lines += [
        make_chat_line(4, ALONE_ONCE),
        make_upgrade_line(4, LEVELLING, 2),
        make_upgrade_line(5, LEVELLING, 3),
        None,
    ]
    lines += [
        make_chat_line(second, role)
        for role in (LEVELLING, NEVER_IN_TEAM)
        for second in range(200)
    ]
    log_df = create_log_df(spark, lines)
    history = History(parser.events(log_df), Rules(corrected_pairing=True))
    counts = dict(count_stages(parser.records(log_df), history).collect())
    expected = {
        "records": 413,
        "valid_events": 412,
        "roles": 4,
        "personal_roles": 3,
        "personal_segments": 1,
    }
    assert expected.items() <= counts.items()
    assert max(sorted_row_counts) < 30

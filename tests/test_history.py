"""Tests for building scopes and segments from log lines."""

import pytest
from pyspark import TaskContext

from playcut import History, LogParser, Rules
from playcut.sources.scratch import checkpoint_with_totals
from playcut.sources.tables import GAME_LOG_SCHEMA
from tests import made_up, plain_model
from tests.helpers import to_multiset, get_physical_plan
from tests.made_up import START_MS, make_chat_line, enter, leave, make_upgrade_line

A, B = "1111111", "2222222"
SCENARIO_LINES = [
    *(
        make_upgrade_line(1, A, 1),
        make_chat_line(2, A),
        make_upgrade_line(3, A, 2),
        enter(4, A, "m1"),
        make_chat_line(5, A),
        leave(6, A, "m1"),
    ),
    *(
        make_upgrade_line(7, A, 3),
        enter(8, A, "m2"),
        make_chat_line(9, A),
        leave(10, A, "m2"),
        make_upgrade_line(11, A, 4),
        make_chat_line(12, A),
    ),
    *(
        leave(1, B, "m1"),
        enter(2, B, "m1"),
        make_chat_line(3, B),
        enter(4, B, "m2"),
        leave(5, B, "m2"),
    ),
    *(make_upgrade_line(6, B, 1), enter(7, B, "m3"), make_upgrade_line(8, B, 2)),
]


def collect_scopes_in_seconds(history):
    return to_multiset(
        history.scopes.selectExpr(
            "role",
            *(f"({column} - {START_MS}) DIV 1000" for column in ("start_ms", "end_ms")),
        )
    )


def test_builds_team_maps_scopes_and_segments(spark, parser):
    history = History.of_log(made_up.create_log_df(spark, SCENARIO_LINES), parser)
    assert to_multiset(history.team_maps.rows) == to_multiset([("m1", 2), ("m2", 2)])
    assert collect_scopes_in_seconds(history) == to_multiset(
        [(A, 4, 10), (B, 2, 1), (B, 4, 5)]
    )

    seconds_expr = f"transform(seqs, text -> (bigint(substring_index(text, '@', 1)) - {START_MS}) DIV 1000)"
    expected = [
        ("personal", A, "1", [1, 2]),
        ("personal", A, "2", [3]),
        ("personal", B, "1", [6, 7]),
        ("team", A, "2001", [4, 5, 6, 7]),
    ]
    assert to_multiset(
        history.segments().selectExpr("kind", "role", "mark", seconds_expr)
    ) == to_multiset(expected)


def test_corrected_pairing_skips_only_leading_leave_event(spark, lookup):
    history = History.of_log(
        made_up.create_log_df(spark, SCENARIO_LINES),
        LogParser(lookup, Rules(corrected_pairing=True)),
    )
    assert collect_scopes_in_seconds(history) == to_multiset(
        [(A, 4, 6), (A, 8, 10), (B, 2, 5)]
    )


@pytest.mark.parametrize(
    "rules",
    [
        Rules().corrected(),
        Rules(
            upgrade_code=made_up.CHAT,
            grade_position=4,
            map_position=99,
            max_team_enters=3,
        ),
    ],
    ids=["corrected", "other-settings"],
)
def test_segments_match_reference_model(spark, lookup, either_size, rules):
    lines = made_up.generate_game_log(seed=6)
    history = History.of_log(
        made_up.create_log_df(spark, lines).repartition(3), LogParser(lookup, rules)
    )
    expected = list(plain_model.segments(lines, rules))
    assert {kind for kind, *_ in expected} == {"personal", "team"}
    assert to_multiset(history.segments()) == to_multiset(expected)


def test_detects_hot_role_without_marker_events(spark, parser, as_if_large):
    history = History.of_log(
        made_up.create_log_df(
            spark, [make_chat_line(1, A)] * 100 + [make_upgrade_line(1, B, 2)]
        ),
        parser,
    )
    assert [row.role for row in history.slicing.cuts.collect()] == [A]
    assert history.segments().isEmpty()


def test_first_pass_pushes_line_filter_down_to_scan(
    spark, parser, tmp_path, monkeypatch
):
    plans = []

    def checkpoint_spy(df, **totals):
        plans.append(get_physical_plan(df))
        return checkpoint_with_totals(df, **totals)

    monkeypatch.setattr("playcut.plans.history.checkpoint_with_totals", checkpoint_spy)
    made_up.create_log_df(spark, SCENARIO_LINES).write.parquet(str(tmp_path / "log"))
    History.of_log(spark.read.parquet(str(tmp_path / "log")), parser)
    assert "DataFilters: [(RLIKE(line" in plans[0]
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plans[0]


def test_task_retries_do_not_change_results(spark, parser, as_if_large):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionAbortedError("made-up loss of a worker")

    lines = made_up.generate_game_log(seed=19)
    flaky_df = made_up.create_log_df(spark, lines).mapInArrow(
        fail_on_first_attempt, GAME_LOG_SCHEMA
    )
    assert checkpoint_with_totals(flaky_df, n="count(*)")[1].n == len(lines)
    assert to_multiset(History.of_log(flaky_df, parser).segments()) == to_multiset(
        plain_model.segments(lines)
    )

"""Tests for incremental table updates with late, duplicate and interrupted deliveries."""

from itertools import count, takewhile

import pytest

from playcut import LogParser, SegmentStore
from playcut.plans.event_table import EventTable
from playcut.plans.replay import ReplayableEvents
from playcut.plans.segment_archive import SegmentArchive
from tests import made_up, plain_model
from tests.helpers import to_multiset, list_data_files, create_df
from tests.made_up import make_chat_line, enter, leave, create_log_df, make_upgrade_line

A, B = "1111111", "2222222"
SECONDS_PER_DAY = 86_400


def read_stored_events(table):
    return to_multiset(table.read().select(*plain_model.Event._fields))


def test_late_events_append_to_date_partition_and_reloads_are_idempotent(
    spark, parser, tmp_path
):
    first_batch = [make_chat_line(0, A), make_chat_line(SECONDS_PER_DAY, A)]
    second_batch = [make_chat_line(0, A), make_chat_line(2 * SECONDS_PER_DAY, B), None]
    table = EventTable(spark, str(tmp_path))
    table.load(create_log_df(spark, first_batch), parser, 1)
    files_before = list_data_files(tmp_path)
    table.load(create_log_df(spark, second_batch, first_id=2), parser, 2)
    files_after = list_data_files(tmp_path)
    assert files_before.items() <= files_after.items()
    assert {path.parent.name for path in files_after.keys() - files_before} == {
        "event_date=2016-03-01",
        "event_date=2016-03-03",
    }

    table.load(create_log_df(spark, first_batch), parser, 1)
    assert list_data_files(tmp_path) == files_after
    assert read_stored_events(table) == to_multiset(
        plain_model.events(first_batch + second_batch)
    )
    assert to_multiset(table.daily_summary().drop("event_date")) == to_multiset(
        [(2, 1, 0, 2), (1, 1, 0, 1), (1, 1, 0, 1)]
    )


def test_reload_with_corrected_lookup_replaces_events(spark, parser, tmp_path):
    lines = [make_chat_line(0, A, B)]
    corrected_lookup = {made_up.CHAT: [2]}
    table = EventTable(spark, str(tmp_path))
    table.load(create_log_df(spark, lines), parser, 1)
    table.load(
        create_log_df(spark, lines),
        LogParser(made_up.create_lookup_df(spark, corrected_lookup)),
        2,
    )
    assert [row.role for row in table.read().collect()] == [B]


def test_replay_reprocesses_only_quarantined_lines(spark, parser, tmp_path):
    lines = [
        made_up.make_log_line(0, "5309998", f"x,,{A}"),
        made_up.make_log_line(0, "5309999", A),
        made_up.make_log_line(0, made_up.GIFT, f"113,,{B},,{A}"),
        made_up.make_log_line(0, made_up.GIFT, f"{A},,{B},,{A}"),
    ]
    corrected_parser = LogParser(
        made_up.create_lookup_df(spark, {"5309998": [1], made_up.GIFT: [1]})
    )
    store = ReplayableEvents(spark, str(tmp_path))
    store.load(create_log_df(spark, lines), parser)
    assert to_multiset(
        store.replay(corrected_parser).select("line_id", "errs")
    ) == to_multiset([(0, None), (1, "113"), (2, None)])
    assert to_multiset(
        store.replay(corrected_parser).select("line_id", "errs")
    ) == to_multiset([(1, "113")])
    expected = [(0, 0, A), (2, 0, B), (3, 0, A), (3, 1, A)]
    assert to_multiset(
        store.events.read().select("line_id", "pos", "role")
    ) == to_multiset(expected)


def test_archive_merge_deduplicates_segments(spark, tmp_path):
    schema = "kind string, role string, mark string, seqs array<string>"
    initial_rows = [("team", A, None, ["a", None]), ("team", A, "", ["a", None])]
    new_rows = [
        ("team", A, None, ["a"]),
        ("personal", A, None, ["a", None]),
        ("", A, None, []),
    ]
    archive = SegmentArchive(spark, str(tmp_path))
    archive.merge(create_df(spark, initial_rows * 2, schema), "january")
    archive.merge(create_df(spark, initial_rows + new_rows * 2, schema), "march")
    archive.merge(create_df(spark, initial_rows + new_rows, schema), "again")
    assert to_multiset(archive.read()) == to_multiset(
        [(*row, "january") for row in initial_rows]
        + [(*row, "march") for row in new_rows]
    )


def test_stored_segments_match_batch_run_after_every_load(
    spark, parser, tmp_path, either_size
):
    shuffled = made_up.generate_game_log(seed=9, n_lines=600, pace=1500)
    late_lines = shuffled[:12]
    sorted_lines = sorted(shuffled[12:], key=lambda line: line or "")
    store = SegmentStore(spark, str(tmp_path), parser)
    lines = []
    for delivery in (sorted_lines[:400], sorted_lines[400:], late_lines):
        store.load(create_log_df(spark, delivery, first_id=len(lines)))
        lines += delivery
        assert to_multiset(store.read()) == to_multiset(plain_model.segments(lines))


def test_exceeding_map_entry_limit_updates_other_roles_after_interrupted_load(
    spark, parser, tmp_path, monkeypatch
):
    visit_lines = [
        enter(2, A, "m"),
        leave(3, A, "m"),
        enter(4, A, "m"),
        leave(5, A, "m"),
    ]
    initial_lines = [
        make_upgrade_line(1, A, 2),
        *visit_lines,
        make_upgrade_line(6, A, 3),
    ]
    extra_enters_df = create_log_df(
        spark, [enter(9, B, "m")] * 5, first_id=len(initial_lines)
    )
    store = SegmentStore(spark, str(tmp_path), parser)
    initial_version = store.load(create_log_df(spark, initial_lines))

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(store.segments.table, "replace", raise_interrupted)
    with pytest.raises(InterruptedError):
        store.load(extra_enters_df)
    resumed_store = SegmentStore(spark, str(tmp_path), parser)
    assert to_multiset(resumed_store.read()) == to_multiset(
        plain_model.segments(initial_lines)
    )

    resumed_store.load(extra_enters_df)
    expected = [
        ("personal", A, 1, "updated", "2", 5),
        ("team", A, 1, "deleted", None, None),
    ]
    assert to_multiset(resumed_store.changes_since(initial_version)) == to_multiset(
        expected
    )
    assert dict(resumed_store.code_counter().collect()) == {
        made_up.UPGRADE: 2,
        made_up.ENTER: 7,
        made_up.LEAVE: 2,
    }
    assert dict(resumed_store.map_counts.read().drop("first_ms").collect()) == {"m": 7}


def test_delivery_upserts_counts_only_for_affected_maps(spark, parser, tmp_path):
    store = SegmentStore(spark, str(tmp_path), parser)
    store.load(create_log_df(spark, [enter(0, A, "settled"), enter(1, A, "again")]))
    store.load(
        create_log_df(spark, [enter(2, B, "again"), enter(3, B, "new")], first_id=2)
    )
    changes_df = spark.read.parquet(
        str(next(tmp_path.glob("map-counts/commit=0000000001-*")))
    )
    assert to_multiset(changes_df.drop("first_ms")) == to_multiset(
        [("again", 2, "updated"), ("new", 1, "inserted")]
    )


def test_changes_since_prunes_seqs_column_from_joins(spark, parser, tmp_path):
    store = SegmentStore(spark, str(tmp_path), parser)
    for seqs in ("array('a')", "array('a', 'b')"):
        values = f"'team', '{A}', 1L, 'm', {seqs}, struct(0L AS ts_ms, 0L AS line_id, 0 AS pos), 1L, DATE '2016-03-01'"
        store.segments.table.upsert(
            spark.sql(f"SELECT {values}").toDF(*store.segments.table.columns)
        )
    changes_df = store.changes_since(0)
    assert to_multiset(changes_df) == to_multiset([("team", A, 1, "updated", "m", 2)])
    nodes = takewhile(
        bool, map(changes_df._jdf.queryExecution().optimizedPlan().p, count())
    )
    join_outputs = [
        list(node.schema().fieldNames()) for node in nodes if node.nodeName() == "Join"
    ]
    assert join_outputs and not any("seqs" in columns for columns in join_outputs)

"""Tests for text logs, JSON segments, versioned tables and scratch storage. The malformed JSON is synthetic."""

import gzip
import random
from datetime import date
from types import SimpleNamespace

import pytest
from playcut.sources import scratch, segment_json, versioned
from playcut.sources.log_files import (
    LINE_IDS_PER_DELIVERY,
    read_delivery,
    read_log_folder,
)
from tests.helpers import to_multiset, create_df, get_physical_plan, settings

STATUS_CASES = {
    '{"seqs": ["1@5300001@\\u754c", null], "extra": {}, "mark": "", "role": " 1"}': "ok",
    ' {"role":"1","mark":"2","seqs":[]}\n': "ok",
    None: "blank",
    " \t\r\n": "blank",
    "\u00a0": "corrupt",
    '{"role":"1","mark":"2","seqs":["1@53': "corrupt",
    '{"role":"1","mark":"2","seqs":[]': "corrupt",
    '[{"role":"1","mark":"2","seqs":[]}]': "corrupt",
    "null": "corrupt",
    "{}": "incomplete",
    '{"role":"1","mark":null,"seqs":[]}': "incomplete",
    '{"Role":"1","mark":"2","seqs":[]}': "incomplete",
}


def test_reader_handles_line_endings_bom_and_gzip(spark, tmp_path):
    (tmp_path / "a b+c%.log").write_bytes(
        "\ufeffone\r\n\ttwo \r\rfour\u2028\u00a0\n".encode()
    )
    (tmp_path / "a!.log.gz").write_bytes(gzip.compress(b"five\nfive"))
    (tmp_path / "empty.log").touch()
    expected = [
        ("a b+c%.log", n, text)
        for n, text in enumerate(["one", "two", "", "four\u2028\u00a0"], 1)
    ]
    expected += [("a!.log.gz", 1, "five"), ("a!.log.gz", 2, "five")]
    assert to_multiset(read_log_folder(spark, str(tmp_path))) == to_multiset(
        (n, *row) for n, row in enumerate(expected, 1)
    )


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, either_size):
    rng, expected = random.Random(7), []
    for name, n_lines in (("a.log", 30), ("b.log", 200), ("c.log", 1)):
        lines = ["x" * rng.choice([0, 5, 50, 50, 700]) for _ in range(n_lines)]
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        expected += [(name, line_no, line) for line_no, line in enumerate(lines, 1)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "600"}):
        log_df = read_log_folder(spark, str(tmp_path))
    assert to_multiset(log_df) == to_multiset(
        (line_id, *row) for line_id, row in enumerate(expected, 1)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(log_df)


def test_hidden_files_skipped_by_spark_are_logged(spark, tmp_path, caplog):
    for name in ("a.log", "_b.log", ".c.log", "_SUCCESS", ".gone.log.crc"):
        (tmp_path / name).write_text("line\n")
    assert read_log_folder(spark, str(tmp_path)).count() == 1
    assert [record.args[0] for record in caplog.records] == [".c.log", "_b.log"]


def test_read_delivery_parses_server_and_date_from_file_names(spark, tmp_path):
    (tmp_path / "20160301-gs03-00.log").write_text("one\n")
    expected = (
        2 * LINE_IDS_PER_DELIVERY + 1,
        "20160301-gs03-00.log",
        "gs03",
        date(2016, 3, 1),
        "one",
    )
    assert to_multiset(
        read_delivery(spark, str(tmp_path), delivery_no=2)
    ) == to_multiset([expected])
    (tmp_path / "notes.txt").write_text("two\n")
    with pytest.raises(Exception, match="notes.txt is not named like"):
        read_delivery(spark, str(tmp_path), delivery_no=3).collect()


def test_segments_round_trip_through_json_and_are_never_overwritten(spark, tmp_path):
    rows = [
        ("1", None, ['1@5300170@"界"\\\u2028']),
        ("1", "", ["2@5300170@"]),
        ("1", "", ["2@5300170@"]),
    ]
    segments_df = create_df(spark, rows, segment_json.SEGMENT_SCHEMA)
    assert segment_json.write_segments(segments_df, str(tmp_path / "team"))
    assert segment_json.write_segments(segments_df.limit(0), str(tmp_path / "personal"))
    assert not segment_json.write_segments(segments_df.limit(1), str(tmp_path / "team"))
    assert to_multiset(
        segment_json.read_all_segments(spark, str(tmp_path))
    ) == to_multiset(("team", *row) for row in rows)

    decoded = segment_json.decode_segments(
        segment_json.read_segment_lines(spark, str(tmp_path))
    ).collect()
    assert sorted(row.status for row in decoded) == ["incomplete", "ok", "ok"]
    assert len({row.segment_id for row in decoded}) == 3


def test_malformed_segments_are_quarantined_with_raw_text(spark, tmp_path):
    lines_df = create_df(
        spark, enumerate(STATUS_CASES), "segment_id bigint, json_line string"
    )
    loaded = sorted(
        segment_json.load_with_quarantine(lines_df, str(tmp_path / "aside")).collect()
    )
    assert [row.status for row in loaded] == list(STATUS_CASES.values())
    assert loaded[0][2:] == (" 1", "", ["1@5300001@界", None])
    assert all(row[2:] == (None, None, None) for row in loaded if row.status != "ok")
    malformed = {
        text: status
        for text, status in STATUS_CASES.items()
        if status in ("corrupt", "incomplete")
    }
    assert (
        dict(
            spark.read.parquet(str(tmp_path / "aside"))
            .select("json_line", "status")
            .collect()
        )
        == malformed
    )


def test_duplicate_and_incomplete_commits_are_ignored(spark, tmp_path):
    table = versioned.AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.append(spark.range(2), version=0)
    table.append(spark.range(2), version=0)
    table.append(spark.range(7, 9), version=1)
    next(tmp_path.glob("commit=0000000001-*/_SUCCESS")).unlink()
    assert table.version() == 0
    table.append(spark.range(2, 3))
    assert to_multiset(table.read()) == to_multiset(spark.range(3))
    assert to_multiset(table.read(after=0)) == to_multiset([(2,)])


def test_later_commits_supersede_earlier_rows(
    spark, tmp_path, either_size, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AT_COMMITS", 4)
    schema = "id int, text string"
    table = versioned.MergeTable(spark, str(tmp_path), schema, key=["id"])
    table.upsert(create_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema))
    table.upsert(
        create_df(spark, [(1, None), (2, "gone")], schema), delete_where="text = 'gone'"
    )
    table.replace(
        table.read().filter("id > 1"), create_df(spark, [(2, "back"), (4, "d")], schema)
    )
    table.delete(create_df(spark, [(4,)], "id int"))
    assert all("-all/" in path for path in table.read().inputFiles())
    table.upsert(create_df(spark, [(1, "z")], schema))
    assert dict(table.read(as_of=1).collect()) == {1: None, 3: "c"}
    assert dict(table.read(as_of=2).collect()) == {1: None, 2: "back", 4: "d"}
    assert to_multiset(table.read()) == to_multiset([(1, "z"), (2, "back")])


def test_compaction_adds_no_changes_and_preserves_deletes(spark, tmp_path):
    table = versioned.MergeTable(spark, str(tmp_path), "id bigint", key=["id"])
    table.upsert(spark.range(5))
    table.delete(spark.range(1))
    table.compact()
    table.upsert(spark.range(7, 8))
    assert to_multiset(table.changes(after=0)) == to_multiset([(0,), (7,)])


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

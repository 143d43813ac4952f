"""Test each export's output files, data quality findings and behaviour on rerun."""

import json

import pytest

from playcut import History
from playcut.plans import exports
from playcut.rules import DEFAULT_RULES
from tests import made_up
from tests.helpers import list_data_files, read_text_lines
from tests.made_up import (
    START_MS,
    UPGRADE,
    make_chat_line,
    enter,
    make_log_line,
    make_upgrade_line,
)

A, B = "1111111", "2222222"
UNEXPECTED_LINE = make_log_line(0, "5309999", A)
LINES = [
    *(
        make_upgrade_line(0, A, 2),
        make_log_line(1, UPGRADE, A),
        make_upgrade_line(2, A, 4),
    ),
    *(
        enter(3, A, "run"),
        enter(3, B, "run"),
        enter(4, B, "alone"),
        enter(5, B, "other"),
    ),
    *("stack trace", None, UNEXPECTED_LINE, make_chat_line(6, "nobody")),
]


@pytest.fixture
def lines(spark):
    return made_up.create_log_df(spark, LINES)


def assert_refuses_to_overwrite(export_fn, output_dir):
    original_files = list_data_files(output_dir)
    with pytest.raises(FileExistsError):
        export_fn()
    assert list_data_files(output_dir) == original_files


def test_export_quarantine(parser, lines, tmp_path, caplog):
    export = exports.export_quarantine(parser.records(lines), str(tmp_path))
    assert sorted(read_text_lines(tmp_path / "role-dep")) == [
        "106@102@101@104@",
        "106@102@101@104@stack trace",
    ]
    assert read_text_lines(tmp_path / "role-unexp") == [f"113@{UNEXPECTED_LINE}"]
    assert export.findings == {
        "role_invalid": 4,
        "role_dependent": 2,
        "role_unexpected": 1,
    }
    assert export.reported().count() == 3
    assert "role_invalid=4" in caplog.text
    assert_refuses_to_overwrite(
        lambda: exports.export_quarantine(parser.records(lines), str(tmp_path)),
        tmp_path,
    )


def test_export_code_counter(parser, lines, tmp_path):
    exports.export_code_counter(parser.events(lines), str(tmp_path))
    assert read_text_lines(tmp_path / "code-counter") == [
        f"({made_up.ENTER},4)",
        f"({UPGRADE},3)",
    ]
    assert_refuses_to_overwrite(
        lambda: exports.export_code_counter(parser.events(lines), str(tmp_path)),
        tmp_path,
    )


def test_export_team_maps(parser, lines, tmp_path):
    events_df = parser.events(lines)
    exports.export_team_maps(events_df, DEFAULT_RULES, str(tmp_path))
    assert read_text_lines(tmp_path / "map-counter") == ["(run,2)"]
    assert_refuses_to_overwrite(
        lambda: exports.export_team_maps(events_df, DEFAULT_RULES, str(tmp_path)),
        tmp_path,
    )


def test_export_segments(parser, lines, tmp_path):
    export = exports.export_segments(History.of_log(lines, parser), str(tmp_path))
    assert sorted(
        map(json.loads, read_text_lines(tmp_path / "personal")),
        key=lambda segment: segment["seqs"],
    ) == [
        {"role": A, "mark": "2", "seqs": [f"{START_MS}@{UPGRADE}@{A},,2,,3"]},
        {"role": A, "mark": None, "seqs": [f"{START_MS + 1000}@{UPGRADE}@{A}"]},
    ]
    assert (read_text_lines(tmp_path / "team"), export.findings) == (
        [],
        {"null_marks": 1},
    )

    original_files = list_data_files(tmp_path)
    exports.export_segments(
        History.of_log(lines.filter("line_id > 0"), parser), str(tmp_path)
    )
    assert list_data_files(tmp_path) == original_files

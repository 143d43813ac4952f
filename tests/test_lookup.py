"""Tests for reading and editing the lookup. Entries and edits are synthetic, and many are intentionally invalid."""

from datetime import datetime

import pytest

from playcut.plans.lookup_edits import apply_edits, publish_lookup_version
from playcut.sources.lookup import (
    MalformedLookupError,
    validate_entries,
    group_positions_by_code,
    read_lookup_entries,
)
from tests import made_up
from tests.helpers import to_multiset, create_df, read_text_lines

WELL_FORMED = ["a,2", "a,-1,note", "a,+02", " a,0", ",3"]
MALFORMED = [
    None,
    "",
    "code,position",
    "b",
    "b,",
    "b, 1",
    "b,1 ",
    "b,1\n",
    "b,1.0",
    "b,٣",
    "b,2147483648",
]

EARLY = datetime(2016, 3, 1)
LATE = datetime(2016, 3, 2)
EDIT_SCHEMA = "change_id bigint, changed_at timestamp_ntz, code string, change_kind string, positions array<int>"
VALID_EDITS = [
    (9, None, "5300001", "drop", None),
    (1, EARLY, "5300001", "set", [3, 1, 3]),
    (2, LATE, "5300002", "set", [5]),
    (3, LATE, "5300002", "drop", None),
    (4, EARLY, "5300003", "set", [0]),
    (5, EARLY, "5300005", "set", [1]),
    (6, EARLY, "5300006", "drop", [None]),
]
INVALID_EDITS = [
    (10, LATE, "5300001", "set", []),
    (11, LATE, "5300001", "set", [1, None]),
    (12, LATE, "5300001", "set", None),
    (13, LATE, "5300004", "DROP", None),
    (14, LATE, None, "drop", None),
    (15, LATE, "530", "set", [1]),
]


@pytest.fixture
def entries(spark):
    return create_df(spark, zip(WELL_FORMED + MALFORMED), "entry string")


def test_skips_and_counts_malformed_entries(entries):
    assert dict(group_positions_by_code(entries).collect()) == {
        "a": [-1, 2, 2],
        " a": [0],
        "": [3],
    }
    assert validate_entries(entries) == len(MALFORMED)


def test_strict_mode_raises_only_on_malformed_entries(entries):
    assert validate_entries(entries.filter("entry = 'a,2'"), strict=True) == 0
    with pytest.raises(MalformedLookupError):
        validate_entries(entries, strict=True)


def test_applies_latest_valid_edit_per_code(spark, tmp_path):
    lookup_df = made_up.create_lookup_df(
        spark, {f"530000{n}": [0] for n in (1, 2, 3, 4)}
    )
    edits_df = create_df(spark, (VALID_EDITS + INVALID_EDITS) * 2, EDIT_SCHEMA)
    expected = [
        ("5300001", [1, 3, 3], "updated"),
        ("5300003", [0], "unchanged"),
        ("5300004", [0], "unchanged"),
        ("5300005", [1], "inserted"),
    ]
    assert to_multiset(
        publish_lookup_version(lookup_df, edits_df, str(tmp_path))
    ) == to_multiset(expected)
    assert len(read_text_lines(tmp_path / "unusable-edits")) == len(INVALID_EDITS)

    published_df = group_positions_by_code(
        read_lookup_entries(spark, str(tmp_path / "lookup"))
    )
    assert to_multiset(apply_edits(published_df, edits_df)) == to_multiset(
        (code, positions, "unchanged") for code, positions, _ in expected
    )

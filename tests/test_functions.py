"""Test text, timestamp and code sequence expressions on synthetic values, including malformed ones."""

from datetime import datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pytest

from playcut import Rules
from playcut.functions import clock, events, sequences, text
from playcut.functions.sql import literal
from tests import plain_model
from tests.helpers import create_df


def evaluate(spark, expression, values, column_ddl="params string"):
    rows = (
        create_df(spark, enumerate(values), f"place int, {column_ddl}")
        .selectExpr("place", expression)
        .collect()
    )
    return [row[1] for row in sorted(rows, key=lambda row: row.place)]


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def test_trim_removes_control_chars_but_keeps_unicode_spaces(spark):
    values = generate_all_strings(["a", " ", "\t", "\x00", "\u00a0", "界"], 4)
    assert evaluate(spark, text.trim_blanks("params"), values) == [
        v.strip(plain_model.TRIM_CHARS) for v in values
    ]


@pytest.mark.parametrize("index", [-1, 0, 1, 2, 2**31 - 1])
def test_trailing_empty_fields_are_ignored(spark, index):
    values = generate_all_strings("a,", 7)
    for expression, delimiter in (
        (events.field_at(index), ",,"),
        (events.mark_at(index), ","),
    ):
        expected = [
            plain_model.get_or_default(plain_model.split(value, delimiter), index)
            for value in values
        ]
        assert evaluate(spark, expression, values) == expected


def test_last_field(spark):
    values = [value for value in generate_all_strings("a,", 7) if "a" in value]
    assert evaluate(spark, events.LAST_FIELD, values) == [
        plain_model.split(value, ",,")[-1] for value in values
    ]


def test_full_match_rejects_trailing_newline(spark):
    assert evaluate(
        spark, text.matches_fully("params", "[0-9]+"), ["12", "12\n", "٣"]
    ) == [True, False, False]


@pytest.mark.parametrize(
    "value",
    ["", "it's", "back\\slash\\n", "two\nlines", "${spark.app.name}", "100%_", "界"],
)
def test_strings_round_trip_as_sql_literals(spark, value):
    assert evaluate(spark, literal(value), [None]) == [value]


def test_fingerprints_distinguish_null_from_empty(spark):
    values = [None, [], [None], [""], ["", ""], ['","'], ["a", "b"], ["b", "a"]]
    assert len(
        set(
            map(
                bytes,
                evaluate(spark, text.fingerprint("seqs"), values, "seqs array<string>"),
            )
        )
    ) == len(values)


def test_out_of_range_timestamp_fields_roll_over(spark):
    expected = {
        "2016-01-01 00:00:01": 1451606401000,
        "2016-13-45 25:61:61": 1487124121000,
        "2016-00-00 00:00:00": 1448841600000,
        "2016-02-30 23:59:60": 1456876800000,
        "2016-99-99 99:99:99": 1718080839000,
        "2016-12-31 24:00:00": 1483228800000,
        None: None,
    }
    assert evaluate(spark, clock.epoch_millis("params"), expected) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "zone",
    ["America/New_York", "Europe/Berlin", "Australia/Lord_Howe", "Asia/Shanghai"],
)
def test_dst_gaps_and_overlaps_resolve_to_standard_time(spark, zone):
    local_times = [
        datetime(2016, 1, 1) + timedelta(minutes=30 * n) for n in range(366 * 48)
    ]
    fold_pairs = (
        [local_time.replace(tzinfo=ZoneInfo(zone), fold=fold) for fold in (0, 1)]
        for local_time in local_times
    )
    expected = [
        int(min(pair, key=datetime.dst).timestamp()) * 1000 for pair in fold_pairs
    ]
    assert (
        evaluate(spark, clock.epoch_millis("params", zone), map(str, local_times))
        == expected
    )


def test_code_extraction_skips_malformed_events(spark):
    seqs = [
        "1@5300001@",
        None,
        "x@5300002@a",
        "2@530000@a",
        "3@5300003@a@b\nc",
        f"{10**18}@5300004@",
        "4@5300005",
    ]
    codes_expr = sequences.map_events("seqs", sequences.event_code("text"))
    assert evaluate(spark, codes_expr, [seqs], "seqs array<string>") == [
        ["5300001", "5300003"]
    ]


def test_ngrams_of_short_lists_are_empty(spark):
    actual = evaluate(
        spark,
        sequences.ngrams("codes", 3),
        [[], list("ab"), list("abcd")],
        "codes array<string>",
    )
    assert actual == [[], [], ["a>b>c", "b>c>d"]]


@pytest.mark.parametrize(
    "wrong",
    [
        {"enter_code": "55"},
        {"enter_code": "5300060"},
        {"map_position": -1},
        {"min_team_enters": 7},
        {"year": 16},
    ],
)
def test_invalid_rules_are_rejected(wrong):
    with pytest.raises(ValueError):
        Rules(**wrong)

"""Tests for parsing raw log lines into records. All lines are synthetic, and many are intentionally malformed."""

import pytest

from playcut import LogParser, Rules
from playcut.operators import parsing, rejects
from playcut.sources.lookup import group_positions_by_code, read_lookup_entries
from tests import made_up, plain_model
from tests.helpers import to_multiset, get_physical_plan

T = "2016-01-01 00:00:01"

# Maps each log line to the expected `(role, errs)` of its records.
EXAMPLES = {
    f"{T} INFO|PLAYER|[5300125] 3123456789,,7": [("3123456789", None)],
    f"\t {T} INFO|PLAYER|[5300125] 0123456789,,7\x01": [("123456789", None)],
    f"{T} INFO|PLAYER|[5300180] 1234567,,x,,7654321": [
        ("1234567", None),
        ("7654321", None),
    ],
    f"{T} INFO|PLAYER|[5300180] 1234567": [("1234567", None), (None, "114")],
    f"{T} INFO|PLAYER|[5300180] 042,,x,, 7654321": [(None, "42"), (None, "115")],
    "2015-01-01 00:00:01 INFO|PLAYER|[5300125] 3123456789,,7": [("3123456789", "102")],
    f"{T} WARN|PLAYER|[5300125] 3123456789,,7": [(None, "106@101@104")],
    "x INFO|PLAYER|[53001801] 3123456789,,7": [(None, "106@102@104")],
    f"{T} INFO|PLAYER|[5300125]": [(None, "115")],
    f"{T} INFO|PLAYER|[5300125] a]3123456789,,7]": [("3123456789", None)],
    f"{T} [a][b][c]INFO|PLAYER|[5300210] 1234567,,7654321,,z": [("1234567", None)],
    f"{T} INFO|PLAYER|[5300210] 1234567,,7654321,,z": [("7654321", None)],
    f"{T} INFO|PLAYER|[5300210] 1234567,,7654321": [(None, "108")],
    f"{T} INFO|PLAYER|[5300510] q playerId=12345678901234 z": [("123456789012", None)],
    f"{T} INFO|PLAYER|[5300510] q playerId=12 z": [(None, "109")],
    f"{T} INFO|PLAYER|[5300581] buy 1234567 ok": [("1234567", None)],
    f"{T} INFO|PLAYER|[5300581] buy 1234567": [(None, "110")],
    f"{T} INFO|SALE|[5300585] PlayerId=1234567": [(None, "111")],
    f"{T} INFO|SALE|[5300586] SellerId=1234567 BuyerId=7654321": [(None, "112")],
    f"{T} INFO|PLAYER|[5300999] 1234567": [(None, "113")],
    "": [(None, "106@102@101@104")],
    None: [(None, "106@102@101@104")],
}


def test_parses_example_for_each_rule(spark, parser):
    result_df = parser.records(made_up.create_log_df(spark, EXAMPLES)).select(
        "line_id", "pos", "role", "errs"
    )
    expected = [
        (line_id, pos, *record)
        for line_id, records in enumerate(EXAMPLES.values())
        for pos, record in enumerate(records)
    ]
    assert to_multiset(result_df) == to_multiset(expected)


def test_params_start_after_last_bracket_and_end_at_line_break(spark):
    expected = {
        "INFO|A|[5300125] a,,[7]": "a,,[7",
        "INFO|A|[5300125]]": "INFO|A|[5300125",
        "INFO|A|[5300125] ]": "",
        "INFO|A|[5300125] a \u2028b] c": "a",
        "INFO|A|[53000019 INFO|B|[5300125] b": "b",
    }
    result_df = parsing.extract_fields(made_up.create_log_df(spark, expected)).select(
        "line", "params"
    )
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize(
    "rules",
    [Rules(), Rules(sale_roles=True), Rules(year=2017)],
    ids=["plain", "sales", "year"],
)
def test_malformed_line_parsing_matches_reference_model(spark, lookup, rules):
    lines = made_up.generate_malformed_log(seed=1, n_lines=6000)
    result_df = LogParser(lookup, rules).records(made_up.create_log_df(spark, lines))
    assert to_multiset(result_df.select(*plain_model.Record._fields)) == to_multiset(
        plain_model.records(lines, rules)
    )


def test_code_filter_keeps_all_matching_events(spark, parser):
    lines = made_up.generate_malformed_log(seed=2)
    codes = [made_up.ENTER, made_up.UPGRADE]
    result_df = parser.events(made_up.create_log_df(spark, lines), codes).select(
        *plain_model.Event._fields
    )
    assert to_multiset(result_df) == to_multiset(
        event for event in plain_model.events(lines) if event.code in codes
    )


def test_lookup_takes_precedence_over_special_layouts(spark):
    parser = LogParser(
        made_up.create_lookup_df(spark, {"5300586": [1]}), Rules(sale_roles=True)
    )
    log_df = made_up.create_log_df(
        spark, [f"{T} INFO|SALE|[5300586] SellerId=1234567 BuyerId=7654321,,1111111"]
    )
    assert to_multiset(parser.events(log_df).select("pos", "role")) == to_multiset(
        [(0, "1111111")]
    )


def test_parsing_uses_no_shuffle_or_python_udfs(spark, parser):
    plan = get_physical_plan(parser.events(made_up.create_log_df(spark, EXAMPLES)))
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan


def test_lookup_above_broadcast_limit_produces_same_records(spark, lookup, monkeypatch):
    monkeypatch.setattr(parsing, "MAX_BROADCAST_POSITIONS", 2)
    result_df = LogParser(lookup).records(made_up.create_log_df(spark, EXAMPLES))
    assert to_multiset(result_df.select(*plain_model.Record._fields)) == to_multiset(
        plain_model.records(EXAMPLES)
    )


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_lookup_file_changes_do_not_affect_existing_parser(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(parsing, "MAX_BROADCAST_POSITIONS", most_broadcast)
    (tmp_path / "lookup").write_text("5300125,0")
    parser = LogParser(
        group_positions_by_code(read_lookup_entries(spark, str(tmp_path / "lookup")))
    )
    (tmp_path / "lookup").write_text("5300125,1")
    assert (
        parser.events(
            made_up.create_log_df(
                spark, [made_up.make_upgrade_line(0, 1111111, 2222222)]
            )
        )
        .first()
        .role
        == "1111111"
    )


def test_error_code_in_role_field_is_quarantined_as_that_error(spark, parser):
    lines = [
        f"{T} INFO|PLAYER|[5300125] {error_code}" for error_code in (106, 113, 114)
    ]
    quarantined_df = rejects.select_quarantined(
        parser.records(made_up.create_log_df(spark, lines))
    )
    assert to_multiset(quarantined_df) == to_multiset(
        [("role-dep", f"106@{lines[0]}"), ("role-unexp", f"113@{lines[1]}")]
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark, parser):
    log_df = made_up.create_log_df(spark, [f"{T} INFO|PLAYER|[5300999] 1234567"] * 1000)
    sample = rejects.sample_unexpected(parser.records(log_df)).collect()
    assert len({row.line_id for row in sample}) == 100
    assert 35 <= sum(row.line_id < 500 for row in sample) <= 65
    assert to_multiset(
        rejects.sample_unexpected(parser.records(log_df.repartition(7)))
    ) == to_multiset(sample)
    assert to_multiset(
        rejects.sample_unexpected(parser.records(log_df), seed=12)
    ) != to_multiset(sample)

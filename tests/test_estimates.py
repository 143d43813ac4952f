"""Test that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest

from playcut.analytics.activity import estimate_frequent_runs
from playcut.functions.clock import DAY_MS
from playcut.operators.slicing import SLICE_ROWS_SETTING
from playcut.queries import inputs, players
from playcut.queries.statements import build_statement
from tests.helpers import run_sql, settings


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    with settings(spark, {SLICE_ROWS_SETTING: "500"}):
        yield str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def histories(tables):
    events_by_role = defaultdict(list)
    query = f"SELECT role, ts_ms, code FROM ({build_statement('valid_events')}) ORDER BY ts_ms, line_id, pos"
    for role, *event in run_sql(query, tables)[1]:
        events_by_role[role].append(event)
    return events_by_role


def test_active_role_counts_are_within_tolerance(spark, tables, histories):
    roles_by_date = defaultdict(list)
    for role, events in histories.items():
        for ts_ms, _ in events:
            roles_by_date[date(1970, 1, 1) + timedelta(ts_ms // DAY_MS)].append(role)
    actual_rows = players.approx_active_roles(spark, tables).collect()
    assert {row.event_date: row.n_events for row in actual_rows} == {
        day: len(roles) for day, roles in roles_by_date.items()
    }
    for day, _, daily_estimate, weekly_estimate in actual_rows:
        weekly_roles = {
            role
            for days_ago in range(7)
            for role in roles_by_date[day - timedelta(days_ago)]
        }
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(roles_by_date[day])), len(weekly_roles)), rel=0.05, abs=2
        )


def test_gap_quantiles_are_within_rank_error(spark, tables, histories):
    gaps_by_code = defaultdict(list)
    for events in histories.values():
        for (prev_ts_ms, _), (ts_ms, code) in pairwise(events):
            gaps_by_code[code].append(ts_ms - prev_ts_ms)
    actual_rows = players.approx_gap_quantiles(spark, tables).collect()
    assert {row.code: row.n_gaps for row in actual_rows} == {
        code: len(values) for code, values in gaps_by_code.items()
    }
    for code, n, *estimates in actual_rows:
        values, rank_tolerance = sorted(gaps_by_code[code]), 0.005 * n + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                bisect_left(values, estimate) + 1 - rank_tolerance
                <= quantile * n
                <= bisect_right(values, estimate) + rank_tolerance
            )


@pytest.mark.parametrize("one_in", [100, 1000])
def test_frequent_run_counts_are_within_error_bounds(spark, tables, histories, one_in):
    sequences = ([code for _, code in events] for events in histories.values())
    exact_counts = Counter(
        ">".join(codes[n : n + 4]) for codes in sequences for n in range(len(codes) - 3)
    )
    threshold = exact_counts.total() / one_in
    actual_rows = estimate_frequent_runs(
        *inputs.load_sliced_events(spark, tables), one_in=one_in
    ).collect()
    assert (
        {row.codes for row in actual_rows}
        >= {codes for codes, n in exact_counts.items() if n >= threshold}
        != set()
    )
    for codes, estimate, total in actual_rows:
        assert total == exact_counts.total()
        assert (
            abs(estimate - exact_counts[codes]) <= threshold / 2 <= exact_counts[codes]
        )

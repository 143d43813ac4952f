"""Audits for evaluating how the segmentation rules affect each role's events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.analytics.maps import match_visits
from playcut.functions.events import play_kind
from playcut.functions.roles import SALE_CODES
from playcut.functions.sql import is_one_of, named_columns
from playcut.operators.intervals import (
    IS_VALID_INTERVAL,
    count_covered,
    flag_covered,
    merge_intervals,
)
from playcut.operators.parsing import LogParser
from playcut.operators.team_play import is_marker, pair_scopes
from playcut.plans.history import ROLE_KEY, History
from playcut.rules import DEFAULT_RULES, KINDS, Rules


def summarize_split(history: History) -> DataFrame:
    """Return each role's personal and team event counts, scope count, and first and last timestamps.

    `n_scopes` is null for a role that never both entered and left a team map.
    """
    event_stats = history.split.groupBy("role").agg(
        *named_columns(n_personal="count_if(NOT is_team)", n_team="count_if(is_team)"),
        *named_columns(first_ms="min(ts_ms)", last_ms="max(ts_ms)"),
    )
    role_scopes = history.team_roles.unionByName(
        history.scopes, allowMissingColumns=True
    )
    scope_counts = role_scopes.groupBy("role").agg(
        *named_columns(n_scopes="count(scope_no)")
    )
    return event_stats.join(scope_counts, "role", "left").select(
        "role", "n_personal", "n_team", "n_scopes", "first_ms", "last_ms"
    )


def reconcile_event_counts(history: History) -> DataFrame:
    """Count events before the first marker, within segments and from the last marker onward, per kind and role."""
    first_marker = "min(row_no) FILTER (WHERE is_marker)"
    last_marker = "max(row_no) FILTER (WHERE is_marker)"
    count_aggs = named_columns(
        n_markers="count_if(is_marker)",
        n_before=f"coalesce({first_marker} - 1, max(n_rows))",
        n_kept=f"coalesce({last_marker} - {first_marker}, 0)",
        n_after=f"coalesce(max(n_rows) - {last_marker} + 1, 0)",
        open_since_ms="max(ts_ms) FILTER (WHERE is_marker)",
    )
    return history.located_markers().groupBy("kind", "role").agg(*count_aggs)


def audit_scopes(history: History) -> DataFrame:
    """Classify each scope as `inverted`, `cross_map` or `same_map` and count the events it covers."""
    verdict_expr = f"if({IS_VALID_INTERVAL}, if(enter_map = leave_map, 'same_map', 'cross_map'), 'inverted')"
    scope_stats = count_covered(
        history.events, history.scopes, history.slicing, "n_events"
    )
    return scope_stats.selectExpr(
        "role",
        "scope_no",
        "enter_map",
        "leave_map",
        f"{verdict_expr} AS verdict",
        "n_events",
    )


def merge_overlapping_scopes(history: History) -> DataFrame:
    """Merge each role's overlapping scopes into disjoint intervals, with scope and event counts."""
    intervals = merge_intervals(
        history.scopes.filter(IS_VALID_INTERVAL).selectExpr("*", "1 AS n_scopes"),
        ROLE_KEY,
        ["n_scopes"],
    )
    return count_covered(history.events, intervals, history.slicing, "n_events")


def evaluate_pairing_rules(history: History) -> DataFrame:
    """Compare the events each pairing rule classifies as team play with those in completed team map visits."""
    moves = history.team_moves
    slicing = history.slicing
    visits = match_visits(moves, slicing).selectExpr(
        "role", "enter_ms AS start_ms", "leave_ms AS end_ms"
    )
    default_scopes, corrected_scopes = (
        pair_scopes(moves, slicing, Rules(corrected_pairing=flag))
        for flag in (False, True)
    )
    count_aggs = named_columns(
        n_team_events="count_if(is_team)",
        n_visit_events="count_if(in_visit)",
        n_both="count_if(is_team AND in_visit)",
    )
    return (
        flag_covered(
            history.events,
            slicing,
            in_visit=visits,
            by_default=default_scopes,
            corrected=corrected_scopes,
        )
        .selectExpr(
            "in_visit",
            "stack(2, 'default', by_default, 'corrected', corrected) AS (pairing, is_team)",
        )
        .groupBy("pairing")
        .agg(*count_aggs)
        .selectExpr(
            "*",
            "try_divide(n_both, n_team_events + n_visit_events - n_both) AS agreement",
        )
    )


def measure_correction_impact(
    lines: DataFrame, lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each role's added events, reclassified events, and segments before and after corrections.

    Corrections add sale events but remove none, so both rule sets share one parse, one set of team moves and one scan.
    """
    history = History.of_log(
        lines, LogParser(lookup, rules.corrected()), keep=["field_no"]
    )
    baseline_scopes = history.slicing.rereadable(
        pair_scopes(history.team_moves, history.slicing, rules)
    )
    flagged_events = flag_covered(
        history.events,
        history.slicing,
        was_team=baseline_scopes,
        is_team=history.scopes,
    )

    is_added = (
        "false"
        if rules.sale_roles
        else f"(field_no IS NULL AND {is_one_of('code', SALE_CODES)})"
    )
    segment_count_exprs = {
        f"{kind}_{suffix}": f"greatest(count_if({is_marker(team_col)} AND {play_kind(team_col)} = '{kind}') - 1, 0)"
        for kind in KINDS
        for suffix, team_col in (("before", "was_team"), ("after", "is_team"))
    }
    change_aggs = named_columns(
        n_gained=f"count_if({is_added})",
        n_to_team=f"count_if(NOT {is_added} AND is_team AND NOT was_team)",
        n_to_personal=f"count_if(NOT {is_added} AND was_team AND NOT is_team)",
    )
    return flagged_events.groupBy("role").agg(
        *change_aggs, *named_columns(**segment_count_exprs)
    )

"""Classify events as team or personal play and split both into segments.

A team map is one entered by only a few roles. Each role's enter and leave events on team maps are paired
into time intervals (scopes). Its events within a scope are team play, and all others are personal play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playcut.functions.events import (
    EVENT_COLUMNS,
    EVENT_TEXT,
    LAST_FIELD,
    is_first_enter,
    play_kind,
    mark_at,
    starts_grade,
)
from playcut.functions.sql import is_one_of, named_columns
from playcut.operators.intervals import flag_covered
from playcut.operators.scan import (
    next_non_null,
    sequence_aggregate,
    row_number,
    running_sum,
    scan,
)
from playcut.operators.segmentation import segment_by_markers
from playcut.operators.slicing import SlicePlan
from playcut.rules import Rules

SEGMENT_COLUMNS = ("kind", "role", "seg_no", "mark", "seqs")

# SQL predicate matching annotated enter and leave events.
IS_MOVE = "(map_code IS NOT NULL)"


def annotate_events(events: DataFrame, rules: Rules) -> DataFrame:
    """Extract columns from upgrade, enter and leave events so that downstream steps can drop the raw parameters.

    Adds the flags `is_enter`, `is_first_enter` and `starts_grade`. Where applicable, `grade` is the new grade,
    `map_id` is the type of map entered and `map_code` is the map instance entered or left.
    """
    is_enter = f"code = '{rules.enter_code}'"
    return events.selectExpr(
        "*",
        f"{is_enter} AS is_enter",
        f"{is_first_enter(rules)} AS is_first_enter",
        f"{starts_grade(rules)} AS starts_grade",
        f"if({starts_grade(rules)}, {mark_at(rules.grade_position)}, NULL) AS grade",
        f"if({is_enter}, {mark_at(rules.map_position)}, NULL) AS map_id",
        f"if({is_one_of('code', rules.move_codes)}, {LAST_FIELD}, NULL) AS map_code",
    )


def is_team_size(n_enters: str, rules: Rules) -> str:
    """Return a SQL predicate that checks whether an enter count is within the range for a team map."""
    return f"({n_enters} >= {rules.min_team_enters:d} AND {n_enters} <= {rules.max_team_enters:d})"


def find_team_maps(annotated_df: DataFrame, rules: Rules) -> DataFrame:
    """Return `(map_code, n_enters)` for each team map, counting enter events rather than distinct roles."""
    enter_counts = (
        annotated_df.filter("is_enter")
        .groupBy("map_code")
        .agg(*named_columns(n_enters="count(*)"))
    )
    return enter_counts.filter(is_team_size("n_enters", rules))


def find_team_enters(annotated_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the enter events of team maps in a single pass, without a join.

    `max_team_enters + 1` enter events are enough to rule out a map, so each task emits at most that many per
    map. This keeps high-traffic maps such as towns from inflating the shuffle without dropping any team enters.
    """
    return (
        annotated_df.filter("is_enter")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY map_code ORDER BY line_id, pos) AS _place",
        )
        .filter(f"_place <= {rules.max_team_enters + 1:d}")
        .selectExpr("*", "count(*) OVER (PARTITION BY map_code) AS _enters")
        .filter(is_team_size("_enters", rules))
        .drop("_place", "_enters")
    )


def number_moves(
    team_moves: DataFrame, slice_plan: SlicePlan, rules: Rules
) -> DataFrame:
    """Add the running counts `enter_no` and `leave_no`, and `skips_leave` (whether pairing skips the first leave).

    `skips_leave` is null for a role with no enter events or no leave events.
    """
    skips_leave = (
        "first_leave_ms < first_enter_ms"
        if rules.corrected_pairing
        else "first_leave_ms >= first_enter_ms"
    )
    return scan(
        team_moves,
        slice_plan,
        enter_no=running_sum("is_enter"),
        leave_no=running_sum("NOT is_enter"),
        first_enter_ms=sequence_aggregate("min", "if(is_enter, ts_ms, NULL)"),
        first_leave_ms=sequence_aggregate("min", "if(is_enter, NULL, ts_ms)"),
    ).selectExpr("*", f"{skips_leave} AS skips_leave")


def pair_scopes(
    team_moves: DataFrame, slice_plan: SlicePlan, rules: Rules
) -> DataFrame:
    """Pair each role's i-th team map enter event with its i-th leave event, after skipping at most one leave.

    Returns `role`, `scope_no`, `start_ms`, `end_ms`, `enter_map` and `leave_map`. Pairing is purely
    positional, so the maps may differ and a scope may start after it ends. `Rules.corrected_pairing`
    controls when the first leave is skipped.
    """
    endpoint_aggs = named_columns(
        start_ms="max(ts_ms) FILTER (WHERE is_enter)",
        end_ms="max(ts_ms) FILTER (WHERE NOT is_enter)",
        enter_map="max(map_code) FILTER (WHERE is_enter)",
        leave_map="max(map_code) FILTER (WHERE NOT is_enter)",
    )
    return (
        number_moves(team_moves, slice_plan, rules)
        .filter("skips_leave IS NOT NULL")
        .groupBy(
            "role",
            *named_columns(
                scope_no="if(is_enter, enter_no, leave_no - int(skips_leave))"
            ),
        )
        .agg(*endpoint_aggs)
        .filter("start_ms IS NOT NULL AND end_ms IS NOT NULL")
    )


def is_marker(is_team: str) -> str:
    """Return a SQL predicate for annotated events that start a segment: team play enters, personal play new grades."""
    return f"if({is_team}, is_enter, starts_grade)"


def split_by_scopes(
    annotated_df: DataFrame, scopes: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Add `is_team` (whether the event falls within one of its role's scopes), `kind`, `is_marker` and `mark`."""
    return _with_kinds(flag_covered(annotated_df, slice_plan, is_team=scopes))


def split_with_params(
    events: DataFrame, scopes: DataFrame, slice_plan: SlicePlan, rules: Rules
) -> DataFrame:
    """Classify events like `split_by_scopes` but annotate after the shuffle, for steps that need the raw parameters."""
    return _with_kinds(
        annotate_events(
            flag_covered(events.select(*EVENT_COLUMNS), slice_plan, is_team=scopes),
            rules,
        )
    )


def build_play_segments(
    classified_df: DataFrame,
    slice_plan: SlicePlan,
    passthrough_cols: Sequence[str] = (),
    store: bool = False,
) -> DataFrame:
    """Segment team and personal play at their markers, reusing the shuffle from classification.

    Returns `SEGMENT_COLUMNS`, `start_ms` and `passthrough_cols`, which must be constant per role and kind.
    """
    segments = segment_by_markers(
        classified_df,
        slice_plan,
        is_marker="is_marker",
        mark="mark",
        item=EVENT_TEXT,
        within=["kind", *passthrough_cols],
        store=store,
    )
    return segments.selectExpr(
        "kind",
        "role",
        "seg_no",
        "mark",
        "items AS seqs",
        "opens_at.ts_ms AS start_ms",
        *passthrough_cols,
    )


def compute_marker_gaps(classified_df: DataFrame, slice_plan: SlicePlan) -> DataFrame:
    """Return marker events with `marker_no` and `gap_ms`, the time until the next marker of the same kind."""
    markers = scan(
        classified_df.filter("is_marker"),
        slice_plan,
        ["kind"],
        marker_no=row_number(),
        _next_ms=next_non_null("ts_ms"),
    )
    return markers.selectExpr("* EXCEPT (_next_ms)", "_next_ms - ts_ms AS gap_ms")


def _with_kinds(flagged_df: DataFrame) -> DataFrame:
    return flagged_df.selectExpr(
        "*",
        f"{play_kind('is_team')} AS kind",
        f"{is_marker('is_team')} AS is_marker",
        "if(is_team, map_id, grade) AS mark",
    )

"""Role progression, leveling speed and retention metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.events import EVENT_DATE
from playcut.functions.sql import named_columns
from playcut.functions.text import matches_fully
from playcut.operators.joins import join_lookup
from playcut.operators.scan import sequence_aggregate, running_sum, scan
from playcut.operators.slicing import checkpoint_and_slice
from playcut.rules import PERSONAL, Rules
from playcut.sources.scratch import checkpoint, checkpoint_with_totals

RETENTION_DAYS = (1, 7)


def compute_mark_statistics(marker_gaps: DataFrame) -> DataFrame:
    """Compute segment and role counts, events per segment and exact duration percentiles per kind and mark."""
    valid_gaps = marker_gaps.filter("mark IS NOT NULL AND gap_ms IS NOT NULL")
    segments = checkpoint(
        valid_gaps.select("kind", "role", "mark", "gap_events", "gap_ms")
    )
    size_stats = segments.groupBy("kind", "mark").agg(
        *named_columns(n_segments="count(*)", n_roles="count(DISTINCT role)"),
        *named_columns(mean_events="avg(gap_events)", max_events="max(gap_events)"),
    )
    percentile_exprs = {
        f"p{p}_ms": f"min(gap_ms) FILTER (WHERE 100 * n_up_to >= {p} * n_all)"
        for p in (50, 90)
    }
    duration_stats = (
        _rank_durations(segments)
        .groupBy("kind", "mark")
        .agg(*named_columns(**percentile_exprs))
    )
    return size_stats.join(duration_stats, ["kind", "mark"])


def compute_leveling_speed(timed_markers: DataFrame) -> DataFrame:
    """Compute each role's mean and minimum slowness, the percentile mid-rank of a segment's duration within its grade."""
    grades = timed_markers.filter(
        f"kind = '{PERSONAL}' AND mark IS NOT NULL AND gap_ms > 0"
    )
    segments = checkpoint(grades.select("kind", "role", "marker_no", "mark", "gap_ms"))
    duration_ranks = _rank_durations(segments).selectExpr(
        "mark", "gap_ms", "(n_up_to - n_equal / 2) / n_all AS slowness"
    )
    by_role = join_lookup(
        segments, duration_ranks, ["mark", "gap_ms"], ["role", "marker_no"]
    ).groupBy("role")
    return by_role.agg(
        *named_columns(
            n_segments="count(*)",
            mean_slowness="avg(slowness)",
            min_slowness="min(slowness)",
        )
    )


def build_grade_funnel(annotated_events: DataFrame, rules: Rules) -> DataFrame:
    """Count the new roles that reached each grade and those that stopped there, from grade 1 to the highest."""
    grade = f"if(code = '{rules.upgrade_code}' AND {matches_fully('grade', '[0-9]{1,3}')}, try_cast(grade AS int), 1)"
    roles = annotated_events.groupBy("role").agg(
        *named_columns(
            is_new="bool_or(is_first_enter)", top=f"greatest(max({grade}), 1)"
        )
    )
    max_grade_counts = (
        roles.filter("is_new").groupBy("top").agg(*named_columns(n="count(*)"))
    )
    max_grade_counts, totals = checkpoint_with_totals(
        max_grade_counts, n_new="coalesce(sum(n), 0)"
    )
    # Grades have at most three digits, which bounds the number of exploded rows.
    return (
        max_grade_counts.selectExpr("*", "explode(sequence(1, top)) AS grade")
        .groupBy("grade")
        .agg(*named_columns(n_stopped="sum(if(grade = top, n, 0))", n_reached="sum(n)"))
        .selectExpr("*", f"n_reached / {totals.n_new} AS reached_share")
    )


def compute_retention(split_events: DataFrame) -> DataFrame:
    """Compute day-1 and day-7 retention counts for new roles, by cohort date and first-day team play.

    Events are pre-aggregated by role and day, so each role's collected list is bounded by the date range.
    """
    cohort_expr = "min(struct(day AS cohort_date, teamed)) FILTER (WHERE began)"
    retention_exprs = {
        f"n_day{n}": f"count_if(array_contains(days, date_add(cohort_date, {n})))"
        for n in RETENTION_DAYS
    }
    return (
        split_events.groupBy("role", *named_columns(day=EVENT_DATE))
        .agg(*named_columns(began="bool_or(is_first_enter)", teamed="bool_or(is_team)"))
        .groupBy("role")
        .agg(*named_columns(first_day=cohort_expr, days="collect_list(day)"))
        .filter("first_day IS NOT NULL")
        .select("first_day.*", "days")
        .groupBy("cohort_date", "teamed")
        .agg(*named_columns(n_roles="count(*)", **retention_exprs))
    )


def _rank_durations(segments: DataFrame) -> DataFrame:
    """Count segments per kind, mark and duration, with cumulative and total counts within each kind and mark."""
    counts = segments.groupBy("kind", "mark", "gap_ms").agg(
        *named_columns(n_equal="count(*)")
    )
    counts, slicing = checkpoint_and_slice(counts, ["kind", "mark"], ["gap_ms"])
    return scan(
        counts,
        slicing,
        n_up_to=running_sum("n_equal"),
        n_all=sequence_aggregate("sum", "n_equal"),
    )

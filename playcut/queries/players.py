"""Queries on role behaviour: histories, progression, activity and predictions."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from playcut.analytics import activity, progress, roles
from playcut.analytics.repeats import find_self_repeats
from playcut.functions.clock import SECOND_MS
from playcut.models.role_scores import score_bots, score_churn
from playcut.operators.team_play import compute_marker_gaps
from playcut.queries import inputs
from playcut.rules import DEFAULT_RULES
from playcut.sources.scratch import generate_output_path


def role_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Return each role's full history in chronological order, one row per event."""
    return roles.number_events(*inputs.load_sliced_events(spark, tables))


def role_trace(spark: SparkSession, tables: str, role: str | None = None) -> DataFrame:
    """Return one role's history with each event's source file. Defaults to the last logged role."""
    lines = inputs.load_log_lines(spark, tables)
    parser = inputs.parser(spark, tables)
    return roles.trace_role(
        lines, parser, role or roles.get_last_logged_role(parser.events(lines)) or "0"
    )


def role_features(spark: SparkSession, tables: str) -> DataFrame:
    """Build one feature row per role, covering event volume, diversity, timing and team play."""
    return roles.describe_roles(inputs.history(spark, tables))


def role_self_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Find each role's longest repeated event sequence and its repetition ratio, to detect bots that act alone."""
    events, slice_plan = inputs.load_sliced_events(spark, tables)
    return find_self_repeats(roles.select_ordered_codes(events, slice_plan), slice_plan)


def role_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return one bot label per labelled role, with the number of segments available for training."""
    segment_counts = inputs.history(spark, tables).segment_counts()
    return (
        inputs.load_bot_labels(spark, tables)
        .join(segment_counts, "role", "left")
        .fillna(0)
    )


def segment_mark_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute event count and duration statistics per grade and per team map."""
    return progress.compute_mark_statistics(inputs.history(spark, tables).marker_gaps())


def leveling_speed_ranks(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each role's leveling speed against all roles at the same grade."""
    history = inputs.history(spark, tables)
    return progress.compute_leveling_speed(
        compute_marker_gaps(history.split_landmarks, history.slicing)
    )


def grade_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Build the progression funnel for new roles, showing the drop-off at each grade."""
    events = inputs.load_annotated_events(
        spark, tables, DEFAULT_RULES.upgrade_code, DEFAULT_RULES.enter_code
    )
    return progress.build_grade_funnel(events, DEFAULT_RULES)


def team_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Compute retention of new roles, grouped by whether they played in a team on their first day."""
    return progress.compute_retention(inputs.history(spark, tables).split)


def activity_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate active roles and team play by day and server, with subtotals."""
    return activity.rollup_activity(
        inputs.history(spark, tables, keep=["server_name"]).split
    )


def approx_active_roles(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate daily and weekly active roles."""
    out_dir = out_dir or generate_output_path(spark, "daily-roles")
    return activity.estimate_active_roles(
        activity.write_daily_sketches(inputs.events(spark, tables), out_dir)
    )


def approx_gap_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate quantiles of the time since the previous event, per event type."""
    return activity.estimate_gap_quantiles(*inputs.load_sliced_events(spark, tables))


def approx_frequent_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find the most frequent event 4-grams across all histories, with approximate counts."""
    return activity.estimate_frequent_runs(*inputs.load_sliced_events(spark, tables))


def bot_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each role's probability of being a bot, using a model trained on the labelled roles."""
    return score_bots(
        inputs.history(spark, tables), inputs.load_bot_labels(spark, tables)
    ).scores


def churn_model(
    spark: SparkSession, tables: str, cutoff: str = "2016-03-10"
) -> DataFrame:
    """Predict each role's risk of churn, defined as no login in the week starting on the UTC date `cutoff`."""
    cutoff_ms = (
        int(datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc).timestamp())
        * SECOND_MS
    )
    return score_churn(inputs.events(spark, tables), cutoff_ms).scores

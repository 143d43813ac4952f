"""Queries for each segmentation stage, from valid events to personal and team segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import literal, named_columns
from playcut.operators.segmentation import cut_table
from playcut.plans.exports import export_segments, export_team_maps
from playcut.plans.history import History, segment_histories
from playcut.plans.parsed_log import count_stages
from playcut.plans.segment_store import SegmentStore
from playcut.queries import inputs
from playcut.rules import DEFAULT_RULES, PERSONAL, TEAM, Rules
from playcut.sources.scratch import generate_output_path
from playcut.sources.segment_json import read_all_segments
from playcut.sources.tables import read_table

_SCOPE_COLUMNS = ("role", "scope_no", "start_ms", "end_ms")


def team_maps(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Find the maps entered two to six times and export them as text."""
    enter_events = inputs.events(spark, tables, codes=[DEFAULT_RULES.enter_code])
    return export_team_maps(
        enter_events, DEFAULT_RULES, out_dir or generate_output_path(spark, "team-maps")
    )


def scope_pairs(
    spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pair each role's enter and leave events on team maps into scopes (time intervals)."""
    return inputs.history(spark, tables, rules).scopes.select(*_SCOPE_COLUMNS)


def scope_pairs_intended(spark: SparkSession, tables: str) -> DataFrame:
    """Build scopes with the corrected pairing, which skips a leave event only if it precedes the first enter event."""
    return scope_pairs(spark, tables, Rules(corrected_pairing=True))


def scope_split(spark: SparkSession, tables: str) -> DataFrame:
    """Return every event with an `is_team` flag indicating team play."""
    return inputs.history(spark, tables).split.select(
        "line_id", "pos", "role", "ts_ms", "code", "is_team"
    )


def personal_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Count personal events for each role that has at least one."""
    return (
        inputs.history(spark, tables)
        .split.filter("NOT is_team")
        .groupBy("role")
        .agg(*named_columns(n_events="count(*)"))
    )


def team_roles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the roles that both entered and left team maps. Mismatched counts indicate misaligned scopes."""
    return inputs.history(spark, tables).team_roles


def marker_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return each segment marker with the event count and elapsed time until the next marker."""
    return inputs.history(spark, tables).marker_gaps()


def personal_segments(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Segment each role's personal play into one event sequence per grade and export the result as JSON."""
    out_dir = out_dir or generate_output_path(spark, "segments")
    return (
        export_segments(inputs.history(spark, tables), out_dir, [PERSONAL])
        .reported()
        .drop("kind")
    )


def team_segments(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Segment each role's team play into one event sequence per entered map and export the result as JSON."""
    out_dir = out_dir or generate_output_path(spark, "segments")
    return (
        export_segments(inputs.history(spark, tables), out_dir, [TEAM])
        .reported()
        .drop("kind")
    )


def segments_json_roundtrip(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Export personal and team segments as JSON and read them back as downstream consumers would."""
    out_dir = out_dir or generate_output_path(spark, "segments")
    export_segments(inputs.history(spark, tables), out_dir)
    return read_all_segments(spark, out_dir)


def log_to_segments_intended(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Build personal and team segments with `sale_roles` and `corrected_pairing` enabled and export them as JSON."""
    history = inputs.history(spark, tables, DEFAULT_RULES.corrected())
    return export_segments(
        history, out_dir or generate_output_path(spark, "segments")
    ).reported()


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the records, roles, maps and segments produced by each stage of the segmentation pipeline."""
    lines = inputs.load_log_lines(spark, tables)
    parser = inputs.parser(spark, tables)
    return count_stages(parser.records(lines), History.of_log(lines, parser))


def segments_incremental_merge(
    spark: SparkSession,
    tables: str,
    new_from: str = "2016-03-10",
    out_dir: str | None = None,
) -> DataFrame:
    """Store segments for lines delivered before `new_from`, merge the rest incrementally and return the changes."""
    lines = inputs.load_log_lines(spark, tables)
    is_new = f"delivered_on >= date({literal(new_from)})"
    store = SegmentStore(
        spark,
        out_dir or generate_output_path(spark, "store"),
        inputs.parser(spark, tables),
    )
    store.load(lines.filter(f"NOT {is_new}"), version=0)
    store.load(lines.filter(is_new), version=1)
    return store.changes_since(0)


def segments_by_marker(
    spark: SparkSession,
    tables: str,
    marker_code: str = DEFAULT_RULES.login_code,
    mark_position: int = DEFAULT_RULES.grade_position,
    keep_open: bool = True,
) -> DataFrame:
    """Segment full histories at `marker_code` (login by default), optionally keeping the trailing open segment."""
    return segment_histories(
        *inputs.load_sliced_events(spark, tables),
        DEFAULT_RULES,
        marker_code,
        mark_position,
        keep_open,
    )


def user_event_segments(
    spark: SparkSession, tables: str, marker_type: str = "signup"
) -> DataFrame:
    """Segment the generic, non-game `events` table per user at each `marker_type` event (signup by default)."""
    events = read_table(spark, tables, "events").dropna(subset=["user_id", "ts"])
    is_non_marker = f"event_type IS DISTINCT FROM {literal(marker_type)}"
    segments = cut_table(
        events.selectExpr(
            "user_id", "ts", "event_id", f"{is_non_marker} AS follows_marker"
        ),
        keys=["user_id"],
        order=["ts", "event_id", "follows_marker"],
        is_marker="NOT follows_marker",
        mark="event_id",
        item="event_id",
    )
    return segments.selectExpr("user_id", "seg_no", "mark", "items AS event_ids")

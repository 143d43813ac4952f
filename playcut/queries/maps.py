"""Queries on map visits and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.analytics import maps
from playcut.operators.team_play import IS_MOVE
from playcut.queries import inputs
from playcut.rules import DEFAULT_RULES


def map_counter(spark: SparkSession, tables: str) -> DataFrame:
    """Count enter events and distinct roles per map."""
    return maps.count_visitors(
        inputs.load_annotated_events(spark, tables, DEFAULT_RULES.enter_code)
    )


def team_size_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Count all maps and single-role maps by number of enter events, to help tune the team size bounds."""
    return maps.profile_sizes(
        inputs.load_annotated_events(spark, tables, DEFAULT_RULES.enter_code),
        DEFAULT_RULES,
    )


def event_context(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each event with its role's grade and map as of the event time."""
    return maps.with_grade_and_map(inputs.history(spark, tables))


def map_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Match each enter event to its leave event; `leave_ms` is null if the visit never ended."""
    history = inputs.history(spark, tables)
    visits = maps.match_visits(history.moves, history.slicing)
    return visits.select(
        "line_id",
        "pos",
        "role",
        "map_code",
        "map_id",
        "enter_ms",
        "leave_ms",
        "is_team_map",
    )


def map_peak_occupancy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the peak number of concurrent visits per map type."""
    history = inputs.history(spark, tables)
    return maps.compute_peak_occupancy(
        maps.match_visits(history.landmarks.filter(IS_MOVE), history.slicing)
    )


def team_run_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the events of all team members into one timeline per team map."""
    return maps.build_team_timelines(inputs.history(spark, tables))

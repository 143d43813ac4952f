"""Shared query inputs, loaded from a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playcut.analytics.roles import resolve_label_conflicts
from playcut.operators.parsing import LogParser
from playcut.operators.slicing import SlicePlan
from playcut.operators.team_play import annotate_events
from playcut.plans.history import History, parse_and_slice_events
from playcut.rules import DEFAULT_RULES, Rules
from playcut.sources.lookup import group_positions_by_code
from playcut.sources.segment_json import decode_segments, select_valid_segments
from playcut.sources.tables import read_table


def load_log_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load the raw log lines."""
    return read_table(spark, tables, "game_log")


def lookup(spark: SparkSession, tables: str) -> DataFrame:
    """`(code, positions)`."""
    return group_positions_by_code(read_table(spark, tables, "operation_lookup"))


def parser(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> LogParser:
    """Create a log parser from the lookup table in `tables`."""
    return LogParser(lookup(spark, tables), rules)


def records(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the log into records, including invalid ones."""
    return parser(spark, tables).records(load_log_lines(spark, tables))


def events(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    codes: Sequence[str] = (),
) -> DataFrame:
    """Load the valid events, optionally filtered to `codes`."""
    return parser(spark, tables, rules).events(load_log_lines(spark, tables), codes)


def load_annotated_events(spark: SparkSession, tables: str, *codes: str) -> DataFrame:
    """Load the events matching `codes`, annotated with grade and map information."""
    return annotate_events(events(spark, tables, codes=codes), DEFAULT_RULES)


def load_sliced_events(spark: SparkSession, tables: str) -> tuple[DataFrame, SlicePlan]:
    """Load the valid events with a slice plan for processing each role's events in order."""
    return parse_and_slice_events(load_log_lines(spark, tables), parser(spark, tables))


def history(
    spark: SparkSession,
    tables: str,
    rules: Rules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> History:
    """Build a `History` of the valid events with their team maps, scopes and segments."""
    return History.of_log(
        load_log_lines(spark, tables), parser(spark, tables, rules), keep
    )


def load_bot_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Load the bot labels, resolving conflicts to one label per labelled role."""
    return resolve_label_conflicts(read_table(spark, tables, "role_labels"))


def stored_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the JSON lines of previous exports and return the valid segments."""
    return select_valid_segments(
        decode_segments(read_table(spark, tables, "stored_segments"))
    )

"""Queries that audit the effect of the segmentation rules on the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.analytics import audits
from playcut.queries import inputs


def role_split_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize how each role's events are split between personal and team play."""
    return audits.summarize_split(inputs.history(spark, tables))


def segment_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Count each role's events that fall inside, before and after its segments."""
    return audits.reconcile_event_counts(inputs.history(spark, tables))


def scope_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each scope as inverted, spanning two maps or valid, and count its events."""
    return audits.audit_scopes(inputs.history(spark, tables))


def merged_scopes(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each role's overlapping scopes into disjoint intervals of team play."""
    return audits.merge_overlapping_scopes(inputs.history(spark, tables))


def pairing_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how well the team play detected by each pairing rule matches actual visits to team maps."""
    return audits.evaluate_pairing_rules(inputs.history(spark, tables))


def intended_rules_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the per-role impact of enabling both optional corrections."""
    return audits.measure_correction_impact(
        inputs.load_log_lines(spark, tables), inputs.lookup(spark, tables)
    )

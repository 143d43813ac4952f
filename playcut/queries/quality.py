"""Queries that check the data quality of the log and the lookup table, and apply lookup fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.analytics import quality
from playcut.functions.clock import HOUR_MS
from playcut.operators import rejects
from playcut.operators.parsing import LogParser, extract_fields
from playcut.plans.exports import export_quarantine
from playcut.plans.lookup_edits import apply_edits, publish_lookup_version
from playcut.plans.replay import ReplayableEvents
from playcut.queries import inputs
from playcut.sources.scratch import generate_output_path
from playcut.sources.tables import read_table


def invalid_record_analysis(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Write unparsable records and records with unexpected codes to separate quarantine directories and return them."""
    out_dir = out_dir or generate_output_path(spark, "quarantine")
    return export_quarantine(inputs.records(spark, tables), out_dir).reported()


def error_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Count rejected records by error and event code."""
    return quality.summarize_errors(inputs.records(spark, tables))


def unexpected_sample(
    spark: SparkSession,
    tables: str,
    size: int = rejects.SAMPLE_SIZE,
    seed: int = rejects.SAMPLE_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the records with unexpected codes, for manual review."""
    return rejects.sample_unexpected(inputs.records(spark, tables), size, seed)


def file_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Report invalid, duplicate, late and out-of-order lines per source file."""
    return quality.compute_file_quality(inputs.records(spark, tables))


def format_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Find the servers, days and codes with anomalous field counts, which cause roles to be parsed incorrectly."""
    return quality.find_format_drift(
        extract_fields(inputs.load_log_lines(spark, tables))
    )


def log_silences(
    spark: SparkSession, tables: str, min_length_ms: int = HOUR_MS
) -> DataFrame:
    """Find gaps over `min_length_ms` in each server's log, where an outage or missing file may have dropped markers."""
    return quality.find_log_gaps(
        extract_fields(inputs.load_log_lines(spark, tables)), min_length_ms
    )


def lookup_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the log values at each lookup position to identify unused, duplicate and incorrect entries."""
    return quality.audit_lookup(
        inputs.load_log_lines(spark, tables), inputs.lookup(spark, tables)
    )


def unexpected_code_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest lookup positions for unexpected codes, based on which fields contain known role ids."""
    return quality.suggest_positions(inputs.records(spark, tables))


def lookup_upsert(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Apply pending edits to the lookup table and publish the result as its next version."""
    edits = read_table(spark, tables, "lookup_changes")
    return publish_lookup_version(
        inputs.lookup(spark, tables),
        edits,
        out_dir or generate_output_path(spark, "lookup"),
    )


def quarantine_replay(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Load the log with the current lookup table, then replay lines with unexpected codes using the updated one.

    Returns the replayed records. Those without `errs` have been added to the stored event table.
    """
    lookup = inputs.lookup(spark, tables)
    store = ReplayableEvents(spark, out_dir or generate_output_path(spark, "events"))
    store.load(inputs.load_log_lines(spark, tables), LogParser(lookup))
    return store.replay(
        LogParser(apply_edits(lookup, read_table(spark, tables, "lookup_changes")))
    )

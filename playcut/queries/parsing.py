"""Queries for each parsing stage, from raw log lines to valid events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.analytics.social import extract_sale_candidates
from playcut.operators import parsing
from playcut.plans import parsed_log
from playcut.plans.exports import export_code_counter
from playcut.queries import inputs
from playcut.rules import Rules
from playcut.sources.lookup import validate_entries, group_positions_by_code
from playcut.sources.scratch import generate_output_path
from playcut.sources.tables import read_table


def lookup_positions(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Return the positions of role id fields per event code. Malformed entries are logged, or raise if `strict`."""
    entries = read_table(spark, tables, "operation_lookup")
    validate_entries(entries, strict)
    return group_positions_by_code(entries)


def extract_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Trim each line and extract its timestamp string, event code and parameters."""
    fields = parsing.extract_fields(inputs.load_log_lines(spark, tables))
    return fields.select("line_id", "line", "ts_text", "code", "params")


def roles_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each line's role candidates from the fields that the lookup table lists for its code."""
    candidates = inputs.parser(spark, tables).listed_candidates(
        inputs.load_log_lines(spark, tables)
    )
    return candidates.select("line_id", "pos", "code", "field_no", "candidate")


def roles_special(spark: SparkSession, tables: str) -> DataFrame:
    """Return the role candidate or error code for each line whose event code is not in the lookup table."""
    candidates = inputs.parser(spark, tables).unlisted_candidates(
        inputs.load_log_lines(spark, tables)
    )
    return candidates.select("line_id", "code", "candidate")


def sale_roles_intended(spark: SparkSession, tables: str) -> DataFrame:
    """Extract role candidates from offer and deal lines, which the default rules reject without parsing."""
    candidates = extract_sale_candidates(
        inputs.load_log_lines(spark, tables),
        inputs.parser(spark, tables, Rules(sale_roles=True)),
    )
    return candidates.select("line_id", "pos", "code", "family", "candidate")


def parsed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return one record per expected role in each line, with its validated role id or its errors."""
    records = inputs.records(spark, tables)
    return records.select(
        "line_id", "pos", "role", "role_err", "ts_text", "code", "params", "errs"
    )


def valid_events(spark: SparkSession, tables: str) -> DataFrame:
    """Return the error-free records, with timestamps in epoch milliseconds."""
    return inputs.events(spark, tables)


def valid_events_zoned(
    spark: SparkSession, tables: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Return the epoch timestamps of valid events from servers that log in the local time of `time_zone`."""
    return inputs.events(spark, tables, Rules(time_zone=time_zone)).select(
        "line_id", "pos", "role", "ts_ms"
    )


def first_events(spark: SparkSession, tables: str, count: int = 10) -> DataFrame:
    """Return the first `count` valid events in log order, as a quick check that the log parses correctly."""
    return parsed_log.get_first_events(inputs.events(spark, tables), count)


def code_counter(
    spark: SparkSession, tables: str, out_dir: str | None = None
) -> DataFrame:
    """Count valid events per code and write the ranked counts to a single text file."""
    return export_code_counter(
        inputs.events(spark, tables),
        out_dir or generate_output_path(spark, "code-counter"),
    )

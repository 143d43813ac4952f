"""Data quality checks for delivered logs and lookup table coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.clock import HOUR_MS, period_start
from playcut.functions.events import EVENT_DATE, FIELDS, field_at
from playcut.functions.roles import SPECIAL_CODE_ERRORS, parse_role_id
from playcut.functions.sql import is_one_of, named_columns
from playcut.functions.text import fingerprint
from playcut.operators.joins import join_lookup
from playcut.operators.parsing import IS_VALID, LogParser
from playcut.operators.scan import previous_non_null, scan
from playcut.operators.slicing import checkpoint_and_slice
from playcut.sources.scratch import checkpoint, checkpoint_with_totals


def summarize_errors(records: DataFrame) -> DataFrame:
    """Count rejected records, rejected lines and missing fields per error combination and event code."""
    error_aggs = named_columns(
        n_records="count(*)",
        n_lines=f"count(DISTINCT if({IS_VALID}, NULL, line_id))",
        n_bad_role="count_if(role IS NULL)",
        n_bad_time="count_if(ts_text IS NULL)",
        n_bad_code="count_if(code IS NULL)",
        n_bad_params="count_if(params IS NULL)",
        first_line_id="min(line_id)",
    )
    summary = records.groupBy("errs", "code").agg(*error_aggs)
    summary, totals = checkpoint_with_totals(
        summary, n_records="coalesce(sum(n_records), 0)"
    )
    return summary.filter(f"NOT {IS_VALID}").selectExpr(
        "*", f"n_records / {totals.n_records} AS share"
    )


def compute_file_quality(records: DataFrame) -> DataFrame:
    """Count total, invalid, duplicate, late and out-of-order lines per delivered file."""
    # Each line is represented by its first record; later records are only needed if they are invalid.
    line_checks = records.filter(f"pos = 0 OR NOT {IS_VALID}").selectExpr(
        *("file_name", "line_id", "pos", "ts_ms"),
        f"if({IS_VALID}, NULL, line_id) AS invalid_line",
        f"pos = 0 AND {EVENT_DATE} < delivered_on AS is_late",
        f"if(pos = 0 AND ts_text IS NOT NULL, {fingerprint('line')}, NULL) AS timed_line",
    )
    line_checks, slicing = checkpoint_and_slice(line_checks, ["file_name"], ["line_id"])
    timestamped_lines = line_checks.filter("timed_line IS NOT NULL")

    totals = line_checks.groupBy("file_name").agg(
        *named_columns(
            n_lines="count_if(pos = 0)",
            n_invalid="count(DISTINCT invalid_line)",
            n_late="count_if(is_late)",
        ),
        *named_columns(
            n_timed="count(timed_line)", first_ms="min(ts_ms)", last_ms="max(ts_ms)"
        ),
    )
    first_occurrences = timestamped_lines.groupBy("timed_line").agg(
        *named_columns(file_name="min_by(file_name, line_id)")
    )
    deduped_counts = first_occurrences.groupBy("file_name").agg(
        *named_columns(n_originals="count(*)")
    )
    with_previous_ts = scan(
        timestamped_lines, slicing, before_ms=previous_non_null("ts_ms")
    )
    out_of_order_counts = with_previous_ts.groupBy("file_name").agg(
        *named_columns(n_backward="count_if(ts_ms < before_ms)")
    )
    return (
        totals.join(deduped_counts, "file_name", "left")
        .join(out_of_order_counts, "file_name", "left")
        .selectExpr(
            *(
                "file_name",
                "n_lines",
                "n_invalid",
                "n_timed - coalesce(n_originals, 0) AS n_repeats",
                "n_late",
            ),
            *("coalesce(n_backward, 0) AS n_backward", "first_ms", "last_ms"),
        )
    )


def find_format_drift(parsed_lines: DataFrame) -> DataFrame:
    """Find each server, day and code where most lines deviate from the code's most common field count.

    Shifted fields cause the lookup to read the wrong positions. `parsed_lines` is the output of `extract_fields`.
    """
    counts = checkpoint(
        parsed_lines.filter("params IS NOT NULL AND ts_text IS NOT NULL")
        .groupBy(
            "server_name",
            "code",
            *named_columns(log_date=EVENT_DATE, n_fields=f"size({FIELDS})"),
        )
        .agg(*named_columns(n="count(*)"))
    )
    mode_expr = "min_by(n_fields, struct(-n, n_fields))"
    overall_counts = counts.groupBy("code", "n_fields").agg(*named_columns(n="sum(n)"))
    baseline = overall_counts.groupBy("code").agg(
        *named_columns(usual_fields=mode_expr)
    )
    return (
        join_lookup(counts, baseline, ["code"], ["server_name", "log_date"])
        .groupBy("server_name", "log_date", "code", "usual_fields")
        .agg(
            *named_columns(
                seen_fields=mode_expr,
                n_lines="sum(n)",
                n_unusual="sum(if(n_fields = usual_fields, 0, n))",
            )
        )
        .filter("2 * n_unusual > n_lines")
    )


def find_log_gaps(parsed_lines: DataFrame, min_gap_ms: int = HOUR_MS) -> DataFrame:
    """Return `(server_name, start_ms, end_ms)` for gaps longer than `min_gap_ms` between a server's timestamped lines.

    Such a gap cannot fit within a time bucket of that size, so lines are pre-aggregated to one row per bucket.
    """
    timestamped_lines = parsed_lines.filter("ts_text IS NOT NULL")
    by_bucket = timestamped_lines.groupBy(
        "server_name", *named_columns(period=period_start("ts_ms", min_gap_ms))
    )
    bucket_bounds = by_bucket.agg(
        *named_columns(first_ms="min(ts_ms)", last_ms="max(ts_ms)")
    )
    return (
        scan(
            *checkpoint_and_slice(bucket_bounds, ["server_name"], ["period"]),
            start_ms=previous_non_null("last_ms"),
        )
        .filter(f"first_ms - start_ms > {min_gap_ms:d}")
        .selectExpr("server_name", "start_ms", "first_ms AS end_ms")
    )


def audit_lookup(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each code and lookup position, count the lines where that field is a role id, missing or another value."""
    entries = lookup.selectExpr("code", "explode(positions) AS field_no")
    entry_counts = entries.groupBy("code", "field_no").agg(
        *named_columns(n_listed="count(*)")
    )

    parser = LogParser(
        lookup.selectExpr("code", "array_distinct(positions) AS positions")
    )
    count_aggs = named_columns(
        n_lines="count(*)",
        n_role=f"count({parse_role_id('candidate')})",
        n_missing=f"count_if({field_at('field_no')} IS NULL)",
    )
    usage = parser.listed_candidates(lines).groupBy("code", "field_no").agg(*count_aggs)
    report = entry_counts.join(usage, ["code", "field_no"], "left").fillna(0)
    return report.selectExpr("*", "n_lines - n_role - n_missing AS n_other")


def suggest_positions(records: DataFrame) -> DataFrame:
    """Find candidate role id fields for codes with no parsing rule, and report how often each matches a known role.

    A field with a `known_share` near 1 is the position that the lookup should list.
    """
    has_no_rule = f"field_no IS NULL AND NOT {is_one_of('code', SPECIAL_CODE_ERRORS)}"
    # Append a dummy field so that every unmatched line has a field 0, which is used to count lines.
    unmatched_fields = f"if({has_no_rule}, array_append({FIELDS}, ''), NULL)"
    # Build both join inputs in one pass: the fields of unmatched lines, and the known roles (null `field_no`).
    occurrences = checkpoint(
        records.selectExpr(
            "code",
            "role",
            "errs",
            f"posexplode_outer({unmatched_fields}) AS (place, text)",
        )
        .selectExpr(
            "if(place IS NULL, NULL, code) AS code",
            "place AS field_no",
            f"if({IS_VALID}, role, {parse_role_id('text')}) AS role",
        )
        .groupBy("code", "field_no", "role")
        .agg(*named_columns(n="count(*)"))
    )
    known_roles = occurrences.filter("field_no IS NULL").selectExpr(
        "role", "true AS is_known"
    )
    candidates = occurrences.filter("field_no IS NOT NULL AND role IS NOT NULL")
    by_field = join_lookup(
        candidates, known_roles, ["role"], ["code", "field_no"], "left"
    ).groupBy("code", "field_no")
    line_counts = (
        occurrences.filter("field_no = 0")
        .groupBy("code")
        .agg(*named_columns(n_lines="sum(n)"))
    )
    return (
        by_field.agg(
            *named_columns(n_role_like="sum(n)", n_known="sum(if(is_known, n, 0))")
        )
        .join(line_counts, "code")
        .selectExpr(
            "code",
            "field_no",
            "n_lines",
            "n_role_like",
            "n_known",
            "n_known / n_lines AS known_share",
        )
    )

"""Per-role analytics: ordered event histories, behavioural features and bot labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from playcut.analytics.social import build_map_rosters, build_teammate_edges
from playcut.functions.clock import SESSION_GAP_MS, utc_date
from playcut.functions.events import EVENT_DATE, EVENT_ORDER, EVENT_TEXT
from playcut.functions.roles import strip_leading_zeros
from playcut.functions.sql import literal, named_columns
from playcut.functions.text import matches_fully
from playcut.operators.intervals import flag_covered
from playcut.operators.parsing import LogParser
from playcut.operators.scan import (
    sequence_aggregate,
    previous_non_null,
    row_number,
    scan,
)
from playcut.operators.slicing import SlicePlan, checkpoint_and_slice
from playcut.plans.history import ROLE_KEY, History


def number_events(events: DataFrame, slicing: SlicePlan) -> DataFrame:
    """Return one row per event with its per-role sequence number `seq_no` and the role's total `n_events`."""
    numbered = scan(
        events, slicing, seq_no=row_number(), n_events=sequence_aggregate("sum", "1")
    )
    return numbered.selectExpr(
        "role", "seq_no", "n_events", "line_id", "pos", f"{EVENT_TEXT} AS event_text"
    )


def select_ordered_codes(events: DataFrame, slicing: SlicePlan) -> DataFrame:
    """Select the role, ordering and code columns. This narrow projection is cheaper to store than to reparse."""
    return slicing.rereadable(events.select("role", *EVENT_ORDER, "code"))


def with_gaps(
    events: DataFrame, slicing: SlicePlan, relevant: DataFrame | None = None
) -> DataFrame:
    """Add `gap_ms`, the time since the role's previous event. See `scan` for `relevant`."""
    lagged = scan(
        events, slicing, relevant=relevant, _before_ms=previous_non_null("ts_ms")
    )
    return lagged.selectExpr("* EXCEPT (_before_ms)", "ts_ms - _before_ms AS gap_ms")


def get_last_logged_role(events: DataFrame) -> str | None:
    """Return the role of the last event in input order, or None if there are no events."""
    last_row = events.orderBy(desc("line_id"), desc("pos")).select("role").first()
    return last_row and last_row.role


def trace_role(lines: DataFrame, parser: LogParser, role: str) -> DataFrame:
    """Return one role's events, numbered in order, with their source files. Only lines containing its id are parsed."""
    role_literal = literal(role.lstrip("0") or "0")
    events = parser.events(
        lines.filter(f"contains(line, {role_literal})"), keep=["file_name"]
    ).filter(f"role = {role_literal}")
    numbered = scan(
        *checkpoint_and_slice(events, ROLE_KEY, EVENT_ORDER),
        seq_no=row_number(),
        before_ms=previous_non_null("ts_ms"),
    )
    return numbered.selectExpr(
        "seq_no",
        "role",
        "line_id",
        "file_name",
        "ts_ms - before_ms AS gap_ms",
        f"{EVENT_TEXT} AS event_text",
    )


def describe_roles(history: History) -> DataFrame:
    """Compute per-role volume, code diversity, team play and timing features. Gaps between sessions are excluded."""
    gap = f"if(gap_ms <= {SESSION_GAP_MS}, gap_ms, NULL)"
    code_aggs = named_columns(
        n="count(*)",
        new_days=f"count_if({EVENT_DATE} IS DISTINCT FROM {utc_date('ts_ms - gap_ms')})",
        in_team="count_if(is_team)",
        gaps=f"count({gap})",
        # A role's gaps sum to at most the time span of the log, so these exact sums cannot overflow.
        gap_sum=f"sum({gap})",
        gap_squares=f"sum({gap} * {gap})",
    )
    variance_numerator = "cast(sum(gaps) AS decimal(18)) * sum(gap_squares) - cast(sum(gap_sum) AS decimal(18)) * sum(gap_sum)"
    role_aggs = named_columns(
        n_events="sum(n)",
        n_days="sum(new_days)",
        n_codes="count(*)",
        code_entropy="if(count(*) > 1, log2(sum(n)) - sum(n * log2(n)) / sum(n), 0)",
        team_share="sum(in_team) / sum(n)",
        mean_gap_ms="try_divide(sum(gap_sum), sum(gaps))",
        sd_gap_ms=f"try_divide(sqrt({variance_numerator}), sum(gaps))",
    )
    slicing = history.slicing
    codes = select_ordered_codes(history.events, history.slicing)
    events = with_gaps(
        flag_covered(codes, slicing, is_team=history.scopes), slicing, relevant=codes
    )
    features = (
        events.groupBy("role", "code").agg(*code_aggs).groupBy("role").agg(*role_aggs)
    )

    edges = build_teammate_edges(
        build_map_rosters(history.team_moves.filter("is_enter"))
    )
    endpoints = edges.selectExpr("explode(array(role_a, role_b)) AS role")
    teammate_counts = endpoints.groupBy("role").agg(
        *named_columns(n_teammates="count(*)")
    )
    return features.join(teammate_counts, "role", "left").fillna(0, ["n_teammates"])


def resolve_label_conflicts(labels: DataFrame) -> DataFrame:
    """Deduplicate labels into `(role, is_bot, disputed)`, keeping the latest per role. Ties resolve to true."""
    return (
        labels.filter(
            f"is_bot IS NOT NULL AND {matches_fully('role_id', '[0-9]{1,12}')}"
        )
        .selectExpr(
            f"{strip_leading_zeros('role_id')} AS role",
            "is_bot AS verdict",
            "reviewed_at",
        )
        .groupBy("role")
        .agg(
            *named_columns(
                is_bot="max(struct(reviewed_at, verdict)).verdict",
                disputed="min(verdict) != max(verdict)",
            )
        )
    )

"""Parse and materialize a log once for multi-output jobs, and compute its segmentation metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import named_columns
from playcut.operators.intervals import flag_covered
from playcut.operators.joins import join_lookup
from playcut.operators.parsing import IS_VALID, LogParser, select_valid_events
from playcut.operators.rejects import IS_QUARANTINED, ROLE_ERROR_COUNTS
from playcut.plans.history import ROLE_KEY, History
from playcut.rules import KINDS, Rules
from playcut.sources.log_files import SPLIT_COLUMNS, read_log_folder
from playcut.sources.scratch import checkpoint

# To avoid a hot key, invalid records are salted with placeholder roles, one per block of this many consecutive lines.
_LINES_PER_PLACEHOLDER = 1000


def count_codes(events: DataFrame) -> DataFrame:
    """Count events per code, returning `(code, n_events)`."""
    return events.groupBy("code").agg(*named_columns(n_events="count(*)"))


def get_first_events(events: DataFrame, count: int) -> DataFrame:
    """Return the first `count` events in input order, as a quick check that the log parses correctly."""
    return events.orderBy("line_id", "pos").limit(count)


class ParsedLog:
    """Materialized log records. Only valid events retain `params`, and only quarantined records retain `line`.

    Attributes:
        records: All records, valid or not.
        events: The valid records.
        history: The `History` built from the valid records.
        scopes: The history's scopes. Planned eagerly because several concurrently computed outputs share them.
    """

    def __init__(self, records: DataFrame, rules: Rules) -> None:
        self.records = records
        self.events = select_valid_events(records)
        self.history = History(self.events, rules)
        self.scopes = self.history.scopes

    @classmethod
    def of_folder(
        cls, spark: SparkSession, log_dir: str, parser: LogParser
    ) -> ParsedLog:
        """Read and parse a directory of text logs in a single pass."""

        def parse(lines: DataFrame) -> DataFrame:
            return parser.records(lines).selectExpr(
                *(
                    "line_id",
                    "pos",
                    "role",
                    "role_err",
                    "errs",
                    "ts_ms",
                    "code",
                    *SPLIT_COLUMNS,
                ),
                f"if({IS_VALID}, params, NULL) AS params",
                f"if({IS_QUARANTINED}, line, NULL) AS line",
            )

        return cls(read_log_folder(spark, log_dir, parse), parser.rules)


def count_stages(records: DataFrame, history: History) -> DataFrame:
    """Return a log's record, role, map and segment counts as `(stage, n)`."""
    team_counts = history.team_roles.selectExpr(
        f"{history.team_maps.n_rows}L AS team_maps", "count(*) AS team_roles"
    )
    role_counts = checkpoint(_count_segments_per_role(history))
    ambiguous_roles = role_counts.filter("in_doubt").select("role", "in_doubt")
    totals = (
        _compute_record_totals(records, history, ambiguous_roles),
        _sum_over_roles(role_counts.drop("in_doubt")),
        team_counts,
    )
    return reduce(
        DataFrame.union, (df.unpivot([], df.columns, "stage", "n") for df in totals)
    )


def _compute_record_totals(
    records: DataFrame, history: History, ambiguous_roles: DataFrame
) -> DataFrame:
    """Compute record and role totals in a single pass, pre-aggregating by role before the shuffle.

    A role with no scope, or with a boundary event outside its scopes, is known to have personal play. Event
    timestamps are kept only for the remaining `ambiguous_roles`, so they can be checked against those roles' scopes.
    """
    salted_role = f"if({IS_VALID}, role, concat('?', line_id DIV {_LINES_PER_PLACEHOLDER})) AS role"
    salted = join_lookup(
        records.selectExpr("* EXCEPT (role)", salted_role),
        ambiguous_roles,
        ROLE_KEY,
        ["line_id"],
        "left",
    )

    count_exprs = {
        "records": "count(*)",
        **ROLE_ERROR_COUNTS,
        "valid_events": f"count_if({IS_VALID})",
    }
    ts_counts = salted.groupBy(
        "role", *named_columns(ts_ms="if(in_doubt, ts_ms, NULL)")
    ).agg(*named_columns(**count_exprs))
    flagged = flag_covered(
        ts_counts.selectExpr("*", "0L AS line_id", "0 AS pos"),
        history.slicing,
        is_team=history.scopes,
    )
    agg_exprs = {name: f"sum({name})" for name in count_exprs}
    agg_exprs |= {
        "roles": "max(int(valid_events > 0))",
        "personal_roles": "max(int(valid_events > 0 AND NOT is_team))",
    }
    return _sum_over_roles(flagged.groupBy("role").agg(*named_columns(**agg_exprs)))


def _count_segments_per_role(history: History) -> DataFrame:
    """Count segments per role. `in_doubt` flags roles whose boundary events are all team play.

    Every marker except the last in a sequence starts a segment, so segments can be counted without building them.
    """
    count_exprs, null_mark_exprs = {}, []
    for kind in KINDS:
        is_kind_marker = f"is_marker AND kind = '{kind}'"
        last_mark_is_null = f"max_by(int(mark IS NULL), {history.slicing.position}) FILTER (WHERE {is_kind_marker})"
        count_exprs[f"{kind}_segments"] = f"greatest(count_if({is_kind_marker}) - 1, 0)"
        null_mark_exprs.append(
            f"count_if({is_kind_marker} AND mark IS NULL) - coalesce({last_mark_is_null}, 0)"
        )
    aggregates = named_columns(
        **count_exprs,
        null_marks=" + ".join(null_mark_exprs),
        in_doubt="bool_and(is_team)",
    )
    return history.split_landmarks.groupBy("role").agg(*aggregates)


def _sum_over_roles(per_role: DataFrame) -> DataFrame:
    return per_role.agg(
        *named_columns(
            **{
                name: f"coalesce(sum({name}), 0)"
                for name in per_role.drop("role").columns
            }
        )
    )

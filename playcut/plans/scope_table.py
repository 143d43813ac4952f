"""Table of team play scopes, recomputed incrementally from the earliest changed move.

Each row pairs a role's i-th team map enter with its i-th leave; either may still be missing. The scope ends at that
leave, or at the next one if the role's first leave is skipped. A row is therefore final ("settled") once the next row
is complete, and the table is partitioned by that date. Pairing resumes at the `scope_no` of a role's first unsettled row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.clock import DAY_MS, utc_date
from playcut.functions.sql import named_columns
from playcut.operators.intervals import IS_VALID_INTERVAL
from playcut.operators.joins import SizedTable, join_lookup, checkpoint_and_measure
from playcut.operators.scan import next_non_null, sequence_aggregate, scan
from playcut.operators.slicing import checkpoint_and_slice
from playcut.operators.team_play import number_moves
from playcut.plans.history import ROLE_KEY
from playcut.rules import Rules
from playcut.sources.scratch import checkpoint
from playcut.sources.versioned import OPEN_END_DATE, MergeTable, build_min_date_filter

SCHEMA = """role string, scope_no bigint, start_ms bigint, leave_ms bigint, skips_leave boolean, end_ms bigint,
    settled_ms bigint, settled_date date"""


class ScopeTable:
    """Stores each role's team map enters and leaves, paired with the same semantics as `pair_scopes`."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules) -> None:
        self.rules = rules
        merge_key = ["role", "scope_no", "settled_date"]
        self.table = MergeTable(
            spark, path, SCHEMA, merge_key, partition_by=["settled_date"]
        )

    def reaching(self, events: DataFrame) -> DataFrame:
        """Return `(role, start_ms, end_ms)` for all scopes that may contain any of the given materialized events."""
        roles = checkpoint_and_measure(
            events.groupBy("role").agg(*named_columns(since_ms="min(ts_ms)"))
        )
        return checkpoint(
            self._unsettled(roles)
            .filter("end_ms >= since_ms")
            .select("role", "start_ms", "end_ms")
        )

    def changed_since(self, version: int) -> DataFrame:
        """Return `(role, start_ms, end_ms)` for the valid scopes added or removed since `version`."""
        min_date_ms = f"unix_date(min(settled_date)) * {DAY_MS}L"
        roles = checkpoint_and_measure(
            self.table.changes(version)
            .groupBy("role")
            .agg(*named_columns(since_ms=min_date_ms))
        )
        previous = self._unsettled(roles, version).selectExpr("*", "false AS is_now")
        combined = previous.union(
            self._unsettled(roles).selectExpr("*", "true")
        ).filter(IS_VALID_INTERVAL)
        diff = combined.groupBy("role", "start_ms", "end_ms").agg(
            *named_columns(differs="min(is_now) = max(is_now)")
        )
        return diff.filter("differs").drop("differs")

    def update(
        self, affected_roles: SizedTable, team_moves: DataFrame, version: int
    ) -> None:
        """For each `(role, since_ms)` in `affected_roles`, replace the moves from `since_ms` onward with `team_moves`."""
        unsettled = checkpoint(self._unsettled(affected_roles))
        unpivot_expr = "stack(2, start_ms, true, leave_ms, false) AS (ts_ms, is_enter)"
        existing_moves = unsettled.selectExpr(
            "role", "since_ms", "struct(scope_no, skips_leave) AS stored", unpivot_expr
        )
        moves = existing_moves.filter("ts_ms < since_ms").unionByName(
            team_moves, allowMissingColumns=True
        )
        self.table.replace(
            unsettled,
            self._paired(moves.select("role", "ts_ms", "is_enter", "stored")),
            version,
        )

    def _unsettled(self, roles: SizedTable, as_of: int | None = None) -> DataFrame:
        """Return each given role's rows that were not settled before its `since_ms`."""
        partition_filter = build_min_date_filter("settled_date", roles.rows, "since_ms")
        role_scopes = self.table.read(
            as_of,
            partition_filter,
            lambda df: join_lookup(df, roles, ROLE_KEY, ["scope_no"]),
        )
        return role_scopes.filter("settled_ms IS NULL OR settled_ms >= since_ms")

    def _paired(self, moves: DataFrame) -> DataFrame:
        """Pair enters with leaves to build table rows.

        Pairing resumes from a role's first `stored` row, unless the moves start at the beginning of its history.
        """
        moves, slicing = checkpoint_and_slice(
            moves.selectExpr("*", "monotonically_increasing_id() AS tie"),
            ROLE_KEY,
            ["ts_ms", "tie"],
        )
        numbered = number_moves(moves, slicing, self.rules)
        numbered = scan(
            numbered, slicing, relevant=moves, base=sequence_aggregate("min", "stored")
        )
        group_keys = named_columns(
            scope_no="if(is_enter, enter_no, leave_no) + coalesce(base.scope_no - 1, 0)",
            skips_leave="if(base.scope_no > 1, base.skips_leave, skips_leave)",
        )
        bounds = named_columns(
            start_ms="max(ts_ms) FILTER (WHERE is_enter)",
            leave_ms="max(ts_ms) FILTER (WHERE NOT is_enter)",
        )
        sliced_pairs = checkpoint_and_slice(
            numbered.groupBy("role", *group_keys).agg(*bounds), ROLE_KEY, ["scope_no"]
        )
        derived_columns = named_columns(
            end_ms="if(skips_leave, next.leave_ms, leave_ms)",
            settled_ms="if(next.start_ms + next.leave_ms IS NULL, NULL, greatest(next.start_ms, next.leave_ms))",
        )
        scopes = scan(
            *sliced_pairs, next=next_non_null("struct(start_ms, leave_ms)")
        ).select("*", *derived_columns)
        return scopes.selectExpr(
            "*", f"coalesce({utc_date('settled_ms')}, {OPEN_END_DATE}) AS settled_date"
        )

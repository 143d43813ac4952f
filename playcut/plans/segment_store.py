"""Update segments incrementally as log lines arrive, without reprocessing the full history.

New lines can affect roles other than their own: an enter can change whether a map counts as a team map, which
shifts the scopes of every role that ever visited it. An update recomputes only what is affected:

1. find the maps whose status changed, and from them the roles that are affected despite having no new events;
2. recompute each role's scopes in `ScopeTable`, starting from the earliest added or removed team move;
3. find each role's earliest affected timestamp, from its new events and its changed scopes;
4. recompute the role's segments in `SegmentTable`, starting from the segment that contains that timestamp.

Events, moves, scopes and segments are partitioned by date, and earlier partitions are pruned.

Each table is versioned by the last batch it includes, and segments are committed atomically. An interrupted
update leaves the previous segments in place, and the next update resumes from each table's current version.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import is_one_of, named_columns
from playcut.functions.text import fingerprint
from playcut.operators import team_play
from playcut.operators.joins import (
    SizedTable,
    diff_tables,
    join_lookup,
    checkpoint_and_measure,
)
from playcut.operators.parsing import LogParser
from playcut.operators.slicing import SlicePlan
from playcut.plans.history import ROLE_KEY, History
from playcut.plans.parsed_log import count_codes
from playcut.plans.record_store import RecordStore
from playcut.plans.scope_table import ScopeTable
from playcut.plans.segment_table import SEGMENT_KEY, SegmentTable
from playcut.session import run_concurrently
from playcut.sources.files import child
from playcut.sources.scratch import checkpoint, scratch_scope
from playcut.sources.versioned import (
    NO_VERSION,
    OPEN_END_DATE,
    AppendTable,
    MergeTable,
    build_min_date_filter,
)

_MOVE_SCHEMA = "role string, ts_ms bigint, line_id bigint, map_code string, is_enter boolean, event_date date"
_MAP_SCHEMA = "map_code string, n_enters bigint, first_ms bigint"
_MAP_KEY = ["map_code"]


class SegmentStore:
    """A directory of tables whose segments always match those of a full batch run over all lines loaded so far."""

    def __init__(self, spark: SparkSession, path: str, parser: LogParser) -> None:
        self.spark = spark
        self.rules = parser.rules
        self.records = RecordStore(spark, child(path, "records"), parser)
        self.code_counts = AppendTable(
            spark, child(path, "code-counts"), "code string, n_events bigint"
        )
        self.moves = AppendTable(
            spark, child(path, "moves"), _MOVE_SCHEMA, partition_by=["event_date"]
        )
        self.map_counts = MergeTable(
            spark, child(path, "map-counts"), _MAP_SCHEMA, _MAP_KEY
        )
        self.scopes = ScopeTable(spark, child(path, "scopes"), self.rules)
        self.segments = SegmentTable(spark, child(path, "segments"), self.rules)

    def load(self, lines: DataFrame, version: int | None = None) -> int:
        """Ingest a batch idempotently and return the version that includes it."""
        version = self.records.add(lines, version)
        to_version = self.records.table.version()

        def update_stale_tables(
            *steps: tuple[AppendTable | MergeTable, Callable[[int, int], None]]
        ) -> None:
            for table, update_table in steps:
                if (from_version := table.version()) < to_version:
                    update_table(from_version, to_version)

        segment_steps = (
            (self.moves, self._note_moves),
            (self.map_counts, self._count_maps),
            (self.scopes.table, self._pair_scopes),
            (self.segments.table, self._cut_segments),
        )
        with scratch_scope(self.spark):
            run_concurrently(
                self.spark,
                partial(update_stale_tables, *segment_steps),
                partial(update_stale_tables, (self.code_counts, self._count_codes)),
            )
        return version

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return `(kind, role, seg_no, mark, seqs)` at version `as_of`, or the latest version by default."""
        return self.segments.read(as_of).select(*team_play.SEGMENT_COLUMNS)

    def code_counter(self) -> DataFrame:
        """Return `(code, n_events)` aggregated over all batches."""
        return (
            self.code_counts.read()
            .groupBy("code")
            .agg(*named_columns(n_events="sum(n_events)"))
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return every segment in `version` or the latest version, with its `change` and current `mark` and `n_events`."""
        return diff_tables(self._outlines(version), self._outlines(), SEGMENT_KEY).drop(
            "content"
        )

    def _outlines(self, as_of: int | None = None) -> DataFrame:
        """Return closed segments with `seqs` replaced by a hash, to keep the event arrays out of joins."""
        projection = [
            "* EXCEPT (seqs)",
            "bigint(size(seqs)) AS n_events",
            f"{fingerprint('seqs')} AS content",
        ]
        summaries = self.segments.table.read(
            as_of, f"end_date < {OPEN_END_DATE}", lambda df: df.selectExpr(*projection)
        )
        return summaries.select(*SEGMENT_KEY, "mark", "n_events", "content")

    def _count_codes(self, from_version: int, to_version: int) -> None:
        self.code_counts.append(
            count_codes(self.records.events(after=from_version)), to_version
        )

    def _note_moves(self, from_version: int, to_version: int) -> None:
        new_moves = self.records.events(after=from_version).filter(
            is_one_of("code", self.rules.move_codes)
        )
        self.moves.append(team_play.annotate_events(new_moves, self.rules), to_version)

    def _count_maps(self, from_version: int, to_version: int) -> None:
        visited_maps = self._maps_visited_after(from_version)
        existing = self.map_counts.read(
            pick=lambda df: df.join(visited_maps.join_side(), _MAP_KEY, "left_semi")
        )
        upsert_columns = named_columns(
            n_enters="coalesce(n_enters, 0) + n_new",
            first_ms="least(first_ms, first_new_ms)",
            change="if(n_enters IS NULL, 'inserted', 'updated')",
        )
        self.map_counts.apply(
            visited_maps.rows.join(existing, _MAP_KEY, "left").select(
                "map_code", *upsert_columns
            ),
            to_version,
        )

    def _pair_scopes(self, from_version: int, to_version: int) -> None:
        roles = checkpoint_and_measure(
            self._changed_team_moves(from_version)
            .groupBy("role")
            .agg(*named_columns(since_ms="min(ts_ms)"))
        )
        recent_moves = self.moves.read().filter(
            build_min_date_filter("event_date", roles.rows, "since_ms")
        )
        affected_moves = checkpoint(
            join_lookup(recent_moves, roles, ROLE_KEY, ["line_id"]).filter(
                "ts_ms >= since_ms"
            )
        )
        visited_maps = checkpoint_and_measure(
            affected_moves.select("map_code").distinct()
        )
        counts = self.map_counts.read(
            pick=lambda df: df.join(visited_maps.join_side(), _MAP_KEY, "left_semi")
        )
        team_maps = counts.filter(team_play.is_team_size("n_enters", self.rules))
        self.scopes.update(
            roles,
            join_lookup(affected_moves, team_maps, _MAP_KEY, ["line_id"], "left_semi"),
            to_version,
        )

    def _cut_segments(self, from_version: int, to_version: int) -> None:
        if from_version == NO_VERSION:
            history = History(self.records.events(), self.rules)
            self.segments.fill(history.split, history.slicing, to_version)
            return

        def classify(events: DataFrame, slicing: SlicePlan) -> DataFrame:
            return team_play.split_by_scopes(
                events, self.scopes.reaching(events), slicing
            )

        new_events = self.records.events(after=from_version).select("role", "ts_ms")
        changes = new_events.union(
            self.scopes.changed_since(from_version).select("role", "start_ms")
        )
        affected_roles = checkpoint_and_measure(
            changes.groupBy("role").agg(*named_columns(since_ms="min(ts_ms)"))
        )
        self.segments.update(
            affected_roles, self.records.events(), classify, to_version
        )

    def _maps_visited_after(self, version: int) -> SizedTable:
        aggregates = named_columns(
            n_new="count_if(is_enter)", first_new_ms="min(ts_ms)"
        )
        return checkpoint_and_measure(
            self.moves.read(after=version).groupBy("map_code").agg(*aggregates)
        )

    def _changed_team_moves(self, version: int) -> DataFrame:
        """Return team map moves added after `version`, plus all moves on maps whose team status has since changed."""
        visited_maps = self._maps_visited_after(version)
        status_columns = named_columns(
            is_team=team_play.is_team_size("n_enters", self.rules),
            was_team=team_play.is_team_size("n_enters - n_new", self.rules),
        )
        counts = self.map_counts.read(
            pick=lambda df: df.join(visited_maps.join_side(), _MAP_KEY)
        )
        maps = checkpoint(counts.select("map_code", "first_ms", *status_columns))
        changed_maps = checkpoint_and_measure(maps.filter("is_team != was_team"))
        candidate_moves = self.moves.read().filter(
            build_min_date_filter("event_date", changed_maps.rows, "first_ms")
        )
        new_moves = join_lookup(
            self.moves.read(after=version),
            maps.filter("is_team"),
            _MAP_KEY,
            ["line_id"],
            "left_semi",
        )
        return new_moves.union(
            join_lookup(
                candidate_moves, changed_maps, _MAP_KEY, ["line_id"], "left_semi"
            )
        )

"""Pipeline from valid events to segments, with each intermediate stage exposed for analysis.

Upgrades, enters and leaves are the boundary events (`landmarks`). They are a small fraction of the log but fully
determine scope and segment boundaries. The first pass therefore parses and checkpoints only these events, plus a
small sample used to detect skewed roles. All other events go from the parser straight into a single shuffle and
are never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.events import EVENT_ORDER, EVENT_TEXT, is_first_enter, mark_at
from playcut.functions.sql import is_one_of, literal, named_columns
from playcut.operators import team_play
from playcut.operators.joins import SizedTable, join_lookup, checkpoint_and_measure
from playcut.operators.parsing import LogParser, mentions
from playcut.operators.scan import next_non_null, find_row_positions, scan
from playcut.operators.segmentation import segment_by_markers
from playcut.operators.slicing import SlicePlan, plan_slices, get_sampling_step
from playcut.rules import DEFAULT_RULES, KINDS, Rules
from playcut.sources.scratch import checkpoint_with_totals

ROLE_KEY = ("role",)


class History:
    """The valid events of all roles and the DataFrames derived from them. Stages are planned on first use.

    Args:
        events: Valid events. Scanned once for the boundary events and once or twice by each later stage.
        rules: Rules for team play detection and segmentation.
        prefiltered_events: A cheaper-to-read subset of `events` that contains the boundary events and the sample.

    Attributes:
        events: The events, annotated by `team_play.annotate_events`.
        landmarks: The annotated upgrades, enters and leaves, checkpointed without their parameters.
        slicing: The per-role event ordering, with the histories of skewed roles split into slices.
    """

    def __init__(
        self,
        events: DataFrame,
        rules: Rules = DEFAULT_RULES,
        prefiltered_events: DataFrame | None = None,
    ) -> None:
        self.rules = rules
        self.events = team_play.annotate_events(events, rules)

        is_boundary = is_one_of("code", rules.landmark_codes)
        is_sampled = _is_sampled(events.sparkSession)
        selected = (
            events if prefiltered_events is None else prefiltered_events
        ).filter(f"{is_boundary} OR {is_sampled}")
        selected = team_play.annotate_events(
            selected.select("role", *EVENT_ORDER, "code", "params"), rules
        ).drop("params")
        checkpointed, totals = checkpoint_with_totals(
            selected, n_sampled=f"count_if({is_sampled})"
        )
        self.landmarks = checkpointed.filter(is_boundary)
        self.slicing = _plan_role_slices(
            checkpointed.filter(is_sampled), totals.n_sampled
        )

    @classmethod
    def of_log(
        cls, lines: DataFrame, parser: LogParser, keep: Sequence[str] = ()
    ) -> History:
        """Build a history from raw log lines, passing the `keep` columns through to the events."""
        prefilter = f"{mentions(parser.rules.landmark_codes)} OR {_is_sampled(lines.sparkSession)}"
        events = parser.events(
            lines.selectExpr("*", f"{prefilter} AS _is_scouted"),
            keep=[*keep, "_is_scouted"],
        )
        # Spark pushes this filter down to the scan, so the first pass parses only the matching lines.
        return cls(
            events.drop("_is_scouted"), parser.rules, events.filter("_is_scouted")
        )

    @cached_property
    def team_maps(self) -> SizedTable:
        """`(map_code, n_enters)` for maps played by small teams. The table grows with the log, so its size is measured."""
        return checkpoint_and_measure(
            team_play.find_team_maps(self.landmarks, self.rules)
        )

    @cached_property
    def moves(self) -> DataFrame:
        """Enter and leave events with an `is_team_map` flag."""
        moves = join_lookup(
            self.landmarks.filter(team_play.IS_MOVE),
            self.team_maps,
            ["map_code"],
            ["line_id"],
            "left",
        )
        return moves.selectExpr(
            "* EXCEPT (n_enters)", "n_enters IS NOT NULL AS is_team_map"
        )

    @cached_property
    def team_moves(self) -> DataFrame:
        """Enter and leave events on team maps."""
        moves = self.moves.filter("is_team_map").select(
            "role", *EVENT_ORDER, "map_code", "is_enter"
        )
        return self.slicing.rereadable(moves)

    @cached_property
    def team_roles(self) -> DataFrame:
        """`(role, n_enters, n_leaves)` for roles that both entered and left a team map, even if they have no scope."""
        counts = named_columns(
            n_enters="count_if(is_enter)", n_leaves="count_if(NOT is_enter)"
        )
        return (
            self.team_moves.groupBy("role")
            .agg(*counts)
            .filter("n_enters > 0 AND n_leaves > 0")
        )

    @cached_property
    def scopes(self) -> DataFrame:
        """Team play intervals (scopes) for each role; see `team_play.pair_scopes`."""
        return self.slicing.rereadable(
            team_play.pair_scopes(self.team_moves, self.slicing, self.rules)
        )

    @cached_property
    def split(self) -> DataFrame:
        """The events with `is_team`, `kind`, `is_marker` and `mark` columns added."""
        return team_play.split_by_scopes(self.events, self.scopes, self.slicing)

    @cached_property
    def split_landmarks(self) -> DataFrame:
        """The rows of `split` that can start a segment, computed without a second pass over the log."""
        return team_play.split_by_scopes(
            self.landmarks.filter("is_enter OR starts_grade"), self.scopes, self.slicing
        )

    def segments(self, kinds: Sequence[str] = KINDS, store: bool = False) -> DataFrame:
        """Return `(kind, role, seg_no, mark, seqs)`. Set `store` to materialize the result for repeated reads."""
        classified = team_play.split_with_params(
            self.events, self.scopes, self.slicing, self.rules
        )
        selected = classified.filter(is_one_of("kind", kinds))
        return team_play.build_play_segments(
            selected, self.slicing, store=store
        ).select(*team_play.SEGMENT_COLUMNS)

    def segment_counts(self) -> DataFrame:
        """Return `(role, n_personal_segments, n_team_segments)` for roles with a marker, using only the markers."""
        count_exprs = {
            f"n_{kind}_segments": f"greatest(count_if(kind = '{kind}') - 1, 0)"
            for kind in KINDS
        }
        return (
            self.split_landmarks.filter("is_marker")
            .groupBy("role")
            .agg(*named_columns(**count_exprs))
        )

    def located_markers(self) -> DataFrame:
        """Return marker positions within the events of each role and kind; see `find_row_positions`."""
        events = self.split.select(
            *self.slicing.slice_key, *EVENT_ORDER, "kind", "is_marker", "mark"
        )
        return find_row_positions(events, self.slicing, "is_marker", ["kind"])

    def marker_gaps(self) -> DataFrame:
        """Return each marker with its position and the gap to the next marker (null for the last one)."""
        markers = self.located_markers().filter("is_marker")
        with_next = scan(
            markers, self.slicing, ["kind"], next_no=next_non_null("row_no")
        )
        return team_play.compute_marker_gaps(with_next, self.slicing).selectExpr(
            *("kind", "role", "marker_no", "row_no AS event_no", "mark", "ts_ms"),
            *("next_no - row_no AS gap_events", "gap_ms"),
        )


def parse_and_slice_events(
    lines: DataFrame, parser: LogParser
) -> tuple[DataFrame, SlicePlan]:
    """Return parsed events and their slice plan, for jobs that need per-role ordering but no team play detection."""
    spark = lines.sparkSession
    events = parser.events(lines)
    return events, _plan_role_slices(
        events.filter(_is_sampled(spark)), lines.count() // get_sampling_step(spark)
    )


def segment_histories(
    events: DataFrame,
    slicing: SlicePlan,
    rules: Rules,
    code: str,
    mark_position: int,
    keep_open: bool = False,
) -> DataFrame:
    """Segment full histories, including team play, at `code` and first enters into `(role, seg_no, mark, closed, seqs)`."""
    is_marker = f"(code = {literal(code)} OR {is_first_enter(rules)})"
    segments = segment_by_markers(
        events,
        slicing,
        is_marker=is_marker,
        mark=mark_at(mark_position),
        item=EVENT_TEXT,
        keep_open=keep_open,
    )
    return segments.selectExpr("role", "seg_no", "mark", "closed", "items AS seqs")


def _is_sampled(spark: SparkSession) -> str:
    """Return a predicate that selects the same small sample on raw lines and their events. Only used to plan slices."""
    return f"(pmod(xxhash64(line_id), {get_sampling_step(spark)}) = 0)"


def _plan_role_slices(sample: DataFrame, n_sampled: int) -> SlicePlan:
    return plan_slices(
        sample, ROLE_KEY, EVENT_ORDER, n_sampled, get_sampling_step(sample.sparkSession)
    )

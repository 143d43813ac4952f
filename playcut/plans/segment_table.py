"""Segment table that is updated incrementally, recomputing only the segments affected by a change.

Segments are partitioned by the date on which the next marker closes them, so a change never touches a partition with
an earlier date. The last marker of each role and kind is also stored, as an open segment without subsequent events. It
records where segmentation resumes, so the events after it do not need to be read until a new marker arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.clock import utc_date
from playcut.functions.events import EVENT_COLUMNS, EVENT_ORDER, EVENT_TEXT
from playcut.functions.sql import is_one_of, named_columns
from playcut.operators.joins import SizedTable, join_lookup, checkpoint_and_measure
from playcut.operators.scan import next_non_null, scan
from playcut.operators.segmentation import segment_by_markers
from playcut.operators.slicing import SlicePlan, plan_slices
from playcut.operators.team_play import annotate_events
from playcut.plans.history import ROLE_KEY
from playcut.rules import Rules
from playcut.sources.files import DENSE_CODEC
from playcut.sources.scratch import materialize
from playcut.sources.versioned import OPEN_END_DATE, MergeTable, build_min_date_filter

SEGMENT_KEY = ["kind", "role", "seg_no"]
SCHEMA = """kind string, role string, seg_no bigint, mark string, seqs array<string>,
    opens_at struct<ts_ms: bigint, line_id: bigint, pos: int>, end_ms bigint, end_date date"""

# Adds `kind`, `is_marker` and `mark` to annotated events, keeping their other columns, and repartitions them by slice.
Classifier = Callable[[DataFrame, SlicePlan], DataFrame]


class SegmentTable:
    """Segments keyed by kind, role and number, with the opening event (`opens_at`) and the next marker's timestamp."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules) -> None:
        self.rules = rules
        self.table = MergeTable(
            spark, path, SCHEMA, [*SEGMENT_KEY, "end_date"], partition_by=["end_date"]
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the closed segments at the latest version, or at version `as_of` if given."""
        return self.table.read(as_of, folders=f"end_date < {OPEN_END_DATE}").drop(
            "end_date"
        )

    def fill(
        self, classified_events: DataFrame, slice_plan: SlicePlan, version: int
    ) -> None:
        """Run the initial load: insert the segments of full histories into an empty table."""
        segments = _build_segment_rows(
            classified_events.selectExpr("*", "1L AS first_no"), slice_plan
        )
        self.table.apply(segments.selectExpr("*", "'inserted' AS change"), version)

    def update(
        self,
        affected_roles: SizedTable,
        events: DataFrame,
        classify: Classifier,
        version: int,
    ) -> None:
        """Incrementally update the segments from the full `events` table, which is partitioned by `event_date`.

        `affected_roles` contains `(role, since_ms)`. A role's events and their kinds are unchanged before `since_ms`.
        """
        affected_segments = self._stored_for(affected_roles, "since_ms").filter(
            "end_ms IS NULL OR end_ms >= since_ms"
        )
        boundary_events = events.filter(is_one_of("code", self.rules.landmark_codes))
        markers = classify(
            *self._events_of(affected_roles, "since_ms", boundary_events, "since_ms")
        ).filter("is_marker")
        resume_points = checkpoint_and_measure(
            _find_resume_points(affected_segments, markers)
        )

        pending_events, slice_plan = self._events_of(
            checkpoint_and_measure(resume_points.rows.select("role", "from_ms")),
            "from_ms",
            events,
        )
        # A role's resume points are larger than an event row, so join them after the shuffle, reusing its partitioning.
        replicated_points = slice_plan.replicate(
            resume_points.rows.select("role", "points")
        ).hint("merge")
        resumed_events = classify(pending_events, slice_plan).join(
            replicated_points, slice_plan.slice_key
        )
        resumed_events = resumed_events.filter(
            f"{slice_plan.position} >= points[kind].start"
        )
        recomputed_segments = _build_segment_rows(
            resumed_events.selectExpr("*", "points[kind].first_no AS first_no"),
            slice_plan,
        )
        stale_segments = self._stored_for(resume_points, "since_ms").filter(
            "seg_no >= points[kind].first_no"
        )
        self.table.replace(stale_segments, recomputed_segments, version)

    def _stored_for(self, roles: SizedTable, start_col: str) -> DataFrame:
        partition_filter = build_min_date_filter("end_date", roles.rows, start_col)
        return self.table.read(
            folders=partition_filter,
            pick=lambda df: join_lookup(df, roles, ROLE_KEY, ["seg_no"]),
        )

    def _events_of(
        self, roles: SizedTable, start_col: str, events: DataFrame, *extra_cols: str
    ) -> tuple[DataFrame, SlicePlan]:
        """Return each role's annotated events since `start_col`, with `extra_cols` from `roles`, and a slice plan."""
        recent_events = events.filter(
            build_min_date_filter("event_date", roles.rows, start_col)
        )
        role_events = join_lookup(recent_events, roles, ROLE_KEY, ["line_id"]).filter(
            f"ts_ms >= {start_col}"
        )
        role_events = materialize(
            role_events.select(*EVENT_COLUMNS, *extra_cols), DENSE_CODEC
        )
        return annotate_events(role_events, self.rules), plan_slices(
            role_events, ROLE_KEY, EVENT_ORDER
        )


def _find_resume_points(affected_segments: DataFrame, markers: DataFrame) -> DataFrame:
    """Find each role's segmentation resume `points` for the kinds that have or had a marker since the change.

    A point is the `start` of the segment containing the change, or the change itself if no marker precedes it.
    """
    stored_markers = affected_segments.selectExpr(
        "role", "kind", "since_ms", "seg_no", "opens_at", "opens_at.ts_ms"
    )
    all_markers = stored_markers.unionByName(
        markers.select("role", "kind", "since_ms", "ts_ms"), allowMissingColumns=True
    )
    change_position = f"struct(since_ms AS ts_ms, {-(2**63)}L AS line_id, 0 AS pos)"
    point_aggs = named_columns(
        start=f"least(min(opens_at), {change_position})",
        first_no="coalesce(min(seg_no), 1)",
        last_ms="max(ts_ms)",
    )
    points_expr = (
        "map_from_entries(collect_list(struct(kind, struct(start, first_no))))"
    )
    return (
        all_markers.groupBy("role", "since_ms", "kind")
        .agg(*point_aggs)
        .filter("last_ms >= since_ms")
        .groupBy("role", "since_ms")
        .agg(*named_columns(from_ms="min(start.ts_ms)", points=points_expr))
    )


def _build_segment_rows(
    classified_events: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Build segment table rows from classified events, numbering the segments from `first_no`."""
    events_with_end = scan(
        classified_events,
        slice_plan,
        ["kind"],
        end_ms=next_non_null("if(is_marker, ts_ms, NULL)"),
    )
    segments = segment_by_markers(
        events_with_end.filter("is_marker OR end_ms IS NOT NULL"),
        slice_plan,
        is_marker="is_marker",
        mark="struct(mark, end_ms)",
        item=EVENT_TEXT,
        within=["kind", "first_no"],
        keep_open=True,
    )
    return segments.selectExpr(
        *(
            "kind",
            "role",
            "seg_no + first_no - 1 AS seg_no",
            "mark.*",
            "items AS seqs",
            "opens_at",
        ),
        f"coalesce({utc_date('mark.end_ms')}, {OPEN_END_DATE}) AS end_date",
    )

"""Split a keyed, ordered DataFrame into segments that each start at a marker row.

Each slice is segmented independently, so the rows are shuffled once. For hot keys this leaves partial segments
at both ends of each slice. Only those are shuffled again, to be merged across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.operators.joins import join_lookup
from playcut.operators.scan import (
    FRAME_BEFORE_CURRENT,
    FRAME_UNBOUNDED,
    FRAME_THROUGH_CURRENT,
)
from playcut.operators.slicing import SlicePlan, checkpoint_and_slice
from playcut.sources.files import DENSE_CODEC
from playcut.sources.scratch import checkpoint, materialize

# A slice may contain no markers, so partial segments are collected in chunks of at most this many rows.
LOOSE_PIECE_ROWS = 10_000


def segment_by_markers(
    rows: DataFrame,
    slice_plan: SlicePlan,
    *,
    is_marker: str,
    mark: str,
    item: str,
    within: Sequence[str] = (),
    keep_open: bool = False,
    store: bool = False,
) -> DataFrame:
    """Return one row per segment, spanning from one marker (inclusive) to the next (exclusive).

    Rows before the first marker are dropped. No collected array ever holds more than one segment.

    Args:
        rows: DataFrame to segment.
        slice_plan: Slice plan that defines the keys and sort order. The order must have no ties.
        is_marker: SQL predicate for rows that start a segment. Null is treated as false.
        mark: SQL expression for the segment's label, evaluated on its marker row.
        item: SQL expression for the value collected from each row.
        within: Additional non-null partition columns that split a key's rows into separate sequences.
        keep_open: Whether to include each sequence's last segment, which has no closing marker.
        store: Whether to materialize the segments so that they are cheap to reuse.

    Returns:
        The key and `within` columns, `seg_no` (1-based), `closed`, `mark`, `opens_at` (a struct of the
        marker's order columns) and the ordered `items`.
    """
    window = slice_plan.window(within)
    marked_df = slice_plan.assign(rows).selectExpr(
        *slice_plan.slice_key,
        *within,
        *slice_plan.order,
        f"{is_marker} AS _is_marker",
        f"if({is_marker}, {mark}, NULL) AS _mark",
        f"{item} AS _item",
    )
    numbered_df = marked_df.selectExpr(
        "*",
        f"count_if(_is_marker) OVER ({window} {FRAME_THROUGH_CURRENT}) AS seg_no",
        f"count_if(_is_marker) OVER ({window} {FRAME_UNBOUNDED}) AS _markers",
    )
    segment_filter = (
        "(seg_no > 0)" if keep_open else "(seg_no > 0 AND seg_no < _markers)"
    )
    if slice_plan.has_hot_keys:
        segments = _segment_slices(numbered_df, slice_plan, within, segment_filter)
    else:
        segments = _collect_segments(
            numbered_df.filter(segment_filter), [*slice_plan.keys, *within], slice_plan
        )
        segments = checkpoint(segments) if store else segments
    columns = ["seg_no", "seg_no < _markers AS closed", "mark", "opens_at", "items"]
    return segments.selectExpr(*slice_plan.keys, *within, *columns)


def cut_table(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **segment_kwargs: Any
) -> DataFrame:
    """Run `segment_by_markers` on a DataFrame that has no slice plan yet and whose `order` may have ties.

    The rows are checkpointed with a stable tie-breaker id, so even large numbers of duplicate rows
    can be distributed across tasks. Column names must be plain identifiers.
    """
    numbered_df = rows.selectExpr("*", "monotonically_increasing_id() AS _tie")
    return segment_by_markers(
        *checkpoint_and_slice(numbered_df, keys, [*order, "_tie"]), **segment_kwargs
    )


def _collect_segments(
    numbered_df: DataFrame, group_cols: Sequence[str], slice_plan: SlicePlan
) -> DataFrame:
    """Collect the rows of each `seg_no` in order. They already share a partition, so no shuffle is needed."""
    sorted_rows_sql = (
        f"sort_array(collect_list(struct({', '.join(slice_plan.order)}, _mark, _item)))"
    )
    opens_at = f"struct({', '.join(f'_rows[0].{name} AS {name}' for name in slice_plan.order)})"
    return (
        numbered_df.groupBy(*group_cols, "seg_no", "_markers")
        .agg(*named_columns(_rows=sorted_rows_sql))
        .selectExpr(
            "* EXCEPT (_rows)",
            "_rows[0]._mark AS mark",
            f"{opens_at} AS opens_at",
            "_rows._item AS items",
        )
    )


def _segment_slices(
    numbered_df: DataFrame,
    slice_plan: SlicePlan,
    within: Sequence[str],
    segment_filter: str,
) -> DataFrame:
    """Materialize each slice's segment chunks, renumber them per sequence and merge the partial segments."""
    chunk_no = f"row_number() OVER ({slice_plan.window(within)}) DIV {LOOSE_PIECE_ROWS}"
    is_partial = f"{slice_plan.column} > 0 AND seg_no IN (0, _markers)"
    rows = numbered_df.selectExpr("*", f"if({is_partial}, {chunk_no}, NULL) AS _loose")
    chunks = _collect_segments(
        rows.filter(f"{segment_filter} OR _loose IS NOT NULL"),
        [*slice_plan.slice_key, *within, "_loose"],
        slice_plan,
    )
    # Store the items of partial segments in a separate column so that reading them skips the other items.
    chunks = chunks.selectExpr(
        "* EXCEPT (items)",
        "if(_loose IS NULL, items, NULL) AS items",
        "if(_loose IS NULL, NULL, items) AS _items",
    )
    chunks = _renumber_segments(
        materialize(chunks, DENSE_CODEC), slice_plan, within
    ).filter(segment_filter)

    partials_by_segment = chunks.filter("_loose IS NOT NULL").groupBy(
        *slice_plan.keys, *within, "seg_no", "_markers"
    )
    sorted_items_sql = (
        "flatten(sort_array(collect_list(struct(opens_at, _items)))._items)"
    )
    merged_df = partials_by_segment.agg(
        *named_columns(
            mark="max(mark)", opens_at="min(opens_at)", items=sorted_items_sql
        )
    )
    return chunks.filter("_loose IS NULL").select(*merged_df.columns).union(merged_df)


def _renumber_segments(
    chunks: DataFrame, slice_plan: SlicePlan, within: Sequence[str]
) -> DataFrame:
    """Convert `seg_no` and `_markers` from per-slice counts to per-sequence counts."""
    slice_key = [*slice_plan.slice_key, *within]
    window = slice_plan.window_over_slices(within)
    marker_counts = (
        slice_plan.hot_rows(chunks).select(*slice_key, "_markers").distinct()
    )
    offsets = marker_counts.selectExpr(
        *slice_key,
        f"sum(_markers) OVER ({window} {FRAME_BEFORE_CURRENT}) AS _earlier",
        f"sum(_markers) OVER ({window} {FRAME_UNBOUNDED}) AS _all",
    )
    return join_lookup(chunks, offsets, slice_key, ["seg_no"], "left").selectExpr(
        "* EXCEPT (seg_no, _markers, _earlier, _all)",
        "seg_no + coalesce(_earlier, 0) AS seg_no",
        "coalesce(_all, _markers) AS _markers",
    )

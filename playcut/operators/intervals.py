"""Operators on per-key time intervals, from `start_ms` to `end_ms` inclusive.

A range join would compare every row with every interval of the same key. These operators use a sweep
line instead, sorting the interval boundaries together with the rows and scanning once. A row's timestamp
is the first ordering column of its slice plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.operators.scan import max_preceding, find_row_positions, running_sum, scan
from playcut.operators.slicing import SlicePlan, checkpoint_and_slice

# An interval that starts after its end is empty.
IS_VALID_INTERVAL = "(start_ms <= end_ms)"


def flag_covered(
    rows: DataFrame, slice_plan: SlicePlan, **flags: DataFrame
) -> DataFrame:
    """Add a boolean column per interval table, true if any interval with the row's key contains its timestamp."""
    tagged_intervals = (
        intervals.filter(IS_VALID_INTERVAL).selectExpr(
            *slice_plan.keys, "start_ms", "end_ms", f"{idx} AS _flag"
        )
        for idx, intervals in enumerate(flags.values())
    )
    boundaries = _build_boundary_rows(
        reduce(DataFrame.union, tagged_intervals), rows, slice_plan
    ).drop("start_ms", "end_ms")
    open_counts = {
        flag: running_sum(f"if(_flag = {idx}, _step, 0)")
        for idx, flag in enumerate(flags)
    }
    merged = slice_plan.spread(rows.unionByName(boundaries, allowMissingColumns=True))
    scanned = scan(merged, slice_plan, relevant=boundaries, **open_counts)
    return scanned.filter("_step IS NULL").selectExpr(
        f"* EXCEPT (_flag, _step, {', '.join(flags)})",
        *(f"{flag} > 0 AS {flag}" for flag in flags),
    )


def count_covered(
    rows: DataFrame, intervals: DataFrame, slice_plan: SlicePlan, count_col: str
) -> DataFrame:
    """Add `count_col`, the number of same-key rows in each interval. Intervals must be distinct but may overlap."""
    points = rows.select(*slice_plan.keys, *slice_plan.order)
    intervals = intervals.drop(slice_plan.column)
    merged = points.unionByName(
        _build_boundary_rows(intervals, points, slice_plan), allowMissingColumns=True
    )
    boundaries = find_row_positions(
        slice_plan.spread(merged), slice_plan, "_step IS NOT NULL"
    ).filter("_step IS NOT NULL")
    count_sql = "greatest(-sum(_step * (row_no - _edge_no)), 0)"
    numbered = scan(
        boundaries, replace(slice_plan, order=("row_no",)), _edge_no=running_sum("1")
    )
    return numbered.groupBy(*intervals.columns).agg(
        *named_columns(**{count_col: count_sql})
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    max_gap_ms: int = 0,
) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap_ms` apart, summing `sum_cols`."""
    aggs = named_columns(
        end_ms="max(end_ms)", **{name: f"sum({name})" for name in sum_cols}
    )
    by_start, slice_plan = checkpoint_and_slice(
        intervals.groupBy(*keys, "start_ms").agg(*aggs), keys, ["start_ms"]
    )
    with_max_end = scan(by_start, slice_plan, _reach=max_preceding("end_ms"))
    starts_new_group = f"coalesce(start_ms > _reach + {max_gap_ms:d}, true)"
    return (
        scan(with_max_end, slice_plan, _stretch=running_sum(starts_new_group))
        .groupBy(*keys, "_stretch")
        .agg(*named_columns(start_ms="min(start_ms)"), *aggs)
        .drop("_stretch")
    )


def _build_boundary_rows(
    intervals: DataFrame, rows: DataFrame, slice_plan: SlicePlan
) -> DataFrame:
    """Build two rows per interval to union with `rows`: `_step` is 1 at `start_ms` and -1 at `end_ms + 1`.

    Their tie-breaker columns are null, so they sort before all data rows with the same timestamp.
    """
    time_col, *tie_breakers = slice_plan.order
    if not tie_breakers:
        raise ValueError(
            "rows must be ordered by time and then by at least one non-null column"
        )
    dtypes = dict(rows.dtypes)
    boundaries = intervals.selectExpr(
        "*",
        f"stack(2, start_ms, 1, end_ms + 1, -1) AS ({time_col}, _step)",
        *(f"cast(NULL AS {dtypes[name]}) AS {name}" for name in tie_breakers),
    )
    return slice_plan.assign(boundaries) if slice_plan.column in dtypes else boundaries

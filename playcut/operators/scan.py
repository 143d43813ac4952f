"""Skew-tolerant window functions over ordered sequences.

Each function is first computed per slice with a regular window. For hot keys, a second pass over only the
required columns aggregates each slice to one row. A window over these partial aggregates gives each slice
its carryover from the other slices, which is then merged into the local results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playcut.functions.sql import named_columns
from playcut.operators.joins import checkpoint_and_measure
from playcut.operators.slicing import SlicePlan
from playcut.sources.scratch import checkpoint_with_totals

FRAME_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
FRAME_UNBOUNDED = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_FIRST_VALUE = "min_by({value}, _position) FILTER (WHERE {value} IS NOT NULL)"
_LAST_VALUE = "max_by({value}, _position) FILTER (WHERE {value} IS NOT NULL)"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into SQL templates so that it can be computed per slice.

    Attributes:
        value: Input expression, evaluated on each row.
        local: Per-slice result, computed from `{value}` and the ordered `{window}` over that slice.
        summary: Partial aggregate of a slice, computed from `{value}` and the `_position` column.
        carry: Carryover from other slices, computed from their summaries (`{value}`) and the `{window}` over them.
        merge: Final result, combining `{local}` and `{carried}`. The latter is null for unsliced keys.
    """

    value: str
    local: str
    summary: str
    carry: str
    merge: str = "coalesce({local}, {carried})"


def running_sum(value: str) -> SlicedWindowFunction:
    """Return the cumulative sum of a non-null integer or boolean expression, including the current row."""
    local = _over_sql("sum({value})", FRAME_THROUGH_CURRENT)
    carry = _over_sql("sum({value})", FRAME_BEFORE_CURRENT)
    return SlicedWindowFunction(
        f"bigint({value})",
        local,
        "sum({value})",
        carry,
        "{local} + coalesce({carried}, 0)",
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each sequence."""
    return running_sum("1")


def sequence_aggregate(aggregate: str, value: str) -> SlicedWindowFunction:
    """Return the `sum`, `min` or `max` of a value over the whole sequence."""
    agg_sql = aggregate + "({value})"
    return SlicedWindowFunction(
        value,
        _over_sql(agg_sql, FRAME_UNBOUNDED),
        agg_sql,
        _over_sql(agg_sql, FRAME_UNBOUNDED),
        "coalesce({carried}, {local})",
    )


def max_preceding(value: str) -> SlicedWindowFunction:
    """Return the maximum over all preceding rows, or null for the first row."""
    max_sql = _over_sql("max({value})", FRAME_BEFORE_CURRENT)
    return SlicedWindowFunction(
        value, max_sql, "max({value})", max_sql, "greatest({local}, {carried})"
    )


def forward_fill(value: str) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    last_sql = "last({value}) IGNORE NULLS"
    return SlicedWindowFunction(
        value,
        _over_sql(last_sql, FRAME_THROUGH_CURRENT),
        _LAST_VALUE,
        _over_sql(last_sql, FRAME_BEFORE_CURRENT),
    )


def previous_non_null(value: str) -> SlicedWindowFunction:
    """Return the last non-null value before the current row."""
    lag_sql = _over_sql("lag({value}) IGNORE NULLS")
    return SlicedWindowFunction(value, lag_sql, _LAST_VALUE, lag_sql)


def next_non_null(value: str) -> SlicedWindowFunction:
    """Return the first non-null value after the current row."""
    lead_sql = _over_sql("lead({value}) IGNORE NULLS")
    return SlicedWindowFunction(value, lead_sql, _FIRST_VALUE, lead_sql)


def scan(
    rows: DataFrame,
    slice_plan: SlicePlan,
    within: Sequence[str] = (),
    relevant: DataFrame | None = None,
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function, computed over each key's sequence with a single shuffle of the rows.

    Args:
        rows: Input DataFrame.
        slice_plan: Slice plan that defines the keys and sort order.
        within: Additional non-null partition columns that split a key's rows into separate sequences.
        relevant: A cheaper DataFrame for the second pass to read instead of `rows`. It must contain all
            data that contributes to the window functions. Cannot be combined with `within`.
        window_funcs: Window functions, keyed by output column name.
    """
    if within and relevant is not None:
        raise ValueError("relevant rows cannot be combined with divided sequences")
    window = slice_plan.window(within)
    local_exprs = [
        f"{fn.local.format(value=fn.value, window=window)} AS {name}"
        for name, fn in window_funcs.items()
    ]
    local_df = slice_plan.assign(rows).selectExpr("*", *local_exprs)
    if not slice_plan.has_hot_keys:
        return local_df

    carryover_df = _compute_carryover(
        rows if relevant is None else relevant, slice_plan, within, window_funcs
    )
    if within:
        # The rows are partitioned by slice only, so joining on more columns would reshuffle all of them.
        carryover_df = checkpoint_and_measure(carryover_df).join_side()
    merged_cols = {
        name: expr(fn.merge.format(local=name, carried=f"_carried.{name}"))
        for name, fn in window_funcs.items()
    }
    return (
        local_df.join(carryover_df, [*slice_plan.slice_key, *within], "left")
        .withColumns(merged_cols)
        .drop("_carried")
    )


def find_row_positions(
    rows: DataFrame, slice_plan: SlicePlan, predicate: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the rows matching a selective predicate, with their `row_no` and sequence length `n_rows`.

    The first row of every slice is also returned, so no sequence is dropped. That row carries the slice's
    row count, so the input is read only once even with hot keys. Ties are numbered in arbitrary order,
    so downstream steps must sort by `row_no`.
    """
    window = slice_plan.window(within)
    numbered_df = slice_plan.assign(rows).selectExpr(
        "*",
        f"row_number() OVER ({window}) AS _place",
        f"count(*) OVER ({window} {FRAME_UNBOUNDED}) AS _size",
    )
    filtered_df = numbered_df.filter(f"({predicate}) OR _place = 1")
    if slice_plan.has_hot_keys:
        # Checkpointing loses the partitioning by slice, and Spark would size the new tasks by compressed bytes.
        filtered_df, totals = checkpoint_with_totals(filtered_df, n_rows="count(*)")
        filtered_df = replace(slice_plan, n_rows=totals.n_rows).spread(filtered_df)
    slice_size_sql = "if(_place = 1, _size, 0)"
    row_number_plan = replace(slice_plan, order=("_place",))
    counted_df = scan(
        filtered_df,
        row_number_plan,
        within,
        _through=running_sum(slice_size_sql),
        n_rows=sequence_aggregate("sum", slice_size_sql),
    )
    return counted_df.selectExpr(
        "* EXCEPT (_place, _size, _through)", "_through - _size + _place AS row_no"
    )


def runs(rows: DataFrame, slice_plan: SlicePlan, value: str, length: int) -> DataFrame:
    """Return the keys and a `run` array for each n-gram of `length` consecutive values in a non-null column."""

    def build_ngram_sql(window: str) -> str:
        lag_exprs = (
            f"lag({value}, {offset}) OVER ({window})"
            for offset in reversed(range(length))
        )
        return f"array({', '.join(lag_exprs)}) AS run"

    slice_window = slice_plan.window()
    intra_slice_df = (
        slice_plan.assign(rows)
        .selectExpr(*slice_plan.keys, build_ngram_sql(slice_window))
        .filter("run[0] IS NOT NULL")
    )
    if not slice_plan.has_hot_keys:
        return intra_slice_df

    # An n-gram that spans slices contains only rows near slice boundaries.
    max_offset = length - 1
    is_near_boundary = " OR ".join(
        f"{fn}({value}, {max_offset}) OVER ({slice_window}) IS NULL"
        for fn in ("lag", "lead")
    )
    boundary_df = (
        slice_plan.hot_rows(rows)
        .selectExpr("*", f"{is_near_boundary} AS _near_end")
        .filter("_near_end")
    )
    key_window = SlicePlan(slice_plan.keys, slice_plan.order).window()
    crosses_boundary = f"lag({slice_plan.column}, {max_offset}) OVER ({key_window}) != {slice_plan.column} AS _crosses"
    cross_slice_df = (
        boundary_df.selectExpr(
            *slice_plan.keys, build_ngram_sql(key_window), crosses_boundary
        )
        .filter("_crosses")
        .drop("_crosses")
    )
    return intra_slice_df.union(cross_slice_df)


def _over_sql(function: str, frame: str = "") -> str:
    return f"{function} OVER ({{window}} {frame})"


def _compute_carryover(
    rows: DataFrame,
    slice_plan: SlicePlan,
    within: Sequence[str],
    window_funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Return one row per slice of each hot sequence, with its carryover from other slices in the `_carried` struct."""
    slice_key = [*slice_plan.slice_key, *within]
    window = slice_plan.window_over_slices(within)
    values_df = slice_plan.hot_rows(rows).selectExpr(
        *slice_key,
        f"{slice_plan.position} AS _position",
        *(f"{fn.value} AS {name}" for name, fn in window_funcs.items()),
    )
    if not within:
        # A slice with no relevant rows still needs carryover from the other slices.
        values_df = values_df.unionByName(
            slice_plan.hot_slices(), allowMissingColumns=True
        )
    partial_aggs = named_columns(
        **{name: fn.summary.format(value=name) for name, fn in window_funcs.items()}
    )
    carryover_sql = ", ".join(
        f"{fn.carry.format(value=name, window=window)} AS {name}"
        for name, fn in window_funcs.items()
    )
    return (
        values_df.groupBy(*slice_key)
        .agg(*partial_aggs)
        .selectExpr(*slice_key, f"struct({carryover_sql}) AS _carried")
    )

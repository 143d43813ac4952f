"""Mitigate data skew by splitting hot keys into contiguous row ranges (slices) that can be processed in parallel.

A single role can account for a third of a log, and a window or join on role would send all of it to one task.
A small sample detects these hot keys and sets slice boundaries at evenly spaced ranks, so slices are
balanced even when rows cluster in time. The boundaries only affect load balancing: they never change
results or drop rows.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from playcut.functions.sql import evaluate_once, named_columns
from playcut.sources.scratch import checkpoint, checkpoint_with_totals

SLICE_ROWS_SETTING = "spark.playcut.sliceRows"
TASK_ROWS_SETTING = "spark.playcut.taskRows"

# Below this size, planning a slice takes longer than sorting it in one task.
MIN_SLICE_ROWS = 150_000
# A key is hot if it would fill a partition or a task on its own.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32
# Slice size grows to stay within this many boundaries, which limits the sample and broadcast sizes.
MAX_CUTS = 250_000
# A task can sort several times this many events without spilling.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class SlicePlan:
    """Slice boundaries for a table's hot keys, reusable for any DataFrame with the same columns.

    Attributes:
        keys: Columns that identify a sequence.
        order: Columns that order a sequence, ascending with nulls first.
        cuts: Hot keys, each with a sorted array of boundaries in `_cuts`, or None if there are no hot keys.
        most_cuts: Maximum number of boundaries for any key.
        n_rows: Estimated row count of the table, or 0 if unknown.
        column: Name of the slice number column added by `assign`: 1-based for hot keys, 0 for unsliced keys.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    n_rows: int = 0
    column: str = field(default_factory=lambda: f"_slice_{uuid.uuid4().hex[:8]}")

    @property
    def has_hot_keys(self) -> bool:
        """Whether any key is split into slices."""
        return self.cuts is not None

    @property
    def position(self) -> str:
        """SQL expression that combines the order columns into a single sort key."""
        return f"struct({', '.join(self.order)})"

    @property
    def slice_key(self) -> list[str]:
        """Columns that identify a slice in the output of `assign`."""
        return [*self.keys, self.column] if self.has_hot_keys else list(self.keys)

    def window(self, within: Sequence[str] = ()) -> str:
        """Return the ordered window spec for one slice, optionally partitioned by additional columns."""
        return f"PARTITION BY {', '.join([*self.slice_key, *within])} ORDER BY {', '.join(self.order)}"

    def window_over_slices(self, within: Sequence[str] = ()) -> str:
        """Return the ordered window spec for a DataFrame with one row per slice."""
        return f"PARTITION BY {', '.join([*self.keys, *within])} ORDER BY {self.column}"

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the slice number column if there are hot keys.

        Operators keep this column in their output so that downstream operators can reuse the shuffle.
        """
        if not self.has_hot_keys or self.column in rows.columns:
            return rows
        search_df = rows.join(broadcast(self.cuts), list(self.keys), "left")
        search_df = search_df.selectExpr(
            "*", f"if(_cuts IS NULL, NULL, {self.position}) AS _sought", "0 AS _passed"
        )
        # Unroll the binary search so that it stays within whole-stage codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = f"if(get(_cuts, _passed + {2**bit - 1}) <= _sought, {2**bit}, 0)"
            search_df = search_df.selectExpr(
                "* EXCEPT (_passed)", f"_passed + {step} AS _passed"
            )
        slice_no = evaluate_once("if(_cuts IS NULL, 0, _passed + 1)")
        return search_df.selectExpr(
            "* EXCEPT (_cuts, _sought, _passed)", f"{slice_no} AS {self.column}"
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign slice numbers and repartition by slice, scaling the partition count with the row count.

        Downstream windows reuse this shuffle. By default Spark would size their tasks by compressed bytes,
        which puts many millions of narrow rows in a single task.
        """
        spark = rows.sparkSession
        assigned_df = self.assign(rows)
        if (
            n_tasks := estimate_task_count(spark, self.n_rows)
        ) > spark.sparkContext.defaultParallelism:
            return assigned_df.repartition(n_tasks, *self.slice_key)
        return assigned_df.repartition(*self.slice_key)

    def whole_rows(self, rows: DataFrame) -> DataFrame:
        """Assign slice numbers if needed and return the rows of unsliced keys."""
        return (
            self.assign(rows).filter(f"{self.column} = 0")
            if self.has_hot_keys
            else rows
        )

    def hot_rows(self, rows: DataFrame) -> DataFrame:
        """Assign slice numbers and return the rows of hot keys. Requires at least one hot key."""
        return self.assign(rows).filter(f"{self.column} > 0")

    def hot_slices(self) -> DataFrame:
        """Return the `slice_key` of every hot key slice. Requires at least one hot key."""
        return self.cuts.selectExpr(
            *self.keys, f"explode(sequence(1, size(_cuts) + 1)) AS {self.column}"
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each key's lookup rows once per slice so that they can be joined on `slice_key`."""
        if not self.has_hot_keys:
            return lookup_df
        return lookup_df.join(
            broadcast(self.hot_slices()), list(self.keys), "left"
        ).fillna(0, [self.column])

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Perform an inner, left, semi or anti join on the keys, salted with the slice number."""
        return (
            self.assign(rows)
            .join(self.replicate(lookup_df), self.slice_key, how)
            .drop(self.column)
        )

    def rereadable(self, rows: DataFrame) -> DataFrame:
        """Checkpoint an expensive DataFrame if there are hot keys, because operators then read it twice."""
        return checkpoint(rows) if self.has_hot_keys else rows


def plan_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_rows: int | None = None,
    one_in: int = 1,
) -> SlicePlan:
    """Detect a table's hot keys and compute their slice boundaries.

    Args:
        rows: The table, which should be cheap to read, or a uniform sample of it.
        keys: Columns that identify a sequence.
        order: Columns that order a sequence.
        n_rows: Row count of `rows`. Computed if omitted.
        one_in: Inverse sampling fraction of `rows`. Must not exceed the result of `get_sampling_step`.
    """
    keys, order = tuple(keys), tuple(order)
    total_rows = one_in * (rows.count() if n_rows is None else n_rows)
    rows_per_slice = _get_rows_per_slice(rows.sparkSession, total_rows)
    if total_rows <= SLICES_PER_PARTITION * rows_per_slice:
        return SlicePlan(keys, order, n_rows=total_rows)

    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice // one_in)
    key_window = f"PARTITION BY {', '.join(keys)}"
    boundaries_df = (
        rows.select(*keys, *order)
        .sample(samples_per_slice * one_in / rows_per_slice, seed=0)
        .selectExpr(*keys, f"struct({', '.join(order)}) AS _position")
        .selectExpr(
            "*", f"row_number() OVER ({key_window} ORDER BY _position) AS _rank"
        )
        .selectExpr("*", f"count(*) OVER ({key_window}) AS _n")
        .filter(
            f"_n > {SLICES_PER_PARTITION * samples_per_slice} AND _rank % {samples_per_slice} = 0"
        )
        .groupBy(*keys)
        .agg(*named_columns(_cuts="sort_array(collect_set(_position))"))
    )
    # Collect the boundaries to the driver so that retried tasks assign rows to the same slices.
    boundaries_arrow = boundaries_df.toArrow()
    if boundaries_arrow.num_rows == 0:
        return SlicePlan(keys, order, n_rows=total_rows)
    max_boundaries = pc.max(pc.list_value_length(boundaries_arrow["_cuts"])).as_py()
    return SlicePlan(
        keys,
        order,
        rows.sparkSession.createDataFrame(boundaries_arrow, boundaries_df.schema),
        max_boundaries,
        total_rows,
    )


def checkpoint_and_slice(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, SlicePlan]:
    """Checkpoint an expensive DataFrame and return it with its slice plan."""
    checkpointed_df, totals = checkpoint_with_totals(rows, n_rows="count(*)")
    return checkpointed_df, plan_slices(checkpointed_df, keys, order, totals.n_rows)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to sort `n_rows` rows, with at least one per core."""
    return max(
        math.ceil(n_rows / _get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def get_sampling_step(spark: SparkSession) -> int:
    """Return N such that a 1-in-N sample is enough to plan slices for a table of any size."""
    return max(_get_rows_per_slice(spark, 0) // SAMPLES_PER_SLICE, 1)


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def _get_rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return the target slice size: a fraction of a shuffle partition or task, unless set in the session config."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_rows = _get_rows_per_task(spark) // SLICES_PER_PARTITION
    default_rows = min(
        max(n_rows // (SLICES_PER_PARTITION * n_partitions), MIN_SLICE_ROWS), max_rows
    )
    target_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(default_rows)))
    return max(target_rows, math.ceil(n_rows / MAX_CUTS), 1)

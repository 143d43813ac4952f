"""Joins that handle skewed keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import NumericType

from playcut.operators.slicing import plan_slices
from playcut.sources.scratch import checkpoint_with_totals

BROADCAST_BYTES_SETTING = "spark.playcut.broadcastBytes"
MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class SizedTable:
    """A checkpointed table, its row count, and whether it is small enough to broadcast."""

    rows: DataFrame
    n_rows: int
    is_small: bool

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or unchanged for a shuffle join."""
        return broadcast(self.rows) if self.is_small else self.rows


def checkpoint_and_measure(df: DataFrame) -> SizedTable:
    """Checkpoint a table and estimate its size in the same pass, in bytes because one string can be very long."""
    non_numeric_cols = (
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    )
    lengths = [
        f"coalesce(octet_length(string(`{name}`)), 0L)" for name in non_numeric_cols
    ]
    lengths.append(str(_BYTES_PER_FIELD * len(df.columns)))
    checkpointed, size = checkpoint_with_totals(
        df, n_rows="count(*)", n_bytes=f"coalesce(sum({' + '.join(lengths)}), 0)"
    )
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES))
    )
    return SizedTable(checkpointed, size.n_rows, size.n_bytes <= broadcast_threshold)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, using a broadcast join if it is small and a salted join otherwise.

    Adaptive query execution alone is not enough: it leaves a hot key in one task if the other side is an aggregate.

    Args:
        df: The large side. It should be cheap to read, because it is sampled to plan the shuffle.
        lookup: The lookup table. It is checkpointed and measured unless it is already a `SizedTable`.
        keys: The join keys, which must be non-null in `df`.
        salt_cols: Columns of `df` that distinguish rows with the same key, used to split hot keys.
        how: `inner`, `left`, `left_semi` or `left_anti`.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedTable) else checkpoint_and_measure(lookup)
    )
    if sized_lookup.is_small:
        return df.join(sized_lookup.join_side(), list(keys), how)
    return plan_slices(df, keys, salt_cols).join(df, sized_lookup.rows, how)


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either table, with a `change` column and the new values (null if deleted).

    `change` is `inserted`, `deleted`, `updated` or `unchanged`, based on a null-safe comparison. Keys must be
    unique and non-null.
    """
    values = f"struct({', '.join(name for name in new_df.columns if name not in keys)})"
    change_type = """
        CASE WHEN _old IS NULL THEN 'inserted'
             WHEN _new IS NULL THEN 'deleted'
             WHEN _old = _new THEN 'unchanged'
             ELSE 'updated' END"""
    before = old_df.selectExpr(*keys, f"{values} AS _old")
    after = new_df.selectExpr(*keys, f"{values} AS _new")
    return before.join(after, list(keys), "full").selectExpr(
        *keys, f"{change_type} AS change", "_new.*"
    )

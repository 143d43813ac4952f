"""Candidate pair generation for set similarity joins, using dual-tree traversal of signature trees.

Each node summarizes the sets in its subtree: the bitwise OR of their signatures, the minimum set size, the maximum
size of a matching set, and the range of group labels. These give an upper bound on the overlap between sets under two
nodes. A node pair and all its descendants are pruned if the bound is too low or all their sets are already known to
belong to the same group.

The leaves of a tree are split into branches of bounded size. Spark traverses the levels above the branches with joins
and distributes the remaining branch pairs, called cells, to tasks that traverse the lower levels locally.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.llm.batches import concat_ranges, run_starts, rebatch_by_key
from playcut.llm.shingle_sets import SIGNATURE_WORDS
from playcut.operators.scan import sequence_aggregate, running_sum, scan
from playcut.operators.slicing import plan_slices, checkpoint_and_slice
from playcut.sources.scratch import materialize

# Maximum number of sets per branch. A branch holds fewer if its sets exceed `TYPICAL_SIZE`.
SETS_PER_BRANCH = 1024
PROBE_SETS = 16
TYPICAL_SIZE = 1024
UPPER_FAN_OUT = 32
LOWER_FAN_OUT = 4

_PAIRS_PER_STEP = 2**13
_CANDIDATE_SCHEMA = "a bigint, b bigint, bound double, cell bigint"
_WITH_ITSELF, _LEFT, _RIGHT = range(3)


@dataclass(frozen=True)
class SignatureForest:
    """Signature trees over the materialized output of `profile_sets`, with similarity threshold `min_percent`."""

    profiles: DataFrame
    min_percent: int
    branch_sets: int = SETS_PER_BRANCH

    def all_candidates(self, groups: DataFrame | None = None) -> DataFrame:
        """Return one `(a, b, cell)` row per candidate pair, skipping pairs that share a label in `groups` `(node, label)`."""
        leaves = self._leaves(groups, self.branch_sets)
        pairs = self._walk_cells(
            leaves, self._walk_upper_levels(leaves), best_only=False
        )
        return pairs.groupBy("a", "b").agg(*named_columns(cell="min(cell)"))

    def best_candidates(self) -> DataFrame:
        """Return `(a, b, cell)` rows pairing each set with one likely match that is more typical than itself.

        Each small branch is compared only with itself and the most typical branch of its tree, so the cost is linear
        in the group size.
        """
        leaves = self._leaves(None, min(PROBE_SETS, self.branch_sets))
        branches = leaves.select("tree", "branch").distinct()
        cells = branches.selectExpr(
            "tree",
            "explode(array_distinct(array(0, branch))) AS left",
            "branch AS right",
        )
        candidates_by_set = self._walk_cells(leaves, cells, best_only=True).groupBy("a")
        return candidates_by_set.agg(
            *named_columns(best="max(struct(bound, b, cell))")
        ).select("a", "best.b", "best.cell")

    def _leaves(self, groups: DataFrame | None, branch_sets: int) -> DataFrame:
        """Return the sets of all trees that span multiple groups, each assigned to a `branch`.

        Sets with `room < size` cannot match each other, and sets in the same group need no comparison.
        Sorting such sets together lets the traversal prune them closer to the root.
        """
        members = self._members("size", "oddness", "trees")
        if groups is None:
            label_expr = "node"
            sort_keys = ["is_cramped", "oddness", "node"]
        else:
            label_expr = "coalesce(label, node)"
            sort_keys = ["is_cramped", "label", "oddness", "node"]
            members = members.join(groups, "node", "left")
        entries = members.selectExpr(
            "node", "size", "oddness", f"{label_expr} AS label", "inline(trees)"
        )
        entries = materialize(entries.selectExpr("*", "room < size AS is_cramped"))
        capacity = branch_sets * TYPICAL_SIZE
        load_expr = f"least(greatest(size, {TYPICAL_SIZE}), {capacity})"
        aggregates = {
            "filled": running_sum(load_expr),
            "low": sequence_aggregate("min", "label"),
            "high": sequence_aggregate("max", "label"),
        }
        cumulative_df = scan(
            entries, plan_slices(entries, ["tree"], sort_keys), **aggregates
        ).filter("low < high")
        return materialize(
            cumulative_df.selectExpr(
                *entries.columns, f"(filled - {load_expr}) DIV {capacity} AS branch"
            )
        )

    def _walk_upper_levels(self, leaves: DataFrame) -> DataFrame:
        """Traverse from the roots and return the unpruned branch pairs as `(tree, left, right)`."""
        roots = materialize(
            leaves.groupBy("tree").agg(*named_columns(last="max(branch)"))
        )
        single_branch_pairs = roots.filter("last = 0").selectExpr(
            "tree", "0L AS left", "0L AS right"
        )
        max_position = roots.selectExpr("max(last)").first()[0]
        if not max_position:
            return single_branch_pairs

        multi_branch_trees = roots.filter("last > 0").select("tree")
        leaf_signatures = leaves.join(multi_branch_trees, "tree").join(
            self._members("hidden", "signature"), "node"
        )
        levels = [
            _build_parent_level(
                leaf_signatures.selectExpr("*", "label AS low", "label AS high"),
                "branch",
            )
        ]
        while (max_position := max_position // UPPER_FAN_OUT) > 0:
            levels.append(_build_parent_level(levels[-1], f"place DIV {UPPER_FAN_OUT}"))
        pairs = multi_branch_trees.selectExpr("tree", "0L AS left", "0L AS right")
        for nodes in reversed(levels):
            pairs = self._descend(pairs, nodes)
        return single_branch_pairs.union(pairs)

    def _descend(self, pairs: DataFrame, children: DataFrame) -> DataFrame:
        """Expand node pairs into child pairs and prune those that cannot yield a candidate."""
        a, b = (
            children.selectExpr(
                "tree", f"place DIV {UPPER_FAN_OUT} AS {side}", f"struct(*) AS {name}"
            )
            for side, name in (("left", "a"), ("right", "b"))
        )
        common_bits = "aggregate(zip_with(a.signature, b.signature, (x, y) -> bit_count(x & y)), 0, (n, m) -> n + m)"
        max_overlap = f"({common_bits} + least(a.hidden, b.hidden))"
        return (
            pairs.join(a, ["tree", "left"])
            .join(b, ["tree", "right"])
            .filter(
                "a.place <= b.place AND least(a.low, b.low) < greatest(a.high, b.high)"
            )
            .filter("a.size <= b.room AND b.size <= a.room")
            .filter(
                f"{max_overlap} * {100 + self.min_percent} >= {self.min_percent} * (a.size + b.size)"
            )
            .selectExpr("tree", "a.place AS left", "b.place AS right")
        )

    def _walk_cells(
        self, leaves: DataFrame, cells: DataFrame, best_only: bool
    ) -> DataFrame:
        """Shuffle the leaves of each cell's one or two branches into the same partition and traverse them."""
        sides_expr = f"if(left = right, map(left, {_WITH_ITSELF}), map(left, {_LEFT}, right, {_RIGHT}))"
        cell_branches = cells.selectExpr(
            "tree",
            "xxhash64(tree, left, right) AS cell",
            f"explode({sides_expr}) AS (branch, side)",
        )
        cell_branches, slicing = checkpoint_and_slice(
            cell_branches, ["tree", "branch"], ["cell"]
        )
        return (
            slicing.join(cell_branches, leaves)
            .select("cell", "side", "node", "label", "size", "room", "oddness")
            .join(self._members("hidden", "signature"), "node")
            .repartition("cell")
            .sortWithinPartitions(
                "cell",
                "side",
                *named_columns(group="nullif(label, node)"),
                "size",
                "node",
            )
            .mapInArrow(
                partial(_generate_candidates, self.min_percent, best_only),
                _CANDIDATE_SCHEMA,
            )
        )

    def _members(self, *columns: str) -> DataFrame:
        return self.profiles.filter("size(trees) > 0").select("node", *columns)


def _build_parent_level(nodes: DataFrame, place: str) -> DataFrame:
    """Aggregate nodes into their parents, grouping by tree and the parent position expression `place`."""
    signature_expr = f"array({', '.join(f'bit_or(signature[{word}])' for word in range(SIGNATURE_WORDS))})"
    aggregates = named_columns(
        size="min(size)",
        room="max(room)",
        low="min(low)",
        high="max(high)",
        hidden="max(hidden)",
        signature=signature_expr,
    )
    return materialize(
        nodes.groupBy("tree", *named_columns(place=place)).agg(*aggregates)
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one level of multiple trees. The children of node `n` are `[children[n], children[n + 1])`."""

    size: np.ndarray
    room: np.ndarray
    low: np.ndarray
    high: np.ndarray
    hidden: np.ndarray
    signature: np.ndarray
    children: np.ndarray | None = None

    def parents(self, child_offsets: np.ndarray) -> _TreeLevel:
        min_size, min_label = (
            np.minimum.reduceat(values, child_offsets)
            for values in (self.size, self.low)
        )
        max_match_size, max_label, max_collisions = (
            np.maximum.reduceat(values, child_offsets)
            for values in (self.room, self.high, self.hidden)
        )
        signature = np.bitwise_or.reduceat(self.signature, child_offsets)
        return _TreeLevel(
            min_size,
            max_match_size,
            min_label,
            max_label,
            max_collisions,
            signature,
            np.append(child_offsets, len(self.size)),
        )

    def prune(
        self, a: np.ndarray, b: np.ndarray, min_percent: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the node pairs that may contain a match across groups, with an upper bound on their overlap."""
        spans_groups = np.minimum(self.low[a], self.low[b]) < np.maximum(
            self.high[a], self.high[b]
        )
        is_eligible = (
            spans_groups
            & (self.size[a] <= self.room[b])
            & (self.size[b] <= self.room[a])
        )
        a, b = a[is_eligible], b[is_eligible]
        common_bits = np.bitwise_count(self.signature[a] & self.signature[b]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = common_bits + np.minimum(self.hidden[a], self.hidden[b])
        meets_threshold = max_overlap * (100 + min_percent) >= min_percent * (
            self.size[a] + self.size[b]
        )
        return a[meets_threshold], b[meets_threshold], max_overlap[meets_threshold]

    def child_pairs(
        self, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.divmod(np.arange(LOWER_FAN_OUT**2), LOWER_FAN_OUT)
        left = self.children[a, None] + left
        right = self.children[b, None] + right
        is_valid = (
            (left < self.children[a + 1, None])
            & (right < self.children[b + 1, None])
            & (left <= right)
        )
        return left[is_valid], right[is_valid]


def _traverse(
    leaves: pa.RecordBatch, min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Build a tree per branch for a batch of complete cells, and yield unpruned row pairs with their overlap bound."""
    cell, side, size, max_match_size, label, n_collisions = (
        leaves[name].to_numpy()
        for name in ("cell", "side", "size", "room", "label", "hidden")
    )
    signature = (
        leaves["signature"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, SIGNATURE_WORDS)
    )
    branch_starts = run_starts(cell, side)
    levels = [_TreeLevel(size, max_match_size, label, label, n_collisions, signature)]
    positions = concat_ranges(0, np.diff(branch_starts, append=len(cell)))
    while len(positions) > len(branch_starts):
        child_offsets = np.flatnonzero(positions % LOWER_FAN_OUT == 0)
        levels.append(levels[-1].parents(child_offsets))
        positions = positions[child_offsets] // LOWER_FAN_OUT

    roots = np.flatnonzero(side[branch_starts] != _RIGHT)
    stack = [(len(levels) - 1, roots, roots + (side[branch_starts[roots]] == _LEFT))]
    while stack:
        height, a, b = stack.pop()
        if len(a) > _PAIRS_PER_STEP:
            stack.append((height, a[_PAIRS_PER_STEP:], b[_PAIRS_PER_STEP:]))
        a, b, max_overlap = levels[height].prune(
            a[:_PAIRS_PER_STEP], b[:_PAIRS_PER_STEP], min_percent
        )
        if len(a) and height:
            stack.append((height - 1, *levels[height].child_pairs(a, b)))
        elif len(a):
            yield a, b, max_overlap


def _generate_candidates(
    min_percent: int, best_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs with an upper `bound` on their Jaccard similarity. `a` has the higher outlier score."""
    for leaves in rebatch_by_key(batches, "cell"):
        cell, node, size, outlier_score = (
            leaves[name].to_numpy() for name in ("cell", "node", "size", "oddness")
        )
        rank = np.argsort(np.lexsort((node, outlier_score)))
        for left, right, max_overlap in _traverse(leaves, min_percent):
            a, b = np.where(rank[left] > rank[right], (left, right), (right, left))
            bound = max_overlap / (size[a] + size[b] - max_overlap)
            if best_only:
                order = np.lexsort((rank[b], -bound, node[a]))
                best_idx = order[run_starts(node[a[order]])]
                a = a[best_idx]
                b = b[best_idx]
                bound = bound[best_idx]
            yield pa.record_batch(
                {"a": node[a], "b": node[b], "bound": bound, "cell": cell[a]}
            )

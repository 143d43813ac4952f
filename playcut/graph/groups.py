"""Resolve the labels produced by a graph algorithm into named groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.operators.joins import join_lookup
from playcut.sources.scratch import materialize


def resolve_groups(label_mappings: list[DataFrame]) -> DataFrame:
    """Return each node's final group as `(node, name, size)`, where `name` is the group's smallest node.

    Args:
        label_mappings: Materialized `(node, label)` tables, each of which further merges the previous one's labels.
            They are joined in reverse order, starting with the last and smallest.
    """
    *earlier_mappings, final_labels = label_mappings
    for mapping in reversed(earlier_mappings):
        joined = join_lookup(
            mapping,
            final_labels.toDF("label", "final_label"),
            ["label"],
            ["node"],
            "left",
        )
        final_labels = joined.selectExpr(
            "node", "coalesce(final_label, label) AS label"
        )
    assignments = materialize(final_labels) if earlier_mappings else final_labels
    groups = assignments.groupBy("label").agg(
        *named_columns(name="min(node)", size="count(*)")
    )
    return join_lookup(assignments, groups, ["label"], ["node"]).select(
        "node", "name", "size"
    )

"""Materialized directed edges (links) used for message passing in the graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.operators.joins import SizedTable
from playcut.operators.slicing import plan_slices
from playcut.sources.scratch import materialize


class Links:
    """Directed links `(node, neighbour, ...)`, materialized once, with high-degree nodes sliced to mitigate skew.

    Attributes:
        rows: The DataFrame of links.
        count: The number of links.
    """

    def __init__(self, directed_edges: DataFrame) -> None:
        materialized = materialize(directed_edges)
        # Apply the null filters that joins would infer, so chained steps have identical scans and reuse one exchange.
        self.rows = materialized.filter("node IS NOT NULL AND neighbour IS NOT NULL")
        self.count = materialized.count()
        self._slicing = plan_slices(materialized, ["node"], ["neighbour"], self.count)

    @classmethod
    def both_ways(cls, edges: DataFrame) -> Links:
        """Create links in both directions from undirected edges `(a, b, ...)`."""
        return cls(
            edges.selectExpr(
                "stack(2, a, b, b, a) AS (node, neighbour)",
                *edges.drop("a", "b").columns,
            )
        )

    def carrying(self, node_attrs: DataFrame | SizedTable) -> DataFrame:
        """Inner join the links with `node_attrs` on `node`.

        If `node_attrs` is a `SizedTable` small enough to broadcast, the links are not shuffled.
        """
        return self.attach(self.rows, node_attrs)

    def attach(self, df: DataFrame, node_attrs: DataFrame | SizedTable) -> DataFrame:
        """Apply the `carrying` join to another `(node, neighbour, ...)` DataFrame with the same skewed keys."""
        if isinstance(node_attrs, SizedTable):
            return (
                df.join(node_attrs.join_side(), "node")
                if node_attrs.is_small
                else self.attach(df, node_attrs.rows)
            )
        # Without the merge hint, Spark would broadcast either side once its files are small, collecting a table every step.
        return self._slicing.join(self._slicing.assign(df).hint("merge"), node_attrs)

    def between(self, labels: DataFrame) -> DataFrame:
        """Replace both endpoints of each link in an undirected graph with their labels from `(node, label)`."""
        attr_columns = self.rows.drop("node", "neighbour").columns
        reversed_links = self.carrying(labels).selectExpr(
            "neighbour AS node", "node AS neighbour", "label AS far_end", *attr_columns
        )
        return self.attach(reversed_links, labels).selectExpr(
            "label AS node", "far_end AS neighbour", *attr_columns
        )

"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008).

Unlike label propagation, modularity discounts the edges of high-degree nodes, so one hub
does not pull the whole graph into a single community.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.graph.groups import resolve_groups
from playcut.graph.links import Links
from playcut.operators.scan import sequence_aggregate, scan
from playcut.operators.slicing import plan_slices
from playcut.sources.scratch import checkpoint_with_totals, materialize

# Modularity differences below this threshold are floating-point noise from summation order.
_EPSILON = 1e-12

log = logging.getLogger(__name__)


class _CommunityGraph:
    """A graph with one node per current community, where intra-community edges become self-loops."""

    def __init__(self, links: Links) -> None:
        self.links = links
        agg_exprs = named_columns(
            strength="sum(weight)", inside="sum(if(node = neighbour, weight, 0))"
        )
        self.nodes, totals = checkpoint_with_totals(
            links.rows.groupBy("node").agg(*agg_exprs),
            n_nodes="count(*)",
            weight="sum(strength)",
            modularity="sum(inside) / sum(strength) - sum(strength * strength) / pow(sum(strength), 2)",
        )
        self.n_nodes, self.weight, self.modularity = totals

    def regroup(self) -> tuple[DataFrame | None, _CommunityGraph]:
        """Run the local moving phase, starting from singleton communities, until modularity stops improving.

        Returns the best `(node, label)` assignment and its contracted graph, or `(None, self)` if nothing improves.
        """
        assignments = self.nodes.selectExpr("node", "strength", "node AS label")
        best_labels, best_graph = None, self
        for sweep in count(step=2):
            assignments = materialize(
                self._move(materialize(self._move(assignments, sweep)), sweep + 1)
            )
            contracted_graph = self.collapse(assignments.select("node", "label"))
            if contracted_graph.modularity <= best_graph.modularity + _EPSILON:
                break
            best_labels = assignments.select("node", "label")
            best_graph = contracted_graph
        return best_labels, best_graph

    def collapse(self, labels: DataFrame) -> _CommunityGraph:
        """Build the next-level graph by contracting all nodes with the same label into one."""
        return _CommunityGraph(
            Links(
                self.links.between(labels)
                .groupBy("node", "neighbour")
                .agg(*named_columns(weight="sum(weight)"))
            )
        )

    def _move(self, assignments: DataFrame, sweep: int) -> DataFrame:
        """Move each node to the neighbouring community with the highest modularity gain.

        Simultaneous moves could swap two nodes indefinitely, so each sweep orders the communities by hash and
        only allows moves in one direction. The next sweep allows the opposite direction.
        """
        slicing = plan_slices(assignments, ["label"], ["node"], self.n_nodes)
        community_volumes = scan(
            assignments, slicing, volume=sequence_aggregate("sum", "strength")
        ).select("node", "label", "volume")
        labelled_links = self.links.carrying(community_volumes).filter(
            "node != neighbour"
        )
        # Candidates are (node, community) pairs. A node's current community is included even with no edge to it.
        candidates = (
            labelled_links.selectExpr(
                "stack(2, neighbour, weight, node, 0D) AS (node, weight)",
                "label",
                "volume",
            )
            .groupBy("node", *named_columns(neighbour="label"))
            .agg(*named_columns(tie="sum(weight)", volume="max(volume)"))
        )
        direction = "<" if sweep % 2 else ">"
        is_allowed = f"xxhash64(neighbour, {sweep // 2}) {direction} xxhash64(label, {sweep // 2})"
        gain = f"tie - strength * (volume - if(neighbour = label, strength, 0)) / {self.weight!r}D"
        moves = self.links.attach(candidates, assignments).filter(
            f"neighbour = label OR {is_allowed}"
        )
        best_community = f"max(struct({gain}, neighbour = label, neighbour)).neighbour"
        moves_by_node = moves.unionByName(
            assignments, allowMissingColumns=True
        ).groupBy("node", "strength", "label")
        return moves_by_node.agg(*named_columns(choice=best_community)).selectExpr(
            "node", "strength", "coalesce(choice, label) AS label"
        )


def find_communities(edges: DataFrame) -> DataFrame:
    """Return each node's community as `(node, name, size)`, given edges `(a, b, weight)`.

    Nodes move between communities until modularity stops improving, then each community is contracted into a
    single node. This repeats until a level yields no improvement. Each community is named after its smallest node.
    """
    graph = _CommunityGraph(
        Links.both_ways(edges.selectExpr("a", "b", "double(weight) AS weight"))
    )
    label_mappings = [graph.nodes.selectExpr("node", "node AS label")]
    while graph.n_nodes > 1:
        labels, graph = graph.regroup()
        if labels is None:
            break
        log.info("%d communities have modularity %.4f", graph.n_nodes, graph.modularity)
        label_mappings.append(labels)
    return resolve_groups(label_mappings[1:] or label_mappings)

"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.graph.groups import resolve_groups
from playcut.graph.links import Links
from playcut.sources.scratch import materialize

# Search radius for a node's representative. These hops run as one job and reuse one exchange of the links.
MAX_MERGE_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's component as `(node, name, size)`, where `name` is the component's smallest node.

    Each round hashes the nodes with a new seed and merges each into the nearby node with the lowest hash. The graph
    shrinks by a constant factor on average, so even a long chain needs only O(log n) contractions.
    """
    links = Links.both_ways(edges.select("a", "b"))
    label_mappings: list[DataFrame] = []
    while not label_mappings or links.count:
        label_mappings.append(
            materialize(_select_representatives(links, draw=len(label_mappings)))
        )
        links = Links(
            links.between(label_mappings[-1]).filter("node != neighbour").distinct()
        )
    return resolve_groups(label_mappings)


def _select_representatives(links: Links, draw: int) -> DataFrame:
    """Return `(node, label)`, where `label` is the node within `MAX_MERGE_HOPS` with the lowest hash, seeded by `draw`."""
    labelled_links = links.rows.selectExpr("*", "node AS label")
    for _ in range(MAX_MERGE_HOPS):
        labels_by_node = labelled_links.selectExpr(
            "explode(array(node, neighbour)) AS node", "label"
        ).groupBy("node")
        representatives = labels_by_node.agg(
            *named_columns(label=f"min(struct(xxhash64(label, {draw}), label)).label")
        )
        labelled_links = links.carrying(representatives)
    return representatives

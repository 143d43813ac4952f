"""Graph algorithms for the teammate and trade graphs, implemented as iterative joins and aggregations.

Iterations are written to the shared checkpoint directory to truncate lineage and limit recomputation after
executor loss. The links of high-degree nodes are split across tasks, messages are aggregated before the shuffle,
and adjacency lists are never collected. Undirected graphs are passed as `(a, b)` with one row per edge.
"""

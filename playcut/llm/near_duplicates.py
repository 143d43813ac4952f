"""Exact Jaccard similarity join on word shingles, with near duplicates clustered by connected components.

Identical texts collapse into one node. `shingle_sets` profiles the nodes, `signature_trees` generates candidate pairs,
and each candidate is verified on its full shingle sets. Bucket sizes and neighbor counts are not capped. Shingles are
compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.graph.components import connected_components
from playcut.llm.batches import rebatch_by_key
from playcut.llm.documents import ROW_KEY, with_findings
from playcut.llm.shingle_sets import DIGEST_EXPR, profile_sets
from playcut.llm.signature_trees import SETS_PER_BRANCH, SignatureForest
from playcut.operators.joins import join_lookup
from playcut.operators.slicing import plan_slices
from playcut.sources.scratch import materialize

SHINGLE_WIDTH = 5
MIN_PERCENT = 80

_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
# Sort documents by id with nulls last, breaking ties by text digest.
_PRECEDENCE = "struct(doc_id IS NULL AS lacks_id, doc_id, digest)"


class JaccardJoin:
    """Self-join `(doc_id, text)` documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A shingle is `width` consecutive words, or all words of a shorter text. Words are split on ASCII whitespace and
    compared ignoring ASCII case. The threshold is inclusive. Null text and text without words have an empty shingle set
    and never match. Duplicate rows are treated like any other exact duplicates. Null ids sort last, so a component id
    is null only if all of its members' ids are null. Texts are never truncated, other columns are ignored, and empty
    input produces no rows.

    Attributes:
        forest: The signature trees built over the distinct texts.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WIDTH,
        min_percent: int = MIN_PERCENT,
        branch_sets: int = SETS_PER_BRANCH,
    ) -> None:
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "a join needs shingles of at least one word and a percentage from 1 to 100"
            )
        self._docs, self._min_percent = docs, min_percent
        metadata_columns = named_columns(
            row_key=ROW_KEY,
            digest=DIGEST_EXPR,
            n_bytes="coalesce(octet_length(text), 0) + 64L",
        )
        self._rows = materialize(docs.select("doc_id", *metadata_columns))
        distinct_texts = self._rows.groupBy("digest", "n_bytes").agg(
            *named_columns(doc_id="min(doc_id)", n_copies="count(*)")
        )
        self._nodes = materialize(
            distinct_texts.selectExpr("*", "monotonically_increasing_id() AS node")
        )
        self._profiles = materialize(
            profile_sets(docs, self._nodes, width, min_percent)
        )
        self.forest = SignatureForest(self._profiles, min_percent, branch_sets)

    def copies(self) -> DataFrame:
        """Return each row's `doc_id` and its `representative`, the smallest id with identical text."""
        representatives = self._nodes.selectExpr("digest", "doc_id AS representative")
        return self._per_row(representatives).select("doc_id", "representative")

    def links(self) -> DataFrame:
        """Return `(doc_id, other_id, similarity)` once per matching pair of representatives, smaller id first.

        The number of pairs is quadratic in cluster size; `components` avoids enumerating them.
        """
        a_nodes, b_nodes = (
            self._nodes.selectExpr(f"node AS {side}", f"{_PRECEDENCE} AS {side}_doc")
            for side in "ab"
        )
        doc_pairs = self._links.join(a_nodes, "a").join(b_nodes, "b")
        id_columns = named_columns(
            doc_id="least(a_doc, b_doc).doc_id",
            other_id="greatest(a_doc, b_doc).doc_id",
        )
        return doc_pairs.select(*id_columns, "similarity")

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows it matches, including exact duplicates.

        Exact duplicates are only counted, but all matching pairs of distinct texts are enumerated, as in `links`.
        """
        directed_edges = self._links.selectExpr(
            "stack(2, a, b, b, a) AS (node, partner)"
        )
        duplicate_counts = self._nodes.filter("n_copies > 1").selectExpr(
            "node AS partner", "n_copies"
        )
        neighbors = join_lookup(
            directed_edges, duplicate_counts, ["partner"], ["node"], "left"
        )
        neighbor_counts = neighbors.groupBy("node").agg(
            *named_columns(n_near="sum(coalesce(n_copies, 1))")
        )
        n_links = named_columns(
            n_links="if(size = 0, 0, n_copies - 1 + coalesce(n_near, 0))"
        )
        per_text = (
            self._texts()
            .join(neighbor_counts, "node", "left")
            .select("digest", *n_links)
        )
        return self._per_row(per_text).select("doc_id", "n_links")

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
        return self._per_row(self._heads).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(size = 0, doc_id, head.doc_id) AS component_id",
        )

    def deduplicated(self) -> DataFrame:
        """Keep one row with the smallest id per component, preserving all columns. Rows without words are all kept."""
        duplicate_flags = materialize(
            self._per_row(self._heads.filter("size > 0"))
            .groupBy("row_key", *named_columns(is_head=f"{_PRECEDENCE} <=> head"))
            .count()
            .filter("NOT is_head OR count > 1")
        )
        annotated, flag_column = with_findings(
            self._docs, duplicate_flags, "struct(is_head, row_key)"
        )
        unique_docs = annotated.filter(f"{flag_column} IS NULL")
        if not duplicate_flags.filter("is_head").isEmpty():
            unique_docs = unique_docs.union(
                annotated.filter(f"{flag_column}.is_head").dropDuplicates([flag_column])
            )
        return unique_docs.drop(flag_column)

    @cached_property
    def _links(self) -> DataFrame:
        return self._compared(self.forest.all_candidates())

    @cached_property
    def _heads(self) -> DataFrame:
        """Return `(digest, size, head)` per distinct text, where `head` is its component's canonical document."""
        texts = self._texts().join(self._groups(), "node", "left")
        members = materialize(
            texts.selectExpr(
                "doc_id", "digest", "size", "coalesce(label, node) AS label"
            )
        )
        canonical_docs = materialize(
            members.groupBy("label").agg(*named_columns(head=f"min({_PRECEDENCE})"))
        )
        return (
            plan_slices(members, ["label"], ["digest"])
            .join(members, canonical_docs)
            .select("digest", "size", "head")
        )

    def _groups(self) -> DataFrame:
        """Return `(node, label)` component assignments for nodes with at least one edge.

        One strong edge per node is enough to connect most clusters. The full traversal then skips pairs within those
        clusters, which account for nearly all pairs, and finds all remaining edges between clusters.
        """
        initial_edges = self._compared(self.forest.best_candidates())
        components = _label_components(initial_edges)
        remaining_edges = self._compared(self.forest.all_candidates(components))
        return (
            components
            if remaining_edges.isEmpty()
            else _label_components(initial_edges.union(remaining_edges))
        )

    def _compared(self, candidates: DataFrame) -> DataFrame:
        """Return the matches among `(a, b, cell)` candidates, shuffling each set once per cell instead of per pair."""
        endpoints = candidates.selectExpr(
            "cell", "stack(2, a, b, b, NULL) AS (node, partner)"
        )
        adjacency = materialize(
            endpoints.groupBy("cell", "node").agg(
                *named_columns(partners="collect_list(partner)")
            )
        )
        shingle_sets = self._profiles.filter("shingles IS NOT NULL").select(
            "node", "shingles"
        )
        cells = (
            adjacency.join(shingle_sets, "node")
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        compare = partial(_compare_shingle_sets, self._min_percent)
        return materialize(
            cells.mapInArrow(compare, "a bigint, b bigint, similarity double")
        )

    def _texts(self) -> DataFrame:
        return self._nodes.join(self._profiles.select("node", "size"), "node")

    def _per_row(self, per_text: DataFrame) -> DataFrame:
        return plan_slices(self._rows, ["digest"], ["row_key"]).join(
            self._rows, per_text
        )


def _label_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges).selectExpr("node", "name AS label"))


def _compare_shingle_sets(
    min_percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        nodes, edges = batch["node"].to_pylist(), []
        shingles = dict(
            zip(
                nodes,
                (
                    np.frombuffer(value.as_buffer(), np.uint64)
                    for value in batch["shingles"]
                ),
                strict=True,
            )
        )
        for a, candidates in zip(nodes, batch["partners"].to_pylist(), strict=True):
            for b in candidates:
                intersection_size = int(
                    np.count_nonzero(
                        shingles[a].take(
                            shingles[a].searchsorted(shingles[b]), mode="clip"
                        )
                        == shingles[b]
                    )
                )
                union_size = len(shingles[a]) + len(shingles[b]) - intersection_size
                if 100 * intersection_size >= min_percent * union_size:
                    edges.append(
                        {"a": a, "b": b, "similarity": intersection_size / union_size}
                    )
        yield pa.RecordBatch.from_pylist(edges, _LINK_SCHEMA)

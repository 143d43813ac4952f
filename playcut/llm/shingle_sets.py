"""Shingle sets of a corpus, with the per-set metadata needed to build signature trees.

Prefix filtering orders all shingles globally from rare to common. Two similar sets share a shingle in roughly the
first fifth of each, so a set is only added to the trees of those shingles, skipping any that occur in no other text.
Shingles are ordered by weight: document frequency times a large unit, plus a smaller hash of the containing texts.
Shingles that occur in the same texts have the same weight and share a tree, so hundreds of shingles unique to one
pair of near duplicates produce a single tree.

Texts are hash-partitioned into blocks. Shingle counts are pre-aggregated per block to limit skew: even a passage found
in a third of the corpus reaches the aggregating task only once per block. Weights are sent back only for shingles that
occur in multiple texts. Exact duplicates of a text that would exceed one block are removed before partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    to_struct_array,
)
from playcut.llm.documents import SPACED_WORD
from playcut.llm.word_hashes import TokenizedTexts, mix64
from playcut.operators.joins import join_lookup, checkpoint_and_measure

DIGEST_EXPR = "substring(unhex(sha2(coalesce(text, ''), 256)), 1, 16)"
BLOCK_BYTES = 2**22
SIGNATURE_WORDS = 64

_UNIT_WEIGHT = 2**29
_SHINGLE_COUNTS_SCHEMA = "block bigint, bucket bigint, keys array<int>, n_holders array<int>, holder_hashes array<smallint>"
_SHINGLE_WEIGHTS_SCHEMA = (
    "block bigint, bucket bigint, keys array<int>, weights array<bigint>"
)
_PROFILE_SCHEMA = """node bigint, size bigint, oddness double, hidden bigint, signature array<bigint>,
    trees array<struct<tree: bigint, room: bigint>>, shingles binary"""


def profile_sets(
    docs: DataFrame, nodes: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Profile the shingle set of each text of `docs` listed in `nodes` `(node, doc_id, digest, n_copies, n_bytes)`.

    Returns:
        `node` and the `size` of its set. The other columns are empty or undefined when `trees` is empty.
        For each tree, `room` is the maximum size of a matching set, assuming the two share no rarer shingle.
        `signature` is a bitmap of the shingles shared with other texts, and `hidden` counts its bit collisions.
        `oddness` is an outlier score, lowest for the most typical text in a group. `shingles` holds the set's
        sorted 64-bit hashes.
    """
    texts, n_bytes = _deduplicate_hot_texts(docs, nodes)
    n_blocks = max(
        math.ceil(n_bytes / BLOCK_BYTES),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Match texts to nodes within each block so that both passes reuse a single shuffle of the texts.
    blocks = (
        texts.unionByName(
            nodes.select("doc_id", "digest", "node"), allowMissingColumns=True
        )
        .selectExpr(
            f"pmod(xxhash64(doc_id, digest), {n_blocks}) AS block",
            "digest",
            "node",
            "text",
        )
        .repartition("block")
        .groupBy("block")
    )
    partial_counts_df = blocks.applyInArrow(
        lambda rows: _report(rows, width, n_blocks), _SHINGLE_COUNTS_SCHEMA
    )
    weights_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _aggregate_shingle_weights, _SHINGLE_WEIGHTS_SCHEMA
    )
    cogrouped = blocks.cogroup(weights_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, weight_table: _profile_block(
            _ShingleBlock(rows, width, n_blocks), weight_table, min_percent
        ),
        _PROFILE_SCHEMA,
    )


def _deduplicate_hot_texts(docs: DataFrame, nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return `(doc_id, digest, text)` with hot texts deduplicated to their lowest `doc_id`, and the remaining bytes."""
    texts = docs.selectExpr(
        "doc_id", f"{DIGEST_EXPR} AS digest", "coalesce(text, '') AS text"
    )
    is_hot = f"(n_copies - 1) * n_bytes > {BLOCK_BYTES}"
    remaining_bytes_expr = f"coalesce(sum(if({is_hot}, 1, n_copies) * n_bytes), 0)"
    n_hot_texts, n_bytes = nodes.selectExpr(
        f"count_if({is_hot})", remaining_bytes_expr
    ).first()
    if n_hot_texts:
        hot_digests = checkpoint_and_measure(nodes.filter(is_hot).select("digest"))
        hot_df, cold_df = (
            join_lookup(texts, hot_digests, ["digest"], ["doc_id"], how)
            for how in ("left_semi", "left_anti")
        )
        texts = cold_df.unionByName(
            hot_df.groupBy("digest", "text").agg(*named_columns(doc_id="min(doc_id)"))
        )
    return texts, n_bytes


class _ShingleBlock:
    """One block's sorted distinct `shingles`, with set membership stored as sorted `(text_no, shingle_no)` pairs."""

    def __init__(self, rows: pa.Table, width: int, n_buckets: int) -> None:
        node_rows = rows.filter(rows["node"].is_valid())
        text_rows = rows.filter(rows["node"].is_null())
        words = TokenizedTexts(
            text_rows["text"].take(
                pc.index_in(node_rows["digest"], text_rows["digest"])
            ),
            SPACED_WORD,
        )
        self.nodes = node_rows["node"].to_numpy()

        starts, n_shingles = words.runs(width)
        text_indices = [parent_indices(n_shingles)]
        hashes = [words.run_hashes(width)[starts]]
        for length in range(1, width):
            text_indices.append(np.flatnonzero(words.counts == length))
            hashes.append(words.run_hashes(length, words.firsts[text_indices[-1]]))
        self.shingles, shingle_idx = np.unique(
            np.concatenate(hashes), return_inverse=True
        )
        pairs = np.sort(np.concatenate(text_indices) << 32 | shingle_idx)
        pairs = pairs[run_starts(pairs)]
        self.text_no = pairs >> 32
        self.shingle_no = pairs & (2**32 - 1)
        # Shingles that collide on bucket and key are counted together, which can only overestimate their frequency.
        self.buckets = ((self.shingles >> 32) * n_buckets >> 32).view(np.int64)
        self.keys = self.shingles.astype(np.uint32).view(np.int32)


def _report(rows: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Return a block's shingles by bucket, with their local document frequency and a hash of the containing nodes."""
    block = _ShingleBlock(rows, width, n_buckets)
    node_hash_sums = np.zeros(len(block.shingles), np.int16)
    np.add.at(
        node_hash_sums,
        block.shingle_no,
        mix64(block.nodes.view(np.uint64)).astype(np.int16)[block.text_no],
    )
    blocks = np.broadcast_to(rows["block"][0].as_py(), block.buckets.shape)
    doc_freqs = np.bincount(block.shingle_no).astype(np.int32)
    return _pack_by_bucket(
        blocks,
        block.buckets,
        keys=block.keys,
        n_holders=doc_freqs,
        holder_hashes=node_hash_sums,
    )


def _aggregate_shingle_weights(reports: pa.Table) -> pa.Table:
    """Aggregate one bucket's partial counts into global weights, and return those of shared shingles per block."""
    blocks = _repeat_per_key(reports, "block")
    buckets = _repeat_per_key(reports, "bucket")
    keys, doc_freqs, node_hash_sums = (
        pc.list_flatten(column).to_numpy() for column in reports.columns[2:]
    )
    membership_hashes = mix64(((blocks << 16) + node_hash_sums).view(np.uint64)) % (
        _UNIT_WEIGHT // 2
    )
    distinct_keys, key_idx = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct_keys), np.uint64)
    np.add.at(
        totals, key_idx, doc_freqs.astype(np.uint64) * _UNIT_WEIGHT + membership_hashes
    )
    shared_idx = np.flatnonzero(totals[key_idx] >= 2 * _UNIT_WEIGHT)
    return _pack_by_bucket(
        blocks[shared_idx],
        buckets[shared_idx],
        keys=keys[shared_idx],
        weights=totals[key_idx[shared_idx]].view(np.int64),
    )


def _profile_block(
    block: _ShingleBlock, weight_table: pa.Table, min_percent: int
) -> pa.Table:
    n_texts = len(block.nodes)
    sizes = np.bincount(block.text_no, minlength=n_texts)
    text_idx, shingles, weights = _sort_shared_shingles(block, weight_table)
    n_shared = np.bincount(text_idx, minlength=n_texts)

    starts = run_starts(text_idx, weights)
    max_overlap = sizes_to_offsets(n_shared)[text_idx[starts] + 1] - starts
    in_prefix = 100 * max_overlap >= min_percent * sizes[text_idx[starts]]
    starts = starts[in_prefix]
    max_overlap = max_overlap[in_prefix]
    max_match_size = (
        max_overlap * (100 + min_percent) // min_percent - sizes[text_idx[starts]]
    )
    n_trees = np.bincount(text_idx[starts], minlength=n_texts)

    members = np.flatnonzero(n_trees)
    n_collisions = n_shared.copy()
    in_tree = n_trees[text_idx] > 0
    signatures = _compute_signatures(
        np.searchsorted(members, text_idx[in_tree]), shingles[in_tree], len(members)
    )
    n_collisions[members] -= np.bitwise_count(signatures).sum(axis=1, dtype=np.int64)
    offsets = sizes_to_offsets(sizes)
    serialized_sets = [None] * n_texts
    for i in members:
        serialized_sets[i] = block.shingles[
            block.shingle_no[offsets[i] : offsets[i + 1]]
        ].tobytes()
    log_freq_sums = np.bincount(
        text_idx, np.log(weights.view(np.uint64) / _UNIT_WEIGHT), n_texts
    )
    return pa.table(
        {
            "node": block.nodes,
            "size": sizes,
            "oddness": -log_freq_sums / np.maximum(sizes, 1),
            "hidden": n_collisions,
            "signature": to_list_array(
                (n_trees > 0) * SIGNATURE_WORDS, signatures.ravel().view(np.int64)
            ),
            "trees": to_list_array(
                n_trees, to_struct_array(tree=weights[starts], room=max_match_size)
            ),
            "shingles": pa.array(serialized_sets, pa.binary()),
        }
    )


def _sort_shared_shingles(
    block: _ShingleBlock, weight_table: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, hashes and weights for shingles found in multiple texts, sorted by text and then weight."""
    lookup_keys = (_repeat_per_key(weight_table, "bucket") << 32) + pc.list_flatten(
        weight_table["keys"]
    ).to_numpy()
    weight_idx = pc.index_in(
        pa.array((block.buckets << 32) + block.keys), pa.array(lookup_keys)
    )
    weights = (
        pc.list_flatten(weight_table["weights"])
        .take(weight_idx)
        .fill_null(0)
        .to_numpy()[block.shingle_no]
    )
    shared_idx = np.flatnonzero(weights)
    shared_idx = shared_idx[
        np.lexsort((weights[shared_idx].view(np.uint64), block.text_no[shared_idx]))
    ]
    return (
        block.text_no[shared_idx],
        block.shingles[block.shingle_no[shared_idx]],
        weights[shared_idx],
    )


def _compute_signatures(
    set_idx: np.ndarray, shingles: np.ndarray, n_sets: int
) -> np.ndarray:
    signatures = np.zeros((n_sets, SIGNATURE_WORDS), np.uint64)
    np.bitwise_or.at(
        signatures,
        (set_idx, (shingles >> 6) % SIGNATURE_WORDS),
        np.uint64(1) << (shingles & 63),
    )
    return signatures


def _pack_by_bucket(
    blocks: np.ndarray, buckets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group consecutive shingles with the same block and bucket into one row, collecting other columns into lists."""
    starts = run_starts(blocks, buckets)
    list_columns = {
        name: to_list_array(np.diff(starts, append=len(blocks)), values)
        for name, values in columns.items()
    }
    return pa.table(
        {"block": blocks[starts], "bucket": buckets[starts], **list_columns}
    )


def _repeat_per_key(packed: pa.Table, column: str) -> np.ndarray:
    return np.repeat(
        packed[column].to_numpy(), pc.list_value_length(packed["keys"]).to_numpy()
    )

"""Exact similarity search for near-duplicate segments across roles, without an all-pairs comparison.

Similarity is the Jaccard index of two segments' code trigram sets. The search space is pruned in five ways:

1. Deduplication: a role's segments with the same trigram set are searched once, as a single variant.
2. Prefix and positional filtering: two similar sets must share one of their rarest trigrams, early enough
   to still reach the required overlap (Xiao et al., 2008). Variants are compared only within the buckets of
   those trigrams, so a routine common to all players generates no candidates.
3. Early termination: a variant needs only one match. It is compared with a small sample of each of its
   buckets, then with progressively larger ones, until it matches. A bucket with a million runs of one script
   therefore takes only a few comparisons per variant, while the search remains exhaustive.
4. Bucket refinement: the code vocabulary is limited, so buckets grow with the number of segments. Before an
   unmatched variant is compared with all members, the bucket is repeatedly split on the next shared trigram,
   as long as each split at least halves its pair count.
5. Bitmap filtering: each variant has a small bitmap of its trigrams. Pairs whose bitmaps differ too much are
   dropped within the join, so few false positives reach full verification.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from playcut.functions.sequences import ngrams
from playcut.functions.sql import evaluate_once, named_columns
from playcut.functions.text import fingerprint
from playcut.operators.joins import join_lookup, checkpoint_and_measure
from playcut.operators.slicing import SlicePlan, checkpoint_and_slice
from playcut.sources.scratch import checkpoint, materialize

# Initial sample size per bucket, and the factor by which it grows each round.
INITIAL_CANDIDATES = 4
CANDIDATE_GROWTH_FACTOR = 64
# A bucket split is attempted only if it produces at most this many rows per pair it could eliminate.
ROWS_PER_PAIR = 8
BITMAP_WORDS = 4

_BUCKET_KEYS = ["bucket"]
# A variant's bucket membership. `room` is its maximum possible trigram overlap and `needed` the minimum required.
# `rest` holds its next rarest trigrams, one of which any match in this bucket must also contain.
_MEMBER_COLUMNS = [
    "bucket",
    "id",
    "role",
    "size",
    "bits",
    "room",
    "needed",
    "rest",
    "is_seeking",
]
_N_CHOICES = "int(room - needed + 1)"
_N_PAIRS = "count_if(is_seeking) * (count(*) - 1D)"


def find_similar(
    sequences: DataFrame, threshold: float = 0.7, min_trigrams: int = 5
) -> DataFrame:
    """Return one `(segment_id, match_id, similarity)` row per segment that has a match of the same kind and mark."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    trigrams = evaluate_once(f"sort_array(array_distinct({ngrams('codes', 3)}))")
    segments = checkpoint(
        sequences.selectExpr(
            "segment_id", "kind", "mark", "role", f"{trigrams} AS trigrams"
        )
        .filter(f"size(trigrams) >= {min_trigrams:d}")
        .selectExpr(
            "*", f"{fingerprint('kind', 'mark', 'role', 'trigrams')} AS content"
        )
    )
    by_content = segments.groupBy("content", "kind", "mark", "role", "trigrams")
    variants = materialize(by_content.agg(*named_columns(id="min(segment_id)")))
    matched = join_lookup(
        segments,
        _find_variant_matches(variants, threshold, min_trigrams),
        ["content"],
        ["segment_id"],
    )
    return matched.select("segment_id", "match_id", "similarity")


def _find_variant_matches(
    variants: DataFrame, threshold: float, min_trigrams: int
) -> DataFrame:
    """Return `(id, content, match_id, similarity)` for each variant that has a match."""
    ratio = Fraction(str(threshold)).limit_denominator()
    min_overlap = math.ceil(ratio * max(min_trigrams, 1))
    members, slicing = _with_sampling_keys(
        _split_buckets(_build_initial_buckets(variants, ratio, min_overlap)), ratio
    )
    candidates = _generate_candidate_pairs(
        members, members.filter(f"lot < {INITIAL_CANDIDATES}"), slicing, ratio
    )
    match_dfs = [materialize(_best_matches(candidates, variants, threshold))]

    remaining = members.filter(f"n_holders > {INITIAL_CANDIDATES}").join(
        match_dfs[0], "id", "left"
    )
    remaining = remaining.selectExpr(
        "* EXCEPT (is_seeking)", "match_id IS NULL AS is_seeking"
    )
    members, slicing = _with_sampling_keys(
        _refine_buckets(remaining, min_overlap - 1), ratio
    )
    unmatched = members.filter("is_seeking")
    sample_start = 0
    sample_end = INITIAL_CANDIDATES
    while not unmatched.isEmpty():
        candidates = _generate_candidate_pairs(
            unmatched,
            members.filter(f"lot >= {sample_start} AND lot < {sample_end}"),
            slicing,
            ratio,
        )
        match_dfs.append(materialize(_best_matches(candidates, variants, threshold)))
        unmatched = checkpoint(
            unmatched.filter(f"n_holders > {sample_end}").join(
                match_dfs[-1], "id", "left_anti"
            )
        )
        sample_start = sample_end
        sample_end = sample_end * CANDIDATE_GROWTH_FACTOR
    return reduce(DataFrame.union, match_dfs)


def _build_initial_buckets(
    variants: DataFrame, ratio: Fraction, max_splits: int
) -> DataFrame:
    """Bucket variants by kind and mark, keeping enough of their rarest trigrams for `max_splits` splits."""
    variant_trigrams = variants.selectExpr(
        "id", "role", "xxhash64(kind, mark) AS bucket", "explode(trigrams) AS trigram"
    )
    doc_freqs = variant_trigrams.groupBy("bucket", "trigram").agg(
        *named_columns(n_holders="count(*)")
    )
    sorted_trigrams = "sort_array(collect_list(struct(n_holders, xxhash64(trigram) AS trigram))).trigram"
    bit = "shiftleft(1L, int(xxhash64(trigram) & 63))"
    words = (
        f"bit_or(if(pmod(hash(trigram), {BITMAP_WORDS}) = {word}, {bit}, 0))"
        for word in range(BITMAP_WORDS)
    )
    min_overlap = (
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )
    return (
        join_lookup(variant_trigrams, doc_freqs, ["bucket", "trigram"], ["id"])
        .groupBy("bucket", "id", "role")
        .agg(
            *named_columns(
                size="count(*)",
                trigrams=sorted_trigrams,
                bits=f"array({', '.join(words)})",
            )
        )
        .selectExpr(
            "*", "size AS room", f"{min_overlap} AS needed", "true AS is_seeking"
        )
        .selectExpr(
            "* EXCEPT (trigrams)",
            f"slice(trigrams, 1, {_N_CHOICES} + {max_splits - 1}) AS rest",
        )
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each member to one sub-bucket per trigram that could be the next rarest it shares with a match."""
    exploded = members.selectExpr(
        "*", f"posexplode(slice(rest, 1, {_N_CHOICES})) AS (n_skipped, trigram)"
    )
    return exploded.selectExpr(
        "* EXCEPT (bucket, room, rest, n_skipped, trigram)",
        "xxhash64(bucket, trigram) AS bucket",
        "room - n_skipped AS room",
        "slice(rest, n_skipped + 2, size(rest)) AS rest",
    )


def _refine_buckets(members: DataFrame, max_splits: int) -> DataFrame:
    """Split buckets with unmatched members up to `max_splits` times, while each split at least halves the pairs."""
    unsplit_dfs = []
    for _ in range(max_splits):
        members = checkpoint(members.select(*_MEMBER_COLUMNS))
        bucket_stats = members.groupBy("bucket").agg(
            *named_columns(n_pairs=_N_PAIRS, n_rows=f"sum({_N_CHOICES})")
        )
        active = join_lookup(
            members, bucket_stats.filter("n_pairs > 0"), _BUCKET_KEYS, ["id"]
        ).selectExpr("*", "bucket AS parent")
        children = _split_buckets(active.filter(f"n_rows <= {ROWS_PER_PAIR} * n_pairs"))
        child_stats = children.groupBy("parent", "n_pairs", "bucket").agg(
            *named_columns(n_left=_N_PAIRS)
        )
        parent_stats = child_stats.groupBy("parent", "n_pairs").agg(
            *named_columns(n_left="sum(n_left)")
        )
        parents_to_split = checkpoint_and_measure(
            parent_stats.filter("2 * n_left <= n_pairs").select("parent")
        )
        unsplit_dfs.append(
            join_lookup(active, parents_to_split, ["parent"], ["id"], "left_anti")
        )
        members = join_lookup(
            children, parents_to_split, ["parent"], ["id"], "left_semi"
        )
    return reduce(
        DataFrame.union, (df.select(*_MEMBER_COLUMNS) for df in [*unsplit_dfs, members])
    )


def _with_sampling_keys(
    members: DataFrame, ratio: Fraction
) -> tuple[DataFrame, SlicePlan]:
    """Drop single-member buckets, add `largest` and the sampling key `lot`, then checkpoint and slice.

    `largest` is the maximum trigram count of a match in this bucket. `lot` is a pseudo-random number below
    `n_holders`, so `lot < k` samples about k members per bucket.
    """
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(*named_columns(n_holders="count(*)"))
        .filter("n_holders > 1")
    )
    keyed_members = join_lookup(members, bucket_sizes, _BUCKET_KEYS, ["id"]).selectExpr(
        "*",
        f"room * {ratio.numerator + ratio.denominator} DIV {ratio.numerator} - size AS largest",
        "pmod(xxhash64(bucket, id), n_holders) AS lot",
    )
    return checkpoint_and_slice(keyed_members, _BUCKET_KEYS, ["size", "role", "id"])


def _generate_candidate_pairs(
    unmatched: DataFrame, sampled: DataFrame, slicing: SlicePlan, ratio: Fraction
) -> DataFrame:
    """Return `(id, match_id)` candidate pairs of unmatched variants and newly sampled members of their buckets.

    Sampled members are joined to distinct sizes first, then to roles and only then to variants. This avoids
    generating pairs that fail the size filter or fall within a single high-volume role.
    """
    probes = slicing.assign(unmatched)
    size_keys = [*slicing.slice_key, "size", "largest"]
    replicated = slicing.replicate(
        sampled.selectExpr(
            *_BUCKET_KEYS, "struct(id, role, size, largest, bits) AS other"
        )
    )
    size_pairs = (
        probes.select(*size_keys).distinct().join(replicated, slicing.slice_key)
    )
    size_filtered = size_pairs.filter("other.size <= largest AND size <= other.largest")
    cross_role = (
        probes.select(*size_keys, "role")
        .distinct()
        .join(size_filtered, size_keys)
        .filter("role != other.role")
    )
    hamming_distance = " + ".join(
        f"bit_count(bits[{word}] ^ other.bits[{word}])" for word in range(BITMAP_WORDS)
    )
    max_diff_ratio = (1 - ratio) / (1 + ratio)
    bitmap_filter = f"({hamming_distance}) * {max_diff_ratio.denominator}L <= (size + other.size) * {max_diff_ratio.numerator}"
    return (
        probes.join(cross_role, [*size_keys, "role"])
        .filter(bitmap_filter)
        .selectExpr("id", "other.id AS match_id")
    )


def _best_matches(
    candidates: DataFrame, variants: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates and keep each variant's best match. `match_id` can be heavily skewed, so its join is salted."""
    candidates, slicing = checkpoint_and_slice(
        candidates.distinct(), ["match_id"], ["id"]
    )
    return (
        slicing.join(
            candidates,
            variants.selectExpr("id AS match_id", "kind", "mark", "trigrams AS theirs"),
        )
        .join(variants, ["id", "kind", "mark"])
        .selectExpr("*", "size(array_intersect(trigrams, theirs)) AS shared")
        .selectExpr(
            "*", "shared / (size(trigrams) + size(theirs) - shared) AS similarity"
        )
        .groupBy("id", "content")
        .agg(*named_columns(best="max(struct(similarity, match_id))"))
        .filter(f"best.similarity >= {threshold!r}D")
        .select("id", "content", "best.match_id", "best.similarity")
    )

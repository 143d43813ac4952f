"""Event code embeddings from a factorized positive pointwise mutual information (PPMI) matrix.

Skip-gram training approximates this factorization (Levy and Goldberg, 2014). Computing it directly
takes a single pass over the segments to count co-occurrences, and the result is reproducible.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from playcut.functions.sql import evaluate_once, named_columns
from playcut.graph.links import Links
from playcut.sources.scratch import checkpoint, checkpoint_with_totals

# Convergence threshold for the relative gain in explained variance per iteration.
TOLERANCE = 1e-3


def embed_codes(
    sequences: DataFrame, dimensions: int = 16, window_size: int = 2
) -> DataFrame:
    """Return `(code, n_events, vector)` per code. Codes up to `window_size` positions apart in a segment co-occur.

    Vectors are L2-normalized, so dot products equal cosine similarity. Codes with no co-occurrences get a zero vector.
    """
    pairs = checkpoint(_count_cooccurrences(sequences, window_size))
    code_stats = pairs.groupBy("code").agg(
        *named_columns(n_events="sum(n_events)", mass="sum(weight)")
    )
    codes, totals = checkpoint_with_totals(code_stats, mass="coalesce(sum(mass), 0D)")
    vectors = _factorize(
        Links(_compute_ppmi(pairs, codes, totals.mass)), dimensions
    ).toDF("code", "vector")
    vector_or_zeros = f"coalesce(vector, array_repeat(0D, {dimensions:d})) AS vector"
    return _l2_normalize(
        codes.join(vectors, "code", "left").selectExpr(
            "code", "n_events", vector_or_zeros
        ),
        "vector",
    )


def _count_cooccurrences(sequences: DataFrame, window_size: int) -> DataFrame:
    """Sum a `weight` per code and context, weighting closer pairs higher. Distance 0 only contributes to `n_events`."""
    weight = f"double(sum(if(apart = 0, 0, {window_size + 1:d} - abs(apart))))"
    return (
        sequences.selectExpr("codes", "posexplode(codes) AS (place, code)")
        .selectExpr(
            "*", f"explode(sequence({-window_size:d}, {window_size:d})) AS apart"
        )
        .selectExpr("code", "apart", "get(codes, place + apart) AS context")
        .filter("context IS NOT NULL")
        .groupBy("code", "context")
        .agg(*named_columns(weight=weight, n_events="count_if(apart = 0)"))
    )


def _compute_ppmi(pairs: DataFrame, codes: DataFrame, total_mass: float) -> DataFrame:
    """Return the sparse PPMI matrix as `(node, neighbour, value)`, keeping pairs that co-occur more than by chance."""
    pmi = f"ln(weight * {total_mass!r}D / (mass * context_mass))"
    return (
        pairs.filter("weight > 0")
        .join(codes.select("code", "mass"), "code")
        .join(codes.selectExpr("code AS context", "mass AS context_mass"), "context")
        .selectExpr("code AS node", "context AS neighbour", f"{pmi} AS value")
        .filter("value > 0")
    )


def _factorize(matrix: Links, rank: int) -> DataFrame:
    """Project the rows of a sparse symmetric matrix onto its leading eigenvectors, returning `(node, vector)`.

    Subspace iteration starts from a random basis, multiplies it by the matrix and orthonormalizes the product. Both
    stay distributed for any number of codes; only the product's `rank` x `rank` Gram matrix is collected to the driver.
    """

    def build_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(axis=axis) for axis in range(rank))})"

    gram = ", ".join(
        build_array_sql(f"coalesce(sum(vector[{row}] * vector[{{axis}}]), 0)")
        for row in range(rank)
    )
    random_vector = build_array_sql(f"xxhash64(node, {{axis}}) / {2.0**63}D")
    basis = (
        matrix.rows.select("node")
        .distinct()
        .selectExpr("node", f"{random_vector} AS vector")
    )
    explained = []
    while True:
        product = matrix.carrying(basis).groupBy(*named_columns(node="neighbour"))
        product = product.agg(
            *named_columns(vector=build_array_sql("sum(value * vector[{axis}])"))
        )
        product, totals = checkpoint_with_totals(product, gram=f"array({gram})")
        eigvals, eigvecs = np.linalg.eigh(totals.gram)
        explained.append(eigvals.sum())
        if (
            len(explained) > 2
            and explained[-1] - explained[-2] <= TOLERANCE * explained[-1]
        ):
            return product
        scales = np.where(eigvals > 1e-12 * eigvals[-1], eigvals, np.inf) ** -0.5
        terms = (
            [f"{weight!r}D * vector[{i}]" for i, weight in enumerate(axis)]
            for axis in (eigvecs * scales).T.tolist()
        )
        basis = product.selectExpr(
            "node", f"array({', '.join(map(' + '.join, terms))}) AS vector"
        )


def _l2_normalize(df: DataFrame, column: str) -> DataFrame:
    """Scale an array column to unit L2 norm, leaving zero vectors unchanged."""
    norm = evaluate_once(
        f"sqrt(aggregate({column}, 0D, (total, value) -> total + value * value))"
    )
    scaled = f"transform({column}, value -> coalesce(try_divide(value, _length), 0D))"
    return df.selectExpr("*", f"{norm} AS _length").selectExpr(
        f"* EXCEPT ({column}, _length)", f"{scaled} AS {column}"
    )

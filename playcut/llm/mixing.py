"""Resample sources to target weights by entropy balancing, using only built-in Spark functions.

Each document gets `max_copies` sampling trials. Among all sampling probabilities that meet each source's target word
count, the maximum-entropy solution is an exponential tilt of the odds, with one multiplier per source and one per
language to preserve the language distribution. Newton's method finds the multipliers by minimizing the convex dual.
The resulting sampling rates are then rounded to integer copy counts so that each source stays on target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from playcut.functions.sql import evaluate_once, literal, named_columns
from playcut.functions.text import matches
from playcut.llm.documents import SPACED_WORD, extract_words
from playcut.operators.joins import SizedTable, join_lookup, checkpoint_and_measure
from playcut.operators.scan import row_number, scan
from playcut.operators.slicing import checkpoint_and_slice
from playcut.sources.scratch import checkpoint, materialize

MAX_COPIES = 3
# The largest languages are balanced individually; the rest are pooled into one group.
MAX_LANGUAGES = 32
# Softens the language constraints, which must be relaxed when they conflict with the source targets.
LANGUAGE_SLACK = 0.1
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
BINS = 1024

# A non-null join key that sorts in code point order, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '-')"
_RATE = "rates[language]"
_FRACTIONAL_RATE = f"({_RATE} % 1)"
# Pareto sampling: a larger fractional rate gives a smaller sampling key, making an extra copy more likely.
_SAMPLING_KEY = f"if({_FRACTIONAL_RATE} > 0, lot * (1 - {_FRACTIONAL_RATE}) / (lot * (1 - {_FRACTIONAL_RATE}) + (1 - lot) * {_FRACTIONAL_RATE}), NULL)"


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return `(source, weight)`, assigning `cycle` round-robin to the sources in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", f"{_SOURCE_KEY} AS key", "0 AS all_sources")
    )
    ranked = scan(
        *checkpoint_and_slice(sources, ["all_sources"], ["key"]), rank=row_number()
    )
    return ranked.selectExpr(
        "source",
        f"{_double_array_literal(cycle)}[int((rank - 1) % {len(cycle)})] AS weight",
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets the number of copies of each document. Created by `plan_mix`.

    Attributes:
        sizes: Per-document word counts and metadata, without the text.
        sources: Each source's `source_size`, `target`, per-language `rates`, and the sampling key `cutoff` for
            receiving an extra copy.
        languages: The languages in the order of `rates`, whose first entry is reserved for all other languages.
        seed: The seed for the per-document sampling hash.
    """

    sizes: DataFrame
    sources: SizedTable
    languages: Sequence[str]
    seed: int

    def report(self) -> DataFrame:
        """Return `(doc_id, size, source_size, target, taken, source, rate, copies)` per document; `taken` is in words."""
        return self._with_copies(self.sizes, "size > 0").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "rate",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy of the planned documents, adding or overwriting a 1-based `copy_no`."""
        rows = docs.drop("copy_no").selectExpr(
            "struct(*) AS doc",
            *_strata_columns(self.languages),
            _uniform_hash_column(self.seed),
        )
        sampled = self._with_copies(rows, matches("doc.text", SPACED_WORD)).filter(
            "copies > 0"
        )
        return sampled.selectExpr("doc.*", "explode(sequence(1, copies)) AS copy_no")

    def _with_copies(self, rows: DataFrame, has_words: str) -> DataFrame:
        has_extra_copy = (
            f"{_SAMPLING_KEY} < cutoff OR {_SAMPLING_KEY} = cutoff AND cutoff_wins"
        )
        sampling_columns = named_columns(
            rate=_RATE,
            copies=f"if({has_words}, int({_RATE}) + if({has_extra_copy}, 1, 0), 0)",
        )
        return join_lookup(rows, self.sources, ["source_key"], ["lot"]).select(
            "*", *sampling_columns
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> Mix:
    """Plan a sample of `(doc_id, text, lang, source)` documents with source word counts proportional to `weights`.

    Each source's target is capped at `max_copies` times its word count, and any shortfall is redistributed to the other
    sources. A source's sampled word count is within half a document of its target. Rows with the same id and text share
    a sampling hash, so they count as one document for that bound. Null is treated as a regular source or language.
    Documents without words are never sampled. The plan depends on the rows and seed, not on row order or partitioning.
    Documents are never truncated. Other columns are ignored, and empty input produces an empty mix.

    Args:
        docs: The input documents.
        weights: `(source, weight)`. Weights are summed per source; missing, null and negative weights count as zero.
        total_words: The target word count of the mix. Defaults to the word count of the corpus.
        max_copies: The maximum number of copies per document.
        seed: The random seed for sampling.
    """
    if max_copies < 1 or (total_words or 0) < 0:
        raise ValueError(
            "a mix needs at least one copy and a size that is not negative"
        )
    word_count_expr = f"bigint(size({extract_words('text', SPACED_WORD)})) AS size"
    word_counts = materialize(
        docs.selectExpr(
            "doc_id", "source", "lang", word_count_expr, _uniform_hash_column(seed)
        )
    )
    languages = _get_top_languages(word_counts)
    sizes = word_counts.selectExpr("*", *_strata_columns(languages))

    language_sums = ", ".join(
        f"sum(if(language = {index}, size, 0))" for index in range(len(languages) + 1)
    )
    totals = sizes.groupBy("source_key").agg(
        *named_columns(source_size="sum(size)", words=f"array({language_sums})")
    )
    source_weights = weights.groupBy(*named_columns(source_key=_SOURCE_KEY)).agg(
        *named_columns(weight="sum(greatest(double(weight), 0))")
    )
    sources = checkpoint(
        totals.join(source_weights, "source_key", "left").fillna(0, ["weight"])
    )
    source_rates = _solve_sampling_rates(
        _with_targets(sources, total_words, max_copies), len(languages) + 1, max_copies
    )
    return Mix(sizes, _with_cutoffs(sizes, source_rates), languages, seed)


def _uniform_hash_column(seed: int) -> str:
    return f"(shiftrightunsigned(xxhash64(doc_id, text, {seed:d}), 12) + 0.5D) / {2**52} AS lot"


def _strata_columns(languages: Sequence[str]) -> list[str]:
    language_index = (
        f"array_position(array({', '.join(map(literal, languages))}), lang)"
        if languages
        else "0"
    )
    return [
        f"{_SOURCE_KEY} AS source_key",
        f"int(coalesce({language_index}, 0)) AS language",
    ]


def _get_top_languages(sizes: DataFrame) -> list[str]:
    totals = (
        sizes.filter("lang IS NOT NULL")
        .groupBy("lang")
        .agg(*named_columns(size="sum(size)"))
    )
    return [
        row.lang
        for row in totals.orderBy("size", "lang", ascending=False).take(MAX_LANGUAGES)
    ]


def _with_targets(
    sources: DataFrame, total_words: int | None, max_copies: int
) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until uncapped sources absorb the remainder."""
    capacity = f"double({max_copies} * source_size)"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {words_per_weight!r}D >= {capacity}"
        corpus_words, capped_words, uncapped_weight = sources.selectExpr(
            "sum(source_size)",
            f"sum(if({is_capped}, {capacity}, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        next_words_per_weight = (
            ((corpus_words if total_words is None else total_words) - capped_words)
            / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.selectExpr(
                "*", f"least(weight * {words_per_weight!r}D, {capacity}) AS target"
            )
        words_per_weight = next_words_per_weight


def _solve_sampling_rates(
    sources: DataFrame, n_languages: int, max_copies: int
) -> DataFrame:
    """Add the per-language `rates` that meet the targets, using damped Newton steps on the dual.

    The source block of the Hessian is diagonal, so Spark can eliminate any number of sources and aggregate a small
    reduced system for the languages. Its solution is used to update each source's `tilt` without collecting the sources.
    """
    log_odds = f"""
        CASE WHEN target = 0 THEN double('-inf') WHEN target = {max_copies} * source_size THEN double('inf')
             ELSE ln(target / ({max_copies} * source_size - target)) END"""
    state = sources.selectExpr("*", f"{log_odds} AS tilt")
    language_tilts = np.zeros(n_languages)
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = _with_derivatives(state, language_tilts, max_copies)
        step, step_bound = _compute_newton_step(derivatives, language_tilts)
        if step_bound < TOLERANCE:
            return derivatives.select(
                "source_key", "source_size", "target", "words", "rates"
            )
        # Curvature changes by at most a factor of exp(step_bound) along the step, so this damping always lowers the dual.
        damping = float(np.log1p(step_bound) / step_bound)
        language_tilts += damping * step
        updated_tilt = f"tilt - {damping!r}D * (excess + {_dot('curvature_shares', _double_array_literal(step))})"
        state = checkpoint(
            derivatives.selectExpr(*sources.columns, f"{updated_tilt} AS tilt")
        )
    raise RuntimeError(f"the mix did not converge in {MAX_NEWTON_STEPS} Newton steps")


def _with_derivatives(
    state: DataFrame, language_tilts: np.ndarray, max_copies: int
) -> DataFrame:
    """Add each source's `rates`, per-language `curvature`, and `excess` word count scaled to tilt units."""
    rates = f"transform({_double_array_literal(language_tilts)}, own -> {max_copies} / (1 + exp(-tilt - own)))"
    curvature = (
        f"zip_with(words, rates, (n, rate) -> n * rate * (1 - rate / {max_copies}))"
    )
    residual = f"target * round(try_divide({_dot('words', 'rates')}, target) - 1, 12)"
    return (
        state.selectExpr("*", f"{evaluate_once(rates)} AS rates")
        .selectExpr("*", f"{evaluate_once(curvature)} AS curvature")
        .selectExpr(
            "*",
            f"{evaluate_once('aggregate(curvature, 0D, (a, b) -> a + b)')} AS total_curvature",
        )
        .selectExpr(
            "*",
            "transform(curvature, part -> coalesce(try_divide(part, total_curvature), 0)) AS curvature_shares",
            f"coalesce(try_divide({residual}, total_curvature), 0) AS excess",
        )
    )


def _compute_newton_step(
    local: DataFrame, language_tilts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the undamped language tilt step and a bound on any log-odds change from the language and source steps."""
    coupling = (
        f"sum(curvature[language] * curvature_shares[{index}])"
        for index in range(len(language_tilts))
    )
    aggregations = named_columns(
        present="sum(words[language])",
        total_target="sum(target)",
        taken="sum(words[language] * rates[language] - curvature[language] * excess)",
        curvature="sum(curvature[language])",
        coupling=f"array({', '.join(coupling)})",
        excess="max(abs(excess))",
    )
    by_language = local.selectExpr(
        "*", f"explode(sequence(0, {len(language_tilts) - 1})) AS language"
    )
    rows = sorted(by_language.groupBy("language").agg(*aggregations).collect())
    if not rows or not rows[0].total_target:
        return np.zeros_like(language_tilts), 0.0
    _, corpus_words, total_target, sampled_words, curvature, coupling, excess = map(
        np.array, zip(*rows, strict=True)
    )
    target_words = total_target * corpus_words / corpus_words.sum()
    ridge = LANGUAGE_SLACK * np.maximum(target_words, 1)
    step = np.linalg.solve(
        np.diag(curvature + ridge) - coupling,
        target_words - sampled_words - ridge * language_tilts,
    )
    # Round so that Spark's floating-point summation order does not affect the result.
    step = step.round(6)
    return step, round(float(np.ptp(step) + excess.max()), 6)


def _with_cutoffs(sizes: DataFrame, source_rates: DataFrame) -> SizedTable:
    """Add the sampling key cutoff for an extra copy that brings each source closest to its target.

    The cutoff is a quantile weighted by word count. A histogram of the sampling keys locates its bin, which is refined
    until a single key remains. This avoids sorting or collecting any source's documents.
    """
    shortfall = f"target - {_dot('words', 'transform(rates, rate -> floor(rate))')}"
    state = checkpoint_and_measure(
        source_rates.select(
            "*", *named_columns(low="0D", high="1D", missing=shortfall, at_stake="0L")
        )
    )
    bin_index = f"int((ticket - low) / (high - low) * {BINS})"
    preceding_words = (
        "sum(at_stake) OVER (PARTITION BY source_key ORDER BY low) - at_stake"
    )
    while not state.rows.filter("low < high").isEmpty():
        cutoff_bins = (
            join_lookup(sizes.filter("size > 0"), state, ["source_key"], ["lot"])
            .selectExpr("*", f"{_SAMPLING_KEY} AS ticket")
            .filter("low < high AND ticket BETWEEN low AND high")
            .groupBy("source_key", "missing", *named_columns(bin_no=bin_index))
            .agg(
                *named_columns(
                    low="min(ticket)", high="max(ticket)", at_stake="sum(size)"
                )
            )
            .selectExpr("*", f"{preceding_words} AS earlier")
            .filter("earlier <= greatest(missing, 0)")
            .groupBy("source_key")
            .agg(
                *named_columns(
                    next="max(struct(low, high, missing - earlier AS missing, at_stake))"
                )
            )
        )
        next_state_expr = (
            "coalesce(next, struct(low, low AS high, missing, at_stake)) AS next"
        )
        next_state = state.rows.join(cutoff_bins, "source_key", "left").selectExpr(
            *source_rates.columns, next_state_expr
        )
        state = checkpoint_and_measure(
            next_state.select(*source_rates.columns, "next.*")
        )
    cutoffs = state.rows.selectExpr(
        *source_rates.columns, "low AS cutoff", "2 * missing >= at_stake AS cutoff_wins"
    )
    return replace(state, rows=cutoffs.drop("words"))


def _double_array_literal(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, part) -> total + part)"

"""Span-level language identification for mixed-language text.

The script of a word narrows its candidates to the languages written in that script. Character n-grams score the word
for each candidate, and Viterbi decoding labels all words of a text jointly, with a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from playcut.functions.sql import named_columns
from playcut.functions.text import matches
from playcut.llm.batches import (
    CHUNK_BYTES,
    to_list_array,
    sizes_to_offsets,
    apply_text_kernel,
    chunk_slices,
    run_starts,
    to_struct_array,
)
from playcut.llm.scripts import (
    MAX_NGRAM_LENGTH,
    N_FEATURES,
    N_SCRIPTS,
    ScriptWords,
    build_script_table,
)
from playcut.llm.viterbi import decode_labels

UNDETERMINED = "und"
MIN_SCORE = 0.5
# Caps the model size, which grows by half a megabyte per language.
MAX_LANGUAGES = 128
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.05
# Both in nats. Each word's evidence against a language is capped, so a language switch requires several words.
SWITCH_PENALTY = 12.0
MAX_WORD_EVIDENCE = 6.0

_UNITS_PER_NAT = 64
_EXCLUDED_SCORE = -(2**20)
_UNSEEN_SHARE = 1e-6


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model trained by `fit_languages`.

    Attributes:
        languages: Language labels, in descending order of training text size.
        log_shares: Log relative n-gram frequencies within each language, indexed by hashed n-gram and language.
        candidates: Boolean mask indexed by script and language, true where the language uses the script.
    """

    languages: tuple[str, ...]
    log_shares: np.ndarray
    candidates: np.ndarray


def fit_languages(training_df: DataFrame) -> LanguageModel:
    """Fit a model from script and n-gram counts of `(text, lang)` rows, ignoring rows with a null or no letters."""
    labeled_df = training_df.filter("lang IS NOT NULL")
    if labeled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    counts = (
        labeled_df.selectExpr(
            "make_valid_utf8(coalesce(text, '')) AS text", "string(lang) AS lang"
        )
        .mapInArrow(
            partial(_count_features, build_script_table()),
            "lang string, slot bigint, n bigint",
        )
        .groupBy("lang", "slot")
        .agg(*named_columns(n="sum(n)"))
        .toArrow()
    )
    ranked = (
        counts.group_by("lang")
        .aggregate([("n", "sum")])
        .sort_by([("n_sum", "descending"), ("lang", "ascending")])
    )
    matrix = np.zeros((N_FEATURES + N_SCRIPTS, len(ranked)), np.float32)
    matrix[
        counts["slot"].to_numpy(),
        pc.index_in(counts["lang"], ranked["lang"]).to_numpy(),
    ] = counts["n"].to_numpy()
    ngram_counts = matrix[:N_FEATURES]
    script_counts = matrix[N_FEATURES:]
    return LanguageModel(
        languages=tuple(ranked["lang"].to_pylist()),
        log_shares=np.log(
            ngram_counts * (MAX_NGRAM_LENGTH / ngram_counts.sum(axis=0)) + _UNSEEN_SHARE
        ),
        candidates=script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=0),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Predict the languages of each `(doc_id, text)` row using only its full text, without a shuffle.

    Returns one row per input row, including duplicates and null ids. Ties go to the language with more training text.
    Other columns are ignored, and empty input produces no rows.

    Returns:
        `doc_id`; `spans` as `(lang, start, end)` code point offsets with exclusive ends; `lang_pred`, the language
        covering the most letters; and `score`, its fraction of the letters times its probability on those spans.
        Letters in a script that no language uses lower the score. Null text, text without letters and any text scored
        by an empty model yield `und`, 0 and no spans.
    """
    return docs.select(
        "doc_id", _build_prediction_column(model, switch_penalty).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose `identify_languages` score is positive and at least `min_score`.

    An empty model cannot rule out any language, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(matches("text", r"\p{L}"))
    return docs.filter(
        _build_prediction_column(model, SWITCH_PENALTY)["score"]
        >= max(min_score, float(np.finfo(float).tiny))
    )


def _build_prediction_column(model: LanguageModel, switch_penalty: float) -> Column:
    kernel = partial(
        _predict, model, build_script_table(), round(switch_penalty * _UNITS_PER_NAT)
    )
    schema = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"
    return apply_text_kernel(
        kernel,
        schema,
        "text",
        piece_bytes=CHUNK_BYTES // (1 + len(model.languages) // 32),
    )


def _count_features(
    table: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count features per language in one partition. Slots hold hashed n-gram counts, then word counts per script."""
    totals = defaultdict(lambda: np.zeros(N_FEATURES + N_SCRIPTS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = totals[lang.as_py()]
            for chunk in chunk_slices(texts, CHUNK_BYTES):
                words = ScriptWords(texts[chunk], table)
                word_counts = np.bincount(words.spelling)
                counts[N_FEATURES:] += np.bincount(
                    words.scripts, word_counts, N_SCRIPTS
                )
                for ngrams in words.grams():
                    counts[:N_FEATURES] += np.bincount(
                        ngrams, np.repeat(word_counts, words.n_grams), N_FEATURES
                    )
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(slots)),
                "slot": slots,
                "n": counts[slots].astype(np.int64),
            }
        )


def _predict(
    model: LanguageModel, table: np.ndarray, penalty: int, texts: pa.Array
) -> pa.Array:
    if not model.languages:
        model = LanguageModel(
            (UNDETERMINED,), np.zeros((N_FEATURES, 1)), np.zeros((N_SCRIPTS, 1), bool)
        )
        texts = pa.repeat("", len(texts))
    words = ScriptWords(texts, table)
    scores = _score_words(model, words).take(words.spelling, axis=0)
    penalties = np.full(len(scores), penalty, np.int32)
    penalties[run_starts(words.text_no)] = 0
    labels = decode_labels(scores, penalties)
    dominant_lang, score = _select_dominant_language(
        model, words, scores, labels, len(texts)
    )

    names = pa.array([*model.languages, UNDETERMINED])
    first = run_starts(words.text_no, labels)
    last = np.append(first, len(labels))[1:] - 1
    spans = to_struct_array(
        lang=names.take(labels[first]),
        start=words.starts[first],
        end=(words.starts + words.lengths)[last],
    )
    n_spans = np.bincount(words.text_no[first], minlength=len(texts))
    lang_pred = names.take(np.where(n_spans > 0, dominant_lang, len(model.languages)))
    return to_struct_array(
        lang_pred=lang_pred, score=score, spans=to_list_array(n_spans, spans)
    )


def _score_words(model: LanguageModel, words: ScriptWords) -> np.ndarray:
    """Score each distinct word per language, relative to its best candidate. With no candidates, all languages tie."""
    position_scores = (
        sum(model.log_shares.take(ngrams, axis=0) for ngrams in words.grams())
        / MAX_NGRAM_LENGTH
    )
    log_probs = np.add.reduceat(position_scores, sizes_to_offsets(words.n_grams)[:-1])
    allowed = model.candidates[words.scripts]
    log_ratios = log_probs - log_probs.max(
        axis=1, keepdims=True, where=allowed, initial=-np.inf
    )
    evidence = np.rint(log_ratios.clip(-MAX_WORD_EVIDENCE, 0) * _UNITS_PER_NAT).astype(
        np.int32
    )
    return np.where(
        allowed | ~allowed.any(axis=1, keepdims=True), evidence, _EXCLUDED_SCORE
    )


def _select_dominant_language(
    model: LanguageModel,
    words: ScriptWords,
    scores: np.ndarray,
    labels: np.ndarray,
    n_texts: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language covering the most letters in each text, and its score."""
    n_languages = len(model.languages)
    known_script_lengths = (
        words.lengths * model.candidates.any(axis=1)[words.scripts][words.spelling]
    )
    letter_counts = np.bincount(
        words.text_no * n_languages + labels,
        known_script_lengths,
        n_texts * n_languages,
    ).reshape(n_texts, -1)
    dominant_lang = letter_counts.argmax(axis=1)
    coverage = letter_counts.max(axis=1) / np.maximum(
        np.bincount(words.text_no, words.lengths, n_texts), 1
    )

    dominant_idx = np.flatnonzero(labels == dominant_lang[words.text_no])
    first = run_starts(words.text_no[dominant_idx])
    evidence = np.zeros((n_texts, n_languages))
    evidence[words.text_no[dominant_idx[first]]] = np.add.reduceat(
        scores.take(dominant_idx, axis=0), first, dtype=np.int64
    )
    odds = np.exp((evidence - evidence.max(axis=1, keepdims=True)) / _UNITS_PER_NAT)
    return dominant_lang, coverage * odds[np.arange(n_texts), dominant_lang] / odds.sum(
        axis=1
    )

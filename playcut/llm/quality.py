"""Document quality rules: metric thresholds compiled into a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, struct

from playcut.functions.sql import is_one_of, literal, named_columns
from playcut.functions.text import matches
from playcut.llm.documents import SPACED_WORD, extract_words

# Metrics available to rules, derived from the counts in `assess_quality`. A ratio with a zero denominator always passes.
QUALITY_METRICS = {
    "n_words": "n_words",
    "mean_word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "stop_word_share": "try_divide(n_stop_words, n_words)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "bullet_line_share": "try_divide(n_bullet_lines, n_lines)",
    "cut_line_share": "try_divide(n_cut_lines, n_lines)",
    "upper_line_share": "try_divide(n_upper_lines, n_lines)",
}

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was on with as be by this are from have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    *"de la le et les en un du une que est pour qui dans par pas au sur avec".split(),
    *"el y los del se las por con no una su para es al lo".split(),
)


@dataclass(frozen=True)
class QualityRule:
    """The inclusive range of allowed values for one of the `QUALITY_METRICS`."""

    measure: str
    at_least: float = 0.0
    at_most: float = float("inf")

    def is_broken(self) -> str:
        """Return a SQL predicate that is true when a document violates this rule."""
        if self.measure not in QUALITY_METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose among {', '.join(QUALITY_METRICS)}"
            )
        allowed_range = (
            f"BETWEEN double('{self.at_least}') AND double('{self.at_most}')"
        )
        return f"coalesce({QUALITY_METRICS[self.measure]} NOT {allowed_range}, false)"


BASE_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeat_word_share", at_most=0.5),
)

PROSE_RULES = (
    QualityRule("mean_word_length", at_least=3, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("stop_word_share", at_least=0.04),
    QualityRule("dup_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("cut_line_share", at_most=0.3),
    QualityRule("upper_line_share", at_most=0.5),
)

_SYMBOL_PATTERN = literal(r"[#*$%&|<>]")
_BULLET_PATTERN = r"^\s*[-*•‣◦▪]\s"


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate each `(doc_id, text)` row against `BASE_RULES` and `rules`, without a shuffle.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are preserved. Null or empty
    text has no words and fails the minimum word count. Thresholds are inclusive. Other columns are ignored, and
    empty input returns no rows.

    Returns:
        `doc_id`, the counts, `base_failed`, `kept` and the failing metrics in `out_of_range`. `n_dup_lines` counts
        lines that contain a word and duplicate an earlier line. `n_repeat_words` counts words covered by any word
        trigram that occurs more than once in the text.
    """
    lines_expr = f"filter(split(coalesce(text, ''), '\\n'), line -> {matches('line', SPACED_WORD)})"
    tokenized_df = docs.select(
        "doc_id",
        "text",
        *named_columns(words=extract_words("text", SPACED_WORD), lines=lines_expr),
    )
    count_columns = named_columns(
        n_words="bigint(size(words))",
        word_chars="bigint(length(array_join(words, '')))",
        n_symbols=f"bigint(regexp_count(coalesce(text, ''), {_SYMBOL_PATTERN}))",
        n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
        n_repeat_words="bigint(size(array_distinct(flatten(transform(repeats, t -> sequence(t.at, t.at + 2))))))",
        n_stop_words=_count_matching_sql(
            "words", is_one_of("lower(it)", stop_words) if stop_words else "false"
        ),
        n_lines="bigint(size(lines))",
        n_bullet_lines=_count_matching_sql("lines", matches("it", _BULLET_PATTERN)),
        n_cut_lines=_count_matching_sql(
            "lines", "endswith(it, '...') OR endswith(it, '…')"
        ),
        n_upper_lines=_count_matching_sql(
            "lines", f"NOT {matches('it', r'\p{Ll}')} AND {matches('it', r'\p{Lu}{2}')}"
        ),
    )
    # Emit the counts from a generator to evaluate them once; otherwise Spark copies their lambdas into downstream filters.
    counts_df = _with_repeated_trigrams(tokenized_df).select(
        "doc_id", inline(F.array(struct(*count_columns)))
    )
    all_rules = [*BASE_RULES, *rules]
    violations_sql = ", ".join(
        f"if({rule.is_broken()}, {literal(rule.measure)}, NULL)" for rule in all_rules
    )
    result_columns = named_columns(
        base_failed=_any_violated_sql(BASE_RULES),
        kept=f"NOT {_any_violated_sql(all_rules)}",
        out_of_range=f"array_compact(array({violations_sql}))",
    )
    return counts_df.select("*", *result_columns)


def _with_repeated_trigrams(tokenized_df: DataFrame) -> DataFrame:
    """Add the positions of repeated word trigrams. Sorting by hash makes duplicates adjacent at any text length."""
    trigram_expr = "named_struct('hash', xxhash64(words[at], words[at + 1], words[at + 2]), 'at', at)"
    positions_expr = "if(size(words) < 3, array(), sequence(0, size(words) - 3))"
    is_duplicate = (
        "t.hash = get(triples, i - 1).hash OR t.hash = get(triples, i + 1).hash"
    )
    trigrams_df = tokenized_df.selectExpr(
        "*", f"sort_array(transform({positions_expr}, at -> {trigram_expr})) AS triples"
    )
    return trigrams_df.selectExpr(
        "*", f"filter(triples, (t, i) -> {is_duplicate}) AS repeats"
    )


def _count_matching_sql(array: str, condition: str) -> str:
    return f"bigint(size(filter({array}, it -> {condition})))"


def _any_violated_sql(rules: Sequence[QualityRule]) -> str:
    return f"({' OR '.join(rule.is_broken() for rule in rules)})"

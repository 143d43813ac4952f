"""Detect personal data (PII) by bootstrapping from well-formed entities to identifiers of unknown format.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around each seed and
identifier-like token form lexical patterns such as `please call _`. In the pattern-instance graph, a pattern is
reliable if most of its instances are known, and an instance becomes known if reliable patterns extract it. The two
scores are updated alternately until no new instances are found. Instances are stored only as hashes.

Reliable patterns are also matched against the texts. A pattern that remains reliable after counting every token in its
slot can extract tokens of any format, such as usernames. For example, `please call _` can qualify, while `the _` does
not cause rare words to be flagged as PII.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, length

from playcut.functions.sql import literal, named_columns
from playcut.llm.batches import apply_text_kernel
from playcut.llm.documents import ROW_KEY, temp_column_name, with_findings
from playcut.llm.identifiers import (
    BASE_KINDS,
    LEARNED_KIND,
    Span,
    find_base_spans,
    find_candidate_spans,
    mask_spans,
    patterns_around,
)
from playcut.llm.phrase_search import (
    SEPARATOR,
    outline,
    find_spans_by_outline,
    pattern_key,
    find_slot_fillers,
)
from playcut.operators.joins import SizedTable, join_lookup, checkpoint_and_measure
from playcut.sources.scratch import materialize

MIN_CONFIDENCE = 0.5
# Confidence decays with each iteration to prevent semantic drift and bound the number of iterations.
DECAY = 0.9
# Avoid flagging common numbers that only occasionally appear in a reliable pattern.
MIN_CONTEXT_SHARE = 1 / 3

# Lower bound of the 95% Wilson interval for proportion `share` and sample size `n`, to discount small samples.
_WILSON_LOWER_BOUND = "(share + 1.92 / n - 1.96 * sqrt(share * (1 - share) / n + 0.96 / n / n)) / (1 + 3.84 / n)"
_MENTIONS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, value: string, patterns: array<string>>>"
_MENTION_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "value": pa.string(),
    "patterns": pa.list_(pa.string()),
}
_HASHED_MENTIONS = "transform(found, m -> struct(m.kind, m.start, m.end, xxhash64(lower(m.value)) AS instance, m.patterns))"
_INSTANCE_HASH = "xxhash64(lower(value)) AS instance"
_OUTLINE_SCHEMA = "struct<key: bigint, word_key: bigint, lead: bigint, length: bigint>"
_OUTLINE_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "word_key": pa.int64(),
        "lead": pa.int64(),
        "length": pa.int64(),
    }
)
_SLOT_SCHEMA = f"struct<pattern: string, value: string, outline: {_OUTLINE_SCHEMA}>"
_SLOT_TYPE = pa.struct(
    {"pattern": pa.string(), "value": pa.string(), "outline": _OUTLINE_TYPE}
)
# Sample fractions used to prune patterns before a full scan. They affect only the cost, never the result.
_SAMPLE_FRACTIONS = (1 / 1000, 1 / 30)


@dataclass(frozen=True)
class PersonalData:
    """PII detection results for a corpus. Created by `find_personal_data`.

    Attributes:
        mentions: The seed and candidate mentions in each document.
        patterns: `(pattern, confidence)` for the reliable patterns.
        known: `(instance, confidence)` for the seeds and discovered identifiers.
        further: `(row_key, mentions)` for user-supplied seeds and identifiers found only by pattern matching.
    """

    mentions: DataFrame
    patterns: DataFrame
    known: SizedTable
    further: DataFrame

    def spans(self) -> DataFrame:
        """Return each document's `doc_id` and `spans` of `(kind, start, end)`, as end-exclusive code point offsets.

        Spans are sorted by kind (`BASE_KINDS` order, followed by the learned kind `identifier`), then by start.
        """
        doc_spans = self.mentions.join(self._found(), "row_key", "left")
        return doc_spans.selectExpr("doc_id", "coalesce(spans, array()) AS spans")

    def redact(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Replace each span in the scanned documents with a placeholder such as `[EMAIL]`, merging overlapping spans.

        If `length_column` is given, update it with the new length of each modified text.
        """
        annotated, spans_column = with_findings(docs, self._found(), "spans")
        redacted_text = apply_text_kernel(
            _redact, "string", f"if({spans_column} IS NULL, '', text)", spans_column
        )
        temp_column = temp_column_name()
        updates = {"text": coalesce(temp_column, "text")}
        if length_column is not None:
            new_length = length(temp_column).cast(docs.schema[length_column].dataType)
            updates[length_column] = coalesce(new_length, length_column)
        return (
            annotated.withColumn(temp_column, redacted_text)
            .withColumns(updates)
            .drop(spans_column, temp_column)
        )

    def _found(self) -> DataFrame:
        """Return `(row_key, spans)` for documents that contain a known instance, regardless of context."""
        mentions = (
            self.mentions.drop("doc_id")
            .union(self.further)
            .selectExpr("row_key", "inline(mentions)")
        )
        kind_rank = f"array_position(array({', '.join(map(literal, [*BASE_KINDS, LEARNED_KIND]))}), kind)"
        sorted_spans = f"sort_array(collect_set(struct({kind_rank}, struct(kind, start, end) AS span))).span"
        pii_mentions = join_lookup(
            mentions, self.known, ["instance"], ["row_key"], "left_semi"
        )
        return pii_mentions.groupBy("row_key").agg(*named_columns(spans=sorted_spans))


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> PersonalData:
    """Scan the full text of each `(doc_id, text)` document for identifiers of any format.

    The input should be cheap to read, because it is rescanned for user-supplied seeds and in each iteration that has
    patterns to match.

    Null text is treated as empty and stays null after redaction. Every row gets its own result, including duplicate
    rows and rows with null ids. Scores use only distinct instances and contexts, so duplicate texts do not affect them.
    Other columns are ignored, and empty input produces no spans or patterns.

    Args:
        docs: The input documents.
        seeds: Additional known identifiers in a `value` column, such as customer numbers or names. They are matched
            case-insensitively wherever the match does not split a word.
        min_confidence: The minimum score (inclusive) for a pattern to be considered reliable.
    """
    if min_confidence <= 0:
        raise ValueError("the least confidence must be above zero")
    scanned = docs.select(
        *named_columns(row_key=ROW_KEY),
        "doc_id",
        apply_text_kernel(_extract_batch_mentions, _MENTIONS_SCHEMA, "text").alias(
            "found"
        ),
    )
    mentions = materialize(
        scanned.selectExpr("row_key", "doc_id", f"{_HASHED_MENTIONS} AS mentions")
    )

    seed_instances = (
        mentions.selectExpr("inline(mentions)")
        .filter(f"kind != {literal(LEARNED_KIND)}")
        .select("instance")
    )
    extra_mentions = mentions.drop("doc_id").limit(0)
    if seeds is not None:
        outlines = apply_text_kernel(_outlines, _OUTLINE_SCHEMA, "string(value)").alias(
            "outline"
        )
        user_seeds = checkpoint_and_measure(
            seeds.filter("length(value) > 0")
            .select(expr(_INSTANCE_HASH), outlines)
            .distinct()
        )
        seed_instances = seed_instances.union(user_seeds.rows.select("instance"))
        extra_mentions = _find_instance_mentions(docs, user_seeds)
    known = checkpoint_and_measure(
        seed_instances.distinct().selectExpr("instance", "1D AS confidence")
    )
    return _bootstrap(docs, mentions, extra_mentions, known, min_confidence)


def _bootstrap(
    docs: DataFrame,
    mentions: DataFrame,
    extra_mentions: DataFrame,
    known: SizedTable,
    min_confidence: float,
) -> PersonalData:
    """Alternately score patterns and instances, starting from the `known` seeds."""
    edges = materialize(
        _build_pattern_edges(mentions.drop("doc_id").union(extra_mentions))
    )
    fillers = materialize(edges.select("pattern", "instance").distinct())
    patterns = edges.selectExpr("pattern", "0D AS confidence").limit(0)
    unknown_counts = edges.selectExpr("pattern", "0L AS n_others").limit(0)
    for iteration in count():
        filter_reliable = partial(
            _filter_reliable_patterns,
            trust=DECAY**iteration,
            min_confidence=min_confidence,
        )
        reliable_patterns = filter_reliable(_compute_pattern_stats(fillers, known))
        if not reliable_patterns.n_rows:
            break
        patterns = patterns.union(
            reliable_patterns.rows.select("pattern", "confidence")
        )
        n_known = known.n_rows
        scores = known.rows.union(_score_instances(edges, reliable_patterns))
        extraction_patterns = filter_reliable(
            _add_unknown_counts(reliable_patterns, unknown_counts)
        )
        # Unknown tokens can only lower a score, so a pattern that fails on a sample would also fail on the full corpus.
        for texts in (
            *(
                docs.select("text").sample(fraction, seed=0)
                for fraction in _SAMPLE_FRACTIONS
            ),
            docs,
        ):
            if extraction_patterns.n_rows:
                slots = _find_slots(texts, extraction_patterns, extra_mentions)
                slot_counts = slots.groupBy("pattern").agg(
                    *named_columns(n_others="count(DISTINCT instance)")
                )
                unknown_counts = unknown_counts.union(materialize(slot_counts))
                extraction_patterns = filter_reliable(
                    _add_unknown_counts(reliable_patterns, unknown_counts)
                )
        if extraction_patterns.n_rows:
            accepted, accepted_mentions = _accept_slot_fillers(
                docs, slots, extraction_patterns
            )
            # Accepted tokens now count as fillers, so the unknown counts must be recomputed.
            scores = scores.union(accepted.rows)
            extra_mentions = extra_mentions.union(accepted_mentions)
            unknown_counts = unknown_counts.limit(0)
            edges = materialize(edges.union(_build_pattern_edges(accepted_mentions)))
            fillers = materialize(edges.select("pattern", "instance").distinct())
        known = checkpoint_and_measure(_max_confidence_by("instance", scores))
        if known.n_rows == n_known:
            break
    return PersonalData(
        mentions, _max_confidence_by("pattern", patterns), known, extra_mentions
    )


def _build_pattern_edges(mentions: DataFrame) -> DataFrame:
    exploded = mentions.selectExpr("inline(mentions)")
    return exploded.selectExpr(
        "instance", "xxhash64(patterns) AS context", "explode(patterns) AS pattern"
    ).distinct()


def _find_slots(
    texts: DataFrame, patterns: SizedTable, extra_mentions: DataFrame
) -> DataFrame:
    """Return `(pattern, instance, outline)` for tokens in the patterns' slots, excluding those that have mentions."""
    keys = _collect_distinct_keys(
        patterns.rows.select(apply_text_kernel(_hash_patterns, "bigint", "pattern"))
    )
    scanned = texts.select(
        apply_text_kernel(
            partial(_extract_slots, keys), f"array<{_SLOT_SCHEMA}>", "text"
        ).alias("found")
    )
    candidates = materialize(
        scanned.selectExpr("inline_outer(found)").selectExpr(
            "pattern", _INSTANCE_HASH, "outline"
        )
    )
    matched = join_lookup(
        candidates.filter("pattern IS NOT NULL"),
        patterns,
        ["pattern"],
        ["instance"],
        "left_semi",
    )
    seen_instances = extra_mentions.selectExpr(
        "explode(mentions.instance) AS instance"
    ).distinct()
    return join_lookup(matched, seen_instances, ["instance"], ["pattern"], "left_anti")


def _accept_slot_fillers(
    docs: DataFrame, slots: DataFrame, extraction_patterns: SizedTable
) -> tuple[SizedTable, DataFrame]:
    """Return scores and mentions for tokens that match `extraction_patterns` in a sufficient share of their contexts."""
    candidates = join_lookup(
        slots, extraction_patterns, ["pattern"], ["instance"], "left_semi"
    )
    mentions = _find_instance_mentions(
        docs,
        checkpoint_and_measure(candidates.select("instance", "outline").distinct()),
    )
    accepted = checkpoint_and_measure(
        _score_instances(
            materialize(_build_pattern_edges(mentions)), extraction_patterns
        )
    )
    return accepted, _filter_mentions(mentions, accepted)


def _find_instance_mentions(docs: DataFrame, instances: SizedTable) -> DataFrame:
    """Return `(row_key, mentions)` for every occurrence of the given `(instance, outline)` entries."""
    keys = _collect_distinct_keys(
        instances.rows.selectExpr("explode(array(outline.key, outline.word_key))")
    )
    shapes = [
        tuple(row)
        for row in instances.rows.select("outline.lead", "outline.length")
        .distinct()
        .collect()
    ]
    candidate_mentions = apply_text_kernel(
        partial(_extract_mentions_by_outline, keys, shapes), _MENTIONS_SCHEMA, "text"
    )
    scanned = (docs if instances.n_rows else docs.limit(0)).select(
        *named_columns(row_key=ROW_KEY), candidate_mentions.alias("found")
    )
    return _filter_mentions(
        materialize(scanned.selectExpr("row_key", f"{_HASHED_MENTIONS} AS mentions")),
        instances,
    )


def _filter_mentions(mentions: DataFrame, instances: SizedTable) -> DataFrame:
    exploded = mentions.selectExpr("row_key", "explode(mentions) AS mention").select(
        "*", "mention.instance"
    )
    matched = join_lookup(exploded, instances, ["instance"], ["row_key"], "left_semi")
    return materialize(matched.selectExpr("row_key", "array(mention) AS mentions"))


def _collect_distinct_keys(keys: DataFrame) -> np.ndarray:
    return keys.distinct().toArrow()[0].to_numpy()


def _compute_pattern_stats(fillers: DataFrame, known: SizedTable) -> DataFrame:
    """Return `(pattern, n, share)`: the distinct instance count and mean confidence, scoring unknown instances as 0."""
    return (
        join_lookup(fillers, known, ["instance"], ["pattern"], "left")
        .groupBy("pattern")
        .agg(*named_columns(n="double(count(*))", share="avg(coalesce(confidence, 0))"))
    )


def _add_unknown_counts(tallies: SizedTable, unknown_counts: DataFrame) -> DataFrame:
    """Update each pattern's statistics to include its highest observed count of unknown tokens."""
    max_counts = unknown_counts.groupBy("pattern").agg(
        *named_columns(n_others="max(n_others)")
    )
    totals = tallies.rows.join(max_counts, "pattern", "left").selectExpr(
        "*", "n + coalesce(n_others, 0) AS n_all"
    )
    return totals.selectExpr("pattern", "share * (n / n_all) AS share", "n_all AS n")


def _filter_reliable_patterns(
    tallies: DataFrame, trust: float, min_confidence: float
) -> SizedTable:
    """Add `confidence`, the Wilson lower bound scaled by `trust`, and keep patterns that meet `min_confidence`."""
    scored = tallies.selectExpr(
        "*", f"round({trust!r}D * {_WILSON_LOWER_BOUND}, 6) AS confidence"
    )
    return checkpoint_and_measure(
        scored.filter(f"confidence >= {float(min_confidence)!r}D")
    )


def _score_instances(edges: DataFrame, reliable_patterns: SizedTable) -> DataFrame:
    """Return `(instance, confidence)` for instances with reliable patterns in a sufficient share of their contexts."""
    return (
        join_lookup(edges, reliable_patterns, ["pattern"], ["instance"], "left")
        .groupBy("instance", "context")
        .agg(*named_columns(confidence="max(confidence)"))
        .groupBy("instance")
        .agg(
            *named_columns(best="max(confidence)", share="count(confidence) / count(*)")
        )
        .filter(f"share >= {MIN_CONTEXT_SHARE!r}D")
        .selectExpr("instance", "best AS confidence")
    )


def _max_confidence_by(key: str, scores: DataFrame) -> DataFrame:
    return scores.groupBy(key).agg(*named_columns(confidence="max(confidence)"))


def _extract_batch_mentions(texts: pa.Array) -> pa.Array:
    candidate_texts = pc.if_else(pc.match_substring_regex(texts, "[0-9@]"), texts, "")
    mentions = [
        _extract_text_mentions(text) if text else []
        for text in candidate_texts.to_pylist()
    ]
    return pa.array(mentions, pa.list_(pa.struct(_MENTION_FIELDS)))


def _extract_text_mentions(text: str) -> list[tuple]:
    seeds = find_base_spans(text)
    return _spans_to_mentions(text, [*seeds, *find_candidate_spans(text, seeds)])


def _extract_mentions_by_outline(
    keys: np.ndarray, shapes: list[tuple], texts: pa.Array
) -> pa.Array:
    text_list = texts.to_pylist()
    mentions = list(
        map(
            _spans_to_mentions,
            text_list,
            find_spans_by_outline(text_list, keys, shapes),
        )
    )
    return pa.array(mentions, pa.list_(pa.struct(_MENTION_FIELDS)))


def _spans_to_mentions(text: str, spans: list[Span]) -> list[tuple]:
    return [
        (*span, text[span.start : span.end], patterns_around(text, span))
        for span in spans
    ]


def _extract_slots(keys: np.ndarray, texts: pa.Array) -> pa.Array:
    """Search the batch as one text and return all slot fillers in the first row, since only distinct fillers matter."""
    fillers = find_slot_fillers(SEPARATOR.join(texts.to_pylist()), keys)
    slots = [(pattern, token, outline(token)) for pattern, token in fillers]
    return pa.array([slots, *[None] * (len(texts) - 1)], pa.list_(_SLOT_TYPE))


def _hash_patterns(patterns: pa.Array) -> pa.Array:
    return pa.array(map(pattern_key, patterns.to_pylist()), pa.int64())


def _outlines(values: pa.Array) -> pa.Array:
    return pa.array(map(outline, values.to_pylist()), _OUTLINE_TYPE)


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            text_spans and mask_spans(text, [Span(**span) for span in text_spans])
            for text, text_spans in pairs
        ],
        pa.string(),
    )

"""Queries that run the corpus operators with default parameters on a directory of tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text) and `pages`
(page_id, url, html). Arrays are returned as comma-separated strings or digests for easy comparison between runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playcut.functions.sql import is_one_of, literal
from playcut.llm.contamination import find_contamination
from playcut.llm.identifiers import BASE_KINDS
from playcut.llm.language import LanguageModel, fit_languages, identify_languages
from playcut.llm.licenses import scan_licenses
from playcut.llm.main_text import extract_main_text
from playcut.llm.mixing import assign_cyclic_weights, plan_mix
from playcut.llm.near_duplicates import JaccardJoin
from playcut.llm.personal_data import find_personal_data
from playcut.llm.quality import assess_quality
from playcut.llm.token_counts import count_tokens
from playcut.llm.unigram import UnigramModel, read_sentencepiece
from playcut.sources.tables import read_table

SQL_DIR = Path(__file__).parent / "sql"

IS_HELD_OUT = "(crc32(string(doc_id)) % 4 <=> 2)"
VOCABULARY_FILE = "piece_bpe_32k.model"


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return counts and a digest of well-formed PII per document, plus all spans as `kind:start:end`."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = {literal(kind)}))) AS n_{kind}"
        for kind in BASE_KINDS
    )
    base_spans_expr = format_spans_sql(
        f"filter(spans, span -> {is_one_of('span.kind', BASE_KINDS)})"
    )
    spans_df = find_personal_data(read_table(spark, tables, "documents")).spans()
    return spans_df.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({base_spans_expr}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's distinct shingle count and the smallest id in its near-duplicate group."""
    return JaccardJoin(read_table(spark, tables, "documents")).components()


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return the positions and labels of license mentions per document, plus the labels of all its notices."""
    return scan_licenses(read_table(spark, tables, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word_no) AS first_word",
        "array_max(places.word_no) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_table(spark, tables, "documents")
    return identify_languages(docs, fit_on_training_split(docs)).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "bigint(size(spans)) AS n_spans",
    )


def fit_on_training_split(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model, holding out a deterministic quarter of the documents for testing."""
    return fit_languages(docs.filter(f"NOT {IS_HELD_OUT}"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's main text and the path of the container element it was extracted from."""
    return extract_main_text(read_table(spark, tables, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words selected per document for a data mix with cyclic source weights (1, 2, 3, 1, ...)."""
    docs = read_table(spark, tables, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).report()


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the prose quality rules, and any failing metrics."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return assess_quality(read_table(spark, tables, "documents")).selectExpr(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "array_join(out_of_range, ',') AS out_of_range",
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark passages and a digest of the matching item ids."""
    contamination_df = find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_tokens(
    spark: SparkSession, tables: str, vocabulary: str | Path | None = None
) -> DataFrame:
    """Per document its number of tokens under a SentencePiece model, by default one in the folder `TOKENIZER_DIR`."""
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary, or set TOKENIZER_DIR to a folder that holds {VOCABULARY_FILE}"
        )
    model = UnigramModel(
        read_sentencepiece(
            vocabulary or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
    )
    return count_tokens(read_table(spark, tables, "documents"), model)

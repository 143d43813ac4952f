"""Detect license notices with an exact set-containment join between text blocks and templates.

A block matches a template if it contains at least a given fraction of the template's distinct words, in any order.
With words sorted by ascending frequency, the first shared word must fall in a short prefix of the template (prefix
filter), and enough words must follow it in the block (positional filter). Only pairs that pass are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from playcut.functions.sql import evaluate_once, is_one_of, literal, named_columns
from playcut.llm.documents import PLAIN_WORD, lower_ascii, extract_words
from playcut.sources.scratch import materialize

# License names that match wherever their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# A distinctive sentence from each license's standard notice.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike License"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "Released under the MIT License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# A block ends at a blank line or a line break after a sentence end, so a wrapped sentence stays in one block.
BLOCK_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*+\n))"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 90,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Find license phrases and all blocks that match a template in each `(doc_id, text)` row.

    Returns one row per input row, including duplicates and null ids. Null text is treated as empty, and text is never
    truncated. Other columns are ignored, and empty input produces no rows.

    Args:
        docs: Documents to scan.
        templates: `(label, text)` pairs, which are broadcast.
        min_percent: Minimum percentage of a template's distinct words that a block must contain.
        phrases: Mapping from phrase to license label.

    Returns:
        `doc_id`; `n_words`; `places`, the phrase positions as `(word_no, label)`; `matches`, all template matches as
        `(block_no, label, containment)`; the sorted `labels` from both; and `score`, the highest containment (1 if a
        phrase is found, 0 if nothing is). A match contributes no label if a longer template matches a strict superset
        of its words in the same block. Tied matches all contribute their labels.
    """
    word_sets = [(label, set(_tokenize(text))) for label, text in templates]
    if not (
        0 < min_percent <= 100
        and phrases
        and word_sets
        and all(words for _, words in word_sets)
    ):
        raise ValueError(
            "a scan needs phrases, templates with words, and a percentage from 1 to 100"
        )
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))

    scanned_df = materialize(_scan_texts(docs, vocabulary, phrases))
    blocks_df = scanned_df.selectExpr(
        "row_no", "posexplode(blocks) AS (block_no, tokens)"
    )
    matches_df = _containment_join(
        blocks_df,
        word_sets,
        _sort_words_by_frequency(blocks_df, vocabulary),
        min_percent,
    )
    return scanned_df.join(
        _aggregate_by_document(matches_df), "row_no", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "places",
        "coalesce(matches, array()) AS matches",
        "sort_array(array_union(places.label, coalesce(labels, array()))) AS labels",
        "greatest(array_max(matches.containment), if(size(places) > 0, 1D, 0D)) AS score",
    )


def _scan_texts(
    docs: DataFrame, vocabulary: Sequence[str], phrases: Mapping[str, str]
) -> DataFrame:
    """Tokenize texts and find phrases in a single pass. Blocks keep only template words, since no others can match."""
    blocks_expr = f"split(coalesce({lower_ascii('text')}, ''), {literal(BLOCK_BREAK)})"
    tokenized_df = docs.selectExpr(
        "doc_id",
        f"transform({blocks_expr}, piece -> {extract_words('piece', PLAIN_WORD)}) AS blocks",
    )
    tokens_expr = (
        f"array_distinct(filter(block, word -> {is_one_of('word', vocabulary)}))"
    )
    position_exprs = ", ".join(
        _find_phrase_positions(_tokenize(phrase), label)
        for phrase, label in phrases.items()
    )
    return tokenized_df.selectExpr("*", "flatten(blocks) AS words").selectExpr(
        "monotonically_increasing_id() AS row_no",
        "doc_id",
        "bigint(size(words)) AS n_words",
        f"sort_array(concat({position_exprs})) AS places",
        f"transform(blocks, block -> {tokens_expr}) AS blocks",
    )


def _find_phrase_positions(phrase: Sequence[str], label: str) -> str:
    match_condition = " AND ".join(
        f"get(words, at + {offset}) = {literal(word)}"
        for offset, word in enumerate(phrase)
    )
    starts_expr = f"if(array_contains(words, {literal(phrase[0])}), sequence(0, size(words) - 1), array())"
    position_expr = f"named_struct('word_no', bigint(at), 'label', {literal(label)})"
    return f"transform(filter({starts_expr}, at -> {match_condition}), at -> {position_expr})"


def _sort_words_by_frequency(
    blocks_df: DataFrame, vocabulary: Sequence[str]
) -> list[str]:
    """Sort the template vocabulary by the number of blocks containing each word, rarest first."""
    counts = dict(
        blocks_df.selectExpr("explode(tokens) AS token")
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _containment_join(
    blocks_df: DataFrame,
    word_sets: Sequence[tuple[str, set[str]]],
    token_order: Sequence[str],
    min_percent: int,
) -> DataFrame:
    """Return `(row_no, block_no, label, shared, containment)` for each matching block-template pair."""
    prefixes_df = _build_template_prefixes(
        blocks_df.sparkSession, word_sets, token_order, min_percent
    )
    min_overlap, prefix_tokens = prefixes_df.selectExpr(
        "min(needed)", "collect_set(token)"
    ).first()
    sorted_tokens_expr = evaluate_once(
        f"array_intersect({_string_array_literal(token_order)}, tokens)"
    )
    length_filter = f"size(tokens) >= {min_overlap}"
    positional_filter = "size(tokens) - position >= needed"
    probes_df = (
        blocks_df.filter(
            f"{length_filter} AND exists(tokens, token -> {is_one_of('token', prefix_tokens)})"
        )
        .selectExpr("row_no", "block_no", f"{sorted_tokens_expr} AS tokens")
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (position, token)",
        )
    )
    return (
        probes_df.join(broadcast(prefixes_df), "token")
        .filter(positional_filter)
        .selectExpr(
            "*", f"{evaluate_once('array_intersect(template, tokens)')} AS shared"
        )
        .filter("size(shared) >= needed AND get(shared, 0) = token")
        .selectExpr(
            "row_no",
            "block_no",
            "label",
            "shared",
            "size(shared) / size(template) AS containment",
        )
    )


def _build_template_prefixes(
    spark: SparkSession,
    word_sets: Sequence[tuple[str, set[str]]],
    token_order: Sequence[str],
    min_percent: int,
) -> DataFrame:
    """Return one row per prefix `token` of each `template`, with the minimum overlap for a match as `needed`."""
    rank = {word: index for index, word in enumerate(token_order)}
    rows = ", ".join(
        f"({literal(label)}, {_string_array_literal(sorted(words, key=rank.get))})"
        for label, words in word_sets
    )
    return (
        spark.sql(f"SELECT * FROM VALUES {rows} AS templates(label, template)")
        .selectExpr(
            "*", f"int((size(template) * {min_percent:d} + 99) DIV 100) AS needed"
        )
        .selectExpr(
            "*", "explode(slice(template, 1, size(template) - needed + 1)) AS token"
        )
    )


def _aggregate_by_document(matches_df: DataFrame) -> DataFrame:
    """Return `(row_no, matches, labels)` for each document with at least one match."""
    is_strict_superset = (
        "size(other) > size(shared) AND size(array_except(shared, other)) = 0"
    )
    aggregations = named_columns(
        matches="sort_array(collect_list(struct(block_no, label, containment)))",
        labels="collect_set(label) FILTER (WHERE NOT is_outdone)",
    )
    return (
        matches_df.repartition("row_no")
        .selectExpr(
            "*", "collect_list(shared) OVER (PARTITION BY row_no, block_no) AS rivals"
        )
        .selectExpr("*", f"exists(rivals, other -> {is_strict_superset}) AS is_outdone")
        .groupBy("row_no")
        .agg(*aggregations)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(PLAIN_WORD, text.encode().lower().decode())


def _string_array_literal(texts: Sequence[str]) -> str:
    return f"array({', '.join(map(literal, texts))})"

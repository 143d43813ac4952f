"""Test quality rules against a reference implementation and the labels in the sample tables."""

from collections import Counter

import pytest

from playcut.llm.quality import QualityRule, assess_quality
from playcut.llm.queries import quality_verdicts
from playcut.sources.tables import read_table
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(doc_id, text):
    words = WHITESPACE_TOKEN_PATTERN.findall(text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if WHITESPACE_TOKEN_PATTERN.search(line)
    ]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_sentences(n_lines, template="{} and the end."):
    return "\n".join(
        template.format(generate_text(line_no, 12)) for line_no in range(n_lines)
    )


def test_metrics_match_reference(spark):
    texts = [
        "a b",
        "a a a",
        "a a a a",
        "x\nx\r\nx\n \n \nx",
        "ab c d a bc d",
        "<#$|> A b c a b c",
    ]
    texts += [generate_text(seed, 90, ["a", "b", "\n", " "]) for seed in range(30)]
    rows = [*enumerate(texts), *make_edge_case_rows(), (99, "la " * 50_000)]
    assert to_multiset(
        assess_quality(create_documents_df(spark, rows)).select(METRIC_COLUMNS)
    ) == to_multiset(reference_quality_metrics(*row) for row in rows)


def test_thresholds_are_inclusive(spark):
    repeated_text = f"{generate_text(1, 13)} {generate_text(1, 13)}"
    rows = [
        (1, generate_text(2, 50)),
        (2, generate_text(2, 49)),
        (3, f"{repeated_text} {generate_text(2, 26)}"),
        (4, f"{repeated_text} {generate_text(2, 25)}"),
    ]
    verdicts_df = assess_quality(create_documents_df(spark, rows), rules=[]).select(
        "doc_id", "kept"
    )
    assert dict(verdicts_df.collect()) == {1: True, 2: False, 3: True, 4: False}


def test_each_rule_reports_its_out_of_range_metric(spark):
    text_by_failed_metric = {
        None: generate_sentences(8),
        "symbols_per_word": generate_sentences(8, "{} #### and the end."),
        "stop_word_share": generate_text(1, 100),
        "bullet_line_share": generate_sentences(8, "- {} and the end."),
        "cut_line_share": generate_sentences(8, "{} and the end..."),
        "upper_line_share": generate_sentences(8).upper(),
        "mean_word_length": generate_sentences(8, "{} and the " + "x" * 200),
        "dup_line_share": generate_sentences(8) + "\nit" * 12,
    }
    actual_df = assess_quality(
        create_documents_df(spark, enumerate(text_by_failed_metric.values()))
    ).select("doc_id", "out_of_range", "kept")
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, [metric] if metric else [], not metric)
        for doc_id, metric in enumerate(text_by_failed_metric)
    )


def test_custom_rules_are_applied_and_validated(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 60)), (2, generate_text(1, 61))]
    )
    assert dict(
        assess_quality(docs_df, [QualityRule("n_words", at_most=60)])
        .select("doc_id", "kept")
        .collect()
    ) == {1: True, 2: False}
    with pytest.raises(ValueError, match="unknown measure"):
        assess_quality(docs_df, [QualityRule("beauty")])


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []


def test_verdicts_match_labels_without_shuffle_or_python_udfs(spark, data_dir):
    verdicts_df = quality_verdicts(spark, str(data_dir / "sf0.01"))
    plan = get_physical_plan(verdicts_df.filter("kept"))
    assert [
        plan.count(keyword) for keyword in ("Exchange", "Python", "sort_array")
    ] == [0, 0, 1]
    labelled_df = verdicts_df.join(
        read_table(spark, str(data_dir / "sf0.01"), "labels"), "doc_id"
    ).filter("NOT base_failed")
    pass_rate_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rate_by_label[1] > 0.99
    assert pass_rate_by_label[0] < 0.05

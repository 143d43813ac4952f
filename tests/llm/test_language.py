"""Test span detection on synthetic languages, Viterbi decoding against a reference, and held-out accuracy."""

import numpy as np
import pytest

from playcut.llm.language import (
    fit_languages,
    identify_languages,
    filter_by_language_score,
)
from playcut.llm.queries import document_languages, fit_on_training_split
from playcut.llm.viterbi import decode_labels
from playcut.sources.tables import read_table
from tests.helpers import to_multiset
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

SYLLABLES = {
    "north": ["ka", "lo", "mi", "ten", "sur", "va", "dor", "pe", "nul", "ish"],
    "south": ["ção", "qui", "zé", "bra", "lo", "gho", "fu"],
    "east": ["да", "ми", "ров", "ск", "ое"],
    "far": ["山", "水", "人", "大", "天"],
}


def generate_language_text(lang, n_words, seed="test"):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 80, n), lang)
        for lang in SYLLABLES
        for n in range(10)
    ]
    return fit_languages(
        create_documents_df(
            spark, [*rows, (1, None, "north"), (2, "12 34", "digits"), (3, "αβγ", None)]
        )
    )


def reference_best_score(scores, penalties):
    totals = np.zeros(scores.shape[1], int)
    for row, penalty in zip(scores, penalties, strict=True):
        totals = np.maximum(totals, totals.max() - penalty) + row
    return totals.max()


@pytest.mark.parametrize(
    ("n_places", "penalty"),
    [(0, 5), (1, 5), (128, 9), (129, 9), (3000, 12), (3000, 500)],
)
def test_viterbi_achieves_optimal_score(n_places, penalty):
    rng = np.random.default_rng(n_places)
    scores = rng.integers(-9, 1, (n_places, 3), np.int32)
    penalties = np.where(rng.random(n_places) < 0.001, 0, penalty).astype(np.int32)
    labels = decode_labels(scores, penalties)
    total = (
        scores[np.arange(n_places), labels].sum()
        - penalties[1:][labels[1:] != labels[:-1]].sum()
    )
    assert total == reference_best_score(scores, penalties)


def test_detects_spans_in_mixed_language_text(spark, model):
    segments = [
        ("north", generate_language_text("north", 30)),
        ("south", generate_language_text("south", 12).upper()),
        ("east", generate_language_text("east", 1)),
    ]
    mixed_text = (
        "😀 "
        + ", ".join(segment for _, segment in segments)
        + generate_language_text("far", 1)
    )
    loanword_text = f"{generate_language_text('north', 9)} {generate_language_text('south', 2)} {generate_language_text('north', 9)}"
    mixed_row, loanword_row = sorted(
        identify_languages(
            create_documents_df(spark, [(1, mixed_text), (2, loanword_text)]), model
        ).collect()
    )
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in mixed_row.spans
    ] == [*segments, ("far", generate_language_text("far", 1))]
    assert mixed_row.lang_pred == "north"
    assert 0.6 < mixed_row.score < 0.8
    assert (loanword_row.spans, loanword_row.score) == (
        [("north", 0, len(loanword_text))],
        1.0,
    )


def test_prediction_depends_only_on_document_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "lo"),
        (2, "αβγ δε"),
        (3, "́ Ⅷ ²"),
        (4, generate_language_text("south", 5), "north"),
    ]
    single_partition_df = identify_languages(
        create_documents_df(spark, rows).coalesce(1), model
    )
    assert to_multiset(single_partition_df) == to_multiset(
        identify_languages(create_documents_df(spark, rows[::-1]).repartition(8), model)
    )
    predictions = {
        row.doc_id: (row.lang_pred, row.score) for row in single_partition_df.collect()
    }
    assert {predictions[doc_id] for doc_id in (-1, -2, -3, -5, 3)} == {("und", 0)}
    assert (predictions[-8], predictions[4][0], predictions[2]) == (
        ("north", 1),
        "south",
        (model.languages[0], 0),
    )
    assert (set(model.languages), single_partition_df.count()) == (
        set(SYLLABLES),
        len(rows),
    )


def test_filter_keeps_only_documents_with_dominant_known_language(spark, model):
    valid_rows = [
        (1, generate_language_text("north", 20)),
        (1, generate_language_text("north", 20)),
        (None, generate_language_text("east", 3)),
    ]
    multilingual_text = " ".join(generate_language_text(lang, 20) for lang in SYLLABLES)
    docs_df = create_documents_df(
        spark,
        [*valid_rows, (2, None), (3, "1 2 3"), (4, "αβγ δε"), (5, multilingual_text)],
    )
    assert to_multiset(filter_by_language_score(docs_df, model)) == to_multiset(
        create_documents_df(spark, valid_rows)
    )


def test_empty_tables(spark, model):
    assert identify_languages(create_documents_df(spark, []), model).collect() == []
    unlabelled_df = create_documents_df(spark, [(1, "word"), (2, "123")])
    empty_model = fit_languages(unlabelled_df)
    assert to_multiset(identify_languages(unlabelled_df, empty_model)) == to_multiset(
        [(1, "und", 0.0, []), (2, "und", 0.0, [])]
    )
    assert to_multiset(
        filter_by_language_score(unlabelled_df, empty_model).select("doc_id")
    ) == to_multiset([(1,)])


def test_held_out_documents_are_excluded_from_training_and_classified_accurately(
    spark, data_dir
):
    tables_dir = str(data_dir / "sf0.01")
    docs_df = read_table(spark, tables_dir, "documents")
    held_out_df = (
        document_languages(spark, tables_dir).filter("held_out").join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97
    assert fit_on_training_split(held_out_df).languages == ()

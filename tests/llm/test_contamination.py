"""Test winnowing-based contamination detection against a brute-force sliding-window search."""

import random

import pytest

from playcut.llm import contamination
from playcut.llm.contamination import drop_contaminated, find_contamination
from playcut.operators.joins import BROADCAST_BYTES_SETTING
from tests.helpers import to_multiset, create_df, get_physical_plan, settings
from tests.llm.corpus import (
    WORD_PATTERN,
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id bigint, text string")
    )


def compute_expected_matches(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = WORD_PATTERN.findall(lower_ascii(text))
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = tuple(WORD_PATTERN.findall(lower_ascii(text)))
        candidate_spans = (
            (start, start + n)
            for n in set(map(len, item_ids_by_ngram))
            for start in range(len(words) - n + 1)
        )
        spans = sorted(
            (start, end)
            for start, end in candidate_spans
            if words[start:end] in item_ids_by_ngram
        )
        n_matched_words = len({position for span in spans for position in range(*span)})
        item_ids = sorted(
            {
                str(matched_id)
                for start, end in spans
                for matched_id in item_ids_by_ngram[words[start:end]] - {None}
            }
        )
        yield doc_id, len(
            words
        ), spans, n_matched_words, item_ids, n_matched_words > 0 and 20 * n_matched_words >= len(
            words
        )


@pytest.mark.parametrize("window", [13, 20])
def test_finds_all_shared_ngrams(spark, window, either_size):
    rng = random.Random(window)
    items = [
        (length, generate_text(length, length)) for length in (*range(1, 16), 40, 100)
    ]
    items += [
        (None, generate_text("no id", 30)),
        (9, generate_text("twice", 20)),
        (200, items[-1][1]),
        (201, None),
        (202, "?!"),
    ]
    items += [
        (203, generate_text("repeated", 14)),
        (204, " ".join(generate_text("long", 60_000).split()[-13:])),
    ]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, rng.randrange(len(words) + 1)])
        return (
            rng.choice([" ", ", ", "\n"])
            .join(words[start : start + rng.randrange(10, 24)])
            .title()
        )

    rows = [
        (
            n,
            f"{sample_excerpt()} {generate_text(-n, rng.choice([0, 3, 600]))} {sample_excerpt()}",
        )
        for n in range(150)
    ] + make_edge_case_rows()
    result_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items), window
    )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_matches(rows, items, window)
    )


def test_handles_passage_shared_by_most_documents_and_items(spark, as_if_large):
    items = [
        (n, f"{generate_text(n, 5)} {generate_text('shared', 14)}") for n in range(20)
    ]
    rows = [
        (n, f"{generate_text(n, 5)} {generate_text('shared', 12 + n % 3)}")
        for n in range(40)
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_matches(rows, items, 13)
    )


def test_text_is_not_shuffled_when_matches_exceed_broadcast_threshold(
    spark, monkeypatch
):
    original_materialize = contamination.materialize
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(contamination, "materialize", materialize_spy)
    items = [(1, generate_text("item", 20))]
    rows = [(n, f"{generate_text(n, 5)} {items[0][1]}") for n in range(100)]
    with settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        result_df = find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_matches(rows, items, 13)
    )
    assert plans and not any("Exchange" in plan for plan in plans)


def test_drops_documents_at_five_percent_overlap_and_preserves_others(spark):
    item_text = generate_text("item", 13)
    clean_rows = [(1, f"{item_text} {generate_text(1, 248)}"), *make_edge_case_rows()]
    docs_df = create_documents_df(
        spark,
        [
            *clean_rows,
            (2, f"{item_text} {generate_text(1, 247)}"),
            (None, item_text),
            (-6, item_text),
        ],
    )
    result_df = drop_contaminated(docs_df, create_benchmark_df(spark, [(1, item_text)]))
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df) == to_multiset(create_documents_df(spark, clean_rows))


def test_empty_tables(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    result_df = find_contamination(
        create_documents_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
    )
    assert to_multiset(result_df) == to_multiset([(1, 2, [], 0, [], False)])

"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from playcut.llm import near_duplicates, shingle_sets, signature_trees
from playcut.llm.near_duplicates import JaccardJoin
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    create_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
)


def shingles(text, width):
    words = WHITESPACE_TOKEN_PATTERN.findall(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_similar_pairs(doc_shingles, min_percent):
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(doc_shingles), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and 100 * overlap >= min_percent * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            yield a, b, overlap / (len(shingles_a) + len(shingles_b) - overlap)


def reference_connected_components(rows, width=5, min_percent=80):
    doc_shingles = [shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b, _ in reference_similar_pairs(doc_shingles, min_percent):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingle_set, label in zip(rows, doc_shingles, labels, strict=True):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels, strict=True)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingle_set), min(member_ids, default=None)


def generate_near_duplicates(seed, n_texts):
    """Generate distinct texts, mostly by editing a few words of earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 60)]
    while len(texts) < n_texts:
        words = rng.choice(texts).split()
        for _ in range(rng.randint(1, 1 + len(words) // 40)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = generate_text(
                rng.random(), rng.randrange(4)
            ).split()
        unrelated_text = generate_text(rng.random(), rng.choice([3, 8, 30, 200, 1500]))
        texts = list(
            dict.fromkeys(
                [*texts, unrelated_text if rng.random() < 0.1 else " ".join(words)]
            )
        )
    return texts


@pytest.mark.parametrize(
    ("width", "min_percent", "branch_sets"), [(5, 80, 1024), (5, 80, 2), (2, 50, 7)]
)
def test_links_match_brute_force(spark, monkeypatch, width, min_percent, branch_sets):
    monkeypatch.setattr(signature_trees, "UPPER_FAN_OUT", 4)
    texts = generate_near_duplicates(branch_sets, 200)
    join = JaccardJoin(
        create_documents_df(spark, enumerate(texts)), width, min_percent, branch_sets
    )
    expected = to_multiset(
        reference_similar_pairs([shingles(text, width) for text in texts], min_percent)
    )
    assert len(expected) > 100
    assert to_multiset(join.links()) == expected


def test_link_counts_match_brute_force(spark):
    rows = [
        *enumerate(
            random.Random(2).choices(
                [*generate_near_duplicates(5, 60), "", None], k=150
            )
        ),
        *make_edge_case_rows(2000),
    ]
    endpoints = [
        endpoint
        for *pair, _ in reference_similar_pairs(
            [shingles(text, 5) for _, text in rows], 80
        )
        for endpoint in pair
    ]
    expected = [
        (doc_id, endpoints.count(row_index))
        for row_index, (doc_id, _) in enumerate(rows)
    ]
    assert to_multiset(
        JaccardJoin(create_documents_df(spark, rows)).link_counts()
    ) == to_multiset(expected)


@pytest.mark.parametrize("branch_sets", [1024, 1])
def test_components_match_brute_force(spark, branch_sets):
    texts = generate_near_duplicates(3, 250) + [
        "a b",
        "A\tB",
        "b a",
        "a b c d",
        "a b c d e",
        "É",
        "é",
        "",
        None,
    ]
    rows = [
        *enumerate(random.Random(1).choices(texts, k=60) + texts),
        *make_edge_case_rows(),
    ]
    rows.append((999, f"{generate_text('long', 55_000)} end"))
    assert to_multiset(
        JaccardJoin(
            create_documents_df(spark, rows), branch_sets=branch_sets
        ).components()
    ) == to_multiset(reference_connected_components(rows))


def test_handles_large_duplicate_clusters_and_shared_passage(spark, as_if_large):
    body = generate_text("body", 84)
    texts = [generate_text("copy", 30)] * 40 + [
        f"{body} {generate_text(n, 3)}" for n in range(40)
    ]
    texts += [
        f"{generate_text('passage', 84)} {generate_text(n, 9 + n % 8)}"
        for n in range(40)
    ]
    rows = list(enumerate(texts))
    assert to_multiset(
        JaccardJoin(create_documents_df(spark, rows), branch_sets=8).components()
    ) == to_multiset(reference_connected_components(rows))


def test_block_size_is_bounded_with_many_duplicates_and_text_is_shuffled_once(
    spark, monkeypatch, either_size
):
    original_report, plans = shingle_sets._report, []

    def report_with_size_check(block, *args):
        assert len(block) < 50
        return original_report(block, *args)

    def profile_sets_spy(*args):
        profiles_df = shingle_sets.profile_sets(*args)
        profiles_df.collect()
        plans.append(get_physical_plan(profiles_df))
        return profiles_df

    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(shingle_sets, "_report", report_with_size_check)
    monkeypatch.setattr(near_duplicates, "profile_sets", profile_sets_spy)
    rows = [
        (7, generate_text(1, 40)),
        (None, generate_text(1, 40)),
        (None, generate_text(2, 40)),
        (None, None),
    ] * 70
    rows += [
        (3, generate_text(1, 41)),
        (4, generate_text(2, 41)),
        (5, generate_text(3, 40)),
        (6, generate_text(3, 40)),
    ]
    assert to_multiset(
        JaccardJoin(create_documents_df(spark, rows)).components()
    ) == to_multiset(reference_connected_components(rows))
    assert re.search(r"ReusedExchange .*text#.*hashpartitioning\(block", plans[0])


def test_candidate_count_is_linear_in_cluster_size_and_zero_for_shared_template(spark):
    similar_texts = [
        f"{generate_text('body', 100)} {generate_text(n, 5)} {n}" for n in range(400)
    ]
    templated_texts = [
        f"{generate_text('template', 100)} {n} {generate_text(-n, 18)}"
        for n in range(400)
    ]
    forest = JaccardJoin(
        create_documents_df(spark, enumerate(similar_texts + templated_texts))
    ).forest
    best_candidates_df = forest.best_candidates()
    assert best_candidates_df.count() == len(similar_texts) - 1
    components_df = best_candidates_df.selectExpr(
        "explode(array(a, b)) AS node", "-1L AS label"
    ).distinct()
    assert forest.all_candidates(components_df).count() == 0


def test_deduplication_keeps_one_row_per_cluster(spark):
    nine_words = generate_text(1, 9)
    eight_words = nine_words.rsplit(" ", 1)[0]
    seven_words = nine_words.rsplit(" ", 2)[0]
    expected_rows = [
        (1, nine_words),
        (3, seven_words),
        (4, None),
        (4, None),
        (5, ""),
        (6, "twice"),
        (None, "no id"),
        (1, "same id"),
    ]
    duplicate_rows = [
        (2, eight_words),
        (None, nine_words),
        (7, nine_words.upper()),
        (6, "twice"),
        (None, "no id"),
    ]
    join = JaccardJoin(create_documents_df(spark, duplicate_rows + expected_rows))
    assert join.deduplicated().columns == create_documents_df(spark, []).columns
    assert to_multiset(join.deduplicated()) == to_multiset(
        create_documents_df(spark, expected_rows)
    )
    assert to_multiset(
        join.copies().filter("NOT doc_id <=> representative")
    ) == to_multiset([(None, 1), (5, 4)])


def test_empty_table(spark):
    join = JaccardJoin(create_documents_df(spark, []))
    assert (
        join.components().collect()
        == join.links().collect()
        == join.deduplicated().collect()
        == []
    )
    assert join.link_counts().collect() == []

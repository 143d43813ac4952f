"""Test mix targets against a reference water-filling algorithm, and check sampling rate and copy count invariants."""

import math
import random
from collections import Counter, defaultdict

import pytest

from playcut.llm import mixing
from playcut.llm.mixing import assign_cyclic_weights, plan_mix
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import create_documents_df, make_edge_case_rows


def generate_corpus(n_docs_by_source, seed=7):
    rng = random.Random(seed)
    sources = [
        source for source, n_docs in n_docs_by_source.items() for _ in range(n_docs)
    ]
    return [
        (n, "w " * rng.randrange(60), rng.choice(["x", "y", None]), name)
        for n, name in enumerate(sources)
    ]


def create_weights_df(spark, rows):
    return create_df(spark, rows, "source string, weight double")


def reference_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}, {}
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, allocation in allocations.items()
            if allocation > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def group_by_source(report_df):
    rows_by_source = defaultdict(list)
    for row in report_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_each_source_is_within_half_a_document_of_target_size(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(mixing, "BINS", 16)
    rows = generate_corpus(
        {"hot": 150, "": 30, "B": 2, "a": 12, "é": 20, "￮": 25, "😀": 1, None: 40}
    )
    docs_df = create_documents_df(spark, [*rows, (-1, None, "x", "wordless")])
    rows_by_source = group_by_source(
        plan_mix(docs_df, assign_cyclic_weights(docs_df)).report()
    )
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert sum(sizes.values()) == sum(len(row[1].split()) for row in rows)
    for source, target in reference_target_sizes(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
            for row in source_rows
            if row.size
        )


def test_sampling_rates_are_adjusted_to_preserve_language_distribution(spark):
    stratum_counts = {("x", "p"): 160, ("y", "p"): 40, ("x", "q"): 40, ("y", "q"): 160}
    rows = [
        (n, "w " * 10, *stratum)
        for n, stratum in enumerate(Counter(stratum_counts).elements())
    ]
    report_df = plan_mix(
        create_documents_df(spark, rows),
        create_weights_df(spark, [("p", 3.0), ("q", 1.0)]),
    ).report()
    rates = {rows[row.doc_id][2:]: row.rate for row in report_df.collect()}
    assert 160 * rates["x", "p"] + 40 * rates["y", "p"] == pytest.approx(300, rel=1e-3)
    # Sampling by source alone would give the first language a 65% share.
    assert 0.5 < (160 * rates["x", "p"] + 40 * rates["x", "q"]) / 400 < 0.54
    odds = {stratum: rate / (3 - rate) for stratum, rate in rates.items()}
    assert odds["x", "p"] / odds["y", "p"] == pytest.approx(
        odds["x", "q"] / odds["y", "q"]
    )


def test_source_weights_take_precedence_over_language_distribution(spark):
    rows = [(n, "w " * 10, source, source) for n, source in enumerate("pqrs" * 25)]
    weights_df = create_weights_df(
        spark,
        [("p", 2.0), ("p", 1.0), ("q", 1.0), ("r", -1.0), ("s", None), ("absent", 9.0)],
    )
    rows_by_source = group_by_source(
        plan_mix(create_documents_df(spark, rows), weights_df, total_words=800).report()
    )
    sampled_sizes = {
        source: sum(row.taken for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    assert sampled_sizes == {"p": 600, "q": 200, "r": 0, "s": 0}


def test_mix_matches_reported_copy_counts_regardless_of_partitioning(spark):
    rows = [
        *generate_corpus({"a": 60, "b": 9}),
        *((*row, None, "odd") for row in make_edge_case_rows()),
    ]
    docs_df = create_documents_df(spark, rows)
    repartitioned_df = create_documents_df(spark, rows[::-1]).repartition(5)
    report_rows = plan_mix(docs_df, assign_cyclic_weights(docs_df)).report().collect()
    mix_plan = plan_mix(repartitioned_df, assign_cyclic_weights(repartitioned_df))
    assert to_multiset(mix_plan.report()) == to_multiset(report_rows)
    assert len(report_rows) == len(rows)
    mixed_df = mix_plan.apply(docs_df.selectExpr("*", "'own' AS copy_no"))
    assert mixed_df.columns == [*docs_df.columns, "copy_no"]
    assert set(to_multiset(mixed_df.drop("copy_no"))) <= set(to_multiset(docs_df))
    expected_copies = (
        (row.doc_id, n + 1) for row in report_rows for n in range(row.copies)
    )
    assert to_multiset(mixed_df.select("doc_id", "copy_no")) == to_multiset(
        expected_copies
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")], [(1, "a b"), (2, "c")]])
def test_reweighting_is_noop_for_empty_or_single_source_corpus(spark, rows):
    docs_df = create_documents_df(spark, rows)
    report_df = plan_mix(docs_df, assign_cyclic_weights(docs_df)).report()
    assert to_multiset(report_df.select("doc_id", "taken")) == to_multiset(
        (doc_id, len((text or "").split())) for doc_id, text in rows
    )

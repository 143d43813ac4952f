"""Tests for code sequence distances, frequent patterns and near duplicates against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise

import pytest

from playcut.analytics import similarity
from playcut.analytics.patterns import mine_frequent_patterns
from playcut.analytics.repeats import find_self_repeats
from playcut.analytics.sequences import compute_code_drift, compute_successive_distances
from playcut.operators.slicing import checkpoint_and_slice
from tests import made_up
from tests.helpers import to_multiset, create_df, get_physical_plan, settings


def edit_distance(first, second):
    costs = list(range(len(second) + 1))
    for row, a in enumerate(first, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(second):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def jaccard(first, second):
    a, b = (
        {tuple(codes[n : n + 3]) for n in range(len(codes) - 2)}
        for codes in (first, second)
    )
    return len(a & b) / len(a | b) if min(len(a), len(b)) >= 5 else 0


def test_edit_distance_treats_each_code_as_one_token(spark, either_size):
    long_rows = [
        (1000 + n, *row)
        for n, *row in made_up.code_sequences(
            13, n_segments=12, n_codes=3000, longest=500
        )
    ]
    rows = made_up.code_sequences(12) + long_rows
    expected = []
    for earlier, later in pairwise(
        sorted(rows, key=lambda row: (row[1], row[2], row[5], row[0]))
    ):
        if earlier[1:3] == later[1:3]:
            distance = edit_distance(earlier[4], later[4])
            expected.append(
                (
                    later[0],
                    earlier[0],
                    distance,
                    distance / max(len(earlier[4]), len(later[4])),
                )
            )
    assert to_multiset(
        compute_successive_distances(create_df(spark, rows, made_up.SEQUENCE_SCHEMA))
    ) == to_multiset(expected)


def test_min_support_threshold_is_inclusive(spark, either_size):
    sequences = made_up.code_sequences(14, n_segments=123, n_codes=6)
    rows = [(n, "team" if n < 60 else "personal", *rest) for n, _, *rest in sequences]
    segment_counts = Counter(row[1] for row in rows)
    support_counts = Counter()
    for _, kind, _, _, codes, _ in rows:
        support_counts.update(
            {
                (kind, pattern)
                for length in (2, 3, 4)
                for pattern in combinations(codes, length)
            }
        )
    expected = [
        (kind, ">".join(pattern), len(pattern), n, n / segment_counts[kind])
        for (kind, pattern), n in support_counts.items()
        if 20 * n >= segment_counts[kind]
    ]
    assert any(support == 1 / 20 for *_, support in expected)
    assert to_multiset(
        mine_frequent_patterns(create_df(spark, rows, made_up.SEQUENCE_SCHEMA))
    ) == to_multiset(expected)


def test_near_duplicates_match_brute_force(spark, either_size):
    rng, rows = random.Random(15), []
    templates = [
        [str(rng.randrange(30)) for _ in range(rng.choice([6, 25, 40]))]
        for _ in range(25)
    ]
    for segment_id in range(500):
        codes = list(rng.choice([templates[1], rng.choice(templates)]))
        for _ in range(rng.randrange(4)):
            codes[rng.randrange(len(codes))] = str(rng.randrange(30))
        rows.append(
            (segment_id, "team", rng.choice("aaabcd"), rng.choice("12"), codes, 0)
        )
    expected = {
        (a[0], b[0]): score
        for a in rows
        for b in rows
        if a[2] != b[2] and a[3] == b[3] and (score := jaccard(a[4], b[4])) >= 0.7
    }
    actual = similarity.find_similar(
        create_df(spark, rows, made_up.SEQUENCE_SCHEMA)
    ).collect()
    assert all(
        row.similarity == pytest.approx(expected[row.segment_id, row.match_id])
        for row in actual
    )
    assert sorted(row.segment_id for row in actual) == sorted(
        {left_id for left_id, _ in expected}
    )
    assert len(actual) > 51


def test_similarity_threshold_is_inclusive(spark):
    codes = [str(n) for n in range(12)]
    rows = [
        (1, "team", "a", "1", codes, 0),
        (2, "team", "b", "1", codes[:9], 0),
        (3, "team", "c", "1", codes[4:], 0),
    ]
    assert to_multiset(
        similarity.find_similar(create_df(spark, rows, made_up.SEQUENCE_SCHEMA))
    ) == to_multiset([(1, 2, 0.7), (2, 1, 0.7)])


def test_large_near_duplicate_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    template = [str(n) for n in range(40)]
    n_copies = 1000
    rows = [(n, "team", "busy", "1", [*template, f"x{n}"], 0) for n in range(n_copies)]
    rows.append((n_copies, "team", "other", "1", template[:28], 0))
    rows += [
        (-1 - n, "team", f"role{n}", "2", [*template, f"x{n}"], 0)
        for n in range(n_copies)
    ]
    n_similar = len(rows)
    # These rows also share the template, but their unique suffixes put them below the similarity threshold.
    rows += [
        (
            5000 + n,
            "team",
            f"role{n}",
            "3",
            template + [f"{n}-{k}" for k in range(10)],
            0,
        )
        for n in range(n_copies)
    ]
    candidate_counts = []
    original_best_matches = similarity._best_matches

    def best_matches_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_best_matches(candidates, *args)

    monkeypatch.setattr(similarity, "_best_matches", best_matches_spy)
    assert (
        similarity.find_similar(create_df(spark, rows, made_up.SEQUENCE_SCHEMA)).count()
        == n_copies
    )
    assert sum(candidate_counts) < 30 * n_similar


def test_comparisons_scale_linearly_with_unmatched_segments(spark, monkeypatch):
    candidate_counts = []
    original_best_matches = similarity._best_matches
    totals = []

    def best_matches_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_best_matches(candidates, *args)

    monkeypatch.setattr(similarity, "_best_matches", best_matches_spy)
    for n_segments in (600, 6000):
        rng = random.Random(n_segments)
        rows = [
            (n, "team", f"role{n}", "1", rng.choices("abcdefgh", k=20), 0)
            for n in range(n_segments)
        ]
        near_duplicates = [
            (-1 - n, "team", "copier", "1", [*rows[n][4][:17], *"zzz"], 0)
            for n in range(30)
        ]
        expected = {
            segment_id
            for n in range(30)
            if jaccard(rows[n][4], near_duplicates[n][4]) >= 0.7
            for segment_id in (n, -1 - n)
        }
        result_df = similarity.find_similar(
            create_df(spark, rows + near_duplicates, made_up.SEQUENCE_SCHEMA)
        )
        assert {row.segment_id for row in result_df.collect()} == expected
        totals.append(sum(candidate_counts) - sum(totals))
    assert totals[1] < 15 * totals[0]


def reference_self_repeats(role, codes):
    def find_repeat_offsets(length):
        starts = defaultdict(list)
        for start in range(len(codes) - length + 1):
            starts[codes[start : start + length]].append(start)
        return [offsets for offsets in starts.values() if len(offsets) > 1]

    max_length = next(
        length for length in count() if not find_repeat_offsets(length + 1)
    )
    offsets = min(find_repeat_offsets(max_length))
    longest_repeat = (
        (
            offsets[0] + 1,
            len(offsets),
            ">".join(codes[offsets[0] : offsets[0] + max_length]),
        )
        if max_length
        else (None,) * 3
    )
    repeated_positions = {
        start + step
        for offsets in find_repeat_offsets(8)
        for start in offsets
        for step in range(8)
    }
    return (
        role,
        len(codes),
        max_length,
        *longest_repeat,
        len(repeated_positions) / len(codes),
    )


def test_self_repeats_match_brute_force(spark, either_size):
    rng = random.Random(20)
    histories = [
        "ababa",
        "abc",
        "a",
        "a" * 24,
        "abcdefgh-abcdefgh",
        "xy.ab,xy;ab",
        "abcdefg-abcdefg",
    ]
    histories += ["".join(rng.choices("ab", k=length)) for length in (5, 20, 60, 150)]
    rows = [
        (str(role), time, code)
        for role, codes in enumerate(histories)
        for time, code in enumerate(codes)
    ]
    result_df = find_self_repeats(
        *checkpoint_and_slice(
            create_df(spark, rows, "role string, time int, code string"),
            ["role"],
            ["time"],
        )
    )
    assert to_multiset(result_df) == to_multiset(
        reference_self_repeats(str(role), codes) for role, codes in enumerate(histories)
    )


def test_short_histories_are_shuffled_once_and_not_materialized(spark):
    rng = random.Random(21)
    histories = [
        "".join(rng.choices("aaabc"[: 1 + n % 5], k=rng.randrange(1, 70)))
        for n in range(120)
    ]
    rows = [
        (str(role), time, code)
        for role, codes in enumerate(histories)
        for time, code in enumerate(codes)
    ]
    rng.shuffle(rows)
    events_df = create_df(spark, rows, "role string, time int, code string")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        result_df = find_self_repeats(
            *checkpoint_and_slice(events_df, ["role"], ["time"])
        )
        plan = get_physical_plan(result_df)
        assert plan.count("Exchange") == 1 and "parquet" not in plan
        assert to_multiset(result_df) == to_multiset(
            reference_self_repeats(str(role), codes)
            for role, codes in enumerate(histories)
        )


def test_computes_drift_between_code_distributions(spark):
    def create_segments_df(*rows):
        return create_df(
            spark,
            [(0, "team", "1", mark, list(codes), 0) for mark, codes in rows],
            made_up.SEQUENCE_SCHEMA,
        )

    baseline_df = create_segments_df(
        ("same", "ab"), ("same", "ab"), ("apart", "b"), ("half", "ab"), ("gone", "a")
    )
    current_df = create_segments_df(
        ("same", "ba"), ("apart", "a"), ("half", "cb"), ("new", "a")
    )
    expected = [
        ("same", 2, 1, 0, "a", 0),
        ("apart", 1, 1, 1, "a", 1),
        ("half", 1, 1, 0.5, "a", -0.5),
    ]
    expected += [("gone", 1, 0, None, None, None), ("new", 0, 1, None, None, None)]
    assert to_multiset(
        compute_code_drift(baseline_df, current_df).drop("kind")
    ) == to_multiset(expected)

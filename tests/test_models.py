"""Tests for model accuracy on held-out roles, data leakage, and recovery of known structure in synthetic data."""

import random
from itertools import product

import numpy as np
import pytest
from playcut.models.embeddings import embed_codes
from playcut.models.next_code import predict_next_codes
from playcut.models.role_scores import score_bots, score_churn
from playcut.queries import inputs
from playcut.sources.scratch import checkpoint
from tests import made_up
from tests.helpers import create_df

CUTOFF_MS = 1457568000000
FIGHTING = ["hit", "dodge", "loot"]
TRADING = ["offer", "bid", "pay"]


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def two_activities(spark):
    rng = random.Random(16)
    rows = [
        (
            n,
            "personal",
            str(n),
            "1",
            rng.choices(TRADING if n % 2 else FIGHTING, k=20),
            0,
        )
        for n in range(80)
    ]
    return create_df(
        spark, [*rows, (80, "team", "1", "1", ["lonely"], 0)], made_up.SEQUENCE_SCHEMA
    )


def compute_roc_auc(rows):
    positive_scores, negative_scores = (
        np.array([row.score for row in rows if row[1:3] == ("test", label)])
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 50
    return np.mean(
        (positive_scores[:, None] > negative_scores)
        + 0.5 * (positive_scores[:, None] == negative_scores)
    )


def get_scores_by_role(rows):
    return {row.role: row.score for row in rows}


def test_detects_bots_without_test_label_leakage(spark, tables):
    history = inputs.history(spark, tables)
    labels_df = inputs.load_bot_labels(spark, tables)
    result = score_bots(history, labels_df)
    rows = result.scores.collect()
    assert result.test_auc == pytest.approx(compute_roc_auc(rows))
    assert result.test_auc >= 0.75
    assert {row.split for row in rows} == {"train", "test", "unlabelled"}

    flipped_labels_df = labels_df.selectExpr(
        "role", "is_bot != (bigint(role) % 5 = 0) AS is_bot"
    )
    assert get_scores_by_role(
        score_bots(history, flipped_labels_df).scores.collect()
    ) == pytest.approx(get_scores_by_role(rows), abs=1e-7)


def test_predicts_churn_without_future_event_leakage(spark, tables):
    events_df = checkpoint(inputs.events(spark, tables).drop("params"))
    rows = score_churn(events_df, CUTOFF_MS).scores.collect()
    assert compute_roc_auc(rows) >= 0.8

    masked_events_df = events_df.filter(
        f"ts_ms < {CUTOFF_MS} OR code = '{made_up.LOGIN}' AND bigint(role) % 5 != 0"
    )
    masked_result = score_churn(masked_events_df, CUTOFF_MS)
    assert get_scores_by_role(masked_result.scores.collect()) == pytest.approx(
        get_scores_by_role(rows), abs=1e-7
    )
    assert masked_result.test_auc is None


def test_scores_roles_with_identical_features(spark, parser):
    logins_df = made_up.create_log_df(
        spark, [made_up.make_log_line(0, made_up.LOGIN, f"111111{n}") for n in range(3)]
    )
    assert [
        0 < row.score < 1
        for row in score_churn(parser.events(logins_df), CUTOFF_MS).scores.collect()
    ] == [True] * 3


def test_next_code_model_uses_longer_contexts_and_excludes_held_out_codes(spark):
    rows = [(n, "team", "11", "1", list("abac" * 5), 0) for n in range(20)]
    rows += [
        (100, "team", "15", "1", list("abacab"), 0),
        (101, "team", "10", "1", list("zz"), 0),
    ]
    predictions = sorted(
        predict_next_codes(
            create_df(spark, rows, made_up.SEQUENCE_SCHEMA)
        ).predictions.collect()
    )
    assert [row.predicted for row in predictions] == [*"bacab", "a"]


def test_codes_in_similar_contexts_have_similar_embeddings(two_activities):
    vectors = {
        row.code: np.array(row.vector) for row in embed_codes(two_activities).collect()
    }
    assert set(vectors) == {*FIGHTING, *TRADING, "lonely"}
    assert np.linalg.norm(vectors["hit"]) == pytest.approx(1)
    assert min(vectors["hit"] @ vectors[code] for code in FIGHTING) > 0.9
    assert max(vectors["hit"] @ vectors[code] for code in TRADING) < 0.1


def test_embeddings_separate_code_groups_in_large_vocabulary(spark):
    rng = random.Random(19)
    groups = [
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in (("a", 1100), ("b", 400), ("c", 400))
    ]
    sequences = (
        rng.choices(group, k=2000)
        for group, n in zip(groups, (50, 6, 6), strict=True)
        for _ in range(n)
    )
    sequences_df = create_df(
        spark,
        [(n, "team", "1", "1", codes, 0) for n, codes in enumerate(sequences)],
        made_up.SEQUENCE_SCHEMA,
    )
    vectors = {
        row.code: row.vector
        for row in embed_codes(sequences_df, dimensions=3).collect()
    }
    for left_group, right_group in product(groups, repeat=2):
        similarities = (
            np.array([vectors[code] for code in left_group])
            @ np.array([vectors[code] for code in right_group]).T
        )
        assert (
            similarities.min() > 0.9
            if left_group is right_group
            else similarities.max() < 0.1
        )

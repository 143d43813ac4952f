"""Next-event prediction within a segment using a variable-order Markov model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playcut.functions.sql import named_columns
from playcut.operators.joins import join_lookup
from playcut.sources.scratch import checkpoint, checkpoint_with_totals

# Contexts the model conditions on, from empty to longest. The baseline uses only the first two.
CONTEXTS = (
    (),
    ("back_1",),
    ("kind", "back_1"),
    ("kind", "back_1", "back_2"),
    ("kind", "back_1", "back_2", "back_3"),
)
# Added to each context's count so that rare contexts back off to shorter, more frequent ones.
SMOOTHING = 6
IS_HELD_OUT = "(right(role, 1) IN ('0', '5'))"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NextCodePredictions:
    """`(segment_id, step_no, actual, predicted)` for the held-out segments, with model and baseline accuracy."""

    predictions: DataFrame
    accuracy: float | None
    baseline_accuracy: float | None


def predict_next_codes(sequences: DataFrame) -> NextCodePredictions:
    """Fit on the training roles' segments and predict every step after the first in the held-out segments.

    Each context proposes its most frequent next code, and the one with the highest smoothed training accuracy is used.
    The most frequent code overall is only a fallback for steps whose non-empty contexts are all unseen.
    """
    sequences = checkpoint(sequences.select("segment_id", "kind", "role", "codes"))
    model = _fit(_steps(sequences.filter(f"NOT {IS_HELD_OUT}")))
    test_contexts = _explode_contexts(
        _steps(sequences.filter(IS_HELD_OUT)).filter("step_no > 1")
    )
    prediction_aggs = named_columns(
        predicted="max(struct(depth > 0, confidence, proposal)) FILTER (WHERE proposal IS NOT NULL).proposal",
        baseline="max_by(proposal, depth) FILTER (WHERE proposal IS NOT NULL AND depth <= 1)",
    )
    candidates = join_lookup(
        test_contexts, model, ["depth", "context"], ["segment_id"], "left"
    )
    predictions, accuracy = checkpoint_with_totals(
        candidates.groupBy("segment_id", "step_no", "actual").agg(*prediction_aggs),
        model="avg(int(predicted = actual))",
        baseline="avg(int(baseline = actual))",
    )
    log.info("next code: test accuracy %s, baseline %s", *accuracy)
    return NextCodePredictions(predictions.drop("baseline"), *accuracy)


def _steps(sequences: DataFrame) -> DataFrame:
    """Return one row per event with its three preceding codes, padded with empty strings at the segment start."""
    lag_columns = [
        f"coalesce(get(codes, place - {lag}), '') AS back_{lag}" for lag in (1, 2, 3)
    ]
    events = sequences.selectExpr("*", "posexplode(codes) AS (place, actual)")
    return events.selectExpr(
        "segment_id", "kind", "place + 1 AS step_no", "actual", *lag_columns
    )


def _explode_contexts(steps: DataFrame) -> DataFrame:
    context_keys = (
        f"concat_ws('>', array({', '.join(columns)}))" for columns in CONTEXTS
    )
    return steps.selectExpr(
        "*", f"posexplode(array({', '.join(context_keys)})) AS (depth, context)"
    )


def _fit(steps: DataFrame) -> DataFrame:
    """Find each context's most frequent next code (smallest on ties), rolling up counts from the longest context."""
    counts = steps.groupBy(*CONTEXTS[-1], "actual").agg(*named_columns(n="count(*)"))
    return (
        _explode_contexts(counts)
        .groupBy("depth", "context", "actual")
        .agg(*named_columns(n="sum(n)"))
        .groupBy("depth", "context")
        .agg(
            *named_columns(
                proposal="min_by(actual, struct(-n, actual))",
                confidence=f"max(n) / (sum(n) + {SMOOTHING})",
            )
        )
    )

"""Bot detection and churn prediction from role behaviour."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from playcut.analytics.roles import describe_roles
from playcut.functions.clock import DAY_MS, SECOND_MS
from playcut.functions.sql import named_columns
from playcut.plans.history import History
from playcut.rules import DEFAULT_RULES, Rules
from playcut.sources.scratch import checkpoint_with_totals

# Roles whose ID is divisible by this value are held out as the test set.
HOLD_OUT_EVERY = 5
REGULARIZATION = 0.02
# Time constants, in days, for the exponential decay of a role's past activity.
LOOKBACK_DAYS = (1, 3, 7)

# Bots play for long periods, repeat few codes and act at regular intervals. These use the `describe_roles` columns.
BOT_FEATURES = (
    "log1p(n_events)",
    "log1p(n_days)",
    "log1p(n_codes)",
    "log1p(n_teammates)",
    f"log1p(mean_gap_ms / {SECOND_MS})",
    f"log1p(sd_gap_ms / {SECOND_MS})",
    f"sd_gap_ms / (mean_gap_ms + {SECOND_MS})",
    "n_codes / sqrt(n_events)",
    "code_entropy",
    "team_share",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RoleScores:
    """`(role, split, <label>, score)` for every role, and the ROC AUC on the test set.

    The AUC is None unless the test set contains both classes.
    """

    scores: DataFrame
    test_auc: float | None


def score_bots(history: History, labels: DataFrame) -> RoleScores:
    """Train a bot classifier on `(role, is_bot)` labels and score every role in the history."""
    roles = describe_roles(history).join(
        labels.select("role", "is_bot"), "role", "left"
    )
    return _fit_and_score(roles, BOT_FEATURES, "is_bot")


def score_churn(
    events: DataFrame,
    cutoff_ms: int,
    horizon_ms: int = 7 * DAY_MS,
    rules: Rules = DEFAULT_RULES,
) -> RoleScores:
    """Score churn risk (no login within the horizon) for roles that logged in before the cutoff.

    Events at or after the cutoff are used only for the label, never for features.
    """
    is_login = f"code = '{rules.login_code}'"
    is_past = f"ts_ms < {cutoff_ms:d}"
    past_filter = f"FILTER (WHERE {is_past})"
    past_login_filter = f"FILTER (WHERE {is_past} AND {is_login})"
    days_ago = f"(({cutoff_ms:d} - ts_ms) / {DAY_MS})"
    features = {
        "logins": f"count(*) {past_login_filter}",
        "events": f"count(*) {past_filter}",
        "upgrades": f"count_if(code = '{rules.upgrade_code}') {past_filter}",
        "enters": f"count_if(code = '{rules.enter_code}') {past_filter}",
        "days_since_event": f"min({days_ago}) {past_filter}",
        "days_since_login": f"min({days_ago}) {past_login_filter}",
        "days_since_first_login": f"max({days_ago}) {past_login_filter}",
        **{
            f"recent_logins_{days}": f"sum(exp(-{days_ago} / {days})) {past_login_filter}"
            for days in LOOKBACK_DAYS
        },
    }
    churned = f"NOT bool_or({is_login} AND NOT {is_past} AND ts_ms < {cutoff_ms + horizon_ms:d})"
    roles = (
        events.groupBy("role")
        .agg(*named_columns(**features, churned=churned))
        .filter("logins > 0")
    )
    return _fit_and_score(roles, [f"log1p({name})" for name in features], "churned")


def _fit_and_score(
    roles: DataFrame, features: Sequence[str], label_col: str
) -> RoleScores:
    """Fit a logistic regression on the training split and score all roles. Results do not depend on row order."""
    split = f"""
        CASE WHEN {label_col} IS NULL THEN 'unlabelled'
             WHEN bigint(role) % {HOLD_OUT_EVERY} = 0 THEN 'test'
             ELSE 'train' END"""
    features_sql = ", ".join(f"coalesce(double({feature}), 0D)" for feature in features)
    dataset, counts = checkpoint_with_totals(
        roles.selectExpr(
            "role", f"{split} AS split", label_col, f"array({features_sql}) AS inputs"
        ),
        train_yes=f"count_if(split = 'train' AND {label_col})",
        train_no=f"count_if(split = 'train' AND NOT {label_col})",
        test_yes=f"count_if(split = 'test' AND {label_col})",
        test_no=f"count_if(split = 'test' AND NOT {label_col})",
    )
    examples = dataset.withColumns(
        {"features": array_to_vector("inputs"), "label": expr(f"double({label_col})")}
    )

    if counts.train_yes and counts.train_no:
        model = LogisticRegression(regParam=REGULARIZATION).fit(
            examples.filter("split = 'train'")
        )
        # Round to eight decimals to hide floating-point noise from the summation order of partial gradients.
        scored = model.transform(examples).withColumn(
            "score", F.round(vector_to_array("probability")[1], 8)
        )
    else:
        log.warning(
            "the training roles don't show both values of %s, so all roles get one score",
            label_col,
        )
        scored = examples.withColumn(
            "score",
            lit((counts.train_yes + 1) / (counts.train_yes + counts.train_no + 2)),
        )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = (
        evaluator.evaluate(scored.filter("split = 'test'"))
        if counts.test_yes and counts.test_no
        else None
    )
    log.info(
        "%s: the area under the ROC curve is %s on %d test roles",
        label_col,
        auc,
        counts.test_yes + counts.test_no,
    )
    return RoleScores(scored.select("role", "split", label_col, "score"), auc)

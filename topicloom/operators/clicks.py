"""Train and evaluate click prediction models that use topic flags as features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.functions.bags import to_matrix
from topicloom.functions.topics import explode_topics, sum_per_topic
from topicloom.operators.batches import map_batches
from topicloom.operators.numbering import with_prefix_sum
from topicloom.operators.vocabulary import total
from topicloom.storage.scratch import materialize

MAX_NEWTON_STEPS = 100
# Newton's method converges quadratically, so the error after a step this small is about its square.
STEP_TOLERANCE = 1e-6


def build_click_labels(outcomes: DataFrame) -> DataFrame:
    """Return one row per ``record_id`` that has an impression, with a boolean ``clicked`` label."""
    is_impression = F.col("outcome") == "impression"
    is_click = F.col("outcome") == "click"
    by_record = outcomes.where(is_impression | is_click).groupBy("record_id")
    labels = by_record.agg(
        F.bool_or(is_impression).alias("shown"), F.bool_or(is_click).alias("clicked")
    )
    return labels.where("shown").drop("shown")


def label_impressions(records: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the records that have an impression, with a ``clicked`` label.

    Outcomes are aggregated per record first, so the join does not duplicate records.
    """
    return records.join(build_click_labels(outcomes), "record_id")


def compute_click_rates(examples: DataFrame, num_topics: int) -> DataFrame:
    """Compute ``n_shown``, ``n_clicked`` and ``click_rate`` for each ``topic`` and ``flag`` value."""
    totals = examples.withColumn(
        "clicked_flags", F.when(F.col("clicked"), F.col("flags"))
    ).agg(
        F.count(F.lit(1)).alias("shown"),
        F.count_if("clicked").alias("clicked"),
        *(
            sum_per_topic(name, num_topics).alias(name)
            for name in ("flags", "clicked_flags")
        ),
    )
    topics = explode_topics(
        totals, "shown", "clicked", shown_with="flags", clicked_with="clicked_flags"
    )
    unpivot_expr = "stack(2, 0, shown - shown_with, clicked - clicked_with, 1, shown_with, clicked_with)"
    counts = topics.selectExpr("topic", f"{unpivot_expr} AS (flag, n_shown, n_clicked)")
    return counts.withColumn("click_rate", F.try_divide("n_clicked", "n_shown"))


@dataclass(frozen=True)
class ClickModel:
    """A logistic regression on topic flags, with the overall click rate of its training data."""

    intercept: float
    coefficients: tuple[float, ...]
    base_rate: float

    def probability(self, flags: Column) -> Column:
        margin = sum(
            (flags[topic] * weight for topic, weight in enumerate(self.coefficients)),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))


def fit_click_model(examples: DataFrame, num_topics: int) -> ClickModel | None:
    """Fit an L2-regularized logistic regression, or return None if either class is missing.

    The objective is the summed log loss plus half the squared flag coefficients. Examples are first aggregated by
    flag pattern. Each Newton step is then one distributed sum over the patterns, and a few steps reach the optimum
    to within rounding error.
    """
    pattern_counts = materialize(
        examples.groupBy("flags").agg(
            F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicked")
        )
    )
    n_shown, n_clicked = pattern_counts.agg(total("shown"), total("clicked")).first()
    if not 0 < n_clicked < n_shown:
        return None
    params = np.concatenate(
        [[np.log(n_clicked / (n_shown - n_clicked))], np.zeros(num_topics)]
    )
    step, best_loss = np.zeros_like(params), np.inf
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = _penalized_loss(pattern_counts, params + step)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        params = params + step
        best_loss = loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < STEP_TOLERANCE:
            intercept, *coefficients = (params + step).tolist()
            return ClickModel(intercept, tuple(coefficients), n_clicked / n_shown)
    raise ArithmeticError(
        f"the click model did not converge in {MAX_NEWTON_STEPS} steps"
    )


def evaluate_click_model(
    examples: DataFrame, model: ClickModel | None, *group_cols: str
) -> DataFrame:
    """Compute evaluation metrics on held-out examples, grouped by ``group_cols``.

    The flags are predictive if ``log_loss`` is below ``baseline_log_loss``, the loss of always predicting the training
    click rate, and if ``auc``, the probability that a clicked example ranks above an unclicked one, is above 0.5.
    """
    null_double = F.lit(None).cast("double")
    predicted, base_rate = (
        (model.probability(F.col("flags")), F.lit(model.base_rate))
        if model
        else (null_double, null_double)
    )

    def sum_log_loss(probability: Column) -> Column:
        return F.sum(
            -F.log(F.when(F.col("clicked"), probability).otherwise(1 - probability))
        )

    scored_df = examples.withColumn("chance", predicted)
    score_stats = scored_df.groupBy(*group_cols, "chance").agg(
        F.count_if("clicked").alias("hits"),
        F.count_if(~F.col("clicked")).alias("misses"),
        F.sum("chance").alias("expected"),
        sum_log_loss(F.col("chance")).alias("loss"),
        sum_log_loss(base_rate).alias("baseline_loss"),
    )
    ranked_df = with_prefix_sum(score_stats, [*group_cols, "chance"], "misses", "below")
    # Mann-Whitney U: ties count as half. Subtracting min(below) removes earlier groups' negatives from the prefix sum.
    u_statistic = (
        F.expr("sum(hits * (below + misses / 2)) - sum(hits) * double(min(below))")
        if model
        else null_double
    )
    n_shown = F.sum("hits") + F.sum("misses")
    return ranked_df.groupBy(*group_cols).agg(
        n_shown.alias("n_shown"),
        F.sum("hits").alias("n_clicked"),
        F.sum("expected").alias("expected_clicks"),
        (F.sum("loss") / n_shown).alias("log_loss"),
        (F.sum("baseline_loss") / n_shown).alias("baseline_log_loss"),
        F.try_divide(u_statistic, F.sum("hits").cast("double") * F.sum("misses")).alias(
            "auc"
        ),
    )


def _penalized_loss(
    pattern_counts: DataFrame, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the objective, gradient and Hessian at ``params``, whose first entry is the unpenalized intercept."""
    n_params = len(params)

    def compute_partial_sums(batches):
        for batch in batches:
            features = np.hstack(
                [np.ones((len(batch), 1)), to_matrix(batch["flags"], n_params - 1)]
            )
            n_shown = batch["shown"].to_numpy()
            n_clicked = batch["clicked"].to_numpy()
            margin = features @ params
            softplus = np.logaddexp(0, margin)
            predicted = np.exp(margin - softplus)
            gradient = (n_shown * predicted - n_clicked) @ features
            hessian = (features.T * (n_shown * predicted * (1 - predicted))) @ features
            values = np.concatenate(
                [[n_shown @ softplus - n_clicked @ margin], gradient, hessian.ravel()]
            )
            yield {"cell": np.arange(len(values)), "value": values}

    totals = (
        map_batches(pattern_counts, compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    loss, gradient, hessian = np.split(
        totals.toArrow().sort_by("cell")[1].to_numpy(), [1, 1 + n_params]
    )
    penalty = np.diag([0.0] + [1.0] * (n_params - 1))
    return (
        loss[0] + params @ penalty @ params / 2,
        gradient + penalty @ params,
        hessian.reshape(n_params, n_params) + penalty,
    )

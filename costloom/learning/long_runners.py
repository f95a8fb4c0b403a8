"""Predict whether an active request will be long-running, to help decide whether to wait or cancel it.

The model is a logistic regression on a few binned features, stored as a table of weights.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from costloom.functions.sql import holds, aliased_columns
from costloom.functions.workload import IS_BLOCKED, SESSION_SAMPLE_KEY, SESSION_KEY
from costloom.operators.executions import STARTS_EXECUTION, with_predecessor
from costloom.operators.joins import union_by_name
from costloom.operators.timelines import with_chain_end
from costloom.sources.workspace import materialize

HORIZON_SECONDS = 300

# Each feature is a (bin count, bin index expression) pair. All use only data available at sample time.
FEATURES = (
    (32, "least(floor(log2(greatest(total_elapsed_time, 1))), 31)"),
    (251, "pmod(xxhash64(wait_type), 251)"),
    (31, "pmod(xxhash64(command), 31)"),
    (2, f"int({holds(IS_BLOCKED)})"),
    (
        3,
        f"if({STARTS_EXECUTION}, 0, if(logical_reads > predecessor.logical_reads, 1, 2))",
    ),
)
*_OFFSETS, _WIDTH = accumulate((num_bins for num_bins, _ in FEATURES), initial=0)

_RIDGE_PER_SAMPLE = 1e-3
_MOST_STEPS, _SETTLED = 25, 1e-2


def build_observations(requests: DataFrame) -> DataFrame:
    """Return each sample's feature indices (`slots`) and label (`lasts`: its execution runs past the horizon)."""
    samples = with_predecessor(
        requests, ("logical_reads",), ("wait_type", "command", "blocking_session_id")
    )
    feature_indices = ", ".join(
        f"int({offset} + {bin_expr})"
        for offset, (_, bin_expr) in zip(_OFFSETS, FEATURES)
    )
    return with_chain_end(samples, SESSION_KEY, STARTS_EXECUTION).selectExpr(
        *SESSION_SAMPLE_KEY,
        f"chain_end - sample_ts >= INTERVAL {HORIZON_SECONDS} SECONDS AS lasts",
        f"array({feature_indices}) AS slots",
    )


def train(observations: DataFrame) -> DataFrame:
    """Fit the model to all samples using Newton's method, returning one row with `intercept` and `weights`."""
    spark = observations.sparkSession
    # Add one pseudo-observation per class so that the fit is defined for single-class or empty input.
    prior = spark.sql(
        "SELECT explode(array(false, true)) AS lasts, cast(array() AS array<int>) AS slots, 1L AS count"
    )
    sample_counts = materialize(
        union_by_name([observations.groupBy("lasts", "slots").count(), prior]),
        samples="sum(count)",
    )
    # The intercept is an extra feature that is active in every sample and is not regularized.
    l2_penalty = np.append(
        np.full(_WIDTH, 1 + _RIDGE_PER_SAMPLE * sample_counts.tallies["samples"]), 0
    )
    weights = np.zeros(_WIDTH + 1)
    for _ in range(_MOST_STEPS):
        gradient, hessian = _compute_gradient_and_hessian(sample_counts.rows, weights)
        step = np.linalg.solve(
            hessian + np.diag(l2_penalty), gradient + l2_penalty * weights
        )
        weights -= step
        if np.abs(step).max() < _SETTLED:
            break
    return spark.sql(
        f"SELECT {weights.item(-1)!r}D AS intercept, {_array_literal(weights[:-1])} AS weights"
    )


def predict(observations: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each sample's `risk`: the probability that its execution runs past the horizon."""
    model_column = (
        model.selectExpr("struct(intercept, weights)").scalar().alias("model")
    )
    logit = " + ".join(
        [
            "model.intercept",
            *(f"model.weights[slots[{i}]]" for i in range(len(FEATURES))),
        ]
    )
    return observations.select("*", model_column).selectExpr(
        *SESSION_SAMPLE_KEY, "lasts", f"1 / (1 + exp(-({logit}))) AS risk"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, with risks rounded to four decimal places, and the Brier score."""
    aggregates = aliased_columns(
        positives="count_if(lasts)",
        negatives="count_if(NOT lasts)",
        error="sum(pow(risk - int(lasts), 2))",
    )
    risk_bins = predictions.groupBy(*aliased_columns(level="round(risk, 4)")).agg(
        *aggregates
    )
    negatives_below = "sum(negatives) OVER (ORDER BY level) - negatives / 2"
    return risk_bins.selectExpr("*", f"{negatives_below} AS beaten").agg(
        *aliased_columns(
            samples="coalesce(sum(positives + negatives), 0)",
            roc_area="try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives))",
            brier_score="sum(error) / sum(positives + negatives)",
        )
    )


def _compute_gradient_and_hessian(
    sample_counts: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient and Hessian of the log loss, collecting one row per pair of feature indices.

    The terms are summed as decimals so that the result does not depend on task completion order.
    """
    logit = f"aggregate(slots, {weights.item(-1)!r}D, (score, slot) -> score + {_array_literal(weights)}[slot])"
    terms = {"slope": "risk - int(lasts)", "curve": "risk * (1 - risk)"}
    pair_sums = (
        sample_counts.selectExpr(
            "lasts",
            "count",
            f"1 / (1 + exp(-{logit})) AS risk",
            f"array_append(slots, {_WIDTH}) AS own",
        )
        .selectExpr("*", "explode(own) AS first")
        .selectExpr("*", "explode(own) AS second")
        .groupBy("first", "second")
        .agg(
            *aliased_columns(
                **{
                    name: f"sum(cast(count * ({term}) AS decimal(28,9)))"
                    for name, term in terms.items()
                }
            )
        )
    )
    gradient_sums, hessian = np.zeros((2, len(weights), len(weights)))
    for i, j, gradient_entry, hessian_entry in pair_sums.collect():
        gradient_sums[i, j], hessian[i, j] = gradient_entry, hessian_entry
    return gradient_sums.diagonal(), hessian


def _array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values.tolist())})"

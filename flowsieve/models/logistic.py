"""Ridge-penalised logistic regression by Newton's method, in about eight passes.

Each pass sums the loss, gradient and Hessian per partition, then aggregates the partial sums.

Robust scaling leaves outliers a million times the typical value, which slow MLlib's L-BFGS to
hundreds of passes. Their loss is too steep for a quadratic approximation, so each step uses the
exact loss for a fixed number of the largest-magnitude rows. All rows still contribute to the fit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import double_sql
from flowsieve.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The maximum number of outlier rows, and the feature magnitude a row must exceed to qualify.
_MAX_OUTLIERS, _OUTLIER_SIZE = 500, 100.0
# At this limit the inner solver returns its current step, and the next pass continues from there.
_MAX_INNER_STEPS = 3_000

# Relative tolerance for floating-point error in the summed objective.
_ROUNDING_TOLERANCE = 1e-12


class ConvergenceError(RuntimeError):
    """The fit did not converge to within tolerance of the minimum objective."""


class _TaylorExpansion(NamedTuple):
    """A function's value and first two derivatives at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray

    def plus(self, other: _TaylorExpansion) -> _TaylorExpansion:
        return _TaylorExpansion(*(a + b for a, b in zip(self, other, strict=True)))

    def moved(self, step: np.ndarray) -> _TaylorExpansion:
        """Return the expansion shifted by `step`, assuming the function is quadratic."""
        gradient_delta = self.hessian @ step
        value = self.value + (self.gradient + gradient_delta / 2) @ step
        return _TaylorExpansion(value, self.gradient + gradient_delta, self.hessian)


def fit_logistic(
    examples: DataFrame,
    width: int,
    penalty: float = 1.0,
    tolerance: float = 1e-3,
    max_passes: int = 500,
) -> list[float]:
    """Fit the intercept and weights that minimise summed log loss plus `penalty / 2 * |weights|^2`.

    `examples` has a `label` and a `features` array of length `width`. The penalty makes the
    objective strongly convex, so the gradient shows when it is within `tolerance` of its minimum.
    Unconverged weights are never returned: `ConvergenceError` is raised after `max_passes` passes.
    """
    origin = np.zeros(width + 1)
    ridge = _TaylorExpansion(0.0, origin, np.diag([0.0] + [penalty] * width))

    def run_pass(weights: np.ndarray) -> tuple[float, np.ndarray | None]:
        quadratic = _aggregate_log_loss(inliers_df, weights).plus(ridge.moved(weights))
        objective = quadratic.plus(_log_loss(*outliers, weights))
        threshold = 2 * penalty * tolerance * objective.value
        if objective.gradient @ objective.gradient <= threshold:
            return objective.value, None

        def newton_step(step: np.ndarray) -> tuple[float, np.ndarray | None]:
            value, gradient, hessian = quadratic.moved(step).plus(
                _log_loss(*outliers, weights + step)
            )
            if gradient @ gradient <= threshold / 100:
                return value, None
            # Add diagonal jitter: an extreme outlier can make the Hessian numerically singular.
            return value, -np.linalg.solve(
                hessian + np.diag(hessian.diagonal() * 1e-14), gradient
            )

        return (
            objective.value,
            _minimize_with_backtracking(newton_step, origin, _MAX_INNER_STEPS)[0],
        )

    max_abs = F.greatest(F.array_max("features"), -F.array_min("features"), F.lit(0.0))
    examples = examples.select("features", "label", max_abs.alias("size")).persist()
    try:
        inliers_df, outliers = _split_outliers(examples, width)
        weights, converged = _minimize_with_backtracking(run_pass, origin, max_passes)
    finally:
        examples.unpersist()
    if not converged:
        raise ConvergenceError(
            f"logistic regression did not converge in {max_passes} passes"
        )
    return weights.tolist()


def predict_probability(weights: list[float]) -> Column:
    """Compute the attack probability from the `features` array and fitted weights."""
    intercept, *coefs = map(double_sql, weights)
    terms = f"zip_with(features, array({', '.join(coefs)}), (x, w) -> x * w)"
    return 1 / (
        1 + F.exp(-F.expr(f"aggregate({terms}, {intercept}, (sum, x) -> sum + x)"))
    )


def _minimize_with_backtracking(
    evaluate: Callable, point: np.ndarray, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Take the steps proposed by `evaluate`, halving any that increase the objective.

    Returns the final point and whether it converged, meaning `evaluate` proposed no further step.
    """
    step = np.zeros_like(point)
    best_objective = np.inf
    for _ in range(max_steps):
        objective, next_step = evaluate(point + step)
        if objective > best_objective + _ROUNDING_TOLERANCE * abs(best_objective):
            step = step / 2
        elif next_step is None:
            return point + step, True
        else:
            point = point + step
            step = next_step
            best_objective = objective
    return point, False


def _split_outliers(examples: DataFrame, width: int) -> tuple[DataFrame, tuple]:
    largest = examples.select("size").orderBy(F.desc("size")).take(_MAX_OUTLIERS + 1)
    threshold = max([_OUTLIER_SIZE, *(row.size for row in largest[_MAX_OUTLIERS:])])
    is_outlier = F.col("size") > threshold
    return examples.filter(~is_outlier), _to_numpy_arrays(
        examples.filter(is_outlier).toArrow(), width
    )


def _aggregate_log_loss(examples: DataFrame, weights: np.ndarray) -> _TaylorExpansion:
    """Sum the log loss of all rows. Shuffle and collect sizes depend only on the feature count."""
    totals = (
        examples.mapInArrow(
            partial(_sum_partition_loss, weights), "slot bigint, amount double"
        )
        .groupBy("slot")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    size = len(weights)
    sums = np.zeros(1 + size + size**2)
    sums[totals["slot"].to_numpy()] = totals["amount"].to_numpy()
    return _TaylorExpansion(
        sums[0], sums[1 : 1 + size], sums[1 + size :].reshape(size, size)
    )


def _sum_partition_loss(
    weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    size = len(weights)
    sums = np.zeros(1 + size + size**2)
    for batch in batches:
        loss = _log_loss(*_to_numpy_arrays(pa.table(batch), size - 1), weights)
        sums += np.concatenate([np.ravel(term) for term in loss])
    yield pa.record_batch({"slot": np.arange(len(sums)), "amount": sums})


def _to_numpy_arrays(examples: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix (intercept first) and the labels as -1 for an attack, else 1."""
    inputs = np.ones((len(examples), width + 1))
    features = examples["features"].combine_chunks().flatten().to_numpy()
    inputs[:, 1:] = features.reshape(len(examples), width)
    return inputs, 1 - 2 * examples["label"].to_numpy()


def _log_loss(
    inputs: np.ndarray, signs: np.ndarray, weights: np.ndarray
) -> _TaylorExpansion:
    neg_margins = signs * (inputs @ weights)
    losses = np.logaddexp(0, neg_margins)
    p_incorrect = np.exp(neg_margins - losses)
    p_correct = np.exp(-losses)
    weighted = inputs * np.sqrt(p_incorrect * p_correct)[:, None]
    return _TaylorExpansion(
        losses.sum(), (signs * p_incorrect) @ inputs, weighted.T @ weighted
    )

"""Sparse logistic regression on a bounded sample, fitted by coordinate descent."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-3

# Clip Newton steps, which can overshoot badly when the curvature is near zero.
_MAX_STEP = 1.0

# A small L2 penalty keeps the bias finite when all labels are the same.
_BIAS_RIDGE = 0.01


class Feature(NamedTuple):
    """A sparse feature: example indices and values of its non-zero entries, and a prior weight."""

    examples: np.ndarray
    values: np.ndarray
    prior: float = 0.0


def sigmoid(margins):
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * margins))


def fit_logistic(
    features: Sequence[Feature],
    labels: np.ndarray,
    sample_weights: np.ndarray,
    lasso: float,
    ridge: float = 0.0,
    lowest: float = -np.inf,
    prior_bias: float = 0.0,
) -> tuple[float, np.ndarray]:
    """Return the bias and weights that minimise the regularised log loss.

    Examples are weighted by `sample_weights`, and `lowest` is a lower bound on the feature weights.
    Both penalties apply to a weight's distance from its prior. A weight stays exactly at its prior
    unless the magnitude of the loss gradient exceeds `lasso`.
    """
    intercept = Feature(np.arange(len(labels)), np.ones(len(labels)), prior_bias)
    terms = [(intercept, 0.0, _BIAS_RIDGE, -np.inf)]
    terms += [(feature, lasso, ridge, lowest) for feature in features]
    weights = np.array([feature.prior for feature, *_ in terms], float)
    margins = np.zeros(len(labels))
    for feature, *_ in terms:
        margins[feature.examples] += feature.prior * feature.values

    def update_coordinate(index: int) -> float:
        (examples, values, prior), l1, l2, lower_bound = terms[index]
        probs = sigmoid(margins[examples])
        weighted_values = values * sample_weights[examples]
        curvature = weighted_values @ (values * probs * (1 - probs)) + 1e-9
        linear_term = curvature * (weights[index] - prior) + weighted_values @ (
            labels[examples] - probs
        )
        optimum = prior + np.sign(linear_term) * max(abs(linear_term) - l1, 0) / (
            curvature + l2
        )
        step = min(
            max(max(optimum, lower_bound) - weights[index], -_MAX_STEP), _MAX_STEP
        )
        weights[index] += step
        margins[examples] += step * values
        return abs(step)

    # Most weights never change, so update only the active set, with a full sweep every tenth
    # iteration or when the set is empty.
    active_set: list[int] = []
    for iteration in range(_MAX_ITERATIONS):
        is_full_sweep = not active_set or iteration % 10 == 0
        candidates = range(len(terms)) if is_full_sweep else active_set
        active_set = [
            index for index in candidates if update_coordinate(index) > _TOLERANCE
        ]
        if is_full_sweep and not active_set:
            break
    return float(weights[0]), weights[1:]

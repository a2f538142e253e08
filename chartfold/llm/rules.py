"""Sparse ensemble of conjunctive rules, based on RuleFit (Friedman and Popescu, 2008).

Gradient-boosted trees generate one candidate rule per root-to-node path. Lasso regression then
selects a sparse subset, which is compiled into a single Spark expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from chartfold.llm.logistic import Feature, fit_logistic, sigmoid

Statistics = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.3
_MIN_LEAF_SIZE = 3

# Fraction of both features and examples sampled for each tree, to diversify the rules.
_FEATURE_FRACTION = 0.7


class Condition(NamedTuple):
    """A threshold test on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, statistics: Statistics | Column):
    """Evaluate a rule element-wise on a mapping of named arrays or on a struct column."""
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are the bias plus the weights of all matching rules."""

    bias: float
    weights: Mapping[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the predicted probability as an expression over a struct of statistics."""
        contributions = [
            when(holds(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.bias), *contributions])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.bias:+.2f}", *lines])


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree, keeping the expression shallow enough for the planner."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def fit_rule_ensemble(
    statistics: Statistics,
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.5,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. Empty input gives no rules and a probability of 0.5."""
    if not len(labels):
        return RuleEnsemble(0.0, {})

    # Deduplicate rules that match the same examples: prefer the shortest, then the widest margin.
    rules_by_coverage: dict[bytes, Rule] = {}
    candidates = dict.fromkeys(
        _generate_boosted_rules(statistics, labels, num_trees, max_depth)
    )
    for rule in sorted(
        candidates,
        key=lambda rule: (len(rule), -_min_threshold_distance(rule, statistics)),
    ):
        rules_by_coverage.setdefault(
            np.packbits(holds(rule, statistics)).tobytes(), rule
        )
    rules = list(rules_by_coverage.values())

    matrix = np.column_stack(
        [labels == 1, *(holds(rule, statistics) for rule in rules)]
    )
    _, unique_indices, counts = np.unique(
        np.packbits(matrix, axis=1), axis=0, return_index=True, return_counts=True
    )
    targets, *columns = matrix[unique_indices].T
    features = [
        Feature(np.flatnonzero(column), np.ones(column.sum())) for column in columns
    ]
    bias, weights = fit_logistic(features, targets.astype(float), counts, l1_penalty)
    return RuleEnsemble(bias, {rule: float(w) for rule, w in zip(rules, weights) if w})


def _min_threshold_distance(rule: Rule, statistics: Statistics) -> float:
    """Return the minimum distance from any example to a rule threshold, in standard deviations."""
    return min(
        np.abs(statistics[name] - threshold).min() / statistics[name].std()
        for name, _, threshold in rule
    )


def _generate_boosted_rules(
    statistics: Statistics, labels: np.ndarray, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    rng = np.random.default_rng(0)
    logits = np.full(len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    sort_indices = {
        name: np.argsort(values, kind="stable") for name, values in statistics.items()
    }
    features_per_tree = max(1, round(_FEATURE_FRACTION * len(sort_indices)))
    for _ in range(num_trees):
        probabilities = sigmoid(logits)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sampled_features = rng.permutation(list(sort_indices))[
            :features_per_tree
        ].tolist()
        nodes = [((), rng.random(len(labels)) < _FEATURE_FRACTION)]
        while nodes:
            path, node_mask = nodes.pop()
            gain, threshold, name = max(
                (
                    (
                        *_find_best_split(
                            statistics[name],
                            sort_indices[name],
                            node_mask,
                            residuals,
                            hessians,
                        ),
                        name,
                    )
                    for name in (sampled_features if len(path) < max_depth else ())
                ),
                default=(0.0, 0.0, ""),
            )
            if gain > 0:
                for condition in (
                    Condition(name, False, threshold),
                    Condition(name, True, threshold),
                ):
                    yield (*path, condition)
                    nodes.append(
                        (
                            (*path, condition),
                            node_mask & holds((condition,), statistics),
                        )
                    )
            elif path:
                leaf_value = residuals[node_mask].sum() / (
                    hessians[node_mask].sum() + 1
                )
                logits[holds(path, statistics)] += _LEARNING_RATE * leaf_value


def _find_best_split(
    values: np.ndarray,
    sort_indices: np.ndarray,
    node_mask: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[float, float]:
    """Return the second-order gain and threshold of a node's best split on one feature."""
    node_indices = sort_indices[node_mask[sort_indices]]
    values = values[node_indices]
    cum_residual = residuals[node_indices].cumsum()
    cum_hessian = hessians[node_indices].cumsum()
    splits = np.arange(_MIN_LEAF_SIZE - 1, len(node_indices) - _MIN_LEAF_SIZE)
    splits = splits[values[splits] < values[splits + 1]]
    if not len(splits):
        return 0.0, 0.0
    left_scores = cum_residual[splits] ** 2 / (cum_hessian[splits] + 1)
    right_scores = (cum_residual[-1] - cum_residual[splits]) ** 2 / (
        cum_hessian[-1] - cum_hessian[splits] + 1
    )
    gains = left_scores + right_scores - cum_residual[-1] ** 2 / (cum_hessian[-1] + 1)
    best_split = splits[gains.argmax()]
    return float(gains.max()), float(values[best_split] + values[best_split + 1]) / 2

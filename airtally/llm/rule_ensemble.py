"""A classifier made of a few interpretable rules (Friedman and Popescu, "Predictive learning via rule ensembles").

Shallow boosted trees generate candidate rules, one per root-to-node path. A lasso logistic regression then
weights the rules and drops most of them. Fitting runs in memory on a bounded sample; scoring is a Spark expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_BINS = 64
_MIN_LEAF_ROWS = 3
_LEARNING_RATE = 0.1
_TOLERANCE = 1e-5


class Condition(NamedTuple):
    """A comparison of one feature against a threshold, either ``>`` or ``<=``."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a Spark struct or a mapping of NumPy arrays."""
        return (
            features[self.feature] > self.threshold
            if self.is_above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted model. The log-odds of label 1 are the ``intercept`` plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    values: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model to feature ``values`` and 0/1 labels. If a class is missing, fall back to the smoothed prior."""
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(set(labels)) < 2:
        return RuleEnsemble(prior, {})
    features = dict(zip(feature_names, values.T))
    candidates = _generate_boosted_rules(
        values,
        labels,
        feature_names,
        prior,
        num_trees,
        max_depth,
        np.random.default_rng(seed),
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules = list(
        {
            np.packbits(_evaluate_rule(r, features)).tobytes(): r
            for r in sorted(candidates, key=len)[::-1]
        }.values()
    )
    if not rules:
        return RuleEnsemble(prior, {})
    intercept, *weights = fit_lasso_logistic(
        np.column_stack([_evaluate_rule(rule, features) for rule in rules]),
        labels,
        penalty,
    )
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_lasso_logistic(
    indicators: np.ndarray, labels: np.ndarray, penalty: float
) -> list[float]:
    """Return the intercept and weights that minimise mean log loss plus ``penalty`` times the weights' L1 norm.

    Runs accelerated proximal gradient descent with restarts until every coordinate's subgradient is within tolerance.
    """
    keys = np.packbits(np.column_stack((indicators, labels.astype(bool))), axis=1)
    _, unique_indices, counts = np.unique(
        keys, axis=0, return_index=True, return_counts=True
    )
    means = indicators.mean(axis=0)
    sample_weights = counts / len(labels)
    labels = labels[unique_indices]
    design = np.column_stack(
        (np.ones(len(unique_indices)), indicators[unique_indices] - means)
    )
    step_size = (
        4 / np.linalg.eigvalsh(design.T @ (design * sample_weights[:, None]))[-1]
    )
    shrinkage = np.r_[0, np.full(len(means), step_size * penalty)]

    weights = lookahead = np.zeros(design.shape[1])
    momentum_steps, max_change = 0, np.inf
    while max_change > step_size * _TOLERANCE:
        updated = lookahead - step_size * (
            design.T @ (sample_weights * (_sigmoid(design @ lookahead) - labels))
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        max_change = np.abs(updated - lookahead).max()
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)
    return [float(weights[0] - weights[1:] @ means), *weights[1:].tolist()]


def _generate_boosted_rules(
    values: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    prior: float,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    feature_thresholds = [_candidate_thresholds(column) for column in values.T]
    bins = [
        np.searchsorted(thresholds, column)
        for thresholds, column in zip(feature_thresholds, values.T)
    ]
    log_odds = np.full(len(labels), prior)
    for _ in range(num_trees):
        probs = _sigmoid(log_odds)
        residuals, is_sampled = labels - probs, rng.random(len(labels)) < 0.8
        sampled_features = rng.permutation(len(feature_names))[
            : max(2 * len(feature_names) // 3, max_depth)
        ]
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            sampled_rows = rows[is_sampled[rows]]
            splits = (
                [
                    (
                        *_find_best_split(
                            bins[f][sampled_rows], residuals[sampled_rows]
                        ),
                        f,
                    )
                    for f in sampled_features
                ]
                if len(path) < max_depth
                else []
            )
            gain, split_bin, feature = max(
                splits, key=lambda split: split[0], default=(0, 0, 0)
            )
            if gain <= 1e-9:
                log_odds[rows] += (
                    _LEARNING_RATE
                    * residuals[rows].sum()
                    / (probs[rows] @ (1 - probs[rows]) + 1)
                )
                continue
            for is_above in (False, True):
                branch = (
                    *path,
                    Condition(
                        feature_names[feature],
                        is_above,
                        float(feature_thresholds[feature][split_bin]),
                    ),
                )
                nodes.append(
                    (branch, rows[(bins[feature][rows] > split_bin) == is_above])
                )
                # Keep the last condition per feature and direction, as it is the strictest.
                yield tuple(
                    sorted({condition[:2]: condition for condition in branch}.values())
                )


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at evenly spaced quantiles and in the widest gaps."""
    distinct = np.unique(column)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(column, np.linspace(0, 1, _BINS), method="lower")
    )
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1],
        np.argsort(np.diff(distinct))[-_BINS:],
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _find_best_split(bins: np.ndarray, residuals: np.ndarray) -> tuple[float, int]:
    """Return the best split's reduction in squared error and the last bin on its left side."""
    counts = np.cumsum(np.bincount(bins))
    sums = np.cumsum(np.bincount(bins, residuals))
    valid_splits = np.flatnonzero(
        (counts >= _MIN_LEAF_ROWS) & (counts <= len(bins) - _MIN_LEAF_ROWS)
    )
    if not len(valid_splits):
        return 0.0, 0
    left_counts = counts[valid_splits]
    gains = (
        (sums[valid_splits] - left_counts * residuals.mean()) ** 2
        * len(bins)
        / (left_counts * (len(bins) - left_counts))
    )
    return gains.max(), valid_splits[gains.argmax()]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: list[Column]) -> Column:
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

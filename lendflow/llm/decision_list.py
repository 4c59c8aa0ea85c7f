"""Ordered threshold rules, learned by sequential covering and applied as one Spark expression.

The learner follows Cohen, "Fast Effective Rule Induction" (1995). Each rule is grown on two thirds
of the examples using FOIL gain and pruned on the held-out third. The examples it covers are then
removed, and the next rule is learned from the remainder.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the predicate on a mapping of NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with counts of the examples and positives it covered."""

    conditions: tuple[Condition, ...]
    n_covered: int
    n_positive: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` returning the text of the first matching rule, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(
            _evaluate_conditions(rule.conditions, features), str(rule)
        )
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rules that predict the positive class. Examples must be shuffled.

    Learning stops at the first rule with fewer than ``min_support`` true positives, precision below
    ``min_precision``, or precision of at most 0.5 on the pruning set. No rules are returned unless
    both classes are present. Ties between conditions go to the earlier feature.
    """
    rules: list[Rule] = []
    remaining = np.ones(len(labels), bool)
    while (labels & remaining).any():
        holdout = _holdout_mask(remaining & labels) | _holdout_mask(remaining & ~labels)
        unpruned = _grow_rule(examples, labels, remaining & ~holdout)
        if not unpruned:
            break
        prefixes = (unpruned[:length] for length in range(1, len(unpruned) + 1))
        conditions = max(
            prefixes,
            key=lambda c: _smoothed_precision(
                labels[holdout & _evaluate_conditions(c, examples)]
            ),
        )
        covered = remaining & _evaluate_conditions(conditions, examples)
        rule = Rule(conditions, int(covered.sum()), int(labels[covered].sum()))
        min_positives = max(min_support, min_precision * rule.n_covered)
        if (
            rule.n_positive < min_positives
            or _smoothed_precision(labels[covered & holdout]) <= 0.5
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _evaluate_conditions(conditions: tuple[Condition, ...], features):
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 2)


def _smoothed_precision(labels: np.ndarray) -> float:
    """Return Laplace-smoothed precision, which shrinks towards 0.5 for small samples."""
    return (labels.sum() + 1) / (len(labels) + 2)


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no negatives are covered or no split has gain."""
    conditions = []
    while 0 < labels[covered].sum() < covered.sum():
        splits = [
            split
            for feature, values in examples.items()
            for split in _find_best_splits(feature, values[covered], labels[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return tuple(conditions)


def _find_best_splits(feature: str, values: np.ndarray, labels: np.ndarray):
    """Yield the FOIL gain and condition of the best split in each direction (``<=`` and ``>``)."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    n_below = np.cumsum(np.bincount(inverse))[:-1]
    n_pos_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    counts_by_side = {
        False: (n_pos_below, n_below),
        True: (labels.sum() - n_pos_below, len(labels) - n_below),
    }
    for above, (n_pos, n_covered) in counts_by_side.items():
        gains = n_pos * (
            np.log2(np.maximum(n_pos, 1) / n_covered) - np.log2(labels.mean())
        )
        best_idx = int(gains.argmax())
        yield gains[best_idx], Condition(
            feature, above, float(unique_values[best_idx : best_idx + 2].mean())
        )

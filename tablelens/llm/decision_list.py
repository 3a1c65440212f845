"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the uncovered examples, adding one condition at a time by
information gain until it has no false positives. It is then pruned to the conditions that score
best on the held-out third, and accepted only if its precision there is high enough. Learning stops
when several consecutive splits yield no acceptable rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Values = TypeVar("Values", Column, np.ndarray)

_MAX_ATTEMPTS = 8


class Condition(NamedTuple):
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        values = features[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE expression returning the first matching rule's text, or null if none match."""
    case = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.holds(features), str(rule))
    return case


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules that cover the examples marked ``is_target`` with few false positives.

    A rule must reach ``min_precision`` on both the held-out set and all uncovered examples, and
    must match at least ``min_support`` uncovered targets per condition.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(is_target), bool)
    rng = np.random.default_rng(0)
    n_failures = 0
    while n_failures < _MAX_ATTEMPTS and (uncovered & is_target).any():
        held_out = np.zeros_like(uncovered)
        for class_mask in (is_target, ~is_target):
            held_out[rng.permutation(np.flatnonzero(uncovered & class_mask))[1::3]] = (
                True
            )
        conditions = _grow_rule(features, is_target, uncovered & ~held_out)
        n_failures += 1
        if not conditions:
            continue
        rule = _prune_rule(conditions, features, is_target, held_out, min_precision)
        covered = uncovered & rule.holds(features)
        label_sets = [is_target[covered & held_out], is_target[covered]]
        meets_precision = all(
            labels.any() and labels.mean() >= min_precision for labels in label_sets
        )
        if meets_precision and is_target[covered].sum() >= min_support * len(
            rule.conditions
        ):
            rules.append(rule)
            uncovered, n_failures = uncovered & ~covered, 0
    return rules


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while is_target[covered].any() and not is_target[covered].all():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_thresholds(
                name, values[covered], is_target[covered]
            )
        ]
        gain, condition = max(candidates, default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_thresholds(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the gain and condition for the best threshold in each direction.

    A threshold with a narrow margin generalises poorly, so the gain is weighted by up to 3x for
    thresholds that fall in a wide gap between examples.
    """
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(distinct) < 2:
        return []
    n_below = np.cumsum(counts)[:-1]
    positives_below = np.cumsum(np.bincount(inverse, is_target))[:-1]
    gaps = np.minimum(np.diff(distinct) / values.std(), 1)
    candidates = []
    for above in (False, True):
        n_covered = len(values) - n_below if above else n_below
        positives = is_target.sum() - positives_below if above else positives_below
        gains = positives * np.log2(
            np.maximum(positives, 1) * len(values) / (n_covered * is_target.sum())
        )
        gains *= 1 + 2 * gaps
        best_index = int(gains.argmax())
        threshold = _midpoint(*distinct[best_index : best_index + 2].tolist())
        candidates.append((float(gains[best_index]), Condition(name, above, threshold)))
    return candidates


def _midpoint(low: float, high: float) -> float:
    middle = (low + high) / 2
    return middle if middle < high else low


def _prune_rule(
    conditions: Sequence[Condition],
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    held_out: np.ndarray,
    min_precision: float,
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the best held-out score.

    The score is the number of true positives in excess of what ``min_precision`` requires.
    """

    def score_rule(rule: Rule) -> float:
        labels = is_target[held_out & rule.holds(features)]
        return labels.sum() - min_precision * len(labels)

    best_rule = max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )
    # Keep only the last bound per statistic and direction, since it is the tightest.
    return Rule(
        tuple({condition[:2]: condition for condition in best_rule.conditions}.values())
    )

"""An ordered list of threshold rules, learned by sequential covering.

See Cohen, "Fast Effective Rule Induction" (1995). Each rule is grown on two thirds of the examples
that no earlier rule covers, and pruned on the other third.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A predicate that compares one feature against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Return a boolean mask for NumPy arrays, or a boolean expression for Spark columns."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Examples | Mapping[str, Column]) -> np.ndarray | Column:
        """Check whether all conditions hold."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` expression returning the first matching rule as a string, or null."""
    no_match = when(lit(False), lit(""))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(features), str(rule)), rules, no_match
    )


def _best_condition(
    examples: Examples, target: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the condition with the highest information gain on ``mask``, or None if no gain.

    Every split between adjacent distinct values is evaluated. Ties are broken by the widest margin,
    scaled by the negative class's standard deviation, to generalize better to unseen examples.
    """
    labels = target[mask]
    best, best_score = None, (0.0, np.inf)
    for feature, column in examples.items():
        order = np.argsort(column[mask], kind="stable")
        values = column[mask][order]
        splits = np.flatnonzero(values[1:] > values[:-1])
        if not len(splits):
            continue
        margin = (values[splits + 1] - values[splits]) / (
            column[mask][~labels].std() + 1e-9
        )
        positives_below = np.cumsum(labels[order])[splits]
        counts_by_side = {
            False: (positives_below, splits + 1),
            True: (labels.sum() - positives_below, len(values) - splits - 1),
        }
        for above, (positives, covered) in counts_by_side.items():
            gain = positives * np.log2(
                np.maximum(positives, 1) / covered / labels.mean()
            )
            idx = np.lexsort([margin, gain])[-1]
            if (gain[idx], margin[idx]) > best_score:
                threshold = float(values[splits[idx]] + values[splits[idx] + 1]) / 2
                best = Condition(feature, above, threshold)
                best_score = (gain[idx], margin[idx])
    return best


def _grow_rule(
    examples: Examples, target: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    conditions = []
    while target[mask].any() and not target[mask].all():
        condition = _best_condition(examples, target, mask)
        if condition is None or condition in conditions:
            break
        conditions.append(condition)
        mask = mask & condition.holds(examples)
    return conditions


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    target: np.ndarray,
    mask: np.ndarray,
) -> tuple[Rule, float]:
    """Return the shortest rule prefix with the highest smoothed precision, and that precision."""

    def smoothed_precision(rule: Rule) -> float:
        covered_labels = target[mask & rule.holds(examples)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    best_rule = max(prefixes, key=smoothed_precision)
    return best_rule, smoothed_precision(best_rule)


def learn_rules(
    examples: Examples,
    target: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules that match examples whose ``target`` is true, in evaluation order.

    Learning stops at the first rule with precision below 0.5 on its pruning set, or that fails to
    reach ``min_support`` true positives or ``min_precision`` across all uncovered examples.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(target), bool)
    while True:
        rank_in_class = np.where(
            target, *(np.cumsum(uncovered & c) for c in (target, ~target))
        )
        prune_mask = uncovered & (rank_in_class % 3 == 0)
        conditions = _grow_rule(examples, target, uncovered & ~prune_mask)
        if not conditions:
            return rules
        rule, pruned_precision = _prune_rule(conditions, examples, target, prune_mask)
        covered = uncovered & rule.holds(examples)
        true_positives = target[covered].sum()
        if pruned_precision < 0.5 or true_positives < max(
            min_support, min_precision * covered.sum()
        ):
            return rules
        rules.append(rule)
        uncovered &= ~covered

"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer; Cohen, 1995).

The examples stay distributed. Each step collects one aggregate, whose size depends only on the number of features.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, format_string, lit, struct, when

from tidemark.sources.workspace import dropping_intermediates, materialize


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self) -> Column:
        return (
            col(self.feature) > self.threshold
            if self.above
            else col(self.feature) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of threshold conditions. A row is positive if and only if it matches a rule."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns a row's first matching rule as SQL text, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule), " AND ".join(map(str, rule))
            )
        return case_expr


@dropping_intermediates()
def learn_decision_list(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    for_pruning: Column,
    min_precision: float = 0.7,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict ``target``, stopping when no new rule reaches ``min_precision``.

    Each rule is grown on the uncovered rows where ``for_pruning`` is false and pruned on those where it is true.
    Precision is Laplace-smoothed, so a rule needs some support. The list is empty if there are no positive examples.
    """
    # Round to two significant digits to bound the number of thresholds and keep the rules readable.
    rounded = [
        format_string("%.1e", col(name).cast("double")).try_cast("double").alias(name)
        for name in features
    ]
    df = materialize(
        examples.select(
            *rounded, target.alias("_target"), for_pruning.alias("_pruning")
        ),
        "examples",
    )
    df = df.dropna()

    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(df.filter("NOT _pruning"), features, max_conditions)
        rule = _prune_rule(unpruned_rule, df, min_precision) if unpruned_rule else ()
        if not rule:
            break
        rules.append(rule)
        df = df.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def _matches_rule(rule: Rule) -> Column:
    return reduce(and_, (condition.holds() for condition in rule), lit(True))


def _grow_rule(df: DataFrame, features: Sequence[str], max_conditions: int) -> Rule:
    """Grow a rule by greedily adding the highest-scoring condition while its gain is positive."""
    rule: Rule = ()
    while len(rule) < max_conditions:
        unpivoted = df.filter(_matches_rule(rule)).unpivot(
            "_target", list(features), "feature", "level"
        )
        histogram = (
            unpivoted.groupBy("feature", "level")
            .agg(count_if("_target"), count("*"))
            .collect()
        )
        score, condition = max(_score_conditions(sorted(histogram)), default=(0, None))
        if score <= 0:
            break
        rule += (condition,)
    return rule


def _score_conditions(histogram: list[tuple]) -> Iterator[tuple[float, Condition]]:
    """Yield the conditions on both sides of each midpoint between adjacent values, scored by FOIL information gain.

    The gap around the threshold, as a fraction of the feature's range, adds a bonus because wider margins generalise
    better.
    """
    for feature, bins in groupby(histogram, itemgetter(0)):
        _, values, positives, counts = zip(*bins)
        total_pos = sum(positives)
        total_rows = sum(counts)
        pos_below = 0
        rows_below = 0
        for (low, high), bin_pos, bin_rows in zip(pairwise(values), positives, counts):
            pos_below = pos_below + bin_pos
            rows_below = rows_below + bin_rows
            sides = {
                False: (pos_below, rows_below),
                True: (total_pos - pos_below, total_rows - rows_below),
            }
            for above, (side_pos, side_rows) in sides.items():
                if side_pos:
                    gain = side_pos * math.log(
                        side_pos * total_rows / (side_rows * total_pos)
                    )
                    threshold = float(f"{(low + high) / 2:.3g}")
                    yield gain * (
                        1 + (high - low) / (values[-1] - values[0])
                    ), Condition(feature, above, threshold)


def _prune_rule(rule: Rule, df: DataFrame, min_precision: float) -> Rule:
    """Return the prefix of ``rule`` that scores best on the pruning set among those that reach ``min_precision``.

    Ties resolve to the shortest prefix. The result is empty if no prefix qualifies.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    is_target = col("_target")
    is_pruning = col("_pruning")

    def compute_metrics(is_covered: Column) -> Column:
        net_pos = count_if(is_covered & is_pruning & is_target) - count_if(
            is_covered & is_pruning & ~is_target
        )
        return struct(
            net_pos, (count_if(is_covered & is_target) + 1) / (count_if(is_covered) + 2)
        )

    metrics = df.agg(
        *(compute_metrics(_matches_rule(prefix)) for prefix in prefixes)
    ).first()
    eligible = {
        prefix: net
        for prefix, (net, precision) in zip(prefixes, metrics)
        if net >= 0 and precision >= min_precision
    }
    return max(eligible, key=eligible.get, default=())

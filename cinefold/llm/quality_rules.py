"""Quality rules learned as a decision list, by sequential covering.

Each rule is a conjunction of thresholds on text statistics. It is grown by information gain on two
thirds of the examples, then pruned and validated on the remaining third. Once a rule is accepted,
the examples it covers are removed (Cohen, "Fast Effective Rule Induction", ICML 1995). The list
compiles to a single ``CASE`` expression, so every verdict reports the rule that matched.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.llm.tables import hash_uniform

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratio features available to rules, as (numerator, denominator) pairs of text statistics.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "n_letters"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "n_words")


def feature(stats: Column, name: str) -> Column:
    """Compute one of ``FEATURES`` from a struct of text statistics. Division by zero returns 0."""
    if name not in RATIOS:
        return F.zeroifnull(stats[name]).cast("double")
    return F.zeroifnull(F.try_divide(*(stats[field] for field in RATIOS[name])))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule inverts ``keep_by_default``."""

    rules: tuple[Rule, ...] = ()
    keep_by_default: bool = True

    def verdict(self, stats: Column) -> Column:
        """Return a struct of ``kept`` and ``rule`` (the text of the first matching rule, or null)."""

        def build_verdict(kept: bool, rule_text: str | None) -> Column:
            return F.struct(
                F.lit(kept).alias("kept"), F.lit(rule_text).cast("string").alias("rule")
            )

        verdict = build_verdict(self.keep_by_default, None)
        for rule in reversed(self.rules):
            matches = reduce(
                operator.and_,
                (cond.holds(feature(stats, cond.feature)) for cond in rule),
            )
            rule_verdict = build_verdict(
                not self.keep_by_default, " and ".join(map(str, rule))
            )
            verdict = F.when(matches, rule_verdict).otherwise(verdict)
        return verdict


def fit_quality_rules(
    labelled: DataFrame,
    *,
    stats_col: str = "stats",
    label_col: str = "quality",
    max_examples: int = 100_000,
    min_coverage: int = 4,
) -> DecisionList:
    """Learn rules from text statistics and a binary label (1 for good, 0 for bad).

    Trains on at most ``max_examples`` deduplicated examples, sampled by hash. Rows with null
    statistics or any other label are ignored. The rules predict the minority class, or the bad
    class on a tie. With no examples, the resulting list keeps every document.
    """
    stats = column(stats_col)
    label = column(label_col)
    examples = labelled.filter(label.isin(0, 1) & stats.isNotNull()).select(
        *(feature(stats, name).alias(name) for name in FEATURES),
        (label == 1).alias("good"),
        hash_uniform(stats, label).alias("draw"),
    )
    (n_distinct,) = examples.agg(F.approx_count_distinct("draw")).first()
    downsampled = examples.filter(
        F.col("draw") * n_distinct < 2 * max_examples
    ).distinct()
    sample = downsampled.orderBy("draw").limit(max_examples).toArrow()
    values = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    is_good = sample["good"].to_numpy().astype(bool)
    keep_by_default = bool(2 * is_good.sum() >= len(is_good))
    return DecisionList(
        _learn_rules(values, is_good != keep_by_default, min_coverage), keep_by_default
    )


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList, stats_col: str = "stats"
) -> DataFrame:
    """Add or replace ``base_failed``, ``kept`` and ``rule``, evaluating each row independently.

    A text fails the base checks if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or if over ``MAX_REPEAT_PERCENT`` percent of its words are repeats. Otherwise the
    decision list determines whether it is kept.
    """
    stats = column(stats_col)
    too_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    base_failed = F.coalesce(
        (stats["n_words"] < MIN_WORDS) | too_repetitive, F.lit(True)
    )
    verdict = rules.verdict(stats)
    return docs.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & verdict["kept"],
            "rule": verdict["rule"],
        }
    )


def _learn_rules(
    values: np.ndarray, target: np.ndarray, min_coverage: int
) -> tuple[Rule, ...]:
    """Add rules until none of the three holdout folds yields an acceptable rule."""
    rules, failures = [], 0
    while failures < 3:
        held_out = np.arange(len(target)) % 3 == failures
        rule = _prune_rule(
            _grow_rule(values[~held_out], target[~held_out]),
            values[held_out],
            target[held_out],
        )
        covered = _coverage_mask(rule, values)
        passes_holdout = (
            2 * target[covered & held_out].sum() > (covered & held_out).sum()
        )
        if (
            rule
            and passes_holdout
            and target[covered].sum() >= max(min_coverage, 2 * covered.sum() / 3)
        ):
            rules.append(_drop_redundant_conditions(rule))
            values = values[~covered]
            target = target[~covered]
            failures = 0
        else:
            failures += 1
    return tuple(rules)


def _coverage_mask(rule: Sequence[Condition], values: np.ndarray) -> np.ndarray:
    masks = (cond.holds(values[:, FEATURES.index(cond.feature)]) for cond in rule)
    return reduce(operator.and_, masks, np.ones(len(values), bool))


def _grow_rule(values: np.ndarray, target: np.ndarray) -> Rule:
    """Add the highest-gain condition until the rule covers only positives or no split has any gain."""
    rule = []
    while target.any() and not target.all():
        splits = [
            _find_best_split(name, values[:, i], target)
            for i, name in enumerate(FEATURES)
        ]
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        rule.append(condition)
        covered = _coverage_mask([condition], values)
        values, target = values[covered], target[covered]
    return tuple(rule)


def _find_best_split(
    name: str, values: np.ndarray, target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return a feature's best FOIL gain and its condition, splitting midway between adjacent values."""
    levels, inverse = np.unique(values, return_inverse=True)
    if len(levels) == 1:
        return 0.0, None
    rows_below, positives_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, target)
    )
    n_rows = np.stack([rows_below, len(target) - rows_below])
    n_positives = np.stack([positives_below, target.sum() - positives_below])
    gains = n_positives * np.log2(np.maximum(n_positives, 1) / n_rows / target.mean())
    above, idx = np.unravel_index(gains.argmax(), gains.shape)
    return gains[above, idx], Condition(
        name, bool(above), float(levels[idx : idx + 2].mean())
    )


def _prune_rule(rule: Rule, values: np.ndarray, target: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule that maximizes true positives minus false positives."""

    def score_prefix(prefix: Rule) -> int:
        covered = _coverage_mask(prefix, values)
        return 2 * target[covered].sum() - covered.sum()

    return max((rule[: i + 1] for i in range(len(rule))), key=score_prefix, default=())


def _drop_redundant_conditions(rule: Rule) -> Rule:
    """Keep only the last condition per feature and direction, since it implies the earlier ones."""
    return tuple({(cond.feature, cond.above): cond for cond in rule}.values())

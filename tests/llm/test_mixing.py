"""Tests for source mixing with pivotal rounding."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cinefold.llm.mixing import (
    apply_mix,
    cyclic_weights,
    pivotal_round,
    plan_mix,
    settle_outsized,
)
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import make_full_documents, with_conflicting_columns


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 400 + ["a"] * 60 + ["Z"] * 60 + ["tiny"] * 3 + [None] * 50 + [""] * 40
    )
    return make_full_documents(
        spark, [(n, "w " * rng.randint(1, 40), "aa", s) for n, s in enumerate(sources)]
    )


@pytest.mark.parametrize("first_step", [lambda amounts, *_: amounts, settle_outsized])
def test_rounding_preserves_total_and_inclusion_probabilities(first_step):
    rng = np.random.default_rng(0)
    capacities = np.array([9_000, 4_000, 3_000, 3_000, 2_000, 2_000, 1_000, 1_000])
    amounts = (capacities * rng.random(8)).astype(np.int64)
    trials = np.array(
        [
            pivotal_round(
                first_step(amounts, capacities, first_draws), capacities, rounding_draws
            )
            for first_draws, rounding_draws in rng.random((4_000, 2, 8))
        ]
    )
    assert (trials.sum(axis=1) == amounts.sum()).all()
    assert ((trials >= 0) & (trials <= capacities)).all()
    assert ((trials > 0) & (trials < capacities)).sum(axis=1).max() == 1
    assert trials.mean(axis=0) / capacities == pytest.approx(
        amounts / capacities, abs=0.03
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(docs):
    expected = [("", 1), ("Z", 2), ("a", 3), ("hot", 1), ("tiny", 2), (None, 3)]
    assert_rows(cyclic_weights(docs, (1, 2, 3)), expected)


@pytest.mark.parametrize("fan_in", [8, 8_192])
def test_each_source_is_within_half_a_document_of_its_target(docs, fan_in):
    weights = cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights, fan_in=fan_in).collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    targets = brute_force.compute_source_targets(source_sizes, dict(weights.collect()))
    assert sorted(row.id for row in plan) == list(range(docs.count()))
    assert targets["tiny"] == sampled_sizes["tiny"] == 3 * source_sizes["tiny"]
    assert all(
        row.target == pytest.approx(targets[row.source]) and row.copies <= 3
        for row in plan
    )
    assert all(
        abs(sampled_sizes[source] - target) <= 20.001
        for source, target in targets.items()
    )


def test_oversized_document_does_not_inflate_rounding_error(spark):
    rows = [(n, "w " * (20_000 if n == 0 else 100), "aa", "a") for n in range(1_000)]
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    plan = plan_mix(
        make_full_documents(spark, rows), weights, budget_share=0.5
    ).collect()
    assert sum(row.size * row.copies for row in plan) == pytest.approx(
        plan[0].target, abs=50
    )


def test_plan_depends_on_seed_but_not_partitioning(docs):
    weights = cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights, fan_in=64).collect()
    assert_rows(plan_mix(docs.repartition(5), weights, fan_in=64), plan)
    assert set(plan_mix(docs, weights, fan_in=64, seed=1).collect()) != set(plan)


def test_handles_duplicates_nulls_and_extra_columns(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, None, None, "x"),
        (2, "c d e f", "aa", "y"),
    ]
    docs = with_conflicting_columns(make_full_documents(spark, rows))
    weights = spark.createDataFrame(
        [("x", 5.0), ("absent", 1.0)], "source string, weight double"
    )
    plan = plan_mix(docs, weights)
    assert_rows(
        plan,
        [(1, "x", 4, 4, 8.0, 2), (None, "x", 0, 4, 8.0, 2), (2, "y", 4, 4, 0.0, 0)],
    )
    assert_rows(
        apply_mix(docs, plan), [(*row, n) for row in docs.collect()[:3] for n in (1, 2)]
    )


def test_empty_input_returns_no_rows(docs):
    empty_df = docs.limit(0)
    assert (
        apply_mix(
            empty_df, plan_mix(empty_df, cyclic_weights(empty_df, (1, 2)))
        ).count()
        == 0
    )

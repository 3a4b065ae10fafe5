"""Tests for text statistics and the quality rules and classifier trained on them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinefold.llm import quality_rules
from cinefold.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    transform_features,
)
from cinefold.llm.quality_rules import (
    Condition,
    DecisionList,
    apply_quality_rules,
    fit_quality_rules,
)
from cinefold.llm.tables import hash_uniform
from cinefold.llm.text_statistics import STATISTICS, text_statistics
from cinefold.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    corrupt_text,
    with_conflicting_columns,
)


def make_statistics_df(spark, texts):
    return materialize(
        make_documents(spark, texts).select(
            "doc_id", text_statistics(F.col("text")).alias("stats")
        )
    )


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled statistics with every fifth text corrupted and every 37th training label flipped."""
    texts = [generate_text(n, 60 + 7 * (n % 40)) for n in range(900)]
    stats = make_statistics_df(
        spark,
        [text if n % 5 else corrupt_text(text, n // 5) for n, text in enumerate(texts)],
    )
    return stats.selectExpr(
        "*", "doc_id % 5 > 0 AS good", "int(good != (doc_id % 37 = 0)) AS quality"
    )


@pytest.fixture(scope="module")
def awkward(spark):
    stats = make_statistics_df(spark, EDGE_CASE_TEXTS)
    return with_conflicting_columns(
        stats.union(stats).union(spark.sql("SELECT NULL, NULL"))
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é#", "<", " ", " ", "\n", "\r", "abcdefgh", "abcdefghi"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
    ]
    for text, actual in zip(
        texts, collect_by_doc_id(make_statistics_df(spark, texts), "stats"), strict=True
    ):
        assert (
            brute_force.compute_text_statistics(text).items() <= actual.asDict().items()
        )


def test_base_checks_at_boundary_values(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    stats = make_statistics_df(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(24, 26)],
    )
    assert collect_by_doc_id(apply_quality_rules(stats, DecisionList()), "kept") == [
        False,
        True,
        True,
        False,
    ]


def test_first_matching_rule_takes_precedence(spark):
    is_uppercase = Condition("upper_share", True, 0.5)
    is_long = Condition("n_words", True, 70)
    stats = make_statistics_df(
        spark,
        [
            generate_text(1, 80).upper(),
            generate_text(1, 60).upper(),
            generate_text(1, 80),
        ],
    )
    predictions = apply_quality_rules(
        stats, DecisionList(((is_uppercase, is_long), (is_uppercase,)))
    )
    assert collect_by_doc_id(predictions, "rule") == [
        "upper_share > 0.5 and n_words > 70",
        "upper_share > 0.5",
        None,
    ]
    assert collect_by_doc_id(predictions, "kept") == [False, False, True]


def test_rules_generalize_despite_label_noise(labelled):
    train_df = labelled.filter("doc_id < 600")
    rules = fit_quality_rules(train_df)
    assert 1 <= len(rules.rules) <= 5
    assert rules == fit_quality_rules(train_df.union(train_df).repartition(3))
    assert (
        apply_quality_rules(labelled, rules)
        .filter("doc_id >= 600 AND kept != good")
        .count()
        <= 3
    )


def test_learns_rule_with_two_conditions(spark):
    stat_exprs = {"n_symbols": "id % 20", "n_upper": "id DIV 20"}
    stats = F.struct(
        *(F.expr(stat_exprs.get(name, "100L")).alias(name) for name in STATISTICS)
    )
    quality = F.expr("int(id % 20 < 10 OR id DIV 20 < 12)")
    (rule,) = fit_quality_rules(
        spark.range(400).withColumns({"stats": stats, "quality": quality})
    ).rules
    assert sorted(map(str, rule)) == ["symbol_share > 0.095", "upper_share > 0.115"]


def test_rules_handle_edge_case_rows_and_empty_training_set(labelled, awkward):
    assert fit_quality_rules(labelled.limit(0)) == DecisionList()
    assert (
        fit_quality_rules(awkward.withColumn("quality", F.lit(None).cast("int")))
        == DecisionList()
    )
    assert fit_quality_rules(labelled.filter("quality = 0")) == DecisionList(
        keep_by_default=False
    )
    rules = fit_quality_rules(labelled, max_examples=200)
    predictions = apply_quality_rules(awkward, rules)
    assert predictions.columns == [*awkward.columns, "base_failed", "kept", "rule"]
    assert [(row.base_failed, row.kept) for row in predictions.collect()] == [
        (True, False)
    ] * awkward.count()
    assert apply_quality_rules(awkward.limit(0), rules).count() == 0


def test_classifier_generalizes_to_unseen_texts(labelled):
    scored_df = score_quality(
        labelled, fit_quality_classifier(labelled.filter("doc_id < 600"))
    )
    assert scored_df.filter("doc_id >= 600 AND (score >= 0.3) != good").count() <= 3


def test_scores_match_gaussian_posterior(labelled):
    labelled = labelled.withColumn("quality", F.expr("int(doc_id % 3 > 0)"))
    model = fit_quality_classifier(labelled, pooling=0.2, sphering=0.1)
    scored_df = score_quality(labelled, model).select(
        F.array(*transform_features(F.col("stats"))), "quality", "score"
    )
    features, labels, scores = map(np.array, zip(*scored_df.collect()))
    priors = (np.bincount(labels) + 1) / (len(labels) + 2)
    class_covs = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled_cov = priors[0] * class_covs[0] + priors[1] * class_covs[1]
    diagonal_cov = np.diag(features.var(axis=0).clip(min=0.01))
    densities = []
    for label in (0, 1):
        covariance = (
            0.9 * (0.8 * class_covs[label] + 0.2 * pooled_cov) + 0.1 * diagonal_cov
        )
        centered = features - features[labels == label].mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            priors[label] * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-4)


@pytest.mark.parametrize(
    "training, constant", [("true", None), ("doc_id IN (1, 5)", None), ("false", 0.5)]
)
def test_classifier_handles_edge_case_rows_and_small_training_sets(
    labelled, awkward, training, constant
):
    model = fit_quality_classifier(labelled.filter(training))
    scored_df = score_quality(awkward, model)
    scores = [row.score for row in scored_df.collect()]
    assert (
        scored_df.columns == [*awkward.columns, "score"]
        and len(scores) == awkward.count()
    )
    assert all(0 <= score <= 1 and constant in (None, score) for score in scores)
    assert score_quality(awkward.limit(0), model).count() == 0


def test_duplicates_do_not_skew_rule_training_sample(spark):
    examples = [
        (
            (
                corrupt_text(generate_text(n, 80), 1)
                if n % 3 == 0
                else generate_text(n, 80)
            ),
            int(n % 3 > 0),
        )
        for n in range(90)
    ]
    docs = spark.createDataFrame(examples, "text string, quality int")
    train_df = materialize(
        docs.select("quality", text_statistics(F.col("text")).alias("stats"))
    )
    positive_example = train_df.filter("quality = 1").limit(1)
    duplicates = positive_example.selectExpr(
        "*", "explode(sequence(1, 100000)) AS n"
    ).drop("n")
    assert fit_quality_rules(
        train_df.union(duplicates), max_examples=100
    ) == fit_quality_rules(train_df)


def test_predictions_match_brute_force_pruned_decision_list(spark):
    texts = [
        (
            corrupt_text(generate_text(n, n), n) + " " + generate_text(n, 60)
            if n % 3 == 0
            else generate_text(n, 40 + n)
        )
        for n in range(120)
    ]
    # Flip every eleventh label to exercise pruning.
    quality = F.expr("int((doc_id % 3 > 0) != (doc_id % 11 = 0))").alias("quality")
    train_df = materialize(
        make_documents(spark, texts).select(
            quality, text_statistics(F.col("text")).alias("stats")
        )
    )
    predictions = apply_quality_rules(train_df, fit_quality_rules(train_df)).orderBy(
        hash_uniform("stats", "quality")
    )
    features = F.struct(
        *(
            quality_rules.feature(F.col("stats"), name).alias(name)
            for name in quality_rules.FEATURES
        )
    )
    rows = predictions.withColumn("features", features).collect()
    rules = brute_force.fit_decision_list(
        [(row.features.asDict(), not row.quality) for row in rows]
    )
    rule_matches = [
        any(brute_force.matches_rule(rule, row.features) for rule in rules)
        for row in rows
    ]
    assert len(rules) > 1 and [row.kept for row in rows] == [
        not (row.base_failed or matched) for row, matched in zip(rows, rule_matches)
    ]

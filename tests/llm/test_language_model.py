"""Tests for the log-frequency Bloom filter and the n-gram language model backed by it."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cinefold.llm import bloom
from cinefold.llm.arrays import mix64
from cinefold.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_texts,
)
from cinefold.llm.words import SLICE_ROWS
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def generate_markov_text(seed: int, n_words: int = 80) -> str:
    """Generate text from a Markov chain over 300 words, each with three possible successors."""
    rng = random.Random(seed)
    state = seed % 300
    words = []
    for _ in range(n_words):
        state = (7 * state + rng.randrange(3)) % 300
        words.append(f"W{state}")
    return " ".join(words)


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr("cinefold.llm.language_model.SHARD_BYTES", 40_000)
    monkeypatch.setattr("cinefold.llm.language_model.BLOCK_BYTES", 20_000)
    monkeypatch.setattr("cinefold.llm.exchange.MAX_FAN_OUT", 5)


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys = mix64(np.arange(200_000))
    lower_bounds = bloom.level_lower_bounds(1.5)
    counts = np.append(100_000 // np.arange(1, 100_001), np.zeros(100_000, int))
    levels = bloom.quantise(counts, lower_bounds)
    cells = bloom.build_filter(keys, levels, 12)
    probed_levels = bloom.probe_levels(
        cells,
        np.zeros(len(keys), int),
        np.full(len(keys), len(cells)),
        keys,
        len(lower_bounds),
    )
    assert (probed_levels >= levels).all() and (probed_levels > levels).mean() < 0.01
    assert (probed_levels > levels).mean() == pytest.approx(
        bloom.false_positive_rate(12), rel=0.25
    )
    assert (
        np.abs(bloom.expected_counts(levels, lower_bounds) - counts) <= 0.25 * counts
    ).all()


def test_token_counts_and_unigram_baseline_match_brute_force(spark, many_shards):
    texts = EDGE_CASE_TEXTS + [generate_text(n % 40, 50) for n in range(60)]
    docs = make_documents(spark, texts)
    model = fit_language_model(docs.filter("doc_id % 3 > 0"))
    train_texts = [text for n, text in enumerate(texts) if n % 3]
    assert model.n_shards > 10
    assert model.scorer.train_tokens == sum(
        len(brute_force.tokens(text)) for text in train_texts
    )
    for actual, expected in zip(
        collect_by_doc_id(score_texts(docs, model), "lm"),
        brute_force.unigram_scores(train_texts, texts),
    ):
        assert actual[:3] == pytest.approx(expected) and -math.inf < actual.score < 0


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_exact_counts_with_oversized_filter(spark, order):
    texts = [None, "W1", *(generate_markov_text(n, 30) for n in range(40))]
    config = LanguageModelConfig(order=order, base=1.005, bits_per_entry=2_000)
    sequences = [[None, *brute_force.tokens(text)] for text in texts]

    def ngrams(sequence: list, end: int) -> list[tuple]:
        return [tuple(sequence[end - n : end + 1]) for n in range(min(order, end + 1))]

    counts = Counter(
        ngram
        for s in sequences[:30]
        for end in range(1, len(s))
        for ngram in ngrams(s, end)
    )
    smoothed_total = (
        sum(n + 0.5 for ngram, n in counts.items() if len(ngram) == 1) + 0.5
    )

    def log_probability(sequence: list, end: int) -> float:
        unigram, *higher_order_ngrams = ngrams(sequence, end)
        probability = (counts[unigram] + 0.5) / smoothed_total
        for ngram in higher_order_ngrams:
            backoff_mass = config.novelty * max(counts[ngram[:-1]], 1) ** config.growth
            probability = (counts[ngram] + backoff_mass * probability) / (
                counts[ngram[:-1]] + backoff_mass
            )
        return math.log10(probability)

    docs = make_documents(spark, texts)
    scores = collect_by_doc_id(
        score_texts(docs, fit_language_model(docs.filter("doc_id < 30"), config)),
        "lm.score",
    )
    assert scores == pytest.approx(
        [sum(log_probability(s, end) for end in range(1, len(s))) for s in sequences]
    )


@pytest.mark.parametrize("context", ["0", "20", "900", "unseen"])
def test_conditional_probabilities_sum_to_approximately_one(spark, context):
    ranks = np.random.default_rng(0).zipf(1.2, size=(200, 1_000)) - 1
    model = fit_language_model(
        make_documents(spark, [" ".join(map(str, row)) for row in ranks])
    )

    def compute_scores(texts: list[str]) -> np.ndarray:
        return np.array(
            collect_by_doc_id(
                score_texts(make_documents(spark, texts), model), "lm.score"
            )
        )

    # An out-of-vocabulary word acts as an empty context, so score differences isolate one transition.
    words = np.unique(ranks).tolist()
    log_ratios = compute_scores(
        [f"? {context} {word}" for word in words]
    ) - compute_scores([f"? {word}" for word in words])
    smoothed_counts = np.unique(ranks, return_counts=True)[1] + 0.5
    context_probability = (
        (ranks.astype(str) == context).sum() + 0.5
    ) / smoothed_counts.sum()
    assert np.average(
        10**log_ratios / context_probability, weights=smoothed_counts
    ) == pytest.approx(1, abs=0.3)


def test_held_out_texts_score_above_unigram_baseline_and_shuffled_texts_below(spark):
    texts = [generate_markov_text(n) for n in range(420)]
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), 80)) for text in texts[400:]
    ]
    model = fit_language_model(make_documents(spark, texts[:400]))
    scores = collect_by_doc_id(
        score_texts(make_documents(spark, texts[400:] + shuffled), model), "lm"
    )
    assert all(row.score > 0.6 * row.unigram_score for row in scores[:20])
    assert all(row.score < row.unigram_score for row in scores[20:])


@pytest.mark.parametrize("training", ["doc_id % 2 = 0", "doc_id = 9"])
def test_sharded_scoring_matches_broadcast(spark, many_shards, training):
    docs = make_documents(
        spark, EDGE_CASE_TEXTS + [generate_markov_text(n % 50) for n in range(60)]
    )
    model = fit_language_model(docs.filter(training), LanguageModelConfig(order=3))
    edge_case_docs = with_conflicting_columns(
        docs.union(docs.filter("doc_id < 5")).union(spark.sql("SELECT NULL, 'W1'"))
    )
    assert_rows(
        score_texts(edge_case_docs, model, max_broadcast_bytes=0),
        score_texts(edge_case_docs, model).collect(),
    )


@pytest.mark.parametrize("order", [3, 4])
def test_sharded_scoring_matches_broadcast_for_multi_slice_block(spark, order):
    docs = make_documents(
        spark,
        [f"A{n} {generate_markov_text(n, 4)} Z{n}" for n in range(2 * SLICE_ROWS + 1)],
    )
    model = fit_language_model(
        docs.filter("doc_id % 2 = 0"), LanguageModelConfig(order=order)
    )
    sharded_scores = collect_by_doc_id(
        score_texts(docs, model, max_broadcast_bytes=0), "lm"
    )
    assert sharded_scores == collect_by_doc_id(score_texts(docs, model), "lm")


def test_handles_empty_inputs(spark):
    docs = make_documents(spark, ["a b", None])
    assert collect_by_doc_id(
        score_texts(docs, fit_language_model(docs.limit(0))), "lm"
    ) == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert score_texts(docs.limit(0), fit_language_model(docs)).count() == 0

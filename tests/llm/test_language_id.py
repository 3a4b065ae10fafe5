"""Tests for language identification with a string kernel."""

from __future__ import annotations

import numpy as np
import pytest

from cinefold.llm.language_id import (
    fit_language_identifier,
    identify_language,
    filter_identified_language,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_documents,
    make_full_documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = list(SYLLABLES)


def make_labeled_examples(ids: range) -> list[tuple]:
    return [
        (n, generate_text(n, 3 + n % 50, LANGUAGES[n % 3]), LANGUAGES[n % 3], None)
        for n in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "aa", None),
        (1, "123", "zz", None),
        (2, "text", None, None),
    ]
    docs = make_full_documents(
        spark, make_labeled_examples(range(600)) * 2 + invalid_rows
    )
    return fit_language_identifier(
        with_conflicting_columns(docs), n_landmarks=60, max_examples=300
    )


def test_held_out_accuracy(spark, model):
    assert model.languages == tuple(LANGUAGES)
    predictions = identify_language(
        make_full_documents(spark, make_labeled_examples(range(1_000, 1_300))), model
    )
    assert (
        predictions.filter("language.lang != lang OR language.score < 0.5").count() <= 2
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    def extract_char_ngrams(text: str) -> set[str]:
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in (1, 2)
            for start in range(len(padded) - n + 1)
        }

    def compute_kernel(texts: list[str]) -> np.ndarray:
        train_ngrams = [extract_char_ngrams(row[1]) for row in rows]
        return np.array(
            [
                [len(a & b) / np.sqrt(len(a) * len(b)) for b in train_ngrams]
                for a in map(extract_char_ngrams, texts)
            ]
        )

    rows = make_labeled_examples(range(12))
    mixed_texts = [
        f"{generate_text(n, 4, 'aa')} {generate_text(n, 2 + n, 'bb')} {generate_text(n, 2, 'cc')}"
        for n in range(6)
    ]
    targets = np.eye(3)[[LANGUAGES.index(row[2]) for row in rows]]
    outputs = compute_kernel(mixed_texts) @ np.linalg.solve(
        compute_kernel([row[1] for row in rows]) + 0.1 * np.eye(12), targets
    )
    model = fit_language_identifier(
        make_full_documents(spark, rows), longest=2, ridge=0.1
    )
    languages, scores = zip(
        *collect_by_doc_id(
            identify_language(make_documents(spark, mixed_texts), model), "language"
        )
    )
    assert list(languages) == [LANGUAGES[best] for best in outputs.argmax(axis=1)]
    assert scores == pytest.approx(
        outputs.max(axis=1) / outputs.clip(min=0).sum(axis=1), abs=1e-3
    )


def test_long_text_is_not_truncated(spark, model):
    text = "ka " * 100_000 + generate_text(0, 300, "cc")
    assert collect_by_doc_id(
        identify_language(make_documents(spark, [text]), model), "language.lang"
    ) == ["cc"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_doc_id(
        identify_language(make_documents(spark, EDGE_CASE_TEXTS * 2), model), "language"
    )
    for text, (lang, score) in zip(EDGE_CASE_TEXTS * 2, predictions, strict=True):
        assert (
            lang in (LANGUAGES if any(map(str.isalpha, text or "")) else ["und"])
            and 0 <= score <= 1
        )


def test_filter_drops_unknown_languages_and_texts_without_letters(spark, model):
    russian_text = "Съешь ещё этих мягких французских булок да выпей же чаю"
    docs = with_conflicting_columns(
        make_documents(
            spark, [generate_text(5_000, 30, "bb"), russian_text, "12 34", None]
        )
    )
    assert_rows(filter_identified_language(docs, model), docs.collect()[:1])
    assert filter_identified_language(docs.limit(0), model).count() == 0


def test_empty_model_predicts_undetermined_and_keeps_texts_with_words(spark):
    empty_model = fit_language_identifier(make_full_documents(spark, []))
    docs = make_documents(spark, ["word", None])
    assert (
        collect_by_doc_id(identify_language(docs, empty_model), "language")
        == [("und", 0.0)] * 2
    )
    assert collect_by_doc_id(filter_identified_language(docs, empty_model), "text") == [
        "word"
    ]


def test_training_is_robust_to_heavily_duplicated_example(spark):
    duplicates = spark.range(2_000_000).selectExpr("'ka lo' AS text", "'aa' AS lang")
    model = fit_language_identifier(
        make_full_documents(spark, make_labeled_examples(range(60)))
        .select("text", "lang")
        .union(duplicates)
    )
    assert model.languages == tuple(LANGUAGES)
    assert collect_by_doc_id(
        identify_language(make_documents(spark, [generate_text(99, 30)]), model),
        "language.lang",
    ) == ["aa"]


def test_every_language_gets_a_landmark_within_model_size_limit(spark):
    docs = make_full_documents(
        spark, [(n, chr(0x4E00 + n) * 3, f"l{n}", None) for n in range(500)]
    )
    predictions = identify_language(docs, fit_language_identifier(docs))
    assert predictions.filter("language.lang = lang").count() == 500
    with pytest.raises(ValueError, match="bytes"):
        fit_language_identifier(docs, max_model_bytes=1_000)

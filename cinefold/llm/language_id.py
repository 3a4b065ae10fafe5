"""Identify languages with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two
texts share, and is normalised to 1 for identical texts (Ionescu, Popescu and Cahill, EMNLP 2014).
A subset of the training texts serves as Nystrom landmarks, and a one-vs-rest kernel ridge regression
is fitted per language. Since the kernel is an inner product, the landmarks and their coefficients
combine into one weight matrix, and scoring a batch of texts is a single matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.functions.names import column, typed_literal
from cinefold.llm.arrays import distinct, segment_ids, find_runs
from cinefold.llm.tables import hash_uniform, unique_column_name
from cinefold.llm.words import make_text_udf
from cinefold.scratch import materialize

UNDETERMINED = "und"

# N-grams are hashed to this many bits, which bounds the model size regardless of the landmarks. The
# remaining bits of a 32-bit key store the text's index within its batch.
GRAM_BITS = 20
_ROW_BITS = 32 - GRAM_BITS
_BATCH = {"max_bytes": 1 << 17, "max_rows": 64}
_MULTIPLIER = np.uint32(0x9E3779B1)

# The per-language outputs sum to about 1 for in-distribution text and about 0 for out-of-distribution
# text. When the sum is below this threshold, the score is scaled down proportionally.
FULL_EVIDENCE_THRESHOLD = 0.5


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model.

    ``grams`` holds the landmarks' sorted n-gram hashes. ``weights`` has one row per n-gram and one
    column per language.
    """

    languages: tuple[str, ...]
    longest: int
    grams: np.ndarray
    weights: np.ndarray


def fit_language_identifier(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    longest: int = 4,
    n_landmarks: int = 384,
    max_examples: int = 12_000,
    ridge: float = 0.01,
    max_model_bytes: int = 512 << 20,
) -> LanguageIdentifier:
    """Fit a model on at most ``max_examples`` full texts, sampled by hash with an equal quota per language.

    Rows with a null label or no letters are ignored, and examples are deduplicated. Every language
    gets at least one landmark, even if that exceeds ``n_landmarks``. With no examples, the model has
    no languages. Raises ``ValueError`` if there are more languages than ``max_examples``, or if a
    broadcast matrix would exceed ``max_model_bytes``.
    """
    examples = labelled.select(
        column(label_col).cast("string").alias("lang"), column(text_col).alias("text")
    )
    valid_examples = examples.filter(F.isnotnull("lang") & _has_letter(F.col("text")))
    sample, n_languages = _balanced_sample(valid_examples, max_examples)

    def extract_ngrams(texts: list[bytes]) -> dict[str, pa.Array]:
        return {
            "grams": pa.array(
                [_ngram_presence([text], longest)[0].tobytes() for text in texts]
            )
        }

    landmark_docs = sample.orderBy("place", "lang").limit(max(n_landmarks, n_languages))
    landmark_rows = landmark_docs.select(
        make_text_udf(extract_ngrams, "grams: binary")(F.col("text"))["grams"]
    ).collect()
    if not landmark_rows:
        return LanguageIdentifier(
            (), longest, np.zeros(0, np.uint32), np.zeros((0, 0), np.float32)
        )
    ngram_sets = [np.frombuffer(row[0], np.uint32) for row in landmark_rows]
    sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    vocab, inverse = np.unique(np.concatenate(ngram_sets), return_inverse=True)
    if (
        required_bytes := len(vocab) * max(len(ngram_sets), 4 * n_languages)
    ) > max_model_bytes:
        raise ValueError(
            f"{len(ngram_sets)} landmarks of {n_languages} languages need {required_bytes} bytes."
        )
    landmarks = np.zeros((len(vocab), len(ngram_sets)), bool)
    landmarks[inverse, segment_ids(sizes)] = True

    labels, projections = _project_onto_landmarks(sample, vocab, landmarks, longest)
    languages, label_ids = np.unique(labels, return_inverse=True)
    kernel = projections / np.sqrt(sizes)
    coefficients = _fit_nystrom_ridge(
        kernel, kernel[: len(ngram_sets)], np.eye(len(languages))[label_ids], ridge
    )
    weights = np.zeros((len(vocab), len(languages)), np.float32)
    for ngrams, coefficient in zip(ngram_sets, coefficients):
        weights[np.searchsorted(vocab, ngrams)] += coefficient / np.sqrt(len(ngrams))
    return LanguageIdentifier(tuple(languages), longest, vocab, weights)


def identify_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    text_col: str = "text",
    output_col: str = "language",
) -> DataFrame:
    """Add or replace ``output_col`` with the predicted language, a struct of ``lang`` and ``score``.

    Each text is scored in full, independently of other rows. The score, from 0 to 1, is the top
    language's share of the positive outputs; ties are broken by language name. Texts that are null or
    have no letters get ``und`` with score 0, as do all texts if the model has no languages. A very long
    text needs about 60 times its size in memory.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return docs.withColumn(output_col, undetermined)
    model_bc = docs.sparkSession.sparkContext.broadcast((model.grams, model.weights))
    languages = model.languages
    longest = model.longest
    text = column(text_col)

    def predict(texts: list[bytes]) -> dict[str, pa.Array]:
        outputs = _project_texts(texts, longest, *model_bc.value).astype(float)
        positive_outputs = outputs.clip(min=0)
        score = positive_outputs.max(axis=1) / positive_outputs.sum(axis=1).clip(
            min=FULL_EVIDENCE_THRESHOLD
        )
        return {
            "lang": pa.array(languages).take(outputs.argmax(axis=1)),
            "score": score,
        }

    prediction = make_text_udf(predict, "lang: string, score: double", **_BATCH)(text)
    return docs.withColumn(
        output_col, F.when(_has_letter(text), prediction).otherwise(undetermined)
    )


def filter_identified_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language score is at least ``min_score``.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    valid_docs = docs.filter(_has_letter(column(text_col)))
    language_col = unique_column_name(docs, "language")
    if not model.languages:
        return valid_docs
    scored_docs = identify_language(valid_docs, model, text_col, language_col)
    return scored_docs.filter(F.col(language_col)["score"] >= min_score).drop(
        language_col
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _balanced_sample(examples: DataFrame, max_examples: int) -> tuple[DataFrame, int]:
    """Sample the texts with the lowest hashes in each language.

    Returns ``lang, text, place`` rows, where ``place`` is the 1-based rank, and the number of languages.
    """
    n_texts = F.approx_count_distinct("text", 0.03)
    counts = dict(examples.groupBy("lang").agg(n_texts).take(max_examples + 1))
    if len(counts) > max_examples:
        raise ValueError("There must be at least one example per language.")
    quota = max_examples // max(len(counts), 1)
    expected_rank = (
        hash_uniform("text") * typed_literal(counts, "map<string, long>")[F.col("lang")]
    )
    candidates = examples.filter(expected_rank < 1.25 * quota + 20).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(hash_uniform("text")))
    return materialize(
        candidates.withColumn("place", rank).filter(F.col("place") <= quota)
    ), len(counts)


def _project_onto_landmarks(
    sample: DataFrame, vocab: np.ndarray, landmarks: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's label and its projection onto every landmark, with landmark examples first."""
    landmarks_bc = sample.sparkSession.sparkContext.broadcast((vocab, landmarks))

    def project(texts: list[bytes]) -> dict[str, pa.Array]:
        return {
            "row": pa.array(
                [
                    row.tobytes()
                    for row in _project_texts(texts, longest, *landmarks_bc.value)
                ]
            )
        }

    projection = make_text_udf(project, "row: binary", **_BATCH)(F.col("text"))["row"]
    _, labels, rows = zip(*sorted(sample.select("place", "lang", projection).collect()))
    landmarks_bc.destroy()
    return np.array(labels, object), np.frombuffer(b"".join(rows), np.float32).reshape(
        len(rows), -1
    )


def _fit_nystrom_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Return ridge coefficients per landmark and target. Redundant landmarks add no extra dimensions."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    normal_matrix = whitening.T @ (kernel.T @ kernel) @ whitening + ridge * np.eye(
        is_significant.sum()
    )
    return whitening @ np.linalg.solve(
        normal_matrix, whitening.T @ (kernel.T @ targets)
    )


def _ngram_presence(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram hash, text index) pairs as two arrays, sorted by hash."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in padded]
    )
    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(min(longest, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * _MULTIPLIER
        hashes ^= hashes >> 15
        is_same_text = row_ids[: len(hashes)] == row_ids[offset:]
        keys.append((hashes >> _ROW_BITS << _ROW_BITS | row_ids[offset:])[is_same_text])
    pairs = distinct(np.concatenate(keys))
    return pairs >> _ROW_BITS, pairs & (1 << _ROW_BITS) - 1


def _project_texts(
    texts: list[bytes], longest: int, vocab: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply each text's L2-normalised presence vector by ``matrix`` (one row per ``vocab`` entry)."""
    hashes, row_ids = _ngram_presence(texts, longest)
    run_starts, run_lengths = find_runs(hashes)
    vocab_idx = np.searchsorted(vocab, hashes[run_starts], "right") - 1
    in_vocab = vocab[vocab_idx] == hashes[run_starts]
    presence = np.zeros((in_vocab.sum(), len(texts)), np.float32)
    presence[
        segment_ids(run_lengths[in_vocab]), row_ids[np.repeat(in_vocab, run_lengths)]
    ] = 1
    norms = np.sqrt(np.bincount(row_ids), dtype=np.float32)
    return (
        presence.T
        @ matrix[vocab_idx[in_vocab]].astype(np.float32, copy=False)
        / norms[:, None]
    )

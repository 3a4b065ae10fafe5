"""Tests for the exact Jaccard similarity join."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinefold.llm import jaccard_join, signature_tree
from cinefold.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def make_sequential_text(start: int, n_shingles: int) -> str:
    return " ".join(map(str, range(start, start + n_shingles + 4)))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return duplicates, clusters on both sides of the threshold, a long similarity chain and common boilerplate."""
    rng = random.Random(0)
    boilerplate = generate_text(1, 25)
    return [
        *EDGE_CASE_TEXTS * 2,
        *("A b", "a  B", "a b c", "É", "é"),
        *(
            apply_random_edits(generate_text(2, 90), rng.randrange(4), rng)
            for _ in range(150)
        ),
        *(
            apply_random_edits(generate_text(10 + n // 3, 40 + n // 3), n % 3, rng)
            for n in range(120)
        ),
        *(f"{boilerplate} {generate_text(200 + n, n % 30)}" for n in range(250)),
        *(make_sequential_text(1_000 + 3 * n, 40) for n in range(40)),
    ]


def test_similarity_threshold_is_inclusive(spark):
    docs = make_documents(
        spark,
        [
            make_sequential_text(0, 100),
            make_sequential_text(0, 80),
            make_sequential_text(500, 100),
            make_sequential_text(500, 79),
        ],
    )
    groups = JaccardJoin.prepare(docs).groups()
    assert_rows(groups.select("id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)])


def test_signature_tree_prunes_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []
    original_max_overlap = signature_tree.TreeLevel.max_overlap

    def max_overlap_spy(level, a, b):
        comparison_counts.append(len(a))
        return original_max_overlap(level, a, b)

    monkeypatch.setattr(signature_tree.TreeLevel, "max_overlap", max_overlap_spy)
    bitmaps = np.repeat(np.eye(128, dtype=np.uint64) * np.uint64(0xFF), 2, axis=0)
    a, b, _ = signature_tree.find_similar_pairs(bitmaps, np.full(256, 8), 80)
    assert sorted(zip(a, b)) == [(n, n + 1) for n in range(0, 256, 2)]
    assert sum(comparison_counts) < 4 * 256


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, max_broadcast_keys):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    original = make_sequential_text(0, 50)
    near_duplicate = make_sequential_text(1, 50)
    unrelated = make_sequential_text(100, 50)
    expected = [
        (3, near_duplicate),
        (3, unrelated),
        (None, "alone"),
        (7, None),
        (8, None),
        (9, ""),
    ]
    rows = [
        *expected,
        (5, original),
        (None, original),
        (3, near_duplicate),
        (None, "alone"),
        (7, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    assert_rows(drop_near_duplicates(docs), docs.collect()[: len(expected)])


def test_hot_shingles_merge_into_few_passages_per_set(spark, monkeypatch):
    monkeypatch.setattr("cinefold.llm.shingles.HOT_SETS", 100)
    monkeypatch.setattr("cinefold.llm.shingles.SHARD_POSTINGS", 10_000)
    join = JaccardJoin.prepare(
        make_documents(spark, [f"{generate_text(7, 300)} copy{n}" for n in range(400)])
    )
    assert join._neighbours.selectExpr("count(1)", "sum(size(passages))").first() == (
        400,
        400,
    )
    assert_rows(join.groups().groupBy("component_id").count(), [(0, 400)])

"""Check set overlap and edit distance joins against brute-force pairwise comparison."""

from __future__ import annotations
from random import Random

import numpy as np
import pytest
from cinefold.operators import fuzzy
from cinefold.scratch import materialize
from tests.comparison import assert_rows


def make_memberships_df(spark, members_by_item):
    rows = [
        (item, member)
        for item, members in members_by_item.items()
        for member in members
    ]
    return spark.createDataFrame(rows, "item bigint, member bigint")


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def assert_near_names(
    spark, probes: set[str], index: set[str], max_distance: int
) -> None:
    dfs = (
        spark.createDataFrame(zip(names), "name string") for names in (probes, index)
    )
    all_pairs = [(a, b, edit_distance(a, b)) for a in probes for b in index]
    assert_rows(
        fuzzy.fuzzy_match_names(*dfs, max_distance),
        [pair for pair in all_pairs if pair[2] <= max_distance],
    )


@pytest.mark.parametrize("most", [1, 2])
def test_fuzzy_match_finds_all_pairs_within_max_distance(spark, most):
    rng = Random(most)

    def apply_random_edits(name: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "x", "y"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    index = {"".join(rng.choices("abcdefgh", k=length)) for length in [*range(14)] * 2}
    probes = {apply_random_edits(name) for name in sorted(index) for _ in range(25)}
    assert_near_names(spark, probes, index, most)


def exact_neighbours(vectors: np.ndarray, k: int) -> set[tuple[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    return {
        (a, b)
        for a, nearest in enumerate(np.argsort(-similarities)[:, :k])
        for b in nearest
    }

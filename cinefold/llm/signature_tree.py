"""An exact Jaccard self-join of a tile of sets, by dual traversal of a signature tree.

Each token in the tile is assigned its own bit. A leaf stores one set's bitmap and size; an internal
node stores the OR of its descendants' bitmaps and the range of their sizes. The number of bits two
nodes share is an upper bound on the overlap of any two sets under them, so most node pairs are pruned
near the root. For two leaves the bound is the exact overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Node pairs are compared in chunks of this many 64-bit words.
STEP_CELLS = 1 << 20


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of the tree. The children of node ``n`` are ``2n`` and ``2n + 1``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        left = np.arange(0, len(self.bitmaps), 2)
        right = np.minimum(left + 1, len(self.bitmaps) - 1)
        return TreeLevel(
            self.bitmaps[left] | self.bitmaps[right],
            np.minimum(self.smallest[left], self.smallest[right]),
            np.maximum(self.largest[left], self.largest[right]),
        )

    def max_overlap(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        overlap = np.minimum(self.largest[a], self.largest[b])
        chunk_size = STEP_CELLS // self.bitmaps.shape[1] + 1
        for start in range(0, len(a), chunk_size):
            chunk = slice(start, start + chunk_size)
            shared_bits = np.bitwise_count(
                self.bitmaps[a[chunk]] & self.bitmaps[b[chunk]]
            )
            overlap[chunk] = np.minimum(
                overlap[chunk], shared_bits.sum(axis=1, dtype=np.int64)
            )
        return overlap


def find_similar_pairs(
    bitmaps: np.ndarray, sizes: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all pairs ``a < b`` with Jaccard similarity of at least ``min_percent``, and their overlap.

    A bitmap may omit tokens unique to its set. Pruning works best when similar sets are adjacent,
    but the result does not depend on their order.
    """
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len(levels[-1].bitmaps) > 2:
        levels.append(levels[-1].parents())
    a = b = np.zeros(1, np.int64)
    for level in reversed(levels):
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (a <= b) & (b < len(level.bitmaps))
        a, b = a[is_valid], b[is_valid]
        overlap = level.max_overlap(a, b)
        min_union = (
            np.maximum(level.smallest[a], overlap)
            + np.maximum(level.smallest[b], overlap)
            - overlap
        )
        is_candidate = 100 * overlap >= min_percent * min_union
        a = a[is_candidate]
        b = b[is_candidate]
        overlap = overlap[is_candidate]
    return a[a < b], b[a < b], overlap[a < b]


def label_connected_components(
    a: np.ndarray, b: np.ndarray, n_leaves: int
) -> np.ndarray:
    """Label each leaf with the smallest index in its connected component, given the edges ``a, b``."""
    roots = np.arange(n_leaves)
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

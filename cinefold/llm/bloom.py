"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007).

A count is quantised to a level on a logarithmic scale, and its key is inserted once for each level
up to that one. A lookup probes successive levels until the first miss. Levels are therefore never
underestimated, and each level of overestimation requires another false positive.
"""

from __future__ import annotations

import math

import numpy as np

from cinefold.llm.arrays import mix64, hash_to_range

# An entry sets four bits in each of two 64-bit cells, so a probe incurs at most two cache misses.
CELLS_PER_ENTRY = 2
_TWO_BIT_MASKS = np.array(
    [1 << low | 1 << high for low in range(64) for high in range(64)], np.uint64
)


def level_lower_bounds(base: float) -> np.ndarray:
    """Return the minimum count of each level: 0, 1, 2, then growing by a factor of ``base``."""
    lower_bounds = [0, 1]
    while lower_bounds[-1] < 1 << 52:
        lower_bounds.append(max(lower_bounds[-1] + 1, round(lower_bounds[-1] * base)))
    return np.array(lower_bounds)


def quantise(counts: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(lower_bounds, counts, "right") - 1


def expected_counts(levels: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return ((lower_bounds[:-1] + lower_bounds[1:] - 1) / 2).take(levels, mode="clip")


def false_positive_rate(bits_per_entry: int) -> float:
    """Estimate the false positive rate for a single level, assuming Poisson-distributed cell loads."""
    mean_load = CELLS_PER_ENTRY * 64 / bits_per_entry
    loads = np.arange(1, 400)
    probabilities = np.exp(np.cumsum(np.log(mean_load / loads)) - mean_load)
    return float(probabilities @ (1 - (63 / 64) ** (4 * loads)) ** 4) ** CELLS_PER_ENTRY


def build_filter(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter sized to hold ``keys`` at their ``levels`` and return its cells."""
    cells = np.zeros(1 + math.ceil(levels.sum() * bits_per_entry / 64), np.uint64)
    for step in range(CELLS_PER_ENTRY * levels.max(initial=0)):
        is_active = levels > step // CELLS_PER_ENTRY
        keys, levels = keys[is_active], levels[is_active]
        np.bitwise_or.at(cells, *_get_cells_and_masks(keys, step, len(cells)))
    return cells


def probe_levels(
    cells: np.ndarray,
    offsets: np.ndarray,
    n_cells: np.ndarray,
    keys: np.ndarray,
    max_level: int,
) -> np.ndarray:
    """Look up the level of each key ``i`` in its filter, ``cells[offsets[i] : offsets[i] + n_cells[i]]``."""
    n_hits = np.zeros(len(keys), np.uint16)
    active = np.arange(len(keys))
    for step in range(CELLS_PER_ENTRY * max_level):
        cell_idx, masks = _get_cells_and_masks(keys[active], step, n_cells[active])
        active = active[cells[offsets[active] + cell_idx] & masks == masks]
        if not len(active):
            break
        n_hits[active] = step + 1
    return n_hits // CELLS_PER_ENTRY


def _get_cells_and_masks(
    keys: np.ndarray, step: int, n_cells: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys, step + 1)
    bits = hashes.view(np.int64)
    return (
        hash_to_range(hashes, n_cells),
        _TWO_BIT_MASKS[bits & 0xFFF] | _TWO_BIT_MASKS[bits >> 12 & 0xFFF],
    )

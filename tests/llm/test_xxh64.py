"""Tests comparing vectorized XXH64 hashing of byte ranges with the xxHash library."""

from __future__ import annotations

from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
import xxhash

from cinefold.llm.xxh64 import xxh64_ranges


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
@pytest.mark.parametrize("size", [0, 1, 3, 4, 7, 8, 31, 100])
def test_matches_xxhash_for_all_byte_ranges(size, seed):
    data = Random(size).randbytes(size)
    bounds = list(combinations_with_replacement(range(size + 1), 2))
    expected = [xxhash.xxh64_intdigest(data[start:end], seed) for start, end in bounds]
    assert xxh64_ranges(data, *np.array(bounds).T, seed).tolist() == expected


def test_no_ranges_returns_no_hashes():
    assert xxh64_ranges(b"text", np.arange(0), np.arange(0), 42).tolist() == []

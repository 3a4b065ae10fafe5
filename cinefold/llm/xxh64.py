"""Vectorized XXH64 over byte ranges of a single buffer.

For a word or a shingle, Python call overhead far exceeds the cost of hashing. Inputs shorter than a
stripe only need the XXH64 finalization steps, which are vectorized with NumPy. Longer inputs fall back
to the ``xxhash`` library. Both paths produce the same hashes.
"""

from __future__ import annotations

import numpy as np
import xxhash

STRIPE_BYTES = 32

# The five primes of the XXH64 specification.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5


def xxh64_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``data[start:end]``."""
    hashes = np.empty(len(starts), np.uint64)
    is_long = ends - starts >= STRIPE_BYTES
    hashes[~is_long] = _hash_short(data, starts[~is_long], ends[~is_long], seed)
    bounds = zip(starts[is_long].tolist(), ends[is_long].tolist())
    hashes[is_long] = np.fromiter(
        (xxhash.xxh64_intdigest(data[start:end], seed) for start, end in bounds),
        np.uint64,
    )
    return hashes


def _hash_short(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int
) -> np.ndarray:
    def read_uint(width: int, offsets: np.ndarray) -> np.ndarray:
        uint_view = np.ndarray(
            max(len(data) - width + 1, 0), f"<u{width}", data, strides=(1,)
        )
        return uint_view[offsets].astype(np.uint64, copy=False)

    lengths = ends - starts
    state = lengths.astype(np.uint64) + (seed + _PRIME_5) % (1 << 64)
    for offset in range(0, STRIPE_BYTES - 8, 8):
        idx = np.flatnonzero(lengths >= offset + 8)
        lane = (
            _rotate_left(read_uint(8, starts[idx] + offset) * _PRIME_2, 31) * _PRIME_1
        )
        state[idx] = _rotate_left(state[idx] ^ lane, 27) * _PRIME_1 + _PRIME_4
    idx = np.flatnonzero(lengths & 4)
    lane = read_uint(4, ends[idx] - (lengths[idx] & 7)) * _PRIME_1
    state[idx] = _rotate_left(state[idx] ^ lane, 23) * _PRIME_2 + _PRIME_3
    for n_remaining in (3, 2, 1):
        idx = np.flatnonzero((lengths & 3) >= n_remaining)
        state[idx] = (
            _rotate_left(
                state[idx] ^ read_uint(1, ends[idx] - n_remaining) * _PRIME_5, 11
            )
            * _PRIME_1
        )
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values << n_bits | values >> 64 - n_bits

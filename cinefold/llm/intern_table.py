"""A NumPy-backed open-addressing hash table for interning a batch of n-grams."""

from __future__ import annotations

import zlib

import numpy as np

from cinefold.llm.arrays import concat_ranges, segment_sums
from cinefold.llm.ngrams import NGrams

_EMPTY_SLOT = -1


class InternTable:
    """Assigns each distinct n-gram a slot that stores its feature ``bucket`` and ``count``.

    ``slots`` maps each occurrence to its slot. Insertion uses vectorised linear probing: each
    occurrence advances until it finds an empty slot or the same n-gram. Matching ``keys`` are verified
    by comparing bytes, so a hash collision never merges two different n-grams.
    """

    def __init__(self, ngrams: NGrams, keys: np.ndarray, n_buckets: int) -> None:
        # Cap the load factor at 0.5 to keep probe sequences short.
        capacity = 1 << (2 * len(keys)).bit_length()
        table = np.full(capacity, _EMPTY_SLOT, np.int32)
        self.slots = (keys % capacity).astype(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = self.slots[pending]
            is_empty = table[probe_slots] == _EMPTY_SLOT
            table[probe_slots[is_empty]] = pending[is_empty]
            entries = table[probe_slots]
            is_match = keys[entries] == keys[pending]
            to_verify = np.flatnonzero(is_match & (entries != pending))
            is_match[to_verify] = _bytes_equal(
                ngrams, entries[to_verify], pending[to_verify]
            )
            pending = pending[~is_match]
            self.slots[pending] = (self.slots[pending] + 1) % capacity

        occupied = np.flatnonzero(table != _EMPTY_SLOT)
        checksums = np.fromiter(
            map(zlib.crc32, ngrams.spelled(table[occupied])), np.int64, len(occupied)
        )
        self.bucket = np.zeros(capacity, np.int64)
        self.bucket[occupied] = checksums % n_buckets
        self.count = np.bincount(self.slots, minlength=capacity)


def _bytes_equal(ngrams: NGrams, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    data = np.frombuffer(ngrams.data, np.uint8)
    starts = ngrams.starts
    lengths = ngrams.ends - ngrams.starts
    min_lengths = np.minimum(lengths[left], lengths[right])
    offsets = concat_ranges(starts[left], min_lengths)
    mismatches = (
        data[offsets]
        != data[offsets + np.repeat(starts[right] - starts[left], min_lengths)]
    )
    return (lengths[left] == lengths[right]) & (
        segment_sums(mismatches, min_lengths) == 0
    )

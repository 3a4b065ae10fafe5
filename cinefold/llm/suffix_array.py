"""Find long substrings repeated across token streams using a suffix array."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from cinefold.llm.arrays import distinct, find_runs


def suffix_array(tokens: np.ndarray, length: float = math.inf) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using prefix doubling.

    As in the Larsson-Sadakane algorithm, each step sorts only the suffixes that are still tied.
    Suffixes with the same first ``length`` tokens are adjacent, in unspecified order.
    """
    n = len(tokens)
    order = np.argsort(tokens)
    rank = np.zeros(n + 1, np.int64)
    tied, keys, depth = np.arange(n), tokens[order], 1
    while len(tied) and depth < length:
        run_starts, run_lengths = find_runs(keys)
        run_ranks = tied[run_starts] + 1
        is_tied = run_lengths > 1
        del keys, run_starts
        rank[order[tied]] = np.repeat(run_ranks, run_lengths)
        tied = tied[np.repeat(is_tied, run_lengths)]
        keys = rank.take(order[tied] + depth, mode="clip")
        keys += np.repeat(run_ranks[is_tied] * (n + 1), run_lengths[is_tied])
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        keys, depth = keys[key_order], 2 * depth
    return order


@dataclass(frozen=True)
class RepeatedSubstrings:
    """Occurrences of substrings of ``length`` tokens, at the offsets in ``starts``.

    Equal substrings occupy one suffix array interval and share an id in ``intervals``, less than
    ``n_intervals``. Longer repeats appear as consecutive overlapping occurrences.
    """

    length: int
    starts: np.ndarray
    intervals: np.ndarray
    n_intervals: int

    def support(self, stream_ids: np.ndarray, stream_mask: np.ndarray) -> np.ndarray:
        """Count the selected streams that contain each interval's substring.

        ``stream_ids`` maps each token to its stream, and ``stream_mask`` selects the streams to count.
        """
        start_streams = stream_ids[self.starts]
        pairs = distinct(
            (self.intervals * len(stream_mask) + start_streams)[
                stream_mask[start_streams]
            ]
        )
        return np.bincount(pairs // len(stream_mask), minlength=self.n_intervals)

    def covered(self, interval_mask: np.ndarray, n_tokens: int) -> np.ndarray:
        """Return a mask of the tokens covered by the substrings that ``interval_mask`` selects."""
        ends = np.zeros(n_tokens, np.int64)
        starts = self.starts[interval_mask[self.intervals]]
        ends[starts] = starts + self.length
        return np.maximum.accumulate(ends) > np.arange(n_tokens)


def find_repeated_substrings(
    tokens: np.ndarray, n_remaining: np.ndarray, length: int, singles: bool = False
) -> RepeatedSubstrings:
    """Find substrings of ``length`` tokens that repeat in concatenated streams, in sorted order.

    ``singles`` also includes substrings that occur only once. ``n_remaining`` is the number of tokens
    from each position to the end of its stream.
    """
    order = suffix_array(tokens, length)
    order = order[n_remaining[order] >= length]
    match_idx = np.arange(len(order) - 1)
    # Adjacent suffixes tend to share a prefix, so comparing from the end eliminates most pairs early.
    for offset in reversed(range(length)):
        match_idx = match_idx[
            tokens[order[match_idx] + offset] == tokens[order[match_idx + 1] + offset]
        ]
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[match_idx + 1] = True
    selected_idx = np.flatnonzero(equals_previous[:-1] | equals_previous[1:] | singles)
    is_interval_start = ~equals_previous[selected_idx]
    return RepeatedSubstrings(
        length,
        order[selected_idx],
        np.cumsum(is_interval_start) - 1,
        int(is_interval_start.sum()),
    )

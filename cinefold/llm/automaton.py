"""An Aho-Corasick automaton over hashed words, stored in flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cinefold.llm.arrays import mix64

MAX_PATTERN_WORDS = 63

_ROOT = 0
_LANE_WORDS = 64


class Automaton(NamedTuple):
    """Multi-pattern matcher. Each state represents a pattern prefix and uses about 20 bytes.

    ``edges`` holds the sorted (state, word) transition hashes, and ``targets`` their target states.
    ``fallbacks`` holds the failure links: each state's longest proper suffix that is also a state.
    Bit ``n`` of ``matches[state]`` is set if a pattern of ``n`` words ends at that state.
    """

    edges: np.ndarray
    targets: np.ndarray
    fallbacks: np.ndarray
    matches: np.ndarray

    @classmethod
    def build(
        cls, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Automaton:
        """Build the automaton breadth-first from the patterns ``words[start : start + length]``."""
        states = np.zeros(len(starts), np.int32)
        levels = []
        n_states = 1
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            parents, labels = states[active], words[starts[active] + depth]
            _, first_idx, inverse = np.unique(
                mix64(labels, parents), return_index=True, return_inverse=True
            )
            levels.append(
                (
                    slice(n_states, n_states + len(first_idx)),
                    parents[first_idx],
                    labels[first_idx],
                )
            )
            states[active], n_states = n_states + inverse, n_states + len(first_idx)

        # The root's entry is a sentinel with the maximum key, which keeps every search in bounds.
        keys = np.concatenate(
            [
                [~np.uint64(0)],
                *(mix64(labels, parents) for _, parents, labels in levels),
            ]
        )
        order = np.argsort(keys).astype(np.int32)
        matches = np.zeros(n_states, np.min_scalar_type(1 << len(levels)))
        matches[states] = np.uint64(1) << lengths.astype(np.uint64)
        automaton = cls(keys[order], order, np.zeros(n_states, np.int32), matches)
        for level, parents, labels in levels[1:]:
            automaton.fallbacks[level] = automaton._advance(
                automaton.fallbacks[parents], labels
            )
            matches[level] |= matches[automaton.fallbacks[level]]
        return automaton

    def scan(self, words: np.ndarray, max_length: int) -> np.ndarray:
        """Return the ``matches`` bitmask at each word. No pattern may exceed ``max_length`` words.

        A state depends on at most that many words, so the input is split into overlapping lanes,
        each with a short warm-up prefix, and all lanes advance together in vectorised steps.
        """
        n_lanes = -(-len(words) // _LANE_WORDS)
        padded = np.concatenate(
            [np.zeros(max_length, np.uint64), words, np.zeros(_LANE_WORDS, np.uint64)]
        )
        states, visited = np.zeros(n_lanes, np.int32), []
        for step in range(max_length + _LANE_WORDS):
            states = self._advance(states, padded[step::_LANE_WORDS][:n_lanes])
            visited.append(states)
        return self.matches[np.column_stack(visited[max_length:]).ravel()[: len(words)]]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        next_states = np.full_like(states, _ROOT)
        pending = np.arange(len(states))
        while len(pending):
            keys = mix64(words[pending], states)
            edge_idx = np.searchsorted(self.edges, keys)
            found = self.edges[edge_idx] == keys
            next_states[pending[found]] = self.targets[edge_idx[found]]
            needs_fallback = ~found & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states

"""Word n-grams as byte ranges of a shared buffer, for operators that need their exact bytes.

The words of several texts are lowercased and concatenated, each followed by one space. Any sequence
of consecutive words, joined by spaces, is then a range of that buffer and needs no copy.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cinefold.llm.arrays import segment_offsets
from cinefold.llm.xxh64 import xxh64_ranges

BATCH_NGRAMS = 1 << 18

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = ord(" ")


@dataclass(frozen=True)
class NGrams:
    """A batch of n-grams as ranges ``data[start:end]``. ``owners`` holds their text indices, in ascending order."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray

    def spelled(self, selection: np.ndarray | slice = slice(None)) -> Iterator[bytes]:
        """Return an iterator over the bytes of the selected n-grams."""
        bounds = map(
            slice, self.starts[selection].tolist(), self.ends[selection].tolist()
        )
        return map(self.data.__getitem__, bounds)

    def xxh64(self, seed: int) -> np.ndarray:
        return xxh64_ranges(self.data, self.starts, self.ends, seed)


class JoinedWords:
    """A buffer of the words in ``texts``, with ASCII letters lowercased. ``per_text`` holds the word counts."""

    def __init__(self, texts: list[bytes], separators: bytes) -> None:
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        normalised = np.frombuffer(
            b" ".join([*texts, b""]).lower().translate(translation_table), np.uint8
        )
        in_word = normalised != _SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        self.per_text = np.diff(
            np.searchsorted(np.flatnonzero(is_word_end), text_ends), prepend=0
        )
        joined = normalised[in_word | is_word_end]
        self._data = joined.tobytes()
        self._bounds = np.append(0, np.flatnonzero(joined == _SPACE) + 1)

    def ngrams(self, ngram_size: int, keep_short: bool = False) -> Iterator[NGrams]:
        """Yield all n-grams of ``ngram_size`` words, in batches of bounded size regardless of text length.

        With ``keep_short``, a shorter text with at least one word is emitted as a single n-gram.
        """
        counts = np.maximum(
            self.per_text - ngram_size + 1, keep_short & (self.per_text > 0)
        )
        cumulative_counts = np.cumsum(counts)
        word_offsets = segment_offsets(self.per_text)
        shifts = word_offsets - segment_offsets(counts)
        word_limits = word_offsets + self.per_text
        for start in range(0, counts.sum(), BATCH_NGRAMS):
            ngram_idx = np.arange(
                start, min(start + BATCH_NGRAMS, cumulative_counts[-1])
            )
            text_idx = np.searchsorted(cumulative_counts, ngram_idx, "right")
            start_word_idx = ngram_idx + shifts[text_idx]
            end_word_idx = np.minimum(
                start_word_idx + ngram_size, word_limits[text_idx]
            )
            yield NGrams(
                self._data,
                self._bounds[start_word_idx],
                self._bounds[end_word_idx] - 1,
                text_idx,
            )

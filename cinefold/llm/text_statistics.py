"""Text statistics shared by the quality rules and the quality classifier."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column

from cinefold.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_ids,
    segment_offsets,
    segment_sums,
)
from cinefold.llm.words import Words, hash_ranges, split_words, make_text_udf

REPEAT_WINDOW = 3

# Byte values included in each character count. Bytes >= 0xC0 are UTF-8 lead bytes of non-ASCII characters.
_NON_ASCII = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _NON_ASCII,
    "n_letters": string.ascii_letters.encode() + _NON_ASCII,
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": b".,;:!?",
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of word, character and line counts. All are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``: words delimited by ASCII whitespace.
    - ``word_chars``: code points in words, including ``n_letters`` (ASCII letters and all non-ASCII),
      ``n_upper``, ``n_digits``, ``n_symbols`` (``#*$%&|<>``) and ``n_punctuation`` (``.,;:!?``).
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in any three-word window that occurs more than once.

    Each text is processed by a single task, so memory use grows linearly with text length.
    """
    return make_text_udf(
        _compute_statistics, ", ".join(f"{name}: long" for name in STATISTICS)
    )(text)


def _compute_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = split_words(texts)
    text_ids = segment_ids(words.per_text)
    return {
        "n_words": words.per_text,
        **_count_characters(words),
        **_count_lines(words),
        "n_repeat_words": segment_sums(
            _repeated_window_mask(words.hashes, text_ids), words.per_text
        ),
        "n_distinct_words": _count_distinct(words.hashes, text_ids, len(texts)),
    }


def _count_characters(words: Words) -> dict[str, np.ndarray]:
    bin_ids = 256 * segment_ids(words.text_bytes) + np.frombuffer(words.data, np.uint8)
    histograms = np.bincount(bin_ids, minlength=256 * len(words.text_bytes)).reshape(
        -1, 256
    )
    return {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _COUNTED_BYTES.items()
    }


def _count_lines(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts = starts[has_word]
    ends = ends[has_word]
    n_texts = len(words.text_bytes)
    text_ids = np.searchsorted(segment_offsets(words.text_bytes), starts, "right") - 1
    n_lines = np.bincount(text_ids, minlength=n_texts)
    n_distinct = _count_distinct(
        hash_ranges(words.data, starts, ends), text_ids, n_texts
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_distinct(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    _, first_idx = np.unique(mix64(hashes, text_ids), return_index=True)
    return np.bincount(text_ids[first_idx], minlength=n_texts)


def _repeated_window_mask(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_ids[:-last_offset] == text_ids[last_offset:])
    window_hashes = mix64(text_ids[starts])
    for offset in range(REPEAT_WINDOW):
        window_hashes = window_hashes * GOLDEN_GAMMA + hashes[starts + offset]
    _, inverse, counts = np.unique(
        window_hashes, return_inverse=True, return_counts=True
    )
    mask = np.zeros(len(hashes), bool)
    mask[starts[counts[inverse] > 1, None] + np.arange(REPEAT_WINDOW)] = True
    return mask

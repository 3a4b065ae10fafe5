"""Split Arrow batches of text into hashed words, without a Python object per word.

A word is a run of anything but ASCII white space, so UTF-8 can be cut without decoding it. Words,
lines and n-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cinefold.llm.arrays import mix64, concat_ranges, segment_offsets, segment_sums

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4_096

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WORD_BYTE_TABLE = bytes(byte not in string.whitespace.encode() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def slices(
    texts: pa.Array | pa.ChunkedArray,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[list[bytes]]:
    """Consecutive whole texts, up to ``max_bytes`` at a time or one longer text. Null is empty."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        fitting = np.searchsorted(
            ends, max_bytes + (ends[start - 1] if start else 0), "right"
        )
        stop = int(np.clip(fitting, start + 1, start + max_rows))
        yield [
            text or b""
            for text in texts[start:stop].cast(pa.large_binary()).to_pylist()
        ]
        start = stop


def make_text_udf(
    compute: Callable[[list[bytes]], Mapping[str, np.ndarray | pa.Array]],
    fields: str,
    **limits: int,
) -> Callable[[Column], Column]:
    """A column function that returns the struct ``fields``, computed slice by slice."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(compute(part)).to_struct_array()
            for part in slices(texts, **limits)
        ]
        return pa.concat_arrays(parts)

    return F.arrow_udf(apply, f"struct<{fields}>")


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``data[start:end]``, taken eight bytes at a time."""
    eight_at = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    n_pieces = (ends - starts + 7) >> 3
    at = np.repeat(starts, n_pieces) + 8 * concat_ranges(
        np.zeros_like(starts), n_pieces
    )
    left = np.repeat(ends, n_pieces) - at
    return segment_sums(
        mix64(eight_at[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)], left), n_pieces
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts. ``data`` holds the texts, each followed by a line feed."""

    data: bytes
    text_bytes: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    per_text: np.ndarray


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Find and hash all words. ``lower`` turns A to Z, and nothing else, into lower case."""
    data = b"\n".join([*texts, b""])
    data = data.lower() if lower else data
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(_WORD_BYTE_TABLE), bool), prepend=False)
    )
    starts, ends = edges[::2], edges[1::2]
    text_bytes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    per_text = np.diff(
        np.searchsorted(starts, segment_offsets(text_bytes)), append=len(starts)
    )
    return Words(data, text_bytes, starts, hash_ranges(data, starts, ends), per_text)


def count_words(text: Column) -> Column:
    """The number of words as a native expression; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")

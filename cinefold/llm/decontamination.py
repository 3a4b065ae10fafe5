"""Find benchmark passages in documents with a single Aho-Corasick automaton.

Both inputs are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with
A to Z lowercased. A window is a word n-gram of a benchmark item, or the whole item if it is shorter.
Every window contains one of the item's non-overlapping half-windows, so only those are added to the
automaton, limiting it to one state per benchmark word. Each text is scanned once, the windows around
each match are looked up by 64-bit hash, and the matched spans are mapped back to the original text.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    segment_ids,
    concat_ranges,
    segment_offsets,
    segment_sums,
)
from cinefold.llm.automaton import MAX_PATTERN_WORDS, Automaton
from cinefold.llm.ngrams import NOT_ALPHANUMERIC
from cinefold.llm.shared_arrays import SharedArrays
from cinefold.llm.tables import unique_column_name
from cinefold.llm.words import Words, slices, split_words, make_text_udf

_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))
_OVERLAP_SCHEMA = (
    "n_words: long, n_hit: long, items: array<string>, "
    "spans: array<struct<start: int, end: int, first_word: int, end_word: int>>"
)


class WindowIndex(NamedTuple):
    """Inverted index from sorted window ``hashes`` to ``owners``, which index the sorted item ids."""

    hashes: np.ndarray
    owners: np.ndarray
    id_bounds: np.ndarray
    id_bytes: np.ndarray


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    out: str = "overlap",
    max_benchmark_bytes: int = 1 << 30,
) -> DataFrame:
    """Add or replace the struct column ``out`` with benchmark overlap, computed per whole document.

    The struct contains ``n_words``; ``n_hit``, the number of words covered by a matching window;
    ``items``, the sorted string ids of the matching items; and ``spans``, the runs of matched words as
    ``start, end`` code point offsets into the original text and as ``first_word, end_word``.

    ``item_text_cols`` may list several columns, such as a question and an answer; windows never cross
    columns. Null texts have no words, rows sharing an item id form one item, and a null id becomes the
    empty string. An empty benchmark matches nothing, and empty input produces empty output. A very
    long text needs about 20 times its size in task memory.

    The corpus is read once and never shuffled or persisted. The automaton and window index use 30
    bytes per benchmark word on each executor, and about three times that while being built. A
    benchmark larger than ``max_benchmark_bytes`` raises ``ValueError`` before it is collected.
    """
    if not 1 <= window <= MAX_PATTERN_WORDS:
        raise ValueError(f"A window must have from 1 to {MAX_PATTERN_WORDS} words.")
    item_id = F.coalesce(column(item_col).cast("string"), F.lit(""))
    texts = F.explode(
        F.array_compact(
            F.array(*(column(name).cast("binary") for name in item_text_cols))
        )
    )
    items_df = benchmark.select(item_id.alias("item"), texts.alias("text"))
    (n_bytes,) = items_df.agg(
        F.expr("zeroifnull(sum(octet_length(item) + length(text) + 1))")
    ).first()
    if n_bytes > max_benchmark_bytes:
        raise ValueError(
            f"The benchmark has {n_bytes} bytes, more than max_benchmark_bytes allows."
        )
    automaton, index = _build_benchmark_index(items_df.toArrow(), window)
    shared = SharedArrays.publish(docs.sparkSession, [*automaton, *index])

    def scan(texts: list[bytes]) -> dict[str, np.ndarray | pa.Array]:
        arrays = shared.open()
        split = len(Automaton._fields)
        return _scan_for_overlap(
            _tokenize_normalized(texts),
            Automaton(*arrays[:split]),
            WindowIndex(*arrays[split:]),
            window,
        )

    return docs.withColumn(out, make_text_udf(scan, _OVERLAP_SCHEMA)(column(text_col)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return rows with no benchmark overlap, unchanged. Passes ``options`` to ``find_benchmark_overlap``."""
    overlap_col = unique_column_name(docs, "overlap")
    overlap_df = find_benchmark_overlap(docs, benchmark, out=overlap_col, **options)
    return overlap_df.filter(F.col(overlap_col)["n_hit"] == 0).drop(overlap_col)


def _tokenize_normalized(texts: list[bytes]) -> Words:
    return split_words([text.translate(_TO_SPACES) for text in texts], lower=True)


def _hash_windows(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(lengths.max(initial=0)):
        np.copyto(
            hashes,
            hashes * GOLDEN_GAMMA + words.take(starts + offset, mode="clip"),
            where=lengths > offset,
        )
    return hashes


def _build_benchmark_index(
    items: pa.Table, window: int
) -> tuple[Automaton, WindowIndex]:
    chunks = [
        (chunk.hashes, chunk.per_text)
        for chunk in map(_tokenize_normalized, [[], *slices(items["text"])])
    ]
    words, n_words = map(np.concatenate, zip(*chunks))
    text_offsets = segment_offsets(n_words)

    strides = np.where(n_words >= window, (window + 1) // 2, np.maximum(n_words, 1))
    n_patterns = n_words // strides
    lengths = strides.repeat(n_patterns)
    pattern_idx = concat_ranges(np.zeros_like(text_offsets), n_patterns)
    automaton = Automaton.build(
        words, text_offsets.repeat(n_patterns) + pattern_idx * lengths, lengths
    )

    n_windows = np.maximum(n_words - window + 1, n_words > 0)
    lengths = np.minimum(n_words, window).astype(np.int8).repeat(n_windows)
    hashes = _hash_windows(words, concat_ranges(text_offsets, n_windows), lengths)
    item_ids = pc.unique(items["item"]).sort()
    order = np.argsort(hashes)
    item_idx = pc.index_in(items["item"], item_ids).to_numpy().repeat(n_windows)
    encoded_ids = item_ids.cast(pa.binary()).to_pylist()
    id_buffers = np.cumsum([0, *map(len, encoded_ids)]), np.frombuffer(
        b"".join(encoded_ids), np.uint8
    )
    return automaton, WindowIndex(hashes[order], item_idx[order], *id_buffers)


def _find_candidate_windows(
    matches: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each automaton match and each window around a matched half-window."""
    last_idx = np.flatnonzero(matches)
    half_window = (window + 1) // 2
    starts = [
        last_idx[matches[last_idx] >> length & 1 > 0] - length + 1
        for length in range(1, window + 1)
    ]
    starts[-1] = distinct(
        (starts[half_window - 1][:, None] - np.arange(window - half_window + 1)).ravel()
    )
    return (
        np.concatenate(starts),
        segment_ids(np.fromiter(map(len, starts), np.int64)) + 1,
    )


def _scan_for_overlap(
    words: Words, automaton: Automaton, index: WindowIndex, window: int
) -> dict:
    """Compute the ``_OVERLAP_SCHEMA`` fields for a batch of texts."""
    text_ids = segment_ids(words.per_text)
    n_words = len(words.hashes)
    starts, lengths = _find_candidate_windows(
        automaton.scan(words.hashes, window), window
    )
    in_bounds = (starts >= 0) & (starts + lengths <= n_words)
    starts = starts[in_bounds]
    lengths = lengths[in_bounds]
    keys = _hash_windows(words.hashes, starts, lengths)
    left, right = (
        np.searchsorted(index.hashes, keys, side) for side in ("left", "right")
    )
    hits = np.flatnonzero(
        (left < right) & (text_ids[starts] == text_ids[starts + lengths - 1])
    )

    hit_ends = np.zeros(n_words, np.int64)
    np.maximum.at(hit_ends, starts[hits], starts[hits] + lengths[hits])
    covered = np.maximum.accumulate(hit_ends) > np.arange(n_words)

    def group_by_text(values: pa.Array, texts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(texts, np.arange(len(words.per_text) + 1)), values
        )

    unique_hits = hits[
        np.unique(text_ids[starts[hits]] << 32 | left[hits], return_index=True)[1]
    ]
    n_postings = (right - left)[unique_hits]
    item_idx = index.owners[concat_ranges(left[unique_hits], n_postings)]
    text_item_pairs = distinct(
        text_ids[starts[unique_hits]].repeat(n_postings) << 32 | item_idx
    )
    item_ids = [
        bytes(index.id_bytes[slice(*index.id_bounds[i : i + 2])])
        for i in text_item_pairs & 0xFFFFFFFF
    ]
    return {
        "n_words": words.per_text,
        "n_hit": segment_sums(covered, words.per_text),
        "items": group_by_text(pa.array(item_ids, pa.string()), text_item_pairs >> 32),
        "spans": group_by_text(
            *_build_hit_spans(words, np.where(covered, text_ids, -1))
        ),
    }


def _build_hit_spans(
    words: Words, hit_text_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return matched spans and their text ids. ``hit_text_ids`` has each word's text id, or -1 if unmatched."""
    is_hit = hit_text_ids >= 0
    first_idx = np.flatnonzero(is_hit & (np.diff(hit_text_ids, prepend=-1) != 0))
    last_idx = np.flatnonzero(is_hit & (np.diff(hit_text_ids, append=-1) != 0))
    text_ids = hit_text_ids[first_idx]
    data = np.frombuffer(words.data, np.uint8)
    separators = np.flatnonzero(data <= ord(" "))
    continuations = np.flatnonzero(data >> 6 == 0b10)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    char_base = to_char_offsets(segment_offsets(words.text_bytes)[text_ids])
    word_base = segment_offsets(words.per_text)[text_ids]
    fields = {
        "start": to_char_offsets(words.starts[first_idx]) - char_base,
        "end": to_char_offsets(
            separators[np.searchsorted(separators, words.starts[last_idx])]
        )
        - char_base,
        "first_word": first_idx - word_base,
        "end_word": last_idx + 1 - word_base,
    }
    return (
        pa.StructArray.from_arrays(
            [arr.astype(np.int32) for arr in fields.values()], list(fields)
        ),
        text_ids,
    )

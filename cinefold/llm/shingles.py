"""Build each document's set of word shingles and compress it into weighted shared passages.

A shingle that occurs in only one set contributes to no overlap. Shingles that occur in exactly the
same sets are interchangeable, and are merged into one *passage* weighted by their count. This reduces
each set to a few weighted passages while preserving all overlaps. Shingles, sets and passages are
identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    concat_ranges,
    find_runs,
    segment_offsets,
    segment_sums,
)
from cinefold.llm.exchange import Exchange
from cinefold.llm.tables import hash_uniform
from cinefold.llm.words import slices, split_words, make_text_udf
from cinefold.scratch import materialize

SHARD_POSTINGS = 2_000_000

# A shingle is hot if it occurs in roughly this many sets or more. Hot shingles are detected by
# appearing at least HOT_SHINGLE_MIN_COUNT times in a sample.
HOT_SETS = 500_000
HOT_SHINGLE_MIN_COUNT = 32
MAX_HOT_SHINGLES = 4_000_000

_PASSAGE_SCHEMA = (
    "set_id long, passage long, n_sets long, anchor long, weight long, shingle long"
)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, concatenated, and the shingle count per text."""
    words = split_words(texts, lower=True)
    # Zero-pad each text so that one with fewer than ``width`` words still produces a shingle.
    starts = segment_offsets(words.per_text + width)
    padded = np.zeros(len(words.hashes) + width * len(texts), np.uint64)
    padded[concat_ranges(starts, words.per_text)] = words.hashes
    windows = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        windows = windows * GOLDEN_GAMMA + padded[offset : offset + len(windows)]
    windows = mix64(windows)
    stops = starts + np.maximum(words.per_text - width + 1, words.per_text > 0)
    sets = [
        distinct(windows[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))


def fingerprint_shingle_set(text: Column, width: int) -> Column:
    """Return a struct of ``set_id`` and ``size``. Equal shingle sets have the same ``set_id``."""

    def fingerprint_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        shingles, sizes = shingle_sets(texts, width)
        return {"set_id": segment_sums(shingles, sizes).view(np.int64), "size": sizes}

    return make_text_udf(fingerprint_batch, "set_id: long, size: long")(text)


def find_shared_passages(
    texts: DataFrame, width: int, n_texts: int, n_postings: int
) -> DataFrame:
    """Return ``set_id, passage, n_sets, anchor, weight`` for each passage of each distinct set.

    ``n_sets`` is the number of sets containing the passage and ``anchor`` is their smallest id.
    Postings are partitioned by shingle, so one shard sees all of a shingle's sets. Hot shingles would
    cause skew, so they are partitioned by set and their partial results are merged afterwards. Both
    paths give the same overlaps.
    """
    n_shards = max(1, math.ceil(n_postings / SHARD_POSTINGS))
    hot_shingles = texts.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts, width, n_texts)
    )

    def build_postings(text_batch: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        shingles, sizes = shingle_sets(text_batch, width)
        return shingles, np.repeat(segment_sums(shingles, sizes), sizes)

    def get_partition_keys(shingles: np.ndarray, sets: np.ndarray) -> np.ndarray:
        return np.where(_isin_sorted(shingles, hot_shingles.value), sets, shingles)

    def reduce_shard(
        shard: int, shingles: np.ndarray, sets: np.ndarray
    ) -> pa.RecordBatch:
        is_hot = _isin_sorted(shingles, hot_shingles.value)
        batches = [
            _passages(shingles, sets, is_hot),
            *_build_partial_hot_passages(shingles[is_hot], sets[is_hot]),
        ]
        return pa.concat_batches(batches)

    exchange = Exchange(
        {"shingles": np.uint64, "sets": np.uint64},
        n_shards,
        get_partition_keys,
        _sort_postings,
    )
    partials = exchange.reduce(texts, build_postings, reduce_shard, _PASSAGE_SCHEMA)
    if len(hot_shingles.value):
        partials = _merge_partial_hot_passages(materialize(partials))
    return partials.groupBy("set_id", "passage", "n_sets", "anchor").agg(
        F.sum("weight").alias("weight")
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.searchsorted(sorted_values, values, "right") - 1] == values


def _find_hot_shingles(texts: DataFrame, width: int, n_texts: int) -> np.ndarray:
    """Return the hottest shingles, sorted by hash. They only affect partitioning, so a sample suffices."""
    if n_texts < HOT_SETS:
        return np.zeros(0, np.uint64)

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_batch in slices(batch["text"]):
                yield pa.record_batch(
                    {"shingle": shingle_sets(text_batch, width)[0].view(np.int64)}
                )

    sample = texts.filter(
        hash_uniform("text") * HOT_SETS < HOT_SHINGLE_MIN_COUNT
    ).distinct()
    counts = (
        sample.mapInArrow(explode_shingles, "shingle long").groupBy("shingle").count()
    )
    hottest = counts.filter(F.col("count") >= HOT_SHINGLE_MIN_COUNT).orderBy(
        F.desc("count"), "shingle"
    )
    return np.sort(
        hottest.limit(MAX_HOT_SHINGLES).toArrow()["shingle"].to_numpy().view(np.uint64)
    )


def _sort_postings(
    shingles: np.ndarray, sets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct postings, sorted by shingle. Most shingles occur once and skip deduplication."""
    order = np.argsort(shingles)
    shingles, sets = shingles[order], sets[order]
    _, lengths = find_runs(shingles)
    keep_mask = np.repeat(lengths == 1, lengths)
    repeated = np.flatnonzero(~keep_mask)
    keep_mask[
        repeated[
            np.unique(mix64(shingles[repeated]) + sets[repeated], return_index=True)[1]
        ]
    ] = True
    return shingles[keep_mask], sets[keep_mask]


def _build_passage_batch(**columns: np.ndarray) -> pa.RecordBatch:
    """Build a record batch matching ``_PASSAGE_SCHEMA``, filling missing columns with nulls."""
    arrays = {name: values.view(np.int64) for name, values in columns.items()}
    nulls = pa.nulls(len(arrays["passage"]), pa.int64())
    return pa.record_batch(
        {name: arrays.get(name, nulls) for name in _PASSAGE_SCHEMA.split()[::2]}
    )


def _passages(
    shingles: np.ndarray, sets: np.ndarray, is_hot: np.ndarray
) -> pa.RecordBatch:
    starts, n_sets = find_runs(shingles)
    is_shared_non_hot = (n_sets > 1) & ~is_hot[starts]
    starts, n_sets = starts[is_shared_non_hot], n_sets[is_shared_non_hot]
    set_ids = sets[concat_ranges(starts, n_sets)]
    passages, idx, weights = np.unique(
        segment_sums(mix64(set_ids), n_sets), return_index=True, return_counts=True
    )
    anchors = np.minimum.reduceat(set_ids.view(np.int64), segment_offsets(n_sets))
    columns = {
        "passage": passages,
        "n_sets": n_sets[idx],
        "anchor": anchors[idx],
        "weight": weights,
    }
    repeated = {
        name: np.repeat(values, n_sets[idx]) for name, values in columns.items()
    }
    return _build_passage_batch(
        set_id=sets[concat_ranges(starts[idx], n_sets[idx])], **repeated
    )


def _build_partial_hot_passages(
    shingles: np.ndarray, sets: np.ndarray
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Group hot shingles into shard-local passages, returning set-to-passage and shingle-to-passage rows."""
    starts, n_sets = find_runs(shingles)
    passages = segment_sums(mix64(sets), n_sets)
    anchors = np.minimum.reduceat(sets.view(np.int64), starts)
    idx = np.unique(passages, return_index=True)[1]
    members = _build_passage_batch(
        set_id=sets[concat_ranges(starts[idx], n_sets[idx])],
        passage=passages[idx].repeat(n_sets[idx]),
    )
    return members, _build_passage_batch(
        shingle=shingles[starts], passage=passages, n_sets=n_sets, anchor=anchors
    )


def _merge_partial_hot_passages(partials: DataFrame) -> DataFrame:
    """Merge hot shingles into one global passage if they share a local passage in every shard."""
    shard_stats = partials.filter("shingle IS NOT NULL").withColumnRenamed(
        "passage", "local"
    )
    totals = shard_stats.groupBy("shingle").agg(
        F.bit_xor("local").alias("passage"),
        F.sum("n_sets").alias("n_sets"),
        F.min("anchor").alias("anchor"),
    )
    local_to_global = shard_stats.select("shingle", "local").join(totals, "shingle")
    weights = local_to_global.groupBy("local", "passage", "n_sets", "anchor").agg(
        F.count("*").alias("weight")
    )
    members = partials.filter("n_sets IS NULL").selectExpr("set_id", "passage AS local")
    hot_passages = members.join(weights, "local").drop("local")
    return (
        partials.filter("weight IS NOT NULL").drop("shingle").unionByName(hot_passages)
    )

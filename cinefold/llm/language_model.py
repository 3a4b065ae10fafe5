"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Every n-gram of every training text is counted. The counts are hash-partitioned into shards of bounded
size, and each shard builds its own filter, so the model grows with the corpus while its error rate
stays the same. A model within ``max_broadcast_bytes`` is broadcast. For a larger model, the n-grams
are shuffled to its shards instead, which gives the same scores.

Tokens are the words, with ASCII letters lowercased, plus one end token, which also serves as the
context of a text's first word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    mix64,
    concat_ranges,
    find_runs,
    hash_to_range,
    segment_sums,
)
from cinefold.llm.bloom import (
    build_filter,
    expected_counts,
    false_positive_rate,
    level_lower_bounds,
    quantise,
    probe_levels,
)
from cinefold.llm.exchange import BLOCK_BYTES, Exchange, pack_shards, unpack_column
from cinefold.llm.tables import add_lookup_column
from cinefold.llm.words import slices, split_words, make_text_udf
from cinefold.scratch import snapshot

SHARD_BYTES = 16 << 20

SCORE_FIELDS = "n_tokens: long, n_known: long, unigram_score: double, score: double"
_SHARD_SCHEMA = "shard long, n_tokens long, cells binary, tokens binary, counts binary"

# The lowest bit of a key is set for a unigram and clear for a longer n-gram.
_UNIGRAM_FLAG = np.uint64(1)
_END_TOKEN_KEY = GOLDEN_GAMMA | _UNIGRAM_FLAG
_MIN_POSITIVE_FLOAT = np.finfo(float).tiny

# Takes sorted, distinct keys and returns their quantisation levels and, for unigrams, exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LanguageModelConfig:
    """Hyperparameters of the n-gram model.

    ``order`` is the maximum n-gram length, and ``base`` the ratio between consecutive quantisation levels.

    Smoothing is interpolated Witten-Bell. The number of distinct tokens following a context that was
    seen ``c`` times is estimated by Heaps' law as ``novelty * c ** growth``. The filter therefore
    only needs counts, and a frequent context never has to be collected into one partition.
    """

    order: int = 2
    base: float = 1.5
    bits_per_entry: int = 12
    novelty: float = 8.0
    growth: float = 0.7


@dataclass(frozen=True)
class Scorer:
    """Converts n-gram counts into log10 probabilities."""

    settings: LanguageModelConfig
    train_tokens: int
    train_types: int

    def score(self, texts: list[bytes], lookup: Lookup) -> dict[str, np.ndarray]:
        keys, valid_mask, n_tokens = _ngram_keys(texts, self.settings.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        levels, exact_counts = lookup(unique_keys)
        return {
            "n_tokens": n_tokens,
            "n_known": segment_sums(exact_counts[inverse[0]] > 0, n_tokens),
            "unigram_score": segment_sums(
                np.log10(self._add_half(exact_counts[inverse[0]])), n_tokens
            ),
            "score": segment_sums(
                np.log10(self._interpolate(levels[inverse], valid_mask)), n_tokens
            ),
        }

    def _add_half(self, counts: np.ndarray) -> np.ndarray:
        return np.minimum(
            (counts + 0.5) / (self.train_tokens + 0.5 * (self.train_types + 1)), 1
        )

    def _interpolate(self, levels: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
        """Return the probability of each token given its context.

        Among all tokens that might follow a rare context, the filter's false positives outnumber the
        true positives, and would make the probabilities sum to far more than 1. Each count is therefore
        weighted by the posterior probability that its n-gram occurred and is not a false positive.
        """
        lower_bounds = level_lower_bounds(self.settings.base)
        fp_rates = false_positive_rate(self.settings.bits_per_entry) ** np.arange(
            len(lower_bounds) + 1
        )
        counts = expected_counts(levels[0], lower_bounds)
        prob = self._add_half(counts)
        for level, is_valid in zip(levels[1:], valid_mask[1:]):
            context_counts = np.roll(counts, 1) * is_valid
            posterior = (
                context_counts
                * prob
                / (context_counts * prob + fp_rates[level] + _MIN_POSITIVE_FLOAT)
            )
            # An n-gram cannot be more frequent than its prefix or suffix.
            counts = posterior * np.minimum(
                expected_counts(level, lower_bounds), np.minimum(context_counts, counts)
            )
            backoff_weight = (
                self.settings.novelty
                * np.maximum(context_counts, 1) ** self.settings.growth
            )
            prob = (counts + backoff_weight * prob) / (context_counts + backoff_weight)
        return prob


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Each row of ``shards`` holds filter ``cells``, and ``tokens`` with their exact ``counts``."""

    scorer: Scorer
    shards: DataFrame
    n_shards: int
    n_bytes: int


def fit_language_model(
    docs: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
    text_col: str = "text",
) -> LanguageModel:
    """Fit a model by counting the n-grams of all rows, including duplicates. Null text is treated as empty."""
    texts = docs.select(column(text_col).alias("text"))
    text_bytes = _count_text_bytes(texts)
    n_shards = max(1, math.ceil(config.order * text_bytes / SHARD_BYTES))

    def count_ngrams(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        keys, valid_mask, _ = _ngram_keys(block, config.order)
        return np.unique(keys[valid_mask], return_counts=True)

    def build_shard(shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cells = build_filter(
            keys,
            quantise(counts, level_lower_bounds(config.base)),
            config.bits_per_entry,
        )
        is_unigram = (keys & _UNIGRAM_FLAG).astype(bool)
        arrays = {
            "cells": cells,
            "tokens": keys[is_unigram],
            "counts": counts[is_unigram],
        }
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.record_batch(
            {"shard": [shard], "n_tokens": [counts[is_unigram].sum()], **packed}
        )

    # No count can exceed the number of bytes, so that bound determines the dtype of the shuffled counts.
    fields = {
        "keys": np.uint64,
        "counts": np.int32 if text_bytes < 1 << 31 else np.int64,
    }
    exchange = Exchange(fields, n_shards, lambda keys, counts: keys, _sum_counts_by_key)
    shards = snapshot(
        exchange.reduce(texts, count_ngrams, build_shard, _SHARD_SCHEMA),
        n_tokens=F.sum("n_tokens"),
        n_types=F.expr("sum(length(tokens)) DIV 8"),
        n_bytes=F.expr("sum(length(cells) + length(tokens) + length(counts))"),
    )
    n_tokens, n_types, n_bytes = (
        shards.figures[name] or 0 for name in ("n_tokens", "n_types", "n_bytes")
    )
    return LanguageModel(
        Scorer(config, n_tokens, n_types), shards.data, n_shards, n_bytes
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    output_col: str = "lm",
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Score each text independently, adding or replacing the struct column ``output_col``.

    The struct holds ``n_tokens``; ``n_known``, the number of tokens seen in training; ``score``, the
    model's log10 probability; and ``unigram_score``, a baseline from add-half smoothed exact token counts.
    A null or empty text is a single end token. A model fitted on no rows scores all texts 0.
    A very long text is processed by one task, using memory proportional to its length.
    """
    if model.n_bytes > max_broadcast_bytes:
        return _score_at_shards(docs, model, text_col, output_col)
    rows = ((row.shard, row) for row in model.shards.toLocalIterator())
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        _flatten_shards(rows, model.n_shards)
    )
    scorer = model.scorer

    def score_batch(texts: list[bytes]) -> dict[str, np.ndarray]:
        return scorer.score(
            texts, lambda keys: _lookup_ngrams(tables_bc.value, keys, scorer.settings)
        )

    return docs.withColumn(
        output_col, make_text_udf(score_batch, SCORE_FIELDS)(column(text_col))
    )


def _score_at_shards(
    docs: DataFrame, model: LanguageModel, text_col: str, output_col: str
) -> DataFrame:
    """Score blocks of deduplicated texts by shuffling their distinct n-grams to the model's shards for lookup."""
    text = F.coalesce(column(text_col), F.lit(""))
    scorer = model.scorer
    n_shards = model.n_shards
    digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(digest.alias("digest"), text.alias("text"))
    block_id = F.pmod(
        F.xxhash64("digest"), max(1, math.ceil(_count_text_bytes(texts) / BLOCK_BYTES))
    )
    blocks = texts.distinct().withColumn("block", block_id)

    def build_requests(rows: pa.Table) -> pa.Table:
        keys = [
            _ngram_keys(chunk, scorer.settings.order)[0].ravel()
            for chunk in slices(rows["text"])
        ]
        keys = distinct(np.concatenate(keys))
        requests = pack_shards(hash_to_range(keys, n_shards), keys=keys)
        return pa.table(
            requests.append_column("asker", pa.repeat(rows["block"][0], len(requests)))
        )

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, tables = None, None
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if row["shard"] != current_shard:
                    current_shard = row["shard"]
                    tables = _flatten_shards([(0, row)] if row["cells"] else [], 1)
                if row["keys"]:
                    levels, counts = _lookup_ngrams(
                        tables, np.frombuffer(row["keys"], np.uint64), scorer.settings
                    )
                    responses.append(
                        (
                            row["asker"],
                            current_shard,
                            levels.tobytes(),
                            counts.tobytes(),
                        )
                    )
            if responses:
                yield pa.record_batch(
                    list(zip(*responses)), ["asker", "shard", "levels", "exact"]
                )

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        # Shards are key ranges, so responses sorted by shard line up with the block's sorted keys.
        responses = responses.sort_by("shard")
        lookup_result = unpack_column(responses["levels"], np.uint16), unpack_column(
            responses["exact"], np.int64
        )
        scores = scorer.score(
            rows["text"].cast(pa.large_binary()).to_pylist(), lambda keys: lookup_result
        )
        return pa.table(
            {
                "digest": rows["digest"],
                "scores": pa.record_batch(scores).to_struct_array(),
            }
        )

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard long, keys binary, asker long"
    )
    # A shard's model row has a null ``asker``, so it sorts first and is loaded before its requests stream in.
    shard_inputs = requests.unionByName(
        model.shards, allowMissingColumns=True
    ).repartition("shard")
    responses = shard_inputs.sortWithinPartitions("shard", "asker").mapInArrow(
        serve_requests, "asker long, shard long, levels binary, exact binary"
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
    return add_lookup_column(
        docs,
        digest,
        cogrouped.applyInArrow(
            score_block, f"digest binary, scores struct<{SCORE_FIELDS}>"
        ),
        output_col,
    )


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 1)).first()[0] or 0


def _ngram_keys(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram keys by length and end position, their validity mask, and the token count per text."""
    words = split_words(texts, lower=True)
    keys = [
        np.insert(
            words.hashes | _UNIGRAM_FLAG, np.cumsum(words.per_text), _END_TOKEN_KEY
        )
    ]
    for _ in range(1, order):
        keys.append(
            mix64(np.roll(keys[-1], 1) * GOLDEN_GAMMA + keys[0]) & ~_UNIGRAM_FLAG
        )
    n_tokens = words.per_text + 1
    keys = np.stack(keys)
    valid_mask = (
        concat_ranges(np.ones_like(n_tokens), n_tokens) >= np.arange(order)[:, None]
    )
    # An invalid n-gram crosses a text boundary, so its key would otherwise depend on the batching.
    keys[~valid_mask] = _END_TOKEN_KEY
    return keys, valid_mask, n_tokens


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sort_order = np.argsort(keys)
    run_starts, _ = find_runs(keys[sort_order])
    return keys[sort_order[run_starts]], np.add.reduceat(
        counts[sort_order], run_starts, dtype=np.int64
    )


def _flatten_shards(
    rows: Iterable[tuple[int, Mapping]], n_shards: int
) -> dict[str, np.ndarray]:
    """Concatenate ``(shard, row)`` pairs into flat lookup arrays. Missing shards share one empty cell."""
    buffers = {name: bytearray(8) for name in ("cells", "tokens", "counts")}
    offsets = np.zeros(n_shards, np.int64)
    n_cells = np.ones(n_shards, np.uint64)
    for shard, row in rows:
        offsets[shard], n_cells[shard] = (
            len(buffers["cells"]) // 8,
            len(row["cells"]) // 8,
        )
        for name, buffer in buffers.items():
            buffer += row[name]
    cells, tokens, counts = (
        np.frombuffer(buffer, np.uint64) for buffer in buffers.values()
    )
    sort_order = np.argsort(tokens)
    return dict(
        cells=cells,
        first=offsets,
        n_cells=n_cells,
        tokens=tokens[sort_order],
        counts=counts[sort_order],
    )


def _lookup_ngrams(
    tables: Mapping[str, np.ndarray], keys: np.ndarray, config: LanguageModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    shards = hash_to_range(keys, len(tables["first"]))
    max_level = len(level_lower_bounds(config.base))
    levels = probe_levels(
        tables["cells"],
        tables["first"][shards],
        tables["n_cells"][shards],
        keys,
        max_level,
    )
    unigram_idx = np.flatnonzero(keys & _UNIGRAM_FLAG)
    exact_counts = np.zeros(len(keys), np.int64)
    token_idx = np.searchsorted(tables["tokens"], keys[unigram_idx], "right") - 1
    exact_counts[unigram_idx] = tables["counts"][token_idx] * (
        tables["tokens"][token_idx] == keys[unigram_idx]
    )
    return levels, exact_counts

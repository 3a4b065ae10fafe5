"""Select documents that match a target distribution, using importance resampling.

The corpus and target are modelled as bags of hashed n-grams (Xie et al., "Data Selection for Language
Models via Importance Resampling", NeurIPS 2023). A document's weight is its target-to-corpus
log-likelihood ratio. Adding Gumbel noise and taking the top scores then samples without replacement,
in proportion to the likelihood ratio. Logarithms are stored as integer thousandths, so sums are exact
and do not depend on partitioning.

Text is split into words on ASCII punctuation, control characters and whitespace, with A-Z lowercased.
The corpus is scanned twice, to count features and to compute weights; neither pass shuffles text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.llm.intern_table import InternTable
from cinefold.llm.ngrams import NOT_ALPHANUMERIC, JoinedWords
from cinefold.llm.tables import add_lookup_column, row_key, unique_column_name
from cinefold.llm.words import slices, make_text_udf
from cinefold.operators.ordering import running_total
from cinefold.parallel import run_concurrently
from cinefold.scratch import materialize

LOG_SCALE = 1_000
MAX_BUCKETS = 1 << 20

_TABLE_SEED = 42


@dataclass(frozen=True)
class Features:
    """Space-joined n-grams of 1 to ``max_words`` words, hashed into buckets with CRC-32."""

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and from 1 to {MAX_BUCKETS} buckets."
            )

    def interned(self, words: JoinedWords) -> Iterator[tuple[InternTable, np.ndarray]]:
        """Yield an intern table for each batch of n-grams, with the text index of each occurrence."""
        for width in range(1, self.max_words + 1):
            for ngrams in words.ngrams(width):
                yield InternTable(
                    ngrams, ngrams.xxh64(_TABLE_SEED), self.n_buckets
                ), ngrams.owners


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios, added to a document's weight for each feature occurrence."""

    features: Features
    gains: np.ndarray

    def weigh(self, text: Column) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and ``weight``; all 0 for null or wordless text."""

        def compute_weights(texts: list[bytes]) -> dict[str, np.ndarray]:
            words = JoinedWords(texts, NOT_ALPHANUMERIC)
            n_features, weights = np.zeros((2, len(texts)), np.int64)
            for table, text_indices in self.features.interned(words):
                n_features += np.bincount(text_indices, minlength=len(texts))
                np.add.at(weights, text_indices, self.gains[table.bucket[table.slots]])
            return {
                "n_words": words.per_text,
                "n_features": n_features,
                "weight": weights,
            }

        return make_text_udf(
            compute_weights, "n_words: long, n_features: long, weight: long"
        )(text)


def count_buckets(
    docs: DataFrame, features: Features, text_col: str = "text"
) -> np.ndarray:
    """Count features per bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                for table, _ in features.interned(JoinedWords(texts, NOT_ALPHANUMERIC)):
                    np.add.at(counts, table.bucket, table.count)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial = docs.select(column(text_col).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial.groupBy("bucket").sum("n").toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    text_col: str = "text",
) -> ImportanceModel:
    """Fit an importance model on all texts in ``docs`` and ``target``, without deduplicating rows.

    Bucket counts use add-one smoothing, so either table may be empty.
    """
    count_jobs = [
        lambda df=df: count_buckets(df, features, text_col) + 1.0
        for df in (docs, target)
    ]
    corpus_counts, target_counts = run_concurrently(docs.sparkSession, *count_jobs)
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        features,
        np.array([math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios]),
    )


def rank_documents(
    docs: DataFrame,
    model: ImportanceModel,
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key, id, n_words, n_features, weight, score, rank`` for each input row.

    Samples ``percent`` percent, rounded down, of the rows with at least ``min_words`` words. Sampled
    rows are ranked from 1 by descending score and then by id; the rest have a null ``rank``. The
    noise in a score depends only on ``seed`` and the id.

    A null id is hashed as the empty string and sorts last in ties. Duplicate rows get consecutive
    ranks. Null and empty texts have weight 0. A very long text needs about ten times its size in
    task memory. An empty input returns no rows, and other columns are ignored.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw must be from 0 to 100 percent.")
    weighted = docs.select(
        row_key(id_col, text_col).alias("key"),
        model.weigh(column(text_col)).alias("of"),
    )
    scored = weighted.select("key", "key.id", "of.*").withColumns(
        {
            "score": F.col("weight") + _gumbel_noise(F.col("id"), seed),
            "eligible": F.col("n_words") >= min_words,
            # Break ties between duplicate rows so that multiple tasks can number them.
            "origin": F.spark_partition_id(),
        }
    )
    order = [F.desc("score"), F.asc_nulls_last("id"), "key", "origin"]
    # Range partitioning samples its input first, so materialize to avoid computing weights twice.
    numbered = running_total(
        materialize(scored), ["eligible"], order, F.lit(1), "place"
    )
    return numbered.selectExpr(
        *("key", "id", "n_words", "n_features", "weight", "score"),
        f"if(eligible AND place <= place_all * {percent:d} DIV 100, place, NULL) AS rank",
    )


def filter_sampled(
    docs: DataFrame, ranked: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Filter ``docs`` to the rows sampled by ``rank_documents``, including all their duplicates."""
    flag_col = unique_column_name(docs, "drawn")
    keys = ranked.filter("rank IS NOT NULL").select("key", F.lit(True)).distinct()
    return (
        add_lookup_column(docs, row_key(id_col, text_col), keys, flag_col)
        .filter(F.col(flag_col))
        .drop(flag_col)
    )


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))

"""Tests for n-gram interning and importance resampling towards a target distribution."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest

from cinefold.llm.intern_table import InternTable
from cinefold.llm.ngrams import NOT_ALPHANUMERIC, JoinedWords
from cinefold.llm.resampling import fit_importance, filter_sampled, rank_documents
from tests.llm.corpus import make_documents, generate_text, with_conflicting_columns

TARGET_TEXTS = [None, *(generate_text(seed, 60, "bb") for seed in range(900, 930))]


@pytest.mark.parametrize("n_keys", [1, 7, 2**63])
def test_hash_collisions_do_not_merge_distinct_ngrams(n_keys):
    texts = [generate_text(1, 300).encode(), b"ab abc AB a b ab-abc"]
    (ngrams,) = JoinedWords(texts, NOT_ALPHANUMERIC).ngrams(1)
    table = InternTable(ngrams, ngrams.xxh64(0) % np.uint64(n_keys), 97)
    ngram_bytes = list(ngrams.spelled())
    assert (
        len(set(zip(ngram_bytes, table.slots)))
        == len(set(ngram_bytes))
        == len(set(table.slots))
    )
    assert list(table.count[table.slots]) == list(
        map(Counter(ngram_bytes).get, ngram_bytes)
    )
    assert list(table.bucket[table.slots]) == [
        zlib.crc32(ngram) % 97 for ngram in ngram_bytes
    ]


def test_ngrams_are_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr("cinefold.llm.ngrams.BATCH_NGRAMS", 2)
    batches = JoinedWords(
        [b"", b" A,b  c-d e ", b"?", b"f", b"g h"], NOT_ALPHANUMERIC
    ).ngrams(2)
    actual = [pair for batch in batches for pair in zip(batch.owners, batch.spelled())]
    assert actual == [(1, b"a b"), (1, b"b c"), (1, b"c d"), (1, b"d e"), (4, b"g h")]


def test_sampled_rows_resemble_target_and_are_unchanged(spark):
    docs = with_conflicting_columns(
        make_documents(
            spark, [generate_text(n, 40, "aa" if n % 5 else "bb") for n in range(100)]
        )
    )
    sampled = filter_sampled(
        docs,
        rank_documents(docs, fit_importance(docs, make_documents(spark, TARGET_TEXTS))),
    ).collect()
    assert len(sampled) == 10 and all(row.doc_id % 5 == 0 for row in sampled)
    assert set(sampled) <= set(docs.collect())


def test_duplicate_rows_and_null_ids_get_consecutive_ranks(spark):
    docs = spark.createDataFrame(
        [(7, generate_text(1, 30))] * 3 + [(None, generate_text(1, 30))] * 2,
        "doc_id long, text string",
    )
    ranked = (
        rank_documents(docs, fit_importance(docs, docs.limit(0)), percent=100)
        .orderBy("rank")
        .collect()
    )
    assert [row.rank for row in ranked] == [1, 2, 3, 4, 5]
    assert [row.id for row in ranked] in ([7, 7, 7, None, None], [None, None, 7, 7, 7])


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert rank_documents(docs, fit_importance(docs, docs)).count() == 0

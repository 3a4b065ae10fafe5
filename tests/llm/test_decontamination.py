"""Tests for benchmark decontamination. All questions and answers are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinefold.llm.arrays import mix64
from cinefold.llm.automaton import Automaton
from cinefold.llm.decontamination import drop_contaminated, find_benchmark_overlap
from cinefold.llm.tables import SCHEMAS
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_conflicting_columns,
)


def test_automaton_reports_all_matches_ending_at_each_word():
    rng = np.random.default_rng(0)
    source, text = (mix64(rng.integers(1, 4, size)) for size in (400, 1_000))
    starts = rng.integers(0, 390, 60)
    lengths = rng.integers(2, 10, 60)
    patterns = {
        tuple(source[start : start + length]) for start, length in zip(starts, lengths)
    }
    expected = [
        sum(
            1 << n
            for n in range(1, min(end, 9) + 1)
            if tuple(text[end - n : end]) in patterns
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(Automaton.build(source, starts, lengths).scan(text, 9)) == expected


@pytest.mark.parametrize("window", [10, 7, 2, 1])
def test_overlaps_match_brute_force(spark, window):
    rng = random.Random(0)

    def generate_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [
        (n % 25, generate_random_text(rng.randrange(6, 24))) for n in range(30)
    ] + [(40, None), (41, "?!"), (42, "One")]
    texts = EDGE_CASE_TEXTS + [
        generate_random_text(rng.randrange(40)) for _ in range(400)
    ]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    overlaps = collect_by_doc_id(
        find_benchmark_overlap(make_documents(spark, texts), benchmark, window=window),
        "overlap",
    )
    assert [row[:3] for row in overlaps] == brute_force.find_benchmark_overlaps(
        texts, items, window
    )


def test_large_vocabulary_produces_no_false_positives(spark):
    words = [f"w{n}" for n in range(3_000)]
    items = [(0, " ".join(words)), (1, "w7"), (2, "w300 w9")]
    texts = [
        " ".join(words[start::step])
        for start in (0, 7, 2_991)
        for step in (1, 2, 126, 127, 253)
    ]
    benchmark = spark.createDataFrame(items, SCHEMAS["benchmark"])
    result = find_benchmark_overlap(make_documents(spark, texts), benchmark)
    assert [
        row[:3] for row in collect_by_doc_id(result, "overlap")
    ] == brute_force.find_benchmark_overlaps(texts, items)


def test_span_offsets_refer_to_original_text(spark):
    text = (
        "\U0001f600 so: WHAT is -- Zürich's size?? Quite large, and not large enough."
    )
    benchmark = spark.createDataFrame(
        [("q1", "What is Zürich's size?", "large enough")],
        "id string, q string, a string",
    )
    result = find_benchmark_overlap(
        make_documents(spark, [text]),
        benchmark,
        item_col="id",
        item_text_cols=["q", "a"],
    )
    (overlap,) = collect_by_doc_id(result, "overlap")
    assert [text[span.start : span.end] for span in overlap.spans] == [
        "WHAT is -- Zürich's size",
        "large enough",
    ]
    assert (overlap.n_hit, overlap["items"]) == (7, ["q1"])


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    rows = [
        (None, None),
        (1, "a secretive word"),
        (1, "a secretive word"),
        (2, "a Secret word"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    benchmark = spark.createDataFrame([(None, "secret")], SCHEMAS["benchmark"])
    assert_rows(drop_contaminated(docs, benchmark), docs.collect()[:3])
    assert_rows(drop_contaminated(docs, benchmark.limit(0)), docs.collect())
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0


def test_large_benchmark_uses_single_scan_without_shuffling_or_materializing_corpus(
    spark,
):
    words_expr = "transform(sequence(1, 50), n -> hex(pmod(xxhash64(id, n), 1000000)))"
    benchmark = spark.range(50_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    leaked_text = " ".join(
        benchmark.filter("item_id = 49999").first().text.split()[7:19]
    )
    result = find_benchmark_overlap(
        make_documents(spark, [f"so {leaked_text} then", "clean"]), benchmark
    )
    assert [row[:3] for row in collect_by_doc_id(result, "overlap")] == [
        (14, 12, ["49999"]),
        (1, 0, []),
    ]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "parquet" not in plan
    )
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_benchmark_overlap(result, benchmark, max_benchmark_bytes=10 << 20)

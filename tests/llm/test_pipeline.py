"""End-to-end pipeline tests on a synthetic corpus with injected bad records and edge cases."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from cinefold.llm.tables import SCHEMAS
from cinefold.scratch import materialize
from tests.llm.corpus import (
    SYLLABLES,
    make_full_documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(900, 14)
CLEAN_DOCS = [
    (n, generate_text(n, 120, lang), lang, f"s{n % 4}")
    for n, lang in enumerate(list(SYLLABLES) * 20)
]
DIRTY_DOCS = [
    (100, "12 34 56", "aa", "s0"),
    (101, None, None, None),
    (102, CLEAN_DOCS[0][1].upper(), "aa", "s1"),
    (103, CLEAN_DOCS[1][1] + " zu", "bb", "s1"),
    (104, f"{generate_text(104, 50)} {QUESTION}", "aa", "s2"),
    (105, f"{generate_text(105, 50)} someone@example.com", None, None),
    (106, generate_text(106, 30_000), "aa", "s3"),
    CLEAN_DOCS[5],
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    make_full_documents(spark, CLEAN_DOCS + DIRTY_DOCS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus_dir):
    docs = with_conflicting_columns(make_full_documents(spark, CLEAN_DOCS + DIRTY_DOCS))
    columns = docs.columns
    remaining_ids = sorted(row[0] for row in CLEAN_DOCS + DIRTY_DOCS)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(100, 101), (102, 103, 5), (104,), ()]
    ):
        docs = materialize(stage(spark, docs, corpus_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            docs.columns == columns
            and sorted(row.doc_id for row in docs.collect()) == remaining_ids
        )
    rows = {row.doc_id: row for row in docs.collect()}
    assert rows[105].text == f"{generate_text(105, 50)} <EMAIL>" and rows[
        105
    ].n_chars == len(rows[105].text)
    assert all(
        rows[row[0]][:4] == row and set(rows[row[0]][5:]) == {"mine"}
        for row in CLEAN_DOCS
    )
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert mixed_df.columns == [*columns, "copy_no"] and {
        row[:-1] for row in mixed_df.collect()
    } <= set(rows.values())


def test_run_returns_mixed_corpus_and_retains_only_final_snapshot(spark, corpus_dir):
    def count_snapshots() -> int:
        return len(
            list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/snapshot-*"))
        )

    initial_count = count_snapshots()
    mixed_rows = (
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "copy_no").collect()
    )
    assert count_snapshots() == initial_count + 1
    assert len(set(mixed_rows)) == len(mixed_rows) and {
        row.copy_no for row in mixed_rows
    } == {1, 2, 3}
    assert {row.doc_id for row in mixed_rows}.isdisjoint(range(100, 105))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_input_and_all_null_rows(spark, corpus_dir, stage):
    assert stage(spark, make_full_documents(spark, []), corpus_dir).collect() == []
    null_rows = stage(
        spark, make_full_documents(spark, [(None, None, None, None)] * 2), corpus_dir
    ).collect()
    assert all(set(row) == {None} for row in null_rows)

"""Rating files load in chunks with progress reporting and reload only on change. All data is synthetic."""

from __future__ import annotations

import gzip
import os

import pytest
from cinefold.jobs.ingest import RATINGS, REJECTED_RATINGS
from cinefold.queries import loads
from cinefold.queries.statements import build_sql_statement
from cinefold.scratch import shared_folder
from tests.comparison import assert_matches_sql


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def make_rating_lines(*user_ids: int) -> str:
    return "".join(f"{user_id},7,3.5,9\n" for user_id in user_ids)


def read_user_ids(target) -> list[int]:
    return sorted(row.user_id for row in target.read(RATINGS).collect())


def test_load_progress_reconciles_with_row_counts(spark, odd_dir):
    report = loads.ratings_load_progress(spark, odd_dir)
    counts_sql = f"""SELECT file_no, count(accepted) - count(bad_line) AS stored_rows,
            count(bad_line) AS rejected_lines
        FROM rating_files LEFT JOIN ({build_sql_statement("scan_fact_csv")}) USING (file_no) GROUP BY file_no"""
    assert_matches_sql(
        report.select("file_no", "stored_rows", "rejected_lines"), odd_dir, counts_sql
    )
    total = 0
    for chunk_no, row in enumerate(
        report.filter("stored_rows > 0").orderBy("chunk_no").collect(), 1
    ):
        assert (row.chunk_no, row.rows_from, row.rows_to) == (
            chunk_no,
            total,
            total := total + row.stored_rows,
        )
    assert report.filter(
        "stored_rows = 0 AND coalesce(chunk_no, rows_from, rows_to) IS NOT NULL"
    ).isEmpty()

"""End-to-end tests of the ETL job on raw files: output, rerun protection and resuming."""

from __future__ import annotations

import json
from dataclasses import replace
from operator import itemgetter

import pytest

from cinefold.cli import main
from cinefold.jobs.cleaning import BadMetadataError
from cinefold.queries import loads
from cinefold.queries.statements import build_sql_statement
from cinefold.sources.inputs import METADATA_FIELDS, RATING_FIELDS
from tests.comparison import assert_matches_sql, assert_rows, connect
from tests.odd_catalog import (
    parse_export_records,
    generate_edge_case_tables,
    write_tables,
)


def _parse_json_objects(content: str) -> list[dict]:
    try:
        parsed = json.loads(content)
    except ValueError:
        return []
    return [item for item in parsed if isinstance(item, dict)]


@pytest.fixture(scope="module")
def parsed_dir(odd_dir, tmp_path_factory) -> str:
    """Write the edge-case catalog with base tables built from its raw files, parsed without Spark."""
    tables = generate_edge_case_tables()
    page_files, export_files = (
        [file["content"] for file in sorted(tables[name], key=itemgetter("file_no"))]
        for name in ("wiki_files", "metadata_files")
    )
    pages = [item for content in page_files for item in _parse_json_objects(content)]
    export_records = [
        row
        for content in export_files
        for row in parse_export_records(content, len(METADATA_FIELDS))
    ]
    rating_rows = (
        connect(odd_dir).sql(build_sql_statement("stream_ratings_load")).fetchall()
    )
    tables["wiki_records"] = [
        {"pos": n, "rec": json.dumps(item)} for n, item in enumerate(pages)
    ]
    tables["film_metadata"] = [
        dict(zip(METADATA_FIELDS, record), row_no=n)
        for n, record in enumerate(export_records)
    ]
    tables["ratings"] = [dict(zip(RATING_FIELDS, row[1:])) for row in rating_rows]
    return write_tables(tmp_path_factory.mktemp("parsed"), tables)


def test_etl_on_raw_files_matches_sql_on_parsed_tables(spark, odd_dir, parsed_dir):
    result_df = loads.run_etl(spark, odd_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, parsed_dir, build_sql_statement("build_movies_with_ratings")
    )


def test_resumed_job_loads_each_file_exactly_once(spark, odd_dir, parsed_dir):
    movie_counts_sql = f"""SELECT 'movies', NULL, count(*), count(DISTINCT kaggle_id)
        FROM ({build_sql_statement("build_movies")})"""
    file_counts = f"""SELECT 'ratings', file_no, count(accepted), count(DISTINCT movie_id)
        FROM rating_files
        LEFT JOIN (FROM ({build_sql_statement("scan_fact_csv")}) WHERE accepted) USING (file_no)
        GROUP BY file_no"""
    expected = (
        connect(parsed_dir).sql(movie_counts_sql).fetchall()
        + connect(odd_dir).sql(file_counts).fetchall()
    )
    assert_rows(loads.resume_etl(spark, odd_dir), expected)

    movie_counts, *file_counts = sorted(
        loads.resume_database_load(spark, odd_dir).collect()
    )
    assert [row[:4] for row in (movie_counts, *file_counts)] == [
        (f"{row[0]}_auto", *row[1:]) for row in sorted(expected)
    ]
    assert movie_counts.rows_at_stop == movie_counts.stored_rows
    assert (
        0
        < sum(file.rows_at_stop for file in file_counts)
        < sum(file.stored_rows for file in file_counts)
    )


def make_export_row(**overrides: str) -> dict[str, str]:
    defaults = {"adult": "False", "budget": "1", "id": "7", "imdb_id": "tt0000007"}
    return dict.fromkeys(METADATA_FIELDS, "") | defaults | overrides


def test_etl_loads_movies_and_ratings_into_database(spark, odd_dir, parsed_dir):
    expected_sql = f"""SELECT movie_id AS film_id, count(film) AS movie_rows, min(title) AS title,
            count(*) - count(film) AS rating_rows, count(DISTINCT user_id) AS n_users,
            avg(rating) AS mean_rating, max(epoch_s) AS last_epoch_s
        FROM (FROM ratings UNION ALL BY NAME
            SELECT kaggle_id AS movie_id, title, 1 AS film FROM ({build_sql_statement("build_movies")}))
        GROUP BY movie_id"""
    assert_matches_sql(loads.etl_to_database(spark, odd_dir), parsed_dir, expected_sql)


def test_report_covers_strict_and_lenient_runs(spark, odd_dir, parsed_dir):
    expected_sql = f"""SELECT 'bad_value' AS kind, column_name AS name, raw_value, count(*) AS n
        FROM ({build_sql_statement("quarantine_metadata")}) WHERE reason = 'bad_value' GROUP BY ALL
        UNION ALL SELECT 'after_strict', unnest(['movies', 'ratings']), NULL, NULL
        UNION ALL SELECT 'final', 'movies', NULL, count(*) FROM ({build_sql_statement("build_movies")})
        UNION ALL SELECT 'final', 'ratings', NULL, count(*) FROM ratings"""
    report_df = (
        loads.strict_etl(spark, odd_dir)
        .groupBy("kind", "name", "raw_value")
        .sum("n_rows")
    )
    assert_matches_sql(
        report_df.toDF("kind", "name", "raw_value", "n"), parsed_dir, expected_sql
    )


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "build_movies_with_ratings" in capsys.readouterr().out
    main(["query", "group_count", f"--data={odd_dir}", f"--output={tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        odd_dir,
        build_sql_statement("group_count"),
    )

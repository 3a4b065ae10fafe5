"""Tests for the film job's business rules, each using a few handwritten rows."""

from __future__ import annotations

import json
from datetime import date

from cinefold.operators import records as ragged
from cinefold.plans import metadata, movies, rules, wiki
from cinefold.sources.inputs import SCHEMAS
from tests.comparison import assert_rows


def make_page(imdb_number: int | None, **values) -> dict:
    link = "no id" if imdb_number is None else f"/title/tt{imdb_number:07d}/"
    fields = {key.replace("_", " "): value for key, value in values.items()}
    return {"Director": "A. Director", "imdb_link": link, **fields}


def records(spark, *pages):
    json_strings = [
        page if isinstance(page, str) else json.dumps(page) for page in pages
    ]
    raw_df = spark.createDataFrame(
        list(enumerate(json_strings)), SCHEMAS["wiki_records"]
    )
    return ragged.parse_records(raw_df.repartition(3))


def export(spark, *films):
    defaults = {"adult": "False", "budget": "1", "id": "1", "imdb_id": "tt0000001"}
    rows = [defaults | film | {"row_no": n} for n, film in enumerate(films)]
    return spark.createDataFrame(rows, SCHEMAS["film_metadata"])


def build_film_table(spark, pages, films, *extra_columns):
    metadata_df = metadata.clean_metadata(export(spark, *films))
    return movies.build_movies(
        wiki.clean_wiki(records(spark, *pages)), metadata_df, *extra_columns
    )


def test_parses_only_well_formed_json_objects(spark):
    # Deliberately malformed JSON, synthetic data for this test.
    malformed = [
        "",
        "[]",
        "null",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    parsed_df = records(spark, "{}", ' {"a": 1} \n', *malformed).filter(
        "rec IS NOT NULL"
    )
    assert_rows(parsed_df.select("pos"), [(0,), (1,)])


def test_duplicate_json_key_keeps_last_value(spark):
    parsed_df = records(spark, '{"title": "first", "title": "last"}')
    assert parsed_df.select(wiki.string_at("title")).first()[0] == "last"


def test_null_valued_key_counts_as_present(spark):
    pages = [
        make_page(1, Director=None),
        make_page(2) | {"No. of episodes": None},
        {"Director": "x"},
    ]
    assert_rows(wiki.filter_film_records(records(spark, *pages)).select("pos"), [(0,)])


def test_deduplication_keeps_first_record_per_id_and_groups_null_ids(spark):
    long_id_page = make_page(0) | {"imdb_link": "tt00000019"}
    deduped_df = wiki.deduplicate_film_records(
        records(spark, make_page(None), make_page(1), long_id_page, make_page(None))
    )
    assert_rows(
        deduped_df.select("pos", "imdb_id", "copies"),
        [(0, None, 2), (1, "tt0000001", 2)],
    )


def test_uses_highest_priority_synonym_even_if_null(spark):
    pages = [
        make_page(
            1, Story_by="S", Written_by="W", Released="1990", Release_date="1991"
        ),
        make_page(
            2, Story_by="S", Written_by=None, Release_Date="1992", Release_date="1993"
        ),
    ]
    cleaned_df = wiki.clean_wiki(records(spark, *pages)).select(
        "writers", "release_date"
    )
    assert_rows(cleaned_df, [(["W"], date(1990, 1, 1)), (None, date(1992, 1, 1))])


def test_colliding_keys_map_to_distinct_columns(spark):
    keys = ["Budget", "budget", "budget ", "a.b", "pos", ""]
    wide_df = ragged.records_to_table(
        records(spark, {key: f"in {key}" for key in keys})
    )
    assert sorted(ragged.column_keys(wide_df).values()) == sorted(keys)
    unpivoted_df = ragged.unpivot_table(wide_df).selectExpr("field", "string(value)")
    assert_rows(unpivoted_df, [(key, f"in {key}") for key in keys])


def test_every_export_row_is_either_clean_or_quarantined(spark):
    raw_df = export(
        spark,
        {},
        {"adult": "True", "budget": "bad"},
        {"adult": None},
        {"budget": None, "id": "bad"},
        {"runtime": ""},
    )
    assert_rows(metadata.clean_metadata(raw_df).select("row_no"), [(0,)])
    assert_rows(
        metadata.quarantine(raw_df).drop("raw"),
        [
            (1, "adult", "adult", "True"),
            (2, "corrupt", "adult", None),
            (3, "bad_value", "budget", None),
            (4, "bad_value", "runtime", ""),
        ],
    )


def test_only_zero_values_fall_back_to_wiki_page(spark):
    pages = [make_page(1, Running_time="5 minutes"), make_page(2)]
    films = [
        {"runtime": "0"},
        {"runtime": "3"},
        {},
        {"runtime": "0", "imdb_id": "tt0000002"},
    ]
    films_df = build_film_table(spark, pages, films, "row_no")
    assert films_df.columns == [*rules.MOVIE_COLUMNS, "row_no"]
    assert_rows(
        films_df.select("row_no", "runtime"), [(0, 5.0), (1, 3.0), (2, None), (3, None)]
    )


def test_false_match_requires_recent_page_and_old_film(spark):
    pages = [
        make_page(1, Release_date="1997"),
        make_page(2, Release_date="1996"),
        make_page(None),
    ]
    imdb_ids = ["tt0000001", "tt0000002", None]
    films = [{"imdb_id": imdb_id, "release_date": "1960-01-01"} for imdb_id in imdb_ids]
    assert_rows(
        build_film_table(spark, pages, films).select("imdb_id"),
        [("tt0000002",), (None,)],
    )


def test_unrated_films_are_kept_with_zero_counts(spark):
    films_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "kaggle_id bigint")
    rows = [(7, 1, 4.0), (7, 1, 4.0), (8, 1, 3.7), (None, 1, 4.0), (9, 1, float("nan"))]
    ratings_df = spark.createDataFrame(
        rows, "user_id bigint, movie_id bigint, rating double"
    )
    result_df = movies.build_movies_with_ratings(films_df, ratings_df)
    expected = [(1, 2, 1), (1, 2, 1), (2, 0, 0), (None, 0, 0)]
    assert_rows(result_df.select("kaggle_id", "rating_4_0", "rating_other"), expected)

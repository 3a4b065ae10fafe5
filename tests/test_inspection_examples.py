"""Tests for filters, checks and profiles on a few rows, including nulls, with hand-computed results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cinefold.operators import (
    casts,
    checks,
    cleaning,
    profile,
    reconcile,
    records,
    rows,
)
from tests.comparison import assert_rows


@pytest.fixture(scope="module")
def films(spark):
    data = [
        (30, "Heat", "Heat", "True", 1.5, '"French"'),
        (10, "", "Ran", "False", math.nan, '["French"]'),
        (50, None, None, "true", None, '["Ainu", 7, "Urdu"]'),
        (20, " ", None, None, 0.0, "null"),
        (40, "Heat", "heat", "False", 2.0, "12"),
        (60, "Up", "Up", None, 2.0, None),
    ]
    schema = "pos long, title string, other string, adult string, score double, language string"
    return (
        spark.createDataFrame(data, schema)
        .coalesce(2)
        .withColumn("language", F.parse_json("language"))
    )


def collect_positions(df) -> list[int]:
    return sorted(row.pos for row in df.select("pos").collect())


def test_drop_null_rows_keeps_empty_string_and_zero_but_drops_nan(films):
    assert collect_positions(rows.drop_null_rows(films, "title")) == [
        10,
        20,
        30,
        40,
        60,
    ]
    assert collect_positions(rows.drop_null_rows(films, "score")) == [20, 30, 40, 60]


def test_find_non_strings_flags_lists_and_numbers_but_not_nulls(films):
    flagged_df = checks.find_non_strings(films, "language").select(
        "pos", "kind", "n_elements"
    )
    assert_rows(flagged_df, [(10, "list", 1), (50, "list", 3), (40, "number", None)])


def test_domain_check_is_case_sensitive_and_flags_nulls(films):
    assert collect_positions(
        checks.find_out_of_domain(films, "adult", ["True", "False"])
    ) == [20, 50, 60]


def test_keep_where_equal_drops_nulls_and_filter_column(films):
    filtered_df = rows.keep_where_equal(films, "adult", "False")
    assert (
        collect_positions(filtered_df) == [10, 40]
        and "adult" not in filtered_df.columns
    )


def test_two_nulls_count_as_mismatch(films):
    assert collect_positions(reconcile.find_mismatches(films, "title", "other")) == [
        10,
        20,
        40,
        50,
    ]


def test_find_missing_flags_empty_string_but_not_whitespace(films):
    missing_df = checks.find_missing(films, ["title", "score"]).select(
        "pos", "column_name"
    )
    assert_rows(
        missing_df, [(10, "title"), (50, "title"), (10, "score"), (50, "score")]
    )
    assert collect_positions(checks.find_missing(films, ["title"], blank=False)) == [50]


def test_dedup_counts_treats_null_keys_as_equal(films):
    assert_rows(profile.dedup_counts(films, ["adult"]), [(6, 4)])
    assert_rows(profile.dedup_counts(films, ["adult", "title"]), [(6, 6)])
    assert_rows(profile.dedup_counts(films.limit(0), ["adult"]), [(0, 0)])


def test_profiles_report_column_types_and_null_counts(films):
    selected_df = films.select("pos", "other", "score")
    expected = [
        ("pos", 1, "bigint", 6, 0),
        ("other", 2, "string", 4, 2),
        ("score", 3, "double", 4, 2),
    ]
    assert_rows(profile.schema_profile(selected_df), expected)
    assert_rows(
        profile.null_profile(films.select("title", "language")),
        [("title", 1), ("language", 2)],
    )


def test_value_counts_with_and_without_nulls(films):
    counts = [("False", 2), ("True", 1), ("true", 1)]
    assert_rows(profile.value_counts(films, "adult"), counts)
    assert_rows(
        profile.value_counts(films, "adult", dropna=False), [*counts, (None, 2)]
    )


def test_list_value_counts_groups_whole_lists_separately_from_strings(films):
    list_counts = [("list", ["French"], 1), ("list", ["Ainu", "Urdu"], 1)]
    expected = [
        ("string", ["French"], 1),
        *list_counts,
        ("other", None, 1),
        ("null", None, 2),
    ]
    assert_rows(profile.list_value_counts(films, "language"), expected)


def test_head_tail_and_slice_are_sorted_and_clamped_to_table_size(films):
    def collect_in_order(df) -> list:
        return [row.pos for row in df.collect()]

    assert collect_in_order(rows.head_rows(films, "pos", 2)) == [10, 20]
    assert collect_in_order(rows.head_rows(films, "title", 2)) == [50, 10]
    assert collect_in_order(rows.tail_rows(films, "pos", 2)) == [50, 60]
    assert collect_in_order(rows.tail_rows(films, "pos", 9)) == [10, 20, 30, 40, 50, 60]
    assert collect_in_order(rows.slice_rows(films, "pos", 1, 3)) == [20, 30]
    assert collect_in_order(rows.slice_rows(films, "pos", 5, 9)) == [60]
    assert collect_in_order(rows.slice_rows(films, "pos", 2, 2)) == []


def test_fold_keys_to_map_removes_keys_from_record_even_if_null(spark):
    json_strings = [
        '{"French": "Le", "Hangul": null, "french": 1}',
        '{"title": "T"}',
        None,
    ]
    parsed_df = records.parse_records(
        spark.createDataFrame(enumerate(json_strings), "pos long, rec string")
    )
    result_df = records.fold_keys_to_map(parsed_df, ["French", "Hangul"], "alt").select(
        *map(F.to_json, ("alt", "rec"))
    )
    expected = [
        ('{"French":"Le","Hangul":null}', '{"french":1}'),
        (None, '{"title":"T"}'),
        (None, None),
    ]
    assert_rows(result_df, expected)


def test_flatten_text_concatenates_only_strings(films):
    flat_df = cleaning.flatten_text(films, ["language"], sep="/").select(
        "pos", "language"
    )
    assert_rows(
        flat_df,
        [
            (30, "French"),
            (10, "French"),
            (50, "Ainu/Urdu"),
            (20, None),
            (40, None),
            (60, None),
        ],
    )


def test_flag_to_boolean_is_true_only_on_exact_match(films):
    flags_df = casts.flag_to_boolean(films, "adult")
    assert collect_positions(flags_df.filter("adult")) == [30] and collect_positions(
        flags_df.filter("NOT adult")
    ) == [10, 20, 40, 50, 60]

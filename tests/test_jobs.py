"""Tests for the tables written by the cleaning, quality and upsert jobs."""

from __future__ import annotations

import json

import pytest

from cinefold.jobs import cleaning, quality, upserts
from cinefold.operators.records import column_keys, parse_records
from cinefold.plans import rules
from cinefold.queries.catalog import Catalog
from cinefold.queries.statements import build_sql_statement
from tests.comparison import assert_matches_sql, assert_rows


@pytest.fixture
def catalog(spark, odd_dir) -> Catalog:
    return Catalog(spark, odd_dir)


def test_extra_keys_are_kept_as_columns_unless_sparse(spark, warehouse):
    pages = [{"Directed by": "D", "imdb_link": f"tt{n:07d}"} for n in range(10)]
    pages[0] |= {
        "French": "Le Film",
        "year": 1990,
        "Website": "w",
        "Budget": "$1 million",
    }
    pages[1] |= {"Hangul": None, "year": 1991, "Website": None}
    pages.append(pages[2] | {"Website": "only in a duplicate"})
    raw_df = spark.createDataFrame(
        enumerate(map(json.dumps, pages)), "pos bigint, rec string"
    )

    cleaning.store_pruned_pages(parse_records(raw_df), warehouse)
    retained_keys = set(column_keys(warehouse.read(cleaning.PRUNED_PAGES)).values())
    assert retained_keys == {"Director", "imdb_link", "imdb_id", "alt_titles", "year"}

    cleaning.store_clean_pages(parse_records(raw_df), warehouse)
    cleaned_df = warehouse.read(cleaning.CLEAN_PAGES)
    assert cleaned_df.columns == ["pos", *rules.PAGE_COLUMNS, "alt_titles", "year"]
    first_page_df = cleaned_df.filter("pos = 0").selectExpr(
        "budget", "to_json(alt_titles)"
    )
    assert_rows(first_page_df, [(1e6, '{"French":"Le Film"}')])


def test_wide_table_is_stored_with_column_key_mapping(catalog, warehouse):
    cleaning.store_wide_records(catalog.objects(), warehouse)
    wide_df = warehouse.read(cleaning.WIDE_RECORDS)
    assert wide_df.count() == catalog.objects().count()
    assert_rows(warehouse.read(cleaning.WIDE_RECORD_KEYS), column_keys(wide_df).items())


def test_strict_mode_raises_on_invalid_value_and_writes_nothing(catalog, warehouse):
    with pytest.raises(cleaning.BadMetadataError):
        cleaning.store_clean_metadata(catalog.export(), warehouse, strict=True)
    assert not warehouse.root.exists()
    cleaning.store_clean_metadata(
        catalog.export().filter("adult != 'False'"), warehouse, strict=True
    )


def test_quarantined_rows_are_kept_unchanged(catalog, warehouse):
    cleaning.store_clean_metadata(catalog.export(), warehouse)
    rejected_df = catalog.export().join(
        warehouse.read(cleaning.CLEAN_METADATA), "row_no", "left_anti"
    )
    assert_rows(
        warehouse.read(cleaning.QUARANTINED_METADATA).select("raw.*"),
        rejected_df.collect(),
    )


def test_union_of_valid_and_quarantined_ratings_equals_input(catalog, warehouse):
    cleaning.store_validated_ratings(catalog.ratings(), warehouse)
    invalid_df = warehouse.read(cleaning.QUARANTINED_RATINGS).drop("reason")
    assert_rows(
        warehouse.read(cleaning.VALID_RATINGS).union(invalid_df),
        catalog.ratings().collect(),
    )


def test_quality_report_stores_flagged_rows_per_check(catalog, warehouse):
    summary_df = quality.quality_report(
        catalog.records(), catalog.export(), catalog.ratings(), warehouse
    )
    for check in summary_df.collect():
        assert warehouse.read(check.check_name).count() == check.flagged
    assert_matches_sql(
        warehouse.read("find_unmatched"),
        catalog.data_dir,
        build_sql_statement("find_unmatched"),
    )


def test_upsert_ratings_is_order_independent_and_idempotent(catalog, warehouse):
    for table_name in ("rating_feed", "ratings", "rating_feed"):
        upserts.upsert_ratings(catalog.table(table_name), warehouse)
    current_df = upserts.rating_table(warehouse).read()
    assert_matches_sql(
        current_df, catalog.data_dir, build_sql_statement("upsert_ratings")
    )
    assert not warehouse.read(upserts.INVALID_RATINGS).isEmpty()

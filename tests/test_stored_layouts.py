"""Tests for tables bucketed by film and for schema evolution of the scraped pages table."""

from __future__ import annotations

import json
import re

import pytest

from cinefold.jobs.cleaning import SCRAPED_PAGES, append_scrape
from cinefold.operators.records import column_keys, parse_records, unpivot_table
from cinefold.plans.movies import build_movies_with_ratings
from tests.comparison import assert_rows


def get_shuffle_keys(df) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((\w+)",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def ratings(spark, start: int, end: int):
    """Generate skewed ratings: a third have ``movie_id`` 7, and a tenth of the rest have a null ID."""
    movie_id_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id % 211 END AS movie_id"
    )
    return spark.range(start, end).selectExpr(
        "id AS user_id", movie_id_expr, "(id % 10 + 1) / 2 AS rating"
    )


def test_append_scrape_evolves_schema_for_new_keys(spark, warehouse, crash):
    def make_scrape_df(*extra_fields: dict):
        pages = [
            {"Director": "D", "imdb_link": f"tt000000{n}", **fields}
            for n, fields in enumerate(extra_fields)
        ]
        return parse_records(
            spark.createDataFrame(
                enumerate(map(json.dumps, pages)), "pos long, rec string"
            )
        )

    append_scrape(make_scrape_df({"genre": "a", "Delivery": "b"}), warehouse, 1)
    second_df = make_scrape_df(
        {"Genre": "c", "genre": "d", "Delivery": "sparse"},
        *[{"Genre": "c", "genre": "d"}] * 9,
    )
    with crash(SCRAPED_PAGES):
        append_scrape(second_df, warehouse, 2)
    assert column_keys(warehouse.read(SCRAPED_PAGES)) == {
        "delivery_2": "Delivery",
        "genre": "genre",
    }

    assert append_scrape(second_df, warehouse, 2) == append_scrape(
        second_df, warehouse, 2
    )
    pages_df = warehouse.read(SCRAPED_PAGES)
    assert [
        (field.name, field.metadata["since"]) for field in pages_df.schema[-2:]
    ] == [("genre", 1), ("genre_2", 2)]
    unpivoted_df = (
        unpivot_table(pages_df, keep_nulls=True)
        .filter("pos = 0")
        .selectExpr("delivery", "field", "string(value)")
    )
    first_scrape_rows = [(1, "Delivery", "b"), (1, "genre", "a"), (1, "Genre", None)]
    assert_rows(
        unpivoted_df,
        [
            *first_scrape_rows,
            (2, "Delivery", None),
            (2, "genre", "d"),
            (2, "Genre", "c"),
        ],
    )

"""Edge case tests for queries, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from cinefold.queries.registry import all_queries
from cinefold.sources.inputs import RATING_FIELDS
from tests.comparison import assert_rows
from tests.odd_catalog import write_tables

QUERIES = all_queries()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows. Pages and films are numbered from 0."""

    def run_query(name: str, pages=(), films=(), ratings=(), **extra_tables):
        tables = {
            "wiki_records": [
                {"pos": n, "rec": json.dumps(record)} for n, record in enumerate(pages)
            ],
            "film_metadata": [dict(row, row_no=n) for n, row in enumerate(films)],
            "ratings": [dict(zip(RATING_FIELDS, row)) for row in ratings],
        }
        return QUERIES[name](spark, write_tables(tmp_path, tables | extra_tables))

    return run_query


def format_imdb_id(numeric_id: int | None) -> str | None:
    return numeric_id and f"tt{numeric_id:07d}"


def make_page(numeric_id: int | None, overrides: dict | None = None) -> dict:
    return {"Director": "D", "imdb_link": f"/title/{format_imdb_id(numeric_id)}/"} | (
        overrides or {}
    )


def make_film(numeric_id: int | None, *genres: str, **overrides: str | None) -> dict:
    genres_str = str([{"id": 1, "name": genre} for genre in genres])
    return {
        "adult": "False",
        "budget": "0",
        "id": str(numeric_id or 0),
        "imdb_id": format_imdb_id(numeric_id),
        "genres": genres_str,
    } | overrides


def to_epoch_seconds(day: str, offset_seconds: int = 0) -> int:
    return int(datetime.fromisoformat(f"{day}T00:00Z").timestamp()) + offset_seconds


def test_film_rating_summary(run):
    ratings = [
        *[
            (1, 7, 5.0, to_epoch_seconds("2019-01-01")),
            (1, 7, 1.0, to_epoch_seconds("2020-01-01", 86_399)),
        ],
        *[
            (2, 7, 0.5, to_epoch_seconds("2020-02-01")),
            (2, 7, 2.0, to_epoch_seconds("2020-02-01")),
        ],
        *[(3, 7, 4.0, to_epoch_seconds("2020-03-01"))] * 2,
        *[
            (4, 7, 5.0, to_epoch_seconds("2020-04-01")),
            (5, 7, 3.7, to_epoch_seconds("2021-01-01")),
            (1, 8, 3.0, 1),
            (2, 8, 3.0, 0),
        ],
    ]
    assert_rows(
        run("film_rating_summary", ratings=ratings),
        [
            (7, 4, 3.0, math.sqrt(10 / 3), 3.0, date(2020, 1, 1), date(2020, 4, 1)),
            (8, 1, 3.0, None, 3.0, date(1970, 1, 1), date(1970, 1, 1)),
        ],
    )


def test_monthly_trend_handles_year_boundary_and_missing_month(run):
    ratings = [(1, 7, 2.0, to_epoch_seconds("2020-01-01", -1))] * 2 + [
        (1, 7, 5.0, to_epoch_seconds("2020-01-01")),
        (1, 7, 1.0, to_epoch_seconds("2020-03-09")),
    ]
    assert_rows(
        run("monthly_rating_trend", ratings=ratings),
        [
            (7, date(2019, 12, 1), 2, 2.0, 2, 2.0, 2),
            (7, date(2020, 1, 1), 1, 5.0, 3, 3.0, -1),
            (7, date(2020, 3, 1), 1, 1.0, 4, 2.5, 1),
        ],
    )


def test_bursts_require_20_ratings_and_use_28_day_lookback(run):
    def make_ratings(movie_id: int, day: str, n: int) -> list[tuple]:
        return [(0, movie_id, 1.0, to_epoch_seconds(day))] * n

    ratings = [
        *make_ratings(1, "2020-01-30", 19),
        *make_ratings(2, "2020-01-30", 19),
        (9, 2, 5.0, to_epoch_seconds("2020-01-30")),
    ]
    # 20 ratings reach 10x the daily average only if the lookback window has at most 56 ratings.
    for movie_id, boundary_day in ((3, "2020-01-02"), (4, "2020-01-01")):
        ratings += [
            row
            for n in range(10, 14)
            for row in make_ratings(movie_id, f"2020-01-{n}", 14)
        ]
        ratings += make_ratings(movie_id, boundary_day, 1) + make_ratings(
            movie_id, "2020-01-30", 20
        )
    burst_date = date(2020, 1, 30)
    assert_rows(
        run("rating_bursts", ratings=ratings),
        [(2, burst_date, 20, 0, 1.2, 1), (4, burst_date, 20, 56, 1.0, 0)],
    )


def test_catalog_version_is_effective_from_export_timestamp(run):
    def make_timestamp(day: int) -> datetime:
        return datetime(2024, 1, day)

    updates = [
        make_film(1, title="T", update_no=1, exported_at=make_timestamp(2)),
        make_film(1, adult="True", update_no=2, exported_at=make_timestamp(4)),
    ]
    feed = [
        dict(
            zip(RATING_FIELDS, (1, movie_id, 3.0, 1)),
            feed_no=n,
            received_at=make_timestamp(day),
        )
        for n, (movie_id, day) in enumerate([(1, 1), (1, 2), (1, 4), (2, 3)])
    ]
    assert_rows(
        run("ratings_as_of_catalog", metadata_updates=updates, rating_feed=feed).select(
            "feed_no", "status", "title"
        ),
        [
            (0, "not_yet", None),
            (1, "listed", "T"),
            (2, "removed", None),
            (3, "unknown", None),
        ],
    )


def test_source_agreement_uses_5_percent_tolerance(run):
    runtimes = [("100", 105), ("200", 211), ("0", 90), ("0", None), (None, 90)]
    pages = [
        make_page(n, {"Running time": wiki and f"{wiki} minutes"})
        for n, (_, wiki) in enumerate(runtimes, 1)
    ]
    films = [
        make_film(n, runtime=exported) for n, (exported, _) in enumerate(runtimes, 1)
    ]
    assert_rows(
        run("source_agreement", pages, films),
        [
            ("runtime", 2, 1, 1.0, 1, 1),
            ("budget", 0, 0, None, 0, 5),
            ("revenue", 0, 0, None, 0, 0),
        ],
    )


def test_comparison_pairs(run):
    pages = [
        make_page(1, {"Box office": "$1 billion", "Release date": "December 31, 1969"}),
        make_page(2, {"Box office": "$2,000"}),
    ]
    assert_rows(
        run(
            "comparison_pairs",
            pages,
            [
                make_film(1, budget="3", revenue="4"),
                make_film(2, release_date="1970-01-03"),
            ],
        ),
        [
            *[
                (0, "budget", 0.0, 3.0),
                (0, "revenue", 1e9, 4.0),
                (0, "release_date", -1.0, None),
            ],
            *[
                (1, "budget", 0.0, 0.0),
                (1, "revenue", 2e3, 0.0),
                (1, "release_date", None, 2.0),
            ],
            (1, "revenue_below_billion", 2e3, 0.0),
        ],
    )


LOSSY_PAGES = [
    *[
        make_page(1),
        make_page(1),
        make_page(2, {"Release date": "1997"}),
        make_page(3),
        make_page(None),
        make_page(None),
    ],
    *[make_page(5, {"No. of episodes": None}), ["not an object"]],
]
LOSSY_FILMS = [
    *[
        make_film(1),
        make_film(1),
        make_film(1, id="11"),
        make_film(2, release_date="1964-12-31"),
        make_film(4),
        make_film(None),
    ],
    *[make_film(6, adult="True"), make_film(7, budget="much")],
]


def test_key_coverage(run):
    assert_rows(
        run("key_coverage", LOSSY_PAGES, LOSSY_FILMS),
        [
            (format_imdb_id(1), True, 3, 2, "multiplied"),
            (format_imdb_id(2), True, 1, 1, "matched"),
            (format_imdb_id(3), True, 0, 0, "wiki_only"),
            (format_imdb_id(4), False, 1, 1, "metadata_only"),
            (None, True, 1, 1, "matched"),
        ],
    )


def test_stage_row_counts(run):
    wiki_counts = [
        ("wiki_parse", 8, 7, 1),
        ("wiki_filter", 7, 6, 1),
        ("wiki_dedup", 6, 4, 2),
    ]
    export_counts = [
        ("metadata_adult", 8, 7, 1),
        ("metadata_types", 7, 6, 1),
        ("match", 6, 5, 1),
        ("conflicts", 5, 4, 1),
    ]
    assert_rows(
        run("stage_row_counts", LOSSY_PAGES, LOSSY_FILMS), wiki_counts + export_counts
    )


def test_orphan_ratings(run):
    user_movie_pairs = [(1, 1), (1, 2), (1, 2), (None, 2), (1, 4), (None, 6), (1, None)]
    assert_rows(
        run(
            "orphan_ratings",
            LOSSY_PAGES,
            LOSSY_FILMS,
            [(*pair, None, None) for pair in user_movie_pairs],
        ),
        [(2, 3, 1, "unmatched"), (4, 1, 1, "unmatched"), (6, 1, 0, "unknown")],
    )


FREE_TEXT_PAGES = [
    make_page(
        1,
        {
            "Box office": "$1–2 MILLION",
            "Budget": "$[3] 4,000",
            "Release date": "May 10, 1999",
        },
    ),
    make_page(
        2,
        {
            "Box office": [],
            "Budget": "$5–6 or so[1]",
            "Release date": "may 1999",
            "Running time": "90 Min",
        },
    ),
    make_page(
        3,
        {
            "Box office": 7,
            "Budget": None,
            "Release date": ["May", "1999"],
            "Running time": "90\xa0minutes",
        },
    ),
    make_page(4, {"Release date": "soon", "Running time": "1 h"}),
    make_page(4, {"Budget": "a later copy"}),
]


def test_pattern_coverage(run):
    expected = {
        ("Box office", 2): {"money_word": 1, "money_grouped": 0},
        ("Budget", 2): {"money_word": 0, "money_grouped": 1},
        ("Release date", 4): {
            "date_full": 1,
            "date_numeric": 0,
            "date_month": 1,
            "date_year": 3,
        },
        ("Running time", 3): {"minutes_exact": 1, "minutes_prefix": 2},
    }
    rows = [
        (field, pattern, n, hits)
        for (field, n), counts in expected.items()
        for pattern, hits in counts.items()
    ]
    assert_rows(run("pattern_coverage", FREE_TEXT_PAGES), rows)


def test_find_unmatched(run):
    assert_rows(
        run("find_unmatched", FREE_TEXT_PAGES),
        [
            (1, "Box office", "", ""),
            (1, "Budget", "$5–6 or so[1]", "$6 or so"),
            (3, "Release date", "soon", "soon"),
            (3, "Running time", "1 h", "1 h"),
        ],
    )


def test_title_matches_rank_by_edit_distance_then_year_then_row_number(run):
    candidates = [
        *[("Alphx", 2000), ("Alpha", 2001)],
        *[("Bravo", 1999), ("BRAVO!", 2000), ("Bravo", 2000)],
        *[("Charl", 2000), ("Dxxxa", 2000), ("Delta", 2002)],
    ]
    films = [
        make_film(n, title=title, release_date=f"{year}-06-01")
        for n, (title, year) in enumerate(candidates, 10)
    ]
    titles = ["Alpha (film)", "Bravo", "Charlie", "Delta", None]
    assert_rows(
        run(
            "link_by_title",
            [
                make_page(None, {"title": title, "Release date": "2000"})
                for title in titles
            ],
            films,
        ),
        [
            (0, 1, 11, 0),
            (1, 3, 13, 0),
            (2, 5, 15, 2),
            (3, None, None, None),
            (4, None, None, None),
        ],
    )


def test_correction_impact(run):
    pages = [
        make_page(1, {"Running time": "1 h 30 min"}),
        make_page(2, {"Release date": "January 2, 1996"}),
    ]
    films = [
        make_film(1, runtime="0"),
        make_film(1, runtime="95"),
        make_film(2, runtime="80", release_date="1950-01-01"),
    ]
    assert_rows(
        run("correction_impact", pages, films),
        [
            (0, format_imdb_id(1), "changed", None, 90.0),
            (2, format_imdb_id(2), "removed", 80.0, None),
        ],
    )


def test_duplicate_pages_count_as_edited_only_if_parsed_values_differ(run):
    budgets = ["$1 million", "$1,000,000", "$2 million"]
    pages = [make_page(1, {"Budget": budget}) for budget in budgets] + [
        make_page(None),
        make_page(None, {"title": "Other"}),
    ]
    assert_rows(
        run("edited_page_copies", pages), [(2, format_imdb_id(1), 0, ["budget"])]
    )


def test_ratings_before_release_excludes_release_day(run):
    films = [
        make_film(1, release_date="2020-01-02"),
        make_film(2, release_date="2020-01-02"),
    ]
    ratings = [
        (1, 1, 3.0, to_epoch_seconds("2020-01-02", -1)),
        (1, 1, 3.0, to_epoch_seconds("2020-01-02")),
        (1, 2, 3.0, to_epoch_seconds("2020-01-02")),
    ]
    assert_rows(
        run("ratings_before_release", [], films, ratings),
        [(1, date(2020, 1, 2), date(2020, 1, 1), 1, 2)],
    )


def test_pivot_counts_handles_high_cardinality(run):
    ratings = [(1, 7, float(value), 1) for value in [*range(60), 59]]
    expected = [
        (7, f"rating_{value}.0", 2 if value == 59 else 1) for value in range(60)
    ]
    assert_rows(run("pivot_counts", ratings=ratings), expected)

"""Merge the cleaned Wikipedia pages and Kaggle metadata into the film table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.functions.names import column
from cinefold.operators.columns import fill_nulls, rename_columns, select_columns
from cinefold.operators.joins import join_with_suffixes, left_enrich
from cinefold.operators.reconcile import drop_conflicts, fill_from_fallback
from cinefold.operators.skew import Salting
from cinefold.plans import rules
from cinefold.plans.ratings import COUNT_COLUMNS, rating_counts

SOURCE_SUFFIXES = ("_wiki", "_kaggle")

# Attributes provided by both sources, as (Wikipedia column, Kaggle column).
COMPETING_COLUMNS = (
    ("title_wiki", "title_kaggle"),
    ("budget_wiki", "budget_kaggle"),
    ("release_date_wiki", "release_date_kaggle"),
    ("box_office", "revenue"),
    ("running_time", "runtime"),
    ("companies", "production_companies"),
)

# Maps joined column names to their names in the film table.
FILM_COLUMN_RENAMES = {
    "title_kaggle": "title",
    "budget_kaggle": "budget",
    "release_date_kaggle": "release_date",
    "url": "wikipedia_url",
}


def match_sources(
    pages: DataFrame, metadata: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Join pages to metadata on ``imdb_id`` using null-safe equality.

    ``pages`` has one row per ID, so the result never has more rows than ``metadata``.
    """
    row_key = "row_no" if "row_no" in metadata.columns else "kaggle_id"
    return join_with_suffixes(
        pages, metadata, "imdb_id", SOURCE_SUFFIXES, spread_by=row_key, salting=salting
    )


def is_false_match(page_date_col: str = "release_date_wiki") -> Column:
    """Check whether a recent film's page was joined to an old film's metadata."""
    is_recent_page = column(page_date_col) > rules.RECENT_PAGE_AFTER
    return is_recent_page & (column("release_date_kaggle") < rules.OLD_FILM_BEFORE)


def drop_false_matches(matches: DataFrame) -> DataFrame:
    """Drop joined rows flagged by ``is_false_match``."""
    return drop_conflicts(matches, is_false_match())


def apply_fallbacks(matches: DataFrame) -> DataFrame:
    """Fall back to Wikipedia's running time, budget and box office where the Kaggle value is zero."""
    for primary, fallback in rules.FALLBACKS.values():
        matches = fill_from_fallback(matches, primary, fallback)
    return matches


def reconcile(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the film table from the output of ``match_sources``, appending ``extra_cols``."""
    films = rename_columns(
        apply_fallbacks(drop_false_matches(matches)), FILM_COLUMN_RENAMES
    )
    return select_columns(films, [*rules.MOVIE_COLUMNS, *extra_cols])


def build_movies(pages: DataFrame, metadata: DataFrame, *extra_cols: str) -> DataFrame:
    """Build the film table, preferring metadata, filling its zeros from pages and dropping false matches."""
    return reconcile(match_sources(pages, metadata), *extra_cols)


def build_movies_with_ratings(
    movies: DataFrame, ratings: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Add each film's count for every rating value, defaulting to zero.

    Assumes ``movie_id`` and ``kaggle_id`` share an ID space, which ``orphan_ratings`` checks.
    Ratings are aggregated before the join, so even a heavily rated film contributes only one row.
    """
    enriched = left_enrich(
        movies, rating_counts(ratings), "kaggle_id", "movie_id", salting
    )
    return fill_nulls(enriched, 0, COUNT_COLUMNS)


def build_rated_movies(
    pages: DataFrame, metadata: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Build the film table with rating counts, detecting hot keys for both joins in one pass."""
    imdb_salting, kaggle_salting = Salting.measure_each(
        metadata, "imdb_id", "kaggle_id"
    )
    return build_movies_with_ratings(
        reconcile(match_sources(pages, metadata, imdb_salting)), ratings, kaggle_salting
    )


def film_credits(movies: DataFrame) -> DataFrame:
    """Return one row per ``imdb_id``, ``job`` and ``person``, with their first ``billing`` position."""
    unpivoted = movies.filter("imdb_id IS NOT NULL").unpivot(
        "imdb_id", list(rules.CREDIT_JOBS), "job", "names"
    )
    return (
        unpivoted.select(
            "imdb_id", "job", F.posexplode("names").alias("index", "person")
        )
        .withColumn("person", F.trim("person"))
        .filter("person != ''")
        .groupBy("imdb_id", "job", "person")
        .agg((F.min("index") + 1).alias("billing"))
    )

"""Queries that join and reconcile the wiki pages and the film metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinefold.operators import columns, joins, profile
from cinefold.operators.records import value_at
from cinefold.plans import movies, reconciliation, rules, wiki
from cinefold.plans.ratings import COUNT_COLUMNS, rating_counts
from cinefold.queries.catalog import Catalog, materialize_table


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 31-column film table, excluding false matches.

    Metadata values take precedence, with zeros falling back to the wiki values.
    """
    return materialize_table("movies", Catalog(spark, data_dir).movies())


def build_movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film with its count per rating value, including unrated films."""
    catalog = Catalog(spark, data_dir)
    return movies.build_rated_movies(
        catalog.pages(), catalog.metadata(), catalog.ratings()
    )


def join_with_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cleaned sources on IMDb ID, keeping all columns and suffixing overlapping names."""
    return Catalog(spark, data_dir).matches()


def match_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equivalent columns from both sources side by side."""
    paired_cols = [name for pair in movies.COMPETING_COLUMNS for name in pair]
    return join_with_suffixes(spark, data_dir).selectExpr(
        "row_no", "pos", "imdb_id", "kaggle_id", *paired_cols
    )


def drop_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter false matches out of ``match_sources``."""
    return movies.drop_false_matches(match_sources(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``match_sources`` without the wiki columns that the metadata always overrides."""
    overridden_cols = ["title_wiki", "release_date_wiki", "companies"]
    return columns.drop_columns(match_sources(spark, data_dir), overridden_cols)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the production companies from both sources for each matched pair."""
    selected_cols = ["row_no", "imdb_id", "companies", "production_companies"]
    return columns.select_columns(Catalog(spark, data_dir).matches(), selected_cols)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the joined columns that the film table renames and apply their new names."""
    matched_df = (
        Catalog(spark, data_dir).matches().select("row_no", *movies.FILM_COLUMN_RENAMES)
    )
    return columns.rename_columns(matched_df, movies.FILM_COLUMN_RENAMES)


def fill_from_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's running time, budget and revenue, replacing metadata zeros with wiki values."""
    filled_df = movies.apply_fallbacks(Catalog(spark, data_dir).matches())
    return filled_df.select(
        "row_no", *(primary for primary, _ in rules.FALLBACKS.values())
    )


def left_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the cleaned metadata to the rating counts, which are null for unrated films."""
    catalog = Catalog(spark, data_dir)
    films_df = catalog.metadata().select("row_no", "kaggle_id")
    return joins.left_enrich(
        films_df, rating_counts(catalog.ratings()), "kaggle_id", "movie_id"
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``left_enrich`` with nulls replaced by zero in the count columns only."""
    return columns.fill_nulls(left_enrich(spark, data_dir), 0, COUNT_COLUMNS)


def find_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched films whose title differs between the two sources."""
    return reconciliation.find_title_mismatches(Catalog(spark, data_dir).matches())


def find_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched films that lack a metadata title or a parseable wiki release date."""
    return reconciliation.find_missing_values(Catalog(spark, data_dir).matches())


def find_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find false matches that pair a recent film's page with an old film's metadata."""
    return reconciliation.find_date_conflicts(Catalog(spark, data_dir).matches())


def comparison_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paired budgets, revenues and release dates from both sources."""
    return reconciliation.paired_values(Catalog(spark, data_dir).matches())


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the sources on running time, budget and revenue."""
    return reconciliation.source_agreement(Catalog(spark, data_dir).matches())


def list_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by their wiki language value, which may be a string or an entire list."""
    catalog = Catalog(spark, data_dir)
    records_df = catalog.records().withColumn("language", value_at("Language"))
    pages_df = wiki.clean_wiki(records_df, keep=("pos", "language"))
    films_df = movies.build_movies(pages_df, catalog.metadata(), "language")
    return profile.list_value_counts(films_df, "language")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns of the film table have only one distinct value."""
    return reconciliation.constant_film_columns(Catalog(spark, data_dir).matches())


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input and output rows of each filter, deduplication and join stage."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.stage_row_counts(catalog.records(), catalog.export())


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which IMDb IDs the join drops and which cause it to fan out."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.key_coverage(
        wiki.filter_film_records(catalog.records()), catalog.metadata()
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated films that are missing from the film table."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.orphan_ratings(
        catalog.ratings(), catalog.movies(), catalog.metadata()
    )


def ratings_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films that were rated before their release date."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.ratings_before_release(catalog.ratings(), catalog.metadata())


def edited_page_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages dropped by deduplication whose values differ from the first occurrence."""
    return reconciliation.find_conflicting_duplicates(
        wiki.clean_pages(Catalog(spark, data_dir).records())
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the corrected date and duration parsing would change the film table."""
    catalog = Catalog(spark, data_dir)
    return reconciliation.correction_impact(catalog.records(), catalog.metadata())


def link_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match film pages without an IMDb ID to the metadata by title and year."""
    catalog = Catalog(spark, data_dir)
    unlinked_df = wiki.clean_pages(catalog.records()).filter("imdb_id IS NULL")
    return reconciliation.link_by_title(unlinked_df, catalog.metadata())
